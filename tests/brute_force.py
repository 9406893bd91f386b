"""Plain pandas version of the cleaning job, written independently from the Spark code, for tests."""
import collections
import datetime
import math
import re
import pandas as pd, numpy as np
MISSING = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN","<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
def read(path):
    df = pd.read_parquet(path)
    return df.map(lambda v: None if v is None or v in MISSING else v)
KEYS=["date","service","dep_station","arr_station","n_sched"]
def key_complete(raw):
    kept = raw[[c for c in raw.columns if not c.endswith("comments")]]
    d = kept.drop_duplicates()
    return d.dropna(subset=KEYS)
LAYOUTS=[(r"(\d{4})-(\d{1,2})",0,1,None),(r"(\d{1,2})/(\d{4})",1,0,None),(r"(\d{4})/(\d{1,2})",0,1,None),(r"(\d{4})-(\d{1,2})-(\d{1,2})",0,1,2),(r"(\d{1,2})/(\d{1,2})/(\d{4})",2,0,1),(r"(\d{1,2})/(\d{1,2})/(\d{4})",2,1,0)]
def pdate(t):
    s=t.strip()
    for rx,gy,gm,gd in LAYOUTS:
        m=re.fullmatch(rx,s, flags=re.ASCII)
        if m:
            g=m.groups()
            try: return datetime.date(int(g[gy]),int(g[gm]),1 if gd is None else int(g[gd]))
            except ValueError: continue
    raise ValueError(t)
def pnum(t):
    if t is None: return None
    s=t.strip().replace(",",".")
    if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s, flags=re.ASCII):
        v=float(s); return v if math.isfinite(v) else None
    return None
NUM=["journey_time","n_sched","n_cancel","n_dep","dep_late","dep_all","n_arr","arr_late","arr_all","n_15","n_30","n_60","pct_external","pct_infra","pct_traffic","pct_rolling","pct_station","pct_passenger","avg_delay_over_15"]
def typed(kc):
    t=kc.copy()
    t["date"]=t["date"].map(pdate)
    for c in NUM: t[c]=t[c].map(pnum).astype("float64")
    for c in ["service","dep_station","arr_station"]: t[c]=t[c].map(lambda v: v.strip().upper())
    return t
SAME_LETTER = dict(zip("13458@", "IEASBA")) | dict.fromkeys("'`-", "")
INVALID = {"", "0", "NAN", "NONE", "NULL", "N/A", "NA"}


def clean(value):
    """Upper-cased words with look-alike characters unified and the short form of SAINT written out."""
    words = "".join(SAME_LETTER.get(c, c) for c in value.strip().upper()).split()
    return " ".join(words).replace("ST ", "SAINT ")


def similar_pairs(words, threshold=80):
    """(a, b, score) of all pairs, from one vector of character counts for each spelling."""
    words = sorted(set(words))
    letters = sorted(set("".join(words)))
    counts = np.array([[w.count(c) for c in letters] for w in words], dtype=int).reshape(len(words), -1)
    sizes = counts.sum(axis=1)
    found = set()
    for i, a in enumerate(words):
        shared = np.minimum(counts[i], counts[i + 1 :]).sum(axis=1)
        scores = 200 * shared // np.maximum(sizes[i] + sizes[i + 1 :], 1)
        found |= {(a, words[i + 1 + k], int(scores[k])) for k in np.flatnonzero(scores >= threshold)}
    return found


def components(vertices, pairs):
    """Smallest vertex of each component -> its members, by breadth-first search."""
    near = collections.defaultdict(set)
    for a, b, *_ in pairs:
        near[a].add(b)
        near[b].add(a)
    seen, found = set(), {}
    for first in sorted(vertices):
        if first not in seen:
            reached = frontier = {first}
            while frontier:
                frontier = set().union(*(near[v] for v in frontier)) - reached
                reached = reached | frontier
            seen |= reached
            found[first] = sorted(reached)
    return found


def dictionary(typed_rows, threshold=80):
    seen = collections.Counter(v for c in ("dep_station", "arr_station") for v in typed_rows[c] if v is not None)
    vocab = collections.Counter()
    for value, n in seen.items():
        if clean(value) not in INVALID:
            vocab[clean(value)] += n
    pairs = similar_pairs(vocab, threshold)
    clusters = components(vocab, pairs)
    canonical = {m: min(members, key=lambda s: (-vocab[s], s)) for members in clusters.values() for m in members}
    return vocab, sorted(pairs), clusters, canonical, {v: canonical.get(clean(v)) for v in seen}


def median_repair(df, col, bad, donor):
    key_ok = df["dep_station"].notna() & df["arr_station"].notna()
    med = df[key_ok & donor].groupby(["dep_station","arr_station"])[col].median()
    idx = pd.MultiIndex.from_arrays([df["dep_station"], df["arr_station"]])
    m = pd.Series(med.reindex(idx).values, index=df.index)
    m[~key_ok]=np.nan
    df.loc[bad, col] = m[bad]
    return bad.sum()
def cleaned(path):
    raw=read(path); kc=key_complete(raw); ty=typed(kc)
    vocab,pairs,comp,canon,vdict=dictionary(ty)
    c,flags,fixes=cleaned_from(ty,vdict)
    return c, dict(vocab=vocab,pairs=pairs,comp=comp,canon=canon,vdict=vdict,flags=flags,fixes=fixes,raw=raw,ty=ty)


def reviewed(canon, reviews):
    """The canonical names after the latest verdict on each spelling; ``reviews`` are (id, spelling, proposed, verdict, time)."""
    latest = {}
    for number, spelling, proposed, verdict, time in sorted(set(reviews), key=lambda r: (r[4], r[0])):
        names, verdict = (clean(spelling), clean(proposed)), (verdict or "").strip().lower()
        if verdict in ("accept", "reject") and not INVALID & set(names):
            latest[names[0]] = names[1], verdict
    out = dict(canon)
    for spelling, (proposed, verdict) in latest.items():
        target = canon.get(proposed, proposed)
        if verdict == "accept":
            out[spelling] = target
        elif canon.get(spelling) == target:
            out[spelling] = spelling
    return out


def cleaned_from(ty, vdict):
    """Everything after the station dictionary (value -> canonical name), on typed rows."""
    c=ty.copy()
    for col in ["dep_station","arr_station"]: c[col]=c[col].map(lambda v: None if v is None else vdict[v])
    flags={}
    for side in ["dep","arr"]:
        late,al,n=f"{side}_late",f"{side}_all",f"n_{side}"
        m1=c[late].isna()&c[al].notna()&c[n].notna()&(c[n]>0)
        m2=c[al].isna()&c[late].notna()&c[n].notna()
        v1=c[al]*c["n_sched"]/c[n]
        ns=c["n_sched"].where(c["n_sched"]!=0)
        v2=c[late]*c[n]/ns
        c.loc[m1,late]=v1[m1]; c.loc[m2,al]=v2[m2]; flags[late]=m1.sum(); flags[al]=m2.sum()
    c["year"]=c["date"].map(lambda d:d.year); c["month"]=c["date"].map(lambda d:d.month)
    c["season"]=c["month"].map(lambda m:{12:"winter",1:"winter",2:"winter",3:"spring",4:"spring",5:"spring",6:"summer",7:"summer",8:"summer"}.get(m,"autumn"))
    def cat(x):
        if x is None or (isinstance(x,float) and math.isnan(x)): return None
        return "early" if x<=0 else "on_time" if x<=5 else "slight" if x<=15 else "moderate" if x<=30 else "severe"
    c["delay_category"]=c["arr_all"].map(cat)
    fixes={"neg":0,"over":0,"hier":0}
    snapshot=c.copy()
    for col in ["n_sched","n_cancel","n_dep","n_arr","n_15","n_30","n_60"]:
        fixes["neg"]+=median_repair(c,col,(snapshot[col]<0),(snapshot[col]>=0))
    snapshot=c.copy()
    for col in ["n_cancel","n_dep","n_arr"]:
        b=snapshot[col].notna()&snapshot["n_sched"].notna()
        fixes["over"]+=median_repair(c,col,b&(snapshot[col]>snapshot["n_sched"]),b&(snapshot[col]<=snapshot["n_sched"]))
    for up,lo in [("n_15","n_30"),("n_30","n_60")]:
        snapshot=c.copy(); b=snapshot[up].notna()&snapshot[lo].notna()
        fixes["hier"]+=median_repair(c,lo,b&(snapshot[lo]>snapshot[up]),b&(snapshot[lo]<=snapshot[up]))
    ns=c["n_sched"].where(c["n_sched"]!=0)
    c["cancellation_rate"]=c["n_cancel"]/ns
    c["punctuality_rate"]=1-c["n_arr"]/ns
    return c, flags, fixes
