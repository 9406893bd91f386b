"""Deduplication and fingerprints against brute force on small invented documents."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tamis.llm import exact_dedup, fingerprint, near_dedup, repeats


def invented(seed, n=60):
    """Made-up texts: copies, near copies in chains, shared passages, nulls and texts of one word."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(2, 7))) for _ in range(400)]
    texts = [None, "", " \n", "Word", "word", "a" * 700, "xy" * 150]
    while len(texts) < n:
        base = rnd.choices(words, k=rnd.choice([3, 40, 120]))
        for _ in range(rnd.randint(1, 5)):
            texts.append(" ".join(base))
            base = list(base)
            base[rnd.randrange(len(base))] = rnd.choice(words)
            if rnd.random() < 0.3:
                base = [*base, *rnd.choices(words, k=20)]
    return list(enumerate(texts))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, "s") for i, t in rows], "doc_id long, text string, size int, band string")


def test_exact_groups(spark):
    rows = [*invented(1), (900, "WORD"), (901, "É"), (902, "é")]
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), t or "")].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.duplicate_groups(frame(spark, rows), 0.1).collect()}
    assert got == {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r.doc_id for r in exact_dedup.drop_exact_duplicates(frame(spark, rows)).collect()} == {max(g) for g in groups.values()}


def test_near_groups_equal_all_pairs(spark):
    rows = invented(2)
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = near_dedup.near_duplicate_groups(frame(spark, rows), words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_long_texts_from_a_template_are_told_apart(spark):
    """40 made-up texts share 3,000 of about 3,500 words: 75 % alike. Few of their pairs may need their texts compared."""
    common = [f"w{k}" for k in range(3000)]
    texts = [" ".join([*common, *[f"d{i}x{k}" for k in range(440 + 3 * i)]]) for i in range(40)] + [" ".join([*common, *["y" + str(k) for k in range(n)]]) for n in (500, 520)]
    sketches = near_dedup.signatures(frame(spark, list(enumerate(texts))), 1).select("doc_id", "sketch")
    a, b = (sketches.select(F.col("doc_id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    left = {tuple(r) for r in a.join(b, F.col("a") < F.col("b")).filter(near_dedup.may_reach("sketch_a", "sketch_b", 80)).select("a", "b").collect()}
    assert (40, 41) in left and len(left) < 0.05 * 42 * 41 / 2


def test_sketches_never_exclude_similar_sets(spark):
    """Pairs just above the threshold whose sketches have different numbers of cells."""
    texts = [" ".join(f"w{k}" for k in range(n)) for size in (600, 731, 1462, 2925, 5851) for n in (size - size // 10, size + size // 10)]
    sketches = near_dedup.signatures(frame(spark, list(enumerate(texts))), 1).select("doc_id", "sketch")
    a, b = (sketches.select(F.col("doc_id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    reach = a.join(b, F.col("a") < F.col("b")).filter(near_dedup.may_reach("sketch_a", "sketch_b", 80)).select("a", "b").collect()
    assert {(k, k + 1) for k in range(0, 10, 2)} <= {tuple(r) for r in reach}


def test_repeated_strings_removed(spark):
    rows, length = invented(3), 40
    data = {i: (t or "").encode() for i, t in rows}
    seen = collections.Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    expected = {}
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = True
        expected[i] = (int(gone.sum()), np.frombuffer(d, np.uint8)[~gone].tobytes())
    got = repeats.remove_repeats(frame(spark, rows), length).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in got} == expected


def test_tables_recover_set_likeness():
    rng = np.random.default_rng(3)
    pool = rng.integers(1, 1 << 63, 900, dtype=np.uint64)
    left = [np.unique(rng.choice(pool, n)) for n in (0, 0, 5, 80, 700)]
    right = [np.unique(rng.choice(pool, n)) for n in (0, 4, 5, 60, 700)]
    expected = [len(set(a) & set(b)) / len(set(a) | set(b)) if len(a) + len(b) else 1.0 for a, b in zip(left, right)]
    assert np.allclose(fingerprint.likeness(left, right, 36), expected)


def test_differing_paragraphs_of_two_versions(spark):
    lines = [f"line{k}" for k in range(800)]
    before = {1: lines, 2: lines[:3], 3: [], 4: lines[:2]}
    after = {1: [*lines[:100], "néw", *lines[101:700]], 2: lines[:3], 3: lines[:1], 5: lines[:1]}
    tables = [spark.createDataFrame([(i, "".join(f"{x}\n" for x in t) or None) for i, t in v.items()], "doc_id long, text string")
              for v in (before, after)]
    got = collections.defaultdict(str)
    for r in sorted(fingerprint.differing_paragraphs(*tables).collect()):
        got[r.doc_id, r.change] += r.paragraph
    assert {k: v.split("\n")[:-1] for k, v in got.items()} == {
        (1, "removed"): [lines[100], *lines[700:]], (1, "added"): ["néw"], (3, "added"): lines[:1],
        (4, "removed"): lines[:2], (5, "added"): lines[:1]}


def test_versions_use_the_next_document(spark):
    rows = invented(4)
    texts = [t or "" for _, t in rows]
    got = {r.doc_id: r for r in fingerprint.compare_versions(frame(spark, rows).repartition(3)).collect()}
    for i, (own, after) in enumerate(zip(texts, texts[1:] + texts[:1])):
        cut = len(own) // 4
        assert got[i].edited_sha256 == hashlib.sha256((own[: len(own) - cut] + after[:cut]).encode()).hexdigest()


def test_empty_tables(spark):
    empty = frame(spark, [])
    for result in (exact_dedup.duplicate_groups(empty), near_dedup.near_duplicate_groups(empty), repeats.remove_repeats(empty),
                   fingerprint.compare_versions(empty)):
        assert result.count() == 0
