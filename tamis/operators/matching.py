"""Fuzzy merging of misspelt labels: detection, vocabulary, similarity join, clustering, canonical names.

Everything runs on the vocabulary of distinct spellings, never on row pairs:

* the exact similarity join compares blocks of spellings with each other, each pair of blocks in a task of its own;
* the approximate join uses MinHash banding over the same tokens and verifies candidates the same way;
* clusters are connected components found by alternating large-star / small-star rounds, each round
  checkpointed, until the edge set stops changing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamis.functions.similarity import char_tokens, overlap_score, sorted_words
from tamis.functions.text import clean_spelling, is_valid_spelling, strip_whitespace
from tamis.runtime import checkpointed, join_sized

LABEL_KEYWORDS = ("station", "departure", "arrival", "gare", "origine", "destination")
DEFAULT_THRESHOLD = 80


def label_value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(value, n): cells of ``columns`` holding each non-null value, a row counting once per column."""
    stacked = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("value"))
    return stacked.filter(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def spelling_table(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds the cleaned spelling and its validity to a table of distinct values."""
    cleaned = clean_spelling(F.col(value_col))
    return values.withColumn("cleaned", cleaned).withColumn("valid", is_valid_spelling(F.col("cleaned")))


def vocabulary(value_counts: DataFrame) -> DataFrame:
    """(spelling, n): occurrences of each valid cleaned spelling, from a (value, n) table."""
    return (spelling_table(value_counts).filter("valid")
            .groupBy(F.col("cleaned").alias("spelling")).agg(F.sum("n").alias("n")))


def _tokens(vocab: DataFrame, col: str) -> DataFrame:
    words = sorted_words(F.col(col))
    return (vocab.select(F.col(col).alias("s"), char_tokens(words).alias("toks"))
            .withColumn("len", F.size("toks")).filter(F.col("len") > 0))


def _verify(cands: DataFrame, tok: DataFrame, threshold: int) -> DataFrame:
    ta = tok.select(F.col("s").alias("a"), F.col("toks").alias("ta"))
    tb = tok.select(F.col("s").alias("b"), F.col("toks").alias("tb"))
    scored = cands.join(ta, "a").join(tb, "b").withColumn("score", overlap_score(F.col("ta"), F.col("tb")))
    return scored.filter(F.col("score") >= threshold).select("a", "b", "score")


# Cells of a block's matrix of spellings and tokens, its most spellings, and the blocks that even a small vocabulary is cut into.
_BLOCK_CELLS, _BLOCK_ROWS, _SPREAD, _LEAST_ROWS = 1 << 22, 16384, 16, 256
_CHUNK = 256


def _blocks(spellings: int, tokens: int) -> int:
    """Into how many blocks a vocabulary is cut, given its spellings and different tokens."""
    rows = max(1, min(_BLOCK_ROWS, _BLOCK_CELLS // max(tokens, 1)))
    return max(math.ceil(spellings / rows), min(_SPREAD, spellings // _LEAST_ROWS), 1)


def _similar_in_blocks(threshold: int):
    """A function from the spellings of two blocks (or one) to their pairs that reach ``threshold``.

    With one column per token, a product of two matrices counts the tokens that each pair shares. Two more columns subtract
    what the pair's length asks for, so that a pair reaches the threshold exactly where the product isn't negative.
    """
    def pairs(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("len")
        toks = table["toks"].combine_chunks()
        length = table["len"].to_numpy().astype("float64")
        codes = toks.flatten().dictionary_encode()
        # Whole numbers of this size are exact in single precision.
        kind = "float32" if 400 * length.max() < 1 << 24 else "float64"
        matrix = np.zeros((len(length), len(codes.dictionary) + 2), kind)
        matrix[np.repeat(np.arange(len(length)), length.astype("int64")), codes.indices.to_numpy()] = 1
        own = table["block"].to_numpy() == table["i"].to_numpy()
        left = np.flatnonzero(own)
        right = left if own.all() else np.flatnonzero(~own)
        a, b = 200 * matrix[left], matrix[right]
        a[:, -2], a[:, -1] = -threshold * length[left], 1
        b[:, -2], b[:, -1] = 1, -threshold * length[right]
        found = []
        for start in range(0, len(left), _CHUNK):
            chunk = left[start:start + _CHUNK]
            # Spellings whose lengths differ too much share too little.
            low, high = np.searchsorted(length[right], [length[chunk[0]] * threshold / (200 - threshold) - 1,
                                                        length[chunk[-1]] * (200 - threshold) / threshold + 1])
            over = a[start:start + _CHUNK] @ b[low:high].T
            hits = np.flatnonzero(over >= 0)
            x, y = np.divmod(hits, max(high - low, 1))
            over, x, y = over.ravel()[hits].astype("int64"), chunk[x], right[low + y]
            both = (length[x] + length[y]).astype("int64")
            once = (x < y) | (right is not left)
            found.append(np.stack([x, y, (over + threshold * both) // both])[:, once])
        x, y, score = np.concatenate(found, axis=1) if found else np.zeros((3, 0), "int64")
        return pa.table({"x": table["s"].take(pa.array(x)), "y": table["s"].take(pa.array(y)), "score": pa.array(score, pa.int32())})

    return pairs


def candidate_pairs(tok: DataFrame, threshold: int) -> DataFrame:
    """(a, b, score), a < b: all pairs that reach ``threshold``, from different spellings ``s`` with their tokens and ``len``.

    The vocabulary is cut into blocks, and each task compares the spellings of two blocks.
    """
    n = _blocks(tok.count(), tok.select(F.explode("toks")).distinct().count())
    block, other = F.pmod(F.xxhash64("s"), F.lit(n)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("other")
    dealt = tok.select("s", "toks", "len", block, other).select(
        "s", "toks", "len", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    # A number of partitions of its own, as the work grows with the pairs and not with the bytes.
    found = (dealt.repartition(n * (n + 1) // 2, "i", "j").groupBy("i", "j")
             .applyInArrow(_similar_in_blocks(threshold), "x string, y string, score int"))
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "score")


def similarity_pairs(vocab: DataFrame, threshold: int = DEFAULT_THRESHOLD, col: str = "spelling") -> DataFrame:
    """Every unordered pair (a < b) of distinct spellings scoring at least ``threshold``, an exact result.

    All pairs are compared, by matrix products: names made of the same letters are so alike that a filter by common keys leaves
    a large share of the pairs, each dearer to write and join than to compare.
    """
    if not 0 < threshold <= 100:
        raise ValueError("threshold must be in (0, 100]")
    # Counting characters is dear, so even a small vocabulary is spread over all cores.
    tok = checkpointed(_tokens(vocab.select(col).repartition(vocab.sparkSession.sparkContext.defaultParallelism, col), col))
    return candidate_pairs(tok, threshold)


def approx_similarity_pairs(vocab: DataFrame, threshold: int = DEFAULT_THRESHOLD, col: str = "spelling",
                            bands: int = 60, rows_per_band: int = 6, seed: int = 17) -> DataFrame:
    """Most pairs scoring at least ``threshold``, found by MinHash banding; every returned pair is exact.

    A pair at the threshold (Dice 0.8, Jaccard 2/3 on tokens) becomes a candidate with probability
    1 - (1 - (2/3)^r)^b, about 0.996 for the defaults; more similar pairs more often.
    """
    # Written once: otherwise the tokens would be derived again for each of the hash functions.
    tok = checkpointed(_tokens(vocab, col))
    n_hash = bands * rows_per_band
    sig = tok.select(
        "s",
        F.transform(F.sequence(F.lit(0), F.lit(n_hash - 1)),
                    lambda i: F.array_min(F.transform("toks", lambda x: F.xxhash64(x, i + seed)))).alias("sig"),
    )
    keyed = sig.select(
        "s",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                 lambda b: F.xxhash64(F.slice("sig", b * rows_per_band + 1, rows_per_band)))
                     ).alias("band", "key"),
    )
    left = keyed.select(F.col("s").alias("a"), "band", "key")
    right = keyed.select(F.col("s").alias("b"), "band", "key")
    cands = left.join(right, ["band", "key"]).filter(F.col("a") < F.col("b")).select("a", "b").distinct()
    return _verify(cands, tok, threshold)


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "v", src: str = "a",
                         dst: str = "b", max_rounds: int = 64) -> DataFrame:
    """(vertex, component): the smallest vertex of each connected component; singletons map to themselves.

    Alternates large-star and small-star rounds (Kiveris et al., 2014) on the undirected edge set,
    checkpointing every round so the lineage stays short, until the edge set is unchanged. Raises if it
    has not converged after ``max_rounds`` rounds.
    """
    e = (edges.select(F.least(F.col(src), F.col(dst)).alias("u"), F.greatest(F.col(src), F.col(dst)).alias("w"))
         .filter(F.col("u") != F.col("w")).distinct())
    e = checkpointed(e)
    for _ in range(max_rounds):
        both = e.select(F.col("u").alias("x"), F.col("w").alias("y")).unionByName(
            e.select(F.col("w").alias("x"), F.col("u").alias("y")))
        # Large star: every larger neighbour of x links to the minimum of x's closed neighbourhood.
        m = both.groupBy("x").agg(F.least(F.col("x"), F.min("y")).alias("m"))
        large = (both.filter(F.col("y") > F.col("x")).join(m, "x")
                 .select(F.least("y", "m").alias("u"), F.greatest("y", "m").alias("w"))
                 .filter(F.col("u") != F.col("w")).distinct())
        # Small star: x and its smaller neighbours all link to the minimum among them.
        m2 = large.groupBy(F.col("w").alias("x")).agg(F.min("u").alias("m"))
        small = (large.join(m2, large["w"] == m2["x"]).select(F.col("u").alias("y"), "m")
                 .unionByName(m2.select(F.col("x").alias("y"), "m"))
                 .select(F.least("y", "m").alias("u"), F.greatest("y", "m").alias("w"))
                 .filter(F.col("u") != F.col("w")).distinct())
        small = checkpointed(small)
        e = small
        # Converged when the edges form separate stars: every leaf (w) has one centre (u), and no centre is a
        # leaf. Each star's centre is then its component's smallest vertex.
        leaves = small.groupBy(F.col("w").alias("x")).agg(F.count(F.lit(1)).alias("centres"))
        centres = small.select(F.col("u").alias("x")).distinct().withColumn("is_centre", F.lit(True))
        if leaves.join(centres, "x", "left").filter("centres > 1 or is_centre").isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = e.groupBy(F.col("w").alias("_v")).agg(F.min("u").alias("_root"))
    out = vertices.select(F.col(vertex).alias("_v")).distinct().join(roots, "_v", "left")
    return out.select(F.col("_v").alias(vertex), F.coalesce("_root", "_v").alias("component"))


def station_clusters(vocab: DataFrame, pairs: DataFrame) -> DataFrame:
    """(spelling, cluster, size): cluster is the smallest spelling of the connected component."""
    comp = connected_components(vocab.select(F.col("spelling").alias("v")), pairs, "v", "a", "b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes, "component")
            .select(F.col("v").alias("spelling"), F.col("component").alias("cluster"), "size"))


def canonical_names(vocab: DataFrame, clusters: DataFrame) -> DataFrame:
    """(spelling, canonical): the cluster's most frequent spelling, ties to the smallest code point."""
    with_n = clusters.join(vocab.select("spelling", "n"), "spelling")
    best = (with_n.groupBy("cluster")
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("spelling").alias("s"))).alias("best"))
            .select("cluster", F.col("best.s").alias("canonical")))
    return clusters.join(best, "cluster").select("spelling", "canonical")


def value_dictionary(value_counts: DataFrame, canon: DataFrame) -> DataFrame:
    """(value, cleaned, valid, n, canonical): each value's canonical name, null for invalid spellings."""
    spelled = spelling_table(value_counts)
    c = canon.select(F.col("spelling").alias("cleaned"), "canonical")
    return (spelled.join(c, "cleaned", "left")
            .select("value", "cleaned", "valid", "n",
                    F.when(F.col("valid"), F.col("canonical")).alias("canonical")))


def canonicalize(df: DataFrame, dictionary: DataFrame, columns: list[str], dictionary_rows: int | None) -> DataFrame:
    """Rewrite each of ``columns`` to the dictionary's canonical value (null stays null, invalid -> null).

    The dictionary is broadcast when its proven row count allows, so a hot value never lands in one task.
    """
    out = df
    original = df.columns
    for i, c in enumerate(columns):
        d = dictionary.select(F.col("value").alias(f"_v{i}"), F.col("canonical").alias(f"_c{i}"))
        out = join_sized(out, d, out[c] == d[f"_v{i}"], "left", dictionary_rows)
    return out.select(*[F.col(f"_c{columns.index(c)}").alias(c) if c in columns else F.col(c) for c in original])


def merge_review(dictionary: DataFrame) -> DataFrame:
    """(canonical, variants, n_variants) for canonical names that absorbed more than one value.

    Invalid values form one group with a null canonical. Variants are sorted by code point.
    """
    return (dictionary.groupBy("canonical")
            .agg(F.sort_array(F.collect_list("value")).alias("variants"), F.count(F.lit(1)).alias("n_variants"))
            .filter(F.col("n_variants") > 1))


def cluster_summary(clusters: DataFrame, threshold: int, label_columns: int) -> DataFrame:
    """One row: clusters, clusters_with_merge, variants_merged, threshold, station_columns."""
    per = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return per.agg(
        F.count(F.lit(1)).alias("clusters"),
        F.count_if(F.col("size") > 1).alias("clusters_with_merge"),
        F.coalesce(F.sum(F.when(F.col("size") > 1, F.col("size") - 1)), F.lit(0)).cast("bigint").alias("variants_merged"),
    ).select("clusters", "clusters_with_merge", "variants_merged",
             F.lit(threshold).cast("int").alias("threshold"), F.lit(label_columns).cast("int").alias("station_columns"))


def counting_reviews(reviews: DataFrame) -> DataFrame:
    """(s, p, v, at): cleaned spelling and proposal, verdict and age of every review that counts.

    Verdicts are trimmed and lower-cased; only 'accept' and 'reject' count, repeated review rows count once, and reviews
    whose cleaned spelling or proposal is invalid are ignored. The review with the largest ``at`` is the latest.
    """
    return (reviews.dropDuplicates(["review_id"])
            .select(clean_spelling(F.col("spelling")).alias("s"), clean_spelling(F.col("proposed")).alias("p"),
                    F.lower(strip_whitespace(F.col("verdict"))).alias("v"), F.struct("reviewed_at", "review_id").alias("at"))
            .filter(F.col("v").isin("accept", "reject") & is_valid_spelling(F.col("s")) & is_valid_spelling(F.col("p"))))


def apply_reviews(canon: DataFrame, reviews: DataFrame) -> DataFrame:
    """Correct a (spelling, canonical) dictionary with the latest verdict that counts for each cleaned spelling.

    With P the canonical of the cleaned proposal (or the proposal itself when unknown): 'accept' sets the canonical to P;
    'reject' resets it to the spelling itself when it equals P. Accepted spellings absent from the dictionary are added.
    ``source`` tells 'review' from 'cluster'.
    """
    latest = (counting_reviews(reviews).groupBy("s")
              .agg(F.max_by(F.struct("v", "p"), "at").alias("d"))
              .select("s", F.col("d.v").alias("v"), F.col("d.p").alias("p")))
    pc = canon.select(F.col("spelling").alias("p"), F.col("canonical").alias("pc"))
    decided = latest.join(pc, "p", "left").select("s", "v", F.coalesce("pc", "p").alias("target"))
    cur = canon.select(F.col("spelling").alias("s"), F.col("canonical").alias("cur"))
    merged = cur.join(decided, "s", "full_outer")
    new = (F.when(F.col("v") == "accept", F.col("target"))
           .when((F.col("v") == "reject") & (F.col("cur") == F.col("target")), F.col("s"))
           .otherwise(F.col("cur")))
    return (merged.filter(F.col("cur").isNotNull() | (F.col("v") == "accept"))
            .select(F.col("s").alias("spelling"), new.alias("canonical"),
                    F.when(F.col("v").isNotNull(), "review").otherwise("cluster").alias("source")))
