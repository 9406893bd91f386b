"""Clusters of a weighted graph at every threshold, from one spanning forest.

A graph whose edges carry a level (a similarity score, the month in which an edge appeared) has other connected
components at each threshold. A spanning forest that prefers strong edges keeps all of them: two vertices are connected
by edges of at least some level exactly if the forest connects them by such edges. It has fewer edges than vertices, so
the components at all thresholds follow from one small graph instead of one search through all edges for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.operators.matching import connected_components
from tamis.runtime import checkpointed


def thinned(edges: DataFrame, level: str, src: str = "a", dst: str = "b", batch: int = 1 << 20) -> DataFrame:
    """(src, dst, level): edges that connect the same vertices at every threshold, but fewer than there are vertices in each partition.

    Similar names make dense clusters, with many more pairs than names. Each partition is read in batches of edges; of what it
    has read it keeps one link for each vertex, so that the search for components has little left to shuffle.
    """
    def linking(edges: pa.Table) -> pa.Table:
        """Fewer edges than vertices that connect the same vertices at each level, given as columns src, dst and level."""
        src, dst, level = edges.columns
        names = pa.chunked_array([*src.chunks, *dst.chunks]).combine_chunks().dictionary_encode()
        ends, levels = names.indices.to_numpy().reshape(2, -1), level.to_numpy()
        vertices = np.arange(len(names.dictionary))
        root, found = vertices.copy(), [np.zeros((3, 0), "int64")]
        for at in np.unique(levels)[::-1]:
            before = root
            root = root.copy()
            x, y = root[ends[:, levels == at]]
            while (x != y).any():
                x, y = np.minimum(x, y)[x != y], np.maximum(x, y)[x != y]
                np.minimum.at(root, y, x)
                while (root != root[root]).any():
                    root = root[root]
                x, y = root[x], root[y]
            joined = np.flatnonzero((before == vertices) & (root != vertices))
            found.append(np.stack([joined, root[joined], np.full(len(joined), at)]))
        x, y, at = np.concatenate(found, axis=1)
        return pa.table([names.dictionary.take(pa.array(x)), names.dictionary.take(pa.array(y)), pa.array(at).cast(level.type)], edges.column_names)

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, waiting = [], []
        for part in batches:
            waiting.append(pa.Table.from_batches([part]))
            if sum(map(len, waiting)) >= batch + sum(map(len, kept)):
                kept, waiting = [linking(pa.concat_tables(kept + waiting))], []
        if kept or waiting:
            yield from linking(pa.concat_tables(kept + waiting)).to_batches()

    few = edges.select(src, dst, level)
    return few.mapInArrow(thin, few.schema)


def maximum_spanning_forest(edges: DataFrame, level: str, src: str = "a", dst: str = "b") -> DataFrame:
    """(src, dst, level): a subset of the edges without cycles that connects what they connect, strongest first.

    In each round every component takes its strongest edge to another one (Boruvka), which at least halves the number of
    components that still have such edges. Ties go to the larger pair of names, so reruns agree.
    """
    end_a, end_b = F.least(src, dst), F.greatest(src, dst)
    left = checkpointed(edges.select(F.struct(F.col(level).alias("level"), end_a.alias("a"), end_b.alias("b")).alias("edge"),
                                     end_a.alias("ca"), end_b.alias("cb")).filter("ca <> cb"))
    forest = None
    while not left.isEmpty():
        strongest = (left.select("edge", F.explode(F.array("ca", "cb")).alias("c"), "ca", "cb").groupBy("c")
                     .agg(F.max(F.struct("edge", "ca", "cb")).alias("best")).select("best.*").distinct())
        chosen = checkpointed(strongest)
        forest = chosen.select("edge") if forest is None else forest.unionByName(chosen.select("edge"))
        ends = chosen.select(F.explode(F.array("ca", "cb")).alias("v"))
        merged = connected_components(ends, chosen, "v", "ca", "cb")
        # Every component with an edge left has chosen one, so each end is found.
        left = checkpointed(left.join(merged.select(F.col("v").alias("ca"), F.col("component").alias("na")), "ca")
                            .join(merged.select(F.col("v").alias("cb"), F.col("component").alias("nb")), "cb")
                            .filter("na <> nb").groupBy("na", "nb").agg(F.max("edge").alias("edge"))
                            .select("edge", F.col("na").alias("ca"), F.col("nb").alias("cb")))
    found = left.select("edge") if forest is None else forest
    return found.select(F.col("edge.a").alias(src), F.col("edge.b").alias(dst), F.col("edge.level").alias(level))


def components_by_threshold(forest: DataFrame, thresholds: Column, src: str = "a", dst: str = "b") -> DataFrame:
    """(threshold, vertex, component) for every vertex that has an edge at the threshold; others are alone.

    ``thresholds`` is an array over ``forest`` of the thresholds at which an edge counts. ``component`` is the smallest
    vertex. All thresholds are searched at once, as separate parts of one graph.
    """
    edges = forest.select(F.explode(thresholds).alias("t"), F.col(src).alias("_a"), F.col(dst).alias("_b"))
    edges = checkpointed(edges.select(F.struct("t", F.col("_a").alias("v")).alias("a"), F.struct("t", F.col("_b").alias("v")).alias("b")))
    found = connected_components(edges.select(F.explode(F.array("a", "b")).alias("v")), edges)
    return found.select(F.col("v.t").alias("threshold"), F.col("v.v").alias("vertex"), F.col("component.v").alias("component"))
