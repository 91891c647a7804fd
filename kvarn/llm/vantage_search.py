"""Nearest vectors by cosine, from one vantage-point tree per shard.

On unit vectors the Euclidean distance is a metric that orders like the cosine.  A
tree node holds a vantage point and splits the rest at the median distance to it.
The triangle inequality tells how near a branch can come to a query; ``relax``
multiplies that bound, so factors above one skip more and may miss neighbours,
and factor one is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
LEAF_ROWS = 256
#: Scores closer than this are compared again by the exact measure.
ROUNDING = 1e-9
#: Distances are roots, which turn a rounding error of a score into a much larger one.
SLACK = 1e-7


class VantageTree:
    """A shard's vectors, reordered so that every leaf is one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.norms = np.sqrt((vectors * vectors).sum(1))
        self.unit = vectors / self.norms[:, None]
        self.ids, self.vectors = ids, vectors
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        apart = np.sqrt(np.maximum(2 - 2 * (self.unit[rows] @ self.unit[rows[0]]), 0))
        radius = float(np.median(apart))
        near = apart < radius
        if near.all() or not near.any():
            return rows
        return self.unit[rows[0]], radius, self._split(rows[near]), self._split(rows[~near])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, ...]:
        """Query row, vector row and exact score of at least the ``k`` nearest of each query, never itself."""
        norms = np.sqrt((queries * queries).sum(1))
        unit = queries / norms[:, None]
        best = np.full((len(queries), k), -2.0)
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                score = unit[asked] @ self.unit[node].T
                score[query_ids[asked][:, None] == self.ids[node]] = -3.0
                both = np.concatenate([best[asked], score], axis=1)
                best[asked] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
                at = np.nonzero(score >= np.maximum(best[asked].min(1), -1.5)[:, None] - ROUNDING)
                found.append((asked[at[0]], node[at[1]]))
                return
            point, radius, near, far = node
            apart = np.sqrt(np.maximum(2 - 2 * (unit[asked] @ point), 0))
            inside = apart < radius
            visit(near, asked[inside])
            visit(far, asked[~inside])
            reach = np.sqrt(2 - 2 * np.clip(best[asked].min(1), -1, 1)) + SLACK
            open_ = relax * np.abs(apart - radius) <= reach
            visit(far, asked[inside & open_])
            visit(near, asked[~inside & open_])

        visit(self.root, np.arange(len(queries)))
        query, row = (np.concatenate(x) for x in zip(*found))
        near = np.einsum("ij,ij->i", unit[query], self.unit[row]) >= best[query].min(1) - ROUNDING
        query, row = query[near], row[near]
        # summed row by row, so equal vectors get equal scores wherever they lie
        return query, row, (queries[query] * self.vectors[row]).sum(1) / (norms[query] * self.norms[row])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: components, none of them null or non-finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, relax: float = 1.0, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` vectors nearest to each query, its own row left out.

    Vectors are dealt into shards of about ``SHARD_ROWS``; the queries go to every
    shard and stream through its tree in batches.  Of equal vectors only the
    ``k + 1`` smallest ids can be in a result, so a vector that fills a third of
    the table costs no more than others.  Ties go to the smaller id.  Only vectors
    of equal dimension are compared; ``usable`` says which take part.
    """
    read = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(
        usable(F.col("v")) & F.col("id").isNotNull())
    copies = Window.partitionBy("v").orderBy("id")
    held = read(vectors).withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    placed = held.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "id", "v")
    asked = read(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("asks"), "id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted: a shard's vectors of one dimension, then the queries put to them."""
        shard, ids, rows, tree = None, [], [], None
        for batch in batches:
            part = np.stack([batch.column(i).to_numpy() for i in (0, 1, 2)], 1)
            edges = [0, *(np.flatnonzero(np.any(np.diff(part, axis=0), axis=1)) + 1).tolist(), len(part)]
            for a, b in zip(edges, edges[1:]):
                if b == a:
                    continue
                if shard != tuple(part[a, :2]):
                    shard, ids, rows, tree = tuple(part[a, :2]), [], [], None
                some = batch.slice(a, b - a)
                own = some.column(3).to_numpy()
                values = some.column(4).flatten().to_numpy().reshape(len(own), -1)
                if not part[a, 2]:
                    ids.append(own)
                    rows.append(values)
                elif ids:
                    tree = tree or VantageTree(np.concatenate(ids), np.concatenate(rows))
                    for at in range(0, len(own), 1024):
                        query, row, score = tree.search(own[at:at + 1024], values[at:at + 1024], k, relax)
                        yield pa.record_batch([pa.array(own[at:][query]), pa.array(tree.ids[row]), pa.array(score)],
                                              ["query_id", "vec_id", "score"])

    together = placed.unionByName(asked).select("shard", F.size("v").alias("dimension"), "asks", "id", "v")
    sorted_ = together.repartition(shards, "shard").sortWithinPartitions("shard", "dimension", "asks", "id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return sorted_.mapInArrow(search, "query_id long, vec_id long, score double").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
