"""Groups of similar rows around moving centres, from a given first grouping."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvarn.session import cut_lineage


@dataclass
class _Batch:
    """Some items: their ids, stored groups (from 0) and squared lengths, and all entries of their vectors one after the other."""

    ids: pa.Array
    stored: np.ndarray
    square: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_Batch]:
        for b in batches:
            if b.num_rows:
                places, weights = b.column("places"), b.column("weights")
                yield cls(b.column("id"), b.column("group").to_numpy() - 1, b.column("square").to_numpy(), places.value_lengths().to_numpy(),
                          places.flatten().to_numpy(), weights.flatten().to_numpy())

    def squares(self, centres: np.ndarray) -> np.ndarray:
        """The squared distance of each item to each column of ``centres``; a group without a centre is infinitely far."""
        item = np.repeat(np.arange(len(self.sizes)), self.sizes)
        products = np.empty((len(self.sizes), centres.shape[1]))
        for group, centre in enumerate(np.ascontiguousarray(centres.T)):
            products[:, group] = np.bincount(item, self.weights * centre[self.places], len(self.sizes))
        apart = np.maximum(self.square[:, None] - 2 * products + (centres ** 2).sum(axis=0), 0.0)
        return np.where(np.isnan(apart), np.inf, apart)

    def nearest(self, squares: np.ndarray) -> np.ndarray:
        """The column of each item's nearest centre.  Items as near to their stored group stay there."""
        return np.where(_own(squares, self.stored) <= squares.min(axis=1), self.stored, squares.argmin(axis=1))

    def placed(self, centres: np.ndarray | None) -> np.ndarray:
        """The group of each item at these centres, or the stored one."""
        return self.stored if centres is None else self.nearest(self.squares(centres))


def _own(squares: np.ndarray, group: np.ndarray) -> np.ndarray:
    return squares[np.arange(len(group)), group]


def _sums(rows: DataFrame, before: np.ndarray | None, centres: np.ndarray | None, shape: tuple[int, int], tolerance: float) -> tuple[np.ndarray, np.ndarray, bool]:
    """The sum of each group's vectors and its size, once every item is at the nearest of ``centres``.

    Also tells if an item, in the group that the centres ``before`` gave it, is nearer to another centre by more than ``tolerance``.
    A task adds up its own items, so only sums are shuffled.
    """
    features, groups = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # two more lines: sizes, and how many items are to move
        total = np.zeros((features + 2, groups))
        for batch in _Batch.read(batches):
            new = batch.stored
            if centres is not None:
                squares, old = batch.squares(centres), batch.placed(before)
                new = batch.nearest(squares)
                gain = np.sqrt(_own(squares, old)) - np.sqrt(squares.min(axis=1))
                total[features + 1] += np.bincount(old[gain > tolerance], minlength=groups)
            total[features] += np.bincount(new, minlength=groups)
            cell = batch.places.astype(np.int64) * groups + np.repeat(new, batch.sizes)
            total[:features] += np.bincount(cell, batch.weights, features * groups).reshape(features, groups)
        place, group = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(group), pa.array(total[place, group])], ["place", "group", "total"])

    total = np.zeros((features + 2, groups))
    # as many rows as the centres have numbers
    for place, group, value in rows.mapInArrow(add, "place long, group long, total double").groupBy("place", "group").agg(F.sum("total")).collect():
        total[place, group] = value
    return total[:features], total[features], bool(total[features + 1].any())


def _place(rows: DataFrame, before: np.ndarray | None, centres: np.ndarray) -> DataFrame:
    """``id``, the ``group`` that the centres ``before`` gave it, and ``apart``, the squared distance to that group's centre now."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _Batch.read(batches):
            group = batch.placed(before)
            yield pa.RecordBatch.from_arrays([batch.ids, pa.array((group + 1).astype(np.int32)), pa.array(_own(batch.squares(centres), group))], ["id", "group", "apart"])

    return rows.mapInArrow(place, f"id {rows.schema['id'].dataType.simpleString()}, group int, apart double")


def _fill(placed: DataFrame, groups: int) -> DataFrame:
    """``id`` and ``group`` of ``placed`` (with ``apart``), where each group left empty gets one of the rows farthest from their centres.

    One row of every group stays where it is, so no group is emptied to fill another.
    """
    # a row for each group, not for each item
    stay = placed.groupBy("group").agg(F.min("id").alias("id")).collect()
    empty = sorted(set(range(1, groups + 1)) - {r.group for r in stay})
    if not empty:
        return placed.select("id", "group")
    free = placed.join(placed.groupBy("group").agg(F.min("id").alias("id")), ["group", "id"], "left_anti")
    far = free.orderBy(F.col("apart").desc(), "id").limit(len(empty)).collect()
    moves = placed.sparkSession.createDataFrame([(r.id, g) for r, g in zip(far, empty)], f"id {placed.schema['id'].dataType.simpleString()}, to int")
    return placed.join(F.broadcast(moves), "id", "left").select("id", F.coalesce("to", "group").alias("group"))


def group_by_centres(vectors: DataFrame, start: DataFrame, groups: int, tolerance: float = 0.0005) -> DataFrame:
    """``id``, ``group`` and ``distance`` to the group's centre, the mean of its vectors.

    ``vectors`` has the columns ``id``, ``feature`` and ``weight`` (not negative); ``start`` gives each
    ``id`` a group from 1 to ``groups``.  Every round moves each item to the nearest centre, which
    never raises the sum of squared distances, until no item is nearer to another centre by more
    than ``tolerance``.  Every group keeps an item as long as there are that many.  Items that ``start`` lacks are left out.

    A round is one pass over the stored vectors.  The centres, a number for each feature and group, are held in memory.
    """
    spark = vectors.sparkSession
    names = [r.feature for r in vectors.select("feature").distinct().collect()]
    numbered = spark.createDataFrame(list(enumerate(names)), f"place int, feature {vectors.schema['feature'].dataType.simpleString()}")
    packed = cut_lineage(vectors.join(F.broadcast(numbered), "feature").groupBy("id").agg(
        F.collect_list(F.struct("place", F.col("weight").cast("double").alias("weight"))).alias("vector"), F.sum(F.col("weight") * F.col("weight")).cast("double").alias("square")
    ).select("id", "square", F.col("vector.place").alias("places"), F.col("vector.weight").alias("weights")))
    placed = cut_lineage(start.select("id", F.col("group").cast("int").alias("group"), F.lit(0.0).alias("apart")).join(packed.select("id"), "id"))
    shape = len(names), groups
    while True:
        # every task sends sums for all groups, so there are no more tasks than cores
        rows = cut_lineage(packed.join(_fill(placed, groups), "id").coalesce(spark.sparkContext.defaultParallelism))
        before, centres = None, None
        sums, sizes, _ = _sums(rows, None, None, shape, tolerance)
        while True:
            used = sizes > 0
            before, centres = centres, np.divide(sums, sizes, out=np.full(shape, np.nan), where=used)
            sums, sizes, restless = _sums(rows, before, centres, shape, tolerance)
            if not restless:
                return _place(rows, before, centres).select("id", "group", F.sqrt("apart").alias("distance"))
            if (used & (sizes == 0)).any():
                break
        # a group was left by all its items
        placed = cut_lineage(_place(rows, centres, centres))
