"""Needs covered from surpluses by lining up their running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cover_needs(balances: DataFrame, group: str, place: str, quantity: str = "quantity") -> DataFrame:
    """Moves that cover the negative ``quantity`` of places with the positive one of others in the same ``group``.

    Units needed and units left over are each numbered in order of ``place``, and unit k of one
    side covers unit k of the other.  No unit becomes a row: a place's units are an interval of
    its side's running total, and between two neighbouring ends of intervals everything goes from one
    place to one other.  What one side lacks stays open.  Each place has one row per group, and a
    group has no more rows than there are places.  Output: group, source, target, quantity.
    """
    needs = F.col(quantity) < 0
    side = Window.partitionBy(group, "_needs").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    ends = balances.where(F.col(quantity) != 0).select(group, place, needs.alias("_needs"), F.abs(quantity).cast("long").alias("_units")).withColumn(
        "_end", F.sum("_units").over(side))
    line = Window.partitionBy(group).orderBy("_end")
    # equal ends are peers, so both rows see both places, and the second one adds no units
    ahead = line.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    moves = ends.select(
        group, F.first(F.when(~F.col("_needs"), F.col(place)), ignorenulls=True).over(ahead).alias("source"),
        F.first(F.when(F.col("_needs"), F.col(place)), ignorenulls=True).over(ahead).alias("target"),
        (F.col("_end") - F.coalesce(F.lag("_end").over(line), F.lit(0))).alias("quantity"))
    return moves.where("source is not null and target is not null and quantity > 0")
