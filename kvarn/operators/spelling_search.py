"""Names closest to misspelt searches, by edit distance and without comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _piece(parts: int, length: Column, i: Column) -> tuple[Column, Column]:
    """Where piece ``i`` of a search of ``length`` characters begins, from 0, and where it ends."""
    edge = lambda k: F.floor(length * k / parts).cast("int")
    return edge(i), edge(i + 1)


def closest_names(searches: DataFrame, names: DataFrame, edits: int = 2, search: str = "search", name: str = "name") -> DataFrame:
    """``search``, ``name`` and ``distance`` for the names with the smallest edit distance to each search, if it is at most ``edits``.

    A search is cut into one piece more than there may be edits, so a near name holds
    one piece unchanged, moved by ``edits`` characters at most.  Every name offers the stretches
    that searches of about its length could have as pieces; what meets is compared in full.
    Repeated searches and names count once, and null ones are left out.  An empty search finds names of up
    to ``edits`` characters.  Ties are all returned.
    """
    parts = edits + 1
    numbers = lambda low, high: F.array(*map(F.lit, range(low, high + 1)))
    asked = searches.select(F.col(search).alias("search")).where("search is not null").distinct()
    held = names.select(F.col(name).alias("name")).where("name is not null").distinct()

    cut = asked.select("search", F.length("search").alias("size"), F.explode(numbers(0, edits)).alias("i"))
    start, end = _piece(parts, F.col("size"), F.col("i"))
    sought = cut.select("search", "size", "i", F.substring("search", start + 1, end - start).alias("piece"))

    sized = held.select("name", F.explode(F.transform(numbers(-edits, edits), lambda d: F.length("name") + d)).alias("size")).where("size >= 0")
    placed = sized.select("name", "size", F.explode(numbers(0, edits)).alias("i"))
    start, end = _piece(parts, F.col("size"), F.col("i"))
    moved = placed.select("name", "size", "i", start.alias("start"), (end - start).alias("width"), F.explode(numbers(-edits, edits)).alias("by"))
    inside = moved.where("start + by >= 0 and start + by + width <= length(name)")
    offered = inside.select("name", "size", "i", F.substring("name", F.col("start") + F.col("by") + 1, F.col("width")).alias("piece")).distinct()

    # A name offers dozens of stretches, which size estimates don't see: without the hint they would be broadcast.
    # What meets is compared where it meets, so only near pairs are shuffled.
    met = sought.join(offered.hint("merge"), ["size", "i", "piece"]).select("search", "name")
    near = met.withColumn("distance", F.levenshtein("search", "name", edits)).where("distance >= 0").distinct()
    best = F.min("distance").over(Window.partitionBy("search"))
    return near.withColumn("_best", best).where("distance = _best").drop("_best")
