"""Things bought by the same people: exact counts of common buyers for every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvarn.session import cut_lineage

#: Items of one buyer that meet as many others of theirs in a task's group; who bought more has several groups.
BLOCK_ITEMS = 500


def common_buyers(bought: DataFrame, buyer: str, item: str, block: int = BLOCK_ITEMS) -> DataFrame:
    """``item``, ``other`` and ``n``, how many buyers two items share, in both directions; only pairs that share one.

    ``bought`` may repeat rows.  A buyer's items are dealt into blocks, and each pair
    of blocks is a group of its own, so one who bought a large part of the catalogue is spread over
    many tasks.  Each pair is made once, and pairs of best-sellers are
    counted where they are made, before anything is shuffled.
    """
    once = cut_lineage(bought.select(F.col(buyer).alias("_b"), F.col(item).alias("_i")).dropna().distinct())
    blocks = once.groupBy("_b").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_n"))
    dealt = once.join(blocks, "_b").withColumn("_own", F.pmod(F.xxhash64("_i"), F.col("_n")).cast("int"))
    met = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    one = dealt.select("_b", F.col("_own").alias("_x"), met.alias("_y"), F.col("_i").alias("_one"))
    other = dealt.select("_b", met.alias("_x"), F.col("_own").alias("_y"), F.col("_i").alias("_other"))
    pairs = one.join(other, ["_b", "_x", "_y"]).where("_one < _other").groupBy("_one", "_other").agg(F.count(F.lit(1)).alias("n"))
    both = F.array(F.struct(F.col("_one").alias("a"), F.col("_other").alias("b")), F.struct(F.col("_other").alias("a"), F.col("_one").alias("b")))
    return pairs.select(F.explode(both).alias("_p"), "n").select(F.col("_p.a").alias(item), F.col("_p.b").alias("other"), "n")
