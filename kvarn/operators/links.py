"""Chains of rows that each name the next one, such as members and who referred them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvarn.session import cut_lineage

TOP, MISSING, CYCLE = "top", "missing", "cycle"


def follow_links(df: DataFrame, key: str, link: str) -> DataFrame:
    """Where the ``link`` of each row leads, from row to row: ``key``, ``chain`` and ``ending``.

    ``chain`` lists the keys reached, nearest first, without the row's own.  It ends at a
    row whose link is null (``top``), before a link that is no row's key (``missing``), or before a key
    it has passed already, the starting one included (``cycle``).

    A chain is extended by the chain of its last member, so it doubles every round and the
    rounds grow with the logarithm of the longest one.  Chains that have ended are not joined
    again.  Keys must be unique; rows with a null key are left out.
    """
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(link).alias("_link"))
    known = rows.select(F.col("_key").alias("_known"))
    none = F.array().cast(rows.select(F.array("_key")).schema[0].dataType)
    ending = (F.when(F.col("_link").isNull(), TOP).when(F.col("_known").isNull(), MISSING)
              .when(F.col("_link") == F.col("_key"), CYCLE))
    chains = cut_lineage(rows.join(known, F.col("_link") == F.col("_known"), "left").select(
        "_key", F.when(ending.isNull(), F.array("_link")).otherwise(none).alias("_chain"), ending.alias("_ending")))
    ended = chains.where("_ending is not null")
    open_ = chains.where("_ending is null")
    while not open_.isEmpty():
        rest = ended.unionByName(open_).select(F.col("_key").alias("_last"), F.col("_chain").alias("_rest"), F.col("_ending").alias("_end"))
        longer = open_.join(rest, F.element_at("_chain", -1) == F.col("_last")).select(
            "_key", F.concat("_chain", "_rest").alias("_walk"), "_end")
        # once a walk repeats a key it only repeats keys, so the distinct ones are those before that
        once = F.array_distinct(F.array_remove("_walk", F.col("_key")))
        grown = cut_lineage(longer.select("_key", once.alias("_chain"), F.when(F.size(once) < F.size("_walk"), CYCLE).otherwise(F.col("_end")).alias("_ending")))
        ended, open_ = ended.unionByName(grown.where("_ending is not null")), grown.where("_ending is null")
    return ended.select(F.col("_key").alias(key), F.col("_chain").alias("chain"), F.col("_ending").alias("ending"))
