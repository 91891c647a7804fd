"""Idempotent per-batch outputs for streaming queries.

``foreachBatch`` sinks write each micro-batch to its own partition
``_batch=<id>`` with dynamic partition overwrite.  A batch replayed after a
failure rewrites exactly its own partition, so the table never double counts;
the current value of a key is its row in the highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvarn.operators.relational import first_per_key


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn("_batch", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_batch").parquet(path))


def latest(table: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its highest batch."""
    return first_per_key(table, keys, [F.col("_batch").desc()]).drop("_batch")
