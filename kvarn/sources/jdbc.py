"""Relational database tables read in parallel key ranges over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, column: str, partitions: int = 4,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` range partitions of ``column`` between its minimum and maximum.

    The bounds come from one small aggregate query pushed to the database; every
    row is read exactly once (the first and last ranges are open-ended).
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=partitions, properties=props)
