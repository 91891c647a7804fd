"""Writers: materialised tables, named views and fixed-format text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` (drop, then select-into) and read it back.

    The write cuts the lineage: later jobs start from the stored files.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def read_if_exists(spark, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    there = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
    return spark.read.parquet(path) if there else None


def register(df: DataFrame, name: str) -> DataFrame:
    """Expose a report to SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df


def fixed_decimals(col: Column, places: int) -> Column:
    """Half-away-from-zero rounding of the shortest decimal text of a double, as text.

    Going through the shortest round-trip text (what ``str(x)`` prints) instead of
    the binary value makes 0.25 give 0.3 at one place.  Zero prints without sign.
    """
    shortest = col.cast("string").try_cast("decimal(38,18)")
    # decimal rounding is half-up (away from zero) and a decimal zero has no sign
    return F.round(shortest, places).cast(f"decimal(38,{places})").cast("string")


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one text line per row of the single string column, and read it back."""
    lines.write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path).withColumnRenamed("value", "line")
