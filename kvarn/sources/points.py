"""Point readers for plain text: comma-separated lines and free text holding '(x, y)' pairs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional decimal point, optional exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A coordinate pair '(x, y)': signed numbers with digits and an optional decimal point.
PAIR = r"\(([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)), *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)"


@dataclass
class PointScan:
    points: DataFrame
    rejects: DataFrame


def parse_point_lines(lines: DataFrame, col: str = "value") -> PointScan:
    """Keep lines with exactly 2 or 3 comma-separated numeric fields: x, y and an optional label."""
    parts = F.split(F.col(col), ",", -1)
    n = F.size(parts)
    numeric = F.forall(parts, lambda p: p.rlike(f"^{NUMBER}$"))
    ok = ((n == 2) | (n == 3)) & numeric
    label_ok = (n == 2) | F.try_element_at(parts, F.lit(3)).rlike("^[+-]?[0-9]+$")
    tagged = lines.withColumn("_ok", F.coalesce(ok & label_ok, F.lit(False)))
    points = tagged.filter("_ok").select(
        F.element_at(parts, 1).cast("double").alias("x"),
        F.element_at(parts, 2).cast("double").alias("y"),
        F.when(n == 3, F.element_at(parts, 3).cast("int")).alias("label"),
    )
    return PointScan(points, tagged.filter(~F.col("_ok")).select(F.col(col).alias("line")))


def read_points(spark: SparkSession, path: str, rejects_path: str | None = None) -> DataFrame:
    """Read headerless point lines from ``path``; dropped lines go to ``rejects_path`` as text."""
    scan = parse_point_lines(spark.read.text(path))
    if rejects_path:
        scan.rejects.write.mode("overwrite").text(rejects_path)
    return scan.points


def extract_pairs(lines: DataFrame, col: str = "value") -> DataFrame:
    """The first '(x, y)' pair of every line holding one; other lines give nothing."""
    has = F.col(col).rlike(PAIR)
    return lines.filter(has).select(
        F.regexp_extract(F.col(col), PAIR, 1).cast("double").alias("x"),
        F.regexp_extract(F.col(col), PAIR, 2).cast("double").alias("y"),
    )
