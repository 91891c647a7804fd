"""Fixed-decimal text lines against Python's shortest repr with half-up rounding."""

from decimal import ROUND_HALF_UP, Decimal

from kvarn.plans import analysis
from kvarn.sources.tables import Tables
from tests.conftest import data_dir


def fixed(x: float, places: int) -> str:
    d = Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    text = f"{d:f}"
    return text[1:] if text.startswith("-") and d == 0 else text


def test_labelled_lines_match_python(spark):
    folder = data_dir("sf0.1")
    got = sorted(r["line"] for r in analysis.labelled_points_sink(spark, folder).collect())
    want = []
    for v in Tables(spark, folder).embeddings.select("embedding").collect():
        e = v["embedding"]
        if e is None or len(e) < 2 or e[0] is None or e[1] is None:
            continue
        x, y = float(e[0]), float(e[1])
        want.append(f"({fixed(x, 2)},{fixed(y, 1)}), {1 if y + x > 0 else 0}")
    assert got == sorted(want)


def test_half_up_on_shortest_text(spark):
    from pyspark.sql import functions as F

    from kvarn.sources.sinks import fixed_decimals

    df = spark.createDataFrame([(0.25,), (-0.25,), (0.04,), (-0.04,), (2.675,)], "v double")
    out = [r[0] for r in df.select(fixed_decimals(F.col("v"), 1)).collect()]
    assert out == ["0.3", "-0.3", "0.0", "0.0", "2.7"]
