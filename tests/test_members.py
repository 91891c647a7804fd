"""Member-register rules on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from kvarn.functions.identity import birth_year, gender_class, number_digits
from kvarn.operators.maintenance import delete_where
from kvarn.plans.members import unique_usernames


def test_personal_number_rules(spark):
    # made-up personal numbers, not real people
    df = spark.createDataFrame([("260101-0010",), ("270101-0020",), ("19650101-0030",), ("okänt",), (None,), ("1",),
                                ("19650101-00x0 ",)], "p string")
    out = df.select(gender_class(F.col("p")).alias("g"), birth_year(F.col("p"), dt.date(2026, 1, 1)).alias("y"),
                    number_digits(F.col("p")).alias("d")).collect()
    assert [(r["g"], r["y"]) for r in out[:3]] == [("Male", 2026), ("Female", 1927), ("Male", 1965)]
    assert [r["d"] for r in out[:3]] == [2601010010, 2701010020, 196501010030]
    assert out[3]["g"] is None and out[3]["y"] is None and out[3]["d"] is None
    assert out[4]["g"] is None and out[4]["y"] is None
    assert out[5]["g"] is None
    assert out[6]["g"] is None and out[6]["y"] == 1965


def test_username_suffix_flags_collisions(spark):
    df = spark.createDataFrame([(1, "ann"), (2, "ann"), (3, "ann2")], "member_id long, username string")
    out = {r["member_id"]: (r["new_username"], r["collision"]) for r in unique_usernames(df).collect()}
    assert out == {1: ("ann", False), 2: ("ann2", True), 3: ("ann2", True)}


def test_delete_keeps_unknown(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, p boolean")
    assert [r["id"] for r in delete_where(df, F.col("p")).orderBy("id").collect()] == [2, 3]


def test_number_within_matches_row_number(spark):
    from pyspark.sql import Window

    from kvarn.operators.relational import number_within, project

    # made-up rows: one hot group and a few small ones, with null group values
    rows = [(i, "hot" if i % 3 else (None if i % 7 == 0 else f"g{i % 5}")) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, g string")
    got = {r["id"]: r["n"] for r in number_within(df, ["g"], [F.col("id").asc()], "n").collect()}
    want = {r["id"]: r["n"] for r in df.withColumn(
        "n", F.row_number().over(Window.partitionBy("g").orderBy("id"))).collect()}
    assert got == want
    renamed = project(spark.createDataFrame([(1, 2)], "`Grad.Rate` int, `Rum å` int"), {"Grad.Rate": "grad", "Rum å": "rum"})
    assert renamed.columns == ["grad", "rum"]
