"""Results that must not depend on table size, on exchange reuse, on earlier runs or on folder names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kvarn.operators.maintenance import merge_loads
from kvarn.operators.relational import number_within, running_total, with_position
from kvarn.plans import bookstore
from kvarn.session import folder_key, work_path


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_of_many_wide_rows(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(150_000).select(F.xxhash64("id").alias("k"), F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
        placed = with_position(rows, [F.col("k"), F.col("id")], partitions=16)
        seen = placed.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
        assert tuple(seen) == (150_000, 0, 149_999)
        # neighbours in position are neighbours in order
        one, next_ = placed.select("position", "k"), placed.select((F.col("position") - 1).alias("position"), F.col("k").alias("k2"))
        assert one.join(next_, "position").where("k > k2").isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_numbers_within_a_hot_group(spark):
    rows = spark.range(120_000).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("g"), F.lit("x").alias("more"))
    hot = number_within(rows, ["g"], [F.col("id")]).where("g = 'hot'")
    assert hot.where("rank != id / 3 + 1").isEmpty() and hot.count() == 40_000


def test_running_total_of_many_rows(spark):
    rows = spark.range(100_000).select(F.col("id").alias("v"), F.lit(2).cast("long").alias("w"), F.lit("x").alias("more"))
    assert running_total(rows, "v", "w").where("cum != 2 * (v + 1)").isEmpty()


def orders(spark, *rows):
    return spark.createDataFrame([(n, who, dt.datetime(2026, 1, day, hour)) for n, who, day, hour in rows], "order_no long, who string, loaded_at timestamp_ntz")


def merged(df, path, **more):
    return sorted((r.order_no, r.who) for r in merge_loads(df, F.to_date("loaded_at"), "order_no", "loaded_at", path, **more).collect())


def test_later_rows_of_a_known_load(spark):
    path = work_path(spark, "test-loads", dt.datetime.now().isoformat().replace(":", "-"))
    first = orders(spark, (1, "a", 1, 1), (2, "b", 2, 1))
    assert merged(first, path, loads_per_commit=1) == [(1, "a"), (2, "b")]
    more = first.union(orders(spark, (3, "c", 1, 5), (1, "d", 3, 1)))
    assert merged(more, path) == [(1, "d"), (2, "b"), (3, "c")]
    assert merged(more, path) == [(1, "d"), (2, "b"), (3, "c")]


def test_a_stop_between_two_loads(spark, monkeypatch):
    path = work_path(spark, "test-loads", dt.datetime.now().isoformat().replace(":", "-"))
    rows = orders(spark, (1, "a", 1, 1), (1, "b", 2, 1), (2, "c", 3, 1))
    merged(rows.where("loaded_at < '2026-01-02'"), path)
    # a version that was written but never entered in the ledger doesn't count
    orders(spark, (9, "lost", 1, 1)).write.parquet(f"{path}/merged/2")
    assert merged(rows, path, loads_per_commit=1) == [(1, "b"), (2, "c")]


def test_folders_of_one_name_have_their_own_state():
    assert folder_key("/one/data") != folder_key("/two/data") and folder_key("/one/data/") == folder_key("/one/data")


def test_earlier_transfer_results_stay_readable(spark, sf):
    status = bookstore.stock_transfer_status(spark, sf)
    count = bookstore.stock_after_transfers(spark, sf).count()
    assert count > 0 and status.count() > 0


def test_clean_tables_have_the_columns_of_their_source(spark, sf):
    broken = bookstore.bookstore_load_validate(spark, sf)
    base = work_path(spark, "validated", folder_key(sf))
    source = spark.read.parquet(f"{sf}/stock_levels.parquet")
    clean, bad = spark.read.parquet(f"{base}/clean/stock_levels"), spark.read.parquet(f"{base}/quarantine/stock_levels")
    assert clean.columns == source.columns and clean.count() + bad.count() == source.count()
    assert broken.count() > 0
