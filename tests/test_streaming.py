"""Streaming jobs fed file by file over two runs (a stop and a restart) equal the batch jobs."""

import os
import random
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kvarn.operators.maintenance import apply_transfers
from kvarn.operators.recommend import rating_stats
from kvarn.plans.bookstore import sales_report
from kvarn.sources.tables import SCHEMAS, Tables
from kvarn.streaming import jobs


def _write(frame, folder, name, schema_name):
    os.makedirs(folder, exist_ok=True)
    from pyspark.sql.pandas.types import to_arrow_schema

    table = pa.Table.from_pandas(frame, schema=to_arrow_schema(SCHEMAS[schema_name]), preserve_index=False)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sales_stream_resumes_without_double_counting(spark, sf):
    t = Tables(spark, sf)
    rows = t.order_rows.toPandas().sample(frac=1.0, random_state=3)
    orders = t.book_orders.toPandas().sort_values("order_no")
    base = tempfile.mkdtemp(prefix="kvarn-stream-test-")
    rows_dir, orders_dir, work = f"{base}/rows", f"{base}/orders", f"{base}/work"
    # first run: half of the order rows and the first third of the orders
    _write(rows.iloc[: len(rows) // 2], rows_dir, "r1", "order_rows")
    _write(orders.iloc[: len(orders) // 3], orders_dir, "o1", "book_orders")
    jobs.store_sales_stream(spark, t.shops, orders_dir, rows_dir, work).collect()
    # second run after a stop: the rest, plus rows that repeat earlier ones and orders arriving late
    _write(rows.iloc[len(rows) // 2:], rows_dir, "r2", "order_rows")
    _write(rows.iloc[:100], rows_dir, "r3", "order_rows")
    _write(orders.iloc[len(orders) // 3:], orders_dir, "o2", "book_orders")
    _write(orders.iloc[:50], orders_dir, "o3", "book_orders")
    got = jobs.store_sales_stream(spark, t.shops, orders_dir, rows_dir, work)
    _same(got, sales_report(t.shops, t.book_orders, t.order_rows))


def test_rating_stream_keeps_late_and_repeated_rows(spark, sf):
    t = Tables(spark, sf)
    ratings = t.movie_ratings.toPandas()
    base = tempfile.mkdtemp(prefix="kvarn-stream-test-")
    src, work = f"{base}/ratings", f"{base}/work"
    late = ratings.sort_values("rated_at")
    _write(late.iloc[len(late) // 2:], src, "a", "movie_ratings")
    jobs.rating_stats_stream(spark, src, work).collect()
    _write(late.iloc[: len(late) // 2], src, "b", "movie_ratings")
    _write(late.iloc[:500], src, "c", "movie_ratings")
    got = jobs.rating_stats_stream(spark, src, work).withColumn("mean_rating", F.round("mean_rating", 9))
    want = rating_stats(t.movie_ratings).select(
        "movie_id", F.round("mean_rating", 9).alias("mean_rating"), "rating_count")
    _same(got, want)


def test_transfer_stream_applies_each_request_once_in_id_order(spark, sf):
    t = Tables(spark, sf)
    reqs = t.transfer_requests.toPandas().sort_values("request_id")
    base = tempfile.mkdtemp(prefix="kvarn-stream-test-")
    src, work = f"{base}/requests", f"{base}/work"
    n = len(reqs)
    # the middle third arrives last, after later request ids were applied
    _write(reqs.iloc[: n // 3], src, "a", "transfer_requests")
    _write(reqs.iloc[2 * n // 3:], src, "b", "transfer_requests")
    jobs.transfer_stream_apply(spark, t.stock_levels, t.shops, src, work)
    _write(reqs.iloc[n // 3: 2 * n // 3], src, "c", "transfer_requests")
    _write(reqs.iloc[:20], src, "d", "transfer_requests")
    statuses, stock = jobs.transfer_stream_apply(spark, t.stock_levels, t.shops, src, work)
    batch = apply_transfers(t.stock_levels, t.transfer_requests, t.shops)
    _same(statuses, batch.statuses)
    _same(stock.select("shop_id", "isbn", "quantity"), batch.stock)


def test_late_transfers_fold_only_their_books_again(spark, monkeypatch):
    pick = random.Random(5)
    books = ["a", "b", "c", "d", None]
    stock = spark.createDataFrame([(s, b, pick.choice([0, 3, 9, None])) for s in (1, 2, 3) for b in books[:4]], "shop_id int, isbn string, quantity int")
    shops = spark.createDataFrame([(1,), (2,), (3,)], "shop_id int")
    ask = lambda i, b: (i, datetime(2025, 1, 1), pick.randint(1, 3), pick.choice([1, 2, 3, 8]), b, pick.choice([1, 2, 4, 0, None]))
    # the second run brings earlier requests for book a only, later ones for book b, and a repeated row
    runs = [[ask(i, books[i % 5]) for i in range(20, 60)], [ask(i, "a") for i in range(10)] + [ask(i, "b") for i in range(60, 70)]]
    runs[1].append(runs[0][3])
    base = tempfile.mkdtemp(prefix="kvarn-stream-test-")
    folded = []

    def spied(start, requests, known):
        folded.append({(r.isbn, r.request_id) for r in requests.collect()})
        return apply_transfers(start, requests, known)

    monkeypatch.setattr(jobs, "apply_transfers", spied)
    table = lambda rows: spark.createDataFrame(rows, SCHEMAS["transfer_requests"])
    for rows in runs:
        table(rows).coalesce(1).write.mode("append").parquet(f"{base}/requests")
        statuses, left = jobs.transfer_stream_apply(spark, stock, shops, f"{base}/requests", f"{base}/work")
    whole = apply_transfers(stock, table(runs[0] + runs[1]), shops)
    _same(statuses, whole.statuses)
    _same(left.select("shop_id", "isbn", "quantity"), whole.stock)
    assert folded[1] == {(r[4], r[0]) for r in runs[0] + runs[1] if r[4] == "a"} | {("b", i) for i in range(60, 70)}
