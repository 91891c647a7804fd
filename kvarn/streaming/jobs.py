"""Streaming versions of the rating statistics, the shop sales report and the stock transfers.

Each job reads its input with ``readStream`` in arrival order, keeps progress
in a checkpoint below the work folder and runs with ``availableNow``: it
processes everything that has arrived, then stops; the next run resumes from
the checkpoint.  No row is dropped for lateness: de-duplication and
aggregation state is kept without a watermark (the state stores hold one entry
per distinct key, spread over the cluster by key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvarn.operators.maintenance import apply_transfers
from kvarn.operators.recommend import VALID_RATINGS
from kvarn.plans.bookstore import REVENUE
from kvarn.sources.tables import MONEY, SCHEMAS
from kvarn.sources.sinks import read_if_exists
from kvarn.streaming.changelog import latest, write_batch
from kvarn.session import cut_lineage


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prefer_disk_state(spark: SparkSession) -> None:
    """Keep de-duplication state in RocksDB (on local disk, spilling) unless the session chose a provider.

    The state holds one entry per distinct row or key seen, which outgrows
    executor memory on large inputs.
    """
    try:
        chosen = spark.conf.get(_STATE_PROVIDER, None)
    except Exception:  # an unset key without default raises on some versions
        chosen = None
    if not chosen:
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_table(spark: SparkSession, path: str, name: str, files_per_trigger: int = 100) -> DataFrame:
    """Stream the Parquet files of table ``name`` at ``path``: a folder of files, or one file.

    A single file is streamed from its folder with a file-name filter, since a
    file stream source watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and not path.endswith("/"):
        folder, file_name = path.rstrip("/").rsplit("/", 1)
        if _is_file(spark, path):
            return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


# ---------------------------------------------------------------------------
# Rating statistics


def rating_stats_stream(spark: SparkSession, ratings_path: str, work: str) -> DataFrame:
    """Per-film mean and count of the valid ratings, each distinct row counted once.

    State: the distinct rows seen (streaming de-duplication) and per-film sums.
    Changed films are appended per batch; the current value is the latest one.
    """
    _prefer_disk_state(spark)
    ratings = stream_table(spark, ratings_path, "movie_ratings")
    per_film = (
        ratings.filter(F.col("rating").isin(VALID_RATINGS)).dropDuplicates()
        .groupBy("movie_id").agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))
    )
    out = f"{work}/changes"
    q = (per_film.writeStream.outputMode("update")
         .option("checkpointLocation", f"{work}/checkpoint")
         .foreachBatch(lambda df, bid: write_batch(df, bid, out))
         .trigger(availableNow=True).start())
    _run(q)
    current = latest(spark.read.parquet(out), ["movie_id"])
    return current.select("movie_id", (F.col("rating_sum") / F.col("rating_count")).alias("mean_rating"),
                          "rating_count")


# ---------------------------------------------------------------------------
# Shop sales report


def store_sales_stream(spark: SparkSession, shops: DataFrame, orders_path: str, rows_path: str,
                       work: str) -> DataFrame:
    """The per-shop sales report kept current from two streams.

    Order rows are de-duplicated and summed per order (stateful, update mode);
    orders are de-duplicated per (order_no, shop_id).  Either may arrive first:
    the report joins the current per-order sums to the orders seen so far.
    """
    _prefer_disk_state(spark)
    rows = stream_table(spark, rows_path, "order_rows")
    per_order = (
        rows.dropDuplicates().groupBy("order_no").agg(
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.coalesce(F.col("price"), F.lit(0).cast(MONEY))).alias("revenue"))
    )
    q1 = (per_order.writeStream.outputMode("update")
          .option("checkpointLocation", f"{work}/checkpoint_rows")
          .foreachBatch(lambda df, bid: write_batch(df, bid, f"{work}/order_sums"))
          .trigger(availableNow=True).start())
    orders = stream_table(spark, orders_path, "book_orders").select("order_no", "shop_id").dropDuplicates()
    q2 = (orders.writeStream.outputMode("append")
          .option("checkpointLocation", f"{work}/checkpoint_orders")
          .foreachBatch(lambda df, bid: write_batch(df, bid, f"{work}/orders"))
          .trigger(availableNow=True).start())
    _run(q1)
    _run(q2)
    sums = read_if_exists(spark, f"{work}/order_sums")
    seen = read_if_exists(spark, f"{work}/orders")
    orders_now = (seen.drop("_batch").dropDuplicates() if seen is not None
                  else spark.createDataFrame([], "order_no long, shop_id int"))
    per_shop = orders_now
    if sums is not None:
        per_shop = orders_now.join(latest(sums, ["order_no"]), "order_no", "left")
    else:
        per_shop = orders_now.withColumns({"units": F.lit(None).cast("bigint"), "revenue": F.lit(None).cast(REVENUE)})
    agg = per_shop.groupBy("shop_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
                                          F.sum("revenue").alias("revenue"))
    return shops.select("shop_id", "shop_name").join(agg, "shop_id", "left").select(
        "shop_id", "shop_name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"))


# ---------------------------------------------------------------------------
# Stock transfers


def _known(table: DataFrame | None, before: int | None, schema: str, spark: SparkSession) -> DataFrame:
    """``table`` as it was before a batch (None: as it is), without rows if there is none yet."""
    if table is None:
        return spark.createDataFrame([], f"{schema}, _batch long")
    return table if before is None else table.where(F.col("_batch") < before)


def _of_isbns(rows: DataFrame, isbns: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose ISBN is among ``isbns`` (or isn't, with ``left_anti``); null is a value of its own."""
    return rows.join(isbns.select(F.col("isbn").alias("_isbn")), F.col("isbn").eqNullSafe(F.col("_isbn")), how)


def current_stock(start: DataFrame, changes: DataFrame) -> DataFrame:
    """``shop_id``, ``isbn`` and ``quantity``: each ISBN's rows in its latest batch of ``changes``, or else its start stock.

    Stock without an ISBN is left out, as it is when transfers are applied.
    """
    newest = changes.groupBy("isbn").agg(F.max("_batch").alias("_newest"))
    moved = changes.join(newest.withColumnRenamed("isbn", "_isbn"), F.col("isbn").eqNullSafe(F.col("_isbn")) & (F.col("_batch") == F.col("_newest")), "left_semi")
    rest = _of_isbns(start.where("isbn is not null").select("shop_id", "isbn", "quantity").dropDuplicates(), newest, "left_anti")
    summed = rest.groupBy("shop_id", "isbn").agg(F.sum(F.coalesce(F.col("quantity").cast("long"), F.lit(0))).alias("quantity"))
    return moved.select("shop_id", "isbn", "quantity").unionByName(summed)


def transfer_stream_apply(spark: SparkSession, stock: DataFrame, shops: DataFrame, requests_path: str,
                          work: str) -> tuple[DataFrame, DataFrame]:
    """Apply transfer requests as they arrive; return (statuses, current stock).

    State lives in tables below ``work``: every received request, the statuses, and the
    stock of the ISBNs that a batch concerns, all by batch.  ISBNs don't affect each other, so a
    batch leaves all others alone.  Where its requests follow those applied to an ISBN before, they are
    folded onto that ISBN's current stock; where an earlier one arrives late, the ISBN's
    whole history is folded again from its start stock.  So requests always take effect in id order,
    each once.  Replaying a batch rewrites only that batch's outputs.
    """
    received_path, status_path, stock_path = f"{work}/received", f"{work}/statuses", f"{work}/stock"
    stock_schema = "shop_id int, isbn string, quantity long"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch(batch.dropDuplicates(), batch_id, received_path)
        received = read_if_exists(spark, received_path).where(F.col("_batch") <= batch_id)
        before = received.where(F.col("_batch") < batch_id)
        new = cut_lineage(received.where(F.col("_batch") == batch_id).join(before.select("request_id"), "request_id", "left_anti"))
        if new.isEmpty():
            return
        applied = _of_isbns(before, new).groupBy("isbn").agg(F.max("request_id").alias("last")).withColumnRenamed("isbn", "_isbn")
        firsts = new.groupBy("isbn").agg(F.min("request_id").alias("first"))
        late = cut_lineage(firsts.join(applied, F.col("isbn").eqNullSafe(F.col("_isbn"))).where("first < last").select("isbn"))
        now = current_stock(stock, _known(read_if_exists(spark, stock_path), batch_id, stock_schema, spark))
        base = _of_isbns(_of_isbns(now, firsts), late, "left_anti").unionByName(
            _of_isbns(stock.select("shop_id", "isbn", F.col("quantity").cast("long")), late))
        requests = _of_isbns(new, late, "left_anti").unionByName(_of_isbns(received, late)).drop("_batch")
        tagged = cut_lineage(apply_transfers(base, requests, shops).tagged)
        write_batch(tagged.where("kind = 'status'").select("request_id", "status"), batch_id, status_path)
        changed = tagged.where("kind = 'stock'").select("shop_id", "isbn", "quantity")
        if not changed.isEmpty():
            write_batch(changed, batch_id, stock_path)

    requests = stream_table(spark, requests_path, "transfer_requests")
    q = (requests.writeStream.option("checkpointLocation", f"{work}/checkpoint")
         .foreachBatch(apply).trigger(availableNow=True).start())
    _run(q)
    statuses = _known(read_if_exists(spark, status_path), None, "request_id long, status string", spark)
    changes = _known(read_if_exists(spark, stock_path), None, stock_schema, spark)
    return latest(statuses, ["request_id"]).select("request_id", "status"), current_stock(stock, changes)
