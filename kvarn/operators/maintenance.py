"""Table maintenance re-expressed as functions from one snapshot to the next.

Parquet tables have no UPDATE, DELETE, MERGE, constraints or identity columns,
so each of those becomes a transformation whose result is written as a new
snapshot next to (never over) its input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvarn.operators.relational import first_per_key, with_position
from kvarn.sources.sinks import read_if_exists


def update_where(df: DataFrame, assignments: dict[str, Column], where: Column | None = None) -> DataFrame:
    """Set columns where the predicate holds; right-hand sides see the old row.

    A null predicate changes nothing.
    """
    pred = F.coalesce(where, F.lit(False)) if where is not None else F.lit(True)
    return df.withColumns({c: F.when(pred, e).otherwise(F.col(c)) for c, e in assignments.items()})


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where the predicate is true; a null predicate keeps the row."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def accumulate(target: DataFrame, deltas: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add deltas to existing rows and insert rows for new keys (an additive upsert).

    Deltas are summed per key first (partial aggregation), then full-outer joined.
    """
    summed = deltas.groupBy(*keys).agg(F.sum(value).alias("_delta"))
    joined = target.join(summed, list(keys), "full_outer")
    return joined.select(
        *keys,
        (F.coalesce(F.col(value), F.lit(0)) + F.coalesce(F.col("_delta"), F.lit(0))).alias(value),
    )


def with_identity(df: DataFrame, order: Sequence[Column], name: str = "id", start: int = 1) -> DataFrame:
    """Consecutive identity numbers from ``start`` in ``order`` (no gaps, unlike monotonic ids)."""
    return with_position(df, order, name=name, start=start)


# ---------------------------------------------------------------------------
# Ordered stock transfers


STATUS_INVALID = "invalid_quantity"
STATUS_SHORT = "insufficient_stock"
STATUS_UNKNOWN = "unknown_store"
STATUS_OK = "ok"

TRANSFER_OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("shop_id", T.IntegerType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("quantity", T.LongType()),
])

_EVENT_STOCK = 0
_EVENT_REQUEST = 1


def _fold_transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold the events of each isbn in order; the input is sorted by (isbn, kind, request_id).

    State is the stock of one isbn per shop, so memory stays bounded by the
    number of shops however many requests one isbn has.
    """
    isbn = None
    stock: dict[int, int] = {}
    out_kind: list[str] = []
    out_req: list = []
    out_status: list = []
    out_shop: list = []
    out_isbn: list = []
    out_qty: list = []

    def flush_stock():
        for shop, qty in stock.items():
            out_kind.append("stock")
            out_req.append(None)
            out_status.append(None)
            out_shop.append(shop)
            out_isbn.append(isbn)
            out_qty.append(qty)

    def emit():
        frame = pd.DataFrame({
            "kind": out_kind,
            "request_id": pd.array(out_req, dtype="Int64"),
            "status": out_status,
            "shop_id": pd.array(out_shop, dtype="Int32"),
            "isbn": out_isbn,
            "quantity": pd.array(out_qty, dtype="Int64"),
        })
        for lst in (out_kind, out_req, out_status, out_shop, out_isbn, out_qty):
            lst.clear()
        return frame

    for batch in batches:
        cols = [batch[c].tolist() for c in ("isbn", "kind", "request_id", "shop_id", "to_shop", "quantity", "to_known")]
        for b_isbn, kind, req, shop, to_shop, qty, to_known in zip(*cols):
            if b_isbn != isbn:
                if isbn is not None:
                    flush_stock()
                isbn = b_isbn
                stock = {}
            if kind == _EVENT_STOCK:
                stock[int(shop)] = stock.get(int(shop), 0) + (0 if pd.isna(qty) else int(qty))
                continue
            if pd.isna(qty) or qty <= 0:
                status = STATUS_INVALID
            elif int(shop) not in stock or stock[int(shop)] < qty:
                status = STATUS_SHORT
            elif not to_known:
                status = STATUS_UNKNOWN
            else:
                status = STATUS_OK
                qty = int(qty)
                stock[int(shop)] -= qty
                stock[int(to_shop)] = stock.get(int(to_shop), 0) + qty
            out_kind.append("status")
            out_req.append(int(req))
            out_status.append(status)
            out_shop.append(None)
            out_isbn.append(None)
            out_qty.append(None)
        if len(out_kind) >= 10_000:
            yield emit()
    if isbn is not None:
        flush_stock()
    if out_kind:
        yield emit()


@dataclass
class TransferResult:
    """Tagged output of :func:`apply_transfers`: ``kind`` is 'status' or 'stock'."""

    tagged: DataFrame

    @property
    def statuses(self) -> DataFrame:
        return self.tagged.filter(F.col("kind") == "status").select("request_id", "status")

    @property
    def stock(self) -> DataFrame:
        return self.tagged.filter(F.col("kind") == "stock").select("shop_id", "isbn", "quantity")


def apply_transfers(stock: DataFrame, requests: DataFrame, shops: DataFrame,
                    partitions: int | None = None) -> TransferResult:
    """Apply transfer requests in ``request_id`` order and report each one's outcome.

    Whether a request succeeds depends on which earlier ones did, so a running
    sum is wrong.  Different ISBNs are independent, so the events are
    hash-partitioned by ISBN, sorted by (isbn, start stock first, request_id) and
    folded per ISBN in one pass that emits statuses and final stock as tagged rows.

    Statuses, checked in order: ``invalid_quantity`` (null or <= 0),
    ``insufficient_stock`` (no source row or too few copies), ``unknown_store``
    (destination not in ``shops``), else ``ok``.  Start stock per (shop, isbn) is
    the sum over distinct stock rows, null as 0; exact repeated requests count once.
    """
    known = shops.select(F.col("shop_id").alias("to_shop")).distinct().withColumn("to_known", F.lit(True))
    reqs = (
        requests.select("request_id", "from_shop", "to_shop", "isbn", "quantity").dropDuplicates()
        .join(known, "to_shop", "left")
        .select(
            "isbn",
            F.lit(_EVENT_REQUEST).alias("kind"),
            "request_id",
            F.col("from_shop").alias("shop_id"),
            "to_shop",
            F.col("quantity").cast("long").alias("quantity"),
            F.coalesce("to_known", F.lit(False)).alias("to_known"),
        )
    )
    start = (
        stock.select("shop_id", "isbn", "quantity").dropDuplicates()
        .select(
            "isbn",
            F.lit(_EVENT_STOCK).alias("kind"),
            F.lit(None).cast("long").alias("request_id"),
            "shop_id",
            F.lit(None).cast("int").alias("to_shop"),
            F.col("quantity").cast("long").alias("quantity"),
            F.lit(True).alias("to_known"),
        )
    )
    events = start.unionByName(reqs)
    # without an explicit count, adaptive execution merges small isbn partitions before the fold
    events = events.repartition(partitions, "isbn") if partitions else events.repartition("isbn")
    events = events.sortWithinPartitions("isbn", "kind", "request_id")
    return TransferResult(events.mapInPandas(_fold_transfers, TRANSFER_OUTPUT))


# ---------------------------------------------------------------------------
# Load-by-load upserts


def merge_loads(rows: DataFrame, load: Column, key: str, version: str, path: str, loads_per_commit: int = 400) -> DataFrame:
    """The table at ``path`` after all loads in ``rows``: per ``key`` the row with the greatest ``version``.

    Loads (the values of ``load``) are merged in ascending order,
    ``loads_per_commit`` per job.  Each job writes the whole merged table as a new
    numbered version and then a ledger entry with the row count and checksum of
    each load it read.  A version counts once its entry is written, so after a stop
    the next call goes on from the last complete one.  A load whose count or
    checksum has changed since is merged again: rows that arrive later for a known
    load are picked up, and rows merged twice change nothing.
    """
    spark = rows.sparkSession
    tagged = rows.withColumn("_load", load)
    seen = tagged.groupBy("_load").agg(F.count(F.lit(1)).alias("n_rows"), F.bit_xor(F.xxhash64(*rows.columns)).alias("parity"),
                                       F.sum(F.hash(*rows.columns).cast("long")).alias("total"))
    ledger, last = read_if_exists(spark, f"{path}/ledger"), 0
    if ledger is not None:
        last = ledger.agg(F.max("version")).first()[0]
        known = first_per_key(ledger, ["_load"], [F.col("version").desc()])
        seen = seen.join(known, ["_load", "n_rows", "parity", "total"], "left_anti")
    # one small row per load, not per row
    pending = sorted(seen.collect(), key=lambda r: (r["_load"] is not None, r["_load"]))
    merged = spark.read.parquet(f"{path}/merged/{last}") if last else rows.limit(0)
    for i in range(0, len(pending), loads_per_commit):
        chunk = spark.createDataFrame(pending[i:i + loads_per_commit], seen.schema)
        named = [r["_load"] for r in pending[i:i + loads_per_commit] if r["_load"] is not None]
        # the range reaches the scan if the load is a stored column or a date made from one
        picked = tagged.filter(F.col("_load").between(named[0], named[-1]) | F.col("_load").isNull()) if named else tagged
        fresh = picked.join(F.broadcast(chunk.select(F.col("_load").alias("_pending"))), F.col("_load").eqNullSafe(F.col("_pending")), "left_semi")
        last += 1
        first_per_key(merged.unionByName(fresh.select(*rows.columns)), [key], [F.col(version).desc_nulls_last()]).write.mode(
            "overwrite").parquet(f"{path}/merged/{last}")
        chunk.withColumn("version", F.lit(last)).coalesce(1).write.mode("append").parquet(f"{path}/ledger")
        merged = spark.read.parquet(f"{path}/merged/{last}")
    return merged
