"""Generic relational operators: grouping, ranking, positions, top-k, set logic.

Every operator returns a lazy DataFrame.  None of them funnels the whole table
through one partition: global positions use range partitioning plus per-partition
offsets, top-k uses ``TakeOrderedAndProject``, and per-group rankings use windows
that Catalyst turns into ``WindowGroupLimit`` partial limits before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvarn.session import cut_lineage

ColumnLike = str | Column


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once (hash aggregate with a map-side partial)."""
    return df.dropDuplicates()


def frequent_groups(df: DataFrame, keys: Sequence[str], min_count: int = 2, count_col: str = "n") -> DataFrame:
    """Row count per key combination, keeping combinations seen at least ``min_count`` times."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) >= min_count)


def duplicates(df: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return frequent_groups(df, [key], 2, count_col)


def rank_within(df: DataFrame, partition: Sequence[ColumnLike], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based ``row_number`` per partition; give ``order`` a unique last key for stable results."""
    w = Window.partitionBy(*_cols(partition)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def number_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based row numbers per group that stay balanced when one group holds a large share of rows.

    Rows get a global position in (group, order) order from range partitioning,
    which splits a hot group over many tasks; a row's number is its position
    minus the first position of its group (a per-group minimum, aggregated
    map-side).  ``order`` must end in a unique key.
    """
    keys = [F.col(c).asc() for c in partition]
    placed = with_position(df, [*keys, *order], name="_gpos")
    starts = placed.groupBy(*partition).agg(F.min("_gpos").alias("_gstart"))
    joined = placed.join(starts, [placed[c].eqNullSafe(starts[c]) for c in partition])
    for c in partition:
        joined = joined.drop(starts[c])
    return joined.withColumn(name, (F.col("_gpos") - F.col("_gstart") + 1).cast("int")).drop("_gpos", "_gstart")


def project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Pick and rename columns; names may hold dots, spaces or non-ASCII letters."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def top_per_group(df: DataFrame, partition: Sequence[ColumnLike], order: Sequence[Column], n: int,
                  name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each partition in ``order``; planned with a partial WindowGroupLimit."""
    return rank_within(df, partition, order, name).filter(F.col(name) <= n)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 0,
                  partitions: int | None = None) -> DataFrame:
    """Consecutive position of every row in a total order, without a single-partition window.

    The rows are range-partitioned on ``order`` and sorted inside each partition;
    ``monotonically_increasing_id`` then carries (partition, index) of each row.
    The tagged rows are checkpointed, so that the rows and their counts come from one
    and the same partitioning.  Row counts per partition (one small row each) give
    the partition offsets, which are broadcast back.  ``order`` must end in a unique key so the range
    partitioner can split any hot value.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ranged.withColumn("_mid", F.monotonically_increasing_id())).withColumns({
        "_part": F.shiftright(F.col("_mid"), 33),
        "_idx": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_off")
    # at most one row per partition: a bounded broadcast
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_off") + F.col("_idx") + F.lit(start)).drop("_mid", "_part", "_idx", "_off")


def running_total(df: DataFrame, order: str, weight: str, name: str = "cum", partitions: int | None = None) -> DataFrame:
    """Cumulative sum of ``weight`` in ``order`` (inclusive), computed without a single-partition window.

    Rows are range-partitioned and sorted; each task sums its own rows in order
    (Arrow batches, carrying the total across batches); per-partition totals
    (one small row each) become offsets that are broadcast back.
    """
    import pandas as pd
    from pyspark.sql import types as T

    # the sums run in Python tasks: one range per core is enough
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, order).sortWithinPartitions(order).withColumn("_part", F.spark_partition_id())
    schema = T.StructType(list(ranged.schema.fields) + [T.StructField("_local", T.LongType())])

    def local_sums(batches):
        carry = 0
        for batch in batches:
            sums = batch[weight].astype("int64").cumsum() + carry
            if len(sums):
                carry = int(sums.iloc[-1])
            yield batch.assign(_local=pd.Series(sums.to_numpy(), index=batch.index))

    # checkpointed, so that the sums and their totals come from one and the same partitioning
    local = cut_lineage(ranged.mapInPandas(local_sums, schema))
    totals = local.groupBy("_part").agg(F.max("_local").alias("_tot"))
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_tot").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_off")
    # at most one row per partition: a bounded broadcast
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_local") + F.col("_off")).drop("_part", "_local", "_off")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with 1-based positions (TakeOrderedAndProject)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def extremes(df: DataFrame, order: Sequence[Column], reverse: Sequence[Column], k: int,
             side_col: str = "side", name: str = "position") -> DataFrame:
    """Head and tail of one order as two top-k plans; they overlap below 2k rows.

    ``reverse`` is ``order`` with every direction flipped, so the tail's position 1
    is the last row of the order.
    """
    top = top_k(df, order, k, name).withColumn(side_col, F.lit("top"))
    bottom = top_k(df, reverse, k, name).withColumn(side_col, F.lit("bottom"))
    return top.unionByName(bottom)


def drop_last_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """Remove every row carrying one of the ``n`` largest distinct key values.

    The ``n`` keys are found with a top-k over distinct keys and broadcast into an
    anti join; ``n`` is the bound on the broadcast side.
    """
    last = df.select(key).distinct().orderBy(F.col(key).desc()).limit(n)
    return df.join(F.broadcast(last), key, "left_anti")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in ``order`` (a deterministic ``dropDuplicates``)."""
    return top_per_group(df, keys, order, 1, "_rn").drop("_rn")


def concat_distinct_in_order(df: DataFrame, key: str, value: Column, order: Sequence[Column],
                             sep: str = " ", name: str = "text") -> DataFrame:
    """Distinct values per key in order of first appearance, joined by ``sep``.

    Each distinct (key, value) first keeps its earliest order struct (a partial
    aggregate, so repeats collapse map-side); the per-key list then holds one
    entry per distinct value only.
    """
    first = (
        df.select(F.col(key), value.alias("_v"), F.struct(*order).alias("_o"))
        .groupBy(key, "_v")
        .agg(F.min("_o").alias("_o"))
    )
    lists = first.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_o", "_v"))).alias("_l"))
    return lists.select(key, F.array_join(F.transform("_l", lambda s: s["_v"]), sep).alias(name))


def share_of_total(df: DataFrame, value: str, name: str = "share", total: Column | None = None) -> DataFrame:
    """``100 * value / total`` as double; null when the total is 0.

    ``total`` may come from other rows than these; by default it is the column's own sum,
    a scalar subquery: one partial/final aggregate evaluated once.
    """
    total = df.agg(F.sum(value)).scalar() if total is None else total
    share = F.try_divide(F.col(value).cast("double") * 100.0, total.cast("double"))
    return df.withColumn(name, F.when(total != 0, share))


def apply_rules(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """First matching rule wins: an ordered ``when`` chain built from (predicate, label) pairs."""
    expr = None
    for predicate, label in rules:
        expr = F.when(predicate, F.lit(label)) if expr is None else expr.when(predicate, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls per column, keeping each column's type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()})


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any (or any listed) column."""
    return df.dropna(how="any", subset=list(subset) if subset else None)
