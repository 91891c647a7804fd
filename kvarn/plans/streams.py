"""Streaming jobs bound to the table folder: each table file is read as a stream source.

Checkpoints and state tables live below the work folder, one folder per job
and input folder, so a rerun resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kvarn.session import folder_key, work_path
from kvarn.sources.tables import Tables, table_path
from kvarn.streaming import jobs


# Bump when the layout of a job's state changes, so a new version never resumes old state.
STATE_VERSION = "v4"


def _work(spark: SparkSession, folder: str, job: str) -> str:
    return work_path(spark, "streams", STATE_VERSION, folder_key(folder), job)


def rating_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.rating_stats_stream(spark, table_path(folder, "movie_ratings"), _work(spark, folder, "rating_stats"))


def store_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return jobs.store_sales_stream(spark, t.shops, table_path(folder, "book_orders"), table_path(folder, "order_rows"),
                                   _work(spark, folder, "store_sales"))


def transfer_stream_apply(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    statuses, _ = jobs.transfer_stream_apply(spark, t.stock_levels, t.shops, table_path(folder, "transfer_requests"),
                                             _work(spark, folder, "transfers"))
    return statuses
