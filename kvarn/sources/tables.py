"""Declared schemas of the bookshop and film tables and a reader for them.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with
the declared schema (rather than whatever the file says) keeps column types
stable for the jobs and lets the scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

SCHEMAS: dict[str, T.StructType] = {
    "shops": T.StructType([
        T.StructField("shop_id", T.IntegerType()),
        T.StructField("shop_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
    ]),
    "authors": T.StructType([
        T.StructField("author_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
    ]),
    "books": T.StructType([
        T.StructField("isbn", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("language", T.StringType()),
        T.StructField("pub_year", T.IntegerType()),
        T.StructField("publisher", T.StringType()),
    ]),
    "book_authors": T.StructType([
        T.StructField("isbn", T.StringType()),
        T.StructField("author_id", T.LongType()),
    ]),
    "stock_levels": T.StructType([
        T.StructField("shop_id", T.IntegerType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "members": T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("personal_no", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("referred_by", T.LongType()),
        T.StructField("joined_at", T.TimestampNTZType()),
    ]),
    "book_orders": T.StructType([
        T.StructField("order_no", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("shop_id", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "order_rows": T.StructType([
        T.StructField("order_no", T.LongType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", MONEY),
    ]),
    "transfer_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("from_shop", T.IntegerType()),
        T.StructField("to_shop", T.IntegerType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "movie_ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampNTZType()),
    ]),
    "movie_tags": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("tagged_at", T.TimestampNTZType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; tables with a declared schema are read under it."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).books`` reads ``books.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
