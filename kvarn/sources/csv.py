"""Headed CSV ingest: under a declared schema with malformed lines quarantined, or with types found from the values.

Under a schema, one read parses every line in PERMISSIVE mode into the declared columns plus
the raw text of lines that fail the schema.  That single parse is written once,
partitioned by validity, so loaded rows, rejected lines and their counts all
come from the same pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
# A quoted empty field ("") is read as this marker and turned back into empty text, so that
# empty text and null (an unquoted empty field) stay apart.
EMPTY_MARK = "\u0001"

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}


def lines_hold_whole_rows(spark: SparkSession, path: str) -> bool:
    """Whether no quoted field reaches over the end of a line, so that large files can be split among tasks."""
    return spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def _options(spark: SparkSession, path: str) -> dict[str, str]:
    return CSV_OPTIONS | {"multiLine": str(not lines_hold_whole_rows(spark, path)).lower()}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse a headed CSV folder with ``schema``; a ``_corrupt_record`` column holds failing lines."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    raw = spark.read.options(**_options(spark, path)).schema(with_corrupt).csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return raw.withColumns({c: F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in texts})


@dataclass
class Ingest:
    loaded: DataFrame
    rejected: DataFrame


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, table_path: str, quarantine_path: str,
               stage_path: str) -> Ingest:
    """Load ``path`` into a typed Parquet table and write rejected lines to a quarantine folder."""
    parsed = read_csv(spark, path, schema).withColumn("_valid", F.col(CORRUPT).isNull())
    parsed.write.mode("overwrite").partitionBy("_valid").parquet(stage_path)
    stage = spark.read.parquet(stage_path).withColumn("_valid", F.col("_valid").cast("boolean"))
    stage.filter("_valid").select(*schema.fieldNames()).write.mode("overwrite").parquet(table_path)
    stage.filter(~F.col("_valid")).select(F.col(CORRUPT).alias("value")).write.mode("overwrite").text(quarantine_path)
    return Ingest(spark.read.schema(schema).parquet(table_path), spark.read.text(quarantine_path))


#: The types a column without a schema can have, in order of preference, and how they are stored.
FOUND_TYPES = {"bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz"}
_WHOLE = r"\A-?[0-9]+\z"
_NUMBER = r"\A([-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?|[-+]?Infinity|NaN)\z"
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def fitting_types(value: Column) -> Column:
    """Which of ``FOUND_TYPES`` a text can be read as, a bit for each; null for a null text."""
    whole = value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull()
    time = value.rlike(_TIME) & value.try_cast("timestamp_ntz").isNotNull()
    return F.when(value.isNotNull(), F.when(whole, 0b011).when(value.rlike(_NUMBER), 0b010).when(time, 0b100).otherwise(0))


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV folder with every column as text.

    A blank name in the header becomes ``Unnamed: <position>``, and a repeated one gets a number after a dot.
    """
    options = _options(spark, path)
    head = spark.read.options(**options | {"header": "false"}).csv(path).first()
    if head is None:
        raise ValueError(f"no header line in {path}")
    names: list[str] = []
    for i, name in enumerate(head):
        name = f"Unnamed: {i}" if name in (None, EMPTY_MARK) or not name.strip() else name
        again = sum(n == name or n.startswith(f"{name}.") and n[len(name) + 1:].isdigit() for n in names)
        names.append(f"{name}.{again}" if name in names else name)
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    raw = spark.read.options(**options).schema(schema).csv(path)
    return raw.select(*[F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(name) for c, name in zip(raw.columns, names)])


def load_untyped_csv(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Write a headed CSV folder without a schema as a typed Parquet table, and report the types found.

    A column gets the first of ``FOUND_TYPES`` that fits all its values, else it stays text, as
    does one without values; an empty text fits no other type.  What fits is summed up in one bit
    mask per column, which tasks narrow down and merge in any order, so all columns take one pass.
    Output: column_name, position, type, filled (the number of non-null values).
    """
    texts = read_texts(spark, path)
    # positions as names: those in the header may hold dots or quotes
    plain = texts.toDF(*[f"c{i}" for i in range(len(texts.columns))])
    summary = plain.agg(*[f(c) for c in plain.columns for f in (lambda c: F.bit_and(fitting_types(F.col(c))), F.count)]).first()
    found = []
    for i, name in enumerate(texts.columns):
        fits, filled = summary[2 * i], summary[2 * i + 1]
        kind = next((t for bit, t in enumerate(FOUND_TYPES) if filled and fits >> bit & 1), "string")
        found.append((name, i, kind, filled))
    typed = plain.select(*[F.col(f"c{i}").cast(FOUND_TYPES.get(kind, kind)).alias(name) for name, i, kind, _ in found])
    typed.write.mode("overwrite").parquet(table_path)
    return spark.createDataFrame(found, "column_name string, position int, type string, filled long")
