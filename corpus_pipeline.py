"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before kept, and is written as a table
of its own before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvarn.llm import jobs
from kvarn.llm.decontaminate import contamination, find_benchmark_passages
from kvarn.llm.jaccard_join import near_duplicate_groups
from kvarn.llm.line_dedup import drop_repeated_lines
from kvarn.session import work_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled good."""
    return jobs.keep_good(spark, docs, sf_dir).select(*docs.columns)


def drop_known_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds; those with nothing left go."""
    left = drop_repeated_lines(docs).where("n_dropped = 0 or text rlike '\\\\S'")
    return left.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    surplus = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(surplus, "doc_id", "left_anti")
    # a repeated row has the id of its first copy; documents without an id are told apart by their text
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return left.withColumn("_unnamed", unnamed).dropDuplicates(["doc_id", "_unnamed"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return contamination(found).where("not contaminated").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence that each piece of each document goes to."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_known_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the tables of a run lie in a folder of its own below the work folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), uuid.uuid4().hex
    for number, (_, stage) in enumerate(STAGES, 1):
        path = work_path(spark, "corpus", folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
