"""The training-data jobs over the table folder, with their production parameters."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvarn.llm.chat_format import format_turns, transcript_digests
from kvarn.llm.decontaminate import contamination, find_benchmark_passages
from kvarn.llm.jaccard_join import near_duplicate_groups
from kvarn.llm.license_scan import scan_licenses
from kvarn.llm.line_dedup import drop_repeated_lines
from kvarn.llm.packing import pack
from kvarn.llm.prefix_trie import prefix_tree
from kvarn.llm.quality_rules import judge
from kvarn.llm.repeated_spans import remove_repeats
from kvarn.llm.resampling import fit, resample
from kvarn.llm.token_counts import count_tokens
from kvarn.llm.vantage_search import nearest

#: Texts of more tokens are reported as too long for a short training context.
SHORT_CONTEXT = 512
#: Bytes of a packed training sequence.
SEQUENCE_BYTES = 8_192


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which documents exceed a short training context."""
    return count_tokens(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), SHORT_CONTEXT)


def _row() -> Column:
    """Tells rows apart whose ``doc_id`` is missing or used twice."""
    return F.xxhash64("doc_id", "text")


def near_copies(docs: DataFrame) -> DataFrame:
    """The ``group`` of near copies that each ``row`` with words belongs to, whatever the letter case."""
    texts = docs.select(_row().alias("row"), F.lower("text").alias("text"))
    groups = near_duplicate_groups(texts, key="row").where("n_shingles > 0")
    return groups.select("row", F.col("component_id").alias("group")).distinct()


def pack_documents(docs: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Training sequences for a byte-level model; texts that differ only in letter case count as copies.

    So do the near copies in ``groups``, which documents without near duplicates don't need.
    """
    marked = docs.select("doc_id", "source", F.octet_length("text").alias("n_bytes"), F.xxhash64(F.lower("text")).alias("cluster"), _row().alias("row"))
    if groups is not None:
        marked = marked.join(groups, "row", "left").withColumn("cluster", F.coalesce("group", "cluster"))
    return pack(marked, SEQUENCE_BYTES, length="n_bytes", rows=docs.count())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document goes when all are packed into training sequences."""
    docs = _table(spark, folder, "documents")
    return pack_documents(docs, near_copies(docs))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents drawn by likeness to those labelled good and not toxic."""
    good = _table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return resample(docs, fit(docs, good))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents worth training on, with their log weights."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return keep_good(spark, docs, folder).select("doc_id", "log_weight")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations for training and report what the formatted sequences say."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    return transcript_digests(format_turns(turns, ranks), ranks)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items and which ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination(find_benchmark_passages(docs, _table(spark, folder, "benchmark")))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licence phrases it holds and the licences they amount to."""
    found = scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    places, names = F.transform("base", lambda b: b["first_word"]), F.transform("base", lambda b: b["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(names).alias("base_labels"),
        joined(F.concat(names, F.transform("licenses", lambda d: d["label"]))).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda d: d["priority"])) / 100.0, F.lit(0.0)).alias("score"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats long strings found elsewhere, and the digest of the rest."""
    left = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document holds too."""
    return drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the counts it is judged by and whether it is kept among those of its language and source."""
    found = judge(_table(spark, folder, "documents").select("doc_id", "lang", "source", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's conversations, whose pieces come one after the other."""
    node, so_far = None, None
    row = lambda: pa.record_batch([[node[0]], [node[1]], [so_far.hexdigest()]], schema=pa.schema(
        [("conv_id", pa.int64()), ("depth", pa.int64()), ("digest", pa.string())]))
    for batch in batches:
        for conv, depth, numbers in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3)):
            text = ",".join(map(str, numbers.as_py()))
            if node == (conv, depth):
                so_far.update(b",")
            else:
                if node:
                    yield row()
                node, so_far = (conv, depth), sha256()
            so_far.update(text.encode())
    if node:
        yield row()


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every opening that conversations have, with what reading it once saves and a digest of those that end there."""
    tree = prefix_tree(turns, conversations)
    in_order = tree.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "piece")
    digests = in_order.mapInArrow(_list_digests, "conv_id long, depth long, digest string")
    return tree.nodes.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
