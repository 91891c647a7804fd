"""Benchmark passages inside documents, found by one scan with an Aho-Corasick automaton.

Words are runs of letters and digits, ASCII upper case folded.  Every ``window``
consecutive words of a benchmark text are a pattern; a shorter text is one
pattern as a whole.  A document's normalised text, words between single spaces,
runs through the automaton once, and the places found are mapped back to word
numbers and to characters of the original.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of UTF-8 text that belong to words: ASCII letters and digits, and all that is not ASCII.
WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(128)] + [True] * 128)
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if WORD_BYTES[b] else 32 for b in range(256))

#: Bytes of benchmark text in one automaton; more text makes more automata, scanned one after the other.
AUTOMATON_BYTES = 8_000_000

HIT = T.StructType([T.StructField("item_id", T.StringType()), *[
    T.StructField(n, T.LongType()) for n in ("first_word", "end_word", "first_char", "end_char")]])


def words(text: str | None) -> list[str]:
    """The words of a text; their bytes are read as Latin-1, so that one byte stays one character."""
    return (text or "").encode("utf-8").translate(_FOLD).decode("latin-1").split(" ")


def normalise(text: str | None) -> str:
    """The words of a text between single spaces, with a space at either end."""
    return f" {' '.join(filter(None, words(text)))} "


def word_places(text: str) -> np.ndarray:
    """First and end character of each word, as a row each."""
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], WORD_BYTES[raw], [False]]).astype(np.int8)))
    character = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return character[edges].reshape(-1, 2)


def build_automaton(items: list[tuple[str | None, str]], window: int) -> ahocorasick.Automaton | None:
    """Patterns of (item, normalised text) pairs; a pattern's value is its word count and its items."""
    holders: dict[str, set[str]] = defaultdict(set)
    for item, text in items:
        # other white space stands for a byte of a letter here
        parts = [word for word in text.split(" ") if word]
        for i in range(max(1, len(parts) - window + 1) if parts else 0):
            holders[f" {' '.join(parts[i:i + window])} "].add(item)
    automaton = ahocorasick.Automaton()
    for pattern, found in holders.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, sorted(found, key=lambda item: (item is None, item))))
    if holders:
        automaton.make_automaton()
    return automaton if holders else None


def scan(automaton: ahocorasick.Automaton | None, text: str | None) -> tuple[int, list[tuple]]:
    """The number of words, and (item, first word, end word, first character, end character) of each place."""
    line = normalise(text)
    found = list(automaton.iter(line)) if automaton else []
    if found:
        last = np.array([end for end, _ in found])
        ends = np.searchsorted(np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32), last)
        places = word_places(text)
    return line.count(" ") - 1 if line.strip(" ") else 0, [
        (item, int(end) - size, int(end), int(places[end - size, 0]), int(places[end - 1, 1]))
        for (_, (size, items)), end in zip(found, ends if found else []) for item in items]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text",
                            item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``, the benchmark windows found in each whole text.

    Documents are scanned where they lie, without a shuffle.  The benchmark goes
    to every task, in blocks of ``AUTOMATON_BYTES``, each with its own scan.  Null or wordless
    texts on either side have no words and match nothing; repeated benchmark rows
    count once.  Columns of ``docs`` named ``n_words`` or ``hits`` are replaced.
    """
    spark = docs.sparkSession
    blocks, size = [[]], 0
    for item_id, content in benchmark.select(F.col(item).cast("string"), F.col(item_text)).distinct().toLocalIterator():
        if size > AUTOMATON_BYTES:
            blocks, size = [*blocks, []], 0
        blocks[-1].append((item_id, normalise(content)))
        size += len(blocks[-1][-1][1])
    kept = [c for c in docs.columns if c not in ("n_words", "hits")]
    found = docs.select(*kept, F.lit(0).cast("long").alias("n_words"), F.array().cast(T.ArrayType(HIT)).alias("hits"))
    schema, at = found.schema, kept.index(text)

    def scanner(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = build_automaton(shared.value, window)
            hit = pa.struct([("item_id", pa.string()), *[(f.name, pa.int64()) for f in HIT.fields[1:]]])
            for batch in batches:
                counts, hits = [], []
                for content, earlier in zip(batch.column(at), batch.column(len(kept) + 1)):
                    count, places = scan(automaton, content.as_py())
                    counts.append(count)
                    hits.append([*(tuple(h.values()) for h in earlier.as_py()), *places])
                # rows of a struct are made column by column: tuples are not taken as structs
                flat = list(zip(*(h for row in hits for h in row))) or [()] * len(hit)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, hits)]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(flat, hit)], fields=list(hit)))
                yield pa.record_batch([*batch.columns[:len(kept)], pa.array(counts, pa.int64()), lists], batch.schema.names)
        return run

    for block in blocks:
        found = found.mapInArrow(scanner(spark.sparkContext.broadcast(block)), schema)
    return found


def hit_words(hits: Column) -> Column:
    """How many words the places in ``hits`` cover together."""
    ordered = F.array_sort(F.transform(hits, lambda h: F.struct(h["first_word"].alias("a"), h["end_word"].alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    return F.aggregate(ordered, start, lambda s, h: F.struct(
        (s["n"] + F.greatest(F.lit(0).cast("long"), h["b"] - F.greatest(h["a"], s["to"]))).alias("n"),
        F.greatest(s["to"], h["b"]).alias("to")), lambda s: s["n"])


def contamination(found: DataFrame) -> DataFrame:
    """``found`` with ``n_hit`` (words inside any place) and ``contaminated``: at least a twentieth of the words are hit."""
    return found.withColumn("n_hit", hit_words(F.col("hits"))).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
