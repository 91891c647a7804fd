"""Quality selection by importance resampling.

Two generative models over hashed n-grams describe the target text (documents
labelled good) and the raw text (all documents).  A document's importance weight
is the ratio of the two; adding Gumbel noise to its logarithm and keeping the k
largest keys draws k documents without replacement in proportion to the weights.

The n-grams are single words, and pairs of word shapes: capitals, closing
punctuation, and whether a word repeats the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvarn.llm.words import fold_case, mix, slices, split_words, table
from kvarn.session import cut_lineage

#: Hash buckets, as a power of two: the size of a model, whatever the corpus.
BUCKET_BITS = 20
#: Occurrences added to both sides of a ratio, so that rare n-grams say little.
PRIOR = 2.0
#: Only n-grams this much (log) rarer in the target count: the others are noise around zero.
TELLING = 1.0
#: Labelled rows that the target model and the cut-off are fitted on, at most.
LABELLED_ROWS = 400_000
#: Share of held-out good documents that may weigh less than the cut-off.
LOST_SHARE = 0.004

_BLANK = b"\x20\t\n\v\f\r"
_IN_WORD = table(lambda b: b not in _BLANK)
_LETTER = table(lambda b: b > 127 or chr(b).isalnum())


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash buckets of all n-grams of a batch, and the text each belongs to."""
    words = split_words(texts, _IN_WORD, fold=False)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data, start, last = words.data, words.start, words.end - 1
    words.data = fold_case(data)
    hashes = words.hashes()
    follows = np.concatenate([[False], words.text[1:] == words.text[:-1]])
    repeats = follows & np.concatenate([[False], hashes[1:] == hashes[:-1]])
    capital = lambda at: (data[at] >= 65) & (data[at] <= 90)
    closing = np.where(_LETTER[data[last]], 0, data[last]).astype(np.uint64)
    shape = closing * 8 + capital(start) * 4 + (capital(np.minimum(start + 1, last)) & (last > start)) * 2 + repeats
    shape = shape.astype(np.uint64) + np.uint64(1)
    before = np.where(follows, np.concatenate([[0], shape[:-1]]), 0).astype(np.uint64)
    pairs = mix((before << np.uint64(16)) + shape + np.uint64(1 << 50))
    buckets = (np.concatenate([hashes, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return buckets, np.concatenate([words.text, words.text])


@dataclass
class Resampler:
    """The log ratio of each telling bucket, 0 for the others, shared with all tasks, and the log weight of the cut-off."""

    ratios: Broadcast
    cut: float = 0.0

    def weigh(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``log_weight``, the logarithm of the importance weight per root of length.

        A null, empty or blank text has no n-grams and thus no weight.
        """
        kept = [c for c in docs.columns if c != "log_weight"]
        at, ratios = kept.index(text), self.ratios

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole, at)):
                buckets, owner = ngram_buckets(batch.column(at))
                sums = np.bincount(owner, ratios.value[buckets], batch.num_rows)
                held = np.bincount(owner, minlength=batch.num_rows)
                weight = sums / np.sqrt(np.maximum(held / 2, 1))
                yield pa.record_batch([*batch.columns, pa.array(weight, mask=held == 0)], [*kept, "log_weight"])

        rows = docs.select(*kept)
        return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("log_weight", T.DoubleType())]))


def fit(docs: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text") -> Resampler:
    """Models of the raw text, from all of ``docs``, and of the target, from the documents whose keys ``good`` lists.

    Half of ``good``, at most ``LABELLED_ROWS`` rows, fits the target model; the
    other half sets the cut-off.  The counts of a task are summed before they are
    shuffled; what reaches the driver is at most one number per bucket.
    """
    part = F.pmod(F.xxhash64(key), F.lit(2))
    # bounded by LABELLED_ROWS, so it can be sent to every task
    labelled = good.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key, F.lit(1))).limit(LABELLED_ROWS)
    labelled = F.broadcast(labelled.select(key, part.alias("_half")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in (part for whole in batches for part in slices(whole, 0)):
            buckets, owner = ngram_buckets(batch.column(0))
            raw += np.bincount(buckets, minlength=len(raw))
            target += np.bincount(buckets[batch.column(1).to_numpy(zero_copy_only=False)[owner]], minlength=len(raw))
        used = np.flatnonzero(raw)
        for at in range(0, len(used), 50_000):
            some = used[at:at + 50_000]
            yield pa.record_batch([pa.array(some.astype(np.int32)), pa.array(raw[some]), pa.array(target[some])], ["bucket", "n_raw", "n_target"])

    marked = docs.select(key, text).join(labelled, key, "left")
    counts = cut_lineage(marked.select(text, F.coalesce(F.col("_half") == 0, F.lit(False)).alias("_fit")).mapInArrow(
        count, "bucket int, n_raw long, n_target long").groupBy("bucket").agg(F.sum("n_raw").alias("r"), F.sum("n_target").alias("t")))
    total = counts.agg(F.sum("r"), F.sum("t")).first()
    expected = F.col("r") * ((total[1] or 0) / max(total[0] or 0, 1))
    told = counts.select("bucket", F.log((F.col("t") + PRIOR) / (expected + PRIOR)).cast("float").alias("ratio")).where(F.col("ratio") < -TELLING)
    ratios = np.zeros(1 << BUCKET_BITS, np.float32)
    for batch in told.toArrow().to_batches():
        ratios[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    model = Resampler(docs.sparkSession.sparkContext.broadcast(ratios))
    held_out = model.weigh(docs.select(key, text).join(labelled.where("_half = 1"), key, "left_semi").select(text))
    model.cut = held_out.agg(F.percentile_approx("log_weight", F.lit(LOST_SHARE), F.lit(10_000))).first()[0] or 0.0
    return model


def gumbel(*keys: Column | str) -> Column:
    """Gumbel noise that is the same whenever a row is computed again."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(20)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, bins: int = 4096) -> float | None:
    """The k-th largest value of a one-column table, found by counting in ever narrower bins."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low is not None and low < high:
        width = (high - low) / bins
        if low + width == low:
            break
        held = F.least(F.floor((F.col(name) - low) / width), F.lit(bins - 1)).alias("bin")
        inside = values.where(F.col(name).between(low, high))
        # at most one row per bin
        found = inside.groupBy(held).agg(F.count(F.lit(1)).alias("n"), F.min(name).alias("a"), F.max(name).alias("b")).orderBy(F.desc("bin")).collect()
        for row in found:
            if k <= row["n"]:
                low, high = row["a"], row["b"]
                break
            k -= row["n"]
        else:
            return low
    return high


def resample(docs: DataFrame, model: Resampler, size: int | None = None, sharpness: float = 50.0,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """A sample of ``size`` documents drawn by importance, with all their columns.

    By default as many are drawn as weigh at least the model's cut-off.  The keys
    are computed once to find the smallest one drawn and again to filter, so the
    texts are never shuffled.  Repeated rows have equal keys and stay together.
    Texts without words are never drawn.
    Raw weights of whole documents lie far apart; ``sharpness`` scales the logarithms.
    """
    drawn = lambda df: (df["log_weight"] * sharpness + gumbel(key, F.length(text))).alias("_key")
    weighed = model.weigh(docs.select(key, text))
    keys = cut_lineage(weighed.select(drawn(weighed), (F.col("log_weight") >= model.cut).alias("_above")))
    size = keys.where("_above").count() if size is None else size
    if size <= 0:
        return docs.limit(0)
    last = kth_largest(keys.select("_key"), size)
    whole = model.weigh(docs)
    return whole.where(drawn(whole) >= F.lit(last)) if last is not None else whole.limit(0)
