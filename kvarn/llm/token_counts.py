"""Token counts of whole texts without producing token ids.

A text is cut into words by the tokenizer's split pattern.  Inside a word the
adjacent pair with the lowest merge rank is merged again and again: the pairs
wait in a heap, the symbols form a linked list.  Each merge removes one symbol,
so the count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern of byte-level BPE vocabularies; white space by its Unicode property.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Words whose counts a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 400_000


def byte_letters() -> list[str]:
    """The visible letter that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in byte order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def read_vocabulary(path: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """The merge ranks and the added special strings of a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
    return {(a, b): rank for rank, (a, b) in enumerate(pairs)}, [t["content"] for t in content["added_tokens"]]


def count_symbols(symbols: Iterable[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once no adjacent pair has a merge rank."""
    symbols = list(symbols)
    size = count = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = after[left]
        # an entry is out of date once one of its symbols has been merged
        if right >= size or not symbols[left] or ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] += symbols[right]
        symbols[right] = ""
        after[left] = following = after[right]
        count -= 1
        if following < size:
            before[following] = left
            if (found := ranks.get((symbols[left], symbols[following]))) is not None:
                heappush(heap, (found, left))
        if (previous := before[left]) >= 0 and (found := ranks.get((symbols[previous], symbols[left]))) is not None:
            heappush(heap, (found, previous))
    return count


class TokenCounter(dict):
    """Counts tokens of texts; as a dictionary it remembers the counts of recent words."""

    def __init__(self, ranks: dict[tuple[str, str], int], specials: list[str]):
        super().__init__()
        self.ranks, self.letters = ranks, byte_letters()
        self.words = regex.compile(WORDS)
        by_length = sorted(specials, key=len, reverse=True)
        self.specials = regex.compile("|".join(map(regex.escape, by_length))) if specials else None

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = count_symbols(map(self.letters.__getitem__, word.encode("utf-8")), self.ranks)
        if len(word) < 100:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of ``text``; each special string inside it is one token."""
        parts = self.specials.split(text) if self.specials else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words.findall(part))) for part in parts)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int, *carried: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, the ``carried`` columns, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``vocabulary`` is the path of a byte-level BPE tokenizer's JSON file.  The
    driver reads it once; its size is fixed, so the merge ranks are broadcast.
    Rows stay where they are: there is no shuffle.  A null text counts as empty.
    Rows with equal or null keys each get their own result row.  Other columns
    are left out, so their names cannot clash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(batch.num_columns - 1), "")
            tokens = pa.array([counter.count(t.as_py()) for t in texts], pa.int64())
            yield pa.record_batch([*batch.columns[:-1], pc.binary_length(texts).cast(pa.int64()), tokens], schema.names)

    kept = docs.select(key, *carried)
    schema = T.StructType([*kept.schema.fields, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    counted = docs.select(key, *carried, F.col(text).cast("string")).mapInArrow(counts, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
