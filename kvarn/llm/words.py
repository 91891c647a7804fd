"""Words of a whole batch of texts as arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalising steps of the SplitMix generator)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


#: A random number for each byte, and an odd base whose powers weigh the places in a word.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
BASE = np.uint64(0xD6E8FEB86659FD93)


def powers(count: int, base: np.uint64 = BASE) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64; the longest table so far is kept."""
    held = _POWERS.get(int(base))
    if held is None or len(held) < count:
        held = np.full(max(count, 1 << 16), base, np.uint64)
        held[0] = 1
        _POWERS[int(base)] = held = np.cumprod(held, dtype=np.uint64)
    return held[:count]


_POWERS: dict[int, np.ndarray] = {}
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class PrefixHashes:
    """Polynomial hashes of any stretches of some bytes, from one pass over them."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(len(data)), dtype=np.uint64, out=self.sums[1:])
        self.back = powers(len(data) + 1, _INVERSE)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def table(members) -> np.ndarray:
    """Whether each byte satisfies ``members``."""
    return np.array([bool(members(b)) for b in range(256)])


_SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def fold_case(data: np.ndarray) -> np.ndarray:
    """ASCII capitals as small letters."""
    return _SMALL[data]


def slices(batch: pa.RecordBatch, *columns: int, size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with about ``size`` bytes of text in ``columns``, so that the arrays made of them stay small."""
    lengths = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy().astype(np.int64) for c in columns)
    part = np.cumsum(lengths) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """The words of a batch: where each begins and ends in ``data``, and the text it belongs to."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    texts: int

    def hashes(self) -> np.ndarray:
        """A 64-bit number for each word's bytes."""
        return PrefixHashes(self.data).of(self.start, self.end)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array end to end, and where each text begins; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, inside: np.ndarray, fold: bool = True) -> Words:
    """The runs of bytes for which ``inside`` holds, never reaching over the end of a text."""
    data, offsets = text_bytes(texts)
    data = fold_case(data) if fold else data
    member = np.zeros(len(data) + 2, bool)
    member[1:-1] = inside[data]
    begins, ends = member[1:-1] & ~member[:-2], member[1:-1] & ~member[2:]
    # a text's first byte begins a word and its last byte ends one, whatever its neighbour holds
    first, last = offsets[:-1][offsets[:-1] < offsets[1:]], offsets[1:][offsets[:-1] < offsets[1:]] - 1
    begins[first], ends[last] = member[first + 1], member[last + 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    counts = np.diff(np.searchsorted(start, offsets))
    return Words(data, start, end, np.repeat(np.arange(len(texts)), counts), len(texts))
