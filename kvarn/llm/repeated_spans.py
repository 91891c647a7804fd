"""Byte strings that occur more than once anywhere in a corpus, removed from every text.

Every string of ``SPAN`` bytes has an anchor: the ``GRAM`` bytes in it with the
smallest hash.  Equal strings have equal anchors, so it is enough to compare the
strings around equal anchors.  Prefix polynomial hashes give the hash of any
stretch in two look-ups.  Where all bytes around an anchor occur twice, hashes alone
settle it; where only a part does, the stretches are brought together, their
strings are sorted by hash, and neighbours that agree are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvarn.llm.words import PrefixHashes, mix, text_bytes
from kvarn.session import cut_lineage

SPAN, GRAM = 200, 64
_WINDOW = SPAN - GRAM + 1
#: Bytes that are hashed at a time; a longer text is cut, its pieces overlapping by a span.
CHUNK = 1_000_000
#: Classes of row hashes sent to all tasks when texts are looked up: a fixed bound.
ROW_CLASSES = 1 << 20


def anchors(data: np.ndarray, starts: np.ndarray, hashes: PrefixHashes) -> np.ndarray:
    """The anchor of the span at each of ``starts``: its leftmost smallest gram.

    Minima of blocks from the left and from the right make every window's minimum
    out of two values; the low byte holds the place inside a block.
    """
    count = len(data) - GRAM + 1
    blocks = -(-count // _WINDOW) + 1
    grid = np.full(blocks * _WINDOW, np.uint64(2**64 - 1))
    place = np.arange(count)
    grid[:count] = hashes.of(place, place + GRAM)
    grid = (grid.reshape(blocks, _WINDOW) & ~np.uint64(255)) | np.arange(_WINDOW, dtype=np.uint64)
    ahead = np.minimum.accumulate(grid, axis=1)
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1]
    block, at = starts // _WINDOW, starts % _WINDOW
    left, right = behind[block, at], ahead[np.minimum(block + 1, blocks - 1), at - 1]
    first = (at == 0) | (left >> np.uint64(8) <= right >> np.uint64(8))
    return np.where(first, block * _WINDOW + (left & np.uint64(255)).astype(np.int64),
                    (block + 1) * _WINDOW + (right & np.uint64(255)).astype(np.int64))


def chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of about ``CHUNK`` at a time: the bytes, where each piece begins, its row and its offset in the text."""
    data, offsets = text_bytes(texts)
    pieces = [(row, at, min(at + CHUNK + SPAN - 1, b)) for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
              for at in range(a, max(b - SPAN + 1, a), CHUNK)]
    held, size = [], 0
    for piece in [*pieces, None]:
        if held and (piece is None or size > CHUNK):
            rows, begins, ends = (np.array(x) for x in zip(*held))
            lengths = ends - begins
            yield np.concatenate([data[a:b] for _, a, b in held]), np.cumsum(lengths) - lengths, rows, begins - offsets[rows]
            held, size = [], 0
        if piece:
            held.append(piece)
            size += piece[2] - piece[1]


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor of each text: its hash, that of all spans it stands for, and where those begin.

    Equal surroundings that meet here already are ``known`` to repeat; one of them
    keeps the anchor's hash, the others get one of their own, so that a passage
    found everywhere doesn't gather in one task.
    """
    for batch in batches:
        row_ids = batch.column(0).to_numpy()
        for data, begins, rows, offsets in chunks(batch.column(1)):
            sizes = np.diff(np.append(begins, len(data)))
            spans = np.maximum(sizes - SPAN + 1, 0)
            piece = np.repeat(np.arange(len(begins)), spans)
            starts = np.arange(len(piece)) - np.repeat(np.cumsum(spans) - spans, spans) + begins[piece]
            if not len(starts):
                continue
            hashes = PrefixHashes(data)
            anchor = anchors(data, starts, hashes)
            new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])]))
            low, high, anchor, piece = starts[new], starts[np.append(new[1:], len(starts)) - 1], anchor[new], piece[new]
            around = mix(hashes.of(low, high + SPAN) + ((anchor - low) * 256 + high - low).astype(np.uint64))
            text_low, owner, gram = low - begins[piece] + offsets[piece], row_ids[rows[piece]], hashes.of(anchor, anchor + GRAM)
            _, first, same, times = np.unique(mix(gram) + around, return_index=True, return_inverse=True, return_counts=True)
            surplus = first[same] != np.arange(len(gram))
            gram[surplus] = mix(mix(owner[surplus].view(np.uint64)) + text_low[surplus].astype(np.uint64))
            yield pa.record_batch([
                pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)), pa.array(owner), pa.array(text_low),
                pa.array((high - low + 1).astype(np.int32)), pa.array(times[same] > 1)],
                ["anchor", "around", "row", "low", "spans", "known"])


def shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches that come sorted by anchor: the parts covered by spans that another stretch of the anchor holds too."""
    def settle(group: pa.RecordBatch) -> pa.RecordBatch:
        data, begins = text_bytes(group.column(4).cast(pa.large_binary()).view(pa.large_string()))
        begins = begins[:-1]
        counts = group.column(3).to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(counts)), counts)
        starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[owner]
        keys = PrefixHashes(data).of(starts, starts + SPAN) ^ mix(group.column(0).to_numpy().view(np.uint64))[owner]
        order = np.argsort(keys, kind="stable")
        same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
        twice = np.zeros(len(keys), bool)
        twice[order] = same[:-1] | same[1:]
        partner = np.zeros(len(keys), np.int64)
        partner[order] = np.where(same[:-1], np.roll(order, 1), np.roll(order, -1))
        changes = owner[1:] != owner[:-1]
        first = np.flatnonzero(twice & np.concatenate([[True], ~twice[:-1] | changes]))
        last = np.flatnonzero(twice & np.concatenate([~twice[1:] | changes, [True]]))
        equal = np.ones(len(first), bool)
        for at in range(0, len(first), 20_000):
            for end in (first[at:at + 20_000], last[at:at + 20_000]):
                reach = np.arange(SPAN)
                equal[at:at + 20_000] &= (data[starts[end][:, None] + reach] == data[starts[partner[end]][:, None] + reach]).all(1)
        first, last = first[equal], last[equal]
        shift = group.column(2).to_numpy()[owner[first]] - begins[owner[first]]
        return pa.record_batch([group.column(1).take(pa.array(owner[first])), pa.array(starts[first] + shift), pa.array(starts[last] + shift + SPAN)],
                               ["row", "a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        codes = batch.column(0).to_numpy()
        # the last anchor may go on in the next batch
        cut = int(np.searchsorted(codes, codes[-1], "left")) if len(codes) else 0
        if cut or (held and len(codes) and held[-1].column(0)[0].as_py() != codes[0]):
            ready = pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()
            held = []
            yield from map(settle, ready)
        if len(codes):
            held.append(batch.slice(cut))
    if held:
        yield from map(settle, pa.Table.from_batches(held).combine_chunks().to_batches())


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the bytes left.

    A byte goes if it lies in any string of ``SPAN`` bytes that also starts
    elsewhere in the corpus.  Texts are compared whole, as UTF-8; null is empty;
    texts shorter than a span stay as they are.  A repeated row is a copy like any
    other.  A row is known by a 64-bit hash of its key and text.
    """
    source = docs.select(F.xxhash64(key, text).alias("row"), F.col(key), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    found = source.select("row", "text").mapInArrow(find_anchors, "anchor long, around long, row long, low long, spans int, known boolean")
    same = Window.partitionBy("anchor")
    ordered = same.orderBy("around")
    marked = found.withColumns({
        "again": (F.lag("around").over(ordered) == F.col("around")), "more": (F.lead("around").over(ordered) == F.col("around")),
        "mixed": F.min("around").over(same) != F.max("around").over(same)})
    again, more = F.coalesce("again", F.lit(False)), F.coalesce("more", F.lit(False))
    marked = cut_lineage(marked.select("anchor", "row", "low", "spans", (again | more | F.col("known")).alias("whole"), (F.col("mixed") & ~again).alias("compare"))
                         .where("whole or compare"))

    asked = marked.where("compare").groupBy("row").agg(F.collect_list(F.struct("anchor", "low", "spans")).alias("asked"))
    of_class = F.pmod("row", F.lit(ROW_CLASSES)).alias("class")
    # at most ROW_CLASSES rows; a class may let other texts pass, the join after it does not
    classes = F.broadcast(marked.where("compare").select(of_class).distinct())
    texts = source.select("row", "text", of_class).join(classes, "class", "left_semi").dropDuplicates(["row"])
    each = texts.select("row", F.encode("text", "utf-8").alias("bytes")).join(asked, "row").select("row", "bytes", F.explode("asked").alias("s"))
    stretches = each.select("s.anchor", "row", "s.low", "s.spans", F.expr(f"substring(bytes, cast(s.low + 1 as int), s.spans + {SPAN - 1})").alias("stretch"))
    parts = stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(shared_parts, "row long, a long, b long")

    whole = marked.where("whole").select("row", F.col("low").alias("a"), (F.col("low") + F.col("spans") + SPAN - 1).alias("b"))
    lists = whole.union(parts).groupBy("row").agg(F.sort_array(F.collect_set(F.struct("a", "b"))).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for content, cuts in zip(batch.column(1), batch.column(2)):
                content, left, at, runs = content.as_py().encode("utf-8"), [], 0, 0
                for part in cuts.as_py() or ():
                    # parts that touch make one run
                    if part["a"] > at or not runs:
                        left.append(content[at:part["a"]])
                        runs += 1
                    at = max(at, part["b"])
                left.append(content[at:])
                kept = b"".join(left)
                rows.append((len(content), len(content) - len(kept), runs, kept))
            columns = zip(*rows) if rows else [()] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]], [key, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return source.join(lists, "row", "left").select(key, "text", "cuts").mapInArrow(
        cut, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
