"""Documents packed into training sequences by best fit with conflicts.

Two documents of one source, or two copies of one text, never share a sequence.
Open sequences are ordered by the room they have left and carry a bitmap of their
sources and one of their duplicate clusters; the search starts at the tightest
sequence with enough room and goes on to the next larger one until neither bitmap
objects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents that are packed together; the sequences left half empty at the end are few beside that.
GROUP_ROWS = 8_000


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each item, longest item first; ``sources`` and ``clusters`` count from 0, -1 conflicts with nothing."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some open sequence has room r
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    chosen = np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        source = 1 << int(sources[item]) if sources[item] >= 0 else 0
        cluster = 1 << int(clusters[item]) if clusters[item] >= 0 else 0
        found, later = -1, rooms >> length
        room = length - 1
        while later and found < 0:
            step = (later & -later).bit_length()
            room, later = room + step, later >> step
            found = next((s for s in by_room[room] if not (source_bits[s] & source or cluster_bits[s] & cluster)), -1)
        if found < 0:
            found, room = len(source_bits), capacity
            source_bits.append(0)
            cluster_bits.append(0)
        else:
            by_room[room].remove(found)
            if not by_room[room]:
                rooms ^= 1 << room
        source_bits[found] |= source
        cluster_bits[found] |= cluster
        by_room[room - length].append(found)
        rooms |= 1 << (room - length)
        chosen[item] = found
    return chosen


def pack(docs: DataFrame, capacity: int, key: str = "doc_id", length: str = "n_tokens", source: str = "source",
         cluster: str = "cluster", rows: int | None = None) -> DataFrame:
    """One row per piece of a document: ``key``, ``first`` (its first token), ``size``, ``sequence`` and ``place``.

    A document longer than ``capacity`` is cut; its full pieces are sequences of
    their own and the rest is packed.  Every document has at least one row, also
    when it is empty.  Rows are dealt by hash into groups of about ``GROUP_ROWS``
    and each group is packed on its own, so one source or cluster holding a third
    of all rows is spread like any other.  A null length counts as 0; a null source
    or cluster conflicts with nothing; repeated keys are packed as documents of
    their own.  ``rows`` is about how many there are; they are counted if it isn't given.
    """
    groups = max(1, round((docs.count() if rows is None else rows) / GROUP_ROWS))
    items = docs.select(
        F.col(key), F.greatest(F.coalesce(F.col(length).cast("long"), F.lit(0)), F.lit(0)).alias("_length"),
        F.col(source).cast("string").alias("_source"), F.col(cluster).cast("string").alias("_cluster"))
    items = items.withColumn("_group", F.pmod(F.xxhash64(key, "_length"), F.lit(groups)).cast("int"))

    def one_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        group = table.column("_group")[0].as_py()
        lengths = table.column("_length").to_numpy()
        code = lambda name: pd.factorize(table.column(name).to_pandas())[0]
        full, rest = lengths // capacity, lengths % capacity
        packed = (rest > 0) | (full == 0)
        chosen = best_fit(rest[packed], code("_source")[packed], code("_cluster")[packed], capacity)
        # the pieces that fill a sequence are numbered after the shared sequences
        row = np.concatenate([np.flatnonzero(packed), np.repeat(np.arange(len(full)), full)])
        sequence = np.concatenate([chosen, np.arange(full.sum()) + (chosen.max(initial=-1) + 1)])
        piece = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)
        first = np.concatenate([full[packed], piece]) * capacity
        size = np.concatenate([rest[packed], np.full(full.sum(), capacity)])
        order = np.lexsort((-size, sequence))
        ranks = np.arange(len(order)) - np.searchsorted(sequence[order], sequence[order])
        columns = [first[order], size[order], sequence[order] + (group << 32), ranks]
        yield pa.record_batch([table.column(0).combine_chunks().take(pa.array(row[order])), *[pa.array(c, pa.int64()) for c in columns]],
                              [key, "first", "size", "sequence", "place"])

    def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows come sorted by group; a group is packed when its last row has been read."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            codes = batch.column("_group").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]
            for a, b in zip(edges, edges[1:]):
                if held and b > a and held[-1].column("_group")[0].as_py() != codes[a]:
                    yield from one_group(held)
                    held = []
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield from one_group(held)

    kind = docs.schema[key].dataType.simpleString()
    dealt = items.repartition(groups, "_group").sortWithinPartitions("_group", "_length", key)
    return dealt.mapInArrow(by_group, f"`{key}` {kind}, first long, size long, sequence long, place long")
