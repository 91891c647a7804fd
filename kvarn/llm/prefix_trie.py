"""The prefix tree of a corpus of conversations: which openings are shared, by how many, and what sharing saves.

Conversations are sorted by their turns and cut into ranges of even size, so a shard holds
neighbours in the tree, and an opening that a third of them share spreads over many shards.
Each shard packs its part into a double array: a child stands at its parent's BASE plus
the number of its turn, and CHECK there names the parent.  Walking the conversations through the
arrays gives the nodes and their sums.  Only nodes on the edge between two ranges lie in more
than one shard, and their sums are merged at the end.  To add up, every node belongs to the
last shard that holds it, which is also the one that knows whether anything follows it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvarn.session import cut_lineage

#: Turns that a shard holds on average.
SHARD_TURNS = 50_000
#: Up to so many merged nodes are sent to all tasks when children look up their parents.
SENT_NODES = 100_000

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_chars")
_NODES = ("shard int, path string, above string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_chars long, ends array<long>")


class DoubleArray:
    """A trie over turn numbers from 1; slot 0 is the root, and a free slot's ``check`` is -1."""

    def __init__(self) -> None:
        self.base = np.zeros(64, np.int64)
        self.check = np.full(64, -1, np.int64)
        self.check[0] = 0
        self.free = 1

    def _reach(self, slot: int) -> None:
        if slot >= len(self.check):
            more = max(slot + 1, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _fit(self, turns: np.ndarray) -> int:
        """The smallest base that puts all ``turns`` (ascending) on free slots."""
        away, at = turns - turns[0], self.free
        tried = max(1, 65_536 // len(turns))
        while True:
            self._reach(at + tried + int(away[-1]))
            begins = at + np.flatnonzero(self.check[at:at + tried] < 0)
            fits = np.flatnonzero((self.check[begins[:, None] + away] < 0).all(axis=1))
            if len(fits):
                return int(begins[fits[0]] - turns[0])
            at += tried

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Children of nodes that have none yet; the pairs are distinct and in order."""
        if not len(parents):
            return
        begins = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff(np.append(begins, len(parents)))
        for a, n in zip(begins[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            base = self._fit(turns[a:a + n])
            self.base[parents[a]] = base
            self.check[base + turns[a:a + n]] = parents[a]
        # an only child fits anywhere, so these fill the holes
        alone = begins[sizes == 1]
        span = 64
        while True:
            self._reach(self.free + span)
            slots = self.free + np.flatnonzero(self.check[self.free:self.free + span] < 0)
            if len(slots) > len(alone):
                break
            span += span + len(alone)
        self.free = int(slots[len(alone)])
        slots = slots[:len(alone)]
        self.base[parents[alone]] = slots - turns[alone]
        self.check[slots] = parents[alone]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``, or -1."""
        to = self.base[nodes] + turns
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == nodes), to, -1)


def turn_numbers(turns: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Dense numbers from 1 for the distinct rows of ``turns``; siblings mostly get neighbouring ones.

    They are given in order of first appearance, level by level.
    """
    order = np.lexsort((depth, turns[:, 1], turns[:, 0]))
    placed = turns[order]
    new = np.concatenate([[True], (placed[1:] != placed[:-1]).any(axis=1)]) if len(order) else np.zeros(0, bool)
    first = np.lexsort((order[new], depth[order[new]]))
    number = np.empty(len(first), np.int64)
    number[first] = np.arange(1, len(first) + 1)
    out = np.empty(len(order), np.int64)
    out[order] = number[np.cumsum(new) - 1]
    return out


def _paths(turns: np.ndarray, depth: int) -> list[str]:
    """A name for each of the first nodes on a conversation's way, the root included."""
    names, so_far = [], md5(usedforsecurity=False)
    for d in range(depth + 1):
        names.append(so_far.hexdigest())
        so_far.update(turns[d].tobytes() if d < depth else b"")
    return names


def shard_nodes(convs: np.ndarray, sizes: np.ndarray, turns: np.ndarray, chars: np.ndarray, before: int, after: int) -> dict[str, list]:
    """The nodes of one shard, whose conversations come sorted by their turns and then by number.

    ``before`` and ``after`` are the depths down to which its first and last conversation share
    their way with the neighbouring shards, -1 without a neighbour.
    """
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    depth_of = np.arange(len(turns)) - np.repeat(starts, sizes)
    number = turn_numbers(turns, depth_of)
    trie, at = DoubleArray(), np.zeros(len(convs), np.int64)
    levels, members, smallest, length = [np.zeros(1, np.int64)], [np.array([len(convs)])], [np.array([convs.min()])], [np.zeros(1, np.int64)]
    first_way, last_way = [0], [0]
    here = np.arange(len(convs))
    for d in range(int(sizes.max(initial=0))):
        # sorted neighbours share nodes, so a node's members are one run
        here = here[sizes[here] > d]
        turn = number[starts[here] + d]
        pairs = np.unique(np.stack([at[here], turn], 1), axis=0)
        trie.add(pairs[:, 0], pairs[:, 1])
        at[here] = trie.step(at[here], turn)
        run = np.flatnonzero(np.concatenate([[True], at[here][1:] != at[here][:-1]]))
        levels.append(at[here][run])
        members.append(np.diff(np.append(run, len(here))))
        smallest.append(np.minimum.reduceat(convs[here], run))
        length.append(chars[starts[here][run] + d])
        first_way += [int(at[0])] if sizes[0] > d else []
        last_way += [int(at[-1])] if sizes[-1] > d else []

    room = len(trie.check)
    path, owned = {}, np.ones(room, bool)
    for way, conv, depth in ((first_way, 0, before), (last_way, -1, after)):
        if depth >= 0:
            path |= zip(way, _paths(turns[starts[conv]:], depth))
    owned[last_way[:after + 1]] = False

    leaves, saved, children = np.zeros(room, np.int64), np.zeros(room, np.int64), np.zeros(room, np.int64)
    for nodes, n, size in zip(levels[::-1], members[::-1], length[::-1]):
        leaves[nodes] += owned[nodes] & (children[nodes] == 0)
        saved[nodes] += (n - owned[nodes]) * size
        up = trie.check[nodes]
        if nodes[0]:
            np.add.at(leaves, up, leaves[nodes])
            np.add.at(saved, up, saved[nodes])
            np.add.at(children, up, owned[nodes])

    nodes, least = np.concatenate(levels), np.zeros(room, np.int64)
    least[nodes] = np.concatenate(smallest)
    ends: dict[int, list[int]] = {}
    for node, conv in zip(at.tolist(), convs.tolist()):
        ends.setdefault(node, []).append(conv)
    up = trie.check[nodes]
    parent = [None if not node else int(conv) for node, conv in zip(nodes.tolist(), least[up])]
    return {
        "path": [path.get(x) for x in nodes.tolist()],
        "above": [path.get(x) if y else None for x, y in zip(up.tolist(), nodes.tolist())],
        "conv_id": least[nodes], "depth": np.repeat(np.arange(len(levels)), [len(x) for x in levels]), "parent_conv_id": parent,
        "n_convs": np.concatenate(members), "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_chars": saved[nodes],
        "ends": [ends.get(x, []) for x in nodes.tolist()]}


def _common(one: Column, other: Column) -> Column:
    """How many turns two conversations have in common from their start."""
    same = F.zip_with(one, other, lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, F.lit(False))
    # a turn is two numbers
    return F.floor(F.when(differs == 0, F.size(same)).otherwise(differs - 1) / 2).cast("int")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``turns`` (two hashes for each) and ``chars`` of every conversation, in order of turn, role and text."""
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    # the window sorts on disk if need be; what is gathered afterwards is 28 bytes a turn
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    turn = F.struct(place.alias("at"), *[F.xxhash64(F.lit(i), "role", "text").alias(f"h{i}") for i in (1, 2)], F.length("text").alias("chars"))
    whole = said.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        whole = ids.join(whole, "conv_id", "left")
    listed = lambda column, kind: F.coalesce(column, F.array().cast(kind))
    return whole.select("conv_id", listed(F.flatten(F.transform("t", lambda t: F.array(t["h1"], t["h2"]))), "array<long>").alias("turns"),
                        listed(F.col("t.chars"), "array<int>").alias("chars"))


@dataclass(frozen=True)
class PrefixTree:
    """``nodes`` has a row for each distinct opening; ``ends`` says which conversations end there, in pieces that ascend."""

    nodes: DataFrame
    ends: DataFrame


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> PrefixTree:
    """The tree of the openings of conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A node is known by its
    ``depth`` and ``conv_id``, the smallest of the conversations that start with it.  It has
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_chars``: how many characters of its subtree need no second reading if shared openings are read once.

    A null role or text is empty, a null turn comes first, repeated rows are turns of their own,
    and rows without a conversation are left out.  ``conversations`` may name some
    without turns; they end at the root.  No conversations, no nodes.  Other columns take no part.
    """
    whole = cut_lineage(sequences(turns, conversations))
    total = whole.agg(F.sum(F.size("chars"))).first()[0] or 0
    ranged = whole.repartitionByRange(1 + total // shard_turns, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    # stored, so that the shards and what is known of their edges come from one partitioning
    placed = cut_lineage(ranged.select(F.spark_partition_id().alias("shard"), "conv_id", "turns", "chars"))
    edges = placed.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    in_order = Window.orderBy("shard")  # one row per shard
    shared = edges.select("shard", _common(F.lag("last").over(in_order), F.col("first")).alias("before"),
                          _common(F.col("last"), F.lead("first").over(in_order)).alias("after"))
    depths = {r.shard: tuple(-1 if d is None else d for d in r[1:]) for r in shared.collect()}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if held is None or not held.num_rows:
            return
        shard, convs, turns_, chars = (held.column(i).combine_chunks() for i in range(4))
        numbers = turns_.flatten().to_numpy().reshape(-1, 2)
        found = shard_nodes(convs.to_numpy(), chars.value_lengths().to_numpy().astype(np.int64), numbers,
                            chars.flatten().to_numpy().astype(np.int64), *depths[shard[0].as_py()])
        table = pa.table({
            "shard": pa.array(np.full(len(found["depth"]), shard[0].as_py(), np.int32)),
            **{name: pa.array(column, pa.string() if name in ("path", "above") else pa.list_(pa.int64()) if name == "ends" else pa.int64())
               for name, column in found.items()}})
        yield from table.to_batches(max_chunksize=10_000)

    parts = cut_lineage(placed.mapInArrow(build, _NODES))
    edge = parts.where("path is not null")
    merged = cut_lineage(edge.groupBy("path").agg(
        F.first("above").alias("above"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in _COUNTS]))
    parents = merged.select(F.col("path").alias("_path"), F.col("conv_id").alias("_conv"))
    if merged.count() <= SENT_NODES:
        parents = F.broadcast(parents)
    inner = parts.where("path is null")
    columns = ["above", "conv_id", "depth", "parent_conv_id", *_COUNTS]
    nodes = inner.select(*columns).unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    nodes = nodes.join(parents, F.col("above") == F.col("_path"), "left").withColumn("parent_conv_id", F.coalesce("_conv", "parent_conv_id"))
    named = edge.select("path", "depth", "shard", "ends").join(parents, F.col("path") == F.col("_path")).withColumnRenamed("_conv", "conv_id")
    ends = inner.unionByName(named, allowMissingColumns=True).where(F.size("ends") > 0)
    return PrefixTree(nodes.select(*columns[1:]), ends.select("conv_id", "depth", F.col("shard").alias("piece"), F.col("ends").alias("conversations")))
