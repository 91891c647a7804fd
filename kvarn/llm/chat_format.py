r"""Chat transcripts as token sequences with a loss mask.

A turn becomes ``<turn>`` role ``<says>`` text ``</turn>``.  The three markers are
reserved token ids above the vocabulary, role and text are encoded on their own,
so no token ever spans a marker.  The markers' spellings occurring in a role or a
text are escaped with backslashes; n backslashes before a marker become 2n + 1,
which ``unescape`` undoes exactly.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern of the rank files of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKERS = ("<turn>", "<says>", "</turn>")

_MARKER = "|".join(map(re.escape, MARKERS))
_PLAIN, _ESCAPED = re.compile(rf"(\\*)({_MARKER})"), re.compile(rf"(\\+)({_MARKER})")


def escape(text: str) -> str:
    """``text`` with every marker spelling made harmless."""
    return _PLAIN.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ids of a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}


def _encoding(ranks: dict[bytes, int]) -> tuple[tiktoken.Encoding, int]:
    """The encoding and the id of the first marker."""
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), max(ranks.values()) + 1


def assemble(encoding: tiktoken.Encoding, first: int, roles: list[str], texts: list[str], learn: str):
    """The token ids of some turns in one array, where each turn ends, and the loss mask.

    Five segments make a turn.  Prefix sums over their lengths give every
    segment's place; the mask is the prefix sum of +1 where a learnt text begins
    and -1 where it ends.
    """
    spoken = encoding.encode_ordinary_batch([escape(x) for pair in zip(roles, texts) for x in pair], num_threads=1)
    segments = [[first], [], [first + 1], [], [first + 2]] * len(roles)
    segments[1::5], segments[3::5] = spoken[::2], spoken[1::2]
    ends = np.cumsum([len(s) for s in segments], dtype=np.int64)
    steps = np.zeros((ends[-1] if len(ends) else 0) + 1, np.int8)
    learnt = np.array([r == learn for r in roles], bool)
    # an empty text begins where it ends: both steps fall on one place and cancel
    np.add.at(steps, ends[2::5][learnt], 1)
    np.add.at(steps, ends[3::5][learnt], -1)
    ids = np.fromiter((i for s in segments for i in s), np.int32, len(steps) - 1)
    return ids, ends[4::5], np.cumsum(steps[:-1], dtype=np.int8).astype(bool)


def format_turns(turns: DataFrame, ranks_path: str, learn: str = "assistant", conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: ``conv_id``, ``position`` (from 1), ``start`` (first token in the conversation),
    ``input_ids`` and ``loss_mask`` (true on the tokens of ``learn``'s texts).

    Turns are encoded where they lie, before the one shuffle that puts a
    conversation in order, so a conversation holding a large share of all rows is
    still encoded by every task.  Equal turn numbers are ordered by role and text;
    repeated rows stay.  A null role or text counts as empty, a null conversation
    is a conversation of its own, null turn numbers come first.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, first = _encoding(ranks.value)
        for batch in batches:
            ids, ends, mask = assemble(encoding, first, batch.column(2).to_pylist(), batch.column(3).to_pylist(), learn)
            places = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield pa.record_batch(
                [*batch.columns, pa.ListArray.from_arrays(places, pa.array(ids)), pa.ListArray.from_arrays(places, pa.array(mask))],
                ["conv_id", "turn", "role", "text", "input_ids", "loss_mask"])

    filled = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
                          *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    schema = T.StructType([*filled.schema.fields, T.StructField("input_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("loss_mask", T.ArrayType(T.BooleanType()))])
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.size("input_ids")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return filled.mapInArrow(encode, schema).select(
        "conv_id", F.row_number().over(in_order).alias("position"), F.coalesce(before, F.lit(0)).alias("start"), "input_ids", "loss_mask")


def transcript_digests(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """What the token sequences say, read back from the ids and the mask alone.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, newline, text and
    newline of each turn; ``loss_chars`` and ``loss_sha256`` of the text under the
    mask; ``formatted_chars``, the length of the sequence written out.  A task
    reads its conversations turn by turn and keeps only running hashes.
    """
    ranks = formatted.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, first = _encoding(ranks.value)
        decode = lambda ids: encoding.decode_bytes(ids.tolist()).decode("utf-8")
        open_now, done, key_type = None, [], None

        def closed() -> list:
            key, count, said, learnt, learnt_chars, chars = open_now
            return [key, count, said.hexdigest(), learnt_chars, learnt.hexdigest(), chars]

        def rows() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 6
            types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                if open_now is None or open_now[0] != key:
                    done += [closed()] if open_now else []
                    open_now = [key, 0, sha256(), sha256(), 0, 0]
                says = int(np.flatnonzero(ids == first + 1)[0])
                role, text, learnt = decode(ids[1:says]), decode(ids[says + 1:-1]), unescape(decode(ids[mask]))
                open_now[1] += 1
                open_now[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                open_now[3].update(learnt.encode())
                open_now[4] += len(learnt)
                open_now[5] += len(role) + len(text) + sum(map(len, MARKERS))
            yield rows()
            done.clear()
        if open_now:
            done.append(closed())
            yield rows()

    types = [T.LongType(), T.StringType(), T.LongType(), T.StringType(), T.LongType()]
    schema = T.StructType([formatted.schema["conv_id"], *map(T.StructField, names[1:], types)])
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "input_ids", "loss_mask").mapInArrow(read_back, schema)
