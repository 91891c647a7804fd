"""Texts whose word n-gram sets overlap by a share or more, and the groups they form.

The universe of n-grams is hashed into segments, their number set by a set's size
band.  Two similar sets differ in few n-grams, so some segments hold the same ones
in both; these segments' contents are the signatures under which texts meet, and
every pair that meets is then compared exactly.

What is indexed depends on its cost.  Large sets index ``SEGMENTS`` segments, and only
those with several n-grams, which texts that merely share a frequent passage seldom have
in common.  A pair right at the threshold of 0.75 shares 12 to 16 of them on average, and
none with a probability of a few in a million.  Small sets have too few n-grams for that:
they index all segments, each also with any one n-gram deleted, and by counting, some
segment then differs in one n-gram at most.

Pairs that meet by chance are told apart before any text is fetched.  Each set keeps the
parities of its n-gram counts over ``SKETCH`` x 64 cells: two sets differ in at least as many
n-grams as in cells, so a pair with too many different cells can't be similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvarn.llm.components import connected_components
from kvarn.llm.words import mix, powers, slices, split_words, table
from kvarn.session import cut_lineage

WORD = 5
#: Segments that a large set indexes, and the n-grams that one must hold.
SEGMENTS = 80
FULL = 3
#: Below this size the one-deletion neighbourhoods of all segments are indexed.
SMALL = 48
#: Numbers of 64 bits that hold a set's parities.
SKETCH = 8
#: Classes of row keys sent to all tasks when texts are looked up: a fixed bound.
KEY_CLASSES = 1 << 20

_BLANK = b"\x20\t\n\v\f\r"
_IN_WORD = table(lambda b: b not in _BLANK)


def sort_within(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """``values``, which come in order of ``owner``, sorted among those of one owner."""
    values = values.copy()
    edges = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(values)]
    for a, b in zip(edges, edges[1:]):
        values[a:b].sort()
    return values


def shingles(texts: pa.Array, words: int = WORD) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as numbers, with the text of each, in order of text.

    A text with fewer words has its whole sequence as one n-gram; one without words has none.
    """
    found = split_words(texts, _IN_WORD)
    hashes, owner = found.hashes(), found.text
    if not len(hashes):
        return hashes, owner
    counts = np.bincount(owner, minlength=found.texts)
    last = np.cumsum(counts)[owner]
    place = np.arange(len(hashes))
    begins = (place + words <= last) | (place == last - counts[owner])
    size = np.minimum(words, last - place)
    grams = np.zeros(len(hashes), np.uint64)
    weights = powers(words + 1)
    for i in range(min(words, len(hashes))):
        # words beyond the end of a short text count as nothing
        grams[:len(hashes) - i] += np.where(i < size[:len(hashes) - i], hashes[i:] * weights[i + 1], np.uint64(0))
    grams, owner = mix(grams + size.astype(np.uint64))[begins], owner[begins]
    grams = sort_within(grams, owner)
    new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])])
    return grams[new], owner[new]


def _sums(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Sums modulo 2 ** 64 per text, for values in order of text."""
    ends = np.cumsum(np.bincount(owner, minlength=texts))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=total[1:])
    return total[ends] - total[np.concatenate([[0], ends[:-1]])]


def set_ids(grams: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit numbers for each set."""
    return mix(_sums(mix(grams), owner, texts)), mix(_sums(mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)), owner, texts))


def parities(grams: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Per set, ``SKETCH`` numbers whose bits tell whether an odd count of its n-grams falls in each cell."""
    cells = 64 * SKETCH
    place = owner * cells + (mix(grams ^ np.uint64(0x5C5C5C5C5C5C5C5C)) % np.uint64(cells)).astype(np.int64)
    odd = np.bincount(place, minlength=texts * cells).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(texts, SKETCH)


def _may_be_similar(percent: int, one: str, other: str) -> Column:
    """Whether the parities of two sets, the structs ``one`` and ``other``, allow their overlap to reach ``percent``."""
    differ = sum(F.bit_count(F.col(f"{one}.p{i}").bitwiseXOR(F.col(f"{other}.p{i}"))) for i in range(SKETCH))
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{one}.n") + F.col(f"{other}.n"))


def signatures(grams: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures under which the sets can meet, and the text of each.

    A size band reaches from a power of two (times 3) to the next.  A set uses the
    segments of its own band, and those of the next band if it can have a partner there.
    """
    sizes = np.bincount(owner, minlength=texts)
    signs, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    own = np.maximum(np.floor(np.log2(np.maximum(sizes, 1) / 3)), -2).astype(np.int64)
    for band in range(int(own.min(initial=0)), int(own.max(initial=0)) + 2):
        low = 3 * 2.0 ** band
        joins = (sizes > 0) & ((own == band) | ((own == band - 1) & (sizes >= 0.75 * low)))
        held = joins[owner]
        if held.any():
            # the texts of a band are numbered anew, so that tables over texts and segments stay small
            number = np.cumsum(joins) - 1
            found = (_small_signatures if low < SMALL else _large_signatures)(grams[held], number[owner[held]], int(joins.sum()), band, low)
            signs.append(found[0])
            holders.append(np.flatnonzero(joins)[found[1]])
    return np.concatenate(signs), np.concatenate(holders)


def _large_signatures(gram: np.ndarray, text: np.ndarray, texts: int, band: int, low: float) -> tuple[np.ndarray, np.ndarray]:
    """The contents of ``SEGMENTS`` segments, from as many partitions of the universe as that takes."""
    count = int(low / 3)
    signs, holders = [], []
    for partition in range(-(-SEGMENTS // count)):
        segment = ((mix(gram + np.uint64(1000 * partition + band + 77)) >> np.uint64(32)) % np.uint64(count)).astype(np.int64)
        used = min(count, SEGMENTS - partition * count)
        place = (text * used + segment)[segment < used]
        content = np.zeros(texts * used, np.uint64)
        np.add.at(content, place, mix(gram[segment < used]))
        full = np.flatnonzero(np.bincount(place, minlength=texts * used) >= FULL)
        salt = (full % used + partition * count + (band + 3) * 100_000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        signs.append(mix(content[full] ^ mix(salt)))
        holders.append(full // used)
    return np.concatenate(signs), np.concatenate(holders)


def _small_signatures(gram: np.ndarray, text: np.ndarray, texts: int, band: int, low: float) -> tuple[np.ndarray, np.ndarray]:
    """The contents of all segments, whole and with any one n-gram deleted."""
    count = int(0.29 * low) + 2
    segment = ((mix(gram + np.uint64(band + 77)) >> np.uint64(32)) % np.uint64(count)).astype(np.int64)
    order = np.argsort(text * count + segment, kind="stable")
    gram, place = gram[order], (text * count + segment)[order]
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    held_by = np.diff(np.append(first, len(place)))
    content, place = np.add.reduceat(mix(gram), first), place[first]
    salt = mix((place % count + count * np.int64(band + 3)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    rest = np.repeat(content, held_by) - mix(gram)
    many = np.repeat(held_by, held_by) > 1
    signs = [mix(content ^ salt), mix(rest ^ np.repeat(salt, held_by))[many]]
    holders = [place // count, (np.repeat(place, held_by) // count)[many]]
    if low < 16:  # so small a set can lie in one segment: its n-grams are signatures as well
        signs.append(mix(gram + np.uint64(band + 1000)))
        holders.append(np.repeat(place, held_by) // count)
    return np.concatenate(signs), np.concatenate(holders)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of set ids whose texts' sets overlap by ``percent`` of their union or more."""
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 2, 3):
                one, of_one = shingles(batch.column(2))
                two, of_two = shingles(batch.column(3))
                grams, owner = np.concatenate([one, two]), np.concatenate([of_one, of_two])
                order = np.argsort(owner, kind="stable")
                owner = owner[order]
                grams = sort_within(grams[order], owner)
                common = owner[1:][(grams[1:] == grams[:-1]) & (owner[1:] == owner[:-1])]
                shared = np.bincount(common, minlength=batch.num_rows)
                union = np.bincount(owner, minlength=batch.num_rows) - shared
                near = pa.array(100 * shared >= percent * union)
                yield pa.record_batch([batch.column(0).filter(near), batch.column(1).filter(near)], ["a", "b"])

    return both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable over links.

    Texts with equal sets are one class, counted before they are shuffled, and only
    classes are compared.  Under each signature all classes are first compared with the
    one that has most in common with others, which joins a large group of near copies by one link each.  Then
    only pairs that share a signature but are not yet in one group are compared, until
    all such pairs have been.  Null, empty and blank texts have no n-grams and are
    linked with nothing; repeated rows belong together; a null key is never a component.
    """
    key_type = docs.schema[key]
    source = docs.select(key, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    cells = [f"p{i}" for i in range(SKETCH)]
    described = T.StructType([key_type, *[T.StructField(n, T.LongType()) for n in ("n_shingles", "id", "id2", *cells)]])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                grams, owner = shingles(batch.column(1))
                one, two = set_ids(grams, owner, batch.num_rows)
                size = np.bincount(owner, minlength=batch.num_rows)
                yield pa.record_batch([batch.column(0), pa.array(size), _signed(one), _signed(two),
                                       *map(pa.array, parities(grams, owner, batch.num_rows).T.copy())], described.names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                grams, owner = shingles(batch.column(1))
                one, _ = set_ids(grams, owner, batch.num_rows)
                # copies within the batch index once
                first = np.zeros(batch.num_rows, bool)
                first[np.unique(one, return_index=True)[1]] = True
                signs, holders = signatures(grams[first[owner]], owner[first[owner]], batch.num_rows)
                yield pa.record_batch([_signed(signs), _signed(one[holders])], ["signature", "id"])

    sets = cut_lineage(source.mapInArrow(describe, described))
    sketch = F.struct(F.col("n_shingles").alias("n"), *cells)
    classes = cut_lineage(sets.where("n_shingles > 0").groupBy("id", "id2").agg(F.min(key).alias("first"), F.first(sketch).alias("sketch")))
    # equal ids lie side by side, so a row is of use only if a neighbour's id differs
    near = Window.partitionBy("signature").orderBy("id")
    signed = source.mapInArrow(index, "signature long, id long")
    beside = signed.select("signature", "id", F.lag("id").over(near).alias("before"), F.lead("id").over(near).alias("after"))
    met = cut_lineage(beside.where("before != id or after != id").select("signature", "id").distinct())
    # of a text and its many variants, the text itself has the most signatures in common with others
    shared = met.groupBy("signature").agg(F.count(F.lit(1)).alias("rows"))
    common = met.join(shared, "signature").groupBy("id").agg(F.sum("rows").alias("common"))
    hub = met.join(common, "id").groupBy("signature").agg(F.max_by("id", F.struct("common", "id")).alias("hub"))
    sketches = classes.select("id", "sketch").dropDuplicates(["id"])

    def texts_of(pairs: DataFrame) -> DataFrame:
        """One text for each set id in ``pairs``."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(classes, "id").select("id", F.col("first").alias("_first"))
        of_class = lambda c: F.pmod(F.xxhash64(c), F.lit(KEY_CLASSES)).alias("_class")
        # at most KEY_CLASSES rows; a class may let other texts pass, the join after it does not
        likely = source.withColumn("_class", of_class(F.col(key))).join(F.broadcast(wanted.select(of_class(F.col("_first"))).distinct()), "_class", "left_semi")
        return cut_lineage(likely.join(wanted, likely[key] == wanted["_first"]).select("id", "text").dropDuplicates(["id"]))

    starred = met.join(hub, "signature").where("id != hub")
    hubs = starred.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    hubs = hubs.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("one")), "a")
    hubs = hubs.join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("other")), "b")
    hubs = cut_lineage(hubs.where(_may_be_similar(percent, "one", "other")).select("a", "b"))
    links = cut_lineage(similar_pairs(hubs, texts_of(hubs), percent))
    groups = connected_components(links)

    placed = met.join(groups.withColumnRenamed("node", "id"), "id", "left").select("signature", "id", F.coalesce("component", "id").alias("group"))
    split = placed.groupBy("signature").agg(F.min("group").alias("g"), F.max("group").alias("h"), F.count(F.lit(1)).alias("rows")).where("g != h")
    # the signatures of one passage are held by equally many texts, so they follow each other in every text's order
    in_order = Window.partitionBy("id").orderBy("rows", "signature")
    apart = placed.join(split.select("signature", "rows"), "signature").withColumn("before", F.lag("signature").over(in_order))
    apart = cut_lineage(apart.drop("rows").join(sketches, "id"))
    side = lambda n, g, before, sketch: apart.select(
        "signature", F.col("id").alias(n), F.col("group").alias(g), F.col("before").alias(before), F.col("sketch").alias(sketch))
    # a pair counts where a run of common signatures begins: its first one has no common one before it
    begins = F.coalesce(F.col("before") != F.col("before_too"), F.lit(True))
    likely = side("a", "g", "before", "one").join(side("b", "h", "before_too", "other"), "signature").where("a < b and g != h").where(begins).where(
        _may_be_similar(percent, "one", "other")).select("a", "b")
    likely = likely.distinct()
    pairs = cut_lineage(likely.join(hubs, ["a", "b"], "left_anti"))
    more = cut_lineage(similar_pairs(pairs, texts_of(pairs), percent))
    groups = groups if more.isEmpty() else connected_components(links.union(more))

    placed = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("component", "id"))
    smallest = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "group").select("id", "id2", "component_id")
    return sets.join(named, ["id", "id2"], "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
