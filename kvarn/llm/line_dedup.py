"""Repeated lines removed across a corpus, small edits included, with SQL functions only.

Exact repeats meet through hashes.  For near repeats within ``edits`` character
edits a line is cut into segments: each edit touches one of them, so two near lines
share the others, whole and almost in place.  Every line offers the segments of its
own cut and looks for those that lines of its own or a slightly smaller length would
offer.  Lines that meet are compared by Spark's banded edit distance.
"""

from __future__ import annotations

from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvarn.session import cut_lineage

#: In lines with fewer characters one edit makes another heading, date or number, so only exact repeats of them go.
LEAST_CHARS = 30
#: Segments of a line whose variants are told apart, for one edit.
FINE_PARTS = 16
#: Classes of line hashes sent to all tasks when texts are looked up: a fixed bound.
HASH_CLASSES = 1 << 20


def _patterns(edits: int, parts: int, shorter: int) -> set[tuple]:
    """Which stretches two near lines share when the smaller one, ``shorter`` by so many characters, is cut into ``parts``.

    At most ``edits`` segments are touched; each may move what follows it.  A
    stretch is its first segment, the segment after it and how far it has moved.
    """
    found = set()
    for touched in combinations(range(parts), edits):
        for steps in product(range(-edits, edits + 1), repeat=edits):
            if sum(steps) == shorter and sum(map(abs, steps)) <= edits:
                edges, moved = [-1, *touched, parts], [0, *accumulate(steps)]
                found.add(tuple((a + 1, b, by) for a, b, by in zip(edges, edges[1:], moved) if b > a + 1))
    return found


def _signature(line: Column, parts: int, less: Column | int, name: Column, stretches: list) -> Column:
    """The hash of some stretches of ``line`` as a line smaller by ``less`` characters would cut it."""
    length = F.length(line) - less
    size, longer = F.floor(length / parts), length % parts
    # the last segments are one character longer if the length doesn't divide
    start = lambda i: size * i + F.greatest(F.lit(0), i - parts + longer)
    pieces = [F.substring(line, (start(a) + by + 1).cast("int"), (start(b) - start(a)).cast("int")) for a, b, by in stretches]
    return F.xxhash64(length, name, *pieces)


def _named(edits: int, parts: int, smaller: range) -> list[tuple[int, str, tuple]]:
    """All patterns: how much smaller, the segments shared, and the stretches."""
    return [(less, ",".join(f"{a}-{b}" for a, b, _ in stretches), stretches)
            for less in smaller for stretches in sorted(_patterns(edits, parts, less))]


def coarse_signatures(line: Column, edits: int) -> Column:
    """The hashes under which ``line`` can meet any near line, from as few segments as there can be."""
    return F.array_distinct(F.array(*[
        _signature(line, edits + 1, less, F.lit(name), [tuple(map(F.lit, s)) for s in stretches])
        for less, name, stretches in _named(edits, edits + 1, range(edits + 1))]))


def fine_signatures(texts: DataFrame, edits: int, smaller: range, side: int) -> DataFrame:
    """``signature`` and the hashes of the line, a row for each pattern of fine segments."""
    parts = max(edits + 1, FINE_PARTS // edits)
    empty = (0, 0, 0)
    patterns = F.array(*[
        F.struct(F.lit(less).alias("less"), F.lit(name).alias("name"), *[
            F.struct(*[F.lit(v).alias(n) for n, v in zip("abm", (*stretches, *[empty] * edits)[i])]).alias(f"s{i}") for i in range(edits + 1)])
        for less, name, stretches in _named(edits, parts, smaller)])
    each = texts.select("a", "b", "line", F.explode(patterns).alias("p"))
    stretches = [tuple(F.col(f"p.s{i}.{n}") for n in "abm") for i in range(edits + 1)]
    signature = _signature(F.col("line"), parts, F.col("p.less"), F.col("p.name"), stretches)
    return each.select(signature.alias("signature"), F.col("a").alias(f"a{side}"), F.col("b").alias(f"b{side}"))


def split_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each different line of a document that can be removed, without the blanks around it, and its hashes ``a``, ``b``."""
    trimmed = F.transform(F.split(text, "\n"), lambda x: F.trim(x))
    lines = docs.select(F.col(key).alias("doc"), F.explode(F.array_distinct(trimmed)).alias("line"))
    return lines.where("line != ''").select("doc", "line", F.xxhash64("line").alias("a"), F.hash("line").alias("b"))


def near_repeats(docs: DataFrame, firsts: DataFrame, edits: int, key: str, text: str) -> DataFrame:
    """Hashes of the lines that have a near line first seen in an earlier document.

    Lines with different numbers say different things, as do near lines first seen in the same
    document, such as rows of a table, so neither repeats the other.

    Coarse segments, hashed before any line is moved, tell which lines can have a
    near one at all.  Only those are looked up and meet over fine segments: they then differ in
    a small part, however many variants of one line there are.
    """
    coarse = firsts.select("a", F.explode("coarse").alias("signature"))
    shared = coarse.groupBy("signature").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low != high")
    likely = cut_lineage(coarse.join(shared, "signature", "left_semi").select("a").distinct())
    of_class = lambda a: F.pmod(a, F.lit(HASH_CLASSES)).alias("class")
    # at most HASH_CLASSES rows; a class may let other lines pass, the join after it does not
    classes = F.broadcast(likely.select(of_class(F.col("a"))).distinct())
    lines = split_lines(docs, key, text).where(F.length("line") >= LEAST_CHARS)
    lines = lines.withColumn("class", of_class(F.col("a"))).join(classes, "class", "left_semi")
    once = lines.groupBy("a", "b").agg(F.first("line").alias("line"), F.min("doc").alias("doc")).join(likely, "a", "left_semi")
    texts = cut_lineage(once)

    offered, sought = fine_signatures(texts, edits, range(1), 1), fine_signatures(texts, edits, range(edits + 1), 2)
    pairs = offered.join(sought, "signature").where("a1 != a2 or b1 != b2").drop("signature").distinct()
    side = lambda n: texts.select(F.col("a").alias(f"a{n}"), F.col("b").alias(f"b{n}"), F.struct("doc", "line").alias(f"at{n}"))
    both = pairs.join(side(1), ["a1", "b1"]).join(side(2), ["a2", "b2"])
    numbers = lambda n: F.regexp_extract_all(f"at{n}.line", F.lit("[0-9]+"), 0)
    near = both.where(F.levenshtein(F.col("at1.line"), F.col("at2.line"), edits) >= 0).where(numbers(1) == numbers(2))
    hashes = lambda n: F.struct(F.col(f"a{n}").alias("a"), F.col(f"b{n}").alias("b"))
    # a null key comes after all others
    earlier = lambda m, n: F.col(f"at{m}.doc").isNotNull() & F.coalesce(F.col(f"at{m}.doc") < F.col(f"at{n}.doc"), F.lit(True))
    later = F.when(earlier(1, 2), hashes(2)).when(earlier(2, 1), hashes(1))
    return near.select(later.alias("l")).where("l is not null").select("l.*").distinct()


def drop_repeated_lines(docs: DataFrame, edits: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each repeated line left only in the document with the smallest ``key``, and ``n_dropped``.

    A line is also dropped when an earlier document holds one within ``edits``
    characters of it with the same numbers, if both have ``LEAST_CHARS`` characters.  Repeats and near lines
    inside one document stay, as do blank lines, null and empty texts; rows with one key count as
    one document, and a null key comes after all others.  A column ``n_dropped`` of
    ``docs`` is replaced.  A line found in a third of all documents is counted
    before it is shuffled, and its removal is a join that adaptive execution splits.
    """
    lines = split_lines(docs, key, text)
    coarse = F.when(F.length("line") >= LEAST_CHARS, coarse_signatures(F.col("line"), edits))
    hashed = lines.select("a", "b", "doc", coarse.alias("coarse"))
    firsts = cut_lineage(hashed.groupBy("a", "b").agg(F.min("doc").alias("first"), F.first("coarse").alias("coarse")))
    near = near_repeats(docs, firsts, edits, key, text).withColumn("near", F.lit(True))
    verdicts = firsts.select("a", "b", "first").join(near, ["a", "b"], "left")
    found = lines.select("doc", "a", "b").join(verdicts, ["a", "b"])
    dropped = found.where(F.col("near").isNotNull() | ~F.col("first").eqNullSafe(F.col("doc")))
    lists = dropped.groupBy("doc").agg(F.collect_set("a").alias("_dropped"))
    kept = [c for c in docs.columns if c != "n_dropped"]
    marked = docs.select(*kept).join(lists, docs[key].eqNullSafe(lists["doc"]), "left").drop(lists["doc"])
    goes = lambda x: F.array_contains("_dropped", F.xxhash64(F.trim(x))) & (F.trim(x) != "")
    all_lines = F.split(text, "\n")
    left = F.filter(all_lines, lambda x: ~goes(x))
    changed = F.col("_dropped").isNotNull()
    return marked.withColumns({
        "n_dropped": F.when(changed, F.size(all_lines) - F.size(left)).otherwise(0),
        text: F.when(changed, F.array_join(left, "\n")).otherwise(F.col(text)),
    }).select(*kept, "n_dropped")
