"""Documents judged by how far they stand out among those of their own language and source, with SQL functions only.

What is usual differs by language and source, so no cutoff is fixed.  Quantile
sketches of each measure are built per language and source, merged into those of the
language and of everything, and a document goes if a measure lies far outside the middle half
of its group.  Two plain rules come before that: very short texts and texts
that mostly repeat themselves go everywhere.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvarn.session import cut_lineage

BLANK = r"[\x20\x09-\x0D]+"
#: Words of a window whose repetition inside one text counts.
WINDOW = 8
#: Texts with fewer words go, as do those with a greater percentage of words in repeated windows.
LEAST_WORDS = 20
MOST_REPEATED = 30
#: A group with fewer documents uses the thresholds of its language, and a small language those of all documents.
LEAST_DOCUMENTS = 200
#: How many spreads beyond the middle half of its group a measure may lie.
REACH = 4


@dataclass(frozen=True)
class Measure:
    """A measure of a text, the least spread it is taken to have, and whether low values stand out too."""

    name: str
    value: Column
    spread: float
    both_ways: bool = False


def _measures() -> list[Measure]:
    words = F.col("n_words")
    return [
        Measure("word_length", F.try_divide("word_chars", words), 0.5, both_ways=True),
        Measure("symbols", F.try_divide("n_symbols", F.col("word_chars")), 0.01),
        Measure("repeated_lines", F.try_divide("n_dup_lines", F.col("n_lines")), 0.1),
        Measure("repeated_words", F.try_divide("n_repeat_words", words), 0.05),
    ]


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many ``words`` lie in a run of ``window`` words that the list holds twice or more."""
    starts = F.when(F.size(words) >= window, F.sequence(F.lit(1), F.size(words) - window + 1)).otherwise(F.array().cast("array<int>"))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, j: F.least(F.lit(window), F.coalesce(F.get(places, j + 1) - p, F.lit(window))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def places(ordered: Column) -> Column:
        twin = lambda j: F.coalesce(F.get(ordered, j)["h"], F.lit(None).cast("long"))
        same = lambda r, j: F.coalesce(twin(j - 1) == r["h"], F.lit(False)) | F.coalesce(twin(j + 1) == r["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, same), lambda r: r["at"]))

    in_order = lambda found: F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    # most texts repeat no run, and their runs need no sorting
    return _bind(runs, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
        _bind(in_order(found), lambda ordered: _bind(places(ordered), covered))))


def measure(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source"), keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` and ``groups`` columns of each row, ``row`` for its groups and text, and the counts that the rules judge by."""
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(content, BLANK), lambda w: w != "")
    lines = F.filter(F.split(content, "\n"), lambda line: F.regexp_replace(line, BLANK, "") != "")
    of_words = _bind(words, lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.aggregate(ws, F.lit(0).cast("long"), lambda total, w: total + F.length(w)).alias("word_chars"),
        repeated_words(ws).alias("n_repeat_words")))
    of_lines = _bind(lines, lambda ls: F.struct(
        F.size(ls).cast("long").alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")))
    symbols = F.regexp_count(content, F.lit(r"[#*$%&|<>]")).cast("long")
    found = docs.select(*keep, *groups, F.xxhash64(*groups, text).alias("row"), of_words.alias("_w"), of_lines.alias("_l"), symbols.alias("n_symbols"))
    return found.select(*keep, *groups, "row", "_w.n_words", "_w.word_chars", "n_symbols", "_l.n_dup_lines", "_w.n_repeat_words", "_l.n_lines")


def thresholds(measured: DataFrame, groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Per group, ``limits``: the ``low`` and ``high`` that each measure may have there.

    Sketches are partial aggregates, so a source with a third of all documents is
    summarised where its rows lie.
    """
    wide, _ = groups
    names = [m.name for m in _measures()]
    narrow = measured.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("documents"), *[F.kll_sketch_agg_double(m.value).alias(m.name) for m in _measures()])
    narrow = cut_lineage(narrow)
    merged = [F.sum("documents").alias("documents"), *[F.kll_merge_agg_double(n).alias(n) for n in names]]
    whole = narrow.agg(*merged).select(F.struct("documents", *names)).scalar()
    languages = narrow.groupBy(F.col(wide).alias("_wide")).agg(*merged).select("_wide", F.struct("documents", *names).alias("_merged"))
    levels = narrow.join(languages, F.col(wide).eqNullSafe(F.col("_wide"))).select(
        *groups, F.when(F.col("documents") >= LEAST_DOCUMENTS, F.struct("documents", *names))
        .when(F.col("_merged.documents") >= LEAST_DOCUMENTS, F.col("_merged")).otherwise(whole).alias("_s"))

    def limits(m: Measure) -> Column:
        # a group whose texts have no words has empty sketches, and nothing to judge
        held = F.when(F.kll_sketch_get_n_double(f"_s.{m.name}") > 0, F.col(f"_s.{m.name}"))
        low, high = (F.kll_sketch_get_quantile_double(held, F.lit(q)) for q in (0.25, 0.75))
        spread = REACH * F.greatest(high - low, F.lit(m.spread))
        return F.struct((low - spread if m.both_ways else F.lit(None).cast("double")).alias("low"), (high + spread).alias("high")).alias(m.name)

    return levels.select(*groups, F.struct(*map(limits, _measures())).alias("limits"))


def judge(docs: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source"), keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """What ``measure`` counts for each row, ``base_failed``, ``broken`` (the measures out of range) and ``kept``.

    Null, empty and blank texts have no words, so they fail.  Rows without a language or
    source are a group of their own.  Repeated rows get equal verdicts, ties at a
    threshold stay, and an empty table gives an empty one.  Other columns of ``docs`` take no part.
    """
    measured = cut_lineage(measure(docs, text, groups, keep))
    limits = thresholds(measured, groups).select(*[F.col(g).alias(f"_{i}") for i, g in enumerate(groups)], "limits")
    same_group = [F.col(g).eqNullSafe(F.col(f"_{i}")) for i, g in enumerate(groups)]
    outside = lambda m: F.when((m.value > F.col(f"limits.{m.name}.high")) | (m.value < F.col(f"limits.{m.name}.low")), F.lit(m.name))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = measured.join(limits, same_group, "left").select(
        *measured.columns, failed.alias("base_failed"), F.array_compact(F.array(*map(outside, _measures()))).alias("broken"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))


def keep_good(docs: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, whole."""
    good = judge(docs, text, groups, keep=()).where("kept").select("row").distinct()
    return docs.join(good, F.xxhash64(*[docs[c] for c in (*groups, text)]) == good["row"], "left_semi")
