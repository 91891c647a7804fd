"""Spelling variants of a corpus's words: each rare word and the frequent one it was probably meant to be.

Words that differ by one character meet through their rotations.  A word is closed by a
terminator and turned until the edited character stands last, so the words that have any
other character there begin alike and lie side by side once all rotations are sorted,
after the shorter word that has none.  Each such range is read off once: every word in it
learns how many neighbours it has there and which one is most frequent, so a range of
k words gives k rows and not all its pairs.  A range holds no more words than the
alphabet has letters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvarn.operators.links import follow_links
from kvarn.session import cut_lineage

#: A run of letters, accented Latin ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Shorter and rarer words are not compared: too many of them differ by one letter and are right all the same.
LEAST_CHARS = 6
LEAST_COUNT = 5
#: How many times as frequent as a word its correct form must be.
TIMES = 5
#: Closes a word before it is turned; no run of letters holds it.
END = "\n"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``word`` for every run of letters in the whole texts, ASCII capitals folded; null texts have none."""
    folded = F.translate(F.col("_word"), _CAPITALS, _CAPITALS.lower())
    return docs.select(key, F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("_word")).select(key, folded.alias("word"))


def count_words(words: DataFrame, word: str = "word") -> DataFrame:
    """``word`` and ``n`` of each word long and frequent enough to be compared."""
    long = words.where(F.length(word) >= LEAST_CHARS)
    return long.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def rotations(vocabulary: DataFrame) -> DataFrame:
    """Every rotation of each word: ``range``, ``last`` and whether the word ``lacks`` the last character.

    A word stands in the range of each rotation without its last character, and in that of the
    whole rotation, where words with one character more are found.  One character of a run of equal ones can
    be left out in several places with one result; only the ``first`` counts.
    """
    closed = F.concat("word", F.lit(END))
    turned = vocabulary.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("at"), closed.alias("_c"))
    # the rotation after which character ``at`` stands last
    turned = turned.withColumn("turn", F.expr("concat(substring(_c, at + 1), substring(_c, 1, at))"))
    character = lambda place: F.substring("_c", place, F.lit(1))
    first = (F.col("at") == 1) | (character(F.col("at")) != character(F.col("at") - 1))
    # the terminator itself is never edited
    edited = F.when(F.substring("_c", F.col("at"), F.lit(1)) != END, F.struct(
        F.expr("substring(turn, 1, length(turn) - 1)").alias("range"), F.lit(False).alias("lacks"), first.alias("first")))
    whole = F.struct(F.col("turn").alias("range"), F.lit(True).alias("lacks"), F.lit(True).alias("first"))
    return turned.select("word", "n", F.explode(F.array_compact(F.array(edited, whole))).alias("r")).select("r.*", "word", "n")


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """Per word and range with others: ``n_near``, the words one character away, and the ``best`` of them.

    That is the most frequent one, or the first in code-point order of several.
    """
    found = rotations(vocabulary).withColumn("own", F.struct((-F.col("n")).alias("less"), "word"))
    group = Window.partitionBy("range")
    ordered = group.orderBy("own")
    longer, shorter = F.count_if(~F.col("lacks")).over(group), F.count_if("lacks").over(group)
    least = F.min("own").over(group)
    return found.select(
        "word", F.when(F.col("own") == least, F.lead("own").over(ordered)).otherwise(least).alias("best"),
        F.when(F.col("lacks"), F.count_if(~F.col("lacks") & F.col("first")).over(group))
        .otherwise(longer - 1 + F.when(F.col("first"), shorter).otherwise(0)).alias("n_near")).where("best is not null")


def spelling_variants(words: DataFrame, word: str = "word") -> DataFrame:
    """Per frequent word: ``n``, ``n_near``, its ``form`` with ``form_n``, and the ``root`` that forms lead to.

    ``words`` has a row for each occurrence; null, short and rare words are left out, repeated
    rows are occurrences, other columns take no part, and an empty table gives an empty one.
    A word's form is the most frequent word one character away, if that is ``TIMES`` as
    frequent; a word without one is its own root.  Forms grow more frequent at each step,
    so they never lead back and there are few steps.
    """
    vocabulary = cut_lineage(count_words(words, word))
    best = neighbours(vocabulary).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    often = -F.col("best.less")
    chosen = often >= TIMES * F.col("n")
    named = cut_lineage(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.word")).alias("form"), F.when(chosen, often).alias("form_n")))
    roots = follow_links(named, "word", "form").select("word", F.try_element_at("chain", F.lit(-1)).alias("root"))
    return named.join(roots, "word").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
