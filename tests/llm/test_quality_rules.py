"""Quality rules against plain Python counts and hand-made groups."""

import random
import re

from kvarn.llm import quality_rules

SCHEMA = "doc_id long, lang string, source string, text string, n_words string"


def counts(text):
    """Plain Python version of the measures."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = {r for r in runs if runs.count(r) > 1}
    repeated = {i + k for i, r in enumerate(runs) if r in often for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(spark):
    pick = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a b c d e f g h " * 2, "x " * 9, "a\n\na\n a\na", "é<|>🙂 \x0b ü\r\n" * 12]
    texts += [" ".join(pick.choice("ab") for _ in range(pick.randint(1, 60))) + pick.choice(["", "\n", "\n#a b\n#a b"]) for _ in range(300)]
    rows = spark.createDataFrame([(i, "en", "s", t, "other") for i, t in enumerate(texts)], SCHEMA)
    for r in quality_rules.measure(rows).collect():
        want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]


def prose(pick, letters):
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(letters - 1, letters + 1))) for _ in range(40))


def test_thresholds_follow_the_group(spark):
    pick = random.Random(6)
    rows = [(i, "short", "s", prose(pick, 4)) for i in range(300)] + [(1000 + i, "long", "s", prose(pick, 12)) for i in range(300)]
    # a text of long words stands out where words are short, and the other way round
    rows += [(1, "short", "s", prose(pick, 12)), (2, "long", "s", prose(pick, 4)), (3, "short", None, prose(pick, 4)), (4, None, None, prose(pick, 4)),
             (5, "short", "s", prose(pick, 4).replace(" ", "%%% ")), (None, "short", "s", None), (7, "short", "s", "too few words")]
    docs = spark.createDataFrame([(*r, "other") for r in rows[600:]] + [(*r, "other") for r in rows[:600] if r[0] > 7], SCHEMA)
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert got[1].broken == ["word_length"] and got[2].broken == ["word_length"] and "symbols" in got[5].broken
    assert got[3].kept and got[None].base_failed and got[7].base_failed and not got[7].kept
    assert all(got[i].kept for i in (*range(8, 300), *range(1000, 1300)))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_empty_table_and_repeated_rows(spark):
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(1, "en", "s", "word " * 7 + "and another thing that makes it long enough for all of the plain rules to pass", "x")] * 2, SCHEMA)
    assert [r.kept for r in quality_rules.judge(twice).collect()] == [True, True]
    assert quality_rules.keep_good(twice).count() == 2


def test_rules_run_no_python(spark):
    docs = spark.createDataFrame([(1, "en", "s", "text", "x")], SCHEMA)
    measured = quality_rules.measure(docs)
    for df in (measured, quality_rules.thresholds(measured)):
        assert "Python" not in df._jdf.queryExecution().executedPlan().toString()
