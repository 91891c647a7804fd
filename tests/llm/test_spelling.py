"""Spelling variants against a comparison of all pairs of words."""

import random

from kvarn.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character parts two words."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_all_pairs(spark):
    pick = random.Random(7)
    words = sorted({"".join(pick.choice("abÀ") for _ in range(pick.randint(5, 8))) for _ in range(250)})
    often = {w: pick.choice([1, 4, 5, 6, 25, 30, 125]) for w in words}
    # one word leads to another that leads to a third
    often |= {"cccccc": 5, "cccccd": 25, "ccccdd": 125}
    rows = [(w, 0) for w, n in often.items() for _ in range(n)] + [(None, 0)] * 9
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    held = {w: n for w, n in often.items() if n >= 5 and len(w) >= 6}
    assert got.keys() == held.keys()
    best = {w: min((v for v in held if near(w, v)), key=lambda v: (-held[v], v), default=None) for w in held}
    form = {w: b if b and held[b] >= 5 * held[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    for w, r in got.items():
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (held[w], sum(near(w, v) for v in held), form[w], held.get(form[w]), root(w)), w
    assert any(form.values()) and any(root(w) != form[w] for w in held if form[w])


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ab-cÀ'xy\nÉÉ1÷"), (2, None), (3, ""), (None, "Z")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.word) for r in spelling.letter_runs(docs).collect()) == [
        (0, "z"), (1, "ab"), (1, "cÀ"), (1, "xy"), (1, "ÉÉ"), (1, "÷")]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
