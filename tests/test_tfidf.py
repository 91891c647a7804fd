"""Tag vocabulary and TF-IDF vectors against a plain Python computation over the same documents."""

import math
import re
from collections import Counter

import pytest

from kvarn.operators.recommend import ENGLISH_STOP_WORDS
from kvarn.plans import analysis, analysis_sql, films
from tests.oracle import assert_same

WORD = re.compile(r"(?u)\b\w\w+\b")


def python_tfidf(docs: dict[int, str], max_features: int = 2000):
    stop = set(ENGLISH_STOP_WORDS)
    counts = {}
    for doc_id, text in docs.items():
        toks = [t for t in WORD.findall(text) if t not in stop]
        terms = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
        counts[doc_id] = Counter(terms)
    total, df = Counter(), Counter()
    for c in counts.values():
        total.update(c)
        df.update(c.keys())
    vocab = sorted(total, key=lambda t: (-total[t], t.encode("utf-8")))[:max_features]
    vset = set(vocab)
    n = len(docs)
    vectors = {}
    for doc_id, c in counts.items():
        w = {t: k * (math.log((1 + n) / (1 + df[t])) + 1) for t, k in c.items() if t in vset}
        norm = math.sqrt(sum(x * x for x in w.values()))
        vectors[doc_id] = {t: x / norm for t, x in w.items()} if norm else {}
    return {t: (total[t], df[t]) for t in vocab}, vectors


def test_vocabulary_and_vectors(spark, sf):
    docs = {r["movie_id"]: r["document"] for r in films.movie_tag_documents(spark, sf).collect()}
    vocab, vectors = python_tfidf(docs)
    got_vocab = {r["term"]: (r["frequency"], r["doc_freq"]) for r in films.tag_vocabulary(spark, sf).collect()}
    assert got_vocab == vocab
    got = {}
    for r in films.tag_tfidf_vectors(spark, sf).collect():
        got.setdefault(r["movie_id"], {})[r["term"]] = r["weight"]
    want = {k: v for k, v in vectors.items() if v}
    assert set(got) == set(want)
    for doc_id, vec in want.items():
        assert set(got[doc_id]) == set(vec)
        for term, w in vec.items():
            assert got[doc_id][term] == pytest.approx(w, abs=1e-12)


def test_density(spark, sf):
    assert_same(analysis.book_price_year_density(spark, sf), analysis_sql.BOOK_PRICE_YEAR_DENSITY, sf)


def test_median_within_rank_error(spark, sf):
    from kvarn.sources.tables import Tables

    got = {r["movie_id"]: (r["n"], r["median_approx"]) for r in films.rating_median_approx(spark, sf).collect()}
    values = {}
    for r in Tables(spark, sf).movie_ratings.filter("rating is not null").select("movie_id", "rating").collect():
        values.setdefault(r["movie_id"], []).append(r["rating"])
    for movie, xs in values.items():
        xs.sort()
        n, med = got[movie]
        assert n == len(xs)
        ok = [i for i, x in enumerate(xs) if x == med]
        assert ok and min(abs(i - 0.5 * (n - 1)) for i in ok) <= 0.01 * n + 1
