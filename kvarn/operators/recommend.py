"""Content-based recommendation: genre, TF-IDF and blended vectors, exact cosine top-n, ratings.

Vectors are long tables ``(id, feature, weight)``.  The similarity search
scores *signatures* (distinct vectors) rather than films, so films that share a
vector are scored once, and each signature contributes only its ``n + 1``
smallest ids as candidates.  Signature scores are exact: seeds and candidates are
cut into blocks, and a task bounds every pair cheaply, scores those that can be among the best and keeps
only the best ``n + 1`` per seed, so no other pair is ever emitted as a row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvarn.functions.text import before_first, normalize_text
from kvarn.operators.blocks import score_blocks
from kvarn.operators.relational import concat_distinct_in_order, top_per_group
from kvarn.operators.stats import exact_quantiles
from kvarn.session import cut_lineage

# The 318-word English stop-word list used by common TF-IDF text vectorisers, in alphabetical order.
ENGLISH_STOP_WORDS = (
    "a about above across after afterwards again against all almost alone along already also although "
    "always am among amongst amoungst amount an and another any anyhow anyone anything anyway anywhere "
    "are around as at back be became because become becomes becoming been before beforehand behind being "
    "below beside besides between beyond bill both bottom but by call can cannot cant co con could couldnt "
    "cry de describe detail do done down due during each eg eight either eleven else elsewhere empty enough "
    "etc even ever every everyone everything everywhere except few fifteen fifty fill find fire first five "
    "for former formerly forty found four from front full further get give go had has hasnt have he hence "
    "her here hereafter hereby herein hereupon hers herself him himself his how however hundred i ie if in "
    "inc indeed interest into is it its itself keep last latter latterly least less ltd made many may me "
    "meanwhile might mill mine more moreover most mostly move much must my myself name namely neither never "
    "nevertheless next nine no nobody none noone nor not nothing now nowhere of off often on once one only "
    "onto or other others otherwise our ours ourselves out over own part per perhaps please put rather re "
    "same see seem seemed seeming seems serious several she should show side since sincere six sixty so "
    "some somehow someone something sometime sometimes somewhere still such system take ten than that the "
    "their them themselves then thence there thereafter thereby therefore therein thereupon these they "
    "thick thin third this those though three through throughout thru thus to together too top toward "
    "towards twelve twenty two un under until up upon us very via was we well were what whatever when "
    "whence whenever where whereafter whereas whereby wherein whereupon wherever whether which while "
    "whither who whoever whole whom whose why will with within without would yet you your yours yourself "
    "yourselves"
).split()

# Tokens: maximal runs of two or more word characters (Unicode letters, digits, underscore).
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

VALID_RATINGS = [x / 2 for x in range(1, 11)]


# ---------------------------------------------------------------------------
# Genre vectors


def split_list(col: Column, sep: str = "|") -> Column:
    """Split on a literal separator, keeping empty elements."""
    import re

    return F.split(col, re.escape(sep), -1)


def multi_hot(items: DataFrame, id_col: str, col: str, sep: str = "|", feature: str = "genre") -> DataFrame:
    """Occurrences of each list element per item; a repeated element counts twice."""
    exploded = items.filter(F.col(col).isNotNull()).select(id_col, F.explode(split_list(F.col(col), sep)).alias(feature))
    return exploded.groupBy(id_col, feature).agg(F.count(F.lit(1)).alias("weight"))


def unit_rows(vectors: DataFrame, id_col: str, weight: str = "weight") -> DataFrame:
    """Divide each vector by its Euclidean norm (an aggregate over the item window)."""
    norm = F.sqrt(F.sum(F.col(weight).cast("double") ** 2).over(Window.partitionBy(id_col)))
    return vectors.withColumn(weight, F.when(norm > 0, F.col(weight).cast("double") / norm).otherwise(F.lit(0.0)))


# ---------------------------------------------------------------------------
# Tag documents and TF-IDF


def tag_documents(items: DataFrame, tags: DataFrame, id_col: str, tag_col: str, order: Sequence[str]) -> DataFrame:
    """One text per item: distinct normalised tags in first-seen order, joined by spaces.

    Exact repeated tag rows count once; items without tags get the empty text;
    tags of unknown items are ignored.
    """
    cleaned = tags.dropDuplicates().filter(F.col(tag_col).isNotNull()).select(
        id_col, normalize_text(F.col(tag_col)).alias("_tag"), *order
    )
    order_cols = [F.col(c) for c in order] + [F.col("_tag")]
    docs = concat_distinct_in_order(cleaned, id_col, F.col("_tag"), order_cols, " ", "document")
    return items.select(id_col).distinct().join(docs.hint("merge"), id_col, "left").select(
        id_col, F.coalesce("document", F.lit("")).alias("document")
    )


def document_terms(docs: DataFrame, id_col: str, doc_col: str = "document",
                   stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Unigram and bigram counts per document, stop words removed before bigrams form."""
    tokens = F.filter(F.regexp_extract_all(F.col(doc_col), F.lit(TOKEN_PATTERN), 0), lambda t: ~t.isin(list(stop_words)))
    with_tokens = docs.select(id_col, tokens.alias("_t"))
    bigrams = F.zip_with(F.slice("_t", 1, F.greatest(F.size("_t") - 1, F.lit(0))),
                         F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))),
                         lambda a, b: F.concat_ws(" ", a, b))
    terms = with_tokens.select(id_col, F.explode(F.concat("_t", F.when(F.size("_t") > 1, bigrams).otherwise(F.array()))).alias("term"))
    return terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("count"))


def vocabulary(term_counts: DataFrame, max_features: int = 2000) -> DataFrame:
    """The ``max_features`` terms with the highest corpus count, ties by term (a top-k)."""
    totals = term_counts.groupBy("term").agg(
        F.sum("count").alias("frequency"), F.count(F.lit(1)).alias("doc_freq")
    )
    return totals.orderBy(F.col("frequency").desc(), F.col("term").asc()).limit(max_features)


def tfidf(term_counts: DataFrame, vocab: DataFrame, n_docs: Column, id_col: str) -> DataFrame:
    """Count x (ln((1 + N) / (1 + df)) + 1), then unit length per document.

    ``n_docs`` counts every document, empty ones included.  The vocabulary is
    bounded by ``max_features`` rows, so it is broadcast.
    """
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    weighted = term_counts.join(F.broadcast(vocab.select("term", "doc_freq")), "term").select(
        id_col, "term", (F.col("count") * idf).alias("weight")
    )
    return unit_rows(weighted, id_col)


def blend(blocks: Sequence[tuple[DataFrame, str, float]], id_col: str, feature: str = "feature") -> DataFrame:
    """Scale each unit block, prefix its feature names, concatenate and renormalise.

    ``blocks`` holds (vectors with columns id, <name>, weight; prefix; factor).
    Zero weights are dropped.
    """
    parts = []
    for df, prefix, factor in blocks:
        name = [c for c in df.columns if c not in (id_col, "weight")][0]
        parts.append(df.select(id_col, F.concat(F.lit(prefix), F.col(name)).alias(feature),
                               (F.col("weight") * F.lit(factor)).alias("weight")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return unit_rows(out.filter(F.col("weight") != 0), id_col)


# ---------------------------------------------------------------------------
# Ratings


def rating_stats(ratings: DataFrame, id_col: str = "movie_id", value: str = "rating",
                 valid: Sequence[float] = VALID_RATINGS) -> DataFrame:
    """Mean and count of the valid ratings per item; every distinct row counts once."""
    used = ratings.filter(F.col(value).isin(list(valid))).dropDuplicates()
    return used.groupBy(id_col).agg(F.avg(value).alias("mean_rating"), F.count(F.lit(1)).alias("rating_count"))


def weighted_rating(stats: DataFrame, q: float = 0.9) -> DataFrame:
    """(v R + m C) / (v + m): m the q-quantile of counts, C the mean of item means.

    Both priors are scalar subqueries over the (per item) stats table, which is
    checkpointed first so the priors and the result read it instead of
    recomputing the rating aggregate three times.
    """
    stats = cut_lineage(stats)
    m = exact_quantiles(stats.select(F.col("rating_count").cast("double").alias("_v")), None, "_v", [q]).select(
        F.col("q0").alias("_m")
    ).scalar()
    c = stats.agg(F.avg("mean_rating")).scalar()
    v = F.col("rating_count").cast("double")
    return stats.withColumn("weighted_rating", v / (v + m) * F.col("mean_rating") + m / (v + m) * c)


# ---------------------------------------------------------------------------
# Exact cosine top-n over a whole catalogue

SCORE_PLACES = 9

#: Least and most columns that vectors are folded into to bound similarities, and how many there are for each feature a vector has.
COLUMNS, MOST_COLUMNS, SPREAD = 128, 2048, 10


def _signatures(vectors: DataFrame, id_col: str, feature: str) -> tuple[DataFrame, DataFrame]:
    """The signature of each item (the smallest id holding that exact vector), and the vector of each signature."""
    # Floating-point sums may differ between two evaluations of the same lineage, so the
    # vectors are checkpointed once before they are grouped and joined back by value.
    per_item = cut_lineage(vectors.filter(F.col("weight") != 0).groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(feature).alias("f"), F.col("weight").cast("double").alias("w")))).alias("_vec")
    ).withColumn("_hash", F.xxhash64("_vec")))
    # Sorting whole vectors is slow, so they meet by hash; one that only shares the hash keeps a signature of its own.
    first = per_item.groupBy("_hash").agg(F.min(id_col).alias("_first"))
    kept = per_item.join(first.select(F.col("_first").alias(id_col)).hint("merge"), id_col).select("_hash", F.col(id_col).alias("_first"), F.col("_vec").alias("_same"))
    item_sig = cut_lineage(per_item.join(kept.hint("merge"), "_hash").select(
        id_col, F.when(F.col("_vec") == F.col("_same"), F.col("_first")).otherwise(F.col(id_col)).alias("sig")))
    sig_vectors = per_item.join(item_sig.where(F.col(id_col) == F.col("sig")).hint("merge"), id_col)
    return item_sig, sig_vectors.select("sig", F.col("_vec.f").alias("feats"), F.col("_vec.w").alias("weights"))


def _folded(row: np.ndarray, place: np.ndarray, weight: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """Vectors folded into this many columns, so that the product of two is at least that of the vectors themselves.

    Features are numbered from the most common one on.  The first have a column each; the others share the second half, where a
    column holds the length of its part of the vector.
    """
    half = columns // 2
    column = np.where(place < half, place, half + place % half)
    return np.sqrt(np.bincount(row * columns + column, weight ** 2, rows * columns)).astype(np.float32).reshape(rows, columns)


def _best_of_block(keep: int, slice_bytes: int = 32 << 20, batch: int = 1 << 21, wide: int = 1 << 12):
    """Scores the seeds of one block against its candidates and keeps the best ``keep`` of each.

    The product of the folded vectors bounds the cosine of every pair.  Only where it reaches the ``keep``-th best score
    known so far is the pair scored, in full precision.  Seeds meet candidates of like size first
    and the longest ones last: those are somewhat close to everything.
    """

    def unit(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row of each weight, where each row begins, and the weights at unit length."""
        sizes, weights = rows["weights"].map(len).to_numpy(), np.concatenate(rows["weights"].to_numpy())
        row = np.repeat(np.arange(len(rows)), sizes)
        return row, np.concatenate([[0], np.cumsum(sizes)]), weights / np.sqrt(np.bincount(row, weights ** 2, len(rows)))[row]

    def score(seeds: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"sig_a": np.zeros(0, np.int64), "sig_b": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if not len(seeds) or not len(cands):
            return found[0]
        seeds, cands = (side.iloc[np.argsort(side["feats"].map(len), kind="stable")] for side in (seeds, cands))
        names, sigs, n = seeds["sig"].to_numpy(), cands["sig"].to_numpy(), len(cands)
        places, features = pd.factorize(np.concatenate([*cands["feats"], *seeds["feats"]]))
        width = len(features)
        number = np.empty(width, np.int64)
        number[np.argsort(-np.bincount(places), kind="stable")] = np.arange(width)
        (c_row, c_start, c_weight), (s_row, s_start, s_weight) = unit(cands), unit(seeds)
        c_place, s_place = number[places[:len(c_row)]], number[places[len(c_row):]]
        c_size = np.diff(c_start)

        def folded(low: int, high: int) -> np.ndarray:
            part = slice(c_start[low], c_start[high])
            columns = COLUMNS
            while columns < min(MOST_COLUMNS, SPREAD * (c_start[high] - c_start[low]) / (high - low)):
                columns *= 2
            return _folded(c_row[part] - low, c_place[part], c_weight[part], high - low, columns)

        def exact(dense: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
            out, ends, low = np.zeros(len(row)), np.cumsum(c_size[column]), 0
            while low < len(row):
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + batch, "right")))
                sizes = c_size[column[low:high]]
                owner = np.repeat(np.arange(high - low), sizes)
                entry = np.arange(len(owner)) + np.repeat(c_start[column[low:high]] - np.cumsum(sizes) + sizes, sizes)
                out[low:high] = np.bincount(owner, dense.ravel()[row[low:high][owner] * width + c_place[entry]] * c_weight[entry], high - low)
                low = high
            return out

        ends = np.linspace(0, n, -(-n // wide) + 1).astype(int).tolist()
        parts = [(low, folded(low, high)) for low, high in zip(ends, ends[1:])]
        step = max(1, slice_bytes // (8 * max(width, min(n, wide))))
        for at in range(0, len(seeds), step):
            rows = min(len(seeds), at + step) - at
            part = slice(s_start[at], s_start[at + rows])
            own = s_row[part] - at, s_place[part], s_weight[part]
            dense = np.zeros((rows, width))
            dense[own[:2]] = own[2]
            asked = {columns: _folded(*own, rows, columns) for columns in {part.shape[1] for _, part in parts}}
            least = np.zeros(rows)
            row, column, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            alike = np.searchsorted(ends, np.searchsorted(c_size, s_start[at + rows // 2 + 1] - s_start[at + rows // 2]), "right") - 1
            alike = min(alike, len(parts) - 1)
            for nth_part, (low, part) in enumerate([parts[alike], *parts[:alike], *parts[alike + 1:]]):
                most = asked[part.shape[1]] @ part.T
                stripe = len(part) // (4 * keep)
                if not nth_part and stripe > 4:
                    # the likeliest of each stripe are scored first, which tells what the others must reach
                    tops = most[:, :stripe * 4 * keep].reshape(rows, stripe, -1).argmax(axis=1) * 4 * keep + np.arange(low, low + 4 * keep)
                    tried = exact(dense, np.repeat(np.arange(rows), 4 * keep), tops.ravel()).reshape(rows, -1)
                    least = np.round(np.partition(tried, -keep, axis=1)[:, -keep], SCORE_PLACES)
                # single precision and rounding stay far below this margin
                r, c = np.divmod(np.flatnonzero(most >= np.maximum(least - 1e-5, 1e-12).astype(np.float32)[:, None]), len(part))
                new = exact(dense, r, c + low)
                good = np.round(new, SCORE_PLACES) >= np.maximum(least[r], 10.0 ** -SCORE_PLACES / 2)
                row, column, scores = (np.concatenate(both) for both in ((row, r[good]), (column, c[good] + low), (scores, new[good])))
                rounded = np.round(scores, SCORE_PLACES)
                order = np.lexsort((sigs[column], -rounded, row))
                nth = np.arange(len(order)) - np.searchsorted(row[order], row[order])
                last = order[nth == keep - 1]
                least[row[last]] = rounded[last]
                row, column, scores = (values[order[nth < keep]] for values in (row, column, scores))
            found.append(pd.DataFrame({"sig_a": names[at + row], "sig_b": sigs[column], "score": scores}))
        return pd.concat(found, ignore_index=True)

    return score


def _score_under_features(sig_vectors: DataFrame, reach: int, most: int, keep: int) -> DataFrame:
    """The best ``keep`` of each signature among those that hold one of its heaviest features.

    A signature goes through its features, heaviest first, until ``reach`` others were met.  Those under one feature
    meet in blocks of about ``most``.
    """
    entries = sig_vectors.select("sig", F.explode(F.arrays_zip("feats", "weights")).alias("e")).select("sig", F.col("e.feats").alias("f"), F.col("e.weights").alias("w"))
    sizes = cut_lineage(entries.groupBy("f").agg(F.count(F.lit(1)).alias("held")))
    counted = entries.join(sizes, "f").withColumn("blocks", F.ceil(F.col("held") / most).cast("int"))
    before = Window.partitionBy("sig").orderBy(F.col("w").desc(), "f").rowsBetween(Window.unboundedPreceding, -1)
    asked = counted.withColumn("met", F.coalesce(F.sum("held").over(before), F.lit(0))).where(F.col("met") < reach)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.select("sig", F.col("f").alias("_f"), F.pmod(F.xxhash64("sig"), "blocks").cast("int").alias(own),
                             F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(other))
        # columns of their own, so that the table can meet itself
        return placed.join(sig_vectors, "sig").select(*[F.col(c).alias(c) for c in ("sig", "feats", "weights", "_f", "_a", "_b")]).groupBy("_f", "_a", "_b")

    best = dealt(asked, "_a", "_b").cogroup(dealt(counted, "_b", "_a")).applyInPandas(_best_of_block(keep), "sig_a long, sig_b long, score double")
    # a pair can meet under several features
    return best.groupBy("sig_a", "sig_b").agg(F.max("score").alias("score"))


def cosine_top_n(vectors: DataFrame, catalogue: DataFrame, id_col: str, feature: str, n: int = 10,
                 dense_budget_bytes: int = 256 << 20, seeds: DataFrame | None = None, reach: int | None = None) -> DataFrame:
    """The ``n`` most cosine-similar other items of each item in ``seeds``, by default of the whole ``catalogue``.

    Weights are not negative.  Ranking is by similarity rounded to 9 places, then smaller id; the seed is
    excluded by id; items without a vector have similarity 0 with everyone, so
    zero-similarity items fill short lists.  ``seeds`` are rows with ``id_col``; those
    outside the catalogue have no list.  A task's block of candidates takes at most
    ``dense_budget_bytes``.  With ``reach``, the search is approximate (see ``approx_cosine_top_n``) and covers the whole
    catalogue.  Output: seed_id, rank, <id_col>, similarity.
    """
    # Tables with a row for each item are merged: each may look small enough to be broadcast, but the driver would hold a dozen of them at once.
    items = catalogue.select(id_col).distinct()
    wanted = items if seeds is None else items.join(seeds.hint("merge"), id_col, "left_semi")
    n_eff = F.least(F.lit(n), items.agg(F.count(F.lit(1))).scalar() - 1)
    keep = n + 1
    item_sig, sig_vectors = _signatures(vectors.join(items.hint("merge"), id_col, "left_semi"), id_col, feature)
    seed_sigs = wanted.join(item_sig.hint("merge"), id_col, "left").select(
        F.col(id_col).alias("seed_id"), F.coalesce("sig", F.lit(-1).cast("long")).alias("sig_a")
    )
    if seeds is not None:
        seed_sigs = cut_lineage(seed_sigs)
    asked = sig_vectors if seeds is None else sig_vectors.join(seed_sigs.select(F.col("sig_a").alias("sig")).hint("merge"), "sig", "left_semi")

    n_sigs, entries = sig_vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("feats")), F.lit(0))).first()
    # about 100 bytes for each feature that a candidate has, and its folded vector
    most = max(1, dense_budget_bytes // (200 + 4 * COLUMNS + 100 * entries // max(n_sigs, 1)))
    if reach is None:
        n_asked = n_sigs if seeds is None else asked.count()
        # candidates are prepared once a block, so they are cut no further than memory asks for
        best = score_blocks(asked, sig_vectors, (n_asked, n_sigs), (most, None if n_sigs <= most else most), _best_of_block(keep), "sig_a long, sig_b long, score double")
    else:
        best = _score_under_features(sig_vectors, reach, most, keep)
    order = [F.round("score", SCORE_PLACES).desc(), F.col("sig_b").asc()]
    best = top_per_group(best, ["sig_a"], order, keep, "_r").drop("_r")

    # smallest n + 1 ids of every signature (a per-group limit, never a whole group)
    members = top_per_group(item_sig, ["sig"], [F.col(id_col).asc()], keep, "_r").select(F.col("sig").alias("sig_b"), id_col)
    positive = best.join(members.hint("merge"), "sig_b").select("sig_a", id_col, "score")
    # zero-similarity fill: the n + 1 smallest ids of the whole catalogue (a bounded scalar subquery)
    smallest_ids = items.orderBy(id_col).limit(keep).agg(F.collect_list(id_col)).scalar()
    fill = seed_sigs.select("sig_a").distinct().select(
        "sig_a", F.explode(smallest_ids).alias(id_col), F.lit(0.0).alias("score")
    )
    cands = positive.unionByName(fill).groupBy("sig_a", id_col).agg(F.max("score").alias("score"))
    order = [F.round("score", SCORE_PLACES).desc(), F.col(id_col).asc()]
    per_sig = top_per_group(cands, ["sig_a"], order, keep, "_r").drop("_r")
    per_seed = seed_sigs.join(per_sig.hint("merge"), "sig_a").filter(F.col("seed_id") != F.col(id_col))
    ranked = top_per_group(per_seed, ["seed_id"], order, n, "rank").filter(F.col("rank") <= n_eff)
    return ranked.select("seed_id", F.col("rank").cast("int"), id_col, F.col("score").alias("similarity"))


def rerank_by_rating(top: DataFrame, ratings: DataFrame, id_col: str) -> DataFrame:
    """Order each seed's list by weighted rating (unrated last), then similarity, then id."""
    joined = top.drop("rank").join(ratings.select(id_col, "weighted_rating").hint("merge"), id_col, "left")
    order = [F.col("weighted_rating").desc_nulls_last(), F.round("similarity", SCORE_PLACES).desc(), F.col(id_col).asc()]
    w = Window.partitionBy("seed_id").orderBy(*order)
    return joined.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------------------
# Title resolution


def search_text(title: Column) -> Column:
    """The search a title answers to: text before its first '(', trimmed, lower-cased."""
    return F.lower(F.trim(before_first(title, "(")))


def _stretches(text: Column, size: int | Column) -> Column:
    """Hashes of all stretches of ``size`` characters in ``text``; none if it is shorter."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.substring(text, i, size)))


def resolve_titles(items: DataFrame, searches: DataFrame, id_col: str = "movie_id", title: str = "title",
                   q: int = 3) -> DataFrame:
    """Resolve free-text searches to one item, or report them ambiguous or not found.

    Candidates are items whose lower-cased title contains the search.  To avoid
    testing every (search, title) pair, each search is joined only to the titles
    sharing its rarest stretch of characters, and the match is then verified.  Stretches are
    1 to q characters long, then 2q, 4q, 8q and 16q; a search takes the longest that fits, which covers over half of all but
    very long ones, so few titles without the search are met.  One candidate resolves; several resolve to the sole
    exact (case-insensitive) title match if there is one; else ambiguous.
    """
    sizes = [*range(1, q + 1), *(q << k for k in range(1, 5))]
    lt = items.select(id_col, F.lower(F.col(title)).alias("_lt"))
    s = searches.select("search").distinct()
    fitting = F.filter(F.array(*map(F.lit, sizes)), lambda k: k <= F.length("search"))
    s_grams = s.filter(F.length("search") > 0).withColumn("_size", F.element_at(fitting, -1)).select(
        "search", F.explode(F.array_distinct(_stretches(F.col("search"), F.col("_size")))).alias("gram"))
    t_grams = lt.select(id_col, F.explode(F.array_distinct(F.flatten(F.array(*[_stretches(F.col("_lt"), k) for k in sizes])))).alias("gram"))
    df = t_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    # A title has a hundred stretches or so, which size estimates don't see: without the hints these tables would be broadcast.
    rarest = top_per_group(
        s_grams.join(df.hint("merge"), "gram", "left").withColumn("df", F.coalesce("df", F.lit(0))),
        ["search"], [F.col("df").asc(), F.col("gram").asc()], 1, "_r",
    ).select("search", "gram")
    pairs = rarest.join(t_grams.hint("merge"), "gram").join(lt.hint("merge"), id_col).filter(F.col("_lt").contains(F.col("search")))
    per_search = pairs.groupBy("search").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.min(id_col).alias("_only"),
        F.count_if(F.col("_lt") == F.col("search")).alias("_exact"),
        F.min(F.when(F.col("_lt") == F.col("search"), F.col(id_col))).alias("_exact_id"),
    )
    # an empty search is contained in every title
    n_items = items.agg(F.count(F.lit(1))).scalar()
    empty = s.filter(F.length("search") == 0).select(
        "search", n_items.alias("candidates"),
        items.agg(F.min(id_col)).scalar().alias("_only"), F.lit(0).cast("bigint").alias("_exact"),
        F.lit(None).cast("long").alias("_exact_id"),
    )
    stats = s.join(per_search.unionByName(empty).hint("merge"), "search", "left")
    status = (F.when(F.coalesce("candidates", F.lit(0)) == 0, F.lit("not_found"))
              .when(F.col("candidates") == 1, F.lit("resolved"))
              .when(F.col("_exact") == 1, F.lit("resolved"))
              .otherwise(F.lit("ambiguous")))
    resolved_id = (F.when(F.col("candidates") == 1, F.col("_only"))
                   .when((F.col("candidates") > 1) & (F.col("_exact") == 1), F.col("_exact_id")))
    return stats.select(
        "search", status.alias("status"), resolved_id.alias(id_col),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )


# ---------------------------------------------------------------------------
# Approximate cosine top-n (opt-in, for catalogues too large for the exact search)


def approx_cosine_top_n(vectors: DataFrame, catalogue: DataFrame, id_col: str, feature: str, n: int = 10, reach: int = 20_000) -> DataFrame:
    """Approximate top-n by cosine: every item is compared with those that share its heaviest features.

    The heaviest features of TF-IDF vectors are the rarest, and close neighbours share them.  An item goes through its
    features, heaviest first, until about ``reach`` others were met, so small catalogues are searched whole.  Similarities are
    exact; only items that share none of these features can be missed.
    """
    return cosine_top_n(vectors, catalogue, id_col, feature, n, reach=reach)
