"""Reference SQL (DuckDB dialect) for the profiling, embedding and nearest-neighbour jobs, used in tests."""

BOOK_DESCRIBE = """
WITH v AS (SELECT 'price' AS column_name, CAST(price AS DOUBLE) AS value FROM books
           UNION ALL SELECT 'pub_year', CAST(pub_year AS DOUBLE) FROM books)
SELECT column_name, COUNT(value) AS n, AVG(value) AS mean,
       CASE WHEN COUNT(value) >= 2 THEN stddev_samp(value) END AS std, MIN(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       MAX(value) AS max
FROM v WHERE value IS NOT NULL GROUP BY column_name
"""

BOOK_PRICE_BANDS = """
SELECT isbn, price,
       CASE WHEN price > 0 AND price <= 100 THEN 'budget' WHEN price > 100 AND price <= 200 THEN 'standard'
            WHEN price > 200 AND price <= 500 THEN 'premium' WHEN price > 500 AND price <= 1000 THEN 'luxury'
            WHEN price > 1000 AND price <= 2500 THEN 'collector' END AS band
FROM books
"""


def _histogram(values_sql: str, series: bool, bins: int = 10) -> str:
    key = "series, " if series else ""
    return f"""
WITH v AS ({values_sql}),
r AS (SELECT CASE WHEN MIN(value) = MAX(value) THEN MIN(value) - 0.5 ELSE MIN(value) END AS lo,
             CASE WHEN MIN(value) = MAX(value) THEN MAX(value) + 0.5 ELSE MAX(value) END AS hi FROM v),
e AS (SELECT {key}b AS bin, lo + (b - 1) * ((hi - lo) / {bins}) AS lower,
             CASE WHEN b = {bins} THEN hi ELSE lo + b * ((hi - lo) / {bins}) END AS upper
      FROM r, (SELECT DISTINCT {key}1 AS one FROM v) s, range(1, {bins + 1}) t(b))
SELECT {"e.series, " if series else ""}CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       (SELECT COUNT(*) FROM v WHERE {"v.series = e.series AND " if series else ""}
               v.value >= e.lower AND (v.value < e.upper OR (e.bin = {bins} AND v.value <= e.upper))) AS n
FROM e
"""


RATING_HISTOGRAM = _histogram("SELECT rating AS value FROM movie_ratings WHERE rating IS NOT NULL", False)

PRICE_HISTOGRAM_SHARED = _histogram(
    "SELECT 'books' AS series, CAST(price AS DOUBLE) AS value FROM books WHERE price IS NOT NULL "
    "UNION ALL SELECT 'order_rows', CAST(price AS DOUBLE) FROM order_rows WHERE price IS NOT NULL", True)

_FENCES = """
WITH v AS (SELECT language, CAST(price AS DOUBLE) AS value FROM books WHERE price IS NOT NULL),
q AS (SELECT language, COUNT(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY language),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
"""

BOOK_PRICE_BOX = _FENCES + """
SELECT f.language, f.n, f.q1, f.median, f.q3,
       (SELECT MIN(value) FROM v WHERE v.language IS NOT DISTINCT FROM f.language AND v.value >= f.lo_f) AS lower_whisker,
       (SELECT MAX(value) FROM v WHERE v.language IS NOT DISTINCT FROM f.language AND v.value <= f.hi_f) AS upper_whisker
FROM f
"""

BOOK_PRICE_OUTLIERS = _FENCES + """
SELECT b.isbn, b.language, b.price FROM books b JOIN f ON b.language IS NOT DISTINCT FROM f.language
WHERE b.price IS NOT NULL AND (CAST(b.price AS DOUBLE) < f.lo_f OR CAST(b.price AS DOUBLE) > f.hi_f)
"""

OLS_COMPLETE_CASES = """
SELECT COUNT(*) AS rows_total,
       COUNT(*) FILTER (WHERE price IS NOT NULL AND pub_year IS NOT NULL AND language IS NOT NULL) AS rows_used,
       COUNT(*) - COUNT(*) FILTER (WHERE price IS NOT NULL AND pub_year IS NOT NULL AND language IS NOT NULL)
           AS rows_dropped
FROM books
"""

_XY = """CAST(embedding[1] AS DOUBLE) AS x, CAST(embedding[2] AS DOUBLE) AS y"""

HALFPLANE_LABEL = f"""
SELECT vec_id, x, y, CASE WHEN x IS NULL OR y IS NULL THEN NULL WHEN y + x > 0 THEN 1 ELSE 0 END AS side
FROM (SELECT vec_id, {_XY} FROM embeddings)
"""

HALFPLANE_CLASS_SIZES = f"""
SELECT s.side, COUNT(h.side) AS n FROM (VALUES (0), (1)) s(side)
LEFT JOIN ({HALFPLANE_LABEL}) h ON h.side = s.side GROUP BY s.side
"""

EMBEDDING_DISTANCE = """
WITH p AS (SELECT embedding AS pe FROM embeddings ORDER BY vec_id LIMIT 1)
SELECT vec_id,
       CASE WHEN embedding IS NULL OR pe IS NULL OR len(embedding) <> len(pe)
                 OR list_count(embedding) <> len(embedding) OR list_count(pe) <> len(pe) THEN NULL
            ELSE sqrt(list_sum(list_transform(list_zip(embedding, pe),
                                              lambda z: (CAST(z[1] AS DOUBLE) - CAST(z[2] AS DOUBLE)) ** 2))) END AS distance
FROM embeddings, p
"""

_KNN = """
WITH u AS (SELECT vec_id, label, embedding FROM embeddings
           WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)),
t AS (SELECT * FROM u WHERE vec_id % 10 <> 0 AND label IS NOT NULL),
p AS (SELECT * FROM u WHERE vec_id % 10 = 0),
d AS (SELECT p.vec_id AS probe_id, t.vec_id AS train_id, t.label,
             sqrt(list_sum(list_transform(list_zip(p.embedding, t.embedding),
                                          lambda z: (CAST(z[1] AS DOUBLE) - CAST(z[2] AS DOUBLE)) ** 2))) AS distance
      FROM p JOIN t ON len(p.embedding) = len(t.embedding)),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY probe_id ORDER BY distance, train_id) AS rank FROM d
      QUALIFY rank <= 10)
"""

KNN_NEIGHBORS = _KNN + "SELECT probe_id, CAST(rank AS INTEGER) AS rank, train_id, distance, label FROM k"

KNN_CLASSIFY = _KNN + """
, v AS (SELECT probe_id, label, COUNT(*) AS votes, MIN(rank) AS best FROM k GROUP BY probe_id, label)
SELECT probe_id, label AS predicted FROM v
QUALIFY ROW_NUMBER() OVER (PARTITION BY probe_id ORDER BY votes DESC, best ASC) = 1
"""

CLASSIFIER_ACCURACY = _KNN + """
, v AS (SELECT probe_id, label, COUNT(*) AS votes, MIN(rank) AS best FROM k GROUP BY probe_id, label),
c AS (SELECT probe_id, label AS predicted FROM v
      QUALIFY ROW_NUMBER() OVER (PARTITION BY probe_id ORDER BY votes DESC, best ASC) = 1),
j AS (SELECT e.label AS truth, c.predicted FROM c JOIN embeddings e ON e.vec_id = c.probe_id WHERE e.label IS NOT NULL)
SELECT truth, predicted, COUNT(*) AS n, (SELECT AVG(CASE WHEN truth = predicted THEN 1.0 ELSE 0.0 END) FROM j) AS accuracy
FROM j GROUP BY truth, predicted
"""

BOOK_PRICE_YEAR_DENSITY = """
WITH v AS (SELECT CAST(price AS DOUBLE) AS x, CAST(pub_year AS DOUBLE) AS y FROM books
           WHERE price IS NOT NULL AND pub_year IS NOT NULL),
r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xlo,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xhi,
             CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ylo,
             CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yhi FROM v),
b AS (SELECT (SELECT MAX(i) FROM range(1, 11) t(i) WHERE i = 1 OR x >= xlo + (i - 1) * ((xhi - xlo) / 10)) AS price_bin,
             (SELECT MAX(i) FROM range(1, 11) t(i) WHERE i = 1 OR y >= ylo + (i - 1) * ((yhi - ylo) / 10)) AS year_bin
      FROM v, r)
SELECT CAST(price_bin AS INTEGER) AS price_bin, CAST(year_bin AS INTEGER) AS year_bin, COUNT(*) AS n
FROM b GROUP BY price_bin, year_bin
"""
