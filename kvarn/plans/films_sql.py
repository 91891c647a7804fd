"""Reference SQL (DuckDB dialect) for the film jobs, used in tests."""

_VALID = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"
# Unicode white space, as removed from both ends of a tag
_WS = r"[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]"

RATING_VALUE_COUNTS = "SELECT rating, COUNT(*) AS n FROM movie_ratings WHERE rating IS NOT NULL GROUP BY rating"

MOVIE_RATING_QUANTILES = """
SELECT movie_id, quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS q50,
       quantile_cont(rating, 0.9) AS q90
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

CURRENT_RATINGS = """
SELECT user_id, movie_id, rating, rated_at FROM movie_ratings
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC NULLS LAST) = 1
"""

MOVIE_RATING_STATS = f"""
SELECT movie_id, AVG(rating) AS mean_rating, COUNT(*) AS rating_count
FROM (SELECT DISTINCT * FROM movie_ratings WHERE rating IN {_VALID}) GROUP BY movie_id
"""

MOVIE_WEIGHTED_RATING = f"""
WITH s AS ({MOVIE_RATING_STATS}),
p AS (SELECT quantile_cont(rating_count, 0.9) AS m, AVG(mean_rating) AS c FROM s)
SELECT movie_id, rating_count, mean_rating,
       rating_count / (rating_count + m) * mean_rating + m / (rating_count + m) * c AS weighted_rating
FROM s, p
"""

CLEAN_TAGS = f"""
SELECT user_id, movie_id, lower(regexp_replace(tag, '^{_WS}+|{_WS}+$', '', 'g')) AS tag, tagged_at FROM movie_tags
"""

STRIP_TITLE_YEAR = """
SELECT movie_id, CASE WHEN strpos(title, '(') > 0 THEN substr(title, 1, strpos(title, '(') - 1) ELSE title END AS title,
       genres
FROM movies
"""

GENRE_EXPLODE = """
SELECT movie_id, CAST(pos AS INTEGER) AS position, genre FROM (
  SELECT movie_id, unnest(string_split(genres, '|')) AS genre,
         unnest(generate_series(1, len(string_split(genres, '|')))) AS pos
  FROM movies WHERE genres IS NOT NULL)
UNION ALL
SELECT movie_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR) FROM movies WHERE genres IS NULL
"""

MOVIES_GENRE_PREFIX = "SELECT movie_id, genres FROM movies WHERE starts_with(genres, 'Drama')"

TITLE_SEARCH = "SELECT movie_id, title FROM movies WHERE strpos(lower(title), 'harbor') > 0"

MOVIE_GENRE_VECTORS = """
SELECT movie_id, genre, COUNT(*) AS weight
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
GROUP BY movie_id, genre
"""

GENRE_UNIT_VECTORS = f"""
SELECT movie_id, genre, weight / sqrt(SUM(weight * weight) OVER (PARTITION BY movie_id)) AS weight
FROM ({MOVIE_GENRE_VECTORS})
"""

MOVIE_TAG_DOCUMENTS = f"""
WITH t AS (SELECT DISTINCT * FROM movie_tags WHERE tag IS NOT NULL),
c AS (SELECT movie_id, lower(regexp_replace(tag, '^{_WS}+|{_WS}+$', '', 'g')) AS tag, tagged_at, user_id FROM t),
f AS (SELECT movie_id, tag, MIN((tagged_at, user_id, tag)) AS first_seen FROM c GROUP BY movie_id, tag),
d AS (SELECT movie_id, string_agg(tag, ' ' ORDER BY first_seen) AS document FROM f GROUP BY movie_id)
SELECT m.movie_id, COALESCE(d.document, '') AS document FROM movies m LEFT JOIN d USING (movie_id)
"""

MONTHLY_RATING_ACTIVITY = f"""
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, COUNT(*) AS ratings, COUNT(DISTINCT user_id) AS users,
       AVG(CASE WHEN rating IN {_VALID} THEN rating END) AS mean_rating
FROM movie_ratings GROUP BY 1
"""
