"""Reference SQL (DuckDB dialect) for the member-register and order-history jobs, used in tests."""

_M = "(SELECT DISTINCT * FROM members)"
_P = f"(SELECT *, rtrim(personal_no, ' ') AS p FROM {_M})"
_GENDER = """CASE WHEN length(p) >= 2 AND regexp_matches(substr(p, length(p) - 1, 1), '^[0-9]$')
     THEN CASE WHEN CAST(substr(p, length(p) - 1, 1) AS INTEGER) % 2 = 0 THEN 'Female' ELSE 'Male' END END"""
_YEAR = """CASE WHEN length(p) >= 12
     THEN CASE WHEN regexp_matches(substr(p, 1, 4), '^[0-9]{4}$') THEN CAST(substr(p, 1, 4) AS INTEGER) END
     ELSE CASE WHEN regexp_matches(substr(p, 1, 2), '^[0-9]{2}$')
          THEN CAST(substr(p, 1, 2) AS INTEGER) + CASE WHEN CAST(substr(p, 1, 2) AS INTEGER) > 26 THEN 1900 ELSE 2000 END
          END END"""

MEMBER_FULL_NAME = f"SELECT member_id, first_name || ' ' || last_name AS name FROM {_M}"

MEMBER_GENDER_CLASS = f"SELECT member_id, personal_no, {_GENDER} AS gender FROM {_P}"

MEMBER_BIRTH_YEAR = f"SELECT member_id, personal_no, {_YEAR} AS birth_year FROM {_P}"

PERSONAL_NO_DIGITS = f"""
SELECT member_id, personal_no,
       CASE WHEN regexp_matches(regexp_replace(trim(personal_no), '[-+]', '', 'g'), '^[0-9]{{1,18}}$')
            THEN CAST(regexp_replace(trim(personal_no), '[-+]', '', 'g') AS BIGINT) END AS digits
FROM {_M}
"""

MEMBER_DUPLICATE_USERNAMES = f"""
SELECT username, COUNT(*) AS holders FROM {_M} GROUP BY username HAVING COUNT(*) > 1
"""

MEMBER_USERNAME_SUFFIX = f"""
WITH n AS (SELECT member_id, username,
                  CASE WHEN ROW_NUMBER() OVER (PARTITION BY username ORDER BY member_id) = 1 THEN username
                       ELSE username || CAST(ROW_NUMBER() OVER (PARTITION BY username ORDER BY member_id) AS VARCHAR)
                  END AS new_username
           FROM {_M})
SELECT member_id, username, new_username,
       COUNT(*) OVER (PARTITION BY new_username) > 1 AS collision
FROM n
"""

MEMBER_AVERAGE_AGE = f"""
WITH a AS (SELECT {_GENDER} AS gender, 2026 - ({_YEAR}) AS age FROM {_P})
SELECT gender, COUNT(age) AS members,
       CASE WHEN COUNT(age) > 0 THEN CAST(trunc(SUM(age) / COUNT(age)) AS INTEGER) END AS average_age,
       CASE WHEN COUNT(age) > 0 THEN SUM(age) / COUNT(age) END AS mean_age
FROM a GROUP BY gender
"""

MEMBER_DELETE_RULE = f"""
SELECT member_id, personal_no, username FROM {_P}
WHERE NOT COALESCE(({_GENDER}) = 'Female' AND ({_YEAR}) < 1970, FALSE)
"""

MEMBER_REFERRER_LABEL = f"""
WITH m AS (SELECT member_id, referred_by, first_name || ' ' || last_name AS name FROM {_M})
SELECT a.member_id, a.name,
       CASE WHEN a.referred_by IS NULL THEN 'Nobody' ELSE b.name END AS referrer
FROM m a LEFT JOIN m b ON b.member_id = a.referred_by
"""

MEMBER_CLEANUP = f"""
WITH e AS (SELECT *, first_name || ' ' || last_name AS name, {_GENDER} AS gender, {_YEAR} AS byear,
                  ROW_NUMBER() OVER (PARTITION BY username ORDER BY member_id) AS k
           FROM {_P}),
r AS (SELECT member_id, personal_no, CASE WHEN k = 1 THEN username ELSE username || CAST(k AS VARCHAR) END AS username,
             first_name, last_name, email, phone, name, gender
      FROM e WHERE NOT COALESCE(gender = 'Female' AND byear < 1970, FALSE))
SELECT *, COUNT(*) OVER (PARTITION BY username) > 1 AS collision FROM r
"""

PEOPLE_DIRECTORY = """
SELECT 'author' AS kind, author_id AS person_id, first_name, last_name, CAST(NULL AS VARCHAR) AS email, birth_date
FROM authors
UNION ALL
SELECT 'member', member_id, first_name, last_name, email, CAST(NULL AS DATE) FROM members
"""

AUTHOR_AGE = "SELECT author_id, birth_date, CAST(2026 - year(birth_date) AS INTEGER) AS age FROM authors"

MEMBER_SHOP_SEQUENCE = """
WITH f AS (SELECT member_id, shop_id, MIN((order_date, order_no)) AS first_visit
           FROM book_orders WHERE member_id IS NOT NULL GROUP BY member_id, shop_id)
SELECT member_id, string_agg(CAST(shop_id AS VARCHAR), ' ' ORDER BY first_visit) AS shops
FROM f GROUP BY member_id
"""

ORDER_POSITION = """
SELECT order_no, order_date, ROW_NUMBER() OVER (ORDER BY order_date, order_no) - 1 AS position
FROM (SELECT DISTINCT order_no, order_date FROM book_orders)
"""

REPEAT_BUYERS_TWO_YEARS = """
SELECT member_id FROM book_orders WHERE member_id IS NOT NULL AND year(order_date) = 2025
INTERSECT
SELECT member_id FROM book_orders WHERE member_id IS NOT NULL AND year(order_date) = 2026
"""

ORDERS_INCREMENTAL_MERGE = """
SELECT DISTINCT order_no, member_id, shop_id, order_date, loaded_at FROM book_orders
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_no ORDER BY loaded_at DESC) = 1
"""
