"""Reference SQL (DuckDB dialect) for the bookshop jobs, used to cross-check them in tests.

Each constant states what one job returns, over views named like the tables.
"""

SALES_REPORT = """
WITH o AS (SELECT DISTINCT order_no, shop_id FROM book_orders),
r AS (SELECT DISTINCT order_no, isbn, quantity, price FROM order_rows),
po AS (SELECT order_no, SUM(quantity) AS units, SUM(quantity * COALESCE(price, 0)) AS revenue
       FROM r GROUP BY order_no),
ps AS (SELECT o.shop_id, COUNT(*) AS orders, SUM(po.units) AS units, SUM(po.revenue) AS revenue
       FROM o LEFT JOIN po USING (order_no) GROUP BY o.shop_id)
SELECT s.shop_id, s.shop_name,
       CAST(COALESCE(ps.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(ps.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(ps.revenue, 0) AS DECIMAL(31, 2)) AS revenue
FROM shops s LEFT JOIN ps USING (shop_id)
"""

AUTHOR_INVENTORY = """
WITH st AS (SELECT isbn, SUM(COALESCE(quantity, 0)) AS units
            FROM (SELECT DISTINCT shop_id, isbn, quantity FROM stock_levels) GROUP BY isbn),
l AS (SELECT DISTINCT author_id, isbn FROM book_authors),
t AS (SELECT l.author_id, COUNT(*) AS titles, SUM(COALESCE(st.units, 0)) AS units,
             SUM(COALESCE(st.units, 0) * COALESCE(b.price, 0)) AS stock_value
      FROM l JOIN books b USING (isbn) LEFT JOIN st USING (isbn) GROUP BY l.author_id)
SELECT a.author_id, a.first_name || ' ' || a.last_name AS name,
       CAST(COALESCE(t.titles, 0) AS BIGINT) AS titles,
       CAST(2026 - year(a.birth_date) AS INTEGER) AS age,
       CAST(COALESCE(t.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(t.stock_value, 0) AS DECIMAL(31, 2)) AS stock_value
FROM authors a LEFT JOIN t USING (author_id)
"""

CITY_REVENUE_SHARE = """
WITH o AS (SELECT DISTINCT order_no, shop_id FROM book_orders),
r AS (SELECT DISTINCT order_no, isbn, quantity, price FROM order_rows),
c AS (SELECT s.city, SUM(r.quantity * COALESCE(r.price, 0)) AS revenue
      FROM r JOIN o USING (order_no) JOIN (SELECT DISTINCT shop_id, city FROM shops) s USING (shop_id)
      GROUP BY s.city)
SELECT city, CAST(revenue AS DECIMAL(31, 2)) AS revenue,
       CASE WHEN SUM(revenue) OVER () = 0 THEN NULL
            ELSE 100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share
FROM c
"""

DISTINCT_BUYERS_BY_CITY = """
SELECT s.city, COUNT(DISTINCT o.member_id) AS buyers
FROM book_orders o JOIN shops s USING (shop_id) GROUP BY s.city
"""

ORDER_LINE_DETAILS = """
SELECT r.order_no, r.isbn, b.title, r.quantity, r.price, o.order_date, o.shop_id, s.shop_name
FROM (SELECT DISTINCT * FROM order_rows) r
JOIN books b USING (isbn)
JOIN (SELECT DISTINCT order_no, order_date, shop_id FROM book_orders) o USING (order_no)
JOIN shops s ON s.shop_id = o.shop_id
"""

AUTHOR_BOOK_LISTING = """
SELECT a.author_id, l.isbn, b.title, b.price
FROM authors a
LEFT JOIN (SELECT DISTINCT author_id, isbn FROM book_authors) l USING (author_id)
LEFT JOIN books b ON b.isbn = l.isbn
"""

MEMBERS_WITH_ORDERS = """
SELECT DISTINCT m.member_id, m.username FROM members m
WHERE EXISTS (SELECT 1 FROM book_orders o WHERE o.member_id = m.member_id)
"""

BOOKS_NEVER_SOLD = """
SELECT b.isbn, b.title FROM books b
WHERE NOT EXISTS (SELECT 1 FROM order_rows r WHERE r.isbn = b.isbn)
"""

TRANSFER_TITLE_LOOKUP = """
SELECT r.request_id, r.isbn, COALESCE(b.title, 'Okänd titel (felaktig ISBN)') AS title
FROM (SELECT DISTINCT request_id, isbn FROM transfer_requests) r LEFT JOIN books b USING (isbn)
"""

LANGUAGE_CODE_LOOKUP = """
SELECT b.isbn, b.language, c.lang_code FROM books b
LEFT JOIN (VALUES ('Svenska', 'sv'), ('Engelska', 'en'), ('English', 'en'), ('Tyska', 'de'),
                  ('Franska', 'fr'), ('Norska', 'no'), ('Danska', 'da'), ('Finska', 'fi'))
          AS c(language, lang_code) ON c.language = b.language
"""

ORDER_ROW_BANDS = """
SELECT order_no, isbn, quantity, price,
       CASE WHEN quantity <= 0 THEN 'invalid'
            WHEN price IS NULL THEN 'unpriced'
            WHEN quantity >= 3 AND price >= 300 THEN 'bulk_premium'
            WHEN quantity >= 3 THEN 'bulk'
            WHEN price >= 300 THEN 'premium'
            ELSE 'standard' END AS band
FROM order_rows
"""

ORDER_ROW_TOTALS = """
SELECT COUNT(*) AS row_count, CAST(SUM(quantity) AS BIGINT) AS quantity_sum,
       MIN(quantity) AS quantity_min, MAX(quantity) AS quantity_max,
       CAST(SUM(price) AS DECIMAL(20, 2)) AS price_sum, MIN(price) AS price_min, MAX(price) AS price_max
FROM order_rows
"""

BOOKS_IN_LANGUAGE = """
SELECT isbn, title, price FROM books WHERE language = 'Svenska' AND price < 200.00
"""

BOOKS_COMPLETE_ROWS = """
SELECT * FROM books
WHERE isbn IS NOT NULL AND title IS NOT NULL AND price IS NOT NULL AND language IS NOT NULL
  AND pub_year IS NOT NULL AND publisher IS NOT NULL
"""

BOOKS_FILL_DEFAULTS = """
SELECT isbn, title, COALESCE(price, 0.00) AS price, COALESCE(language, 'okänt') AS language, pub_year,
       COALESCE(publisher, 'okänd') AS publisher
FROM books
"""

BOOKS_SORTED = """
SELECT ROW_NUMBER() OVER (ORDER BY language COLLATE "binary" ASC NULLS LAST, price DESC NULLS LAST,
                          isbn COLLATE "binary") AS position,
       isbn, language, price
FROM books
"""

TOP_PRICED_BOOKS = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY price DESC, isbn) AS INTEGER) AS position, isbn, title, price
FROM books WHERE price IS NOT NULL
ORDER BY price DESC, isbn LIMIT 10
"""

PRICE_EXTREMES = """
WITH b AS (SELECT isbn, price,
                  ROW_NUMBER() OVER (ORDER BY price DESC, isbn) AS top_pos,
                  ROW_NUMBER() OVER (ORDER BY price ASC, isbn DESC) AS bottom_pos
           FROM books WHERE price IS NOT NULL)
SELECT 'top' AS side, CAST(top_pos AS INTEGER) AS position, isbn, price FROM b WHERE top_pos <= 5
UNION ALL
SELECT 'bottom', CAST(bottom_pos AS INTEGER), isbn, price FROM b WHERE bottom_pos <= 5
"""

FREQUENT_PUBLISHER_LANGUAGES = """
WITH g AS (SELECT publisher, language, COUNT(*) AS book_count FROM books GROUP BY publisher, language
           HAVING COUNT(*) > 1)
SELECT publisher, language, book_count,
       CAST(ROW_NUMBER() OVER (ORDER BY book_count DESC, publisher COLLATE "binary" ASC NULLS FIRST,
                               language COLLATE "binary" ASC NULLS FIRST) AS INTEGER) AS position
FROM g
"""

PUBLISHER_IDENTITY = """
WITH p AS (SELECT DISTINCT regexp_replace(publisher, '^ +| +$', '', 'g') AS publisher FROM books
           WHERE publisher IS NOT NULL)
SELECT ROW_NUMBER() OVER (ORDER BY publisher COLLATE "binary") AS publisher_id, publisher
FROM p WHERE publisher <> ''
"""

STOCK_AFTER_SALES = """
WITH st AS (SELECT shop_id, isbn, SUM(COALESCE(quantity, 0)) AS q
            FROM (SELECT DISTINCT * FROM stock_levels) GROUP BY shop_id, isbn),
sold AS (SELECT o.shop_id, r.isbn, SUM(r.quantity) AS q
         FROM (SELECT DISTINCT * FROM order_rows) r
         JOIN (SELECT DISTINCT order_no, shop_id FROM book_orders) o USING (order_no)
         GROUP BY o.shop_id, r.isbn)
SELECT COALESCE(st.shop_id, sold.shop_id) AS shop_id, COALESCE(st.isbn, sold.isbn) AS isbn,
       CAST(COALESCE(st.q, 0) - COALESCE(sold.q, 0) AS BIGINT) AS quantity
FROM st FULL OUTER JOIN sold ON st.shop_id = sold.shop_id AND st.isbn = sold.isbn
"""

ORDERS_2026_SNAPSHOT = """
SELECT order_no, member_id, shop_id, order_date FROM book_orders
WHERE order_date >= DATE '2026-01-01' AND order_date < DATE '2027-01-01'
"""

DROP_LATEST_TRANSFERS = """
SELECT * FROM transfer_requests
WHERE request_id NOT IN (SELECT DISTINCT request_id FROM transfer_requests ORDER BY request_id DESC LIMIT 100)
"""

BOOKSTORE_LOAD_VALIDATE = """
SELECT DISTINCT tbl, rule, row_key FROM (
SELECT 'shops' AS tbl, 'not_null:shop_name' AS rule, COALESCE(CAST(shop_id AS VARCHAR), '') AS row_key FROM shops WHERE shop_name IS NULL
UNION ALL
SELECT 'shops' AS tbl, 'not_null:address' AS rule, COALESCE(CAST(shop_id AS VARCHAR), '') AS row_key FROM shops WHERE address IS NULL
UNION ALL
SELECT 'shops' AS tbl, 'not_null:shop_id' AS rule, COALESCE(CAST(shop_id AS VARCHAR), '') AS row_key FROM shops WHERE shop_id IS NULL
UNION ALL
SELECT 'shops', 'length:shop_name', COALESCE(CAST(shop_id AS VARCHAR), '') FROM shops WHERE length(shop_name) > 100
UNION ALL
SELECT 'shops', 'length:address', COALESCE(CAST(shop_id AS VARCHAR), '') FROM shops WHERE length(address) > 100
UNION ALL
SELECT 'shops', 'pk:shop_id', COALESCE(CAST(shop_id AS VARCHAR), '') FROM shops GROUP BY shop_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'authors' AS tbl, 'not_null:first_name' AS rule, COALESCE(CAST(author_id AS VARCHAR), '') AS row_key FROM authors WHERE first_name IS NULL
UNION ALL
SELECT 'authors' AS tbl, 'not_null:last_name' AS rule, COALESCE(CAST(author_id AS VARCHAR), '') AS row_key FROM authors WHERE last_name IS NULL
UNION ALL
SELECT 'authors' AS tbl, 'not_null:author_id' AS rule, COALESCE(CAST(author_id AS VARCHAR), '') AS row_key FROM authors WHERE author_id IS NULL
UNION ALL
SELECT 'authors', 'length:first_name', COALESCE(CAST(author_id AS VARCHAR), '') FROM authors WHERE length(first_name) > 50
UNION ALL
SELECT 'authors', 'length:last_name', COALESCE(CAST(author_id AS VARCHAR), '') FROM authors WHERE length(last_name) > 50
UNION ALL
SELECT 'authors', 'pk:author_id', COALESCE(CAST(author_id AS VARCHAR), '') FROM authors GROUP BY author_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'books' AS tbl, 'not_null:title' AS rule, COALESCE(CAST(isbn AS VARCHAR), '') AS row_key FROM books WHERE title IS NULL
UNION ALL
SELECT 'books' AS tbl, 'not_null:isbn' AS rule, COALESCE(CAST(isbn AS VARCHAR), '') AS row_key FROM books WHERE isbn IS NULL
UNION ALL
SELECT 'books', 'length:isbn', COALESCE(CAST(isbn AS VARCHAR), '') FROM books WHERE length(isbn) <> 13
UNION ALL
SELECT 'books', 'length:title', COALESCE(CAST(isbn AS VARCHAR), '') FROM books WHERE length(title) > 100
UNION ALL
SELECT 'books', 'length:language', COALESCE(CAST(isbn AS VARCHAR), '') FROM books WHERE length(language) > 50
UNION ALL
SELECT 'books', 'check:price', COALESCE(CAST(isbn AS VARCHAR), '') FROM books WHERE price < 0
UNION ALL
SELECT 'books', 'pk:isbn', COALESCE(CAST(isbn AS VARCHAR), '') FROM books GROUP BY isbn HAVING COUNT(*) > 1
UNION ALL
SELECT 'book_authors' AS tbl, 'not_null:isbn' AS rule, COALESCE(CAST(isbn AS VARCHAR), '') || '|' || COALESCE(CAST(author_id AS VARCHAR), '') AS row_key FROM book_authors WHERE isbn IS NULL
UNION ALL
SELECT 'book_authors' AS tbl, 'not_null:author_id' AS rule, COALESCE(CAST(isbn AS VARCHAR), '') || '|' || COALESCE(CAST(author_id AS VARCHAR), '') AS row_key FROM book_authors WHERE author_id IS NULL
UNION ALL
SELECT 'book_authors', 'pk:isbn,author_id', COALESCE(CAST(isbn AS VARCHAR), '') || '|' || COALESCE(CAST(author_id AS VARCHAR), '') FROM book_authors GROUP BY isbn, author_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'book_authors', 'fk:isbn', COALESCE(CAST(isbn AS VARCHAR), '') || '|' || COALESCE(CAST(author_id AS VARCHAR), '') FROM book_authors WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM books WHERE isbn IS NOT NULL)
UNION ALL
SELECT 'book_authors', 'fk:author_id', COALESCE(CAST(isbn AS VARCHAR), '') || '|' || COALESCE(CAST(author_id AS VARCHAR), '') FROM book_authors WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM authors WHERE author_id IS NOT NULL)
UNION ALL
SELECT 'stock_levels' AS tbl, 'not_null:quantity' AS rule, COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') AS row_key FROM stock_levels WHERE quantity IS NULL
UNION ALL
SELECT 'stock_levels' AS tbl, 'not_null:shop_id' AS rule, COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') AS row_key FROM stock_levels WHERE shop_id IS NULL
UNION ALL
SELECT 'stock_levels' AS tbl, 'not_null:isbn' AS rule, COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') AS row_key FROM stock_levels WHERE isbn IS NULL
UNION ALL
SELECT 'stock_levels', 'check:quantity', COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') FROM stock_levels WHERE quantity < 0
UNION ALL
SELECT 'stock_levels', 'pk:shop_id,isbn', COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') FROM stock_levels GROUP BY shop_id, isbn HAVING COUNT(*) > 1
UNION ALL
SELECT 'stock_levels', 'fk:isbn', COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') FROM stock_levels WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM books WHERE isbn IS NOT NULL)
UNION ALL
SELECT 'stock_levels', 'fk:shop_id', COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') FROM stock_levels WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shops WHERE shop_id IS NOT NULL)
UNION ALL
SELECT 'members' AS tbl, 'not_null:member_id' AS rule, COALESCE(CAST(member_id AS VARCHAR), '') AS row_key FROM members WHERE member_id IS NULL
UNION ALL
SELECT 'members', 'pk:member_id', COALESCE(CAST(member_id AS VARCHAR), '') FROM members GROUP BY member_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'book_orders' AS tbl, 'not_null:order_date' AS rule, COALESCE(CAST(order_no AS VARCHAR), '') AS row_key FROM book_orders WHERE order_date IS NULL
UNION ALL
SELECT 'book_orders' AS tbl, 'not_null:order_no' AS rule, COALESCE(CAST(order_no AS VARCHAR), '') AS row_key FROM book_orders WHERE order_no IS NULL
UNION ALL
SELECT 'book_orders', 'pk:order_no', COALESCE(CAST(order_no AS VARCHAR), '') FROM book_orders GROUP BY order_no HAVING COUNT(*) > 1
UNION ALL
SELECT 'book_orders', 'fk:shop_id', COALESCE(CAST(order_no AS VARCHAR), '') FROM book_orders WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shops WHERE shop_id IS NOT NULL)
UNION ALL
SELECT 'book_orders', 'fk:member_id', COALESCE(CAST(order_no AS VARCHAR), '') FROM book_orders WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
UNION ALL
SELECT 'order_rows' AS tbl, 'not_null:quantity' AS rule, COALESCE(CAST(order_no AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') AS row_key FROM order_rows WHERE quantity IS NULL
UNION ALL
SELECT 'order_rows' AS tbl, 'not_null:order_no' AS rule, COALESCE(CAST(order_no AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') AS row_key FROM order_rows WHERE order_no IS NULL
UNION ALL
SELECT 'order_rows' AS tbl, 'not_null:isbn' AS rule, COALESCE(CAST(order_no AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') AS row_key FROM order_rows WHERE isbn IS NULL
UNION ALL
SELECT 'order_rows', 'check:quantity', COALESCE(CAST(order_no AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') FROM order_rows WHERE quantity < 0
UNION ALL
SELECT 'order_rows', 'check:price', COALESCE(CAST(order_no AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') FROM order_rows WHERE price < 0
UNION ALL
SELECT 'order_rows', 'pk:order_no,isbn', COALESCE(CAST(order_no AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') FROM order_rows GROUP BY order_no, isbn HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_rows', 'fk:isbn', COALESCE(CAST(order_no AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') FROM order_rows WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM books WHERE isbn IS NOT NULL)
UNION ALL
SELECT 'order_rows', 'fk:order_no', COALESCE(CAST(order_no AS VARCHAR), '') || '|' || COALESCE(CAST(isbn AS VARCHAR), '') FROM order_rows WHERE order_no IS NOT NULL AND order_no NOT IN (SELECT order_no FROM book_orders WHERE order_no IS NOT NULL)
)
"""

AUTHOR_SALES_RANKING = """
WITH r AS (SELECT DISTINCT order_no, isbn, quantity, price FROM order_rows
           WHERE order_no IN (SELECT order_no FROM book_orders)),
b AS (SELECT isbn, SUM(quantity) AS copies, SUM(quantity * COALESCE(price, 0)) AS revenue FROM r GROUP BY isbn),
a AS (SELECT l.author_id, SUM(b.copies) AS copies, SUM(b.revenue) AS revenue
      FROM (SELECT DISTINCT author_id, isbn FROM book_authors) l JOIN b USING (isbn) GROUP BY l.author_id),
x AS (SELECT au.author_id, au.first_name || ' ' || au.last_name AS name,
             CAST(COALESCE(a.copies, 0) AS BIGINT) AS copies,
             CAST(COALESCE(a.revenue, 0) AS DECIMAL(31, 2)) AS revenue
      FROM authors au LEFT JOIN a USING (author_id))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, author_id) AS INTEGER) AS position, author_id, name, copies,
       revenue
FROM x
"""

SHOP_STOCK_VALUE = """
WITH s AS (SELECT shop_id, isbn, SUM(COALESCE(quantity, 0)) AS q FROM (SELECT DISTINCT * FROM stock_levels)
           GROUP BY shop_id, isbn),
p AS (SELECT s.shop_id, COUNT(*) FILTER (WHERE s.q > 0) AS titles, SUM(s.q) AS copies,
             SUM(s.q * COALESCE(b.price, 0)) AS stock_value
      FROM s LEFT JOIN books b USING (isbn) GROUP BY s.shop_id)
SELECT sh.shop_id, sh.shop_name, CAST(COALESCE(p.titles, 0) AS BIGINT) AS titles,
       CAST(COALESCE(p.copies, 0) AS BIGINT) AS copies,
       CAST(COALESCE(p.stock_value, 0) AS DECIMAL(31, 2)) AS stock_value
FROM shops sh LEFT JOIN p USING (shop_id)
"""
