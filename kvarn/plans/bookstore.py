"""Bookshop jobs: sales and inventory reports, validation, stock maintenance and simple lookups.

Every public function takes ``(spark, folder)``, where ``folder`` holds the
bookshop tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that must
leave a table behind write it below the session's work folder
(:func:`kvarn.session.work_path`) and return what a later read gives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvarn.functions.identity import years_between
from kvarn.functions.text import full_name
from kvarn.operators import constraints as C
from kvarn.operators.maintenance import accumulate, apply_transfers, merge_loads, with_identity
from kvarn.operators.relational import (
    apply_rules,
    drop_last_keys,
    drop_missing,
    extremes,
    fill_defaults,
    frequent_groups,
    project,
    share_of_total,
    top_k,
    with_position,
)
from kvarn.session import cut_lineage, folder_key, run_path, work_path
from kvarn.sources.sinks import materialize, register
from kvarn.sources.tables import MONEY, Tables

AS_OF = dt.date(2026, 1, 1)
REVENUE = "decimal(31,2)"
SALES_VIEW = "order_per_shop"
UNKNOWN_TITLE = "Okänd titel (felaktig ISBN)"

# Language name -> ISO code, the small inline lookup table joined to books.
LANGUAGE_CODES = [
    ("Svenska", "sv"), ("Engelska", "en"), ("English", "en"), ("Tyska", "de"),
    ("Franska", "fr"), ("Norska", "no"), ("Danska", "da"), ("Finska", "fi"),
]


# ---------------------------------------------------------------------------
# Reports


def sales_report(shops: DataFrame, orders: DataFrame, rows: DataFrame) -> DataFrame:
    """Per shop: distinct orders, units sold and revenue at the price paid.

    Exact repeated rows count once.  Both fact inputs are hash-partitioned on
    ``order_no`` once; de-duplication, the per-order pre-aggregate and the join
    all reuse that partitioning, so the facts cross the network once each.
    Shops without orders get zeros; orders without rows still count.
    """
    orders = orders.select("order_no", "shop_id").repartition("order_no").dropDuplicates()
    rows = rows.select("order_no", "isbn", "quantity", "price").repartition("order_no").dropDuplicates()
    per_order = rows.groupBy("order_no").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.coalesce(F.col("price"), F.lit(0).cast(MONEY))).alias("revenue"),
    )
    per_shop = (
        orders.join(per_order, "order_no", "left")
        .groupBy("shop_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    return shops.select("shop_id", "shop_name").join(per_shop, "shop_id", "left").select(
        "shop_id",
        "shop_name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
    )


def store_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report, also registered as the view ``order_per_shop``."""
    t = Tables(spark, folder)
    report = sales_report(t.shops, t.book_orders, t.order_rows)
    register(report, SALES_VIEW)
    return report


def sales_report_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sales report back through its registered view name."""
    store_sales_report(spark, folder)
    return spark.sql(f"SELECT * FROM {SALES_VIEW}")


def inventory_report(authors: DataFrame, links: DataFrame, books: DataFrame, stock: DataFrame,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """Per author: name, distinct titles, age, copies in stock and stock value.

    Stock is pre-aggregated per book before the fan-out through the author
    links, so the join carries one row per (author, title) instead of one per
    stock row.  A co-written book counts in full for every author.
    """
    per_book = (
        stock.select("shop_id", "isbn", "quantity").dropDuplicates()
        .groupBy("isbn").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))
    )
    titles = (
        links.select("author_id", "isbn").dropDuplicates()
        .join(books.select("isbn", "price"), "isbn")
        .join(per_book, "isbn", "left")
        .select(
            "author_id", "isbn",
            F.coalesce("units", F.lit(0)).alias("units"),
            (F.coalesce("units", F.lit(0)) * F.coalesce("price", F.lit(0).cast(MONEY))).alias("value"),
        )
    )
    per_author = titles.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("units").alias("units"), F.sum("value").alias("stock_value")
    )
    return authors.join(per_author, "author_id", "left").select(
        "author_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"),
        years_between(F.col("birth_date"), as_of).alias("age"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("stock_value", F.lit(0)).cast(REVENUE).alias("stock_value"),
    )


def author_inventory_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory_report(t.authors, t.book_authors, t.books, t.stock_levels)


def city_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per shop city and its percentage of the total."""
    t = Tables(spark, folder)
    rows = t.order_rows.select("order_no", "isbn", "quantity", "price").repartition("order_no").dropDuplicates()
    orders = t.book_orders.select("order_no", "shop_id").repartition("order_no").dropDuplicates()
    per_order = rows.groupBy("order_no").agg(
        F.sum(F.col("quantity") * F.coalesce(F.col("price"), F.lit(0).cast(MONEY))).alias("revenue")
    )
    per_shop = orders.join(per_order, "order_no").groupBy("shop_id").agg(F.sum("revenue").alias("revenue"))
    per_city = (
        per_shop.join(t.shops.select("shop_id", "city").dropDuplicates(), "shop_id")
        .groupBy("city").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    )
    return share_of_total(per_city, "revenue").select("city", "revenue", "share")


def distinct_buyers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying members per shop city; (city, member) pairs collapse map-side first."""
    t = Tables(spark, folder)
    pairs = t.book_orders.select("shop_id", "member_id").join(t.shops.select("shop_id", "city"), "shop_id")
    return pairs.groupBy("city").agg(F.count_distinct("member_id").alias("buyers"))


def order_line_details(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows enriched with title, order date, shop and shop name by inner joins."""
    t = Tables(spark, folder)
    rows = t.order_rows.dropDuplicates()
    orders = t.book_orders.select("order_no", "order_date", "shop_id").dropDuplicates()
    return (
        rows.join(t.books.select("isbn", "title"), "isbn")
        .join(orders, "order_no")
        .join(t.shops.select("shop_id", "shop_name"), "shop_id")
        .select("order_no", "isbn", "title", "quantity", "price", "order_date", "shop_id", "shop_name")
    )


def author_book_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every author with each linked book; authors without links keep one row of nulls."""
    t = Tables(spark, folder)
    links = t.book_authors.select("author_id", "isbn").dropDuplicates()
    return (
        t.authors.select("author_id")
        .join(links, "author_id", "left")
        .join(t.books.select("isbn", "title", "price"), "isbn", "left")
        .select("author_id", "isbn", "title", "price")
    )


def members_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Members who placed at least one order (a left-semi join; null ids never match)."""
    t = Tables(spark, folder)
    members = t.members.select("member_id", "username").dropDuplicates()
    return members.join(t.book_orders.select("member_id"), "member_id", "left_semi")


def books_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Books whose isbn appears in no order row (a left-anti join)."""
    t = Tables(spark, folder)
    return t.books.select("isbn", "title").join(t.order_rows.select("isbn"), "isbn", "left_anti")


def transfer_title_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each transfer request's book title, with a fallback text for an unknown isbn."""
    t = Tables(spark, folder)
    reqs = t.transfer_requests.select("request_id", "isbn").dropDuplicates()
    return reqs.join(t.books.select("isbn", "title"), "isbn", "left").select(
        "request_id", "isbn", F.coalesce("title", F.lit(UNKNOWN_TITLE)).alias("title")
    )


def language_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Books joined to a small inline table of language codes (exact match)."""
    t = Tables(spark, folder)
    codes = spark.createDataFrame(LANGUAGE_CODES, "language string, lang_code string")
    return t.books.select("isbn", "language").join(F.broadcast(codes), "language", "left").select("isbn", "language", "lang_code")


def order_row_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Classify order rows by the first matching quantity/price rule."""
    t = Tables(spark, folder)
    q, p = F.col("quantity"), F.col("price")
    premium = F.lit(300).cast(MONEY)
    band = apply_rules([
        (q <= 0, "invalid"),
        (p.isNull(), "unpriced"),
        ((q >= 3) & (p >= premium), "bulk_premium"),
        (q >= 3, "bulk"),
        (p >= premium, "premium"),
    ], "standard")
    return t.order_rows.select("order_no", "isbn", "quantity", "price", band.alias("band"))


def order_row_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table totals, minima and maxima of quantity and price (one partial/final aggregate)."""
    t = Tables(spark, folder)
    return t.order_rows.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("quantity").cast("bigint").alias("quantity_sum"),
        F.min("quantity").alias("quantity_min"),
        F.max("quantity").alias("quantity_max"),
        F.sum("price").cast("decimal(20,2)").alias("price_sum"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
    )


# ---------------------------------------------------------------------------
# Book catalogue


def books_in_language(spark: SparkSession, folder: str, language: str = "Svenska", max_price: str = "200.00") -> DataFrame:
    """Books with an exact language value and a price below a bound (both pushed to the scan)."""
    t = Tables(spark, folder)
    return t.books.filter((F.col("language") == language) & (F.col("price") < F.lit(max_price).cast(MONEY))).select(
        "isbn", "title", "price"
    )


def books_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return drop_missing(Tables(spark, folder).books)


def books_fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return fill_defaults(Tables(spark, folder).books, {"price": "0.00", "language": "okänt", "publisher": "okänd"})


def books_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Books in (language asc, price desc, isbn asc) order, nulls last, with 1-based positions."""
    books = Tables(spark, folder).books.select("isbn", "language", "price")
    order = [F.col("language").asc_nulls_last(), F.col("price").desc_nulls_last(), F.col("isbn").asc()]
    return with_position(books, order, start=1).select("position", "isbn", "language", "price")


def top_priced_books(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    books = Tables(spark, folder).books.filter(F.col("price").isNotNull()).select("isbn", "title", "price")
    out = top_k(books, [F.col("price").desc(), F.col("isbn").asc()], k)
    return out.select(F.col("position").cast("int"), "isbn", "title", "price")


def price_extremes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    books = Tables(spark, folder).books.filter(F.col("price").isNotNull()).select("isbn", "price")
    out = extremes(books, [F.col("price").desc(), F.col("isbn").asc()],
                   [F.col("price").asc(), F.col("isbn").desc()], k)
    return out.select("side", F.col("position").cast("int"), "isbn", "price")


def frequent_publisher_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(publisher, language) pairs with more than one book, ranked by count."""
    books = Tables(spark, folder).books
    groups = frequent_groups(books, ["publisher", "language"], 2, "book_count")
    order = [F.col("book_count").desc(), F.col("publisher").asc_nulls_first(), F.col("language").asc_nulls_first()]
    return with_position(groups, order, start=1).select(
        "publisher", "language", "book_count", F.col("position").cast("int")
    )


def publisher_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive identity numbers from 1 for the distinct trimmed publisher names."""
    books = Tables(spark, folder).books
    names = books.select(F.regexp_replace("publisher", "^ +| +$", "").alias("publisher")).filter(
        F.col("publisher").isNotNull() & (F.col("publisher") != "")
    ).distinct()
    return with_identity(names, [F.col("publisher").asc()], name="publisher_id").select("publisher_id", "publisher")


def books_sold_by_shop(orders: DataFrame, rows: DataFrame) -> DataFrame:
    """Copies sold per (shop_id, isbn); the shop comes from the order, rows without an order are dropped."""
    orders = orders.select("order_no", "shop_id").repartition("order_no").dropDuplicates()
    rows = rows.select("order_no", "isbn", "quantity", "price").repartition("order_no").dropDuplicates()
    return rows.join(orders, "order_no").groupBy("shop_id", "isbn").agg(F.sum("quantity").alias("sold"))


def stock_after_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Merge books sold per shop into shop stock and write the result as a new snapshot."""
    t = Tables(spark, folder)
    start = (
        t.stock_levels.select("shop_id", "isbn", "quantity").dropDuplicates()
        .groupBy("shop_id", "isbn").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity"))
    )
    sold = books_sold_by_shop(t.book_orders, t.order_rows).select(
        "shop_id", "isbn", (-F.col("sold")).alias("quantity")
    )
    merged = accumulate(start, sold, ["shop_id", "isbn"], "quantity").select(
        "shop_id", "isbn", F.col("quantity").cast("bigint")
    )
    return materialize(merged, work_path(spark, "stock_after_sales", folder_key(folder)))


def orders_2026_snapshot(spark: SparkSession, folder: str, table: str = "orders_2026") -> DataFrame:
    """Replace a stored table with the 2026 orders (drop, then select-into)."""
    orders = Tables(spark, folder).book_orders
    picked = orders.filter(
        (F.col("order_date") >= F.lit(dt.date(2026, 1, 1))) & (F.col("order_date") < F.lit(dt.date(2027, 1, 1)))
    )
    picked = project(picked, {"order_no": "order_no", "member_id": "member_id", "shop_id": "shop_id",
                              "order_date": "order_date"})
    return materialize(picked, work_path(spark, "tables", folder_key(folder), table))


def drop_latest_transfers(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return drop_last_keys(Tables(spark, folder).transfer_requests, "request_id", n)


# ---------------------------------------------------------------------------
# Transfers


def _transfer_snapshot(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    result = apply_transfers(t.stock_levels, t.transfer_requests, t.shops)
    path = run_path(spark, "stock_transfers", folder_key(folder))
    # one pass writes statuses and the new stock snapshot side by side
    result.tagged.write.partitionBy("kind").parquet(path)
    return spark.read.parquet(path)


def stock_transfer_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each transfer request's outcome after applying all requests in order."""
    tagged = _transfer_snapshot(spark, folder)
    return tagged.filter(F.col("kind") == "status").select("request_id", "status")


def stock_after_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Shop stock after all transfer requests, read back from the written snapshot."""
    tagged = _transfer_snapshot(spark, folder)
    return tagged.filter(F.col("kind") == "stock").select("shop_id", "isbn", "quantity")


# ---------------------------------------------------------------------------
# Load and validate

BOOKSTORE_RULES = [
    C.TableRules("shops", ("shop_id",), not_null=("shop_name", "address"),
                 max_length={"shop_name": 100, "address": 100}),
    C.TableRules("authors", ("author_id",), not_null=("first_name", "last_name"),
                 max_length={"first_name": 50, "last_name": 50}),
    C.TableRules("books", ("isbn",), not_null=("title",), exact_length={"isbn": 13},
                 max_length={"title": 100, "language": 50}, non_negative=("price",)),
    C.TableRules("book_authors", ("isbn", "author_id"), foreign_keys=(
        C.ForeignKey("isbn", "books", "isbn"), C.ForeignKey("author_id", "authors", "author_id"))),
    C.TableRules("stock_levels", ("shop_id", "isbn"), not_null=("quantity",), non_negative=("quantity",),
                 foreign_keys=(C.ForeignKey("isbn", "books", "isbn"), C.ForeignKey("shop_id", "shops", "shop_id"))),
    C.TableRules("members", ("member_id",)),
    C.TableRules("book_orders", ("order_no",), not_null=("order_date",), foreign_keys=(
        C.ForeignKey("shop_id", "shops", "shop_id"), C.ForeignKey("member_id", "members", "member_id"))),
    C.TableRules("order_rows", ("order_no", "isbn"), not_null=("quantity",), non_negative=("quantity", "price"),
                 foreign_keys=(C.ForeignKey("isbn", "books", "isbn"),
                               C.ForeignKey("order_no", "book_orders", "order_no"))),
]


def bookstore_load_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bookshop tables under their declared schema and report every broken rule.

    Rows that break no rule are written as ``clean/<table>``, with the columns of the
    source; the others with their rule names as ``quarantine/<table>``, from which
    the returned violations are read.
    """
    from concurrent.futures import ThreadPoolExecutor

    t = Tables(spark, folder)
    raw = {r.name: getattr(t, r.name) for r in BOOKSTORE_RULES}
    base = work_path(spark, "validated", folder_key(folder))

    def check(rules: C.TableRules) -> DataFrame:
        tagged = cut_lineage(C.tag_violations(raw[rules.name], rules, raw))
        materialize(tagged.filter(F.size("_rules") == 0).select(*raw[rules.name].columns), f"{base}/clean/{rules.name}")
        quarantine = materialize(tagged.filter(F.size("_rules") > 0), f"{base}/quarantine/{rules.name}")
        return C.violations(quarantine, rules)

    # the tables are independent: their jobs run side by side and share the executors
    with ThreadPoolExecutor(max_workers=len(BOOKSTORE_RULES)) as pool:
        reports = list(pool.map(check, BOOKSTORE_RULES))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def bookstore_consistent_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bookshop rows that the declared schema accepts together, and report those left out.

    No loaded row refers to a missing one, so the tables written can be joined without losing rows.
    """
    t = Tables(spark, folder)
    base = run_path(spark, "consistent", folder_key(folder))
    return C.load_consistent({r.name: getattr(t, r.name) for r in BOOKSTORE_RULES}, BOOKSTORE_RULES,
                             lambda rows, name: materialize(rows, f"{base}/{name}.parquet"))


def orders_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge daily order loads into one orders table, resumable after a stop.

    A load is the set of rows loaded on one calendar day; the merged table keeps,
    per order number, the row loaded last.
    """
    path = work_path(spark, "order_loads", "v2", folder_key(folder))
    return merge_loads(Tables(spark, folder).book_orders, F.to_date("loaded_at"), "order_no", "loaded_at", path)


# ---------------------------------------------------------------------------
# Further reports


def author_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Copies sold and revenue per author across all shops, ranked by revenue.

    Order rows (exact repeats once, only rows of known orders) are summed per
    book before the fan-out through the author links, so a co-written book
    counts in full for each author.  Authors without sales rank after those
    with sales (zeros), ties broken by author_id.
    """
    t = Tables(spark, folder)
    rows = t.order_rows.select("order_no", "isbn", "quantity", "price").dropDuplicates()
    known = rows.join(t.book_orders.select("order_no").distinct(), "order_no", "left_semi")
    per_book = known.groupBy("isbn").agg(
        F.sum("quantity").alias("copies"),
        F.sum(F.col("quantity") * F.coalesce(F.col("price"), F.lit(0).cast(MONEY))).alias("revenue"))
    links = t.book_authors.select("author_id", "isbn").dropDuplicates()
    per_author = links.join(per_book, "isbn").groupBy("author_id").agg(
        F.sum("copies").alias("copies"), F.sum("revenue").alias("revenue"))
    report = t.authors.select("author_id", full_name(F.col("first_name"), F.col("last_name")).alias("name")).join(
        per_author, "author_id", "left").select(
        "author_id", "name", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"))
    ranked = with_position(report, [F.col("revenue").desc(), F.col("author_id").asc()], name="position", start=1)
    return ranked.select(F.col("position").cast("int"), "author_id", "name", "copies", "revenue")


def shop_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop: distinct titles held, copies and stock value at list price.

    Stock rows count once per exact repeat, null quantity as 0; a title counts
    when its summed quantity is above 0; value uses the book's price (0 when
    unknown).  Shops without stock get zeros.
    """
    t = Tables(spark, folder)
    stock = (t.stock_levels.dropDuplicates().groupBy("shop_id", "isbn")
             .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("q")))
    priced = stock.join(t.books.select("isbn", "price"), "isbn", "left")
    per_shop = priced.groupBy("shop_id").agg(
        F.count_if(F.col("q") > 0).alias("titles"), F.sum("q").alias("copies"),
        F.sum(F.col("q") * F.coalesce(F.col("price"), F.lit(0).cast(MONEY))).alias("stock_value"))
    return t.shops.select("shop_id", "shop_name").join(per_shop, "shop_id", "left").select(
        "shop_id", "shop_name", F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"),
        F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
        F.coalesce("stock_value", F.lit(0)).cast(REVENUE).alias("stock_value"))


def shop_transfer_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop: copies sent and received by successful transfer requests, and the net change.

    Statuses come from the ordered transfer fold; moves within one shop change
    nothing and are left out.  Shops without successful transfers get zeros.
    """
    t = Tables(spark, folder)
    ok = stock_transfer_status(spark, folder).filter(F.col("status") == "ok").select("request_id")
    moves = (t.transfer_requests.select("request_id", "from_shop", "to_shop", "quantity")
             .dropDuplicates(["request_id"]).join(ok, "request_id")
             .filter(F.col("from_shop") != F.col("to_shop")))
    sent = moves.groupBy(F.col("from_shop").alias("shop_id")).agg(
        F.count(F.lit(1)).alias("requests_sent"), F.sum("quantity").alias("copies_sent"))
    received = moves.groupBy(F.col("to_shop").alias("shop_id")).agg(F.sum("quantity").alias("copies_received"))
    out = t.shops.select("shop_id", "shop_name").join(sent, "shop_id", "left").join(received, "shop_id", "left")
    return out.select(
        "shop_id", "shop_name",
        F.coalesce("requests_sent", F.lit(0)).cast("bigint").alias("requests_sent"),
        F.coalesce("copies_sent", F.lit(0)).cast("bigint").alias("copies_sent"),
        F.coalesce("copies_received", F.lit(0)).cast("bigint").alias("copies_received"),
        (F.coalesce("copies_received", F.lit(0)) - F.coalesce("copies_sent", F.lit(0))).cast("bigint").alias("net"),
    )
