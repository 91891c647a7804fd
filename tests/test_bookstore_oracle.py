"""Bookshop jobs against their reference SQL at sf0.01."""

import pytest

from kvarn.plans import bookstore, bookstore_sql
from tests.oracle import assert_same

CASES = {
    "store_sales_report": bookstore_sql.SALES_REPORT,
    "sales_report_by_name": bookstore_sql.SALES_REPORT,
    "author_inventory_report": bookstore_sql.AUTHOR_INVENTORY,
    "city_revenue_share": bookstore_sql.CITY_REVENUE_SHARE,
    "distinct_buyers_by_city": bookstore_sql.DISTINCT_BUYERS_BY_CITY,
    "order_line_details": bookstore_sql.ORDER_LINE_DETAILS,
    "author_book_listing": bookstore_sql.AUTHOR_BOOK_LISTING,
    "members_with_orders": bookstore_sql.MEMBERS_WITH_ORDERS,
    "books_never_sold": bookstore_sql.BOOKS_NEVER_SOLD,
    "transfer_title_lookup": bookstore_sql.TRANSFER_TITLE_LOOKUP,
    "language_code_lookup": bookstore_sql.LANGUAGE_CODE_LOOKUP,
    "order_row_bands": bookstore_sql.ORDER_ROW_BANDS,
    "order_row_totals": bookstore_sql.ORDER_ROW_TOTALS,
    "books_in_language": bookstore_sql.BOOKS_IN_LANGUAGE,
    "books_complete_rows": bookstore_sql.BOOKS_COMPLETE_ROWS,
    "books_fill_defaults": bookstore_sql.BOOKS_FILL_DEFAULTS,
    "books_sorted": bookstore_sql.BOOKS_SORTED,
    "top_priced_books": bookstore_sql.TOP_PRICED_BOOKS,
    "price_extremes": bookstore_sql.PRICE_EXTREMES,
    "frequent_publisher_languages": bookstore_sql.FREQUENT_PUBLISHER_LANGUAGES,
    "publisher_identity": bookstore_sql.PUBLISHER_IDENTITY,
    "stock_after_sales": bookstore_sql.STOCK_AFTER_SALES,
    "orders_2026_snapshot": bookstore_sql.ORDERS_2026_SNAPSHOT,
    "drop_latest_transfers": bookstore_sql.DROP_LATEST_TRANSFERS,
    "bookstore_load_validate": bookstore_sql.BOOKSTORE_LOAD_VALIDATE,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf, name):
    assert_same(getattr(bookstore, name)(spark, sf), CASES[name], sf)


@pytest.mark.parametrize("name", ["store_sales_report", "author_inventory_report", "stock_after_sales", "bookstore_load_validate"])
def test_matches_sql_on_odd_rows(spark, name):
    from tests.conftest import data_dir

    folder = data_dir("odd")
    assert_same(getattr(bookstore, name)(spark, folder), CASES[name], folder)
