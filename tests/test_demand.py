"""Expected sales per shop and book: quality on held-out sales, and small made-up cases."""

import numpy as np
import pytest

from kvarn.operators.demand import forecast_demand

SALES = "shop_id int, isbn string, year int, quantity long"


def test_later_sales_change_nothing(spark):
    rows = [(s, b, y, s * q) for s in (1, 2, 3) for b, q in (("a", 1), ("b", 4)) for y in (2023, 2024, 2025)]
    stocked = spark.createDataFrame([(1, "a"), (2, "c"), (4, "a")], "shop_id int, isbn string")
    run = lambda more: {(r.shop_id, r.isbn): round(r.prediction, 9) for r in
                        forecast_demand(spark.createDataFrame(rows + more, SALES), stocked, 2026).collect()}
    got = run([])
    assert got == run([(1, "a", 2026, 900), (9, "z", 2027, 5)])
    # steady sales go on as they were; a book never sold and a shop without sales expect none
    assert got == {**{(s, b): float(s * q) for s in (1, 2, 3) for b, q in (("a", 1), ("b", 4))}, (2, "c"): 0.0, (4, "a"): 0.0}


def test_one_year_null_quantities_and_no_sales(spark):
    stocked = spark.createDataFrame([(1, "a")], "shop_id int, isbn string")
    sales = spark.createDataFrame([(1, "a", 2025, 2), (1, "b", 2025, None)], SALES)
    assert {(r.isbn, r.prediction) for r in forecast_demand(sales, stocked, 2026).collect()} == {("a", 2.0), ("b", 0.0)}
    with pytest.raises(ValueError, match="no sales before 2025"):
        forecast_demand(sales, stocked, 2025)
