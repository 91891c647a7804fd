"""Ordered stock transfers: the hand-checked case, a plain Python fold, and conservation."""

import random

from pyspark.sql import functions as F

from kvarn.operators.maintenance import apply_transfers
from kvarn.plans import bookstore
from kvarn.sources.tables import Tables


def python_fold(stock_rows, requests, shops):
    stock = {}
    for shop, isbn, qty in set(stock_rows):
        stock[(shop, isbn)] = stock.get((shop, isbn), 0) + (qty or 0)
    status = {}
    seen = set()
    for rid, frm, to, isbn, qty in sorted(set(requests)):
        if rid in seen:
            continue
        seen.add(rid)
        if qty is None or qty <= 0:
            status[rid] = "invalid_quantity"
        elif (frm, isbn) not in stock or stock[(frm, isbn)] < qty:
            status[rid] = "insufficient_stock"
        elif to not in shops:
            status[rid] = "unknown_store"
        else:
            status[rid] = "ok"
            stock[(frm, isbn)] -= qty
            stock[(to, isbn)] = stock.get((to, isbn), 0) + qty
    return status, stock


def test_hand_checked_case(spark):
    # one made-up book; shops 1-3; only shop 1 holds 5 copies
    stock = spark.createDataFrame([(1, "b", 5)], "shop_id int, isbn string, quantity int")
    shops = spark.createDataFrame([(1,), (2,), (3,)], "shop_id int")
    reqs = spark.createDataFrame(
        [(1, 1, 2, "b", 3), (2, 1, 3, "b", 3), (3, 1, 3, "b", 2), (4, 2, 9, "b", 1), (5, 2, 1, "b", -1), (6, 2, 2, "b", 1)],
        "request_id long, from_shop int, to_shop int, isbn string, quantity int")
    res = apply_transfers(stock, reqs, shops)
    st = {r["request_id"]: r["status"] for r in res.statuses.collect()}
    assert st == {1: "ok", 2: "insufficient_stock", 3: "ok", 4: "unknown_store", 5: "invalid_quantity", 6: "ok"}
    final = {r["shop_id"]: r["quantity"] for r in res.stock.collect()}
    assert final == {1: 0, 2: 3, 3: 2}


def test_matches_python_fold(spark, sf):
    t = Tables(spark, sf)
    status = {r["request_id"]: r["status"] for r in bookstore.stock_transfer_status(spark, sf).collect()}
    stock = {(r["shop_id"], r["isbn"]): r["quantity"] for r in bookstore.stock_after_transfers(spark, sf).collect()}
    shops = {r[0] for r in t.shops.select("shop_id").collect()}
    want_status, want_stock = python_fold(
        [tuple(r) for r in t.stock_levels.collect()],
        [(r["request_id"], r["from_shop"], r["to_shop"], r["isbn"], r["quantity"]) for r in t.transfer_requests.collect()],
        shops)
    assert status == want_status
    assert stock == want_stock


def test_conservation_on_random_requests(spark):
    rnd = random.Random(7)
    stock_rows = [(s, f"i{i}", rnd.randint(0, 4)) for s in range(1, 5) for i in range(3)]
    reqs = [(k, rnd.randint(1, 5), rnd.randint(1, 5), f"i{rnd.randint(0, 2)}", rnd.choice([None, -1, 0, 1, 2, 3]))
            for k in range(1, 200)]
    stock = spark.createDataFrame(stock_rows, "shop_id int, isbn string, quantity int")
    shops = spark.createDataFrame([(s,) for s in range(1, 5)], "shop_id int")
    requests = spark.createDataFrame(reqs, "request_id long, from_shop int, to_shop int, isbn string, quantity int")
    res = apply_transfers(stock, requests, shops, partitions=3)
    after = res.stock.groupBy("isbn").agg(F.sum("quantity").alias("q")).collect()
    before = stock.groupBy("isbn").agg(F.sum("quantity").alias("q")).collect()
    assert {r["isbn"]: r["q"] for r in after} == {r["isbn"]: r["q"] for r in before}
    assert res.stock.filter("quantity < 0").count() == 0
    want_status, want_stock = python_fold(stock_rows, [(r[0], r[1], r[2], r[3], r[4]) for r in reqs], {1, 2, 3, 4})
    assert {r["request_id"]: r["status"] for r in res.statuses.collect()} == want_status


def test_shop_balance_matches_python_fold(spark, sf):
    t = Tables(spark, sf)
    reqs = [(r["request_id"], r["from_shop"], r["to_shop"], r["isbn"], r["quantity"]) for r in t.transfer_requests.collect()]
    shops = {r[0] for r in t.shops.select("shop_id").collect()}
    status, _ = python_fold([tuple(r) for r in t.stock_levels.collect()], reqs, shops)
    want = {s: [0, 0, 0] for s in shops}
    for rid, frm, to, _, qty in {r[0]: r for r in reqs}.values():
        if status[rid] == "ok" and frm != to:
            want[frm][0] += 1
            want[frm][1] += qty
            want[to][2] += qty
    got = {r["shop_id"]: [r["requests_sent"], r["copies_sent"], r["copies_received"]]
           for r in bookstore.shop_transfer_balance(spark, sf).collect()}
    assert got == want
    assert all(r["net"] == r["copies_received"] - r["copies_sent"]
               for r in bookstore.shop_transfer_balance(spark, sf).collect())
