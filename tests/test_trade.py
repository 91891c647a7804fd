"""Trade jobs against their reference SQL, and the operators below them on small made-up cases."""

import itertools
import random

import pytest

from kvarn.operators.baskets import common_buyers
from kvarn.operators.matching import cover_needs


def test_common_buyers_with_a_heavy_buyer(spark):
    pick = random.Random(2)
    baskets = {0: set(range(60))} | {b: set(pick.sample(range(60), 4)) for b in range(1, 40)}
    rows = [(b, i) for b, items in baskets.items() for i in items] + [(0, 1), (None, 2), (3, None)]
    got = {(r.item, r.other): r.n for r in common_buyers(spark.createDataFrame(rows, "buyer long, item long"), "buyer", "item", block=7).collect()}
    assert got == {(a, b): sum({a, b} <= items for items in baskets.values()) for a, b in itertools.permutations(range(60), 2)}


def test_needs_are_covered_in_order(spark):
    case = [("a", 1, 3), ("a", 2, -2), ("a", 3, 2), ("a", 4, -2), ("b", 1, -5), ("b", 2, 0), ("b", 3, 2), ("c", 1, -1), ("d", 1, 4), ("e", 1, None)]
    moves = cover_needs(spark.createDataFrame(case, "isbn string, shop int, quantity long"), "isbn", "shop").collect()
    assert sorted(map(tuple, moves)) == [("a", 1, 2, 2), ("a", 1, 4, 1), ("a", 3, 4, 1), ("b", 3, 1, 2)]
