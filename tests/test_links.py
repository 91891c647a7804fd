"""Chains of links against plain walks."""

import random

from kvarn.operators.links import follow_links


def walk(links, start):
    chain, at = [], start
    while True:
        at = links[at]
        if at is None:
            return chain, "top"
        if at not in links:
            return chain, "missing"
        if at == start or at in chain:
            return chain, "cycle"
        chain.append(at)


def chains(spark, links):
    rows = spark.createDataFrame(list(links.items()), "id long, by long")
    return {r.id: (list(r.chain), r.ending) for r in follow_links(rows, "id", "by").collect()}


def test_all_three_endings(spark):
    links = {1: None, 2: 1, 3: 2, 4: 9, 5: 6, 6: 5, 7: 7, 8: 5, 10: 4}
    assert chains(spark, links) == {
        1: ([], "top"), 2: ([1], "top"), 3: ([2, 1], "top"), 4: ([], "missing"), 5: ([6], "cycle"), 6: ([5], "cycle"), 7: ([], "cycle"),
        8: ([5, 6], "cycle"), 10: ([4], "missing")}


def test_random_links_equal_plain_walks(spark):
    pick = random.Random(1)
    links = {i: pick.choice([None, 999, *range(60), *range(max(0, i - 3), i + 1)]) for i in range(60)}
    links |= {i: i - 1 for i in range(1000, 1040)}  # one long chain that ends outside
    assert chains(spark, links) == {i: walk(links, i) for i in links}


def test_no_rows(spark):
    assert follow_links(spark.createDataFrame([], "id long, by long"), "id", "by").count() == 0
