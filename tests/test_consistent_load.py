"""Rows that a schema accepts together, and the stock ledger, against plain Python versions."""

import pytest
from pyspark.sql import functions as F

from kvarn.operators.constraints import ForeignKey, TableRules, load_consistent, tag_violations
from kvarn.plans import bookstore
from kvarn.sources.tables import Tables
from tests.conftest import data_dir


def test_missing_rows_reach_as_far_as_references_do(spark):
    tables = {
        "leaf": spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 4), (4, 4)], "id long, twig long"),
        "twig": spark.createDataFrame([(1, 1), (2, 2), (4, 9)], "id long, branch long"),
        "branch": spark.createDataFrame([(1, 5), (2, -1), (3, 1), (3, 2)], "id long, size long"),
    }
    rules = [TableRules("leaf", ("id",), foreign_keys=(ForeignKey("twig", "twig", "id"),)),
             TableRules("twig", ("id",), foreign_keys=(ForeignKey("branch", "branch", "id"),)), TableRules("branch", ("id",), non_negative=("size",))]
    kept = {}
    out = load_consistent(tables, rules, lambda rows, name: kept.setdefault(name, rows))
    assert sorted(map(tuple, out.collect())) == [
        ("branch", "2", "rule"), ("branch", "3", "rule"), ("leaf", "2", "reference"), ("leaf", "4", "reference"), ("twig", "2", "reference"), ("twig", "4", "reference")]
    assert {n: sorted(r.id for r in rows.collect()) for n, rows in kept.items()} == {"branch": [1], "twig": [1], "leaf": [1, 3]}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_loaded_bookshop_breaks_no_rule(spark, monkeypatch, name):
    kept = {}
    store = bookstore.materialize
    monkeypatch.setattr(bookstore, "materialize", lambda rows, path: kept.setdefault(path.rsplit("/", 1)[1].removesuffix(".parquet"), store(rows, path)))
    out = bookstore.bookstore_consistent_load(spark, data_dir(name)).cache()
    for rules in bookstore.BOOKSTORE_RULES:
        assert tag_violations(kept[rules.name], rules, kept).where(F.size("_rules") > 0).isEmpty()
        # a row left out for its reference does lack one among the loaded rows, and breaks nothing else
        all_rows = tag_violations(getattr(Tables(spark, data_dir(name)), rules.name).distinct(), rules, kept)
        broken = all_rows.where(F.size("_rules") > 0).select(bookstore.C.row_key(rules.key).alias("k"), "_rules").collect()
        want = {}
        for r in broken:
            want[r.k] = max(want.get(r.k, ""), "rule" if any(not x.startswith("fk:") for x in r._rules) else "reference")
        assert {r.row_key: r.cause for r in out.where(F.col("tbl") == rules.name).collect()} == want
