"""Constraint checks for tables loaded without an enforcing storage engine.

A :class:`TableRules` lists one table's primary key and its row rules (not
null, length, sign) and foreign keys.  :func:`tag_violations` attaches to every
row the array of rules it breaks, in one scan for the row rules, one
aggregate for duplicate keys and one anti-style join per foreign key.  Rows
with an empty array are clean; the rest form the quarantine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvarn.session import cut_lineage


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableRules:
    name: str
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    exact_length: dict[str, int] = field(default_factory=dict)
    non_negative: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()


def row_key(cols: Sequence[str]) -> Column:
    """The key as text, parts joined by '|', a null part as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _rule(name: str, broken: Column) -> Column:
    # null (unknown) passes: only a definite break names the rule
    return F.when(F.coalesce(broken, F.lit(False)), F.lit(name))


def tag_violations(df: DataFrame, rules: TableRules, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` plus ``_rules``: the names of the rules each row breaks."""
    checks: list[Column] = []
    for c in dict.fromkeys((*rules.not_null, *rules.key)):
        checks.append(_rule(f"not_null:{c}", F.col(c).isNull()))
    for c, n in rules.exact_length.items():
        checks.append(_rule(f"length:{c}", F.length(c) != n))
    for c, n in rules.max_length.items():
        checks.append(_rule(f"length:{c}", F.length(c) > n))
    for c in rules.non_negative:
        checks.append(_rule(f"check:{c}", F.col(c) < 0))

    key = list(rules.key)
    aliases = [f"_k{i}" for i in range(len(key))]
    dup_keys = (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        .select(*[F.col(c).alias(a) for c, a in zip(key, aliases)], F.lit(f"pk:{','.join(key)}").alias("_pk"))
    )
    cond = [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(key, aliases)]
    tagged = df.join(dup_keys, cond, "left").drop(*aliases)
    checks.append(F.col("_pk"))

    for i, fk in enumerate(rules.foreign_keys):
        flag = f"_fk{i}"
        keys = parents[fk.parent].select(F.col(fk.parent_column).alias(flag)).distinct()
        tagged = tagged.join(keys, tagged[fk.column] == keys[flag], "left")
        checks.append(_rule(f"fk:{fk.column}", F.col(fk.column).isNotNull() & F.col(flag).isNull()))

    out = tagged.withColumn("_rules", F.filter(F.array(*checks), lambda r: r.isNotNull()))
    helper = ["_pk"] + [f"_fk{i}" for i in range(len(rules.foreign_keys))]
    return out.drop(*helper)


def violations(tagged: DataFrame, rules: TableRules) -> DataFrame:
    """One row per distinct (tbl, rule, row_key) from a frame made by :func:`tag_violations`."""
    return (
        tagged.filter(F.size("_rules") > 0)
        .select(F.lit(rules.name).alias("tbl"), F.explode("_rules").alias("rule"),
                row_key(rules.key).alias("row_key"))
        .distinct()
    )


def load_consistent(tables: dict[str, DataFrame], rules: Sequence[TableRules], store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Load the rows that the ``rules`` accept together, and report those left out: tbl, row_key and cause.

    First go rows that break a rule of their own table (cause ``rule``), then rows that refer to one
    left out or missing (``reference``).  Each table is settled after those it refers to, and ``store``
    writes what is left of it and reads it back, so that one pass over every table is enough
    however far a missing row reaches.  Exact repeats count once.  References in a circle are an error.
    """
    by_name = {r.name: r for r in rules}
    order = TopologicalSorter({r.name: {fk.parent for fk in r.foreign_keys} for r in rules}).static_order()
    loaded: dict[str, DataFrame] = {}
    left_out = None
    for name in order:
        own = by_name[name]
        tagged = cut_lineage(tag_violations(tables[name].distinct(), own, loaded))
        loaded[name] = store(tagged.where(F.size("_rules") == 0).select(*tables[name].columns), name)
        cause = F.when(F.exists("_rules", lambda r: ~r.startswith("fk:")), "rule").otherwise("reference")
        # of rows that share a key, one broken by a rule names the cause
        some = tagged.where(F.size("_rules") > 0).groupBy(row_key(own.key).alias("row_key")).agg(F.max(cause).alias("cause"))
        some = some.select(F.lit(name).alias("tbl"), "row_key", "cause")
        left_out = some if left_out is None else left_out.unionByName(some)
    return left_out
