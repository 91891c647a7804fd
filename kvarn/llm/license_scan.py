"""Licence notices in texts, by ordered signature rules written as SQL expressions.

A rule has a label, a keyword, a regular expression and a priority.  A text is
normalised to words between single spaces; only the rules whose keyword occurs in
it run.  Where detections overlap, one that lies inside another of higher
priority, or inside a longer one of equal priority, is dropped.  Everything is a
function of one row: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word as it is counted: ASCII letters and digits and everything beyond ASCII.
WORD, BETWEEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Detections of one text are gathered in arrays of this length.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    priority: int


#: Phrases that are always reported, wherever their words stand side by side.
BASE_PHRASES = [
    Rule("cc-by", "cc", "cc by", 0),
    Rule("gpl", "general", "general public license", 0),
    Rule("reserved", "reserved", "all rights reserved", 0),
]


def _versions(*numbers: str) -> list[tuple[str, str]]:
    """Each version with the words that its number makes: '3.0' is '3' or '3 0'."""
    return [(n, n.replace(".", " ").removesuffix(" 0") + ("(?: 0)?" if n.endswith(".0") else "")) for n in numbers]


def signature_rules() -> list[Rule]:
    """All rules, built from families of licences, their versions and the ways to name them."""
    rules = []
    grant = r"(?:licensed|released|distributed|available|published|provided|covered) (?:under|by|with)(?: the)?(?: terms of)?(?: the)?"
    named = [  # label, keyword, name as words, versions
        ("gpl", "general", "(?:gnu )?general public license", _versions("1.0", "2.0", "3.0")),
        ("lgpl", "lesser", "(?:gnu )?lesser general public license", _versions("2.1", "3.0")),
        ("lgpl", "library", "(?:gnu )?library general public license", _versions("2.0")),
        ("agpl", "affero", "(?:gnu )?affero general public license", _versions("1.0", "3.0")),
        ("gfdl", "documentation", "(?:gnu )?free documentation license", _versions("1.1", "1.2", "1.3")),
        ("apache", "apache", "apache(?: software)? license", _versions("1.0", "1.1", "2.0")),
        ("mpl", "mozilla", "mozilla public license", _versions("1.0", "1.1", "2.0")),
        ("epl", "eclipse", "eclipse public license", _versions("1.0", "2.0")),
        ("eupl", "european", "european union public license", _versions("1.0", "1.1", "1.2")),
        ("cddl", "distribution", "common development and distribution license", _versions("1.0", "1.1")),
        ("artistic", "artistic", "(?:the )?artistic license", _versions("1.0", "2.0")),
        ("osl", "open", "open software license", _versions("1.0", "2.0", "2.1", "3.0")),
        ("afl", "academic", "academic free license", _versions("1.1", "1.2", "2.0", "2.1", "3.0")),
        ("bsl", "boost", "boost software license", _versions("1.0")),
        ("odbl", "database", "open database license", _versions("1.0")),
        ("ofl", "font", "(?:sil )?open font license", _versions("1.0", "1.1")),
        ("mit", "mit", "mit license", []),
        ("isc", "isc", "isc license", []),
        ("zlib", "zlib", "zlib license", []),
        ("unlicense", "unlicense", "(?:the )?unlicense", []),
        ("wtfpl", "want", "do what the fuck you want to public license", []),
    ]
    for label, keyword, name, versions in named:
        rules.append(Rule(label, keyword, name, 50))
        rules.append(Rule(label, keyword, f"{grant} {name}", 60))
        for number, spoken in versions:
            exact = f"{name}(?: version| v)? (?:v)?{spoken}"
            rules.append(Rule(f"{label}-{number}", keyword, exact, 70))
            rules.append(Rule(f"{label}-{number}", keyword, f"{grant} {exact}", 80))
            if label.endswith("gpl"):
                rules.append(Rule(f"{label}-{number}-or-later", keyword, f"{exact} (?:of the license )?or (?:at your option )?any later version", 90))
    parts = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?", "sa": "share ?alike"}
    for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
        short, long = kind.replace("-", " "), " ".join(parts[p] for p in kind.split("-"))
        more = 2 * kind.count("-")
        for name, keyword in ((f"cc {short}", "cc"), (f"creative commons {long}", "commons")):
            rules.append(Rule(f"cc-{kind}", keyword, name, 50 + more))
            for number, spoken in _versions("1.0", "2.0", "2.5", "3.0", "4.0"):
                rules.append(Rule(f"cc-{kind}-{number}", keyword, f"{name}(?: international| unported| generic| license)* {spoken}", 70 + more))
    for clauses, spoken in (("2", "2|two|simplified"), ("3", "3|three|new|modified|revised"), ("4", "4|four|original")):
        rules.append(Rule(f"bsd-{clauses}-clause", "bsd", f"(?:{spoken})(?: clause)? bsd(?: license)?", 70))
        rules.append(Rule(f"bsd-{clauses}-clause", "bsd", f"bsd (?:{spoken})(?: clause)?(?: license)?", 70))
    rules += [
        Rule("bsd", "bsd", "bsd(?: style)? license", 50),
        Rule("cc0", "cc0", "cc0(?: 1 0)?", 60),
        Rule("public-domain", "domain", "(?:released|dedicated|placed|is) (?:in|into|to) the public domain", 40),
        Rule("reserved", "reserved", "(?:all|some|no) rights reserved", 30),
        Rule("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)\d\d)?", 20),
        Rule("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy", 80),
        Rule("isc", "permission", "permission to use copy modify and or distribute this software for any purpose", 80),
        Rule("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted", 80),
        Rule("proprietary", "confidential", "(?:proprietary and confidential|confidential and proprietary)", 60),
        Rule("proprietary", "prohibited", "(?:unauthorized )?(?:copying|reproduction|distribution)(?: of this [a-z]+)? is (?:strictly )?prohibited", 60),
    ]
    return rules


def _append(s: Column, item: Column) -> list[Column]:
    """The fields ``blocks`` and ``last`` of ``s`` with ``item`` added: arrays are copied as they grow, so a long one grows by blocks."""
    full = F.size(s["last"]) >= BLOCK
    return [F.when(full, F.concat(s["blocks"], F.array(s["last"]))).otherwise(s["blocks"]).alias("blocks"),
            F.concat(F.when(full, F.slice(s["last"], 1, 0)).otherwise(s["last"]), F.array(item)).alias("last")]


def _appended(s: Column) -> Column:
    return F.flatten(F.concat(s["blocks"], F.array(s["last"])))


def _places(line: Column, pattern: Column) -> Column:
    """Each match of ``pattern`` between spaces of ``line``: characters ``a`` to ``b`` and words ``first_word`` to ``end_word``, in one pass."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    found = F.regexp_extract_all(line, whole, F.lit(0))
    gaps = F.split(line, whole, -1)
    spaces = lambda part: (F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))).cast("long")
    # nothing follows the last gap
    pairs = F.filter(F.arrays_zip(gaps.alias("g"), found.alias("f")), lambda x: x["f"].isNotNull())
    sizes = F.transform(pairs, lambda x: F.struct(F.length(x["g"]).alias("gap"), spaces(x["g"]).alias("before"),
                                                  F.length(x["f"]).alias("match"), spaces(x["f"]).alias("within")))
    places = "array<struct<a:int,b:int,first_word:bigint,end_word:bigint>>"
    start = F.struct(F.lit(0).alias("b"), F.lit(0).cast("long").alias("spaces"),
                     F.array().cast(f"array<{places}>").alias("blocks"), F.array().cast(places).alias("last"))

    def step(s: Column, x: Column) -> Column:
        a, before = s["b"] + x["gap"], s["spaces"] + x["before"]
        b, after = a + x["match"], before + x["within"]
        place = F.struct(a.alias("a"), b.alias("b"), (before - 1).alias("first_word"), after.alias("end_word"))
        return F.struct(b.alias("b"), after.alias("spaces"), *_append(s, place))

    return F.aggregate(sizes, start, step, _appended)


def _outermost(detections: Column, priorities: list[int]) -> Column:
    """The distinct ``detections`` without those inside one of higher priority, or inside a longer one of equal priority.

    In order of their starts, longer ones first, whatever holds a detection comes before it.  So one pass
    is enough that keeps, for each priority, how far its detections have reached.
    """
    by = F.transform(detections, lambda d: F.struct(d["a"].alias("a"), (-d["b"]).alias("back"), (-d["priority"]).alias("lower"), d.alias("d")))
    reach = F.array(*[F.struct(F.lit(p).alias("priority"), F.lit(-1).alias("b"), F.lit(0).alias("back")) for p in priorities])
    none = F.slice(detections, 1, 0)
    start = F.struct(reach.alias("reach"), F.get(none, F.lit(0)).alias("before"), F.slice(F.array(none), 1, 0).alias("blocks"), none.alias("last"))

    def step(s: Column, x: Column) -> Column:
        d = x["d"]
        longer = lambda r: (r["b"] > d["b"]) | ((r["b"] == d["b"]) & (-r["back"] < d["a"]))
        inside = F.exists(s["reach"], lambda r: ((r["priority"] > d["priority"]) & (r["b"] >= d["b"])) | ((r["priority"] == d["priority"]) & longer(r)))
        further = F.transform(s["reach"], lambda r: F.when(r["priority"] == d["priority"], F.greatest(r, F.struct(
            d["priority"].alias("priority"), d["b"].alias("b"), (-d["a"]).alias("back")))).otherwise(r))
        known = [further.alias("reach"), d.alias("before")]
        # two rules may find the same
        goes = inside | d.eqNullSafe(s["before"])
        return F.when(goes, F.struct(*known, s["blocks"].alias("blocks"), s["last"].alias("last"))).otherwise(F.struct(*known, *_append(s, d)))

    return F.aggregate(F.array_sort(by), start, step, _appended)


def scan_licenses(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``base`` (phrase label and first word of every base phrase) and ``licenses``.

    ``licenses`` holds the detections left after suppression: label, priority and
    the words ``first_word`` to ``end_word``.  A null text has no words and no
    detections.  Columns of ``docs`` with one of the three names are replaced.
    Each text is passed over once per rule, and its detections once, however many it holds.
    """
    rules = signature_rules() if rules is None else rules
    folded = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keywords = sorted({r.keyword for r in [*BASE_PHRASES, *rules]})
    table = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"),
                               F.lit(r.priority).alias("priority")) for r in rules])
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "base", "licenses")]
    gate = rf"(?<![a-z0-9\x80-\x{{10FFFF}}])({'|'.join(keywords)})(?![a-z0-9\x80-\x{{10FFFF}}])"
    # longer than any name in use
    keys, small, line, found = (n + "_" * max(map(len, docs.columns)) for n in ("keys", "small", "line", "found"))
    gated = docs.select(*kept, F.regexp_count(folded, F.lit(WORD)).cast("long").alias("n_words"),
                        F.array_distinct(F.regexp_extract_all(folded, F.lit(gate), F.lit(1))).alias(keys),
                        folded.alias(small))
    # only texts with a keyword are normalised further
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(small, BETWEEN, " ")), F.lit(" "))
    lined = gated.withColumn(line, F.when(F.size(keys) > 0, spaced).otherwise(" "))
    labelled = lambda r: lambda p: F.struct(F.lit(r.label).alias("label"), p["first_word"].alias("first_word"))
    base = F.flatten(F.array(*[F.transform(_places(F.col(line), F.lit(r.pattern)), labelled(r)) for r in BASE_PHRASES]))
    active = F.filter(table, lambda r: F.array_contains(F.col(keys), r["keyword"]))
    detections = F.flatten(F.transform(active, lambda r: F.transform(_places(F.col(line), r["pattern"]), lambda p: F.struct(
        r["label"].alias("label"), r["priority"].alias("priority"), p["a"].alias("a"), p["b"].alias("b"),
        p["first_word"].alias("first_word"), p["end_word"].alias("end_word")))))
    marked = lined.withColumn(found, F.when(F.size(keys) > 0, detections).otherwise(F.array())).withColumn(
        "base", F.when(F.size(keys) > 0, base).otherwise(F.array()))
    left = _outermost(F.col(found), sorted({r.priority for r in rules}))
    licenses = F.transform(left, lambda d: F.struct(d["label"].alias("label"), d["priority"].alias("priority"),
                                                    d["first_word"].alias("first_word"), d["end_word"].alias("end_word")))
    return marked.withColumn("licenses", licenses).drop(keys, small, line, found)
