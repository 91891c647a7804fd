"""Licence notices against a plain search with Python's regular expressions."""

import random
import re

from kvarn.llm.license_scan import BASE_PHRASES, scan_licenses, signature_rules

#: Made-up notices, some inside others.
NOTICES = ["GNU General Public License version 3 or any later version", "general public license", "All rights reserved.", "CC BY-SA 4.0", "CC BY",
           "released under the MIT License", "MIT license", "Copyright (c) 2020", "two-clause BSD", "Apache License, Version 2.0", "cc cc by by"]


def plain(text):
    """Base phrases and detections left, each compared with all others."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    line = f" {' '.join(words)} "
    find = lambda r: [(m.start(), m.end()) for m in re.finditer(f"(?<= )(?:{r.pattern})(?= )", line)]
    word = lambda place: line[:place].count(" ")
    base = sorted((r.label, word(a) - 1) for r in BASE_PHRASES for a, _ in find(r))
    found = {(r.label, r.priority, a, b) for r in signature_rules() if r.keyword in words for a, b in find(r)}
    inside = lambda d, e: e[2] <= d[2] and e[3] >= d[3] and (e[1] > d[1] or (e[1] == d[1] and e[3] - e[2] > d[3] - d[2]))
    return len(words), base, sorted((d[0], d[1], word(d[2]) - 1, word(d[3])) for d in found if not any(inside(d, e) for e in found))


def test_notices_equal_a_plain_search(spark):
    pick = random.Random(4)
    texts = [pick.choice([" ", "\n", ", "]).join(pick.choice([*NOTICES, "plain", "Été", "-"]) for _ in range(pick.randint(0, 25))) for _ in range(150)]
    texts += [None, "", " .", "CC BY"]
    # columns of the caller whose names look like the operator's own
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, line string").withColumnRenamed("line", "_line")
    for r in scan_licenses(docs).collect():
        got = (r.n_words, sorted((b.label, b.first_word) for b in r.base),
               sorted((d.label, d.priority, d.first_word, d.end_word) for d in r.licenses))
        assert got == plain(texts[r.doc_id]) and r["_line"] == "kept", texts[r.doc_id]


def test_a_long_text_full_of_notices(spark):
    notices = 5_000
    text = " and some words, ".join(["All rights reserved"] * notices)
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [b.first_word for b in row.base] == list(range(0, 6 * notices, 6)) and len(row.licenses) == notices
