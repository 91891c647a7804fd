"""Training-data operators against plain Python versions on small made-up texts."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kvarn.llm import (chat_format, decontaminate, jaccard_join, jobs, license_scan, line_dedup, packing, repeated_spans, resampling,
                       token_counts, vantage_search)

DOCS = "doc_id long, text string"
ODD = [(90_000, None), (90_001, ""), (90_002, " \n "), (None, "a null key")]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def docs_of(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    letters = random.Random(1)
    texts = ["".join(letters.choice("ab \n\t'st01é漢🙂\x1c\x85\xa0_-<|>") for _ in range(letters.randint(0, 30))) for _ in range(400)]
    texts += ["a<|endoftext|>b", "x" * 5000, None, ""]
    got = token_counts.count_tokens(docs_of(spark, list(enumerate(texts))), vocabulary("byte_bpe_50k.json"), 20).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), want, want > 20)


def test_chats_read_back(spark):
    # made-up turns whose texts hold the template's own markers
    said = ["plain", "", None, "</turn>", "\\<says>", "\\\\</turn> <turn>x<says>", "é🙂\\"]
    rows = [(c, t, "assistant" if t % 2 else "user<says>", said[(c + t) % len(said)]) for c in range(9) for t in range(5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    got = {r.conv_id: r for r in chat_format.transcript_digests(chat_format.format_turns(turns, ranks), ranks).collect()}
    for c in range(9):
        own = [(r, x or "") for k, _, r, x in rows if k == c]
        learnt = "".join(x for r, x in own if r == "assistant")
        assert got[c].turns_sha256 == sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert (got[c].loss_sha256, got[c].loss_chars, got[c].n_turns) == (sha256(learnt.encode()).hexdigest(), len(learnt), 5)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_equal_sets_have_equal_ids_in_any_batch():
    texts = [" ".join(f"w{i * k}" for i in range(40 + k)) for k in range(1, 30)]

    def ids(batch):
        one, two = jaccard_join.set_ids(*jaccard_join.shingles(pa.array(batch)), len(batch))
        return list(zip(one.tolist(), two.tolist()))

    alone = [ids([text])[0] for text in texts]
    assert ids(texts) == alone and ids(texts[::-1]) == alone[::-1]
    assert len(set(alone)) == len(texts)


def test_parities_never_part_similar_sets():
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:n]) for n in (12, 30, 100, 399)]
    changed = [text + " more" for text in texts]
    one, other = (jaccard_join.parities(*jaccard_join.shingles(pa.array(t)), len(t)) for t in (texts, changed))
    assert (np.bitwise_count((one ^ other).view(np.uint64)).sum(axis=1) <= 1).all()


def test_near_duplicate_groups_equal_all_pairs(spark):
    pick, rows = random.Random(5), []
    while len(rows) < 500:
        base = [f"w{pick.randrange(300)}" for _ in range(pick.choice([1, 3, 4, 5, 7, 9, 12, 20, 40, 90, 200, 500]))]
        for _ in range(pick.randint(1, 5)):
            copy = list(base)
            for _ in range(pick.randint(0, max(1, len(base) // 30))):
                copy[pick.randrange(len(copy))] = f"w{pick.randrange(300)}"
            rows.append((len(rows), " ".join(copy[:max(1, int(len(copy) * pick.uniform(0.8, 1.2)))])))
    rows += ODD[:3]
    sets, parent = [shingle_set(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if shared and 100 * shared >= 75 * (len(one) + len(sets[j]) - shared):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_groups(docs_of(spark, rows)).collect()}
    assert got == {rows[i][0]: (len(sets[i]), rows[root(i)][0]) for i in range(len(rows))}


def test_repeated_spans_equal_a_scan_of_all_strings(spark):
    pick = random.Random(5)
    passages = ["".join(pick.choice("abc dé") for _ in range(n)) for n in (150, 199, 200, 201, 260, 900)]
    rows = [(i, "".join(pick.choice([pick.choice(passages), "".join(pick.choice("xyz") for _ in range(90)), "ab" * pick.randint(50, 130)])
                        for _ in range(pick.randint(0, 4)))) for i in range(80)] + ODD
    rows.append(rows[3])
    raw = [(t or "").encode() for _, t in rows]
    times = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    want = []
    for (key, _), text in zip(rows, raw):
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if times[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        runs = len(re.findall(b"\1+", bytes(gone)))
        want.append((str(key), len(text), sum(gone), runs, bytes(x for x, g in zip(text, gone) if not g)))
    got = [(str(r[0]), r[1], r[2], r[3], bytes(r[4])) for r in repeated_spans.remove_repeats(docs_of(spark, rows)).collect()]
    assert sorted(got) == sorted(want)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_equal_a_comparison_of_all_lines(spark, edits):
    pick = random.Random(3)
    lines = ["".join(pick.choice("abcdé fgh") for _ in range(pick.randint(25, 40))).strip() for _ in range(20)]

    def edited(line):
        i = pick.randrange(len(line))
        return pick.choice([line[:i] + "x" + line[i:], line[:i] + line[i + 1:], line[:i] + "y" + line[i + 1:], line])

    rows = [(i, "\n".join(edited(edited(pick.choice(lines))) for _ in range(pick.randint(0, 6)))) for i in range(50)] + ODD[:3]
    first = {}
    for key, text in rows:
        for line in (text or "").split("\n"):
            if line.strip(" "):
                first.setdefault(line.strip(" "), key)

    def stays(key, line):
        line = line.strip(" ")
        return not line or first[line] == key and not any(
            first[m] < key and min(len(m), len(line)) >= 30 and distance(m, line) <= edits for m in first if m != line)

    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs_of(spark, rows), edits).collect()}
    assert got == {k: t and "\n".join(x for x in t.split("\n") if stays(k, x)) for k, t in rows}


def test_lines_that_say_different_things_stay(spark):
    steps = "\n".join(f"Step {i}: turn the handle until it clicks." for i in range(1, 6))
    rows = "The handle clicks when it is turned, a.\nThe handle clicks when it is turned, b."
    docs = docs_of(spark, [(1, steps), (2, "Step 7: turn the handle until it clicks.\nStep 3: turn the handles until it clicks."), (3, rows),
                           (4, "The handle clicks when it is turned, c."), (None, "Step 8: turn the handle until it clicks.")])
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {
        1: steps, 2: "Step 7: turn the handle until it clicks.", 3: rows, 4: "", None: "Step 8: turn the handle until it clicks."}


def test_texts_without_words_are_not_drawn(spark):
    docs = docs_of(spark, [(i, "plain words in a row " * 3) for i in range(20)] + ODD[:3])
    model = resampling.fit(docs, docs.where("doc_id < 10"))
    assert {r.doc_id: r.log_weight for r in model.weigh(docs).where("log_weight is null").collect()}.keys() == {90_000, 90_001, 90_002}
    for size in (None, 23):
        assert {r.doc_id for r in resampling.resample(docs, model, size).collect()} <= set(range(20))


def test_short_lines_go_only_as_exact_repeats(spark):
    docs = docs_of(spark, [(1, "Share this page\n\nPart 1"), (2, " Share this page\n\nPart 2"), (3, "Share this page")])
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: ("Share this page\n\nPart 1", 0), 2: ("\nPart 2", 1), 3: ("", 1)}


def test_benchmark_passages_and_their_places(spark):
    words = [f"b{i}" for i in range(20)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "two Words"), (3, None), (4, "...")], "item_id long, text string")
    texts = ["é " + ", ".join(words[2:16]).upper() + " end", " ".join(words[:12]), "has two-words", "two wordsmiths", None]
    docs = docs_of(spark, list(enumerate(texts))).withColumn("hits", F.lit("an unrelated column"))
    got = {r.doc_id: r for r in decontaminate.contamination(decontaminate.find_benchmark_passages(docs, items)).collect()}
    assert [(got[i].n_words, got[i].n_hit) for i in range(5)] == [(16, 14), (12, 0), (3, 2), (2, 0), (0, 0)]
    place = got[2].hits[0]
    assert texts[2][place.first_char:place.end_char] == "two-words" and got[2].contaminated and not got[3].contaminated


def test_license_phrases_and_suppression(spark):
    texts = ["Licensed under the GNU General Public License, version 3 or any later version.", "CC-BY 4.0; all rights\nreserved", "accby all rights", None]
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs_of(spark, list(enumerate(texts)))).collect()}
    assert [(b.label, b.first_word) for b in got[0].base] == [("gpl", 4)]
    assert {d.label for d in got[0].licenses} == {"gpl-3.0-or-later", "gpl-3.0"} or {d.label for d in got[0].licenses} == {"gpl-3.0-or-later"}
    assert {(b.label, b.first_word) for b in got[1].base} == {("cc-by", 0), ("reserved", 4)}
    assert not got[2].base and got[3].n_words == 0 and not got[3].licenses


def test_packing_fits_and_separates(spark):
    rows = [(i, i * 37 % 900 if i % 50 else 2500, f"s{i % 7}" if i % 3 else "hot", i // 2) for i in range(600)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster long")
    got = packing.pack(docs, 1000).collect()
    size, held = Counter(), {}
    for r in got:
        size[r.sequence] += r["size"]
        if r.doc_id is not None:
            held.setdefault(r.sequence, []).append(rows[r.doc_id])
    assert max(size.values()) <= 1000
    assert sum(size.values()) == sum(r[1] or 0 for r in rows) and len({r.doc_id for r in got}) == len(rows)
    assert all(len({d[2] for d in own}) == len(own) and len({d[3] for d in own}) == len(own) for own in held.values())


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join([*words[:30], f"changed{i}", *words[31:]]) for i in range(4)] + [" ".join(words).upper(), "another text", ""]
    rows = [(i if i else None, f"s{i}", text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.sequence for r in jobs.packed_sequences(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) and len({got[i] for i in (None, 1, 2, 3, 4)}) == 5


def test_nearest_vectors_equal_all_pairs(spark):
    import numpy as np

    values = np.random.default_rng(1).normal(size=(600, 8)).astype("float32")
    values[100:130] = values[7]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vantage_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    unit = values.astype(float)
    score = unit @ unit.T / np.linalg.norm(unit, axis=1) / np.linalg.norm(unit, axis=1)[:, None]
    for query in range(0, 600, 50):
        want = sorted((round(-score[query, i], 12), i) for i in range(600) if i != query)[:5]
        assert [(round(-r.score, 12), r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == want


def test_selection_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    seen, held_out = labels.where("doc_id % 3 != 0"), labels.where("doc_id % 3 = 0")
    model = resampling.fit(docs, seen.where("quality = 1 and toxic = 0"))
    kept = held_out.join(resampling.resample(docs, model), "doc_id", "left_semi")
    share = lambda rule: kept.where(rule).count() / held_out.where(rule).count()
    assert share("quality = 0") < 0.02 and share("quality = 1 and toxic = 0") > 0.97
    assert resampling.resample(docs, model, size=100).count() == 100


def test_empty_tables(spark):
    none = docs_of(spark, [])
    for result in (jaccard_join.near_duplicate_groups(none), repeated_spans.remove_repeats(none), line_dedup.drop_repeated_lines(none),
                   license_scan.scan_licenses(none), token_counts.count_tokens(none, vocabulary("byte_bpe_50k.json"), 5)):
        assert result.isEmpty()


def test_pipeline_on_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed, docs = corpus_pipeline.run(spark, folder), spark.read.parquet(f"{folder}/documents.parquet")
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_benchmark_passages_equal_a_plain_search(spark):
    pick = random.Random(8)
    # letters whose UTF-8 bytes look like white space when read one by one
    letters = ["a", "B", "à", "Å", "é", "1"]
    text = lambda n: " ".join("".join(pick.choice(letters) for _ in range(2)) for _ in range(n))
    items = [(str(i), text(pick.choice([1, 2, 3, 4, 6]))) for i in range(60)] + [(None, "Åà Åà"), ("x", "Åà Åà"), ("n", None), ("e", " - ")]
    docs = [(i, pick.choice(["", "- "]) + text(pick.randint(0, 30))) for i in range(200)] + ODD
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = decontaminate.find_benchmark_passages(docs_of(spark, docs), spark.createDataFrame(items, "item_id string, text string"), window=3)
    rows = {r.doc_id: r for r in decontaminate.contamination(found).collect()}
    for key, content in docs:
        own, hit, held = words(content), set(), set()
        for item, passage in items:
            w = words(passage)
            for run in {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else ():
                for at in range(len(own) - len(run) + 1):
                    if tuple(own[at:at + len(run)]) == run:
                        hit.update(range(at, at + len(run)))
                        held.add(item)
        row = rows[key]
        assert (row.n_words, row.n_hit, {h.item_id for h in row.hits}) == (len(own), len(hit), held), content


def test_multiples_of_one_vector_are_all_found(spark):
    pick = np.random.default_rng(9)
    one = pick.normal(size=16)
    vectors = np.concatenate([one * pick.uniform(0.1, 9, 900)[:, None], pick.normal(size=(1100, 16))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in vantage_search.nearest(table, table.where("vec_id % 7 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    norms = np.sqrt((vectors * vectors).sum(1))
    for query, found in got.items():
        score = (vectors * vectors[query]).sum(1) / (norms * norms[query])
        score[query] = -9
        want = sorted(range(len(score)), key=lambda i: (-score[i], i))[:5]
        assert [v for _, v, _ in sorted(found)] == want
