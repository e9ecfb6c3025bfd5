"""Every corpus operator against a brute-force version, on texts made up for the test."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradebook.llm import (exact_dedup, mixing, near_dedup, packing, quality, secret_scan,
                           substring_dedup, topk, toxicity, warc)
from tradebook.operators.graph import components

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")


def words(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_exact_copies_ignore_white_space_runs_and_keep_the_smallest_id(make_docs):
    docs = make_docs([(5, "a  b\n"), (3, "a b "), (4, "a b"), (7, None), (6, ""), (9, "é"),
                      (9, "é"), (None, "a b")])
    marks = rows_of(exact_dedup.mark_copies(docs), "doc_id", "keep_id", "group_size", "kept")
    assert marks == sorted([(5, 3, 2, False), (3, 3, 2, True), (4, 4, 2, True), (7, 6, 2, False),
                            (6, 6, 2, True), (9, 9, 2, True), (9, 9, 2, False),
                            (None, 4, 2, False)], key=repr)
    digest = {r.doc_id: r.text_sha256 for r in exact_dedup.mark_copies(docs).collect()}
    assert digest[5] == hashlib.sha256(b"a b ").hexdigest()
    assert exact_dedup.drop_copies(docs).columns == docs.columns


def test_one_row_of_every_text_stays_whatever_its_id(make_docs):
    docs = make_docs([(1, "a"), (1, "a"), (1, "c"), (None, "b"), (None, "b"), (2, "a")])
    assert rows_of(exact_dedup.drop_copies(docs), "doc_id", "text") == sorted(
        [(1, "a"), (1, "c"), (None, "b")], key=repr)


def test_a_text_in_many_partitions_merges_through_every_level(spark):
    docs = spark.range(0, 3000, 1, 40).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(
            F.col("id").cast("string")).alias("text"))
    marks = exact_dedup.mark_copies(docs)
    assert marks.filter("kept").count() == 2001
    assert rows_of(marks.filter("group_size > 1").select("keep_id", "group_size").distinct(),
                   "keep_id", "group_size") == [(0, 1000)]


def test_mix_reaches_its_targets_and_repeats_itself(make_docs):
    rng = random.Random(1)
    docs = make_docs([(i, " ".join(words(rng, rng.randrange(60))), rng.choice("abcd") if i % 9
                       else None) for i in range(400)])
    draws = mixing.draw_mix(docs).collect()
    by_source = {}
    for row in draws:
        by_source.setdefault(row.source, [row.source_size, row.target, 0])[2] += row.words
        assert 0 <= row.words <= row.size and (row.words == 0 or row.shard is not None)
    sizes = {s: v[0] for s, v in by_source.items()}
    # The rule, step by step: share by weight, cap, share the excess again.
    weight = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    target, left = {}, 1.5 * sum(sizes.values())
    while len(target) < 5:
        open_weight = sum(w for s, w in weight.items() if s not in target)
        full = {s for s in sizes if s not in target
                and left * weight[s] / open_weight > 2 * sizes[s]}
        for s in full or set(sizes) - set(target):
            target[s] = 2 * sizes[s] if full else left * weight[s] / open_weight
        left -= sum(2 * sizes[s] for s in full)
    for source, (_, aim, taken) in by_source.items():
        assert aim == pytest.approx(target[source]) and abs(taken - aim) <= 0.5
    assert sorted(map(repr, draws)) == sorted(map(repr, mixing.draw_mix(docs).collect()))


def test_blocks_of_a_shard_differ_by_at_most_one_per_level(spark):
    targets = spark.createDataFrame([(0, 300), (1, 120), (2, 92)], "source_no int, blocks int")
    dealt = mixing._deal_blocks(targets, 6, 0, 1).collect()
    assert len({(r.source_no, r.block) for r in dealt}) == len(dealt) == 512
    sizes = [sum(r.shard == s for r in dealt) for s in range(6)]
    assert min(sizes) > 0 and max(sizes) - min(sizes) <= 3


def test_mixed_documents_keep_their_text_up_to_the_cut(make_docs):
    docs = make_docs([(1, "  a b  c d ", "x"), (2, "e f", "y"), (3, None, "x")])
    texts = {r.text for r in mixing.mix_documents(docs, weights=(1, 3), share=0.8).collect()}
    assert all("  a b  c d ".startswith(t) or t == "e f" for t in texts)
    assert mixing.mix_documents(docs).columns == docs.columns


def test_mixed_documents_lie_in_the_order_of_their_shards_and_places(make_docs):
    docs = make_docs([(i, f"text {i}", "ab"[i % 2]) for i in range(200)])
    draws = mixing.draw_mix(docs, shards=4).filter("words = size").collect()
    dealt = [r.doc_id for r in sorted(draws, key=lambda r: (r.shard, r.place))]
    mixed = [r.doc_id for r in mixing.mix_documents(docs, shards=4).collect()
             if r.text == f"text {r.doc_id}"]
    assert mixed == dealt


def test_every_row_of_the_mix_follows_its_own_draw(make_docs):
    docs = make_docs([(None, "a b"), (None, "c"), (1, "d e f"), (1, "g")])
    mixed = mixing.mix_documents(docs, share=2)
    assert sorted(r.text for r in mixed.collect()) == sorted(2 * ["a b", "c", "d e f", "g"])


def test_trigram_queries_lose_no_match():
    # Made-up credentials.
    texts = ['PassWord = "abcdefgh12"', "api_key:short", "token: x token='longenough1'",
             "AKIA" + "A1" * 8, "AKIAAA", "f" * 40 + " " + "g" * 40, "", "ſecret=abcdefghijk",
             "-----BEGIN RSA PRIVATE KEY-----", "é secret  :  abcdefgh"] + ["nothing here"] * 5
    found = secret_scan.find_spans(texts)
    for text, spans in zip(texts, found):
        plain = [(m.start(), order, m.end()) for order, rule in enumerate(secret_scan.RULES)
                 for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least]
        kinds = [rule.kind for rule in secret_scan.RULES]
        assert [(s["start"], kinds.index(s["kind"]), s["end"]) for s in spans] == sorted(plain)
    assert [len(spans) for spans in found[:10]] == [1, 0, 1, 1, 0, 1, 0, 0, 1, 1]
    assert secret_scan.trigram_query("[0-9a-f]{32,}") == secret_scan.EVERY


def test_near_copies_match_all_pairs(make_docs):
    rng = random.Random(2)
    texts = []
    for _ in range(25):
        base = words(rng, rng.randrange(60, 200))
        texts.append(base)
        for _ in range(rng.randrange(4)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(copy)
    rng.shuffle(texts)
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    odd = [(900, None), (901, ""), (902, "one two"), (903, "one  two"), (None, "one two")]
    groups = {r.doc_id: r.group_id for r in
              near_dedup.group_near_copies(make_docs(docs + odd)).collect()}
    parent = list(range(len(texts)))
    shingles = [near_dedup.shingle(near_dedup.hash_words(pa.array([t]))[0]) for _, t in docs]

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for i in range(len(texts)):
        for j in range(i):
            common = len(np.intersect1d(shingles[i], shingles[j]))
            if common / (len(shingles[i]) + len(shingles[j]) - common) >= 0.8:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    assert [groups[i] for i in range(len(texts))] == [root(i) for i in range(len(texts))]
    assert (groups[900], groups[901], groups[902], groups[903]) == (900, 901, 902, 902)


def test_near_copies_of_copies_stay_linked_whoever_leads(make_docs):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        step = words(rng, 240)
        for place in range(6):
            # Three changed words a step: 88 % alike after one step, 77 % after two.
            texts.append(" ".join(step))
            for i in range(3):
                step = list(step)
                step[place * 40 + i * 12 + 5] = f"edit{place}-{i}"
    groups = {r.doc_id: r.group_id for r in near_dedup.group_near_copies(
        make_docs(list(enumerate(texts)))).collect()}
    assert [groups[i] for i in range(len(texts))] == [i - i % 6 for i in range(len(texts))]


def test_near_copies_among_many_letters_of_one_form_are_all_found(make_docs):
    rng = random.Random(8)
    form, texts, changed = words(rng, 600, 10 ** 6), [], []
    while len(texts) < 120:
        # Two letters share two changes and have six of their own: 82 % alike, and at most 79 %
        # like any other letter, as no more than two changes are at the same places.
        places = rng.sample(range(1, 119), 14)
        pair = [set(places[:8]), set(places[:2] + places[8:])]
        if any(len(own & other) > 2 for own in pair for other in changed):
            continue
        for own in pair:
            text = list(form)
            for place in own:
                text[place * 5 + 2] = f"{len(changed) // 2}-{place}"
            texts.append(" ".join(text))
        changed += pair
    groups = {r.doc_id: r.group_id for r in near_dedup.group_near_copies(
        make_docs(list(enumerate(texts)))).collect()}
    assert [groups[i] for i in range(len(texts))] == [i - i % 2 for i in range(len(texts))]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7)]
    found = dict(rows_of(components(spark.createDataFrame(edges, "a long, b long")),
                         "node", "root"))
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


@pytest.mark.parametrize("vocabulary", [2, 3000])
def test_repeated_passages_match_a_window_by_window_scan(make_docs, vocabulary):
    rng = random.Random(3)
    passages = [words(rng, n, vocabulary) for n in (19, 20, 21, 60)] + [["x"] * 45, ["a", "b"] * 20]
    texts = []
    for _ in range(60):
        text = []
        for _ in range(rng.randrange(4)):
            text += words(rng, rng.randrange(30), vocabulary) + rng.choice(passages)
        texts.append(text)
    docs = [(i * 7 % 61, " ".join(t)) for i, t in enumerate(texts)] + [(99, None), (None, "q q")]
    result = {r.doc_id: r for r in substring_dedup.drop_repeats(make_docs(docs)).collect()}
    seen = set()
    for doc, text in sorted(docs[:-2]):
        text = text.split()
        keep = [True] * len(text)
        for i in range(len(text) - 19):
            window = tuple(text[i:i + 20])
            if window in seen:
                keep[i:i + 20] = [False] * 20
            seen.add(window)
        assert result[doc].text == " ".join(w for w, k in zip(text, keep) if k)
        assert result[doc].n_removed == keep.count(False)
    assert (result[99].n_words, result[99].text, result[None].text) == (0, "", "q q")


def test_classifiers_learn_what_marks_a_text(make_docs, spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        bad = i % 3 == 0
        text = words(rng, 40)
        text = [w + ("%%%" if bad else "") for w in text]
        if i % 4 == 0:
            text[rng.randrange(40)] = rng.choice(["vile,", "Nasty", "awful"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(not bad), int(i % 4 == 0)))
    docs = make_docs(rows + [(1000, None), (1001, "")])
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn = F.col("doc_id") % 5 != 0
    toxic = dict(rows_of(toxicity.score_toxicity(docs, labels, learn), "doc_id", "score"))
    good = dict(rows_of(quality.score_quality(docs, labels, learn), "doc_id", "score"))
    held = range(0, 600, 5)
    assert np.mean([(toxic[i] >= 0.5) == (i % 4 == 0) for i in held]) > 0.95
    assert np.mean([(good[i] >= 0.7) == (i % 3 != 0) for i in held]) > 0.95
    assert all(0 <= scores[i] <= 1 for scores in (toxic, good) for i in (1000, 1001))
    assert quality.keep_good(docs, labels, learn, 0.7).columns == docs.columns


def test_archives_return_every_page(spark, workdir):
    long = "<p>" + "ü" * 600
    pages = [(1, "http://a/ b\r\nX: y", long), (2, "http://b", long), (9, None, long),
             (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None),
             (None, "http://f", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(table, workdir)).collect()
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in found}
    assert kinds == {1: ("revisit", 9), 2: ("revisit", 9), 9: ("response", None),
                     3: ("response", None), 4: ("response", None), 5: ("response", None),
                     None: ("response", None)}
    for row in found:
        html = next(h for i, _, h in pages if i == row.page_id) or ""
        assert row.payload_digest == hashlib.sha1(html.encode()).hexdigest()
        assert row.payload_bytes == len(html.encode())
        assert row.record_type == "revisit" or bytes(row.payload).decode() == html


def test_archive_with_a_dictionary_reads_back():
    import io
    records = [warc._record(i, "http://x", (f"<p>{i}</p>" * 50).encode(), None, False, "2000")
               for i in range(300)]
    data = warc.write_archive(records)
    assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
    assert [r["page_id"] for r in warc.read_archive(io.BytesIO(data))] == list(range(300))


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 150)
    monkeypatch.setattr(topk, "LEAF_ROWS", 16)
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(500, 8)), 1)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1003, [float("inf")])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = rows_of(topk.search_top(table, F.col("vec_id") % 50 == 0), "query_id", "rank",
                    "vec_id", "score")
    whole = np.floor(vectors * 1024).astype(int)
    expected = []
    for q in range(0, 500, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:10]
        expected += [(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)]
    assert found == sorted(expected, key=repr)


@needs_tokenizer
def test_packing_keeps_every_token_once(make_docs):
    from tokenizers import Tokenizer
    rng = random.Random(6)
    texts = [" ".join(words(rng, rng.choice([0, 3, 50, 900]))) for _ in range(60)]
    texts += ["It's (1.5), Été!?  \x01 a\x01b <|endoftext|>.", None]
    pieces = packing.pack_documents(make_docs(list(enumerate(texts))), TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc, text in enumerate(texts):
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc)
        ids = np.frombuffer(b"".join(part for _, part in own), np.uint32).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(size <= 2048 and size & (size - 1) == 0 for size in sequences.values())


def test_empty_tables(make_docs, spark, workdir):
    docs = make_docs([])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    always = F.lit(True)
    results = [exact_dedup.mark_copies(docs), exact_dedup.drop_copies(docs),
               mixing.draw_mix(docs), mixing.mix_documents(docs), secret_scan.scan_secrets(docs),
               near_dedup.group_near_copies(docs), substring_dedup.drop_repeats(docs),
               toxicity.score_toxicity(docs, labels, always),
               quality.score_quality(docs, labels, always), topk.search_top(vectors, always),
               warc.read_archives(warc.write_archives(pages, workdir))]
    if os.path.exists(TOKENIZER):
        results.append(packing.pack_documents(docs, TOKENIZER))
    assert [df.count() for df in results] == [0] * len(results)
