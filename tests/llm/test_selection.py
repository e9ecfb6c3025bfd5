"""Resampling, repetition rules and hard negatives against brute-force versions on made-up rows."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradebook.llm import exact_dedup, hard_negatives, importance, mixing, packing, repetition

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
VECTORS = "vec_id long, embedding array<double>, label int, row long, score double"


def bucket_runs(text):
    """The number of words and the bucket of every run of one to three words, one by one."""
    text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) % 10_000
                        for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def expected_draw(docs, target, percent):
    here, there = collections.Counter(), collections.Counter()
    for _, text in docs:
        here.update(bucket_runs(text)[1])
    for _, text in target:
        there.update(bucket_runs(text)[1])
    s, t = sum(here.values()) + 10_000, sum(there.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        n, buckets = bucket_runs(text)
        weight = sum(math.floor(1000 * math.log((there[b] + 1) * s / ((here[b] + 1) * t)))
                     for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([doc_id, n, len(buckets), weight, score, None])
    able = sorted((row for row in rows if row[1] >= 20), key=lambda row: (-row[4], row[0]))
    for place, row in enumerate(able[:len(able) * percent // 100]):
        row[5] = place + 1
    return sorted(map(tuple, rows), key=repr)


def test_draw_equals_scoring_one_by_one(make_docs, monkeypatch):
    monkeypatch.setattr(importance, "SEGMENT_ROWS", 40)
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choice(["Öl", "red", "Blue-9", "x", "y"]) for _ in range(rng.randrange(60))))
            for i in range(400)]
    docs += [(500, None), (501, ""), (502, "..."), (503, "red " * 30_000), (7, docs[7][1])]
    target = [(1, "red red öl"), (2, None)]
    got = importance.draw_like_target(make_docs(docs).repartition(5), make_docs(target), 30)
    want = expected_draw(docs, target, 30)
    assert sorted((tuple(row) for row in got.collect()), key=repr) == want
    assert sum(row[5] is not None for row in want) > 60


def test_draw_from_nothing_and_rows_without_id(make_docs):
    empty = make_docs([]).filter("false")
    assert importance.draw_like_target(empty, make_docs([(1, "a")])).collect() == []
    long_text = "word " * 25
    drawn = importance.draw_like_target(make_docs([(None, long_text), (None, long_text)]), empty, 100)
    assert sorted(row.rank for row in drawn.collect()) == [1, 2]


def test_ranks_are_exact_when_one_score_fills_many_segments(spark, monkeypatch):
    monkeypatch.setattr(importance, "SEGMENT_ROWS", 30)
    rows = spark.range(0, 900, 1, 7).select(
        F.col("id").alias("row"), (899 - F.col("id")).alias("doc_id"),
        F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(5).alias("score"))
    order = rows.orderBy(F.desc("score"), "doc_id").collect()
    ranks = {row.row: row.rank for row in importance.with_ranks(rows).collect()}
    assert [ranks[row.row] for row in order] == list(range(1, 901))


def repeats_one_by_one(text):
    """For every word the longest run from there that occurs again, by comparing all places."""
    found = text.split()

    def common(i, j):
        n = 0
        while max(i, j) + n < len(found) and found[i + n] == found[j + n]:
            n += 1
        return n

    return [max((common(i, j) for j in range(len(found)) if i != j), default=0)
            for i in range(len(found))]


def covered_by(longest, least):
    return {i + k for i, n in enumerate(longest) if n >= least for k in range(n)}


def test_repetition_equals_comparing_all_places(make_docs, monkeypatch):
    monkeypatch.setattr(repetition, "SLICE", 500)
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(rng.choice([2, 9, 60]))}" for _ in range(rng.randrange(150)))
             for _ in range(60)]
    passage = " ".join(f"p{i}" for i in range(12))
    texts += [f" {passage} x {passage}\n", "a\n b#%\na\n\n\n a", "é é é"]
    got = {row.doc_id: row for row in repetition.judge_repetition(
        make_docs(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        longest, row = repeats_one_by_one(text), got[i]
        covered = covered_by(longest, repetition.PASSAGE)
        assert row.n_words == len(longest) and row.word_chars == len("".join(text.split()))
        assert row.n_repeat_words == len(covered_by(longest, 3))
        assert row.longest_repeat == max(longest, default=0) and row.n_covered == len(covered)
        assert {k for span in row.repeats for k in range(span.start, span.end)} == covered
        failed = len(longest) < 50 or 2 * row.n_repeat_words > len(longest)
        assert row.base_failed == failed and not (failed and row.kept)
    assert [(s.start, s.end) for s in got[60].repeats] == [(0, 12), (13, 25)]
    assert (got[61].n_dup_lines, got[61].n_symbols) == (1, 2)


def test_repetition_verdict_and_odd_texts(make_docs):
    prose = " ".join(f"w{i}" for i in range(400))
    passage = " ".join(f"p{i}" for i in range(70))
    rows = [(1, prose), (2, f"{prose} {passage} x {passage}"), (3, None), (4, ""), (5, "a " * 300_000),
            (1, prose), (6, " ".join(f"{passage[:90]} u{i} v{i} t{i} s{i} r{i} z{i} y{i}"
                                     for i in range(40)))]
    got = sorted((row.doc_id, row.kept, row.base_failed, row.longest_repeat)
                 for row in repetition.judge_repetition(make_docs(rows)).collect())
    assert got[:5] == [(1, True, False, 0), (1, True, False, 0), (2, False, False, 70),
                       (3, False, True, 0), (4, False, True, 0)]
    assert got[5] == (5, False, True, 299_999) and not got[6][1]
    assert repetition.judge_repetition(make_docs(rows).filter("false")).collect() == []


def negatives_one_by_one(rows, is_anchor):
    usable = [(i, number, [math.floor(256 * x) for x in vector], label)
              for i, (number, vector, label) in enumerate(rows)
              if number is not None and label is not None and vector is not None
              and all(x is not None and math.isfinite(x) for x in vector)]
    result = []
    for place, anchor, vector, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), n, i, own)
                        for i, n, v, own in usable if i != place)
        for minus, positive, _, _ in [s for s in scored if s[3] == label][:5]:
            hard = [s for s in scored if s[3] != label
                    and 30 * -minus <= 100 * -s[0] <= 90 * -minus][:10]
            result += [(anchor, positive, rank + 1, s[1], -minus, -s[0])
                       for rank, s in enumerate(hard)]
    return sorted(result)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 9)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 5))
    rows = [(i, (centers[i % 6] + spread * rng.normal(size=5)).round(2).tolist(), i % 4)
            for i in range(400)]
    # Copies, short and empty vectors, and rows that take no part.
    rows += [(400 + i, rows[20][1], i % 3) for i in range(90)]
    rows += [(600, [1.0], 1), (610, [], 2), (620, [0.0] * 5, 1), (630, None, 1), (640, [1.0, None], 1),
             (650, [float("nan")] * 5, 1), (660, [1.0] * 5, None), (20, rows[20][1], 0)]
    table = spark.createDataFrame([(*row, 1, 0.5) for row in rows], VECTORS)
    got = hard_negatives.mine_hard_negatives(table.repartition(3), F.col("vec_id") % 20 == 0)
    want = negatives_one_by_one(rows, lambda number: number % 20 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 200


def test_far_groups_are_not_visited_and_empty_tables_give_nothing(spark):
    lengths, references = np.array([100.0]), np.eye(2)
    own = hard_negatives.angles_to(references, np.array([[100.0, 0.0]]))[1]
    far = hard_negatives.angles_to(references, np.array([[0.0, 100.0], [1.0, 100.0]]))[1]
    lower, upper = hard_negatives.score_bounds(
        lengths, own, np.array([[100.0, 100.1]]), far.min(0)[None], far.max(0)[None])
    assert -10 < lower[0, 0] <= 0 and 100 <= upper[0, 0] < 110
    table = spark.createDataFrame([(5, [1.0], 1, 1, 0.5)], VECTORS)
    assert hard_negatives.mine_hard_negatives(table.filter("false"), F.lit(True)).collect() == []
    assert hard_negatives.mine_hard_negatives(table, F.lit(True)).collect() == []


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_ids_of_words_whose_last_letter_is_split_in_two():
    rng = random.Random(6)
    letters = "aZ0 .,!iİıé́য়়ড়ड़ड़ößẛﬁǅ½"
    texts = ["হয়,", "पड़.", "VERGİ.", "ré,", *(
        "".join(rng.choice(letters) for _ in range(rng.randrange(30))) for _ in range(500))]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids, bounds = packing.encode(pa.array(texts), TOKENIZER)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], text


def test_columns_that_clash_with_working_names_come_through(spark):
    docs = spark.createDataFrame([(i, f"text {i % 3}", "a", i * 10, "d", 0.5) for i in range(6)],
                                 "doc_id long, text string, source string, row long, draw string, "
                                 "quality_score double")
    assert {r.row for r in exact_dedup.drop_copies(docs).collect()} == {0, 10, 20}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and all(r.row == 10 * r.doc_id for r in mixed.collect())


def test_mix_is_the_same_however_rows_are_stored(spark, tmp_path):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat_ws(" ", "id", F.lit("a b"))
                                   .alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    orders = []
    for parts in (2, 5):
        docs.repartition(parts).write.parquet(f"{tmp_path}/{parts}")
        for table in (spark.read.parquet(f"{tmp_path}/{parts}"), docs.repartition(parts).union(docs.limit(0))):
            orders.append([(r.doc_id, r.text) for r in mixing.mix_documents(table).collect()])
    assert all(order == orders[0] for order in orders)
