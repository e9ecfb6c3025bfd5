"""Drawing the documents that look most like a target corpus, by importance resampling.

Texts are hashed into buckets of runs of one to three words. How much more common a bucket is in
the target than among the documents is its gain; the gains of a text, scored from one array, add up
to its weight, and Gumbel noise from the document's id turns the highest scores into a weighted
draw without replacement.

The ranks come from parallel sorting by regular sampling. Every task sorts its own rows into a run
and gives regular samples of it; the samples of all runs give the splitters; the runs are cut at
the splitters, each segment is merged by itself, and the sizes of the segments before it give its
rows their exact ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.common import map_texts, stored

BUCKETS = 10_000
SCALE = 1000
#: Shorter documents are scored but take no part in the draw.
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

#: Regular samples of every sorted run, and about how many rows a merged segment holds.
SAMPLES = 64
SEGMENT_ROWS = 131_072

#: Capital ASCII letters become small ones; all other ASCII signs but digits part words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
             for b in range(256))


def features(text: str) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three of them."""
    words = text.encode().translate(FOLD).split()
    # A checksum carries on from the one of the words before.
    later = [b" " + word for word in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, later, one))
    three = map(crc32, later[1:], two)
    return len(words), np.array([*one, *two, *three], np.int64) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py() or "")[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)),
                                          pa.array(total[total > 0])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    per_task = docs.select("text").mapInArrow(count, "bucket long, n long")
    for row in per_task.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The scaled log ratio of each bucket's smoothed share in the target and in the documents."""
    s, t = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(SCALE * math.log((b + 1.0) * s / ((a + 1.0) * t)))
                     for a, b in zip(documents.tolist(), target.tolist())])


def _noise(draw: str) -> int:
    """Gumbel noise from the first eight digits of a hex digest."""
    share = (int(draw, 16) + 0.5) / 4294967296
    return math.floor(-SCALE * math.log(-math.log(share)))


def _sorted_run(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """All rows of a task, highest scores first: a few numbers for every document."""
    table = pa.Table.from_batches(list(batches))
    return table.sort_by([("score", "descending"), ("doc_id", "ascending"), ("row", "ascending")])


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if sum(map(len, batches)):
        run = _sorted_run(iter(batches))
        ends = np.unique(np.arange(1, SAMPLES + 1) * len(run) // SAMPLES)
        ends = ends[ends > 0]
        picked = run.select(["score", "doc_id", "row"]).take(ends - 1)
        yield from picked.append_column("stands_for", pa.array(np.diff(ends, prepend=0))).to_batches()


def _splitters(samples: list, segments: int) -> list[tuple]:
    """The (score, doc_id, row) that end all segments but the last, from the samples of all runs."""
    ordered = sorted(samples, key=lambda s: (-s.score, s.doc_id is None, s.doc_id or 0, s.row))
    reached = np.cumsum([s.stands_for for s in ordered])
    cuts = np.searchsorted(reached, np.arange(1, segments) * reached[-1] / segments)
    return [tuple(ordered[i][:3]) for i in np.unique(cuts)]


def with_ranks(scored: DataFrame) -> DataFrame:
    """Give every row its place by score, highest first, then doc_id: columns row and rank.

    `scored` has columns row, a unique number, doc_id and score. Rows without a doc_id come last
    among equal scores.
    """
    scored = scored.select("score", "doc_id", "row")
    samples = scored.mapInArrow(_samples, "score long, doc_id long, row long, stands_for long").collect()
    total = sum(sample.stands_for for sample in samples)
    if not total:
        return scored.select("row", F.lit(0).cast("long").alias("rank"))
    splitters = _splitters(samples, -(-total // SEGMENT_ROWS))
    ends = pa.table({name: pa.array([s[i] for s in splitters], pa.int64())
                     for i, name in enumerate(["score", "doc_id", "row"])})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        ends_here = ends.append_column("end", pa.array(np.ones(len(ends), np.int64)))
        rows = pa.Table.from_batches(batches)
        rows = rows.append_column("end", pa.array(np.zeros(len(rows), np.int64)))
        # A splitter belongs to the segment that it ends, so it stands behind its own row.
        run = pa.concat_tables([rows, ends_here], promote_options="default").sort_by(
            [("score", "descending"), ("doc_id", "ascending"), ("row", "ascending"),
             ("end", "ascending")])
        end = run.column("end").to_numpy()
        run = run.drop_columns("end").append_column("segment", pa.array(np.cumsum(end)))
        yield from run.filter(pa.array(end == 0)).to_batches()

    runs = stored(scored.mapInArrow(cut, "score long, doc_id long, row long, segment long"), "runs")
    # One row per segment, of which there are as many as splitters.
    sizes = {row.segment: row["count"] for row in runs.groupBy("segment").count().collect()}
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(len(splitters)))]).tolist()
    offsets = runs.sparkSession.createDataFrame(list(enumerate(before)), "segment long, before long")
    merged = Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    return (runs.withColumn("place", F.row_number().over(merged)).join(F.broadcast(offsets), "segment")
            .select("row", (F.col("before") + F.col("place")).alias("rank")))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Score every document by its likeness to the texts of `target` and draw the best `percent`.

    Returns per input row: doc_id, n_words, n_features, weight, score and rank, from 1 for the
    highest score among the drawn documents and null for all others. Equal scores go to the smaller
    doc_id, rows without one last; repeated rows are drawn each on their own. Null and empty texts
    have no features, weight 0 and no chance to be drawn; an empty table gives an empty result, and
    without target texts rare buckets weigh more than common ones. Other columns are left out.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))

    def score(texts: list[str]) -> list[pa.Array]:
        found = [features(text) for text in texts]
        return [pa.array([n for n, _ in found], pa.int64()),
                pa.array([len(buckets) for _, buckets in found], pa.int64()),
                pa.array([int(gain[buckets].sum()) for _, buckets in found], pa.int64())]

    def add_noise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            noise = pa.array(map(_noise, batch.column("draw").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(batch.column("weight").to_numpy() + noise.to_numpy())],
                [*batch.schema.names[:-1], "score"])

    digest = F.sha2(F.concat_ws(":", F.lit(SEED), F.col("doc_id").cast("string")), 256)
    weighed = (map_texts(docs, score, "n_words long, n_features long, weight long")
               .withColumn("row", F.monotonically_increasing_id())
               .withColumn("draw", F.substring(digest, 1, 8)))
    numbers = ["doc_id long", "n_words long", "n_features long", "weight long", "row long"]
    scored = stored(weighed.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        add_noise, ", ".join([*numbers, "score long"])), "weights")
    long_enough = scored.filter(F.col("n_words") >= LEAST_WORDS)
    drawn = long_enough.count() * percent // 100
    ranks = with_ranks(long_enough).filter(F.col("rank") <= drawn)
    return scored.join(ranks, "row", "left").select("doc_id", "n_words", "n_features", "weight",
                                                    "score", "rank")
