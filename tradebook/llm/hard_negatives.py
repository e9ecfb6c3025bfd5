"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

The score of two vectors is the product of their lengths and the cosine of the angle between them.
Every vector keeps its angles to a few reference directions. By the triangle inequality for angles,
those of an anchor and of a group of rows bound the angle between them, and so the score. An anchor
visits only groups whose bounds overlap a window of scores that it still looks for, first whole
shards, then small cells within them; only there are exact integer scores computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.common import stored

SCALE = 256
#: Reference directions, taken from rows of the table.
REFERENCES = 16
#: About how many rows a shard and a cell hold, and anchors that meet a shard in one task.
SHARD_ROWS, CELL_ROWS, BLOCK_ANCHORS = 16_384, 512, 2_048
#: Widens every angle beyond the rounding of its arc cosine.
SLACK = 1e-6

POSITIVES, NEGATIVES = 5, 10
#: A negative scores from 30 % to 90 % of the positive's score.
LOW_PERCENT, HIGH_PERCENT = 30, 90

BOTTOM, TOP = -2 ** 63, 2 ** 63 - 1
WINDOWS = "array<struct<key: long, low: long, high: long>>"
HITS = "anchor long, key long, score long, vec_id long, row long"
HIT_NAMES = ["anchor", "key", "score", "vec_id", "row"]
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


def _matrix(column, width: int, kind: type = float) -> np.ndarray:
    """Lists of numbers as rows of one width, short ones filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    result = np.zeros((len(lists), width), kind)
    result[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return result


def _width(*columns) -> int:
    return max((len(point) for column in columns for point in column), default=0) or 1


def _points(*columns) -> list[np.ndarray]:
    """Integer vectors as matrices in which products are exact.

    Doubles hold sums below 2^53; larger numbers become Python integers.
    """
    width = _width(*columns)
    exact = [_matrix(column, width, np.int64) for column in columns]
    top = max((int(np.abs(points.astype(float)).max(initial=0)) for points in exact), default=0)
    return [points.astype(float if top * top * width < 2 ** 53 else object) for points in exact]


def angles_to(references: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The length of every vector and its angles to the reference directions.

    A vector without a length is at a right angle to all others.
    """
    lengths = np.linalg.norm(points, axis=1)
    unit = points / np.where(lengths > 0, lengths, 1)[:, None]
    return lengths, np.arccos(np.clip(unit @ references.T, -1, 1))


def score_bounds(lengths: np.ndarray, angles: np.ndarray, group_lengths: np.ndarray,
                 low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score of every anchor with any row of every group.

    A group has its shortest and longest length and its lowest and highest angle to each reference.
    """
    own = angles[:, None]
    least = np.maximum(own - high, low - own).max(2) - SLACK
    # Two angles add up on one side of the reference or around the other.
    most = np.where(own + high <= math.pi, own + high, np.where(
        own + low >= math.pi, 2 * math.pi - own - low, math.pi)).min(2) + SLACK
    top = np.cos(np.clip(least, 0, math.pi))
    bottom = np.cos(np.clip(most, 0, math.pi))
    shortest, longest = group_lengths.T
    upper = lengths[:, None] * np.where(top > 0, longest, shortest) * top
    lower = lengths[:, None] * np.where(bottom < 0, longest, shortest) * bottom
    slack = 1 + SLACK * lengths[:, None] * longest
    return lower - slack, upper + slack


class _Best:
    """The k best rows of many windows at once, ties to the smaller id."""

    def __init__(self, windows: int, k: int):
        self.k, self.least = k, np.full(windows, -np.inf)
        self.found, self.waiting = [np.zeros(0, np.int64)] * 4, []
        self.rows = 0

    def add(self, window: np.ndarray, score: np.ndarray, number: np.ndarray, row: np.ndarray) -> None:
        self.waiting.append((window, score.astype(np.int64), number, row))
        self.rows += len(window)
        if self.rows > 100_000 + len(self.found[0]):
            self.settle()

    def settle(self) -> list[np.ndarray]:
        window, score, number, row = map(np.concatenate, zip(self.found, *self.waiting))
        # Turning all bits reverses the order without leaving the range of integers.
        order = np.lexsort((row, number, ~score, window))
        window = window[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        order, window, place = order[place < self.k], window[place < self.k], place[place < self.k]
        self.found = [window, score[order], number[order], row[order]]
        full = place == self.k - 1
        self.least[window[full]] = self.found[1][full]
        self.waiting, self.rows = [], 0
        return self.found


def _search(rows: pa.Table, asks: pa.Table, same: bool, k: int) -> pa.Table:
    """The k best rows of a shard for every window of every anchor."""
    points, anchors = _points(rows.column("point"), asks.column("point"))
    angles = _matrix(rows.column("angles"), REFERENCES)
    # All rows of a shard share their nearest reference; cells hold rows at a like angle to it.
    order = np.argsort(angles.min(1), kind="stable")
    points, angles = points[order], angles[order]
    lengths = rows.column("length").to_numpy()[order]
    labels = rows.column("label").to_numpy()[order]
    ids, numbers = rows.column("vec_id").to_numpy()[order], rows.column("row").to_numpy()[order]
    first = np.arange(0, len(points), CELL_ROWS)
    lower, upper = score_bounds(
        asks.column("length").to_numpy(), _matrix(asks.column("angles"), REFERENCES),
        np.stack([np.minimum.reduceat(lengths, first), np.maximum.reduceat(lengths, first)], 1),
        np.minimum.reduceat(angles, first), np.maximum.reduceat(angles, first))

    windows = asks.column("windows").combine_chunks()
    of = np.repeat(np.arange(len(asks)), np.diff(windows.offsets.to_numpy()))
    keys, lows, highs = (windows.flatten().field(i).to_numpy() for i in range(3))
    asker, label = asks.column("anchor").to_numpy(), asks.column("label").to_numpy()
    best = _Best(len(of), k)
    for cell, start in enumerate(first):
        least = np.maximum(lows, best.least)
        wanted = np.flatnonzero((upper[of, cell] >= least) & (lower[of, cell] <= highs))
        if not len(wanted):
            continue
        part = slice(start, start + CELL_ROWS)
        who, at = np.unique(of[wanted], return_inverse=True)
        scores = anchors[who] @ points[part].T
        fits = (label[who][:, None] == labels[part]) == same
        fits &= asker[who][:, None] != numbers[part]
        for begin in range(0, len(wanted), BLOCK_ANCHORS):
            some = wanted[begin:begin + BLOCK_ANCHORS]
            mine = at[begin:begin + BLOCK_ANCHORS]
            hit = fits[mine] & (scores[mine] >= least[some][:, None]) & (
                scores[mine] <= highs[some][:, None])
            window, row = np.nonzero(hit)
            best.add(some[window], scores[mine[window], row], ids[part][row], numbers[part][row])
    window, score, number, row = best.settle()
    return pa.table([asker[of[window]], keys[window], score, number, row], HIT_NAMES)


class _Shards:
    """The rows of a table by nearest reference, large groups dealt to several shards."""

    def __init__(self, rows: DataFrame):
        bounds = [F.min("length"), F.max("length")]
        bounds += [f(F.col("angles")[i]) for f in (F.min, F.max) for i in range(REFERENCES)]
        groups = rows.groupBy("nearest").agg(F.count(F.lit(1)), *bounds).orderBy("nearest").collect()
        numbers = np.array([tuple(group)[2:] for group in groups], float).reshape(len(groups), -1)
        self.lengths, self.low, self.high = (numbers[:, :2], numbers[:, 2:2 + REFERENCES],
                                             numbers[:, 2 + REFERENCES:])
        self.counts = [-(-group[1] // SHARD_ROWS) for group in groups]
        self.firsts = np.cumsum([0, *self.counts])[:-1].tolist()
        places = F.create_map(*[F.lit(x) for group, first, count in zip(
            groups, self.firsts, self.counts) for x in (group.nearest, first * 2 ** 32 + count)])
        place = places[F.col("nearest")]
        self.rows = rows.withColumn("shard", F.shiftright(place, 32) + F.pmod(
            F.xxhash64("row"), place.bitwiseAND(2 ** 32 - 1)))

    def visits(self, asks: DataFrame) -> DataFrame:
        """Each ask once for every shard whose scores may lie in one of its windows."""
        lengths, low, high, firsts, counts = (self.lengths, self.low, self.high, self.firsts,
                                              self.counts)

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lower, upper = score_bounds(
                    batch.column("length").to_numpy(), _matrix(batch.column("angles"), REFERENCES),
                    lengths, low, high)
                windows = batch.column("windows")
                of = np.repeat(np.arange(len(batch)), np.diff(windows.offsets.to_numpy()))
                _, lows, highs = (windows.flatten().field(i).to_numpy()[:, None] for i in range(3))
                meets = np.zeros(lower.shape, bool)
                np.logical_or.at(meets, of, (upper[of] >= lows) & (lower[of] <= highs))
                shards = [[shard for group in np.flatnonzero(row)
                           for shard in range(firsts[group], firsts[group] + counts[group])]
                          for row in meets]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(shards, pa.list_(pa.int64()))],
                    [*batch.schema.names, "shards"])

        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}"
                            for field in asks.schema.fields)
        chosen = asks.mapInArrow(choose, f"{columns}, shards array<long>")
        return chosen.withColumn("shard", F.explode("shards")).drop("shards")

    def search(self, asks: DataFrame, blocks: int, same: bool, k: int) -> DataFrame:
        """The k best rows of every window, of the anchor's label if `same`, else of others."""
        def run(key, rows: pa.Table, asks: pa.Table) -> pa.Table:
            if len(rows) and len(asks):
                return _search(rows, asks, same, k)
            return pa.table([pa.array([], pa.int64())] * 5, HIT_NAMES)

        block = F.pmod(F.xxhash64("anchor", F.lit(1)), F.lit(blocks))
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
        found = (self.rows.withColumn("block", every).groupBy("shard", "block")
                 .cogroup(self.visits(asks).withColumn("block", block).groupBy("shard", "block"))
                 .applyInArrow(run, HITS))
        order = Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "vec_id", "row")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _with_angles(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Usable rows with their scaled vector, its length and its angles to the references."""
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("point"))
    usable = stored(usable, "negatives-points")
    chosen = [row.point for row in usable.orderBy(F.xxhash64("vec_id"), "row")
              .limit(REFERENCES).select("point").collect()]
    width = max(map(len, chosen), default=0) or 1
    references = np.zeros((REFERENCES, width))
    for row, point in zip(references, chosen):
        row[:len(point)] = point
    references /= np.maximum(np.linalg.norm(references, axis=1), 1)[:, None]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("point")
            size = max(_width(column), width)
            lengths, angles = angles_to(np.pad(references, ((0, 0), (0, size - width))),
                                        _matrix(column, size))
            offsets = pa.array(np.arange(0, angles.size + 1, REFERENCES), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lengths), pa.ListArray.from_arrays(offsets, angles.ravel()),
                 pa.array(angles.argmin(1))],
                [*batch.schema.names, "length", "angles", "nearest"])

    return stored(usable.mapInArrow(
        measure, "row long, vec_id long, label long, asks boolean, point array<long>, "
                 "length double, angles array<double>, nearest long"), "negatives-angles")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For every anchor and each of its closest rows of the same label, the hardest negatives.

    Anchors are the rows where `is_anchor` holds. Components are scaled to floor(256 * x) and scores
    are exact integer inner products. An anchor's positives are its POSITIVES highest other rows of
    the same label; a positive's negatives are the NEGATIVES highest rows of other labels that score
    LOW_PERCENT to HIGH_PERCENT of it. Columns: anchor_id, positive_id, rank from 1, negative_id,
    positive_score, negative_score, all ties going to the smaller vec_id.

    Rows without a vec_id or label, or whose vector is null or holds null or non-finite components,
    take no part; shorter vectors are filled up with zeros; scores beyond 64 bits are not supported.
    Repeated rows count each on their own, also as positives of each other. An empty table gives an
    empty result.
    """
    rows = _with_angles(vectors, is_anchor)
    anchors = rows.filter("asks").select(F.col("row").alias("anchor"), "vec_id", "label", "point",
                                         "length", "angles")
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    if not blocks:
        return rows.sparkSession.createDataFrame([], RESULT)
    shards = _Shards(rows)
    anything = F.from_json(F.lit(f'[{{"key": 0, "low": {BOTTOM}, "high": {TOP}}}]'), WINDOWS)
    positives = stored(shards.search(anchors.withColumn("windows", anything), blocks, True, POSITIVES)
                       .select("anchor", F.col("vec_id").alias("positive_id"), F.col("row").alias("key"),
                               F.col("score").alias("positive_score")), "positives")
    # The first and last whole score within the percentages; none if the positive's is negative.
    low = F.expr(f"({LOW_PERCENT} * positive_score + 99) div 100")
    high = F.expr(f"({HIGH_PERCENT} * positive_score) div 100")
    windows = (positives.filter("positive_score >= 0").groupBy("anchor")
               .agg(F.collect_list(F.struct("key", low.alias("low"), high.alias("high")))
                    .alias("windows")))
    negatives = shards.search(anchors.join(windows, "anchor"), blocks, False, NEGATIVES)
    return (negatives.join(positives, ["anchor", "key"])
            .join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
