"""Exact search for the vectors with the highest inner product, with a kd-tree per shard.

Vectors are dealt to shards of bounded size. A query first searches its own shard; its k-th score
there travels with it to every other shard, where it prunes boxes from the start. A box bounds a
query's product by the sum of the better corner in each dimension.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.common import stored

SHARD_ROWS = 16_384
#: Queries that search a shard in one task.
BLOCK_QUERIES = 4_096
LEAF_ROWS = 256
SCALE = 1024


class Tree:
    """Median splits along the widest side, down to LEAF_ROWS, with tight boxes."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.rows, self.children, low, high = [], [], [], []
        pending = [np.arange(len(ids))]
        # Nodes are numbered as they are made; both children of a node follow each other.
        for rows in pending:
            part = points[rows]
            low.append(part.min(0))
            high.append(part.max(0))
            if len(rows) <= LEAF_ROWS or (low[-1] == high[-1]).all():
                self.rows.append(rows)
                self.children.append(None)
                continue
            side = (high[-1] - low[-1]).argmax()
            order = part[:, side].argsort(kind="stable")
            self.rows.append(None)
            self.children.append(len(pending))
            pending += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest product any point of each box can have with each query."""
        zero = queries * 0
        return np.maximum(queries, zero) @ self.high.T + np.minimum(queries, zero) @ self.low.T

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, k: int, least) -> list:
        """The k best (score, -id) of at least `least`, best boxes first, without `own`."""
        best, boxes = [], [(-bounds[0], 0)]
        while boxes and -boxes[0][0] >= least:
            node = heapq.heappop(boxes)[1]
            child = self.children[node]
            if child is not None:
                for side in (child, child + 1):
                    if bounds[side] >= least:
                        heapq.heappush(boxes, (-bounds[side], side))
                continue
            rows = self.rows[node]
            scores = self.points[rows] @ query
            for i in np.flatnonzero(scores >= least):
                item = (int(scores[i]), -int(self.ids[rows[i]]))
                if item[1] == -own or len(best) == k and item <= best[0]:
                    continue
                (heapq.heappushpop if len(best) == k else heapq.heappush)(best, item)
            if len(best) == k:
                least = max(least, best[0][0])
        return best


def _points(*columns) -> list[np.ndarray]:
    """Vectors as matrices of one width, short ones filled up with zeros.

    Products of doubles are exact below 2^53; matrices of larger numbers hold Python integers.
    """
    lists = [column.to_pylist() for column in columns]
    width = max((len(v) for vectors in lists for v in vectors), default=0) or 1
    top = max((abs(x) for vectors in lists for v in vectors for x in v), default=0)
    kind = float if top * top * width < 2 ** 53 else object
    result = []
    for vectors in lists:
        matrix = np.zeros((len(vectors), width), kind)
        for row, vector in zip(matrix, vectors):
            row[:len(vector)] = vector
        result.append(matrix)
    return result


def _hits(tree: Tree, ids, queries, least, k: int) -> list[list]:
    bounds = tree.bounds(queries)
    return [tree.search(own, query, bound, k, floor)
            for own, query, bound, floor in zip(ids, queries, bounds, least)]


def _long(score: int) -> int:
    return min(max(score, -2 ** 63), 2 ** 63 - 1)


def search_top(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k other rows with the highest inner product, for every row where `is_query` holds.

    Components are scaled to floor(1024 * x) and products are exact integers. Columns: query_id,
    rank from 1, vec_id, score; equal scores go to the smaller vec_id. Vectors that are null or
    hold null or non-finite components take no part; shorter vectors are filled up with zeros;
    scores beyond 64 bits stop at their limit. A row is not its own neighbour, nor are rows that
    repeat its vec_id; other repeated rows count each. An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = vectors.filter(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", scaled.alias("point"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = stored(usable, "search-points")
    total, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = -(-total // SHARD_ROWS) or 1, -(-asking // BLOCK_QUERIES) or 1
    rows = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))

    hit = pa.struct([("score", pa.int64()), ("vec_id", pa.int64())])
    home_schema = pa.schema([("query_id", pa.int64()), ("point", pa.list_(pa.int64())),
                             ("shard", pa.int64()), ("least", pa.int64()),
                             ("hits", pa.list_(hit))])
    away_schema = pa.schema([("query_id", pa.int64()), ("hits", pa.list_(hit))])
    hits_type = "hits array<struct<score: long, vec_id: long>>"

    def records(found: list) -> list[dict]:
        return [{"score": _long(score), "vec_id": -number} for score, number in found]

    def at_home(table: pa.Table) -> pa.Table:
        asks = table.filter(table.column("asks"))
        points, queries = _points(table.column("point"), asks.column("point"))
        tree = Tree(table.column("vec_id").to_numpy(), points)
        ids = asks.column("vec_id").to_pylist()
        found = _hits(tree, ids, queries, [-float("inf")] * len(ids), k)
        return pa.Table.from_pylist([
            {"query_id": own, "point": point, "shard": table.column("shard")[0].as_py(),
             "least": _long(min(best)[0]) if len(best) == k else None, "hits": records(best)}
            for own, point, best in zip(ids, asks.column("point").to_pylist(), found)],
            home_schema)

    def away(key, table: pa.Table, asks: pa.Table) -> pa.Table:
        if not len(table) or not len(asks):
            return away_schema.empty_table()
        points, queries = _points(table.column("point"), asks.column("point"))
        ids = asks.column("query_id").to_pylist()
        least = [-float("inf") if x is None else x for x in asks.column("least").to_pylist()]
        found = _hits(Tree(table.column("vec_id").to_numpy(), points), ids, queries, least, k)
        return pa.Table.from_pylist([{"query_id": own, "hits": records(best)}
                                     for own, best in zip(ids, found) if best], away_schema)

    home = stored(rows.groupBy("shard").applyInArrow(
        at_home, f"query_id long, point array<long>, shard long, least long, {hits_type}"),
        "search-home")
    travelling = (home.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)))
                  .withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast(
                      "array<long>"))).filter("to != shard")
                  .select(F.col("to").alias("shard"), "block", "query_id", "point", "least"))
    targets = rows.withColumn("block", F.explode(
        F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    abroad = (targets.select("shard", "block", "vec_id", "point").groupBy("shard", "block")
              .cogroup(travelling.groupBy("shard", "block"))
              .applyInArrow(away, f"query_id long, {hits_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.select("query_id", "hits").unionAll(abroad)
            .select("query_id", F.inline("hits"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
