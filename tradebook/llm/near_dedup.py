"""Near-duplicate detection with order-sensitive MinHash sketches and banded alignment.

A sketch takes the few runs of five words that hash lowest, numbered by occurrence so that
repeats count, and keeps them in text order: texts share it only if they agree in wording and in
order. Documents that share one of several sketches are candidates. In every bucket of candidates
the most central document leads and the others are aligned with it. A bucket whose members then
all belong together is done; otherwise they go on without the leader in finer buckets, told apart
by one more sketch, where only documents not yet known to belong together are aligned. Members
that their leader left apart are at last joined on their rarest runs of words, which no similar
pair can fail to share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.common import stored, text_slices
from tradebook.operators.graph import components
from tradebook.llm.wordhash import GOLDEN, hash_words, mix, windows

SHINGLE = 5
LEAST_SIMILARITY = 0.8
#: Sketches per document and shingles per sketch: texts at the least similarity share at least one
#: sketch with a chance of 1 - (1 - 0.8 ** 4) ** 16, over 99.9 %.
SKETCHES, SHINGLES_PER_SKETCH = 16, 4
#: Odd factors that rank the shingles anew for every sketch.
FACTORS = mix(np.arange(SKETCHES, dtype=np.uint64)) | np.uint64(1)
#: Shingles times sketches ranked at once.
CELLS = 1 << 22
#: Counters that tell rare shingles from common ones, and bytes of word hashes ranked at once.
COUNTERS, RANKED_BYTES = 1 << 20, 1 << 22
#: Texts whose numbers of shingles differ by less than this factor are mostly of one size class.
SIZE_STEP = 1.05


def shingle(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of SHINGLE words; a shorter text is one run."""
    return windows(words, SHINGLE) if len(words) >= SHINGLE else windows(words, max(len(words), 1))


def numbered(shingles: np.ndarray) -> np.ndarray:
    """Hashes of the shingles with their occurrence, so that repeats in a text differ."""
    order = shingles.argsort(kind="stable")
    ranked = shingles[order]
    first = np.maximum.accumulate(np.where(np.append(True, ranked[1:] != ranked[:-1]),
                                           np.arange(len(ranked)), 0))
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[order] = np.arange(len(ranked)) - first
    return mix(shingles + occurrence * GOLDEN)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Order MinHash: per sketch a hash of the lowest-ranked shingles in text order."""
    labelled = numbered(shingles)
    taken = min(SHINGLES_PER_SKETCH, len(labelled))
    rounds = np.array_split(FACTORS[:, None], min(SKETCHES, -(-len(labelled) * SKETCHES // CELLS)))
    places = np.concatenate([(labelled * factors).argpartition(taken - 1, 1)[:, :taken]
                             for factors in rounds])
    total = np.arange(SKETCHES, dtype=np.uint64)
    for place in np.sort(places, 1).T:
        total = mix(total + labelled[place])
    return total.view(np.int64)


def aligned(a: np.ndarray, b: np.ndarray) -> float:
    """The similarity of two shingle sequences: those aligned in order over all distinct places.

    Exact where it reaches LEAST_SIMILARITY, otherwise at most too low. Bounds decide most pairs:
    equal ends from below, common shingles in any order from above. The rest are aligned within
    the band that a similar pair cannot leave.
    """
    if len(a) > len(b):
        a, b = b, a
    total = len(a) + len(b)
    needed = int(np.ceil(LEAST_SIMILARITY * total / (1 + LEAST_SIMILARITY) - 1e-9))
    if len(a) < needed:
        return 0.0
    differs = np.flatnonzero(a != b[:len(a)])
    head = int(differs[0]) if len(differs) else len(a)
    a, b = a[head:], b[head:]
    differs = np.flatnonzero(a[::-1] != b[::-1][:len(a)])
    tail = int(differs[0]) if len(differs) else len(a)
    common = head + tail
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if len(a) and common < total:
        if common + np.isin(a, b).sum() < needed:
            return 0.0
        band = len(b) + common - needed
        common += _longest_common(a, b, band)
    return common / (total - common)


def _longest_common(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence whose places differ by at most `band`."""
    padded = np.concatenate([np.zeros(band, b.dtype), b, np.zeros(band + len(a), b.dtype)])
    real = np.zeros(len(padded), bool)
    real[band:band + len(b)] = True
    best = np.zeros(2 * band + 2, np.int64)
    for i, value in enumerate(a):
        hit = (padded[i:i + 2 * band + 1] == value) & real[i:i + 2 * band + 1]
        # Column k stands for place i + k - band of b; the next row shifts by one place.
        best[:-1] = np.maximum.accumulate(np.maximum(best[:-1] + hit, best[1:]))
    return int(best.max())


def _sketches(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            hashes, bounds = hash_words(batch.column(1))
            texts = [shingle(hashes[a:b]) if b > a else None for a, b in zip(bounds, bounds[1:])]
            found = np.stack([np.zeros(SKETCHES, np.int64) if t is None else sketch(t)
                              for t in texts])
            whole = [None if t is None else int(mix(windows(hashes[a:b], b - a)).view(np.int64)[0])
                     for t, a, b in zip(texts, bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(whole, pa.int64()), pa.array(np.diff(bounds)),
                 pa.FixedSizeListArray.from_arrays(found.ravel(), SKETCHES).cast(
                     pa.list_(pa.int64()))], ["doc_id", "whole", "words", "sketches"])

    return docs.select("doc_id", "text").filter("doc_id is not null").mapInArrow(
        run, "doc_id long, whole long, words long, sketches array<long>")


def _shingled(docs: DataFrame) -> DataFrame:
    """The word hashes of every text, as bytes."""
    def run(batches):
        for batch in batches:
            hashes, bounds = hash_words(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([hashes[a:b].astype(np.uint32).tobytes()
                                            for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["doc_id", "hashes"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, hashes binary")


def _unpacked(text: bytes) -> np.ndarray:
    """The shingles of a text from its word hashes."""
    return shingle(np.frombuffer(text, np.uint32).astype(np.uint64))


def _matching(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (doc_id, leader) pairs whose texts are similar enough."""
    def run(batches):
        for batch in batches:
            keep = [aligned(*map(_unpacked, pair)) >= LEAST_SIMILARITY
                    for pair in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts, "doc_id")
            .join(texts.select(F.col("doc_id").alias("leader"), F.col("hashes").alias("other")),
                  "leader")
            .select("doc_id", "leader", "hashes", "other")
            .mapInArrow(run, "doc_id long, leader long"))


def _commonness(texts: DataFrame) -> np.ndarray:
    """About how many texts hold a shingle, by its hash modulo COUNTERS."""
    def run(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts[numbered(_unpacked(text)) % np.uint64(COUNTERS)] += 1
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])],
                                         ["counter", "texts"])

    found = (texts.select("hashes").mapInArrow(run, "counter long, texts long")
             .groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["texts"].to_numpy()
    return counts


def _rarest(texts: DataFrame) -> DataFrame:
    """The rarest shingles of every text, with the sizes of the texts that must share them.

    With all shingles in one order, two texts of n and m shingles that have c in common share one
    among the first n - c + 1 of the one and m - c + 1 of the other. A shingle further back in the
    order thus only matters for smaller partners: those of `least` to `most` shingles.
    """
    commonness = _commonness(texts)

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, 2, RANKED_BYTES):
                found = []
                for text in part.column(2).to_pylist():
                    own = numbered(_unpacked(text))
                    size = len(own)
                    least = int(np.ceil(LEAST_SIMILARITY * size - 1e-9))
                    order = np.lexsort((own, commonness[own % np.uint64(COUNTERS)]))
                    first = own[order[:size - least + 1]].view(np.int64)
                    most = np.floor((size - np.arange(len(first))) * (1 + LEAST_SIMILARITY)
                                    / LEAST_SIMILARITY + 1e-9).astype(np.int64) - size
                    found.append((first, np.full(len(first), size), np.full(len(first), least),
                                  most))
                rows = np.repeat(np.arange(len(found)), [len(first) for first, *_ in found])
                yield pa.RecordBatch.from_arrays(
                    [*(column.take(pa.array(rows)) for column in part.columns[:2]),
                     *(pa.array(np.concatenate(column)) for column in zip(*found))],
                    ["doc_id", "part", "shingle", "size", "least", "most"])

    return texts.select("doc_id", "part", "hashes").mapInArrow(
        run, "doc_id long, part long, shingle long, size long, least long, most long")


def links_between_parts(texts: DataFrame) -> DataFrame:
    """All links (a, b) between similar texts of different parts; columns doc_id, part, hashes."""
    def size_class(size):
        return F.floor(F.log(F.col(size)) / float(np.log(SIZE_STEP)))

    rarest = stored(_rarest(texts), "near-rarest")
    # Pairs within a shingle's largest part need not be formed: one of two parts is another.
    shared = stored(rarest.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("texts"))
                    .groupBy("shingle").agg(F.max(F.struct("texts", "part")).alias("top"),
                                            F.count(F.lit(1)).alias("parts"))
                    .filter("parts > 1").selectExpr("shingle", "top.part largest"), "near-shared")
    met = stored(rarest.join(shared, "shingle").withColumn("main", F.expr("part = largest"))
                 .drop("largest").withColumn("own", size_class("size"))
                 .withColumn("other", F.explode(F.sequence(size_class("least"),
                                                           size_class("most")))), "near-met")
    a, b = met.filter("not main").alias("a"), met.alias("b")
    pairs = a.join(b, F.expr("""
        a.shingle = b.shingle and a.own = b.other and a.other = b.own and a.part != b.part
        and a.size between b.least and b.most and b.size between a.least and a.most
        and (b.main or a.doc_id > b.doc_id)""")).selectExpr(
            "greatest(a.doc_id, b.doc_id) doc_id", "least(a.doc_id, b.doc_id) leader").distinct()
    return stored(_matching(stored(pairs, "near-pairs"), texts.select("doc_id", "hashes")),
                  "near-links").selectExpr("doc_id a", "leader b")


def similar_links(sketched: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between similar documents, enough to connect every group found."""
    keyed = sketched.select("doc_id", F.posexplode("sketches").alias("band", "key"))
    # Sizes and leaders are stored, so that joins with them shuffle on their own and a crowded
    # bucket can be split.
    sizes = stored(keyed.groupBy("band", "key").agg(F.count(F.lit(1)).alias("members"))
                   .filter("members > 1"), "near-sizes")
    crowded = keyed.join(sizes, ["band", "key"])
    # The document that meets the most others is the likeliest origin of a group of edited copies.
    weight = crowded.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    # Sketches are kept once per document; the rows of the buckets only name it.
    crowd = stored(sketched.join(weight, "doc_id").select("doc_id", "weight", "sketches"),
                   "near-crowd")
    buckets = stored(crowded.drop("members").join(crowd.drop("sketches"), "doc_id"), "near-buckets")
    texts = stored(_shingled(docs.join(crowd.select("doc_id"), "doc_id", "left_semi")),
                   "near-texts")
    # Members of a bucket with the same side are known to belong together.
    buckets = buckets.withColumn("side", F.col("doc_id"))
    links, apart, depth = None, None, 0
    while depth < SKETCHES:
        leaders = stored(buckets.groupBy("band", "key").agg(
            F.max(F.struct("weight", (-F.col("doc_id")).alias("minus"), "side")).alias("top"),
            F.min("side").alias("least"), F.max("side").alias("most"))
            .filter("least < most").select(
                "band", "key", (-F.col("top.minus")).alias("leader"),
                F.col("top.side").alias("leading")), "near-leaders")
        followers = stored(buckets.join(leaders, ["band", "key"]).filter("doc_id != leader"),
                           "near-followers")
        if followers.isEmpty():
            break
        # Stored, so that the few pairs can go to the texts instead of the texts to the pairs.
        pairs = stored(followers.filter("side != leading").select("doc_id", "leader").distinct(),
                       "near-pairs")
        found = stored(_matching(pairs, texts), "near-links")
        new = found.selectExpr("doc_id a", "leader b")
        links = new if links is None else links.unionAll(new)
        depth += 1
        finer = F.xxhash64("key", F.element_at("sketches", (F.col("band") + depth)
                                               % SKETCHES + 1))
        buckets = (followers.join(found.withColumn("matches", F.lit(True)), ["doc_id", "leader"],
                                  "left")
                   .withColumn("side", F.when(F.col("matches"), F.col("leading")).otherwise(
                       F.col("side")))
                   .drop("leader", "leading", "matches"))
        if apart is None:
            mixed = stored(buckets.groupBy("band", "key").agg(
                F.min("side").alias("least"), F.max("side").alias("most"))
                .filter("least < most").select("band", "key"), "near-mixed")
            apart = stored(buckets.join(mixed, ["band", "key"]).select("doc_id").distinct(),
                           "near-apart")
        buckets = (buckets.join(crowd.select("doc_id", "sketches"), "doc_id")
                   .withColumn("key", finer).drop("sketches"))
    if links is None:
        return followers.selectExpr("doc_id a", "leader b")
    if apart.isEmpty():
        return links
    parts = components(links).select(F.col("node").alias("doc_id"), "root")
    unsettled = stored(texts.join(apart, "doc_id").join(parts, "doc_id", "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("part"), "hashes"), "near-unsettled")
    return links.unionAll(links_between_parts(unsettled))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Put every document in the group of its near copies.

    Two documents are linked when at least 80 % of their distinct places of five consecutive words
    align in order; groups are the connected components. Texts of equal words are one text. Null
    and blank texts match nothing. Returns per row: doc_id, group_id (the smallest doc_id of the
    group) and kept, true for that document alone. Rows repeating a doc_id share its first row's
    group; rows without an id form groups of their own; an empty table gives an empty result.
    """
    sketched = stored(_sketches(docs), "near-sketches").filter("words > 0")
    same = stored(sketched.groupBy("whole", "words").agg(F.min("doc_id").alias("first")),
                  "near-firsts")
    firsts = sketched.join(same, ["whole", "words"]).filter("doc_id = first").dropDuplicates(
        ["doc_id"])
    links = similar_links(firsts.select("doc_id", "sketches"), docs)
    roots = components(links).select(F.col("node").alias("first"), "root")
    groups = (sketched.select("doc_id", "whole", "words").join(same, ["whole", "words"])
              .join(roots, "first", "left")
              .groupBy("doc_id").agg(F.min(F.coalesce("root", "first")).alias("root")))
    group = F.coalesce("root", "doc_id")
    return (docs.select("doc_id").join(groups, "doc_id", "left")
            .select("doc_id", group.alias("group_id"),
                    F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near copies, columns unchanged."""
    dropped = group_near_copies(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
