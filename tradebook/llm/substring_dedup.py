"""Removal of passages that occurred before, found by recompression.

Recompression replaces runs of one token by a name, then, round by round, pairs of neighbouring
names by new ones. A pair is replaced if its first name falls in the left half of a random split
of all names and its second in the right half, which depends on nothing else: equal passages get
equal names everywhere but at their ends. Names are hashes of what they stand for, so all tasks
agree on them without asking each other.

Every window of words picks one name out of its inside, the lowest-hashed of the highest level.
Equal windows pick equal names, so only windows whose name occurs twice in the corpus can be
repeats. The name also says where a window is compared: neighbouring windows mostly share theirs, so
a passage travels and is judged as one piece. There windows are compared by their own hashes, and
each one that starts earlier elsewhere marks its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.common import stored, text_slices
from tradebook.llm.wordhash import hash_words, mix, windows

WINDOW = 20
ROUNDS = 5
#: Text named at once, and windows compared by one task.
SLICE_BYTES = 2 << 20
BUCKET_WINDOWS = 1 << 20
#: Bits of a packed hash that hold a place.
PLACE_BITS = 26


class _Level:
    """The names of one level and, per word boundary, which of them a window can rely on.

    `left[p]` is the first name known to be whole for a window that starts at word p, and
    `right[p]` the end of those known for a window that ends before word p.
    """

    def __init__(self, names: np.ndarray, left: np.ndarray, right: np.ndarray):
        self.names, self.left, self.right = names, left, right

    def runs(self) -> _Level:
        """Name runs of one token; the runs at both ends of a window may go on outside."""
        starts = np.append(True, self.names[1:] != self.names[:-1])
        first = np.flatnonzero(starts)
        length = np.diff(first, append=len(self.names)).astype(np.uint64)
        run = np.append(np.cumsum(starts) - 1, len(first))
        names = np.where(length > 1, mix(self.names[first] + length), self.names[first])
        return _Level(names, run[self.left] + 1, run[np.maximum(self.right - 1, 0)])

    def pairs(self, number: int) -> _Level:
        """Name pairs across the split; an end name that could pair up outside is given up."""
        is_left = mix(self.names ^ np.uint64(number)) & np.uint64(1) == 0
        joined = np.append(is_left[:-1] & ~is_left[1:], False)
        starts = np.append(True, ~joined[:-1])
        first = np.flatnonzero(starts)
        names = self.names[first]
        pair = joined[first]
        names[pair] = mix(names[pair] * np.uint64(3) + self.names[first[pair] + 1])
        place = np.append(np.cumsum(starts) - 1, [len(first)] * 2)
        is_left = np.append(is_left, [True] * 2)
        last = np.maximum(self.right - 1, 0)
        return _Level(names, place[self.left + ~is_left[self.left]],
                      place[last] + ~is_left[last])

    def lowest(self, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """For windows starting at `at`: whether any name is known, and the lowest-hashed place."""
        low, high = self.left[at], self.right[at + window]
        some = low < high
        low, size = low[some], (high - low)[some]
        places = np.arange(len(self.names), dtype=np.uint64)
        table = mix(self.names) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places
        best = np.empty(len(low), np.uint64)
        span = 1
        while len(low) and span <= size.max():
            rows = (size >= span) & (size < 2 * span)
            best[rows] = np.minimum(table[low[rows]], table[low[rows] + size[rows] - span])
            table = np.minimum(table[:-span], table[span:]) if len(table) > span else table
            span *= 2
        return some, (best & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)


def anchors(words: np.ndarray, at: np.ndarray, window: int = WINDOW):
    """The name that each window starting at `at` picks, and a number for its occurrence."""
    edges = np.arange(len(words) + 1)
    levels = [_Level(words, edges, edges)]
    levels.append(levels[0].runs())
    for number in range(ROUNDS):
        levels.append(levels[-1].pairs(number))
    names, places = np.empty(len(at), np.uint64), np.empty(len(at), np.int64)
    open_windows = np.arange(len(at))
    for number in reversed(range(len(levels))):
        some, place = levels[number].lowest(at[open_windows], window)
        done = open_windows[some]
        names[done] = mix(levels[number].names[place] ^ np.uint64(number))
        places[done] = place * len(levels) + number
        open_windows = open_windows[~some]
    return names, places


def _window_starts(bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where all windows within one text start, and the number of that text."""
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(counts.sum()) - (np.cumsum(counts) - counts - bounds[:-1])[owner], owner


def _summaries(docs: DataFrame, window: int) -> DataFrame:
    """Per document its number of words, a hash of them all and the names its windows pick."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                words, bounds = hash_words(part.column(1))
                at, owner = _window_starts(bounds, window)
                names, places = anchors(words, at, window)
                fresh = np.unique(places, return_index=True)[1]
                fresh = fresh[np.argsort(owner[fresh], kind="stable")]
                ends = np.cumsum(np.bincount(owner[fresh], minlength=len(part)))
                whole = [int(windows(words[a:b], b - a)[0].view(np.int64)) if b > a else 0
                         for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(bounds)), pa.array(whole, pa.int64()),
                     pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32),
                                              names[fresh].view(np.int64))],
                    ["doc_id", "n_words", "whole", "names"])

    return docs.mapInArrow(run, "doc_id long, n_words long, whole long, names array<long>")


def _first_seen(hashes, docs, starts, *others):
    """Order windows by hash and place; whether an equal one comes earlier is the last column."""
    order = np.lexsort((starts, docs, hashes))
    hashes, docs, starts, *others = (x[order] for x in (hashes, docs, starts, *others))
    new = np.append(True, hashes[1:] != hashes[:-1])[:len(order)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    repeated = (docs != docs[first]) | (starts != starts[first])
    return hashes, docs, starts, *others, repeated


def _by_document(docs: np.ndarray, starts: np.ndarray):
    """Group starts by document: the distinct documents and the starts of each as bytes."""
    order = np.argsort(docs, kind="stable")
    found, first = np.unique(docs[order], return_index=True)
    return found, [part.tobytes() for part in np.split(starts[order], first[1:])] if len(
        found) else []


ROUTED = "bucket long, doc_id long, hashes binary, docs binary, starts binary"


def _candidate_windows(docs: DataFrame, buckets: int, window: int) -> DataFrame:
    """Windows that may be repeats, by the bucket of their name.

    `names` lists the shared names of a text with the number of buckets each of them fills; windows
    of a name that fills several are dealt to them by their own hash. Of equal windows held together only the first is sent on. The others are repeats already; they
    travel in rows with a doc_id, spread over the buckets.
    """
    def route(parts: list[tuple]) -> pa.RecordBatch:
        hashes, ids, starts, keys, repeated = _first_seen(*map(np.concatenate, zip(*parts)))
        found, places = _by_document(ids[repeated], starts[repeated])
        rows = [{"bucket": int(doc) % buckets, "doc_id": int(doc), "starts": place}
                for doc, place in zip(found, places)]
        bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        # In the order of the text, documents and starts compress well.
        order = np.lexsort((starts, ids, bucket))
        order = order[~repeated[order]]
        columns = [x[order] for x in (hashes, ids, starts)]
        numbers, first = np.unique(bucket[order], return_index=True)
        pieces = zip(*(np.split(x, first[1:]) for x in columns))
        rows += [dict(zip(("bucket", "hashes", "docs", "starts"),
                          (int(number), *(x.tobytes() for x in piece))))
                 for number, piece in zip(numbers, pieces)]
        return pa.RecordBatch.from_pylist(rows, routed)

    def run(batches):
        parts, held = [], 0
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                words, bounds = hash_words(part.column(1))
                at, owner = _window_starts(bounds, window)
                shared, fills = (column.to_numpy() for column in part.column(2).flatten().flatten())
                shared, first = np.unique(shared, return_index=True)
                names = anchors(words, at, window)[0].view(np.int64)
                picked = np.isin(names, shared)
                at, owner, names = at[picked], owner[picked], names[picked]
                hashes = windows(words, window)[at] if len(at) else np.empty(0, np.uint64)
                # A window's own part of its name's buckets, 0 for all but very common names.
                own = hashes % fills[first][np.searchsorted(shared, names)].astype(np.uint64)
                parts.append((hashes, part.column(0).to_numpy()[owner],
                              (at - bounds[owner]).astype(np.int32), mix(names.view(np.uint64) + own)))
                held += len(at)
                if held >= BUCKET_WINDOWS:
                    yield route(parts)
                    parts, held = [], 0
        if parts:
            yield route(parts)

    binary = pa.binary()
    routed = pa.schema([("bucket", pa.int64()), ("doc_id", pa.int64()), ("hashes", binary),
                        ("docs", binary), ("starts", binary)])
    return docs.mapInArrow(run, ROUTED)


def _repeats(table: pa.Table) -> pa.Table:
    """The repeats of one bucket: doc_id and the starts of its repeated windows."""
    known = table.filter(table.column("doc_id").is_valid()).select(["doc_id", "starts"])
    rest = table.filter(table.column("doc_id").is_null())
    kinds = {"hashes": np.uint64, "docs": np.int64, "starts": np.int32}
    columns = [np.frombuffer(b"".join(rest.column(name).to_pylist()), kind)
               for name, kind in kinds.items()]
    _, docs, starts, repeated = _first_seen(*columns)
    found, places = _by_document(docs[repeated], starts[repeated])
    return pa.concat_tables([known, pa.table([pa.array(found, pa.int64()),
                                              pa.array(places, pa.binary())], known.schema.names)
                             .cast(known.schema)])


def _kept_words(docs: DataFrame, window: int) -> DataFrame:
    """Apply the repeats found: a document's words outside all repeated windows."""
    def run(batches):
        for batch in batches:
            rows = []
            for doc, text, starts, is_copy in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode().split()
                covered = np.zeros(len(words) + 1, np.int64)
                if is_copy and len(words) >= window:
                    covered[0] = 1
                for places in starts or ():
                    at = np.frombuffer(places, np.int32)
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + window, -1)
                keep = np.cumsum(covered[:-1]) == 0
                kept = [words[i] for i in np.flatnonzero(keep)] if not keep.all() else words
                rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "text"])

    return docs.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word in a run of `window` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or further left in the same one; runs are
    judged on the input. Returns per row doc_id, n_words, n_removed and text, the words left
    joined by single spaces. Null texts have no words. Rows repeating a doc_id must repeat its
    text and count as one document; rows without an id keep all words. An empty table gives an
    empty result.
    """
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    known = stored(_summaries(texts, window), "repeat-names")
    # Of documents with the same words all but the first are repeats as a whole.
    same = stored(known.filter(F.col("n_words") >= window).groupBy("n_words", "whole").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows"))
        .filter("rows > 1").drop("rows"), "repeat-copies")
    copies = (known.join(same, ["n_words", "whole"]).filter("doc_id != first")
              .select("doc_id").distinct())
    picked = known.join(copies, "doc_id", "left_anti").select(
        "doc_id", F.explode("names").alias("name"))
    # Stored, so that the join shuffles on its own and a name found everywhere can be split.
    shared = stored(picked.groupBy("name").agg(F.count(F.lit(1)).alias("places"))
                    .filter("places > 1").select("name", (F.floor(
                        F.col("places") * window / BUCKET_WINDOWS) + 1).cast("int").alias("fills")),
                    "repeat-shared")
    names = picked.join(shared, "name").groupBy("doc_id").agg(
        F.collect_set(F.struct("name", "fills")).alias("names"))
    total = known.agg(F.sum("n_words")).first()[0] or 0
    windows_by_bucket = _candidate_windows(texts.join(names, "doc_id").select(
        "doc_id", "text", "names"), total // BUCKET_WINDOWS + 1, window)
    repeats = (windows_by_bucket.groupBy("bucket").applyInArrow(
        _repeats, "doc_id long, starts binary")
        .groupBy("doc_id").agg(F.collect_list("starts").alias("starts")))
    verdicts = repeats.join(copies.withColumn("is_copy", F.lit(True)), "doc_id", "full")
    # The same shuffle of the texts serves this join and the one above.
    judged = texts.join(verdicts, "doc_id", "left").select("doc_id", "text", "starts", "is_copy")
    without_id = docs.filter("doc_id is null").select(
        "doc_id", "text", F.lit(None).alias("starts"), F.lit(None).alias("is_copy"))
    return _kept_words(judged.unionAll(without_id), window)
