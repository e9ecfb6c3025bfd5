"""Quality scores from gradient-boosted trees over statistics of the text.

Trees are grown on binned statistics, level by level, and stored flat: node i has the children
2i + 1 and 2i + 2, so that numpy walks all texts down all trees at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.llm.common import labelled_sample, map_texts, unused_name

#: Labelled rows per class to train on; the driver holds no more texts than twice this number.
TRAINING_ROWS = 4000
TREES = 80
DEPTH = 4
BINS = 32
RATE = 0.15
LEAST_ROWS = 10
SMOOTHING = 5.0

#: Byte classes: 0 lower case, 1 upper case, 2 digit, 3 blank, 4 line end, 5 closing marks,
#: 6 other ASCII signs, 7 controls, 8 parts of other characters.
BYTE_CLASS = np.full(256, 6)
for _class, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                 b"0123456789", b" \t", b"\n\r", b".,;:!?'\"()-")):
    BYTE_CLASS[list(_bytes)] = _class
BYTE_CLASS[[*range(9), 11, 12, *range(14, 32), 127]] = 7
BYTE_CLASS[128:] = 8


def statistics(text: str) -> list[float]:
    """Numbers that tell prose from tables, junk and repetition."""
    data = text.encode()
    size = max(len(data), 1)
    classes = np.bincount(BYTE_CLASS[np.frombuffer(data, np.uint8)], minlength=9) / size
    words = data.split()
    count = max(len(words), 1)
    words_seen = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    lines_seen = Counter(lines)
    ends = Counter(word[-1] for word in words)
    signs = sum(n for end, n in ends.items() if BYTE_CLASS[end] == 6)
    return [
        *classes, np.log1p(len(words)), len(data) / count, max(map(len, words), default=0),
        len(words_seen) / count, max(words_seen.values(), default=0) / count,
        sum(n for word, n in words_seen.items() if len(word) <= 3) / count,
        len(lines) / count, len(lines_seen) / max(len(lines), 1),
        sum(len(line) * n for line, n in lines_seen.items() if n > 1) / size,
        signs / count, ends[ord(".")] / count, ends[ord(",")] / count,
        sum(n for word, n in words_seen.items() if len(word) == 1 and not word.isalnum()) / count,
        np.log1p(len(ends)),
    ]


def _table(texts: list[str]) -> np.ndarray:
    return np.array([statistics(text) for text in ["", *texts]])[1:]


@dataclass
class Forest:
    """Full trees of one depth as flat arrays, one row per tree."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        which = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            right = rows[which, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.start + self.leaf[trees, node - (2 ** DEPTH - 1)].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def grow(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost trees on the log loss; each level splits all its nodes from one histogram."""
    features, inner = rows.shape[1], 2 ** DEPTH - 1
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return Forest(np.zeros((1, inner), int), np.zeros((1, inner)),
                      np.zeros((1, inner + 1)), start)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(edge, column, "left")
                       for edge, column in zip(edges, rows.T)], 1)
    total = np.full(len(rows), start)
    forest = []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node, feature = np.zeros(len(rows), np.int64), np.zeros(inner, int)
        threshold = np.full(inner, np.inf)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * features + np.arange(features)) * BINS + binned
            g, h, n = (np.bincount(cell.ravel(), np.repeat(value, features),
                                   width * features * BINS).reshape(width, features, BINS)
                       .cumsum(2) for value in (slope, curve, np.ones(len(rows))))
            gain = sum(a ** 2 / (b + SMOOTHING) for a, b in
                       ((g, h), (g[..., -1:] - g, h[..., -1:] - h)))
            gain -= g[..., -1:] ** 2 / (h[..., -1:] + SMOOTHING)
            gain[(n < LEAST_ROWS) | (n[..., -1:] - n < LEAST_ROWS)] = 0
            gain = gain[..., :-1].reshape(width, -1)
            best = gain.argmax(1)
            split = gain[np.arange(width), best] > 1e-9
            of, cut = best // (BINS - 1), best % (BINS - 1)
            feature[first:first + width] = of
            threshold[first:first + width] = np.where(split, edges[of, cut], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        node -= inner
        leaf = RATE * (np.bincount(node, slope, inner + 1)
                       / (np.bincount(node, curve, inner + 1) + SMOOTHING))
        total += leaf[node]
        forest.append((feature, threshold, leaf))
    return Forest(*map(np.array, zip(*forest)), start)


def _scored(docs: DataFrame, labels: DataFrame, learn: Column, name: str,
            keep: list[str]) -> DataFrame:
    sample = labelled_sample(docs, labels, "quality", learn, TRAINING_ROWS)
    forest = grow(_table([text for text, _ in sample]), np.array([label for _, label in sample], float))

    def score(texts: list[str]) -> list[pa.Array]:
        return [pa.array(forest.score(_table(texts)), pa.float64())]

    return map_texts(docs, score, f"{name} double", keep)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text; learn from labels.quality where `learn`, on doc_id, holds.

    Returns doc_id and score, from 0 to 1, per input row. Null texts count as empty, and an empty
    text is scored by its statistics, which are all zero; repeated rows get equal scores; an empty
    table gives an empty result. Without labels of both classes every text scores their mean.
    """
    return _scored(docs, labels, learn, "score", ["doc_id"])


def keep_good(docs: DataFrame, labels: DataFrame, learn: Column, least: float) -> DataFrame:
    """The documents that score at least `least`, columns unchanged; scores as in score_quality."""
    name = unused_name(docs, "quality_score")
    scored = _scored(docs, labels, learn, name, docs.columns)
    return scored.filter(F.col(name) >= least).drop(name)
