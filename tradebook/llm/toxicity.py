"""Toxicity scores from a small convolutional text classifier trained with numpy.

Every word is the sum of hashed embeddings, one of the whole word and one of each run of letters in
it, so that inflected forms share what they have in common. Filters of several widths slide over the
whole text, and the highest response of each filter feeds a logistic output. The output is shifted by a threshold for
the text's language, guessed from its function words, so that 0.5 means the same in all of them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tradebook.llm.common import labelled_sample, map_texts
from tradebook.llm.wordhash import windows

#: Labelled rows per class to train on; the driver holds no more texts than twice this number.
TRAINING_ROWS = 3000
BUCKETS = 1 << 16
#: Lengths of the letter runs that stand beside the whole word; its two ends count as letters.
RUNS = (4, 6)
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 12
EPOCHS = 4
BATCH = 32
RATE = 0.01
#: Embeddings, seen far less often than the other weights, learn this much more slowly.
EMBEDDING_RATE = 0.02
#: Standard deviations by which a word's share may differ between classes by chance.
CHANCE = 3.0
#: Texts of the smaller class that prove nothing about a word.
FEW_TEXTS = 2
WORDS_AT_ONCE = 1 << 20

LETTERS = re.compile(r"[^\W\d_]+")
FUNCTION_WORDS = (
    ("the", "and", "of", "to", "is", "that", "it", "with"),
    ("der", "die", "und", "das", "nicht", "ist", "mit", "ein"),
    ("le", "les", "et", "une", "dans", "est", "pour", "du"),
    ("el", "los", "las", "y", "con", "para", "por", "del"),
)
LANGUAGE = {word: number for number, words in enumerate(FUNCTION_WORDS, 1) for word in words}


def _bucket(hashes: np.ndarray) -> np.ndarray:
    """Bucket 0 is kept for the space after a text."""
    return (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def _ranges(firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each first up to its end, one range after the other."""
    sizes = ends - firsts
    return np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Words:
    """Texts as places in a vocabulary, whose words are known by the buckets of their parts.

    Every text is followed by blank words, so that a filter never reaches into the next one.
    """

    codes: np.ndarray
    starts: np.ndarray  # of the texts in `codes`
    parts: np.ndarray
    part_starts: np.ndarray  # of the vocabulary's words in `parts`
    language: np.ndarray  # of the vocabulary's words: 1-based place in FUNCTION_WORDS, or 0

    def ends(self) -> np.ndarray:
        return np.append(self.starts[1:], len(self.codes))

    def take(self, texts: np.ndarray) -> Words:
        """Some of the texts, with no more words than they need."""
        firsts, ends = self.starts[texts], self.ends()[texts]
        words, codes = np.unique(self.codes[_ranges(firsts, ends)], return_inverse=True)
        part_ends = np.append(self.part_starts[1:], len(self.parts))[words]
        sizes = part_ends - self.part_starts[words]
        return Words(codes, np.cumsum(ends - firsts) - (ends - firsts),
                     self.parts[_ranges(self.part_starts[words], part_ends)],
                     np.cumsum(sizes) - sizes, self.language[words])


def _parts(vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and of its letter runs, and where each word's parts start."""
    letters = np.frombuffer("".join(f"<{word}>" for word in vocabulary).encode("utf-32-le"), "<u4")
    sizes = np.array([len(word) + 2 for word in vocabulary], np.int64)
    owner = np.repeat(np.arange(len(vocabulary)), sizes)
    owners = [np.arange(len(vocabulary))]
    buckets = [np.where(vocabulary == "", 0, _bucket(pd.util.hash_array(vocabulary, categorize=False)))]
    for length in RUNS:
        runs = windows(letters.astype(np.uint64), length, seed=length)
        inside = owner[:len(runs)] == owner[length - 1:]
        owners.append(owner[:len(runs)][inside])
        buckets.append(_bucket(runs[inside]))
    owners, buckets = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owners, kind="stable")
    return buckets[order], np.searchsorted(owners[order], np.arange(len(vocabulary)))


def split_words(texts: list[str]) -> Words:
    words, starts = [], []
    for text in texts:
        starts.append(len(words))
        words += LETTERS.findall(text.lower())
        words += [""] * max(WIDTHS)
    coded = pa.array(words, pa.string()).dictionary_encode()
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False)
    if not len(vocabulary):
        return Words(*[np.empty(0, np.int64)] * 5)
    language = np.array([LANGUAGE.get(word, 0) for word in vocabulary])
    return Words(coded.indices.to_numpy(), np.array(starts, np.int64), *_parts(vocabulary), language)


def guess_language(words: Words) -> np.ndarray:
    """1-based place in FUNCTION_WORDS of the language with most hits, 0 if there are none."""
    owner = np.repeat(np.arange(len(words.starts)), words.ends() - words.starts)
    languages = len(FUNCTION_WORDS) + 1
    hits = np.bincount(owner * languages + words.language[words.codes],
                       minlength=len(words.starts) * languages).reshape(-1, languages)
    hits[:, 0] = 0
    return hits.argmax(1)


@dataclass
class Network:
    embedding: np.ndarray
    filters: list[np.ndarray]  # one (width, DIMENSIONS, FILTERS) array per width
    biases: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    thresholds: np.ndarray

    def responses(self, words: Words, places: bool = False):
        """The highest response of every filter per text, and if asked where it was."""
        meaning = np.add.reduceat(self.embedding[words.parts], words.part_starts)
        tops, at = [], []
        for kernel in self.filters:
            steps = [meaning @ step for step in kernel]
            total = steps[0][words.codes]
            for shift, step in enumerate(steps[1:], 1):
                total[:-shift] += step[words.codes[shift:]]
            tops.append(np.maximum.reduceat(total, words.starts))
            if places:
                at.append(np.array([total[a:b].argmax(0) + a
                                    for a, b in zip(words.starts, words.ends())]))
        return np.maximum(np.hstack(tops) + self.biases, 0), at

    def logits(self, words: Words) -> np.ndarray:
        return self.responses(words)[0] @ self.output + self.bias[0]

    def score(self, texts: list[str]) -> np.ndarray:
        """Scores between 0 and 1, in slices of about WORDS_AT_ONCE words."""
        words = split_words(texts)
        result = np.empty(len(texts))
        slices = np.unique(words.starts // WORDS_AT_ONCE, return_index=True)[1].tolist()
        for a, b in zip(slices, [*slices[1:], len(texts)]):
            part = words.take(np.arange(a, b))
            margin = self.logits(part) - self.thresholds[guess_language(part)]
            result[a:b] = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return result


def _evidence(words: Words, learn: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """From -1 to 1, how clearly each bucket's share differs between toxic and other texts."""
    seen = np.zeros((2, BUCKETS))
    for text in learn:
        seen[int(labels[text]), np.unique(words.take(np.array([text])).parts)] += 1
    sizes = np.maximum(np.bincount(labels[learn].astype(int), minlength=2), 1)[:, None]
    pooled = (seen.sum(0) + 1) / (sizes.sum() + 2)
    spread = np.sqrt(pooled * (1 - pooled) * (1 / sizes).sum())
    lead = seen[1] / sizes[1] - seen[0] / sizes[0]
    deviations = np.sign(lead) * np.maximum(np.abs(lead) - FEW_TEXTS / sizes.min(), 0) / spread
    return np.sign(deviations) * np.clip((np.abs(deviations) - CHANCE) / CHANCE, 0, 1)


def train(sample: list[tuple[str, int]], seed: int = 1) -> Network:
    """Train on (text, label) pairs; every fourth pair only sets the thresholds.

    Without pairs of both classes all texts score the share of label 1 (0.5 without any).
    """
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS))
    embedding[0] = 0
    filters = [rng.normal(0, 0.2, (width, DIMENSIONS, FILTERS)) for width in WIDTHS]
    size = FILTERS * len(WIDTHS)
    net = Network(embedding, filters, np.zeros(size), rng.normal(0, 0.1, size), np.zeros(1),
                  np.zeros(len(FUNCTION_WORDS) + 1))
    labels = np.array([label for _, label in sample], float)
    if len(set(labels)) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        net.output[:], net.bias[0] = 0, np.log(share / (1 - share))
        return net
    words = split_words([text for text, _ in sample])
    checks = np.arange(len(sample)) % 4 == 3
    learn = np.flatnonzero(~checks)
    # Parts of words start out with their evidence in one dimension each, and each filter with one of the
    # dimensions, so that several marked words in a text count for more than one.
    everywhere = np.arange(BUCKETS)
    embedding[everywhere, everywhere % DIMENSIONS] += _evidence(
        words, learn, labels)
    embedding[0] = 0
    for kernel in filters:
        kernel += np.eye(DIMENSIONS, FILTERS)
    net.output[:] = np.abs(net.output)

    parameters = [embedding, *filters, net.biases, net.output, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    weight = np.where(labels == 1, 0.5 / labels[learn].mean(), 0.5 / (1 - labels[learn].mean()))
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(learn)
        for i in range(0, len(order), BATCH):
            step += 1
            rows = order[i:i + BATCH]
            slopes = gradients(net, words.take(rows), labels[rows], weight[rows])
            for p, g, (m, v) in zip(parameters, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                rate = RATE * (EMBEDDING_RATE if p is embedding else 1) / (1 - 0.9 ** step)
                p -= rate * m / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
            embedding[0] = 0
    _calibrate(net, words.take(np.flatnonzero(checks)), labels[checks])
    return net


def gradients(net: Network, words: Words, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Log-loss gradients; only the winning place of each filter carries one."""
    meaning = np.add.reduceat(net.embedding[words.parts], words.part_starts)
    top, at = net.responses(words, places=True)
    error = weight * (1 / (1 + np.exp(-np.clip(top @ net.output + net.bias[0], -30, 30))) - labels)
    error /= len(labels)
    inner = error[:, None] * net.output * (top > 0)
    # Behind the last text stands one more blank word, which adds nothing.
    codes = np.append(words.codes, [len(meaning)] * max(WIDTHS))
    meaning = np.vstack([meaning, np.zeros(DIMENSIONS)])
    to_meaning, to_filters = np.zeros_like(meaning), []
    for k, kernel in enumerate(net.filters):
        part, to_kernel = inner[:, k * FILTERS:(k + 1) * FILTERS], np.zeros_like(kernel)
        for shift in range(len(kernel)):
            hit = codes[at[k] + shift]
            to_kernel[shift] = np.einsum("nf,nfd->df", part, meaning[hit])
            np.add.at(to_meaning, hit, part[:, :, None] * kernel[shift].T[None])
        to_filters.append(to_kernel)
    to_embedding = np.zeros_like(net.embedding)
    sizes = np.diff(words.part_starts, append=len(words.parts))
    np.add.at(to_embedding, words.parts, np.repeat(to_meaning[:-1], sizes, axis=0))
    return [to_embedding, *to_filters, inner.sum(0), top.T @ error, np.array([error.sum()])]


def _calibrate(net: Network, words: Words, labels: np.ndarray) -> None:
    """Set each language's threshold where it errs least often.

    A language with under five texts of a class in the check rows takes the common threshold.
    """
    logits, language = net.logits(words), guess_language(words)
    for number in range(len(net.thresholds)):
        rows = language == number if number else np.ones(len(labels), bool)
        yes, no = np.sort(logits[rows & (labels == 1)]), np.sort(logits[rows & (labels == 0)])
        if min(len(yes), len(no)) < 5:
            net.thresholds[number] = net.thresholds[0]
            continue
        values = np.unique(np.concatenate([yes, no]))
        cuts = (values[1:] + values[:-1]) / 2
        errors = np.searchsorted(yes, cuts) + len(no) - np.searchsorted(no, cuts)
        best = np.flatnonzero(errors == errors.min())
        net.thresholds[number] = cuts[best].mean()


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text; learn from labels.toxic where `learn`, on doc_id, holds.

    Returns doc_id and score, from 0 to 1, per input row. Null and empty texts get a low or high
    score like any other text without words; repeated rows get equal scores; an empty table gives
    an empty result. Scores depend on nothing but the text.
    """
    net = train(labelled_sample(docs, labels, "toxic", learn, TRAINING_ROWS))
    return map_texts(docs, lambda texts: [pa.array(net.score(texts), pa.float64())],
                     "score double")

