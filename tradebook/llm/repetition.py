"""Quality rules for text that repeats itself, read off a suffix array of its words.

The words of many documents are sorted as one suffix array, in which suffixes of one document stand
together. The longest common prefix of a suffix with its neighbours is the longest passage that
starts there and occurs again in the document: the value of the innermost interval of common
prefixes around it. The spans of these passages are united, and a document fails when they cover
too much of it or when one of them is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.common import map_texts

#: Texts whose suffixes are sorted at once, in characters; a longer text is sorted alone.
SLICE = 2_000_000
SYMBOLS = "#*$%&|<>"

#: Words of a window that counts towards the base rule, and of a passage that the limits look at.
WINDOW, PASSAGE = 3, 8
#: A document fails beyond this share of words in repeated passages, or this longest passage.
MOST_COVERED, LONGEST = 0.4, 60

#: Base rule: fewer words than this, or more than this percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50

SPANS = "array<struct<start: int, end: int>>"
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          f"n_covered long, longest_repeat long, repeats {SPANS}")


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    return np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]


def _places(first: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For every member of a run, the place of the run's first member."""
    return np.maximum.accumulate(np.where(first, places, 0))


def longest_repeats(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How many words from each place on occur again elsewhere in the same text.

    `words` holds word numbers and `texts`, rising, the text of each. Suffixes are ranked by their
    first word, then by twice as many words in every round; only those that still share a rank are
    sorted again. The ranks of all rounds then give the common prefixes of neighbours.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.searchsorted(texts, texts, "right")
    key = texts.astype(np.int64) * (int(words.max()) + 1) + words
    open_, length = np.arange(n), 1
    rank, rounds = np.zeros(n + 1, np.int64), []
    while True:
        order = np.argsort(key, kind="stable")
        open_, key = open_[order], key[order]
        own, place = rank[open_], np.arange(len(open_))
        place = place - _places(_firsts(own), place) + own
        first = _firsts(key)
        rank = rank.copy()
        rank[open_] = _places(first, place)
        # No suffix starts behind the last word.
        rank[n] = -1
        shared = ~(first & np.append(first[1:], True))
        open_ = open_[shared]
        if not len(open_):
            break
        rounds.append(rank)
        behind = open_ + length
        follows = np.where(behind < ends[open_], rank[np.minimum(behind, n)] + 1, 0)
        key = rank[open_] * (n + 1) + follows
        length *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    longest = np.zeros(n, np.int64)
    if rounds:
        near = np.flatnonzero(rounds[0][suffixes[:-1]] == rounds[0][suffixes[1:]])
        a, b = suffixes[near], suffixes[near + 1]
        x, y = a.copy(), b.copy()
        for level in reversed(range(len(rounds))):
            step = (rounds[level][x] == rounds[level][y]) << level
            x, y = x + step, y + step
        # A suffix has two neighbours; each place appears once on either side.
        longest[a] = x - a
        longest[b] = np.maximum(longest[b], y - b)
    return longest


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated passage of at least `least` words."""
    starts = np.flatnonzero(longest >= least)
    steps = np.zeros(len(longest) + 1, np.int64)
    steps[starts] = 1
    steps -= np.bincount(starts + longest[starts], minlength=len(steps))
    return steps.cumsum()[:-1] > 0


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(texts: list[str]) -> list[pa.Array]:
    split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    coded = split.flatten().dictionary_encode()
    lengths = pc.utf8_length(coded.dictionary).to_numpy()
    codes = coded.indices.to_numpy()
    of = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    # White space at either end of a text leaves an empty word there.
    real = lengths[codes] > 0 if len(codes) else np.zeros(0, bool)
    codes, of = codes[real], of[real]

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(of, values, len(texts)).astype(np.int64)

    longest = longest_repeats(codes, of)
    covered = _covered(longest, PASSAGE)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, of, longest)
    # United spans, as word places within their text; they never run from one text into the next.
    first = np.searchsorted(of, np.arange(len(texts)))
    inside = np.flatnonzero(covered)
    breaks = np.flatnonzero((np.diff(inside) > 1) | (np.diff(of[inside]) > 0)) + 1
    starts = inside[np.concatenate([[0], breaks]).astype(int)] if len(inside) else inside
    stops = inside[np.append(breaks, len(inside)) - 1] + 1 if len(inside) else inside
    base = first[of[starts]]
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - base, pa.int32()), pa.array(stops - base, pa.int32())], ["start", "end"])
    bounds = np.searchsorted(of[starts], np.arange(len(texts) + 1))
    return [
        pa.array(total(np.ones(len(of)))), pa.array(total(lengths[codes])),
        pa.array([sum(map(text.count, SYMBOLS)) for text in texts], pa.int64()),
        pa.array(map(_repeated_lines, texts), pa.int64()),
        pa.array(total(_covered(longest, WINDOW))), pa.array(total(covered)), pa.array(most),
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
    ]


def _measure_slices(texts: list[str]) -> list[pa.Array]:
    """Measure about SLICE characters of text at a time, to bound the memory of the sort."""
    part = np.cumsum([len(text) for text in texts]) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    columns = zip(*(_measure(texts[a:b]) for a, b in zip(cuts, cuts[1:])))
    return [pa.concat_arrays(column) for column in columns]


def judge_repetition(docs: DataFrame) -> DataFrame:
    """Measure how far every whole text repeats itself, and which documents to keep.

    Returns per input row: doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words (words in windows of
    three words that occur twice), n_covered (words in repeated passages of PASSAGE words or more),
    longest_repeat, repeats (the united spans of these passages, as word places), base_failed and
    kept. Null texts count as empty: no words, so they fail the base rule. Repeated rows are judged
    each on their own and alike; an empty table gives an empty result; other columns are left out.
    """
    measured = map_texts(docs, _measure_slices, RESULT)
    words = F.col("n_words")
    failed = (words < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > words * MOST_REPEATED)
    within = (F.col("n_covered") <= words * MOST_COVERED) & (F.col("longest_repeat") <= LONGEST)
    return measured.withColumns({"base_failed": failed, "kept": ~failed & within})
