"""Hashes of words and word sequences, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit (the splitmix64 finalizer)."""
    values = values + GOLDEN
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in one array, and the texts' bounds in it.

    Words are runs of anything but ASCII white space, taken unchanged; null texts have none.
    """
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.empty(0, "u8")
    # White space at either end of a text leaves an empty word there.
    filled = np.append(distinct != "", True).astype(bool)
    codes = coded.indices.to_numpy()
    real = filled[codes]
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    return hashes[codes][real], np.concatenate([[0], np.cumsum(real)])[bounds]


def windows(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hashes of all runs of `length` consecutive words, by the place of their first word.

    A run of n words is hashed from two overlapping runs of half its length or more, so the cost
    grows with the logarithm of the length.
    """
    hashes, covered = mix(words ^ mix(np.uint64([seed]))), 1
    while covered < length:
        shift = min(covered, length - covered)
        if len(hashes) <= shift:
            return hashes[:0]
        hashes = mix(hashes[:-shift] * np.uint64(3) + mix(hashes[shift:] ^ np.uint64(shift)))
        covered += shift
    return hashes
