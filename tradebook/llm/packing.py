"""Packing tokenized documents into training sequences of several lengths.

Context sizes are powers of two. A document fills whole windows of the largest size first; what
is left goes to the smallest size that holds it, and the gap it leaves there is filled with the
longest shorter pieces that fit. Only when none fits is a document cut. The last, incomplete
sequence of a block is dealt to powers of two, so no sequence needs padding. Sequences are then
dealt to step groups of nearly equal token counts.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradebook.llm.common import text_slices

WINDOW = 2048
SMALLEST = 256
STEP_TOKENS = 16 * WINDOW
END_ID = 1
#: Documents tokenized and packed together by one task, in bytes of text.
BLOCK_BYTES = 16 << 20
#: Tokens of distinct words are remembered up to this many words in a Python worker.
KNOWN_WORDS = 2 << 20
#: Closing marks that are split off a word that ends in a letter or digit before them.
MARKS = ".,;:!?%*$#&"
#: A control character between words encoded together; it forms a token of its own.
BREAK = "\x01"


class WordTokens:
    """Token ids of distinct words, each encoded once.

    The tokenizer must end tokens at white space and drop it, and must start a new token where
    punctuation follows a letter or digit; closing marks are then looked up apart from their word,
    unless its last letter is normalized into a letter and a sign.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.break_id, = self._encode(BREAK)
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.table, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: pa.Array) -> None:
        odd = pc.match_substring(words, BREAK)
        plain, tables, sizes = words.filter(pc.invert(odd)), [self.table], [self.sizes]
        for first in range(0, len(plain), 4096):
            group = plain.slice(first, 4096).to_pylist()
            ids = np.array(self._encode(f" {BREAK} ".join([*group, ""])), np.uint32)
            breaks = np.flatnonzero(ids == self.break_id)
            sizes.append(np.diff(breaks, prepend=-1) - 1)
            tables.append(np.delete(ids, breaks))
        rest = [self._encode(word) for word in words.filter(odd).to_pylist()]
        self.words = pa.concat_arrays([self.words, plain, words.filter(odd)])
        self.sizes = np.concatenate([*sizes, np.array([len(ids) for ids in rest], np.int64)])
        self.table = np.concatenate([*tables, *(np.array(ids, np.uint32) for ids in rest)])

    def _find(self, words: pa.Array) -> np.ndarray:
        """Each word's place among the known ones, learning those that are new."""
        at = pc.index_in(words, value_set=self.words)
        if at.null_count and len(self.words) + at.null_count > KNOWN_WORDS:
            self._forget()
            at = pc.index_in(words, value_set=self.words)
        if at.null_count:
            self._learn(pc.unique(words.filter(pc.is_null(at))))
            at = pc.index_in(words, value_set=self.words)
        return at.to_numpy()

    def _joins_marks(self, letters: pa.Array) -> pa.Array:
        """Whether a last letter is normalized into one with a sign behind it.

        Such a sign and the mark after it may form one token.
        """
        coded = letters.dictionary_encode()
        normalizer = self.tokenizer.normalizer
        joins = [bool(normalizer and letter) and not normalizer.normalize_str(letter)[-1:].isalnum()
                 for letter in coded.dictionary.to_pylist()]
        return pa.array(joins, pa.bool_()).take(coded.indices)

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each."""
        stems = pc.ascii_rtrim(words, MARKS)
        whole = pc.or_(pc.invert(pc.match_substring_regex(stems, r"[\p{L}\p{N}]$")),
                       self._joins_marks(pc.utf8_slice_codeunits(stems, -1)))
        stems = pc.if_else(whole, words, stems)
        marks = pc.replace_substring_regex(pc.if_else(whole, "", words), r"^.*[\p{L}\p{N}]", "")
        at = self._find(pa.concat_arrays([stems, marks])).reshape(2, -1).T.ravel()
        ids, sizes = _gather(self.table, np.cumsum(self.sizes) - self.sizes, self.sizes, at)
        return ids, sizes[::2] + sizes[1::2]


def _gather(table: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, at: np.ndarray):
    """Concatenate the table's slices of the given items; also their sizes."""
    sizes = sizes[at]
    starts = np.cumsum(sizes) - sizes
    return table[np.arange(sizes.sum()) + np.repeat(firsts[at] - starts, sizes)], sizes


word_tokens = lru_cache(maxsize=2)(WordTokens)


def encode(texts: pa.Array, tokenizer_path: str, end_id: int = END_ID):
    """Token ids of all texts in one array, an end id after each, and the texts' bounds in it."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    table, sizes = word_tokens(tokenizer_path).lookup(words.dictionary)
    ids, lengths = _gather(table, np.cumsum(sizes) - sizes, sizes, words.indices.to_numpy())
    ends = np.concatenate([[0], np.cumsum(lengths)])
    text_ends = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
    return np.insert(ids, text_ends[1:], end_id), text_ends + np.arange(len(text_ends))


def pack(lengths: list[int], window: int = WINDOW, smallest: int = SMALLEST) -> list[list[tuple]]:
    """Cut documents of the given lengths into sequences: lists of (document, start, length)."""
    sequences, waiting = [], []
    for doc, length in enumerate(lengths):
        full = length - length % window
        sequences += [[(doc, start, window)] for start in range(0, full, window)]
        if length > full:
            waiting.append((length - full, doc, full))
    waiting.sort()
    while waiting:
        length, doc, start = waiting.pop()
        size = max(smallest, 1 << (length - 1).bit_length())
        sequence, gap = [(doc, start, length)], size - length
        while gap and waiting:
            fits = bisect_right(waiting, (gap, len(lengths), 0))
            length, doc, start = waiting.pop(max(fits - 1, 0))
            if length > gap:
                insort(waiting, (length - gap, doc, start + gap))
                length = gap
            sequence.append((doc, start, length))
            gap -= length
        sequences += [sequence] if not gap else _powers(sequence)
    return sequences


def _powers(pieces: list[tuple]) -> list[list[tuple]]:
    """Deal the pieces, in order, to sequences whose lengths are falling powers of two."""
    total, result = sum(length for _, _, length in pieces), []
    pieces = pieces[::-1]
    while total:
        gap = 1 << (total.bit_length() - 1)
        total -= gap
        result.append([])
        while gap:
            doc, start, length = pieces.pop()
            taken = min(gap, length)
            result[-1].append((doc, start, taken))
            if taken < length:
                pieces.append((doc, start + taken, length - taken))
            gap -= taken
    return result


def step_groups(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Deal sequences to groups of about `step_tokens`, each to the emptiest, longest first."""
    groups = [(0, group) for group in range(max(1, round(sum(sizes) / step_tokens)))]
    result = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        total, group = groups[0]
        result[i] = group
        heapq.heapreplace(groups, (total + sizes[i], group))
    return result


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW,
                   smallest: int = SMALLEST, step_tokens: int = STEP_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Pack all documents into token sequences; one row per piece of a document.

    Columns: doc_id, start and length of the piece among its document's tokens, doc_tokens,
    sequence_id, offset in the sequence, context (the sequence's length, a power of two),
    step_group, and ids (little-endian unsigned 32-bit). Pieces of a sequence follow each other
    without gaps. A null or empty text is one end id. Repeated rows and null ids are packed like
    any others; an empty table gives an empty result. Each task packs the rows it reads, block by
    block, so nothing is shuffled. The tokenizer file must be readable on every executor.
    """
    id_type = docs.schema["doc_id"]
    schema = T.StructType([id_type]).add("start", "long").add("length", "long").add(
        "doc_tokens", "long").add("sequence_id", "long").add("offset", "long").add(
        "context", "long").add("step_group", "long").add("ids", "binary")

    def run(batches):
        sequence_id = group_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for block in text_slices(batch, 1, BLOCK_BYTES):
                ids, bounds = encode(block.column(1).fill_null(""), tokenizer_path, end_id)
                sizes = np.diff(bounds).tolist()
                sequences = pack(sizes, window, smallest)
                contexts = [sum(piece[2] for piece in pieces) for pieces in sequences]
                groups = step_groups(contexts, step_tokens)
                rows = []
                for pieces, context, group in zip(sequences, contexts, groups):
                    offset = 0
                    for doc, start, length in pieces:
                        first = bounds[doc] + start
                        rows.append((doc, start, length, sizes[doc], sequence_id, offset, context,
                                     group_id + group, ids[first:first + length].tobytes()))
                        offset += length
                    sequence_id += 1
                group_id += max(groups) + 1
                docs_at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [block.column(0).take(pa.array(docs_at)), *map(pa.array, columns)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
