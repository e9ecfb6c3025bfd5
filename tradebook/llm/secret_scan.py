"""Finding credentials in texts with a trigram index.

Each rule is a regular expression. Its parse tree gives a Boolean query over trigrams that every
match must contain. For each block of documents an inverted index lists the documents of every
trigram that some query asks for; intersecting and joining these lists leaves the few documents
on which the expression itself has to run. A rule without mandatory trigrams runs on every text.
The index folds ASCII case, which only adds candidates.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradebook.llm.common import map_texts


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Published key formats of common services, and private key blocks.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + FORMAT_RULES

#: Strings a part of an expression may stand for are listed up to this many.
MAX_STRINGS = 64
BLOCK_BYTES = 8 << 20
EVERY = ("and", ())


def _trigrams(strings: set[bytes]) -> tuple:
    """The query that holds for any text containing one of the strings."""
    if any(len(s) < 3 for s in strings):
        return EVERY
    return ("or", tuple(("and", tuple(sorted({s[i:i + 3] for i in range(len(s) - 2)})))
                        for s in sorted(strings)))


def _strings(op, value) -> set[bytes] | None:
    """All strings that one element can match, if they are few."""
    if op is ops.LITERAL:
        return {chr(value).encode().lower()}
    if op is ops.AT:
        return {b""}
    if op is ops.IN and all(o is ops.LITERAL for o, _ in value):
        return {chr(v).encode().lower() for _, v in value}
    if op is ops.SUBPATTERN:
        return _sequence_strings(value[-1])
    if op is ops.BRANCH:
        parts = [_sequence_strings(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if op is ops.MAX_REPEAT and value[1] <= 4:
        once = _sequence_strings(value[2])
        if once is not None and len(once) ** value[1] <= MAX_STRINGS:
            return {b"".join(parts) for n in range(value[0], value[1] + 1)
                    for parts in product(once, repeat=n)}
    return None


def _sequence_strings(items) -> set[bytes] | None:
    strings = {b""}
    for op, value in items:
        part = _strings(op, value)
        if part is None or len(part) * len(strings) > MAX_STRINGS:
            return None
        strings = {a + b for a in strings for b in part}
    return strings


def _query(items) -> tuple:
    needs, strings = [], {b""}
    for op, value in items:
        part = _strings(op, value)
        if part is not None and len(part) * len(strings) <= MAX_STRINGS:
            strings = {a + b for a in strings for b in part}
            continue
        needs.append(_trigrams(strings))
        strings = part if part is not None else {b""}
        if part is None and op is ops.SUBPATTERN:
            needs.append(_query(value[-1]))
        elif part is None and op is ops.BRANCH:
            needs.append(("or", tuple(_query(branch) for branch in value[1])))
        elif part is None and op is ops.MAX_REPEAT and value[0] > 0:
            needs.append(_query(value[2]))
    needs.append(_trigrams(strings))
    return ("and", tuple(need for need in needs if need != EVERY))


def trigram_query(pattern: str) -> tuple:
    """A tree of ("and" | "or", parts) over lower-case trigrams; EVERY if none is mandatory."""
    return _query(_parser.parse(pattern))


def _wanted(query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(*map(_wanted, query[1]))


class TrigramIndex:
    """Posting lists of the wanted trigrams over one block of texts."""

    def __init__(self, texts: list[bytes], codes: np.ndarray, is_wanted: np.ndarray):
        self.everyone = np.arange(len(texts))
        data = np.frombuffer(b"\0\0".join(texts).lower() + b"\0\0", np.uint8).astype(np.uint32)
        starts = np.cumsum([0] + [len(text) + 2 for text in texts[:-1]])
        grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        at = np.flatnonzero(is_wanted[grams])
        owner = np.searchsorted(starts, at, "right") - 1
        found = grams[at]
        self.postings = {int(code): np.unique(owner[found == code]) for code in codes}

    def search(self, query) -> np.ndarray:
        if isinstance(query, bytes):
            return self.postings[int.from_bytes(query, "big")]
        result = None
        for part in query[1]:
            hits = self.search(part)
            if result is None:
                result = hits
            elif query[0] == "and":
                result = np.intersect1d(result, hits, assume_unique=True)
            else:
                result = np.union1d(result, hits)
        return self.everyone if result is None else result


@lru_cache(maxsize=4)
def _prepared(rules: tuple[Rule, ...]):
    plans = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
    codes = np.array(sorted(int.from_bytes(gram, "big") for gram in
                            set().union(*(_wanted(query) for _, _, query in plans))), np.int64)
    is_wanted = np.zeros(1 << 24, bool)
    is_wanted[codes] = True
    return plans, codes, is_wanted


def _blocks(texts: list[str]):
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    yield block


def find_spans(texts: list[str], rules: tuple[Rule, ...] = RULES) -> list[list[dict]]:
    """Spans of every text, by start and then by the order of the rules."""
    plans, codes, is_wanted = _prepared(rules)
    result = []
    for block in _blocks(texts):
        index = TrigramIndex([text.encode() for text in block], codes, is_wanted)
        spans = [[] for _ in block]
        for order, (rule, regex, query) in enumerate(plans):
            for i in index.search(query):
                spans[i] += [(m.start(), order, m.end()) for m in regex.finditer(block[i])
                             if len(m[rule.group]) >= rule.least]
        result += [[{"kind": rules[order].kind, "start": start, "end": end}
                    for start, order, end in sorted(found)] for found in spans]
    return result


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All credentials in every whole text: doc_id and an array of (kind, start, end).

    Positions count characters from 0, the end is exclusive. Matches of one rule never overlap and
    are taken from the left; matches of different rules may overlap. Null and empty texts have an
    empty array; repeated rows are scanned one by one; an empty table gives an empty result.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return map_texts(docs, lambda texts: [pa.array(find_spans(texts, rules), spans)],
                     "spans array<struct<kind: string, start: bigint, end: bigint>>")
