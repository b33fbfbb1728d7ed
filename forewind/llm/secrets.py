"""Secret scan: fixed patterns, and assignments read as name and literal.

Text is lexed for assignments as source code and configuration files write them
(``name = "value"``, ``"name": "value"``, ``NAME=value``, ``name: value``).
Names that were given a constant earlier stand for it later, also in sums of
strings. A literal is reported when its target's name suggests a secret and the
literal looks like one.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "literal"]

# What words in a target's name say about its value.
NAME_WEIGHTS = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3, "token": 3, "credential": 3,
    "credentials": 3, "apikey": 3, "key": 2, "private": 2, "auth": 2, "bearer": 2, "signature": 1, "salt": 2,
    "access": 1, "api": 1, "client": 1, "session": 1, "cookie": 1, "login": 1, "dsn": 1,
    "public": -3, "example": -2, "placeholder": -3, "name": -2, "length": -3, "count": -3, "max": -3, "url": -1,
    "type": -2, "path": -2, "file": -1, "label": -2, "id": -1,
}
LEAST_SCORE = 4.0
LEAST_LITERAL = 8
# Longer values, which only names added to themselves can have, keep the shares of
# their characters and not the exact counts.
MOST_CHARACTERS = 1 << 40

_TARGET = re.compile(r"""(?<![\w.$-])["']?([A-Za-z_$][\w$]*+(?:[.-][\w$]+)*+)["']?[ \t]*(?::=|=>|=(?!=)|:(?!//))[ \t]*""", re.A)
_TERM = re.compile(r"""(?:[rbuf]{0,2})(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"'`,;(){}\[\]<>|+]+))""", re.A)
_PLUS = re.compile(r"[ \t]*\+[ \t]*")
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")


class Value(NamedTuple):
    """What a name was given: a literal with its place, or a sum of earlier values.
    ``counts`` has its characters. Values point to their parts instead of copying
    them, so a name that is added to itself over and over stays small."""

    counts: Counter
    parts: tuple[Value, ...] = ()
    start: int = 0
    end: int = 0


def _sum(parts: list[Value]) -> Value:
    if len(parts) == 1:
        return parts[0]
    counts = Counter()
    for part in parts:
        counts.update(part.counts)
    if counts.total() > MOST_CHARACTERS:
        counts = Counter({c: max(1, n >> 20) for c, n in counts.items()})
    return Value(counts, tuple(parts))


def _assignments(text: str) -> Iterator[tuple[str, Value]]:
    """(target name, its value), names resolved."""
    known: dict[str, Value] = {}
    at = 0
    while target := _TARGET.search(text, at):
        at = target.end()
        parts: list[Value] = []
        while term := _TERM.match(text, at):
            at = term.end()
            group = next(g for g in (1, 2, 3) if term[g] is not None)
            if group == 3 and term[3] in known:
                parts.append(known[term[3]])
            else:
                parts.append(Value(Counter(term[group]), (), term.start(group), term.end(group)))
            plus = _PLUS.match(text, at)
            if not plus:
                break
            at = plus.end()
        if parts:
            known[target[1]] = _sum(parts)
            yield target[1], known[target[1]]


def score(name: str, value: Counter) -> float:
    """How much an assignment looks like a secret: its name's words, and how
    random and mixed the characters of its value are."""
    size = value.total()
    if size < LEAST_LITERAL or " " in value:
        return 0.0
    by_name = sum(NAME_WEIGHTS.get(w.lower(), 0) for w in set(_NAME_WORDS.findall(name)))
    if by_name < 2:
        return 0.0
    characters = "".join(value)
    classes = sum(bool(re.search(c, characters)) for c in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w]"))
    entropy = -sum(n / size * math.log2(n / size) for n in value.values())
    return by_name + (entropy - 3.0) + 0.5 * (classes - 1)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, in order."""
    out = []
    if ":" in text or "=" in text:
        out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_LITERAL]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(out + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def lexed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of literals given to sensitive names."""
    if "=" not in text and ":" not in text:
        return []
    waiting = [value for name, value in _assignments(text) if score(name, value.counts) >= LEAST_SCORE]
    seen, found = {}, set()
    while waiting:
        value = waiting.pop()
        if id(value) not in seen:
            seen[id(value)] = value
            waiting += value.parts
            if value.end > value.start:
                found.add((value.start, 3, value.end))
    return sorted(found)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2
    for batch in batches:
        rows = []
        for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            text = value.as_py() or ""
            base = base_spans(text)
            n = Counter(kind for _, kind, _ in base)
            rows.append((doc_id, n[0], n[1], n[2], hashlib.sha256(_written(base).encode()).hexdigest(),
                         _written(sorted(base + lexed_spans(text)))))
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id; n_assign, n_access and n_hex, how many spans
    the fixed patterns have; base_sha256, a digest of those spans; and spans, all
    of them with the lexed literals, as ``kind:start:end`` in code points.

    A text without secrets has no spans; null texts count as empty. Other
    columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
