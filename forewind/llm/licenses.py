"""License scan: ordered rules on the word sequence of each text.

Rules know a license by its full name, by its short forms such as GPLv2, and by
the opening words of its own text.

A rule is a pattern over lower-case words with one space between them, a label,
a rank and sets of keywords. Every match of the pattern has a keyword of each set,
so only texts that have one of each meet the pattern.
Detections that lie inside a higher-ranked one are dropped. The table below is
expanded by the phrasings in which licenses are cited into several hundred
rules.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Phrases that always count, wherever their words stand in a row.
BASE_PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}

# What may stand between a GNU license's name and its version.
_GNU_VERSION = "(?: as published by the free software foundation)?(?: either)?(?: version| ?v)? ?"

# label, keywords of which every form of the name has one, the license's name as a pattern over words, its SPDX words
LICENSES = [
    ("mit", "mit|expat", "(?:mit|expat)", "mit"),
    ("apache-1", "apache", "apache(?: software)? licen[sc]e(?: version)? 1(?: [01])?", "apache 1 [01]"),
    ("apache-2", "apache", "apache(?: software)?(?: licen[sc]e)?(?: version| ?v)? ?2(?: 0)?", "apache 2 0"),
    ("gpl-1", "general", f"(?:gnu )?general public licen[sc]e{_GNU_VERSION}1(?: 0)?", "gpl 1 0"),
    ("gpl-2", "general", f"(?:gnu )?general public licen[sc]e{_GNU_VERSION}2(?: 0)?", "gpl 2 0"),
    ("gpl-3", "general", f"(?:gnu )?general public licen[sc]e{_GNU_VERSION}3(?: 0)?", "gpl 3 0"),
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: version| ?v)? ?2(?: 0)?", "gplv2"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: version| ?v)? ?3(?: 0)?", "gplv3"),
    ("lgpl-2", "lesser|library", f"(?:gnu )?(?:lesser|library) general public licen[sc]e{_GNU_VERSION}2(?: [01])?", "lgpl 2 [01]"),
    ("lgpl-3", "lesser", f"(?:gnu )?lesser general public licen[sc]e{_GNU_VERSION}3(?: 0)?", "lgpl 3 0"),
    ("agpl-3", "affero", f"(?:gnu )?affero general public licen[sc]e{_GNU_VERSION}3(?: 0)?", "agpl 3 0"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[sc]e", "gfdl 1 [123]"),
    ("bsd-2", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd", "bsd 2 clause"),
    ("bsd-3", "bsd", "(?:new|revised|modified|3 clause|three clause) bsd", "bsd 3 clause"),
    ("bsd-4", "bsd", "(?:original|4 clause|four clause) bsd", "bsd 4 clause"),
    ("0bsd", "bsd", "(?:zero clause|0 clause) bsd", "0bsd"),
    ("isc", "isc", "isc", "isc"),
    ("mpl-1", "mozilla", "mozilla public licen[sc]e(?: version| ?v)? ?1(?: [01])?", "mpl 1 [01]"),
    ("mpl-2", "mozilla", "mozilla public licen[sc]e(?: version| ?v)? ?2(?: 0)?", "mpl 2 0"),
    ("epl-1", "eclipse", "eclipse public licen[sc]e(?: version| ?v)? ?1(?: 0)?", "epl 1 0"),
    ("epl-2", "eclipse", "eclipse public licen[sc]e(?: version| ?v)? ?2(?: 0)?", "epl 2 0"),
    ("cddl", "cddl|common development", "(?:common development and distribution licen[sc]e|cddl)(?: [0-9](?: [0-9])?)?", "cddl 1 [01]"),
    ("eupl", "european", "european union public licen[sc]e", "eupl 1 [012]"),
    ("artistic-2", "artistic", "artistic licen[sc]e 2(?: 0)?", "artistic 2 0"),
    ("artistic-1", "artistic", "artistic licen[sc]e 1(?: 0)?", "artistic 1 0"),
    ("zlib", "zlib", "zlib(?: libpng)?", "zlib"),
    ("bsl-1", "boost", "boost software licen[sc]e(?: version)?(?: 1 0)?", "bsl 1 0"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("python-2", "python", "python software foundation licen[sc]e(?: version 2)?", "psf 2 0"),
    ("php-3", "php", "php licen[sc]e(?: version 3(?: 0[01])?)?", "php 3 0[01]?"),
    ("postgresql", "postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl", "openssl"),
    ("ofl-1", "sil", "sil open font licen[sc]e(?: version)?(?: 1(?: [01])?)?", "ofl 1 [01]"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", "ms rl"),
    ("cpl-1", "common", "common public licen[sc]e(?: version)?(?: 1 0)?", "cpl 1 0"),
    ("upl-1", "universal", "universal permissive licen[sc]e", "upl 1 0"),
    ("ncsa", "ncsa", "university of illinois ncsa open source", "ncsa"),
    ("odbl", "database", "open(?: data commons)? database licen[sc]e", "odbl 1 0"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc-by", "cc", "cc by(?! (?:nc|sa|nd))(?: [1-4] [05])?", "cc by [1-4] [05]"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?", "cc by sa [1-4] [05]"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?", "cc by nd [1-4] [05]"),
    ("cc-by-nc", "cc", "cc by nc(?! (?:sa|nd))(?: [1-4] [05])?", "cc by nc [1-4] [05]"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?", "cc by nc sa [1-4] [05]"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?", "cc by nc nd [1-4] [05]"),
    ("cc-by", "creative", "creative commons attribution(?! (?:non|share|no))", "creative commons by"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike", "creative commons by sa"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?! (?:share|no))", "creative commons by nc"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike", "creative commons by nc sa"),
    # Short forms.
    ("lgpl-2", "lgpl", "(?:gnu )?lgpl(?: version| ?v)? ?2(?: [01])?", "lgplv2"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl(?: version| ?v)? ?3(?: 0)?", "lgplv3"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: version| ?v)? ?3(?: 0)?", "agplv3"),
    ("bsd-2", "bsd", "bsd 2(?: clause)?", "bsd 2"),
    ("bsd-3", "bsd", "bsd 3(?: clause)?", "bsd 3"),
    ("bsd-4", "bsd", "bsd 4(?: clause)?", "bsd 4"),
    ("mpl-1", "mpl", "mpl(?: version| ?v)? ?1(?: [01])?", "mplv1"),
    ("mpl-2", "mpl", "mpl(?: version| ?v)? ?2(?: 0)?", "mplv2"),
    ("epl-1", "epl", "epl(?: version| ?v)? ?1(?: 0)?", "eplv1"),
    ("epl-2", "epl", "epl(?: version| ?v)? ?2(?: 0)?", "eplv2"),
    # Names without a version; a longer match with one covers them.
    ("gpl", "gpl|general", "(?:gnu )?(?:gpl|general public licen[sc]e)", "gpl"),
    ("lgpl", "lgpl|lesser|library", "(?:gnu )?(?:lgpl|lesser general public licen[sc]e|library general public licen[sc]e)", "lgpl"),
    ("agpl", "agpl|affero", "(?:gnu )?(?:agpl|affero general public licen[sc]e)", "agpl"),
    ("bsd", "bsd", "bsd(?: style)?", "bsd"),
    ("mpl", "mozilla", "mozilla public licen[sc]e", "mpl"),
    ("epl", "eclipse", "eclipse public licen[sc]e", "epl"),
    ("apache", "apache", "apache(?: software)? licen[sc]e", "apache"),
    ("public-domain", "domain", "(?:the )?public domain", "public domain"),
    ("proprietary", "rights", "all rights reserved", "licenseref proprietary"),
]

# Words of license texts: label, keyword and pattern. The clauses that follow tell the BSD texts apart.
_BSD_TEXT = "redistribution and use in source and binary forms with or without modification are permitted"
LICENSE_TEXTS = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsl-1", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "permission", "permission to use copy modify and(?: or)? distribute this software for any purpose"),
    ("0bsd", "permission", "permission to use copy modify and(?: or)? distribute this software for any purpose"
                           " with or without fee is hereby granted the software is provided"),
    ("bsd", "redistribution", _BSD_TEXT),
    ("bsd-2", "redistribution", _BSD_TEXT + "(?:(?! neither the name| all advertising materials) [^ ]+){1,150}? this software is provided by"),
    ("bsd-3", "redistribution", _BSD_TEXT + "(?:(?! this software is provided by| all advertising materials) [^ ]+){1,200}? neither the name"),
    ("bsd-4", "redistribution", _BSD_TEXT + "(?:(?! this software is provided by) [^ ]+){1,200}? all advertising materials"),
    ("zlib", "this software", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "this is free", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "everyone", "everyone is permitted to copy and distribute verbatim or modified copies of this license document"),
]

# How a license is cited: rank, confidence, keywords and pattern around its name.
CITATIONS = [
    (1, 1.00, "spdx", r"spdx licen[sc]e identifier {spdx}(?: or later| only)?"),
    (2, 0.95, "licen", r"(?:is |are |was )?(?:dual )?licen[sc]ed under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[sc]e)?"),
    (2, 0.95, "released under|distributed under|published under|available under|redistributed under",
     r"(?:released|distributed|published|available|redistributed) under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[sc]e)?"),
    (3, 0.90, "terms of|conditions of|provisions of", r"(?:terms|conditions|provisions) of (?:the )?{name}(?: licen[sc]e)?"),
    (3, 0.85, "licen", r"licen[sc]e {name}"),
    (4, 0.80, "licen", r"under (?:the )?{name} licen[sc]e"),
    (5, 0.60, "licen", r"(?:the )?{name} licen[sc]e"),
]
# Names that are plain on their own, without a word such as "license" beside them.
PLAIN = re.compile("licen|cc0|^cc |wtfpl|unlicense|gpl|^mpl|^bsd [234]|commons|rights reserved")
BASE_CONFIDENCE = 0.7

_WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]")
_TO_WORDS = bytes((c + 32 if 65 <= c <= 90 else c) if _WORD.match(bytes([c + 32 if 65 <= c <= 90 else c])) else 32
                  for c in range(256))


class Rule(NamedTuple):
    rank: int
    confidence: float
    label: str
    keywords: tuple[tuple[bytes, ...], ...]
    pattern: re.Pattern


def _rule(rank: int, confidence: float, label: str, keywords: tuple[str, ...], pattern: str) -> Rule:
    # Keywords start a word.
    sets = tuple(tuple(b" " + k.encode() for k in words.split("|")) for words in keywords)
    return Rule(rank, confidence, label, sets, re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode()))


@cache
def rules() -> list[Rule]:
    """License texts and every license in every phrasing, best rank first."""
    out = [_rule(1, 1.0, label, (keyword,), pattern) for label, keyword, pattern in LICENSE_TEXTS]
    for label, named, name, spdx in LICENSES:
        # An SPDX tag may name the license by other words than its keywords.
        forms = [(r, c, (cited,) if r == 1 else (named, cited), p.format(name=f"(?:{name})", spdx=f"(?:{spdx})"))
                 for r, c, cited, p in CITATIONS]
        if PLAIN.search(name):
            forms.append((6, 0.50, (named,), name))
        out += [_rule(rank, confidence, label, keywords, pattern) for rank, confidence, keywords, pattern in forms]
    return sorted(out, key=lambda r: r.rank)


class Detection(NamedTuple):
    start: int
    end: int
    label: str
    confidence: float


def detect(words: bytes) -> list[Detection]:
    """Detections in a text of single-spaced lower-case words, without those
    that lie inside one of a better rank or a longer one of the same rank."""
    padded = b" " + words
    present: dict[tuple[bytes, ...], bool] = {}
    found = []
    for rule in rules():
        for keywords in rule.keywords:
            if keywords not in present:
                present[keywords] = any(k in padded for k in keywords)
        if all(present[keywords] for keywords in rule.keywords):
            found += [(rule.rank, m.start() - m.end(), m.start(), m.end(), rule) for m in rule.pattern.finditer(words)]
    kept: list[Detection] = []
    # The widest ranges kept so far: none lies in another, so both ends ascend.
    starts: list[int] = []
    ends: list[int] = []
    for _, _, start, end, rule in sorted(found, key=lambda f: f[:4]):
        after = bisect_right(starts, start)
        if after and ends[after - 1] >= end:
            continue
        kept.append(Detection(start, end, rule.label, rule.confidence))
        inside = slice(bisect_left(starts, start), bisect_right(ends, end))
        starts[inside], ends[inside] = [start], [end]
    return sorted(kept)


def base_places(words: bytes) -> list[tuple[int, str]]:
    """(first byte, label) of every place of every base phrase."""
    padded, out = b" " + words + b" ", []
    for phrase, label in BASE_PHRASES.items():
        at = padded.find(b" " + phrase + b" ")
        while at >= 0:
            out.append((at, label))
            at = padded.find(b" " + phrase + b" ", at + 1)
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
    kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.list_(
        pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("confidence", pa.float64())]))]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()), strict=True):
            split = (text.as_py() or b"").translate(_TO_WORDS).split()
            words = b" ".join(split)
            base = base_places(words)
            found = detect(words)
            spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32) if base or found else np.zeros(0, np.int64)
            starts = np.searchsorted(spaces, [at for at, _ in base]).tolist()
            labels = {label for _, label in base}
            rows.append((doc_id, len(split), len(base), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(labels)), ",".join(sorted(labels | {d.label for d in found})),
                         max([BASE_CONFIDENCE] * bool(base) + [d.confidence for d in found], default=0.0),
                         [{"label": d.label, "first_word": first, "end_word": last + 1, "confidence": d.confidence}
                          for d, first, last in zip(found, np.searchsorted(spaces, [d.start for d in found]).tolist(),
                                                    np.searchsorted(spaces, [d.end for d in found]).tolist(), strict=True)]))
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words; n_base, first_word, last_word and
    base_labels for the places of the base phrases; labels with those of the
    rules too (distinct, sorted, comma-joined); score, the best confidence; and
    the detections with their word ranges.

    A text without a license has empty labels and score 0; null texts count as
    empty. Other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
               "labels string, score double, "
               "detections array<struct<label: string, first_word: long, end_word: long, confidence: double>>")
