"""Benchmark texts inside documents, by q-gram filtering and banded alignment.

Texts are compared as lower-case letters and digits with single spaces. A copy
of an item with few edits shares most of its eight-character grams with it (six
for items so short that one edit could spoil all longer ones), on nearby diagonals. Shared grams are counted in overlapping diagonal bands; bands
that reach the count which the edit budget leaves are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewind.llm.words import chunks

GRAM = 8
# For items of 13 to 15 characters, which may have one edit: either side of it has six.
SHORT_GRAM = 6
# Edits allowed in a copy, as a share of the item's length.
EDIT_SHARE = 0.08
# Benchmarks are searched for in blocks of about so many characters.
BLOCK_CHARS = 4_000_000

_PLAIN = np.full(256, 32, np.uint8)
for _c in range(256):
    if _c >= 128 or chr(_c).isalnum():
        _PLAIN[_c] = _c + 32 if 65 <= _c <= 90 else _c

_HASH_BITS = 22
_HASH = np.uint64(0x9E3779B97F4A7C15)


def _plain(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Comparable bytes, where each came from, and where each text starts."""
    low = _PLAIN[data]
    keep = low != 32
    keep[1:] |= low[:-1] != 32
    source = np.flatnonzero(keep)
    return low[source], source, np.searchsorted(source, at)


def _grams(plain: np.ndarray, size: int) -> np.ndarray:
    """Every ``size`` consecutive bytes, eight at most, as one number."""
    n = max(0, len(plain) - size + 1)
    padded = np.concatenate((plain, np.zeros(8 - size, np.uint8)))
    windows = np.ndarray((n,), np.dtype("<u8"), padded.data, 0, (1,)) if n else np.zeros(0, np.uint64)
    return windows & np.uint64((1 << 8 * size) - 1)


def gram_size(length: int) -> int:
    """The gram length at which an item's copies always share a gram with it."""
    return min(GRAM, max(SHORT_GRAM, length // (int(length * EDIT_SHARE) + 1)))


class ItemIndex:
    """The grams of those of a block of benchmark items that ``size`` suits."""

    def __init__(self, items: list[tuple[int, str]], size: int = GRAM):
        self.size = size
        self.ids, self.items = [], []
        grams, of, pos = [], [], []
        for item_id, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            plain = _plain(data, np.array([0, len(data)]))[0]
            plain = np.frombuffer(plain.tobytes().strip(), np.uint8)
            if len(plain) >= GRAM and (gram_size(len(plain)) == GRAM) == (size == GRAM):
                g = _grams(plain, size)
                grams.append(g)
                of.append(np.full(len(g), len(self.ids)))
                pos.append(np.arange(len(g)))
                self.ids.append(item_id)
                self.items.append(plain)
        grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.of = np.concatenate(of)[order] if of else order
        self.pos = np.concatenate(pos)[order] if pos else order
        self.seen = np.zeros(1 << _HASH_BITS, bool)
        self.seen[(self.grams * _HASH) >> np.uint64(64 - _HASH_BITS)] = True
        self.length = np.array([len(i) for i in self.items], np.int64)
        self.budget = (self.length * EDIT_SHARE).astype(np.int64)
        # An edit destroys at most ``size`` of the item's grams.
        self.least = np.maximum(1, self.length - size + 1 - self.budget * size)

    def bands(self, plain: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Rows (text, item, first diagonal) of bands with enough shared grams."""
        g = _grams(plain, self.size)
        at = np.flatnonzero(self.seen[(g * _HASH) >> np.uint64(64 - _HASH_BITS)])
        low, high = np.searchsorted(self.grams, g[at], "left"), np.searchsorted(self.grams, g[at], "right")
        text = np.searchsorted(begin, at, "right") - 1
        times = np.where(at + self.size <= begin[text + 1], high - low, 0)
        if not times.sum():
            return np.zeros((0, 3), np.int64)
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
        item, text, at = self.of[entry], np.repeat(text, times), np.repeat(at, times)
        diagonal = at - self.pos[entry] + len(plain)
        step = self.budget[item] + 1
        band = diagonal // step
        # A band covers two steps, so each gram counts in the band it opens and in the one before.
        key = (text * len(self.ids) + item) * (2 * len(plain) + 2)
        found, counts = np.unique(np.concatenate((key + band, key + band - 1)), return_counts=True)
        item = found // (2 * len(plain) + 2) % len(self.ids)
        found, item = found[counts >= self.least[item]], item[counts >= self.least[item]]
        return np.stack([found // (2 * len(plain) + 2) // len(self.ids), item,
                         found % (2 * len(plain) + 2) * (self.budget[item] + 1) - len(plain)], axis=1)


def align(item: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int]:
    """(edits, end) of the best copy of ``item`` in ``text`` that stays on the
    ``width`` diagonals from ``first`` on."""
    padded = np.zeros(len(item) + width, np.uint8)
    low, high = max(0, first), min(len(text), first + len(padded))
    if high > low:
        padded[low - first:high - first] = text[low:high]
    step = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, c in enumerate(item):
        new = row + (padded[i:i + width] != c)
        np.minimum(new[:-1], row[1:] + 1, out=new[:-1])
        row = np.minimum.accumulate(new - step) + step
    best = int(np.argmin(row))
    return int(row[best]), first + len(item) + best


def find_copies(texts: pa.Array, index: ItemIndex) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item_id, start byte, end byte, edits) of the best copy of each item in each text."""
    for rows, data, at in chunks(texts):
        plain, source, begin = _plain(data, at)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, diagonal in index.bands(plain, begin).tolist():
            budget, body = int(index.budget[item]), plain[begin[text]:begin[text + 1]]
            edits, end = align(index.items[item], body, diagonal - int(begin[text]) - budget, 4 * budget + 3)
            if edits <= budget:
                best[text, item] = min(best.get((text, item), (edits, end)), (edits, end))
        for (text, item), (edits, end) in best.items():
            last = min(int(begin[text]) + end, int(begin[text + 1])) - 1
            start = max(int(begin[text]), last + 1 - int(index.length[item]))
            yield rows.start + text, index.ids[item], int(source[start] - at[text]), int(source[last] - at[text]) + 1, edits


def find_benchmark_copies(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it holds a copy of: doc_id,
    item_id, start and end byte of the best copy, edits, and similarity.

    ``benchmark`` has item_id and text and is a stated query set that each task
    holds a block of. Copies have at most 8 % of the item's length in edits.
    Case, punctuation and white space don't count. Null texts and items under
    eight characters match nothing; other columns are ignored.
    """
    return _copies(documents, _item_blocks(benchmark))


def _item_blocks(benchmark: DataFrame) -> list[list[tuple[int, str]]]:
    blocks: list[list[tuple[int, str]]] = [[]]
    size = 0
    for item in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        if size > BLOCK_CHARS:
            blocks.append([])
            size = 0
        blocks[-1].append((item.item_id, item.text))
        size += len(item.text)
    return blocks


def _indexes(block: list[tuple[int, str]]) -> list[ItemIndex]:
    return [index for size in (GRAM, SHORT_GRAM) if (index := ItemIndex(block, size)).ids]


def _copies(documents: DataFrame, blocks: list[list[tuple[int, str]]]) -> DataFrame:
    docs = documents.select("doc_id", "text")

    def search(block: list[tuple[int, str]]):
        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = _indexes(block)
            for batch in batches:
                ids = batch["doc_id"].to_pylist()
                rows = []
                for index in indexes:
                    length = dict(zip(index.ids, index.length.tolist(), strict=True))
                    rows += [(ids[r], i, s, e, n, 1 - n / length[i]) for r, i, s, e, n in find_copies(batch["text"], index)]
                columns = zip(*rows, strict=True) if rows else [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.float64() if k == 5 else pa.int64()) for k, c in enumerate(columns)],
                    ["doc_id", "item_id", "start", "end", "edits", "similarity"])
        return searched

    schema = "doc_id long, item_id long, start long, end long, edits long, similarity double"
    out = docs.mapInArrow(search(blocks[0]), schema)
    for block in blocks[1:]:
        out = out.union(docs.mapInArrow(search(block), schema))
    return out


def without_benchmark_copies(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a copy of a benchmark item.

    A benchmark of one block is searched for where documents are read, and no
    text is shuffled. For a larger one, documents are found block by block and
    dropped by their doc_id; those without one stay.
    """
    blocks = _item_blocks(benchmark)
    if len(blocks) == 1:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = _indexes(blocks[0])
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for index in indexes:
                    keep[[row for row, *_ in find_copies(batch["text"], index)]] = False
                yield batch.filter(pa.array(keep))
        return documents.mapInArrow(clean, documents.schema)
    found = _copies(documents, blocks).select(F.col("doc_id").alias("found_in")).distinct()
    return documents.join(found, documents.doc_id == found.found_in, "left_anti")
