"""Token ids of texts by byte-level byte-pair encoding, and texts from token ids.

A corpus has far fewer different words than words. So texts are split into words
(letters with the space before them, numbers, signs, white space), the different
words of each block of texts are sent out, each is encoded where equal words of all
blocks meet, and its ids return to the block, which puts them in the order of its texts.

Ids are kept as little-endian unsigned 32-bit integers, the layout of token files.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# How texts are split into words; the vocabularies are made for this pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts of about this many characters are split and put together at once.
BLOCK_CHARS = 1 << 23
BLOCK_TEXTS = 1 << 17
# Each block's words are dealt to so many parts.
PARTS = 64
EXPLODED = pa.schema([("part", pa.int32()), ("block", pa.int64()), *((name, pa.binary()) for name in (
    "words", "sizes", "texts", "parts", "sequence"))])
ENCODED = ["part", "block", "ids", "sizes", "texts", "parts", "sequence"]
# Words whose ids a task remembers; it starts afresh beyond them.
KNOWN_WORDS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte string of each token and its id: lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Numbers(dict):
    """Numbers new keys 0, 1, ... as they are looked up."""

    def __missing__(self, key):
        self[key] = len(self)
        return self[key]


@cache
def newer_letters() -> re.Pattern:
    """Letters and digits that the splitting library knows but Python's own, older
    tables don't. The encoding library may class them as signs."""
    known = regex.compile(r"[\p{L}\p{N}]")
    new = [c for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn" and known.match(chr(c))]
    starts = [c for k, c in enumerate(new) if not k or new[k - 1] != c - 1]
    stops = [c for k, c in enumerate(new) if k + 1 == len(new) or new[k + 1] != c + 1]
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, stops)) + "]" if new else "(?!)")


def packed(**columns) -> bytes:
    """Columns of equal length as one compressed byte string."""
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def packed_numbers(numbers) -> bytes:
    """Numbers under 2**32 as one column for each of their four bytes: the higher ones
    are mostly zero and take no room once packed."""
    return packed(**dict(zip("abcd", np.ascontiguousarray(np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T))))


def unpacked_numbers(data: bytes | None) -> np.ndarray:
    if not data:
        return np.zeros(0, "<u4")
    return np.stack([column.to_numpy() for column in unpacked(data).columns], axis=1).view("<u4").ravel()


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts in blocks of bounded size; a longer text is its own block."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            if texts and (size + len(text) > BLOCK_CHARS or len(texts) == BLOCK_TEXTS):
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
    if texts:
        yield ids, texts


def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's different words, dealt by a checksum of the word: equal words of
    all blocks get the same ``part``. One row per block also tells its texts, how many
    words each holds and which, by numbers that are smallest for the most frequent.

    A text with letters that the libraries may class differently counts as one
    word, which the encoder splits by itself."""
    split, newer = regex.compile(SPLIT).findall, newer_letters()
    task = TaskContext.get().partitionId()
    for number, (ids, texts) in enumerate(text_blocks(batches)):
        words = Numbers()
        found = []
        for text in texts:
            pieces = [text] if not text.isascii() and newer.search(text) else split(text)
            found.append(np.fromiter(map(words.__getitem__, pieces), np.int32, len(pieces)))
        sequence = np.concatenate(found)
        often = np.argsort(-np.bincount(sequence, minlength=len(words)), kind="stable")
        rank = np.empty(len(words), np.int32)
        rank[often] = np.arange(len(words), dtype=np.int32)
        part = np.fromiter((crc32(w.encode()) % PARTS for w in words), np.uint8, len(words))[often]
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(PARTS + 1))
        spelled = list(words)
        rows = []
        for k in np.flatnonzero(np.diff(edges)):
            own = [spelled[w] for w in often[order[edges[k]:edges[k + 1]]]]
            rows.append({"part": int(k), "words": packed(spelled=["".join(own)]), "sizes": packed_numbers([len(w) for w in own])})
        rows = rows or [{"part": (task + number) % PARTS}]
        rows[(task + number) % len(rows)] |= {"texts": packed(key=ids, n=[len(f) for f in found]), "parts": packed(part=part),
                                              "sequence": packed_numbers(rank[sequence])}
        yield pa.RecordBatch.from_pylist([row | {"block": (task << 32) + number} for row in rows], EXPLODED)


def encode_words(ranks: dict[bytes, int]):
    """Replace words by their token ids, encoding each different one once."""
    def run(batches):
        encoder = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        known = {}
        for batch in batches:
            coded, sizes = [], []
            for words, lengths in zip(batch.column("words").to_pylist(), batch.column("sizes").to_pylist()):
                if len(known) > KNOWN_WORDS:
                    known = {}
                found = []
                spelled, at = unpacked(words)["spelled"][0].as_py() if words else "", 0
                for length in unpacked_numbers(lengths).tolist():
                    word = spelled[at:at + length]
                    at += length
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = encoder.encode_ordinary(word)
                    found.append(ids)
                coded.append(packed_numbers(list(chain.from_iterable(found))))
                sizes.append(packed_numbers([len(ids) for ids in found]))
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("part", "block")), pa.array(coded, pa.binary()), pa.array(
                sizes, pa.binary()), *map(batch.column, ("texts", "parts", "sequence"))], names=ENCODED)
    return run


def texts_of_block(schema: pa.Schema):
    """Put the ids of a block's words in the order of its texts."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("part")
        texts, parts, sequence = (next(filter(None, block[name].to_pylist())) for name in ("texts", "parts", "sequence"))
        ids, sizes = (np.concatenate([unpacked_numbers(data) for data in block[name].to_pylist()]) for name in ("ids", "sizes"))
        # Words came in the order of their parts, and of their numbers in each part.
        order = np.argsort(unpacked(parts)["part"].to_numpy(), kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        word = place[unpacked_numbers(sequence)]
        texts = unpacked(texts)
        begin = np.cumsum(sizes, dtype=np.int64) - sizes
        length = sizes[word]
        stop = np.concatenate(([0], np.cumsum(length, dtype=np.int64)))
        tokens = ids[np.repeat(begin[word] - stop[:-1], length) + np.arange(stop[-1])]
        ends = stop[np.concatenate(([0], np.cumsum(texts["n"].to_numpy())))] * 4
        column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(tokens)])
        return pa.Table.from_arrays([texts["key"].cast(schema.field(0).type), column.cast(pa.binary())], schema=schema)
    return run


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids of every whole text: one row (``key``, ids) per row of ``docs``.

    Null and empty texts have no ids. Keys may be null or repeat. No text is read
    as a special token. Equal words meet in one task; adaptive execution splits
    partitions that very frequent words make large, and encodes them once in each.
    """
    words = docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        explode_words, "part int, block long, words binary, sizes binary, texts binary, parts binary, sequence binary")
    encoded = words.hint("rebalance", "part").mapInArrow(
        encode_words(ranks), "part int, block long, ids binary, sizes binary, texts binary, parts binary, sequence binary")
    result = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("ids", T.BinaryType())])
    return encoded.groupBy("block").applyInArrow(texts_of_block(to_arrow_schema(result)), result)


def decode_tokens(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ids stand for: every id is looked
    up in the table of token bytes, which is as large as the vocabulary. Null ids
    give null; an id outside the vocabulary stops the run."""
    schema = T.StructType([*(f for f in tokens.schema if f.name != "decoded"), T.StructField("decoded", T.BinaryType())])
    target = to_arrow_schema(schema)

    def run(batches):
        pieces = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            decoded = [None if row is None else b"".join(map(pieces.__getitem__, np.frombuffer(row, "<u4").tolist()))
                       for row in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in target.names[:-1]), pa.array(decoded, pa.binary())],
                                             schema=target)
    return tokens.mapInArrow(run, schema)
