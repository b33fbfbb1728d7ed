"""Removal of passages that texts share, by runs of consecutive sentences.

Every sentence starts a run: it and as many of the next as reach a least number
of words. Runs are hashed and joined over the whole corpus. The first place of
a run, by document and position, stays; sentences of every later place go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewind.llm.store import stored
from forewind.llm.words import LOWER_VALUES, chunks, find_words, hash_words, mix

# A run has at least so many sentences and words.
RUN_SENTENCES = 2
RUN_WORDS = 16
# Text is also cut after the word of least hash in every so many words. Any 50 words
# then hold a whole run, cut the same wherever they stand: 4 * 9 + RUN_WORDS - 3 < 50.
CUT_WINDOW = 9

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def _cuts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each word has the least hash of some window of its text."""
    cut = np.zeros(len(hashes), bool)
    if len(hashes) >= CUT_WINDOW:
        begin = np.arange(len(hashes) - CUT_WINDOW + 1)
        least = begin + np.lib.stride_tricks.sliding_window_view(hashes, CUT_WINDOW).argmin(1)
        cut[least[begin + CUT_WINDOW <= np.repeat(first[1:], np.diff(first))[begin]]] = True
    return cut


def _sentences(data: np.ndarray, at: np.ndarray):
    """(start byte, words, hash) of each sentence, and the first sentence of
    each text (one more at the end). A sentence ends with a word that ends in a
    full stop, at a line's end, or where the text is cut by its content."""
    starts, ends, first = find_words(data, at)
    hashes = hash_words(data, starts, ends, LOWER_VALUES)
    last = _ENDS[data[ends - 1]] | _cuts(hashes, first)
    last |= (data[np.minimum(ends, len(data) - 1)] == 10) if len(data) else False
    last[first[1:][np.diff(first) > 0] - 1] = True
    final = np.flatnonzero(last) + 1
    opening = np.concatenate(([0], final[:-1])).astype(np.int64) if len(final) else final
    # The sum of word hashes, each moved by its place in the sentence.
    place = np.arange(len(hashes)) - np.repeat(opening, final - opening)
    moved = mix(hashes + mix(place.astype(np.uint64) + np.uint64(1)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(moved, dtype=np.uint64)))
    return starts[opening], final - opening, mix(sums[final] - sums[opening]), np.searchsorted(opening, first)


def _runs(words: np.ndarray, hashes: np.ndarray, first: np.ndarray):
    """(first sentence, number of sentences, hash) of the run each sentence starts."""
    n = len(words)
    upto = np.concatenate(([0], np.cumsum(words)))
    start = np.arange(n)
    stop = np.maximum(np.searchsorted(upto, upto[:-1] + RUN_WORDS), start + RUN_SENTENCES)
    limit = np.repeat(first[1:], np.diff(first))
    start = start[stop <= limit]
    stop = stop[stop <= limit]
    factor = np.uint64(0x9E3779B97F4A7C15)
    out = np.zeros(len(start), np.uint64)
    for k in range(int((stop - start).max(initial=0))):
        more = start + k < stop
        out[more] = mix(out[more] * factor + hashes[start[more] + k])
    return start, stop - start, out


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for rows, data, at in chunks(batch["text"]):
            _, words, hashes, first = _sentences(data, at)
            start, _, runs = _runs(words, hashes, first)
            text = np.searchsorted(first, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.view(np.int64)), pa.array(ids[rows][text].astype(np.int64)),
                 pa.array((start - first[text]).astype(np.int32))],
                ["run", "doc_id", "sentence"])


def _covered(first: np.ndarray, runs: tuple, text: np.ndarray, sentence: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Whether each sentence lies in one of the ``repeated`` runs, given by text
    and first sentence. Another text under the same id has other runs there."""
    start, length, hashes = runs
    cover = np.zeros(first[-1] + 1, np.int64)
    if len(start) and len(text):
        at = first[text] + sentence
        k = np.minimum(np.searchsorted(start, at), len(start) - 1)
        k = k[(at < first[text + 1]) & (start[k] == at) & (hashes[k].view(np.int64) == repeated)]
        np.add.at(cover, start[k], 1)
        np.add.at(cover, start[k] + length[k], -1)
    return np.cumsum(cover)[:-1] > 0


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.zeros((2, batch.num_rows), np.int64)
        texts = []
        row_of = pc.list_parent_indices(batch["repeated"]).to_numpy()
        run, sentence = (c.to_numpy() for c in pc.list_flatten(batch["repeated"]).flatten())
        for rows, data, at in chunks(batch["text"]):
            start, words, hashes, first = _sentences(data, at)
            these = slice(*np.searchsorted(row_of, (rows.start, rows.stop)))
            covered = _covered(first, _runs(words, hashes, first), row_of[these] - rows.start, sentence[these], run[these])
            for k in range(rows.stop - rows.start):
                row = rows.start + k
                begin = start[first[k]:first[k + 1]] - at[k]
                gone = covered[first[k]:first[k + 1]]
                counts[:, row] = len(begin), gone.sum()
                if gone.any():
                    text = data[at[k]:at[k + 1]].tobytes()
                    stops = np.append(begin[1:], len(text))
                    text = text[:begin[0]] + b"".join(text[a:b] for a, b, g in zip(begin, stops, gone, strict=True) if not g)
                    texts.append(text.decode())
                else:
                    texts.append(None)
        old = batch["text"].to_pylist()
        new = [o if t is None else t for o, t in zip(old, texts, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(new, pa.string()), pa.array(counts[0]), pa.array(counts[1])],
            ["doc_id", "text", "n_sentences", "n_removed"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text without the sentences of repeated runs,
    n_sentences and n_removed.

    White space and the case of A-Z don't matter in comparing. Copies of a whole
    text lose all of its runs, and keep what is too short to be one. Null texts
    stay null; texts of a single sentence stay. Rows without a doc_id stay whole
    and are no earlier place for others. Different texts under one doc_id each
    lose only runs that they have themselves; equal rows stay alike. Other
    columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = docs.where("doc_id is not null").mapInArrow(_spans, "run long, doc_id long, sentence int")
    spans = stored(spans, "spans")
    first = (spans.groupBy("run").agg(F.min(F.struct("doc_id", "sentence")).alias("first"), F.count("*").alias("places"))
             .where("places > 1").select("run", "first"))
    # A table of its own, so that the join can split a run that very many texts have.
    first = stored(first, "firsts")
    later = (spans.join(first, "run").where(F.struct("doc_id", "sentence") != F.col("first"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("run", "sentence")).alias("repeated")))
    return docs.join(later, "doc_id", "left").mapInArrow(
        _without, "doc_id long, text string, n_sentences long, n_removed long")
