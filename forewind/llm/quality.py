"""Quality rules: statistics of each text judged by an isolation forest.

Fixed rules reject texts that are very short or repeat themselves. The rest is
judged by how early random splits isolate a text's statistics: the forest grows
on rows labelled good, so texts unlike them get short paths, and the labelled
rows set the path length at which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewind.llm.store import stored
from forewind.llm.words import BYTE_VALUES, SPACED, chunks, find_words, hash_runs, hash_words, mix

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
TREES, DEPTH = 128, 8
# Rejecting a good text weighs as much as keeping this many bad ones.
GOOD_WEIGHT = 5.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper",
          "n_distinct_words"]
N_FEATURES = 4
STATISTICS_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many flagged positions lie in each range of ``at``."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[at])


def _text_counts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The columns of COUNTS for each text."""
    texts = len(at) - 1
    starts, ends, first = find_words(data, at)
    n_words = np.diff(first)
    inside = SPACED[data]
    hashes = hash_words(data, starts, ends, BYTE_VALUES)

    # Equal lines or word windows of different texts must not meet: the text's number joins the hash.
    salt = mix(np.arange(1, texts + 1, dtype=np.uint64))
    line_starts = np.union1d(np.flatnonzero(data == 10) + 1, at[:-1])
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = np.where((line_ends > line_starts) & (data[line_ends - 1] == 10), line_ends - 1, line_ends)
    wordy = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[wordy], line_ends[wordy]
    of_line = np.searchsorted(at, line_starts, "right") - 1
    lines = hash_words(data, line_starts, line_ends, BYTE_VALUES) + salt[of_line]
    once = np.unique(lines, return_index=True)[1]
    dup_lines = np.bincount(of_line, minlength=texts) - np.bincount(of_line[once], minlength=texts)

    runs, begin = hash_runs(hashes, first, WINDOW_WORDS)
    per_text = np.diff(begin)
    of_run = np.repeat(np.arange(texts), per_text)
    _, which, times = np.unique(runs + salt[of_run], return_inverse=True, return_counts=True)
    run_start = (np.repeat(first[:-1] - begin[:-1], per_text) + np.arange(len(runs)))[times[which] > 1]
    cover = np.zeros(len(starts) + WINDOW_WORDS + 1, np.int64)
    np.add.at(cover, run_start, 1)
    np.add.at(cover, run_start + WINDOW_WORDS, -1)
    repeated = np.cumsum(cover)[:len(starts)] > 0

    of_word = np.repeat(np.arange(texts), n_words)
    distinct = np.unique(hashes + salt[of_word], return_index=True)[1]
    return np.stack([
        n_words, _per_text(inside & ((data & 0xC0) != 0x80), at), _per_text(SYMBOL[data], at), dup_lines,
        _per_text(repeated, first), _per_text(UPPER[data], at),
        np.bincount(of_word[distinct], minlength=texts)])


def _batch_counts(texts: pa.Array) -> np.ndarray:
    found = [_text_counts(data, at) for _, data, at in chunks(texts)]
    return np.concatenate(found, axis=1) if found else np.zeros((len(COUNTS), 0))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = _batch_counts(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), *(pa.array(c.astype(np.int64)) for c in counts)], ["doc_id", *COUNTS])


def rule_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the counts of COUNTS for every whole text; null texts count as empty."""
    return documents.select("doc_id", "text").mapInArrow(_statistics, STATISTICS_SCHEMA)


def features(counts: np.ndarray) -> np.ndarray:
    """Word length, symbols, capitals and vocabulary of each text from the columns
    of COUNTS; repetition is left to the fixed rule. The added constants keep
    single occurrences in short texts from looking like a habit."""
    n, chars, symbols, _, _, upper, distinct = counts.astype(float)
    return np.stack([(chars + 250) / (n + 50), symbols / (n + 20), upper / (chars + 250),
                     distinct / (n + 50) ** 0.85], axis=1)


def _mean_path(n: np.ndarray) -> np.ndarray:
    """Mean length of an unsuccessful search in a random tree over n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, np.where(n == 2, 1.0, 0.0))


@dataclass
class Forest:
    """Trees as parallel arrays; node k's children are 2k+1 and 2k+2."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray

    def nodes(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the node where each row of ``x`` ends."""
        rows = np.arange(len(x))
        for feature, split in zip(self.feature, self.split, strict=True):
            node = np.zeros(len(x), np.int64)
            while True:
                f = feature[node]
                if (f < 0).all():
                    break
                node = np.where(f < 0, node, 2 * node + 1 + (x[rows, f] >= split[node]))
            yield node

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length of each row, to three decimals."""
        total = sum((path[node] for path, node in zip(self.path, self.nodes(x), strict=True)), np.zeros(len(x)))
        return np.round(total / len(self.feature), 3)


def _node_ranges(rows: DataFrame, forest: Forest, level: int) -> list:
    """How many ``rows`` reach each node of a level, and their least and largest features."""
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _features_of(batch)
            found = []
            for tree, node in enumerate(forest.nodes(x) if len(x) else ()):
                order = np.argsort(node, kind="stable")
                order = order[np.searchsorted(node[order], 2 ** level - 1):]
                if len(order):
                    ids, at, n = np.unique(node[order], return_index=True, return_counts=True)
                    low, high = (f.reduceat(x[order], at, axis=0) for f in (np.minimum, np.maximum))
                    found.append(np.column_stack([np.full(len(ids), tree), ids, n, low, high]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found).T], names)

    ends = [f"{end}{k}" for end in ("low", "high") for k in range(N_FEATURES)]
    names = ["tree", "node", "n", *ends]
    found = rows.mapInArrow(ranges, ", ".join(f"{name} double" for name in names)).groupBy("tree", "node").agg(
        F.sum("n").alias("n"), *((F.min if end.startswith("low") else F.max)(end).alias(end) for end in ends))
    return sorted(tuple(row) for row in found.collect())


def grow_forest(rows: DataFrame, margin: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 11) -> Forest:
    """An isolation forest over all ``rows``, which have the columns of COUNTS.

    All trees grow by one level at a time: tasks find the range of the rows in each
    node, and only these ranges, at most 256 a tree, are gathered to draw the splits.
    Splits reach ``margin`` beyond the values seen, so that values outside them soon
    stand alone."""
    rng = np.random.default_rng(seed)
    nodes = 2 ** (depth + 1) - 1
    forest = Forest(np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes)))
    for level in range(depth + 1):
        for tree, node, n, *ends in _node_ranges(rows, forest, level):
            t, k = int(tree), int(node)
            low, high = np.array(ends[:N_FEATURES]), np.array(ends[N_FEATURES:])
            open_to = np.flatnonzero(high - low + margin > 0)
            if level == depth or n == 1 or not len(open_to):
                forest.path[t, k] = level + _mean_path(n)
                continue
            f = rng.choice(open_to)
            forest.feature[t, k], forest.split[t, k] = f, rng.uniform(low[f] - margin[f], high[f] + margin[f])
            # Holds for a child that no row reaches.
            forest.path[t, 2 * k + 1:2 * k + 3] = level + 1
    return forest


def calibrated_threshold(paths: np.ndarray, good: np.ndarray, bad: np.ndarray, good_weight: float = GOOD_WEIGHT) -> float:
    """The path length below which rejecting costs least, from the numbers of good
    and bad rows at each of the ascending ``paths``."""
    if not good.any() or not bad.any():
        return 0.0
    cost = np.cumsum(good_weight * good - bad)
    best = int(np.argmin(cost))
    if cost[best] >= 0:
        return 0.0
    above = paths[best + 1] if best + 1 < len(paths) else paths[best] + 1
    return float((paths[best] + above) / 2)


def _base_failed(n_words, n_repeat_words):
    """The fixed rules, on columns or arrays."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _features_of(batch: pa.RecordBatch) -> np.ndarray:
    return features(np.stack([batch[c].to_numpy() for c in COUNTS]))


def _fitted(counts: DataFrame, labels: DataFrame) -> tuple[Forest | None, float]:
    """A forest grown on all good texts and the path length below which it rejects,
    set by all labelled ones."""
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = stored(counts.where(~_base_failed(F.col("n_words"), F.col("n_repeat_words"))).join(marks, "doc_id")
                      .select((F.col("quality") == 1).alias("good"), *COUNTS), "labelled")
    if labelled.where("good").isEmpty():
        return None, 0.0

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _features_of(batch).T], names)

    names = [f"f{k}" for k in range(N_FEATURES)]
    spread = labelled.mapInArrow(values, ", ".join(f"{name} double" for name in names)).agg(*map(F.stddev_pop, names)).first()
    forest = grow_forest(labelled.where("good").select(*COUNTS), np.array(spread, float))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(forest.path_lengths(_features_of(batch))), batch["good"]], ["path", "good"])

    # Path lengths have three decimals, so there are few different ones.
    paths = labelled.mapInArrow(measured, "path double, good boolean").groupBy("path").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("path")
    return forest, calibrated_threshold(*(paths[c].to_numpy() for c in ("path", "good", "bad")))


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed (under 20 words, or
    over 30 % of them in repeated eight-word windows), path_length and kept.

    ``labels`` has doc_id and quality (1 good, 0 bad); all of them fit the forest
    and its threshold. Without good and bad
    labelled rows the fixed rules decide alone. Null texts count as empty and
    fail. Other columns are ignored.
    """
    counts = stored(rule_statistics(documents), "statistics")
    forest, threshold = _fitted(counts, labels)
    counts = counts.withColumn("base_failed", _base_failed(F.col("n_words"), F.col("n_repeat_words")))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _features_of(batch)
            paths = forest.path_lengths(values) if forest else np.zeros(len(values))
            failed = batch["base_failed"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths), pa.array(~failed & (paths >= threshold))],
                                             [*batch.schema.names, "path_length", "kept"])

    return counts.mapInArrow(judged, f"{STATISTICS_SCHEMA}, base_failed boolean, path_length double, kept boolean")


def good_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``judge_quality`` keeps, with all columns.

    Each row is judged where it is read, by its own text, so that no text is
    shuffled; the statistics are counted once more for that.
    """
    forest, threshold = _fitted(rule_statistics(documents), labels)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _batch_counts(batch["text"])
            good = ~_base_failed(counts[COUNTS.index("n_words")], counts[COUNTS.index("n_repeat_words")])
            if forest:
                good &= forest.path_lengths(features(counts)) >= threshold
            yield batch.filter(pa.array(good))

    return documents.mapInArrow(kept, documents.schema)
