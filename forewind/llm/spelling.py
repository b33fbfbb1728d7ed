"""Spelling variants: words that differ by one letter, and the usual form of each.

Words are compared through an index of letter groups of different lengths. Groups
of two letters that many words have count as one gram, other letters stand alone:
so each gram tells words apart about as well. One wrong letter spoils the grams
that it touches and leaves those before it, counted from the start, and those after
it, counted from the end. For every place that an error can have, a word is listed
under all grams that the error surely leaves; words under one entry are compared.
An entry names nearly the whole word, so lists stay short also for common endings.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewind.llm.store import stored

RUN = "[A-Za-zÀ-ÿ]{%d,}"
LOWER = {c: c + 32 for c in range(65, 91)}
# A group of letters is a gram if it makes up this share of all groups; so there
# are at most as many grams as the share's inverse.
GRAM_SHARE = 1 / 5000
LONGEST_GRAM = 2
# Different words that a task counts before it passes them on.
COUNTED = 1 << 19


def count_words(docs: DataFrame, shortest: int, typo_every: int) -> DataFrame:
    """(word, n): runs of letters of the texts in lower case (A-Z only). Every
    ``typo_every``-th one, drawn by a checksum of document id and word, loses a letter."""
    letters = re.compile(RUN % shortest)

    def run(batches):
        counts = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for found, n in Counter(letters.findall(text.as_py() or "")).items():
                    word = found.lower() if found.isascii() else found.translate(LOWER)
                    draw = crc32(f"{doc_id}:{word}".encode()) if typo_every else 1
                    if typo_every and draw % typo_every == 0:
                        at = draw % len(word)
                        word = word[:at] + word[at + 1:]
                    if len(word) >= shortest:
                        counts[word] += n
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    def rows(counts):
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])
    found = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("text").cast("string"))
    return found.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_grams(words: DataFrame) -> set[str]:
    """Groups of two letters that are frequent among the different words."""
    at = F.sequence(F.lit(1), F.length("word") - LONGEST_GRAM + 1)
    groups = words.where(F.length("word") >= LONGEST_GRAM).select(
        F.explode(F.transform(at, lambda i: F.substring(F.col("word"), i, F.lit(LONGEST_GRAM)))).alias("gram"))
    counts = groups.groupBy("gram").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return {row.gram for row in counts.where(F.col("count") >= max(1, total * GRAM_SHARE)).collect()}


def gram_ends(word: str, grams: set[str]) -> list[int]:
    """For each number of intact letters from the start, where the last gram ends
    that these letters alone determine: a letter that may begin a longer gram
    counts only once the next one is seen."""
    sure = [0] * (len(word) + 1)
    at = 0
    while at < len(word):
        pair = word[at:at + LONGEST_GRAM] in grams
        end = at + (LONGEST_GRAM if pair else 1)
        for seen in range(min(at + LONGEST_GRAM, len(word) + 1), len(word) + 1):
            sure[seen] = end
        at = end
    return sure


def entries(word: str, grams: set[str], backward: set[str]) -> set[int]:
    """Index entries of a word: one for each set of grams that an error at some
    place leaves intact, where the error replaced or added a letter of this word
    or dropped one. The entry also holds the number of letters that are right."""
    size = len(word)
    head, tail = gram_ends(word, grams), gram_ends(word[::-1], backward)
    found = set()
    for at in range(size + 1):
        for wrong in (0, 1) if at < size else (0,):
            found.add((head[at], tail[size - at - wrong], size - wrong))
    return {xxhash.xxh3_64_intdigest(f"{word[:a]} {word[size - b:]} {right}") - (1 << 63) for a, b, right in found}


def near_words(words: DataFrame) -> DataFrame:
    """(a, b, n_a, n_b): every two words that differ by exactly one inserted,
    deleted or replaced letter, once. Counts come along from ``words``."""
    grams = common_grams(words)
    backward = {gram[::-1] for gram in grams}

    def run(batches):
        for batch in batches:
            keys, rows = [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                found = entries(word, grams, backward)
                keys.extend(found)
                rows.extend([row] * len(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), *(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("word", "n"))],
                names=["entry", "word", "n"])
    index = words.select("word", "n").mapInArrow(run, "entry long, word string, n long")
    a, b = index.toDF("entry", "a", "n_a"), index.toDF("entry", "b", "n_b")
    return a.join(b, "entry").where("a < b AND levenshtein(a, b, 1) = 1").drop("entry").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): follow word -> form to its end. Each pass doubles the length
    of the chains that are followed; forms grow more frequent, so chains are short."""
    now = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        following = stored(now.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if following.where("moved").isEmpty():
            return following.select("word", "root")
        now = following.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, times: int = 10, typo_every: int = 0) -> DataFrame:
    """One row per word of at least ``shortest`` letters that occurs ``least``
    times in the texts: word, n, n_near, form, form_n and root.

    ``form`` is the most frequent word that is one letter away (ties: the first in
    code-point order), if it is ``times`` as frequent; else null. ``root`` follows
    forms to the last. ``typo_every`` plants dropped letters, to measure how well
    they are found. Null texts have no words; repeated rows count again.
    """
    words = stored(count_words(docs, shortest, typo_every).where(F.col("n") >= least), "words")
    near = near_words(words)
    both = near.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("n_a").alias("n"), F.col("b").alias("other"), F.col("n_b").alias("other_n")),
        F.struct(F.col("b").alias("word"), F.col("n_b").alias("n"), F.col("a").alias("other"), F.col("n_a").alias("other_n")))))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other")))
    linked = stored(both.groupBy("word").agg(F.count("*").alias("n_near"), F.first("n").alias("n"), best.alias("best"))
                    .select("word", "n_near", F.when(-F.col("best.rank") >= times * F.col("n"), F.struct(
                        F.col("best.other").alias("form"), (-F.col("best.rank")).alias("form_n"))).alias("usual")), "linked")
    roots = last_forms(linked.where("usual IS NOT NULL").select("word", "usual.form"))
    return words.join(linked, "word", "left").join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "usual.form", "usual.form_n",
        F.coalesce("root", "word").alias("root"))
