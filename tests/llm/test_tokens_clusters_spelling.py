"""Tokens, vector clusters and spelling variants against plain versions on rows made up here."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from forewind.llm import clusters, spelling, tokens


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_equal_encoding_each_text_alone(spark, ranks):
    rng = random.Random(4)
    signs = " \n\t'sabé1٣!.世界̀​😀"
    texts = [None, "", " ", "it's  we'll\n\n x<|endoftext|>", "é" * 5000, "new letters \U0001e6c0՘࢏ it's",
             "ab " * 40_000, *("".join(rng.choice(signs) for _ in range(rng.randrange(50))) for _ in range(300))]
    # Ids may be missing or repeat; unused columns may have the names that the operator uses.
    rows = [(None if k == 3 else k // 2, text, "x", k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, block int").repartition(3)
    got = tokens.decode_tokens(tokens.encode_texts(docs, ranks), ranks).collect()
    encoder = tiktoken.Encoding("plain", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = [(key, np.array(encoder.encode_ordinary(text or ""), "<u4").tobytes(), (text or "").encode())
                for key, text, _, _ in rows]
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got) == Counter(expected)
    assert tokens.decode_tokens(tokens.encode_texts(docs.limit(0), ranks), ranks).collect() == []


def test_words_take_less_room_than_their_texts(spark):
    # Texts of words that are made up for the test.
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 400) % 5000) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    columns = [field.name for field in tokens.EXPLODED if field.type == "binary"]
    rows = docs.mapInArrow(tokens.explode_words, "part int, block long, " + ", ".join(f"{c} binary" for c in columns)).collect()
    assert sum(len(row[c] or b"") for row in rows for c in columns) < 0.8 * sum(map(len, texts))


def test_ranks_are_read_from_text(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % k for k, t in enumerate([b"a", b"\xff", b"a\n"])))
    assert tokens.read_ranks(str(path)) == {b"a": 0, b"\xff": 1, b"a\n": 2}


def plain_clusters(vectors, k, rounds):
    order = sorted(vectors, key=lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in vectors]
    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(vectors, found) if c == n]
            if mine:
                centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    return {key: (c, d, centroids[c]) for (key, _), (d, c) in zip(vectors, assign())}


@pytest.mark.parametrize("n,rounds", [(400, 6), (5, 3)])
def test_clusters_equal_plain_assignment(spark, n, rounds):
    rng = random.Random(n)
    rows = [(k, [rng.choice((0.0, 3.0)) + rng.randrange(-6, 7) / 4 for _ in range(4)]) for k in range(n)]
    rows += [(n, rows[0][1]), (n + 1, rows[0][1])]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [1.0, math.nan, 1.0, 1.0]),
           (905, [1.0, math.inf, 1.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    got = clusters.cluster_vectors(table, k=8, rounds=rounds, size=4, scale=4).collect()
    expected = plain_clusters([(key, [math.floor(4 * x) for x in v]) for key, v in rows], 8, rounds)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == expected
    assert {r.inertia for r in got} == {sum(d for _, d, _ in expected.values())}
    assert all(r.cluster_inertia == sum(d for c, d, _ in expected.values() if c == r.cluster) for r in got)


def test_no_vectors_give_no_clusters(spark):
    assert clusters.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")).collect() == []


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_variants_equal_comparing_all_words(spark):
    rng = random.Random(8)
    stems = ["".join(rng.choice(("an", "the", "é", "ing", "o", "ss", "tr")) for _ in range(rng.randrange(4, 7))) for _ in range(60)]
    texts = [None, "", "short", "nothinglikeit " * 2, "aaaaaaa aaaaaaa aaaaaaaa aaaaaaaa"]
    for stem in stems:
        texts.append(" ".join([stem.upper() if stem.isascii() else stem] * rng.choice((2, 30, 400))))
        for _ in range(4):
            k, typo = rng.randrange(len(stem)), rng.choice(("", "x", "a", stem[0] * 2))
            texts.append((stem[:k] + typo + stem[k + 1:] + "-") * rng.choice((1, 2, 25)))
    docs = spark.createDataFrame([(k // 3, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)
    counts = Counter(w.lower() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word
    got = spelling.spelling_variants(docs).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == {
        w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}
    assert len(got) == len(counts) and len(form) > 10
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
