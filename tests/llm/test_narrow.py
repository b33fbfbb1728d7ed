"""Joins of texts with lists of ids."""

import pytest

from forewind.llm import narrow


@pytest.mark.parametrize("words", [1 << 18, 1])
def test_listed_and_other_rows(spark, monkeypatch, words):
    # One word of bits is soon full, so that most rows meet the list itself.
    monkeypatch.setattr(narrow, "WORDS", words)
    rows = spark.createDataFrame([(k % 150, f"text {k}") for k in range(300)] + [(None, "no id")], "doc_id long, text string")
    ids = spark.createDataFrame([(k,) for k in range(0, 200, 3)] * 2 + [(None,)], "doc_id long")
    inside = sorted(f"text {k}" for k in range(300) if k % 150 % 3 == 0)
    assert sorted(r.text for r in narrow.listed(rows, ids).collect()) == inside
    outside = sorted([f"text {k}" for k in range(300) if k % 150 % 3] + ["no id"])
    assert sorted(r.text for r in narrow.not_listed(rows, ids).collect()) == outside
    assert narrow.not_listed(rows, ids.limit(0)).count() == 301
