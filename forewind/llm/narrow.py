"""Joins of whole texts with lists of ids that shuffle few texts (see
``forewind.operators.narrow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forewind.operators import narrow

ID = ["doc_id"]
WORDS = narrow.WORDS


def perhaps_listed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``ids``, and some others."""
    return narrow.looked_up(rows, ids, ID, True, WORDS)


def listed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``ids``; a null is in no list."""
    return perhaps_listed(rows, ids).join(ids.select(ID), ID, "left_semi").select(rows.columns)


def not_listed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is not in ``ids``, those with a null among them."""
    rest = perhaps_listed(rows, ids).join(ids.select(ID), ID, "left_anti").select(rows.columns)
    return narrow.looked_up(rows, ids, ID, False, WORDS).union(rest)
