"""Joins of large tables with lists of keys that shuffle few rows.

The listed keys set bits in a table of bounded size, which every task gets. Rows
whose bit is not set are not on the list and stay where they are read; only the
others meet the list itself. With more keys than bits the table stops helping, and
the join shuffles all rows as it would without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 64 bits each: the table has 16 million bits and at most so many rows.
WORDS = 1 << 18
_WORD, _BITS = "narrow_word", "narrow_bits"


def looked_up(rows: DataFrame, listed: DataFrame, on: list[str], found: bool, words: int = WORDS) -> DataFrame:
    """With ``found``, the rows whose key may be in ``listed``: all that are, and
    some others. Without it, the rest."""
    key = F.xxhash64(*on)
    word, bit = F.pmod(key, F.lit(words)), F.shiftrightunsigned(key, 58)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))
    table = listed.select(word.alias(_WORD), mask.alias(_BITS)).groupBy(_WORD).agg(F.bit_or(_BITS).alias(_BITS))
    hit = F.coalesce(F.col(_BITS).bitwiseAND(mask), F.lit(0)) != 0
    joined = rows.join(F.broadcast(table), word == F.col(_WORD), "inner" if found else "left")
    return joined.where(hit if found else ~hit).drop(_WORD, _BITS)
