"""Loading history as a stream, against the same figures over the whole table."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from forewind.plans import forecast_sql, queries
from forewind.schemas import RAW
from forewind.sources.conform import conform_table
from forewind.streaming import history
from tests.compare import compare_rows, duck_rows

COLUMNS = ["month", "n_rows", "n_locations", "total_days", "mean_price_level"]


@pytest.fixture
def arrivals(spark, data_root, scratch):
    """A folder of history files, rows scrambled and many sent again much later."""
    raw = spark.read.schema(RAW["sales_monthly"]).parquet(os.path.join(data_root, "sf0.001", "sales_monthly.parquet"))
    folder = tempfile.mkdtemp(prefix="arrivals-", dir=scratch)
    raw.unionByName(raw.where("hash(month, loc_num) % 5 = 0")).orderBy(F.rand(11)).repartition(5).write.parquet(folder + "/in")
    return raw, folder


def is_date(text):
    parts = re.fullmatch(r"(\d{4})[-/](\d{1,2})[-/](\d{1,2})|(\d{4})(\d\d)(\d\d)", text)
    try:
        return bool(parts and dt.date(*(int(p) for p in parts.groups() if p)))
    except ValueError:
        return False


def rows(df):
    return [tuple(r) for r in df.select(*COLUMNS).collect()]


def test_any_split_equals_the_whole_table(spark, data_root, arrivals):
    raw, folder = arrivals
    got = history.stream_history_load(spark, folder + "/in", folder + "/out", "*.parquet", files_per_batch=2)
    names, expected = duck_rows(os.path.join(data_root, "sf0.001"), forecast_sql.STREAM_HISTORY_LOAD_SQL)
    expected = [tuple(r[names.index(c)] for c in COLUMNS) for r in expected]
    assert not compare_rows(expected, rows(got))
    # The history holds every conformed row once, the quarantine every unreadable one as received.
    stored = spark.read.parquet(folder + "/out/history").select(*history.COLUMNS)
    conformed = conform_table(raw, "sales_monthly").select(*history.COLUMNS)
    assert stored.count() == conformed.count() and stored.exceptAll(conformed).isEmpty()
    received = spark.read.parquet(folder + "/in")
    bad = received.where(F.col("month").isin([r.month for r in received.select("month").distinct().collect() if not is_date(r.month)]))
    aside = spark.read.parquet(folder + "/out/quarantine").select(*bad.columns)
    assert bad.count() and aside.exceptAll(bad).isEmpty() and bad.exceptAll(aside).isEmpty()
    # A restart with nothing new changes nothing.
    again = history.stream_history_load(spark, folder + "/in", folder + "/out", "*.parquet")
    assert not compare_rows(expected, rows(again))


def test_stop_inside_a_batch_loses_and_repeats_nothing(spark, arrivals, monkeypatch):
    _, folder = arrivals
    whole = rows(history.stream_history_load(spark, folder + "/in", folder + "/whole", "*.parquet"))
    figures_of, calls = history.figures_of, []

    def stopped(added):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped after the second batch wrote its rows")
        return figures_of(added)
    monkeypatch.setattr(history, "figures_of", stopped)
    with pytest.raises(Exception, match="stopped after"):
        history.stream_history_load(spark, folder + "/in", folder + "/out", "*.parquet", files_per_batch=2)
    resumed = rows(history.stream_history_load(spark, folder + "/in", folder + "/out", "*.parquet", files_per_batch=2))
    assert not compare_rows(whole, resumed)


def test_empty_history(spark, scratch):
    folder = tempfile.mkdtemp(prefix="empty-", dir=scratch)
    spark.createDataFrame([], RAW["sales_monthly"]).write.parquet(folder + "/sales_monthly.parquet")
    assert queries.stream_history_load(spark, folder).collect() == []
