"""How often jobs shuffle or write the same rows."""
import datetime as dt
import re
import tempfile

import pytest

from forewind.config import DEFAULT
from forewind.plans import jobs, queries


@pytest.fixture
def no_broadcasts(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def shuffle_keys(df):
    """The columns of each shuffle in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+)#\d+", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), (?:\d+\)|\d+,)", plan)]


def test_typical_days_read_history_without_repeats(spark, small_dir):
    files = queries.median_analog_days(spark, small_dir).inputFiles()
    assert files and not [name for name in files if "sales_monthly" in name]


def test_typical_days_are_taken_over_counts_of_days(spark, small_dir):
    assert [keys for keys in shuffle_keys(queries.median_analog_days(spark, small_dir)) if "days" in keys]


def test_known_history_is_not_written_for_every_vintage(spark, small_dir, scratch, monkeypatch):
    written, stage = [], jobs.staged

    def counted(df, name):
        out = stage(df, name)
        written.append(out.count())
        return out
    monkeypatch.setattr(jobs, "staged", counted)
    out = tempfile.mkdtemp(prefix="known-", dir=scratch)
    jobs.backtest_as_known_job(spark, small_dir, out + "/work", out + "/out", DEFAULT)
    history = jobs.read_conformed(spark, out + "/work", "sales_monthly").count()
    assert history < sum(written) < 5 * history
