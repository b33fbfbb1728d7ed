"""Where rows of monthly history lie, and how few of them later steps move."""
import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forewind.operators.checks import check_unique_keys
from forewind.operators.narrow import looked_up
from forewind.plans.jobs import write_table
from forewind.sources.conform import conform_table
from forewind.sources.readers import read_raw_inputs
from forewind.workspace import BYTES_PER_SCAN


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_rows_of_a_location_lie_together(spark, fixed_partitions):
    raw = spark.range(2400).selectExpr(
        "cast(id % 20 as string) loc_num", "cast(add_months(date'2015-01-01', cast(id / 20 as int)) as string) month",
        "cast(null as string) open_date", "25 days", "1.5D inflation_factor_ending")
    history = conform_table(raw.union(raw), "sales_monthly")
    placed = history.select("loc_num", F.spark_partition_id().alias("place"))
    places = {r.loc_num: r.n for r in placed.groupBy("loc_num").agg(F.countDistinct("place").alias("n")).collect()}
    assert history.count() == 2400
    # Adjustment lines are too many for one place.
    assert places.pop("00000") > 1
    assert set(places.values()) == {1}


def test_rows_are_split_by_a_list_of_keys(spark):
    rows = spark.range(5000).selectExpr("cast(id as string) a", "if(id % 7 = 0, null, id) b")
    listed = rows.where("b < 50")
    perhaps, rest = (looked_up(rows, listed, ["a", "b"], found) for found in (True, False))
    assert perhaps.count() + rest.count() == 5000
    assert perhaps.count() < 100
    assert rest.join(listed, ["a", "b"]).count() == 0


def test_partitioned_tables_are_written_without_a_sort(spark, tmp_path):
    write_table(spark.range(10).selectExpr("id", "id % 2 as part"), str(tmp_path / "t"), partition_by="part")
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0


def test_tasks_read_no_more_than_fits_their_memory(spark, small_dir):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for setting, in_force in (("128m", str(BYTES_PER_SCAN)), ("1m", "1m")):
            spark.conf.set(key, setting)
            read_raw_inputs(spark, small_dir, ("sales_monthly",))
            assert spark.conf.get(key) == in_force
    finally:
        spark.conf.set(key, before)


def test_repeated_months_are_found_among_many(spark):
    months = [dt.date(2012 + k // 12, k % 12 + 1, 1) for k in range(130)]
    history = spark.createDataFrame(
        [(loc, m, None, 25, 1.0) for loc in ("1", "2", "3") for m in months] + [("2", months[77], None, 20, 1.0), ("3", months[0], None, 2, 1.0)],
        "loc_num string, month date, open_date date, days int, inflation_factor_ending double")
    locations = spark.createDataFrame([("1", months[0]), ("2", months[0])], "loc_num string, date_forecast date")
    none = history.limit(0)
    found = check_unique_keys(locations, history, none, none).collect()
    assert [tuple(r) for r in found] == [("sales_monthly", "2", months[77], 2)]
