import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forewind.schemas import RAW, struct
from forewind.sources import readers
from forewind.sources.conform import (conform_inputs, conform_report, conform_table, normalize_location_key,
                                       parse_date_columns)
from tests.compare import compare_rows


@pytest.fixture(scope="module")
def history(spark, small_dir):
    return readers.scan_parquet(spark, os.path.join(small_dir, "sales_monthly.parquet"))


def rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_round_trips(spark, history, scratch):
    folder = tempfile.mkdtemp(prefix="formats-", dir=scratch)
    cols = history.columns
    history.write.parquet(folder + "/h.PARQUET")
    history.write.orc(folder + "/h.orc")
    history.write.json(folder + "/h.json")
    history.write.option("header", True).csv(folder + "/h.csv")
    expected = rows(history, cols)
    for name in ("h.PARQUET", "h.orc"):
        got = readers.load_table(spark, folder, name)
        assert got.dtypes == history.dtypes
        assert not compare_rows(expected, rows(got, cols))
    as_json = readers.load_table(spark, folder, "h.json")
    assert dict(as_json.dtypes)["days"] == "bigint"
    assert not compare_rows(expected, rows(as_json.withColumn("days", F.col("days").cast("int")), cols))
    declared = readers.load_table(spark, folder, "h.csv", RAW["sales_monthly"])
    assert declared.count() == history.count()


def test_rejects_unknown_extension_and_missing_file(spark, scratch):
    with pytest.raises(readers.InputLoadError, match="sales_monthly.txt"):
        readers.load_table(spark, scratch, "sales_monthly.txt")
    with pytest.raises(readers.InputLoadError, match="nothing_here.parquet"):
        readers.load_table(spark, scratch, "nothing_here.parquet")


def test_csv_inference_and_positional_schema(spark, small_dir, scratch):
    locs = readers.scan_parquet(spark, os.path.join(small_dir, "locations.parquet"))
    path = tempfile.mkdtemp(prefix="csv-", dir=scratch) + "/locations.csv"
    locs.coalesce(1).write.option("header", True).csv(path)
    inferred = readers.scan_csv_inferred(spark, path)
    types = dict(inferred.dtypes)
    assert types["loc_num"] == "int" and types["months_predict"] == "int"
    assert types["date_forecast"] == "string" and types["close_date"] == "string"
    renamed = RAW["locations"].fieldNames()
    positional = RAW["locations"].__class__([RAW["locations"][c] for c in renamed])
    declared = readers.scan_csv_schema(spark, path, positional)
    assert declared.count() == locs.count()


def test_conform_pads_parses_and_dedupes(spark):
    # Made-up raw rows: one location spelled two ways, a re-sent copy, bad dates.
    raw = spark.createDataFrame([
        ("417", "2024-05-20", 60, "2001-02-03", "null", "OCL", "PG01"),
        ("00417", "2024/5/20", None, "20010203", "NULL", "OCL", "PG01"),
        ("1000417", "20240520", 120, "2001-2-30", "", "STD", None),
        ("12", "2024-05-20", 0, "2001-02-03", None, "ALT", "PG02")],
        RAW["locations"])
    out = conform_table(raw, "locations")
    got = sorted(rows(out, out.columns), key=str)
    import datetime as dt
    far = dt.date(2200, 1, 1)
    assert got == sorted([
        ("00417", dt.date(2024, 5, 20), 120, dt.date(2001, 2, 3), far, "OCL", "PG01"),
        ("1000417", dt.date(2024, 5, 20), 120, None, far, "STD", None),
        ("00012", dt.date(2024, 5, 20), 120, dt.date(2001, 2, 3), far, "ALT", "PG02")], key=str)
    report = {r["table_name"]: (r["rows_in"], r["rows_out"])
              for r in conform_report({"locations": raw}, {"locations": out}).collect()}
    assert report == {"locations": (4, 3)}
    keys = [r[0] for r in normalize_location_key(raw).select("loc_num").collect()]
    assert keys == ["00417", "00417", "1000417", "00012"]


def test_unreadable_lines_fail(spark, scratch):
    folder = tempfile.mkdtemp(prefix="bad-", dir=scratch)
    for name, text in (("a.json", "not json\nat all\n"), ("a.csv", "loc_num,n\n1,many\n")):
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    with pytest.raises(Exception):
        readers.load_table(spark, folder, "a.json").collect()
    with pytest.raises(Exception):
        readers.load_table(spark, folder, "a.csv", struct(("loc_num", T.StringType()), ("n", T.IntegerType()))).collect()


def test_report_counts_empty_tables(spark):
    empty = {"projects": spark.createDataFrame([], RAW["projects"])}
    assert [tuple(r) for r in conform_report(empty, conform_inputs(empty)).collect()] == [("projects", 0, 0)]


def test_date_before_a_newline_is_no_date(spark):
    df = spark.createDataFrame([("2024-01-01\n",), ("20240101\n",), ("2024-01-01",)], "d string")
    assert [r.d is None for r in parse_date_columns(df, ["d"]).collect()] == [True, True, False]
