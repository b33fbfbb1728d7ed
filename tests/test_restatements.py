import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from forewind.plans import queries
from forewind.sources.conform import conform_table
from forewind.streaming.restatements import read_latest_restatements, stream_latest_restatements, write_batch

D, TS = dt.date, dt.datetime
HIST = "loc_num string, month date, open_date date, days int, inflation_factor_ending double"
REST = "loc_num string, month date, days int, inflation_factor_ending double, restated_at timestamp"


def test_repeated_batch_changes_nothing(spark, scratch):
    out = tempfile.mkdtemp(prefix="batches-", dir=scratch)
    first = spark.createDataFrame([("1", D(2025, 1, 1), 20, 1.5, TS(2025, 3, 1))], REST)
    second = spark.createDataFrame([("1", D(2025, 1, 1), 22, 1.6, TS(2025, 2, 1)), ("2", D(2025, 1, 1), 9, 1.0, TS(2025, 2, 1))], REST)
    for batch, number in ((first, 0), (second, 1), (second, 1)):
        write_batch(batch, number, out + "/t", out + "/p")
    assert {(r.loc_num, r.days) for r in read_latest_restatements(spark, out + "/t").collect()} == {("1", 20), ("2", 9)}
