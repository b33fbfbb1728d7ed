"""Reports on unreadable dates, downtime and price growth against plain versions."""

import datetime as dt
import math
import os
import random
import tempfile

import pytest

from forewind.operators.price_growth import fitted_inflation_rates, price_growth_segments
from forewind.operators.selling_days import project_downtime
from forewind.plans import forecast_sql, jobs
from forewind.schemas import CONFORMED, RAW
from tests.compare import assert_same

D = dt.date


def test_quarantine_holds_each_affected_row_once_as_stored(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="quarantine-", dir=scratch)
    for _ in range(2):
        assert_same(jobs.quarantine_inputs_job(spark, folder, out), folder, forecast_sql.QUARANTINE_INPUTS_SQL)
    # Made-up rows: two unreadable columns, a marker for no closing, surrounding spaces.
    made = tempfile.mkdtemp(prefix="made-", dir=scratch)
    rows = [("7", "2025-01-32", 120, "soon", "null", "STD", "PG01"), ("8", "2025-01-05", 120, "null", "", "STD", "PG01"),
            ("9", "2025/1/5", 120, "20250105", " 2025-01-05", "STD", None), ("10", "2025-01-05", 120, None, None, "STD", None)]
    for name in jobs.CONFORM_TABLES:
        spark.createDataFrame(rows if name == "locations" else [], RAW[name]).write.parquet(f"{made}/{name}.parquet")
    report = jobs.quarantine_inputs_job(spark, made, made + "/out").collect()
    assert {(r.column_name, r.loc_num, r.bad_text, r.n_rows) for r in report} == {
        ("date_forecast", "00007", "2025-01-32", 1), ("open_date", "00007", "soon", 1), ("open_date", "00008", "null", 1),
        ("close_date", "00009", " 2025-01-05", 1)}
    assert sorted(tuple(r) for r in spark.read.parquet(made + "/out/locations").collect()) == sorted(rows[:3], key=str)


def test_downtime_merges_overlapping_projects(spark):
    projects = [("1", D(2025, 3, 3), D(2025, 3, 8)), ("1", D(2025, 3, 7), D(2025, 3, 15)), ("2", D(2025, 3, 2), D(2025, 3, 2)),
                ("3", D(2025, 3, 8), D(2025, 3, 3)), ("4", D(2024, 12, 30), D(2025, 2, 2)), ("4", D(2025, 1, 31), D(2025, 2, 3))]
    got = {(r.loc_num, r.month): tuple(r)[2:] for r in project_downtime(
        spark.createDataFrame(projects, CONFORMED["projects"])).collect()}
    assert got == {("1", D(2025, 3, 1)): (2, 12, 8, 4), ("4", D(2024, 12, 1)): (1, 2, 2, 0), ("4", D(2025, 1, 1)): (2, 27, 27, 0),
                   ("4", D(2025, 2, 1)): (2, 2, 2, 0)}


def months(first, n):
    return [D(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1) for k in range(n)]


def test_fitted_rates_find_planted_growth(spark):
    span = months(D(2025, 7, 1), 12)
    history = [(loc, m, None, 20, scale * 1.03 ** (k / 12)) for loc, scale in (("1", 1.0), ("2", 50.0)) for k, m in enumerate(span)]
    history += [("1", D(2025, 6, 1), None, 20, 99.0), ("2", span[3], None, 21, math.nan), ("2", span[3], None, 21, -1.0),
                ("3", span[0], None, 20, 1.0)]
    locations = [(loc, D(2026, 7, 20), 120, D(2000, 1, 1), D(2200, 1, 1), kind, None) for loc, kind in (
        ("1", "STD"), ("2", "STD"), ("3", "STD"), ("3", "ALT"))]
    got = fitted_inflation_rates(spark.createDataFrame(locations, CONFORMED["locations"]),
                                 spark.createDataFrame(history, CONFORMED["sales_monthly"])).collect()
    assert [(r.location_type_code, r.n_rows, r.n_locations) for r in got] == [("STD", 25, 3)]
    assert got[0].fitted_rate == pytest.approx(1.03) and got[0].assumed_rate == pytest.approx(1.01 + 0.015 * 7 / 12)


def best_split(growth, least=12, penalty=0.0001):
    """The smallest cost over all splits, tried one by one."""
    def spread(part):
        mean = sum(part) / len(part)
        return sum((x - mean) ** 2 for x in part) + penalty
    best = {0: 0.0}
    for end in range(least, len(growth) + 1):
        best[end] = min((best[k] + spread(growth[k:end]) for k in best if end - k >= least), default=math.inf)
    return best[len(growth)]


def test_growth_segments_have_the_smallest_cost(spark):
    rng = random.Random(3)
    history, growths = [], {}
    for loc in range(40):
        n = rng.choice((1, 11, 12, 13, 30, 60, 170))
        level, at, rate = 1.0, 0, 0.0
        series = months(D(2010, 1, 1), 200)
        rows, growth = [(series[0], level)], []
        for k in range(n):
            if k % 17 == 0:
                rate = rng.choice((0.0, 0.002, 0.01))
            gap = rng.choice((1, 1, 1, 2)) if at + 2 * (n - k) < 199 else 1
            step = rate + rng.gauss(0, 0.002)
            at, level = at + gap, level * math.exp(step * gap)
            rows.append((series[at], level))
            growth.append(step)
        growths[str(loc)] = growth
        history += [(str(loc), m, None, 20, x) for m, x in rows]
    history += [("00000", m, None, None, 1.0) for m in months(D(2020, 1, 1), 30)]
    table = spark.createDataFrame(history, CONFORMED["sales_monthly"])
    got = {}
    for r in sorted(price_growth_segments(table).collect(), key=lambda r: r.first_month):
        got.setdefault(r.loc_num, []).append(r)
    assert set(got) == {loc for loc, growth in growths.items() if len(growth) >= 12}
    for loc, segments in got.items():
        growth, at, cost = growths[loc], 0, 0.0
        for s in segments:
            part = growth[at:at + s.n_values]
            mean = sum(part) / len(part)
            assert s.n_values >= 12 and s.annual_rate == pytest.approx(math.exp(12 * mean))
            cost += sum((x - mean) ** 2 for x in part) + 0.0001
            at += s.n_values
        assert at == len(growth) and cost == pytest.approx(best_split(growth), abs=1e-9)
        assert all(a.last_month < b.first_month for a, b in zip(segments, segments[1:]))
    assert any(len(segments) > 2 for segments in got.values())
    assert price_growth_segments(table.limit(0)).collect() == []
