"""Run-log reports against their expected-result SQL, and the percentile sketch against exact ranks."""

from __future__ import annotations

import math

import pytest

from compare import assert_same
from duck_tables import duck
from refinery.plans import runlog

NAMES = ["audit_stage_summary", "audit_latest_status", "audit_error_counts", "missed_stage_days",
         "audit_daily_record_volume", "audit_duration_outliers"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", NAMES)
def test_runlog_report_matches_expected_sql(spark, folder, name):
    assert_same(getattr(runlog, name)(spark, folder), duck(folder), getattr(runlog, name.upper() + "_SQL"))


def test_stage_duration_percentiles_within_one_percent(spark, folder):
    got = {r["layer"]: r for r in runlog.stage_duration_percentiles(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute(f"""
        SELECT layer, list_sort(list((epoch_us(end_time) - epoch_us(start_time)) / 1e6))
        FROM ({runlog.RUNS_SQL}) WHERE end_time IS NOT NULL AND end_time >= start_time GROUP BY layer
    """).fetchall()
    assert set(got) == {r[0] for r in rows}
    for layer, values in rows:
        assert got[layer]["runs"] == len(values)
        for p, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            exact = values[max(1, math.ceil(p * len(values))) - 1]
            assert abs(got[layer][name] - exact) <= 0.01 * abs(exact) + 1e-9, (layer, name)
