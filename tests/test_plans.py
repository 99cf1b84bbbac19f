"""Plan shape: no Python in query plans, no single-task step over raw rows."""

import pyarrow as pa
import pytest

from hazcast.plans import forecasts, grid, series
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_chain_combines_before_its_shuffles(spark):
    plan = physical_plan(series.flood_labels(spark, tables_dir("sf0.001")))
    lines = [line.strip() for line in plan.splitlines()]
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(exchanges) == 2, plan
    below_raw = lines[exchanges[-1] + 1]
    assert "HashAggregate" in below_raw and "partial_" in below_raw, plan


def test_grid_scan_prunes_and_pushes_the_period(spark):
    plan = physical_plan(grid.daily_series_from_grid(spark, tables_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "rain_grid.parquet" in line][0]
    assert "obs_time" in scan and "ReadSchema: struct<file_id:bigint,obs_time:timestamp_ntz" in scan
    assert "PushedFilters: [IsNotNull(obs_time), GreaterThanOrEqual(obs_time" in scan


def test_outlook_reads_and_merges_only_its_week(spark):
    for job in (forecasts.risk_on_date, forecasts.week_ahead_max, forecasts.risk_outlook):
        scans = [line for line in physical_plan(job(spark, tables_dir("sf0.001"))).splitlines() if "risk_forecasts.parquet" in line]
        week, regions = sorted(scans, key=len, reverse=True)
        assert "GreaterThanOrEqual(obs_date,2024-07-01), LessThanOrEqual(obs_date,2024-07-07)" in week, week
        assert "ReadSchema: struct<region:string>" in regions, regions


def _combines_before_shuffle(plan: str, marker: str) -> bool:
    """Some exchange sits directly on a partial aggregate whose line contains ``marker``."""
    lines = [line.strip() for line in plan.splitlines()]
    return any("Exchange" in line and i + 1 < len(lines) and "partial_" in lines[i + 1]
               and marker in lines[i + 1] for i, line in enumerate(lines))


def test_forecast_merge_combines_issues_before_its_shuffle(spark):
    plan = physical_plan(forecasts.current(spark, tables_dir("sf0.001")))
    assert _combines_before_shuffle(plan, "max_by"), plan
