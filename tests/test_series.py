import datetime as dt

import pytest
from pyspark.sql import functions as F

from hazcast.operators import series as S
from hazcast.plans import series as P
from tests.conftest import compare_with_sql, tables_dir

SQL_CASES = [
    (P.load_daily_series, P.LOAD_DAILY_SERIES_SQL),
    (P.daily_series_gaps, P.DAILY_SERIES_GAPS_SQL),
    (P.series_preview, P.SERIES_PREVIEW_SQL),
    (P.trailing_rain_sums, P.TRAILING_RAIN_SUMS_SQL),
    (P.flood_thresholds, P.FLOOD_THRESHOLDS_SQL),
    (P.flood_labels, P.FLOOD_LABELS_SQL),
    (P.flood_positive_counts, P.FLOOD_POSITIVE_COUNTS_SQL),
    (P.flood_training_table, P.FLOOD_TRAINING_TABLE_SQL),
    (P.monthly_rainfall_totals, P.MONTHLY_RAINFALL_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_series_jobs_match_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    compare_with_sql(job(spark, folder), sql, folder)


def test_trailing_sum_skips_missing(spark):
    vals = [1.0, None, 2.0, None, None, None, 4.0]
    df = spark.createDataFrame(
        [("r", dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(vals)],
        "region string, obs_date date, rainfall_mm double")
    got = [r.rain_3d for r in S.trailing_sums(df, widths=(3,)).orderBy("obs_date").collect()]
    assert got == [1.0, 1.0, 3.0, 2.0, 2.0, None, 4.0]


def test_trailing_sum_counts_rows_across_gap_and_year(spark):
    df = spark.createDataFrame(
        [("r", dt.date(2023, 12, 30), 1.0), ("r", dt.date(2023, 12, 31), 2.0),
         ("r", dt.date(2024, 1, 5), 4.0)], "region string, obs_date date, rainfall_mm double")
    got = [r.rain_3d for r in S.trailing_sums(df, widths=(3,)).orderBy("obs_date").collect()]
    assert got == [1.0, 3.0, 7.0]


def test_quantile_interpolates_and_labels_at_or_above(spark):
    df = spark.createDataFrame([("r", float(v)) for v in range(1, 11)], "region string, rain_7d double")
    rows = S.label_by_quantile(df).collect()
    assert all(r.threshold == pytest.approx(9.1) for r in rows)
    assert sum(r.flooded for r in rows) == 1


def test_all_equal_values_are_all_positive(spark):
    df = spark.createDataFrame([("r", 0.1 + 0.2)] * 12 + [("r", None)], "region string, rain_7d double")
    rows = S.label_by_quantile(df).collect()
    assert sum(r.flooded for r in rows) == 12


def test_conflicting_day_fails(spark):
    df = spark.createDataFrame(
        [("r", dt.date(2024, 1, 1), 1.0), ("r", dt.date(2024, 1, 1), 2.0)],
        "region string, obs_date date, rainfall_mm double")
    with pytest.raises(Exception, match="conflicting"):
        S.daily_series(df).collect()


def test_nan_and_repeats_collapse(spark):
    df = spark.createDataFrame(
        [("r", dt.date(2024, 1, 1), float("nan")), ("r", dt.date(2024, 1, 1), None),
         ("r", dt.date(2024, 1, 2), 3.0), ("r", dt.date(2024, 1, 2), 3.0)],
        "region string, obs_date date, rainfall_mm double")
    rows = sorted(S.daily_series(df).collect())
    assert [r.rainfall_mm for r in rows] == [None, 3.0]


def test_empty_input_is_an_error(spark):
    df = spark.createDataFrame([], "region string, obs_date date, rainfall_mm double")
    with pytest.raises(ValueError):
        S.require_rows(df, "daily rainfall")


def test_approx_threshold_rank_within_bound(spark):
    folder = tables_dir("sf0.01")
    exact = {r.region: r for r in P.flood_labels(spark, folder).collect()}
    approx = P.approx_flood_thresholds(spark, folder).collect()
    values = P._rain_7d(spark, folder).where(F.col("rain_7d").isNotNull()).collect()
    by_region = {}
    for r in values:
        by_region.setdefault(r.region, []).append(r.rain_7d)
    for row in approx:
        v = sorted(by_region[row.region])
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == row.threshold]
        assert ranks and any(abs(r - 0.9 * n) <= max(1, 0.001 * n) for r in ranks)
    assert exact


def test_episodes_end_at_gaps_but_not_at_the_year(spark):
    rows = [("A", dt.date(2020, 12, 30), 1.0, 9.0, 0), ("A", dt.date(2020, 12, 31), None, 12.0, 1), ("A", dt.date(2021, 1, 1), 2.0, 10.0, 1),
            ("A", dt.date(2021, 1, 3), None, 8.0, 0), ("B", dt.date(2021, 1, 2), 4.0, 4.0, 0)]
    days = spark.createDataFrame(rows, "region string, obs_date date, rainfall_mm double, rain_7d double, cyclone_day int")
    assert sorted(map(tuple, S.episodes(days).collect())) == [
        ("A", dt.date(2020, 12, 30), dt.date(2021, 1, 1), 3, 3.0, 12.0, 2), ("A", dt.date(2021, 1, 3), dt.date(2021, 1, 3), 1, 0.0, 8.0, 0),
        ("B", dt.date(2021, 1, 2), dt.date(2021, 1, 2), 1, 4.0, 4.0, 0)]
