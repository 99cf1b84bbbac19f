"""Reports that look back, against SQL and by hand. Storms, warnings and rain of the small cases are made up."""

import datetime as dt

import pytest
from hazcast.operators import series as S
from hazcast.operators import storms as T
from tests.conftest import tables_dir


def day(k):
    return dt.date(2024, 2, 27) + dt.timedelta(days=k)


def test_days_are_filled_from_the_grid_only_where_the_series_has_no_value(spark):
    series = spark.createDataFrame([("A", day(0), 0.0), ("A", day(1), None), ("A", day(4), 2.0), ("B", day(1), None)],
                                   "region string, obs_date date, rainfall_mm double")
    grid = spark.createDataFrame([("A", day(k), 7.0 + k) for k in (0, 1, 3, 5)] + [("A", day(2), None), ("C", day(1), 1.0)],
                                 "region string, obs_date date, grid_mm double")
    assert sorted(map(tuple, S.fill_days(series, grid).collect()), key=str) == sorted([
        ("A", day(0), 0.0, "series"), ("A", day(1), 8.0, "grid"), ("A", day(2), None, "none"), ("A", day(3), 10.0, "grid"),
        ("A", day(4), 2.0, "series"), ("B", day(1), None, "none")], key=str)


def test_a_storm_that_comes_back_counts_only_its_days_in_the_box(spark):
    at = [dt.datetime(2024, 2, 27, 6), dt.datetime(2024, 2, 27, 18), dt.datetime(2024, 2, 28), dt.datetime(2024, 2, 29)]
    fixes = [("s", at[0], 1.0, 1.0, 50.0, None), ("s", at[1], 1.0, 2.0, None, 980.0), ("s", at[2], 9.0, 9.0, 90.0, 900.0),
             ("s", at[3], 2.0, 2.0, None, None), ("s", at[3], 2.0, 2.0, None, None), ("t", at[2], 1.0, 1.0, None, None)]
    fixes = spark.createDataFrame([(s, t, t.date(), *rest) for s, t, *rest in fixes],
                                  "sid string, fix_time timestamp_ntz, obs_date date, lat double, lon double, wind double, pressure double")
    regions = spark.createDataFrame([("A", "storm", 0.0, 2.0, 0.0, 2.0), ("A", "rain", 0.0, 9.0, 0.0, 9.0)],
                                    "region string, kind string, lat_min double, lat_max double, lon_min double, lon_max double")
    rain = spark.createDataFrame([("A", day(0), 3.0), ("A", day(1), None), ("A", day(2), 4.0)],
                                 "region string, obs_date date, rainfall_mm double")
    assert sorted(map(tuple, T.impacts(fixes, regions, rain).collect())) == [
        ("s", "A", at[0], at[3], 2, 50.0, 980.0, 7.0, 4.0), ("t", "A", at[2], at[2], 1, None, None, None, None)]
