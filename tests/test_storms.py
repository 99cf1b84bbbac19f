# Track fixes, forecasts and alerts built in these tests are made up for the tests.

import datetime as dt

import pytest

from hazcast.operators import spatial as SP
from hazcast.operators import storms as T
from hazcast.plans import storms as P
from tests.conftest import compare_with_sql, tables_dir

SQL_CASES = [
    (P.flood_episodes, P.FLOOD_EPISODES_SQL),
    (P.clean_storm_fixes, P.CLEAN_STORM_FIXES_SQL),
    (P.storm_fix_rejects, P.STORM_FIX_REJECTS_SQL),
    (P.storm_record_refresh, P.STORM_RECORD_REFRESH_SQL),
    (P.storm_fixes_in_regions, P.STORM_FIXES_IN_REGIONS_SQL),
    (P.storm_dates, P.STORM_DATES_SQL),
    (P.daily_storm_summary, P.DAILY_STORM_SUMMARY_SQL),
    (P.daily_storm_summary_min_pressure, P.DAILY_STORM_SUMMARY_MIN_PRESSURE_SQL),
    (P.storm_day_flags, P.STORM_DAY_FLAGS_SQL),
    (P.daily_storm_features, P.DAILY_STORM_FEATURES_SQL),
    (P.cyclone_training_table, P.CYCLONE_TRAINING_TABLE_SQL),
    (P.scoring_features, P.SCORING_FEATURES_SQL),
    (P.scoring_features_clipped, P.SCORING_FEATURES_CLIPPED_SQL),
    (P.region_storm_season_summary, P.REGION_STORM_SEASON_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.1"])
def test_storm_jobs_match_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    compare_with_sql(job(spark, folder), sql, folder)


RAW_SCHEMA = ("sid string, iso_time string, lat string, lon string, wmo_wind string, "
              "wmo_pres string, basin string")


def test_bad_text_numbers_become_defaults(spark):
    raw = spark.createDataFrame(
        [("s1", "2024-05-01 03:00:00", "15.0", "75.0", w, p, "NI")
         for w, p in [(" ", "kts"), ("kts", "NaN"), ("NaN", "1d"), ("1d", " ")]], RAW_SCHEMA)
    rows = T.clean_fixes(raw).collect()
    assert {(r.wind, r.pressure) for r in rows} == {(0.0, 1013.0)}


def test_missing_columns_are_all_named(spark):
    raw = spark.createDataFrame([("s", "x")], "sid string, iso_time string")
    with pytest.raises(ValueError, match="lat.*lon.*wmo_wind.*wmo_pres.*basin"):
        T.clean_fixes(raw)


def test_padded_headers_are_trimmed(spark):
    raw = spark.createDataFrame([("s", "2024-05-01T06:00:00", "15", "75", "40", "990", "NI")],
                                RAW_SCHEMA).toDF(" sid", "iso_time ", " lat", "lon", "wmo_wind",
                                                 "wmo_pres", "basin ")
    rows = T.clean_fixes(raw).collect()
    assert rows[0].fix_time == dt.datetime(2024, 5, 1, 6) and rows[0].wind == 40.0


def test_min_pressure_option_and_masking_by_default(spark):
    raw = spark.createDataFrame(
        [("s", "2024-05-01 03:00:00", "15", "75", "60", "950", "NI"),
         ("s", "2024-05-01 21:00:00", "15", "75", " ", " ", "NI")], RAW_SCHEMA)
    fx = T.clean_fixes(raw)
    hi = T.daily_summary(fx).collect()[0]
    lo = T.daily_summary(fx, pressure_agg="min").collect()[0]
    assert (hi.wind, hi.pressure, hi.n_fixes) == (60.0, 1013.0, 2)
    assert lo.pressure == 950.0


def test_boxes_include_edges_and_overlap(spark):
    regions = spark.createDataFrame(
        [("KA", "rain", 11.5, 18.5, 73.0, 78.6), ("KA", "storm", 11.5, 18.5, 70.5, 78.6),
         ("B", "storm", 11.5, 12.0, 78.0, 79.0)],
        "region string, kind string, lat_min double, lat_max double, lon_min double, lon_max double")
    pts = spark.createDataFrame([(1, 15.0, 71.0), (2, 11.5, 78.6), (3, None, 75.0)],
                                "id int, lat double, lon double")
    rain = {(r.region, r.id) for r in SP.attach_boxes(pts, SP.region_boxes(regions, "rain")).collect()}
    storm = {(r.region, r.id) for r in SP.attach_boxes(pts, SP.region_boxes(regions, "storm")).collect()}
    assert rain == {("KA", 2)}
    assert storm == {("KA", 1), ("KA", 2), ("B", 2)}


def test_days_without_fix_get_defaults_and_each_day_once(spark):
    days = spark.createDataFrame([("KA", dt.date(2024, 5, 1)), ("KA", dt.date(2024, 5, 2))],
                                 "region string, obs_date date")
    fx = spark.createDataFrame(
        [("s", "NI", dt.datetime(2024, 5, 2, h), dt.date(2024, 5, 2), 15.0, 75.0, 30.0 + h, 990.0)
         for h in (0, 6, 12)],
        "sid string, basin string, fix_time timestamp_ntz, obs_date date, lat double, "
        "lon double, wind double, pressure double")
    out = sorted(T.attach_storms(days, T.daily_summary(fx), keys=()).collect())
    assert [(r.wind, r.pressure, r.cyclone_day) for r in out] == [(0.0, 1013.0, 0), (42.0, 990.0, 1)]


def test_semi_join_keeps_exactly_the_points_some_box_holds(spark):
    regions = spark.createDataFrame(
        [("A", "rain", 10.0, 10.5, 70.0, 70.5), ("B", "rain", 10.25, 11.75, 70.25, 72.0),
         ("C", "rain", -1.0, -0.5, 179.0, 179.5)],
        "region string, kind string, lat_min double, lat_max double, lon_min double, lon_max double")
    pts = spark.createDataFrame(
        [(i, 9.75 + 0.25 * (i % 9), 69.75 + 0.25 * (i // 9)) for i in range(90)]
        + [(100, None, 70.0), (101, -0.5, 179.5), (102, -0.75, 180.0)],
        "id int, lat double, lon double")
    boxes = SP.region_boxes(regions, "rain")
    kept = sorted(r.id for r in SP.within_boxes(pts, boxes).collect())
    joined = sorted({r.id for r in SP.attach_boxes(pts, boxes).collect()})
    assert kept == joined and 101 in kept and 100 not in kept and 102 not in kept


def test_released_storms_replace_their_old_tracks(spark):
    def fix(sid, time, day=None):
        released = dt.datetime(2025, 1, day) if day else None
        return sid, "NI", time, " 12.5", "80", " ", None, released

    columns = "sid string, basin string, iso_time string, lat string, lon string, wmo_wind string, wmo_pres string"
    old = [fix("a", "t1"), fix("a", "t2"), fix("b", "t1"), fix("b", "t1"), fix("b", None), fix("A", "t1")]
    new = [fix("a", "t1", 2), fix("a", "t3", 2), fix("a", "t3", 2), fix("a", "t9", 1), fix("c", "n/a", 1)]
    record = spark.createDataFrame([r[:7] for r in old], columns)
    releases = spark.createDataFrame(new, columns + ", released_at timestamp_ntz")
    expected = {fix("a", "t1", 2), fix("a", "t3", 2), fix("b", "t1"), fix("b", None), fix("A", "t1"), fix("c", "n/a", 1)}
    refreshed = T.refresh_tracks(record, releases)
    assert sorted(map(tuple, refreshed.collect()), key=str) == sorted(expected, key=str)
    # Merging release by release, in any order and twice, changes nothing.
    stepwise = record
    for day in (2, 1, 2):
        stepwise = T.refresh_tracks(stepwise, releases.where(f"day(released_at) = {day}"))
    assert sorted(map(tuple, stepwise.collect()), key=str) == sorted(expected, key=str)
    with pytest.raises(ValueError, match="wmo_wind.*wmo_pres"):
        T.refresh_tracks(record.drop("wmo_wind", "wmo_pres"), releases)
