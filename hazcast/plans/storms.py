"""Jobs over storm-track fixes and the storm features of the daily series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazcast.operators import series as S
from hazcast.operators import storms as T
from hazcast.plans.series import DAILY_SERIES_SQL, FLOOD_LABELS_SQL, flooded_days, load_series
from hazcast.session import job_folder
from hazcast.sources import tables
from hazcast.sources.sinks import write_and_read, write_table

SCORING_YEAR = 2024


def fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.clean_fixes(tables.storm_fixes(spark, tables_dir))


def clean_storm_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed storm fixes; rows whose time does not parse go to quarantine."""
    raw = tables.storm_fixes(spark, tables_dir)
    rejects = T.fix_rejects(raw).where(F.col("reason") == "bad_time")
    write_table(rejects, job_folder(spark, tables_dir, "storm_fix_quarantine"))
    return T.clean_fixes(raw)


def storm_fix_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that cannot serve as fixes, with the reason."""
    return T.fix_rejects(tables.storm_fixes(spark, tables_dir))


def current_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The storm record brought up to date with the track releases (no write)."""
    return T.refresh_tracks(tables.storm_fixes(spark, tables_dir), tables.track_releases(spark, tables_dir))


def storm_record_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the storm record up to date with the track releases and store it.

    A storm in a newer release gets that track in place of its old one; all
    other storms keep theirs. Missing columns fail, all of them named.
    """
    return write_and_read(current_tracks(spark, tables_dir), job_folder(spark, tables_dir, "storm_record"))


def storm_fixes_in_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fix once per region whose storm box contains it."""
    out = T.fixes_in_regions(fixes(spark, tables_dir), tables.regions(spark, tables_dir))
    return out.select("region", "sid", "fix_time", "obs_date", "lat", "lon", "wind", "pressure")


def storm_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates with at least one fix anywhere."""
    return T.storm_dates(fixes(spark, tables_dir))


def daily_storm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: highest wind, highest pressure and number of fixes."""
    return T.daily_summary(fixes(spark, tables_dir))


def daily_storm_summary_min_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: highest wind, lowest pressure and number of fixes."""
    return T.daily_summary(fixes(spark, tables_dir), pressure_agg="min")


def _regional_storm_days(spark: SparkSession, tables_dir: str, days: DataFrame) -> DataFrame:
    return T.regional_storm_days(days, fixes(spark, tables_dir), tables.regions(spark, tables_dir))


def storm_day_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region-day: 1 when a fix fell inside the region's storm box."""
    days = load_series(spark, tables_dir).select("region", "obs_date")
    return _regional_storm_days(spark, tables_dir, days).select("region", "obs_date", "cyclone_day")


def daily_storm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region-day: strongest wind and pressure of in-box fixes (0 / 1013 if none)."""
    days = load_series(spark, tables_dir).select("region", "obs_date")
    return _regional_storm_days(spark, tables_dir, days).select("region", "obs_date", "wind", "pressure")


def region_storm_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and storm season: fixes, storms, storm days and extremes in its storm box.

    Shows before training whether a region has any storm-day label at all.
    """
    return T.season_profile(tables.storm_fixes(spark, tables_dir), tables.regions(spark, tables_dir))


def flood_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flood labels as episodes: successive flooded days, their rainfall and the storms near them."""
    return S.episodes(_regional_storm_days(spark, tables_dir, flooded_days(spark, tables_dir)))


CYCLONE_TABLE_COLUMNS = ["region", "obs_date", "rainfall_mm", "rain_3d", "rain_7d", "rain_10d",
                         "wind", "pressure", "cyclone_day"]


def cyclone_table(spark: SparkSession, tables_dir: str, tracks: DataFrame | None = None) -> DataFrame:
    """Cyclone features and storm-day label per region-day (no write).

    Storms come from the storm-fix table, or from `tracks`.
    """
    raw = tracks if tracks is not None else tables.storm_fixes(spark, tables_dir)
    T.require_columns(T.trim_headers(raw), T.REQUIRED_STORM_COLUMNS)
    days = S.trailing_sums(load_series(spark, tables_dir))
    out = T.regional_storm_days(days, T.clean_fixes(raw), tables.regions(spark, tables_dir))
    return out.select(*CYCLONE_TABLE_COLUMNS)


def cyclone_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the cyclone model's features and label."""
    return write_and_read(cyclone_table(spark, tables_dir),
                          job_folder(spark, tables_dir, "cyclone_training_table"))


SCORING_COLUMNS = ["region", "obs_date", "rainfall_mm", "rain_3d", "rain_7d", "rain_10d",
                   "doy", "month", "wind", "pressure", "cyclone_flag"]


def year_series(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    """The daily series of one year, cut before any window is computed."""
    raw = tables.daily_rain(spark, tables_dir).select("region", "obs_date", "rainfall_mm")
    raw = raw.where(F.col("obs_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31)))
    return S.daily_series(raw)


def scoring_days(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    return S.with_season(S.trailing_sums(year_series(spark, tables_dir, year)))


def features_for_scoring(spark: SparkSession, tables_dir: str, year: int = SCORING_YEAR,
                         clip_storms: bool = False) -> DataFrame:
    """Scoring-time features for one year.

    By default storms are taken from every fix, wherever it lies, and joined
    on the date alone; ``clip_storms`` applies each region's storm box as in
    training.
    """
    days = scoring_days(spark, tables_dir, year)
    f = fixes(spark, tables_dir)
    if clip_storms:
        out = T.regional_storm_days(days, f, tables.regions(spark, tables_dir), flag="cyclone_flag")
    else:
        out = T.attach_storms(days, T.daily_summary(f), keys=(), flag="cyclone_flag")
    return out.select(*SCORING_COLUMNS)


def scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring features for 2024 with storms from every fix, regardless of position."""
    return features_for_scoring(spark, tables_dir)


def scoring_features_clipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring features for 2024 with storms clipped to each region's storm box."""
    return features_for_scoring(spark, tables_dir, clip_storms=True)


# Storm fixes parsed as the jobs parse them, in SQL.
FIXES_SQL = r"""
SELECT sid, basin, fix_time, CAST(fix_time AS DATE) AS obs_date, lat_v AS lat, lon_v AS lon,
       coalesce(wind_v, 0.0) AS wind, coalesce(pres_v, 1013.0) AS pressure
FROM (
  SELECT sid, basin,
    CASE WHEN regexp_matches(trim(iso_time),
              '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]$')
         THEN try_strptime(replace(trim(iso_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS fix_time,
    CASE WHEN regexp_matches(trim(lat), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN CAST(trim(lat) AS DOUBLE) END AS lat_v,
    CASE WHEN regexp_matches(trim(lon), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN CAST(trim(lon) AS DOUBLE) END AS lon_v,
    CASE WHEN regexp_matches(trim(wmo_wind), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN CAST(trim(wmo_wind) AS DOUBLE) END AS wind_v,
    CASE WHEN regexp_matches(trim(wmo_pres), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN CAST(trim(wmo_pres) AS DOUBLE) END AS pres_v
  FROM storm_fixes)
WHERE fix_time IS NOT NULL
"""

CLEAN_STORM_FIXES_SQL = FIXES_SQL

STORM_FIX_REJECTS_SQL = r"""
SELECT sid, iso_time, reason FROM (
  SELECT sid, iso_time,
    CASE WHEN NOT coalesce(regexp_matches(trim(iso_time),
              '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]$'), false)
              OR try_strptime(replace(trim(iso_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL
         THEN 'bad_time'
         WHEN NOT coalesce(regexp_matches(trim(lat), '^[+-]?[0-9]+(\.[0-9]+)?$'), false)
              OR NOT coalesce(regexp_matches(trim(lon), '^[+-]?[0-9]+(\.[0-9]+)?$'), false)
         THEN 'bad_position' END AS reason
  FROM storm_fixes)
WHERE reason IS NOT NULL
"""

STORM_FIXES_IN_REGIONS_SQL = f"""
WITH f AS ({FIXES_SQL}),
     b AS (SELECT DISTINCT region, lat_min, lat_max, lon_min, lon_max FROM regions WHERE kind = 'storm')
SELECT b.region, f.sid, f.fix_time, f.obs_date, f.lat, f.lon, f.wind, f.pressure
FROM f JOIN b ON f.lat BETWEEN b.lat_min AND b.lat_max AND f.lon BETWEEN b.lon_min AND b.lon_max
"""

STORM_DATES_SQL = f"SELECT DISTINCT obs_date FROM ({FIXES_SQL})"

DAILY_STORM_SUMMARY_SQL = f"""
SELECT obs_date, max(wind) AS wind, max(pressure) AS pressure, count(*) AS n_fixes
FROM ({FIXES_SQL}) GROUP BY obs_date
"""

DAILY_STORM_SUMMARY_MIN_PRESSURE_SQL = f"""
SELECT obs_date, max(wind) AS wind, min(pressure) AS pressure, count(*) AS n_fixes
FROM ({FIXES_SQL}) GROUP BY obs_date
"""

_REGION_STORM_DAYS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
     t AS (SELECT region, obs_date, rainfall_mm,
             sum(rainfall_mm) OVER (PARTITION BY region ORDER BY obs_date
                                    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rain_3d,
             sum(rainfall_mm) OVER (PARTITION BY region ORDER BY obs_date
                                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rain_7d,
             sum(rainfall_mm) OVER (PARTITION BY region ORDER BY obs_date
                                    ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rain_10d
           FROM s),
     g AS (SELECT region, obs_date, max(wind) AS wind, max(pressure) AS pressure
           FROM ({STORM_FIXES_IN_REGIONS_SQL}) GROUP BY region, obs_date)
SELECT t.*, coalesce(g.wind, 0.0) AS wind, coalesce(g.pressure, 1013.0) AS pressure,
       CAST(g.region IS NOT NULL AS INTEGER) AS cyclone_day
FROM t LEFT JOIN g USING (region, obs_date)
"""

STORM_DAY_FLAGS_SQL = f"SELECT region, obs_date, cyclone_day FROM ({_REGION_STORM_DAYS_SQL})"

DAILY_STORM_FEATURES_SQL = f"SELECT region, obs_date, wind, pressure FROM ({_REGION_STORM_DAYS_SQL})"

CYCLONE_TRAINING_TABLE_SQL = f"""
SELECT region, obs_date, rainfall_mm, rain_3d, rain_7d, rain_10d, wind, pressure, cyclone_day
FROM ({_REGION_STORM_DAYS_SQL})
"""

_YEAR_FEATURES_SQL = f"""
WITH s AS (SELECT * FROM ({DAILY_SERIES_SQL})
           WHERE obs_date BETWEEN DATE '{SCORING_YEAR}-01-01' AND DATE '{SCORING_YEAR}-12-31')
SELECT region, obs_date, rainfall_mm,
  sum(rainfall_mm) OVER (PARTITION BY region ORDER BY obs_date
                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rain_3d,
  sum(rainfall_mm) OVER (PARTITION BY region ORDER BY obs_date
                         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rain_7d,
  sum(rainfall_mm) OVER (PARTITION BY region ORDER BY obs_date
                         ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rain_10d,
  CAST(dayofyear(obs_date) AS INTEGER) AS doy, CAST(month(obs_date) AS INTEGER) AS month
FROM s
"""

SCORING_FEATURES_SQL = f"""
WITH d AS ({_YEAR_FEATURES_SQL}),
     g AS (SELECT obs_date, max(wind) AS wind, max(pressure) AS pressure
           FROM ({FIXES_SQL}) GROUP BY obs_date)
SELECT d.region, d.obs_date, d.rainfall_mm, d.rain_3d, d.rain_7d, d.rain_10d, d.doy, d.month,
       coalesce(g.wind, 0.0) AS wind, coalesce(g.pressure, 1013.0) AS pressure,
       CAST(g.obs_date IS NOT NULL AS INTEGER) AS cyclone_flag
FROM d LEFT JOIN g USING (obs_date)
"""

SCORING_FEATURES_CLIPPED_SQL = f"""
WITH d AS ({_YEAR_FEATURES_SQL}),
     g AS (SELECT region, obs_date, max(wind) AS wind, max(pressure) AS pressure
           FROM ({STORM_FIXES_IN_REGIONS_SQL}) GROUP BY region, obs_date)
SELECT d.region, d.obs_date, d.rainfall_mm, d.rain_3d, d.rain_7d, d.rain_10d, d.doy, d.month,
       coalesce(g.wind, 0.0) AS wind, coalesce(g.pressure, 1013.0) AS pressure,
       CAST(g.region IS NOT NULL AS INTEGER) AS cyclone_flag
FROM d LEFT JOIN g USING (region, obs_date)
"""

REGION_STORM_SEASON_SUMMARY_SQL = r"""
WITH p AS (
  SELECT sid,
    CASE WHEN regexp_matches(trim(season), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN CAST(CAST(trim(season) AS DOUBLE) AS INTEGER) END AS season,
    CASE WHEN regexp_matches(trim(iso_time),
              '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]$')
         THEN try_strptime(replace(trim(iso_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS fix_time,
    CASE WHEN regexp_matches(trim(lat), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(lat) AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(trim(lon), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(lon) AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(trim(wmo_wind), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN CAST(trim(wmo_wind) AS DOUBLE) END AS wind,
    CASE WHEN regexp_matches(trim(wmo_pres), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN CAST(trim(wmo_pres) AS DOUBLE) END AS pressure
  FROM storm_fixes),
b AS (SELECT DISTINCT region, lat_min, lat_max, lon_min, lon_max FROM regions WHERE kind = 'storm')
SELECT b.region, p.season, count(*) AS n_fixes, count(DISTINCT p.sid) AS n_storms,
       count(DISTINCT CAST(p.fix_time AS DATE)) AS storm_days, max(p.wind) AS max_wind,
       min(p.pressure) AS min_pressure
FROM p JOIN b ON p.lat BETWEEN b.lat_min AND b.lat_max AND p.lon BETWEEN b.lon_min AND b.lon_max
WHERE p.fix_time IS NOT NULL
GROUP BY b.region, p.season
"""

STORM_RECORD_REFRESH_SQL = """
WITH latest AS (SELECT sid, max(released_at) AS released_at FROM track_releases GROUP BY sid)
SELECT DISTINCT sid, basin, iso_time, lat, lon, wmo_wind, wmo_pres, released_at
FROM track_releases SEMI JOIN latest USING (sid, released_at)
UNION ALL
SELECT DISTINCT sid, basin, iso_time, lat, lon, wmo_wind, wmo_pres, CAST(NULL AS TIMESTAMP)
FROM storm_fixes ANTI JOIN latest USING (sid)
"""

FLOOD_EPISODES_SQL = f"""
WITH d AS (SELECT l.region, l.obs_date, l.rain_7d, s.rainfall_mm, f.cyclone_day,
                  l.obs_date - CAST(row_number() OVER (PARTITION BY l.region ORDER BY l.obs_date) AS INTEGER) AS run
           FROM ({FLOOD_LABELS_SQL}) l JOIN ({DAILY_SERIES_SQL}) s USING (region, obs_date)
           JOIN ({STORM_DAY_FLAGS_SQL}) f USING (region, obs_date) WHERE l.flooded = 1)
SELECT region, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       coalesce(sum(rainfall_mm), 0.0) AS total_mm, max(rain_7d) AS peak_7d_mm, CAST(sum(cyclone_day) AS INTEGER) AS storm_days
FROM d GROUP BY region, run
"""
