"""Storm-track fixes: cleaning, quarantine, daily summaries and region flags.

Track files arrive as text. Times and numbers are parsed with pattern-guarded
built-in expressions; rows whose time does not parse are quarantined, not
fixes. Missing wind becomes 0 and missing pressure 1013 hPa before any
aggregation, so a fix with no pressure reading counts as 1013.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazcast.functions.values import as_flag, day_of, parse_number_lenient, parse_time_lenient
from hazcast.operators.spatial import attach_boxes, region_boxes

REQUIRED_STORM_COLUMNS = ("sid", "iso_time", "lat", "lon", "wmo_wind", "wmo_pres", "basin")

# Filled in where a fix has no usable reading.
DEFAULT_WIND = 0.0
DEFAULT_PRESSURE = 1013.0

FIX_COLUMNS = ["sid", "basin", "fix_time", "obs_date", "lat", "lon", "wind", "pressure"]


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip spaces around column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail, naming every missing column, before any job runs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def parse_tracks(raw: DataFrame, required: Sequence[str] = REQUIRED_STORM_COLUMNS) -> DataFrame:
    """Raw text plus typed ``fix_time``, ``lat_v``, ``lon_v``, ``wind_v``, ``pres_v``."""
    df = require_columns(trim_headers(raw), required)
    extra = [c for c in required if c not in REQUIRED_STORM_COLUMNS]
    return df.select(
        "sid", "basin", "iso_time", "lat", "lon", *extra,
        parse_time_lenient("iso_time").alias("fix_time"),
        parse_number_lenient("lat").alias("lat_v"),
        parse_number_lenient("lon").alias("lon_v"),
        parse_number_lenient("wmo_wind").alias("wind_v"),
        parse_number_lenient("wmo_pres").alias("pres_v"))


def clean_fixes(raw: DataFrame, required: Sequence[str] = REQUIRED_STORM_COLUMNS) -> DataFrame:
    """Typed fixes: one per row whose time parses, defaults filled, repeats kept."""
    p = parse_tracks(raw, required)
    return p.where(F.col("fix_time").isNotNull()).select(
        "sid", "basin", "fix_time", day_of("fix_time").alias("obs_date"),
        F.col("lat_v").alias("lat"), F.col("lon_v").alias("lon"),
        F.coalesce("wind_v", F.lit(DEFAULT_WIND)).alias("wind"),
        F.coalesce("pres_v", F.lit(DEFAULT_PRESSURE)).alias("pressure"))


def fix_rejects(raw: DataFrame, required: Sequence[str] = REQUIRED_STORM_COLUMNS) -> DataFrame:
    """Rows that cannot serve as fixes: bad time, or good time and bad position."""
    p = parse_tracks(raw, required)
    reason = (F.when(F.col("fix_time").isNull(), F.lit("bad_time"))
              .when(F.col("lat_v").isNull() | F.col("lon_v").isNull(), F.lit("bad_position")))
    return (p.select("sid", "iso_time", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


RECORD_COLUMNS = ["sid", "basin", "iso_time", "lat", "lon", "wmo_wind", "wmo_pres", "released_at"]


def refresh_tracks(record: DataFrame, releases: DataFrame) -> DataFrame:
    """The storm record with every released storm's track replaced by its latest release.

    A release holds whole tracks, so a storm's older rows go, also fixes that
    the new track no longer has. Rows stay raw text; equal rows count once. The
    record may itself be a refreshed one, with its ``released_at``.
    """
    record = require_columns(trim_headers(record), REQUIRED_STORM_COLUMNS)
    releases = require_columns(trim_headers(releases), (*REQUIRED_STORM_COLUMNS, "released_at"))
    if "released_at" not in record.columns:
        record = record.withColumn("released_at", F.lit(None).cast(releases.schema["released_at"].dataType))
    rows = record.select(*RECORD_COLUMNS).unionByName(releases.select(*RECORD_COLUMNS))
    latest = rows.groupBy("sid").agg(F.max("released_at").alias("_latest"))
    return (rows.join(latest, "sid").where(F.col("released_at").eqNullSafe(F.col("_latest")))
            .select(*RECORD_COLUMNS).distinct())


def daily_summary(fixes: DataFrame, pressure_agg: str = "max",
                  keys: Sequence[str] = ()) -> DataFrame:
    """Per date (and keys): highest wind, highest (or lowest) pressure, fix count."""
    pres = F.max("pressure") if pressure_agg == "max" else F.min("pressure")
    return fixes.groupBy(*keys, "obs_date").agg(
        F.max("wind").alias("wind"), pres.alias("pressure"),
        F.count(F.lit(1)).alias("n_fixes"))


def storm_dates(fixes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return fixes.select(*keys, "obs_date").distinct()


def fixes_in_regions(fixes: DataFrame, regions: DataFrame) -> DataFrame:
    """Each fix once per region whose storm box contains it."""
    return attach_boxes(fixes, region_boxes(regions, "storm"))


def attach_storms(days: DataFrame, summary: DataFrame, keys: Sequence[str] = ("region",),
                  flag: str = "cyclone_day") -> DataFrame:
    """Left-join a daily storm summary to every day: wind, pressure and a flag.

    Days with no fix get wind 0, pressure 1013 and flag 0; every day is kept
    exactly once because the summary has one row per key and date.
    """
    keys = list(keys)
    s = summary.select(*keys, "obs_date", F.col("wind").alias("_w"),
                       F.col("pressure").alias("_p"), F.col("n_fixes").alias("_nf"))
    joined = days.join(s, on=[*keys, "obs_date"], how="left")
    return (joined
            .withColumn("wind", F.coalesce("_w", F.lit(DEFAULT_WIND)))
            .withColumn("pressure", F.coalesce("_p", F.lit(DEFAULT_PRESSURE)))
            .withColumn(flag, as_flag(F.col("_nf").isNotNull()))
            .drop("_w", "_p", "_nf"))


def season_profile(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region and storm season: fixes, storms, storm days and extremes in its storm box.

    Counts use fixes whose time parses; ``max_wind`` and ``min_pressure`` use
    actual readings only (no defaults), null when a season has none.
    """
    p = parse_tracks(raw, (*REQUIRED_STORM_COLUMNS, "season"))
    fixes = p.where(F.col("fix_time").isNotNull()).select(
        "sid", parse_number_lenient("season").cast("int").alias("season"),
        day_of("fix_time").alias("obs_date"), F.col("lat_v").alias("lat"),
        F.col("lon_v").alias("lon"), F.col("wind_v").alias("wind"), F.col("pres_v").alias("pressure"))
    inside = attach_boxes(fixes, region_boxes(regions, "storm"))
    return inside.groupBy("region", "season").agg(
        F.count(F.lit(1)).alias("n_fixes"), F.count_distinct("sid").alias("n_storms"),
        F.count_distinct("obs_date").alias("storm_days"),
        F.max("wind").alias("max_wind"), F.min("pressure").alias("min_pressure"))


def regional_storm_days(days: DataFrame, fixes: DataFrame, regions: DataFrame,
                        flag: str = "cyclone_day") -> DataFrame:
    """Storm wind, pressure and flag from fixes inside each region's storm box."""
    summary = daily_summary(fixes_in_regions(fixes, regions), keys=["region"])
    return attach_storms(days, summary, keys=["region"], flag=flag)


def located_fixes(raw: DataFrame) -> DataFrame:
    """Typed fixes with a time; missing readings stay missing."""
    return parse_tracks(raw).where(F.col("fix_time").isNotNull()).select(
        "sid", "fix_time", day_of("fix_time").alias("obs_date"), F.col("lat_v").alias("lat"), F.col("lon_v").alias("lon"),
        F.col("wind_v").alias("wind"), F.col("pres_v").alias("pressure"))


def impacts(fixes: DataFrame, regions: DataFrame, series: DataFrame) -> DataFrame:
    """Per storm and region with a fix in its storm box: times, days, extremes there, and rain on those days."""
    days = fixes_in_regions(fixes, regions).groupBy("sid", "region", "obs_date").agg(
        F.min("fix_time").alias("first"), F.max("fix_time").alias("last"), F.max("wind").alias("wind"), F.min("pressure").alias("pressure"))
    return days.join(series, ["region", "obs_date"], "left").groupBy("sid", "region").agg(
        F.min("first").alias("first_fix"), F.max("last").alias("last_fix"), F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("wind").alias("max_wind"), F.min("pressure").alias("min_pressure"),
        F.sum("rainfall_mm").alias("rain_mm"), F.max("rainfall_mm").alias("max_rain_mm"))
