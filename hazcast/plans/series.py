"""Jobs over the daily regional rainfall series.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Each
``*_SQL`` constant states the same result in plain SQL over the raw tables
(DuckDB dialect); the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazcast.operators import series as S
from hazcast.session import job_folder
from hazcast.sources import tables
from hazcast.sources.sinks import write_and_read


def load_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated daily series (no write)."""
    raw = tables.daily_rain(spark, tables_dir).select("region", "obs_date", "rainfall_mm")
    return S.daily_series(raw)


def load_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every yearly file of every region as one series and store it.

    Fails when the input has no row or when one region-day carries two
    different values; stores the series partitioned by region.
    """
    raw = tables.daily_rain(spark, tables_dir).select("region", "obs_date", "rainfall_mm")
    S.require_rows(raw, "daily rainfall")
    series = S.daily_series(raw)
    return write_and_read(series, job_folder(spark, tables_dir, "daily_series"),
                          partition_by=["region"])


def daily_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: first and last day, days present, absent, missing and repeated."""
    raw = tables.daily_rain(spark, tables_dir).select("region", "obs_date", "rainfall_mm")
    return S.series_gaps(raw)


def series_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five days of each region's series."""
    return S.series_preview(load_series(spark, tables_dir))


def trailing_rain_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-, 7- and 10-row trailing rainfall sums per region and day."""
    return S.trailing_sums(load_series(spark, tables_dir))


def _rain_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.trailing_sums(load_series(spark, tables_dir), widths=(7,))


def flood_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's exact 90th percentile of its 7-day trailing rainfall."""
    return S.flood_thresholds(_rain_7d(spark, tables_dir))


def approx_flood_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`flood_thresholds` with a bounded-memory approximate quantile."""
    return S.flood_thresholds(_rain_7d(spark, tables_dir), approx=True)


def flood_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose 7-day total reaches the region's 90th percentile."""
    df = S.label_by_quantile(_rain_7d(spark, tables_dir))
    return df.select("region", "obs_date", "rain_7d", "threshold", "flooded")


def approx_flood_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flood labels against the approximate thresholds."""
    df = S.label_by_quantile(_rain_7d(spark, tables_dir), approx=True)
    return df.select("region", "obs_date", "rain_7d", "threshold", "flooded")


def flooded_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flood-labelled days with their rainfall."""
    return S.label_by_quantile(_rain_7d(spark, tables_dir)).where("flooded = 1")


def flood_positive_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: days in the series and flood-labelled days."""
    labels = flood_labels(spark, tables_dir)
    return labels.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("flooded").cast("long").alias("n_positive"))


FLOOD_TABLE_COLUMNS = ["region", "obs_date", "rain", "rain_3d", "rain_7d", "rain_10d",
                       "doy", "month", "flooded"]


def flood_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flood features and label per region-day (no write)."""
    return S.flood_features(load_series(spark, tables_dir)).select(*FLOOD_TABLE_COLUMNS)


def flood_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the flood model's features and label."""
    return write_and_read(flood_table(spark, tables_dir),
                          job_folder(spark, tables_dir, "flood_training_table"))


def monthly_rainfall_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rainfall and days present per region and calendar month."""
    return S.monthly_totals(load_series(spark, tables_dir))


# The daily series in SQL: one row per region-day, NaN read as null.
DAILY_SERIES_SQL = """
SELECT region, obs_date,
       max(CASE WHEN NOT isfinite(rainfall_mm) AND NOT isinf(rainfall_mm) THEN NULL ELSE rainfall_mm END) AS rainfall_mm
FROM daily_rain GROUP BY region, obs_date
"""

TRAILING_RAIN_SUMS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT region, obs_date, rainfall_mm,
  sum(rainfall_mm) OVER (PARTITION BY region ORDER BY obs_date
                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rain_3d,
  sum(rainfall_mm) OVER (PARTITION BY region ORDER BY obs_date
                         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rain_7d,
  sum(rainfall_mm) OVER (PARTITION BY region ORDER BY obs_date
                         ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rain_10d
FROM s
"""

LOAD_DAILY_SERIES_SQL = f"SELECT region, obs_date, rainfall_mm FROM ({DAILY_SERIES_SQL})"

FLOOD_THRESHOLDS_SQL = f"""
WITH t AS ({TRAILING_RAIN_SUMS_SQL})
SELECT region, count(rain_7d) AS n_values,
       quantile_cont(rain_7d, 0.9) AS threshold
FROM t GROUP BY region
"""

FLOOD_LABELS_SQL = f"""
WITH t AS ({TRAILING_RAIN_SUMS_SQL}),
     q AS (SELECT region, quantile_cont(rain_7d, 0.9) AS threshold FROM t GROUP BY region)
SELECT t.region, t.obs_date, t.rain_7d, q.threshold,
       CAST(coalesce(t.rain_7d >= q.threshold, false) AS INTEGER) AS flooded
FROM t JOIN q USING (region)
"""

FLOOD_POSITIVE_COUNTS_SQL = f"""
WITH l AS ({FLOOD_LABELS_SQL})
SELECT region, count(*) AS n_days, CAST(sum(flooded) AS BIGINT) AS n_positive
FROM l GROUP BY region
"""

FLOOD_TRAINING_TABLE_SQL = f"""
WITH t AS ({TRAILING_RAIN_SUMS_SQL}),
     q AS (SELECT region, quantile_cont(rain_7d, 0.9) AS threshold FROM t GROUP BY region)
SELECT t.region, t.obs_date, t.rainfall_mm AS rain, t.rain_3d, t.rain_7d, t.rain_10d,
       CAST(dayofyear(t.obs_date) AS INTEGER) AS doy, CAST(month(t.obs_date) AS INTEGER) AS month,
       CAST(coalesce(t.rain_7d >= q.threshold, false) AS INTEGER) AS flooded
FROM t JOIN q USING (region)
"""

DAILY_SERIES_GAPS_SQL = """
WITH d AS (
  SELECT region, obs_date, count(*) AS n,
         count(CASE WHEN NOT isfinite(rainfall_mm) AND NOT isinf(rainfall_mm) THEN NULL ELSE rainfall_mm END) AS nv
  FROM daily_rain GROUP BY region, obs_date)
SELECT region, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) AS n_days,
       CAST(datediff('day', min(obs_date), max(obs_date)) + 1 - count(*) AS BIGINT) AS n_absent,
       CAST(sum(CASE WHEN nv = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_missing,
       CAST(sum(n - 1) AS BIGINT) AS n_repeated
FROM d GROUP BY region
"""

SERIES_PREVIEW_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
     r AS (SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY obs_date) AS INTEGER)
                  AS position, obs_date, rainfall_mm FROM s)
SELECT region, position, obs_date, rainfall_mm FROM r WHERE position <= 5
"""

MONTHLY_RAINFALL_TOTALS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT region, CAST(date_trunc('month', obs_date) AS DATE) AS month_start,
       coalesce(sum(rainfall_mm), 0.0) AS rainfall_mm, count(*) AS n_days
FROM s GROUP BY region, date_trunc('month', obs_date)
"""
