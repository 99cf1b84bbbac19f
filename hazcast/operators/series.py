"""Daily regional rainfall series: loading, validation, windows and labels.

Partitioning: a series is keyed by ``(region, obs_date)``. :func:`daily_series`
collapses repeated rows with a map-side combined aggregate before the first
shuffle, so copies of a file never pile up in one task, then hash-partitions
the de-duplicated series once on ``region``; every trailing window, the
per-region percentile and monthly roll-ups reuse that partitioning. A
region's series holds one row per calendar day, so even a region with an
outsized share of the data stays a few thousand rows per year in its task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazcast.functions.values import as_flag, month_start, nan_to_null, season_features

DEFAULT_WIDTHS = (3, 7, 10)


def daily_series(raw: DataFrame, keys: Sequence[str] = ("region",),
                 value: str = "rainfall_mm", check_conflicts: bool = True) -> DataFrame:
    """One row per ``(keys, obs_date)``; NaN read as null; repeats counted once.

    Two rows for the same key and date with different values fail the job
    (the check runs inside the aggregate, so it costs no extra pass).
    """
    keys = list(keys)
    v = nan_to_null(F.col(value))
    df = raw.select(*keys, "obs_date", v.alias(value))
    agg = df.groupBy(*keys, "obs_date").agg(
        F.max(value).alias("_hi"), F.min(value).alias("_lo"),
        F.count(value).alias("_nv"), F.count(F.lit(1)).alias("_n"))
    out = F.col("_hi")
    if check_conflicts:
        conflict = (F.col("_hi") != F.col("_lo")) | (
            (F.col("_nv") > 0) & (F.col("_nv") < F.col("_n")))
        msg = F.concat(F.lit("conflicting values for one day: "),
                       *[F.concat(F.col(k).cast("string"), F.lit(" ")) for k in keys],
                       F.col("obs_date").cast("string"))
        out = F.when(conflict, F.raise_error(msg)).otherwise(F.col("_hi"))
    series = agg.select(*keys, "obs_date", out.cast("double").alias(value))
    return series.repartition(*keys) if keys else series


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no row (one small probe job)."""
    if df.isEmpty():
        raise ValueError(f"{what}: no input rows")
    return df


def trailing_sums(series: DataFrame, value: str = "rainfall_mm",
                  widths: Sequence[int] = DEFAULT_WIDTHS, keys: Sequence[str] = ("region",),
                  order: str = "obs_date", prefix: str = "rain_") -> DataFrame:
    """Sums over the current row and the ``n - 1`` rows before it.

    Rows, not days: a gap widens the window. Missing values are skipped and
    an all-missing window is null. All widths share one window node.
    """
    base = Window.partitionBy(*keys).orderBy(order)
    cols = [F.sum(value).over(base.rowsBetween(-(n - 1), 0)).alias(f"{prefix}{n}d")
            for n in widths]
    return series.select("*", *cols)


def with_season(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    doy, month = season_features(date_col)
    return df.withColumn("doy", doy).withColumn("month", month)


def quantile_threshold(value: str = "rain_7d", q: float = 0.9, approx: bool = False,
                       accuracy: int = 10000) -> Column:
    """Exact quantile with linear interpolation, or the approximate one."""
    if approx:
        return F.percentile_approx(value, q, accuracy)
    return F.percentile(value, q)


def flood_thresholds(features: DataFrame, value: str = "rain_7d", q: float = 0.9,
                     keys: Sequence[str] = ("region",), approx: bool = False) -> DataFrame:
    """Per key: count of non-null values and their ``q`` quantile."""
    return features.groupBy(*keys).agg(
        F.count(value).alias("n_values"),
        quantile_threshold(value, q, approx).alias("threshold"))


def label_by_quantile(features: DataFrame, value: str = "rain_7d", q: float = 0.9,
                      keys: Sequence[str] = ("region",), label: str = "flooded",
                      approx: bool = False) -> DataFrame:
    """Label 1 where ``value`` is at or above its key's quantile, else 0.

    The quantile is a window aggregate over the key's partition, so it needs
    no join back and no extra shuffle.
    """
    w = Window.partitionBy(*keys)
    t = quantile_threshold(value, q, approx).over(w)
    return (features.withColumn("threshold", t)
            .withColumn(label, as_flag(F.col(value) >= F.col("threshold"))))


def flood_features(series: DataFrame) -> DataFrame:
    """Flood model inputs and label for every region-day.

    Columns: region, obs_date, rain, rain_3d, rain_7d, rain_10d, doy, month,
    threshold, flooded.
    """
    df = trailing_sums(series)
    df = with_season(df).withColumnRenamed("rainfall_mm", "rain")
    return label_by_quantile(df)


def series_gaps(raw: DataFrame, keys: Sequence[str] = ("region",)) -> DataFrame:
    """Per key: date range, dates present, absent days, missing values, repeats."""
    keys = list(keys)
    v = nan_to_null(F.col("rainfall_mm"))
    per_day = (raw.select(*keys, "obs_date", v.alias("rainfall_mm"))
               .groupBy(*keys, "obs_date")
               .agg(F.count(F.lit(1)).alias("_n"), F.count("rainfall_mm").alias("_nv")))
    return per_day.groupBy(*keys).agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum(F.when(F.col("_nv") == 0, 1).otherwise(0)).cast("long").alias("n_missing"),
        F.sum(F.col("_n") - 1).cast("long").alias("n_repeated"),
    ).select(*keys, "first_date", "last_date", "n_days",
             (F.datediff("last_date", "first_date") + 1 - F.col("n_days")).cast("long")
             .alias("n_absent"),
             "n_missing", "n_repeated")


def series_preview(series: DataFrame, n: int = 5, keys: Sequence[str] = ("region",)) -> DataFrame:
    """The ``n`` earliest days of each key (a top-k per group)."""
    w = Window.partitionBy(*keys).orderBy("obs_date")
    return (series.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .select(*keys, "position", "obs_date", "rainfall_mm"))


def monthly_totals(series: DataFrame, keys: Sequence[str] = ("region",)) -> DataFrame:
    """Per key and month: rain total (0 when all missing) and dates present."""
    return (series.groupBy(*keys, month_start("obs_date").alias("month_start"))
            .agg(F.coalesce(F.sum("rainfall_mm"), F.lit(0.0)).alias("rainfall_mm"),
                 F.count(F.lit(1)).alias("n_days")))


def episodes(days: DataFrame, keys: Sequence[str] = ("region",)) -> DataFrame:
    """Runs of successive calendar dates, each as one row.

    ``days`` holds only the days that belong to a run, once each, with
    rainfall_mm, rain_7d and cyclone_day. Dates minus their position are equal
    within a run.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy("obs_date"))
    return (days.withColumn("_run", F.date_sub("obs_date", position)).groupBy(*keys, "_run").agg(
        F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.coalesce(F.sum("rainfall_mm"), F.lit(0.0)).alias("total_mm"), F.max("rain_7d").alias("peak_7d_mm"),
        F.sum("cyclone_day").cast("int").alias("storm_days")).drop("_run"))


def fill_days(series: DataFrame, other: DataFrame) -> DataFrame:
    """Every date of each region, with its value of the series, else the other one (grid_mm), and where it came from."""
    spans = series.groupBy("region").agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
    days = spans.select("region", F.explode(F.sequence("first", "last")).alias("obs_date"))
    both = days.join(series, ["region", "obs_date"], "left").join(other, ["region", "obs_date"], "left")
    source = F.when(F.col("rainfall_mm").isNotNull(), "series").when(F.col("grid_mm").isNotNull(), "grid").otherwise("none")
    return both.select("region", "obs_date", F.coalesce("rainfall_mm", "grid_mm").alias("rainfall_mm"), source.alias("source"))
