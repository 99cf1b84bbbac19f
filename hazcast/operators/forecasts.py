"""Daily risk forecasts: current rows, decisions, alerts, outlooks and charts.

Forecasts are re-issued by later correction runs. :func:`current_forecasts`
keeps, per region and day, the row with the latest ``issued_at`` (ties to the
larger ``run_id``), reducing each map partition's issues before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazcast.functions import messages as M
from hazcast.functions.values import above, decide, month_start, nan_to_null

FORECAST_COLUMNS = ["region", "obs_date", "rainfall_mm", "flood_prob", "cyclone_prob",
                    "cyclone_flag", "run_id", "issued_at"]
PROB_COLUMNS = {"flood": "flood_prob", "cyclone": "cyclone_prob"}


def current_forecasts(raw: DataFrame, keys: Sequence[str] = ("region",)) -> DataFrame:
    """One row per region and day: the latest issue wins; NaN probabilities become null."""
    keys = list(keys)
    rest = [c for c in FORECAST_COLUMNS if c not in (*keys, "obs_date")]
    latest = (raw.select(*FORECAST_COLUMNS)
              .groupBy(*keys, "obs_date")
              .agg(F.max_by(F.struct(*rest), F.struct("issued_at", "run_id")).alias("w")))
    cols = [F.col(f"w.{c}").alias(c) for c in rest]
    out = latest.select(*keys, "obs_date", *cols)
    for c in PROB_COLUMNS.values():
        out = out.withColumn(c, nan_to_null(c))
    return (out.withColumn("rainfall_mm", nan_to_null("rainfall_mm")).select(*FORECAST_COLUMNS))


def long_probs(current: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Two rows per forecast: ``hazard`` ('flood', 'cyclone') and ``prob``."""
    return current.select(
        "region", "obs_date", *extra,
        F.expr("stack(2, 'flood', flood_prob, 'cyclone', cyclone_prob) AS (hazard, prob)"))


def decisions(current: DataFrame, threshold: float = 0.5) -> DataFrame:
    """0/1 decisions: 1 at or above the threshold; missing gives 0."""
    return current.select("region", "obs_date",
                          decide("flood_prob", threshold).alias("flood_pred"),
                          decide("cyclone_prob", threshold).alias("cyclone_pred"),
                          "cyclone_flag")


def alert_id(region: Column, obs_date: Column, hazard: Column) -> Column:
    """Stable identifier of an alert, the same on every run."""
    return F.sha2(F.concat_ws("|", region, obs_date.cast("string"), hazard), 256)


def alerts(current: DataFrame, threshold: float = M.HIGH_RISK) -> DataFrame:
    """Zero, one or two alerts per day: hazards strictly above the threshold."""
    lp = long_probs(current).where(above("prob", threshold))
    return lp.select("region", "obs_date", "hazard",
                     M.hazard_order(F.col("hazard")).alias("hazard_order"), "prob",
                     M.alert_text(F.col("hazard"), F.col("obs_date"), F.col("prob")).alias("message"))


def horizon_summary(current: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Per region and hazard: probability on ``as_of`` (0 if absent), horizon max, days covered.

    One conditional aggregate; every region with a current forecast gets its
    rows even when its horizon is empty.
    """
    lp = long_probs(current)
    d = F.col("obs_date")
    today = d == F.lit(as_of)
    in_h = d.between(F.lit(as_of), F.date_add(F.lit(as_of), days - 1))
    return lp.groupBy("region", "hazard").agg(
        F.coalesce(F.max(F.when(today, F.col("prob"))), F.lit(0.0)).alias("today"),
        F.max(F.when(in_h, F.col("prob"))).alias("max_prob"),
        F.count(F.when(in_h, F.lit(1))).cast("int").alias("days_covered"))


def outlook_status(today: Column, week: Column, threshold: float = M.HIGH_RISK) -> tuple[Column, Column]:
    """('today' | 'this_week' | 'none', triggering probability)."""
    status = (F.when(today > threshold, F.lit("today"))
              .when(week > threshold, F.lit("this_week")).otherwise(F.lit("none")))
    prob = F.when(today > threshold, today).when(week > threshold, week)
    return status, prob


def outlook(current: DataFrame, as_of: dt.date, days: int = 7,
            threshold: float = M.HIGH_RISK) -> DataFrame:
    """Three-level outlook per region and hazard, with its message."""
    h = horizon_summary(current, as_of, days)
    status, prob = outlook_status(F.col("today"), F.col("max_prob"), threshold)
    out = h.select("region", "hazard", status.alias("status"), prob.alias("prob"), "days_covered")
    return out.withColumn("message", M.outlook_text(F.col("hazard"), F.col("status"), F.col("prob")))


def outlook_history(current: DataFrame, days: int = 7, threshold: float = M.HIGH_RISK) -> DataFrame:
    """The outlook as it read on every forecast day, per region and hazard.

    A range frame over the day number gives each day's horizon maximum and
    coverage in one window pass per region and hazard.
    """
    lp = long_probs(current).withColumn("_d", F.unix_date("obs_date"))
    w = Window.partitionBy("region", "hazard").orderBy("_d").rangeBetween(0, days - 1)
    week = F.max("prob").over(w)
    covered = F.count(F.lit(1)).over(w).cast("int")
    today = F.coalesce(F.col("prob"), F.lit(0.0))
    h = lp.select("region", F.col("obs_date").alias("as_of"), "hazard", today.alias("_today"),
                  week.alias("_week"), covered.alias("days_covered"))
    status, prob = outlook_status(F.col("_today"), F.col("_week"), threshold)
    return h.select("region", "as_of", "hazard", status.alias("status"), prob.alias("prob"),
                    "days_covered")


def daily_risk_series(current: DataFrame, threshold: float = M.HIGH_RISK) -> DataFrame:
    """Long chart table: date, hazard, probability and marker colour."""
    lp = long_probs(current)
    return lp.select("region", "obs_date", "hazard", "prob",
                     M.marker_color(F.col("prob"), F.col("hazard"), threshold).alias("color"))


def monthly_summary(current: DataFrame) -> DataFrame:
    """Per region and month: rain total (0 if all missing), mean probabilities, storm days."""
    return (current.groupBy("region", month_start("obs_date").alias("month_start"))
            .agg(F.coalesce(F.sum("rainfall_mm"), F.lit(0.0)).alias("rainfall_mm"),
                 F.avg("flood_prob").alias("flood_prob"),
                 F.avg("cyclone_prob").alias("cyclone_prob"),
                 F.sum("cyclone_flag").cast("long").alias("cyclone_flag")))


def monthly_risk_series(monthly: DataFrame) -> DataFrame:
    """Long chart table of monthly mean probability per hazard."""
    return monthly.select(
        "region", "month_start",
        F.expr("stack(2, 'flood', flood_prob, 'cyclone', cyclone_prob) AS (hazard, mean_prob)"))


def risk_calendar(current: DataFrame, threshold: float = M.HIGH_RISK) -> DataFrame:
    """Month name and number, day of month, and risk level per hazard and combined."""
    fr = M.risk_level(F.col("flood_prob"), threshold)
    cr = M.risk_level(F.col("cyclone_prob"), threshold)
    return current.select(
        "region", "obs_date",
        F.date_format("obs_date", "MMMM").alias("month_name"),
        F.month("obs_date").alias("month_no"), F.dayofmonth("obs_date").alias("day"),
        fr.alias("flood_risk"), cr.alias("cyclone_risk"), M.combined_risk(fr, cr).alias("risk"))


def alert_log_summary(log: DataFrame) -> DataFrame:
    """Per logged alert: distinct tries, delivery, last status, first and last send."""
    return log.groupBy("region", "obs_date", "hazard").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.coalesce(F.max(F.col("status_code") == 200), F.lit(False)).alias("delivered"),
        F.max_by("status_code", "attempt").alias("last_status"),
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))


def pending(alert_rows: DataFrame, log: DataFrame) -> DataFrame:
    """Alerts with no delivered attempt, and how many tries each had."""
    s = alert_log_summary(log).select("region", "obs_date", "hazard", "attempts", "delivered")
    joined = alert_rows.join(s, on=["region", "obs_date", "hazard"], how="left")
    return (joined.where(~F.coalesce(F.col("delivered"), F.lit(False)))
            .withColumn("attempts", F.coalesce("attempts", F.lit(0)))
            .drop("delivered"))


def withdrawn(current: DataFrame, log: DataFrame, threshold: float = M.HIGH_RISK) -> DataFrame:
    """Delivered alerts whose current probability is at or below the threshold.

    An alert without a current probability is not contradicted and gives no row.
    """
    delivered = (log.where("status_code = 200").groupBy("region", "obs_date", "hazard")
                 .agg(F.min("sent_at").alias("delivered_at")))
    corrected = long_probs(current, extra=["issued_at"]).where(F.col("prob") <= threshold)
    return delivered.join(corrected, ["region", "obs_date", "hazard"]).select(
        "region", "obs_date", "hazard", "prob", "delivered_at", F.col("issued_at").alias("corrected_at"))
