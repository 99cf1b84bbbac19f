"""Jobs over issued risk forecasts and the alert log.

Every job starts from the current forecasts: per region and day the row with
the latest ``issued_at`` (ties to the larger ``run_id``), NaN probabilities
read as missing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazcast.functions.values import month_start
from hazcast.operators import delivery as D
from hazcast.operators import forecasts as FC
from hazcast.operators import metrics as MT
from hazcast.plans.series import FLOOD_LABELS_SQL, flood_labels
from hazcast.session import ensure_checkpoint_dir, job_folder
from hazcast.sources import tables
from hazcast.sources.files import read_results
from hazcast.sources.sinks import replace_years, write_and_read, write_table
from hazcast.sources.store import path_exists, upsert_partitioned

# The as-of date the registered outlook queries report on.
DEFAULT_AS_OF = dt.date(2024, 7, 1)


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.current_forecasts(tables.risk_forecasts(spark, tables_dir))


def current_week(spark: SparkSession, tables_dir: str, as_of: dt.date, days: int = 7) -> DataFrame:
    """Current forecasts from ``as_of`` on for a week, and a row without a date for every region.

    Only the days of that week are read and merged; the regions come from a
    scan of their column alone.
    """
    raw = tables.risk_forecasts(spark, tables_dir)
    week = raw.where(F.col("obs_date").between(as_of, as_of + dt.timedelta(days=days - 1)))
    return FC.current_forecasts(week).unionByName(raw.select("region").distinct(), allowMissingColumns=True)


def latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge re-issued forecasts into the stored daily score table.

    New region-days are inserted and older issues replaced; the table is
    stored partitioned by year, and only the years the input touches are
    rewritten.
    """
    rows = current(spark, tables_dir)
    path = job_folder(spark, tables_dir, "daily_scores")
    return upsert_partitioned(rows, path, keys=["region", "obs_date"],
                              order=["issued_at", "run_id"],
                              partition_col=("year", F.year("obs_date")))


def risk_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 flood and cyclone decisions at 0.5 per current forecast."""
    return FC.decisions(current(spark, tables_dir)).drop("cyclone_flag")


def cyclone_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: share of days where the 0.5 cyclone decision matches the storm flag."""
    return MT.accuracy(FC.decisions(current(spark, tables_dir)), "cyclone_flag", "cyclone_pred",
                       keys=["region"])


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and class: precision, recall, F1 and support of the cyclone decision."""
    return MT.classification_report(FC.decisions(current(spark, tables_dir)), "cyclone_flag",
                                    "cyclone_pred", keys=["region"])


def cyclone_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: ROC AUC of the cyclone probability against the storm flag."""
    return MT.roc_auc(current(spark, tables_dir), "cyclone_flag", "cyclone_prob", keys=["region"])


def flood_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: share of labelled days where the 0.5 flood decision matches the label."""
    d = FC.decisions(current(spark, tables_dir)).select("region", "obs_date", "flood_pred")
    labels = flood_labels(spark, tables_dir).select("region", "obs_date", "flooded")
    return MT.accuracy(d.join(labels, on=["region", "obs_date"]), "flooded", "flood_pred",
                       keys=["region"])


def risk_on_date(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each region's flood and cyclone probability on the as-of date (0 if none)."""
    h = FC.horizon_summary(current_week(spark, tables_dir, as_of), as_of)
    return h.select("region", "hazard", F.col("today").alias("prob"))


def week_ahead_max(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Highest probability per region and hazard over the as-of date and six days after."""
    h = FC.horizon_summary(current_week(spark, tables_dir, as_of), as_of)
    return h.select("region", "hazard", "max_prob", "days_covered")


def risk_outlook(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per region and hazard: high risk today, this week, or none."""
    return FC.outlook(current_week(spark, tables_dir, as_of), as_of)


def daily_outlook_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlook as it would have read on every forecast day."""
    return FC.outlook_history(current(spark, tables_dir))


def daily_risk_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily probability per hazard with its chart marker colour."""
    return FC.daily_risk_series(current(spark, tables_dir))


def monthly_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and month: rain total, mean probabilities, storm days; stored."""
    monthly = FC.monthly_summary(current(spark, tables_dir))
    return write_and_read(monthly, job_folder(spark, tables_dir, "monthly_summary"))


def saved_year_results(spark: SparkSession, tables_dir: str, year: int = DEFAULT_AS_OF.year) -> DataFrame:
    """Save daily scores and monthly summaries by year, then reload one year of both.

    Saving replaces the years it holds and leaves others alone.
    """
    folder = job_folder(spark, tables_dir, "results")
    scores = current(spark, tables_dir).persist()
    replace_years(scores, folder + "/daily", "obs_date")
    replace_years(FC.monthly_summary(scores), folder + "/monthly", "month_start")
    scores.unpersist()
    return reload_year(spark, folder, year)


def reload_year(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Saved daily scores of a year, each with its region's summary of the month."""
    monthly = read_results(spark, folder + "/monthly", year).select(
        "region", "month_start", F.col("rainfall_mm").alias("month_rainfall_mm"),
        F.col("flood_prob").alias("month_flood_prob"), F.col("cyclone_prob").alias("month_cyclone_prob"),
        F.col("cyclone_flag").alias("month_storm_days"))
    daily = read_results(spark, folder + "/daily", year).select(
        "region", "obs_date", "rainfall_mm", "flood_prob", "cyclone_prob", "cyclone_flag",
        month_start("obs_date").alias("month_start"))
    return daily.join(monthly, ["region", "month_start"]).select(
        *[c for c in daily.columns if c != "month_start"], "month_start", *monthly.columns[2:])


def forecast_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hazard and tenth of probability: mean probability against how often the hazard occurred."""
    scores = current(spark, tables_dir)
    floods = scores.join(flood_labels(spark, tables_dir).select("region", "obs_date", "flooded"), ["region", "obs_date"])
    pairs = (floods.select(F.lit("flood").alias("hazard"), F.col("flood_prob").alias("prob"), F.col("flooded").alias("occurred"))
             .union(scores.select(F.lit("cyclone"), "cyclone_prob", "cyclone_flag")))
    return MT.calibration(pairs, "prob", "occurred", keys=["hazard"])


def withdrawn_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered alerts that the current forecast no longer supports."""
    return FC.withdrawn(current(spark, tables_dir), tables.alert_log(spark, tables_dir))


def monthly_risk_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean probability per hazard, long form, for charts."""
    return FC.monthly_risk_series(FC.monthly_summary(current(spark, tables_dir)))


def risk_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, day and risk levels of every current forecast."""
    return FC.risk_calendar(current(spark, tables_dir))


def risk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per region, day and hazard whose probability is above 0.7."""
    return FC.alerts(current(spark, tables_dir))


def pending_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current alerts with no delivered attempt in the log."""
    return FC.pending(risk_alerts(spark, tables_dir), tables.alert_log(spark, tables_dir))


def alert_delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged alert: tries, last status and whether it was delivered."""
    s = FC.alert_log_summary(tables.alert_log(spark, tables_dir))
    return s.select("region", "obs_date", "hazard", "attempts", "delivered", "last_status",
                    "first_sent", "last_sent")


def deliver_alerts(spark: SparkSession, tables_dir: str,
                   transport: D.Transport | None = None) -> DataFrame:
    """Send every pending alert once and store a delivery status per alert.

    Attempts are added to a log in the working folder. An alert that either
    this log or the alert log shows as delivered is not sent again.

    Without a transport, messages go to an outbox table in the working
    folder; pass :class:`~hazcast.operators.delivery.HttpTopicTransport` to
    post them to a push-notification topic.
    """
    folder = job_folder(spark, tables_dir, "alert_delivery")
    run = uuid.uuid4().hex
    ensure_checkpoint_dir(spark)
    log = tables.alert_log(spark, tables_dir)
    if path_exists(spark, folder + "/log"):
        log = log.unionByName(spark.read.schema(log.schema).parquet(folder + "/log"))
    due = FC.pending(risk_alerts(spark, tables_dir), log)
    tries = due.select("region", "obs_date", "hazard", (F.col("attempts") + 1).alias("attempt")).checkpoint()
    status = write_and_read(D.deliver(due, transport or f"{folder}/outbox/{run}"), f"{folder}/status/{run}")
    sent = status.join(tries, ["region", "obs_date", "hazard"]).withColumn("sent_at", F.current_timestamp())
    (sent.select(*[F.col(c.name).cast(c.dataType) for c in log.schema])
     .write.mode("append").parquet(folder + "/log"))
    return status


def risk_dashboard_refresh(spark: SparkSession, tables_dir: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the dashboard for ``as_of``: outlook rows plus the chart tables.

    Writes the daily chart, monthly chart and risk calendar of the as-of year,
    and returns the outlook over all current forecasts, so a week that runs
    into the next year counts in full.
    """
    cur = current(spark, tables_dir).persist()
    charted = cur.where(F.year("obs_date") == as_of.year)
    folder = job_folder(spark, tables_dir, "dashboard", str(as_of.year))
    write_table(FC.daily_risk_series(charted), folder + "/daily_risk_series")
    write_table(FC.monthly_risk_series(FC.monthly_summary(charted)), folder + "/monthly_risk_series")
    write_table(FC.risk_calendar(charted), folder + "/risk_calendar")
    out = write_and_read(FC.outlook(cur, as_of), folder + "/outlook")
    cur.unpersist()
    return out


def _nan(c: str) -> str:
    return f"CASE WHEN NOT isfinite({c}) AND NOT isinf({c}) THEN NULL ELSE {c} END AS {c}"


# Current forecasts in SQL: the latest issue of each region-day.
CURRENT_FORECASTS_SQL = f"""
SELECT region, obs_date, {_nan('rainfall_mm')}, {_nan('flood_prob')}, {_nan('cyclone_prob')},
       cyclone_flag, run_id, issued_at
FROM (SELECT *, row_number() OVER (PARTITION BY region, obs_date
                                   ORDER BY issued_at DESC, run_id DESC) AS rn
      FROM risk_forecasts)
WHERE rn = 1
"""

LATEST_FORECASTS_SQL = CURRENT_FORECASTS_SQL

_LONG_SQL = f"""
SELECT region, obs_date, 'flood' AS hazard, flood_prob AS prob FROM ({CURRENT_FORECASTS_SQL})
UNION ALL
SELECT region, obs_date, 'cyclone' AS hazard, cyclone_prob AS prob FROM ({CURRENT_FORECASTS_SQL})
"""

RISK_DECISIONS_SQL = f"""
SELECT region, obs_date,
       CAST(coalesce(flood_prob >= 0.5, false) AS INTEGER) AS flood_pred,
       CAST(coalesce(cyclone_prob >= 0.5, false) AS INTEGER) AS cyclone_pred
FROM ({CURRENT_FORECASTS_SQL})
"""

_CYCLONE_DECISIONS_SQL = f"""
SELECT region, obs_date, cyclone_flag,
       CAST(coalesce(cyclone_prob >= 0.5, false) AS INTEGER) AS cyclone_pred
FROM ({CURRENT_FORECASTS_SQL})
"""

CYCLONE_ACCURACY_SQL = f"""
SELECT region, count(*) AS n_days,
       avg(CASE WHEN cyclone_pred = cyclone_flag THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({_CYCLONE_DECISIONS_SQL}) GROUP BY region
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (
  SELECT region,
    sum(CASE WHEN cyclone_flag = 1 AND cyclone_pred = 1 THEN 1 ELSE 0 END)::DOUBLE AS tp,
    sum(CASE WHEN cyclone_flag = 0 AND cyclone_pred = 1 THEN 1 ELSE 0 END)::DOUBLE AS fp,
    sum(CASE WHEN cyclone_flag = 1 AND cyclone_pred = 0 THEN 1 ELSE 0 END)::DOUBLE AS fn,
    sum(CASE WHEN cyclone_flag = 0 AND cyclone_pred = 0 THEN 1 ELSE 0 END)::DOUBLE AS tn
  FROM ({_CYCLONE_DECISIONS_SQL}) GROUP BY region),
m AS (
  SELECT region, tn + fp AS s0, tp + fn AS s1,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1
  FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM m)
SELECT region, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT region, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT region, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2,
                 CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT region, 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1),
                 (r0 * s0 + r1 * s1) / (s0 + s1), (f0 * s0 + f1 * s1) / (s0 + s1),
                 CAST(s0 + s1 AS BIGINT) FROM f
"""

CYCLONE_AUC_SQL = f"""
WITH c AS (SELECT region, cyclone_flag, cyclone_prob FROM ({CURRENT_FORECASTS_SQL})
           WHERE cyclone_prob IS NOT NULL),
n AS (SELECT region, sum(CASE WHEN cyclone_flag = 1 THEN 1 ELSE 0 END) AS n_pos,
             sum(CASE WHEN cyclone_flag = 0 THEN 1 ELSE 0 END) AS n_neg FROM c GROUP BY region),
p AS (SELECT a.region,
             sum(CASE WHEN a.cyclone_prob > b.cyclone_prob THEN 1.0
                      WHEN a.cyclone_prob = b.cyclone_prob THEN 0.5 ELSE 0.0 END) AS wins
      FROM c a JOIN c b ON a.region = b.region AND a.cyclone_flag = 1 AND b.cyclone_flag = 0
      GROUP BY a.region)
SELECT n.region, CAST(n.n_pos AS BIGINT) AS n_pos, CAST(n.n_neg AS BIGINT) AS n_neg,
       CASE WHEN n.n_pos > 0 AND n.n_neg > 0 THEN p.wins / (n.n_pos * n.n_neg) END AS auc
FROM n LEFT JOIN p USING (region)
"""

FLOOD_ACCURACY_SQL = f"""
WITH d AS (SELECT region, obs_date, CAST(coalesce(flood_prob >= 0.5, false) AS INTEGER) AS flood_pred
           FROM ({CURRENT_FORECASTS_SQL})),
l AS ({FLOOD_LABELS_SQL})
SELECT d.region, count(*) AS n_days,
       avg(CASE WHEN d.flood_pred = l.flooded THEN 1.0 ELSE 0.0 END) AS accuracy
FROM d JOIN l ON d.region = l.region AND d.obs_date = l.obs_date
GROUP BY d.region
"""

_HORIZON_SQL = f"""
SELECT region, hazard,
  coalesce(max(CASE WHEN obs_date = DATE '{DEFAULT_AS_OF}' THEN prob END), 0.0) AS today,
  max(CASE WHEN obs_date BETWEEN DATE '{DEFAULT_AS_OF}' AND DATE '{DEFAULT_AS_OF}' + INTERVAL 6 DAY
           THEN prob END) AS max_prob,
  CAST(count(CASE WHEN obs_date BETWEEN DATE '{DEFAULT_AS_OF}'
                  AND DATE '{DEFAULT_AS_OF}' + INTERVAL 6 DAY THEN 1 END) AS INTEGER) AS days_covered
FROM ({_LONG_SQL}) GROUP BY region, hazard
"""

RISK_ON_DATE_SQL = f"SELECT region, hazard, today AS prob FROM ({_HORIZON_SQL})"

WEEK_AHEAD_MAX_SQL = f"SELECT region, hazard, max_prob, days_covered FROM ({_HORIZON_SQL})"


def _outlook_message_sql() -> str:
    from hazcast.functions.messages import OUTLOOK_TEMPLATES
    arms = []
    for (h, s), t in OUTLOOK_TEMPLATES.items():
        text = "'" + t.replace("'", "''") + "'"
        if "{p}" in t:
            head, tail = t.split("{p}")
            text = f"'{head}' || printf('%.2f', prob) || '{tail}'"
        arms.append(f"WHEN hazard = '{h}' AND status = '{s}' THEN {text}")
    return "CASE " + " ".join(arms) + " END"


RISK_OUTLOOK_SQL = f"""
WITH h AS ({_HORIZON_SQL}),
o AS (SELECT region, hazard,
        CASE WHEN today > 0.7 THEN 'today' WHEN max_prob > 0.7 THEN 'this_week' ELSE 'none' END
          AS status,
        CASE WHEN today > 0.7 THEN today WHEN max_prob > 0.7 THEN max_prob END AS prob,
        days_covered FROM h)
SELECT region, hazard, status, prob, days_covered, {_outlook_message_sql()} AS message FROM o
"""

RISK_DASHBOARD_REFRESH_SQL = RISK_OUTLOOK_SQL

DAILY_OUTLOOK_HISTORY_SQL = f"""
WITH l AS ({_LONG_SQL}),
w AS (SELECT region, obs_date AS as_of, hazard, coalesce(prob, 0.0) AS today,
        max(prob) OVER (PARTITION BY region, hazard ORDER BY obs_date
                        RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAY FOLLOWING) AS week,
        CAST(count(*) OVER (PARTITION BY region, hazard ORDER BY obs_date
                            RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAY FOLLOWING) AS INTEGER)
          AS days_covered
      FROM l)
SELECT region, as_of, hazard,
  CASE WHEN today > 0.7 THEN 'today' WHEN week > 0.7 THEN 'this_week' ELSE 'none' END AS status,
  CASE WHEN today > 0.7 THEN today WHEN week > 0.7 THEN week END AS prob, days_covered
FROM w
"""

DAILY_RISK_SERIES_SQL = f"""
SELECT region, obs_date, hazard, prob,
  CASE WHEN prob > 0.7 THEN 'red' WHEN hazard = 'flood' THEN 'blue' ELSE 'green' END AS color
FROM ({_LONG_SQL})
"""

MONTHLY_RISK_SUMMARY_SQL = f"""
SELECT region, CAST(date_trunc('month', obs_date) AS DATE) AS month_start,
       coalesce(sum(rainfall_mm), 0.0) AS rainfall_mm, avg(flood_prob) AS flood_prob,
       avg(cyclone_prob) AS cyclone_prob, CAST(sum(cyclone_flag) AS BIGINT) AS cyclone_flag
FROM ({CURRENT_FORECASTS_SQL}) GROUP BY region, date_trunc('month', obs_date)
"""

MONTHLY_RISK_SERIES_SQL = f"""
SELECT region, month_start, 'flood' AS hazard, flood_prob AS mean_prob FROM ({MONTHLY_RISK_SUMMARY_SQL})
UNION ALL
SELECT region, month_start, 'cyclone', cyclone_prob FROM ({MONTHLY_RISK_SUMMARY_SQL})
"""

RISK_CALENDAR_SQL = f"""
SELECT region, obs_date, monthname(obs_date) AS month_name,
  CAST(month(obs_date) AS INTEGER) AS month_no, CAST(day(obs_date) AS INTEGER) AS day,
  CASE WHEN flood_prob > 0.7 THEN 'High' ELSE 'Low' END AS flood_risk,
  CASE WHEN cyclone_prob > 0.7 THEN 'High' ELSE 'Low' END AS cyclone_risk,
  CASE WHEN flood_prob > 0.7 OR cyclone_prob > 0.7 THEN 'High' ELSE 'Low' END AS risk
FROM ({CURRENT_FORECASTS_SQL})
"""

RISK_ALERTS_SQL = f"""
SELECT region, obs_date, hazard,
  CASE WHEN hazard = 'flood' THEN 1 ELSE 2 END AS hazard_order, prob,
  CASE WHEN hazard = 'flood' THEN '⚠️ Flood Risk High on ' ELSE '🌀 Cyclone Risk High on ' END
    || strftime(obs_date, '%Y-%m-%d') || ' — Probability: ' || printf('%.2f', prob) AS message
FROM ({_LONG_SQL}) WHERE prob > 0.7
"""

_LOG_SUMMARY_SQL = """
SELECT region, obs_date, hazard, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
       coalesce(bool_or(status_code = 200), false) AS delivered,
       arg_max_null(status_code, attempt) AS last_status,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM alert_log GROUP BY region, obs_date, hazard
"""

ALERT_DELIVERY_STATUS_SQL = _LOG_SUMMARY_SQL

PENDING_ALERTS_SQL = f"""
SELECT a.region, a.obs_date, a.hazard, a.hazard_order, a.prob, a.message,
       coalesce(s.attempts, 0) AS attempts
FROM ({RISK_ALERTS_SQL}) a
LEFT JOIN ({_LOG_SUMMARY_SQL}) s
  ON a.region = s.region AND a.obs_date = s.obs_date AND a.hazard = s.hazard
WHERE NOT coalesce(s.delivered, false)
"""

SAVED_YEAR_RESULTS_SQL = f"""
SELECT c.region, c.obs_date, c.rainfall_mm, c.flood_prob, c.cyclone_prob, c.cyclone_flag, m.month_start,
       m.rainfall_mm AS month_rainfall_mm, m.flood_prob AS month_flood_prob, m.cyclone_prob AS month_cyclone_prob,
       m.cyclone_flag AS month_storm_days
FROM ({CURRENT_FORECASTS_SQL}) c JOIN ({MONTHLY_RISK_SUMMARY_SQL}) m
  ON c.region = m.region AND date_trunc('month', c.obs_date) = m.month_start
WHERE year(c.obs_date) = {DEFAULT_AS_OF.year}
"""

FORECAST_CALIBRATION_SQL = f"""
WITH c AS ({CURRENT_FORECASTS_SQL}),
p AS (SELECT 'flood' AS hazard, flood_prob AS prob, flooded AS occurred
      FROM c JOIN ({FLOOD_LABELS_SQL}) USING (region, obs_date)
      UNION ALL SELECT 'cyclone', cyclone_prob, cyclone_flag FROM c)
SELECT hazard, CAST((SELECT count(*) FROM (VALUES (0.1::DOUBLE), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7), (0.8), (0.9)) v(edge)
                     WHERE prob >= edge) AS INTEGER) AS tenth,
       count(*) AS n_days, avg(prob) AS mean_prob, avg(occurred) AS observed_share
FROM p WHERE prob IS NOT NULL GROUP BY ALL
"""

WITHDRAWN_ALERTS_SQL = f"""
WITH d AS (SELECT region, obs_date, hazard, min(sent_at) AS delivered_at FROM alert_log WHERE status_code = 200 GROUP BY ALL),
p AS (SELECT region, obs_date, issued_at AS corrected_at, 'flood' AS hazard, flood_prob AS prob FROM ({CURRENT_FORECASTS_SQL})
      UNION ALL SELECT region, obs_date, issued_at, 'cyclone', cyclone_prob FROM ({CURRENT_FORECASTS_SQL}))
SELECT region, obs_date, hazard, prob, delivered_at, corrected_at FROM d JOIN p USING (region, obs_date, hazard) WHERE prob <= 0.7
"""
