# Track fixes, forecasts and alerts built in these tests are made up for the tests.

import datetime as dt

import pytest
from hazcast.operators import forecasts as FC
from hazcast.plans import forecasts as P
from hazcast.sources.sinks import replace_years
from tests.conftest import compare_with_sql, tables_dir

SQL_CASES = [
    (P.saved_year_results, P.SAVED_YEAR_RESULTS_SQL),
    (P.forecast_calibration, P.FORECAST_CALIBRATION_SQL),
    (P.withdrawn_alerts, P.WITHDRAWN_ALERTS_SQL),
    (P.latest_forecasts, P.LATEST_FORECASTS_SQL),
    (P.risk_decisions, P.RISK_DECISIONS_SQL),
    (P.cyclone_accuracy, P.CYCLONE_ACCURACY_SQL),
    (P.classification_report, P.CLASSIFICATION_REPORT_SQL),
    (P.cyclone_auc, P.CYCLONE_AUC_SQL),
    (P.flood_accuracy, P.FLOOD_ACCURACY_SQL),
    (P.risk_on_date, P.RISK_ON_DATE_SQL),
    (P.week_ahead_max, P.WEEK_AHEAD_MAX_SQL),
    (P.risk_outlook, P.RISK_OUTLOOK_SQL),
    (P.risk_dashboard_refresh, P.RISK_DASHBOARD_REFRESH_SQL),
    (P.daily_outlook_history, P.DAILY_OUTLOOK_HISTORY_SQL),
    (P.daily_risk_series, P.DAILY_RISK_SERIES_SQL),
    (P.monthly_risk_summary, P.MONTHLY_RISK_SUMMARY_SQL),
    (P.monthly_risk_series, P.MONTHLY_RISK_SERIES_SQL),
    (P.risk_calendar, P.RISK_CALENDAR_SQL),
    (P.risk_alerts, P.RISK_ALERTS_SQL),
    (P.alert_delivery_status, P.ALERT_DELIVERY_STATUS_SQL),
    (P.pending_alerts, P.PENDING_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_jobs_match_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    compare_with_sql(job(spark, folder), sql, folder)


def test_latest_forecasts_rerun_changes_nothing(spark):
    folder = tables_dir("sf0.001")
    first = sorted(P.latest_forecasts(spark, folder).collect())
    second = sorted(P.latest_forecasts(spark, folder).collect())
    assert first == second


FC_SCHEMA = ("region string, obs_date date, rainfall_mm double, flood_prob double, "
             "cyclone_prob double, cyclone_flag int, run_id bigint, issued_at timestamp_ntz")


def _fc(spark, rows):
    return spark.createDataFrame(rows, FC_SCHEMA)


def test_alert_thresholds_and_text(spark):
    d = dt.date(2024, 7, 1)
    t = dt.datetime(2024, 6, 30, 18)
    cur = FC.current_forecasts(_fc(spark, [
        ("A", d, 1.0, 0.7, 0.5, 0, 1, t),
        ("B", d, 1.0, float("nan"), 0.9, 1, 1, t),
        ("C", d, 1.0, 0.9, 0.9, 1, 1, t),
        ("D", d, 1.0, 0.705, 0.725, 1, 1, t),
    ]))
    rows = {(r.region, r.hazard): r for r in FC.alerts(cur).collect()}
    assert ("A", "flood") not in rows and ("B", "flood") not in rows
    assert [h for (reg, h) in sorted(rows, key=lambda k: (k[0], rows[k].hazard_order)) if reg == "C"] \
        == ["flood", "cyclone"]
    assert rows[("D", "flood")].message == "⚠️ Flood Risk High on 2024-07-01 — Probability: 0.70"
    assert rows[("D", "cyclone")].message.endswith("Probability: 0.72")
    dec = {r.region: r for r in FC.decisions(cur).collect()}
    assert dec["A"].cyclone_pred == 1 and dec["B"].flood_pred == 0


def test_later_issue_wins_and_ties_go_to_larger_run(spark):
    d = dt.date(2024, 7, 1)
    rows = _fc(spark, [
        ("A", d, 1.0, 0.1, 0.1, 0, 1, dt.datetime(2024, 6, 30)),
        ("A", d, 1.0, 0.2, 0.2, 0, 5, dt.datetime(2024, 7, 20)),
        ("A", d, 1.0, 0.3, 0.3, 0, 6, dt.datetime(2024, 7, 20)),
    ])
    (row,) = FC.current_forecasts(rows).collect()
    assert (row.flood_prob, row.run_id) == (0.3, 6)


def test_outlook_levels(spark):
    as_of = dt.date(2024, 7, 1)
    t = dt.datetime(2024, 6, 1)
    cur = FC.current_forecasts(_fc(spark, [
        ("today", as_of, 0.0, 0.8, 0.1, 0, 1, t),
        ("week", as_of + dt.timedelta(days=6), 0.0, 0.8, 0.1, 0, 1, t),
        ("late", as_of + dt.timedelta(days=7), 0.0, 0.8, 0.1, 0, 1, t),
        ("empty", as_of - dt.timedelta(days=30), 0.0, 0.8, 0.1, 0, 1, t),
    ]))
    out = {(r.region, r.hazard): r for r in FC.outlook(cur, as_of).collect()}
    assert out[("today", "flood")].status == "today"
    assert out[("today", "flood")].message == "🚨 **Flood risk TODAY: 0.80**"
    assert out[("week", "flood")].status == "this_week"
    assert out[("late", "flood")].status == "none" and out[("late", "flood")].prob is None
    assert out[("empty", "flood")].days_covered == 0
    assert out[("empty", "cyclone")].message == "🟢 No significant cyclone risk this week."


def test_withdrawn_alerts_are_delivered_and_contradicted(spark):
    d, t = dt.date(2024, 7, 1), dt.datetime(2024, 6, 30)
    probs = {"fell": 0.2, "edge": 0.7, "stands": 0.71, "unknown": None, "failed": 0.1}
    current = spark.createDataFrame([(r, d, 0.0, p, 0.0, 0, 1, t) for r, p in probs.items()],
                                    "region string, obs_date date, rainfall_mm double, flood_prob double, cyclone_prob double, "
                                    "cyclone_flag int, run_id bigint, issued_at timestamp_ntz")
    tries = [(r, d, "flood", t + dt.timedelta(hours=h), 503 if r == "failed" else 200)
             for r in [*probs, "gone"] for h in (2, 1)]
    log = spark.createDataFrame(tries, "region string, obs_date date, hazard string, sent_at timestamp_ntz, status_code int")
    assert sorted(map(tuple, FC.withdrawn(current, log).collect())) == [
        (r, d, "flood", p, t + dt.timedelta(hours=1), t) for r, p in (("edge", 0.7), ("fell", 0.2))]


def test_saving_a_year_again_replaces_only_that_year(spark, tmp_path):
    folder = str(tmp_path)

    def save(*days):
        rows = [("A", day, 1.0, prob, 0.5, 1, 1, dt.datetime(2024, 1, 1)) for day, prob in days]
        scores = spark.createDataFrame(rows, "region string, obs_date date, rainfall_mm double, flood_prob double, "
                                             "cyclone_prob double, cyclone_flag int, run_id bigint, issued_at timestamp_ntz")
        replace_years(scores, folder + "/daily", "obs_date")
        replace_years(FC.monthly_summary(scores), folder + "/monthly", "month_start")

    save((dt.date(2023, 12, 31), 0.1), (dt.date(2024, 1, 1), 0.2), (dt.date(2024, 1, 2), 0.4))
    save((dt.date(2024, 1, 2), 0.6))
    one = P.reload_year(spark, folder, 2024)
    assert [tuple(r) for r in one.collect()] == [
        ("A", dt.date(2024, 1, 2), 1.0, 0.6, 0.5, 1, dt.date(2024, 1, 1), 1.0, 0.6, 0.5, 1)]
    assert [r.flood_prob for r in P.reload_year(spark, folder, 2023).collect()] == [0.1]
    assert {name.split("/year=")[1][:4] for name in one.inputFiles()} == {"2024"}
    with pytest.raises(FileNotFoundError, match="no saved results of 2022"):
        P.reload_year(spark, folder, 2022)
