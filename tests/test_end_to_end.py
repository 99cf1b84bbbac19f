"""End-to-end runs: delivery of pending alerts, and train, score, alert, summarise."""

# Track fixes, forecasts and alerts built in these tests are made up for the tests.

from hazcast.__main__ import jobs, main
from hazcast.plans import forecasts
from hazcast.session import job_folder
from tests.conftest import tables_dir


def test_pending_alerts_are_delivered_to_the_outbox(spark):
    folder = tables_dir("sf0.001")
    pending = forecasts.pending_alerts(spark, folder).count()
    status = forecasts.deliver_alerts(spark, folder).collect()
    assert len(status) == pending and {r.status for r in status} <= {"delivered"}
    sent = spark.read.parquet(job_folder(spark, folder, "alert_delivery", "outbox") + "/*").collect()
    assert sorted((r.alert_id, r.message) for r in sent) == sorted((r.alert_id, r.message) for r in status)


def test_command_line_lists_and_runs_a_job(spark, tmp_path, capsys):
    assert "flood_labels" in jobs() and "risk_outlook" in jobs()
    main(["--list"])
    assert "flood_labels:" in capsys.readouterr().out
    out = str(tmp_path / "labels")
    main(["flood_labels", tables_dir("sf0.001"), out, "--format", "csv"])
    assert spark.read.option("header", "true").csv(out).count() > 0


def test_dashboard_refresh_writes_its_side_tables(spark):
    folder = tables_dir("sf0.001")
    outlook = forecasts.risk_dashboard_refresh(spark, folder)
    assert outlook.count() == 2 * forecasts.current(spark, folder).select("region").distinct().count()
    side = job_folder(spark, folder, "dashboard", str(forecasts.DEFAULT_AS_OF.year))
    daily = spark.read.parquet(side + "/daily_risk_series")
    assert daily.count() == forecasts.daily_risk_series(spark, folder).count()
    assert spark.read.parquet(side + "/risk_calendar").count() > 0
    assert spark.read.parquet(side + "/monthly_risk_series").count() > 0
