"""Jobs that run again and again: delivery, year ends, long listings, streams without data yet."""

# The forecasts and alerts built in these tests are made up for the tests.

import datetime as dt
from hazcast.plans import forecasts as P
from hazcast.session import input_tag
from hazcast.streaming import forecasts as SF

FC_SCHEMA = ("region string, obs_date date, rainfall_mm double, flood_prob double, "
             "cyclone_prob double, cyclone_flag int, run_id bigint, issued_at timestamp_ntz")
LOG_SCHEMA = ("region string, obs_date date, hazard string, attempt int, sent_at timestamp_ntz, "
              "status_code int, message string")
ISSUED = dt.datetime(2024, 12, 1)


def tables(spark, folder, forecasts, log=()):
    spark.createDataFrame(forecasts, FC_SCHEMA).write.parquet(f"{folder}/risk_forecasts.parquet")
    spark.createDataFrame(list(log), LOG_SCHEMA).write.parquet(f"{folder}/alert_log.parquet")
    return str(folder)


def test_dashboard_counts_a_week_that_runs_into_the_next_year(spark, tmp_path):
    folder = tables(spark, tmp_path, [
        ("a", dt.date(2024, 12, 30), 1.0, 0.1, 0.1, 0, 1, ISSUED), ("a", dt.date(2025, 1, 2), 1.0, 0.9, 0.1, 0, 1, ISSUED),
        ("b", dt.date(2023, 5, 1), 1.0, 0.9, 0.1, 0, 1, ISSUED)])
    got = {(r.region, r.hazard): r.status for r in P.risk_dashboard_refresh(spark, folder, dt.date(2024, 12, 30)).collect()}
    assert got == {("a", "flood"): "this_week", ("a", "cyclone"): "none", ("b", "flood"): "none", ("b", "cyclone"): "none"}


class Sender:
    """Accepts only the alert of the first day."""

    def __call__(self, key, message):
        return (503, "busy") if "22" in message else (200, None)


def test_a_delivered_alert_is_not_sent_again(spark, tmp_path):
    folder = tables(spark, tmp_path, [("a", dt.date(2024, 7, 1), 1.0, 0.9, 0.1, 0, 1, ISSUED),
                                      ("b", dt.date(2024, 7, 22), 1.0, 0.9, 0.1, 0, 1, ISSUED)],
                    [("b", dt.date(2024, 7, 22), "flood", 1, ISSUED, None, "x")])
    first = {r.region: r.status for r in P.deliver_alerts(spark, folder, Sender()).collect()}
    assert first == {"a": "delivered", "b": "failed"}
    assert [r.region for r in P.deliver_alerts(spark, folder, Sender()).collect()] == ["b"]
    log = spark.read.parquet(P.job_folder(spark, folder, "alert_delivery") + "/log")
    assert sorted((r.region, r.attempt) for r in log.collect()) == [("a", 1), ("b", 2), ("b", 3)]


def test_addresses_have_the_same_tag_from_every_folder(tmp_path, monkeypatch):
    before = input_tag("s3://bucket/tables")
    monkeypatch.chdir(tmp_path)
    assert input_tag("s3://bucket/tables") == before


def test_alert_stream_starts_on_an_empty_store_and_survives_an_empty_batch_folder(spark, tmp_path):
    landing, store, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    (tmp_path / "out" / "batch_id=0").mkdir(parents=True)  # as a run stopped early leaves it
    row = ("a", dt.date(2024, 7, 1), 1.0, 0.9, 0.1, 0, 1, ISSUED)
    spark.createDataFrame([row], FC_SCHEMA).write.parquet(landing)
    schema = spark.read.parquet(landing).schema
    query = SF.stream_risk_alerts(spark, landing, schema, store, ck, until_caught_up=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert SF.stream_risk_alerts(spark, landing, schema, store, ck).count() == 1
