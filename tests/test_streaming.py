"""Streaming jobs on files the tests land themselves, including stop and resume."""

# Track fixes, forecasts and alerts built in these tests are made up for the tests.

import datetime as dt
import os

import pytest

from hazcast.operators import storms as T
from hazcast.streaming import forecasts as SF
from hazcast.streaming import storms as SS

RAW_SCHEMA = ("sid string, iso_time string, lat string, lon string, wmo_wind string, "
              "wmo_pres string, basin string")
FC_SCHEMA = ("region string, obs_date date, rainfall_mm double, flood_prob double, "
             "cyclone_prob double, cyclone_flag int, run_id bigint, issued_at timestamp_ntz")


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_storm_summary_resumes_without_double_counting(spark, tmp_path):
    landing, store, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    first = [("s1", "2024-05-01 03:00:00", "15", "75", "40", "990", "NI"),
             ("s1", "2024-05-01 09:00:00", "15", "75", " ", " ", "NI")]
    late = [("s2", "2024-05-01 21:00:00", "15", "75", "70", "950", "NI"),
            ("s2", "2024-05-02 03:00:00", "15", "75", "kts", "NaN", "NI"),
            ("s2", "n/a", "15", "75", "80", "940", "NI")]
    land(spark, first, RAW_SCHEMA, landing)
    schema = spark.read.parquet(landing).schema
    out = SS.stream_storm_day_summary(spark, landing, schema, store, ck)
    assert {(r.obs_date.day, r.n_fixes) for r in out.collect()} == {(1, 2)}
    land(spark, late, RAW_SCHEMA, landing)
    out = SS.stream_storm_day_summary(spark, landing, schema, store, ck)
    again = SS.stream_storm_day_summary(spark, landing, schema, store, ck)
    expected = T.daily_summary(T.clean_fixes(spark.createDataFrame(first + late, RAW_SCHEMA)))
    assert sorted(out.collect()) == sorted(again.collect()) == sorted(expected.collect())


def test_latest_forecast_stream_applies_late_corrections(spark, tmp_path):
    landing, store, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    d = dt.date(2024, 7, 1)
    land(spark, [("A", d, 1.0, 0.2, 0.1, 0, 1, dt.datetime(2024, 6, 30)),
                 ("A", d + dt.timedelta(days=1), 1.0, 0.3, 0.1, 0, 2, dt.datetime(2024, 7, 1))],
         FC_SCHEMA, landing)
    schema = spark.read.parquet(landing).schema
    SF.stream_latest_forecasts(spark, landing, schema, store, ck)
    land(spark, [("A", d, 1.0, float("nan"), 0.9, 1, 30, dt.datetime(2024, 8, 9))], FC_SCHEMA, landing)
    out = {r.obs_date: r for r in SF.stream_latest_forecasts(spark, landing, schema, store, ck).collect()}
    assert out[d].run_id == 30 and out[d].flood_prob is None and out[d].cyclone_prob == 0.9
    assert out[d + dt.timedelta(days=1)].run_id == 2


def test_alerts_raised_once_at_first_exceedance(spark, tmp_path):
    landing, store, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    d = dt.date(2024, 7, 1)
    land(spark, [("A", d, 1.0, 0.8, 0.7, 0, 1, dt.datetime(2024, 6, 30))], FC_SCHEMA, landing)
    schema = spark.read.parquet(landing).schema
    SF.stream_risk_alerts(spark, landing, schema, store, ck)
    land(spark, [("A", d, 1.0, 0.95, 0.75, 0, 2, dt.datetime(2024, 7, 5))], FC_SCHEMA, landing)
    out = {r.hazard: r for r in SF.stream_risk_alerts(spark, landing, schema, store, ck).collect()}
    assert set(out) == {"flood", "cyclone"}
    assert (out["flood"].prob, out["flood"].issued_at) == (0.8, dt.datetime(2024, 6, 30))
    assert out["flood"].message == "⚠️ Flood Risk High on 2024-07-01 — Probability: 0.80"
    assert (out["cyclone"].prob, out["cyclone"].hazard_order) == (0.75, 2)


class CountingTopic:
    """Stands in for a push topic: notes every message, refuses some, and breaks down once."""

    def __init__(self, folder, refused=(), breaks_after=None):
        self.folder, self.refused, self.breaks_after = str(folder), refused, breaks_after

    def received(self, key):
        return os.path.exists(f"{self.folder}/{key}")

    def __call__(self, key, message):
        os.makedirs(self.folder, exist_ok=True)
        if any(word in message for word in self.refused):
            return 503, "unavailable"
        if self.breaks_after is not None and len(os.listdir(self.folder)) >= self.breaks_after:
            raise SystemExit("stopped in the middle of a batch")
        with open(f"{self.folder}/{key}", "a", encoding="utf-8") as sent:
            sent.write(message + "\n")
        return 200, None


def test_alert_delivery_resumes_without_resending(spark, tmp_path):
    landing, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    d = dt.date(2024, 7, 1)

    def forecast(region, flood, run, cyclone=0.1):
        return region, d, 1.0, flood, cyclone, 0, run, dt.datetime(2024, 6, 1) + dt.timedelta(days=run)

    land(spark, [forecast("A", 0.8, 1, cyclone=0.9), forecast("B", 0.75, 1), forecast("C", 0.7, 1)], FC_SCHEMA, landing)
    schema = spark.read.parquet(landing).schema

    def run(**topic):
        return SF.stream_alert_delivery(spark, landing, schema, str(tmp_path / "out"), ck, CountingTopic(tmp_path / "topic", **topic))

    # The first run stops after one message is out and before anything is logged.
    with pytest.raises(Exception, match="stopped in the middle"):
        run(breaks_after=1)
    assert len(os.listdir(tmp_path / "topic")) == 1
    assert {(r.region, r.hazard, r.status_code) for r in run().collect()} == {
        ("A", "flood", 200), ("A", "cyclone", 200), ("B", "flood", 200)}
    # Later forecasts raise nothing again; a refused message is logged and not tried again.
    land(spark, [forecast("A", 0.99, 2), forecast("C", 0.71, 2), forecast("C", 0.9, 3)], FC_SCHEMA, landing)
    run(refused=["0.71"])
    log = run().collect()
    assert {(r.region, r.hazard): r.status_code for r in log} == {
        ("A", "flood"): 200, ("A", "cyclone"): 200, ("B", "flood"): 200, ("C", "flood"): 503}
    assert len(log) == 4 and {r.attempt for r in log} == {1}
    sent = [(tmp_path / "topic" / key).read_text(encoding="utf-8") for key in os.listdir(tmp_path / "topic")]
    assert sorted(sent) == sorted(r.message + "\n" for r in log if r.status_code == 200)


def test_a_batch_logged_but_not_committed_is_not_sent_again(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, [("A", dt.date(2024, 7, 1), 1.0, 0.8, 0.1, 0, 1, dt.datetime(2024, 6, 1))], FC_SCHEMA, landing)
    schema = spark.read.parquet(landing).schema
    first = SF.stream_alert_delivery(spark, landing, schema, out, str(tmp_path / "ck")).collect()
    # A new checkpoint replays the batch as if its commit had been lost.
    assert SF.stream_alert_delivery(spark, landing, schema, out, str(tmp_path / "ck2")).collect() == first
    assert spark.read.parquet(out + "/outbox").count() == len(first) == 1


FILES_SCHEMA = ("file_id bigint, path string, lat_name string, lon_name string, time_name string, "
                "rain_name string, n_bytes bigint, received_at timestamp_ntz")
GRID_SCHEMA = "file_id bigint, obs_time timestamp_ntz, lat double, lon double, rain double"
