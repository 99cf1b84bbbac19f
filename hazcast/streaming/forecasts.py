"""Streaming forecast jobs: incremental merge of issued forecasts, first-exceedance alerts and their delivery."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from hazcast.functions import messages as M
from hazcast.functions.values import above, nan_to_null
from hazcast.operators import delivery as D
from hazcast.operators.forecasts import FORECAST_COLUMNS, long_probs
from hazcast.sources.store import path_exists, upsert_partitioned
from hazcast.streaming.common import file_stream, run_stream

ALERT_COLUMNS = ["region", "obs_date", "hazard", "hazard_order", "prob", "issued_at", "message"]
LOG_SCHEMA = ("region string, obs_date date, hazard string, attempt int, sent_at timestamp_ntz, "
              "status_code int, message string")


def stream_latest_forecasts(spark: SparkSession, source_dir: str, schema: StructType,
                            store_path: str, checkpoint: str, files_per_batch: int = 1,
                            until_caught_up: bool = True) -> DataFrame | StreamingQuery:
    """Keep the current forecast per region and day as runs issue them.

    A streaming aggregate holds, in the checkpointed state store, the latest
    issue per region-day (ties to the larger run). Each batch's changed rows
    are merged into the stored score table, partitioned by year; the merge
    keeps the latest issue, so a replayed batch changes nothing. Returns the
    stored table.
    """
    rest = [c for c in FORECAST_COLUMNS if c not in ("region", "obs_date")]
    latest = (file_stream(spark, source_dir, schema, files_per_batch)
              .groupBy("region", "obs_date")
              .agg(F.max_by(F.struct(*rest), F.struct("issued_at", "run_id")).alias("w"))
              .select("region", "obs_date", *[F.col(f"w.{c}").alias(c) for c in rest]))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        for c in ("rainfall_mm", "flood_prob", "cyclone_prob"):
            rows = rows.withColumn(c, nan_to_null(c))
        upsert_partitioned(rows.select(*FORECAST_COLUMNS), store_path, keys=["region", "obs_date"],
                           order=["issued_at", "run_id"], partition_col=("year", F.year("obs_date")))

    query = run_stream(latest, merge, checkpoint, output_mode="update", until_caught_up=until_caught_up,
               name="latest_forecasts")
    if not until_caught_up:
        return query
    return spark.read.parquet(store_path).select(*FORECAST_COLUMNS)


def _raise_once(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest forecast of an alert that was not raised before; the state remembers that it was."""
    if state.exists:
        return
    first = pd.concat(frame.sort_values(["issued_at", "run_id"], ascending=[True, False]).head(1) for frame in frames)
    first = first.sort_values(["issued_at", "run_id"], ascending=[True, False]).head(1)
    state.update((True,))
    yield first[["region", "obs_date", "hazard", "prob", "issued_at"]]


def new_alerts(forecasts: DataFrame, threshold: float = M.HIGH_RISK) -> DataFrame:
    """Alerts of a forecast stream: each region, day and hazard once, when it first exceeds the threshold.

    Which alerts were raised is kept in the stream's checkpointed state.
    """
    cleaned = (forecasts.withColumn("flood_prob", nan_to_null("flood_prob"))
               .withColumn("cyclone_prob", nan_to_null("cyclone_prob")))
    raised = (long_probs(cleaned, extra=["issued_at", "run_id"]).where(above("prob", threshold))
              .groupBy("region", "obs_date", "hazard")
              .applyInPandasWithState(
                  _raise_once, "region string, obs_date date, hazard string, prob double, issued_at timestamp_ntz",
                  "raised boolean", "append", GroupStateTimeout.NoTimeout))
    return raised.select(
        "region", "obs_date", "hazard", M.hazard_order(F.col("hazard")).alias("hazard_order"), "prob", "issued_at",
        M.alert_text(F.col("hazard"), F.col("obs_date"), F.col("prob")).alias("message"))


def stream_risk_alerts(spark: SparkSession, source_dir: str, schema: StructType, store_path: str,
                       checkpoint: str, files_per_batch: int = 1,
                       until_caught_up: bool = True) -> DataFrame | StreamingQuery:
    """Raise each alert once, the first time an issued forecast exceeds 0.7.

    Forecast files are read in issue order. Each batch writes its new alerts
    to its own ``batch_id=N`` folder of the alert table, so a replayed batch
    rewrites the same alerts instead of raising them twice. Returns every
    raised alert.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store_path}/batch_id={batch_id}")

    alerts = new_alerts(file_stream(spark, source_dir, schema, files_per_batch))
    query = run_stream(alerts, store, checkpoint, until_caught_up=until_caught_up, name="risk_alerts")
    if not until_caught_up:
        return query
    return spark.read.schema(alerts.schema).parquet(store_path).select(*ALERT_COLUMNS)


def stream_alert_delivery(spark: SparkSession, source_dir: str, schema: StructType, folder: str, checkpoint: str,
                          transport: D.Transport | None = None, files_per_batch: int = 1,
                          until_caught_up: bool = True) -> DataFrame | StreamingQuery:
    """Send each alert once when it is raised, and log its status; return the log.

    Alerts are those of :func:`stream_risk_alerts`. Each batch logs to its own
    folder. After a stop, a batch that was logged is not sent again. One that
    was not may have been sent in part: then the transport is asked for each
    alert whether it went out (see :func:`~hazcast.operators.delivery.deliver`).
    A failed send is logged and not tried again. Without a transport, messages
    are written to an outbox table in `folder`.
    """
    def send(batch: DataFrame, batch_id: int) -> None:
        part = f"/batch_id={batch_id}"
        if path_exists(spark, f"{folder}/log{part}/_SUCCESS"):
            # The batch must still be read once, so that its raised alerts enter the state.
            batch.write.format("noop").mode("overwrite").save()
            return
        status = D.deliver(batch, transport or f"{folder}/outbox{part}", resumed=True)
        (status.select("region", "obs_date", "hazard", F.lit(1).alias("attempt"),
                       F.current_timestamp().cast("timestamp_ntz").alias("sent_at"), "status_code", "message")
         .write.mode("overwrite").parquet(f"{folder}/log{part}"))

    alerts = new_alerts(file_stream(spark, source_dir, schema, files_per_batch))
    query = run_stream(alerts, send, checkpoint, until_caught_up=until_caught_up, name="alert_delivery")
    if not until_caught_up:
        return query
    return spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log").drop("batch_id")
