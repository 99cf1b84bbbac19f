"""Streaming daily storm summary: strongest wind and pressure per date as fixes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hazcast.operators import storms as T
from hazcast.sources.store import upsert_partitioned
from hazcast.streaming.common import file_stream, run_stream

SUMMARY_COLUMNS = ["obs_date", "wind", "pressure", "n_fixes"]


def stream_storm_day_summary(spark: SparkSession, source_dir: str, schema: StructType,
                             store_path: str, checkpoint: str, files_per_batch: int = 1,
                             pressure_agg: str = "max", until_caught_up: bool = True) -> DataFrame | StreamingQuery:
    """Per date: highest wind, highest (or lowest) pressure and fix count, kept current.

    Track rows are parsed as in the batch job. The per-date aggregate lives in
    the checkpointed state store, so a row is counted exactly once even when a
    batch is replayed; each batch's updated dates replace their stored rows.
    Fixes for old dates may arrive at any time, so no watermark drops them.
    """
    fixes = T.clean_fixes(file_stream(spark, source_dir, schema, files_per_batch))
    summary = T.daily_summary(fixes, pressure_agg=pressure_agg)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_partitioned(batch.select(*SUMMARY_COLUMNS), store_path, keys=["obs_date"], order=[],
                           partition_col=("year", F.year("obs_date")), new_wins=True)

    query = run_stream(summary, merge, checkpoint, output_mode="update", until_caught_up=until_caught_up,
               name="storm_day_summary")
    if not until_caught_up:
        return query
    return spark.read.parquet(store_path).select(*SUMMARY_COLUMNS)
