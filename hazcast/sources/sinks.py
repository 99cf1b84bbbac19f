"""Table sinks: write a result, then serve reads from what was written.

Writing and reading back cuts the lineage (later stages restart from the
files, not from the whole plan), and a task lost mid-job is simply retried
by Spark; overwrite mode makes a rerun of the job idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Write ``df`` to ``path``; CSV gets a header row."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def replace_years(df: DataFrame, path: str, date: str) -> str:
    """Store rows in one folder per calendar year of ``date``; years that df lacks stay as they are."""
    (df.withColumn("year", F.year(date)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))
    return path


def read_written(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table` with ``like``'s schema and column order."""
    reader = spark.read.schema(like.schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(*like.columns)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                   fmt: str = "parquet") -> DataFrame:
    write_table(df, path, fmt=fmt, partition_by=partition_by)
    return read_written(df.sparkSession, path, df, fmt=fmt)
