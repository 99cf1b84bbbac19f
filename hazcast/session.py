"""Spark session settings and the shared working folder.

Jobs that write tables, models or streaming checkpoints put them under one
working folder. On a cluster that folder must be shared storage, so it is
taken from the session: ``hazcast.workspace`` when set, else the folder
named by ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder),
else the session's warehouse folder. Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORKSPACE_CONF = "hazcast.workspace"

# Settings every job relies on: adaptive execution (runtime join choice,
# partition coalescing toward ~128 MB shuffle partitions, skew splitting),
# scan splits of 256 MB, UTC for any zone-aware conversion, Arrow transfer
# for the few Python steps, and no web UI (batch jobs open no extra port).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hazcast",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's checkpoint folder, or None when the session names none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the session's checkpoint folder.

    When the session names none, a ``checkpoints`` folder inside the working
    folder (shared storage by the same rules) is used.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = checkpoint_dir(spark) or workspace(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    """Root folder for tables, models and checkpoints written by jobs."""
    value = spark.conf.get(WORKSPACE_CONF, None)
    if value:
        return value.rstrip("/")
    folder = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not folder:
        raise RuntimeError(
            f"No working folder: set {WORKSPACE_CONF} or spark.checkpoint.dir "
            "to shared storage")
    return folder.rstrip("/") + "/hazcast"


def input_tag(path: str) -> str:
    """Short stable tag for an input folder, used to key derived outputs."""
    place = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]


def job_folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for one job's outputs over one input folder."""
    return "/".join([workspace(spark), input_tag(tables_dir), *parts])
