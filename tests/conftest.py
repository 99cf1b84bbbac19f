"""Shared fixtures: one local Spark session, table folders and a comparator.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from hazcast.sources.tables import TABLES

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.001") -> str:
    return os.path.join(TEST_DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hazcast-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("hazcast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("hazcast.workspace", os.path.join(scratch, "work"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def rows_equal(a, b, tol: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_rows, duck_rows, tol: float = 1e-9):
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        assert rows_equal(x, y, tol), f"row {i} differs:\n spark {x}\n sql   {y}"


def compare_with_sql(df, sql: str, folder: str, tol: float = 1e-9):
    con = duck(folder)
    got = df.collect()
    res = con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})")
    names = [d[0] for d in res.description]
    assert names == df.columns, f"columns differ: {names} vs {df.columns}"
    assert_same_rows(got, res.fetchall(), tol)
    return got
