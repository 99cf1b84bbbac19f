"""File sources: grid-file folders, yearly daily-rainfall CSVs, storm-track CSVs.

CSV headers are checked against the declared schema (``enforceSchema`` off),
so a file whose columns are swapped fails instead of being read by position.
Files with a header and no rows contribute nothing.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from hazcast.functions.values import nan_to_null, parse_date_strict
from hazcast.operators.storms import REQUIRED_STORM_COLUMNS, require_columns, trim_headers

# Column names of the yearly daily-rainfall files.
DAILY_CSV_SCHEMA = StructType([StructField("Date", DateType()),
                               StructField("Rainfall_mm", DoubleType())])

# Columns of yearly files that come in mixed layouts, and header lines read at once.
MIXED_COLUMNS = ("region", "Date", "Rainfall_mm")
HEADER_READERS = 16

# Yearly file names carry the region: <region>_daily_<year>.csv
DAILY_FILE_NAME = r"^(.+)_daily_[0-9]{4}\.csv$"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_grid_files_on_disk(spark: SparkSession, path: str, suffix: str = ".nc") -> DataFrame:
    """Grid files of one file or folder (not recursive), sorted by path.

    A file with another extension, a folder with no grid file and a missing
    path are three different errors. Only the folder's listing is read, not
    file contents.
    """
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        raise FileNotFoundError(f"no such file or folder: {path}")
    status = fs.getFileStatus(jpath)
    if status.isFile():
        if not path.endswith(suffix):
            raise ValueError(f"not a {suffix} file: {path}")
        entries = [status]
    else:
        entries = [s for s in fs.listStatus(jpath)
                   if s.isFile() and s.getPath().getName().endswith(suffix)
                   and not s.getPath().getName().startswith(("_", "."))]
        if not entries:
            raise ValueError(f"folder holds no {suffix} file: {path}")
    rows = sorted((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in entries)
    return spark.createDataFrame(
        [(i + 1, p, n, t) for i, (p, n, t) in enumerate(rows)],
        "position int, path string, n_bytes bigint, modified_ms bigint")


def read_daily(spark: SparkSession, paths: str | list[str], region: str | None = None) -> DataFrame:
    """Yearly daily-rainfall CSVs as ``(region, obs_date, rainfall_mm, source_file)``.

    Dates must parse (a bad date fails the job). Without ``region`` the
    region comes from each file name.
    """
    df = (spark.read.schema(DAILY_CSV_SCHEMA)
          .option("header", "true").option("enforceSchema", "false")
          .option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd")
          .csv(paths))
    name = F.col("_metadata.file_name")
    reg = F.lit(region) if region is not None else F.regexp_extract(name, DAILY_FILE_NAME, 1)
    return df.select(reg.alias("region"), F.col("Date").alias("obs_date"),
                     F.col("Rainfall_mm").alias("rainfall_mm"), name.alias("source_file"))


def read_daily_nonempty(spark: SparkSession, paths: str | list[str],
                        region: str | None = None) -> DataFrame:
    """As :func:`read_daily`, failing when no file has a row."""
    df = read_daily(spark, paths, region)
    if df.isEmpty():
        raise ValueError(f"no daily rainfall rows in {paths}")
    return df


def _csv_files(spark: SparkSession, path: str) -> list[str]:
    """All CSV files below a folder."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        raise FileNotFoundError(f"no such file or folder: {path}")
    found, listing = [], fs.listFiles(jpath, True)
    while listing.hasNext():
        name = listing.next().getPath()
        if name.getName().lower().endswith(".csv"):
            found.append(name.toString())
    return found


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names in the first line of a CSV file; none for an empty file."""
    jvm = spark.sparkContext._jvm
    jpath, fs = _fs(spark, path)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        line = lines.readLine()
    finally:
        lines.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]))) if line else ()


def read_mixed_daily(spark: SparkSession, path: str) -> DataFrame:
    """Yearly rainfall CSVs below a folder as one series, whatever the order and number of their columns.

    Files are grouped by their header line and each group is one scan. Values
    go to region, Date and Rainfall_mm by column name; other columns are not
    read, and files without Rainfall_mm have missing rainfall. Repeated rows
    stay. A missing region or Date column, a date that is not yyyy-MM-dd, a
    number that is none, and files without a single row are errors.
    """
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        names = _csv_files(spark, path)
        headers = list(readers.map(lambda name: _header(spark, name), names))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for name, header in zip(names, headers):
        if header:
            layouts.setdefault(header, []).append(name)
    parts = []
    for header, own in layouts.items():
        if missing := [c for c in ("region", "Date") if c not in header]:
            raise ValueError(f"missing required columns: {missing} in {own[0]}")
        # Columns are named by their place, as a header may repeat a name that is not needed.
        place = {c: f"c{header.index(c)}" for c in MIXED_COLUMNS if c in header}
        schema = StructType([StructField(f"c{i}", DoubleType() if c == "Rainfall_mm" else StringType())
                             for i, c in enumerate(header)])
        rows = spark.read.schema(schema).options(header=True, mode="FAILFAST", escape='"').csv(own)
        rain = F.col(place["Rainfall_mm"]) if "Rainfall_mm" in place else F.lit(None).cast("double")
        parts.append(rows.select(F.coalesce(place["region"], F.lit("")).alias("region"),
                                 parse_date_strict(place["Date"]).alias("obs_date"), nan_to_null(rain).alias("rainfall_mm")))
    series = reduce(DataFrame.unionByName, parts) if parts else None
    if series is None or series.isEmpty():
        raise ValueError(f"no daily rainfall rows in {path}")
    return series


def read_tracks(spark: SparkSession, path: str,
                columns: tuple[str, ...] = REQUIRED_STORM_COLUMNS) -> DataFrame:
    """Storm-track CSV with every column as text; padded headers trimmed.

    Header names are matched case-insensitively against ``columns`` and
    returned in lower case.
    """
    df = trim_headers(spark.read.option("header", "true").option("inferSchema", "false").csv(path))
    df = df.toDF(*[c.lower() for c in df.columns])
    return require_columns(df, columns).select(*columns)


def read_results(spark: SparkSession, root: str, year: int) -> DataFrame:
    """One year of a table stored partitioned by ``year``; a year that was never saved is an error.

    Only that year's folder is listed and read.
    """
    folder = f"{root.rstrip('/')}/year={year}"
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        raise FileNotFoundError(f"no saved results of {year} in {root}")
    return spark.read.option("basePath", root).parquet(folder)
