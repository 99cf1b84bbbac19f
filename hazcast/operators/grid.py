"""Rainfall grid archive: file listing, variable names, ingest and regional means.

The archive is described by a file listing (one row per file: path, variable
names, size, arrival time) and a long table of cell values (one row per file,
time step and cell). Listing tables are small; the cell table is the large
one, so every job filters it by file through a size-checked broadcast
semi-join and reduces it with partial (map-side) aggregation before any
shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazcast.functions.values import missing_rain
from hazcast.operators.cells import CELL, POINT, gather_cells
from hazcast.operators.ranking import global_position
from hazcast.operators.series import label_by_quantile, trailing_sums
from hazcast.operators.spatial import (attach_boxes, region_boxes, size_checked_broadcast,
                                       within_boxes)

# Preferred name first, then the fallback, per variable.
COORD_NAMES = {"lat": ("LATITUDE", "lat"), "lon": ("LONGITUDE", "lon"), "time": ("TIME", "time")}
RAIN_NAMES = ("RAINFALL", "rf")
GRID_SUFFIX = ".nc"
UNUSABLE_REASON = "no recognised rain variable"

# Largest file listing broadcast to the grid scan's tasks.
BROADCAST_FILE_ROWS = 1_000_000

GRID_COLUMNS = ["file_id", "obs_time", "lat", "lon", "rain"]


def in_folder(path: Column, folder: str, suffix: str = GRID_SUFFIX) -> Column:
    """Directly inside ``folder`` (no subfolder) and ending in ``suffix`` (case counts)."""
    prefix = folder.rstrip("/") + "/"
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & ~rest.contains("/") & path.endswith(suffix)


def list_files(files: DataFrame, folder: str) -> DataFrame:
    """Grid files of one folder with their 1-based position in byte order of path."""
    listed = files.where(in_folder(F.col("path"), folder))
    return global_position(listed, ["path"])


def resolve_variables(listed: DataFrame) -> DataFrame:
    """Names to read per file: preferred name when present, else the fallback."""
    def pick(name_col: str, names: tuple[str, str]) -> Column:
        return F.when(F.col(name_col) == names[0], F.lit(names[0])).otherwise(F.lit(names[1]))

    rain = (F.when(F.col("rain_name") == RAIN_NAMES[0], F.lit(RAIN_NAMES[0]))
            .when(F.col("rain_name") == RAIN_NAMES[1], F.lit(RAIN_NAMES[1])))
    out = listed.select(
        "file_id", "path",
        pick("lat_name", COORD_NAMES["lat"]).alias("lat_var"),
        pick("lon_name", COORD_NAMES["lon"]).alias("lon_var"),
        pick("time_name", COORD_NAMES["time"]).alias("time_var"),
        rain.alias("rain_var"))
    return (out.withColumn("usable", F.col("rain_var").isNotNull())
            .withColumn("reason", F.when(~F.col("usable"), F.lit(UNUSABLE_REASON))))


def usable_files(files: DataFrame, folder: str) -> DataFrame:
    """Listed files whose rain variable is recognised: ``file_id``, ``received_at``."""
    return (files.where(in_folder(F.col("path"), folder) & F.col("rain_name").isin(*RAIN_NAMES))
            .select("file_id", "received_at"))


def rejected_files(files: DataFrame, folder: str) -> DataFrame:
    """Listed files that cannot be read, with the reason."""
    return (files.where(in_folder(F.col("path"), folder)
                        & ~F.coalesce(F.col("rain_name").isin(*RAIN_NAMES), F.lit(False)))
            .select("file_id", "path", F.lit(UNUSABLE_REASON).alias("reason")))


def file_side(files: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The file listing as a join side, broadcast when small."""
    return size_checked_broadcast(files.select("file_id", *extra), BROADCAST_FILE_ROWS)


def of_files(grid: DataFrame, files: DataFrame, extra: Sequence[str] = (),
             side: DataFrame | None = None) -> DataFrame:
    """Grid rows of the given files (broadcast when the listing is small).

    ``side`` (from :func:`file_side` with the same ``extra``) can be reused
    across many calls.
    """
    side = side if side is not None else file_side(files, extra)
    how = "inner" if extra else "left_semi"
    return grid.join(side, on="file_id", how=how)


def canonical(grid: DataFrame) -> DataFrame:
    """Rain with null, NaN and the fill value made null; other columns as given."""
    return grid.select("file_id", "obs_time", "lat", "lon", missing_rain("rain").alias("rain"))


def ntz(day: dt.date) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal (folded, so it pushes down)."""
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


def clip_period(grid: DataFrame, start: dt.date, end: dt.date, col: str = "obs_time") -> DataFrame:
    """Rows from ``start`` 00:00 up to, not including, the day after ``end``."""
    t = F.col(col)
    return grid.where((t >= ntz(start)) & (t < ntz(end + dt.timedelta(days=1))))


def clip_regions(grid: DataFrame, regions: DataFrame) -> DataFrame:
    """Each grid row once per region whose rain box contains its cell."""
    return attach_boxes(grid, region_boxes(regions, "rain"))


def regional_mean(clipped: DataFrame, value: str = "rain", out: str = "rain_mean",
                  count_out: str | None = "n_cells") -> DataFrame:
    """Per region and time step: mean and count of non-missing values."""
    v = missing_rain(value)
    aggs = [F.avg(v).alias(out)]
    if count_out:
        aggs.append(F.count(v).alias(count_out))
    return clipped.groupBy("region", "obs_time").agg(*aggs)


def file_profile(files: DataFrame, grid: DataFrame) -> DataFrame:
    """Per listed file: rows, exact repeats, missing values, time range and cells."""
    copies = grid.groupBy(*GRID_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_file = copies.groupBy("file_id").agg(
        F.sum("_c").alias("n_rows"),
        F.sum(F.col("_c") - 1).alias("n_repeated"),
        F.sum(F.when(missing_rain("rain").isNull(), F.col("_c")).otherwise(0)).alias("n_missing"),
        F.min("obs_time").alias("first_time"), F.max("obs_time").alias("last_time"),
        F.count_distinct("lat", "lon").alias("n_cells"))
    out = files.select("file_id", "path").join(per_file, on="file_id", how="left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_id", "path",
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in ("n_rows", "n_repeated", "n_missing")],
        "first_time", "last_time", F.coalesce(F.col("n_cells").cast("long"), zero).alias("n_cells"))


def newest_by_cell(rows: DataFrame) -> DataFrame:
    """Per cell and time step, the distinct rows of the newest file among ``rows``, gathered by cell.

    Newest is the latest ``received_at``, ties to the larger ``file_id``.
    """
    newest_first = Window.partitionBy(*POINT).orderBy(F.desc("received_at"), F.desc("file_id"))
    return (gather_cells(rows).withColumn("_age", F.rank().over(newest_first)).where("_age = 1").drop("_age")
            .distinct())


def newest_rows(rows: DataFrame) -> DataFrame:
    """The rows of :func:`newest_by_cell` without the number of their partition."""
    return newest_by_cell(rows).select(*GRID_COLUMNS, "received_at")


def latest_cell_values(grid: DataFrame, files: DataFrame,
                       regions: DataFrame | None = None) -> DataFrame:
    """Canonical rows of the given files reduced to the newest file per cell and time.

    With ``regions``, cells outside every rain box are dropped first (a
    broadcast semi-join, before the shuffle); the newest-file choice is per
    cell, so the cells that remain get the same rows.
    """
    rows = file_rows(grid, files)
    if regions is not None:
        rows = within_boxes(rows, region_boxes(regions, "rain"))
    return newest_rows(rows)


def regional_series_from_cells(kept: DataFrame, regions: DataFrame | None,
                               tiles: DataFrame | None = None) -> DataFrame:
    """Per region and time step: mean of kept values, cells with a value, newest file.

    ``tiles`` (prepared rain-box tiles) replaces ``regions`` when reused.
    """
    clipped = (attach_boxes(kept, None, tiles=tiles) if tiles is not None
               else clip_regions(kept, regions))
    return clipped.groupBy("region", "obs_time").agg(
        F.avg("rain").alias("rainfall_mm"), F.count("rain").alias("n_cells"),
        F.max("received_at").alias("last_received"))


def mean_rain(rows: Column) -> Column:
    """Mean of the values that the array's rows have; null if none has one."""
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n"))
    return F.aggregate(
        F.filter(rows, lambda r: r["rain"].isNotNull()), start,
        lambda a, r: F.struct((a["total"] + r["rain"]).alias("total"), (a["n"] + 1).alias("n")),
        lambda a: F.try_divide(a["total"], a["n"]))


def file_rows(grid: DataFrame, files: DataFrame) -> DataFrame:
    """Canonical rows of the given files with the time at which their file arrived."""
    return of_files(grid, files, extra=["received_at"]).select(
        "file_id", "obs_time", "lat", "lon", missing_rain("rain").alias("rain"), "received_at")


def cell_sums(grid: DataFrame, files: DataFrame, steps: int = 7) -> DataFrame:
    """Rain of every cell and time step with its sum over the cell's last ``steps`` time steps, partitioned by cell.

    The newest file wins per cell and time step.
    """
    values = newest_by_cell(file_rows(grid, files)).groupBy(*POINT).agg(F.avg("rain").alias("rain"))
    return trailing_sums(values, value="rain", widths=(steps,), keys=CELL, order="obs_time", prefix="sum_")


def flooded_cells(grid: DataFrame, files: DataFrame, steps: int = 7, q: float = 0.9) -> DataFrame:
    """Cells and time steps whose trailing sum is at or above the cell's own ``q`` quantile, with that sum."""
    total = f"sum_{steps}d"
    labelled = label_by_quantile(cell_sums(grid, files, steps), value=total, q=q, keys=CELL)
    return labelled.where("flooded = 1").select("obs_time", "lat", "lon", total)


def cell_hazard(grid: DataFrame, files: DataFrame, steps: int = 7, q: float = 0.9) -> DataFrame:
    """Per cell: mean and greatest rain, and the greatest and the ``q`` quantile of its trailing sums."""
    sums = cell_sums(grid, files, steps)
    total = f"sum_{steps}d"
    record = F.min(F.when(F.col("rain").isNotNull(), F.struct((-F.col("rain")).alias("r"), "obs_time")))
    return (sums.groupBy(*CELL).agg(
        F.count("rain").alias("n_values"), F.avg("rain").alias("mean_mm"), F.max("rain").alias("max_mm"),
        record.alias("_record"), F.max(total).alias("max_7d_mm"), F.percentile(total, F.lit(q)).alias("threshold_mm"))
        .select("lat", "lon", "n_values", "mean_mm", "max_mm", F.col("_record.obs_time").alias("max_time"), "max_7d_mm",
                "threshold_mm"))


def revisions(grid: DataFrame, files: DataFrame) -> DataFrame:
    """How newer files change the values of older ones, per pair of files with common points.

    Rows are gathered by cell. Only files that meet at a point (cell and time
    step) are paired.
    """
    row = F.struct("received_at", "file_id", "rain")
    at_point = Window.partitionBy(*POINT)
    shared = (gather_cells(file_rows(grid, files)).withColumn("_first", F.min("file_id").over(at_point))
              .withColumn("_last", F.max("file_id").over(at_point)).where("_first <> _last"))
    points = shared.groupBy(*POINT).agg(F.collect_set(row).alias("rows"))
    order = F.array_sort(F.array_distinct(F.transform("rows", lambda r: F.struct(r["received_at"], r["file_id"]))))
    values = F.transform(order, lambda f: F.struct(
        f["file_id"].alias("file_id"), mean_rain(F.filter("rows", lambda r: r["file_id"] == f["file_id"])).alias("rain")))
    met = points.select(values.alias("v"))
    pairs = F.flatten(F.transform("v", lambda old, i: F.transform(
        F.slice("v", i + 2, F.size("v")), lambda new: F.struct(old.alias("old"), new.alias("new")))))
    pair = met.select(F.explode(pairs).alias("p")).select(
        F.col("p.old.file_id").alias("old_file_id"), F.col("p.new.file_id").alias("new_file_id"),
        F.col("p.old.rain").alias("old"), F.col("p.new.rain").alias("new"))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.abs(F.col("new") - F.col("old"))
    return pair.groupBy("old_file_id", "new_file_id").agg(
        F.count_if(both).alias("n_both"), F.count_if(F.col("old").isNull() & F.col("new").isNotNull()).alias("n_filled"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNull()).alias("n_lost"),
        F.avg(F.when(both, F.col("old"))).alias("mean_old"), F.avg(F.when(both, F.col("new"))).alias("mean_new"),
        F.avg(change).alias("mean_abs_change"), F.max(change).alias("max_abs_change"))
