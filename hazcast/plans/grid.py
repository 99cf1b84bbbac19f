"""Jobs over the rainfall grid archive: listing, ingest, clipping and series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazcast.operators import grid as G
from hazcast.operators.areas import connected_areas
from hazcast.operators.netcdf_grids import decode_grids
from hazcast.session import job_folder
from hazcast.sources import tables
from hazcast.sources.sinks import write_and_read, write_table
from hazcast.sources.store import upsert_partitioned

# Archive folder whose files feed the series, and the default period.
GRID_FOLDER = "/archive/rain/grid"
NETCDF_FOLDER = "/archive/rain/netcdf"
PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2024, 12, 31)


def list_grid_files(spark: SparkSession, tables_dir: str, folder: str = GRID_FOLDER) -> DataFrame:
    """Grid files directly inside ``folder``, ranked by path; none is an error."""
    listed = G.list_files(tables.grid_files(spark, tables_dir), folder)
    if listed.isEmpty():
        raise ValueError(f"no grid file in {folder}")
    return listed.select("position", "file_id", "path")


def resolve_grid_variables(spark: SparkSession, tables_dir: str,
                           folder: str = GRID_FOLDER) -> DataFrame:
    """Variable names to read per listed file, and whether it is usable."""
    files = tables.grid_files(spark, tables_dir)
    return G.resolve_variables(files.where(G.in_folder(F.col("path"), folder)))


def ingest_grid_files(spark: SparkSession, tables_dir: str, folder: str = GRID_FOLDER) -> DataFrame:
    """Canonical cell table of all usable files, stored partitioned by year.

    Files without a recognised rain variable are written to a quarantine
    table with the reason.
    """
    files = tables.grid_files(spark, tables_dir)
    out = job_folder(spark, tables_dir, "grid")
    write_table(G.rejected_files(files, folder), out + "/quarantine")
    rows = G.canonical(G.of_files(tables.rain_grid(spark, tables_dir), G.usable_files(files, folder)))
    stored = write_and_read(rows.withColumn("year", F.year("obs_time")), out + "/canonical",
                            partition_by=["year"])
    return stored.select(*G.GRID_COLUMNS)


def grid_netcdf_ingest(spark: SparkSession, tables_dir: str, folder: str = NETCDF_FOLDER) -> DataFrame:
    """Decode the classic NetCDF files of an archive folder into one long cell table, stored by year.

    Every file is read once. Unusable files give no cells; they are listed in
    a quarantine table with the reason. A folder without a grid file is an
    error.
    """
    archive = tables.grid_archive(spark, tables_dir)
    files = archive.where(G.in_folder(F.col("path"), folder))
    if files.select("file_id").isEmpty():
        raise ValueError(f"no grid file in {folder}")
    out = job_folder(spark, tables_dir, "netcdf_grid")
    decoded = write_and_read(
        decode_grids(files).withColumn("usable", F.col("reason").isNull()).withColumn("year", F.year("obs_time")),
        out + "/decoded", partition_by=["usable", "year"])
    rejected = decoded.where("NOT usable").select("file_id", "reason")
    write_table(files.select("file_id", "path").join(rejected, "file_id"), out + "/quarantine")
    return decoded.where("usable").select(*G.GRID_COLUMNS)


def clip_grid_to_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid row once per region whose rain box holds its cell."""
    out = G.clip_regions(tables.rain_grid(spark, tables_dir), tables.regions(spark, tables_dir))
    return out.select("region", *G.GRID_COLUMNS)


def clip_grid_to_period(spark: SparkSession, tables_dir: str, start: dt.date = PERIOD_START,
                        end: dt.date = PERIOD_END) -> DataFrame:
    """Grid rows in the period, the whole last day included."""
    return G.clip_period(tables.rain_grid(spark, tables_dir), start, end).select(*G.GRID_COLUMNS)


def grid_spatial_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rain over each region's box per time step, over the whole grid table."""
    clipped = G.clip_regions(tables.rain_grid(spark, tables_dir).select(*G.GRID_COLUMNS),
                             tables.regions(spark, tables_dir))
    return G.regional_mean(clipped)


def grid_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed file: rows, repeats, missing values, time range and cells."""
    return G.file_profile(tables.grid_files(spark, tables_dir), tables.rain_grid(spark, tables_dir))


def grid_revision_audit(spark: SparkSession, tables_dir: str, folder: str = GRID_FOLDER) -> DataFrame:
    """How much each newer grid file changes the rainfall of the older files it overlaps."""
    files = G.usable_files(tables.grid_files(spark, tables_dir), folder)
    return G.revisions(tables.rain_grid(spark, tables_dir).select(*G.GRID_COLUMNS), files)


def cell_flood_hazard_map(spark: SparkSession, tables_dir: str, folder: str = GRID_FOLDER) -> DataFrame:
    """Mean, record day and 7-step flood threshold of every grid cell."""
    files = G.usable_files(tables.grid_files(spark, tables_dir), folder)
    return G.cell_hazard(tables.rain_grid(spark, tables_dir).select(*G.GRID_COLUMNS), files)


def flood_areas(spark: SparkSession, tables_dir: str, folder: str = GRID_FOLDER) -> DataFrame:
    """Connected flooded areas of the grid at every time step: where, how large and how wet.

    A cell is flooded when its 7-step rainfall reaches the threshold that
    :func:`cell_flood_hazard_map` gives for it.
    """
    files = G.usable_files(tables.grid_files(spark, tables_dir), folder)
    flooded = G.flooded_cells(tables.rain_grid(spark, tables_dir).select(*G.GRID_COLUMNS), files)
    return (connected_areas(flooded, "sum_7d")
            .withColumnsRenamed({"mean": "mean_7d_mm", "peak": "peak_7d_mm"}))


def daily_series_from_grid(spark: SparkSession, tables_dir: str, folder: str = GRID_FOLDER,
                           start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Regional daily series from the usable files of the archive (no write)."""
    files = tables.grid_files(spark, tables_dir)
    usable = G.usable_files(files, folder)
    grid = G.clip_period(tables.rain_grid(spark, tables_dir).select(*G.GRID_COLUMNS), start, end)
    clipped = G.clip_regions(G.of_files(grid, usable), tables.regions(spark, tables_dir))
    return G.regional_mean(clipped, out="rainfall_mm", count_out=None)


def grid_to_daily_series(spark: SparkSession, tables_dir: str, folder: str = GRID_FOLDER,
                         start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Turn the grid archive into one daily rainfall series per region for a period.

    Fails when no file of the folder qualifies, reports files rejected for an
    unrecognised rain variable, and stores the series one folder per region.
    """
    files = tables.grid_files(spark, tables_dir)
    if G.usable_files(files, folder).isEmpty():
        raise ValueError(f"no usable grid file in {folder}")
    out = job_folder(spark, tables_dir, "grid_series", f"{start}_{end}")
    write_table(G.rejected_files(files, folder), out + "/rejected_files")
    series = daily_series_from_grid(spark, tables_dir, folder, start, end)
    return write_and_read(series, out + "/series", partition_by=["region"])


def upsert_regional_series(spark: SparkSession, tables_dir: str,
                           folder: str = GRID_FOLDER) -> DataFrame:
    """Maintain the regional series: newer files replace older values per cell and time.

    The recomputed rows are merged into the stored series by (region,
    obs_time); rerunning with no new file leaves it unchanged.
    """
    files = G.usable_files(tables.grid_files(spark, tables_dir), folder)
    regions = tables.regions(spark, tables_dir)
    kept = G.latest_cell_values(tables.rain_grid(spark, tables_dir).select(*G.GRID_COLUMNS), files,
                                regions)
    rows = G.regional_series_from_cells(kept, regions)
    path = job_folder(spark, tables_dir, "regional_series")
    return upsert_partitioned(rows, path, keys=["region", "obs_time"], order=["last_received"],
                              partition_col=("year", F.year("obs_time")), new_wins=True)


_USABLE_SQL = f"""
SELECT file_id, received_at FROM grid_files
WHERE starts_with(path, '{GRID_FOLDER}/') AND NOT contains(path[{len(GRID_FOLDER) + 2}:], '/')
  AND ends_with(path, '.nc') AND rain_name IN ('RAINFALL', 'rf')
"""

_LISTED_SQL = f"""
SELECT * FROM grid_files
WHERE starts_with(path, '{GRID_FOLDER}/') AND NOT contains(path[{len(GRID_FOLDER) + 2}:], '/')
  AND ends_with(path, '.nc')
"""

_RAIN_BOXES_SQL = "SELECT DISTINCT region, lat_min, lat_max, lon_min, lon_max FROM regions WHERE kind = 'rain'"

_CLEAN_RAIN_SQL = ("CASE WHEN NOT isfinite(rain) AND NOT isinf(rain) THEN NULL "
                   "WHEN rain = -999.0 THEN NULL ELSE rain END")

LIST_GRID_FILES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY path) AS INTEGER) AS position, file_id, path
FROM ({_LISTED_SQL})
"""

RESOLVE_GRID_VARIABLES_SQL = f"""
SELECT file_id, path,
  CASE WHEN lat_name = 'LATITUDE' THEN 'LATITUDE' ELSE 'lat' END AS lat_var,
  CASE WHEN lon_name = 'LONGITUDE' THEN 'LONGITUDE' ELSE 'lon' END AS lon_var,
  CASE WHEN time_name = 'TIME' THEN 'TIME' ELSE 'time' END AS time_var,
  CASE WHEN rain_name = 'RAINFALL' THEN 'RAINFALL' WHEN rain_name = 'rf' THEN 'rf' END AS rain_var,
  coalesce(rain_name IN ('RAINFALL', 'rf'), false) AS usable,
  CASE WHEN coalesce(rain_name IN ('RAINFALL', 'rf'), false) THEN NULL
       ELSE 'no recognised rain variable' END AS reason
FROM ({_LISTED_SQL})
"""

INGEST_GRID_FILES_SQL = f"""
SELECT file_id, obs_time, lat, lon, {_CLEAN_RAIN_SQL} AS rain
FROM rain_grid WHERE file_id IN (SELECT file_id FROM ({_USABLE_SQL}))
"""

CLIP_GRID_TO_REGIONS_SQL = f"""
SELECT b.region, g.file_id, g.obs_time, g.lat, g.lon, g.rain
FROM rain_grid g JOIN ({_RAIN_BOXES_SQL}) b
  ON g.lat BETWEEN b.lat_min AND b.lat_max AND g.lon BETWEEN b.lon_min AND b.lon_max
"""

CLIP_GRID_TO_PERIOD_SQL = f"""
SELECT file_id, obs_time, lat, lon, rain FROM rain_grid
WHERE obs_time >= TIMESTAMP '{PERIOD_START} 00:00:00'
  AND obs_time < TIMESTAMP '{PERIOD_END} 00:00:00' + INTERVAL 1 DAY
"""

GRID_SPATIAL_MEAN_SQL = f"""
SELECT region, obs_time, avg(r) AS rain_mean, count(r) AS n_cells
FROM (SELECT b.region, g.obs_time, {_CLEAN_RAIN_SQL.replace('rain', 'g.rain')} AS r
      FROM rain_grid g JOIN ({_RAIN_BOXES_SQL}) b
        ON g.lat BETWEEN b.lat_min AND b.lat_max AND g.lon BETWEEN b.lon_min AND b.lon_max)
GROUP BY region, obs_time
"""

GRID_FILE_PROFILE_SQL = f"""
WITH c AS (SELECT file_id, obs_time, lat, lon, rain, count(*) AS c
           FROM rain_grid GROUP BY ALL),
p AS (SELECT file_id, sum(c) AS n_rows, sum(c - 1) AS n_repeated,
             sum(CASE WHEN ({_CLEAN_RAIN_SQL}) IS NULL THEN c ELSE 0 END) AS n_missing,
             min(obs_time) AS first_time, max(obs_time) AS last_time,
             count(DISTINCT (lat, lon)) AS n_cells
      FROM c GROUP BY file_id)
SELECT f.file_id, f.path, CAST(coalesce(p.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(p.n_repeated, 0) AS BIGINT) AS n_repeated,
       CAST(coalesce(p.n_missing, 0) AS BIGINT) AS n_missing, p.first_time, p.last_time,
       CAST(coalesce(p.n_cells, 0) AS BIGINT) AS n_cells
FROM grid_files f LEFT JOIN p USING (file_id)
"""

GRID_TO_DAILY_SERIES_SQL = f"""
SELECT region, obs_time, avg(r) AS rainfall_mm
FROM (SELECT b.region, g.obs_time, {_CLEAN_RAIN_SQL.replace('rain', 'g.rain')} AS r
      FROM rain_grid g JOIN ({_RAIN_BOXES_SQL}) b
        ON g.lat BETWEEN b.lat_min AND b.lat_max AND g.lon BETWEEN b.lon_min AND b.lon_max
      WHERE g.file_id IN (SELECT file_id FROM ({_USABLE_SQL}))
        AND g.obs_time >= TIMESTAMP '{PERIOD_START} 00:00:00'
        AND g.obs_time < TIMESTAMP '{PERIOD_END} 00:00:00' + INTERVAL 1 DAY)
GROUP BY region, obs_time
"""

UPSERT_REGIONAL_SERIES_SQL = f"""
WITH u AS ({_USABLE_SQL}),
r AS (SELECT DISTINCT g.file_id, g.obs_time, g.lat, g.lon,
             {_CLEAN_RAIN_SQL.replace('rain', 'g.rain')} AS rain, u.received_at
      FROM rain_grid g JOIN u USING (file_id)),
w AS (SELECT obs_time, lat, lon, max((received_at, file_id)) AS newest FROM r GROUP BY ALL),
k AS (SELECT r.* FROM r JOIN w USING (obs_time, lat, lon) WHERE (r.received_at, r.file_id) = w.newest)
SELECT b.region, k.obs_time, avg(k.rain) AS rainfall_mm, count(k.rain) AS n_cells,
       max(k.received_at) AS last_received
FROM k JOIN ({_RAIN_BOXES_SQL}) b
  ON k.lat BETWEEN b.lat_min AND b.lat_max AND k.lon BETWEEN b.lon_min AND b.lon_max
GROUP BY b.region, k.obs_time
"""

# Mean of the distinct non-missing values of each file at each point.
_FILE_POINTS_SQL = f"""
SELECT file_id, received_at, obs_time, lat, lon, avg(DISTINCT r) AS rain
FROM (SELECT g.file_id, u.received_at, g.obs_time, g.lat, g.lon, {_CLEAN_RAIN_SQL.replace('rain', 'g.rain')} AS r
      FROM rain_grid g JOIN ({_USABLE_SQL}) u USING (file_id))
GROUP BY ALL
"""

GRID_REVISION_AUDIT_SQL = f"""
WITH p AS ({_FILE_POINTS_SQL})
SELECT o.file_id AS old_file_id, n.file_id AS new_file_id,
       count(o.rain + n.rain) AS n_both,
       count(CASE WHEN o.rain IS NULL THEN n.rain END) AS n_filled,
       count(CASE WHEN n.rain IS NULL THEN o.rain END) AS n_lost,
       avg(CASE WHEN n.rain IS NOT NULL THEN o.rain END) AS mean_old,
       avg(CASE WHEN o.rain IS NOT NULL THEN n.rain END) AS mean_new,
       avg(abs(n.rain - o.rain)) AS mean_abs_change, max(abs(n.rain - o.rain)) AS max_abs_change
FROM p o JOIN p n ON o.obs_time = n.obs_time AND o.lat = n.lat AND o.lon = n.lon
  AND (o.received_at, o.file_id) < (n.received_at, n.file_id)
GROUP BY ALL
"""

# Rain of each cell and time step from the newest file, with the cell's 7-step sum.
_CELL_SUMS_SQL = f"""
SELECT lat, lon, obs_time, nullif(newest, -1) AS rain,
       sum(nullif(newest, -1)) OVER (PARTITION BY lat, lon ORDER BY obs_time ROWS 6 PRECEDING) AS rain_7d
FROM (SELECT obs_time, lat, lon, arg_max(coalesce(rain, -1), (received_at, file_id)) AS newest
      FROM ({_FILE_POINTS_SQL}) GROUP BY ALL)
"""

CELL_FLOOD_HAZARD_MAP_SQL = f"""
SELECT lat, lon, count(rain) AS n_values, avg(rain) AS mean_mm, max(rain) AS max_mm,
       arg_max(obs_time, (rain, -epoch(obs_time))) FILTER (rain IS NOT NULL) AS max_time,
       max(rain_7d) AS max_7d_mm, quantile_cont(rain_7d, 0.9) AS threshold_mm
FROM ({_CELL_SUMS_SQL}) GROUP BY lat, lon
"""

FLOOD_AREAS_SQL = f"""
WITH RECURSIVE s AS MATERIALIZED ({_CELL_SUMS_SQL}),
t AS (SELECT lat, lon, quantile_cont(rain_7d, 0.9) AS threshold FROM s GROUP BY lat, lon),
f AS MATERIALIZED (SELECT s.obs_time, s.lat, s.lon, s.rain_7d FROM s JOIN t USING (lat, lon) WHERE s.rain_7d >= t.threshold),
reached AS (
  SELECT obs_time, lat, lon, lat AS to_lat, lon AS to_lon FROM f
  UNION
  SELECT r.obs_time, r.lat, r.lon, f.lat, f.lon FROM reached r JOIN f ON f.obs_time = r.obs_time
    AND round(abs(f.lat - r.to_lat), 3) <= 0.05 AND round(abs(f.lon - r.to_lon), 3) <= 0.05),
a AS (SELECT obs_time, lat, lon, min((to_lat, to_lon)) AS area FROM reached GROUP BY obs_time, lat, lon)
SELECT obs_time, area[1] AS area_lat, area[2] AS area_lon, count(*) AS n_cells,
       avg(rain_7d) AS mean_7d_mm, max(rain_7d) AS peak_7d_mm
FROM a JOIN f USING (obs_time, lat, lon) GROUP BY obs_time, area
"""
