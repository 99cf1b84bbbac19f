import datetime as dt

import pytest
from pyspark.sql import functions as F

from hazcast.operators import grid as G
from hazcast.plans import grid as P
from tests.conftest import compare_with_sql, tables_dir

SQL_CASES = [
    (P.grid_revision_audit, P.GRID_REVISION_AUDIT_SQL),
    (P.cell_flood_hazard_map, P.CELL_FLOOD_HAZARD_MAP_SQL),
    (P.flood_areas, P.FLOOD_AREAS_SQL),
    (P.list_grid_files, P.LIST_GRID_FILES_SQL),
    (P.resolve_grid_variables, P.RESOLVE_GRID_VARIABLES_SQL),
    (P.ingest_grid_files, P.INGEST_GRID_FILES_SQL),
    (P.clip_grid_to_regions, P.CLIP_GRID_TO_REGIONS_SQL),
    (P.clip_grid_to_period, P.CLIP_GRID_TO_PERIOD_SQL),
    (P.grid_spatial_mean, P.GRID_SPATIAL_MEAN_SQL),
    (P.grid_file_profile, P.GRID_FILE_PROFILE_SQL),
    (P.grid_to_daily_series, P.GRID_TO_DAILY_SERIES_SQL),
    (P.upsert_regional_series, P.UPSERT_REGIONAL_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_grid_jobs_match_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    compare_with_sql(job(spark, folder), sql, folder)


def test_upsert_rerun_changes_nothing(spark):
    folder = tables_dir("sf0.001")
    first = sorted(P.upsert_regional_series(spark, folder).collect())
    assert first == sorted(P.upsert_regional_series(spark, folder).collect())


FILES_SCHEMA = ("file_id bigint, path string, lat_name string, lon_name string, time_name string, "
                "rain_name string, n_bytes bigint, received_at timestamp_ntz")


def test_listing_skips_other_entries_and_subfolders(spark):
    t = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([
        (1, "/a/g/x_2.nc", "lat", "lon", "time", "rf", 1, t),
        (2, "/a/g/x_1.nc", "LATITUDE", "LONGITUDE", "TIME", "RAINFALL", 1, t),
        (3, "/a/g/old/x_1.nc", None, None, None, None, 1, t),
        (4, "/a/g/x.nc.tmp", None, None, None, None, 1, t),
        (5, "/a/g/X.NC", None, None, None, None, 1, t),
        (6, "/a/g/p.nc", "lat", "lon", "time", "precip_total", 1, t),
    ], FILES_SCHEMA)
    listed = {r.file_id: r.position for r in G.list_files(files, "/a/g").collect()}
    assert listed == {2: 2, 1: 3, 6: 1}
    res = {r.file_id: r for r in G.resolve_variables(files.where(G.in_folder(F.col("path"), "/a/g"))).collect()}
    assert (res[2].lat_var, res[2].rain_var, res[2].usable) == ("LATITUDE", "RAINFALL", True)
    assert (res[1].lat_var, res[1].rain_var) == ("lat", "rf")
    assert (res[6].usable, res[6].reason) == (False, "no recognised rain variable")


def test_period_keeps_whole_last_day(spark):
    grid = spark.createDataFrame(
        [(1, dt.datetime(2024, 12, 31, 23), 1.0, 1.0, 1.0), (1, dt.datetime(2025, 1, 1), 1.0, 1.0, 1.0)],
        "file_id bigint, obs_time timestamp_ntz, lat double, lon double, rain double")
    out = G.clip_period(grid, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()
    assert [r.obs_time.hour for r in out] == [23]


def test_mean_skips_missing_and_all_missing_is_null(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    clipped = spark.createDataFrame(
        [("R", t1, 2.0), ("R", t1, None), ("R", t1, 4.0), ("R", t2, float("nan")), ("R", t2, -999.0)],
        "region string, obs_time timestamp_ntz, rain double")
    out = {r.obs_time: r for r in G.regional_mean(clipped).collect()}
    assert (out[t1].rain_mean, out[t1].n_cells) == (3.0, 2)
    assert (out[t2].rain_mean, out[t2].n_cells) == (None, 0)


def test_jobs_fail_when_the_folder_has_no_grid_file(spark):
    folder = tables_dir("sf0.001")
    with pytest.raises(ValueError, match="no grid file"):
        P.list_grid_files(spark, folder, folder="/archive/none")
    with pytest.raises(ValueError, match="no usable grid file"):
        P.grid_to_daily_series(spark, folder, folder="/archive/none")


def test_unrecognised_rain_files_are_quarantined(spark):
    from hazcast.session import job_folder
    folder = tables_dir("sf0.01")
    rows = P.ingest_grid_files(spark, folder)
    assert rows.where(F.col("file_id") == 1008).count() == 0
    quarantine = spark.read.parquet(job_folder(spark, folder, "grid", "quarantine")).collect()
    assert [(r.file_id, r.reason) for r in quarantine] == [(1008, "no recognised rain variable")]


ARCHIVE_SCHEMA = "file_id bigint, obs_time timestamp_ntz, lat double, lon double, rain double"


def _arrivals(spark, *days):
    return spark.createDataFrame([(k + 1, dt.datetime(2024, 2, day)) for k, day in enumerate(days)],
                                 "file_id bigint, received_at timestamp_ntz")


def test_revisions_pair_only_files_that_meet(spark):
    t, u = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    # File 2 came first; files 1 and 3 came together. File 4 meets no other file.
    files = _arrivals(spark, 5, 1, 5, 9)
    cells = [(2, t, 1.0, 1.0, 2.0), (2, t, 1.0, 1.0, 2.0), (2, t, 1.0, 1.0, 4.0), (1, t, 1.0, 1.0, 8.0),
             (2, t, 1.0, 2.0, None), (1, t, 1.0, 2.0, 1.0), (2, u, 1.0, 1.0, 5.0), (1, u, 1.0, 1.0, -999.0),
             (2, u, 1.0, 2.0, 6.0), (1, u, 1.0, 2.0, 5.0), (3, u, 1.0, 2.0, float("nan")), (4, u, 9.0, 9.0, 1.0),
             (2, t, 3.0, 3.0, None), (3, t, 3.0, 3.0, None), (5, t, 1.0, 1.0, 7.0)]
    got = G.revisions(spark.createDataFrame(cells, ARCHIVE_SCHEMA), files).collect()
    assert sorted(map(tuple, got)) == [(1, 3, 0, 0, 1, None, None, None, None), (2, 1, 2, 1, 1, 4.5, 6.5, 3.0, 5.0),
                                       (2, 3, 0, 0, 1, None, None, None, None)]


def test_cell_hazard_takes_the_newest_file_and_skips_missing_steps(spark):
    day = [dt.datetime(2024, 1, k) for k in range(1, 10)]
    cells = [(1, day[k], 1.0, 1.0, float(k)) for k in range(9) if k != 4]
    # The newer file replaces day 8 by the mean of its two values, and day 1 by nothing.
    cells += [(2, day[8], 1.0, 1.0, 3.0), (2, day[8], 1.0, 1.0, 3.0), (2, day[8], 1.0, 1.0, 11.0), (2, day[0], 1.0, 1.0, -999.0),
              (2, day[0], 2.0, 1.0, None)]
    got = G.cell_hazard(spark.createDataFrame(cells, ARCHIVE_SCHEMA), _arrivals(spark, 1, 2)).orderBy("lat").collect()
    # Kept values: -, 1, 2, 3, 5, 6, 7, 7; trailing sums: -, 1, 3, 6, 11, 17, 24, 31.
    assert tuple(got[0])[:7] == (1.0, 1.0, 7, 31 / 7, 7.0, day[7], 31.0)
    assert got[0].threshold_mm == pytest.approx(24 + 0.4 * 7)
    assert tuple(got[1]) == (2.0, 1.0, 0, None, None, None, None, None)
