"""File sources and sinks: listings, CSV round trips and their error paths."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from hazcast.sources import files as FS
from hazcast.sources.sinks import write_and_read, write_table


def test_grid_listing_errors_and_order(spark, tmp_path):
    (tmp_path / "b.nc").write_bytes(b"x")
    (tmp_path / "a.nc").write_bytes(b"y")
    (tmp_path / "notes.txt").write_text("not a grid")
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "c.nc").write_bytes(b"z")
    rows = FS.list_grid_files_on_disk(spark, str(tmp_path)).collect()
    assert [r.path.rsplit("/", 1)[1] for r in rows] == ["a.nc", "b.nc"]
    assert [r.position for r in rows] == [1, 2]
    with pytest.raises(ValueError, match="not a .nc file"):
        FS.list_grid_files_on_disk(spark, str(tmp_path / "notes.txt"))
    (tmp_path / "empty").mkdir()
    with pytest.raises(ValueError, match="holds no"):
        FS.list_grid_files_on_disk(spark, str(tmp_path / "empty"))
    with pytest.raises(FileNotFoundError):
        FS.list_grid_files_on_disk(spark, str(tmp_path / "missing"))


def test_daily_csv_round_trip_and_header_only_files(spark, tmp_path):
    folder = tmp_path / "daily"
    folder.mkdir()
    (folder / "KA_daily_2023.csv").write_text("Date,Rainfall_mm\n2023-12-31,1.5\n")
    (folder / "KA_daily_2024.csv").write_text("Date,Rainfall_mm\n2024-01-01,2.5e-1\n2024-01-02,0\n")
    (folder / "KA_daily_2025.csv").write_text("Date,Rainfall_mm\n")
    df = FS.read_daily(spark, str(folder) + "/*.csv")
    rows = sorted((r.region, r.obs_date, r.rainfall_mm) for r in df.collect())
    assert rows == [("KA", dt.date(2023, 12, 31), 1.5), ("KA", dt.date(2024, 1, 1), 0.25),
                    ("KA", dt.date(2024, 1, 2), 0.0)]
    out = str(tmp_path / "out")
    write_table(df.drop("source_file"), out, fmt="csv")
    back = spark.read.option("header", "true").schema(df.drop("source_file").schema).csv(out)
    assert sorted(back.collect()) == sorted(df.drop("source_file").collect())


def test_daily_csv_errors(spark, tmp_path):
    only_header = tmp_path / "h"
    only_header.mkdir()
    (only_header / "KA_daily_2024.csv").write_text("Date,Rainfall_mm\n")
    with pytest.raises(ValueError, match="no daily rainfall rows"):
        FS.read_daily_nonempty(spark, str(only_header))
    swapped = tmp_path / "s"
    swapped.mkdir()
    (swapped / "KA_daily_2024.csv").write_text("Rainfall_mm,Date\n1.0,2024-01-01\n")
    with pytest.raises(Exception):
        FS.read_daily(spark, str(swapped)).collect()
    bad = tmp_path / "b"
    bad.mkdir()
    (bad / "KA_daily_2024.csv").write_text("Date,Rainfall_mm\n2024-02-30,1.0\n")
    with pytest.raises(Exception):
        FS.read_daily(spark, str(bad)).collect()


def test_tracks_read_as_text_with_padded_headers(spark, tmp_path):
    # Track rows made up for the test.
    (tmp_path / "tracks.csv").write_text(
        " SID ,ISO_TIME,LAT,LON,WMO_WIND,WMO_PRES,BASIN,NAME\n"
        "x1,2024-05-01 06:00:00, 15.5,75.25, ,990,NA,TEST\n")
    row = FS.read_tracks(spark, str(tmp_path / "tracks.csv")).collect()[0]
    assert (row.sid, row.lat, row.wmo_wind, row.basin) == ("x1", " 15.5", " ", "NA")


def test_results_read_one_year(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(2023, 5, 1), 1.0), (dt.date(2024, 5, 1), 2.0)],
                               "obs_date date, v double").withColumn("year", F.year("obs_date"))
    write_and_read(df, str(tmp_path / "r"), partition_by=["year"])
    rows = FS.read_results(spark, str(tmp_path / "r"), 2024).collect()
    assert [(r.v, r.year) for r in rows] == [(2.0, 2024)]


def test_mixed_yearly_files_are_matched_by_name(spark, tmp_path):
    files = {
        "a/one.csv": 'region,Date,Rainfall_mm\n" Ā, ""x""",2020-01-01,0.1\n" Ā, ""x""",2020-01-01,0.1\n',
        "two.csv": "note,Rainfall_mm,Date,region,note\nn,,2020-01-02,R,m\nn,NaN,2020-01-03,R,\n",
        "three.csv": "Date,region\n2020-02-29,R\n", "empty.csv": "", "header.csv": "region,Date,Rainfall_mm\n"}
    (tmp_path / "a").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    d = dt.date
    rows = FS.read_mixed_daily(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(' Ā, "x"', d(2020, 1, 1), 0.1)] * 2 + [("R", d(2020, 1, 2), None), ("R", d(2020, 1, 3), None),
                                                  ("R", d(2020, 2, 29), None)], key=str)


@pytest.mark.parametrize("text, problem", [
    ("region,Date\nR,2021-02-29\n", "unparseable date"), ("region,Date\nR,1/2/2021\n", "unparseable date"),
    ("region,Date\nR,\n", "unparseable date"), ("region,Rainfall_mm\nR,1\n", "missing required columns"),
    ("region,Date\n", "no daily rainfall rows"), ("region,Date,Rainfall_mm\nR,2021-01-01,wet\n", "wet")])
def test_mixed_yearly_files_fail_on_bad_input(spark, tmp_path, text, problem):
    (tmp_path / "one.csv").write_text(text, encoding="utf-8")
    with pytest.raises(Exception, match=problem):
        FS.read_mixed_daily(spark, str(tmp_path)).collect()
