"""Decoding of NetCDF grids from small files written here, byte by byte."""

import datetime as dt
import struct

import numpy as np
import pytest

from hazcast.operators.netcdf_grids import decode_grids
from hazcast.plans import grid as P
from hazcast.session import job_folder
from tests.conftest import tables_dir

CODES = {"i2": 3, "i4": 4, "f4": 5, "f8": 6}


def _text(value):
    raw = value.encode()
    return struct.pack(">i", len(raw)) + raw + b"\0" * (-len(raw) % 4)


def _attributes(attrs):
    out = struct.pack(">ii", 12 if attrs else 0, len(attrs))
    for name, value in attrs.items():
        if isinstance(value, str):
            out += _text(name) + struct.pack(">i", 2) + _text(value)
        else:
            raw = value.astype(value.dtype.newbyteorder(">")).tobytes()
            out += _text(name) + struct.pack(">ii", CODES[value.dtype.str[1:]], 1) + raw + b"\0" * (-len(raw) % 4)
    return out


def netcdf(dims, variables, version=1, unlimited=None):
    """A classic file of variables {name: (dimension names, values, attributes)}."""
    names = list(dims)
    records = dims.get(unlimited, 0)
    parts = {n: v.astype(v.dtype.newbyteorder(">")) for n, (_, v, _) in variables.items()}
    by_record = [n for n, (own, _, _) in variables.items() if unlimited in own]

    def padded(raw):
        return raw if len(by_record) == 1 else raw + b"\0" * (-len(raw) % 4)

    def header(begins):
        out = b"CDF" + bytes([version]) + struct.pack(">iii", records, 10, len(dims))
        for n in names:
            out += _text(n) + struct.pack(">i", 0 if n == unlimited else dims[n])
        out += _attributes({"title": "made up for the test"}) + struct.pack(">ii", 11, len(variables))
        for n, (own, values, attrs) in variables.items():
            out += _text(n) + struct.pack(">i", len(own)) + b"".join(struct.pack(">i", names.index(d)) for d in own)
            out += _attributes(attrs) + struct.pack(">ii", CODES[values.dtype.str[1:]], 0)
            out += struct.pack(">q" if version == 2 else ">i", begins[n])
        return out

    at = len(header(dict.fromkeys(variables, 0)))
    begins, fixed = {}, b""
    for n in variables:
        if n not in by_record:
            begins[n] = at + len(fixed)
            fixed += parts[n].tobytes() + b"\0" * (-parts[n].nbytes % 4)
    offset = at + len(fixed)
    for n in by_record:
        begins[n] = offset
        offset += len(padded(parts[n][:1].tobytes())) if records else 0
    return header(begins) + fixed + b"".join(padded(parts[n][r:r + 1].tobytes()) for r in range(records) for n in by_record)


def small_grid(rain="rf", order=("time", "lat", "lon"), unlimited="time", version=1, **attrs):
    stored = np.array([[[1, 2, 3], [4, 5, -9]], [[7, 8, 9], [10, 11, 12]]], "i2")
    stored = stored.transpose([("time", "lat", "lon").index(d) for d in order])
    return netcdf({"time": 2, "lat": 2, "lon": 3}, {
        "lat": (("lat",), np.array([20.5, 20.0], "f4"), {}), "lon": (("lon",), np.array([70.0, 70.5, 71.0]), {}),
        "time": (("time",), np.array([36, 60], "i4"), {"units": "hours since 2020-02-28 12:00:00"}),
        rain: (order, stored, {"scale_factor": np.array([0.5]), "add_offset": np.array([1.0], "f4"),
                               "_FillValue": np.array([-9], "i2"), **attrs})}, version, unlimited)


EXPECTED = [(dt.datetime(2020, 3, 1 + t), 20.5 - y / 2, 70 + x / 2, None if (t, y, x) == (0, 1, 2) else 1 + (6 * t + 3 * y + x + 1) / 2)
            for t in range(2) for y in range(2) for x in range(3)]


@pytest.mark.parametrize("layout", [
    {}, {"version": 2}, {"unlimited": None}, {"order": ("time", "lon", "lat")}, {"order": ("lat", "lon", "time"), "unlimited": None}])
def test_cells_of_every_layout(spark, layout):
    rows = decode_grids(spark.createDataFrame([(7, small_grid(**layout))], "file_id long, content binary")).collect()
    assert sorted(tuple(r)[1:5] for r in rows) == sorted(EXPECTED, key=lambda r: r[:3])
    assert {(r.file_id, r.reason) for r in rows} == {(7, None)}


def test_unusable_files_give_their_reason(spark):
    good = small_grid()
    files = [b"", None, b"CDF\x01", b"\x89HDF\r\n", good[:-8], good[:150], small_grid(rain="precip_total"),
             netcdf({"time": 0, "lat": 1, "lon": 1}, {
                 "lat": (("lat",), np.zeros(1), {}), "lon": (("lon",), np.zeros(1), {}),
                 "time": (("time",), np.zeros(0), {"units": "days since 2020-01-01"}),
                 "rf": (("time", "lat", "lon"), np.zeros((0, 1, 1)), {})}, unlimited="time")]
    got = decode_grids(spark.createDataFrame(list(enumerate(files)), "file_id long, content binary")).collect()
    assert [r.reason for r in sorted(got)] == [
        "empty file", "empty file", "cut off within the header", "not a classic NetCDF file", "cut off within the values",
        "cut off within the header", "no recognised rain variable", "no time step"]


def test_damaged_headers_never_stop_the_job(spark):
    good = small_grid()
    files = [(i, good[:i] + b"\xff" + good[i + 1:]) for i in range(len(good))]
    got = decode_grids(spark.createDataFrame(files, "file_id long, content binary")).select("file_id").distinct()
    assert got.count() == len(files)


def test_archive_folder(spark, tmp_path):
    files = [(1, "/archive/rain/netcdf/a.nc", small_grid()), (2, "/archive/rain/netcdf/b.nc", b"x"),
             (3, "/archive/rain/netcdf/old/a.nc", small_grid()), (4, "/archive/rain/netcdf/a.nc.tmp", small_grid())]
    spark.createDataFrame(files, "file_id long, path string, content binary").write.parquet(str(tmp_path / "grid_archive.parquet"))
    rows = P.grid_netcdf_ingest(spark, str(tmp_path))
    assert rows.columns == ["file_id", "obs_time", "lat", "lon", "rain"]
    assert sorted(tuple(r) for r in rows.collect()) == sorted(((1, *r) for r in EXPECTED), key=lambda r: r[:4])
    quarantine = spark.read.parquet(job_folder(spark, str(tmp_path), "netcdf_grid") + "/quarantine")
    assert [tuple(r) for r in quarantine.collect()] == [(2, "/archive/rain/netcdf/b.nc", "not a classic NetCDF file")]
    with pytest.raises(ValueError, match="no grid file"):
        P.grid_netcdf_ingest(spark, str(tmp_path), folder="/elsewhere")


def test_archive_of_the_tables(spark):
    rows = P.grid_netcdf_ingest(spark, tables_dir("sf0.001"))
    assert rows.where("rain < 0 OR isnan(rain) OR lat IS NULL OR obs_time IS NULL").isEmpty()
    assert rows.where("rain IS NOT NULL").count() > 0
