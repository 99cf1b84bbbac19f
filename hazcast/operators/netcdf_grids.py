"""Cell values from rainfall grid files held as bytes, decoded on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazcast.operators.grid import COORD_NAMES, RAIN_NAMES, UNUSABLE_REASON
from hazcast.sources.netcdf import UnusableFile, Variable, decoded_times, read_header, unpacked, values_of

# Cells returned at once; a file of any size is passed on in parts of whole time steps.
BATCH_CELLS = 1 << 18

DECODED = "file_id long, obs_time timestamp_ntz, lat double, lon double, rain double, reason string"


def _pick(variables: dict[str, Variable], names: tuple[str, ...], missing: str) -> Variable:
    for name in names:
        if name in variables:
            return variables[name]
    raise UnusableFile(missing)


def grid_cells(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Time, latitude, longitude, rain and whether it is missing, for runs of time steps.

    Fails before the first run if the file is unusable.
    """
    variables = read_header(content)
    axes = [_pick(variables, COORD_NAMES[axis], f"no {axis} variable") for axis in ("time", "lat", "lon")]
    rain = _pick(variables, RAIN_NAMES, UNUSABLE_REASON)
    if any(len(axis.dims) != 1 for axis in axes) or sorted(rain.dims) != sorted(axis.dims[0] for axis in axes):
        raise UnusableFile("rain is not given by time, latitude and longitude")
    units = axes[0].attrs.get("units", "")
    times = decoded_times(values_of(content, axes[0]), units if isinstance(units, str) else "")
    lat, lon = (values_of(content, axis).astype(np.float64) for axis in axes[1:])
    if not len(times):
        raise UnusableFile("no time step")
    stored = values_of(content, rain).transpose([rain.dims.index(axis.dims[0]) for axis in axes])
    steps = max(BATCH_CELLS // max(len(lat) * len(lon), 1), 1)
    for first in range(0, len(times), steps):
        values, missing = unpacked(stored[first:first + steps], rain.attrs)
        shape = values.shape
        yield (np.repeat(times[first:first + steps], shape[1] * shape[2]), np.tile(np.repeat(lat, shape[2]), shape[0]),
               np.tile(lon, shape[0] * shape[1]), values.ravel(), missing.ravel())


def decode_grids(files: DataFrame) -> DataFrame:
    """One row per cell and time step of each file; a file that is unusable gives one row with the reason.

    Files are rows of file_id and content. Missing rain is null.
    """
    names = ["file_id", "obs_time", "lat", "lon", "rain", "reason"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch.column("file_id"), batch.column("content")):
                try:
                    for time, lat, lon, rain, missing in grid_cells(content.as_py() or b""):
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(file_id, len(rain)), pa.array(time), pa.array(lat), pa.array(lon),
                             pa.array(rain, mask=missing), pa.nulls(len(rain), pa.string())], names)
                except UnusableFile as problem:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file_id.as_py()], pa.int64()), pa.nulls(1, pa.timestamp("us")),
                         *(pa.nulls(1, pa.float64()) for _ in range(3)), pa.array([str(problem)])], names)

    return files.select("file_id", "content").mapInArrow(decode, DECODED)
