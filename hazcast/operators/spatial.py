"""Region boxes: attaching points (grid cells, storm fixes) to regions.

A box join is a range join. Each box is cut into square tiles and each point
gets its tile, so the join becomes an equi-join on the tile followed by the
exact inclusive box test. The tiled box table is broadcast only when its row
count is checked to be small; otherwise both sides shuffle on the tile, and
adaptive execution splits a hot tile. Boxes may overlap, so a point can match
several regions, and every match is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazcast.functions.values import in_box

# Tile edge in degrees; boxes of a region are usually well under this.
DEFAULT_TILE_DEG = 1.0

# Largest tiled box table that is broadcast to every task.
BROADCAST_TILE_ROWS = 200_000

BOX_COLUMNS = ["lat_min", "lat_max", "lon_min", "lon_max"]


def region_boxes(regions: DataFrame, kind: str) -> DataFrame:
    """The boxes of one kind ('rain' or 'storm'), one row per region."""
    return (regions.where(F.col("kind") == kind)
            .select("region", *BOX_COLUMNS).dropDuplicates(["region"]))


def _tile(c: Column, tile_deg: float) -> Column:
    return F.floor(c / F.lit(tile_deg)).cast("long")


def tile_boxes(boxes: DataFrame, tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """One row per box and tile it touches."""
    return (boxes
            .withColumn("_ty", F.explode(F.sequence(_tile(F.col("lat_min"), tile_deg),
                                                    _tile(F.col("lat_max"), tile_deg))))
            .withColumn("_tx", F.explode(F.sequence(_tile(F.col("lon_min"), tile_deg),
                                                    _tile(F.col("lon_max"), tile_deg)))))


def size_checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def prepared_tiles(boxes: DataFrame, tile_deg: float = DEFAULT_TILE_DEG,
                   broadcast_rows: int = BROADCAST_TILE_ROWS) -> DataFrame:
    """The tiled box table, broadcast when small; reusable across many joins."""
    tiles = tile_boxes(boxes, tile_deg).select(
        "_ty", "_tx", "region", *[F.col(c).alias("_b_" + c) for c in BOX_COLUMNS])
    return size_checked_broadcast(tiles, broadcast_rows)


def attach_boxes(points: DataFrame, boxes: DataFrame | None, lat: str = "lat", lon: str = "lon",
                 tile_deg: float = DEFAULT_TILE_DEG,
                 broadcast_rows: int = BROADCAST_TILE_ROWS,
                 tiles: DataFrame | None = None) -> DataFrame:
    """Every (point, region) pair whose box contains the point, ends included.

    Output: ``region`` followed by the point's columns. Points with a null
    coordinate match nothing. ``tiles`` (from :func:`prepared_tiles` with
    the same ``tile_deg``) replaces ``boxes`` when a stream joins the same
    boxes batch after batch.
    """
    tiles = tiles if tiles is not None else prepared_tiles(boxes, tile_deg, broadcast_rows)
    pts = (points.withColumn("_ty", _tile(F.col(lat), tile_deg))
           .withColumn("_tx", _tile(F.col(lon), tile_deg)))
    joined = pts.join(tiles, on=["_ty", "_tx"], how="inner")
    return (joined.where(in_box(F.col(lat), F.col(lon), prefix="_b_"))
            .select("region", *points.columns))


def within_boxes(points: DataFrame, boxes: DataFrame, lat: str = "lat", lon: str = "lon",
                 tile_deg: float = DEFAULT_TILE_DEG,
                 broadcast_rows: int = BROADCAST_TILE_ROWS) -> DataFrame:
    """Points inside at least one box, each kept once (a semi-join, no region column).

    Used to drop points no region needs before an expensive shuffle.
    """
    tiles = prepared_tiles(boxes, tile_deg, broadcast_rows)
    pts = (points.withColumn("_ty", _tile(F.col(lat), tile_deg))
           .withColumn("_tx", _tile(F.col(lon), tile_deg)))
    cond = ((pts["_ty"] == tiles["_ty"]) & (pts["_tx"] == tiles["_tx"])
            & (pts[lat] >= tiles["_b_lat_min"]) & (pts[lat] <= tiles["_b_lat_max"])
            & (pts[lon] >= tiles["_b_lon_min"]) & (pts[lon] <= tiles["_b_lon_max"]))
    return pts.join(tiles, on=cond, how="left_semi").select(*points.columns)
