"""Longitude/latitude boxes: validity, containment and grid cells.

A box is ``(west, south, east, north)`` in degrees with inclusive edges.
A post is inside a box by its point when it has one; otherwise its place
rectangle must overlap the box.  Matching many posts against many boxes is
an equi-join on coarse grid cells followed by the exact test, so no pair
of post and box is ever formed blindly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid cell edge, in degrees, for the box join.  A cell index is floor(x / CELL).
CELL_DEGREES = 10.0


def box_is_valid(b: Column) -> Column:
    """-180 <= west <= east <= 180 and -90 <= south <= north <= 90, all non-null."""
    return F.coalesce(
        (b["west"] >= -180) & (b["west"] <= b["east"]) & (b["east"] <= 180)
        & (b["south"] >= -90) & (b["south"] <= b["north"]) & (b["north"] <= 90),
        F.lit(False),
    )


def point_in_box(lon: Column, lat: Column, west, south, east, north) -> Column:
    return (lon >= west) & (lon <= east) & (lat >= south) & (lat <= north)


def rect_overlaps_box(pw: Column, ps: Column, pe: Column, pn: Column, west, south, east, north) -> Column:
    return (pw <= east) & (pe >= west) & (ps <= north) & (pn >= south)


def located_in(coords: Column, place: Column, west, south, east, north) -> Column:
    """Point test when the post has coordinates, else place-rectangle overlap."""
    lon, lat = coords["lon"], coords["lat"]
    return F.coalesce(
        F.when(coords.isNotNull(), point_in_box(lon, lat, west, south, east, north))
        .otherwise(rect_overlaps_box(place["west"], place["south"], place["east"], place["north"],
                                     west, south, east, north)),
        F.lit(False),
    )


def _cell(x: Column) -> Column:
    return F.floor(x / F.lit(CELL_DEGREES)).cast("int")


def cells_of_rect(west: Column, south: Column, east: Column, north: Column) -> Column:
    """Array of (cx, cy) grid cells between the corners of a rectangle.

    A place that crosses the date line has its west corner east of its east
    one.  The cells between them hold part of every box that the overlap test accepts.
    """
    xs = F.sequence(_cell(F.least(west, east)), _cell(F.greatest(west, east)))
    ys = F.sequence(_cell(F.least(south, north)), _cell(F.greatest(south, north)))
    known = west.isNotNull() & east.isNotNull() & south.isNotNull() & north.isNotNull()
    return F.when(known, F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: F.struct(x.alias("cx"), y.alias("cy"))))))


def post_cells(coords: Column, place: Column) -> Column:
    """Grid cells to probe for a post: its point's cell, else its place's cells.

    Places with out-of-range corners are clipped to the globe first, which
    keeps the cell count bounded without changing which valid boxes overlap.
    """
    lon, lat = coords["lon"], coords["lat"]
    point_cell = F.array(F.struct(_cell(lon).alias("cx"), _cell(lat).alias("cy")))

    def clip(c: Column, lo: float, hi: float) -> Column:
        return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))

    place_cells = cells_of_rect(clip(place["west"], -180.0, 180.0), clip(place["south"], -90.0, 90.0),
                                clip(place["east"], -180.0, 180.0), clip(place["north"], -90.0, 90.0))
    return F.when(coords.isNotNull(), F.when(lon.isNotNull() & lat.isNotNull(), point_cell)).otherwise(place_cells)
