"""Geographic column functions: boxes, grid cells, zones and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbflow.config import Box


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_box(lon, lat, box: Box) -> Column:
    """True when (lon, lat) lies in the box, bounds included; null for a null position.

    Kept as plain range comparisons so that, in a filter, they reach the Parquet
    scan as pushed filters (a null position fails a filter like false).
    """
    lon, lat = _c(lon), _c(lat)
    return lon.between(box.lon_min, box.lon_max) & lat.between(box.lat_min, box.lat_max)


def round_even(x, decimals: int = 2) -> Column:
    """Round to ``decimals`` places as ``rint(x * 10^d) / 10^d`` (binary halves go to even)."""
    scale = float(10 ** decimals)
    return F.rint(_c(x) * F.lit(scale)) / F.lit(scale)


def coordinate_text(x) -> Column:
    """Shortest decimal text that reads back to the same double, e.g. ``-95.0`` or ``29.85``."""
    return _c(x).cast("double").cast("string")


def cell_id(x, y) -> Column:
    """Cell or node id ``x,y`` from two already rounded coordinates."""
    return F.concat_ws(",", coordinate_text(x), coordinate_text(y))


def grid_cell(lon, lat, decimals: int = 2) -> Column:
    """Id of the nearest grid point at ``decimals`` places; null when a coordinate is null."""
    x, y = round_even(lon, decimals), round_even(lat, decimals)
    return F.when(x.isNotNull() & y.isNotNull(), cell_id(x, y))


def node_id(x, y, missing: str = "missing") -> Column:
    """Flow graph node id of a point; ``missing`` when the point is null."""
    x, y = _c(x), _c(y)
    return F.when(x.isNull() | y.isNull(), F.lit(missing)).otherwise(cell_id(x, y))


def split_cell_id(c) -> tuple[Column, Column]:
    """Cell id text back to its x and y doubles."""
    parts = F.split(_c(c), ",")
    return parts.getItem(0).cast("double"), parts.getItem(1).cast("double")


def adaptive_cell(lon, lat, metro: Box, region: Box) -> tuple[Column, Column]:
    """Round to 2 decimals in the metro box, else 1 in the region box, else 0.

    The boxes are tested on the unrounded position.
    """
    lon, lat = _c(lon), _c(lat)
    digits = (F.when(in_box(lon, lat, metro), F.lit(100.0))
              .when(in_box(lon, lat, region), F.lit(10.0))
              .otherwise(F.lit(1.0)))
    return F.rint(lon * digits) / digits, F.rint(lat * digits) / digits


def classify_zone(x, y, home_x=None, home_y=None, *, metro: Box, region: Box) -> Column:
    """Zone of a point: -1 missing, 0 at home, 1 metro box, 2 region box, else 3."""
    x, y = _c(x), _c(y)
    z = F.when(x.isNull() | y.isNull(), F.lit(-1))
    if home_x is not None:
        z = z.when((x == _c(home_x)) & (y == _c(home_y)), F.lit(0))
    return (z.when(in_box(x, y, metro), F.lit(1))
            .when(in_box(x, y, region), F.lit(2))
            .otherwise(F.lit(3)))


def haversine_km(lon1, lat1, lon2, lat2, radius_km: float = 6373.0) -> Column:
    """Great-circle distance in km, haversine in the ``atan2`` form."""
    lo1, la1, lo2, la2 = (F.radians(_c(v)) for v in (lon1, lat1, lon2, lat2))
    dlon, dlat = lo2 - lo1, la2 - la1
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(radius_km) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))
