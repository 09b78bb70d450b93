"""How much of each grid cell lies in each polygon.

The overlap of a polygon and a square is summed over the polygon's edges: for every x of
the square, the part of the polygon inside it is what lies under the upper edges less
what lies under the lower ones, both cut off at the square's bottom and top.  Each edge
adds a closed form, positive or negative by its direction, so edges are plain rows and
the sum needs no clipping.

Cells and polygons meet on tiles.  A polygon is listed under the few tiles of a size that
suits it, and a cell under one tile of each size in use, so a polygon as large as a
continent costs no more rows than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HALF = 0.005  # degrees from a cell's centre to its sides
LEAST_SHARE = 1e-6


def _tiled(polygons: DataFrame, id_col: str) -> DataFrame:
    """``id_col, edges, size, tx, ty``: each polygon's edges under every tile that its box, widened by half a cell, touches."""
    ring = F.col("rings").getItem(0)
    lon, lat = F.transform(ring, lambda p: p["lon"]), F.transform(ring, lambda p: p["lat"])
    edges = F.flatten(F.transform("rings", lambda r, i: F.zip_with(
        F.slice(r, 1, F.size(r) - 1), F.slice(r, 2, F.size(r) - 1),
        lambda a, b: F.struct(i.alias("ring"), a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"), b["lat"].alias("y2")))))
    boxed = polygons.filter(F.size("rings") > 0).select(
        id_col, edges.alias("edges"), (F.array_min(lon) - HALF).alias("x0"), (F.array_max(lon) + HALF).alias("x1"),
        (F.array_min(lat) - HALF).alias("y0"), (F.array_max(lat) + HALF).alias("y1"))
    extent = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    sized = boxed.withColumn("size", F.pow(F.lit(2.0), F.ceil(F.log2(extent / 8))))  # at most 9 tiles each way
    for axis in ("x", "y"):
        low, high = (F.floor(F.col(f"{axis}{end}") / F.col("size")) for end in (0, 1))
        sized = sized.withColumn(f"t{axis}", F.explode(F.sequence(low, high)))
    return sized.select(id_col, "edges", "size", "tx", "ty")


def cell_overlaps(cells: DataFrame, polygons: DataFrame, id_col: str) -> DataFrame:
    """``cell_id, <id_col>, share, main``: the share of each cell's square that lies in each polygon.

    ``cells`` has ``cell_id`` as ``lon,lat`` of the centre; ids of another form are left
    out and repeated ones count once.  ``polygons`` has ``rings``: the first is the
    outline, later ones are holes, each closed and in any direction.  Shares below
    ``LEAST_SHARE`` give no row.  ``main`` marks the polygon with the largest share of
    the cell; nearly equal shares go to the smallest id.
    """
    x, y = (F.trim(p).try_cast("double") for p in (F.split("cell_id", ",").getItem(0), F.get(F.split("cell_id", ","), F.lit(1))))
    squares = (cells.select("cell_id").distinct().filter(F.size(F.split("cell_id", ",")) == 2).select("cell_id", x.alias("x"), y.alias("y"))
               .filter("x is not null and y is not null and abs(x) < 1e6 and abs(y) < 1e6"))
    tiled = _tiled(polygons, id_col)
    sizes = tiled.select("size").distinct()  # a few powers of two
    placed = squares.join(F.broadcast(sizes)).withColumns({"tx": F.floor(F.col("x") / F.col("size")), "ty": F.floor(F.col("y") / F.col("size"))})
    edges = placed.join(tiled, ["size", "tx", "ty"]).select("cell_id", "x", "y", id_col, F.inline("edges"))
    # each edge from left to right, cut to the square's width; heights count from the square's bottom
    forward = F.col("x1") <= F.col("x2")
    for end, one, two in (("a", "1", "2"), ("b", "2", "1")):
        edges = edges.withColumns({f"{end}{v}": F.when(forward, F.col(f"{v}{one}")).otherwise(F.col(f"{v}{two}")) for v in "xy"})
    edges = (edges.withColumns({"left": F.greatest("ax", F.col("x") - HALF), "right": F.least("bx", F.col("x") + HALF)}).filter("left < right")
             .withColumn("slope", (F.col("by") - F.col("ay")) / (F.col("bx") - F.col("ax"))))
    for side in ("left", "right"):
        edges = edges.withColumn(f"h_{side}", F.col("ay") + (F.col(side) - F.col("ax")) * F.col("slope") - (F.col("y") - HALF))
    top, low, high = F.lit(2 * HALF), F.least("h_left", "h_right"), F.greatest("h_left", "h_right")

    def under(h):  # integral of a height cut off at 0 and top
        return F.when(h <= 0, 0.0).when(h < top, h * h / 2).otherwise(top * h - top * top / 2)

    mean = (F.when(low >= top, top).when(high <= 0, 0.0).when(high - low < 1e-9, F.least(F.greatest((low + high) / 2, F.lit(0.0)), top))
            .otherwise((under(high) - under(low)) / (high - low)))
    area = F.abs(F.sum(F.when(forward, 1).otherwise(-1) * (F.col("right") - F.col("left")) * mean))
    rings = edges.groupBy("cell_id", id_col, "ring").agg(area.alias("area"))
    share = F.sum(F.when(F.col("ring") == 0, F.col("area")).otherwise(-F.col("area"))) / (4 * HALF * HALF)
    shares = rings.groupBy("cell_id", id_col).agg(share.alias("share")).filter(F.col("share") >= LEAST_SHARE)
    cell = Window.partitionBy("cell_id")
    rivals = F.when(F.col("share") >= F.max("share").over(cell) - LEAST_SHARE, F.col(id_col))
    return (shares.withColumn("rival", rivals).withColumn("main", F.col(id_col) == F.min("rival").over(cell))
            .select("cell_id", id_col, "share", "main"))
