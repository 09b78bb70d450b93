"""Point-in-polygon joins without a geometry library.

The plane is cut into tiles.  For each polygon a tile holds the pieces of ring edges that
lie in it, and a mark if the polygon contains the tile's lower right corner.  From a point
one can walk right to the tile's side and down that side to the corner: the point is inside
if the mark and the edges crossed on the way add up to an odd number, over all rings (outer
ring and holes together).  So a point only meets the edges of its own tile, however wide
the area, the polygon or the table is, and a tile inside a polygon needs no edges at all.

An edge is cut where it passes from one column of tiles to the next, and both tiles use the
same height of that cut, so rounding cannot make the two ends of a ring disagree.  A point on
any ring edge is on the boundary, which ``boundary='exclude'`` treats as outside and
``boundary='include'`` as inside.

The tiles are joined to the points, so the points are never shuffled when the tile table is
broadcast.  Its size is measured first and it is broadcast only under a row bound; above it
the join is a shuffle join that adaptive execution can split when one tile is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest tile table (rows of tile, edge) that is sent to every executor.
BROADCAST_EDGE_ROWS = 2_000_000


def _edge_pieces(polygons: DataFrame, id_col: str, width: float) -> DataFrame:
    """``pid, x1, y1, x2, y2, tx, low, high, leaves``: each ring edge once for every column of tiles that it meets.

    ``low`` and ``high`` bound the piece in that column; ``leaves`` is the height at which
    it passes the column's right side, or null.
    """
    rings = polygons.select(F.col(id_col).alias("pid"), F.explode("rings").alias("pts"))
    count = F.greatest(F.size("pts") - 1, F.lit(0))
    edges = rings.select("pid", F.explode(F.zip_with(
        F.slice("pts", 1, count), F.slice("pts", 2, count),
        lambda a, b: F.struct(a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"), b["lat"].alias("y2")))).alias("e")).select("pid", "e.*")
    first, last = (F.floor(x / F.lit(width)) for x in (F.least("x1", "x2"), F.greatest("x1", "x2")))
    pieces = edges.withColumns({"first": first, "last": last}).withColumn("tx", F.explode(F.sequence("first", "last")))

    def height(column):  # of the edge at the column's left side, never beyond its ends
        at = F.col("y1") + (column * F.lit(width) - F.col("x1")) * F.try_divide(F.col("y2") - F.col("y1"), F.col("x2") - F.col("x1"))
        return F.greatest(F.least(at, F.greatest("y1", "y2")), F.least("y1", "y2"))

    rightwards = F.col("x1") <= F.col("x2")
    begin = F.when(F.col("tx") > F.col("first"), height(F.col("tx"))).when(rightwards, F.col("y1")).otherwise(F.col("y2"))
    leaves = F.when(F.col("tx") < F.col("last"), height(F.col("tx") + 1))
    end = F.coalesce(leaves, F.when(rightwards, F.col("y2")).otherwise(F.col("y1")))
    return pieces.select("pid", "x1", "y1", "x2", "y2", "tx", F.least(begin, end).alias("low"), F.greatest(begin, end).alias("high"),
                         leaves.alias("leaves"))


def polygon_tiles(polygons: DataFrame, id_col: str, band: float = 0.01, width: float = 0.02) -> DataFrame:
    """One row per tile and edge piece in it, and one without an edge where the polygon contains the tile's lower right corner.

    Tiles are ``width`` by ``band`` degrees and numbered ``tx, ty``.  ``rings`` is
    ``array<array<struct<lon, lat>>>``: first ring outer, later rings holes, each closed
    (last point equals the first).
    """
    pieces = _edge_pieces(polygons, id_col, width)
    # a little further than the piece goes, so that rounding at a tile's edge loses none
    rows = F.sequence(F.floor(F.col("low") / F.lit(band) - 1e-6), F.floor(F.col("high") / F.lit(band) + 1e-6))
    listed = pieces.withColumn("ty", F.explode(rows))
    # a corner is inside if an odd number of pieces in columns further right pass its height
    floor = F.col("ty") * F.lit(band)
    passed = (listed.filter((F.col("low") <= floor) & (floor < F.col("high"))).groupBy("pid", "ty")
              .agg(F.sort_array(F.collect_list("tx")).alias("columns")))
    spans = F.transform(F.sequence(F.lit(1), F.size("columns") - 1, F.lit(2)), lambda i: F.struct(
        F.element_at("columns", i.cast("int")).alias("a"), F.element_at("columns", (i + 1).cast("int")).alias("b")))
    inside = (passed.filter(F.size("columns") > 1).select("pid", "ty", F.inline(spans)).filter("a < b")
              .select("pid", "ty", F.explode(F.sequence(F.col("a"), F.col("b") - 1)).alias("tx")))
    return listed.unionByName(inside, allowMissingColumns=True)


def _containing(px: Column, py: Column, floor: Column, edges: Column, boundary: str) -> Column:
    """Ids of the polygons that contain (px, py), from the ``edges`` of its tile, which begins at height ``floor``."""
    def on_edge(e):
        cross = (e.x2 - e.x1) * (py - e.y1) - (e.y2 - e.y1) * (px - e.x1)
        return ((cross == 0)
                & (px >= F.least(e.x1, e.x2)) & (px <= F.greatest(e.x1, e.x2))
                & (py >= F.least(e.y1, e.y2)) & (py <= F.greatest(e.y1, e.y2)))

    def crosses(e):
        x_at = e.x1 + F.try_divide((py - e.y1) * (e.x2 - e.x1), e.y2 - e.y1)
        on_the_right = F.coalesce((e.low <= py) & (py < e.high) & (px < x_at), F.lit(False))
        on_the_side = F.coalesce((e.leaves <= floor) != (e.leaves <= py), F.lit(False))
        return e.x1.isNull() | (on_the_right != on_the_side)

    touched = F.array_distinct(F.transform(F.filter(edges, on_edge), lambda e: e.pid))
    crossing = F.transform(F.filter(edges, crosses), lambda e: e.pid)
    candidates = F.array_distinct(crossing)
    odd = F.filter(candidates, lambda p: F.size(F.filter(crossing, lambda q: q == p)) % 2 == 1)
    if boundary == "exclude":
        return F.array_except(odd, touched)
    return F.array_union(odd, touched)


def locate_points(points: DataFrame, polygons: DataFrame, id_col: str, *, lon: str = "lon",
                  lat: str = "lat", boundary: str = "exclude", band: float = 0.01, width: float = 0.02,
                  out: str = "polygons") -> DataFrame:
    """Add ``out``: the array of polygon ids containing each point (empty when none).

    Every input row comes out exactly once; null coordinates give an empty array.
    """
    if boundary not in ("exclude", "include"):
        raise ValueError("boundary must be 'exclude' or 'include'")
    rows = polygon_tiles(polygons, id_col, band, width)
    tiles = rows.groupBy(F.col("tx").alias("_tx"), F.col("ty").alias("_ty")).agg(
        F.collect_list(F.struct("pid", "x1", "y1", "x2", "y2", "low", "high", "leaves")).alias("_edges"))
    if rows.count() <= BROADCAST_EDGE_ROWS:
        tiles = F.broadcast(tiles)
    keyed = points.withColumns({"_tx": F.floor(F.col(lon) / F.lit(width)), "_ty": F.floor(F.col(lat) / F.lit(band))})
    joined = keyed.join(tiles, on=["_tx", "_ty"], how="left")
    found = F.when(F.col("_edges").isNull(), F.array().cast("array<long>")).otherwise(
        _containing(F.col(lon), F.col(lat), F.col("_ty") * F.lit(band), F.col("_edges"), boundary).cast("array<long>"))
    return joined.withColumn(out, found).drop("_tx", "_ty", "_edges")


def flag_in_polygons(points: DataFrame, polygons: DataFrame, id_col: str, flag: str,
                     **kw) -> DataFrame:
    """Add boolean ``flag``: the point is strictly inside at least one polygon."""
    located = locate_points(points, polygons, id_col, boundary="exclude", out="_in", **kw)
    return located.withColumn(flag, F.size("_in") > 0).drop("_in")


def count_in_polygons(polygons: DataFrame, points: DataFrame, id_col: str, *,
                      min_count: int = 0, **kw) -> DataFrame:
    """Points per polygon, boundary included (a point on a shared edge counts for both).

    Every polygon is returned, with 0 when no point falls in it; counts below
    ``min_count`` are raised to it.
    """
    located = locate_points(points, polygons, id_col, boundary="include", out="_in", **kw)
    counts = (located.select(F.explode("_in").alias(id_col))
              .groupBy(id_col).agg(F.count(F.lit(1)).alias("count")))
    out = polygons.drop("rings").join(counts, on=id_col, how="left")
    return out.withColumn("count", F.greatest(F.coalesce("count", F.lit(0)), F.lit(min_count)).cast("long"))
