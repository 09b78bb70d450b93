"""The evacuation flow graph: nodes are cells, weighted edges count devices.

Graph measures are aggregations over the edge table; no graph object is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbflow.config import DEFAULT, Study
from ebbflow.functions.geo import haversine_km, in_box, node_id, split_cell_id
from ebbflow.functions.text import recode

MISSING = "missing"


def flow_edges(od: DataFrame) -> DataFrame:
    """``origin, destination, loc_o, loc_d, weight``; self-loops and missing destinations kept."""
    keyed = od.select(node_id("x_o", "y_o", MISSING).alias("origin"),
                      node_id("x_d", "y_d", MISSING).alias("destination"), "loc_o", "loc_d")
    return keyed.groupBy("origin", "destination", "loc_o", "loc_d").agg(F.count(F.lit(1)).alias("weight"))


def summed_edges(edges: DataFrame) -> DataFrame:
    """Edge weights summed per (origin, destination)."""
    return edges.groupBy("origin", "destination").agg(F.sum("weight").alias("weight"))


def flow_nodes(edges: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Distinct nodes with coordinates and zone (1 metro, 2 region, 3 elsewhere, -1 missing)."""
    ids = (edges.select(F.col("origin").alias("node"))
           .unionByName(edges.select(F.col("destination").alias("node"))).distinct())
    x, y = split_cell_id(F.when(F.col("node") != MISSING, F.col("node")))
    zone = (F.when(F.col("node") == MISSING, F.lit(-1))
            .when(in_box(x, y, study.metro_box), F.lit(1))
            .when(in_box(x, y, study.region_box), F.lit(2)).otherwise(F.lit(3)))
    return ids.select("node", x.alias("x"), y.alias("y"), zone.alias("zone"))


def node_metrics(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Stayed, in and out weights, degree and shares of every node.

    Each summed edge contributes one out-record to its origin and one in-record
    to its destination (a self-loop gives its node both), so every measure is a
    conditional sum in one aggregation.
    """
    e = summed_edges(edges)
    out_rec = e.select(F.col("origin").alias("node"), F.col("destination").alias("other"), "weight",
                       F.lit(True).alias("is_out"))
    in_rec = e.select(F.col("destination").alias("node"), F.col("origin").alias("other"), "weight",
                      F.lit(False).alias("is_out"))
    rec = out_rec.unionByName(in_rec)
    loop = F.col("other") == F.col("node")
    w = F.col("weight")

    def zsum(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")

    agg = rec.groupBy("node").agg(
        F.count(F.lit(1)).alias("degree"),
        zsum(~F.col("is_out") & ~loop).alias("num_i"),
        zsum(F.col("is_out") & ~loop).alias("num_o"),
        F.coalesce(F.sum(F.when(F.col("is_out") & loop, w)), F.lit(0)).cast("long").alias("num_s"),
        zsum(F.col("is_out") & (F.col("other") == MISSING)).alias("num_to_n"),
        zsum(~F.col("is_out") & (F.col("other") == MISSING)).alias("num_from_n"))
    m = nodes.select("node").join(agg, "node", "left").na.fill(0, ["degree", "num_i", "num_o", "num_s",
                                                                   "num_to_n", "num_from_n"])
    total = F.col("num_i") + F.col("num_o") + F.col("num_s")
    m = m.withColumn("in_out", F.col("num_i") - F.col("num_o")).withColumn("total", total)

    def share(c):
        return F.try_divide(F.col(c).cast("double"), F.when(F.col("total") != 0, F.col("total")).cast("double"))

    return m.select("node", F.col("degree").cast("long"), "num_i", "num_o", "num_s", "num_to_n", "num_from_n",
                    F.col("in_out").cast("long"), F.col("total").cast("long"), share("num_s").alias("pct_s"),
                    share("num_i").alias("pct_in"), share("num_o").alias("pct_out"),
                    share("in_out").alias("pct_in_out"))


def top_nodes(metrics: DataFrame, metric: str = "total", k: int = 100) -> DataFrame:
    """Located nodes whose metric is above the (k+1)-th largest value (all located nodes if at most k)."""
    ranked = metrics.select(F.col(metric).cast("double").alias("v")).orderBy(F.desc("v")).limit(k + 1)
    thr = ranked.agg(F.when(F.count(F.lit(1)) > k, F.min("v"))).scalar()
    keep = F.when(thr.isNull(), F.lit(True)).otherwise(F.col(metric) > thr)
    return (metrics.filter((F.col("node") != MISSING) & keep)
            .select("node", F.col(metric).cast("double").alias("value")))


def top_edges(edges: DataFrame, k: int = 5, drop_missing: bool = True) -> DataFrame:
    """The ``k`` heaviest edges between different cells; ties to the smaller origin, then destination."""
    e = summed_edges(edges).filter(F.col("origin") != F.col("destination"))
    if drop_missing:
        e = e.filter(F.col("destination") != MISSING)
    top = e.orderBy(F.desc("weight"), "origin", "destination").limit(k)
    w = Window.orderBy(F.desc("weight"), "origin", "destination")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "origin", "destination", "weight")


def zone_destination_nodes(edges: DataFrame, zone: int = 1) -> DataFrame:
    """Nodes that are some device's destination in ``zone``."""
    return edges.filter(F.col("loc_d") == zone).select(F.col("destination").alias("node")).distinct()


def induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Summed edges with both ends in ``nodes`` (self-loops included)."""
    n = nodes.select("node")
    e = summed_edges(edges)
    return (e.join(n.withColumnRenamed("node", "origin"), "origin", "left_semi")
            .join(n.withColumnRenamed("node", "destination"), "destination", "left_semi")
            .select("origin", "destination", "weight"))


def incident_subgraph(edges: DataFrame, nodes: DataFrame, direction: str = "in") -> DataFrame:
    """Summed edges into (``in``) or out of (``out``) ``nodes``, none touching the missing node."""
    end = {"in": "destination", "out": "origin"}[direction]
    e = summed_edges(edges).filter((F.col("origin") != MISSING) & (F.col("destination") != MISSING))
    return e.join(nodes.select(F.col("node").alias(end)), end, "left_semi").select("origin", "destination", "weight")


def label_edges(edges: DataFrame, cell_names: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Edges with ``label_o``, ``label_d``: group names of their cells, with destination-zone overrides.

    ``cell_names`` has ``cell_id`` and the ``name`` of its group.
    """
    g = cell_names.select(F.col("cell_id").alias("_cell"), F.col("name").alias("_name"))
    go, gd = g.alias("go"), g.alias("gd")
    j = (edges.join(go, F.col("origin") == F.col("go._cell"), "left")
         .join(gd, F.col("destination") == F.col("gd._cell"), "left"))
    zone_names = dict(study.zone_names)
    label_d = recode("loc_d", zone_names)
    label_d = F.when(F.col("loc_d").isin(list(zone_names)), label_d).otherwise(
        F.coalesce(F.col("gd._name"), F.lit(study.ungrouped_name)))
    return j.select(F.coalesce(F.col("go._name"), F.lit(study.ungrouped_name)).alias("label_o"),
                    label_d.alias("label_d"), "weight")


def flow_crosstab(labelled: DataFrame, total: str = "Total") -> DataFrame:
    """Summed weight per (origin group, destination group), plus ``Total`` rows per destination group."""
    cells = labelled.groupBy("label_o", "label_d").agg(F.sum("weight").alias("weight"))
    totals = labelled.groupBy("label_d").agg(F.sum("weight").alias("weight")).select(
        F.lit(total).alias("label_o"), "label_d", "weight")
    return cells.unionByName(totals).select("label_o", "label_d", F.col("weight").cast("long"))


def flow_shares(crosstab: DataFrame, total: str = "Total") -> DataFrame:
    """Each destination group's share of the weight leaving its origin group."""
    c = crosstab.filter(F.col("label_o") != total)
    w = Window.partitionBy("label_o")
    return c.select("label_o", "label_d", (F.col("weight") / F.sum("weight").over(w)).alias("share"))


def log_distances(od: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """``zone, v``: log10 of the km travelled by each device that moved, for destination zones 1..3."""
    km = haversine_km("x_o", "y_o", "x_d", "y_d", study.earth_radius_km)
    return (od.filter(F.col("loc_d").isin(1, 2, 3)).select(F.col("loc_d").cast("int").alias("zone"), km.alias("km"))
            .filter("km > 0").select("zone", F.log10("km").alias("v")))


def distance_distribution(od: DataFrame, bins: int = 36, study: Study = DEFAULT) -> DataFrame:
    """Per destination zone 1..3: mean km travelled and a histogram of log10 km over its own range."""
    d = od.filter(F.col("loc_d").isin(1, 2, 3)).select(
        F.col("loc_d").alias("zone"),
        haversine_km("x_o", "y_o", "x_d", "y_d", study.earth_radius_km).alias("km"))
    means = d.groupBy("zone").agg(F.avg("km").alias("mean_km"))
    logs = d.filter(F.col("km") > 0).select("zone", F.log10("km").alias("v"))
    ext = logs.groupBy("zone").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = F.col("hi") - F.col("lo")
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width * bins), F.lit(bins - 1))).cast("int")
    counts = logs.join(F.broadcast(ext), "zone").groupBy("zone", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = means.join(ext, "zone", "left").withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    lower = F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins
    return grid.join(counts, ["zone", "bin"], "left").select(
        F.col("zone").cast("int"), F.col("bin").cast("int"), lower.alias("lower"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean_km")


def zone_flows(od: DataFrame) -> DataFrame:
    """Devices per origin zone and destination zone."""
    return od.groupBy("loc_o", "loc_d").agg(F.count(F.lit(1)).alias("devices"))
