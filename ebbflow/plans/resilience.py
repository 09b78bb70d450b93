"""Resilience job: study fixes to night homes, resident curves, Ward groups and measures.

Each public function takes ``(spark, data_dir)`` and returns one result table;
they share the steps of :class:`ResilienceRun`, which computes every step at
most once per run.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.config import DEFAULT, Study
from ebbflow.operators import homes, resilience
from ebbflow.operators.spatial import flag_in_polygons
from ebbflow.plans.context import Run


class ResilienceRun(Run):
    """Steps of the resilience job, each computed at most once."""

    def __init__(self, spark, data_dir, study: Study = DEFAULT, name="resilience",
                 out_dir=None, min_avg: float | None = None, fixes: DataFrame | None = None):
        super().__init__(spark, data_dir, study, name, out_dir, fixes)
        self.min_avg = study.min_avg if min_avg is None else min_avg

    @cached_property
    def road_flags(self) -> DataFrame:
        """Study fixes with the road flag; written once, read by the night and coverage steps."""
        roads = self.table("road_buffers")
        return self.save(flag_in_polygons(self.study_fixes, roads, "buffer_id", "highway"), "road_fix_flags")

    @cached_property
    def nights(self) -> DataFrame:
        return self.save(homes.night_fixes(self.road_flags, self.study), "night_fixes")

    @cached_property
    def baseline_homes(self) -> DataFrame:
        return homes.baseline_home(self.nights)

    @cached_property
    def nightly_homes(self) -> DataFrame:
        return homes.nightly_home(self.nights, self.baseline_homes, self.study)

    @cached_property
    def panel(self) -> DataFrame:
        return self.save(resilience.resident_panel(self.baseline_homes, self.nightly_homes, self.study), "panel")

    @cached_property
    def eligible(self) -> DataFrame:
        return resilience.eligible_cells(self.panel, self.table("grid_cells"), self.min_avg)

    @cached_property
    def trend(self) -> DataFrame:
        return self.save(resilience.change_trend(self.panel, self.eligible, self.study), "trend")

    @cached_property
    def regional(self) -> DataFrame:
        return resilience.regional_curve(self.trend)

    @cached_property
    def adjusted(self) -> DataFrame:
        return resilience.adjusted_curves(self.trend, self.regional)

    @cached_property
    def measures(self) -> DataFrame:
        """Curve measures of every eligible cell, without the group label."""
        return resilience.curve_measures(resilience.curve_arrays(self.adjusted), self.study)


def road_fix_flags(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Study-area fixes with ``highway``: strictly inside some road buffer polygon."""
    return ResilienceRun(spark, data_dir, study, "road_fix_flags").road_flags


def night_fixes(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Off-road night fixes with night date, grid cell and study period."""
    return ResilienceRun(spark, data_dir, study, "night_fixes").nights


def baseline_home_cells(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Each device's baseline home cell."""
    return ResilienceRun(spark, data_dir, study, "baseline_home_cells").baseline_homes


def nightly_home_cells(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Each device's home cell on every night of the study."""
    return ResilienceRun(spark, data_dir, study, "nightly_home_cells").nightly_homes


def resident_panel(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Residents per cell and night, zero-filled, with baseline residents and pre-event average."""
    return ResilienceRun(spark, data_dir, study, "resident_panel").panel


class WardRun(ResilienceRun):
    """Resilience steps that need the Ward groups."""

    @cached_property
    def leaves(self) -> DataFrame:
        """Eligible cells numbered 0..n-1 by cell id, with their trend vectors."""
        from ebbflow.operators.blocks import numbered
        curves = resilience.curve_arrays(self.trend.select("cell_id", "date", "trend"), "trend")
        leaves = numbered(curves, ["cell_id"], self.path("ward_curves"))
        return self.save(leaves.select("cell_id", "id", F.col("curve").alias("vec")), "ward_leaves")

    @cached_property
    def merges(self) -> DataFrame:
        from ebbflow.operators.ward import ward_tree
        # a stopped run's rounds are taken up again, but only for the same vectors
        mark = self.leaves.agg(F.hex(F.bit_xor(F.xxhash64("id", "vec")))).first()[0]
        tree = ward_tree(self.spark, self.leaves.select("id", "vec"), self.path(f"ward_tree_{mark}"))
        return self.save(tree, "ward_linkage")

    @cached_property
    def labels(self) -> DataFrame:
        from ebbflow.operators.ward import cut_tree, label_groups
        n = self.leaves.count()
        roots = cut_tree(self.merges, n, self.study.ward_groups)
        names = self.leaves.select(F.col("id").alias("leaf"), F.col("cell_id").alias("name"))
        labelled = label_groups(roots, names)
        return labelled.join(names, "leaf").select(F.col("name").alias("cell_id"), "label")

    @cached_property
    def named(self) -> DataFrame:
        """Each cell's group name, by how the group's residents changed: ``cell_id, name, group_auc_2``."""
        return resilience.name_groups(self.labels, self.measures, self.study.group_order)

    @cached_property
    def resilience_table(self) -> DataFrame:
        """The resilience table: adjusted curve, group, areas, extremes and coordinates."""
        out = self.measures.join(self.labels, "cell_id", "left").select(
            "cell_id", "curve", "label", "auc", "auc_2", "depth", "height", "x", "y")
        return self.save(out, "resilience")


def eligible_cells(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Panel cells with a known residential share and a pre-event average above the minimum."""
    return ResilienceRun(spark, data_dir, study, "eligible_cells").eligible


def cell_change_trend(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Relative change of residents per eligible cell and its centred seven-day trend."""
    return ResilienceRun(spark, data_dir, study, "cell_change_trend").trend


def regional_curve(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Daily mean of the cell trends and a band of three population deviations."""
    return ResilienceRun(spark, data_dir, study, "regional_curve").regional


def home_coverage_stats(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Rows, devices and activity of study fixes by road, night and home slices."""
    r = ResilienceRun(spark, data_dir, study, "home_coverage_stats")
    return homes.coverage_stats(r.road_flags, r.nights, r.baseline_homes)


def resident_panel_wide(spark: SparkSession, data_dir: str, study: Study = DEFAULT, files: int = 8) -> DataFrame:
    """Export the panel with one column per date (CSV parts with a header) and read it back to long form."""
    from ebbflow.operators.reshape import to_long, to_wide
    from ebbflow.sources.csv_io import read_csv_table, write_csv
    r = ResilienceRun(spark, data_dir, study, "resident_panel_wide")
    s0, s1 = study.series
    labels = [str(s0 + dt.timedelta(days=i)) for i in range((s1 - s0).days + 1)]
    wide = to_wide(r.panel, ["cell_id", "baseline", "avg"], "date", "residents", labels)
    path = r.path("panel_wide")
    write_csv(wide, path, files=files, header=True)
    schema = "cell_id string, baseline long, avg double, " + ", ".join(f"`{d}` long" for d in labels)
    back = read_csv_table(spark, path, schema, header=True)
    long = to_long(back, ["cell_id", "baseline", "avg"], labels, "day", "residents")
    return long.select("cell_id", F.to_date("day").alias("date"), F.col("residents").cast("long"),
                       "baseline", "avg")


def ward_linkage_tree(spark: SparkSession, data_dir: str, study: Study = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Full Ward merge table of the eligible cells' trend curves.

    A run with the ``out_dir`` of one that was stopped goes on after the tree's last finished round.
    """
    return WardRun(spark, data_dir, study, "ward_linkage_tree", out_dir).merges


def ward_cell_groups(spark: SparkSession, data_dir: str, study: Study = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Eligible cells split into Ward groups by cutting the full tree.

    A run with the ``out_dir`` of one that was stopped goes on after the tree's last finished round.
    """
    return WardRun(spark, data_dir, study, "ward_cell_groups", out_dir).labels


def cell_group_names(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Each eligible cell's group, named by how its residents changed, with the group's mean signed area."""
    return WardRun(spark, data_dir, study, "cell_group_names").named


def cell_resilience_measures(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Per eligible cell: adjusted curve, areas, impact depth and height, coordinates and group."""
    return WardRun(spark, data_dir, study, "cell_resilience_measures").resilience_table


def cell_group_curves(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Per Ward group and date: mean, population deviation and member count of adjusted curves."""
    r = WardRun(spark, data_dir, study, "cell_group_curves")
    return resilience.group_curves(r.adjusted, r.labels)


def impact_by_group(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Mean impact height, depth and signed area per Ward group."""
    return resilience.impact_by_group(WardRun(spark, data_dir, study, "impact_by_group").resilience_table)


def most_depopulated_cells(spark: SparkSession, data_dir: str, study: Study = DEFAULT,
                           k: int = 20) -> DataFrame:
    """The cells that lost the most residents over the event, by signed area of their curve."""
    r = ResilienceRun(spark, data_dir, study, "most_depopulated_cells")
    return resilience.most_depopulated(r.measures, r.eligible, k)


def cell_kmeans_elbow(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Elbow curve of the cell trend vectors for k = 1..19."""
    from ebbflow.operators.kmeans import elbow
    r = WardRun(spark, data_dir, study, "cell_kmeans_elbow")
    return elbow(r.leaves, "vec", range(1, 20), study.kmeans_seed)


def cell_silhouette_sweep(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Mean silhouette of k-means partitions of the cell trend vectors for k = 2..19."""
    from ebbflow.operators.kmeans import fit_kmeans, silhouettes
    r = WardRun(spark, data_dir, study, "cell_silhouette_sweep")
    pts = r.leaves.select("cell_id", "vec")
    n = pts.count()
    fits = [r.save(fit_kmeans(pts, "vec", k, study.kmeans_seed).withColumn("k", F.lit(k)), f"kmeans_k{k}")
            for k in range(2, min(19, n) + 1)]
    if not fits:
        return spark.createDataFrame([], "k int, silhouette double")
    return silhouettes(reduce(DataFrame.unionByName, fits), "vec", "k")


def approx_ward_groups(spark: SparkSession, data_dir: str, study: Study = DEFAULT,
                       micro_clusters: int = 200) -> DataFrame:
    """Approximate Ward groups for very many cells.

    Cells are first condensed into at most ``micro_clusters`` k-means clusters;
    the exact Ward tree of the cluster centres, each weighted by its member
    count, is cut into groups and every cell takes its cluster's group.
    """
    from ebbflow.operators.ward import micro_cluster_ward
    r = WardRun(spark, data_dir, study, "approx_ward_groups")
    return micro_cluster_ward(spark, r.leaves.select("cell_id", "vec"), r.path("micro_ward"), study.ward_groups,
                              micro_clusters, study.kmeans_seed)


def neighbourhood_resilience(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Whole resilience job: every intermediate table is written under the run folder.

    Returns the resilience table (one row per eligible cell).
    """
    r = WardRun(spark, data_dir, study, "neighbourhood_resilience")
    r.save(r.baseline_homes, "baseline_homes")
    r.save(r.nightly_homes, "nightly_homes")
    r.save(r.eligible, "eligible_cells")
    r.save(r.regional, "regional_curve")
    return r.resilience_table


def cell_recovery_time(spark: SparkSession, data_dir: str, study: Study = DEFAULT,
                       tolerance: float = 0.1) -> DataFrame:
    """Per eligible cell: its low point in the impact window and the days until it came back
    within ``tolerance`` of its pre-event level (null when it has not)."""
    r = ResilienceRun(spark, data_dir, study, "cell_recovery_time")
    return resilience.recovery_times(r.trend, study, tolerance)
