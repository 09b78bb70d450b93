"""Evacuation job: daily places to period places, origin and destination, and the flow graph."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.config import CENSUS_COLUMNS, DEFAULT, Study
from ebbflow.functions.geo import cell_id
from ebbflow.functions.text import recode
from ebbflow.operators import census, flows, stats, trajectories
from ebbflow.operators.census import cell_tracts
from ebbflow.plans.places import PlacesRun


class EvacuationRun(PlacesRun):
    """Steps of the evacuation job, each computed at most once."""

    @cached_property
    def period_places(self) -> DataFrame:
        return self.save(trajectories.period_places(self.daily, self.homes, self.study), "period_places")

    @cached_property
    def trajectories(self) -> DataFrame:
        return trajectories.trajectories(self.period_places, self.homes, self.study)

    @cached_property
    def od(self) -> DataFrame:
        return self.save(trajectories.origin_destination(self.trajectories, self.study), "origin_destination")

    @cached_property
    def edges(self) -> DataFrame:
        return self.save(flows.flow_edges(self.od), "edges")

    @cached_property
    def nodes(self) -> DataFrame:
        return flows.flow_nodes(self.edges, self.study)

    @cached_property
    def metrics(self) -> DataFrame:
        return self.save(flows.node_metrics(self.edges, self.nodes), "node_metrics")

    @cached_property
    def evacuee_features(self) -> DataFrame:
        """Devices with a destination zone 1..3 and their home tract's imputed features."""
        d = self.od.filter(F.col("loc_d").isin(1, 2, 3)).select(
            "ad_id", F.col("loc_d").alias("zone"), cell_id("x_home", "y_home").alias("cell_id"))
        tc = self.table("tract_census")
        cols = ["pct_surge"] + list(CENSUS_COLUMNS)
        filled = census.impute(tc, cols, [])
        evac = F.when(F.col("cat_evacuation").isNotNull(), 1.0).otherwise(0.0)
        feats = filled.select("geoid_data", *cols, evac.alias("evacuation"))
        return (d.join(cell_tracts(self.table("grid_cells")), "cell_id", "inner")
                .join(feats, "geoid_data", "inner"))


def _run(spark, data_dir, study, name) -> EvacuationRun:
    return EvacuationRun(spark, data_dir, study, name)


def period_places(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Each metro resident's held cell at the end of each event period."""
    return _run(spark, data_dir, study, "period_places").period_places


def evacuation_origin_destination(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Origin, destination, home and zones of each resident device (written)."""
    return _run(spark, data_dir, study, "evacuation_origin_destination").od


def daily_displacement(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Resident devices per day at home, elsewhere in the metro area, in the region, farther away or unseen."""
    r = _run(spark, data_dir, study, "daily_displacement")
    return trajectories.daily_zones(r.od, r.daily, study)


def status_patterns(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Devices per sequence of home, away or inactive status over the periods."""
    return trajectories.status_patterns(_run(spark, data_dir, study, "status_patterns").trajectories, study)


def zone_patterns(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Devices per sequence of zones, for devices located in every period."""
    return trajectories.zone_patterns(_run(spark, data_dir, study, "zone_patterns").trajectories, study)


def zone_flows(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Devices per origin zone and destination zone."""
    return flows.zone_flows(_run(spark, data_dir, study, "zone_flows").od)


def flow_graph_edges(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Weighted directed edges between cells (written)."""
    return _run(spark, data_dir, study, "flow_graph_edges").edges


def flow_graph_nodes(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Distinct nodes of the flow graph with coordinates and zone."""
    return _run(spark, data_dir, study, "flow_graph_nodes").nodes


def flow_node_metrics(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Per node: stayed, in and out flows, degree and shares (written)."""
    return _run(spark, data_dir, study, "flow_node_metrics").metrics


def top_flow_nodes(spark: SparkSession, data_dir: str, study: Study = DEFAULT, metric: str = "total",
                   k: int = 100) -> DataFrame:
    """Located nodes above the (k+1)-th largest value of a node metric."""
    return flows.top_nodes(_run(spark, data_dir, study, "top_flow_nodes").metrics, metric, k)


def top_flow_edges(spark: SparkSession, data_dir: str, study: Study = DEFAULT, k: int = 5,
                   drop_missing: bool = True) -> DataFrame:
    """The heaviest flow edges between different cells."""
    return flows.top_edges(_run(spark, data_dir, study, "top_flow_edges").edges, k, drop_missing)


def zone_destination_nodes(spark: SparkSession, data_dir: str, study: Study = DEFAULT, zone: int = 1) -> DataFrame:
    """Nodes that are some device's destination in a zone."""
    return flows.zone_destination_nodes(_run(spark, data_dir, study, "zone_destination_nodes").edges, zone)


def zone_induced_subgraph(spark: SparkSession, data_dir: str, study: Study = DEFAULT, zone: int = 1) -> DataFrame:
    """Flow edges with both ends among a zone's destination nodes."""
    r = _run(spark, data_dir, study, "zone_induced_subgraph")
    return flows.induced_subgraph(r.edges, flows.zone_destination_nodes(r.edges, zone))


def zone_incident_subgraph(spark: SparkSession, data_dir: str, study: Study = DEFAULT, zone: int = 1,
                           direction: str = "in") -> DataFrame:
    """Flow edges into or out of a zone's destination nodes, ignoring the missing node."""
    r = _run(spark, data_dir, study, "zone_incident_subgraph")
    return flows.incident_subgraph(r.edges, flows.zone_destination_nodes(r.edges, zone), direction)


def _crosstab(r) -> DataFrame:
    from ebbflow.plans.resilience import WardRun
    ward = WardRun(r.spark, r.data_dir, r.study, "groups", out_dir=r.path("resilience"), fixes=r.fixes)
    given = dict(r.study.group_names)
    names = ward.labels.select("cell_id", recode("label", given).alias("name")) if given else ward.named
    return flows.flow_crosstab(flows.label_edges(r.edges, names, r.study))


def flow_group_crosstab(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Total flow weight from each origin group to each destination group, with totals."""
    return _crosstab(_run(spark, data_dir, study, "flow_group_crosstab"))


def flow_group_shares(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Each destination group's share of the flow leaving each origin group (written)."""
    r = _run(spark, data_dir, study, "flow_group_shares")
    return r.save(flows.flow_shares(_crosstab(r)), "flow_shares")


def evacuation_distance_distribution(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Per destination zone: mean distance travelled and a histogram of log10 distance."""
    return flows.distance_distribution(_run(spark, data_dir, study, "evacuation_distance_distribution").od,
                                       36, study)


def evacuation_distance_density(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Smoothed density of log10 of the distance travelled, one curve per destination zone."""
    od = _run(spark, data_dir, study, "evacuation_distance_density").od
    return stats.kernel_density(flows.log_distances(od, study), "v", 100, by="zone").orderBy("zone", "i")


def evacuee_census_profile(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Mean and sample deviation of home-tract census features per destination zone."""
    f = _run(spark, data_dir, study, "evacuee_census_profile").evacuee_features
    return census.group_profile(f, "zone", census.ALL_FEATURES).select(
        "feature", F.col("zone").cast("int"), "mean", "std", "n", "text")


def evacuee_standardized_profile(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Mean population z-score of each home-tract feature per destination zone."""
    from ebbflow.operators.census import zscores
    f = _run(spark, data_dir, study, "evacuee_standardized_profile").evacuee_features
    z = zscores(f, "ad_id", census.ALL_FEATURES).join(f.select("ad_id", "zone"), "ad_id")
    return z.groupBy("feature", F.col("zone").cast("int").alias("zone")).agg(F.avg("z").alias("mean_z"))


def evacuation_flow_network(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Whole evacuation job: every intermediate table is written; returns the node metrics."""
    r = _run(spark, data_dir, study, "evacuation_flow_network")
    r.save(r.nodes, "nodes")
    return r.metrics
