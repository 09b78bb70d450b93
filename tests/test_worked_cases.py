"""One case worked by hand for each of the smaller operators. All rows are made up."""

import datetime as dt
import math

import pytest

from ebbflow.config import DEFAULT
from ebbflow.functions.geo import haversine_km
from ebbflow.functions.timeparts import parse_timestamp
from ebbflow.operators import census, flows, resilience, stats
from ebbflow.operators.fixes import drop_flagged, keep_devices
from ebbflow.operators.place_types import calendar_features
from ebbflow.operators.places import scaled_fixes
from pyspark.sql import functions as F

D = dt.datetime


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fixes_are_scaled_to_each_devices_box(spark):
    fixes = spark.createDataFrame(
        [("a", D(2017, 8, 1, 5), -95.0, 29.0), ("a", D(2017, 8, 1, 17), -94.0, 30.0), ("a", D(2017, 8, 1, 11), -94.5, 29.25), ("a", D(2017, 8, 1, 11), None, 29.0),
         ("b", D(2017, 8, 1, 5), -95.0, 29.0), ("b", D(2017, 8, 1, 6), -95.0, 30.0), ("c", D(2017, 8, 1), -95.0, 29.0)], "ad_id string, ts timestamp, lon double, lat double")
    got = scaled_fixes(fixes, spark.createDataFrame([("a",), ("b",)], "ad_id string"), DEFAULT).orderBy("ad_id", "ts").collect()
    width, height = spark.range(1).select(haversine_km(*map(F.lit, (-95.0, 29.5, -94.0, 29.5))), haversine_km(*map(F.lit, (-94.5, 29.0, -94.5, 30.0)))).first()
    assert height == pytest.approx(6373 * math.radians(1)) and width == pytest.approx(height * math.cos(math.radians(29.5)), rel=1e-4)
    a = [(r.sx, r.sy, r.st) for r in got if r.ad_id == "a"]
    assert a == [pytest.approx(p) for p in ((0, 0, 0), (width / 2, height / 4, 0.5), (width, height, 1))]
    assert [(r.sx, r.sy) for r in got if r.ad_id == "b"] == [(None, None)] * 2  # a box without width
    assert [r.hour for r in got if r.ad_id == "a"] == [0, 6, 12] and {r.min_samples for r in got} == {3}


def test_devices_with_many_fixes_need_a_fix_more_than_their_days(spark):
    fixes = spark.range(288).selectExpr("'a' as ad_id", "timestamp'2017-08-01 12:00:00' + make_interval(0, 0, 0, cast(id % 4 as int), 0, cast(id / 4 as int)) as ts",
                                        "id / 1000 as lon", "id / 500 as lat")
    devices = spark.createDataFrame([("a",)], "ad_id string")
    assert {r[0] for r in scaled_fixes(fixes, devices, DEFAULT).select("min_samples").collect()} == {5}
    assert {r[0] for r in scaled_fixes(fixes.filter("lon > 0"), devices, DEFAULT).select("min_samples").collect()} == {3}


def test_kept_devices_flags_times_and_counts(spark):
    df = spark.createDataFrame([("a", True, "2017-08-01 10:11:12"), ("a", False, "unknown"), ("b", False, None)], "ad_id string, highway boolean, t string")
    assert keep_devices(df, spark.createDataFrame([("a",), ("a",)], "ad_id string")).count() == 2
    assert [r.ad_id for r in drop_flagged(df, "highway").orderBy("ad_id").collect()] == ["a", "b"]
    assert [r[0] for r in df.select(parse_timestamp("t", "minute")).collect()] == [D(2017, 8, 1, 10, 11), None, None]
    assert [tuple(r) for r in stats.value_counts(df.union(df.limit(1)), "ad_id").collect()] == [("a", 3), ("b", 1)]


def test_calendar_features(spark):
    places = spark.createDataFrame([("a", 1, [dt.date(2017, 8, d) for d in (4, 5, 11, 12, 13)]), ("a", 0, None)], "ad_id string, labels int, dates_active array<date>")
    assert rows(calendar_features(places)) == [("a", 1, 5, 3, 3, 0.6)]


def test_describe_and_linear_fit(spark):
    df = spark.createDataFrame([("g", 1.0, 3.0), ("g", 2.0, 5.0), ("g", 4.0, 9.0), ("g", 5.0, 11.0), ("h", 7.0, None), ("h", None, 1.0)], "k string, x double, y double")
    got = {r.k: tuple(r)[1:] for r in stats.describe(df, "x", ["k"]).collect()}
    assert got["g"] == pytest.approx((4, 3, math.sqrt(10 / 3), 1, 1.75, 3, 4.25, 5)) and got["h"] == (1, 7, None, 7, 7, 7, 7, 7)
    fit = stats.linear_fit(df.filter("k = 'g'"), "x", "y").first()
    assert tuple(fit) == pytest.approx((4, 1, 2, 1))
    assert tuple(stats.linear_fit(df.limit(1), "x", "y").first()) == (1, None, None, None)


def test_top_edges_and_subgraphs(spark):
    edges = spark.createDataFrame([("a", "b", 1, 1, 3), ("a", "a", 1, 0, 9), ("b", "c", 1, 2, 5), ("c", "a", 2, 1, 3), ("a", "missing", 1, -1, 7)],
                                  "origin string, destination string, loc_o int, loc_d int, weight long")
    assert [tuple(r) for r in flows.top_edges(edges, 2).orderBy("rank").collect()] == [(1, "b", "c", 5), (2, "a", "b", 3)]
    assert flows.top_edges(edges, 1, drop_missing=False).first().destination == "missing"
    nodes = flows.zone_destination_nodes(edges, 1)
    assert rows(nodes) == [("a",), ("b",)]
    assert rows(flows.induced_subgraph(edges, nodes)) == [("a", "a", 9), ("a", "b", 3)]
    assert rows(flows.incident_subgraph(edges, nodes, "in")) == [("a", "a", 9), ("a", "b", 3), ("c", "a", 3)]
    assert rows(flows.incident_subgraph(edges, nodes, "out")) == [("a", "a", 9), ("a", "b", 3), ("b", "c", 5)]


def test_group_curves_and_impact(spark):
    day = dt.date(2017, 8, 25)
    curves = spark.createDataFrame([("c1", day, 1.0), ("c2", day, 3.0), ("c3", day, 5.0), ("c4", day, 9.0)], "cell_id string, date date, value double")
    labels = spark.createDataFrame([("c1", 0), ("c2", 0), ("c3", 1)], "cell_id string, label int")
    assert rows(resilience.group_curves(curves, labels)) == [(0, day, 2.0, 1.0, 2), (1, day, 5.0, 0.0, 1)]
    table = spark.createDataFrame([(0, 2.0, -1.0, 4.0), (0, 4.0, -3.0, 0.0), (1, 1.0, 0.0, 1.0)], "label int, height double, depth double, auc_2 double")
    assert rows(resilience.impact_by_group(table)) == [(0, 3.0, -2.0, 2.0, 2), (1, 1.0, 0.0, 1.0, 1)]


def test_profiles_summaries_and_zscores(spark):
    df = spark.createDataFrame([(0, 1.0, 5.0), (0, 3.0, 5.0), (1, 4.0, None)], "label int, x double, y double")
    profile = census.group_profile(df, "label", ["x", "y"])
    got = {(r.feature, r.label): (r.mean, r.n, r.text) for r in profile.collect()}
    assert got["x", 0] == (2.0, 2, "2.0 (1.4142)") and got["y", 0][:2] == (5.0, 2) and got["y", 1][:2] == (None, 0)
    tests = spark.createDataFrame([("x", 1.5, 0.2), ("z", 2.0, 0.1)], "feature string, f double, p double")
    table = {r.feature: r for r in census.summary_table(profile, tests, groups=(0, 1)).collect()}
    assert table["x"].g0 == "2.0 (1.4142)" and table["x"].f == 1.5 and table["y"].p is None and table["z"].g0 is None
    z = {(r.label, r.value): r.z for r in census.zscores(df, "label", ["x"]).collect()}
    spread = math.sqrt(14) / 3
    assert z == {(0, 1.0): pytest.approx(-5 / 3 / spread), (0, 3.0): pytest.approx(1 / 3 / spread), (1, 4.0): pytest.approx(4 / 3 / spread)}


def test_homes_are_compared_with_the_population(spark, tmp_path):
    from ebbflow.plans.places import PlacesRun
    run = PlacesRun(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    ring = lambda x: [[(x, 0.0), (x + 1, 0.0), (x + 1, 1.0), (x, 1.0), (x, 0.0)]]
    spark.createDataFrame([(1, 1, ring(0.0)), (2, 2, ring(1.0)), (3, 3, ring(5.0))], "geoid long, objectid long, rings array<array<struct<lon double, lat double>>>").write.parquet(str(tmp_path / "tracts.parquet"))
    spark.createDataFrame([("x1", 1, 100), ("x2", 2, 300)], "geoid_data string, id2 long, pop long").write.parquet(str(tmp_path / "tract_census.parquet"))
    run.__dict__["homes"] = spark.createDataFrame([(0.5, 0.5), (0.2, 0.5), (1.0, 0.5)], "lon double, lat double")  # the last lies on the shared edge
    assert rows(run.tract_homes) == [(1, 1, 3, 100), (2, 2, 1, 300)]
    assert rows(run.tract_validation) == [(1, 100, 3, 25.0, -1.0, 1.0, -2.0), (2, 300, 1, 75.0, 1.0, -1.0, 2.0)]
