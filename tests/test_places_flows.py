"""Place choice, trajectories, flow summaries and statistics on rows built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbflow.config import DEFAULT
from ebbflow.operators import flows, place_types, stats, trajectories
from ebbflow.operators.quantiles import exact_quantiles

TYPED = "ad_id string, labels int, type int, size int, lat double, lon double, dates_active array<date>"


def test_home_place_priority(spark):
    d = [dt.date(2017, 8, 1)]
    rows = [("a", 1, 0, 50, 1.0, 1.0, d), ("a", 2, 2, 10, 2.0, 2.0, d), ("a", 3, 3, 30, 3.0, 3.0, d),
            ("b", 1, 0, 50, 1.0, 1.0, d), ("b", 2, 0, 20, 2.0, 2.0, d),
            ("c", 1, 1, 5, 1.0, 1.0, d), ("c", 2, 1, 5, 2.0, 2.0, d)]
    got = {r.ad_id: (r.labels, r.type) for r in place_types.home_place(spark.createDataFrame(rows, TYPED)).collect()}
    assert got == {"a": (2, 2), "b": (2, 0), "c": (1, 1)}


def test_daily_place_priority_and_gaps(spark):
    d1, d2, d3 = dt.date(2017, 8, 1), dt.date(2017, 8, 2), dt.date(2017, 8, 3)
    rows = [("a", 1, 0, 90, 1.0, 1.0, [d1, d2]), ("a", 2, 2, 10, 2.0, 2.0, [d2]), ("a", 3, 1, 5, 3.0, 3.0, [d1])]
    got = {r.date: r.labels for r in place_types.daily_place(spark.createDataFrame(rows, TYPED), d1, d3).collect()}
    assert got == {d1: 3, d2: 2, d3: None}


def _traj(spark, rows):
    schema = ", ".join(f"{p}_{a} double" for p in ("pre", "h1", "h2", "post") for a in "xy")
    return spark.createDataFrame(rows, f"ad_id string, {schema}, x_home double, y_home double")


def test_origin_destination_worked_cases(spark):
    rows = [("a", 1.0, 1.0, 1.0, 1.0, 5.0, 5.0, 1.0, 1.0, 1.0, 1.0),
            ("b", 1.0, 1.0, 1.0, 2.0, 5.0, 5.0, 5.0, 5.0, 1.0, 1.0),
            ("c", 1.0, 1.0, 1.0, 1.0, None, None, None, None, 1.0, 1.0)]
    got = {r.ad_id: (r.x_d, r.y_d, r.loc_d) for r in trajectories.origin_destination(_traj(spark, rows)).collect()}
    assert got["a"][:2] == (5.0, 5.0)
    assert got["b"] == (1.0, 1.0, 0)
    assert got["c"] == (None, None, -1)


def test_status_and_zone_patterns(spark):
    rows = [("a", -95.1, 29.6, -95.1, 29.6, -97.7, 30.3, None, None, -95.1, 29.6),
            ("b", -95.1, 29.6, 0.0, 29.6, -95.2, 29.7, -90.0, 35.0, -95.1, 29.6)]
    t = _traj(spark, rows)
    status = {r.pattern: r.devices for r in trajectories.status_patterns(t).collect()}
    assert status == {"0,0,1,-1": 1, "0,1,1,1": 1}
    assert trajectories.zone_patterns(t).count() == 0


def test_top_nodes_with_few_nodes_returns_all_located(spark):
    m = spark.createDataFrame([("a", 5), ("b", 3), ("missing", 9)], "node string, total long")
    assert sorted(r.node for r in flows.top_nodes(m, "total", 100).collect()) == ["a", "b"]
    assert [r.node for r in flows.top_nodes(m, "total", 1).collect()] == []
    assert sorted(r.node for r in flows.top_nodes(m, "total", 2).collect()) == ["a"]


def test_crosstab_and_shares(spark):
    edges = spark.createDataFrame([("c1", "c2", 0, 1, 3), ("c1", "missing", 0, -1, 1), ("c3", "x", 0, 2, 2)],
                                  "origin string, destination string, loc_o int, loc_d int, weight long")
    groups = spark.createDataFrame([("c1", "Increasing"), ("c2", "Stable")], "cell_id string, name string")
    ct = flows.flow_crosstab(flows.label_edges(edges, groups, DEFAULT))
    got = {(r.label_o, r.label_d): r.weight for r in ct.collect()}
    assert got == {("Increasing", "Stable"): 3, ("Increasing", "Inactive"): 1, ("Metro", "Texas"): 2,
                   ("Total", "Stable"): 3, ("Total", "Inactive"): 1, ("Total", "Texas"): 2}
    shares = flows.flow_shares(ct).groupBy("label_o").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in shares)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    vals = rng.integers(0, 40, size=(300, 2))
    df = spark.createDataFrame([(int(g % 3), int(v)) for g, v in vals], "g int, v long")
    got = {r.g: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
    for g in range(3):
        arr = np.array([v for gg, v in vals if gg % 3 == g], float)
        for p, col in ((0.25, "q0_25"), (0.5, "q0_5"), (0.75, "q0_75")):
            assert abs(got[g][col] - np.percentile(arr, p * 100)) < 1e-9


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(9)
    v = np.concatenate([rng.normal(0, 1, 200), [8.0, -9.0]])
    df = spark.createDataFrame([(1, float(x)) for x in v], "t int, v double")
    r = stats.box_stats(df, "v", ["t"]).collect()[0]
    q1, q3 = np.percentile(v, [25, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert abs(r.q1 - q1) < 1e-12 and r.low == v[v >= lo].min() and r.high == v[v <= hi].max()
    assert r.outliers == int(((v < v[v >= lo].min()) | (v > v[v <= hi].max())).sum())


def test_kernel_density_matches_brute_force(spark):
    v = np.array([0.0, 1.0, 1.5, 4.0])
    df = spark.createDataFrame([(float(x),) for x in v], "z double")
    spark_rows = [(r.i, r.g, r.density) for r in stats.kernel_density(df, "z", 100).collect()]
    got = sorted(spark_rows)
    h = v.std(ddof=1) * len(v) ** -0.2
    grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 100)
    dens = np.exp(-((grid[:, None] - v[None]) / h) ** 2 / 2).mean(1) / (h * np.sqrt(2 * np.pi))
    assert len(spark_rows) == 100
    assert np.allclose([g for _, g, _ in got], grid) and np.allclose([d for _, _, d in got], dens)


def test_rank_sample_is_repeatable(spark):
    rows = [(f"d{i}", r, 1.0, 1.0, 5) for i in range(3000) for r in (1, 2, 3, 4)]
    df = spark.createDataFrame(rows, "ad_id string, labels int, lat double, lon double, size int")
    a = place_types.rank_sample(df, fraction=0.05, seed=3)
    b = place_types.rank_sample(df.repartition(7), fraction=0.05, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    per = {r.labels: r["count"] for r in a.groupBy("labels").count().collect()}
    assert set(per) == {1, 2, 3}
    sd = (3000 * 0.05 * 0.95) ** 0.5
    assert all(abs(c - 150) < 4 * sd for c in per.values())


def test_distance_distribution_bins(spark):
    rows = [("a", -95.0, 29.0, -95.0, 30.0, 1), ("b", -95.0, 29.0, -94.0, 29.0, 1), ("c", -95.0, 29.0, -95.0, 29.0, 1),
            ("d", -95.0, 29.0, -97.7, 30.3, 2)]
    od = spark.createDataFrame(rows, "ad_id string, x_o double, y_o double, x_d double, y_d double, loc_d int")
    out = flows.distance_distribution(od, bins=36).collect()
    zone1 = [r for r in out if r.zone == 1]
    zone2 = [r for r in out if r.zone == 2]
    assert len(zone1) == 36 and len(zone2) == 36
    assert sum(r["count"] for r in zone1) == 2            # the zero-distance row has no log
    assert [r["count"] for r in sorted(zone2, key=lambda r: r.bin)][0] == 1   # a zero-width range is bin 0
    assert zone1[0].mean_km > 0


def test_a_density_by_group_uses_the_groups_own_values_only(spark):
    rows = [(1, 0.0), (1, 1.0), (1, 4.0), (2, 10.0), (2, 11.0), (3, 5.0), (3, 5.0)]
    df = spark.createDataFrame(rows, "zone int, z double")
    both = {(r.zone, r.i): (r.g, r.density) for r in stats.kernel_density(df, "z", 20, by="zone").collect()}
    assert {zone for zone, _ in both} == {1, 2}  # zone 3 has one value only
    alone = stats.kernel_density(df.filter("zone = 1"), "z", 20).collect()
    assert len(alone) == 20 and all(both[1, r.i] == pytest.approx((r.g, r.density)) for r in alone)
