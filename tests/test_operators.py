"""Worked cases and brute-force checks of the operators, on rows built here."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from ebbflow.config import DEFAULT
from ebbflow.operators import census, fixes, flows, homes, resilience, trajectories
from ebbflow.operators.dbscan import dbscan
from ebbflow.operators.kmeans import elbow, silhouette
from ebbflow.operators.places import active_cohort, summarize_places
from ebbflow.operators.quantiles import exact_quantiles
from ebbflow.operators.spatial import count_in_polygons, flag_in_polygons, locate_points
from ebbflow.operators.ward import cut_tree, greedy_merges, ward_tree
from ebbflow.sources.tables import PING_SCHEMA

D = dt.datetime


def ping(id_, ad, ts, lon, lat, country="US", make="Apple", ingest=dt.date(2017, 8, 1)):
    return (id_, "app", ad, "idfa", country, make, "m", "ios", "1", lat, lon, ts, "ip", 1.0, "1", True, ingest)


def test_bucket_pings_windows_means_and_counts(spark):
    rows = [ping(1, "ab", D(2017, 8, 1, 0, 4, 59), -95.333025, 29.1, make=" b"),
            ping(2, "AB", D(2017, 8, 1, 0, 4, 0), -95.333026, 29.2, country=None, make="a"),
            ping(3, "ab", D(2017, 8, 1, 0, 5, 0), None, None),
            ping(None, "ab", D(2017, 8, 1, 0, 5, 1), -95.0, 29.0),
            ping(5, None, D(2017, 8, 1, 0, 5, 1), -95.0, 29.0),
            ping(6, "ab", None, -95.0, 29.0)]
    out = {(r.ad_id, r.ts): r for r in fixes.bucket_pings(spark.createDataFrame(rows, PING_SCHEMA)).collect()}
    assert len(out) == 3
    first = out[("AB", D(2017, 8, 1, 0, 0))]
    assert (first.lon, first.lat, first.activity, first.country, first.make) == (-95.333026, 29.15, 2, "US", " b")
    second = out[("AB", D(2017, 8, 1, 0, 5))]
    assert (second.lon, second.activity) == (-95.0, 1)
    assert out[(None, D(2017, 8, 1, 0, 5))].activity == 1


def test_night_fixes_belong_to_the_previous_night(spark):
    # local = UTC - 5 h; 06:59, 07:00, 19:59 and 20:00 local on 08-02
    utc = [D(2017, 8, 2, 11, 59), D(2017, 8, 2, 12, 0), D(2017, 8, 3, 0, 59), D(2017, 8, 3, 1, 0)]
    rows = [("d", t, -95.7, 29.85, 1, False) for t in utc]
    df = spark.createDataFrame(rows, "ad_id string, ts timestamp, lon double, lat double, activity long, highway boolean")
    got = sorted((r.ts, r.night) for r in homes.night_fixes(df).collect())
    assert got == [(utc[0], dt.date(2017, 8, 1)), (utc[3], dt.date(2017, 8, 2))]


def _nights(spark, rows):
    return spark.createDataFrame(rows, "ad_id string, ts timestamp, night date, cell_id string, activity long, period string")


def test_baseline_home_weak_and_firm(spark):
    n = dt.date(2017, 8, 2)
    rows = [("a", D(2017, 8, 3, 2), n, "c1", 1, "baseline"), ("b", D(2017, 8, 3, 2), n, "c2", 2, "baseline")]
    got = {r.ad_id: r.cell_id for r in homes.baseline_home(_nights(spark, rows)).collect()}
    assert got == {"a": None, "b": "c2"}


def test_nightly_home_prefers_baseline(spark):
    n = dt.date(2017, 8, 20)
    rows = [("a", D(2017, 8, 21, 2), n, "base", 1, "later"), ("a", D(2017, 8, 21, 3), n, "other", 1, "later"),
            ("b", D(2017, 8, 21, 2), n, "other", 1, "later")]
    base = spark.createDataFrame([("a", "base", 3, 3), ("b", "home", 3, 3)],
                                 "ad_id string, cell_id string, count long, activity long")
    got = {r.ad_id: (r.cell_id, r["count"]) for r in homes.nightly_home(_nights(spark, rows), base).collect()}
    assert got == {"a": ("base", 2), "b": (None, 1)}


def test_trend_is_centred_seven_day_mean(spark):
    s = DEFAULT.with_(series=(dt.date(2017, 8, 1), dt.date(2017, 8, 9)), trend_half_width=3)
    panel = spark.createDataFrame([("c", dt.date(2017, 8, 1) + dt.timedelta(days=i), i + 1, 0, 1.0)
                                   for i in range(9)],
                                  "cell_id string, date date, residents long, baseline long, avg double")
    elig = spark.createDataFrame([("c", 1.0, 0.5)], "cell_id string, avg double, pct_res double")
    got = [r.trend for r in resilience.change_trend(panel, elig, s).orderBy("date").collect()]
    assert got == [3.0, 4.0, 5.0]


def test_curve_areas_worked_case(spark):
    s = DEFAULT.with_(impact_window=(dt.date(2017, 8, 1), dt.date(2017, 8, 2)))
    dates = [dt.date(2017, 8, 1), dt.date(2017, 8, 2), dt.date(2017, 8, 3)]
    df = spark.createDataFrame([("-95.0,30.0", dates, [1.0, -1.0, 2.0])],
                               "cell_id string, dates array<date>, curve array<double>")
    r = resilience.curve_measures(df, s).collect()[0]
    assert (r.auc, r.auc_2, r.depth, r.height, r.x, r.y) == (5.5, 0.5, -1.0, 1.0, -95.0, 30.0)


def test_exact_quantile_and_cohort(spark):
    df = spark.createDataFrame([(f"d{i}", i, D(2017, 8, 1), D(2017, 9, 1)) for i in (1, 2, 3, 4, 5)],
                               "ad_id string, active long, first timestamp, last timestamp")
    got = active_cohort(df).collect()
    assert [(r.ad_id, r.threshold) for r in got] == [("d5", 4.0)]
    q = exact_quantiles(spark.createDataFrame([(1.0,), (2.0,), (10.0,), (None,)], "v double"), "v", [0.25, 0.5]).collect()[0]
    assert (q.n, q.q0_25, q.q0_5) == (3, 1.5, 2.0)


SQUARE = [[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)],
          [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]]
RIGHT = [[(4.0, 0.0), (8.0, 0.0), (8.0, 4.0), (4.0, 4.0), (4.0, 0.0)]]


def _polys(spark):
    rows = [(1, [[{"lon": x, "lat": y} for x, y in ring] for ring in SQUARE]),
            (2, [[{"lon": x, "lat": y} for x, y in ring] for ring in RIGHT])]
    return spark.createDataFrame(rows, "pid long, rings array<array<struct<lon:double,lat:double>>>")


def test_point_in_polygon_boundaries_and_holes(spark):
    pts = [(0, 3.0, 3.0), (1, 1.5, 1.5), (2, 4.0, 2.0), (3, 1.0, 1.5), (4, 9.0, 1.0), (5, 0.0, 0.0),
           (6, 6.0, 3.999), (7, None, None)]
    df = spark.createDataFrame(pts, "k int, lon double, lat double")
    flagged = {r.k: r.h for r in flag_in_polygons(df, _polys(spark), "pid", "h", band=0.5).collect()}
    assert flagged == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False, 6: True, 7: False}
    counts = {r.pid: r["count"] for r in count_in_polygons(_polys(spark), df, "pid", band=0.5).collect()}
    # on the shared edge (4, 2) counts for both; the hole edge counts, the hole inside does not
    assert counts == {1: 4, 2: 2}


def _brute_in(px, py, rings):
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return inside


def test_point_in_polygon_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(-1, 9, size=(400, 2)))]
    df = spark.createDataFrame(pts, "k int, lon double, lat double")
    got = {r.k: r.h for r in flag_in_polygons(df, _polys(spark), "pid", "h", band=0.7).collect()}
    for k, x, y in pts:
        assert got[k] == (_brute_in(x, y, SQUARE) or _brute_in(x, y, RIGHT)), (x, y)


@pytest.mark.parametrize("band,width", [(0.5, 0.5), (0.3, 1.1), (20.0, 0.25), (0.1, 30.0)])
def test_point_in_polygon_on_tiles_of_any_size(spark, band, width):
    """Stars with corners on and off the tiles' lines, one of them much wider than a tile; points on corners, edges and elsewhere."""
    rng = np.random.default_rng(7)
    rings = {}
    for i in range(12):
        turn = np.sort(rng.uniform(0, 2 * np.pi, 9))
        reach = rng.uniform(0.5, 6, 9)
        xy = np.stack([4 + reach * np.cos(turn), 3 + reach * np.sin(turn) / 2], axis=1)
        xy = np.round(xy * 2) / 2 if i % 2 else xy
        rings[i] = [[*map(tuple, xy.tolist()), tuple(xy[0].tolist())]]
    rings[12] = [[(-3.0, 6.0), (9.0, -6.0), (9.0, 6.0), (-3.0, 6.0)]]
    polygons = spark.createDataFrame([(i, [[{"lon": x, "lat": y} for x, y in ring] for ring in r]) for i, r in rings.items()],
                                     "pid long, rings array<array<struct<lon:double,lat:double>>>")
    at = np.concatenate([rng.uniform(-4, 10, (600, 2)), np.round(rng.uniform(-4, 10, (600, 2)) * 2) / 2])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(at)], "k int, lon double, lat double")
    for boundary in ("include", "exclude"):
        got = {r.k: sorted(r.polygons) for r in locate_points(df, polygons, "pid", boundary=boundary, band=band, width=width).collect()}
        for k, (x, y) in enumerate(at.tolist()):
            on = {i for i, r in rings.items() for (a, b), (c, d) in zip(r[0][:-1], r[0][1:])
                  if (c - a) * (y - b) == (d - b) * (x - a) and min(a, c) <= x <= max(a, c) and min(b, d) <= y <= max(b, d)}
            inside = {i for i, r in rings.items() if _brute_in(x, y, r)}
            assert got[k] == sorted(inside | on if boundary == "include" else inside - on), (x, y)


def _brute_dbscan(x, eps, m):
    n = len(x)
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    nb = [np.nonzero(d[i] <= eps)[0] for i in range(n)]
    core = np.array([len(v) >= m for v in nb])
    lab = -np.ones(n, int)
    c = 0
    for i in range(n):
        if core[i] and lab[i] < 0:
            stack = [i]
            lab[i] = c
            while stack:
                j = stack.pop()
                for k in nb[j]:
                    if core[k] and lab[k] < 0:
                        lab[k] = c
                        stack.append(k)
            c += 1
    for i in range(n):
        if not core[i]:
            cs = [k for k in nb[i] if core[k]]
            if cs:
                lab[i] = lab[min(cs)]
    return lab


def test_dbscan_matches_brute_force():
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.normal((0, 0, 0.2), 0.1, (60, 3)), rng.normal((2, 2, 0.7), 0.15, (50, 3)),
                        rng.uniform(-1, 3, (30, 3))])
    for m in (3, 6):
        assert (dbscan(x, 0.25, m) == _brute_dbscan(x, 0.25, m)).all()


def test_place_hour_bins_worked_case(spark):
    ts = [D(2017, 8, 1, h) for h in (20, 21, 22, 23)] + [D(2017, 8, 2, 9), D(2017, 8, 3, 9)]
    lab = spark.createDataFrame([("a", t, 0 if i < 4 else 1, -95.0, 29.0, t.date(), t.hour) for i, t in enumerate(ts)],
                                "ad_id string, ts timestamp, cluster int, lon double, lat double, date date, hour int")
    scaled = spark.createDataFrame([("a", t, -95.0, 29.0, t.date(), t.hour, 1.0, 1.0) for t in ts],
                                   "ad_id string, ts timestamp, lon double, lat double, date date, hour int, sx double, sy double")
    rows = {r.labels: r.hours_active for r in summarize_places(lab, scaled).collect()}
    first = [0] * 24
    for b in (0, 8, 16, 23):
        first[b] = 1
    second = [0] * 24
    second[12] = 2
    assert rows == {1: first, 2: second}


def test_ward_worked_case_and_cut(spark, tmp_path):
    got = greedy_merges(np.arange(4), np.ones(4), np.array([[0.0], [1.0], [5.0], [7.0]]), 4)
    assert [(m[1], m[2]) for m in got] == [(0, 1), (2, 3), (4, 5)]
    assert [round(m[3], 6) for m in got] == [1.0, 2.0, 7.778175]
    df = spark.createDataFrame([(i, [v]) for i, v in enumerate([0.0, 1.0, 5.0, 7.0])], "id long, vec array<double>")
    tree = ward_tree(spark, df, str(tmp_path / "tree"), local_below=0)
    assert [round(r.height, 6) for r in tree.orderBy("step").collect()] == [1.0, 2.0, 7.778175]
    roots = {r.leaf: r.root for r in cut_tree(tree, 4, 2).collect()}
    assert roots[0] == roots[1] != roots[2] == roots[3]


def test_ward_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(25, 3))
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id long, vec array<double>")
    tree = ward_tree(spark, df, str(tmp_path / "tree"), local_below=0).orderBy("step").collect()
    # brute force: repeatedly merge the globally closest pair
    clusters = {i: [i] for i in range(25)}
    nxt = 25
    for r in tree:
        best = min(itertools.combinations(sorted(clusters), 2), key=lambda p: math.sqrt(
            2 * len(clusters[p[0]]) * len(clusters[p[1]]) / (len(clusters[p[0]]) + len(clusters[p[1]])))
            * np.linalg.norm(x[clusters[p[0]]].mean(0) - x[clusters[p[1]]].mean(0)))
        assert (r.left, r.right) == best
        clusters[nxt] = clusters.pop(best[0]) + clusters.pop(best[1])
        nxt += 1


def test_silhouette_worked_case(spark):
    df = spark.createDataFrame([([0.0], 0), ([1.0], 0), ([5.0], 1), ([7.0], 1)], "v array<double>, cluster int")
    assert math.isclose(silhouette(df, "v").collect()[0][0], 0.720299, abs_tol=1e-6)


def test_elbow_k1_is_mean_distance(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([2.0, 0.0],), ([10.0, 10.0],), ([12.0, 10.0],)], "v array<double>")
    rows = {r.k: r for r in elbow(df, "v", [1, 2]).collect()}
    centre = np.array([6.0, 5.0])
    pts = np.array([[0, 0], [2, 0], [10, 10], [12, 10]], float)
    assert math.isclose(rows[1].distance, np.linalg.norm(pts - centre, axis=1).mean())
    assert math.isclose(rows[2].sse, 4.0)


def test_anova_and_tukey_worked_case(spark):
    rows = [(g, float(v)) for g, vals in enumerate([[1, 2, 3], [2, 3, 4], [6, 7, 8]]) for v in vals]
    df = spark.createDataFrame(rows, "label int, x double")
    a = census.anova(df, "label", ["x"]).collect()[0]
    assert (a.f, a.p) == (21.0, 0.002)
    t = {(r.group1, r.group2): r for r in census.tukey_hsd(df, "label", ["x"]).collect()}
    r = t[(0, 2)]
    se = math.sqrt(1.0 / 2 * (2 / 3))
    assert r.diff == 5.0 and math.isclose(r.diff / se, 8.660254, rel_tol=1e-6) and r.reject


def test_node_metrics_worked_case(spark):
    edges = spark.createDataFrame([("A", "A", 0, 0, 5), ("A", "B", 0, 1, 2), ("B", "A", 1, 0, 1),
                                   ("A", "missing", 0, -1, 1)],
                                  "origin string, destination string, loc_o int, loc_d int, weight long")
    m = {r.node: r for r in flows.node_metrics(edges, flows.flow_nodes(edges)).collect()}
    a = m["A"]
    assert (a.degree, a.num_s, a.num_i, a.num_o, a.num_to_n, a.total) == (5, 5, 1, 3, 1, 9)
    assert sum(r.num_i + r.num_s for r in m.values()) == sum(r.num_o + r.num_s for r in m.values())


def test_period_walk_and_destinations(spark):
    s = DEFAULT.with_(periods=(("pre", dt.date(2017, 8, 1), dt.date(2017, 8, 5)),
                               ("h1", dt.date(2017, 8, 6), dt.date(2017, 8, 6)),
                               ("h2", dt.date(2017, 8, 7), dt.date(2017, 8, 7)),
                               ("post", dt.date(2017, 8, 8), dt.date(2017, 8, 8))))
    home = (-95.1, 29.6)
    pre = [(-95.1, 29.6), None, (-95.1, 29.7), (-95.2, 29.7), (-95.2, 29.8)]
    daily = [("a", dt.date(2017, 8, 1) + dt.timedelta(days=i), None if p is None else p[0], None if p is None else p[1])
             for i, p in enumerate(pre)]
    daily += [("a", dt.date(2017, 8, 6), -95.1, 29.6), ("a", dt.date(2017, 8, 7), -97.7, 30.3),
              ("a", dt.date(2017, 8, 8), -95.1, 29.6)]
    d = spark.createDataFrame(daily, "ad_id string, date date, lon double, lat double")
    h = spark.createDataFrame([("a", home[1], home[0])], "ad_id string, lat double, lon double")
    pp = {r.period: (r.x, r.y) for r in trajectories.period_places(d, h, s).collect()}
    assert pp["pre"] == (-95.2, 29.7)
    # the pre cell is not the home here, so use a home at the held cell to test destinations
    h2 = spark.createDataFrame([("a", 29.7, -95.2)], "ad_id string, lat double, lon double")
    od = trajectories.origin_destination(trajectories.trajectories(trajectories.period_places(d, h2, s), h2, s), s)
    r = od.collect()[0]
    assert (r.x_d, r.y_d, r.loc_d) == (-95.1, 29.6, 1)


def test_validation_counts_are_consistent(spark, odd):
    from ebbflow.operators.validation import validation_report
    from ebbflow.sources.tables import read_pings
    pings = read_pings(spark, f"{odd}/pings.parquet")
    rep = validation_report(pings).collect()
    assert sum(r.rows for r in rep) == pings.count()
    assert all(r.bad_rows <= r.rows for r in rep)


def test_recovery_time_of_a_planted_dip(spark):
    s = DEFAULT.with_(impact_window=(dt.date(2017, 8, 3), dt.date(2017, 8, 5)))
    values = [0.0, 0.0, -0.2, -0.8, -0.5, -0.3, -0.05, 0.1]
    rows = [("c", dt.date(2017, 8, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    rows += [("flat", dt.date(2017, 8, 1) + dt.timedelta(days=i), -0.5) for i in range(8)]
    rows += [("calm", dt.date(2017, 8, 1) + dt.timedelta(days=i), -0.05) for i in range(8)]
    df = spark.createDataFrame(rows, "cell_id string, date date, trend double")
    got = {r.cell_id: r for r in resilience.recovery_times(df, s).collect()}
    assert got["calm"].recovery_date is None and got["calm"].days_to_recover == 0
    assert got["c"].depth == -0.8 and got["c"].depth_date == dt.date(2017, 8, 4)
    assert got["c"].recovery_date == dt.date(2017, 8, 7) and got["c"].days_to_recover == 4
    assert got["flat"].depth_date == dt.date(2017, 8, 3) and got["flat"].recovery_date is None


def test_approx_cohort_differs_only_between_thresholds(spark):
    from ebbflow.operators.places import approx_active_cohort
    rng = np.random.default_rng(2)
    rows = [(f"d{i}", int(v), D(2017, 8, 1), D(2017, 9, 1)) for i, v in enumerate(rng.integers(1, 5000, 2000))]
    df = spark.createDataFrame(rows, "ad_id string, active long, first timestamp, last timestamp")
    exact = {r.ad_id: r for r in active_cohort(df).collect()}
    approx = {r.ad_id: r for r in approx_active_cohort(df).collect()}
    t_exact = next(iter(exact.values())).threshold
    t_approx = next(iter(approx.values())).threshold
    lo, hi = min(t_exact, t_approx), max(t_exact, t_approx)
    for k in set(exact) ^ set(approx):
        a = (exact.get(k) or approx.get(k)).active
        assert lo <= a <= hi
    ranks = sorted(v for _, v, _, _ in rows)
    rank = sum(1 for v in ranks if v <= t_approx)
    assert abs(rank - 0.75 * len(ranks)) <= 0.01 * len(ranks) + 1


def test_ward_groups_recover_planted_groups(spark, tmp_path):
    from ebbflow.operators.ward import label_groups
    rng = np.random.default_rng(4)
    centres = [(0.0, 0.0), (10.0, 0.0), (0.0, 10.0), (10.0, 10.0)]
    pts = [(i * 10 + j, [c[0] + rng.normal(0, 0.5), c[1] + rng.normal(0, 0.5)]) for i, c in enumerate(centres)
           for j in range(10)]
    df = spark.createDataFrame(pts, "id long, vec array<double>")
    tree = ward_tree(spark, df, str(tmp_path / "t"))
    roots = cut_tree(tree, 40, 4)
    names = spark.createDataFrame([(i, f"{i:03d}") for i, _ in pts], "leaf long, name string")
    labels = {r.leaf: r.label for r in label_groups(roots, names).collect()}
    assert len(set(labels.values())) == 4
    for i in range(4):
        assert len({labels[i * 10 + j] for j in range(10)}) == 1


def _kmeanspp_best_sse(x, k, restarts=10, seed=1987):
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(restarts):
        centres = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d2 = np.min(((x[:, None] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
            centres.append(x[rng.choice(len(x), p=d2 / d2.sum())])
        c = np.array(centres)
        for _ in range(100):
            lab = np.argmin(((x[:, None] - c[None]) ** 2).sum(-1), axis=1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        lab = np.argmin(((x[:, None] - c[None]) ** 2).sum(-1), axis=1)
        best = min(best, ((x - c[lab]) ** 2).sum())
    return best


def test_kmeans_partitions_are_near_the_best_of_ten_restarts(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(c, 0.6, (40, 6)) for c in (0.0, 2.0, 5.0, 9.0, 12.0)])
    df = spark.createDataFrame([([float(v) for v in row],) for row in x], "v array<double>")
    rows = {r.k: r.sse for r in elbow(df, "v", [2, 4, 6]).collect()}
    for k, sse in rows.items():
        assert sse <= 1.05 * _kmeanspp_best_sse(x, k) + 1e-9, k


def test_micro_cluster_ward_recovers_planted_groups(spark, tmp_path):
    from ebbflow.operators.ward import micro_cluster_ward
    rng = np.random.default_rng(6)
    centres = [(0.0, 0.0), (20.0, 0.0), (0.0, 20.0), (20.0, 20.0)]
    rows = [(f"p{i:02d}{j:02d}", [c[0] + rng.normal(0, 0.5), c[1] + rng.normal(0, 0.5)])
            for i, c in enumerate(centres) for j in range(30)]
    df = spark.createDataFrame(rows, "cell_id string, vec array<double>")
    got = {r.cell_id: r.label for r in micro_cluster_ward(spark, df, str(tmp_path / "m"), 4, micro=12).collect()}
    assert len(got) == 120 and len(set(got.values())) == 4
    for i in range(4):
        assert len({got[f"p{i:02d}{j:02d}"] for j in range(30)}) == 1


def test_mean_degrees_is_exact_for_small_and_huge_sums(spark):
    sums = [(25_500, 1), (-25_500, 1), (51_000, 2), (-29_575_540_499, 1), (10 ** 18, 7), (10 ** 18 + 1, 7), (-4 * 10 ** 18, 10 ** 8), (95_000_000_500 * 3, 3)]
    df = spark.createDataFrame([(s, n, None) for s, n in sums], "slon long, nlon long, xlon double")
    got = [r[0] for r in df.select(fixes.mean_degrees("lon")).collect()]
    assert got == [(1 if s > 0 else -1) * ((2 * abs(s) + 1000 * n) // (2000 * n)) / 1e6 for s, n in sums]


def test_bucket_pings_treats_nan_coordinates_as_missing(spark):
    rows = [ping(1, "ab", D(2017, 8, 1, 0, 1), float("nan"), 29.0), ping(2, "ab", D(2017, 8, 1, 0, 2), -95.5, 29.2)]
    got = fixes.bucket_pings(spark.createDataFrame(rows, PING_SCHEMA)).collect()
    assert len(got) == 1 and (got[0].lon, got[0].lat, got[0].activity) == (-95.5, 29.1, 2)


def test_quarantine_splits_every_row_once(spark):
    from ebbflow.operators.validation import split_pings
    rows = [ping(1, "ab", D(2017, 8, 1, 0, 1), -95.0, 29.0),
            ping(2, "00000000-0000-0000-0000-000000000000", D(2017, 8, 1), -95.0, 29.0),
            ping(3, "ab", None, 0.0, 0.0),
            ping(None, None, D(2017, 8, 1), None, 29.0)]
    df = spark.createDataFrame(rows, PING_SCHEMA)
    clean, bad = split_pings(df)
    assert clean.count() + bad.count() == df.count()
    got = {r.id: sorted(r.failed_checks) for r in bad.collect()}
    assert got == {2: ["bad_device"], 3: ["bad_position", "null_time"],
                   None: ["bad_device", "bad_position", "null_id"]}
    assert [r.id for r in clean.collect()] == [1]
