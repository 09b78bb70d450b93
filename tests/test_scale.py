"""Steps that work in blocks, and jobs that start from stored tables, give the results of the plain way."""

import datetime as dt
import heapq
from fractions import Fraction

import numpy as np
import pytest

from ebbflow.operators import kmeans
from ebbflow.operators.blocks import numbered
from ebbflow.operators.fixes import bucket_pings
from ebbflow.operators.kmeans import elbow, silhouette
from ebbflow.operators.ward import greedy_merges, ward_tree
from ebbflow.plans.context import PING_FORMAT, Run
from ebbflow.plans.resilience import WardRun
from ebbflow.sources.tables import PING_SCHEMA


def _vectors(spark, x, **more):
    rows = [(i, [float(v) for v in row], *(int(c[i]) for c in more.values())) for i, row in enumerate(x)]
    return spark.createDataFrame(rows, ", ".join(["id long", "vec array<double>", *(f"{c} int" for c in more)]))


def _merges_by_definition(x):
    """``left, right, squared height, size``: always the closest pair, ties to the smaller ids; exact fractions."""
    live = {i: (1, [Fraction(v) for v in row]) for i, row in enumerate(x.tolist())}

    def squared(i, j):
        (na, a), (nb, b) = live[i], live[j]
        return Fraction(2 * na * nb, na + nb) * sum((p - q) ** 2 for p, q in zip(a, b))

    pairs = [(squared(i, j), i, j) for i in live for j in live if i < j]
    heapq.heapify(pairs)
    out = []
    while len(live) > 1:
        h, i, j = heapq.heappop(pairs)
        if i in live and j in live:
            (na, a), (nb, b), new = live.pop(i), live.pop(j), len(x) + len(out)
            out.append((i, j, h, na + nb))
            live[new] = na + nb, [(p * na + q * nb) / (na + nb) for p, q in zip(a, b)]
            for k in live.keys() - {new}:
                heapq.heappush(pairs, (squared(k, new), k, new))
    return out


def _tied_vectors(kind, n):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 4, (n, 3)).astype(float) if kind == "integers" else rng.normal(size=(n, 4))
    if kind == "repeated":
        x[n // 2:n // 2 + n // 8], x[-3:] = x[7], x[9]
    return x


@pytest.mark.parametrize("kind, n, local_below", [("integers", 300, 256), ("integers", 40, 0), ("repeated", 300, 40)])
def test_ward_in_rounds_equals_one_pair_at_a_time(spark, tmp_path, kind, n, local_below):
    x = _tied_vectors(kind, n)
    tree = ward_tree(spark, _vectors(spark, x), str(tmp_path / "t"), local_below=local_below, block_rows=64).orderBy("step").collect()
    plain = _merges_by_definition(x)
    assert [(r.left, r.right, r.size) for r in tree] == [(m[0], m[1], m[3]) for m in plain]
    assert np.allclose([r.height for r in tree], [float(m[2]) ** 0.5 for m in plain], atol=1e-9)
    again = ward_tree(spark, _vectors(spark, x), str(tmp_path / "t"), local_below=local_below, block_rows=64)
    assert sorted(again.collect()) == sorted(tree)


def test_a_chain_of_nearest_neighbours_takes_few_rounds(spark, tmp_path):
    x = 2.0 ** np.arange(20)[:, None]  # every point is nearest to the one before it
    tree = ward_tree(spark, _vectors(spark, x), str(tmp_path / "t"), local_below=0, block_rows=64).orderBy("step").collect()
    assert [(r.left, r.right) for r in tree] == [m[:2] for m in _merges_by_definition(x)]
    assert len(list(tmp_path.glob("t/round=*/_DONE"))) <= 4


@pytest.mark.parametrize("kind", ["integers", "repeated"])
def test_ward_in_one_task_equals_the_definition(kind):
    x = _tied_vectors(kind, 300)
    merges = greedy_merges(np.arange(300), np.ones(300), x, 300)
    assert [m[1:3] for m in merges] == [m[:2] for m in _merges_by_definition(x)]


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_silhouette_in_blocks_equals_the_definition(spark, block_rows):
    rng = np.random.default_rng(4)
    x, label = rng.normal(size=(70, 3)), np.r_[rng.integers(0, 4, 69), 9]  # cluster 9 has one member
    d = np.linalg.norm(x[:, None] - x[None], axis=2)
    scores = []
    for i in range(70):
        own = (label == label[i]) & (np.arange(70) != i)
        a = d[i, own].mean() if own.any() else None
        b = min(d[i, label == c].mean() for c in set(label) - {label[i]})
        scores.append(0 if a is None else (b - a) / max(a, b))
    got = silhouette(_vectors(spark, x, cluster=label), "vec", block_rows=block_rows).first()[0]
    assert got == pytest.approx(np.mean(scores), abs=1e-9)


def test_numbered_counts_from_zero_in_order(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id * 7919 % 1000 as v").repartition(5)
    assert all(r.v == r.n for r in numbered(rows, ["v"], str(tmp_path / "n"), "n").collect())
    assert numbered(rows.limit(0), ["v"], str(tmp_path / "e"), "n").count() == 0


def _best_of_ten(x, k):
    """Smallest sum of squares of ten k-means++ starts."""
    rng, best = np.random.default_rng(1987), np.inf
    for _ in range(10):
        centres = x[[rng.integers(len(x))]]
        while len(centres) < k:
            near = ((x[:, None] - centres[None]) ** 2).sum(2).min(1)
            centres = np.vstack([centres, x[rng.choice(len(x), p=near / near.sum())]])
        for _ in range(100):
            which = ((x[:, None] - centres[None]) ** 2).sum(2).argmin(1)
            centres = np.array([x[which == c].mean(0) if (which == c).any() else centres[c] for c in range(k)])
        best = min(best, ((x[:, None] - centres[None]) ** 2).sum(2).min(1).sum())
    return best


def test_kmeans_is_close_to_the_best_known_partition_of_trend_curves(spark, sf001):
    leaves = WardRun(spark, sf001).leaves
    x = np.array([r.vec for r in leaves.collect()])
    got = {r.k: r.sse for r in elbow(leaves, "vec", [2, 5, 11, 19]).collect()}
    assert {k: round(sse / _best_of_ten(x, k), 3) for k, sse in got.items() if sse > 1.05 * _best_of_ten(x, k)} == {}


def test_mean_position_counts_values_of_any_size(spark):
    at = dt.datetime(2017, 8, 1)
    ping = dict.fromkeys(PING_SCHEMA.names)
    rows = [{**ping, "id": i, "ad_id": "a", "timestamp": at, "longitude": v, "latitude": 1.5} for i, v in enumerate([2e7, 1.0])]
    fix = bucket_pings(spark.createDataFrame([tuple(r.values()) for r in rows], PING_SCHEMA)).first()
    assert (fix.lon, fix.lat) == (10000000.5, 1.5)


def test_jobs_read_the_text_feed(spark, sf0001, tmp_path):
    pings = Run(spark, sf0001).pings
    pings.write.partitionBy("ingest_date").csv(str(tmp_path / "pings"), timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", escape='"')
    spark.conf.set(PING_FORMAT, "csv")
    try:
        text = sorted(map(str, bucket_pings(Run(spark, str(tmp_path)).pings).select("ts", "ad_id", "lon", "lat", "activity").collect()))
    finally:
        spark.conf.unset(PING_FORMAT)
    assert text == sorted(map(str, bucket_pings(pings).select("ts", "ad_id", "lon", "lat", "activity").collect()))


def test_kmeans_starts_from_each_of_a_few_repeated_vectors(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "START_POINTS", 10)
    points = spark.range(400).selectExpr("id", "array(double(id % 4), double(id % 4 * 10)) as vec")
    got = kmeans.fit_kmeans(points, "vec", 4).selectExpr("id % 4 as kind", "cluster", "distance").distinct().collect()
    assert len(got) == 4 and len({r.cluster for r in got}) == 4 and max(r.distance for r in got) < 1e-9
