"""k-means partitions, elbow curves and silhouettes of array-valued points.

The best of several k-means++ starts on a bounded sample gives the first centres;
MLlib then refines them on all points.  After a fit, each centre is recomputed as the
mean of its members, so reported distances refer to the partition itself.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.mllib.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.operators.blocks import BLOCK_ROWS, block_pairs

# Points, at most about, on which the first centres are chosen.
START_POINTS = 20_000


def _distance(a, b):
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v))


def partition_means(points: DataFrame, vec: str, cluster: str = "cluster") -> DataFrame:
    """``cluster, centre``: element-wise mean vector of each cluster's members."""
    exploded = points.select(cluster, F.posexplode(vec).alias("pos", "v"))
    means = exploded.groupBy(cluster, "pos").agg(F.avg("v").alias("m"))
    return means.groupBy(cluster).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "m"))), lambda s: s["m"]).alias("centre"))


def _distances_to_mean(points: DataFrame, vec: str) -> DataFrame:
    """``distance`` of every point to the mean of all points (k = 1), in long form.

    Each coordinate meets the mean of its position through an equi-join on the
    position, against a table of one row per dimension.
    """
    ided = points.select(F.monotonically_increasing_id().alias("_pid"), F.col(vec).alias("_vec"))
    keyed = ided.select("_pid", F.posexplode("_vec").alias("pos", "v"))
    mean = keyed.groupBy("pos").agg(F.avg("v").alias("m"))
    sq = keyed.join(F.broadcast(mean), "pos").groupBy("_pid").agg(
        F.sqrt(F.sum(F.pow(F.col("v") - F.col("m"), 2))).alias("distance"))
    return sq.select("distance")


def with_distances(points: DataFrame, vec: str, cluster: str = "cluster") -> DataFrame:
    """Add ``distance``: Euclidean distance to the mean of the point's cluster."""
    centres = F.broadcast(partition_means(points, vec, cluster))
    return points.join(centres, cluster).withColumn("distance", _distance(F.col(vec), F.col("centre"))) \
        .drop("centre")


def start_centres(x: np.ndarray, k: int, seed: int, restarts: int) -> np.ndarray:
    """Centres of the best of ``restarts`` k-means++ starts on the given points; fewer than k if points are equal."""
    rng, best, best_sse = np.random.default_rng(seed), x[:1], np.inf

    def squares(centres):
        return np.maximum((x * x).sum(1)[:, None] + (centres * centres).sum(1)[None] - 2 * x @ centres.T, 0)

    for _ in range(max(restarts, 1)):
        centres, near = x[[rng.integers(len(x))]], np.full(len(x), np.inf)
        while len(centres) < k:
            near = np.minimum(near, ((x - centres[-1]) ** 2).sum(1))
            if not near.any():
                break
            centres = np.vstack([centres, x[rng.choice(len(x), p=near / near.sum())]])
        sse = np.inf
        for _ in range(50):
            d2 = squares(centres)
            which, last, sse = d2.argmin(1), sse, d2.min(1).sum()
            if sse >= last * (1 - 1e-6):
                break
            members = np.eye(len(centres))[which]
            count = members.sum(0)[:, None]
            centres = np.where(count > 0, members.T @ x / np.maximum(count, 1), centres)
        if sse < best_sse:
            best, best_sse = centres, sse
    return best


def nearest_centre(vec: str, centres: np.ndarray) -> Column:
    """Number of the centre nearest to the point in column ``vec``; ties to the smaller number."""
    table = F.from_json(F.lit(json.dumps(centres.tolist())), "array<array<double>>")
    return F.array_min(F.transform(table, lambda c, i: F.struct(_distance(F.col(vec), c).alias("d"), i.alias("i"))))["i"]


def fit_kmeans(points: DataFrame, vec: str, k: int, seed: int = 1987, restarts: int = 20,
               max_iter: int = 100) -> DataFrame:
    """Add ``cluster`` (0..k-1) and ``distance`` from a seeded fit.

    ``restarts`` starts are tried on about ``START_POINTS`` points at most, in which
    repeated vectors keep their share.
    """
    vectors = points.select(F.col(vec).cast("array<double>").alias("x")).persist()
    share = min(1.0, START_POINTS / max(vectors.count(), 1))
    # equal vectors come as one row with their number in the sample; the hash decides on the fraction left over
    draw = 1 - (F.pmod(F.xxhash64("x"), F.lit(1 << 30)) + 1) / 2 ** 30
    some = (vectors.groupBy("x").count().select("x", F.floor(F.col("count") * share + draw).alias("times"))
            .filter("times > 0").toPandas())
    x = np.repeat(np.stack(some["x"].to_numpy()).astype(float), some["times"].to_numpy(), axis=0)
    first = start_centres(x[np.lexsort(x.T)], k, seed, restarts)
    # only the RDD form of MLlib's k-means takes first centres
    model = KMeans.train(vectors.rdd.map(lambda r: r[0]), len(first), maxIterations=max_iter, epsilon=1e-6,
                         initialModel=KMeansModel(list(first)))
    vectors.unpersist()
    assigned = points.withColumn("cluster", nearest_centre(vec, np.array(model.clusterCenters)))
    return with_distances(assigned, vec, "cluster")


def elbow(points: DataFrame, vec: str, ks, seed: int = 1987, restarts: int = 20) -> DataFrame:
    """Per k: mean unsquared distance to the assigned centre and the sum of squares.

    k = 1 is exact (one centre, the mean); larger k use :func:`fit_kmeans`; k
    larger than the number of points is skipped.
    """
    spark = points.sparkSession
    pts = points.select(vec).persist()
    n = pts.count()
    rows = []
    for k in ks:
        if k > n:
            continue
        if k == 1:
            fitted = _distances_to_mean(pts, vec)
        else:
            fitted = fit_kmeans(pts, vec, k, seed, restarts)
        rows.append(fitted.agg(F.lit(k).alias("k"), F.avg("distance").alias("distance"),
                               F.sum(F.col("distance") * F.col("distance")).alias("sse")))
    pts.unpersist()
    if not rows:
        return spark.createDataFrame([], "k int, distance double, sse double")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select(F.col("k").cast("int"), "distance", "sse")


def _distance_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each point of two blocks, its summed distance to the other block's members of each cluster."""
    a, b = pdf[pdf["own"] == pdf["low"]], pdf[pdf["own"] == pdf["high"]]
    out = [pd.DataFrame({"part": [], "id": [], "cluster": [], "other": [], "total": []})]
    for x, y in [(a, b)] if pdf["low"].iloc[0] == pdf["high"].iloc[0] else [(a, b), (b, a)]:
        if x.empty or y.empty:
            continue
        p, q = (np.stack(v["vec"].to_numpy()).astype(float) for v in (x, y))
        d2 = np.einsum("ij,ij->i", p, p)[:, None] + np.einsum("ij,ij->i", q, q)[None, :] - 2.0 * p @ q.T
        d = np.sqrt(np.maximum(d2, 0.0))
        d[x["id"].to_numpy()[:, None] == y["id"].to_numpy()[None, :]] = 0.0
        for other in np.unique(y["cluster"]):
            out.append(pd.DataFrame({"part": pdf["part"].iloc[0], "id": x["id"].to_numpy(), "cluster": x["cluster"].to_numpy(), "other": other,
                                     "total": d[:, (y["cluster"] == other).to_numpy()].sum(axis=1)}))
    return pd.concat(out)


def silhouettes(points: DataFrame, vec: str, part: str, cluster: str = "cluster", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``part, silhouette``: mean of ``(b - a) / max(a, b)`` with Euclidean distance, for each partition of the points.

    ``part`` numbers the partitions; each holds its own row for every point.  ``a`` is
    the mean distance to the other members of the point's cluster (a singleton scores 0)
    and ``b`` the smallest mean distance to another cluster.  Each task compares two
    blocks of points, and the distances are summed per point and cluster, so the value
    is exact for any number of points.
    """
    rows = points.select(F.col(part).cast("int").alias("part"), F.monotonically_increasing_id().alias("id"),
                         F.col(cluster).cast("int").alias("cluster"), F.col(vec).alias("vec"))
    sizes = rows.groupBy("part", F.col("cluster").alias("other")).agg(F.count(F.lit(1)).alias("size"))
    most = rows.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    sums = (block_pairs(rows, most, block_rows=block_rows).groupBy("part", "low", "high")
            .applyInPandas(_distance_sums, "part int, id long, cluster int, other int, total double")
            .groupBy("part", "id", "cluster", "other").agg(F.sum("total").alias("total"))
            .join(F.broadcast(sizes), ["part", "other"]))  # one row for each cluster
    own = F.col("other") == F.col("cluster")
    means = sums.groupBy("part", "id").agg(
        F.max(F.when(own & (F.col("size") > 1), F.col("total") / (F.col("size") - 1))).alias("a"),
        F.min(F.when(~own, F.col("total") / F.col("size"))).alias("b"))
    score = F.when(F.greatest("a", "b") > 0, (F.col("b") - F.col("a")) / F.greatest("a", "b"))
    score = F.when(F.col("a").isNull(), 0.0).otherwise(F.coalesce(score, F.lit(0.0)))
    return means.groupBy(F.col("part").alias(part)).agg(F.avg(score).alias("silhouette"))


def silhouette(points: DataFrame, vec: str, cluster: str = "cluster", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row ``silhouette`` for a single partition of the points; see :func:`silhouettes`."""
    return silhouettes(points.withColumn("_part", F.lit(0)), vec, "_part", cluster, block_rows).select("silhouette")
