"""Exact Ward agglomerative clustering as rounds of Spark jobs.

Ward's criterion is *reducible*: merging two clusters never brings the merged
cluster closer to a third one than the nearer of its parts was.  Hence any pair
of mutual nearest neighbours can be merged at any time and the result is the same
tree the one-pair-at-a-time algorithm builds (Murtagh, 1983).  Each round

1. finds every cluster's nearest neighbour under the Ward distance
   ``sqrt(2*na*nb/(na+nb)) * |ca - cb|`` (ties to the older cluster), in tasks that
   each compare two blocks of clusters;
2. follows these neighbours to put clusters into teams, and finds each cluster's distance
   to the nearest one outside its team;
3. merges within every team, closest pair first, while both parts are closer to each other
   than to anything outside: a popular cluster takes up all it is certain of in one round;
4. writes the merges and the clusters left under the tree folder, so an interrupted
   build resumes from the last finished round.

If ties leave no merge certain, the round merges the mutual nearest neighbours instead.

Where distances tie, the pair of the oldest clusters merges first, "older" meaning
merged earlier by the one-pair-at-a-time algorithm.  Rounds merge in another order, so
every cluster carries its ``age``, an array that compares as those times would: leaves
are ``[-1, id]``.  A merge waits for its own distance to come up and, among merges at the
same distance, for the later one of its turn and its younger part's; its turn is its
older part's age.  So the new age is the greater of ``[height, *older.age]`` and
``younger.age``.

The time grows with the square of the number of leaves; for very many, condense
them with k-means first (:func:`micro_cluster_ward`).
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbflow.operators.blocks import BLOCK_ROWS, block_pairs, numbered
from ebbflow.sources import fs

_NN_SCHEMA = T.StructType([
    T.StructField("place", T.LongType()), T.StructField("nn", T.LongType()),
    T.StructField("dist", T.DoubleType()),
])


def ward_distance(ca, na, cb, nb) -> np.ndarray:
    """Ward distance of clusters with the given centres and sizes.

    Rounded to 40 bits, so that distances which are equal but were reached by other sums stay equal.
    """
    part, power = np.frexp(np.sqrt(2.0 * na * nb / (na + nb) * ((ca - cb) ** 2).sum(axis=-1)))
    return np.ldexp(np.round(part * 2.0 ** 40), power - 40)


def _nearest(a: tuple, b: tuple) -> pd.DataFrame:
    """For each cluster of ``a`` the nearest of another team in ``b``; both are arrays of place, size, centre and team, in order of place."""
    (pa, na, ca, ta), (pb, nb, cb, tb) = a, b
    sa, sb = np.einsum("ij,ij->i", ca, ca)[:, None], np.einsum("ij,ij->i", cb, cb)
    weight = 2.0 * na[:, None] * nb / (na[:, None] + nb)
    rough, error = weight * (sa + sb - 2.0 * ca @ cb.T), 1e-11 * weight * (sa + sb)
    rough[ta[:, None] == tb] = np.inf
    least = (rough + error).min(axis=1)[:, None]
    i, j = np.nonzero((rough - error <= least * (1 + 1e-11)) & (rough < np.inf))
    dist = np.concatenate([np.zeros(0), *(ward_distance(ca[i[k]], na[i[k]], cb[j[k]], nb[j[k]])
                                          for k in (slice(x, x + (1 << 16)) for x in range(0, len(i), 1 << 16)))])
    order = np.lexsort((j, dist, i))
    first = order[np.append(True, np.diff(i[order]) != 0)[:len(order)]]
    return pd.DataFrame({"place": pa[i[first]], "nn": pb[j[first]], "dist": dist[first]})


def _nearest_in_pair(pdf: pd.DataFrame) -> pd.DataFrame:
    """Nearest neighbour of each cluster of two blocks in the other block (or in the one block)."""
    pdf = pdf.sort_values("place")
    a, b = ((x["place"].to_numpy(), x["size"].to_numpy().astype(float), np.stack(x["centre"].to_numpy()).astype(float), x["team"].to_numpy()) if len(x) else None
            for x in (pdf[pdf["own"] == pdf["low"]], pdf[pdf["own"] == pdf["high"]]))
    if a is None or b is None:
        return pd.DataFrame({"place": [], "nn": [], "dist": []})
    return _nearest(a, b) if pdf["low"].iloc[0] == pdf["high"].iloc[0] else pd.concat([_nearest(a, b), _nearest(b, a)])


def nearest_clusters(clusters: DataFrame, count: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``place, nn, dist``: the place of each cluster's nearest neighbour, ties to the smaller place.

    With a column ``team``, the nearest neighbour in another team.
    """
    team = F.col("team" if "team" in clusters.columns else "place").alias("team")
    near = (block_pairs(clusters.select("place", "size", "centre", team), count, "place", block_rows)
            .groupBy("low", "high").applyInPandas(_nearest_in_pair, _NN_SCHEMA))
    return near.groupBy("place").agg(F.min(F.struct("dist", "nn")).alias("best")).select("place", "best.nn", "best.dist")


def _equal_pairs(clusters: DataFrame) -> DataFrame:
    """``left, right, height``: places of clusters with the same centre, paired in their order."""
    turn = F.row_number().over(Window.partitionBy("centre").orderBy("place")) - 1
    return (clusters.select("place", "centre", F.floor(turn / 2).alias("pair")).groupBy("centre", "pair")
            .agg(F.min("place").alias("left"), F.max("place").alias("right"))
            .filter("left < right").select("left", "right", F.lit(0.0).alias("height")))


def _mutual_pairs(nearest: DataFrame) -> DataFrame:
    """``left, right, height``: places of clusters that are each other's nearest neighbour."""
    return (nearest.groupBy(F.least("place", "nn").alias("left"), F.greatest("place", "nn").alias("right"))
            .agg(F.min("dist").alias("height"), F.count(F.lit(1)).alias("ways")).filter("ways = 2").drop("ways"))


def _teams(nearest: DataFrame, count: int, block_rows: int) -> DataFrame:
    """``place, team``: clusters whose nearest neighbours lead to the same pair, at most ``block_rows`` in a team."""
    step = nearest.select("place", F.col("nn").alias("to"))
    for _ in range(3):
        ahead = step.select(F.col("place").alias("to"), F.col("to").alias("next"))
        step = step.join(ahead, "to").select("place", F.col("next").alias("to"))
    ends = nearest.select(F.col("place").alias("to"), F.least("place", "nn").alias("end"))
    turn = F.row_number().over(Window.partitionBy("end").orderBy("dist", "place")) - 1
    parts = count // block_rows + 1
    return (step.join(ends, "to").join(nearest.select("place", "dist"), "place")
            .select("place", (F.col("end") * parts + F.floor(turn / block_rows)).alias("team")))


_MERGE_SCHEMA = T.StructType([
    T.StructField("node", T.LongType()), T.StructField("left", T.LongType()),
    T.StructField("right", T.LongType()), T.StructField("height", T.DoubleType()),
    T.StructField("size", T.LongType()), T.StructField("age", T.ArrayType(T.DoubleType())),
])
# A round's merges and the clusters it leaves: those have a centre, and a left part of -1 if they were not merged.
_ROUND_SCHEMA = T.StructType([*_MERGE_SCHEMA.fields, T.StructField("centre", T.ArrayType(T.DoubleType()))])


def _merge_closest(ids, sizes, centres, new_ids, ages, outside=None) -> tuple[list, dict]:
    """Merges of the given clusters, closest pair first (ties: the older clusters), and the centres of those left.

    ``outside`` has each cluster's distance to the nearest one that is not given.  Two clusters are
    then merged only if they are closer to each other than to any of those; one that is not
    stays as it is and counts as outside for the rest.
    """
    node, size, cen, age = np.array(ids, np.int64), np.array(sizes, float), np.array(centres, float), list(ages)
    outside = np.full(len(node), np.inf) if outside is None else np.array(outside, float)
    left = np.ones(len(node), bool)
    dist = np.stack([ward_distance(cen[i], size[i], cen, size) for i in range(len(node))])
    np.fill_diagonal(dist, np.inf)
    near, out = dist.min(axis=1), []
    stale = np.zeros(len(node), bool)  # rows whose least distance is gone; no merge brings a nearer one, so it still is a bound

    def take_out(i):
        stale[dist[i] == near] = True
        dist[i, :] = dist[:, i] = near[i] = np.inf

    while (h := float(near.min())) < np.inf:
        closest = np.flatnonzero(near == h)
        if stale[closest].any():
            again = closest[stale[closest]]
            near[again], stale[again] = dist[again].min(axis=1), False
            continue
        a = min(closest.tolist(), key=age.__getitem__)
        b = min(np.flatnonzero(dist[a] == h).tolist(), key=age.__getitem__)
        unsure = [i for i in (a, b) if outside[i] <= h]
        for i in unsure:
            outside = np.minimum(outside, dist[i])
            take_out(i)
        if unsure:
            continue
        age[a] = max((h, *age[a]), tuple(age[b]))
        out.append((int(new_ids[len(out)]), int(node[a]), int(node[b]), h, int(size[a] + size[b]), age[a]))
        cen[a] = np.where(cen[a] == cen[b], cen[a], (cen[a] * size[a] + cen[b] * size[b]) / (size[a] + size[b]))
        size[a] += size[b]
        node[a], left[b], outside[a] = out[-1][0], False, min(outside[a], outside[b])
        take_out(b)
        others = np.flatnonzero(np.isfinite(dist[a]))
        take_out(a)
        dist[a, others] = dist[others, a] = new = ward_distance(cen[a], size[a], cen[others], size[others])
        stale[others[new < near[others]]] = False
        near[others] = np.minimum(near[others], new)
        near[a], stale[a] = new.min(initial=np.inf), False
    return out, {int(node[i]): cen[i] for i in np.flatnonzero(left)}


def greedy_merges(ids: np.ndarray, sizes: np.ndarray, centres: np.ndarray, next_id: int, ages: list | None = None):
    """Ward merges of a small cluster set, closest pair first (ties: the older clusters).

    Returns ``(node, left, right, height, size, age)`` tuples in merge order.  Without
    ``ages`` the clusters are leaves.  Slots of merged clusters are reused, so the
    distance matrix stays ``m x m``.
    """
    ages = [tuple(a) for a in ages] if ages is not None else [(-1.0, float(i)) for i in ids]
    return _merge_closest(ids, sizes, centres, range(next_id, next_id + len(ids)), ages)[0]


def _merge_team_fn(next_id: int):
    def merge(pdf):
        ages = [tuple(a) for a in pdf["age"]]
        # every team numbers its merges by its clusters' places, which no other team has
        merges, left = _merge_closest(pdf["id"], pdf["size"], np.stack(pdf["centre"].to_numpy()), next_id + pdf["place"].to_numpy(), ages, pdf["outside"])
        kept = [(i, -1, -1, 0.0, n, a, left[i]) for i, n, a in zip(pdf["id"], pdf["size"], ages) if i in left]
        return pd.DataFrame([(*m, left.get(m[0])) for m in merges] + kept, columns=_ROUND_SCHEMA.names)
    return merge


def _finish_fn(next_id: int):
    def finish(batches):
        pdf = pd.concat(list(batches), ignore_index=True)
        if len(pdf) < 2:
            return
        merges = greedy_merges(pdf["id"].to_numpy(), pdf["size"].to_numpy(), np.stack(pdf["centre"].to_numpy()), next_id, list(pdf["age"]))
        yield pd.DataFrame(merges, columns=["node", "left", "right", "height", "size", "age"])
    return finish


def _round_paths(spark: SparkSession, folder: str):
    """Finished rounds: those whose ``_DONE`` marker was written."""
    rounds = []
    for name in fs.list_names(spark, folder):
        if name.startswith("round=") and {"_DONE", "merged"} <= set(fs.list_names(spark, os.path.join(folder, name))):
            rounds.append(int(name.split("=")[1]))
    return sorted(rounds)


def ward_tree(spark: SparkSession, leaves: DataFrame, folder: str, local_below: int = BLOCK_ROWS,
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Merge table of the Ward tree of ``leaves`` (``id long`` 0..n-1, ``vec array<double>``).

    Returns ``step, left, right, height, size``: merge ``s`` creates node ``n+s``;
    merges are numbered by height (children before parents), ``left`` is the
    smaller node id.  Initial sizes may be given in a ``size`` column.  Once at
    most ``local_below`` clusters remain, the rest of the tree is built in one
    task, whose distance matrix is as large as that of two blocks.
    """
    if "size" not in leaves.columns:
        leaves = leaves.withColumn("size", F.lit(1).cast("long"))
    n = leaves.count()

    def left_by(r):
        merged = spark.read.schema(_ROUND_SCHEMA).parquet(os.path.join(folder, f"round={r}", "merged"))
        return merged.filter(F.col("centre").isNotNull()).select(F.col("node").alias("id"), "size", "centre", "age")

    done = _round_paths(spark, folder)
    if done:
        r = done[-1] + 1
        next_id = int(fs.read_text(spark, os.path.join(folder, f"round={r - 1}", "_DONE")).strip())
        clusters = left_by(r - 1)
    else:
        clusters = leaves.select(F.col("id").cast("long"), F.col("size").cast("long"),
                                 F.col("vec").cast("array<double>").alias("centre"), F.array(F.lit(-1.0), F.col("id").cast("double")).alias("age"))
        next_id, r = n, 0
    remaining, equal = clusters.count(), True
    while remaining > 1:
        out = os.path.join(folder, f"round={r}")
        merged = os.path.join(out, "merged")
        if remaining <= local_below:
            clusters.coalesce(1).mapInPandas(_finish_fn(next_id), _MERGE_SCHEMA).write.mode("overwrite").parquet(merged)
            fs.write_text(spark, os.path.join(out, "_DONE"), str(next_id + remaining - 1))
            break
        clusters = numbered(clusters, ["age"], os.path.join(out, "by_age"), "place")
        nearest_clusters(clusters, remaining, block_rows).write.mode("overwrite").parquet(os.path.join(out, "nearest"))
        near = spark.read.schema(_NN_SCHEMA).parquet(os.path.join(out, "nearest"))

        def merge(teams):
            (teams.groupBy("team").applyInPandas(_merge_team_fn(next_id), _ROUND_SCHEMA)
             .write.mode("overwrite").parquet(merged))
            return left_by(r).count()

        teams = clusters.join(_teams(near, remaining, block_rows), "place")
        outside = nearest_clusters(teams, remaining, block_rows).select("place", F.col("dist").alias("outside"))
        k = merge(teams.join(outside, "place", "left").na.fill(float("inf"), ["outside"]))
        if k == remaining:
            pairs = _equal_pairs(clusters) if equal else None
            equal = equal and not pairs.isEmpty()
            pairs = pairs if equal else _mutual_pairs(near)
            paired = pairs.select(F.explode(F.array("left", "right")).alias("place"), F.col("left").alias("team"))
            k = merge(clusters.join(paired, "place", "left").withColumns({"team": F.coalesce("team", "place"), "outside": F.lit(float("inf"))}))
        if k == remaining:
            raise RuntimeError("no mutual nearest neighbours found; distances are not finite")
        next_id += remaining
        fs.write_text(spark, os.path.join(out, "_DONE"), str(next_id))
        clusters, remaining = left_by(r), k
        r += 1
    return _renumber(spark, folder, n)


def _renumber(spark: SparkSession, folder: str, n: int) -> DataFrame:
    """Number merges by height, then age (children first), and map the rounds' node ids to the final ones."""
    paths = [os.path.join(folder, f"round={r}", "merged") for r in _round_paths(spark, folder)]
    if not paths:
        return spark.createDataFrame([], "step int, left long, right long, height double, size long")
    merges = spark.read.schema(_MERGE_SCHEMA).parquet(*paths).filter("left >= 0")
    ranked = (numbered(merges, ["height", "age", "size"], os.path.join(folder, "ordered"), "step")
              .withColumn("step", F.col("step").cast("int")))
    ids = ranked.select(F.col("node").alias("old"), (F.col("step") + n).cast("long").alias("new"))
    lmap, rmap = ids.alias("l"), ids.alias("r")
    out = (ranked.join(lmap, F.col("left") == F.col("l.old"), "left")
           .join(rmap, F.col("right") == F.col("r.old"), "left")
           .select("step", F.coalesce("l.new", "left").alias("a"), F.coalesce("r.new", "right").alias("b"),
                   "height", "size"))
    return out.select("step", F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right"),
                      "height", "size")


def cut_tree(merges: DataFrame, n: int, k: int) -> DataFrame:
    """``leaf, root``: the group root of every leaf after undoing the ``k-1`` highest merges.

    Parent pointers are followed by pointer jumping (one join per doubling), so
    a tree of depth ``d`` costs ``log2(d)`` joins; each step is checkpointed.
    """
    spark = merges.sparkSession
    keep = merges.filter(F.col("step") < F.lit(n - k)) if k > 1 else merges
    parent = (keep.select(F.col("left").alias("node"), (F.col("step") + n).cast("long").alias("parent"))
              .unionByName(keep.select(F.col("right").alias("node"),
                                       (F.col("step") + n).cast("long").alias("parent"))))
    nodes = spark.range(max(2 * n - 1, 1)).select(F.col("id").alias("node"))
    ptr = nodes.join(parent, "node", "left").select("node", F.coalesce("parent", "node").alias("up"))
    ptr = ptr.checkpoint(eager=True)
    while True:
        p, q = ptr.alias("p"), ptr.alias("q")
        nxt = (p.join(q, F.col("p.up") == F.col("q.node"), "left")
               .select(F.col("p.node").alias("node"), F.coalesce(F.col("q.up"), F.col("p.up")).alias("up"),
                       (F.col("q.up").isNotNull() & (F.col("q.up") != F.col("p.up"))).alias("moved")))
        nxt = nxt.checkpoint(eager=True)
        ptr = nxt.select("node", "up")
        if nxt.filter("moved").isEmpty():
            break
    return ptr.filter(F.col("node") < n).select(F.col("node").alias("leaf"), F.col("up").alias("root"))


def label_groups(roots: DataFrame, names: DataFrame) -> DataFrame:
    """Number groups 0.. by the smallest ``name`` of their members: ``leaf, label``."""
    named = roots.join(names, "leaf")
    first = named.groupBy("root").agg(F.min("name").alias("first"))
    w = Window.orderBy("first")
    numbered = first.withColumn("label", (F.row_number().over(w) - 1).cast("int"))
    return named.join(numbered, "root").select("leaf", "label")


def micro_cluster_ward(spark: SparkSession, points: DataFrame, folder: str, groups: int = 4,
                       micro: int = 200, seed: int = 1987, name: str = "cell_id", vec: str = "vec") -> DataFrame:
    """Approximate Ward groups for very many points: ``name, label``.

    Points are condensed into at most ``micro`` k-means clusters; the exact Ward
    tree of the cluster centres, each weighted by its member count, is cut into
    ``groups`` and every point takes its cluster's group.  With at most ``micro``
    points every point is its own cluster and the result is exact.
    """
    from ebbflow.operators.kmeans import fit_kmeans, partition_means
    pts = points.select(name, vec)
    n = pts.count()
    m = min(micro, n)
    if m == n:
        assigned = pts.withColumn("cluster", F.row_number().over(Window.orderBy(name)) - 1)
    else:
        assigned = fit_kmeans(pts, vec, m, seed, restarts=1).drop("distance")
    path = os.path.join(folder, "micro")
    assigned.select(name, vec, F.col("cluster").cast("long")).write.mode("overwrite").parquet(path)
    assigned = spark.read.parquet(path)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.min(name).alias("first"))
    leaves = (sizes.join(partition_means(assigned, vec), "cluster")
              .withColumn("id", (F.row_number().over(Window.orderBy("first")) - 1).cast("long")))
    lpath = os.path.join(folder, "micro_leaves")
    leaves.write.mode("overwrite").parquet(lpath)
    leaves = spark.read.parquet(lpath)
    k = leaves.count()
    tree = ward_tree(spark, leaves.select("id", F.col("centre").alias("vec"), "size"), os.path.join(folder, "tree"))
    roots = cut_tree(tree, k, groups)
    labelled = label_groups(roots, leaves.select(F.col("id").alias("leaf"), F.col("first").alias("name")))
    ids = leaves.select(F.col("id").alias("leaf"), "cluster")
    return assigned.join(ids, "cluster").join(labelled, "leaf").select(name, "label")
