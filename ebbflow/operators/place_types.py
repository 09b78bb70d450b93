"""Place types from hour profiles, and the home and daily place of each device.

Places are typed by k-means on their smoothed hour profiles.  k-means numbers
its clusters arbitrarily, so clusters get roles (0 work, 1 home, 2 popular spot,
3 mixed) from the hours at which their places are visited (:func:`cluster_roles`),
unless the caller maps their numbers to roles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.functions.arrays import ewma, max_normalize
from ebbflow.functions.text import recode
from ebbflow.operators.kmeans import fit_kmeans

WORK, HOME, POPULAR, MIXED = 0, 1, 2, 3
ROLE_NAMES = {WORK: "work", HOME: "home", POPULAR: "popular spot", MIXED: "mixed"}
# Roles in the order in which they are given out, each with the share that decides it.
SHARES = ((HOME, "night"), (WORK, "workday"), (POPULAR, "evening"))


def hour_profiles(places: DataFrame, span: float = 3.0) -> DataFrame:
    """``ad_id, labels, norm, profile``: max-normalized hour histogram and its EWMA."""
    real = places.filter(F.col("labels") >= 1)
    return real.select("ad_id", "labels", max_normalize("hours_active").alias("norm")) \
        .withColumn("profile", ewma("norm", span))


def type_kmeans(profiles: DataFrame, k: int = 4, seed: int = 1987, restarts: int = 20) -> DataFrame:
    """``ad_id, labels, kmeans, distance`` for places with a complete profile."""
    pts = profiles.filter(F.col("profile").isNotNull()
                          & F.forall("profile", lambda x: x.isNotNull())).select("ad_id", "labels", "profile")
    fitted = fit_kmeans(pts, "profile", k, seed, restarts)
    return fitted.select("ad_id", "labels", F.col("cluster").alias("kmeans"), "distance")


def cluster_roles(assigned: DataFrame, shares: DataFrame) -> dict[int, dict]:
    """Role of each k-means cluster, with the mean ``night``, ``workday`` and ``evening`` shares of its places.

    ``shares`` has these for each place (:func:`ebbflow.operators.places.clock_shares`).
    Home is the cluster with the largest night share; of the others, work has the largest
    workday share; of those left, the popular spot has the largest evening share; the
    last is mixed.  Ties go to the cluster with the first place by device and number, so
    the clusters' numbers play no part.  One row for each cluster reaches the driver.
    """
    names = [name for _, name in SHARES]
    left = [r.asDict(recursive=True) for r in assigned.join(shares, ["ad_id", "labels"]).groupBy("kmeans").agg(
        *(F.avg(n).alias(n) for n in names), F.min(F.struct("ad_id", "labels")).alias("first")).collect()]
    left.sort(key=lambda c: (c["first"]["ad_id"], c["first"]["labels"]))
    roles = {}
    for role, share in SHARES:
        if left:
            best = max(left, key=lambda c: round(c[share], 12))  # the first of equal ones
            left.remove(best)
            roles[best["kmeans"]] = {"type": role, **{n: best[n] for n in names}}
    return roles | {c["kmeans"]: {"type": MIXED, **{n: c[n] for n in names}} for c in left}


def place_roles(assigned: DataFrame, roles: dict[int, dict]) -> DataFrame:
    """``ad_id, labels, type, role, night, workday, evening``: each place with its cluster's role and shares."""
    rows = [(k, r["type"], ROLE_NAMES[r["type"]], *(r[n] for _, n in SHARES)) for k, r in roles.items()]
    table = assigned.sparkSession.createDataFrame(rows, "kmeans int, type int, role string, night double, workday double, evening double")
    return assigned.join(F.broadcast(table), "kmeans").select("ad_id", "labels", *table.columns[1:])


def typed_places(places: DataFrame, assigned: DataFrame, roles: dict[int, int]) -> DataFrame:
    """Places with ``labels >= 1`` and their ``type`` under ``roles``."""
    t = assigned.select("ad_id", "labels", recode("kmeans", roles).cast("int").alias("type"))
    return places.filter(F.col("labels") >= 1).join(t, ["ad_id", "labels"], "inner")


def home_place(typed: DataFrame, priority=(HOME, POPULAR, MIXED, WORK)) -> DataFrame:
    """Per device: the largest place of the first type present in ``priority``.

    The last type of the priority list takes its *smallest* place instead.  Size
    ties go to the smaller place number.
    """
    prio = recode("type", {t: i for i, t in enumerate(priority)}, len(priority))
    last = len(priority) - 1
    signed = F.when(prio == last, F.col("size")).otherwise(-F.col("size"))
    best = typed.groupBy("ad_id").agg(F.min(F.struct(prio.alias("p"), signed.alias("s"), "labels", "type",
                                                      "lat", "lon")).alias("b"))
    return best.select("ad_id", "b.labels", "b.type", "b.lat", "b.lon")


def daily_place(typed: DataFrame, start, end, priority=(HOME, POPULAR)) -> DataFrame:
    """Per device and calendar date: the largest active place of type 1, else 2, else any.

    Size is the all-time size; ties go to the smaller place number.  Dates with
    no active place have null place columns.
    """
    prio = recode("type", {t: i for i, t in enumerate(priority)}, len(priority))
    active = (typed.select("ad_id", "labels", "type", "size", "lon", "lat", F.explode("dates_active").alias("date"))
              .filter(F.col("date").between(F.lit(start), F.lit(end))))
    best = active.groupBy("ad_id", "date").agg(
        F.min(F.struct(prio.alias("p"), (-F.col("size")).alias("s"), "labels", "lon", "lat")).alias("b"))
    days = typed.select("ad_id").distinct().withColumn("date", F.explode(F.sequence(F.lit(start), F.lit(end))))
    return days.join(best, ["ad_id", "date"], "left").select(
        "ad_id", "date", F.col("b.labels").alias("labels"), F.col("b.lon").alias("lon"), F.col("b.lat").alias("lat"))


def calendar_features(places: DataFrame) -> DataFrame:
    """Days, distinct weekdays, weekend days and weekend share of each place's active dates."""
    real = places.filter(F.col("labels") >= 1)
    d = F.col("dates_active")
    n = F.size(d)
    weekend = F.size(F.filter(d, lambda x: F.dayofweek(x).isin(1, 7)))
    return real.select("ad_id", "labels", n.cast("int").alias("number_of_days"),
                       F.size(F.array_distinct(F.transform(d, lambda x: F.weekday(x)))).cast("int").alias("days_of_week"),
                       weekend.cast("int").alias("weekends"),
                       F.try_divide(weekend.cast("double"), n.cast("double")).alias("weekend_ratio"))


def activation_matrix(places: DataFrame, start, end) -> DataFrame:
    """0/1 per place and calendar date: was the place visited that day."""
    real = places.filter(F.col("labels") >= 1)
    return real.select("ad_id", "labels", "dates_active",
                       F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")).select(
        "ad_id", "labels", "date", F.array_contains("dates_active", F.col("date")).cast("int").alias("active"))


def rank_sample(places: DataFrame, ranks=(1, 2, 3), fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Independent draw of each place with probability ``fraction``, repeatable.

    The draw is a hash of the seed and the place key, so it does not depend on
    partitioning or on reruns.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), "ad_id", "labels"), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return (places.filter(F.col("labels").isin(list(ranks)) & (u < F.lit(fraction)))
            .select("ad_id", "labels", "lat", "lon", "size"))
