"""Frequently visited places of active devices.

The cohort is chosen before any clustering: devices seen in the study area that
span the event and are more active than most.  Each cohort device's fixes are
scaled to kilometres and a day fraction, clustered with DBSCAN one device per
group, and each cluster is summarised as a place with its size, position,
active dates and hour histogram.

After five-minute bucketing a device has at most 288 fixes a day, so a device
group is bounded by the length of the study, however many pings it sent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbflow.config import DEFAULT, Study
from ebbflow.functions.geo import haversine_km
from ebbflow.functions.timeparts import to_local
from ebbflow.operators.dbscan import dbscan
from ebbflow.operators.quantiles import exact_quantiles


def device_summary(fixes: DataFrame) -> DataFrame:
    """Per device: number of fixes, first and last fix time and mean position."""
    return (fixes.filter(F.col("ad_id").isNotNull()).groupBy("ad_id")
            .agg(F.count(F.lit(1)).alias("active"), F.min("ts").alias("first"), F.max("ts").alias("last"),
                 F.avg("lon").alias("lon"), F.avg("lat").alias("lat")))


def cohort_candidates(summary: DataFrame, seen: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Devices seen in ``seen`` whose fixes span the event window."""
    ids = seen.select("ad_id").distinct()
    return (summary.join(ids, "ad_id", "left_semi")
            .filter((F.col("first") <= F.lit(study.cohort_first_by))
                    & (F.col("last") >= F.lit(study.cohort_last_from))))


def active_cohort(candidates: DataFrame, q: float = 0.75) -> DataFrame:
    """Candidates strictly above the exact, interpolated ``q`` quantile of ``active``.

    The threshold is a scalar subquery over the histogram of ``active`` values,
    so no candidate list is gathered anywhere.
    """
    from ebbflow.operators.quantiles import quantile_column
    thr = exact_quantiles(candidates, "active", [q]).select(F.col(quantile_column(q)))
    t = thr.scalar()
    return (candidates.filter(F.col("active") > t)
            .select("ad_id", "active", "first", "last", t.alias("threshold")))


def approx_active_cohort(candidates: DataFrame, q: float = 0.75, accuracy: int = 10_000) -> DataFrame:
    """Candidates above an estimated quantile (rank error at most ``1/accuracy`` of the count)."""
    t = candidates.agg(F.percentile_approx("active", q, accuracy).cast("double")).scalar()
    return candidates.filter(F.col("active") > t).select("ad_id", "active", t.alias("threshold"))


def scaled_fixes(fixes: DataFrame, cohort: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Cohort fixes with local time, kilometre-scaled position and a day-fraction time.

    Per device, longitude is scaled to 0..width km and latitude to 0..height km,
    with width and height the great-circle lengths of the mid-lines of the
    device's box; the 5-minute slot is scaled to 0..1.  ``min_samples`` is 3 for
    a device with fewer than 288 fixes, else its distinct local dates plus one.
    """
    pts = (fixes.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
           .join(cohort.select("ad_id"), "ad_id", "left_semi"))
    local = to_local("ts", study.local_zone)
    pts = pts.select("ad_id", "ts", F.to_date(local).alias("date"), F.hour(local).alias("hour"),
                     (F.hour(local) * 12 + F.minute(local) / F.lit(5.0)).alias("t"), "lon", "lat")
    w = Window.partitionBy("ad_id")
    for c in ("lon", "lat", "t"):
        pts = pts.withColumn(f"_{c}0", F.min(c).over(w)).withColumn(f"_{c}1", F.max(c).over(w))
    pts = (pts.withColumn("_n", F.count(F.lit(1)).over(w))
           .withColumn("_days", F.size(F.collect_set("date").over(w))))
    midlat = (F.col("_lat0") + F.col("_lat1")) / 2
    midlon = (F.col("_lon0") + F.col("_lon1")) / 2
    r = study.earth_radius_km
    width = haversine_km(F.col("_lon0"), midlat, F.col("_lon1"), midlat, r)
    height = haversine_km(midlon, F.col("_lat0"), midlon, F.col("_lat1"), r)
    ok = (width > 0) & (height > 0)
    sx = F.when(ok, (F.col("lon") - F.col("_lon0")) / (F.col("_lon1") - F.col("_lon0")) * width)
    sy = F.when(ok, (F.col("lat") - F.col("_lat0")) / (F.col("_lat1") - F.col("_lat0")) * height)
    st = F.when(F.col("_t1") > F.col("_t0"), (F.col("t") - F.col("_t0")) / (F.col("_t1") - F.col("_t0"))) \
        .otherwise(F.lit(0.0))
    ms = F.when(F.col("_n") < study.dbscan_fix_cutoff, F.lit(study.dbscan_small_min_samples)) \
        .otherwise(F.col("_days") + 1)
    return pts.select("ad_id", "ts", "date", "hour", "t", "lon", "lat", sx.alias("sx"), sy.alias("sy"),
                      st.alias("st"), ms.cast("int").alias("min_samples"))


_LABELLED = T.StructType([T.StructField("ad_id", T.StringType()), T.StructField("ts", T.TimestampType()),
                          T.StructField("cluster", T.IntegerType()), T.StructField("lon", T.DoubleType()),
                          T.StructField("lat", T.DoubleType()), T.StructField("date", T.IntegerType()),
                          T.StructField("hour", T.IntegerType())])


def cluster_devices(scaled: DataFrame, eps: float = 0.25) -> DataFrame:
    """DBSCAN of each device's ``(sx, sy, st)`` points, one device per group; noise is -1.

    Returns ``ad_id, ts, cluster`` and the position, local date and hour of the
    fix, which the place summaries need, so they are not joined back later.
    Points are visited in time order.  Dates pass through Python as day numbers, since pandas
    would make an object of each.
    """
    pts = scaled.filter(F.col("sx").isNotNull() & F.col("sy").isNotNull()) \
        .select("ad_id", "ts", "sx", "sy", "st", "min_samples", "lon", "lat", F.unix_date("date").alias("date"), "hour")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable")
        x = pdf[["sx", "sy", "st"]].to_numpy(dtype=float)
        labels = dbscan(x, eps, int(pdf["min_samples"].iloc[0]))
        return pd.DataFrame({"ad_id": pdf["ad_id"].to_numpy(), "ts": pdf["ts"].to_numpy(),
                             "cluster": labels.astype(np.int32), "lon": pdf["lon"].to_numpy(),
                             "lat": pdf["lat"].to_numpy(), "date": pdf["date"].to_numpy(),
                             "hour": pdf["hour"].to_numpy().astype(np.int32)})

    return pts.groupBy("ad_id").applyInPandas(run, _LABELLED).withColumn("date", F.date_from_unix_date("date"))


def _hour_bins(hours_counts):
    """24 counts of hours binned over the cluster's own hour range (``lo == hi``: bin 12)."""
    lo = F.array_min(F.transform(hours_counts, lambda s: s["hour"]))
    hi = F.array_max(F.transform(hours_counts, lambda s: s["hour"]))

    def bin_of(h):
        raw = F.floor((h - lo).cast("double") / (hi - lo).cast("double") * 24)
        return F.when(hi == lo, F.lit(12)).otherwise(F.least(raw, F.lit(23)))

    return F.transform(F.sequence(F.lit(0), F.lit(23)), lambda b: F.aggregate(
        F.filter(hours_counts, lambda s: bin_of(s["hour"]) == b), F.lit(0).cast("long"),
        lambda acc, s: acc + s["n"]))


def number_clusters(labelled: DataFrame) -> DataFrame:
    """``ad_id, cluster, labels``: clusters numbered 1..n per device by size, ties to the earliest."""
    c = labelled.filter(F.col("cluster") >= 0).groupBy("ad_id", "cluster").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"))
    w = Window.partitionBy("ad_id").orderBy(F.desc("_n"), "_first")
    return c.select("ad_id", "cluster", F.row_number().over(w).cast("int").alias("labels"))


def summarize_places(labelled: DataFrame, scaled: DataFrame) -> DataFrame:
    """One row per non-noise cluster, numbered 1..n per device by size (ties: earliest first).

    ``labelled`` is the output of :func:`cluster_devices`; ``scaled`` is only used
    to find devices whose box has zero width or height, which get one row with
    ``labels`` 0 and nulls.  A device with only noise gets none.
    """
    pts = labelled.filter(F.col("cluster") >= 0)
    per_hour = pts.groupBy("ad_id", "cluster", "hour").agg(F.count(F.lit(1)).alias("n"))
    hours = per_hour.groupBy("ad_id", "cluster").agg(
        F.collect_list(F.struct("hour", "n")).alias("_hc"))
    clusters = pts.groupBy("ad_id", "cluster").agg(
        F.count(F.lit(1)).alias("size"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
        F.array_sort(F.collect_set("date")).alias("dates_active"))
    places = (clusters.join(hours, ["ad_id", "cluster"]).join(number_clusters(labelled), ["ad_id", "cluster"])
              .select("ad_id", "labels", "lat", "lon", F.col("size").cast("int"), "dates_active",
                      _hour_bins(F.col("_hc")).alias("hours_active")))
    flat = (scaled.filter(F.col("sx").isNull() | F.col("sy").isNull()).select("ad_id").distinct()
            .select("ad_id", F.lit(0).alias("labels"), F.lit(None).cast("double").alias("lat"),
                    F.lit(None).cast("double").alias("lon"), F.lit(None).cast("int").alias("size"),
                    F.lit(None).cast("array<date>").alias("dates_active"),
                    F.lit(None).cast("array<bigint>").alias("hours_active")))
    return places.unionByName(flat)


def clock_shares(labelled: DataFrame) -> DataFrame:
    """``ad_id, labels, night, workday, evening``: shares of each place's fixes by local time.

    Night is 20:00 to 06:59, workday Monday to Friday from 07:00 to 19:59, evening
    17:00 to 21:59 on any day.
    """
    pts = labelled.filter(F.col("cluster") >= 0)
    h = F.col("hour")
    shares = pts.groupBy("ad_id", "cluster").agg(
        F.avg(((h >= 20) | (h < 7)).cast("double")).alias("night"),
        F.avg(((F.weekday("date") < 5) & h.between(7, 19)).cast("double")).alias("workday"),
        F.avg(h.between(17, 21).cast("double")).alias("evening"))
    return shares.join(number_clusters(labelled), ["ad_id", "cluster"]).drop("cluster")
