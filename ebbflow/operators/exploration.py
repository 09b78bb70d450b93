"""Exploration views of the pings: local time parts, density grids and cell presence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.functions.geo import grid_cell
from ebbflow.functions.timeparts import round_time, slot, to_local, weekday0
from ebbflow.operators.fixes import drop_anonymous


def time_parts(pings: DataFrame, zone: str) -> DataFrame:
    """Local clock time in ``zone`` with its date parts, the 5-minute slot and rounded times."""
    local = to_local("timestamp", zone)
    return pings.select(
        "ad_id", "timestamp", local.alias("local"), F.to_date(local).alias("date"),
        F.dayofmonth(local).alias("day"), F.hour(local).alias("hour"), F.minute(local).alias("minute"),
        weekday0(local).alias("weekday"), slot(local).alias("slot"),
        round_time("timestamp", "hour").alias("hour_rounded"),
        round_time("timestamp", "minute").alias("minute_rounded"))


def _bin(v, lo, hi, n: int):
    """Bin of ``v`` among ``n`` equal bins over [lo, hi]; the maximum goes to the last bin."""
    width = hi - lo
    raw = F.floor(F.try_divide(v - lo, width) * F.lit(n))
    return F.when(width == 0, F.lit(0)).otherwise(F.least(raw, F.lit(n - 1))).cast("int")


def slice_histogram(points: DataFrame, slices: list[str], x: str, y: str, bins=(200, 120),
                    count_name: str = "count") -> DataFrame:
    """2-D histogram of each slice over that slice's own extent; only non-empty bins.

    The extents are one row per slice, a small table joined back by broadcast,
    so the points are binned where they lie and counted with a partial
    aggregation.
    """
    pts = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    ext = pts.groupBy(*slices).agg(F.min(x).alias("_x0"), F.max(x).alias("_x1"),
                                   F.min(y).alias("_y0"), F.max(y).alias("_y1"))
    binned = pts.join(F.broadcast(ext), slices).select(
        *slices, _bin(F.col(x), F.col("_x0"), F.col("_x1"), bins[0]).alias("bin_x"),
        _bin(F.col(y), F.col("_y0"), F.col("_y1"), bins[1]).alias("bin_y"))
    return binned.groupBy(*slices, "bin_x", "bin_y").agg(F.count(F.lit(1)).alias(count_name))


def ping_density(pings: DataFrame, bins=(200, 120)) -> DataFrame:
    """Pings per bin of each (UTC day of month, hour) slice."""
    keyed = pings.select(F.dayofmonth("timestamp").alias("day"), F.hour("timestamp").alias("hour"),
                         "longitude", "latitude")
    return slice_histogram(keyed, ["day", "hour"], "longitude", "latitude", bins, "pings")


def user_density(pings: DataFrame, bins=(200, 120)) -> DataFrame:
    """Distinct (device, position, hour, day) tuples per bin, so a device counts once per position."""
    keyed = (pings.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .select("ad_id", "latitude", "longitude", F.hour("timestamp").alias("hour"),
                     F.dayofmonth("timestamp").alias("day")).distinct())
    return slice_histogram(keyed, ["day", "hour"], "longitude", "latitude", bins, "users")


def cell_presence(fixes: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct devices and exact fixes per grid cell and UTC date.

    Devices are counted with mergeable HLL sketches (``lg_k`` 12: about 1.6%
    relative standard error, exact coupon lists for small counts), so the count
    needs no shuffle of device ids.
    """
    valid = drop_anonymous(fixes.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()))
    keyed = valid.select(grid_cell("lon", "lat").alias("cell_id"), "date", "ad_id")
    return keyed.groupBy("cell_id", "date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ad_id", lg_k)).alias("devices"),
        F.count(F.lit(1)).alias("fixes"))
