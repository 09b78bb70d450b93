"""Where metro residents were in each event period, and where they went.

A device's daily place is snapped to an adaptive grid (fine in the metro area,
coarser further out).  Within each period the device holds a cell and only
moves when both coordinates change, which ignores jitter along one axis.  The
periods' held cells give an origin (before the event) and a destination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.config import DEFAULT, Study
from ebbflow.functions.geo import adaptive_cell, classify_zone, in_box, round_even
from ebbflow.operators.homes import label_periods

PERIOD_NAMES = ("pre", "h1", "h2", "post")


def resident_homes(homes: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """``ad_id, x_home, y_home``: home place rounded to 2 decimals, kept inside the metro box."""
    h = homes.select("ad_id", round_even("lon", 2).alias("x_home"), round_even("lat", 2).alias("y_home"))
    return h.filter(in_box("x_home", "y_home", study.metro_box))


def _walk(days: Column) -> Column:
    """Held cell after walking date-sorted ``(date, x, y)`` structs: move only when both axes differ."""
    start = F.struct(F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))

    def step(acc, e):
        move = acc["x"].isNull() | ((e["x"] != acc["x"]) & (e["y"] != acc["y"]))
        return F.when(move, F.struct(e["x"].alias("x"), e["y"].alias("y"))).otherwise(acc)

    return F.aggregate(F.array_sort(days), start, step)


def period_places(daily: DataFrame, homes: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """``ad_id, period, x, y``: each resident's held cell at the end of each period (null if none)."""
    residents = resident_homes(homes, study).select("ad_id")
    x, y = adaptive_cell("lon", "lat", study.metro_box, study.region_box)
    days = (daily.join(residents, "ad_id", "left_semi")
            .filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
            .select("ad_id", "date", x.alias("x"), y.alias("y")))
    days = label_periods(days, "date", study.periods)
    held = (days.groupBy("ad_id", "period").agg(F.collect_list(F.struct("date", "x", "y")).alias("_d"))
            .select("ad_id", "period", _walk(F.col("_d")).alias("h")))
    devices = daily.select("ad_id").distinct().join(residents, "ad_id", "left_semi")
    grid = devices.withColumn("period", F.explode(F.array(*[F.lit(p[0]) for p in study.periods])))
    return grid.join(held, ["ad_id", "period"], "left").select(
        "ad_id", "period", F.col("h.x").alias("x"), F.col("h.y").alias("y"))


def trajectories(periods: DataFrame, homes: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """One row per resident whose pre-event cell is its home: the four periods' cells and home."""
    names = [p[0] for p in study.periods]
    wide = periods.groupBy("ad_id").agg(*[
        F.first(F.when(F.col("period") == n, F.struct("x", "y")), ignorenulls=True).alias(n) for n in names])
    cols = []
    for n in names:
        cols += [F.col(f"{n}.x").alias(f"{n}_x"), F.col(f"{n}.y").alias(f"{n}_y")]
    t = wide.select("ad_id", *cols).join(resident_homes(homes, study), "ad_id")
    first = names[0]
    return t.filter((F.col(f"{first}_x") == F.col("x_home")) & (F.col(f"{first}_y") == F.col("y_home")))


def _pair(p):
    return F.col(f"{p}_x"), F.col(f"{p}_y")


def origin_destination(traj: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Origin, destination and zones of each resident.

    A missing h2 is filled from post, then a missing h1 from h2.  The origin is
    the pre-event cell; the destination is the first later cell not equal to it:
    a missing one gives no destination, one differing on both axes is taken, one
    differing on one axis only counts as staying.  No differing cell: staying.
    """
    pre, h1, h2, post = (p[0] for p in study.periods)
    h2x = F.when(F.col(f"{h2}_x").isNull(), F.col(f"{post}_x")).otherwise(F.col(f"{h2}_x"))
    h2y = F.when(F.col(f"{h2}_x").isNull(), F.col(f"{post}_y")).otherwise(F.col(f"{h2}_y"))
    h1x = F.when(F.col(f"{h1}_x").isNull(), h2x).otherwise(F.col(f"{h1}_x"))
    h1y = F.when(F.col(f"{h1}_x").isNull(), h2y).otherwise(F.col(f"{h1}_y"))
    ox, oy = _pair(pre)
    later = [(h1x, h1y), (h2x, h2y), _pair(post)]

    def same(p):
        return F.coalesce((p[0] == ox) & (p[1] == oy), F.lit(False))

    def dest_of(p):
        missing = p[0].isNull() | p[1].isNull()
        both = (p[0] != ox) & (p[1] != oy)
        dx = F.when(missing, F.lit(None)).when(both, p[0]).otherwise(ox)
        dy = F.when(missing, F.lit(None)).when(both, p[1]).otherwise(oy)
        return dx, dy

    dx, dy = ox, oy
    for p in reversed(later):
        px, py = dest_of(p)
        dx = F.when(~same(p), px).otherwise(dx)
        dy = F.when(~same(p), py).otherwise(dy)
    out = traj.select("ad_id", ox.alias("x_o"), oy.alias("y_o"), dx.cast("double").alias("x_d"),
                      dy.cast("double").alias("y_d"), "x_home", "y_home")
    def zone(x, y):
        return classify_zone(x, y, "x_home", "y_home", metro=study.metro_box, region=study.region_box)

    return out.withColumn("loc_o", zone("x_o", "y_o")).withColumn("loc_d", zone("x_d", "y_d"))


def status_patterns(traj: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Devices per sequence of -1 (no place), 0 (home longitude) and 1 (away) over the periods."""
    def status(n):
        x = F.col(f"{n}_x")
        return F.when(x.isNull(), F.lit(-1)).when(x == F.col("x_home"), F.lit(0)).otherwise(F.lit(1))
    pattern = F.concat_ws(",", *[status(p[0]).cast("string") for p in study.periods])
    return traj.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("devices"))


def zone_patterns(traj: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Devices per sequence of zones over the periods, for devices located in every period.

    A coordinate equal to 0 counts as missing.
    """
    names = [p[0] for p in study.periods]
    located = F.lit(True)
    for n in names:
        x, y = F.nullif(F.col(f"{n}_x"), F.lit(0.0)), F.nullif(F.col(f"{n}_y"), F.lit(0.0))
        located = located & x.isNotNull() & y.isNotNull()
    zones = [classify_zone(f"{n}_x", f"{n}_y", "x_home", "y_home", metro=study.metro_box,
                           region=study.region_box).cast("string") for n in names]
    return (traj.filter(located).groupBy(F.concat_ws(",", *zones).alias("pattern"))
            .agg(F.count(F.lit(1)).alias("devices")))


def daily_zones(residents: DataFrame, daily: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """``date, zone, devices, share``: where the residents were on each day of the tracking calendar.

    ``residents`` has ``ad_id, x_home, y_home``, ``daily`` a position or nulls for each
    device and date.  Zones are -1 unseen, 0 home cell, 1 metro box, 2 region box and 3
    farther away; a zone without devices has 0.  Days are independent of each other.
    """
    x, y = adaptive_cell("lon", "lat", study.metro_box, study.region_box)
    seen = (residents.select("ad_id", "x_home", "y_home").join(daily.select("ad_id", "date", x.alias("x"), y.alias("y")), "ad_id")
            .select("date", classify_zone("x", "y", "x_home", "y_home", metro=study.metro_box, region=study.region_box).alias("zone"))
            .groupBy("date", "zone").agg(F.count(F.lit(1)).alias("seen")))
    days = (residents.agg(F.count(F.lit(1)).alias("all"))
            .select("all", F.explode(F.sequence(*map(F.lit, study.tracking))).alias("date"))
            .select("all", "date", F.explode(F.array(*map(F.lit, (-1, 0, 1, 2, 3)))).alias("zone")))
    # a resident without any daily position is unseen on every day
    located = seen.groupBy("date").agg(F.sum("seen").alias("located"))
    rest = F.when(F.col("zone") == -1, F.col("all") - F.coalesce("located", F.lit(0))).otherwise(0)
    devices = F.coalesce("seen", F.lit(0)) + rest
    return (days.join(seen, ["date", "zone"], "left").join(located, "date", "left")
            .select("date", "zone", devices.alias("devices"), F.try_divide(devices.cast("double"), F.col("all")).alias("share")))
