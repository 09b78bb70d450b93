"""Night-time home cells of devices.

A device's home is the grid cell where it spends its nights.  The baseline home
is taken over the nights before the event; the nightly home is taken every night
and leans towards the baseline cell when the evidence is thin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.config import DEFAULT, Study
from ebbflow.functions.geo import grid_cell
from ebbflow.functions.timeparts import shift_hours


def label_periods(df: DataFrame, column: str, periods, out: str = "period") -> DataFrame:
    """Tag rows with the name of the inclusive date range holding ``column``; drop the rest."""
    expr = None
    for name, start, end in periods:
        cond = F.col(column).between(F.lit(start), F.lit(end))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(out, expr).filter(F.col(out).isNotNull())


def night_fixes(flagged: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Off-road fixes taken at night, with their night date, grid cell and study period.

    Local time is UTC shifted by a fixed offset.  Hours after midnight belong to the
    previous night (06:59 on 08-02 is night 08-01).
    """
    local = shift_hours(F.col("ts"), study.night_offset_hours)
    h = F.hour(local)
    at_night = (h >= study.night_start_hour) | (h < study.night_end_hour)
    night = F.to_date(local - F.make_dt_interval(F.lit(0), F.lit(study.night_end_hour)))
    out = (flagged.filter(~F.col("highway") & at_night)
           .select("ad_id", "ts", night.alias("night"), grid_cell("lon", "lat").alias("cell_id"), "activity"))
    periods = [("baseline",) + tuple(study.baseline_nights), ("later",) + tuple(study.later_nights)]
    return label_periods(out, "night", periods)


def night_cell_counts(nights: DataFrame, per_night: bool) -> DataFrame:
    """Fixes and summed activity per device and cell (and night when ``per_night``)."""
    keys = ["ad_id", "night", "cell_id"] if per_night else ["ad_id", "cell_id"]
    return nights.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), F.sum("activity").alias("activity"))


def baseline_home(nights: DataFrame) -> DataFrame:
    """Per device, the baseline cell with most night fixes.

    Ties go to the larger activity, then the smaller cell id.  The cell is null
    (the row stays) when the winner has one fix of activity one.  The choice is a
    ``min`` over a struct, so it is combined on the map side.
    """
    counts = night_cell_counts(nights.filter(F.col("period") == "baseline"), per_night=False)
    best = counts.groupBy("ad_id").agg(
        F.min(F.struct((-F.col("count")).alias("nc"), (-F.col("activity")).alias("na"),
                       F.col("cell_id"))).alias("b"))
    cnt, act = -F.col("b.nc"), -F.col("b.na")
    weak = (cnt == 1) & (act == 1)
    return best.select("ad_id", F.when(~weak, F.col("b.cell_id")).alias("cell_id"),
                       cnt.alias("count"), act.alias("activity"))


def nightly_home(nights: DataFrame, baseline: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Per device and night, the cell with most fixes, one extra fix given to the baseline cell.

    A cell whose count is then 1 becomes null.  Ties prefer the baseline cell, then
    the smaller non-null cell id, a null cell last; activity plays no part.
    """
    span = nights.filter(F.col("night").between(F.lit(study.baseline_nights[0]), F.lit(study.later_nights[1])))
    counts = night_cell_counts(span, per_night=True)
    base = baseline.select("ad_id", F.col("cell_id").alias("baseline"))
    joined = counts.join(base, on="ad_id", how="left")
    is_base = F.coalesce(F.col("cell_id") == F.col("baseline"), F.lit(False))
    count = F.col("count") + F.when(is_base, 1).otherwise(0)
    scored = joined.select(
        "ad_id", "night", "baseline", "activity", count.alias("count"),
        F.when(count != 1, F.col("cell_id")).alias("cell"), F.col("cell_id").alias("raw_cell"),
        is_base.alias("is_base"))
    key = F.struct(
        (-F.col("count")).alias("nc"), (~F.col("is_base")).alias("nb"),
        F.col("cell").isNull().alias("null_cell"), F.col("cell"), F.col("raw_cell"),
        F.col("activity"))
    best = scored.groupBy("ad_id", "night").agg(F.min(key).alias("b"), F.first("baseline").alias("baseline"))
    return best.select("ad_id", "night", F.col("b.cell").alias("cell_id"), (-F.col("b.nc")).alias("count"),
                       F.col("b.activity").alias("activity"), "baseline")


def coverage_stats(flagged: DataFrame, nights: DataFrame, homes: DataFrame) -> DataFrame:
    """Rows, devices and activity of study fixes in slices: all, road, off road,
    night and day, and baseline nights of devices with firm or weak homes.

    Fixes are summed up per device first; the slices are sums over the devices.
    """
    def sums(df, **slices):
        """``<slice>_n`` and ``<slice>_a``: rows and activity of each device in the slices."""
        return df.groupBy("ad_id").agg(*(c for name, keep in slices.items() for c in (
            F.count_if(keep).alias(f"{name}_n"), F.coalesce(F.sum(F.when(keep, F.col("activity"))), F.lit(0)).alias(f"{name}_a"))))

    by_day = sums(flagged, all=F.lit(True), road=F.col("highway"))
    by_night = sums(nights, night=F.lit(True), base=F.col("period") == "baseline")
    devices = (by_day.join(by_night, "ad_id", "left").join(homes.select("ad_id", F.lit(True).alias("known"), F.col("cell_id").isNotNull().alias("firm")), "ad_id", "left")
               .na.fill(0))

    def total(name, value):
        n, a = value("n"), value("a")
        return F.struct(F.lit(name).alias("slice"), F.coalesce(F.sum(n), F.lit(0)).alias("rows"), F.count_if(n > 0).alias("devices"),
                        F.coalesce(F.sum(a), F.lit(0)).cast("long").alias("activity")).alias(name)

    slices = {
        "all": lambda k: F.col(f"all_{k}"), "road": lambda k: F.col(f"road_{k}"), "off_road": lambda k: F.col(f"all_{k}") - F.col(f"road_{k}"),
        "night": lambda k: F.col(f"night_{k}"), "day": lambda k: F.col(f"all_{k}") - F.col(f"road_{k}") - F.col(f"night_{k}"),
        "home_firm": lambda k: F.when(F.col("firm"), F.col(f"base_{k}")), "home_weak": lambda k: F.when(F.col("known") & ~F.col("firm"), F.col(f"base_{k}")),
    }
    return devices.agg(*(total(name, value) for name, value in slices.items())).select(F.inline(F.array(*slices)))
