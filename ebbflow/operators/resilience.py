"""Resident counts per neighbourhood cell and the resilience measures of their curves.

Every cell's series is short and of fixed length (one value per study night),
so per-cell curves are held as arrays and measured with array functions, which
needs no sort of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbflow.config import DEFAULT, Study
from ebbflow.functions.geo import split_cell_id


def _days(start, end) -> int:
    return (end - start).days + 1


def resident_panel(baseline: DataFrame, nightly: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Residents per cell and night over the series, zero-filled.

    Cells are every non-null home cell of either table.  ``baseline`` is the number
    of devices whose baseline home is the cell; ``avg`` the mean residents over the
    pre-event days, zero days included.
    """
    s0, s1 = study.series
    b0, b1 = study.resident_baseline
    daily = (nightly.filter(F.col("cell_id").isNotNull() & F.col("night").between(F.lit(s0), F.lit(s1)))
             .groupBy("cell_id", F.col("night").alias("date")).agg(F.count(F.lit(1)).alias("residents")))
    base = (baseline.filter(F.col("cell_id").isNotNull())
            .groupBy("cell_id").agg(F.count(F.lit(1)).alias("baseline")))
    pre = (nightly.filter(F.col("cell_id").isNotNull() & F.col("night").between(F.lit(b0), F.lit(b1)))
           .groupBy("cell_id").agg((F.count(F.lit(1)) / F.lit(float(_days(b0, b1)))).alias("avg")))
    cells = (baseline.select("cell_id").unionByName(nightly.select("cell_id"))
             .filter(F.col("cell_id").isNotNull()).distinct())
    cells = (cells.join(base, "cell_id", "left").join(pre, "cell_id", "left")
             .select("cell_id", F.coalesce("baseline", F.lit(0)).cast("long").alias("baseline"),
                     F.coalesce("avg", F.lit(0.0)).alias("avg")))
    grid = cells.withColumn("date", F.explode(F.sequence(F.lit(s0), F.lit(s1))))
    panel = grid.join(daily, ["cell_id", "date"], "left")
    return panel.select("cell_id", "date", F.coalesce("residents", F.lit(0)).cast("long").alias("residents"),
                        "baseline", "avg")


def eligible_cells(panel: DataFrame, land_use: DataFrame, min_avg: float) -> DataFrame:
    """Cells with a known residential share and a pre-event average above ``min_avg``."""
    share = (land_use.filter(F.col("pct_res").isNotNull())
             .groupBy("cell_id").agg(F.max("pct_res").alias("pct_res")))
    avgs = panel.filter(F.col("avg") > F.lit(float(min_avg))).select("cell_id", "avg").distinct()
    return avgs.join(share, "cell_id", "inner").select("cell_id", "avg", "pct_res")


def change_trend(panel: DataFrame, eligible: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Relative change of residents and its centred moving mean, per eligible cell and date.

    The trend exists only where the full window of ``2*half+1`` days lies in the
    series; other dates are dropped.
    """
    half = study.trend_half_width
    s0, s1 = study.series
    rel = (panel.join(eligible.select("cell_id"), "cell_id", "left_semi")
           .select("cell_id", "date", F.try_divide(F.col("residents") - F.col("avg"), F.col("avg")).alias("change")))
    w = Window.partitionBy("cell_id").orderBy("date").rowsBetween(-half, half)
    out = rel.withColumn("trend", F.avg("change").over(w))
    first = F.date_add(F.lit(s0), half)
    last = F.date_sub(F.lit(s1), half)
    return out.filter(F.col("date").between(first, last)).select("cell_id", "date", "change", "trend")


def regional_curve(trend: DataFrame) -> DataFrame:
    """Per date: unweighted mean of the cell trends, 3 population deviations, and cells."""
    return trend.groupBy("date").agg(
        F.avg("trend").alias("mean"), (F.stddev_pop("trend") * 3).alias("band"),
        F.count(F.lit(1)).alias("cells"))


def adjusted_curves(trend: DataFrame, regional: DataFrame) -> DataFrame:
    """Long form ``cell_id, date, value``: each cell's trend minus the regional mean.

    The regional table has one row per date of the series, a bounded size, so it
    is broadcast.
    """
    reg = F.broadcast(regional.select("date", F.col("mean").alias("_m")))
    return trend.join(reg, "date").select("cell_id", "date", (F.col("trend") - F.col("_m")).alias("value"))


def curve_arrays(long: DataFrame, value: str = "value") -> DataFrame:
    """``cell_id, dates, curve``: a cell's values as arrays in date order."""
    pairs = long.groupBy("cell_id").agg(F.array_sort(F.collect_list(F.struct("date", value))).alias("_p"))
    return pairs.select("cell_id", F.transform("_p", lambda s: s["date"]).alias("dates"),
                        F.transform("_p", lambda s: s[value]).alias("curve"))


def curve_measures(curves: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Areas and impact extremes of each curve.

    ``auc`` is half the sum of ``abs(i*y[i+1] - (i+1)*y[i])`` with ``y[n] = 0``: the
    shoelace sum against the day index taken term by term in absolute value, so
    it is not a true area and weights late days more.  ``auc_2`` is the signed
    trapezoid area.  ``depth`` and ``height`` are the minimum and maximum within
    the impact window.
    """
    y = F.col("curve")
    n = F.size(y)
    idx = F.sequence(F.lit(0), n - 1)

    def at(i):
        return F.coalesce(F.try_element_at(y, i + 1), F.lit(0.0))

    auc = F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + F.abs(i * at(i + 1) - (i + 1) * at(i))) / 2
    auc2 = F.aggregate(F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))), F.lit(0.0),
                       lambda acc, i: acc + F.when(i <= n - 2, (at(i) + at(i + 1)) / 2).otherwise(0.0))
    i0, i1 = study.impact_window
    inside = F.filter(F.arrays_zip("dates", "curve"),
                      lambda s: s["dates"].between(F.lit(i0), F.lit(i1)))
    vals = F.transform(inside, lambda s: s["curve"])
    x, yy = split_cell_id("cell_id")
    return curves.select("cell_id", "curve", auc.alias("auc"), auc2.alias("auc_2"),
                         F.array_min(vals).alias("depth"), F.array_max(vals).alias("height"),
                         x.alias("x"), yy.alias("y"))


def group_curves(long: DataFrame, labels: DataFrame) -> DataFrame:
    """Per group and date: mean, population deviation and number of member cells."""
    return (long.join(labels, "cell_id").groupBy("label", "date")
            .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
                 F.count(F.lit(1)).alias("cells")))


def impact_by_group(table: DataFrame) -> DataFrame:
    """Mean height, depth and signed area per group, and the number of cells."""
    return table.groupBy("label").agg(
        F.avg("height").alias("height"), F.avg("depth").alias("depth"),
        F.avg("auc_2").alias("auc_2"), F.count(F.lit(1)).alias("cells"))


def most_depopulated(measures: DataFrame, eligible: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cells with the smallest signed area, ties to the smaller cell id."""
    top = measures.select("cell_id", "auc_2", "depth").orderBy("auc_2", "cell_id").limit(k)
    w = Window.orderBy("auc_2", "cell_id")
    ranked = top.withColumn("rank", F.row_number().over(w))
    return ranked.join(eligible.select("cell_id", "avg"), "cell_id", "left").select(
        "cell_id", "rank", "auc_2", "depth", "avg")


def recovery_times(trend: DataFrame, study: Study = DEFAULT, tolerance: float = 0.1) -> DataFrame:
    """Days each cell needed to get back near its pre-event level after its low point.

    The low point is the smallest trend value in the impact window (ties to the
    earlier date); the cell has recovered on the first later date whose trend is
    at least ``-tolerance`` (within that share of its pre-event average).
    ``days_to_recover`` counts from the start of the impact window and is null
    for a cell that has not recovered by the end of the series.  A cell that never
    fell below ``-tolerance`` has nothing to recover from: 0 days and no date.
    """
    i0, i1 = study.impact_window
    inside = trend.filter(F.col("date").between(F.lit(i0), F.lit(i1)))
    low = inside.groupBy("cell_id").agg(F.min(F.struct("trend", "date")).alias("_low"))
    low = low.select("cell_id", F.col("_low.trend").alias("depth"), F.col("_low.date").alias("depth_date"))
    later = trend.join(low, "cell_id").filter(
        (F.col("depth") < F.lit(-tolerance)) & (F.col("date") > F.col("depth_date"))
        & (F.col("trend") >= F.lit(-tolerance)))
    first = later.groupBy("cell_id").agg(F.min("date").alias("recovery_date"))
    out = low.join(first, "cell_id", "left")
    return out.select("cell_id", "depth", "depth_date", "recovery_date",
                      F.when(F.col("depth") >= F.lit(-tolerance), 0)
                      .otherwise(F.datediff("recovery_date", F.lit(i0))).alias("days_to_recover"))


def name_groups(labels: DataFrame, measures: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``cell_id, name, group_auc_2``: groups named in the order of their cells' mean ``auc_2``, largest first.

    Ties go to the group with the first cell id, so the groups' numbers play no part.
    Groups beyond the list of names are called after their place.
    """
    cells = labels.join(measures.select("cell_id", "auc_2"), "cell_id")
    groups = cells.groupBy("label").agg(F.avg("auc_2").alias("group_auc_2"), F.min("cell_id").alias("first"))
    place = F.row_number().over(Window.orderBy(F.desc(F.round("group_auc_2", 12)), "first"))  # one row for each group
    name = F.coalesce(F.get(F.array(*map(F.lit, names)), place - 1), F.concat(F.lit("Group "), place.cast("string")))
    return cells.join(groups.select("label", "group_auc_2", name.alias("name")), "label").select("cell_id", "name", "group_auc_2")
