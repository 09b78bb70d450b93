"""Descriptive statistics, box-plot numbers, standardization, fits and densities."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.operators.quantiles import exact_quantiles


def describe(df: DataFrame, value: str, by=()) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max (per group)."""
    by = list(by)
    base = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).cast("double").alias("min"), F.max(value).cast("double").alias("max"))
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by).select(
        *by, F.col("q0_25").alias("q25"), F.col("q0_5").alias("q50"), F.col("q0_75").alias("q75"))
    if by:
        out = base.join(q, by)
    else:
        out = base.select("*", *[q.select(c).scalar().alias(c) for c in ("q25", "q50", "q75")])
    return out.select(*by, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def box_stats(df: DataFrame, value: str, by) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group."""
    by = list(by)
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by).select(
        *by, "n", F.col("q0_25").alias("q1"), F.col("q0_5").alias("median"), F.col("q0_75").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    vals = df.filter(F.col(value).isNotNull()).join(q, by)
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    whisk = vals.groupBy(*by).agg(
        F.min(F.when(F.col(value) >= lo_fence, F.col(value))).alias("low"),
        F.max(F.when(F.col(value) <= hi_fence, F.col(value))).alias("high"))
    flagged = vals.join(whisk, by).groupBy(*by).agg(
        F.count(F.when((F.col(value) < F.col("low")) | (F.col(value) > F.col("high")), 1)).alias("outliers"))
    return (q.join(whisk, by).join(flagged, by)
            .select(*by, F.col("n").cast("long"), "q1", "median", "q3", F.col("low").cast("double"),
                    F.col("high").cast("double"), "outliers"))


def standardize(df: DataFrame, columns, suffix: str = "") -> DataFrame:
    """z-scores with the population deviation; null where the deviation is 0."""
    out = df
    for c in columns:
        m = df.select(F.avg(c)).scalar()
        s = df.select(F.stddev_pop(c)).scalar()
        out = out.withColumn(c + suffix, F.when(s != 0, (F.col(c) - m) / s))
    return out


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, Pearson r, and the least-squares line ``y = intercept + slope * x``."""
    varx = F.var_pop(x)
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.when(varx > 0, F.corr(x, y)).alias("r"),
                  F.when(varx > 0, F.regr_slope(y, x)).alias("slope"),
                  F.when(varx > 0, F.regr_intercept(y, x)).alias("intercept"))


def kernel_density(df: DataFrame, value: str, points: int = 100, by: str | None = None) -> DataFrame:
    """Gaussian density on an even grid from ``min - 3h`` to ``max + 3h``, Scott's bandwidth.

    ``h = s * n^(-1/5)`` with ``s`` the sample deviation.  With ``by``, every group gets
    a curve from its own values only.  Fewer than two different values give no rows.
    Every value adds its kernel at all grid points, and the grid sums are a partial
    aggregation.
    """
    group = F.lit(0) if by is None else F.col(by)
    vals = df.filter(F.col(value).isNotNull()).select(group.alias("_by"), F.col(value).cast("double").alias("v"))
    h = F.stddev_samp("v") * F.pow(F.count(F.lit(1)).cast("double"), F.lit(-0.2))
    stats = (vals.groupBy("_by").agg(F.count(F.lit(1)).alias("n"), h.alias("h"), F.min("v").alias("lo"), F.max("v").alias("hi"))
             .filter("hi > lo").select("_by", "n", "h", (F.col("lo") - 3 * F.col("h")).alias("lo"),
                                       ((F.col("hi") - F.col("lo") + 6 * F.col("h")) / (points - 1)).alias("step")))
    grid = vals.join(stats, "_by").withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    g = F.col("lo") + F.col("i") * F.col("step")
    k = F.exp(-F.pow((g - F.col("v")) / F.col("h"), 2) / 2) / (F.col("h") * math.sqrt(2 * math.pi))
    out = grid.groupBy("_by", "i").agg(F.first(g).alias("g"), (F.sum(k) / F.first("n")).alias("density"))
    return out.select(*([] if by is None else [F.col("_by").alias(by)]), "i", "g", "density")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, largest first."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), column))


def complete_cases(df: DataFrame, columns, sentinel=0) -> DataFrame:
    """Turn ``sentinel`` into null in ``columns``, then drop rows with any null among them."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(F.col(c) != F.lit(sentinel), F.col(c)))
    return out.dropna(subset=list(columns))
