"""Census context of cell groups and destination zones: imputation, profiles and tests.

Group moments are aggregated in Spark (one pass per table); only the per-feature
test tails, a few numbers per feature, are evaluated in Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbflow.config import CENSUS_COLUMNS, FEATURES, MEAN_FILLED
from ebbflow.functions.text import format_mean_std


def cell_tracts(grid: DataFrame) -> DataFrame:
    """``cell_id, geoid_data``: each cell's smallest non-null tract."""
    return (grid.filter(F.col("geoid_data").isNotNull())
            .groupBy("cell_id").agg(F.min("geoid_data").alias("geoid_data")))


def residential_cells(table: DataFrame, grid: DataFrame, min_share: float = 0.2,
                      exclude=()) -> DataFrame:
    """Rows whose cell's largest residential share is above ``min_share``, minus a block list."""
    share = grid.groupBy("cell_id").agg(F.max("pct_res").alias("_share"))
    out = table.join(share, "cell_id").filter(F.col("_share") > F.lit(min_share)).drop("_share")
    if exclude:
        out = out.filter(~F.col("cell_id").isin(list(exclude)))
    return out


def impute(df: DataFrame, mean_columns, zero_columns) -> DataFrame:
    """Fill nulls with the column mean (over ``df``) or with 0.

    Each mean is a scalar subquery; Spark merges the subqueries over the same
    input into one aggregation, and the plan stays lazy.
    """
    out = df
    for c in mean_columns:
        out = out.withColumn(c, F.coalesce(F.col(c), df.select(F.avg(c)).scalar()))
    for c in zero_columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    return out


def cell_attributes(table: DataFrame, grid: DataFrame, census: DataFrame, min_share: float = 0.2,
                    exclude=()) -> DataFrame:
    """Residential resilience cells with their tract's census features, imputed.

    Listed columns are mean-filled, every other feature is zero-filled, and
    ``evacuation`` is 1.0 for evacuation categories A, B and C.
    """
    cells = residential_cells(table.select("cell_id", "label", "auc_2", "depth", "height"),
                              grid, min_share, exclude)
    cols = ["pct_surge"] + list(CENSUS_COLUMNS)
    attrs = census.select("geoid_data", "cat_evacuation", *cols)
    joined = cells.join(cell_tracts(grid), "cell_id", "left").join(attrs, "geoid_data", "left")
    zero = [c for c in cols if c not in MEAN_FILLED]
    filled = impute(joined, list(MEAN_FILLED), zero)
    evac = F.when(F.col("cat_evacuation").isin("A", "B", "C"), 1.0).otherwise(0.0)
    return filled.select("cell_id", "geoid_data", "label", "auc_2", "depth", "height", *cols,
                         evac.alias("evacuation"))


def long_features(df: DataFrame, group: str, features) -> DataFrame:
    """``group, feature, value``: one row per input row and feature."""
    return df.unpivot([group], list(features), "feature", "value")


def group_profile(df: DataFrame, group: str, features) -> DataFrame:
    """Per feature and group: mean, sample deviation, count and ``mean (std)`` text."""
    long = long_features(df, group, features)
    prof = long.groupBy("feature", group).agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.count("value").alias("n"))
    return prof.withColumn("text", format_mean_std("mean", "std"))


def _group_moments(df: DataFrame, group: str, features) -> DataFrame:
    long = long_features(df, group, features).filter(F.col("value").isNotNull())
    return long.groupBy("feature", group).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("ss"))


def _anova_table(df: DataFrame, group: str, features) -> DataFrame:
    g = _group_moments(df, group, features)
    tot = g.groupBy("feature").agg(F.sum("n").alias("n_all"), F.count(F.lit(1)).alias("g"),
                                   (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
                                   F.sum("ss").alias("ssw"))
    between = g.join(tot, "feature").groupBy("feature").agg(
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("grand"), 2)).alias("ssb"))
    return tot.join(between, "feature").select("feature", "g", "n_all", "ssb", "ssw")


def anova(df: DataFrame, group: str, features) -> DataFrame:
    """One-way ANOVA per feature: ``f`` and its upper-tail ``p``, both rounded half-even to 4 places."""
    from ebbflow.operators.distributions import f_sf

    @F.pandas_udf(T.DoubleType())
    def ftail(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(a) else f_sf(float(a), float(b), float(c))
                          for a, b, c in zip(f, d1, d2)], dtype="float64")

    t = _anova_table(df, group, features)
    d1, d2 = F.col("g") - 1, F.col("n_all") - F.col("g")
    f = F.when((F.col("ssw") > 0) & (d1 > 0) & (d2 > 0),
               (F.col("ssb") / d1) / (F.col("ssw") / d2))
    t = t.withColumn("_f", f).withColumn("_p", ftail(F.col("_f"), d1.cast("double"), d2.cast("double")))
    return t.select("feature", F.bround("_f", 4).alias("f"), F.bround("_p", 4).alias("p"))


def tukey_hsd(df: DataFrame, group: str, features, alpha: float = 0.05) -> DataFrame:
    """Tukey honest significant difference per feature and pair of groups ``i < j``."""
    from ebbflow.operators.distributions import srange_ppf, srange_sf

    @F.pandas_udf(T.DoubleType())
    def qcrit(k: pd.Series, nu: pd.Series) -> pd.Series:
        cache = {}
        out = []
        for a, b in zip(k, nu):
            key = (int(a), float(b))
            if key not in cache:
                cache[key] = srange_ppf(1.0 - alpha, key[0], key[1]) if key[1] > 0 and key[0] > 1 else None
            out.append(cache[key])
        return pd.Series(out, dtype="float64")

    @F.pandas_udf(T.DoubleType())
    def qtail(q: pd.Series, k: pd.Series, nu: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(a) or b < 2 or c <= 0 else srange_sf(float(a), int(b), float(c))
                          for a, b, c in zip(q, k, nu)], dtype="float64")

    g = _group_moments(df, group, features)
    t = _anova_table(df, group, features).select(
        "feature", "g", (F.col("n_all") - F.col("g")).alias("dfw"),
        (F.col("ssw") / (F.col("n_all") - F.col("g"))).alias("mse"))
    a, b = g.alias("a"), g.alias("b")
    pairs = (a.join(b, (F.col("a.feature") == F.col("b.feature")) & (F.col(f"a.{group}") < F.col(f"b.{group}")))
             .select(F.col("a.feature").alias("feature"), F.col(f"a.{group}").alias("group1"),
                     F.col(f"b.{group}").alias("group2"), (F.col("b.mean") - F.col("a.mean")).alias("diff"),
                     F.col("a.n").alias("n1"), F.col("b.n").alias("n2")))
    p = pairs.join(t, "feature")
    se = F.sqrt(F.col("mse") / 2 * (1.0 / F.col("n1") + 1.0 / F.col("n2")))
    p = p.withColumn("se", se).withColumn("q", qcrit(F.col("g").cast("double"), F.col("dfw").cast("double")))
    lower = F.col("diff") - F.col("q") * F.col("se")
    upper = F.col("diff") + F.col("q") * F.col("se")
    stat = F.try_divide(F.abs(F.col("diff")), F.col("se"))
    p = p.withColumn("lower", lower).withColumn("upper", upper).withColumn(
        "p", qtail(stat, F.col("g").cast("double"), F.col("dfw").cast("double")))
    return p.select("feature", F.col("group1").cast("int"), F.col("group2").cast("int"), "diff", "lower",
                    "upper", "p", ((F.col("lower") > 0) | (F.col("upper") < 0)).alias("reject"))


def summary_table(profile: DataFrame, tests: DataFrame, group: str = "label", groups=(0, 1, 2, 3)) -> DataFrame:
    """Feature by group table of ``mean (std)`` text, outer-joined to the test statistics."""
    wide = profile.groupBy("feature").pivot(group, list(groups)).agg(F.first("text"))
    for gname in groups:
        wide = wide.withColumnRenamed(str(gname), f"g{gname}")
    return wide.join(tests, "feature", "full").select(
        "feature", *[f"g{x}" for x in groups], "f", "p")


def zscores(df: DataFrame, key: str, features) -> DataFrame:
    """Long ``key, feature, value, z``: population z-score over the non-null values of each column."""
    long = df.unpivot([key], list(features), "feature", "value")
    stats = long.groupBy("feature").agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_s"))
    out = long.join(F.broadcast(stats), "feature")
    z = F.when(F.col("_s") != 0, (F.col("value") - F.col("_m")) / F.col("_s"))
    return out.select(key, "feature", "value", z.alias("z"))


ALL_FEATURES = FEATURES + ("evacuation",)
