"""Exact quantiles with linear interpolation, computed from value histograms.

Instead of gathering every value of a group into one buffer, the values are
first counted per distinct value (a partial aggregation), and the order
statistics are read off the cumulative counts.  The histogram has one row per
distinct value; for counts such as fixes per device it is bounded by the
largest possible count, whatever the number of devices.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _name(p: float) -> str:
    return "q" + str(p).replace(".", "_")


def exact_quantiles(df: DataFrame, value: str, probs, by=()) -> DataFrame:
    """One row per group of ``by``: ``n`` and one column per probability (``q0_75`` for 0.75).

    The quantile at ``p`` is ``v[lo] + (pos - lo) * (v[hi] - v[lo])`` with
    ``pos = p * (n - 1)`` over the sorted non-null values ``v``.
    """
    by = list(by)
    hist = (df.filter(F.col(value).isNotNull()).groupBy(*by, value)
            .agg(F.count(F.lit(1)).alias("_c")))
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy(*by) if by else Window.partitionBy()
    hist = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(wall))
    aggs = [F.first("_n").alias("n")]
    for p in probs:
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when(F.col("_cum") > lo, F.col(value))).alias(f"_lo{_name(p)}"))
        aggs.append(F.min(F.when(F.col("_cum") > hi, F.col(value))).alias(f"_hi{_name(p)}"))
        aggs.append(F.first(pos - lo).alias(f"_fr{_name(p)}"))
    out = hist.groupBy(*by).agg(*aggs)
    cols = [*by, "n"]
    for p in probs:
        lo, hi, fr = (F.col(f"_lo{_name(p)}").cast("double"), F.col(f"_hi{_name(p)}").cast("double"),
                      F.col(f"_fr{_name(p)}"))
        cols.append((lo + fr * (hi - lo)).alias(_name(p)))
    return out.select(*cols)


def quantile_column(p: float) -> str:
    """Name of the column :func:`exact_quantiles` gives probability ``p``."""
    if not 0.0 <= p <= 1.0 or math.isnan(p):
        raise ValueError(p)
    return _name(p)
