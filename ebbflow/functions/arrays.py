"""Array column functions for hour histograms and curves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def max_normalize(arr) -> Column:
    """Each element divided by the largest element; null elements when the largest is 0."""
    arr = _c(arr)
    top = F.array_max(arr).cast("double")
    return F.transform(arr, lambda x: F.try_divide(x.cast("double"), F.when(top != 0, top)))


def ewma(arr, span: float = 3.0) -> Column:
    """Recursive exponentially weighted mean: ``s[0] = x[0]``, ``s[i] = a*x[i] + (1-a)*s[i-1]``."""
    arr = _c(arr)
    a = 2.0 / (span + 1.0)
    first = F.array(arr.getItem(0).cast("double"))
    rest = F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))
    return F.when(F.size(arr) == 0, F.array().cast("array<double>")).otherwise(
        F.aggregate(rest, first, lambda acc, x: F.concat(
            acc, F.array(F.lit(a) * x + F.lit(1.0 - a) * F.element_at(acc, -1)))))


def values_by_order(struct_list, value_field: str) -> Column:
    """Values of a list of structs after sorting it by the structs' leading fields."""
    return F.transform(F.array_sort(_c(struct_list)), lambda s: s[value_field])
