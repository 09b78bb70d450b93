"""Pivot a long table to one column per label and back, for import and export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_wide(df: DataFrame, keys: list[str], column: str, value: str, labels: list[str]) -> DataFrame:
    """One row per ``keys`` with one ``value`` column per label of ``column`` (given, not discovered)."""
    return (df.withColumn("_label", F.col(column).cast("string"))
            .groupBy(*keys).pivot("_label", labels).agg(F.first(value)))


def to_long(df: DataFrame, keys: list[str], labels: list[str], column: str, value: str) -> DataFrame:
    """Inverse of :func:`to_wide`: one row per key and label."""
    return df.unpivot(keys, labels, column, value)
