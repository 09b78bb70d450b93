"""Checks of the raw feed per ingestion day, and the quarantine of bad rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.config import DEFAULT, Study
from ebbflow.operators.fixes import is_anonymous
from ebbflow.sources.tables import PING_SCHEMA

CHECKS = ("null_id", "bad_device", "null_time", "bad_position")


def check_columns(study: Study = DEFAULT) -> dict[str, Column]:
    """Boolean defect tests of one ping row."""
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_position = (lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0))
                    | ~lat.between(-90, 90) | ~lon.between(-180, 180))
    return {
        "null_id": F.col("id").isNull(),
        "bad_device": is_anonymous("ad_id", study),
        "null_time": F.col("timestamp").isNull(),
        "bad_position": F.coalesce(bad_position, F.lit(True)),
    }


def late_flag(days: int = 2, strict: bool = False) -> Column:
    """Ping received ``days`` or more (``strict``: more than ``days``) after the UTC date it was taken."""
    lag = F.datediff(F.col("ingest_date"), F.to_date("timestamp"))
    late = lag > days if strict else lag >= days
    return F.col("timestamp").isNotNull() & late


def split_pings(pings: DataFrame, study: Study = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with the array of failed checks)."""
    checks = check_columns(study)
    failed = F.filter(F.array(*[F.when(v, F.lit(k)) for k, v in checks.items()]), lambda x: x.isNotNull())
    tagged = pings.withColumn("failed_checks", failed)
    clean = tagged.filter(F.size("failed_checks") == 0).drop("failed_checks")
    bad = tagged.filter(F.size("failed_checks") > 0)
    return clean, bad


def validation_report(pings: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Defect counts per ingestion day.

    Identical rows are first collapsed with their multiplicity (one shuffle on the
    full row, combined on the map side), so the duplicate count and every defect
    count come from one pass; the second aggregation only sees distinct rows.
    """
    cols = [f.name for f in PING_SCHEMA.fields]
    checks = check_columns(study)
    copies = pings.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    flags = {k: v for k, v in checks.items()}
    flags["late_rows"] = late_flag(2)
    bad_any = checks["null_id"] | checks["bad_device"] | checks["null_time"] | checks["bad_position"]
    n = F.col("n")
    aggs = [F.sum(n).alias("rows"), (F.sum(n) - F.count(F.lit(1))).alias("duplicate_rows")]
    for name in ("null_id", "bad_device", "null_time", "bad_position", "late_rows"):
        aggs.append(F.coalesce(F.sum(F.when(flags[name], n)), F.lit(0)).cast("long").alias(name))
    aggs.append(F.coalesce(F.sum(F.when(bad_any, n)), F.lit(0)).cast("long").alias("bad_rows"))
    return copies.groupBy("ingest_date").agg(*aggs)
