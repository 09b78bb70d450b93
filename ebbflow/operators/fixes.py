"""From raw pings to five-minute fixes, and the extracts cut from them.

A *fix* is one device in one five-minute window: the mean position of its pings,
how many pings it sent (``activity``) and one country and make.  The fix table
is the reused base of every later job; it is written once, partitioned by the
UTC date of the window, so that date filters prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.config import DEFAULT, Study
from ebbflow.functions.geo import in_box
from ebbflow.functions.timeparts import window_start
from ebbflow.sources.tables import FEED_COLUMNS, FIX_COLUMNS


def normalize_device_id(c, case: str = "upper") -> Column:
    """Case-fold the device id (upper on ingest, lower for exploration)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(c) if case == "upper" else F.lower(c)


def is_anonymous(c, study: Study = DEFAULT) -> Column:
    """True for a null id or the all-zero id, whatever its case."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (F.lower(c) == F.lit(study.anonymous_id))


def drop_anonymous(df: DataFrame, column: str = "ad_id", study: Study = DEFAULT) -> DataFrame:
    """Remove rows whose device id is null or all zeros."""
    return df.filter(~is_anonymous(column, study))


NANO = 1_000_000_000


# Partial sums of both coordinates, as named by coordinate_sums.
COORDINATE_SUMS = ("slon", "nlon", "xlon", "slat", "nlat", "xlat")


def coordinate_sums(lon: str = "longitude", lat: str = "latitude") -> list[Column]:
    """Aggregates from which :func:`mean_degrees` makes the mean position; NaN counts as missing.

    For each coordinate: the sum in whole nanodegrees, which is exact long arithmetic,
    the number of values, and the plain sum of values too large for nanodegrees.
    """
    sums = []
    for name, column in (("lon", lon), ("lat", lat)):
        value = F.when(~F.isnan(column), F.col(column))
        near = F.abs(value) <= 1e6
        sums += [F.sum(F.when(near, F.round(value * F.lit(float(NANO))).cast("long"))).alias(f"s{name}"),
                 F.count(value).alias(f"n{name}"), F.sum(F.when(~near, value)).alias(f"x{name}")]
    return sums


def coordinate_parts(lon: str = "longitude", lat: str = "latitude") -> list[Column]:
    """What one ping adds to each of :func:`coordinate_sums`; NaN counts as missing."""
    parts = []
    for name, column in (("lon", lon), ("lat", lat)):
        value = F.when(~F.isnan(column), F.col(column))
        near = F.abs(value) <= 1e6
        parts += [F.when(near, F.round(value * F.lit(float(NANO))).cast("long")).alias(f"s{name}"),
                  value.isNotNull().cast("long").alias(f"n{name}"), F.when(~near, value).alias(f"x{name}")]
    return parts


def mean_degrees(name: str, decimals: int = 6) -> Column:
    """The mean of coordinate ``name`` (lon or lat), rounded half away from zero to ``decimals`` places.

    The division and rounding are done on integers, so the result does not
    depend on the order in which partial sums meet, and a mean that lies
    exactly halfway (such as the mean of ...25 and ...26) goes away from zero.  Sums that
    would not fit into long integers take decimals, which are much slower.
    """
    total, count, far = F.col(f"s{name}"), F.col(f"n{name}"), F.col(f"x{name}")
    step = NANO // (10 ** decimals)
    big = "decimal(38,0)"
    doubled = (F.abs(total).cast(big) * 2 + count.cast(big) * step).cast(big)
    unit = (count.cast(big) * (2 * step)).cast(big)
    mag = (doubled - doubled % unit) / unit  # exact: a plain decimal division would round
    short = F.expr(f"(abs(s{name}) * 2 + n{name} * {step}L) div (n{name} * {2 * step}L)")
    fits = F.abs(total).between(0, 10 ** 18) & (count < 10 ** 8)
    units = F.when(fits, short.cast("double")).otherwise(mag.cast("double"))
    exact = F.when(count > 0, F.signum(total) * units / F.lit(float(10 ** decimals)))
    plain = F.round((F.coalesce(total, F.lit(0)) / F.lit(float(NANO)) + far) / count, decimals)
    return F.when(far.isNull(), exact).otherwise(plain)


def bucket_pings(pings: DataFrame, window_seconds: int = 300) -> DataFrame:
    """One fix per upper-cased device and UTC tumbling window.

    ``lon``/``lat`` are the exact mean of the non-null coordinates rounded half
    away from zero to six places; ``activity`` counts pings with a non-null id
    (copies count twice); ``country`` and ``make`` are the smallest raw strings.
    Rows without a timestamp are left out; a null device id forms its own group.

    Raw pings are first aggregated by (window, device, country, make) with
    coordinates summed as whole nanodegrees: long buffers that Spark aggregates
    by hashing and combines on the map side, so a device that sends a large
    share of all pings does not overload a task and raw pings are never sorted.
    That leaves about one row per fix.  These rows are dealt out by ranges of (date,
    device, window), the order in which the fix table is stored, so the second aggregation,
    which adds the partial sums and takes the text minima, and the write after it need no
    further shuffle.
    """
    keyed = (pings.filter(F.col("timestamp").isNotNull())
             .select(window_start("timestamp", window_seconds).alias("ts"),
                     normalize_device_id("ad_id").alias("ad_id"),
                     "longitude", "latitude", "id", "country_code", "device_make"))
    combos = keyed.groupBy("ts", "ad_id", "country_code", "device_make").agg(*coordinate_sums(), F.count("id").alias("activity"))
    ranges = combos.withColumn("date", F.to_date("ts")).repartitionByRange("date", "ad_id", "ts")
    fixes = ranges.groupBy("date", "ad_id", "ts").agg(
        *[F.sum(c).alias(c) for c in COORDINATE_SUMS], F.sum("activity").alias("activity"),
        F.min("country_code").alias("country"), F.min("device_make").alias("make"))
    return finish_sums(fixes)


def window_sums(pings: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Sums, counts and minima of the pings of each device and window, from which :func:`finish_sums` makes fixes.

    Sums of different sets of pings are added up by :func:`merge_sums`.
    """
    keyed = (pings.filter(F.col("timestamp").isNotNull())
             .select(window_start("timestamp", window_seconds).alias("ts"), normalize_device_id("ad_id").alias("ad_id"),
                     "longitude", "latitude", "id", "country_code", "device_make"))
    return keyed.groupBy("ts", "ad_id").agg(
        *coordinate_sums(), F.count("id").alias("activity"), F.min("country_code").alias("country"),
        F.min("device_make").alias("make"))


def merge_sums(parts: DataFrame) -> DataFrame:
    """One row per device and window from the sums of several sets of pings."""
    return parts.groupBy("ts", "ad_id").agg(
        *[F.sum(c).alias(c) for c in COORDINATE_SUMS],
        F.sum("activity").alias("activity"), F.min("country").alias("country"), F.min("make").alias("make"))


def finish_sums(sums: DataFrame) -> DataFrame:
    """The fixes that merged sums stand for."""
    date = F.col("date") if "date" in sums.columns else F.to_date("ts").alias("date")
    return sums.select("ts", date, "ad_id", mean_degrees("lon").alias("lon"),
                       mean_degrees("lat").alias("lat"), F.col("activity").cast("long"), "country", "make")


def filter_dates(df: DataFrame, start, end, column: str = "date") -> DataFrame:
    """Keep rows whose date column lies in [start, end]; on a partition column this prunes folders."""
    return df.filter(F.col(column).between(F.lit(start), F.lit(end)))


def study_area(fixes: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Fixes in the study box and months, anonymous devices removed; values unchanged."""
    cut = filter_dates(fixes, study.extract_start, study.extract_end)
    cut = cut.filter(in_box("lon", "lat", study.extract_box))
    return drop_anonymous(cut, study=study).select(*FIX_COLUMNS)


def distinct_pings(pings: DataFrame, start, end, study: Study = DEFAULT) -> DataFrame:
    """Exploration extract of raw pings between two UTC dates.

    Device ids are lower-cased, anonymous ids dropped, the feed key and ingestion
    date projected away and exact repeats removed (nulls equal nulls).
    """
    cols = [c for c in FEED_COLUMNS if c != "id"]
    out = (pings.filter(F.to_date("timestamp").between(F.lit(start), F.lit(end)))
           .withColumn("ad_id", normalize_device_id("ad_id", "lower")))
    out = drop_anonymous(out, study=study).select(*cols)
    return out.distinct()


def drop_flagged(df: DataFrame, flag: str = "highway") -> DataFrame:
    """Keep rows whose flag is false."""
    return df.filter(~F.col(flag))


def keep_devices(df: DataFrame, devices: DataFrame, key: str = "ad_id") -> DataFrame:
    """All rows of the given devices (a semi join: rows outside the study area are kept too)."""
    return df.join(devices.select(key), key, "left_semi")
