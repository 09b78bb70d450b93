"""Typed readers for the input tables.

Every table is read with a declared schema so that a change in the delivered
files fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbflow.functions.timeparts import parse_timestamp
from ebbflow.sources import fs

PING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("id_type", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("device_make", T.StringType()),
    T.StructField("device_model", T.StringType()),
    T.StructField("device_os", T.StringType()),
    T.StructField("device_os_version", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("horizontal_acc", T.DoubleType()),
    T.StructField("vertical_acc", T.StringType()),
    T.StructField("foreground", T.BooleanType()),
    T.StructField("ingest_date", T.DateType()),
])

# The sixteen columns of the raw feed, without the ingestion date.
FEED_COLUMNS = [f.name for f in PING_SCHEMA.fields if f.name != "ingest_date"]

FIX_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("activity", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("make", T.StringType()),
])
FIX_COLUMNS = [f.name for f in FIX_SCHEMA.fields]

_POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(_POINT))

SCHEMAS = {
    "pings": PING_SCHEMA,
    "road_buffers": T.StructType([
        T.StructField("buffer_id", T.LongType()),
        T.StructField("road_name", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("rings", RINGS),
    ]),
    "tracts": T.StructType([
        T.StructField("geoid", T.LongType()),
        T.StructField("objectid", T.LongType()),
        T.StructField("rings", RINGS),
    ]),
    "grid_cells": T.StructType([
        T.StructField("cell_id", T.StringType()),
        T.StructField("pct_res", T.DoubleType()),
        T.StructField("geoid_data", T.StringType()),
    ]),
    "tract_zip": T.StructType([
        T.StructField("tract", T.IntegerType()),
        T.StructField("zipcode", T.IntegerType()),
    ]),
    "acs_households": T.StructType([
        T.StructField("geo_id", T.StringType()),
        T.StructField("geo_id2", T.StringType()),
        T.StructField("hc01_est_vc01", T.StringType()),
        T.StructField("hc01_moe_vc01", T.StringType()),
    ]),
}

_AID_COMMON = [
    T.StructField("disaster", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zip_code", T.IntegerType()),
    T.StructField("valid_registrations", T.LongType()),
    T.StructField("total_inspected", T.LongType()),
    T.StructField("approved_for_fema_assistance", T.LongType()),
    T.StructField("total_approved_ihp_amount", T.StringType()),
]
SCHEMAS["aid_owners"] = T.StructType(_AID_COMMON + [
    T.StructField("total_damage", T.StringType()),
    T.StructField("no_fema_inspected_damage", T.LongType()),
])
SCHEMAS["aid_renters"] = T.StructType(_AID_COMMON + [
    T.StructField("inspected_with_no_damage", T.LongType()),
])
SCHEMAS["tract_census"] = T.StructType(
    [
        T.StructField("geoid_data", T.StringType()),
        T.StructField("id2", T.LongType()),
        T.StructField("pop", T.LongType()),
        T.StructField("cat_evacuation", T.StringType()),
        T.StructField("pct_surge", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in (
        "med_income", "pct_white", "pct_black", "pct_hispanic", "pct_asian",
        "pct_hu_owned", "pct_hu_vacant", "gini_coeff", "pct_flood", "pct_poverty",
        "med_age", "pct_elderly", "pct_children", "pct_no_vehicle", "pct_college",
        "pct_unemployed", "hhi_race", "hhi_income", "med_rent", "med_home_value",
        "pct_mobile_home", "pct_limited_english")]
)


def table_location(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of a table under a data folder: ``<dir>/<name>.<fmt>`` or else ``<dir>/<name>``."""
    path = os.path.join(data_dir, f"{name}.{fmt}")
    return path if fs.exists(spark, path) else os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (Parquet)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_location(spark, data_dir, name))


# How the feed writes text: null is an empty field, empty text a pair of quotes; a quoted
# field may hold commas, doubled quotes, backslashes, line breaks and outer spaces.
FEED_TEXT = {"header": "false", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_pings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan raw pings with the fixed 17-column schema.

    ``fmt='csv'`` reads the text delivery of the feed: headerless files of the sixteen
    feed columns in a folder ``ingest_date=<date>`` for each day.  A field that does not
    read as its type becomes null and its row stays.
    """
    if fmt != "csv":
        return spark.read.schema(PING_SCHEMA).parquet(path)
    text = ", ".join(f"`{c}` string" for c in FEED_COLUMNS) + ", ingest_date date"
    # A record may span lines, so a file is read by one task; the feed delivers many files a day.
    # The reader takes an empty field for the null value, which no text can hold, and so keeps it apart from "".
    raw = spark.read.schema(text).options(**FEED_TEXT, nullValue="\uffff", emptyValue="", multiLine="true").csv(path)
    return raw.select(*(parse_timestamp(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType)
                        else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in PING_SCHEMA.fields))


def read_fixes(spark: SparkSession, path: str) -> DataFrame:
    """Scan a fix table written partitioned by ``date``; filters on ``date`` prune folders."""
    return spark.read.schema(FIX_SCHEMA).parquet(path).select(*FIX_COLUMNS)
