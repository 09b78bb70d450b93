"""Round trips of the CSV export and import helpers."""

import datetime as dt
import os

from ebbflow.plans.places import read_place_parts
from ebbflow.functions.text import print_list
from ebbflow.sources.csv_io import read_attributes, write_csv
from pyspark.sql import functions as F

PLACES = "ad_id string, labels int, lat double, lon double, size int, dates_active array<date>, hours_active array<bigint>"


def _places(spark):
    rows = [("a", 1, 29.123456789, -95.1, 10, [dt.date(2017, 8, 1), dt.date(2017, 8, 3)], list(range(24))),
            ("a", 2, 29.5, -95.2, 3, [], [0] * 24),
            ("b", 0, None, None, None, None, None)]
    return spark.createDataFrame(rows, PLACES)


def _printed(df):
    return df.select("ad_id", "labels", "lat", "lon", "size",
                     print_list(F.transform("dates_active", lambda d: F.date_format(d, "yyyy-MM-dd")), True)
                     .alias("dates_active"), print_list("hours_active", False).alias("hours_active"))


def test_place_parts_round_trip_plain_and_gzip(spark, tmp_path):
    df = _places(spark)
    for comp in (None, "gzip"):
        path = str(tmp_path / f"parts-{comp}")
        write_csv(_printed(df), path, files=3, header=True, compression=comp)
        back = read_place_parts(spark, path)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    gz = [f for f in os.listdir(str(tmp_path / "parts-gzip")) if f.endswith(".gz")]
    assert gz


def test_read_attributes_uses_the_label_row(spark, tmp_path):
    # made-up survey download: a code header, then a label row, then data
    path = tmp_path / "acs.csv"
    path.write_text("GEO.id,GEO.id2,HC01\nId,Id2,Households\n8600000US77002,77002,120\n8600000US77003,77003,(X)\n")
    df = read_attributes(spark, str(path), ["Id", "Id2", "Households"], label_row=True)
    assert sorted(tuple(r) for r in df.collect()) == [("8600000US77002", "77002", "120"),
                                                      ("8600000US77003", "77003", "(X)")]


def test_headerless_ping_csv_reads_with_the_fixed_schema(spark, sf0001, tmp_path):
    from ebbflow.sources.tables import PING_SCHEMA, read_pings
    pings = read_pings(spark, f"{sf0001}/pings.parquet").limit(200)
    path = str(tmp_path / "feed")
    pings.write.mode("overwrite").option("header", "false").csv(path)
    back = read_pings(spark, path, fmt="csv")
    assert back.schema == PING_SCHEMA
    assert back.count() == 200 and back.filter("ingest_date IS NULL").count() == 0
