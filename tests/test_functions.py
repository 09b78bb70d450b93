"""Worked cases of the column functions."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ebbflow.functions.arrays import ewma, max_normalize
from ebbflow.functions.geo import adaptive_cell, classify_zone, grid_cell, haversine_km, node_id
from ebbflow.functions.text import format_mean_std, parse_currency, parse_list, parse_long, tract_geoid
from ebbflow.functions.timeparts import round_time, window_start
from ebbflow.config import DEFAULT


def one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_grid_cell_rounds_half_to_even_and_prints_shortest(spark):
    got = one(spark, grid_cell("lon", "lat"), [(-95.7, 29.005), (-95.0, 33.005), (-95.004, 33.035), (None, 1.0)],
              "lon double, lat double")
    assert got == ["-95.7,29.0", "-95.0,33.01", "-95.0,33.03", None]


def test_node_id_marks_missing(spark):
    assert one(spark, node_id("x", "y"), [(1.5, None), (-97.7, 30.3)], "x double, y double") == \
        ["missing", "-97.7,30.3"]


def test_haversine_one_degree_of_latitude(spark):
    got = one(spark, haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)), [(1,)], "a int")
    assert math.isclose(got[0], 111.229833, abs_tol=1e-6)


def test_adaptive_cell_and_zones(spark):
    m, r = DEFAULT.metro_box, DEFAULT.region_box
    rows = [(-95.123, 29.876), (-97.66, 30.33), (-90.4, 35.6)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    x, y = adaptive_cell("lon", "lat", m, r)
    got = df.select(x.alias("x"), y.alias("y")).collect()
    assert [(a.x, a.y) for a in got] == [(-95.12, 29.88), (-97.7, 30.3), (-90.0, 36.0)]
    z = df.select(classify_zone("lon", "lat", F.lit(-95.123), F.lit(29.876), metro=m, region=r)).collect()
    assert [v[0] for v in z] == [0, 2, 3]


def test_round_time_ties_to_even(spark):
    ts = [dt.datetime(2017, 8, 1, 8, 30), dt.datetime(2017, 8, 1, 9, 30), dt.datetime(2017, 8, 1, 9, 29, 59)]
    got = one(spark, round_time("t", "hour"), [(t,) for t in ts], "t timestamp")
    assert got == [dt.datetime(2017, 8, 1, 8), dt.datetime(2017, 8, 1, 10), dt.datetime(2017, 8, 1, 9)]


def test_window_start_splits_at_five_minutes(spark):
    ts = [dt.datetime(2017, 8, 1, 0, 4, 59), dt.datetime(2017, 8, 1, 0, 5, 0), dt.datetime(1969, 12, 31, 23, 58)]
    got = one(spark, window_start("t"), [(t,) for t in ts], "t timestamp")
    assert got == [dt.datetime(2017, 8, 1, 0, 0), dt.datetime(2017, 8, 1, 0, 5), dt.datetime(1969, 12, 31, 23, 55)]


def test_ewma_and_normalize(spark):
    got = one(spark, ewma("a"), [([1.0, 0.0, 0.0, 1.0],)], "a array<double>")
    assert got[0] == [1.0, 0.5, 0.25, 0.625]
    norm = one(spark, max_normalize("a"), [([2, 0, 4],), ([0, 0],)], "a array<bigint>")
    assert norm[0] == [0.5, 0.0, 1.0] and norm[1] == [None, None]


def test_parse_list_and_money(spark):
    rows = [("['2017-08-01', '2017-08-02']", "[0, 3,\n 1]"), ("[]", "[x, 2]"), (None, None)]
    df = spark.createDataFrame(rows, "d string, h string")
    got = df.select(parse_list("d", "date").alias("d"), parse_list("h", "bigint").alias("h")).collect()
    assert got[0].d == [dt.date(2017, 8, 1), dt.date(2017, 8, 2)] and got[0].h == [0, 3, 1]
    assert got[1].d == [] and got[1].h == [None, 2]
    assert got[2].d is None
    money = one(spark, parse_currency("m"), [("$1,234.50",), ("n/a",), (None,)], "m string")
    assert [None if v is None else float(v) for v in money] == [1234.5, None, None]
    assert one(spark, parse_long("s"), [("12",), ("(X)",), ("-",), ("4.0",)], "s string") == [12, None, None, None]


def test_tract_geoid_pads_but_never_cuts(spark):
    got = one(spark, tract_geoid("t", "14000US48201"), [(4200,), (1234567,)], "t int")
    assert got == ["14000US48201004200", "14000US482011234567"]


def test_format_mean_std_writes_small_and_large_numbers_without_exponent(spark):
    got = one(spark, format_mean_std("m", "s"), [(0.0004, 0.0009), (12345678.5, 10.0)], "m double, s double")
    assert list(got) == ["0.0004 (0.0009)", "12345678.5 (10.0)"]


def test_format_mean_std(spark):
    got = one(spark, format_mean_std("m", "s"), [(0.5, 0.1), (2.00005, None)], "m double, s double")
    assert got == ["0.5 (0.1)", "2.0 (nan)"]
