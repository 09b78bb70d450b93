"""Roles of place clusters, names of neighbourhood groups, and where residents were each day. All rows are made up."""

import datetime as dt

import pytest

from ebbflow.config import DEFAULT
from ebbflow.operators.place_types import HOME, MIXED, POPULAR, WORK, cluster_roles, place_roles
from ebbflow.operators.places import clock_shares
from ebbflow.operators.resilience import name_groups
from ebbflow.operators.trajectories import daily_zones
from ebbflow.plans.profile import tract_disaster_profile


@pytest.mark.parametrize("numbers", [(0, 1, 2, 3), (3, 2, 0, 1)])
def test_roles_follow_the_clock_and_not_the_cluster_numbers(spark, numbers):
    shares = spark.createDataFrame([("a", 1, 0.9, 0.1, 0.5), ("a", 2, 0.1, 0.8, 0.2), ("b", 1, 0.2, 0.4, 0.9), ("b", 2, 0.3, 0.3, 0.1), ("c", 1, 0.7, 0.1, 0.5)],
                                   "ad_id string, labels int, night double, workday double, evening double")
    assigned = spark.createDataFrame([(d, p, numbers[k]) for d, p, k in (("a", 1, 0), ("c", 1, 0), ("a", 2, 1), ("b", 1, 2), ("b", 2, 3))],
                                     "ad_id string, labels int, kmeans int")
    got = {(r.ad_id, r.labels): (r.type, r.role, round(r.night, 9)) for r in place_roles(assigned, cluster_roles(assigned, shares)).collect()}
    assert got == {("a", 1): (HOME, "home", 0.8), ("c", 1): (HOME, "home", 0.8), ("a", 2): (WORK, "work", 0.1),
                   ("b", 1): (POPULAR, "popular spot", 0.2), ("b", 2): (MIXED, "mixed", 0.3)}


def test_equal_clusters_get_roles_in_the_order_of_their_first_place(spark):
    shares = spark.createDataFrame([("a", 2, 0.5, 0.5, 0.5), ("a", 1, 0.5, 0.5, 0.5)], "ad_id string, labels int, night double, workday double, evening double")
    for first, second in ((0, 1), (1, 0)):
        assigned = spark.createDataFrame([("a", 1, first), ("a", 2, second)], "ad_id string, labels int, kmeans int")
        assert {k: r["type"] for k, r in cluster_roles(assigned, shares).items()} == {first: HOME, second: WORK}
    assert cluster_roles(assigned.limit(0), shares) == {}


def test_clock_shares(spark):
    friday, saturday = dt.date(2017, 8, 4), dt.date(2017, 8, 5)
    fixes = [("a", dt.datetime(2017, 8, 4, i), c, d, h) for i, (c, d, h) in enumerate(
        [(0, friday, 7), (0, friday, 19), (0, saturday, 12), (0, friday, 20), (0, friday, 6), (-1, friday, 3)])]
    got = clock_shares(spark.createDataFrame(fixes, "ad_id string, ts timestamp, cluster int, date date, hour int")).collect()
    assert [(r.labels, r.night, r.workday, r.evening) for r in got] == [(1, 0.4, 0.4, 0.4)]


def test_groups_are_named_by_their_mean_change(spark):
    labels = spark.createDataFrame([("c1", 0), ("c2", 0), ("c3", 1), ("c4", 2), ("c5", 3), ("c6", 4)], "cell_id string, label int")
    measures = spark.createDataFrame([("c1", 1.0), ("c2", 3.0), ("c3", 9.0), ("c4", -5.0), ("c5", 2.0), ("c6", -7.0)], "cell_id string, auc_2 double")
    got = {r.cell_id: (r.name, r.group_auc_2) for r in name_groups(labels, measures, DEFAULT.group_order).collect()}
    assert got == {"c1": ("Stable", 2.0), "c2": ("Stable", 2.0), "c3": ("Increasing", 9.0), "c5": ("Decreasing1", 2.0),
                   "c4": ("Decreasing2", -5.0), "c6": ("Group 5", -7.0)}


def test_daily_zones_count_every_resident_on_every_day(spark):
    study = DEFAULT.with_(tracking=(dt.date(2017, 8, 1), dt.date(2017, 8, 2)))
    residents = spark.createDataFrame([("a", -95.4, 29.8), ("b", -95.4, 29.8), ("c", -95.4, 29.8)], "ad_id string, x_home double, y_home double")
    one, two = study.tracking
    daily = [("a", one, -95.401, 29.801), ("a", two, None, None), ("b", one, -95.4, 29.9), ("b", two, -98.0, 30.0), ("z", one, -95.4, 29.8)]
    got = {(r.date, r.zone): (r.devices, r.share) for r in daily_zones(
        residents, spark.createDataFrame(daily, "ad_id string, date date, lon double, lat double"), study).collect()}
    assert len(got) == 10
    assert {k: v[0] for k, v in got.items() if v[0]} == {(one, 0): 1, (one, 1): 1, (one, -1): 1, (two, -1): 2, (two, 2): 1}
    assert got[two, -1][1] == pytest.approx(2 / 3)
    assert {r.share for r in daily_zones(residents.limit(0), spark.createDataFrame([], "ad_id string, date date, lon double, lat double"), study).collect()} == {None}


def test_tract_profile_starts_from_a_table_of_an_earlier_run(spark, sf0001, tmp_path):
    first = tract_disaster_profile(spark, sf0001, out_dir=str(tmp_path / "one"))
    again = tract_disaster_profile(spark, sf0001, out_dir=str(tmp_path / "two"), fix_table=str(tmp_path / "one" / "fixes"))
    rows = first.collect()
    assert not (tmp_path / "two" / "fixes").exists() and sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert len(rows) == spark.read.parquet(f"{sf0001}/tracts.parquet").count()
    assert all(r.moved + r.inactive <= r.residents for r in rows) and any(r.cells for r in rows)
