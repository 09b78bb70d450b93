"""Census attributes of cells: tract choice, imputation and the evacuation flag."""

from ebbflow.config import CENSUS_COLUMNS
from ebbflow.operators import census


def test_cell_attributes_fill_and_recode(spark):
    table = spark.createDataFrame(
        [("c1", 0, 1.0, -1.0, 2.0), ("c2", 1, 2.0, -2.0, 3.0), ("c3", 1, 3.0, -3.0, 4.0), ("c4", 2, 0.0, 0.0, 0.0)],
        "cell_id string, label int, auc_2 double, depth double, height double")
    grid = spark.createDataFrame(
        [("c1", 0.5, "T2"), ("c1", 0.5, "T1"), ("c2", 0.1, "T2"), ("c2", 0.3, None), ("c3", 0.9, None),
         ("c4", 0.1, "T1")], "cell_id string, pct_res double, geoid_data string")
    cols = ["geoid_data", "id2", "pop", "cat_evacuation", "pct_surge"] + list(CENSUS_COLUMNS)
    base = {c: None for c in cols}
    t1 = dict(base, geoid_data="T1", id2=1, pop=10, cat_evacuation="B", pct_surge=None, med_income=100.0, pct_white=5.0)
    t2 = dict(base, geoid_data="T2", id2=2, pop=20, cat_evacuation=None, pct_surge=7.0, med_income=None, pct_white=None)
    schema = ("geoid_data string, id2 long, pop long, cat_evacuation string, pct_surge double, "
              + ", ".join(f"{c} double" for c in CENSUS_COLUMNS))
    tc = spark.createDataFrame([tuple(t[c] for c in cols) for t in (t1, t2)], schema)
    out = {r.cell_id: r for r in census.cell_attributes(table, grid, tc).collect()}
    assert set(out) == {"c1", "c2", "c3"}            # c4 is not residential enough
    assert out["c1"].geoid_data == "T1" and out["c2"].geoid_data == "T2" and out["c3"].geoid_data is None
    assert out["c1"].evacuation == 1.0 and out["c2"].evacuation == 0.0 and out["c3"].evacuation == 0.0
    # med_income is mean-filled over these cells (only c1 has it); pct_white and pct_surge are zero-filled
    assert out["c2"].med_income == 100.0 and out["c3"].med_income == 100.0
    assert out["c2"].pct_white == 0.0 and out["c1"].pct_surge == 0.0 and out["c2"].pct_surge == 7.0


def test_zscores_ignore_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", None)], "k string, x double")
    got = {r.k: r.z for r in census.zscores(df, "k", ["x"]).collect()}
    assert got == {"a": -1.0, "b": 1.0, "c": None}


def test_damage_by_group_counts_each_tract_once(spark):
    from ebbflow.operators.damage import damage_by_group
    labels = spark.createDataFrame([("c1", 0), ("c2", 0), ("c3", 1), ("c4", 1)], "cell_id string, label int")
    grid = spark.createDataFrame([("c1", 0.5, "T1"), ("c2", 0.5, "T1"), ("c3", 0.5, "T2"), ("c3", 0.5, "T3"),
                                  ("c4", 0.5, None)], "cell_id string, pct_res double, geoid_data string")
    dmg = spark.createDataFrame([("T1", 10.0, 100), ("T1", 5.0, 100), ("T2", 2.0, 50), ("T2", None, 50)],
                                "geoid_data string, damage_ct double, households long")
    got = {r.label: (r.cells, r.tracts, r.rate) for r in damage_by_group(labels, grid, dmg).collect()}
    assert got == {0: (2, 1, 15.0 / 100), 1: (1, 1, 2.0 / 50)}
