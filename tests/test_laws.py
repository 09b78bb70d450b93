"""Laws the jobs must satisfy on the sample tables."""

import numpy as np
from pyspark.sql import functions as F

from ebbflow.operators.fixes import bucket_pings
from ebbflow.operators.flows import zone_flows
from ebbflow.operators.place_types import activation_matrix
from ebbflow.plans import evacuation, resilience
from ebbflow.plans.context import Run


def test_fixes_conserve_pings_and_ignore_partitioning(spark, sf0001):
    run = Run(spark, sf0001)
    fixes = bucket_pings(run.pings)
    timed = run.pings.filter(F.col("timestamp").isNotNull() & F.col("id").isNotNull()).count()
    assert fixes.agg(F.sum("activity")).collect()[0][0] == timed
    other = bucket_pings(run.pings.repartition(5, "id"))
    assert fixes.exceptAll(other).count() == 0 and other.exceptAll(fixes).count() == 0


def test_resilience_laws(spark, sf0001):
    run = resilience.WardRun(spark, sf0001)
    assert run.road_flags.count() == run.study_fixes.count()
    table = run.resilience_table.collect()
    curves = np.array([r.curve for r in table])
    assert np.allclose(curves.sum(axis=0), 0.0, atol=1e-9)
    labels = run.labels.collect()
    assert sorted(r.cell_id for r in labels) == sorted(r.cell_id for r in run.eligible.collect())
    if len(labels) >= 4:
        assert len({r.label for r in labels}) == 4


def test_place_and_flow_laws(spark, sf0001):
    run = evacuation.EvacuationRun(spark, sf0001)
    act = activation_matrix(run.places, *run.study.tracking)
    per = {(r.ad_id, r.labels): r.s for r in act.groupBy("ad_id", "labels").agg(F.sum("active").alias("s")).collect()}
    t0, t1 = run.study.tracking
    for r in run.places.filter("labels >= 1").collect():
        assert per[(r.ad_id, r.labels)] == sum(1 for d in r.dates_active if t0 <= d <= t1)
    flows = zone_flows(run.od).agg(F.sum("devices")).collect()[0][0]
    assert (flows or 0) == run.od.count()
    m = run.metrics.collect()
    assert sum(r.num_i + r.num_s for r in m) == sum(r.num_o + r.num_s for r in m)
