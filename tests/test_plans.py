"""Shape of the physical plans: pruning, pushdown, partial aggregation, no Python where Spark suffices."""

from ebbflow.operators.fixes import bucket_pings
from ebbflow.plans.resilience import ResilienceRun


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_study_fixes_prune_dates_and_push_the_box(spark, sf0001):
    run = ResilienceRun(spark, sf0001)
    text = _formatted(run.study_fixes)
    assert "PartitionFilters: [isnotnull(date" in text
    assert "GreaterThanOrEqual(lon,-96.0266)" in text and "LessThanOrEqual(lat,30.2409)" in text


def test_fix_building_hashes_raw_pings_before_the_shuffle(spark, sf0001):
    run = ResilienceRun(spark, sf0001)
    text = _formatted(bucket_pings(run.pings))
    # the aggregation right above the scan is a hash aggregation: raw pings are never sorted
    lines = [ln.strip() for ln in text.split("== Physical Plan ==")[1].split("\n\n")[0].splitlines()]
    ops = [ln.split("+- ")[-1].split(" (")[0] for ln in lines if "(" in ln]
    scan = max(i for i, op in enumerate(ops) if op.startswith("Scan"))
    first_agg = max(i for i, op in enumerate(ops[:scan]) if "Aggregate" in op)
    assert ops[first_agg] == "HashAggregate"
    assert "ReadSchema: struct<id:bigint,ad_id:string,country_code:string,device_make:string," in text


def test_fixes_are_built_in_the_order_they_are_stored_in(spark, sf0001):
    plan = _plan(bucket_pings(ResilienceRun(spark, sf0001).pings).sortWithinPartitions("date", "ad_id", "ts"))
    assert plan.count("Exchange ") == 2 and plan.count("Exchange rangepartitioning(date") == 1


def test_home_and_panel_steps_stay_in_the_jvm(spark, sf0001):
    run = ResilienceRun(spark, sf0001)
    for df in (run.road_flags, run.nights, run.nightly_homes, run.panel, run.trend, run.regional):
        plan = _plan(df)
        assert "Python" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_road_flag_join_broadcasts_the_tile_table(spark, sf0001):
    from ebbflow.operators.spatial import flag_in_polygons
    run = ResilienceRun(spark, sf0001)
    plan = _plan(flag_in_polygons(run.study_fixes, run.table("road_buffers"), "buffer_id", "highway"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_ward_tree_goes_on_where_a_stopped_run_ended(spark, sf0001, tmp_path):
    from ebbflow.plans.resilience import ward_linkage_tree
    first = sorted(map(tuple, ward_linkage_tree(spark, sf0001, out_dir=str(tmp_path)).collect()))
    done = {p: p.stat().st_mtime_ns for p in tmp_path.glob("ward_tree_*/round=*/_DONE")}
    assert first and done
    assert sorted(map(tuple, ward_linkage_tree(spark, sf0001, out_dir=str(tmp_path)).collect())) == first
    assert {p: p.stat().st_mtime_ns for p in tmp_path.glob("ward_tree_*/round=*/_DONE")} == done
