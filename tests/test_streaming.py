"""Incremental and streaming builds of the fix table equal the batch build."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from ebbflow.operators.fixes import bucket_pings
from ebbflow.operators.validation import late_flag
from ebbflow.sources.tables import PING_SCHEMA
from ebbflow.streaming.stream_fixes import FixStream, _merge, _partials, stream_fixes

D = dt.datetime


def _feed(spark):
    rows = []
    i = 0
    for day in range(6):
        ingest = dt.date(2017, 8, 1) + dt.timedelta(days=day)
        for k in range(12):
            taken = D(2017, 8, 1, 0, 0) + dt.timedelta(days=day, minutes=7 * k)
            lag = 0 if k % 4 else (k // 4)  # some pings arrive one to two days late
            ts = taken - dt.timedelta(days=lag)
            dev = "dev-a" if k % 2 else "DEV-A"
            rows.append((i, "app", dev, "idfa", "US", "Apple", "m", "ios", "1", 29.7 + k * 1e-6,
                         -95.3 - day * 1e-6, ts, "ip", 1.0, "1", True, ingest))
            i += 1
        rows.append((i, "app", "dev-b", "idfa", None, None, None, None, None, None, None, None,
                     None, None, None, None, ingest))
        i += 1
    # a row delivered three days late, beyond a two-day lateness bound
    rows.append((i, "app", "dev-c", "idfa", "US", "x", "m", "ios", "1", 29.0, -95.0, D(2017, 8, 1, 3), "ip", 1.0,
                 "1", True, dt.date(2017, 8, 4)))
    return spark.createDataFrame(rows, PING_SCHEMA)


def _land(pings, folder, days):
    pings.filter(pings.ingest_date.isin(days)).repartition("ingest_date").write.mode("append") \
        .partitionBy("ingest_date").parquet(folder)
    base = time.time() - 1000
    for n, d in enumerate(sorted(x for x in os.listdir(folder) if x.startswith("ingest_date="))):
        for f in os.listdir(os.path.join(folder, d)):
            os.utime(os.path.join(folder, d, f), (base + n, base + n))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch_of_timely_pings_across_a_restart(spark, tmp_path):
    pings = _feed(spark)
    days = sorted(r[0] for r in pings.select("ingest_date").distinct().collect())
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(pings, landing, days[:3])
    FixStream(spark, landing, out).run()
    _land(pings, landing, days[3:])
    got = stream_fixes(spark, landing, out)
    timely = pings.filter(~late_flag(2, strict=True))
    assert _same(got, bucket_pings(timely))
    late = spark.read.parquet(os.path.join(out, "late"))
    assert late.count() == pings.count() - timely.filter(timely.timestamp.isNotNull()).count()


def test_windows_flushed_early_are_not_repeated_when_the_stream_goes_on(spark, tmp_path):
    pings = _feed(spark)
    days = sorted(r[0] for r in pings.select("ingest_date").distinct().collect())
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    timely = pings.filter(~late_flag(2, strict=True))
    for known in (days[:3], days):
        _land(pings, landing, [d for d in known if known is not days or d not in days[:3]])
        got = stream_fixes(spark, landing, out)
        assert _same(got, bucket_pings(timely.filter(timely.ingest_date.isin(known))))


def test_a_day_split_over_triggers_gives_one_row_per_window(spark, tmp_path):
    ping = (1, "app", "dev-a", "idfa", "US", "x", "m", "ios", "1", 29.0, -95.0, D(2017, 8, 1, 3), "ip", 1.0, "1", True,
            dt.date(2017, 8, 3))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for i in (1, 2):
        rows = spark.createDataFrame([(i, *ping[1:])], PING_SCHEMA)
        rows.write.mode("append").partitionBy("ingest_date").parquet(landing)
        got = stream_fixes(spark, landing, out) if i == 2 else FixStream(spark, landing, out).run()
    assert [r.activity for r in got.collect()] == [2]


def test_pings_and_open_windows_are_shuffled_once(spark):
    pings = _partials(_feed(spark))
    plan = _merge(pings.unionByName(pings))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_each_epoch_stores_its_windows_once(spark, tmp_path):
    pings, out = _feed(spark), str(tmp_path / "out")
    FixStream(spark, "", out).process(pings, 0)
    windows = bucket_pings(pings.filter(~late_flag(2, strict=True))).count()
    stored = spark.read.option("recursiveFileLookup", True).parquet(os.path.join(out, "open", "epoch=0"))
    assert stored.count() == windows
    assert 0 < FixStream(spark, "", out).fixes().count() < windows


def test_windows_stored_without_the_finished_column_stay_open(spark, tmp_path):
    pings, out = _feed(spark), str(tmp_path / "out")
    days = sorted(r[0] for r in pings.select("ingest_date").distinct().collect())
    stream, folder = FixStream(spark, "", out), os.path.join(out, "open", "epoch=0")
    early = pings.filter(pings.ingest_date == days[0])
    _merge(_partials(early.filter(early.timestamp.isNotNull()))).write.parquet(os.path.join(folder, "windows"))
    with open(os.path.join(folder, "_HORIZON"), "w") as f:
        f.write(str(days[0]))
    stream.process(pings.filter(pings.ingest_date > days[0]), 1)
    stream.flush()
    assert _same(stream.fixes(), bucket_pings(pings.filter(~late_flag(2, strict=True))))


def test_odd_pings_count_in_the_stream_as_in_the_batch(spark, tmp_path):
    pings, out = _feed(spark), str(tmp_path / "out")
    odd = pings.withColumns({"ad_id": F.when(pings.id % 3 > 0, pings.ad_id), "id": F.when(pings.id % 5 > 0, pings.id),
                             "latitude": F.when(pings.id % 7 > 0, pings.latitude)})
    twice = odd.unionAll(odd)
    undated = twice.withColumn("ingest_date", F.lit(None).cast("date"))
    stream = FixStream(spark, "", out)
    for epoch, batch in enumerate((undated.limit(0), undated, twice)):
        stream.process(batch, epoch)
    stream.flush()
    # without an ingestion date it is not known whether a ping is late, and it is left out
    assert _same(stream.fixes(), bucket_pings(twice.filter(~late_flag(2, strict=True))))
