"""Five-minute fixes from the ping feed read as a stream.

The feed lands as Parquet files partitioned by ingestion day.  Each micro-batch
(``foreachBatch``) splits off late and untimed pings into a side table, adds
the batch's partial aggregates (decimal coordinate sums, counts, minima) to the
open windows, and appends the windows that can no longer change to the fix
table.  A window is final once the feed has moved more than the lateness bound
past its date, because later deliveries of acceptable pings cannot reach it.

Every output of epoch ``e`` is written to folders named after ``e`` and the
open windows of ``e`` are derived only from those of the previous epoch, so a
replayed epoch rewrites the same folders: a restart neither loses nor repeats
rows.  The sums of an epoch's windows are written once, finished and open ones in
folders of their own: the fix table is made from the first, the next epoch reads
the second.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ebbflow.functions.timeparts import window_start
from ebbflow.operators.fixes import COORDINATE_SUMS, coordinate_parts, mean_degrees, normalize_device_id
from ebbflow.operators.validation import late_flag
from ebbflow.sources import fs
from ebbflow.sources.tables import FIX_COLUMNS, PING_SCHEMA

# The sums of an epoch's windows, stored in one folder for each value of ``finished``.
WINDOW_SCHEMA = ("ts timestamp, ad_id string, slon bigint, nlon bigint, xlon double, slat bigint, nlat bigint, xlat double, "
                 "activity bigint, country string, make string, finished boolean")


def _partials(pings: DataFrame) -> DataFrame:
    """Each ping as a window of its own, so that pings and open windows are added up in one aggregation."""
    return pings.select(window_start("timestamp").alias("ts"), normalize_device_id("ad_id").alias("ad_id"),
                        *coordinate_parts(), F.col("id").isNotNull().cast("long").alias("activity"),
                        F.col("country_code").alias("country"), F.col("device_make").alias("make"))


def _merge(parts: DataFrame, *first: str) -> DataFrame:
    """One row per window; ``first`` are columns that depend on the window only, by which the rows are then ordered."""
    return parts.groupBy(*first, "ts", "ad_id").agg(
        *[F.sum(c).alias(c) for c in COORDINATE_SUMS],
        F.sum("activity").alias("activity"), F.min("country").alias("country"), F.min("make").alias("make"))


def _finish(state: DataFrame) -> DataFrame:
    return state.select("ts", F.to_date("ts").alias("date"), "ad_id", mean_degrees("lon").alias("lon"),
                        mean_degrees("lat").alias("lat"), F.col("activity").cast("long"), "country", "make")


class FixStream:
    """A restartable stream from a landing folder to a fix table under ``out_dir``."""

    def __init__(self, spark: SparkSession, landing: str, out_dir: str, lateness_days: int = 2,
                 files_per_trigger: int = 1):
        self.spark = spark
        self.landing = landing
        self.out_dir = out_dir
        self.lateness = lateness_days
        self.files_per_trigger = files_per_trigger

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def _last_epoch(self, before: int = 1 << 62) -> int | None:
        """The latest finished epoch before the given one."""
        root = self.path("open")
        return max((int(n.split("=")[1]) for n in fs.list_names(self.spark, root)
                    if n.startswith("epoch=") and int(n.split("=")[1]) < before
                    and fs.exists(self.spark, os.path.join(root, n, "_HORIZON"))), default=None)

    def _windows(self, epoch: int) -> DataFrame:
        return self.spark.read.schema(WINDOW_SCHEMA).parquet(os.path.join(self.path("open"), f"epoch={epoch}", "windows"))

    def _open_windows(self, before_epoch: int = 1 << 62):
        """Open windows and feed horizon left by the latest finished epoch before ``before_epoch``."""
        last = self._last_epoch(before_epoch)
        if last is None:
            return None, None
        text = fs.read_text(self.spark, os.path.join(self.path("open"), f"epoch={last}", "_HORIZON")).strip()
        horizon = dt.date.fromisoformat(text) if text else None
        try:
            # folders of older runs hold open windows only, without the column
            return self._windows(last).filter("finished is not true").drop("finished"), horizon
        except AnalysisException:
            return None, horizon

    def process(self, batch: DataFrame, epoch: int) -> None:
        """Handle one micro-batch; safe to run again for the same epoch."""
        spark = self.spark
        bad = late_flag(self.lateness, strict=True) | F.col("timestamp").isNull()
        seen = Observation()
        (batch.observe(seen, F.max("ingest_date").alias("newest")).filter(bad)
         .write.mode("overwrite").parquet(os.path.join(self.path("late"), f"epoch={epoch}")))
        prev, horizon = self._open_windows(epoch)
        newest = seen.get["newest"]
        if horizon is not None:
            newest = horizon if newest is None else max(newest, horizon)
        parts = _partials(batch.filter(~bad))
        if prev is not None:
            parts = parts.unionByName(prev)
        # pings of the newest day may still come, and they reach back to the cutoff date itself
        finished = F.lit(False) if newest is None else F.to_date("ts") < F.date_sub(F.lit(newest), self.lateness)
        folder = os.path.join(self.path("open"), f"epoch={epoch}")
        (_merge(parts.withColumn("finished", finished), "finished")
         .write.mode("overwrite").partitionBy("finished").parquet(os.path.join(folder, "windows")))
        (_finish(self._windows(epoch).filter("finished"))
         .write.mode("overwrite").parquet(os.path.join(self.path("fixes"), f"epoch={epoch}")))
        fs.write_text(spark, os.path.join(folder, "_HORIZON"), "" if newest is None else str(newest))

    def run(self) -> None:
        """Process everything that has landed, then stop."""
        stream = (self.spark.readStream.schema(PING_SCHEMA)
                  .option("maxFilesPerTrigger", self.files_per_trigger).parquet(self.landing))
        query = (stream.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.path("_checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def flush(self) -> None:
        """Finish the windows that are still open, as if the feed ended here.

        They count until the stream goes on; the next epoch then carries them further.
        """
        state, _ = self._open_windows()
        if state is not None:
            _finish(state).write.mode("overwrite").parquet(self._flushed())

    def _flushed(self) -> str:
        return os.path.join(self.path("flushed"), f"epoch={self._last_epoch()}")

    def fixes(self) -> DataFrame:
        """All finished windows, one row for each device and window."""
        paths = [self.path("fixes"), *([self._flushed()] if fs.exists(self.spark, self._flushed()) else [])]
        return reduce(DataFrame.unionByName, (self.spark.read.parquet(p).select(*FIX_COLUMNS) for p in paths))

    def late_rows(self) -> DataFrame:
        return self.spark.read.schema(PING_SCHEMA).parquet(self.path("late"))


def stream_fixes(spark: SparkSession, landing: str, out_dir: str, lateness_days: int = 2,
                 files_per_trigger: int = 1) -> DataFrame:
    """Run the stream over everything landed, flush the open windows and return the fix table."""
    s = FixStream(spark, landing, out_dir, lateness_days, files_per_trigger)
    s.run()
    s.flush()
    return s.fixes()
