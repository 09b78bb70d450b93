"""Shared state of one job run: the inputs, the study and the run's output folder.

Intermediate tables that later steps reuse are written once under the run folder
and read back, which both cuts lineage and lets a date filter prune partitions.

Two session settings say what a job starts from: ``ebbflow.fixes.<data_dir>`` is the path
of a stored fix table, which every job on that data folder then reads instead of building
its own, and
``ebbflow.pings.format`` is ``parquet`` (the default) or ``csv``.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.config import DEFAULT, Study
from ebbflow.operators.fixes import bucket_pings, study_area
from ebbflow.session import prepare, run_folder
from ebbflow.sources.tables import read_fixes, read_pings, read_table, table_location

STORED_FIXES = "ebbflow.fixes."
PING_FORMAT = "ebbflow.pings.format"


class Run:
    """Inputs and outputs of one job run over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, study: Study = DEFAULT,
                 name: str = "job", out_dir: str | None = None, fixes: DataFrame | None = None):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self.study = study
        self.out_dir = out_dir or run_folder(spark, name)
        if fixes is not None:
            # an already written fix table of the same pings, shared with another run
            self.__dict__["fixes"] = fixes

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    @cached_property
    def pings(self) -> DataFrame:
        fmt = self.spark.conf.get(PING_FORMAT, "parquet")
        return read_pings(self.spark, table_location(self.spark, self.data_dir, "pings", fmt), fmt)

    def write_fix_table(self, pings: DataFrame, path: str) -> DataFrame:
        """Write the fixes of ``pings`` partitioned by date, overwriting, and read them back.

        :func:`bucket_pings` leaves them in ranges of (date, device, time): every task writes
        one contiguous slice, so a busy day is split over several tasks, a quiet
        day is not scattered over many small files, and files are sorted for
        row-group pruning on the device id.
        """
        (bucket_pings(pings).sortWithinPartitions("date", "ad_id", "ts")
         .write.mode("overwrite").partitionBy("date").parquet(path))
        return read_fixes(self.spark, path)

    def build_fixes(self) -> DataFrame:
        """The five-minute fix table of all pings, written under the run folder."""
        return self.write_fix_table(self.pings, self.path("fixes"))

    @cached_property
    def fixes(self) -> DataFrame:
        """The fixes of all pings: the stored fix table, or one built once per run."""
        return read_fixes(self.spark, self.stored_fixes) if self.stored_fixes else self.build_fixes()

    @property
    def stored_fixes(self) -> str | None:
        """Path of the stored fix table of this data folder."""
        return self.spark.conf.get(STORED_FIXES + self.data_dir.rstrip("/"), None)

    @cached_property
    def study_fixes(self) -> DataFrame:
        """Study-area fixes, with date pruning; without a table of all fixes, only the study's months are built."""
        if "fixes" in self.__dict__ or self.stored_fixes:
            return study_area(self.fixes, self.study)
        start, end = (dt.datetime.combine(d, dt.time()) for d in (
            self.study.extract_start, self.study.extract_end + dt.timedelta(days=1)))
        pings = self.pings.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
        return study_area(self.write_fix_table(pings, self.path("study_months")), self.study)

    def save(self, df: DataFrame, name: str, fmt: str = "parquet", **opts) -> DataFrame:
        """Write a result table under the run folder and return it read back."""
        path = self.path(name)
        df.write.mode("overwrite").format(fmt).options(**opts).save(path)
        return self.spark.read.format(fmt).options(**opts).schema(df.schema).load(path)
