"""Building blocks for steps that compare every row with every other, and for numbering rows.

Neither passes a whole table through the driver or one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one block; a task compares two blocks, a distance matrix of 32 MB.
BLOCK_ROWS = 2048


def block_pairs(rows: DataFrame, count: int, number: str = "id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal ``count`` rows into blocks by their number and repeat each for every pair of blocks it belongs to.

    Adds ``own`` (the row's block) and the pair's ``low`` and ``high`` block, to
    group by.  Every two rows meet in exactly one group.
    """
    blocks = -(-count // block_rows) or 1
    dealt = rows.withColumn("own", F.pmod(number, F.lit(blocks))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")


def numbered(rows: DataFrame, order: list[str], path: str, name: str = "id") -> DataFrame:
    """Add ``name``: the row's place (from 0) in ascending order of the given columns.

    Rows are split into ranges and written to ``path`` once; each range is numbered on
    its own, starting after the rows of the ranges before it.
    """
    placed = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    placed.write.mode("overwrite").parquet(path)
    placed = rows.sparkSession.read.schema(placed.schema).parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (placed.withColumn("_place", place).join(F.broadcast(starts), "_range")
            .withColumn(name, (F.col("_start") + F.col("_place")).cast("long")).drop("_range", "_start", "_place"))
