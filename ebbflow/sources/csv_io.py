"""CSV export and import of result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, files: int = 200, header: bool = False,
              compression: str | None = None) -> None:
    """Overwrite ``path`` with ``files`` CSV part files (round-robin split)."""
    writer = df.repartition(files).write.mode("overwrite").option("header", str(header).lower())
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema, header: bool = False) -> DataFrame:
    """Read every part file of a folder, plain or gzip, with a declared schema; columns by position."""
    return (spark.read.schema(schema).option("header", str(header).lower())
            .option("enforceSchema", "true").option("mode", "PERMISSIVE").csv(path))


def read_attributes(spark: SparkSession, path: str, columns: list[str], label_row: bool = False) -> DataFrame:
    """Read a CSV attribute table with a header and keep ``columns`` (all as text).

    Survey downloads carry a second header row of labels; with ``label_row`` the
    columns are renamed from it (when those labels are in ``columns``) and the
    row is dropped.
    """
    from pyspark.sql import functions as F
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    if label_row:
        first = raw.limit(1).collect()
        if first:
            labels = first[0].asDict()
            renamed = raw
            for code, label in labels.items():
                if label in columns and code not in columns:
                    renamed = renamed.withColumnRenamed(code, label)
            key = next(iter(labels))
            raw = renamed.filter(~F.col(key if key in renamed.columns else labels[key]).eqNullSafe(labels[key]))
    return raw.select(*columns)
