"""Writers: warehouse tables and CSV report exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize

BOM = "﻿"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table.

    With ``partition_by`` the table is split in folders by those columns, so
    readers filtering on them prune whole folders. Rows are first gathered by
    those columns, so that a folder gets few files; Spark splits a large
    folder's rows over several tasks. Folders of an earlier version that the
    new one does not have are removed too, whatever the session's setting.
    """
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # a table without rows may have no file to tell its columns


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` even when ``df`` reads from it.

    The new content is first written to the shared scratch folder, so the
    overwrite never deletes files its own input still needs.
    """
    return write_table(materialize(df, "replacement"), path, partition_by)


def write_csv_report(df: DataFrame, path: str) -> int:
    """Write a report as the single file ``path`` and return its number of data rows.

    The file is UTF-8 with one byte-order mark and one header row, at any
    size. The report is computed by many tasks; one task then writes its rows in
    their order to a file beside ``path``, which takes the place of the earlier
    one in a single step. A stopped export leaves the earlier report whole.
    """
    spark = df.sparkSession
    rows = materialize(df.withColumn("__at", F.monotonically_increasing_id()), "report-rows")
    folder = f"{path}.{uuid.uuid4().hex}"
    (
        rows.repartition(1).sortWithinPartitions("__at").drop("__at")
        .withColumnRenamed(df.columns[0], BOM + df.columns[0])
        .write.option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreTrailingWhiteSpace", False)
        .option("ignoreLeadingWhiteSpace", False)
        .csv(folder)
    )
    replace_file(spark, folder, path)
    return rows.count()


def replace_file(spark: SparkSession, folder: str, path: str) -> None:
    """Move the one file that a write left in ``folder`` to ``path``, and remove the folder."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    made = hadoop.Path(folder)
    files = made.getFileSystem(conf)
    (part,) = [f.getPath() for f in files.listStatus(made) if f.getPath().getName().startswith("part-")]
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    target = files.makeQualified(hadoop.Path(path))
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(files.makeQualified(part), target, overwrite)
    files.delete(made, True)


def with_month_partition(df: DataFrame, date_col: str = "date_id", name: str = "sale_month") -> DataFrame:
    """Add the month of ``date_col`` (its first day) as a partition column."""
    return df.withColumn(name, F.trunc(F.col(date_col), "month"))
