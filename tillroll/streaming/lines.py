"""Structured Streaming versions of the line cleaning and the incremental reports.

Export files land in a folder; a file stream reads them in arrival order
(batches of any size) and ``foreachBatch`` applies the batch logic. Every
batch writes to a folder that carries its id (or to the partitions of the keys
it touched), so a batch replayed after a restart rewrites exactly what it wrote
before: results are exactly once without a transactional table format. The id
is part of the path only, so all batches run the same compiled code.

Daily revenue and customer activity keep their state as a table of
contributions at the grain that makes distinct counts exact (invoice per day,
invoice per customer). A batch appends its contributions and recomputes only
the days or customer buckets it touched; late lines simply touch old days.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.numeric import ratio
from tillroll.operators import cleaning, star
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.sources import sinks
from tillroll.sources.tables import INVOICE_LINES_SCHEMA, read_or_empty

DYNAMIC = {"partitionOverwriteMode": "dynamic"}
CUSTOMER_BUCKETS = 64


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw export lines as a stream of Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _replace_partitions(df: DataFrame, column: str, path: str) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` has rows of, each by few files."""
    df.hint("rebalance", F.col(column)).write.mode("overwrite").options(**DYNAMIC).partitionBy(column).parquet(path)


def clean_lines_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean each batch; append clean lines to ``out_dir`` and rejects to ``quarantine_dir``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        # read once more and then dropped: kept on disk, a large batch takes no memory from the tasks
        parsed = cleaning.parsed_lines(df).persist(StorageLevel.DISK_ONLY)
        sinks.write_table(cleaning.clean_from_parsed(parsed), f"{out_dir}/batch_id={batch_id}")
        sinks.write_table(cleaning.rejected_from_parsed(parsed), f"{quarantine_dir}/batch_id={batch_id}")
        parsed.unpersist()

    return _run(line_stream(spark, landing_dir, files_per_batch), batch, checkpoint, available_now)


def read_clean_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines appended by :func:`clean_lines_stream`."""
    schema = cleaning.clean_lines(spark.createDataFrame([], INVOICE_LINES_SCHEMA)).schema
    return read_or_empty(spark, out_dir, schema).select(*cleaning.CLEAN_COLUMNS)


def revenue_daily_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily revenue, orders and customers current in ``sink_dir/daily``.

    Contributions are one row per (day, invoice, customer) with the amount,
    written under (batch, sale month). Each batch then recomputes the months
    it touched from their contributions and overwrites those months of the
    daily table (partitioned by month, so a late line rewrites one month).
    """
    contrib_dir, daily_dir = f"{sink_dir}/contributions", f"{sink_dir}/daily"

    def batch(df: DataFrame, batch_id: int) -> None:
        facts = star.sales_lines(cleaning.clean_lines(df)).where(~F.col("is_cancelled"))
        contrib = facts.groupBy("date_id", "invoice_no", "customer_id").agg(F.sum("total_amount").alias("amount"))
        contrib = sinks.write_table(
            sinks.with_month_partition(contrib), f"{contrib_dir}/batch_id={batch_id}", partition_by=["sale_month"]
        )
        touched = [r[0] for r in contrib.select("sale_month").distinct().collect()]
        if not touched:
            return
        months = spark.read.parquet(contrib_dir).where(F.col("sale_month").isin(touched))
        daily = months.groupBy("sale_month", "date_id").agg(
            F.sum("amount").cast("decimal(38,4)").alias("ca_day"),
            F.count_distinct("invoice_no").cast("bigint").alias("nb_orders"),
            F.count_distinct("customer_id").cast("bigint").alias("nb_customers"),
        )
        _replace_partitions(daily, "sale_month", daily_dir)

    return _run(line_stream(spark, landing_dir, files_per_batch), batch, checkpoint, available_now)


def read_revenue_daily(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The daily table kept by :func:`revenue_daily_stream`, in report form, newest first."""
    d = read_or_empty(spark, f"{sink_dir}/daily", "date_id date, ca_day decimal(38,4), nb_orders long, nb_customers long")
    return d.select(
        "date_id",
        F.date_format("date_id", "MMMM").alias("month_name"),
        F.year("date_id").cast("int").alias("year"),
        "ca_day",
        "nb_orders",
        "nb_customers",
        ratio(F.col("ca_day"), F.col("nb_orders"), 2).alias("avg_basket"),
    ).orderBy(F.desc("date_id"))


def customer_activity_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    buckets: int = CUSTOMER_BUCKETS,
) -> StreamingQuery:
    """Keep each identified customer's last sale, distinct orders and spend current.

    Contributions are one row per (customer, invoice) per batch, stored under
    a hash bucket of the customer; each batch recomputes the buckets it
    touched and overwrites them in ``sink_dir/customers``.
    """
    contrib_dir, out_dir = f"{sink_dir}/contributions", f"{sink_dir}/customers"

    def batch(df: DataFrame, batch_id: int) -> None:
        facts = star.sales_lines(cleaning.clean_lines(df)).where(
            ~F.col("is_cancelled") & F.col("customer_id").isNotNull()
        )
        contrib = (
            facts.groupBy(F.col("customer_id").alias("customer_code"), "invoice_no")
            .agg(F.max("date_id").alias("last_day"), F.sum("total_amount").alias("amount"))
            .withColumn("bucket", F.pmod(F.xxhash64("customer_code"), F.lit(buckets)).cast("int"))
        )
        contrib = sinks.write_table(contrib, f"{contrib_dir}/batch_id={batch_id}", partition_by=["bucket"])
        touched = [r[0] for r in contrib.select("bucket").distinct().collect()]
        if not touched:
            return
        rows = spark.read.parquet(contrib_dir).where(F.col("bucket").isin(touched))
        state = rows.groupBy("bucket", "customer_code").agg(
            F.max("last_day").alias("last_sale_date"),
            F.count_distinct("invoice_no").cast("bigint").alias("frequency"),
            F.sum("amount").cast("decimal(38,4)").alias("monetary"),
        )
        _replace_partitions(state, "bucket", out_dir)

    return _run(line_stream(spark, landing_dir, files_per_batch), batch, checkpoint, available_now)


def read_customer_activity(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The per-customer table kept by :func:`customer_activity_stream`."""
    columns = "customer_code string, last_sale_date date, frequency long, monetary decimal(38,4)"
    state = read_or_empty(spark, f"{sink_dir}/customers", columns)
    return state.select("customer_code", "last_sale_date", "frequency", "monetary")


# Equivalent DuckDB SQL over ``invoice_lines`` of the state after the whole stream.
CUSTOMER_ACTIVITY_SQL = f"""
SELECT customer_id AS customer_code, max(CAST(invoice_date AS DATE)) AS last_sale_date,
  count(DISTINCT invoice_no) AS frequency, CAST(sum(quantity * unit_price) AS DECIMAL(38,4)) AS monetary
FROM ({CLEAN_LINES_SQL}) c WHERE NOT is_cancelled AND customer_id IS NOT NULL GROUP BY 1
"""
