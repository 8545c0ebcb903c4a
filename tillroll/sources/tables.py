"""Readers for the input tables, each with an explicit schema.

The export columns of ``invoice_lines`` are read as text exactly as the
point-of-sale files wrote them; parsing happens in the cleaning operators.
``file_line`` is the position of a line in the export stream and is the only
notion of "first" the jobs use, so no result depends on partitioning.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXPORT_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

INVOICE_LINES_SCHEMA = T.StructType(
    [T.StructField("file_line", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS]
    + [
        T.StructField("batch_file", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

RFM_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("customer_code", T.StringType(), False),
        T.StructField("analysis_date", T.DateType(), False),
        T.StructField("recency_days", T.IntegerType(), False),
        T.StructField("frequency", T.LongType(), False),
        T.StructField("monetary", T.DecimalType(38, 4), False),
        T.StructField("r_score", T.IntegerType(), False),
        T.StructField("f_score", T.IntegerType(), False),
        T.StructField("m_score", T.IntegerType(), False),
        T.StructField("rfm_segment", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), False),
    ]
)

PRODUCT_KEYS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType(), False),
        T.StructField("stock_code", T.StringType(), False),
        T.StructField("description", T.StringType(), True),
        T.StructField("unit_price", T.DecimalType(10, 2), False),
        T.StructField("is_active", T.BooleanType(), False),
        T.StructField("created_at", T.TimestampType(), False),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines with their file position, landing file and load time."""
    return spark.read.schema(INVOICE_LINES_SCHEMA).parquet(table_path(tables_dir, "invoice_lines"))


def read_rfm_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows written by earlier runs of the scoring job."""
    return spark.read.schema(RFM_HISTORY_SCHEMA).parquet(table_path(tables_dir, "rfm_history"))


def read_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate product keys handed out by an earlier load."""
    return spark.read.schema(PRODUCT_KEYS_SCHEMA).parquet(table_path(tables_dir, "product_keys"))


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table at ``path``, without rows if none was ever written there; any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
