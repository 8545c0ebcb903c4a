"""Cleaning of raw export lines.

One narrow projection parses every export column and names the first rule a
line breaks; clean lines are the ones without a reason and quarantined lines
the others. Both come from the same expression, so every line lands in
exactly one of them. No operator here shuffles, except the re-delivery check,
which groups identical lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.membership import with_possible_match
from tillroll.functions.parsing import (
    ISO_DATETIME,
    PLAIN_DECIMAL,
    US_DATETIME,
    WHOLE_NUMBER,
    customer_code,
    parse_price,
    parse_quantity,
    parse_sale_time,
)
from tillroll.functions.rules import category_of, category_sql
from tillroll.session import materialize
from tillroll.sources.tables import EXPORT_COLUMNS

# A stock code must begin with three capitals or digits (case-sensitive).
STOCK_CODE_PATTERN = r"^[A-Z0-9]{3}"

CLEAN_COLUMNS = [
    "file_line",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "is_cancelled",
    "category",
]

REJECT_REASONS = ["missing_invoice_no", "missing_stock_code", "bad_date", "bad_price", "bad_stock_code"]


def _parsed(raw: DataFrame) -> DataFrame:
    # Two stacked projections: the sale time, price, customer number and upper-case text, then
    # the other values. Each heavy expression is referenced more than once
    # downstream, so the optimizer keeps the projections apart and evaluates
    # it once per line; the rejection filter then reads plain columns.
    read = raw.select(
        "file_line",
        "batch_file",
        "loaded_at",
        "InvoiceNo",
        "StockCode",
        "Description",
        "Quantity",
        "Country",
        parse_quantity(F.col("CustomerID")).alias("__customer"),
        parse_sale_time(F.col("InvoiceDate")).alias("invoice_date"),
        parse_price(F.col("UnitPrice")).alias("unit_price"),
        F.upper(F.col("Description")).alias("__upper"),
    )
    invoice_no, stock_code = F.col("InvoiceNo"), F.col("StockCode")
    invoice_date, unit_price = F.col("invoice_date"), F.col("unit_price")
    reason: Column = (
        F.when(invoice_no.isNull(), "missing_invoice_no")
        .when(stock_code.isNull(), "missing_stock_code")
        .when(invoice_date.isNull(), "bad_date")
        .when(unit_price.isNull() | (unit_price <= 0), "bad_price")
        .when(~stock_code.rlike(STOCK_CODE_PATTERN), "bad_stock_code")
    )
    return read.select(
        "file_line",
        "batch_file",
        "loaded_at",
        invoice_no.alias("invoice_no"),
        stock_code.alias("stock_code"),
        F.col("Description").alias("description"),
        parse_quantity(F.col("Quantity")).alias("quantity"),
        invoice_date,
        unit_price,
        customer_code(F.col("__customer")).alias("customer_id"),
        F.col("Country").alias("country"),
        F.coalesce(invoice_no.startswith("C"), F.lit(False)).alias("is_cancelled"),
        category_of(F.col("Description"), F.col("__upper")).alias("category"),
        reason.alias("reason"),
    )


def parsed_lines(raw: DataFrame) -> DataFrame:
    """Every raw line with its parsed values and ``reason`` (NULL when the line is kept).

    Jobs that need both the clean lines and the cleaning counts write this
    once and derive both from it with :func:`clean_from_parsed` and
    :func:`counts_from_parsed`, so the text is parsed in a single pass.
    """
    return _parsed(raw)


def _clean_columns(kept: DataFrame, keep_load_columns: bool) -> DataFrame:
    cols = list(CLEAN_COLUMNS)
    if keep_load_columns:
        cols += ["batch_file", "loaded_at"]
    return kept.select(*cols)


def clean_from_parsed(parsed: DataFrame, keep_load_columns: bool = False) -> DataFrame:
    """The clean lines of written :func:`parsed_lines` output.

    A plain filter on ``reason``, which reaches the Parquet scan of the
    written table as a pushed filter.
    """
    return _clean_columns(parsed.where(F.col("reason").isNull()), keep_load_columns)


def rejected_from_parsed(parsed: DataFrame) -> DataFrame:
    """The lines that cleaning removes from written :func:`parsed_lines` output, with the first rule each one breaks."""
    return parsed.where(F.col("reason").isNotNull()).select("file_line", "batch_file", "reason")


def counts_from_parsed(parsed: DataFrame) -> DataFrame:
    """The cleaning counts of :func:`parsed_lines` output, in one aggregate."""
    kept = F.col("reason").isNull()
    cancelled = kept & F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))
    return parsed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~kept).alias("rows_removed"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(cancelled).alias("cancelled_lines"),
    )


def clean_lines(raw: DataFrame, keep_load_columns: bool = False) -> DataFrame:
    """Parsed, valid export lines with a cancellation flag and product category.

    Repeated lines stay. Text values are kept as read (no trimming) except
    quantity and customer code, which are read from trimmed text.
    ``keep_load_columns`` also keeps ``batch_file`` and ``loaded_at``.
    """
    return _clean_columns(_keep_where(_parsed(raw), F.col("reason").isNull()), keep_load_columns)


def priced_lines(raw: DataFrame) -> DataFrame:
    """Clean lines together with those that only their zero or negative price keeps from being clean."""
    priced = F.col("unit_price").isNotNull() & F.col("stock_code").rlike(STOCK_CODE_PATTERN)
    odd_price = (F.col("reason") == "bad_price") & priced
    return _clean_columns(_keep_where(_parsed(raw), F.col("reason").isNull() | odd_price), False)


def _keep_where(df: DataFrame, cond: Column) -> DataFrame:
    # Keep the rows where ``cond`` holds by exploding a one-element array,
    # which drops the others. Unlike a filter, the optimizer does not push it
    # below the parsing projections (where it would inline and repeat the
    # whole parse in one oversized generated method); it reads their columns.
    return df.select("*", F.explode(F.when(cond, F.array(F.lit(True)))).alias("__kept")).drop("__kept")


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Lines cleaning removes, with the first rule each one breaks."""
    rejected = _keep_where(_parsed(raw), F.col("reason").isNotNull())
    return rejected.select("file_line", "batch_file", "reason")


def cleaning_counts(raw: DataFrame) -> DataFrame:
    """One row: lines read, removed and kept, and cancelled lines among those kept.

    A single pass with conditional counts; repeated lines count each time.
    """
    return counts_from_parsed(_parsed(raw))


def drop_redelivered(raw: DataFrame) -> DataFrame:
    """Drop lines that arrived again in a later file.

    A line is dropped when an identical line (all eight export columns equal,
    NULL equal to NULL) came from another file at a smaller ``file_line``.
    Within one group of identical lines, ordered by ``file_line``, the kept
    lines are exactly the leading lines of the first file: those of that file
    before the first line from any other file.

    Plan: hashes that several lines have are found first, and nothing else of
    a line is moved for that. Lines surely without such a hash are kept where
    they are. Only the others, about as many as occur again, are compared in
    full. Hot groups of copies are pre-aggregated map-side; the join side stays
    one row per group and adaptive execution splits a skewed join partition.
    """
    keys = EXPORT_COLUMNS
    digest = F.xxhash64(*keys)
    hashes = raw.groupBy(digest.alias("__hash")).agg(F.count(F.lit(1)).alias("__lines"))
    repeated = materialize(hashes.where(F.col("__lines") > 1).select("__hash"), "repeated-hashes")
    told = with_possible_match(raw, digest, repeated, "__suspect")
    suspects = materialize(told.where(F.col("__suspect")).select(*raw.columns), "repeated-lines")

    per_file = suspects.groupBy(*keys, "batch_file").agg(F.min("file_line").alias("first_in_file"))
    order = F.row_number().over(Window.partitionBy(*keys).orderBy("first_in_file"))
    top2 = per_file.withColumn("__rank", order).where(F.col("__rank") <= 2)
    firsts = top2.groupBy(*keys).agg(
        F.max(F.when(F.col("__rank") == 1, F.col("batch_file"))).alias("__first_file"),
        F.max(F.when(F.col("__rank") == 2, F.col("first_in_file"))).alias("__other_start"),
    )
    firsts = firsts.select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], "__first_file", "__other_start")
    cond = [F.col(k).eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(keys)]
    keep = (F.col("batch_file") == F.col("__first_file")) & (
        F.col("__other_start").isNull() | (F.col("file_line") < F.col("__other_start"))
    )
    copies = suspects.join(firsts, on=cond, how="inner").where(~keep).select("file_line")
    kept = materialize(suspects.join(copies, on="file_line", how="left_anti").select(*raw.columns), "kept-lines")
    return told.where(~F.col("__suspect")).select(*raw.columns).unionByName(kept)


def _sql_parse_date(col: str) -> str:
    us, iso = US_DATETIME, ISO_DATETIME

    def g(p, i):
        return f"CAST(NULLIF(regexp_extract({col}, '{p}', {i}), '') AS INTEGER)"

    def stamp(y, mo, d, h, mi, s):
        return (
            f"CASE WHEN {h} <= 23 AND {mi} <= 59 AND {s} <= 59 "
            f"THEN TRY(make_timestamp({y}, {mo}, {d}, {h}, {mi}, {s})) END"
        )

    us_ts = stamp(g(us, 3), g(us, 1), g(us, 2), g(us, 4), g(us, 5), f"COALESCE({g(us, 7)}, 0)")
    iso_ts = stamp(g(iso, 1), g(iso, 2), g(iso, 3), g(iso, 4), g(iso, 5), g(iso, 6))
    return (
        f"CASE WHEN regexp_matches({col}, '{us}') THEN {us_ts} "
        f"WHEN regexp_matches({col}, '{iso}') THEN {iso_ts} END"
    )


def _sql_whole(col: str) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_matches({t}, '{WHOLE_NUMBER}') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


# Equivalent DuckDB SQL of the parsed lines with their rejection reason, over
# the table ``invoice_lines``. The clean and rejected line queries below build
# on it and serve as independent checks of the Spark operators.
PARSED_LINES_SQL = f"""
SELECT *,
  CASE WHEN invoice_no IS NULL THEN 'missing_invoice_no'
       WHEN stock_code IS NULL THEN 'missing_stock_code'
       WHEN invoice_date IS NULL THEN 'bad_date'
       WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
       WHEN NOT regexp_matches(stock_code, '{STOCK_CODE_PATTERN}') THEN 'bad_stock_code'
  END AS reason
FROM (
  SELECT file_line, batch_file, loaded_at,
    InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description,
    {_sql_whole('Quantity')} AS quantity,
    {_sql_parse_date('InvoiceDate')} AS invoice_date,
    CASE WHEN regexp_matches(UnitPrice, '{PLAIN_DECIMAL}') THEN TRY_CAST(UnitPrice AS DECIMAL(18,4)) END AS unit_price,
    CAST(NULLIF({_sql_whole('CustomerID')}, 0) AS VARCHAR) AS customer_id,
    Country AS country
  FROM invoice_lines
) p
"""

CLEAN_LINES_SQL = f"""
SELECT file_line, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
  customer_id, country, COALESCE(starts_with(invoice_no, 'C'), false) AS is_cancelled,
  {category_sql('description')} AS category
FROM ({PARSED_LINES_SQL}) q WHERE reason IS NULL
"""

REJECTED_LINES_SQL = f"""
SELECT file_line, batch_file, reason FROM ({PARSED_LINES_SQL}) q WHERE reason IS NOT NULL
"""

CLEANING_REPORT_SQL = f"""
SELECT count(*) AS rows_read,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rows_removed,
  count(*) FILTER (WHERE reason IS NULL) AS rows_kept,
  count(*) FILTER (WHERE reason IS NULL AND starts_with(invoice_no, 'C')) AS cancelled_lines
FROM ({PARSED_LINES_SQL}) q
"""

REDELIVERY_FREE_LINES_SQL = """
SELECT a.* FROM invoice_lines a
WHERE NOT EXISTS (
  SELECT 1 FROM invoice_lines b
  WHERE b.file_line < a.file_line AND b.batch_file <> a.batch_file
    AND b.InvoiceNo IS NOT DISTINCT FROM a.InvoiceNo
    AND b.StockCode IS NOT DISTINCT FROM a.StockCode
    AND b.Description IS NOT DISTINCT FROM a.Description
    AND b.Quantity IS NOT DISTINCT FROM a.Quantity
    AND b.InvoiceDate IS NOT DISTINCT FROM a.InvoiceDate
    AND b.UnitPrice IS NOT DISTINCT FROM a.UnitPrice
    AND b.CustomerID IS NOT DISTINCT FROM a.CustomerID
    AND b.Country IS NOT DISTINCT FROM a.Country)
"""
