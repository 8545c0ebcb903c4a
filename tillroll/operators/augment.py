"""Synthetic recent sales: a seeded sample of clean lines moved to recent dates.

Every random value is a hash draw of (seed, tag, file_line), so the sample and
its perturbation are identical under any partitioning, on any cluster size
and on re-execution after a lost task. All steps are narrow: no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import uniform_draw
from tillroll.operators.cleaning import CLEAN_COLUMNS, CLEAN_LINES_SQL
from tillroll.operators.star import DEFAULT_AS_OF
from tillroll.session import materialize


def sample_lines(lines: DataFrame, fraction: float = 0.10, seed: int = 42) -> DataFrame:
    """Non-cancelled lines whose draw ``u('pick')`` falls below ``fraction``."""
    pick = uniform_draw(seed, "pick", F.col("file_line"))
    return lines.where(~F.col("is_cancelled") & (pick < F.lit(fraction)))


def perturb_lines(sample: DataFrame, as_of: dt.date = DEFAULT_AS_OF, months: int = 18, seed: int = 42) -> DataFrame:
    """Sampled lines turned into synthetic recent sales.

    New date in the last ``30 * months`` days up to ``as_of`` (midnight), a
    'SYN' invoice number, price jittered by 0.85..1.15 and quantity by
    0.80..1.20 (truncated, at least 1). ``file_line`` is negated so synthetic
    lines never collide with real ones.
    """
    fl = F.col("file_line")

    def u(tag):
        return uniform_draw(seed, tag, fl)

    span = 30 * months + 1
    back = F.floor(u("day") * F.lit(span)).cast("int")
    new_date = F.date_sub(F.lit(as_of), back).cast("timestamp_ntz")
    invoice = F.concat(F.lit("SYN"), (F.lit(100000) + F.floor(u("inv") * F.lit(900000))).cast("bigint").cast("string"))
    price = F.round(
        F.col("unit_price").cast("double") * (F.lit(0.85) + F.lit(0.30) * u("price")), 4
    ).cast("decimal(18,4)")
    qty = F.when(
        F.col("quantity").isNotNull(),
        F.greatest(
            F.lit(1).cast("bigint"),
            (F.col("quantity").cast("double") * (F.lit(0.80) + F.lit(0.40) * u("qty"))).cast("bigint"),
        ),
    )
    return sample.select(
        (-fl).alias("file_line"),
        invoice.alias("invoice_no"),
        "stock_code",
        "description",
        qty.alias("quantity"),
        new_date.alias("invoice_date"),
        price.alias("unit_price"),
        "customer_id",
        "country",
        F.lit(False).alias("is_cancelled"),
        "category",
    )


def augment_lines(
    lines: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    months: int = 18,
    seed: int = 42,
    fraction: float = 0.10,
) -> DataFrame:
    """Clean lines plus their synthetic recent copies, repeats kept.

    The copies are written once, so the result can be read again as cheaply as ``lines``.
    """
    synthetic = materialize(perturb_lines(sample_lines(lines, fraction, seed), as_of, months, seed), "synthetic-sales")
    return lines.select(*CLEAN_COLUMNS).unionByName(synthetic)


def _u_sql(tag: str, seed: int = 42) -> str:
    return f"(('0x' || left(md5('{seed}|{tag}|' || CAST(file_line AS VARCHAR)), 8))::BIGINT / 4294967296.0)"


# Equivalent DuckDB SQL over ``invoice_lines``.
SAMPLE_LINES_SQL = f"""
SELECT * FROM ({CLEAN_LINES_SQL}) c WHERE NOT is_cancelled AND {_u_sql('pick')} < 0.10
"""

PERTURB_LINES_SQL = f"""
SELECT -file_line AS file_line,
  'SYN' || CAST(100000 + CAST(floor({_u_sql('inv')} * 900000) AS BIGINT) AS VARCHAR) AS invoice_no,
  stock_code, description,
  CASE WHEN quantity IS NOT NULL THEN greatest(1, CAST(trunc(CAST(quantity AS DOUBLE) * (0.80 + 0.40 * {_u_sql('qty')})) AS BIGINT)) END AS quantity,
  CAST(DATE '{DEFAULT_AS_OF}' - CAST(floor({_u_sql('day')} * 541) AS INTEGER) AS TIMESTAMP) AS invoice_date,
  CAST(round(CAST(unit_price AS DOUBLE) * (0.85 + 0.30 * {_u_sql('price')}), 4) AS DECIMAL(18,4)) AS unit_price,
  customer_id, country, false AS is_cancelled, category
FROM ({SAMPLE_LINES_SQL}) s
"""

AUGMENT_LINES_SQL = f"SELECT * FROM ({CLEAN_LINES_SQL}) c UNION ALL SELECT * FROM ({PERTURB_LINES_SQL}) p"
