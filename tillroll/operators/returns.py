"""Which sales a customer's returns reverse."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.membership import with_possible_match
from tillroll.session import materialize

TAKEN = "return_line bigint, sale_line bigint, customer_id string, stock_code string, units bigint, days_to_return int"


def allocate_returns(lines: DataFrame) -> DataFrame:
    """Units of each returned line by the sold line they came from.

    Within a customer and product, in order of time and then of ``file_line``,
    a return takes its units from the latest earlier sale that has some left,
    then from the one before. Units that no sale covers get a row without
    ``sale_line``. Lines without a customer take no part.

    Only lines of customers and products with a return are shuffled. They
    pass through a task in order, and it remembers only the open sales of the
    customer and product at hand.
    """
    sold = ~F.col("is_cancelled") & (F.col("quantity") > 0)
    returned = F.col("is_cancelled") & (F.col("quantity") < 0)
    moves = lines.where(F.col("customer_id").isNotNull() & (sold | returned)).select(
        "file_line",
        "customer_id",
        "stock_code",
        F.col("quantity").cast("bigint").alias("quantity"),
        F.unix_date(F.to_date("invoice_date")).alias("day"),
        F.col("unit_price").cast("decimal(38,4)").alias("unit_price"),
        "invoice_date",
    )
    moves = materialize(moves, "sold-and-returned")
    keys = moves.where("quantity < 0").select(F.col("customer_id").alias("_customer"), F.col("stock_code").alias("_code"))
    keys = materialize(keys.distinct(), "returned-products")
    hashes = keys.select(F.xxhash64("_customer", "_code"))
    told = with_possible_match(moves, F.xxhash64("customer_id", "stock_code"), hashes, "_maybe").where("_maybe").drop("_maybe")
    same = F.col("customer_id").eqNullSafe(F.col("_customer")) & F.col("stock_code").eqNullSafe(F.col("_code"))
    in_order = (
        told.join(keys, same, "left_semi")
        .repartition("customer_id", "stock_code")
        .sortWithinPartitions("customer_id", "stock_code", "invoice_date", "file_line")
        .drop("invoice_date")
    )

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, open_sales = None, []
        for batch in batches:
            taken = []
            for line, customer, code, quantity, day, price in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (customer, code) != key:
                    key, open_sales = (customer, code), []
                if quantity > 0:
                    open_sales.append((line, quantity, day))
                    continue
                missing = -quantity
                while missing and open_sales:
                    sale, left, sale_day = open_sales.pop()
                    units = min(missing, left)
                    taken.append((line, sale, customer, code, units, day - sale_day, price))
                    missing -= units
                    if left > units:
                        open_sales.append((sale, left - units, sale_day))
                if missing:
                    taken.append((line, None, customer, code, missing, None, price))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.decimal128(38, 4)]
            names = ["return_line", "sale_line", "customer_id", "stock_code", "units", "days_to_return", "unit_price"]
            columns = zip(*taken, strict=True) if taken else [()] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    found = in_order.mapInArrow(take, f"{TAKEN}, unit_price decimal(38,4)")
    return found.withColumn("refund", (F.col("units") * F.col("unit_price")).cast("decimal(38,4)")).drop("unit_price")
