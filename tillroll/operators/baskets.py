"""Reports on invoices as baskets, and on how late lines change earlier figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio
from tillroll.operators.views import MONEY, sales
from tillroll.session import materialize


def invoice_size_distribution(fact: DataFrame) -> DataFrame:
    """Invoices, lines and revenue by invoice size, in powers of two of the units sold.

    ``size_from`` is the largest power of two not above an invoice's units, or
    0 when it has less than one unit. Wholesale shows in the upper classes.
    """
    invoices = sales(fact).groupBy("invoice_no").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).cast(MONEY).alias("revenue"),
    )
    # the number of binary digits is exact, unlike a logarithm
    size = F.when(F.col("units") < 1, F.lit(0)).otherwise(
        F.expr("shiftleft(1L, length(bin(units)) - 1)")
    )
    classes = invoices.groupBy(size.cast("bigint").alias("size_from")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    # at most 64 classes share the window over all of them
    whole = F.sum("revenue").over(Window.partitionBy()).cast("double")
    return classes.select(
        "size_from",
        "invoices",
        "lines",
        "revenue",
        ratio(F.col("lines"), F.col("invoices"), 2).alias("lines_per_invoice"),
        ratio(F.col("revenue"), F.col("invoices"), 2).alias("revenue_per_invoice"),
        F.when(whole != 0, F.col("revenue").cast("double") / whole).alias("revenue_share"),
    ).orderBy("size_from")


def bought_together(fact: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products that share at least ``min_support`` of all baskets, in both directions.

    A pair can only be that frequent if both products are, so rare products
    are dropped before any pair is made. At most ``average basket size /
    min_support`` products remain, whatever the number of invoices.
    """
    baskets = materialize(
        sales(fact).where(F.col("quantity") > 0).select("invoice_no", "stock_code").distinct(), "baskets"
    )
    n = baskets.select("invoice_no").distinct().count()
    least = F.lit(min_support) * F.lit(n) - F.lit(1e-9)
    single = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("holding")).where(F.col("holding") >= least)
    single = materialize(single, "frequent-products")
    frequent = baskets.join(single.select("stock_code"), on="stock_code", how="left_semi")
    codes = frequent.groupBy("invoice_no").agg(F.array_sort(F.collect_list("stock_code")).alias("codes"))
    # each unordered pair once per basket; partial sums keep one row per pair and task
    pairs = codes.select(F.posexplode("codes").alias("at", "a"), "codes").select(
        "a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("b")
    )
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least)
    both = counted.select(
        "baskets", F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))).alias("p")
    ).select(F.col("p.x").alias("stock_code"), F.col("p.y").alias("with_code"), "baskets")
    with_counts = both.join(single, on="stock_code").join(
        single.select(F.col("stock_code").alias("with_code"), F.col("holding").alias("with_holding")), on="with_code"
    )
    together, total = F.col("baskets").cast("double"), F.lit(float(n))
    return with_counts.select(
        "stock_code",
        "with_code",
        "baskets",
        (together / total).alias("support"),
        (together / F.col("holding")).alias("confidence"),
        (together * total / (F.col("holding").cast("double") * F.col("with_holding"))).alias("lift"),
    )


def revenue_restatements(fact: DataFrame) -> DataFrame:
    """How each month's revenue grew with the months in which its lines landed.

    ``fact`` holds sales lines with their ``loaded_at``. The window runs over
    one row for each pair of months, so its size is bounded by the calendar.
    """
    amount = F.coalesce(F.col("total_amount"), F.lit(0))
    # the calendar month in UTC, whatever the session's time zone
    landed = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    added = sales(fact).groupBy(F.trunc("date_id", "month").alias("month"), F.trunc(landed, "month").alias("load_month")).agg(
        F.count(F.lit(1)).alias("lines_added"), F.sum(amount).cast(MONEY).alias("revenue_added")
    )
    month = Window.partitionBy("month")
    so_far = month.orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.sum("revenue_added").over(month).cast("double")
    known = F.sum("revenue_added").over(so_far).cast(MONEY)
    return added.select(
        "month",
        "load_month",
        "lines_added",
        "revenue_added",
        known.alias("revenue_known"),
        F.when(whole != 0, known.cast("double") / whole).alias("share_known"),
    ).orderBy("month", "load_month")
