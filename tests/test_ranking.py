"""Distributed positions equal a single-window ranking, including with heavy ties."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import ntile_group, quintile_bucket, ratio
from tillroll.functions.ranking import row_positions, value_ranks


def _frame(spark, n=3000):
    # A third of the rows share one value, like one heavy customer group.
    return spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 101).alias("v"),
        F.format_string("c%05d", (F.col("id") * 7919) % n).alias("code"),
    )


def test_row_positions_many_ranges(spark):
    df = _frame(spark)
    got = row_positions(df, ["v", "code"], "pos", ranges=15)
    want = df.withColumn("want", F.row_number().over(Window.orderBy("v", "code")))
    joined = got.join(want, on=["id", "v", "code"])
    assert joined.count() == 3000
    assert joined.where(F.col("pos") != F.col("want")).count() == 0


def test_value_ranks_many_ranges(spark):
    df = _frame(spark)
    got = value_ranks(df, ["v"], "r", ranges=20)
    want = df.withColumn("want", F.rank().over(Window.orderBy("v")))
    joined = got.join(want, on=["id", "v", "code"])
    assert joined.count() == 3000
    assert joined.where(F.col("r") != F.col("want")).count() == 0


def test_quintile_and_ntile_formulas(spark):
    df = spark.range(1, 8).select(F.col("id").alias("p"))
    rows = df.select(quintile_bucket(F.col("p"), F.lit(7)).alias("q"), ntile_group(F.col("p"), F.lit(7)).alias("t"))
    got = [(r.q, r.t) for r in rows.orderBy("p").collect()]
    assert [q for q, _ in got] == [1, 1, 2, 3, 4, 5, 5]
    assert [t for _, t in got] == [1, 1, 2, 2, 3, 4, 5]
    one = spark.range(1).select(quintile_bucket(F.lit(1), F.lit(1)).alias("q")).first().q
    assert one == 1


def test_ratio_rounds_half_away_from_zero(spark):
    cases = [("1.005", 1, 2, 1.01), ("-1.005", 1, 2, -1.01), ("2", 3, 2, 0.67), ("1", 0, 2, None), ("224", 10, 2, 22.4)]
    df = spark.createDataFrame([(n, d) for n, d, _, _ in cases], "n string, d long")
    got = [r.x for r in df.select(ratio(F.col("n").cast("decimal(18,4)"), F.col("d"), 2).alias("x")).collect()]
    assert got == [c[3] for c in cases]


def test_group_medians_with_a_hot_group(spark):
    from decimal import Decimal

    from tillroll.functions.ranking import group_medians

    # One group holds most rows and many distinct prices; others are small, one has an even count.
    rows = [("hot", Decimal(i % 997) / Decimal(100)) for i in range(5000)]
    rows += [("odd", Decimal("1.00")), ("odd", Decimal("3.00")), ("odd", Decimal("2.00"))]
    rows += [("even", Decimal("1.0000")), ("even", Decimal("2.0001")), ("even", None)]
    df = spark.createDataFrame(rows, "g string, v decimal(18,4)")
    got = {r.g: r.m for r in group_medians(df, "g", "v", "m", ranges=50).collect()}
    pdf = df.toPandas().dropna()
    for g, grp in pdf.groupby("g"):
        vals = sorted(grp.v)
        n = len(vals)
        want = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert got[g] == want, (g, got[g], want)


def test_value_ranks_with_null_keys(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, None), (4, 3), (5, 5)], "id int, v int")
    got = {r.id: r.r for r in value_ranks(df, ["v"], "r").collect()}
    assert got == {1: 1, 3: 1, 4: 3, 2: 4, 5: 4}
