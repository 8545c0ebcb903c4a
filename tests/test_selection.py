"""Keys at positions of an order equal those of a full sort, at any sample size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.functions.selection import group_of, keys_at


@pytest.mark.parametrize("sample", [100, 1000, 100_000])
def test_keys_at_positions(spark, sample):
    # half of the rows share one value, and codes share a long beginning
    df = spark.range(3000).select(
        F.when(F.col("id") % 2 == 0, F.lit(7)).otherwise(F.col("id") % 101).alias("v"),
        F.format_string("customer-%05d", (F.col("id") * 7919) % 3000).alias("code"),
    )
    rows = sorted((r.v, r.code) for r in df.collect())
    positions = [1, 600, 601, 1500, 2999, 3000]
    found = keys_at(df, {"by value": ["v", "code"], "by code": ["code"]}, positions, sample)
    assert found["by value"] == [rows[p - 1] for p in positions]
    assert found["by code"] == [(sorted(c for _, c in rows)[p - 1],) for p in positions]


def test_groups_from_cuts(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "v int")
    found = {r.v: r.g for r in df.select("v", group_of(df, ["v"], [(2,), (2,), (5,)]).alias("g")).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 4, 7: 4}
    assert keys_at(df.limit(0), {"v": ["v"]}, []) == {"v": []}
