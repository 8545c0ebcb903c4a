"""The bitmap that tells most rows without a key."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.functions.membership import with_possible_match


def test_every_key_is_found_and_few_other_rows(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    keys = rows.where("id % 10 = 3").select("hash")
    told = with_possible_match(rows, F.col("hash"), keys, "maybe")
    assert told.columns == ["id", "hash", "maybe"] and told.count() == 20_000
    assert told.where("id % 10 = 3 AND NOT maybe").count() == 0
    assert told.where("id % 10 <> 3 AND maybe").count() < 1_800  # a tenth of them; one in 32 is expected


def test_without_keys_no_row_matches(spark):
    told = with_possible_match(spark.range(5), F.col("id"), spark.range(0), "maybe")
    assert [r.maybe for r in told.collect()] == [False] * 5
