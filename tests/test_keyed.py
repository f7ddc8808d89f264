"""Stored tables with one row per key: any number of merges, repeated ones, and what they write."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plinth.sources import keyed

SCHEMA = "k string, n bigint"


def summed(df):
    return df.groupBy("k").agg(F.sum("n").alias("n"))


def rows_of(df) -> dict:
    return {r.k: r.n for r in df.collect()}


def written(spark, path: str, version: int) -> int:
    return spark.read.parquet(path).where(F.col("version") == version).count()


def test_merges_add_up_and_repeat(spark, tmp_path):
    path, rng, expected = f"{tmp_path}/table", random.Random(1), {}
    assert keyed.read_keyed(spark, path, summed) is None
    before = {}
    for version, size in enumerate([1, 400, 0, 3, 2, 5, 1, 1, 1]):
        before[version] = dict(expected)
        batch = [(rng.choice([None, *"abcdefgh"]) if i % 2 else f"key {i}", i) for i in range(size)]
        for k, n in batch:
            expected[k] = expected.get(k, 0) + n
        df = spark.createDataFrame(batch, SCHEMA)
        for _ in range(2):
            assert rows_of(keyed.merge_keyed(df, path, summed, version)) == expected
    for version in (1, 5, 8):
        assert rows_of(keyed.read_keyed(spark, path, summed, version)) == before[version]


def test_small_batches_write_little_and_few_parts_are_read(spark, tmp_path):
    path = f"{tmp_path}/table"
    keyed.merge_keyed(spark.range(20_000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("n")), path, summed)
    for i in range(12):
        keyed.merge_keyed(spark.createDataFrame([(str(i), 1), (f"new {i}", 1)], SCHEMA), path, summed)
    assert all(written(spark, path, v) <= 24 for v in range(1, 13))
    assert len(keyed._live_parts(spark, path, None)[1]) <= 5
    assert keyed.read_keyed(spark, path, summed).count() == 20_012
