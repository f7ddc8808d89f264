"""Global order without a single task: numbering, previous values, copies, permutations and
exact-size splits. Inputs come out of a shuffle, so partitioning varies between runs."""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from plinth.operators import ordering


def shuffled(spark, rows, schema, partitions=7):
    return spark.createDataFrame(rows, schema).repartition(partitions)


def test_global_row_index_is_dense_and_ordered(spark):
    rnd = random.Random(1)
    rows = [(f"f{rnd.randint(0, 30):02d}", rnd.randint(0, 10_000)) for _ in range(3000)]
    rows = list(dict.fromkeys(rows))
    df = shuffled(spark, rows, "file string, line long").groupBy("file", "line").count()
    got = ordering.global_row_index(df, ["file", "line"], name="i", num_partitions=11).toPandas()
    assert sorted(got["i"]) == list(range(1, len(rows) + 1))
    expected = sorted(rows)
    got = got.sort_values("i")
    assert list(zip(got["file"], got["line"])) == expected


def test_lag_in_order_matches_shift_with_empty_partitions(spark):
    rows = [(i, float(i * i % 17) if i % 5 else None) for i in range(40)]
    df = shuffled(spark, rows, "k long, v double")
    got = ordering.lag_in_order(df, "v", ["k"], name="prev", num_partitions=64).toPandas().sort_values("k")
    expected = pd.Series([r[1] for r in rows]).shift(1)
    for a, b in zip(got["prev"], expected):
        assert (a is None or (isinstance(a, float) and math.isnan(a))) == pd.isna(b)
        if not pd.isna(b):
            assert a == b


def test_number_copies_counts_each_copy_once(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_COPY_CHUNK", 3)
    rows = [(1, "a")] * 10 + [(2, "b")] * 2 + [(3, None)]
    df = shuffled(spark, rows, "id long, tag string")
    got = ordering.number_copies(df, ["id"], payload=["tag"]).toPandas()
    assert sorted(got[got["id"] == 1]["copy_no"]) == list(range(1, 11))
    assert sorted(got[got["id"] == 2]["copy_no"]) == [1, 2]
    assert len(got) == len(rows)


def test_split_has_exact_test_share_per_group(spark):
    rows = [(g, i) for g, size in [("hot", 1503), ("small", 11), ("one", 1), ("mid", 15)] for i in range(size)]
    df = shuffled(spark, rows, "g string, i long").groupBy("g", "i").count()
    got = ordering.train_test_split(df, ["g", "i"], 0.2, 42, by=["g"]).groupBy("g").agg(
        F.count_if("is_test").alias("t"), F.count("*").alias("n")
    )
    for r in got.collect():
        assert r["t"] == math.ceil(r["n"] / 5), r


def test_seeded_positions_do_not_depend_on_partitioning(spark):
    rows = [(i % 97, i) for i in range(2000)]
    a = ordering.seeded_positions(shuffled(spark, rows, "g long, i long", 3), ["g", "i"], 42).toPandas()
    b = ordering.seeded_positions(shuffled(spark, rows, "g long, i long", 13), ["g", "i"], 42).toPandas()
    assert sorted(a["position"]) == list(range(1, 2001))
    merged = a.merge(b, on=["g", "i"])
    assert (merged["position_x"] == merged["position_y"]).all()


def test_running_max_before_matches_brute_force_across_batches(spark):
    rnd = random.Random(2)
    rows = []
    for _ in range(1500):
        k = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 40)}"
        rows.append((k, rnd.randint(0, 200), rnd.choice([None] + list(range(60)))))
    df = shuffled(spark, rows, "k string, t long, v long", 5)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = ordering.running_max_before(df, "v", ["k"], ["t"], name="m", num_partitions=13).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    best = {}
    for k, t, v in rows:
        earlier = [v2 for k2, t2, v2 in rows if k2 == k and t2 < t and v2 is not None]
        best[(k, t)] = max(earlier) if earlier else None
    assert len(got) == len(rows)
    assert all(r["m"] == best[(r["k"], r["t"])] for r in got)


def test_running_totals_use_more_tasks_for_more_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ordering, "RANGE_ROWS", 50)
    monkeypatch.setattr(ordering, "new_output_dir", lambda *_: f"{tmp_path}/ranges")
    df = spark.range(2000).select((F.col("id") % 3).alias("k"), "id")
    got = ordering.running_totals(df, ["k"], ["id"], {"s": ("sum", F.col("id"))}).collect()
    assert all(r.s == sum(range(r.k, r.id + 1, 3)) for r in got) and len(got) == 2000
    assert spark.read.parquet(f"{tmp_path}/ranges").groupBy("_pid").count().agg(F.max("count")).first()[0] <= 150
