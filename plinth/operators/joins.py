"""Joins of a large table to a small, size-checked side.

Aggregated sides (fences, brackets, model coefficients, code tables) have one row per group
and target. A side is broadcast by hint only when the caller knows its row count and it is
under ``BROADCAST_ROW_LIMIT``. With ``measure``, the small side is written as a table first: Spark
then knows its bytes when it plans, and broadcasts it below ``spark.sql.autoBroadcastJoinThreshold``
without moving the large side. Every other join is a shuffle join, which adaptive execution may
still turn into a broadcast, and whose skewed partitions it splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.session import new_output_dir

BROADCAST_ROW_LIMIT = 1_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    small_rows: int | None = None,
    measure: bool = False,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``on`` with null-safe key equality.

    Key columns appear once, taken from ``big``. With no key the small side must hold a
    bounded number of rows (one row per target of an aggregate); it is attached to every row
    through a constant key and broadcast.
    """
    on = list(on)
    if not on:
        left = big.withColumn("_jk", F.lit(1))
        right = F.broadcast(small.withColumn("_jk", F.lit(1)))
        return left.join(right, "_jk", how).drop("_jk")
    if measure:
        path = new_output_dir(small.sparkSession, "join-side")
        small.write.parquet(path)
        small = small.sparkSession.read.parquet(path)
    b = big.alias("_b")
    s = small.alias("_s")
    if small_rows is not None and small_rows <= BROADCAST_ROW_LIMIT:
        s = F.broadcast(s)
    cond = None
    for c in on:
        e = F.col(f"_b.`{c}`").eqNullSafe(F.col(f"_s.`{c}`"))
        cond = e if cond is None else cond & e
    joined = b.join(s, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined.select(*[F.col(f"_b.`{c}`").alias(c) for c in big.columns])
    small_cols = [c for c in small.columns if c not in on]
    big_cols = [c for c in big.columns]
    return joined.select(*[F.col(f"_b.`{c}`").alias(c) for c in big_cols], *[F.col(f"_s.`{c}`").alias(c) for c in small_cols])
