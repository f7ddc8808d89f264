"""Global order without a single task: row numbers, previous-row values, copy numbers,
seeded permutations and exact-size splits.

A window without ``partitionBy`` moves every row into one task. Instead rows are range
partitioned on the order key and sorted within partitions; ``monotonically_increasing_id``
then holds each row's position inside its partition (partition index in the upper bits), and
a table of per-partition counts (one row per partition) gives each partition's offset. The
range boundaries are sampled from the input, whose row order after a shuffle varies between
evaluations, so the numbered partitions are checkpointed once (a reliable checkpoint in the
shared checkpoint folder) and both the counts and the rows read that copy; a lost executor
then re-reads it rather than re-sampling. The order key must be unique or carry a
tie-breaker, otherwise a value repeated in a third of the rows lands in one partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.functions.random import row_hash
from plinth.operators.joins import join_small
from plinth.session import new_output_dir

_LOCAL_BITS = 33
#: Rows of a range that one task sorts for running totals.
RANGE_ROWS = 500_000


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sorted_partitions(df: DataFrame, order: Sequence[Column | str], num_partitions: int | None) -> DataFrame:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return (
        df.repartitionByRange(_partitions(df, num_partitions), *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
    )


def global_row_index(
    df: DataFrame, order: Sequence[Column | str], name: str = "row_index", num_partitions: int | None = None
) -> DataFrame:
    """Add consecutive positions 1..n in ``order`` (ascending, nulls first)."""
    ranked = _sorted_partitions(df, order, num_partitions).withColumn("_mid", F.monotonically_increasing_id())
    ranked = ranked.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS))
    ranked = ranked.checkpoint(eager=True)
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # Exclusive prefix sum over at most num_partitions rows.
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    n_parts = _partitions(df, num_partitions)
    out = join_small(ranked, offsets, ["_pid"], small_rows=n_parts)
    return out.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1).cast("long")).drop(
        "_pid", "_mid", "_local", "_off"
    )


def lag_in_order(
    df: DataFrame,
    values: str | Sequence[str],
    order: Sequence[str],
    name: str | Sequence[str] = "prev",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the previous row's ``values`` in ``order`` (null for the first row) as ``name``.

    Windows give the previous row within each range partition. The first row of a partition takes the
    last values of the nearest partition before it, from a table with one row per partition.
    """
    values = [values] if isinstance(values, str) else list(values)
    names = [name] if isinstance(name, str) else list(name)
    cols = list(dict.fromkeys([*order, *values]))
    ranked = _sorted_partitions(df.select(*cols), order, num_partitions).checkpoint(eager=True)
    within = Window.partitionBy("_pid").orderBy(*order)
    shifted = ranked.withColumns({n: F.lag(v).over(within) for v, n in zip(values, names)} | {"_at": F.row_number().over(within)})
    # A struct around the values keeps a null in the last row apart from a partition without rows.
    last = F.max_by(F.struct(*[F.col(v).alias(n) for v, n in zip(values, names)]), F.struct(*order))
    tails = ranked.groupBy("_pid").agg(last.alias("_last"))
    carried = tails.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_carry"))
    joined = join_small(shifted, carried, ["_pid"], small_rows=_partitions(df, num_partitions))
    first = F.col("_at") == 1
    return joined.withColumns({n: F.when(first, F.col("_carry")[n]).otherwise(F.col(n)) for n in names}).drop("_pid", "_at", "_carry")


def running_max_before(
    df: DataFrame,
    value: str,
    key: Sequence[str],
    order: Sequence[str],
    name: str = "max_before",
    num_partitions: int | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Add the greatest non-null numeric ``value`` among earlier rows (in ``order``) with the
    same ``key``; null when there is none (compare times as epoch microseconds). Rows that tie in ``order`` do not see each other.

    Rows equal in key and order are first reduced to their maximum. No task holds more than its range
    of rows, even for a key holding a third. ``extra`` columns are carried through unchanged.
    """
    at = [*key, *order]
    runs = df.groupBy(*at).agg(F.max(value).alias("_most"))
    before = running_totals(runs, key, order, {name: ("max", F.col("_most"))}, before=True, num_partitions=num_partitions)
    cols = list(dict.fromkeys([*at, value, *extra]))
    return join_small(df.select(*cols), before.drop("_most"), at, how="left")


#: How a running value goes on from the total of the rows before it.
_JOINED = {
    "sum": lambda before, here: F.coalesce(before + here, before, here),
    "max": F.greatest,
    "min": F.least,
    "bit_xor": lambda before, here: F.coalesce(before.bitwiseXOR(here), before, here),
}


def running_totals(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, tuple[str, Column]],
    *,
    before: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running aggregates over the rows of the same ``key`` in ``order`` (nulls first).

    ``totals`` maps a column name to an aggregate (sum, max, min or bit_xor) and its value. Each
    covers the rows up to and including the row itself, or with ``before`` only those ahead of it
    (null for the first). Rows equal in key and order follow each other in no set order.

    Rows are range partitioned on key and order and written. Windows then run within a partition
    and key, so a key that holds a third of all rows is spread over many tasks, and what its earlier
    partitions add up to comes from a table of the keys that span partitions, at most one for each
    partition. Unless ``num_partitions`` is given, their number grows with the rows, so that the memory
    of a task does not.
    """
    key, spark = list(key), df.sparkSession
    usual = _partitions(df, None)
    n_parts = num_partitions or max(usual, df.count() // RANGE_ROWS + 1)
    values = {f"_v{i}": (name, how, value) for i, (name, (how, value)) in enumerate(totals.items())}
    path = new_output_dir(spark, "running-totals")
    placed = df.withColumns({v: value for v, (_, _, value) in values.items()}).repartitionByRange(n_parts, *key, *order)
    placed.withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    table = spark.read.parquet(path)

    ends = table.groupBy("_pid").agg(F.min(F.struct(*key)).alias("_a"), F.max(F.struct(*key)).alias("_b"))
    ends = ends.select("_pid", F.explode(F.array_distinct(F.array("_a", "_b"))).alias("_k")).select("_pid", "_k.*")
    spanning = ends.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    parts = join_small(table, spanning, key, small_rows=n_parts).groupBy("_pid", *key)
    parts = parts.agg(*[getattr(F, how)(v).alias(v) for v, (_, how, _) in values.items()])
    earlier = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        "_pid", *key, *[getattr(F, how)(v).over(earlier).alias(f"_before{v}") for v, (_, how, _) in values.items()]
    )
    rows = Window.partitionBy("_pid", *key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    dealt = table.repartition(n_parts, "_pid", *key) if n_parts > usual else table
    here = dealt.withColumns({v: getattr(F, how)(v).over(rows) for v, (_, how, _) in values.items()})
    # A key spans partitions without a gap, so at most two keys of each partition are carried.
    joined = join_small(here, carried, ["_pid", *key], how="left", small_rows=2 * n_parts)
    return joined.select(
        *df.columns, *[_JOINED[how](F.col(f"_before{v}"), F.col(v)).alias(name) for v, (name, how, _) in values.items()]
    )


_COPY_CHUNK = 100_000


def number_copies(df: DataFrame, keys: Sequence[str], name: str = "copy_no", payload: Sequence[str] = ()) -> DataFrame:
    """One row per input row with ``copy_no`` numbering rows with equal ``keys`` from 1.

    Rows sharing ``keys`` must be identical copies; ``payload`` columns are carried from any
    of them. Copies are counted per key with map-side partial aggregation, then expanded
    again. A key with more than ``_COPY_CHUNK`` copies is first expanded into chunks spread
    over tasks, so a key holding a third of all rows does not expand in one task.
    """
    keys = list(keys)
    payload = [c for c in payload if c not in keys]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"), *[F.first(c).alias(c) for c in payload])
    small = counts.where(F.col("_c") <= _COPY_CHUNK).select(
        *keys, *payload, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_c"))).alias(name)
    )
    big = counts.where(F.col("_c") > _COPY_CHUNK).select(
        *keys,
        *payload,
        "_c",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_c") - 1) / _COPY_CHUNK).cast("long"))).alias("_chunk"),
    )
    big = big.repartition("_chunk", *keys).select(
        *keys,
        *payload,
        F.explode(
            F.sequence(
                F.col("_chunk") * _COPY_CHUNK + 1,
                F.least(F.col("_c"), (F.col("_chunk") + 1) * _COPY_CHUNK),
            )
        ).alias(name),
    )
    return small.unionByName(big).withColumn(name, F.col(name).cast("int"))


def seeded_positions(
    df: DataFrame, key: Sequence[str], seed: int, name: str = "position", by: Sequence[str] = ()
) -> DataFrame:
    """A repeatable random permutation: positions 1..n (per group of ``by``) ordered by a hash
    of the seed and the unique row ``key``, the key breaking hash ties."""
    key = list(key)
    by = list(by)
    h = row_hash(seed, *key)
    x = df.withColumn("_h", h)
    idx = global_row_index(x, [*by, "_h", *key], name="_gidx")
    if not by:
        return idx.withColumnRenamed("_gidx", name).drop("_h")
    starts = idx.groupBy(*by).agg(F.min("_gidx").alias("_start"))
    out = join_small(idx, starts, by, measure=True)
    return out.withColumn(name, F.col("_gidx") - F.col("_start") + 1).drop("_gidx", "_start", "_h")


def train_test_split(
    df: DataFrame, key: Sequence[str], test_size: float = 0.2, seed: int = 42, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_test``: exactly ``ceil(test_size * n)`` rows per group are test rows, chosen
    by the seeded permutation of the unique row ``key``.

    Rows are numbered once in (group, hash, key) order; one aggregation gives each group's
    first number and size, so a row's position in its group is its number minus the start.
    """
    key = list(key)
    by = list(by)
    x = df.withColumn("_h", row_hash(seed, *key))
    idx = global_row_index(x, [*by, "_h", *key], name="_gidx")
    stats = idx.groupBy(*by).agg(F.min("_gidx").alias("_start"), F.count(F.lit(1)).alias("_n"))
    out = join_small(idx, stats, by, measure=True)
    share = Fraction(test_size).limit_denominator(1_000_000)
    # ceil(test_size * n) in integer arithmetic: 0.2 * 15 is 3.0000000000000004 in floating point.
    n_test = F.floor((F.col("_n") * share.numerator + (share.denominator - 1)) / share.denominator)
    position = F.col("_gidx") - F.col("_start") + 1
    return out.withColumn("is_test", position <= n_test).drop("_gidx", "_start", "_n", "_h")


def head_rows(df: DataFrame, n: int, order: Sequence[str], position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position from 1 (a top-k: each task keeps
    at most ``n`` rows before the final merge)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(position, F.row_number().over(w))
