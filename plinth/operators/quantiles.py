"""Exact order statistics and quantiles with bounded memory per task.

``F.percentile`` is exact but keeps every distinct value of a group in one aggregation
buffer, which does not survive a group holding a third of a 100 TB table. Here an exact
rank is found in passes:

1. a bounded ``percentile_approx`` sketch per group gives a grid of approximate quantiles;
2. each target rank is bracketed by grid values a few steps either side, and one exact
   counting aggregate (partial aggregation on the map side) checks that the bracket holds
   the rank and how many rows lie below and inside it;
3. a bracket whose rows all share one value is answered at once; a bracket of at most
   ``max_bracket`` rows is sorted inside one aggregation buffer of that bounded size;
   any larger bracket becomes the candidate set of the next pass, about ``grid / 4`` times
   smaller than the last.

Only per-group sketches and per-target brackets (one row per group and target) are
broadcast, and their row count is checked before broadcasting. Approximate sketches may
differ between evaluations, so the brackets and their verified counts are reliable
checkpoints: every later step reads the same brackets the decisions were made on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.operators.joins import join_small
from plinth.operators.ordering import running_totals
from plinth.session import new_output_dir

GRID = 1000
ACCURACY = 10000
MAX_BRACKET = 200_000
MAX_PASSES = 8
_BRACKET_STEPS = 2


def _grid_probs(grid: int) -> list[float]:
    return [i / grid for i in range(grid + 1)]


def select_ranks(
    values: DataFrame,
    value: str,
    by: Sequence[str],
    make_targets: Callable[[DataFrame], DataFrame],
    *,
    grid: int = GRID,
    accuracy: int = ACCURACY,
    max_bracket: int = MAX_BRACKET,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """The value at given zero-based ranks of ``value`` within each group of ``by``.

    ``values`` holds ``by`` columns and a non-null, orderable ``value``. ``make_targets``
    receives the group sizes ``(by..., m)`` and returns ``(by..., tid, k)`` with
    ``0 <= k < m``. The result has one row ``(by..., tid, value)`` per target.
    """
    by = list(by)
    spark = values.sparkSession
    probs = _grid_probs(grid)
    cand = values.select(*by, F.col(value).alias("_v"))
    key = list(by)
    targets: DataFrame | None = None
    finished: list[DataFrame] = []

    for _ in range(max_passes):
        sketch = cand.groupBy(*key).agg(
            F.count(F.lit(1)).alias("_m"),
            F.percentile_approx("_v", probs, accuracy).alias("_g"),
        ).where(F.col("_m") > 0)
        if targets is None:
            targets = make_targets(sketch.select(*key, F.col("_m").alias("m"))).select(*key, "tid", F.col("k").alias("_k"))
            joined = join_small(targets, sketch, key)
            tkey = key + ["tid"]
        else:
            joined = join_small(targets, sketch, key)
            tkey = key
        step = F.floor(F.col("_k") / F.greatest(F.col("_m") - 1, F.lit(1)) * grid).cast("int")
        lo_idx = step - _BRACKET_STEPS
        hi_idx = step + _BRACKET_STEPS
        brackets = joined.select(
            *tkey,
            "_k",
            F.when(lo_idx > 0, F.element_at("_g", lo_idx + 1)).alias("_lo"),
            F.when(hi_idx < grid, F.element_at("_g", hi_idx + 1)).alias("_hi"),
        ).checkpoint(eager=True)
        n_brackets = brackets.count()

        wanted = brackets.withColumn("_t", F.col("tid"))
        # All brackets of a key travel in one row, so no value is repeated for each rank.
        packed = wanted.groupBy(*key).agg(F.collect_list(F.struct("_t", "_k", "_lo", "_hi")).alias("_b"))
        most = 1 if "tid" in key else (wanted.groupBy(*key).count().agg(F.max("count")).first()[0] or 1)
        counts = []
        for i in range(most):
            b = F.get("_b", F.lit(i))
            below = b["_lo"].isNotNull() & (F.col("_v") < b["_lo"])
            inside = F.when(~below & (b["_hi"].isNull() | (F.col("_v") <= b["_hi"])), F.col("_v"))
            counts += [
                F.count_if(below).alias(f"_below{i}"), F.count(inside).alias(f"_inside{i}"),
                F.min(inside).alias(f"_min{i}"), F.max(inside).alias(f"_max{i}"),
            ]
        counted = join_small(cand, packed, key, small_rows=n_brackets).groupBy(*key).agg(F.first("_b").alias("_b"), *counts)
        each = [
            F.struct(
                *[F.get("_b", F.lit(i))[c].alias(c) for c in ("_t", "_k", "_lo", "_hi")],
                *[F.col(f"{c}{i}").alias(n) for c, n in (("_below", "_below"), ("_inside", "_inside"), ("_min", "_min_in"), ("_max", "_max_in"))],
            )
            for i in range(most)
        ]
        status = counted.select(*by, F.inline(F.array(*each))).where(F.col("_t").isNotNull()).withColumnRenamed("_t", "tid")
        status = status.withColumn("_rel", F.col("_k") - F.col("_below")).checkpoint(eager=True)
        one_value = F.col("_min_in") == F.col("_max_in")
        small = F.col("_inside") <= max_bracket
        broken, n_sort, n_narrow = status.agg(
            F.count_if((F.col("_rel") < 0) | (F.col("_rel") >= F.col("_inside"))),
            F.count_if(~one_value & small),
            F.count_if(~one_value & ~small),
        ).first()
        if broken:
            raise RuntimeError("approximate quantile sketch missed its rank bound; raise the sketch accuracy")
        finished.append(status.where(one_value).select(*tkey, F.col("_min_in").alias("value")))

        def inside_of(ranks: DataFrame, n: int) -> DataFrame:
            """The candidates in the bracket of each rank, with the rank's columns."""
            rest = [c for c in ranks.columns if c not in key]
            joined = join_small(cand, ranks.groupBy(*key).agg(F.collect_list(F.struct(*rest)).alias("_b")), key, small_rows=n)
            v = F.col("_v")
            held = F.filter("_b", lambda b: (b["_lo"].isNull() | (v >= b["_lo"])) & (b["_hi"].isNull() | (v <= b["_hi"])))
            return joined.select(*key, "_v", F.inline(held))

        to_sort = status.where(~one_value & small).select(*tkey, "_lo", "_hi", "_rel")
        if n_sort:
            sorted_vals = (
                inside_of(to_sort, n_sort)
                .groupBy(*tkey, "_rel")
                .agg(F.sort_array(F.collect_list("_v")).alias("_arr"))
                .select(*tkey, F.element_at("_arr", F.col("_rel").cast("int") + 1).alias("value"))
            )
            finished.append(sorted_vals)

        narrow = status.where(~one_value & ~small).select(*tkey, "_lo", "_hi", F.col("_rel").alias("_k"))
        if not n_narrow:
            break
        cand = inside_of(narrow, n_narrow).select(*tkey, "_v")
        targets = narrow.select(*tkey, "_k")
        key = tkey
    else:
        raise RuntimeError("exact rank selection did not converge within the pass limit")

    out = finished[0]
    for f in finished[1:]:
        out = out.unionByName(f)
    return out


def quantile_targets(probs: Sequence[float], by: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Targets for linear interpolation at zero-based position ``p * (m - 1)``:
    ranks ``floor`` (tid 2j) and ``ceil`` (tid 2j + 1) of each probability j."""

    def make(counts: DataFrame) -> DataFrame:
        rows = []
        for j, p in enumerate(probs):
            pos = F.lit(float(p)) * (F.col("m") - 1)
            rows.append(F.struct(F.lit(2 * j).alias("tid"), F.floor(pos).cast("long").alias("k")))
            rows.append(F.struct(F.lit(2 * j + 1).alias("tid"), F.ceil(pos).cast("long").alias("k")))
        return counts.select(*by, F.inline(F.array(*rows)))

    return make


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    *,
    count_name: str | None = None,
    max_bracket: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly at ``p * (n - 1)``.

    Nulls are skipped. Returns one row per group of ``df`` (one row when ``by`` is empty),
    with null quantiles where a group has no value, and optionally its non-null count.

    ``max_bracket`` (default ``MAX_BRACKET``) bounds how many values a task sorts for a rank; the
    result is the same for every bound.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).alias("_qv")).where(F.col("_qv").isNotNull())
    ranks = select_ranks(vals, "_qv", by, quantile_targets(probs, by), max_bracket=max_bracket or MAX_BRACKET)
    wide = ranks.groupBy(*by).agg(
        *[F.max(F.when(F.col("tid") == t, F.col("value"))).alias(f"_r{t}") for t in range(2 * len(probs))]
    )
    stats = join_small(df.groupBy(*by).agg(F.count(value).alias("_n")), wide, by, how="left")
    cols = []
    for j, (p, name) in enumerate(zip(probs, names)):
        lo = F.col(f"_r{2 * j}").cast("double")
        hi = F.col(f"_r{2 * j + 1}").cast("double")
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        cols.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return stats.select(*by, *([F.col("_n").alias(count_name)] if count_name else []), *cols)


def grouped_medians(df: DataFrame, value: str, by: Sequence[str], name: str = "median") -> DataFrame:
    """The exact median of ``value`` for each group with a value, for any number and size of groups.

    Equal values are counted first. The counts are then summed up in order of group and value over all
    tasks, so neither a group nor a common value is ever held by one task. An even number of values
    gives the mean of the middle two. Nulls are skipped.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_x")).agg(F.count(F.lit(1)).alias("_c"))
    placed = running_totals(counts, by, ["_x"], {"_upto": ("sum", F.col("_c"))})
    path = new_output_dir(df.sparkSession, "value-ranks")
    placed.write.parquet(path)
    placed = df.sparkSession.read.parquet(path)
    sizes = placed.groupBy(*by).agg(F.max("_upto").alias("_n"))
    twice = 2 * F.col("_upto")
    middle = join_small(placed, sizes, by, measure=True).groupBy(*by).agg(
        F.min(F.when(twice >= F.col("_n"), F.col("_x"))).alias("_low"), F.min(F.when(twice > F.col("_n"), F.col("_x"))).alias("_high")
    )
    return middle.select(*by, ((F.col("_low") + F.col("_high")) / 2).alias(name))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str], by: Sequence[str] = (), *, rank_error: float = 0.001) -> DataFrame:
    """Quantiles that are input values within ``rank_error * n`` positions of ``p * (n - 1)``.

    One bounded sketch per group (``percentile_approx``); the accuracy is set ten times finer
    than the requested rank error.
    """
    accuracy = int(math.ceil(10.0 / rank_error))
    agg = F.percentile_approx(F.col(value), list(probs), accuracy)
    res = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), agg.alias("_q"))
    return res.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
