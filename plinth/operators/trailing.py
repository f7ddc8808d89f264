"""Exact medians over sliding windows of time, for groups of any size.

The median of a window is found by its rank. A group small enough for a task is answered there, for many
windows at once. A larger one is split by value: counting how many values of each part lie in a window
tells which part holds its rank, and the search goes on there. Neither a group that holds a third of all
rows nor a value repeated as often is ever gathered in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from plinth.operators.joins import join_small
from plinth.operators.ordering import running_totals
from plinth.session import new_output_dir

#: Points up to which a group is answered in one task, and searches that share a copy of them.
GROUP_POINTS, SEARCHES_AT_ONCE = 200_000, 200_000
#: Values at which a larger group is split in one round.
CUTS = 9


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _counts_in_windows(points: DataFrame, searches: DataFrame, kinds: list[Column]) -> DataFrame:
    """For each ``search``, how many points of its group and window meet each of ``kinds``, as ``counts``."""
    ends = F.array(*[F.struct(F.col(f"search.{c}").alias("at"), F.lit(sign).alias("sign")) for c, sign in (("start", -1), ("end", 1))])
    totals = {f"_c{i}": F.coalesce(kind.cast("long"), F.lit(0)) for i, kind in enumerate(kinds)}
    rows = points.select("group", "at", F.lit(True).alias("is_point"), *[v.alias(c) for c, v in totals.items()])
    rows = rows.unionByName(searches.select("group", "search", F.inline(ends)).withColumn("is_point", F.lit(False)), allowMissingColumns=True)
    # The end of a window comes before the points of the same time.
    seen = running_totals(rows, ["group"], ["at", "is_point"], {f"_upto{c}": ("sum", F.col(c)) for c in totals})
    inside = [F.sum(F.col("sign") * F.coalesce(f"_upto{c}", F.lit(0))) for c in totals]
    return seen.where("NOT is_point").groupBy("group", "search").agg(F.array(*inside).alias("counts"))


def kth_in_ranges(values: np.ndarray, first: np.ndarray, last: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The ``k``-th smallest (from 0) of ``values[first:last]``, for many ranges at once.

    The bits of the answer's rank are settled from the top: values are dealt stably by their bit, and each
    range follows its side of the deal (a wavelet matrix).
    """
    order = np.argsort(values, kind="stable")
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(values))
    found = np.zeros(len(k), np.int64)
    for bit in reversed(range(len(values).bit_length())):
        low = (ranks >> bit & 1) == 0
        lows = np.concatenate([[0], np.cumsum(low)])
        a, b = lows[first], lows[last]
        down = k < b - a
        found += np.where(down, 0, 1 << bit)
        k = np.where(down, k, k - (b - a))
        first, last = np.where(down, a, lows[-1] + first - a), np.where(down, b, lows[-1] + last - b)
        ranks = np.concatenate([ranks[low], ranks[~low]])
    return values[order[found]]


def _answer(searches: pa.Table, points: pa.Table) -> pa.Table:
    """Add the value that each search looks for, among the points of several groups."""
    points = points.sort_by([("group", "ascending"), ("at", "ascending")])
    at, values = points["at"].to_numpy(), points["value"].to_numpy()
    search = searches["search"].combine_chunks()
    start, end, k = (pc.struct_field(search, c).to_numpy(zero_copy_only=False) for c in ("start", "end", "k"))
    names = points["group"].to_pandas()
    held = {g: (rows[0], rows[-1] + 1) for g, rows in names.groupby(names).indices.items()}
    first, last = np.zeros(len(k), np.int64), np.zeros(len(k), np.int64)
    wanted = searches["group"].to_pandas()
    for group, rows in wanted.groupby(wanted).indices.items():
        a, b = held[group]
        first[rows], last[rows] = (a + np.searchsorted(at[a:b], side[rows]) for side in (start, end))
    found = kth_in_ranges(values, first, last, k) if len(k) else np.zeros(0)
    return pa.table({"search": search, "value": pa.array(found, pa.float64())})


def _in_tasks(points: DataFrame, searches: DataFrame, n_points: int) -> DataFrame:
    """Answer searches in groups that fit a task; small groups share one."""
    parts = searches.groupBy("group").agg((F.floor(F.count(F.lit(1)) / SEARCHES_AT_ONCE) + 1).cast("int").alias("_parts"))
    parts = _written(parts, "trailing-parts")
    pack = F.pmod(F.xxhash64("group"), F.lit(n_points // GROUP_POINTS * 4 + 8)).alias("pack")
    left = join_small(searches, parts, ["group"]).select("group", "search", pack, F.pmod(F.xxhash64("search"), F.col("_parts")).cast("int").alias("part"))
    copies = join_small(points, parts, ["group"]).select("group", "at", "value", pack, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("part"))
    schema = StructType([left.schema["search"], StructField("value", DoubleType())])
    return left.groupBy("pack", "part").cogroup(copies.groupBy("pack", "part")).applyInArrow(_answer, schema)


def _split(points: DataFrame, searches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split groups by value: the searches that end at a cut, and the points and searches that go on.

    A cut is a part of its own between the smaller and the larger values, so each round leaves groups
    about ``CUTS`` times smaller, however often a value is repeated.
    """
    shares = [(i + 1) / (CUTS + 1) for i in range(CUTS)]
    # Written, as approximate cuts could differ when they are computed again.
    cuts = _written(points.groupBy("group").agg(F.percentile_approx("value", shares, 1000).alias("cuts")), "trailing-cuts")
    below = F.size(F.filter("cuts", lambda c: c < F.col("value")))
    placed = join_small(points, cuts, ["group"]).withColumn("child", 2 * below + F.array_contains("cuts", F.col("value")).cast("int"))
    counted = _counts_in_windows(placed, searches, [F.col("child") <= i for i in range(2 * CUTS + 1)])
    child = F.size(F.filter("counts", lambda c: c <= F.col("search.k")))
    passed = F.coalesce(F.get("counts", F.col("child") - 1), F.lit(0))
    moved = counted.withColumn("child", child).withColumn("search", F.col("search").withField("k", F.col("search.k") - passed))
    moved = _written(moved.drop("counts"), "trailing-searches")
    at_cut = F.col("child") % 2 == 1
    done = join_small(moved.where(at_cut), cuts, ["group"]).select("search", F.get("cuts", F.floor(F.col("child") / 2).cast("int")).alias("value"))
    group = F.concat_ws("/", F.col("child").cast("string"), "group").alias("group")
    return done, placed.where(~at_cut).select(group, "at", "value"), moved.where(~at_cut).select(group, "search")


def trailing_medians(points: DataFrame, windows: DataFrame) -> DataFrame:
    """``n`` and ``median`` of the points in each window: ``start <= at < end`` within its group.

    ``points`` has ``group`` (string), ``at`` (a number or a time without zone) and ``value`` (double), none
    null. ``windows`` has a unique ``id`` of any type, ``group``, ``start``, ``end`` and ``own``: the value of a
    point of the window that is not to count, or null. An even number of points gives the mean of the middle two, and none
    gives null. A window with a null group has no points.
    """
    # Parts of a group are named "<part>/<group>"; the leading slash keeps them apart from whole groups.
    name = F.concat(F.lit("/"), "group").alias("group")
    points = _written(points.select(name, "at", "value"), "trailing-points")
    window = F.struct("id", "start", "end", "own", F.lit(0).cast("long").alias("k"), F.lit(0).cast("long").alias("n"))
    placed = windows.where(F.col("group").isNotNull()).select(name, window.alias("search"))
    counted = _counts_in_windows(points, placed, [F.lit(True)])
    n = F.get("counts", F.lit(0)) - F.col("search.own").isNotNull().cast("long")
    counted = _written(counted.select("group", F.col("search").withField("n", n).alias("search")), "trailing-windows")

    # The ranks of the middle, and one more where a point is to be left out.
    n = F.col("search.n")
    ranks = F.sequence(F.floor((n - 1) / 2), F.floor(n / 2) + F.col("search.own").isNotNull().cast("long"))
    searches = counted.where(n > 0).withColumn("_k", F.explode(ranks)).select("group", F.col("search").withField("k", F.col("_k")).alias("search"))
    found = None
    while True:
        sizes = _written(points.groupBy("group").agg(F.count(F.lit(1)).alias("_n")), "trailing-sizes")
        total, most = sizes.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.coalesce(F.max("_n"), F.lit(0))).first()
        if most > GROUP_POINTS:
            small, large = sizes.where(F.col("_n") <= GROUP_POINTS), sizes.where(F.col("_n") > GROUP_POINTS)
            done, deeper, further = _split(*[join_small(df, large, ["group"], how="left_semi") for df in (points, searches)])
            points, searches = (join_small(df, small, ["group"], how="left_semi") for df in (points, searches))
            found = done if found is None else found.unionByName(done)
        answers = _in_tasks(points, searches, total)
        found = answers if found is None else found.unionByName(answers)
        if most <= GROUP_POINTS:
            break
        points, searches = _written(deeper, "trailing-points"), _written(further, "trailing-searches")

    keep = [F.col(f"search.{c}").alias(c) for c in ("id", "n", "own")]
    values = found.select(*keep, "value").groupBy("id", "n", "own").agg(F.sort_array(F.collect_list("value")).alias("_v"))

    def middle(i: Column) -> Column:
        here = F.get("_v", i)
        return F.when(F.col("own").isNull() | (here < F.col("own")), here).otherwise(F.get("_v", i + 1))

    medians = values.select("id", "n", ((middle(F.lit(0)) + middle((1 - F.col("n") % 2).cast("int"))) / 2).alias("median"))
    none = counted.where("search.n = 0").select("search.id").unionByName(windows.where(F.col("group").isNull()).select("id"))
    return medians.unionByName(none.select("id", F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("median")))
