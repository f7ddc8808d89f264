"""Sharding by a k-d tree over document metadata.

The tree splits the rows at a weighted median along their widest metadata dimension, again and
again, until every leaf holds the target number of bytes. Documents alike in source, language
and length end up in the same shard, which readers can then skip or pick as a whole.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from plinth.llm.text import documents
from plinth.operators.joins import join_small
from plinth.operators.ordering import global_row_index
from plinth.plans.common import materialize

BINS = 1024
#: A cut may miss its share by this part of a node's bytes.
TOLERANCE = 0.0005
#: Rows that are numbered in one group.
CHUNK_BITS = 15


@dataclass
class Level:
    """The splits of one depth, one entry per node: dimension, cut value and cut among equals."""

    dimension: list[int]
    value: list[float]
    tie: list[float]


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (StringType, BinaryType))


def _metadata_number(df: DataFrame, column: str) -> Column:
    """The value of a column that holds numbers, null and NaN lowest."""
    number = F.col(column).cast("double")
    return F.coalesce(F.nanvl(number, F.lit(-1.0)), F.lit(-1.0))


def _number_values(rows: DataFrame, df: DataFrame, column: str, name: str) -> DataFrame:
    """Replace the text ``name`` in ``rows`` by its place among the sorted distinct values of ``column``."""
    values, _ = materialize(df.select(F.col(column).alias(name)).distinct(), "shard-values")
    places = global_row_index(values, [name], "_place")
    return join_small(rows, places, [name], "left", measure=True).withColumn(name, F.col("_place").cast("double")).drop("_place")


def _pick(values: list, index: Column) -> Column:
    return F.get(F.lit(values), index)


def _search(rows: DataFrame, key: Column, low: list, high: list, before: list, wanted: list, slack: list) -> tuple:
    """Per node, narrow [low, high] of ``key`` to the place where ``wanted`` bytes are reached.

    Each pass sums bytes in equal bins of the bracket and goes on in the bin where the sum is
    reached, until that bin is light or holds one value. Only one row per node is collected.
    """
    n = len(low)
    weight = [math.inf if low[i] is not None else 0 for i in range(n)]
    while any(weight[i] > slack[i] and low[i] < high[i] for i in range(n) if low[i] is not None):
        lo, hi = [x if x is not None else 1.0 for x in low], [x if x is not None else 0.0 for x in high]
        keyed = rows.withColumn("_k", key).withColumns({"_lo": _pick(lo, F.col("_node")), "_hi": _pick(hi, F.col("_node"))})
        inside = keyed.filter((F.col("_k") >= F.col("_lo")) & (F.col("_k") <= F.col("_hi")))
        width = F.greatest(F.col("_hi") - F.col("_lo"), F.lit(1e-300))
        bins = (
            inside.withColumn("_bin", F.floor((F.col("_k") - F.col("_lo")) / width * BINS))
            .groupBy("_node", "_bin")
            .agg(F.sum("_size").alias("w"), F.min("_k").alias("lo"), F.max("_k").alias("hi"))
        )
        order = Window.partitionBy("_node").orderBy("_bin")
        bins = bins.withColumn("b", F.sum("w").over(order) - F.col("w") + _pick([float(x) for x in before], F.col("_node")))
        target = _pick([float(x) for x in wanted], F.col("_node"))
        hit = bins.filter(F.col("b") + F.col("w") >= target).groupBy("_node").agg(F.min_by(F.struct("lo", "hi", "b", "w"), "_bin").alias("x"))
        for row in hit.collect():
            i = row["_node"]
            low[i], high[i], before[i], weight[i] = row["x"]["lo"], row["x"]["hi"], row["x"]["b"], row["x"]["w"]
    return low, high, before, weight


def _nearer_cut(low: float, high: float, before: float, weight: float, wanted: float) -> float:
    """The highest key that stays left: with the last bin or without it, whichever is nearer."""
    return high if before + weight - wanted <= wanted - before else math.nextafter(low, -math.inf)


def _goes_right(level: Level, dimensions: int) -> Column:
    value = F.get(F.array(*[F.col(f"_d{i}") for i in range(dimensions)]), _pick(level.dimension, F.col("_node")))
    cut = _pick(level.value, F.col("_node"))
    return (value > cut) | ((value == cut) & (F.col("_tie") > _pick(level.tie, F.col("_node"))))


def _tree(rows: DataFrame, dimensions: int, leaves: int) -> tuple[list[Level], list[int]]:
    """Levels of splits, and for each node of the last level its shard number."""
    dims = [f"_d{i}" for i in range(dimensions)]
    counts, levels, scale = [leaves], [], None
    rows = rows.withColumn("_node", F.lit(0))
    while max(counts) > 1:
        n = len(counts)
        stats = [None] * n
        spans = [x for d in dims for x in (F.min(d).alias(f"{d}a"), F.max(d).alias(f"{d}b"))]
        for row in rows.groupBy("_node").agg(F.sum("_size").alias("w"), *spans).collect():
            stats[row["_node"]] = row
        if scale is None:
            scale = [max((r[f"{d}b"] - r[f"{d}a"] for r in stats if r), default=0) or 1.0 for d in dims]
        split = [bool(stats[i]) and counts[i] > 1 for i in range(n)]
        widths = [[(s[f"{d}b"] - s[f"{d}a"]) / k for d, k in zip(dims, scale)] if s else [0.0] for s in stats]
        chosen = [w.index(max(w)) for w in widths]
        low = [stats[i][f"_d{chosen[i]}a"] if split[i] else None for i in range(n)]
        high = [stats[i][f"_d{chosen[i]}b"] if split[i] else None for i in range(n)]
        total = [stats[i]["w"] if stats[i] else 0 for i in range(n)]
        wanted = [total[i] * (counts[i] // 2) / counts[i] for i in range(n)]
        slack = [total[i] * TOLERANCE for i in range(n)]
        value = F.get(F.array(*[F.col(d) for d in dims]), _pick(chosen, F.col("_node")))
        low, high, before, weight = _search(rows, value, low, high, [0.0] * n, wanted, slack)

        level = Level(chosen, [math.inf] * n, [math.inf] * n)
        ties = [None] * n
        for i in range(n):
            if split[i]:
                level.value[i] = _nearer_cut(low[i], high[i], before[i], weight[i], wanted[i])
                if low[i] == high[i] and weight[i] > slack[i]:
                    level.value[i], ties[i] = high[i], 0.0
        if any(t is not None for t in ties):
            equal = rows.filter(value == _pick(level.value, F.col("_node")))
            top = [float(1 << 53) if t is not None else None for t in ties]
            found = zip(*_search(equal, F.col("_tie"), ties, top, before, wanted, slack), wanted)
            level.tie = [math.inf if x[0] is None else _nearer_cut(*x) for x in found]
        levels.append(level)
        rows = rows.withColumn("_node", (2 * F.col("_node") + _goes_right(level, dimensions).cast("int")).cast("int"))
        counts = [x for c in counts for x in ((c // 2, c - c // 2) if c > 1 else (c, 0))]
    shards, number = [], 0
    for c in counts:
        shards.append(number)
        number += c
    return levels, shards


def kd_shards(
    df: DataFrame,
    target_bytes: int | None = None,
    shards: int | None = None,
    dimensions: tuple[str, ...] = ("source", "lang", "size"),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign every row to a shard: id, ``size``, ``text_crc32``, ``shard`` and a gapless ``slot``.

    Give the bytes a shard should hold, or the number of shards. A row's size is the UTF-8
    length of its text plus one, so null and empty texts count too. Among rows equal in the
    dimension that is split, equal texts stay together as far as the cut allows. ``size`` among
    the dimensions stands for the logarithm of the row's size. Shards differ by a small part of
    their bytes, or by one row where rows are larger than that. An empty table gives no rows.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    numbers = {
        f"_d{i}": F.log(size.cast("double")) if d == "size" else F.col(d) if _is_text(df, d) else _metadata_number(df, d)
        for i, d in enumerate(dimensions)
    }
    checksum = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    tie = checksum * (1 << 20) + F.pmod(F.xxhash64(id_column), F.lit(1 << 20))
    narrow = df.select(
        id_column,
        size.alias("_size"),
        checksum.alias("_crc"),
        tie.cast("double").alias("_tie"),
        *[number.alias(name) for name, number in numbers.items()],
    )
    for i, d in enumerate(dimensions):
        if d != "size" and _is_text(df, d):
            narrow = _number_values(narrow, df, d, f"_d{i}")
    rows, _ = materialize(narrow.withColumn("_row", F.monotonically_increasing_id()), "shard-metadata")
    if shards is None:
        total = rows.agg(F.sum("_size")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    levels, numbers_of_leaves = _tree(rows, len(dimensions), shards)
    placed = rows.withColumn("_node", F.lit(0))
    for level in levels:
        placed = placed.withColumn("_node", (2 * F.col("_node") + _goes_right(level, len(dimensions)).cast("int")).cast("int"))
    placed = placed.select(
        id_column,
        F.col("_size").alias("size"),
        F.col("_crc").alias("text_crc32"),
        _pick(numbers_of_leaves, F.col("_node")).cast("int").alias("shard"),
        "_row",
        F.shiftright("_row", CHUNK_BITS).alias("_chunk"),
    )
    return _with_slots(placed)


def _with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0: within chunks of bounded size, plus the chunk's start."""
    chunks = placed.groupBy("shard", "_chunk").agg(F.count("*").alias("_n"))
    order = Window.partitionBy("shard").orderBy("_chunk")
    starts = chunks.select("shard", "_chunk", (F.sum("_n").over(order) - F.col("_n")).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_chunk").orderBy("_row")) - 1
    numbered = placed.withColumn("_within", within).join(starts, ["shard", "_chunk"])
    return numbered.withColumn("slot", F.col("_start") + F.col("_within")).drop("_chunk", "_row", "_start", "_within")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal bytes over all documents, alike in source, language and length."""
    sharded = kd_shards(documents(spark, data_dir), shards=8)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
