"""Stored tables with one row per key, merged batch by batch.

A merge writes its own rows as a new part and leaves the stored table alone, so a small batch writes
little however large the table is. Parts are ``{path}/version=<n>/since=<m>`` and stand for all merges from
``m`` to ``n``. A merge takes in the newest parts where they are of similar size, so few parts are live, each
larger than the ones after it, and a row is written again about as often as the table doubles. Readers
put the live parts together.

A merge repeated under the same version reads older versions only and replaces itself. Parts that a newer
one stands for stay where they are; their owner decides how long to keep them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A part is taken in when it has at most this many times the rows of those after it.
SIMILAR = 2
_PART = re.compile(r"/version=(\d+)/since=(\d+)/[^/]*$")


def _live_parts(spark: SparkSession, path: str, before: int | None) -> tuple[DataFrame | None, list[tuple[int, int, int]]]:
    """All stored rows, and ``version``, ``since`` and rows of each part that counts, newest first."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None, []
    # The folder names tell which parts count; only the footers of those are read.
    found = {tuple(map(int, _PART.search(file).groups())) for file in stored.inputFiles()}
    since_of = {}
    for version, since in sorted(found, reverse=True):
        if before is None or version < before:
            since_of[version] = before = since
    rows = stored.where(F.col("version").isin(list(since_of))).groupBy("version").agg(F.count(F.lit(1)).alias("n"))
    sizes = dict(map(tuple, rows.collect()))
    return stored, [(version, since, sizes[version]) for version, since in since_of.items() if version in sizes]


def _together(stored: DataFrame, parts: list[tuple[int, int, int]]) -> DataFrame:
    return stored.where(F.col("version").isin([version for version, _, _ in parts])).drop("version", "since")


def read_keyed(
    spark: SparkSession, path: str, one_per_key: Callable[[DataFrame], DataFrame], before: int | None = None
) -> DataFrame | None:
    """The stored table, or as it was before version ``before``; None if nothing was stored."""
    stored, live = _live_parts(spark, path, before)
    if stored is None:
        return None
    table = _together(stored, live)
    return table if len(live) == 1 else one_per_key(table).select(*table.columns)


def merge_keyed(
    batch: DataFrame, path: str, one_per_key: Callable[[DataFrame], DataFrame], version: int | None = None
) -> DataFrame:
    """Merge ``batch`` into the table under ``path`` and return the whole table.

    ``one_per_key`` makes one row per key out of several, and takes its own results together with
    new rows. ``version`` numbers the merge (a stream gives its batch number, so that a replayed
    batch replaces itself); by default it follows the newest stored one.
    """
    spark = batch.sparkSession
    stored, live = _live_parts(spark, path, version)
    if version is None:
        version = live[0][0] + 1 if live else 0
    taken, rows = 0, 0
    for i, (_, _, n) in enumerate(live):
        if i and n > SIMILAR * rows:
            break
        taken, rows = i + 1 if i else 0, rows + n
    merged, since = one_per_key(batch), version
    if taken:
        since = live[taken - 1][1]
        merged = one_per_key(_together(stored, live[:taken]).select(*merged.columns).unionByName(merged))
    merged.write.mode("overwrite").parquet(f"{path}/version={version}/since={since}")
    return read_keyed(spark, path, one_per_key).select(*merged.columns)
