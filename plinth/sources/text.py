"""Text files as tables of lines, and key/value report files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.text import POSITIVE_COUNT_PATTERN, split_at_last_tab


def scan_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per physical line of the files under ``paths``: ``(file_name, line)``.

    The header of a CSV file is an ordinary line here. Line numbers are not known to a split
    text scan; tables that need them carry ``line_no`` from ingestion (see ``listing_lines``).
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def parse_keyed_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """``record<TAB>count`` report lines as ``record`` and ``n``.

    The line splits at its last tab, so a record may itself contain tabs. ``n`` is the count
    when its text is a base-10 integer of at least 1 without sign or spaces, else null;
    ``valid`` is true when both parts are present.
    """
    record, count_text = split_at_last_tab(line)
    n = F.when(count_text.rlike(POSITIVE_COUNT_PATTERN), count_text.try_cast("long"))
    n = F.when(n >= 1, n)
    return (
        lines.withColumn("record", record)
        .withColumn("n", n)
        .withColumn("valid", F.col("record").isNotNull() & F.col("n").isNotNull())
    )


def scan_keyed_counts(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ``record<TAB>count`` report files back as ``(file_name, line, record, n, valid)``."""
    return parse_keyed_counts(scan_text_lines(spark, paths))


def sink_key_value_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` text lines, one part file per partition."""
    df.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """Several inputs as one table, duplicates kept (UNION ALL by column name)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
