"""Data-quality audits: duplicate groups and totals, distinct rows, blank cells, missing values.

Grouping operators aggregate partially on the map side before the shuffle, so a record that
holds a third of all rows costs one partial count per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from plinth.functions.text import BLANK_PATTERN, split_csv_fields


def duplicate_groups(df: DataFrame, cols: Sequence[str] | None = None, n: str = "n") -> DataFrame:
    """Each combination of ``cols`` seen at least twice, with its count.

    The filter runs after the final aggregate, so copies spread over files or tasks count
    together. Grouping treats nulls (and NaN) as equal values.
    """
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(n)).where(F.col(n) >= 2)


def duplicate_surplus(groups: DataFrame, n: str = "n", label: str | None = None) -> DataFrame:
    """Sum of ``n - 1`` over groups: the rows that removing duplicates would drop (0 if none)."""
    total = F.coalesce(F.sum(F.col(n) - 1), F.lit(0)).cast("long").alias("n")
    out = groups.agg(total)
    if label is not None:
        out = out.select(F.lit(label).alias("label"), "n")
    return out


def duplicate_group_count(groups: DataFrame, label: str | None = None) -> DataFrame:
    """Number of rows of a table (on a duplicate report, the number of duplicate groups)."""
    out = groups.agg(F.count(F.lit(1)).cast("long").alias("n"))
    if label is not None:
        out = out.select(F.lit(label).alias("label"), "n")
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each whole row."""
    return df.distinct()


def find_empty_cells(lines: DataFrame, line: str, keys: Sequence[str]) -> DataFrame:
    """One ``(keys..., column_index)`` per blank field of each CSV line.

    Fields split at commas outside double quotes with the quotes kept, so a quoted empty
    field is not blank; an empty line has one blank field.
    """
    fields = split_csv_fields(line)
    return (
        lines.select(*keys, F.posexplode(fields).alias("column_index", "_field"))
        .where(F.col("_field").rlike(BLANK_PATTERN))
        .select(*keys, F.col("column_index").cast("int").alias("column_index"))
    )


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Per column: all rows, nulls, NaNs (floating columns) and blank texts (string columns).

    One pass computes every count; the wide row is then unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__null"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"{f.name}__nan"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{f.name}__nan"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(c.isNotNull() & c.rlike(BLANK_PATTERN)).alias(f"{f.name}__blank"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{f.name}__blank"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("_rows").alias("n_rows"),
            F.col(f"{f.name}__null").alias("n_null"),
            F.col(f"{f.name}__nan").alias("n_nan"),
            F.col(f"{f.name}__blank").alias("n_blank"),
        )
        for f in df.schema.fields
    ]
    return wide.select(F.inline(F.array(*rows)))
