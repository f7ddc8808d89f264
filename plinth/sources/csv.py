"""Delimited files: headed CSV readers, line parsing and headed CSV writers.

Writers never trim values and always quote with a doubled double quote as escape, so
addresses holding commas, quotes, leading or trailing spaces and non-Latin text survive a
round trip. One header is written per part file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plinth.functions.text import is_decimal_text, is_integer_text

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "recursiveFileLookup": "true",
}


def scan_csv_strings(
    spark: SparkSession, path: str | Sequence[str], header: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """CSV files with every value left as text, in columns ``names`` (by default those of ``header``).

    Rows that repeat ``header`` are dropped wherever they stand, so files without a header keep
    their first row. An empty value is null.
    """
    names = list(names or header)
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(len(names))])
    options = _READ_OPTIONS | {"header": "false", "mode": "PERMISSIVE"}
    cells = spark.read.options(**options).schema(schema).csv(path)
    is_header = F.lit(True)
    for c, title in zip(schema.names, header):
        is_header = is_header & F.trim(F.col(c)).eqNullSafe(F.lit(title))
    return cells.where(~is_header).toDF(*names)


def scan_csv_inferred(
    spark: SparkSession, path: str | Sequence[str], header: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """As ``scan_csv_strings``, with column types inferred from the text (an extra pass over the data).

    A column becomes int, bigint or double when all its values fit, else string.
    """
    names = list(names or header)
    rows = scan_csv_strings(spark, path, header, [f"_c{i}" for i in range(len(names))])
    tests = {
        "int": lambda c: is_integer_text(c) & F.col(c).try_cast("int").isNotNull(),
        "bigint": lambda c: is_integer_text(c) & F.col(c).try_cast("bigint").isNotNull(),
        "double": is_decimal_text,
    }
    fits = rows.agg(*[F.bool_and(test(c)).alias(f"{c} {t}") for c in rows.columns for t, test in tests.items()]).first()
    types = {c: next((t for t in tests if fits[f"{c} {t}"]), "string") for c in rows.columns}
    return rows.select(*[F.col(c).cast(types[c]).alias(n) for c, n in zip(rows.columns, names)])


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV read with a fixed schema; malformed rows fail the read. Nothing between two
    commas is null and two quotes are an empty text, as ``sink_csv`` writes them."""
    # No text equals this null value, so an empty text isn't taken for null.
    return spark.read.options(**_READ_OPTIONS).option("nullValue", "\u0001").schema(schema).csv(path)


def sink_csv(df: DataFrame, path: str, header_names: Sequence[str] | None = None) -> None:
    """Write a headed CSV with no index column. ``header_names`` renames columns for the
    header line only (e.g. ``BHK_NO.``, which Spark cannot resolve unquoted)."""
    out = df.toDF(*header_names) if header_names else df
    out.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def sink_csv_by_segment(df: DataFrame, by: str, path: str) -> None:
    """One headed CSV folder per value of ``by`` (``{path}/{by}=value``), without that column."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS).partitionBy(by).csv(path)


def serialize_record(cols: Sequence[str]) -> F.Column:
    """Fields joined into one CSV line, quoting where needed and never trimming."""
    return F.to_csv(
        F.struct(*[F.col(c) for c in cols]),
        {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    )


def parse_csv_lines(df: DataFrame, col: str, schema: StructType | str, keep: Sequence[str] = ()) -> DataFrame:
    """Columns from a column of CSV lines (comma, double quote as quote and escape): quoted
    commas do not split, and fields beyond the schema are ignored."""
    ddl = schema if isinstance(schema, str) else schema.simpleString()
    options = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = F.from_csv(F.col(col), ddl, options)
    return df.select(*keep, parsed.alias("_row")).select(*keep, "_row.*")
