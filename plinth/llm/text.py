"""Text expressions and table access shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Words are runs of characters other than the six ASCII white-space characters.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with a null read as empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """The white-space separated words of a text, in order."""
    return F.filter(F.split(text, SPACE_RUN), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def add_text_results(
    df: DataFrame, text: str, results: str, make: Callable[[], Callable[[str | None], tuple]]
) -> DataFrame:
    """Add columns that a Python function computes from each whole text.

    ``results`` names and types the columns, as in ``"n_tokens bigint"``. ``make`` runs once in
    each task and returns the function from a text to a tuple of values. Other columns pass as
    Arrow data; input columns with the name of a result are replaced.
    """
    added = StructType.fromDDL(results)
    kept = [c for c in df.columns if c not in added.names or c == text]
    types = to_arrow_schema(added)
    names = [c for c in kept if c not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            values = [compute(t.as_py()) for t in batch.column(text)]
            columns = [pa.array([v[i] for v in values], f.type) for i, f in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + columns, names=names + added.names)

    schema = StructType([df.schema[c] for c in names] + added.fields)
    return df.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(run, schema)
