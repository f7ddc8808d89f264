"""Jobs over raw listing CSV files held as one row per physical line (``listing_lines``).

Lines are compared as text after dropping one final carriage return. Fields split at commas
outside double quotes; a record is the first twelve fields joined by commas. Every job is a
narrow projection followed by at most one aggregation (partial on the map side), so a record
repeated in a third of all files costs one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.text import (
    empty_to_null,
    has_paired_quotes,
    is_decimal_text,
    is_flag_text,
    is_integer_text,
    split_csv_fields,
    strip_final_cr,
    unquote_field,
)
from plinth.functions.units import convert_area, convert_price_analysis, convert_price_cleaning
from plinth.operators.ordering import global_row_index
from plinth.operators.quality import find_empty_cells
from plinth.plans.common import materialize
from plinth.schemas import CLEANED_FIELDS, CLEANED_HEADER, RAW_FIELDS, RAW_HEADER, SQFT_PER_SQM_ANALYSIS, SQFT_PER_SQM_CLEANING
from plinth.session import new_output_dir
from plinth.sources.csv import read_csv_typed, serialize_record, sink_csv
from plinth.sources.tables import listing_lines, listing_records

RECORD_FIELDS = 12


def with_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without a final carriage return."""
    return lines.withColumn("text", strip_final_cr("line"))


_FIELD = r'(?:[^",]++|"[^"]*+")*+'
_RECORD = rf"\A({_FIELD}(?:,{_FIELD}){{{RECORD_FIELDS - 1}}})"


def record_of(text: Column) -> Column:
    """The first twelve fields of a line joined by commas (quotes kept); null when the line
    has fewer than twelve fields.

    Where quotes are paired, as nearly always, one pass from the start finds the fields. Other lines
    are split from their end, which looks through the rest of the line at each comma.
    """
    fields = split_csv_fields(text)
    split = F.when(F.size(fields) >= RECORD_FIELDS, F.array_join(F.slice(fields, 1, RECORD_FIELDS), ","))
    return F.when(has_paired_quotes(text), F.nullif(F.regexp_extract(text, _RECORD, 1), F.lit(""))).otherwise(split)


def raw_records(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, record`` with ``record`` null for rejected (short) lines."""
    return with_text(lines).select("file_name", "line_no", record_of(F.col("text")).alias("record"))


def record_counts(lines: DataFrame) -> DataFrame:
    """Lines per record; the null record counts the rejected lines."""
    return raw_records(lines).groupBy("record").agg(F.count(F.lit(1)).alias("n"))


def duplicate_report(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Records seen at least twice across all files, written as ``record<TAB>n`` text lines,
    and the number of rejected lines (fewer than twelve fields) as a side output.

    Returns ``(report, rejected)`` read back from the written tables.
    """
    counts = record_counts(lines).where((F.col("n") >= 2) | F.col("record").isNull())
    table, _ = materialize(counts, "duplicate_record_report", out_dir)
    report = table.where(F.col("record").isNotNull())
    rejected = table.where(F.col("record").isNull()).select(F.col("n").alias("n_rejected"))
    report.select(F.concat_ws("\t", "record", F.col("n").cast("string")).alias("value")).write.text(f"{out_dir}/report")
    rejected.write.mode("errorifexists").json(f"{out_dir}/rejected")
    return report.select("record", F.col("n").cast("long").alias("n")), rejected


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record seen at least twice across all listing files, with its count; the
    report is written as text and short lines are counted as rejected."""
    out_dir = new_output_dir(spark, "duplicate_record_report")
    report, _ = duplicate_report(listing_lines(spark, data_dir), out_dir)
    return report


def duplicate_file_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each duplicated record: lines, distinct files, and the most copies in one file."""
    per_file = (
        raw_records(listing_lines(spark, data_dir))
        .where(F.col("record").isNotNull())
        .groupBy("record", "file_name")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    return (
        per_file.groupBy("record")
        .agg(
            F.sum("_k").cast("long").alias("n"),
            F.count(F.lit(1)).cast("long").alias("n_files"),
            F.max("_k").cast("long").alias("max_in_file"),
        )
        .where(F.col("n") >= 2)
    )


def duplicate_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: lines, rejected lines, records, distinct records, duplicate groups, surplus."""
    counts = record_counts(listing_lines(spark, data_dir))
    is_rec = F.col("record").isNotNull()
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum(F.when(~is_rec, F.col("n"))), F.lit(0)).cast("long").alias("n_rejected"),
        F.coalesce(F.sum(F.when(is_rec, F.col("n"))), F.lit(0)).cast("long").alias("n_records"),
        F.count_if(is_rec).cast("long").alias("n_distinct"),
        F.count_if(is_rec & (F.col("n") >= 2)).cast("long").alias("n_groups"),
    ).withColumn("n_surplus", F.col("n_records") - F.col("n_distinct"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text (final carriage return dropped), ranked from 1 in
    ascending unsigned-byte order of the UTF-8 text."""
    texts = with_text(lines).select(F.col("text").alias("line")).distinct()
    return global_row_index(texts, ["line"], name="position")


def distinct_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct raw line, written as one sorted text output."""
    out_dir = new_output_dir(spark, "distinct_listing_lines")
    table, _ = materialize(distinct_lines(listing_lines(spark, data_dir)), "distinct_listing_lines", out_dir)
    table.orderBy("position").select("line").write.text(f"{out_dir}/lines")
    return table.select("line", "position")


def approx_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line count and an estimate of distinct line texts and surplus copies.

    One pass with a HyperLogLog++ sketch per task (1 % relative standard deviation, so the
    estimate is well within 5 %), merged after the shuffle: memory is fixed however many
    distinct lines there are.
    """
    lines = with_text(listing_lines(spark, data_dir))
    est = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("text", 0.01).cast("double").alias("n_distinct_est"),
    )
    return est.withColumn("n_surplus_est", F.col("n_lines") - F.col("n_distinct_est"))


def empty_field_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """File, line and column position of every blank field (quotes kept, so ``""`` is not
    blank; an empty line has one blank field)."""
    return find_empty_cells(with_text(listing_lines(spark, data_dir)), "text", ["file_name", "line_no"])


def blank_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank fields per column position and the number of files holding one."""
    cells = empty_field_cells(spark, data_dir)
    return cells.groupBy("column_index").agg(
        F.count(F.lit(1)).alias("n_blank"), F.count_distinct("file_name").alias("n_files")
    )


def header_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, header lines, the first header's line number, and whether line 1 is
    the header (catches missing, moved and repeated headers)."""
    lines = with_text(listing_lines(spark, data_dir))
    is_header = F.col("text") == F.lit(RAW_HEADER)
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_header).alias("n_headers"),
        F.min(F.when(is_header, F.col("line_no"))).alias("first_header_line"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, is_header)), F.lit(False)).alias("header_first"),
    )


def global_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive numbers for all raw lines in file name (byte order) and line order."""
    lines = listing_lines(spark, data_dir).select("file_name", "line_no")
    return global_row_index(lines, ["file_name", "line_no"], name="global_line")


# ---------------------------------------------------------------------------------------
# Parsing against the raw schema


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines (header and empty lines skipped) with their split fields ``_f``."""
    t = with_text(lines)
    t = t.where((F.col("text") != F.lit(RAW_HEADER)) & (F.col("text") != F.lit("")))
    return t.withColumn("_f", split_csv_fields(F.col("text")))


def _field(i: int) -> Column:
    return unquote_field(F.try_element_at(F.col("_f"), F.lit(i + 1)))


def _value(i: int) -> Column:
    return F.try_element_at(F.col("_values"), F.lit(i + 1))


def validation_reason(fields: str = "_values") -> Column:
    """First failing check of a data line, null when it is valid: ``field_count`` (not
    twelve fields), ``flag`` (fields 1, 2, 6, 7 not 0 or 1), ``bhk_no`` (field 3 not an
    integer), ``number`` (fields 5, 9, 10, 11 not decimal numbers)."""
    flags_ok = is_flag_text(_value(1)) & is_flag_text(_value(2)) & is_flag_text(_value(6)) & is_flag_text(_value(7))
    bhk_ok = is_integer_text(_value(3)) & _value(3).try_cast("int").isNotNull()
    nums_ok = is_decimal_text(_value(5)) & is_decimal_text(_value(9)) & is_decimal_text(_value(10)) & is_decimal_text(_value(11))
    return (
        F.when(F.size(F.col(fields)) != RECORD_FIELDS, F.lit("field_count"))
        .when(~flags_ok, F.lit("flag"))
        .when(~bhk_ok, F.lit("bhk_no"))
        .when(~nums_ok, F.lit("number"))
    )


def typed_fields() -> list[Column]:
    """The twelve raw fields typed: texts unquoted with empty as null, flags and rooms as
    int, area, coordinates and price as double."""
    return [
        empty_to_null(_value(0)).alias("posted_by"),
        _value(1).try_cast("int").alias("under_construction"),
        _value(2).try_cast("int").alias("rera"),
        _value(3).try_cast("int").alias("bhk_no"),
        empty_to_null(_value(4)).alias("bhk_or_rk"),
        _value(5).try_cast("double").alias("square_ft"),
        _value(6).try_cast("int").alias("ready_to_move"),
        _value(7).try_cast("int").alias("resale"),
        empty_to_null(_value(8)).alias("address"),
        _value(9).try_cast("double").alias("longitude"),
        _value(10).try_cast("double").alias("latitude"),
        _value(11).try_cast("double").alias("price_lacs"),
    ]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every data line with ``reason`` (null when accepted) and its typed fields."""
    # Each field is unquoted once here. Within every check and cast that reads it, the generated code
    # would grow past the size that the JVM compiles.
    p = parsed_lines(lines).withColumn("_values", F.transform("_f", unquote_field))
    p = p.withColumn("reason", validation_reason())
    return p.select("file_name", "line_no", "received_at", "line", "text", "reason", *typed_fields())


VALIDATED_COLUMNS = ["file_name", "line_no", "received_at", *RAW_FIELDS]


def validated_ingest(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted lines as typed listings and rejected lines with their reason, and read both back.

    Each line is written once, to the ``accepted=true`` or the ``accepted=false`` part of one table.
    """
    checked = validate_lines(lines).drop("text").withColumn("accepted", F.col("reason").isNull())
    checked.write.partitionBy("accepted").parquet(f"{out_dir}/ingest")
    # The schema is given, as a table without rows has no files to take it from.
    table = lines.sparkSession.read.schema(checked.schema).parquet(f"{out_dir}/ingest")
    rejected = table.where(~F.col("accepted")).select("file_name", "line_no", "line", "reason")
    return table.where("accepted").select(*VALIDATED_COLUMNS), rejected


def validated_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines parsed against the raw schema: valid rows as a typed table, the rest
    quarantined with the first failing reason."""
    accepted, _ = validated_ingest(listing_lines(spark, data_dir), new_output_dir(spark, "validated_listing_ingest"))
    return accepted


def exported_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing records as lines of a raw file, for tools that read such files; each distinct
    line once, with its number of records. Values are quoted only where they need it, nulls are empty."""
    lines = listing_records(spark, data_dir).select(serialize_record(RAW_FIELDS).alias("line"))
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def text_file_inventory(lines: DataFrame) -> DataFrame:
    """Lines, header lines, empty lines and longest line of each text file in ``file_name, line``, to
    compare a delivery with what its sender reports."""
    text = with_text(lines).select("file_name", "text")
    return text.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("text") == F.lit(RAW_HEADER)).alias("n_headers"),
        F.count_if(F.col("text") == "").alias("n_empty"),
        F.max(F.length("text")).alias("longest"),
    )


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw lines per file and reason."""
    checked, _ = materialize(validate_lines(listing_lines(spark, data_dir)), "quarantine_reason_counts")
    return (
        checked.where(F.col("reason").isNotNull())
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def duplicate_equality_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups and surplus rows among accepted lines, as text and as parsed values."""
    checked, _ = materialize(validate_lines(listing_lines(spark, data_dir)), "duplicate_equality_comparison")
    acc = checked.where(F.col("reason").isNull())
    by_text = acc.groupBy("text").agg(F.count(F.lit(1)).alias("_k"))
    by_value = acc.groupBy(*RAW_FIELDS).agg(F.count(F.lit(1)).alias("_k"))
    t = by_text.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("n_rows"),
        F.count_if(F.col("_k") >= 2).cast("long").alias("text_groups"),
        F.count(F.lit(1)).cast("long").alias("_t_distinct"),
    )
    v = by_value.agg(
        F.count_if(F.col("_k") >= 2).cast("long").alias("value_groups"),
        F.count(F.lit(1)).cast("long").alias("_v_distinct"),
    )
    from plinth.operators.joins import join_small

    both = join_small(t, v, [])
    return both.select(
        "n_rows",
        "text_groups",
        (F.col("n_rows") - F.col("_t_distinct")).alias("text_surplus"),
        "value_groups",
        (F.col("n_rows") - F.col("_v_distinct")).alias("value_surplus"),
    )


# ---------------------------------------------------------------------------------------
# Raw files prepared for analysis


def prepare_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Data lines of raw files as typed rows for analysis, and the lines that do not fit.

    Headers (blanks around names allowed) and empty lines are skipped wherever they stand. A field
    that is empty, ``NA`` or ``NaN`` is null. A line is accepted when it has twelve fields and its
    flags, room count, area, coordinates and price are null or numbers. Returns ``(prepared,
    rejected)``, both read from one table written under ``out_dir``.
    """
    split = with_text(lines).where(F.col("text") != "").withColumn("_f", split_csv_fields(F.col("text")))
    names = F.transform("_f", lambda f: F.btrim(f, F.lit(" \t")))
    data = split.where(F.array_join(names, ",") != F.lit(RAW_HEADER))

    def value(i: int) -> Column:
        return F.when(~_field(i).isin("", "NA", "NaN"), _field(i))

    def number(i: int) -> Column:
        return value(i).try_cast("double")

    rooms_ok = value(3).isNull() | (is_integer_text(value(3)) & value(3).try_cast("int").isNotNull())
    ok = (F.size("_f") == RECORD_FIELDS) & rooms_ok
    for i in (1, 2, 5, 6, 7, 9, 10, 11):
        ok = ok & F.coalesce(is_decimal_text(value(i)), F.lit(True))
    parsed = data.select(
        "file_name",
        "line_no",
        F.when(~ok, F.col("line")).alias("_rejected"),
        value(0).alias("posted_by"),
        (number(1) != 0).alias("under_construction"),
        (number(2) != 0).alias("rera"),
        value(3).try_cast("int").alias("bhk_no"),
        (number(6) != 0).alias("ready_to_move"),
        (number(7) != 0).alias("resale"),
        value(8).alias("address"),
        number(9).alias("longitude"),
        number(10).alias("latitude"),
        convert_area(number(5), SQFT_PER_SQM_ANALYSIS).alias("square_m"),
        convert_price_analysis(number(11)).alias("price_gbp"),
    )
    table, _ = materialize(parsed, "prepared-lines", out_dir)
    rejected = table.where(F.col("_rejected").isNotNull()).select("file_name", "line_no", F.col("_rejected").alias("line"))
    return table.where(F.col("_rejected").isNull()).drop("_rejected"), rejected


def prepared_listings_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw listing files as one table ready for analysis: flags as booleans, area in square
    metres, price in pounds. Lines that do not fit are written to quarantine."""
    out_dir = new_output_dir(spark, "prepared_listings_from_files")
    prepared, rejected = prepare_lines(listing_lines(spark, data_dir), out_dir)
    rejected.write.parquet(f"{out_dir}/quarantine")
    return prepared


# ---------------------------------------------------------------------------------------
# Conversion and cleaning


def converted_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per data line: room type dropped, area in square metres and price in pounds, other
    fields as unquoted text. Lines without twelve fields or with a non-numeric area or price
    are rejected. Returns ``(converted, rejected)``."""
    p = parsed_lines(lines)
    ok = (F.size("_f") == RECORD_FIELDS) & is_decimal_text(_field(5)) & is_decimal_text(_field(11))
    text_cols = {0: "posted_by", 1: "under_construction", 2: "rera", 3: "bhk_no", 6: "ready_to_move", 7: "resale", 8: "address", 9: "longitude", 10: "latitude"}
    parsed = p.select(
        "file_name",
        "line_no",
        "line",
        F.coalesce(ok, F.lit(False)).alias("_ok"),
        *[_field(i).alias(n) for i, n in list(text_cols.items())[:4]],
        convert_area(_field(5).try_cast("double"), SQFT_PER_SQM_CLEANING).alias("square_m"),
        *[_field(i).alias(n) for i, n in list(text_cols.items())[4:]],
        convert_price_cleaning(_field(11).try_cast("double")).alias("price_gbp"),
    )
    table, _ = materialize(parsed, "converted_listing_lines")
    conv = table.where(F.col("_ok")).drop("_ok", "line")
    rejected = table.where(~F.col("_ok")).select("file_name", "line_no", "line", F.lit("field_count_or_number").alias("reason"))
    return conv, rejected


def converted_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw data lines with the room-type field dropped and units converted; rejected lines
    are quarantined with file, line number and text."""
    out_dir = new_output_dir(spark, "converted_listing_lines")
    conv, rejected = converted_lines(listing_lines(spark, data_dir))
    rejected.write.parquet(f"{out_dir}/quarantine")
    return conv


def clean_listings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaning chain on raw files: exact duplicate lines collapse, header and empty lines
    go, lines parse as CSV; lines without twelve fields or with a non-numeric flag, room
    count, area or price are rejected. Returns ``(cleaned, rejected)`` with the cleaned
    columns (area / 10.7639104, price (lacs / 94.94) * 100000, room type dropped; the seller
    as unquoted text, an empty address as null).

    The parse runs once into a written table (one projection that computes the fields and
    the validity together); both outputs are filters of that table, so the split is not
    repeated inside pushed-down filters.
    """
    distinct = with_text(lines).select("text").distinct()
    p = distinct.where((F.col("text") != F.lit(RAW_HEADER)) & (F.col("text") != F.lit(""))).withColumn(
        "_f", split_csv_fields(F.col("text"))
    )
    numeric = [1, 2, 3, 5, 6, 7, 11]
    ok = F.size("_f") == RECORD_FIELDS
    for i in numeric:
        ok = ok & is_decimal_text(_field(i))
    ok = ok & _field(3).try_cast("double").try_cast("int").isNotNull()
    parsed = p.select(
        F.col("text").alias("line"),
        F.coalesce(ok, F.lit(False)).alias("_ok"),
        _field(0).alias("posted_by"),
        _field(1).try_cast("double").try_cast("int").alias("under_construction"),
        _field(2).try_cast("double").try_cast("int").alias("rera"),
        _field(3).try_cast("double").try_cast("int").alias("bhk_no"),
        convert_area(_field(5).try_cast("double"), SQFT_PER_SQM_CLEANING).alias("square_m"),
        _field(6).try_cast("double").try_cast("int").alias("ready_to_move"),
        _field(7).try_cast("double").try_cast("int").alias("resale"),
        empty_to_null(_field(8)).alias("address"),
        _field(9).try_cast("double").alias("longitude"),
        _field(10).try_cast("double").alias("latitude"),
        convert_price_cleaning(_field(11).try_cast("double")).alias("price_gbp"),
    )
    table, _ = materialize(parsed, "clean_listings")
    cleaned = table.where(F.col("_ok")).select(*CLEANED_FIELDS)
    rejected = table.where(~F.col("_ok")).select("line", F.lit("field_count_or_number").alias("reason"))
    return cleaned, rejected


CLEANED_HEADER_NAMES = CLEANED_HEADER.split(",")


def clean_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files to one cleaned, deduplicated listing table with converted units, written as a
    headed CSV (no trailing tabs); rejected lines go to quarantine."""
    out_dir = new_output_dir(spark, "clean_listing_files")
    cleaned, rejected = clean_listings(listing_lines(spark, data_dir))
    rejected.write.parquet(f"{out_dir}/quarantine")
    sink_csv(cleaned, f"{out_dir}/csv", header_names=CLEANED_HEADER_NAMES)
    return cleaned


def cleaned_csv_schema():
    from pyspark.sql import types as T

    types = {
        "posted_by": T.StringType(), "under_construction": T.IntegerType(), "rera": T.IntegerType(),
        "bhk_no": T.IntegerType(), "square_m": T.DoubleType(), "ready_to_move": T.IntegerType(),
        "resale": T.IntegerType(), "address": T.StringType(), "longitude": T.DoubleType(),
        "latitude": T.DoubleType(), "price_gbp": T.DoubleType(),
    }
    return T.StructType([T.StructField(n, types[n], True) for n in CLEANED_FIELDS])


def cleaned_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table written as headed CSV and read back with the same types; quotes,
    commas, spaces, non-Latin text, nulls and exact doubles survive."""
    out_dir = new_output_dir(spark, "cleaned_csv_round_trip")
    cleaned, _ = clean_listings(listing_lines(spark, data_dir))
    sink_csv(cleaned, f"{out_dir}/csv", header_names=CLEANED_HEADER_NAMES)
    back = read_csv_typed(spark, f"{out_dir}/csv", _header_schema())
    return back.toDF(*CLEANED_FIELDS)


def _header_schema():
    from pyspark.sql import types as T

    base = cleaned_csv_schema()
    return T.StructType([T.StructField(h, f.dataType, True) for h, f in zip(CLEANED_HEADER_NAMES, base.fields)])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above. Fields are taken as successive matches of
# "any run of non-comma, non-quote characters and quoted sections, then a comma" over the
# line with one comma appended, which splits a balanced CSV line at commas outside quotes.

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

RAW_FIELDS_CTE = """
t AS (SELECT file_name, line_no, received_at, line, regexp_replace(line, '\\r$', '') AS text FROM listing_lines),
f AS (SELECT *, regexp_extract_all(text || ',', '((?:[^,"]|"[^"]*")*),', 1) AS fs FROM t)
"""

_UNQUOTE = """list_transform(fs, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN replace(x[2:-2], '""', '"') ELSE x END)"""

DUPLICATE_RECORD_REPORT_SQL = f"""
WITH {RAW_FIELDS_CTE},
r AS (SELECT CASE WHEN len(fs) >= 12 THEN array_to_string(fs[1:12], ',') END AS record FROM f)
SELECT record, count(*) AS n FROM r WHERE record IS NOT NULL GROUP BY record HAVING count(*) >= 2
"""

DUPLICATE_FILE_SPREAD_SQL = f"""
WITH {RAW_FIELDS_CTE},
r AS (SELECT file_name, array_to_string(fs[1:12], ',') AS record FROM f WHERE len(fs) >= 12),
k AS (SELECT record, file_name, count(*) AS k FROM r GROUP BY ALL)
SELECT record, CAST(sum(k) AS BIGINT) AS n, count(*) AS n_files, max(k) AS max_in_file
FROM k GROUP BY record HAVING sum(k) >= 2
"""

DUPLICATE_AUDIT_SUMMARY_SQL = f"""
WITH {RAW_FIELDS_CTE},
r AS (SELECT CASE WHEN len(fs) >= 12 THEN array_to_string(fs[1:12], ',') END AS record FROM f),
c AS (SELECT record, count(*) AS n FROM r GROUP BY record)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(n) FILTER (WHERE record IS NULL), 0) AS BIGINT) AS n_rejected,
       CAST(coalesce(sum(n) FILTER (WHERE record IS NOT NULL), 0) AS BIGINT) AS n_records,
       count(*) FILTER (WHERE record IS NOT NULL) AS n_distinct,
       count(*) FILTER (WHERE record IS NOT NULL AND n >= 2) AS n_groups,
       CAST(coalesce(sum(n) FILTER (WHERE record IS NOT NULL), 0) AS BIGINT)
         - count(*) FILTER (WHERE record IS NOT NULL) AS n_surplus
FROM c
"""

DISTINCT_LISTING_LINES_SQL = f"""
WITH {RAW_FIELDS_CTE}
SELECT line, row_number() OVER (ORDER BY line) AS position FROM (SELECT DISTINCT text AS line FROM t)
"""

EMPTY_FIELD_CELLS_SQL = f"""
WITH {RAW_FIELDS_CTE}
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS column_index
FROM f, unnest(range(1, len(fs) + 1)) AS u(i)
WHERE regexp_full_match(fs[i], '[\\x00-\\x20]*')
"""

BLANK_FIELD_COUNTS_SQL = f"""
WITH e AS ({EMPTY_FIELD_CELLS_SQL})
SELECT column_index, count(*) AS n_blank, count(DISTINCT file_name) AS n_files FROM e GROUP BY column_index
"""

HEADER_LINE_AUDIT_SQL = f"""
WITH {RAW_FIELDS_CTE}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE text = '{RAW_HEADER}') AS n_headers,
       min(line_no) FILTER (WHERE text = '{RAW_HEADER}') AS first_header_line,
       coalesce(bool_or(line_no = 1 AND text = '{RAW_HEADER}'), false) AS header_first
FROM t GROUP BY file_name
"""

GLOBAL_LINE_NUMBERS_SQL = """
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS global_line FROM listing_lines
"""

_RAW_CHECKED_CTE = f"""
{RAW_FIELDS_CTE},
d AS (SELECT *, {_UNQUOTE} AS v FROM f WHERE text <> '{RAW_HEADER}' AND text <> ''),
c AS (SELECT *,
        CASE WHEN len(fs) <> 12 THEN 'field_count'
             WHEN NOT (v[2] IN ('0', '1') AND v[3] IN ('0', '1') AND v[7] IN ('0', '1') AND v[8] IN ('0', '1')) THEN 'flag'
             WHEN NOT (regexp_full_match(v[4], '[+-]?[0-9]+') AND TRY_CAST(v[4] AS INTEGER) IS NOT NULL) THEN 'bhk_no'
             WHEN NOT (regexp_full_match(v[6], '{_DEC}') AND regexp_full_match(v[10], '{_DEC}')
                       AND regexp_full_match(v[11], '{_DEC}') AND regexp_full_match(v[12], '{_DEC}')) THEN 'number'
        END AS reason
      FROM d)
"""

VALIDATED_LISTING_INGEST_SQL = f"""
WITH {_RAW_CHECKED_CTE}
SELECT file_name, line_no, received_at, nullif(v[1], '') AS posted_by,
       CAST(v[2] AS INTEGER) AS under_construction, CAST(v[3] AS INTEGER) AS rera,
       CAST(v[4] AS INTEGER) AS bhk_no, nullif(v[5], '') AS bhk_or_rk, CAST(v[6] AS DOUBLE) AS square_ft,
       CAST(v[7] AS INTEGER) AS ready_to_move, CAST(v[8] AS INTEGER) AS resale, nullif(v[9], '') AS address,
       CAST(v[10] AS DOUBLE) AS longitude, CAST(v[11] AS DOUBLE) AS latitude, CAST(v[12] AS DOUBLE) AS price_lacs
FROM c WHERE reason IS NULL
"""

QUARANTINE_REASON_COUNTS_SQL = f"""
WITH {_RAW_CHECKED_CTE}
SELECT file_name, reason, count(*) AS n FROM c WHERE reason IS NOT NULL GROUP BY ALL
"""

DUPLICATE_EQUALITY_COMPARISON_SQL = f"""
WITH {_RAW_CHECKED_CTE},
a AS (SELECT text, nullif(v[1], '') AS p, CAST(v[2] AS INTEGER) AS uc, CAST(v[3] AS INTEGER) AS r,
             CAST(v[4] AS INTEGER) AS b, nullif(v[5], '') AS k, CAST(v[6] AS DOUBLE) AS s,
             CAST(v[7] AS INTEGER) AS m, CAST(v[8] AS INTEGER) AS z, nullif(v[9], '') AS ad,
             CAST(v[10] AS DOUBLE) AS lo, CAST(v[11] AS DOUBLE) AS la, CAST(v[12] AS DOUBLE) AS pr
      FROM c WHERE reason IS NULL),
bt AS (SELECT text, count(*) AS k FROM a GROUP BY text),
bv AS (SELECT count(*) AS k FROM a GROUP BY p, uc, r, b, k, s, m, z, ad, lo, la, pr)
SELECT (SELECT count(*) FROM a) AS n_rows,
       (SELECT count(*) FROM bt WHERE k >= 2) AS text_groups,
       (SELECT count(*) FROM a) - (SELECT count(*) FROM bt) AS text_surplus,
       (SELECT count(*) FROM bv WHERE k >= 2) AS value_groups,
       (SELECT count(*) FROM a) - (SELECT count(*) FROM bv) AS value_surplus
"""

CONVERTED_LISTING_LINES_SQL = f"""
WITH {RAW_FIELDS_CTE},
d AS (SELECT *, {_UNQUOTE} AS v FROM f WHERE text <> '{RAW_HEADER}' AND text <> '')
SELECT file_name, line_no, v[1] AS posted_by, v[2] AS under_construction, v[3] AS rera, v[4] AS bhk_no,
       CAST(v[6] AS DOUBLE) / 10.7639104 AS square_m, v[7] AS ready_to_move, v[8] AS resale, v[9] AS address,
       v[10] AS longitude, v[11] AS latitude, (CAST(v[12] AS DOUBLE) / 94.94) * 100000.0 AS price_gbp
FROM d
WHERE len(fs) = 12 AND regexp_full_match(v[6], '{_DEC}') AND regexp_full_match(v[12], '{_DEC}')
"""

CLEAN_LISTING_FILES_SQL = f"""
WITH t AS (SELECT DISTINCT regexp_replace(line, '\\r$', '') AS text FROM listing_lines),
f AS (SELECT *, regexp_extract_all(text || ',', '((?:[^,"]|"[^"]*")*),', 1) AS fs FROM t
      WHERE text <> '{RAW_HEADER}' AND text <> ''),
d AS (SELECT *, {_UNQUOTE} AS v FROM f)
SELECT v[1] AS posted_by,
       CAST(trunc(CAST(v[2] AS DOUBLE)) AS INTEGER) AS under_construction,
       CAST(trunc(CAST(v[3] AS DOUBLE)) AS INTEGER) AS rera,
       CAST(trunc(CAST(v[4] AS DOUBLE)) AS INTEGER) AS bhk_no,
       CAST(v[6] AS DOUBLE) / 10.7639104 AS square_m,
       CAST(trunc(CAST(v[7] AS DOUBLE)) AS INTEGER) AS ready_to_move,
       CAST(trunc(CAST(v[8] AS DOUBLE)) AS INTEGER) AS resale,
       nullif(v[9], '') AS address, TRY_CAST(v[10] AS DOUBLE) AS longitude, TRY_CAST(v[11] AS DOUBLE) AS latitude,
       (CAST(v[12] AS DOUBLE) / 94.94) * 100000.0 AS price_gbp
FROM d
WHERE len(fs) = 12
  AND regexp_full_match(v[2], '{_DEC}') AND regexp_full_match(v[3], '{_DEC}') AND regexp_full_match(v[4], '{_DEC}')
  AND regexp_full_match(v[6], '{_DEC}') AND regexp_full_match(v[7], '{_DEC}') AND regexp_full_match(v[8], '{_DEC}')
  AND regexp_full_match(v[12], '{_DEC}')
"""
