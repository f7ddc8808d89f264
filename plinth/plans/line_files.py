"""Jobs that bring raw and cleaned listing files together or describe what they hold."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plinth.functions.text import is_decimal_text, is_integer_text, split_csv_fields, unquote_field
from plinth.functions.units import convert_area, convert_price_cleaning, flag_to_bool
from plinth.operators.ordering import global_row_index
from plinth.plans.cleaned import CLEANED_LISTING_READ_SQL, parse_cleaned_lines
from plinth.plans.common import materialize
from plinth.plans.raw_lines import (
    CLEANED_HEADER_NAMES,
    RAW_FIELDS_CTE,
    RECORD_FIELDS,
    VALIDATED_LISTING_INGEST_SQL,
    parsed_lines,
    validate_lines,
    with_text,
)
from plinth.schemas import CLEANED_FIELDS, CLEANED_HEADER, FLAG_FIELDS, RAW_HEADER, SQFT_PER_SQM_CLEANING
from plinth.session import new_output_dir
from plinth.sources.csv import sink_csv
from plinth.sources.tables import cleaned_lines, listing_lines
from plinth.sources.text import union_inputs

# ---------------------------------------------------------------------------------------
# One table from new and earlier files


def merged_cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """New raw files and the cleaned files of earlier runs as one table that holds each listing once.

    Listings are the same when all eleven cleaned columns are equal, null being equal to null.
    ``n_raw`` and ``n_cleaned`` count their rows in either input. The merged table is written as a headed
    CSV in the cleaned layout; rejected lines of both inputs go to quarantine.
    """
    out_dir = new_output_dir(spark, "merged_cleaned_listings")
    raw = validate_lines(listing_lines(spark, data_dir)).select(
        F.lit(True).alias("_raw"), "file_name", "line_no", "line", "reason",
        "posted_by", *[flag_to_bool(c).alias(c) for c in FLAG_FIELDS], "bhk_no",
        convert_area("square_ft", SQFT_PER_SQM_CLEANING).alias("square_m"),
        "address", "longitude", "latitude", convert_price_cleaning("price_lacs").alias("price_gbp"),
    )
    earlier = parse_cleaned_lines(cleaned_lines(spark, data_dir)).withColumn("_raw", F.lit(False))
    both, _ = materialize(union_inputs(raw, earlier), "parsed-lines", f"{out_dir}/parsed")
    rejected = both.where(F.col("reason").isNotNull())
    rejected.select(F.when(F.col("_raw"), "raw").otherwise("cleaned").alias("input"), "file_name", "line_no", "line", "reason").write.parquet(f"{out_dir}/quarantine")
    merged = both.where(F.col("reason").isNull()).groupBy(*CLEANED_FIELDS).agg(
        F.count_if("_raw").alias("n_raw"), F.count_if(~F.col("_raw")).alias("n_cleaned")
    )
    merged, _ = materialize(merged, "merged-listings", f"{out_dir}/merged")
    flags_as_text = merged.withColumns({c: F.col(c).cast("int") for c in FLAG_FIELDS})
    sink_csv(flags_as_text.select(*CLEANED_FIELDS), f"{out_dir}/csv", header_names=CLEANED_HEADER_NAMES)
    return merged


# ---------------------------------------------------------------------------------------
# Cleaned text


def number_text(value: float) -> str:
    """A number with the fewest digits that read back exactly, as Java programs print it."""
    size = abs(value)
    if value == 0 or 1e-3 <= size < 1e7:
        return repr(value or 0.0)
    if size == float("inf"):
        return "Infinity" if value > 0 else "-Infinity"
    _, digits, exponent = Decimal(repr(size)).normalize().as_tuple()
    first, *rest = map(str, digits)
    return f"{'-' * (value < 0)}{first}.{''.join(rest) or 0}E{len(digits) - 1 + exponent}"


@F.pandas_udf(StringType())
def _number_texts(values: pd.Series) -> pd.Series:
    return values.map(number_text, na_action="ignore")


def cleaned_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files as one text in the cleaned layout: the header, then each distinct line once.

    Lines are in byte order of their raw text. The room type is dropped, area and price are converted, and
    all other fields stay as they are, quotes included. Lines without twelve fields or without a number
    for area or price go to quarantine. The text is written in order over part files.
    """
    out_dir = new_output_dir(spark, "cleaned_listing_text")
    texts = with_text(listing_lines(spark, data_dir)).where((F.col("text") != "") & (F.col("text") != RAW_HEADER))
    split = texts.select("text").distinct().withColumn("_f", split_csv_fields("text"))
    field = lambda i: F.try_element_at("_f", F.lit(i + 1))
    ok = (F.size("_f") == RECORD_FIELDS) & is_decimal_text(field(5)) & is_decimal_text(field(11))
    area = convert_area(field(5).try_cast("double"), SQFT_PER_SQM_CLEANING)
    price = convert_price_cleaning(field(11).try_cast("double"))
    parsed = split.select("text", F.coalesce(ok, F.lit(False)).alias("_ok"), "_f", area.alias("_area"), price.alias("_price"))
    parsed, _ = materialize(parsed, "parsed-texts", f"{out_dir}/parsed")
    parsed.where(~F.col("_ok")).select(F.col("text").alias("line")).write.parquet(f"{out_dir}/quarantine")

    fields = [*[field(i) for i in range(4)], _number_texts("_area"), *[field(i) for i in range(6, 11)], _number_texts("_price")]
    lines = parsed.where("_ok").select("text", F.concat_ws(",", *fields).alias("line"))
    ranked = global_row_index(lines, ["text"], name="_rank").select((F.col("_rank") + 1).alias("position"), "line")
    header = spark.createDataFrame([(1, CLEANED_HEADER)], "position bigint, line string")
    table, _ = materialize(header.unionByName(ranked), "cleaned-text", f"{out_dir}/lines")
    table.orderBy("position").select("line").write.text(f"{out_dir}/text")
    return table


# ---------------------------------------------------------------------------------------
# What the columns hold


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each column of the raw files holds as text: kinds of values, distinct and top value, length.

    Header and empty lines are skipped wherever they stand, lines without twelve fields are left out. An
    empty value, quoted or not, is missing and counts in ``n_missing`` only. Equal values are counted
    before anything else, so a value that fills a column costs one row for each task.
    """
    names = RAW_HEADER.split(",")
    rows = parsed_lines(listing_lines(spark, data_dir)).where(F.size("_f") == RECORD_FIELDS)
    cells = rows.select(F.posexplode(F.transform("_f", unquote_field)).alias("_i", "_value"))
    counts = cells.groupBy("_i", "_value").agg(F.count(F.lit(1)).alias("_n"))
    value, n = F.col("_value"), F.col("_n")
    missing, integer, decimal = value == "", is_integer_text(value), is_decimal_text(value)
    total = lambda test: F.coalesce(F.sum(F.when(test, n)), F.lit(0)).cast("long")
    # The smallest pair of (negative count, value) is the most frequent value, the first one of several.
    top = F.min(F.when(~missing, F.struct((-n).alias("n"), value.alias("value"))))
    columns = counts.groupBy("_i").agg(
        total(missing).alias("n_missing"),
        total(integer).alias("n_integer"),
        total(decimal & ~integer).alias("n_decimal"),
        total(~missing & ~decimal).alias("n_other"),
        F.count_if(~missing).alias("n_distinct"),
        top.alias("_top"),
        F.max(F.when(~missing, F.length(value))).alias("max_length"),
    )
    titles = spark.createDataFrame(list(enumerate(names)), "_i int, column_name string")
    zeros = ["n_missing", "n_integer", "n_decimal", "n_other", "n_distinct", "top_count"]
    joined = titles.join(columns, "_i", "left").withColumns({"top_value": F.col("_top.value"), "top_count": -F.col("_top.n")})
    return joined.fillna(0, zeros).select("column_name", *zeros[:5], "top_value", "top_count", "max_length")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

MERGED_CLEANED_LISTINGS_SQL = f"""
WITH r AS (SELECT posted_by, under_construction <> 0 AS under_construction, rera <> 0 AS rera, bhk_no, square_ft / 10.7639104::DOUBLE AS square_m,
                  ready_to_move <> 0 AS ready_to_move, resale <> 0 AS resale, address, longitude, latitude,
                  (price_lacs / 94.94::DOUBLE) * 100000 AS price_gbp, true AS is_raw FROM ({VALIDATED_LISTING_INGEST_SQL})),
c AS (SELECT {', '.join(CLEANED_FIELDS)}, false AS is_raw FROM ({CLEANED_LISTING_READ_SQL})),
b AS (SELECT * FROM r UNION ALL BY NAME SELECT * FROM c)
SELECT {', '.join(CLEANED_FIELDS)}, count(*) FILTER (WHERE is_raw) AS n_raw, count(*) FILTER (WHERE NOT is_raw) AS n_cleaned FROM b GROUP BY ALL
"""

RAW_COLUMN_PROFILE_SQL = f"""
WITH {RAW_FIELDS_CTE},
n AS (SELECT generate_subscripts(h, 1) AS i, unnest(h) AS column_name FROM (SELECT string_split('{RAW_HEADER}', ',') AS h)),
v AS (SELECT n.i, n.column_name, CASE WHEN length(fs[n.i]) >= 2 AND starts_with(fs[n.i], '"') AND ends_with(fs[n.i], '"')
                                      THEN replace(fs[n.i][2:-2], '""', '"') ELSE fs[n.i] END AS x
      FROM f, n WHERE text <> '' AND text <> '{RAW_HEADER}' AND len(fs) = 12),
k AS (SELECT column_name, x, count(*) AS c FROM v WHERE x <> '' GROUP BY ALL),
b AS (SELECT column_name, x, c FROM k QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY c DESC, x) = 1)
SELECT n.column_name, count(*) FILTER (WHERE v.x = '') AS n_missing, count(*) FILTER (WHERE regexp_full_match(v.x, '[+-]?[0-9]+')) AS n_integer,
       count(*) FILTER (WHERE regexp_full_match(v.x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT regexp_full_match(v.x, '[+-]?[0-9]+')) AS n_decimal,
       count(*) FILTER (WHERE v.x <> '' AND NOT regexp_full_match(v.x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS n_other,
       count(DISTINCT nullif(v.x, '')) AS n_distinct, any_value(b.x) AS top_value, coalesce(any_value(b.c), 0) AS top_count,
       max(length(v.x)) FILTER (WHERE v.x <> '') AS max_length
FROM n LEFT JOIN v USING (column_name) LEFT JOIN b USING (column_name) GROUP BY n.column_name
"""
