"""Jobs over the typed listing records: preparation, price statistics and audits.

Every job is a function ``(spark, data_dir)`` that reads ``listing_records`` from the folder
and returns a DataFrame. ``prepare_listings`` is one projection with no shuffle; statistics
use exact quantiles with bounded memory and broadcast only one-row results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.text import city_of
from plinth.functions.units import convert_area, convert_price_analysis, flag_to_bool, nan_to_null
from plinth.operators.outliers import box_summary, iqr_bounds, outlier_count, retention_counts
from plinth.operators.quality import missing_value_profile
from plinth.operators.quantiles import approx_quantiles, exact_quantiles
from plinth.schemas import SQFT_PER_SQM_ANALYSIS
from plinth.sources.tables import listing_records

PREPARED_COLUMNS = [
    "listing_id", "updated_at", "posted_by", "under_construction", "rera", "bhk_no",
    "ready_to_move", "resale", "address", "longitude", "latitude", "square_m", "price_gbp",
]


def prepare_listings(records: DataFrame, *also: str) -> DataFrame:
    """Typed listings ready for analysis: flags as booleans (null stays null), longitude and
    latitude with NaN as null, area in square metres (/ 10.764) and price in pounds
    (lacs * 100000 / 94.94, NaN giving null). Duplicates and versions are kept, and the columns
    named by ``also`` as they are."""
    return records.select(
        "listing_id",
        "updated_at",
        "posted_by",
        *[flag_to_bool(c).alias(c) for c in ["under_construction", "rera"]],
        "bhk_no",
        *[flag_to_bool(c).alias(c) for c in ["ready_to_move", "resale"]],
        "address",
        nan_to_null("longitude").alias("longitude"),
        nan_to_null("latitude").alias("latitude"),
        convert_area(nan_to_null("square_ft"), SQFT_PER_SQM_ANALYSIS).alias("square_m"),
        convert_price_analysis(nan_to_null("price_lacs")).alias("price_gbp"),
        *also,
    )


def prepared_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing record prepared for analysis (duplicates and versions kept)."""
    return prepare_listings(listing_records(spark, data_dir))


def price_fences(prepared: DataFrame) -> DataFrame:
    """``n, q1, q3, iqr, lower, upper`` of ``price_gbp`` over prepared listings."""
    return iqr_bounds(prepared, "price_gbp")


def price_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quartiles, interquartile range and 1.5 x IQR fences over all listings."""
    return price_fences(prepared_listings(spark, data_dir))


def price_outlier_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings the strict fence filter keeps, and where the others fall."""
    prepared = prepared_listings(spark, data_dir).select("price_gbp")
    return retention_counts(prepared, "price_gbp", price_fences(prepared))


def price_outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of prices strictly outside the fences, out of all non-null prices."""
    prepared = prepared_listings(spark, data_dir).select("price_gbp")
    return outlier_count(prepared, "price_gbp", price_fences(prepared))


def price_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of price: quartiles, fences, whisker ends and outlier count."""
    return box_summary(prepared_listings(spark, data_dir).select("price_gbp"), "price_gbp")


def seller_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of price per seller type (exact text, null its own group): quartiles,
    fences, whisker ends and outlier count within each segment."""
    prices = prepared_listings(spark, data_dir).select("posted_by", "price_gbp")
    return box_summary(prices, "price_gbp", by=["posted_by"])


def price_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles, median and maximum of price."""
    from plinth.operators.profile import describe_numeric

    return describe_numeric(prepared_listings(spark, data_dir), "price_gbp")


def seller_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quartiles per seller type (exact text, null its own group)."""
    prepared = prepared_listings(spark, data_dir).select("posted_by", "price_gbp")
    extremes = prepared.groupBy("posted_by").agg(F.min("price_gbp").alias("min"), F.max("price_gbp").alias("max"))
    q = exact_quantiles(prepared, "price_gbp", [0.25, 0.5, 0.75], ["q1", "median", "q3"], ["posted_by"], count_name="n")
    from plinth.operators.joins import join_small

    return join_small(q, extremes, ["posted_by"]).select("posted_by", "n", "min", "q1", "median", "q3", "max")


def seller_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quartiles and 1.5 x IQR fences per seller type (exact text, null its own
    group), to compare outlier removal within segments with the one global pair of fences."""
    prepared = prepared_listings(spark, data_dir).select("posted_by", "price_gbp")
    return iqr_bounds(prepared, "price_gbp", by=["posted_by"]).select(
        "posted_by", "n", "q1", "q3", "iqr", "lower", "upper"
    )


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price fences from approximate quartiles (rank error at most 0.001 n), one bounded
    sketch for any input size."""
    prices = prepared_listings(spark, data_dir).select("price_gbp")
    q = approx_quantiles(prices, "price_gbp", [0.25, 0.75], ["q1", "q3"], rank_error=0.001)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "n", "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("lower"), (F.col("q3") + 1.5 * iqr).alias("upper")
    )


def approx_city_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per city (rank error at most 0.01 n per city); a bounded sketch
    per city, so the city holding a tenth of all rows costs no more memory than another."""
    prepared = prepared_listings(spark, data_dir)
    with_city = prepared.select(city_of("address").alias("city"), "price_gbp").where(F.col("city").isNotNull())
    q = approx_quantiles(with_city, "price_gbp", [0.5], ["median_est"], ["city"], rank_error=0.001)
    return q.select("city", "n", "median_est")


def missing_value_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaNs and blank texts per column of the raw listing records, in one pass."""
    return missing_value_profile(listing_records(spark, data_dir))


TYPED_FIELDS = [
    "posted_by", "under_construction", "rera", "bhk_no", "bhk_or_rk", "square_ft",
    "ready_to_move", "resale", "address", "longitude", "latitude", "price_lacs",
]


def typed_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value combinations of the twelve listing fields seen in at least two rows, with how
    many rows and distinct listing ids share them (null equals null, NaN equals NaN)."""
    records = listing_records(spark, data_dir)
    return (
        records.groupBy(*TYPED_FIELDS)
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("listing_id").alias("n_ids"))
        .where(F.col("n") >= 2)
    )


def seller_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage per seller type (exact text, nulls left out), ranked by count."""
    from plinth.operators.profile import category_shares

    return category_shares(listing_records(spark, data_dir), "posted_by", rank_name="rank", order="count")


def city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and percentage per city (text after the address's last comma, unchanged;
    rows without one left out), ranked by count, ties by city: the skew of the address
    distribution that per-city jobs must absorb."""
    from plinth.operators.profile import category_shares

    cities = listing_records(spark, data_dir).select(city_of("address").alias("city"))
    return category_shares(cities, "city", rank_name="rank", order="count")


def seller_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, distinct values, most frequent seller type and its frequency."""
    from plinth.operators.profile import describe_categorical

    return describe_categorical(listing_records(spark, data_dir), "posted_by")


__all__ = [
    "approx_city_price_median", "approx_price_fences", "missing_value_profile_job",
    "prepare_listings", "prepared_listings", "price_box_summary", "price_describe", "price_fences",
    "price_iqr_fences", "price_outlier_count", "price_outlier_retention", "seller_describe",
    "seller_price_quartiles", "seller_share", "typed_duplicate_groups",
]


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
# NaN is tested through the text form of a double: on a view over Parquet, DuckDB derives
# "never NaN" from the file statistics, which leave NaN out, and folds isnan() to false.

PREPARED_LISTINGS_SQL = """
SELECT listing_id, updated_at, posted_by,
       CAST(under_construction AS DOUBLE) <> 0 AS under_construction,
       CAST(rera AS DOUBLE) <> 0 AS rera,
       bhk_no,
       CAST(ready_to_move AS DOUBLE) <> 0 AS ready_to_move,
       CAST(resale AS DOUBLE) <> 0 AS resale,
       address,
       CASE WHEN CAST(longitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE longitude END AS longitude,
       CASE WHEN CAST(latitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE latitude END AS latitude,
       CASE WHEN CAST(square_ft AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE square_ft END / 10.764 AS square_m,
       CASE WHEN CAST(price_lacs AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE price_lacs END * 100000.0 / 94.94 AS price_gbp
FROM listing_records
"""

PRICE_IQR_FENCES_SQL = f"""
WITH p AS ({PREPARED_LISTINGS_SQL}),
q AS (SELECT count(price_gbp) AS n,
             quantile_cont(price_gbp, 0.25) AS q1,
             quantile_cont(price_gbp, 0.75) AS q3 FROM p)
SELECT n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
"""

PRICE_OUTLIER_RETENTION_SQL = f"""
WITH p AS ({PREPARED_LISTINGS_SQL}), f AS ({PRICE_IQR_FENCES_SQL})
SELECT count(*) AS n_before,
       count(*) FILTER (WHERE price_gbp > lower AND price_gbp < upper) AS n_after,
       count(*) FILTER (WHERE price_gbp < lower) AS n_below,
       count(*) FILTER (WHERE price_gbp > upper) AS n_above,
       count(*) FILTER (WHERE price_gbp = lower OR price_gbp = upper) AS n_on_fence,
       count(*) FILTER (WHERE price_gbp IS NULL) AS n_null
FROM p, f
"""

PRICE_OUTLIER_COUNT_SQL = f"""
WITH p AS ({PREPARED_LISTINGS_SQL}), f AS ({PRICE_IQR_FENCES_SQL})
SELECT count(price_gbp) AS n,
       count(*) FILTER (WHERE price_gbp < lower OR price_gbp > upper) AS n_outliers
FROM p, f
"""

PRICE_BOX_SUMMARY_SQL = f"""
WITH p AS ({PREPARED_LISTINGS_SQL}),
q AS (SELECT quantile_cont(price_gbp, 0.25) AS q1, quantile_cont(price_gbp, 0.5) AS median,
             quantile_cont(price_gbp, 0.75) AS q3 FROM p),
f AS (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT q1, median, q3, lower, upper,
       min(price_gbp) FILTER (WHERE price_gbp >= lower) AS whisker_low,
       max(price_gbp) FILTER (WHERE price_gbp <= upper) AS whisker_high,
       count(*) FILTER (WHERE price_gbp < lower OR price_gbp > upper) AS n_outliers
FROM p, f GROUP BY q1, median, q3, lower, upper
"""

PRICE_DESCRIBE_SQL = f"""
WITH p AS ({PREPARED_LISTINGS_SQL})
SELECT count(price_gbp) AS n, avg(price_gbp) AS mean, stddev_samp(price_gbp) AS std,
       min(price_gbp) AS min, quantile_cont(price_gbp, 0.25) AS q1,
       quantile_cont(price_gbp, 0.5) AS median, quantile_cont(price_gbp, 0.75) AS q3,
       max(price_gbp) AS max
FROM p
"""

SELLER_PRICE_QUARTILES_SQL = f"""
WITH p AS ({PREPARED_LISTINGS_SQL})
SELECT posted_by, count(price_gbp) AS n, min(price_gbp) AS min,
       quantile_cont(price_gbp, 0.25) AS q1, quantile_cont(price_gbp, 0.5) AS median,
       quantile_cont(price_gbp, 0.75) AS q3, max(price_gbp) AS max
FROM p GROUP BY posted_by
"""

TYPED_DUPLICATE_GROUPS_SQL = """
SELECT posted_by, under_construction, rera, bhk_no, bhk_or_rk, square_ft, ready_to_move, resale,
       address, longitude, latitude, price_lacs, count(*) AS n, count(DISTINCT listing_id) AS n_ids
FROM listing_records
GROUP BY ALL HAVING count(*) >= 2
"""

SELLER_SHARE_SQL = """
WITH c AS (SELECT posted_by, count(*) AS n FROM listing_records WHERE posted_by IS NOT NULL GROUP BY posted_by)
SELECT posted_by, n, 100.0 * n / sum(n) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, posted_by) AS INTEGER) AS rank
FROM c
"""

SELLER_DESCRIBE_SQL = """
WITH c AS (SELECT posted_by, count(*) AS n FROM listing_records WHERE posted_by IS NOT NULL GROUP BY posted_by)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n, count(*) AS n_distinct,
       arg_min(posted_by, (-n, posted_by)) AS top, CAST(coalesce(max(n), 0) AS BIGINT) AS freq
FROM c
"""

MISSING_VALUE_PROFILE_SQL = """
UNPIVOT (
  SELECT
    {'n_rows': count(*), 'n_null': count(*) - count(listing_id), 'n_nan': 0, 'n_blank': 0} AS listing_id,
    {'n_rows': count(*), 'n_null': count(*) - count(posted_by), 'n_nan': 0,
     'n_blank': count(*) FILTER (WHERE regexp_full_match(posted_by, '[\\x00-\\x20]*'))} AS posted_by,
    {'n_rows': count(*), 'n_null': count(*) - count(under_construction), 'n_nan': 0, 'n_blank': 0} AS under_construction,
    {'n_rows': count(*), 'n_null': count(*) - count(rera), 'n_nan': 0, 'n_blank': 0} AS rera,
    {'n_rows': count(*), 'n_null': count(*) - count(bhk_no), 'n_nan': 0, 'n_blank': 0} AS bhk_no,
    {'n_rows': count(*), 'n_null': count(*) - count(bhk_or_rk), 'n_nan': 0,
     'n_blank': count(*) FILTER (WHERE regexp_full_match(bhk_or_rk, '[\\x00-\\x20]*'))} AS bhk_or_rk,
    {'n_rows': count(*), 'n_null': count(*) - count(square_ft), 'n_nan': count(*) FILTER (WHERE CAST(square_ft AS VARCHAR) IN ('nan', '-nan')), 'n_blank': 0} AS square_ft,
    {'n_rows': count(*), 'n_null': count(*) - count(ready_to_move), 'n_nan': 0, 'n_blank': 0} AS ready_to_move,
    {'n_rows': count(*), 'n_null': count(*) - count(resale), 'n_nan': 0, 'n_blank': 0} AS resale,
    {'n_rows': count(*), 'n_null': count(*) - count(address), 'n_nan': 0,
     'n_blank': count(*) FILTER (WHERE regexp_full_match(address, '[\\x00-\\x20]*'))} AS address,
    {'n_rows': count(*), 'n_null': count(*) - count(longitude), 'n_nan': count(*) FILTER (WHERE CAST(longitude AS VARCHAR) IN ('nan', '-nan')), 'n_blank': 0} AS longitude,
    {'n_rows': count(*), 'n_null': count(*) - count(latitude), 'n_nan': count(*) FILTER (WHERE CAST(latitude AS VARCHAR) IN ('nan', '-nan')), 'n_blank': 0} AS latitude,
    {'n_rows': count(*), 'n_null': count(*) - count(price_lacs), 'n_nan': count(*) FILTER (WHERE CAST(price_lacs AS VARCHAR) IN ('nan', '-nan')), 'n_blank': 0} AS price_lacs,
    {'n_rows': count(*), 'n_null': count(*) - count(listed_at), 'n_nan': 0, 'n_blank': 0} AS listed_at,
    {'n_rows': count(*), 'n_null': count(*) - count(updated_at), 'n_nan': 0, 'n_blank': 0} AS updated_at,
    {'n_rows': count(*), 'n_null': count(*) - count(received_at), 'n_nan': 0, 'n_blank': 0} AS received_at,
    {'n_rows': count(*), 'n_null': count(*) - count(source_file), 'n_nan': 0,
     'n_blank': count(*) FILTER (WHERE regexp_full_match(source_file, '[\\x00-\\x20]*'))} AS source_file
  FROM listing_records
) ON COLUMNS(*) INTO NAME column_name VALUE s
"""
MISSING_VALUE_PROFILE_SQL = f"""
SELECT column_name, CAST(s.n_rows AS BIGINT) AS n_rows, CAST(s.n_null AS BIGINT) AS n_null,
       CAST(s.n_nan AS BIGINT) AS n_nan, CAST(s.n_blank AS BIGINT) AS n_blank
FROM ({MISSING_VALUE_PROFILE_SQL})
"""

SELLER_PRICE_FENCES_SQL = f"""
WITH p AS ({PREPARED_LISTINGS_SQL}),
q AS (SELECT posted_by, count(price_gbp) AS n, quantile_cont(price_gbp, 0.25) AS q1,
             quantile_cont(price_gbp, 0.75) AS q3 FROM p GROUP BY posted_by)
SELECT posted_by, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
"""

SELLER_BOX_SUMMARY_SQL = f"""
WITH p AS ({PREPARED_LISTINGS_SQL}),
q AS (SELECT posted_by, quantile_cont(price_gbp, 0.25) AS q1, quantile_cont(price_gbp, 0.5) AS median,
             quantile_cont(price_gbp, 0.75) AS q3 FROM p GROUP BY posted_by),
f AS (SELECT posted_by, q1, median, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.posted_by, q1, median, q3, lower, upper,
       min(price_gbp) FILTER (WHERE price_gbp >= lower) AS whisker_low,
       max(price_gbp) FILTER (WHERE price_gbp <= upper) AS whisker_high,
       count(*) FILTER (WHERE price_gbp < lower OR price_gbp > upper) AS n_outliers
FROM f JOIN p ON f.posted_by IS NOT DISTINCT FROM p.posted_by
GROUP BY f.posted_by, q1, median, q3, lower, upper
"""

CITY_SHARE_SQL = """
WITH c AS (SELECT regexp_extract(address, ',([^,]*)$', 1) AS city, count(*) AS n
           FROM listing_records WHERE contains(address, ',') GROUP BY city)
SELECT city, n, 100.0 * n / sum(n) OVER () AS pct, CAST(row_number() OVER (ORDER BY n DESC, city) AS INTEGER) AS rank
FROM c
"""
