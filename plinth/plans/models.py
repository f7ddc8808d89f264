"""Price models and exploration over prepared listing records.

Fences are computed once over all prepared rows; every model then runs on the rows strictly
inside them. Fits aggregate moments per model in one pass (partial aggregation absorbs a
seller type holding most rows) and solve the small systems in Python per model row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.text import city_of
from plinth.operators.columns import category_code_table, encode_category_sorted
from plinth.operators.joins import join_small
from plinth.operators.ordering import head_rows, number_copies, seeded_positions, train_test_split
from plinth.operators.outliers import filter_iqr
from plinth.operators.profile import corr_matrix, grid_density, ks_test_normal, target_correlations
from plinth.operators.regression import complete_rows, held_out_report, ols_fit, prediction
from plinth.plans.cleaned import correlation_sql
from plinth.plans.common import materialize
from plinth.plans.listings import PREPARED_COLUMNS, PREPARED_LISTINGS_SQL, prepare_listings, prepared_listings, price_fences
from plinth.plans.raw_lines import CLEAN_LISTING_FILES_SQL, clean_listings
from plinth.schemas import FLAG_FIELDS, MODEL_FEATURES, SELLERS
from plinth.session import new_output_dir
from plinth.sources.tables import listing_lines, listing_records

SEED = 42
RECORD_KEY = ["listing_id", "updated_at", "copy_no"]
POOLED_FEATURES = ["posted_by", *MODEL_FEATURES]


def flags_as_int(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("int") for c in FLAG_FIELDS})


def fenced_listings(prepared: DataFrame) -> DataFrame:
    """Prepared rows strictly inside the price fences of all prepared rows."""
    return filter_iqr(prepared, "price_gbp", bounds=price_fences(prepared))


# ---------------------------------------------------------------------------------------
# Line fits of price on area


def line_fit(df: DataFrame, x: str, y: str, by: list[str]) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group over rows with both present:
    ``n, slope, intercept, r2`` (r2 the squared Pearson correlation); statistics null when
    fewer than two rows or ``x`` is constant."""
    # Every group keeps its row, also one without a complete pair of values.
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    rows = df.select(*by, F.when(both, F.col(x)).alias(x), F.when(both, F.col(y)).alias(y))
    agg = rows.groupBy(*by).agg(
        F.count(x).alias("n"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    return agg.select(
        *by,
        F.col("n").cast("long").alias("n"),
        slope.alias("slope"),
        F.when(ok, F.col("_my") - F.col("_cxy") / F.col("_vx") * F.col("_mx")).alias("intercept"),
        F.when(ok, F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy"))).alias("r2"),
    )


def seller_area_price_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """After removing duplicate lines and price outliers from the raw files, the line of price
    on area per seller type (exact text)."""
    cleaned, _ = clean_listings(listing_lines(spark, data_dir))
    kept = filter_iqr(cleaned, "price_gbp")
    return line_fit(kept, "square_m", "price_gbp", ["posted_by"])


def city_area_price_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city (text after the address's last comma), the line of price on area over
    prepared listings inside the global price fences."""
    kept = fenced_listings(prepared_listings(spark, data_dir))
    with_city = kept.select(city_of("address").alias("city"), "square_m", "price_gbp").where(F.col("city").isNotNull())
    return line_fit(with_city, "square_m", "price_gbp", ["city"])


# ---------------------------------------------------------------------------------------
# Seller codes and pooled model


def seller_codes(fenced: DataFrame) -> DataFrame:
    """Seller-type code table: distinct non-null sellers ranked from 0 in code-point order."""
    return category_code_table(fenced, "posted_by", code="code", n="n")


def seller_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code table that encodes ``posted_by`` as an ordinal model feature."""
    return seller_codes(fenced_listings(prepared_listings(spark, data_dir))).select("posted_by", "code", "n")


def pooled_rows(fenced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of the pooled model, all features as numbers, from listings inside the price fences,
    and the seller code table. Rows with a missing feature are left out; a null seller has code -1."""
    codes = seller_codes(fenced)
    encoded = flags_as_int(encode_category_sorted(fenced, "posted_by", codes))
    return complete_rows(encoded, [*POOLED_FEATURES, "price_gbp"]), codes


def pooled_model(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the nine-feature pooled model on fenced rows; returns ``(model, codes)``."""
    rows, codes = pooled_rows(fenced_listings(prepared))
    return ols_fit(rows, POOLED_FEATURES, "price_gbp"), codes


def pooled_price_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled price model (seller code, then the eight features) fitted on every
    prepared listing inside the price fences; stored with its seller code table."""
    out_dir = new_output_dir(spark, "pooled_price_model_fit")
    fit, codes = pooled_model(prepared_listings(spark, data_dir))
    model, _ = materialize(fit.select("n", "intercept", "coefficients", "r2", "adj_r2"), "model", f"{out_dir}/model")
    materialize(codes.select("posted_by", "code"), "codes", f"{out_dir}/codes")
    return model


def current_versions(records: DataFrame) -> DataFrame:
    """The latest version (greatest ``updated_at``) of each listing, all columns unchanged.

    One aggregation with partial aggregation on the map side; copies of a version are equal,
    so which copy wins does not matter.
    """
    cols = [c for c in records.columns if c != "listing_id"]
    latest = records.groupBy("listing_id").agg(F.max_by(F.struct(*cols), F.col("updated_at")).alias("_row"))
    return latest.select("listing_id", *[F.col(f"_row.{c}").alias(c) for c in cols])


def listing_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted next to actual price for every current listing, from the pooled model; the
    seller code comes from the model's code table by exact text, null seller -1, unknown
    seller no prediction."""
    records = listing_records(spark, data_dir)
    model, codes = pooled_model(prepare_listings(records))
    current = flags_as_int(prepare_listings(current_versions(records)))
    coded = join_small(current, codes.select("posted_by", F.col("code").alias("_code")), ["posted_by"], how="left", measure=True)
    coded = coded.withColumn(
        "posted_by", F.when(F.col("posted_by").isNull(), F.lit(-1)).otherwise(F.col("_code")).cast("int")
    )
    scored = join_small(coded, model.select("intercept", "coefficients"), [])
    return scored.select("listing_id", F.col("price_gbp").alias("actual"), prediction(POOLED_FEATURES).alias("predicted"))


def seller_in_sample_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller type (exact text, null left out) an eight-feature in-sample fit on fenced
    rows: intercept, coefficients, R2, adjusted R2 and residual sum of squares."""
    fenced = flags_as_int(fenced_listings(prepared_listings(spark, data_dir))).where(F.col("posted_by").isNotNull())
    fit = ols_fit(complete_rows(fenced, [*MODEL_FEATURES, "price_gbp"]), MODEL_FEATURES, "price_gbp", ["posted_by"], min_rows=10)
    return fit.select("posted_by", "n", "intercept", "coefficients", "r2", "adj_r2", "rss")


def held_out_models(prepared: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Held-out models per seller type and pooled on fenced rows; returns ``(report, assignment)``
    with the assignment (model, row key, features, label, ``is_test``) written under ``out_dir``."""
    keyed = number_copies(prepared, ["listing_id", "updated_at"], payload=PREPARED_COLUMNS)
    # Written once: the code table and the split both read the fenced rows.
    # Fences come from the prepared rows themselves, which have the same prices without a shuffle.
    inside = filter_iqr(keyed, "price_gbp", bounds=price_fences(prepared))
    fenced, _ = materialize(flags_as_int(inside), "fenced", f"{out_dir}/fenced")
    codes = seller_codes(fenced)
    sellers = fenced.where(F.col("posted_by").isin(*SELLERS)).withColumn("model", F.col("posted_by"))
    pooled = encode_category_sorted(fenced, "posted_by", codes).withColumn("model", F.lit("All"))
    sellers = complete_rows(sellers, [*MODEL_FEATURES, "price_gbp"]).withColumn("posted_by", F.lit(None).cast("int"))
    pooled = complete_rows(pooled, [*POOLED_FEATURES, "price_gbp"])
    cols = ["model", *RECORD_KEY, *POOLED_FEATURES, "price_gbp"]
    # One split over all models: each model is a group with its own exact test share.
    rows = sellers.select(*cols).unionByName(pooled.select(*cols))
    assignment = train_test_split(rows, RECORD_KEY, 0.2, SEED, by=["model"])
    written, _ = materialize(assignment, "assignment", f"{out_dir}/assignment")
    # All four models in one grouped fit: seller rows carry the seller code as the constant 0,
    # which centres to zero, so the minimum-norm fit gives it coefficient 0 and leaves the
    # other coefficients and the intercept as an eight-feature fit would.
    stacked = written.withColumn("posted_by", F.coalesce(F.col("posted_by"), F.lit(0)))
    report = held_out_report(stacked, POOLED_FEATURES, "price_gbp", ["model"])
    coefficients = F.when(F.col("model") == "All", F.col("coefficients")).otherwise(
        F.slice("coefficients", 2, len(MODEL_FEATURES))
    )
    return report.withColumn("coefficients", coefficients), written


def listing_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out models per seller type and pooled ('All', seller code as a leading feature),
    after removing price outliers; each model's rows split exactly 80/20 by seed 42 over a
    unique row key, and the assignment is written."""
    report, _ = held_out_models(prepared_listings(spark, data_dir), new_output_dir(spark, "listing_model_report"))
    return report


# ---------------------------------------------------------------------------------------
# Exploration


CORRELATION_COLUMNS = [
    "under_construction", "rera", "bhk_no", "ready_to_move", "resale",
    "longitude", "latitude", "square_m", "price_gbp",
]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric and flag columns of prepared listings."""
    return corr_matrix(flags_as_int(prepared_listings(spark, data_dir)), CORRELATION_COLUMNS)


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ranked by their correlation with price (price itself first with r = 1)."""
    ranked = target_correlations(flags_as_int(prepared_listings(spark, data_dir)), CORRELATION_COLUMNS, "price_gbp")
    return ranked.select("feature", "r", "rank")


def area_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cell of a 50 x 50 equal-width grid of area against price."""
    return grid_density(prepared_listings(spark, data_dir), "square_m", "price_gbp", bins=50)


def listing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four prepared listings by listing id and version time."""
    top = head_rows(prepared_listings(spark, data_dir), 4, ["listing_id", "updated_at"], position="position")
    return top.select(F.col("position").cast("int"), *PREPARED_COLUMNS)


def listing_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listing rows (copies told apart by ``copy_no``) split with exactly ceil(0.2 n) test
    rows, chosen by seed 42 from the row key."""
    keyed = number_copies(listing_records(spark, data_dir).select("listing_id", "updated_at"), ["listing_id", "updated_at"])
    return train_test_split(keyed, RECORD_KEY, 0.2, SEED).select(*RECORD_KEY, "is_test")


def seeded_row_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable random permutation (positions 1..n) of all listing rows, seed 42."""
    keyed = number_copies(listing_records(spark, data_dir).select("listing_id", "updated_at"), ["listing_id", "updated_at"])
    return seeded_positions(keyed, RECORD_KEY, SEED).select(*RECORD_KEY, "position")


def longitude_ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sample KS statistic and p-value of listing longitude against N(0, 1)."""
    from plinth.functions.units import nan_to_null

    lon = listing_records(spark, data_dir).select(nan_to_null("longitude").alias("longitude"))
    return ks_test_normal(lon, "longitude", 0.0, 1.0)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

_NUMERIC_PREPARED_SQL = f"""
SELECT * REPLACE (CAST(under_construction AS INTEGER) AS under_construction, CAST(rera AS INTEGER) AS rera,
                  CAST(ready_to_move AS INTEGER) AS ready_to_move, CAST(resale AS INTEGER) AS resale)
FROM ({PREPARED_LISTINGS_SQL})
"""

CORRELATION_MATRIX_SQL = correlation_sql(_NUMERIC_PREPARED_SQL, CORRELATION_COLUMNS)

TARGET_CORRELATION_RANKING_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT col_a AS feature, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, col_a) AS INTEGER) AS rank
FROM m WHERE col_b = 'price_gbp'
"""

AREA_PRICE_DENSITY_SQL = f"""
WITH r AS (SELECT square_m AS x, price_gbp AS y FROM ({PREPARED_LISTINGS_SQL}) WHERE square_m IS NOT NULL AND price_gbp IS NOT NULL),
m AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM r)
SELECT CAST(CASE WHEN x1 = x0 THEN 1 ELSE least(floor((x - x0) / (x1 - x0) * 50.0) + 1, 50) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN y1 = y0 THEN 1 ELSE least(floor((y - y0) / (y1 - y0) * 50.0) + 1, 50) END AS INTEGER) AS y_bin,
       count(*) AS n
FROM r, m GROUP BY ALL
"""

LISTING_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY listing_id, updated_at) AS INTEGER) AS position, *
FROM ({PREPARED_LISTINGS_SQL}) ORDER BY listing_id, updated_at LIMIT 4
"""

_FENCED_PREPARED_SQL = f"""
WITH p AS ({PREPARED_LISTINGS_SQL}),
q AS (SELECT quantile_cont(price_gbp, 0.25) AS q1, quantile_cont(price_gbp, 0.75) AS q3 FROM p)
SELECT p.* FROM p, q WHERE price_gbp > q1 - 1.5 * (q3 - q1) AND price_gbp < q3 + 1.5 * (q3 - q1)
"""

SELLER_CODE_TABLE_SQL = f"""
WITH c AS (SELECT posted_by, count(*) AS n FROM ({_FENCED_PREPARED_SQL}) WHERE posted_by IS NOT NULL GROUP BY posted_by)
SELECT posted_by, CAST(row_number() OVER (ORDER BY posted_by) - 1 AS INTEGER) AS code, n FROM c
"""


def _line_fit_sql(source_sql: str, group: str) -> str:
    return f"""
WITH s AS ({source_sql}),
r AS (SELECT {group}, CASE WHEN price_gbp IS NOT NULL THEN square_m END AS square_m,
             CASE WHEN square_m IS NOT NULL THEN price_gbp END AS price_gbp FROM s),
a AS (SELECT {group}, count(square_m) AS n, covar_pop(price_gbp, square_m) AS cxy, var_pop(square_m) AS vx,
             var_pop(price_gbp) AS vy, avg(square_m) AS mx, avg(price_gbp) AS my
      FROM r GROUP BY {group})
SELECT {group}, n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM a
"""


CITY_AREA_PRICE_SLOPE_SQL = _line_fit_sql(
    f"SELECT regexp_extract(address, ',([^,]*)$', 1) AS city, * FROM ({_FENCED_PREPARED_SQL}) WHERE contains(address, ',')",
    "city",
)

SELLER_AREA_PRICE_SLOPE_SQL = _line_fit_sql(
    f"""WITH c AS ({CLEAN_LISTING_FILES_SQL}),
q AS (SELECT quantile_cont(price_gbp, 0.25) AS q1, quantile_cont(price_gbp, 0.75) AS q3 FROM c)
SELECT c.* FROM c, q WHERE price_gbp > q1 - 1.5 * (q3 - q1) AND price_gbp < q3 + 1.5 * (q3 - q1)""",
    "posted_by",
)
