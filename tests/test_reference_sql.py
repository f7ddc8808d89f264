"""Each job compared with its reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, duck_rows, spark_rows
from plinth.plans import listings

CASES = [
    ("prepared_listings", listings.prepared_listings, listings.PREPARED_LISTINGS_SQL),
    ("price_iqr_fences", listings.price_iqr_fences, listings.PRICE_IQR_FENCES_SQL),
    ("price_outlier_retention", listings.price_outlier_retention, listings.PRICE_OUTLIER_RETENTION_SQL),
    ("price_outlier_count", listings.price_outlier_count, listings.PRICE_OUTLIER_COUNT_SQL),
    ("price_box_summary", listings.price_box_summary, listings.PRICE_BOX_SUMMARY_SQL),
    ("price_describe", listings.price_describe, listings.PRICE_DESCRIBE_SQL),
    ("seller_price_quartiles", listings.seller_price_quartiles, listings.SELLER_PRICE_QUARTILES_SQL),
    ("typed_duplicate_groups", listings.typed_duplicate_groups, listings.TYPED_DUPLICATE_GROUPS_SQL),
    ("seller_share", listings.seller_share, listings.SELLER_SHARE_SQL),
    ("seller_describe", listings.seller_describe, listings.SELLER_DESCRIBE_SQL),
    ("missing_value_profile", listings.missing_value_profile_job, listings.MISSING_VALUE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    con = duck(sf001)
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(con, sql))


from plinth.plans import raw_lines

RAW_CASES = [
    ("duplicate_record_report", raw_lines.duplicate_record_report, raw_lines.DUPLICATE_RECORD_REPORT_SQL),
    ("duplicate_file_spread", raw_lines.duplicate_file_spread, raw_lines.DUPLICATE_FILE_SPREAD_SQL),
    ("duplicate_audit_summary", raw_lines.duplicate_audit_summary, raw_lines.DUPLICATE_AUDIT_SUMMARY_SQL),
    ("distinct_listing_lines", raw_lines.distinct_listing_lines, raw_lines.DISTINCT_LISTING_LINES_SQL),
    ("empty_field_cells", raw_lines.empty_field_cells, raw_lines.EMPTY_FIELD_CELLS_SQL),
    ("blank_field_counts", raw_lines.blank_field_counts, raw_lines.BLANK_FIELD_COUNTS_SQL),
    ("header_line_audit", raw_lines.header_line_audit, raw_lines.HEADER_LINE_AUDIT_SQL),
    ("global_line_numbers", raw_lines.global_line_numbers, raw_lines.GLOBAL_LINE_NUMBERS_SQL),
    ("validated_listing_ingest", raw_lines.validated_listing_ingest, raw_lines.VALIDATED_LISTING_INGEST_SQL),
    ("quarantine_reason_counts", raw_lines.quarantine_reason_counts, raw_lines.QUARANTINE_REASON_COUNTS_SQL),
    ("duplicate_equality_comparison", raw_lines.duplicate_equality_comparison, raw_lines.DUPLICATE_EQUALITY_COMPARISON_SQL),
    ("converted_listing_lines", raw_lines.converted_listing_lines, raw_lines.CONVERTED_LISTING_LINES_SQL),
    ("clean_listing_files", raw_lines.clean_listing_files, raw_lines.CLEAN_LISTING_FILES_SQL),
    ("cleaned_csv_round_trip", raw_lines.cleaned_csv_round_trip, raw_lines.CLEAN_LISTING_FILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", RAW_CASES, ids=[c[0] for c in RAW_CASES])
def test_line_job_matches_reference_sql(spark, sf001, name, job, sql):
    con = duck(sf001)
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(con, sql))


QUANTILE_CASES = [c for c in CASES if c[0] in {
    "price_iqr_fences", "price_outlier_retention", "price_box_summary", "price_describe", "seller_price_quartiles"}]


@pytest.mark.parametrize("name,job,sql", QUANTILE_CASES, ids=[c[0] for c in QUANTILE_CASES])
def test_quantile_jobs_on_the_bracket_path(spark, sf001, monkeypatch, name, job, sql):
    from plinth.operators import quantiles

    monkeypatch.setattr(quantiles, "MAX_BRACKET", 1000)
    con = duck(sf001)
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(con, sql))
