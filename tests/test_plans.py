"""Physical plans of representative jobs: scans read only the columns they need, nothing is
a Cartesian product, and no row-at-a-time Python function runs over input rows."""

from __future__ import annotations

import re

import pytest

from plinth.plans import listings, models, raw_lines


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_fences_read_only_the_price_column(spark, sf001):
    text = plan_text(listings.price_iqr_fences(spark, sf001))
    assert read_schemas(text) and all(s == "price_lacs:double" for s in read_schemas(text))


def test_city_fit_prunes_columns(spark, sf001):
    text = plan_text(models.city_area_price_slope(spark, sf001))
    for schema in read_schemas(text):
        assert set(c.split(":")[0] for c in schema.split(",")) <= {"square_ft", "address", "price_lacs"}


@pytest.mark.parametrize(
    "job",
    [listings.price_outlier_retention, models.correlation_matrix, raw_lines.duplicate_audit_summary,
     raw_lines.empty_field_cells, models.seller_code_table, models.listing_price_scoring],
)
def test_no_cartesian_products_or_row_udfs(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text


def test_duplicate_audit_aggregates_partially_before_the_shuffle(spark, sf001):
    text = plan_text(raw_lines.duplicate_audit_summary(spark, sf001))
    assert "partial_count" in text
