"""Model, sampling and approximation jobs without reference SQL, checked by brute force on
the same rows (fetched through DuckDB), NumPy fits and their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck
from plinth.plans import listings, models
from plinth.plans.models import _FENCED_PREPARED_SQL
from plinth.session import new_output_dir

FEATURES = ["under_construction", "rera", "bhk_no", "square_m", "ready_to_move", "resale", "longitude", "latitude"]


def min_norm_fit(x: np.ndarray, y: np.ndarray):
    xm, ym = x.mean(axis=0), y.mean()
    coef, *_ = np.linalg.lstsq(x - xm, y - ym, rcond=None)
    intercept = ym - xm @ coef
    sse = float(((y - intercept - x @ coef) ** 2).sum())
    sst = float(((y - ym) ** 2).sum())
    return intercept, coef, sse, 1 - sse / sst


def fenced_numeric(con):
    sql = f"""SELECT posted_by, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in FEATURES)}, price_gbp
              FROM ({_FENCED_PREPARED_SQL}) WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FEATURES)}"""
    return con.execute(sql).df()


def test_seller_in_sample_fits_match_numpy(spark, sf001):
    rows = fenced_numeric(duck(sf001))
    got = {r["posted_by"]: r for r in models.seller_in_sample_fits(spark, sf001).collect()}
    for seller, g in rows.dropna(subset=["posted_by"]).groupby("posted_by"):
        r = got[seller]
        assert r["n"] == len(g)
        if len(g) < 10:
            assert r["coefficients"] is None
            continue
        intercept, coef, sse, r2 = min_norm_fit(g[FEATURES].to_numpy(), g["price_gbp"].to_numpy())
        assert r["coefficients"] == pytest.approx(list(coef), rel=1e-6, abs=1e-6)
        assert r["intercept"] == pytest.approx(intercept, rel=1e-8)
        assert r["r2"] == pytest.approx(r2, rel=1e-8)
        assert r["rss"] == pytest.approx(sse, rel=1e-7)


def test_pooled_model_matches_numpy_with_sorted_codes(spark, sf001):
    rows = fenced_numeric(duck(sf001))
    codes = {v: i for i, v in enumerate(sorted(rows["posted_by"].dropna().unique()))}
    rows["code"] = [codes.get(v, -1) if v is not None else -1 for v in rows["posted_by"]]
    intercept, coef, _, r2 = min_norm_fit(rows[["code", *FEATURES]].to_numpy(dtype=float), rows["price_gbp"].to_numpy())
    got = models.pooled_price_model_fit(spark, sf001).first()
    assert got["n"] == len(rows)
    assert got["coefficients"] == pytest.approx(list(coef), rel=1e-6, abs=1e-6)
    assert got["r2"] == pytest.approx(r2, rel=1e-8)


def test_held_out_report_matches_fit_on_written_assignment(spark, sf001):
    report, assignment = models.held_out_models(
        listings.prepared_listings(spark, sf001), new_output_dir(spark, "test_held_out_models")
    )
    a = assignment.toPandas()
    for r in report.collect():
        g = a[a["model"] == r["model"]]
        feats = FEATURES if r["model"] != "All" else ["posted_by", *FEATURES]
        n = len(g)
        assert r["n_test"] == math.ceil(n / 5) and r["n_train"] == n - r["n_test"]
        train, test = g[~g["is_test"]], g[g["is_test"]]
        intercept, coef, _, _ = min_norm_fit(train[feats].to_numpy(dtype=float), train["price_gbp"].to_numpy())
        assert r["coefficients"] == pytest.approx(list(coef), rel=1e-6, abs=1e-6)
        pred = intercept + test[feats].to_numpy(dtype=float) @ coef
        y = test["price_gbp"].to_numpy()
        mse = float(((y - pred) ** 2).mean())
        assert r["mse"] == pytest.approx(mse, rel=1e-7)
        assert r["r2"] == pytest.approx(1 - mse / y.var(), rel=1e-7)
    assert a.groupby(["model", "listing_id", "updated_at", "copy_no"]).size().max() == 1


def test_split_and_shuffle_laws(spark, sf001):
    n = spark.read.parquet(f"{sf001}/listing_records.parquet").count()
    split = models.listing_train_test_split(spark, sf001)
    assert split.count() == n
    assert split.where("is_test").count() == math.ceil(n / 5)
    assert split.select("listing_id", "updated_at", "copy_no").distinct().count() == n
    pos = models.seeded_row_shuffle(spark, sf001).select("position").toPandas()["position"]
    assert sorted(pos) == list(range(1, n + 1))


def test_approximate_quantiles_within_rank_error(spark, sf001):
    prices = np.sort(duck(sf001).execute(
        "SELECT price_lacs * 100000.0 / 94.94 FROM listing_records WHERE CAST(price_lacs AS VARCHAR) NOT IN ('nan', '-nan') AND price_lacs IS NOT NULL"
    ).df().iloc[:, 0].to_numpy())
    n = len(prices)
    got = listings.approx_price_fences(spark, sf001).first()
    assert got["n"] == n
    for p, q in [(0.25, got["q1"]), (0.75, got["q3"])]:
        positions = np.nonzero(prices == q)[0]
        assert len(positions) and np.min(np.abs(positions - p * (n - 1))) <= 0.001 * n
    assert got["lower"] == got["q1"] - 1.5 * (got["q3"] - got["q1"])


def test_city_medians_within_rank_error(spark, sf001):
    df = duck(sf001).execute(
        "SELECT regexp_extract(address, ',([^,]*)$', 1) AS city, price_lacs * 100000.0 / 94.94 AS p "
        "FROM listing_records WHERE contains(address, ',') AND CAST(price_lacs AS VARCHAR) NOT IN ('nan', '-nan') "
        "AND price_lacs IS NOT NULL"
    ).df()
    got = {r["city"]: r for r in listings.approx_city_price_median(spark, sf001).collect()}
    for city, g in df.groupby("city"):
        vals = np.sort(g["p"].to_numpy())
        r = got[city]
        assert r["n"] == len(vals)
        positions = np.nonzero(vals == r["median_est"])[0]
        assert np.min(np.abs(positions - 0.5 * (len(vals) - 1))) <= max(0.01 * len(vals), 0.5)


def test_scoring_uses_pooled_model_on_current_listings(spark, sf001):
    scored = models.listing_price_scoring(spark, sf001)
    current = spark.read.parquet(f"{sf001}/listing_records.parquet").select("listing_id").distinct().count()
    assert scored.count() == current
    assert scored.select("listing_id").distinct().count() == current
    assert scored.where(F.col("predicted").isNotNull()).count() > 0.9 * current


def test_approx_distinct_lines_within_five_percent(spark, sf001):
    from plinth.plans import raw_lines

    got = raw_lines.approx_distinct_lines(spark, sf001).first()
    exact = duck(sf001).execute(
        "SELECT count(*), count(DISTINCT regexp_replace(line, '\\r$', '')) FROM listing_lines"
    ).fetchall()[0]
    assert got["n_lines"] == exact[0]
    assert abs(got["n_distinct_est"] - exact[1]) <= 0.05 * exact[1]
    assert got["n_surplus_est"] == got["n_lines"] - got["n_distinct_est"]


def test_line_fit_keeps_groups_without_complete_rows(spark):
    from plinth.plans.models import line_fit

    df = spark.createDataFrame([("a", 1.0, None), ("b", 1.0, 2.0), ("b", 2.0, 4.0)], "g string, x double, y double")
    got = {r.g: (r.n, r.slope) for r in line_fit(df, "x", "y", ["g"]).collect()}
    assert got == {"a": (0, None), "b": (2, 2.0)}
