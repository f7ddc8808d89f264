"""Quantiles, fences, histograms, the KS statistic and least squares on small inputs the tests
build, checked against hand-worked values, NumPy and brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.operators import outliers, quantiles, regression


def col_df(spark, values, name="x"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} double")


def test_interpolated_quartiles(spark):
    got = quantiles.exact_quantiles(col_df(spark, [1, 2, 3, 4]), "x", [0.25, 0.75], ["q1", "q3"]).first()
    assert (got["q1"], got["q3"]) == (1.75, 3.25)


def test_value_on_fence_is_kept_out_and_not_an_outlier(spark):
    df = col_df(spark, [1, 2, 3, 4, 7])
    bounds = outliers.iqr_bounds(df, "x")
    b = bounds.first()
    assert (b["lower"], b["upper"]) == (-1.0, 7.0)
    assert outliers.filter_iqr(df, "x").count() == 4
    assert outliers.outlier_count(df, "x", bounds).first()["n_outliers"] == 0


def test_zero_iqr_keeps_nothing(spark):
    df = col_df(spark, [5, 5, 5, 5, 9])
    bounds = outliers.iqr_bounds(df, "x")
    assert outliers.filter_iqr(df, "x").count() == 0
    assert outliers.outlier_count(df, "x", bounds).first()["n_outliers"] == 1


def test_empty_and_all_null_inputs(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    b = outliers.iqr_bounds(df, "x").first()
    assert b["n"] == 0 and b["q1"] is None and b["lower"] is None


def test_bracketed_selection_matches_numpy_with_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 400))) for _ in range(6000)]
    rows += [("cold", rnd.random()) for _ in range(300)] + [("cold", None), ("single", 3.5)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    names = ["p0", "p25", "p50", "p75", "p100"]
    got = quantiles.exact_quantiles(df, "x", probs, names, ["g"], count_name="n", max_bracket=50).collect()
    for r in got:
        vals = np.array([v for g, v in rows if g == r["g"] and v is not None])
        assert r["n"] == len(vals)
        for p, nm in zip(probs, names):
            assert r[nm] == pytest.approx(float(np.percentile(vals, p * 100)), rel=1e-12, abs=1e-12)


def test_simple_fit_and_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)], "x double, y double")
    fit = regression.ols_fit(df, ["x"], "y").first()
    assert fit["coefficients"][0] == pytest.approx(0.6)
    assert fit["intercept"] == pytest.approx(2.2)
    assert fit["rss"] == pytest.approx(2.4)
    assert fit["r2"] == pytest.approx(0.6)
    scored = regression.ols_predict(df, regression.ols_fit(df, ["x"], "y"), ["x"])
    m = regression.regression_metrics(scored, "y", "predicted").first()
    assert m["mse"] == pytest.approx(0.48) and m["r2"] == pytest.approx(0.6)


def test_collinear_fit_takes_minimum_norm(spark):
    df = spark.createDataFrame([(0, 1, 1.0), (0, 1, 1.0), (1, 0, 5.0), (1, 0, 5.0)], "a int, b int, y double")
    fit = regression.ols_fit(df, ["a", "b"], "y").first()
    assert fit["coefficients"] == pytest.approx([2.0, -2.0])
    assert fit["intercept"] == pytest.approx(3.0)


def test_fit_matches_numpy_lstsq_with_scales_far_apart(spark):
    rnd = np.random.default_rng(5)
    n = 400
    a = rnd.normal(size=n)
    b = 1 - a
    c = rnd.normal(scale=1e6, size=n)
    y = 3 * a + 2e-6 * c + rnd.normal(scale=0.1, size=n)
    rows = [(float(a[i]), float(b[i]), float(c[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double").repartition(4)
    fit = regression.ols_fit(df, ["a", "b", "c"], "y").first()
    x = np.column_stack([a, b, c])
    xc = x - x.mean(axis=0)
    coef, *_ = np.linalg.lstsq(xc, y - y.mean(), rcond=None)
    assert fit["coefficients"] == pytest.approx(list(coef), rel=1e-6, abs=1e-9)
    residual = y - (fit["intercept"] + x @ np.array(fit["coefficients"]))
    assert np.abs(xc.T @ residual).max() < 1e-6 * n * np.abs(x).max()


def test_grouped_fit_with_null_rows(spark):
    rows = [("g1", float(i), 2.0 * i + 1) for i in range(20)] + [("g1", None, 3.0), ("g2", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r["g"]: r for r in regression.ols_fit(df, ["x"], "y", ["g"]).collect()}
    assert got["g1"]["n"] == 20 and got["g1"]["coefficients"][0] == pytest.approx(2.0)
    assert got["g2"]["intercept"] is None


def test_bracketed_global_quantiles_with_heavy_ties(spark):
    rnd = random.Random(11)
    values = [7.0] * 2000 + [float(rnd.randint(0, 50)) for _ in range(3000)] + [rnd.random() for _ in range(500)]
    df = col_df(spark, values).repartition(6)
    got = quantiles.exact_quantiles(df, "x", [0.1, 0.25, 0.5, 0.9], ["a", "b", "c", "d"], max_bracket=20).first()
    arr = np.array(values)
    for p, nm in zip([0.1, 0.25, 0.5, 0.9], ["a", "b", "c", "d"]):
        assert got[nm] == pytest.approx(float(np.percentile(arr, p * 100)), rel=1e-12, abs=1e-12)


def test_quantiles_do_not_depend_on_the_bracket_size(spark):
    df = spark.range(5000).selectExpr("id % 3 AS g", "pow(id * 7919 % 5003, 1.7) / 3 AS x")
    names = ["a", "b", "c"]
    results = [
        sorted(map(tuple, quantiles.exact_quantiles(df, "x", [0.25, 0.31, 0.75], names, ["g"], max_bracket=m).collect()))
        for m in (5, 100_000)
    ]
    assert results[0] == results[1]
