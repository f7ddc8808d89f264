"""Ordinary least squares with an intercept, fitted from distributed moments.

One scan computes, per group, the row count, the means and the population covariances of
features and label (``plinth.operators.moments``, matrix products over Arrow batches). The small
features-by-features system is then solved per aggregated row in ``mapInPandas``.

Collinear features (e.g. ``ready_to_move = 1 - under_construction``) get the minimum-norm
solution on centred features, the answer of an SVD-based least-squares solver: the rank is
read off the correlation matrix, so features on scales 1e6 apart are treated alike, and the
minimum norm is then taken in original units. Constant features get coefficient 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.operators.joins import join_small

_RANK_TOL = 1e-10


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond & e
    return df.where(cond)


def ols_moments(df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n``, ``_mean`` (features then label) and ``_cov`` (row-major square matrix
    of population covariances), over rows with no null feature or label, from one pass of
    pairwise moments."""
    from plinth.operators.moments import pairwise_moments

    names = [*features, label]
    k = len(names)
    rows = complete_rows(df, names)
    m = pairwise_moments(rows, names, by)
    n = F.col("_n")[0]
    return m.select(
        *by,
        n.cast("long").alias("n"),
        F.array(*[F.col("_ma")[i * k + i] for i in range(k)]).alias("_mean"),
        F.transform("_cab", lambda x: x / n).alias("_cov"),
    )


def solve_from_moments(n: int, mean: np.ndarray, cov: np.ndarray) -> tuple[float, np.ndarray, float, float]:
    """(intercept, coefficients, sse/n, var_y) of the minimum-norm least-squares fit."""
    p = len(mean) - 1
    sxx = cov[:p, :p]
    sxy = cov[:p, p]
    syy = cov[p, p]
    d = np.diag(sxx).copy()
    beta = np.zeros(p)
    keep = d > 0
    if keep.any():
        dmax = d[keep].max()
        keep = d > dmax * 1e-24
        scale = np.sqrt(d[keep])
        corr = sxx[np.ix_(keep, keep)] / np.outer(scale, scale)
        w, v = np.linalg.eigh(corr)
        nz = w > max(w.max(), 0.0) * _RANK_TOL * len(w)
        c = sxy[keep] / scale
        vr = v[:, nz]
        beta_scaled = vr @ ((vr.T @ c) / w[nz])
        b0 = beta_scaled / scale
        null = v[:, ~nz] / scale[:, None]
        if null.shape[1]:
            t, *_ = np.linalg.lstsq(null, b0, rcond=None)
            b0 = b0 - null @ t
        beta[keep] = b0
    intercept = float(mean[p] - mean[:p] @ beta)
    sse_n = float(syy - 2.0 * beta @ sxy + beta @ sxx @ beta)
    return intercept, beta, max(sse_n, 0.0), float(syy)


def _fit_schema(by_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        by_fields
        + [
            T.StructField("n", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("coefficients", T.ArrayType(T.DoubleType())),
            T.StructField("r2", T.DoubleType()),
            T.StructField("adj_r2", T.DoubleType()),
            T.StructField("rss", T.DoubleType()),
        ]
    )


def solve_ols(moments: DataFrame, n_features: int, by: Sequence[str] = (), min_rows: int = 2) -> DataFrame:
    """Solve each aggregated row; statistics are null for groups with fewer than ``min_rows``."""
    by = list(by)
    schema = _fit_schema([moments.schema[c] for c in by])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                n = int(row["n"])
                res = {c: row[c] for c in by}
                res.update(n=n, intercept=None, coefficients=None, r2=None, adj_r2=None, rss=None)
                if n >= max(min_rows, 1) and row["_mean"] is not None:
                    k = n_features + 1
                    mean = np.asarray(row["_mean"], dtype=float)
                    cov = np.asarray(row["_cov"], dtype=float).reshape(k, k)
                    intercept, beta, sse_n, var_y = solve_from_moments(n, mean, cov)
                    r2 = 1.0 - sse_n / var_y if var_y > 0 else None
                    dof = n - n_features - 1
                    adj = 1.0 - (1.0 - r2) * (n - 1) / dof if (r2 is not None and dof > 0) else None
                    res.update(
                        intercept=intercept,
                        coefficients=[float(x) for x in beta],
                        r2=r2,
                        adj_r2=adj,
                        rss=sse_n * n,
                    )
                out.append(res)
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return moments.mapInPandas(solve, schema)


def ols_fit(df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = (), min_rows: int = 2) -> DataFrame:
    """``(by..., n, intercept, coefficients, r2, adj_r2, rss)``: an in-sample least-squares fit
    per group over the complete rows."""
    return solve_ols(ols_moments(df, features, label, by), len(features), by, min_rows)


def prediction(features: Sequence[str], coefficients: str = "coefficients", intercept: str = "intercept") -> Column:
    """Intercept plus the dot product of coefficients and features, as a column expression
    (null when a feature or the model is null)."""
    expr = F.col(intercept)
    for i, c in enumerate(features):
        expr = expr + F.element_at(F.col(coefficients), i + 1) * F.col(c).cast("double")
    return expr


def ols_predict(df: DataFrame, model: DataFrame, features: Sequence[str], by: Sequence[str] = (), name: str = "predicted") -> DataFrame:
    """Attach each group's model (a broadcast of one row per group) and evaluate it."""
    m = model.select(*by, "intercept", "coefficients")
    return join_small(df, m, by, how="left", measure=True).withColumn(name, prediction(features)).drop("intercept", "coefficients")


def regression_metrics(df: DataFrame, label: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean squared error and ``R2 = 1 - SSE/SST`` about the evaluated rows' own mean."""
    err = F.col(label) - F.col(predicted)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_m"),
        F.avg(err * err).alias("mse"),
        F.var_pop(F.col(label)).alias("_var"),
    ).select(*by, "mse", (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_var"))).alias("r2"))


def held_out_report(assignment: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit on ``is_test = false`` rows and score the ``is_test = true`` rows, per group.

    The fit's row count is the train size and the scoring aggregation counts the test rows,
    so the report needs no separate pass for sizes.
    """
    by = list(by)
    train = assignment.where(~F.col("is_test"))
    test = assignment.where(F.col("is_test"))
    model = ols_fit(train, features, label, by).select(*by, F.col("n").alias("n_train"), "intercept", "coefficients")
    scored = ols_predict(test, model, features, by)
    err = F.col(label) - F.col("predicted")
    metrics = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(err * err).alias("mse"),
        F.var_pop(F.col(label)).alias("_var"),
    )
    out = join_small(metrics, model, by, how="left")
    return out.select(
        *by,
        F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_train"),
        F.col("n_test").cast("long").alias("n_test"),
        "intercept",
        "coefficients",
        "mse",
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_var"))).alias("r2"),
    )
