"""Interquartile fences, the strict fence filter and box-plot figures.

Fences come from exact quartiles (``exact_quantiles``); they are one row, attached to the
rows being filtered through a broadcast of that single row. Both tests are strict: a value on
a fence is neither kept nor an outlier, and an interquartile range of zero keeps nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.operators.joins import join_small
from plinth.operators.quantiles import exact_quantiles


def iqr_bounds(df: DataFrame, col: str, k: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """``n, q1, q3, iqr, lower, upper`` of ``col`` (nulls skipped), per group of ``by``."""
    q = exact_quantiles(df, col, [0.25, 0.75], ["q1", "q3"], by, count_name="n")
    return q.select(
        *by,
        "n",
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper"),
    )


def strictly_inside(col: str) -> F.Column:
    return (F.col(col) > F.col("lower")) & (F.col(col) < F.col("upper"))


def attach_bounds(df: DataFrame, bounds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach ``lower`` and ``upper`` to each row (a broadcast of the bounds)."""
    return join_small(df, bounds.select(*by, "lower", "upper"), by, measure=True)


def filter_iqr(df: DataFrame, col: str, k: float = 1.5, bounds: DataFrame | None = None) -> DataFrame:
    """Rows with ``lower < col < upper`` strictly, fences computed over all rows."""
    if bounds is None:
        bounds = iqr_bounds(df, col, k)
    return attach_bounds(df, bounds).where(strictly_inside(col)).drop("lower", "upper")


def retention_counts(df: DataFrame, col: str, bounds: DataFrame) -> DataFrame:
    """Rows before and after the strict fence filter, and where the others fall."""
    x = attach_bounds(df, bounds)
    v = F.col(col)
    return x.agg(
        F.count(F.lit(1)).alias("n_before"),
        F.count_if(strictly_inside(col)).alias("n_after"),
        F.count_if(v < F.col("lower")).alias("n_below"),
        F.count_if(v > F.col("upper")).alias("n_above"),
        F.count_if((v == F.col("lower")) | (v == F.col("upper"))).alias("n_on_fence"),
        F.count_if(v.isNull()).alias("n_null"),
    )


def outlier_count(df: DataFrame, col: str, bounds: DataFrame) -> DataFrame:
    """Non-null values, and those strictly outside the fences."""
    x = attach_bounds(df.where(F.col(col).isNotNull()), bounds)
    v = F.col(col)
    return x.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("n_outliers"),
    )


def box_summary(df: DataFrame, col: str, k: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, fences, whisker ends (most extreme values on or inside the fences) and the
    number of outliers, per group of ``by`` (one row when ``by`` is empty)."""
    by = list(by)
    vals = df.where(F.col(col).isNotNull()) if not by else df
    q = exact_quantiles(vals, col, [0.25, 0.5, 0.75], ["q1", "median", "q3"], by, count_name="n")
    q = q.select(
        *by, "q1", "median", "q3",
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper"),
    )
    v = F.col(col)
    extremes = join_small(vals.select(*by, col), q.select(*by, "lower", "upper"), by, measure=True).groupBy(*by).agg(
        F.min(F.when(v >= F.col("lower"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("upper"), v)).alias("whisker_high"),
        F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("n_outliers"),
    )
    out = join_small(q, extremes, by, how="left")
    return out.select(
        *by, "q1", "median", "q3", "lower", "upper", "whisker_low", "whisker_high",
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("long").alias("n_outliers"),
    )
