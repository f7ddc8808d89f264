"""Pairwise first and second moments of numeric columns, per group, in one pass.

For every ordered pair of columns (a, b) and every group, over the rows where both values
are present: the row count ``N``, the mean of a ``MA``, the centred sum of squares of a
``CAA`` and the centred cross product ``CAB``. Correlations, covariances and least-squares
systems all derive from these four k x k matrices.

Each task reduces its Arrow batches with matrix products in numpy (values centred on the
batch's column means, so sums do not cancel) and merges batches with the parallel update
formulas of Chan, Golub and LeVeque. Partition summaries (one small row per partition and
group) are merged in two steps, first ``MERGE_AT_ONCE`` neighbouring partitions, then those
results, so that a million partitions give no task more than a thousand of a group. The work is one scan with no shuffle of input rows, and a
group holding most rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGE_AT_ONCE = 1000
_STATS = ["_n", "_ma", "_caa", "_cab"]


def batch_moments(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(N, MA, CAA, CAB) of a batch whose missing values are NaN."""
    present = ~np.isnan(x)
    m = present.astype(float)
    counts = present.sum(axis=0)
    centre = np.where(counts > 0, np.nansum(x, axis=0) / np.maximum(counts, 1), 0.0)
    xc = np.where(present, x - centre, 0.0)
    n = m.T @ m
    s = xc.T @ m
    q2 = (xc * xc).T @ m
    p = xc.T @ xc
    safe = np.where(n > 0, n, 1.0)
    ma = np.where(n > 0, s / safe + centre[:, None], 0.0)
    caa = np.where(n > 0, q2 - s * s / safe, 0.0)
    cab = np.where(n > 0, p - s * s.T / safe, 0.0)
    return n, ma, caa, cab


def merge_moments(a, b):
    """Combine two (N, MA, CAA, CAB) summaries of disjoint row sets."""
    n1, ma1, caa1, cab1 = a
    n2, ma2, caa2, cab2 = b
    n = n1 + n2
    safe = np.where(n > 0, n, 1.0)
    d = ma2 - ma1
    w = np.where(n > 0, n1 * n2 / safe, 0.0)
    ma = np.where(n > 0, ma1 + d * n2 / safe, 0.0)
    caa = caa1 + caa2 + d * d * w
    cab = cab1 + cab2 + d * d.T * w
    return n, ma, caa, cab


def _schema(key_fields: list[T.StructField]) -> T.StructType:
    arr = T.ArrayType(T.DoubleType())
    return T.StructType(key_fields + [T.StructField(s, arr) for s in _STATS])


def pairwise_moments(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(by..., _n, _ma, _caa, _cab)``: per group, the four k x k moment matrices of ``cols``
    (row-major arrays) over pairwise-complete rows."""
    cols = list(cols)
    by = list(by)
    k = len(cols)
    src = df.select(*by, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])
    schema = _schema([src.schema[c] for c in by])
    partial_schema = T.StructType([*schema.fields, T.StructField("_part", T.IntegerType())])
    xcols = [f"_x{i}" for i in range(k)]

    def table(summaries: dict) -> pd.DataFrame:
        rows = [[*group, *(v.ravel().tolist() for v in stats)] for group, stats in summaries.items()]
        return pd.DataFrame(rows, columns=schema.names)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            values = pdf[xcols].to_numpy(dtype=float, na_value=np.nan)
            codes = pdf.groupby(by, dropna=False, sort=False).ngroup().to_numpy() if by else np.zeros(len(pdf), int)
            for g, first in zip(*np.unique(codes, return_index=True)):
                group = tuple(None if pd.isna(v := pdf[c].iloc[first]) else v for c in by)
                stats = batch_moments(values[codes == g] if by else values)
                acc[group] = merge_moments(acc[group], stats) if group in acc else stats
        yield table(acc).assign(_part=TaskContext.get().partitionId())

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        total = None
        for row in pdf[_STATS].itertuples(index=False):
            stats = tuple(np.asarray(v, dtype=float).reshape(k, k) for v in row)
            total = stats if total is None else merge_moments(total, stats)
        return table({tuple(pdf[c].iloc[0] for c in by): total})

    partials = src.mapInPandas(partial, partial_schema)
    some = partials.groupBy(*by, F.floor(F.col("_part") / MERGE_AT_ONCE)).applyInPandas(combine, schema)
    return some.groupBy(*by).applyInPandas(combine, schema)


def correlations_from_moments(n: np.ndarray, caa: np.ndarray, cab: np.ndarray) -> np.ndarray:
    """Pearson r per ordered pair; NaN where fewer than two rows or a side is constant."""
    denom = np.sqrt(caa * caa.T)
    valid = (n >= 2) & (caa > 0) & (caa.T > 0)
    r = np.where(valid, cab / np.where(valid, denom, 1.0), np.nan)
    np.fill_diagonal(r, np.where(np.diag(valid), 1.0, np.nan))
    return r
