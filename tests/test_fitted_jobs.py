"""Fits and statistics over whole tables against NumPy on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from plinth.plans import models


def fitted(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    slopes = np.linalg.lstsq((x - x.mean(axis=0)) / scale, y - y.mean(), rcond=1e-10)[0] / scale
    return y.mean() - x.mean(axis=0) @ slopes, slopes


def test_longitude_statistic_is_the_largest_gap(spark, sf001):
    r = models.longitude_ks_statistic(spark, sf001).first().asDict()
    x = spark.read.parquet(f"{sf001}/listing_records.parquet").select("longitude").toPandas()["longitude"].dropna().sort_values().to_numpy()
    normal = np.array([0.5 * (1 + math.erf(v / math.sqrt(2))) for v in x])
    steps = np.arange(len(x) + 1) / len(x)
    gap = max((steps[1:] - normal).max(), (normal - steps[:-1]).max())
    assert min(abs(v - gap) for v in r.values() if isinstance(v, float)) < 1e-9
