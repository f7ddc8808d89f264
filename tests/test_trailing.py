"""Medians over sliding windows against looking through every window."""

from __future__ import annotations

import numpy as np
import pytest

from plinth.operators import trailing

POINTS, WINDOWS = "group string, at bigint, value double", "id bigint, group string, start bigint, end bigint, own double"


@pytest.mark.parametrize("most", [25, 200_000])
def test_medians_equal_every_window(spark, monkeypatch, most):
    """One group with most points, a value repeated very often, points at the ends of windows, own points."""
    monkeypatch.setattr(trailing, "GROUP_POINTS", most)
    monkeypatch.setattr(trailing, "SEARCHES_AT_ONCE", 40)
    rng = np.random.default_rng(3)
    groups = rng.choice(["a", "b", "1/a", ""], 600, p=[0.7, 0.1, 0.1, 0.1])
    values = np.where(rng.random(600) < 0.4, 5.0, np.round(rng.normal(5, 2, 600), 2))
    points = [(str(g), int(t), float(v)) for g, t, v in zip(groups, rng.integers(0, 200, 600), values)]
    windows, expected = [], {}
    for i in range(300):
        group, start = ["a", "a", "b", "1/a", "", None, "unknown"][i % 7], int(rng.integers(-20, 210))
        end = start + int(rng.integers(0, 60))
        inside = sorted(v for g, t, v in points if g == group and start <= t < end)
        own = inside.pop(int(rng.integers(len(inside)))) if inside and i % 3 == 0 else None
        windows.append((i, group, start, end, own))
        expected[i] = (len(inside), float(np.median(inside)) if inside else None)
    got = trailing.trailing_medians(spark.createDataFrame(points, POINTS), spark.createDataFrame(windows, WINDOWS)).collect()
    assert len(got) == len(windows)
    for r in got:
        assert (r.n, r.median) == (expected[r.id][0], pytest.approx(expected[r.id][1]))


def test_no_points_and_no_windows(spark):
    points, windows = spark.createDataFrame([], POINTS), spark.createDataFrame([(1, "a", 0, 9, None)], WINDOWS)
    assert [tuple(r) for r in trailing.trailing_medians(points, windows).collect()] == [(1, 0, None)]
    assert trailing.trailing_medians(points, windows.where("id > 1")).collect() == []
