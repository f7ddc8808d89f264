"""Listings of one home against comparing every pair."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import DATA_ROOT
from plinth.plans import homes
from plinth.plans.models import current_versions

SCHEMA = "listing_id bigint, bhk_no int, longitude double, latitude double, square_ft double"


def all_pairs(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """``listing_id`` to ``(home_id, n_listings)``: labels spread along matches until nothing changes."""
    ids = np.array([r[0] for r in rows])
    rooms, x, y, area = (np.array([np.nan if r[i] is None else r[i] for r in rows], float) for i in range(1, 5))
    able = ~np.isnan(rooms) & (area > 0) & ~np.isnan(x) & ~np.isnan(y) & (x != 0) & (y != 0)
    partners = []
    for i in range(len(ids)):
        match = able & able[i] & (rooms == rooms[i]) & (abs(x - x[i]) <= 0.001) & (abs(y - y[i]) <= 0.001)
        match &= abs(area - area[i]) <= 0.02 * np.maximum(area, area[i])
        match[i] = True
        partners.append(np.flatnonzero(match))
    home, before = ids.copy(), None
    while before is None or (home != before).any():
        before = home.copy()
        home = np.array([home[p].min() for p in partners])
    return {int(i): (int(h), int((home == h).sum())) for i, h in zip(ids, home)}


def found(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    result = {r.listing_id: (r.home_id, r.n_listings) for r in rows}
    assert len(result) == len(rows)
    return result


def test_crowded_places_chains_and_limits(spark, monkeypatch):
    monkeypatch.setattr(homes, "CROWDED", 3)
    monkeypatch.setattr(homes, "PART_ROWS", 10)
    rng = np.random.default_rng(5)
    places = np.concatenate([
        np.column_stack([rng.normal(17.5, 0.002, 500), rng.normal(78.4, 0.002, 500), rng.normal(1000, 60, 500)]),
        # One side of the tolerance to the other, on round values.
        np.column_stack([20 + np.arange(60) * 0.001, np.full(60, 80.0), np.full(60, 900.0)]),
        np.column_stack([np.full(60, 21.0), np.full(60, 80.0), np.round(1000 * 0.98 ** np.arange(60), 1)]),
        np.full((40, 3), 25.0),
        rng.uniform(-0.004, 0.004, (150, 3)) + [0, 0, 700],
    ])
    ids = rng.permutation(len(places)) + 1
    rows = [(int(i), int(i) % 2 + 1, *map(float, p)) for i, p in zip(ids, places)]
    nan = float("nan")
    rows += [(2001, None, 25.0, 25.0, 25.0), (2002, 1, nan, 25.0, 25.0), (2003, 1, 25.0, 0.0, 25.0), (2004, 1, 25.0, 25.0, nan), (2005, 1, 25.0, None, 25.0), (2006, 1, 25.0, 25.0, -1.0)]
    expected = all_pairs(rows)
    assert found(homes.same_homes(spark.createDataFrame(rows, SCHEMA))) == expected
    assert max(n for _, n in expected.values()) > 50


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_homes_equal_all_pairs(spark, scale):
    folder = os.path.join(DATA_ROOT, scale)
    current = current_versions(spark.read.parquet(f"{folder}/listing_records.parquet"))
    rows = [tuple(r) for r in current.select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()]
    assert found(homes.same_home_listings(spark, folder)) == all_pairs(rows)


def test_no_listings_are_no_homes(spark):
    assert homes.same_homes(spark.createDataFrame([], SCHEMA)).collect() == []
