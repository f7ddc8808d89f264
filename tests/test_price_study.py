"""Price models, index and ranges against direct fits of the same rows with NumPy."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import DATA_ROOT
from plinth.plans import price_study
from plinth.plans.listings import prepared_listings
from plinth.plans.models import POOLED_FEATURES, fenced_listings, pooled_rows

ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="module")
def pooled(spark, sf001) -> pd.DataFrame:
    rows, _ = pooled_rows(fenced_listings(prepared_listings(spark, sf001)))
    return rows.toPandas()


def fitted(train: pd.DataFrame, features: list[str]) -> tuple[float, np.ndarray]:
    x, y = train[features].to_numpy(float), train["price_gbp"].to_numpy(float)
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    slopes = np.linalg.lstsq((x - x.mean(axis=0)) / scale, y - y.mean(), rcond=1e-10)[0] / scale
    return y.mean() - x.mean(axis=0) @ slopes, slopes


def r2(test: pd.DataFrame, features: list[str], fit: tuple) -> float:
    y = test["price_gbp"].to_numpy(float)
    error = y - fit[0] - test[features].to_numpy(float) @ fit[1]
    return 1 - (error @ error) / ((y - y.mean()) @ (y - y.mean()))


def test_factor_importance_equals_separate_fits(spark, sf001, pooled):
    got = {r["factor"]: r for r in price_study.price_factor_importance(spark, sf001).collect()}
    whole = r2(pooled, POOLED_FEATURES, fitted(pooled, POOLED_FEATURES))
    for factor, own in price_study.PRICE_FACTORS.items():
        others = [c for c in POOLED_FEATURES if c not in own]
        assert got[factor]["n"] == len(pooled)
        assert got[factor]["r2_all"] == pytest.approx(whole, abs=1e-9)
        assert got[factor]["r2_without"] == pytest.approx(r2(pooled, others, fitted(pooled, others)), abs=1e-9)
        assert got[factor]["r2_alone"] == pytest.approx(r2(pooled, own, fitted(pooled, own)), abs=1e-9)
        assert max(got[factor]["r2_without"], got[factor]["r2_alone"]) <= got[factor]["r2_all"]


def test_backtest_equals_refitting_each_month(spark, sf001, pooled):
    got = price_study.monthly_price_backtest(spark, sf001).orderBy("month").collect()
    month = pooled["updated_at"].dt.to_period("M").dt.start_time.dt.date
    assert [r["month"] for r in got] == sorted(set(month))[1:]
    for r in got:
        train, test = pooled[month < r["month"]], pooled[month == r["month"]]
        assert (r["n_train"], r["n_test"]) == (len(train), len(test))
        assert r["r2"] == pytest.approx(r2(test, POOLED_FEATURES, fitted(train, POOLED_FEATURES)), rel=1e-5, abs=1e-5)


def test_trees_beat_the_linear_model_on_stored_predictions(spark, sf001, pooled, monkeypatch):
    folders = []
    make = price_study.new_output_dir
    monkeypatch.setattr(price_study, "new_output_dir", lambda s, job: folders.append(make(s, job)) or folders[-1])
    got = {r["model"]: r for r in price_study.price_model_comparison(spark, sf001).collect()}
    assert got["nonlinear"]["r2"] > got["linear"]["r2"]
    assert {r["n_test"] for r in got.values()} == {-(-len(pooled) // 5)}
    assert {r["n_train"] + r["n_test"] for r in got.values()} == {len(pooled)}
    stored = spark.read.parquet(f"{folders[0]}/predictions/table").toPandas()
    for name, r in got.items():
        error = stored["actual"] - stored[name]
        assert (error**2).mean() == pytest.approx(r["mse"])
        assert 1 - (error**2).mean() / stored["actual"].var(ddof=0) == pytest.approx(r["r2"])
    from pyspark.ml.regression import GBTRegressionModel

    assert GBTRegressionModel.load(f"{folders[0]}/boosted-trees").numFeatures == len(POOLED_FEATURES)


def index_by_hand(rows: pd.DataFrame) -> dict:
    """The index from one dense regression with a column for every month and city."""
    months, cities = pd.get_dummies(rows["month"]), pd.get_dummies(rows["city"])
    x = np.column_stack([months, cities, rows[["area", "bhk_no", "under_construction", "rera", "resale"]].astype(float)]).astype(float)
    solved = np.linalg.lstsq(x, rows["y"].to_numpy(float), rcond=None)[0]
    return {m: 100 * np.exp(solved[i] - solved[0]) for i, m in enumerate(months.columns)}


def test_index_equals_a_regression_with_all_constants(spark, sf001):
    rows = fenced_listings(prepared_listings(spark, sf001)).toPandas()
    rows = rows[(rows["square_m"] > 0) & (rows["price_gbp"] > 0) & rows["address"].str.contains(",", na=False)]
    rows = rows.dropna(subset=["bhk_no", "under_construction", "rera", "resale"])
    rows = rows.assign(
        city=rows["address"].str.rsplit(",", n=1).str[1],
        month=rows["updated_at"].dt.to_period("M").dt.start_time.dt.date,
        area=np.log(rows["square_m"].astype(float)),
        y=np.log(rows["price_gbp"].astype(float)),
    )
    got = {r["month"]: r for r in price_study.quality_adjusted_price_index(spark, sf001).collect()}
    expected = index_by_hand(rows)
    assert {m: r["n"] for m, r in got.items()} == rows["month"].value_counts().to_dict()
    for m, value in expected.items():
        assert got[m]["index_value"] == pytest.approx(value, rel=1e-7)


RECORD = "listing_id bigint, posted_by string, under_construction int, rera int, bhk_no int, bhk_or_rk string, square_ft double, ready_to_move int, resale int, address string, longitude double, latitude double, price_lacs double, listed_at timestamp_ntz, updated_at timestamp_ntz, received_at timestamp_ntz, source_file string"


def made_up_records(spark, folder, cities: dict[int, list[str]], factor: float = 1.0) -> str:
    """A few listings for each month in the given cities; prices rise by a tenth every month."""
    rng = np.random.default_rng(1)
    rows = []
    for month, names in cities.items():
        for city in names:
            for _ in range(6):
                area, at = float(rng.integers(500, 900)), datetime(2021, month, 3)
                price = factor * 10 * area * 1.1**month * ord(city)
                rows.append((len(rows), "Owner", int(rng.integers(2)), int(rng.integers(2)), int(rng.integers(1, 4)), "BHK", area, 0, int(rng.integers(2)), f"Road,{city}", 1.0, 2.0, price, at, at, at, "f"))
    spark.createDataFrame(rows, RECORD).write.mode("errorifexists").parquet(f"{folder}/listing_records.parquet")
    return str(folder)


def test_months_without_a_common_city_have_no_index(spark, tmp_path):
    cities = {1: ["A"], 2: ["A", "B"], 3: ["C"], 4: ["B"], 5: ["C"]}
    values = []
    for factor in (1.0, 7.0):
        folder = made_up_records(spark, tmp_path / f"x{factor}", cities, factor)
        values.append([r["index_value"] for r in price_study.quality_adjusted_price_index(spark, folder).orderBy("month").collect()])
    assert values[0] == pytest.approx([100, 110, None, 133.1, None])
    assert values[1] == pytest.approx(values[0])


def test_ranges_hold_nine_prices_in_ten(spark):
    got = price_study.listing_price_ranges(spark, os.path.join(DATA_ROOT, "sf0.1")).toPandas()
    assert len(got) > 5000 and got["listing_id"].is_unique
    sizes = got["fold"].value_counts()
    assert sorted(sizes.index) == [0, 1, 2, 3, 4] and sizes.max() - sizes.min() <= 1
    assert (got["low"] <= got["high"]).all()
    held = (got["low"] <= got["actual"]) & (got["actual"] <= got["high"])
    assert 0.87 <= held.mean() <= 0.93
    rooms = spark.read.parquet(os.path.join(DATA_ROOT, "sf0.1", "listing_records.parquet")).groupBy("listing_id").agg(F.max_by("bhk_no", "updated_at").alias("bhk_no")).toPandas()
    by_rooms = got.assign(held=held).merge(rooms).groupby("bhk_no")["held"].agg(["mean", "size"])
    assert by_rooms[by_rooms["size"] >= 1000]["mean"].between(0.85, 0.95).all()
    assert (got["high"] - got["low"]).mean() < got["actual"].quantile(0.95) - got["actual"].quantile(0.05)


@pytest.mark.parametrize("job", ["price_factor_importance", "monthly_price_backtest", "quality_adjusted_price_index", "listing_price_ranges"])
def test_jobs_take_odd_and_empty_tables(spark, tmp_path, job):
    assert getattr(price_study, job)(spark, ODD).count() > 0
    spark.read.parquet(f"{ODD}/listing_records.parquet").limit(0).write.parquet(f"{tmp_path}/listing_records.parquet")
    got = getattr(price_study, job)(spark, str(tmp_path)).collect()
    assert all(r["n"] == 0 and r["r2_all"] is None for r in got) if job == "price_factor_importance" else got == []
