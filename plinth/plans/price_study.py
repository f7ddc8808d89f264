"""What drives listing prices, and how well they can be predicted.

The linear fits here read the rows once: moments are added up per month or fold, and every model is
then solved from sums of those small matrices. Months and folds are few, so their moments fit on the
driver; rows, cities and listings never go there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.text import city_of
from plinth.operators.joins import join_small
from plinth.operators.ordering import number_copies, seeded_positions, train_test_split
from plinth.operators.outliers import filter_iqr
from plinth.operators.regression import ols_fit, ols_moments, ols_predict, solve_from_moments
from plinth.plans.common import materialize
from plinth.plans.listings import PREPARED_COLUMNS, prepare_listings, prepared_listings, price_fences
from plinth.plans.models import POOLED_FEATURES, RECORD_KEY, SEED, current_versions, fenced_listings, flags_as_int, pooled_rows
from plinth.schemas import MODEL_FEATURES
from plinth.session import new_output_dir
from plinth.sources.tables import listing_records

LABEL = "price_gbp"
#: Listings that one task holds while trees are fitted.
TREE_ROWS = 500_000


def month_of(time: str) -> Column:
    """The first day of a time's calendar month."""
    return F.trunc(F.col(time).cast("date"), "month")


# ---------------------------------------------------------------------------------------
# Linear against boosted trees


def price_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the linear price model and of boosted trees on the same listings.

    A fifth of the listings inside the price fences, copies told apart, is held out. The assignment,
    both predictions of every held-out listing and the fitted trees are stored. With fewer than two
    listings to learn from there are no figures.
    """
    out_dir = new_output_dir(spark, "price_model_comparison")
    prepared = prepared_listings(spark, data_dir)
    keyed = number_copies(prepared, ["listing_id", "updated_at"], payload=PREPARED_COLUMNS)
    fenced, _ = materialize(filter_iqr(keyed, LABEL, bounds=price_fences(prepared)), "fenced", f"{out_dir}/fenced")
    rows, _ = pooled_rows(fenced)
    split = train_test_split(rows.select(*RECORD_KEY, *POOLED_FEATURES, LABEL), RECORD_KEY, 0.2, SEED)
    split, _ = materialize(split, "assignment", f"{out_dir}/assignment")
    train, test = split.where(~F.col("is_test")), split.where("is_test")
    n_train = train.count()
    if n_train < 2:
        return spark.createDataFrame([], "model string, n_train bigint, n_test bigint, mse double, r2 double")

    vector = VectorAssembler(inputCols=POOLED_FEATURES, outputCol="features")
    trees = GBTRegressor(labelCol=LABEL, predictionCol="nonlinear", maxIter=30, maxDepth=5, maxBins=64, stepSize=0.2, seed=SEED)
    # The fit keeps its input as it is dealt, and files of a compact table hold very many rows.
    dealt = train.repartition(max(n_train // TREE_ROWS + 1, spark.sparkContext.defaultParallelism), *RECORD_KEY) if n_train > TREE_ROWS else train
    model = trees.fit(vector.transform(dealt))
    model.write().save(f"{out_dir}/boosted-trees")
    scored = model.transform(vector.transform(ols_predict(test, ols_fit(train, POOLED_FEATURES, LABEL), POOLED_FEATURES, name="linear")))
    predicted, _ = materialize(scored.select(*RECORD_KEY, F.col(LABEL).alias("actual"), "linear", "nonlinear"), "predictions", f"{out_dir}/predictions")

    pairs = F.explode(F.create_map(F.lit("linear"), "linear", F.lit("nonlinear"), "nonlinear")).alias("model", "predicted")
    error = F.col("actual") - F.col("predicted")
    scores = predicted.select("actual", pairs).groupBy("model").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(error * error).alias("mse"), F.var_pop("actual").alias("_spread")
    )
    r2 = 1 - F.try_divide(F.col("mse"), F.col("_spread"))
    return scores.select("model", F.lit(n_train).cast("long").alias("n_train"), "n_test", "mse", r2.alias("r2"))


# ---------------------------------------------------------------------------------------
# Many linear models from one set of moments


class Moments:
    """Row count, means and population covariances of the features and then the label."""

    def __init__(self, n: int, mean: np.ndarray, cov: np.ndarray) -> None:
        self.n, self.mean, self.cov = n, np.asarray(mean, float), np.asarray(cov, float).reshape(len(mean), len(mean))

    def __add__(self, other: Moments) -> Moments:
        n, step = self.n + other.n, other.mean - self.mean
        share = other.n / n
        spread = (1 - share) * self.cov + share * other.cov + share * (1 - share) * np.outer(step, step)
        return Moments(n, self.mean + share * step, spread)

    @property
    def label_spread(self) -> float:
        """Variance of the label; what rounding leaves of equal values counts as zero."""
        return 0.0 if self.cov[-1, -1] <= (1e-12 * self.mean[-1]) ** 2 else float(self.cov[-1, -1])

    def fit(self, features: list[int] | None = None) -> tuple[float, np.ndarray]:
        """Intercept and coefficients of the least-squares fit on the given features (default all)."""
        used = list(range(len(self.mean) - 1)) if features is None else features
        keep = [*used, len(self.mean) - 1]
        intercept, found, _, _ = solve_from_moments(self.n, self.mean[keep], self.cov[np.ix_(keep, keep)])
        coefficients = np.zeros(len(self.mean) - 1)
        coefficients[used] = found
        return intercept, coefficients

    def mse(self, intercept: float, coefficients: np.ndarray) -> float:
        """Mean squared error of a linear model on these rows."""
        along = np.append(-coefficients, 1.0)
        return max(float(along @ self.cov @ along), 0.0) + float(along @ self.mean - intercept) ** 2


def moments_by(rows: DataFrame, features: list[str], by: list[str]) -> dict[tuple, Moments]:
    """The moments of each group, for few groups."""
    found = ols_moments(rows, features, LABEL, by).where("n > 0").collect()
    return {tuple(r[c] for c in by): Moments(r["n"], r["_mean"], r["_cov"]) for r in found}


#: What can drive a price, and the features that describe it.
PRICE_FACTORS = {
    "seller": ["posted_by"],
    "construction": ["under_construction", "ready_to_move"],
    "rera": ["rera"],
    "bedrooms": ["bhk_no"],
    "area": ["square_m"],
    "resale": ["resale"],
    "position": ["longitude", "latitude"],
}


def price_factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the price variance that each factor explains alone, and the share lost without it.

    All fifteen fits come from one pass over the listings inside the price fences. Where the price is
    constant or there are no listings, the shares are null.
    """
    rows, _ = pooled_rows(fenced_listings(prepared_listings(spark, data_dir)))
    total = moments_by(rows, POOLED_FEATURES, []).get(())

    def explained(features: list[str]) -> float | None:
        if total is None or not total.label_spread:
            return None
        fit = total.fit([POOLED_FEATURES.index(c) for c in features])
        return 1.0 - total.mse(*fit) / total.label_spread

    whole = explained(POOLED_FEATURES)
    # Fewer features never explain more; rounding must not make it seem so.
    part = lambda features: None if whole is None else min(explained(features), whole)
    out = [
        (factor, total.n if total else 0, whole, part([c for c in POOLED_FEATURES if c not in own]), part(own))
        for factor, own in PRICE_FACTORS.items()
    ]
    return spark.createDataFrame(out, "factor string, n bigint, r2_all double, r2_without double, r2_alone double")


def monthly_price_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the pooled price model of all earlier months predicts each month's prices.

    One pass gives the moments of every month. The model of a month is solved from the running sum of
    the months before, and its errors follow from the month's own moments. The first month is not scored.
    """
    rows, _ = pooled_rows(fenced_listings(prepared_listings(spark, data_dir)))
    months = moments_by(rows.withColumn("month", month_of("updated_at")), POOLED_FEATURES, ["month"])
    out, before = [], None
    for (month,), here in sorted(months.items()):
        if before is not None:
            mse, spread = here.mse(*before.fit()), here.label_spread
            out.append((month, before.n, here.n, mse, 1.0 - mse / spread if spread else None))
        before = here if before is None else before + here
    return spark.createDataFrame(out, "month date, n_train bigint, n_test bigint, mse double, r2 double")


# ---------------------------------------------------------------------------------------
# Price index of comparable homes

INDEX_FEATURES = ["_area", "bhk_no", "under_construction", "rera", "resale"]


def _city_products(cells: DataFrame, months: int) -> np.ndarray:
    """Sum over all cities of the outer product of a city's sums, divided by its rows.

    ``cells`` has ``city``, ``at`` (number of the month), ``n`` and ``sums``, one row for each city and
    month. The result has an entry for each pair of months, features and label.
    """
    by_city = cells.groupBy("city").agg(F.collect_list(F.struct("at", "n", "sums")).alias("cells")).select("cells")
    width = months + len(INDEX_FEATURES) + 1

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            for cells in batch["cells"]:
                city = np.zeros(width)
                for cell in cells:
                    city[cell["at"]] = cell["n"]
                    city[months:] += cell["sums"]
                total += np.outer(city, city) / city[:months].sum()
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "value": total.ravel()[at]})

    found = by_city.mapInPandas(add, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for r in found.collect():
        total[r["at"]] = r["value"]
    return total.reshape(width, width)


def _connected(shared: np.ndarray) -> np.ndarray:
    """Which months are linked to the first one through cities with listings in both."""
    reached = np.zeros(len(shared), bool)
    reached[0] = True
    while (more := reached | (shared[reached] > 0).any(axis=0)).sum() > reached.sum():
        reached = more
    return reached


def _month_levels(n: np.ndarray, sums: np.ndarray, products: np.ndarray, within: np.ndarray) -> list[float | None]:
    """Level of each month against the first, from the normal equations without the city constants.

    ``n`` and ``sums`` hold rows and centred sums per month, ``products`` the centred products of
    features and label, ``within`` the part of all products that the cities explain.
    """
    months, k = len(n), len(INDEX_FEATURES)
    whole = np.zeros_like(within)
    whole[:months, :months] = np.diag(n)
    whole[:months, months:] = sums
    whole[months:, :months] = sums.T
    whole[months:, months:] = products
    left = whole - within
    # One month of each connected set is its reference: the others are measured against it.
    free, rest = [], np.ones(months, bool)
    first = _connected(within[:months, :months])
    while rest.any():
        start = int(np.flatnonzero(rest)[0])
        order = np.r_[start, np.delete(np.arange(months), start)]
        linked = order[_connected(within[np.ix_(order, order)])]
        free += [m for m in linked if m != start]
        rest[linked] = False
    used = np.array([*sorted(free), *range(months, months + k)])
    scale = np.sqrt(np.maximum(np.diag(whole)[used], 1e-300))
    values, vectors = np.linalg.eigh(left[np.ix_(used, used)] / np.outer(scale, scale))
    sure = values > 1e-11 * len(used)
    solved = (vectors[:, sure] / values[sure]) @ (vectors[:, sure].T @ (left[used, -1] / scale)) / scale
    undecided = (np.abs(vectors[:, ~sure]) > 1e-6).any(axis=1)
    levels: list[float | None] = [0.0] + [None] * (months - 1)
    for i, m in enumerate(used):
        if 0 < m < months and first[m] and not undecided[i]:
            levels[m] = float(solved[i])
    return levels


def quality_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price level of comparable homes, the first month being 100.

    Log prices are fitted by least squares with a constant for each month and each city and a slope for
    log area, bedrooms and flags. City constants are eliminated, so a system with one unknown for each
    month remains, however many cities there are. A month that no chain of cities links to the first one,
    or whose level cannot be told from the other features, has no value.
    """
    fenced = fenced_listings(prepared_listings(spark, data_dir)).where("square_m > 0 AND price_gbp > 0")
    rows = flags_as_int(fenced).select(
        month_of("updated_at").alias("month"),
        city_of("address").alias("city"),
        F.log("square_m").alias("_area"),
        *INDEX_FEATURES[1:],
        F.log(LABEL).alias(LABEL),
    )
    rows, _ = materialize(rows.dropna(), "index-rows")
    total = moments_by(rows, INDEX_FEATURES, []).get(())
    schema = "month date, n bigint, index_value double"
    if total is None:
        return spark.createDataFrame([], schema)
    centred = [F.sum(F.col(c) - F.lit(float(m))) for c, m in zip([*INDEX_FEATURES, LABEL], total.mean)]
    cells = rows.groupBy("city", "month").agg(F.count(F.lit(1)).alias("n"), F.array(*centred).alias("sums"))
    cells, _ = materialize(cells, "index-cells")
    sums = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(len(centred))]
    months = sorted(cells.groupBy("month").agg(F.sum("n").alias("n"), *sums).collect())
    numbers = spark.createDataFrame([(r["month"], i) for i, r in enumerate(months)], "month date, at int")
    within = _city_products(join_small(cells, numbers, ["month"], small_rows=len(months)), len(months))
    n = np.array([r["n"] for r in months], float)
    levels = _month_levels(n, np.array([r[2:] for r in months], float), total.cov * total.n, within)
    values = [(r["month"], r["n"], None if v is None else float(100 * np.exp(v))) for r, v in zip(months, levels)]
    return spark.createDataFrame(values, schema)


# ---------------------------------------------------------------------------------------
# Price ranges

FOLDS = 5
#: Outer shares of prices left out of a range at either end; a little under a twentieth, as the ends
#: themselves are estimated.
RANGE_ENDS = [0.045, 0.955]
#: Listings with equal bedrooms from which their predictions are cut into two bands, and into ten.
TWO_BANDS, TEN_BANDS = 200, 1000


def listing_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """A range for the price of every current listing that should hold it nine times in ten.

    Listings form five folds. For each fold a linear model is fitted on the other four, and their
    listings are put in bands of like bedrooms and predicted price; the range of a band holds the middle
    nine tenths of its prices. Without listings of like bedrooms, the range of all others is taken.
    """
    records = listing_records(spark, data_dir)
    current = filter_iqr(prepare_listings(current_versions(records)), LABEL, bounds=price_fences(prepare_listings(records)))
    complete = flags_as_int(current.dropna(subset=MODEL_FEATURES)).select("listing_id", *MODEL_FEATURES, LABEL)
    placed = seeded_positions(complete, ["listing_id"], SEED).withColumn("fold", (F.col("position") % FOLDS).cast("int"))
    rows, _ = materialize(placed.drop("position"), "price-folds")
    folds = moments_by(rows, MODEL_FEATURES, ["fold"])

    predictions = []
    for fold in range(FOLDS):
        others = [m for (f,), m in folds.items() if f != fold]
        intercept, slopes = sum(others[1:], others[0]).fit() if others else (0.0, np.zeros(len(MODEL_FEATURES)))
        value = F.lit(float(intercept))
        for c, slope in zip(MODEL_FEATURES, slopes):
            value = value + F.lit(float(slope)) * F.col(c)
        predictions.append(F.struct(F.lit(fold).alias("model"), value.alias("guess")))
    guessed = rows.select("listing_id", "fold", "bhk_no", LABEL, F.inline(F.array(*predictions)))
    guessed, _ = materialize(guessed, "price-guesses")

    learnt, asked = guessed.where("model != fold"), guessed.where("model = fold")
    deciles = F.percentile_approx("guess", [i / 10 for i in range(1, 10)], 10_000)
    edges = learnt.groupBy("model", "bhk_no").agg(F.count(F.lit(1)).alias("_n"), deciles.alias("_d")).select(
        "model",
        "bhk_no",
        F.when(F.col("_n") >= TEN_BANDS, F.col("_d")).when(F.col("_n") >= TWO_BANDS, F.slice("_d", 5, 1)).otherwise(F.slice("_d", 1, 0)).alias("_edges"),
    )
    band = F.size(F.filter("_edges", lambda e: e < F.col("guess"))).alias("band")
    in_bands = lambda df: join_small(df, edges, ["model", "bhk_no"], how="left", measure=True).select(*guessed.columns, band)
    ends = F.percentile_approx(LABEL, RANGE_ENDS, 10_000)
    ranges = in_bands(learnt).groupBy("model", "bhk_no", "band").agg(ends.alias("_range"))
    overall = learnt.groupBy("model").agg(ends.alias("_all"))
    found = join_small(in_bands(asked), ranges, ["model", "bhk_no", "band"], how="left", measure=True)
    found = join_small(found, overall, ["model"], how="left", small_rows=FOLDS)
    limits = F.coalesce("_range", "_all", F.array(LABEL, LABEL))
    return found.select("listing_id", "fold", F.col(LABEL).alias("actual"), limits[0].alias("low"), limits[1].alias("high"))
