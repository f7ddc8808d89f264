"""Price estimates from comparable listings nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.joins import join_small
from plinth.operators.neighbours import nearest_neighbours
from plinth.plans.common import materialize
from plinth.plans.listings import prepare_listings
from plinth.plans.models import current_versions
from plinth.sources.tables import listing_records

COMPARABLES = 10


def comparable_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of every current listing by its ten nearest comparables, next to its actual price.

    Comparables have a price and the same number of bedrooms; ties in distance go to the smaller id. The
    estimate is the listing's area times their median price per square metre. Listings without bedrooms,
    area or position have no row, and a listing without comparables has no estimate.
    """
    current = prepare_listings(current_versions(listing_records(spark, data_dir)))
    placed = current.where("bhk_no IS NOT NULL AND square_m > 0 AND longitude != 0 AND latitude != 0").select(
        "listing_id", F.col("bhk_no").alias("group"), F.col("longitude").alias("x"), F.col("latitude").alias("y"), "square_m", "price_gbp"
    )
    placed, _ = materialize(placed, "placed-listings")
    priced = placed.where(F.col("price_gbp").isNotNull())
    candidates = priced.select("group", "x", "y", F.col("listing_id").alias("id"), (F.col("price_gbp") / F.col("square_m")).alias("value"))
    # One more than wanted, as a listing may find itself.
    found = nearest_neighbours(placed, candidates, COMPARABLES + 1)
    joined = join_small(placed, found, ["group", "x", "y"], how="left")
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("listing_id")), 1, COMPARABLES)
    values = joined.withColumn("_v", F.sort_array(F.transform(others, lambda b: b["value"])))
    n = F.size("_v")
    middle = (F.element_at("_v", F.floor((n + 1) / 2).cast("int")) + F.element_at("_v", F.floor(n / 2).cast("int") + 1)) / 2
    return values.select(
        "listing_id",
        n.alias("n_comparables"),
        F.col("price_gbp").alias("actual"),
        F.when(n > 0, F.col("square_m") * middle).alias("estimate"),
    )
