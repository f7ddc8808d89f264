"""Listings with their gaps filled, the monthly market report, and local price levels.

All need medians of very many groups, some of which hold a large part of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.text import city_of, is_blank
from plinth.operators.joins import join_small
from plinth.operators.quantiles import grouped_medians
from plinth.operators.trailing import trailing_medians
from plinth.plans.common import materialize
from plinth.plans.listings import PREPARED_COLUMNS, PREPARED_LISTINGS_SQL, prepare_listings, prepared_listings
from plinth.sources.tables import listing_records

COORDINATES = ["longitude", "latitude"]


def _present(c: str) -> Column:
    """A coordinate, null where it is missing; exports write an unknown one as 0."""
    return F.when(F.col(c) != 0, F.col(c))


def _positions(rows: DataFrame, by: str) -> DataFrame:
    """Median longitude and latitude for each value of ``by``, as ``{by}_longitude`` and so on."""
    known = rows.where(F.col(by).isNotNull())
    values = known.select(by, F.inline(F.array(*[F.struct(F.lit(c).alias("_axis"), _present(c).alias("_at")) for c in COORDINATES])))
    medians = grouped_medians(values, "_at", [by, "_axis"])
    return medians.groupBy(by).agg(*[F.max(F.when(F.col("_axis") == c, F.col("median"))).alias(f"{by}_{c}") for c in COORDINATES])


def fill_listings(prepared: DataFrame) -> DataFrame:
    """Fill unknown flags and positions of prepared listings from the listings themselves.

    ``under_construction`` and ``ready_to_move`` are opposites. A missing coordinate becomes the median
    of the same address, or else of the same city, or else null. ``position_filled`` tells where a median
    was put in. Values that are present stay, and so does every row.
    """
    address = F.when(~is_blank("address"), F.col("address"))
    placed = prepared.withColumns({"_address": address, "_city": city_of(address)})
    by_address, by_city = _positions(placed, "_address"), _positions(placed, "_city")
    missing = _present("longitude").isNull() | _present("latitude").isNull()
    complete, open_ = placed.where(~missing).withColumn("position_filled", F.lit(False)), placed.where(missing)
    # Only rows with a gap are joined.
    found = join_small(join_small(open_, by_address, ["_address"], how="left", measure=True), by_city, ["_city"], how="left", measure=True)
    new = {c: F.coalesce(f"_address_{c}", f"_city_{c}") for c in COORDINATES}
    put_in = [_present(c).isNull() & new[c].isNotNull() for c in COORDINATES]
    filled = found.withColumn("position_filled", put_in[0] | put_in[1])
    filled = filled.withColumns({c: F.coalesce(_present(c), new[c]) for c in COORDINATES})
    columns = [*PREPARED_COLUMNS, "position_filled"]
    return complete.select(*columns).unionByName(filled.select(*columns)).withColumns(
        {
            "under_construction": F.coalesce("under_construction", ~F.col("ready_to_move")),
            "ready_to_move": F.coalesce("ready_to_move", ~F.col("under_construction")),
        }
    )


def filled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared listings with flags and positions filled in where the table itself knows them."""
    return fill_listings(prepared_listings(spark, data_dir))


REPORT_KEY = ["month", "all_cities", "city", "all_bhk", "bhk_no"]
#: Listings whose prices one task counts before they are shuffled; each counts for four rows of the report.
REPORT_ROWS = 250_000


def monthly_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, median price and median price per square metre by month, city and bedrooms.

    A listing counts once a month, with its latest version of that month. Rows with ``all_cities`` or
    ``all_bhk`` are subtotals. An unknown city or number of bedrooms is a value like any other.
    """
    rows = prepared_listings(spark, data_dir).select(
        "listing_id",
        F.trunc(F.col("updated_at").cast("date"), "month").alias("month"),
        "updated_at",
        F.struct(city_of("address").alias("city"), "bhk_no", "price_gbp", "square_m").alias("_row"),
    )
    latest = rows.groupBy("listing_id", "month").agg(F.max_by("_row", "updated_at").alias("_row")).select("month", "_row.*")
    unit_price = F.when(F.col("square_m") > 0, F.col("price_gbp") / F.col("square_m"))
    latest, _ = materialize(latest.select("month", "city", "bhk_no", "price_gbp", unit_price.alias("unit_price")), "monthly-listings")
    # Files of this compact table hold very many rows.
    if (n := latest.count()) > REPORT_ROWS:
        latest = latest.repartition(max(n // REPORT_ROWS + 1, spark.sparkContext.defaultParallelism))

    def level(all_cities: bool, all_bhk: bool) -> Column:
        city, rooms = (F.lit(None) if every else F.col(c) for c, every in (("city", all_cities), ("bhk_no", all_bhk)))
        return F.struct(
            F.lit(all_cities).alias("all_cities"), city.cast("string").alias("city"), F.lit(all_bhk).alias("all_bhk"), rooms.cast("int").alias("bhk_no")
        )

    levels = F.inline(F.array(*[level(a, b) for a in (False, True) for b in (False, True)]))
    measures = latest.select(F.col("month"), "price_gbp", "unit_price", levels)
    counts = measures.groupBy(*REPORT_KEY).agg(F.count(F.lit(1)).alias("n_listings"))
    values = measures.select(*REPORT_KEY, F.posexplode(F.array("price_gbp", "unit_price")).alias("_measure", "_value"))
    medians = grouped_medians(values, "_value", [*REPORT_KEY, "_measure"]).groupBy(*REPORT_KEY).agg(
        *[F.max(F.when(F.col("_measure") == i, F.col("median"))).alias(c) for i, c in enumerate(("median_price", "median_unit_price"))]
    )
    return join_small(counts, medians, REPORT_KEY, how="left")


LEVEL_DAYS = 90


def trailing_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local price level known when each listing version was posted, as a feature for models.

    ``level`` is the median price per square metre over the other versions of the same city and number of
    bedrooms that arrived in the 90 days before the version's ``updated_at``, and ``n_peers`` their number.
    What arrives later never changes a row, so a model that learns from it does not look ahead.
    """
    listings = prepare_listings(listing_records(spark, data_dir), "received_at")
    unit_price = F.when(F.col("square_m") > 0, F.col("price_gbp") / F.col("square_m"))
    # Null without a city or a number of bedrooms.
    group = F.concat(F.col("bhk_no").cast("string"), F.lit(" "), city_of("address"))
    key = ["listing_id", "updated_at"]
    row = F.struct(group.alias("group"), F.col("received_at").alias("at"), unit_price.alias("value"))
    # Copies of a version are equal.
    versions, _ = materialize(listings.select(*key, row.alias("_row")).groupBy(*key).agg(F.min("_row").alias("_row")).select(*key, "_row.*"), "listing-levels")
    start, end = F.col("updated_at") - F.expr(f"INTERVAL {LEVEL_DAYS} DAYS"), F.col("updated_at")
    itself = (F.col("at") >= start) & (F.col("at") < end)
    windows = versions.select(
        F.struct(*key).alias("id"), "group", start.alias("start"), end.alias("end"), F.when(itself, F.col("value")).alias("own")
    )
    levels = trailing_medians(versions.where("group IS NOT NULL AND value IS NOT NULL"), windows)
    return levels.select("id.*", F.col("n").alias("n_peers"), F.col("median").alias("level"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

FILLED_LISTINGS_SQL = f"""
WITH p AS (SELECT *, nullif(longitude, 0) AS lon, nullif(latitude, 0) AS lat,
                  CASE WHEN NOT regexp_full_match(address, '[\\x00-\\x20]*') THEN address END AS a,
                  CASE WHEN contains(address, ',') THEN regexp_extract(address, ',([^,]*)$', 1) END AS c FROM ({PREPARED_LISTINGS_SQL})),
ma AS (SELECT a, median(lon) AS lon, median(lat) AS lat FROM p WHERE a IS NOT NULL GROUP BY a),
mc AS (SELECT c, median(lon) AS lon, median(lat) AS lat FROM p WHERE c IS NOT NULL GROUP BY c)
SELECT listing_id, updated_at, posted_by, coalesce(under_construction, NOT ready_to_move) AS under_construction, rera, bhk_no,
       coalesce(ready_to_move, NOT under_construction) AS ready_to_move, resale, address,
       coalesce(p.lon, ma.lon, mc.lon) AS longitude, coalesce(p.lat, ma.lat, mc.lat) AS latitude, square_m, price_gbp,
       (p.lon IS NULL AND coalesce(ma.lon, mc.lon) IS NOT NULL) OR (p.lat IS NULL AND coalesce(ma.lat, mc.lat) IS NOT NULL) AS position_filled
FROM p LEFT JOIN ma ON p.a = ma.a LEFT JOIN mc ON p.c = mc.c
"""

MONTHLY_MARKET_REPORT_SQL = f"""
WITH p AS (SELECT *, CAST(date_trunc('month', updated_at) AS DATE) AS month,
                  CASE WHEN contains(address, ',') THEN regexp_extract(address, ',([^,]*)$', 1) END AS city FROM ({PREPARED_LISTINGS_SQL})),
l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY listing_id, month ORDER BY updated_at DESC) = 1)
SELECT month, grouping(city) = 1 AS all_cities, city, grouping(bhk_no) = 1 AS all_bhk, bhk_no, count(*) AS n_listings,
       median(price_gbp) AS median_price, median(CASE WHEN square_m > 0 THEN price_gbp / square_m END) AS median_unit_price
FROM l GROUP BY GROUPING SETS ((month, city, bhk_no), (month, city), (month, bhk_no), (month))
"""

TRAILING_PRICE_LEVELS_SQL = """
WITH v AS (SELECT DISTINCT ON (listing_id, updated_at) listing_id, updated_at, received_at, bhk_no,
                  CASE WHEN contains(address, ',') THEN regexp_extract(address, ',([^,]*)$', 1) END AS city,
                  CASE WHEN square_ft > 0 AND CAST(square_ft AS VARCHAR) <> 'nan' AND CAST(price_lacs AS VARCHAR) NOT IN ('nan', '-nan')
                       THEN price_lacs * 100000 / 94.94 / (square_ft / 10.764) END AS unit_price
           FROM listing_records)
SELECT v.listing_id, v.updated_at, count(p.unit_price) AS n_peers, median(p.unit_price) AS level
FROM v LEFT JOIN v AS p ON p.city = v.city AND p.bhk_no = v.bhk_no AND p.received_at < v.updated_at
                       AND p.received_at >= v.updated_at - INTERVAL 90 DAYS
                       AND (p.listing_id <> v.listing_id OR p.updated_at <> v.updated_at)
GROUP BY v.listing_id, v.updated_at
"""
