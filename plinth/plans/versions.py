"""Listing versions: the current-listings table and price changes between versions.

A listing is re-posted as a new version with the same ``listing_id`` and a later
``updated_at``; rows sharing both are identical copies. Records may arrive late, so a merge
keeps, per listing, the version with the greatest ``updated_at`` whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.units import nan_to_null
from plinth.operators.ordering import lag_in_order, running_totals
from plinth.plans.models import current_versions
from plinth.session import new_output_dir
from plinth.sources.keyed import merge_keyed
from plinth.sources.tables import listing_records


def upsert_latest(store: str, batch: DataFrame) -> DataFrame:
    """Merge a batch into the stored current-listings table under ``store`` and return the table.

    A stored row is only replaced by a row of its listing with a greater ``updated_at``, so late
    and repeated batches change nothing.
    """
    return merge_keyed(batch, store, current_versions)


def current_listings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One row per listing holding its latest version, upserted into the table stored under
    ``store`` (by default a new one)."""
    return upsert_latest(store or new_output_dir(spark, "current_listings"), listing_records(spark, data_dir))


def current_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each listing version was the current one: all its columns, ``current_from`` and ``current_to``.

    A version is current from its arrival until a newer one arrives; the last one has no end. A version
    that arrives with or after a newer one was never current and has no row. Copies count once. The table
    of any past moment holds the rows with ``current_from`` up to it and ``current_to`` null or later.
    """
    records = listing_records(spark, data_dir)
    key = ["listing_id", "updated_at"]
    others = [c for c in records.columns if c not in key]
    versions = records.groupBy(*key).agg(F.min_by(F.struct(*others), "received_at").alias("_row")).select(*key, "_row.*")
    newest = {"_newest": ("max", F.col("updated_at"))}
    seen = running_totals(versions, ["listing_id"], ["received_at", F.desc("updated_at")], newest, before=True)
    current = seen.where(F.col("_newest").isNull() | (F.col("updated_at") > F.col("_newest"))).drop("_newest")
    # Read backwards in time, the earliest arrival so far is that of the next version.
    following = {"current_to": ("min", F.col("received_at"))}
    periods = running_totals(current, ["listing_id"], [F.desc("received_at")], following, before=True)
    return periods.select(*records.columns, F.col("received_at").alias("current_from"), "current_to")


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change between each listing version and the version just before it.

    Copies collapse to one row per version; versions are then put in global
    ``(listing_id, updated_at)`` order, where the previous row is the previous version of the
    same listing when its id matches, so no per-listing window holds a listing's versions.
    """
    versions = (
        listing_records(spark, data_dir)
        .groupBy("listing_id", "updated_at")
        .agg(F.first(nan_to_null("price_lacs")).alias("price_lacs"))
    )
    lagged = lag_in_order(
        versions,
        ["listing_id", "updated_at", "price_lacs"],
        ["listing_id", "updated_at"],
        name=["_prev_id", "prev_updated_at", "prev_price_lacs"],
    )
    return lagged.where(F.col("_prev_id") == F.col("listing_id")).select(
        "listing_id",
        "updated_at",
        "prev_updated_at",
        "price_lacs",
        "prev_price_lacs",
        (F.col("price_lacs") - F.col("prev_price_lacs")).alias("change"),
    )


def late_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, rows that arrived after a newer version of the same listing had
    already arrived (late versions a current-listings merge must not let win), and the
    listings they belong to.

    A row is late when some row of its listing received strictly earlier has a greater
    ``updated_at``. The running maximum per listing in arrival order is a segmented scan over
    range-sorted partitions, so no listing's versions are gathered in one task.
    """
    from plinth.operators.ordering import running_max_before

    records = listing_records(spark, data_dir).select(
        "listing_id",
        "received_at",
        F.unix_micros(F.col("updated_at").cast("timestamp")).alias("_updated"),
        "source_file",
    )
    scanned = running_max_before(
        records, "_updated", ["listing_id"], ["received_at"], name="_newest_before", extra=["source_file"]
    )
    late = F.col("_updated") < F.col("_newest_before")
    return scanned.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.count_distinct(F.when(late, F.col("listing_id"))).alias("n_listings_late"),
    )


def version_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings have one, two or more versions (exact copies collapse into one
    version), with the mean days between a listing's first and last version."""
    versions = listing_records(spark, data_dir).groupBy("listing_id").agg(
        F.count_distinct("updated_at").alias("versions"),
        ((F.unix_micros(F.max("updated_at").cast("timestamp")) - F.unix_micros(F.min("updated_at").cast("timestamp")))
         / F.lit(86_400_000_000.0)).alias("_span_days"),
    )
    return versions.groupBy("versions").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg("_span_days").alias("mean_span_days")
    )


def price_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the newer version: price changes between consecutive versions, how many
    went up, down or stayed, and the exact median change (changes with a missing price are
    counted apart)."""
    from plinth.operators.joins import join_small
    from plinth.operators.quantiles import exact_quantiles

    changes = listing_price_changes(spark, data_dir).withColumn("month", F.date_trunc("month", "updated_at"))
    counts = changes.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(F.col("change") > 0).alias("n_up"),
        F.count_if(F.col("change") < 0).alias("n_down"),
        F.count_if(F.col("change") == 0).alias("n_same"),
        F.count_if(F.col("change").isNull()).alias("n_missing"),
    )
    median = exact_quantiles(changes, "change", [0.5], ["median_change"], ["month"])
    return join_small(counts, median, ["month"]).select(
        "month", "n_changes", "n_up", "n_down", "n_same", "n_missing", "median_change"
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

CURRENT_LISTINGS_SQL = """
SELECT * FROM listing_records
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY updated_at DESC) = 1
"""

CURRENT_LISTING_HISTORY_SQL = """
WITH v AS (SELECT * FROM listing_records QUALIFY row_number() OVER (PARTITION BY listing_id, updated_at) = 1),
k AS (SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM v AS w WHERE w.listing_id = v.listing_id AND w.updated_at > v.updated_at
                                        AND w.received_at <= v.received_at))
SELECT *, received_at AS current_from, lead(received_at) OVER (PARTITION BY listing_id ORDER BY received_at) AS current_to FROM k
"""

LISTING_PRICE_CHANGES_SQL = """
WITH v AS (SELECT listing_id, updated_at, any_value(CASE WHEN CAST(price_lacs AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE price_lacs END) AS price_lacs
           FROM listing_records GROUP BY listing_id, updated_at),
l AS (SELECT *, lag(updated_at) OVER w AS prev_updated_at, lag(price_lacs) OVER w AS prev_price_lacs,
             row_number() OVER w AS k
      FROM v WINDOW w AS (PARTITION BY listing_id ORDER BY updated_at))
SELECT listing_id, updated_at, prev_updated_at, price_lacs, prev_price_lacs, price_lacs - prev_price_lacs AS change
FROM l WHERE k > 1
"""

PRICE_CHANGE_SUMMARY_SQL = f"""
WITH c AS ({LISTING_PRICE_CHANGES_SQL})
SELECT date_trunc('month', updated_at) AS month, count(*) AS n_changes,
       count(*) FILTER (WHERE change > 0) AS n_up, count(*) FILTER (WHERE change < 0) AS n_down,
       count(*) FILTER (WHERE change = 0) AS n_same, count(*) FILTER (WHERE change IS NULL) AS n_missing,
       quantile_cont(change, 0.5) AS median_change
FROM c GROUP BY ALL
"""

LATE_VERSION_AUDIT_SQL = """
WITH r AS (SELECT source_file, listing_id, updated_at,
                  max(updated_at) OVER (PARTITION BY listing_id ORDER BY received_at
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS newest_before
           FROM listing_records)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE updated_at < newest_before) AS n_late,
       count(DISTINCT CASE WHEN updated_at < newest_before THEN listing_id END) AS n_listings_late
FROM r GROUP BY source_file
"""

VERSION_COUNT_DISTRIBUTION_SQL = """
WITH v AS (SELECT listing_id, count(DISTINCT updated_at) AS versions,
                  (epoch_us(max(updated_at)) - epoch_us(min(updated_at))) / 86400000000.0 AS span_days
           FROM listing_records GROUP BY listing_id)
SELECT versions, count(*) AS n_listings, avg(span_days) AS mean_span_days FROM v GROUP BY versions
"""
