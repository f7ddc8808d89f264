"""Structured Streaming jobs over listing files as they land.

Each job takes a streaming DataFrame (raw lines of whole files, or listing records) and a
checkpoint folder, and writes its output under an output folder:

* ingest and the blank-field scan write the rows of each micro-batch once;
* the duplicate report, current listings and daily counts merge each batch into a stored table
  with one row per key (``plinth.sources.keyed``);
* distinct lines are appended by the batch that first sees them, which the lines written before tell.

A batch replayed after a failure replaces its own output. A restart with the same checkpoint
folder resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plinth.operators.joins import BROADCAST_ROW_LIMIT, join_small
from plinth.operators.quality import find_empty_cells
from plinth.plans.models import current_versions
from plinth.plans.raw_lines import VALIDATED_COLUMNS, raw_records, validate_lines, with_text
from plinth.sources.keyed import merge_keyed, read_keyed

LATE_AFTER_DAYS = 3
#: Distinct lines of a batch that are written to one file.
LINES_PER_FILE = 100_000


def _write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------------------------------
# Validated ingest


def start_listing_ingest(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate arriving raw lines: typed rows to ``{out_dir}/listings``, rejected lines with
    their reason to ``{out_dir}/quarantine``."""

    def batch(df: DataFrame, epoch_id: int) -> None:
        checked = validate_lines(df).drop("text").cache()
        _write_epoch(checked.where(F.col("reason").isNull()).select(*VALIDATED_COLUMNS), f"{out_dir}/listings", epoch_id)
        _write_epoch(
            checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
            f"{out_dir}/quarantine",
            epoch_id,
        )
        checked.unpersist()

    return _start(lines.writeStream.foreachBatch(batch), checkpoint, available_now)


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    listings = spark.read.parquet(f"{out_dir}/listings").select(*VALIDATED_COLUMNS)
    quarantine = spark.read.parquet(f"{out_dir}/quarantine").select("file_name", "line_no", "line", "reason")
    return listings, quarantine


# ---------------------------------------------------------------------------------------
# Blank-field scan


def start_empty_field_scan(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the blank fields of arriving lines to a Parquet table (exactly-once file sink)."""
    cells = find_empty_cells(with_text(lines), "text", ["file_name", "line_no"])
    writer = cells.writeStream.format("parquet").option("path", f"{out_dir}/cells").outputMode("append")
    return _start(writer, checkpoint, available_now)


def read_empty_fields(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/cells").select("file_name", "line_no", "column_index")


# ---------------------------------------------------------------------------------------
# Distinct lines


def _seen_before(first: DataFrame, n: int, stored: DataFrame) -> DataFrame:
    """The ``line`` of stored rows that the ``n`` rows of ``first`` hold too, and a few more.

    Stored rows stay where they are: only hashes of the new lines are sent to them.
    """
    hashes = first.select(F.xxhash64("line").alias("_hash"))
    # One integer a row: a few tens of MB at most are broadcast, more is joined by a shuffle.
    small = F.broadcast(hashes) if n <= 3 * BROADCAST_ROW_LIMIT else hashes
    return stored.select("line", F.xxhash64("line").alias("_hash")).join(small, "_hash", "left_semi").select("line")


def start_distinct_lines(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct line to ``{out_dir}/lines`` once, in the batch that first sees it,
    with its first occurrence there in (received_at, file_name, line_no) order.

    The lines that earlier batches wrote are the set of seen lines, so a batch writes only what is
    new, and nothing has to be kept in memory between batches.
    """

    def batch(df: DataFrame, epoch_id: int) -> None:
        first = df.groupBy(F.col("text").alias("line")).agg(F.min(F.struct("received_at", "file_name", "line_no")).alias("_first"))
        first = first.select("line", F.col("_first.file_name").alias("first_file"), F.col("_first.line_no").alias("first_line_no"))
        first.persist()
        new, n = first, first.count()
        if epoch_id:
            stored = df.sparkSession.read.schema(first.schema).parquet(f"{out_dir}/lines").where(F.col("epoch") < epoch_id)
            new = join_small(first, _seen_before(first, n, stored), ["line"], "left_anti")
        # Every later batch opens these files, so they are few.
        _write_epoch(new.coalesce(n // LINES_PER_FILE + 1), f"{out_dir}/lines", epoch_id)
        first.unpersist()

    return _start(with_text(lines).writeStream.foreachBatch(batch), checkpoint, available_now)


def read_distinct_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/lines").select("line", "first_file", "first_line_no")


# ---------------------------------------------------------------------------------------
# Stored tables with one row per key: duplicate report, current listings


def _start_merge(
    rows: DataFrame,
    path: str,
    one_per_key: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    def batch(df: DataFrame, epoch_id: int) -> None:
        df.persist()
        merge_keyed(df, path, one_per_key, epoch_id)
        df.unpersist()

    return _start(rows.writeStream.foreachBatch(batch), checkpoint, available_now)


def _summed_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("record").agg(F.sum("n").alias("n"))


def start_duplicate_report(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``{out_dir}/record_counts``, the number of lines per record, up to date across
    batches and restarts."""
    records = raw_records(lines).where(F.col("record").isNotNull()).select("record", F.lit(1).cast("long").alias("n"))
    return _start_merge(records, f"{out_dir}/record_counts", _summed_counts, checkpoint, available_now)


def read_duplicate_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current report: records seen at least twice with their counts."""
    return read_keyed(spark, f"{out_dir}/record_counts", _summed_counts).where(F.col("n") >= 2).select("record", "n")


def start_current_listings(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge arriving records into ``{out_dir}/current``, one row per listing: the one with the
    greatest ``updated_at``, so a late, older version never replaces it."""
    return _start_merge(records, f"{out_dir}/current", current_versions, checkpoint, available_now)


def read_current_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_keyed(spark, f"{out_dir}/current", current_versions)


# ---------------------------------------------------------------------------------------
# Daily counts with a late cutoff


def _cutoff() -> F.Column:
    """The end of ``day`` plus 72 hours."""
    return F.to_timestamp(F.date_add("day", LATE_AFTER_DAYS + 1))


def _summed_days(df: DataFrame) -> DataFrame:
    return df.groupBy("day", "posted_by").agg(
        F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late"), F.max("received_at").alias("received_at")
    )


def start_daily_counts(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count listing versions per day of ``updated_at`` and seller, on time or late.

    ``{out_dir}/counts`` holds the running counts. A batch that brings the latest arrival time
    past the cutoff of a day appends that day's on-time counts to ``{out_dir}/closed_days``.
    Rows that arrive at or after the cutoff are also kept in ``{out_dir}/late``.
    """
    dated = records.select(
        F.to_date("updated_at").alias("day"), "posted_by", "updated_at", F.col("received_at").cast("timestamp")
    )
    on_time = F.coalesce(F.col("received_at") < _cutoff(), F.lit(False))

    def clock(counts: DataFrame | None):
        return counts.agg(F.max("received_at")).first()[0] if counts is not None else None

    def batch(df: DataFrame, epoch_id: int) -> None:
        spark, path = df.sparkSession, f"{out_dir}/counts"
        df.persist()
        _write_epoch(df.where(~on_time), f"{out_dir}/late", epoch_id)
        rows = df.select(
            "day", "posted_by", on_time.cast("long").alias("n_on_time"), (~on_time).cast("long").alias("n_late"), "received_at"
        )
        before = clock(read_keyed(spark, path, _summed_days, epoch_id))
        counts = merge_keyed(rows, path, _summed_days, epoch_id)
        closed = counts.where((_cutoff() <= F.lit(clock(counts))) & (F.lit(before).isNull() | (_cutoff() > F.lit(before))))
        _write_epoch(closed.select("day", "posted_by", "n_on_time"), f"{out_dir}/closed_days", epoch_id)
        df.unpersist()

    return _start(dated.writeStream.foreachBatch(batch), checkpoint, available_now)


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running counts: ``day, posted_by, n_on_time, n_late``."""
    return read_keyed(spark, f"{out_dir}/counts", _summed_days).select("day", "posted_by", "n_on_time", "n_late")
