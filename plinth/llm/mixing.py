"""Mixing sources to target weights with Pareto order sampling.

Each source gets a target number of words. A document is first allotted the whole copies that
its source needs of everything; the remainder comes from a sample. Pareto order sampling ranks
documents by their random odds divided by their inclusion odds, and takes the lowest ranks
until the words that are still missing are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.text import documents, whole_text, words
from plinth.plans.common import materialize

MAX_COPIES = 3
#: Documents per slice of the rank order; one slice per source is sorted row by row.
SLICE_ROWS = 4096


def source_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` words to a table of ``source``, ``source_size`` with one row per source.

    Sources in order of their names, null last, weigh 1, 2, 3 and so on in turn, and share the
    sum of all sizes by weight. No target exceeds ``max_copies`` times the source; what is cut
    off goes to the others by weight. In order of size per weight the sources that are cut off
    come first, so running sums find them without repeated rounds.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    df = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    df = df.withColumns(
        {"cap": F.col("source_size") * max_copies, "total": F.sum("source_size").over(everything)}
    ).withColumn("_ratio", F.col("cap") / F.col("weight"))
    fullness = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = fullness.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onward)
    df = df.withColumn("_full", F.col("_ratio") <= level)
    left = F.col("total") - F.sum(F.when(F.col("_full"), F.col("cap")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight")).otherwise(0)).over(everything)
    share = F.col("weight") * left / F.when(open_weight > 0, open_weight)
    df = df.withColumn("target", F.when(F.col("_full"), F.col("cap")).otherwise(share).cast("double"))
    return df.select("source", "source_size", "n_rows", "target")


def _rank(inclusion: Column) -> Column:
    """Random odds over inclusion odds; infinite where nothing is to be sampled."""
    random_odds = F.col("_u") / (1 - F.col("_u"))
    return F.when(inclusion > 0, random_odds * (1 - inclusion) / inclusion).otherwise(F.lit(float("inf")))


def _with_draw(df: DataFrame, id_column: str, text: str, source: str, seed: int) -> DataFrame:
    """Add the size in words and a uniform draw that depends on seed, id and text only."""
    draw = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text))
    return df.withColumns(
        {
            "_source": F.col(source),
            "_size": F.size(words(whole_text(text))).cast("long"),
            "_u": (F.shiftrightunsigned(draw, 11).cast("double") + 0.5) / float(1 << 53),
        }
    )


def _sampling_plan(drawn: DataFrame, max_copies: int) -> DataFrame:
    """One row per source: target, whole copies, inclusion probability and the highest rank taken.

    The random draws are cut into slices of about ``SLICE_ROWS`` documents. Sums per slice show
    in which one the missing words are reached, and only that one is ordered document by document.
    """
    sources = drawn.groupBy(F.col("_source").alias("source")).agg(
        F.sum("_size").alias("source_size"), F.count("*").alias("n_rows")
    )
    size = F.greatest(F.col("source_size"), F.lit(1))
    plan = source_targets(sources, max_copies).withColumn("copies", F.floor(F.col("target") / size))
    plan = plan.withColumns(
        {
            "_missing": F.col("target") - F.col("copies") * F.col("source_size"),
            "_slices": F.ceil(F.col("n_rows") / SLICE_ROWS),
        }
    ).withColumn("inclusion", F.col("_missing") / size)
    plan, _ = materialize(plan, "mixing-plan")

    sliced = (
        drawn.join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("source")))
        .withColumn("_slice", F.floor(F.col("_u") * F.col("_slices")))
        .withColumn("_q", _rank(F.col("inclusion")))
    )
    in_order = Window.partitionBy("source").orderBy("_slice")
    sums = sliced.groupBy("source", "_slice", "_missing").agg(F.sum("_size").alias("_words"))
    sums = sums.withColumn("_before", F.sum("_words").over(in_order) - F.col("_words"))
    last = sums.filter(
        (F.col("_before") < F.col("_missing")) & (F.col("_before") + F.col("_words") >= F.col("_missing"))
    ).select(F.col("source").alias("_s"), F.col("_slice").alias("_last"), "_before")
    # A source of which everything is missing by rounding has no such slice: all of it is taken.
    edge = sliced.join(F.broadcast(last), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_last")))
    by_rank = Window.partitionBy("source").orderBy("_q")
    reached = F.col("_before") + F.sum("_size").over(by_rank.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size") / 2
    cuts = (
        edge.withColumn("_reached", reached)
        .groupBy(F.col("source").alias("_s"))
        .agg(
            F.max(F.when(F.col("_reached") <= F.col("_missing"), F.col("_q"))).alias("_in"),
            F.min("_q").alias("_first"),
        )
    )
    joined = plan.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("_s")), "left")
    highest = (
        F.when(F.col("_in").isNotNull(), F.col("_in"))
        .when(F.col("_first").isNotNull(), F.col("_first") * (1 - 1e-12))
        .when(F.col("_missing") >= 0.5, F.lit(float("inf")))
        .otherwise(F.lit(-1.0))
    )
    return joined.select("source", "source_size", "target", "copies", "inclusion", highest.alias("highest_rank"))


def mix_sources(
    df: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_copies: int = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row.

    ``copies`` tells how often the mix takes the document, 0 to ``max_copies``. A null text has
    no words; a null source is a source of its own. The draw depends on seed, id and text, so
    reruns agree and rows equal in both are taken together. Input columns with the name of a
    result are replaced. The plan holds one row per source and is broadcast.
    """
    narrow = _with_draw(df.select(id_column, text, source), id_column, text, source, seed)
    drawn, _ = materialize(narrow.select("_source", "_size", "_u"), "mixing-draws")
    plan = _sampling_plan(drawn, max_copies).select(
        F.struct("source", "source_size", "target", "copies", "inclusion", "highest_rank").alias("_plan")
    )
    rows = _with_draw(df, id_column, text, source, seed)
    rows = rows.join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("_plan.source")))
    sampled = (_rank(F.col("_plan.inclusion")) <= F.col("_plan.highest_rank")).cast("long")
    return rows.withColumns(
        {
            "size": F.col("_size"),
            "source_size": F.col("_plan.source_size"),
            "target": F.col("_plan.target"),
            "copies": F.least(F.col("_plan.copies") + sampled, F.lit(max_copies)),
        }
    ).drop("_source", "_size", "_u", "_plan")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, repeats counted."""
    mixed = mix_sources(documents(spark, data_dir).select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
