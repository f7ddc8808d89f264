"""Corpus preparation, from raw documents to training shards.

``STAGES`` holds the steps in order. Each takes the session, the documents that the step before
kept, and the data folder, and returns a table that is written and read back before the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.contamination import find_contamination
from plinth.llm.mixing import mix_sources
from plinth.llm.near_duplicates import near_duplicate_groups
from plinth.llm.quality import judge_quality
from plinth.llm.sharding import kd_shards
from plinth.llm.text import documents
from plinth.plans.common import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    # Rows leave as an array of one: the filter then stays behind the measures instead of being
    # rewritten in terms of the text, which repeats every measure many times over.
    judged = judge_quality(docs).select(F.inline(F.array(F.struct(*COLUMNS, "kept"))))
    return judged.filter("kept").select(*COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    dropped = groups.filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat text of the benchmark table."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return find_contamination(docs, benchmark).filter("NOT contaminated").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as the target weights of the sources ask for."""
    mixed = mix_sources(docs)
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.filter("copies > 0").select(*COLUMNS, copies.alias("_copy")).select(*COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document of the mix in one of eight shards of near equal bytes."""
    return kd_shards(docs, shards=8)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_copy),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
