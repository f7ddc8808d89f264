"""Jobs over duplicate-report text files (``record<TAB>count`` lines, ``count_report_lines``).

A line splits at its last tab, so records may contain tabs; a count is valid when it is a
base-10 integer of at least 1 with no sign or spaces. Totals return one row holding 0 when
there is nothing to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.quality import duplicate_group_count
from plinth.session import new_output_dir
from plinth.sources.tables import count_report_lines
from plinth.sources.text import parse_keyed_counts

# Labels of the two report totals, as the duplicate counters print them.
SURPLUS_LABEL = "Number of replicas is:"
GROUP_COUNT_LABEL = "Number of Replicated Lines: "


def duplicate_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines read back as ``record`` and ``n``, with ``valid`` marking lines that
    parse; repeated lines keep their own line numbers."""
    parsed = parse_keyed_counts(count_report_lines(spark, data_dir))
    return parsed.select("file_name", "line_no", "record", "n", "valid")


def surplus_total(parsed: DataFrame) -> DataFrame:
    """``label, n`` (sum of count - 1 over valid lines) and ``n_skipped`` in one pass."""
    return parsed.agg(
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("n") - 1)), F.lit(0)).cast("long").alias("n"),
        F.count_if(~F.col("valid")).cast("long").alias("n_skipped"),
    ).select(F.lit(SURPLUS_LABEL).alias("label"), "n", "n_skipped")


def duplicate_surplus_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies named in the report files: the rows removing duplicates would drop.
    Skipped lines (no tab or an invalid count) are counted in a side output."""
    total = surplus_total(parse_keyed_counts(count_report_lines(spark, data_dir))).cache()
    total.select("n_skipped").write.json(f"{new_output_dir(spark, 'duplicate_surplus_total')}/skipped")
    return total.select("label", "n")


def duplicate_group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the report files, i.e. the number of duplicate groups they report."""
    return duplicate_group_count(count_report_lines(spark, data_dir).select("line_no"), label=GROUP_COUNT_LABEL)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

DUPLICATE_REPORT_TABLE_SQL = """
WITH s AS (SELECT file_name, line_no,
                  CASE WHEN contains(line, chr(9)) THEN regexp_extract(line, '(?s)^(.*)\\t[^\\t]*$', 1) END AS record,
                  CASE WHEN contains(line, chr(9)) THEN regexp_extract(line, '\\t([^\\t]*)$', 1) END AS ct
           FROM count_report_lines),
p AS (SELECT file_name, line_no, record,
             CASE WHEN regexp_full_match(ct, '[0-9]+') AND TRY_CAST(ct AS BIGINT) >= 1 THEN TRY_CAST(ct AS BIGINT) END AS n
      FROM s)
SELECT file_name, line_no, record, n, record IS NOT NULL AND n IS NOT NULL AS valid FROM p
"""

DUPLICATE_SURPLUS_TOTAL_SQL = f"""
SELECT '{SURPLUS_LABEL}' AS label, CAST(coalesce(sum(n - 1) FILTER (WHERE valid), 0) AS BIGINT) AS n
FROM ({DUPLICATE_REPORT_TABLE_SQL})
"""

DUPLICATE_GROUP_TOTAL_SQL = f"""
SELECT '{GROUP_COUNT_LABEL}' AS label, count(*) AS n FROM count_report_lines
"""
