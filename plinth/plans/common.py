"""Helpers shared by the jobs: materialising a result as a written table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plinth.session import new_output_dir


def materialize(df: DataFrame, job: str, out_dir: str | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet under a fresh folder (the job's own output folder, or one in
    the shared checkpoint folder) and return the table read back with its path.

    Later steps and the caller then read the written table instead of recomputing the plan,
    and a lost executor costs a re-read, not a recomputation from the raw input.
    """
    path = out_dir or new_output_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(f"{path}/table")
    return df.sparkSession.read.parquet(f"{path}/table"), path
