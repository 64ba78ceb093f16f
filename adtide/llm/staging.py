"""Writing intermediate tables to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adtide.session import scratch_path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs only its own running tasks.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
