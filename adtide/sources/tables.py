"""Reading landed tables from a folder of Parquet exports.

Each landed table is ``<root>/<name>.parquet`` (a file or a folder of part
files).  Readers return lazy DataFrames so Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    return spark.read.parquet(table_path(root, name))
