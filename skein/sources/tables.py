"""Reading the input tables, stored one Parquet table per name under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; projections and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))
