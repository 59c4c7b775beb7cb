"""Reading the planning tables from a folder of Parquet files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feeds(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The three raw regional feeds keyed by region."""
    from ..config import FEEDS

    return {spec.region: read_table(spark, base_dir, spec.table) for spec in FEEDS}
