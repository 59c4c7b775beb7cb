"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a new shared folder and read it back.

    Cuts lineage as a checkpoint does, and lets Spark plan with the real size.
    """
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
