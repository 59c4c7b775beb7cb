"""Publishing the fact table to an external relational database over JDBC.

The caller supplies the URL and credentials. The table is replaced with
``truncate`` so that the database keeps the table definition and any views that
depend on it valid; rows go in batches of at most 500 per insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INSERT_BATCH_ROWS = 500


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                  batch_rows: int = INSERT_BATCH_ROWS, writers: int | None = None) -> None:
    """Replace the rows of ``table`` with ``df`` (created on first use).

    ``writers`` caps the number of parallel connections by coalescing partitions.
    """
    out = df.coalesce(writers) if writers else df
    (out.write.mode("overwrite").option("truncate", "true").option("batchsize", batch_rows)
     .jdbc(url, table, properties=properties))


def table_profile(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Rows, distinct SKUs and date range of the stored table, read back from the database."""
    stored = spark.read.jdbc(url, table, properties=properties)
    return stored.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("sku").alias("skus"),
                      F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def publish_fact_table(fact: DataFrame, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Replace ``table`` with the fact rows and return the stored table's profile."""
    replace_table(fact, url, table, properties)
    return table_profile(fact.sparkSession, url, table, properties)
