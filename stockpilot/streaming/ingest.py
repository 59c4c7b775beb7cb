"""Ingest feed workbooks as Structured Streaming queries.

The streams read landed workbook rows (one file per workbook, in the cells
layout of :mod:`stockpilot.sources.workbooks` plus ``received_at``) in arrival
order, one workbook per micro-batch, and map them to standard rows.

* :func:`start_dedup_stream` keeps the first delivered row of every
  (sku, region, date) as streaming state: a keep-first aggregation in update
  mode whose changed keys are written per micro-batch; rows without sku or date
  go to a quarantine file sink from a second query on the same source.
* :func:`start_fact_stream` merges each micro-batch into a :class:`FactStore`,
  keeping the fact table and its latest-period snapshot current.

Progress lives in each query's checkpoint. Sinks are keyed by the micro-batch id, are
the exactly-once file sink, or (the fact store) take a repeated delivery without
effect, so a stop and restart loses and doubles nothing.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FEEDS
from ..operators.standardise import DELIVERY_ORDER, KEY, dedup_first, placeable_rows, rows_set_aside, standardise
from ..schemas import STANDARD_COLUMNS
from ..sources import read_marker
from ..sources.workbooks import CELL_COLUMNS
from .fact_store import FactStore

LANDED_SCHEMA = ("feed string, source_file string, source_row bigint, received_at timestamp, "
                 + ", ".join(f"{c} string" for c in CELL_COLUMNS))


def standard_from_cells(cells: DataFrame) -> DataFrame:
    """Standard rows of landed workbook rows of any feed (batch or streaming)."""
    parts = []
    for spec in FEEDS:
        named = [F.col(f"cell_{i + 1}").alias(n) for i, n in enumerate(spec.workbook_columns)]
        rows = cells.where(F.col("feed") == spec.table).select("source_file", "source_row", "received_at", *named)
        parts.append(standardise(rows, spec))
    return reduce(DataFrame.unionByName, parts)


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed workbook files as a stream, oldest first, ``files_per_batch`` per micro-batch.

    A restored or copied workbook may carry any date, so no file is too old.
    """
    return (spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(landing_dir))


_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, not in executor memory.

    Every micro-batch commits each part of the state, however little it changed, so
    there are no more parts than tasks that run at once.
    """
    parts = min(int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism)
    before = {key: spark.conf.get(key, None) for key in (_PROVIDER, _PARTITIONS)}
    spark.conf.set(_PROVIDER, _ON_DISK)
    spark.conf.set(_PARTITIONS, parts)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_dedup_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1):
    """Start the keep-first ingest (``availableNow``); returns the two running queries."""
    std = standard_from_cells(landed_stream(spark, landing_dir, files_per_batch))
    rest = [c for c in STANDARD_COLUMNS if c not in KEY and c not in DELIVERY_ORDER]
    first = (placeable_rows(std).groupBy(*KEY)
             .agg(F.min(F.struct(*DELIVERY_ORDER, *rest)).alias("kept")))
    updates_path = posixpath.join(out_dir, "updates")

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*KEY, "kept.*").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(updates_path))

    with _state_on_disk(spark):  # the state holds one row for every key ever seen
        dedup_q = (first.writeStream.outputMode("update").foreachBatch(write_updates)
                   .option("checkpointLocation", posixpath.join(out_dir, "_checkpoint_dedup"))
                   .trigger(availableNow=True).start())
    aside_q = (rows_set_aside(std).writeStream.format("parquet").outputMode("append")
               .option("path", posixpath.join(out_dir, "set_aside"))
               .option("checkpointLocation", posixpath.join(out_dir, "_checkpoint_set_aside"))
               .trigger(availableNow=True).start())
    return dedup_q, aside_q


def deduplicated_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current keep-first rows: each key's smallest (received_at, source_row)
    over all written updates, which is the streaming state's value."""
    updates = spark.read.parquet(posixpath.join(out_dir, "updates"))
    return dedup_first(updates.select(*STANDARD_COLUMNS))


def ingest_dedup(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Run the keep-first ingest over every landed workbook; the deduplicated rows."""
    for q in start_dedup_stream(spark, landing_dir, out_dir):
        q.awaitTermination()
    return deduplicated_rows(spark, out_dir)


def start_fact_stream(spark: SparkSession, landing_dir: str, store: FactStore, checkpoint_dir: str,
                      files_per_batch: int = 1):
    """Start merging every landed workbook into ``store`` (``availableNow``).

    Batch numbers start anew with every checkpoint, so deliveries are named after the
    query's own identifier as well.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        query = read_marker(spark, posixpath.join(checkpoint_dir, "metadata"))["id"]
        store.merge(standard_from_cells(batch), f"{query}-{batch_id}")

    return (landed_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(merge_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start())


def ingest(spark: SparkSession, landing_dir: str, store: FactStore, checkpoint_dir: str,
           files_per_batch: int = 1) -> FactStore:
    """Run the fact stream until every landed workbook is merged."""
    start_fact_stream(spark, landing_dir, store, checkpoint_dir, files_per_batch).awaitTermination()
    return store
