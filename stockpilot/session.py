"""Session helpers: folders that the whole cluster shares."""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    Job outputs that must survive a lost executor (checkpoints, stage tables,
    stream state) go under it. It must be set on the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return posixpath.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def output_root(spark: SparkSession, base_dir: str) -> str:
    """Where jobs over the tables in ``base_dir`` keep their current outputs.

    A fixed folder under the shared one for each input folder.
    """
    digest = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(shared_dir(spark), "outputs", digest)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and kept as Parquet in a fresh folder, for jobs that read it several times.

    Parquet takes a fraction of a checkpoint's disk, and each reader loads only its columns.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
