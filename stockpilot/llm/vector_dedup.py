"""Near-duplicate vectors by random-hyperplane signs, exact cosine and components.

Every vector gets one short sign signature for each of several tables; vectors
that share a table's signature are compared by exact cosine. A pair at cosine
``c`` shares a signature of ``b`` bits with probability ``(1 - acos(c)/pi)**b``.
Signatures grow by a bit whenever the vectors double, so that each is shared by about
as many, and the tables follow from them: enough to miss fewer than 1 in 2000 pairs at
the threshold, and hardly any above. At 0.93 ten times the vectors need half as many
tables again. Equal vectors are one candidate that carries its number of copies, and a
crowded signature is compared block by block in separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components, salted_join

BLOCK = 2048
_SHARING = 128  # vectors wanted for each signature
_MISSED = 1 / 2000


def hash_size(vectors: int, threshold: float) -> tuple[int, int]:
    """``(tables, bits)`` for so many vectors."""
    bits = min(max(4, round(math.log2(max(1, vectors) / _SHARING))), 30)
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(_MISSED) / math.log1p(-shared)) if shared < 1 else 1, bits


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _unit(raw: list[bytes]) -> np.ndarray:
    x = np.stack([np.frombuffer(v, dtype="<f8") for v in raw])
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _signed(tables: int, bits: int, seed: int):
    """Task function: add the signatures of each vector, as one array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(bits)
        for batch in batches:
            vectors = batch.column(3).to_pylist()
            raw = [np.asarray(v, dtype="<f8").tobytes() for v in vectors]
            signatures = np.zeros((len(raw), tables), dtype=np.int32)
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                if size not in planes:
                    planes[size] = np.random.default_rng(seed).standard_normal((size, tables * bits))
                rows = np.flatnonzero(sizes == size)
                signs = _unit([raw[i] for i in rows]) @ planes[size] > 0
                signatures[rows] = signs.reshape(len(rows), tables, bits) @ weights
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int32()), pa.array(raw, pa.binary()), pa.array(list(signatures), pa.list_(pa.int32()))],
                names=["label", "rep", "copies", "size", "vector", "signatures"],
            )

    return run


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` members over the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _linked(threshold: float):
    """Task function: links within one block of a signature.

    A pair is counted only in the first table whose signature it shares.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                table, lo, hi = (batch.column(i)[row].as_py() for i in range(3))
                members = batch.column(3)[row].values
                rep = members.field("rep").to_numpy(zero_copy_only=False)
                order = np.argsort(rep, kind="stable")
                rep = rep[order]
                copies = members.field("copies").to_numpy(zero_copy_only=False)[order]
                part = members.field("part").to_numpy(zero_copy_only=False)[order]
                raw = members.field("vector").to_pylist()
                x = _unit([raw[i] for i in order])
                a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
                if lo != hi:  # pairs inside one part belong to that part's own block
                    across = part[a] != part[b]
                    a, b = a[across], b[across]
                signatures = np.array(members.field("signatures").to_pylist(), dtype=np.int32)[order]
                for earlier in range(table):
                    new = signatures[a, earlier] != signatures[b, earlier]
                    a, b = a[new], b[new]
                if not len(a):
                    continue
                links = np.bincount(a, copies[b], len(rep)) + np.bincount(b, copies[a], len(rep))
                seen = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rep[seen]), pa.array(links[seen].astype(np.int64)), pa.array(rep[_local_roots(len(rep), a, b)][seen])],
                    names=["rep", "links", "root"],
                )

    return run


def vector_links(
    vectors: DataFrame, key: str, vector: str, label: str, threshold: float = 0.93, seed: int = 7
) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``vectors``.

    Two rows link when their labels are equal and the cosine of their vectors is
    at least ``threshold``. ``component_id`` is the smallest key reachable over
    links, and ``kept`` marks the rows that are their own component. Rows with a
    null label, and vectors that are null, empty, zero or hold null or
    non-finite components link with nothing. A repeated row counts as a further
    vector. Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("values"))
    usable = rows.where(F.col("label").isNotNull() & _usable("values"))
    distinct = usable.groupBy("label", "values").agg(F.min("id").alias("rep"), F.count("*").alias("copies")).checkpoint()
    tables, bits = hash_size(distinct.count(), threshold)
    kind = rows.schema["label"].dataType.simpleString()
    signed = distinct.select("label", "rep", "copies", "values").mapInArrow(
        _signed(tables, bits, seed), f"label {kind}, rep long, copies long, size int, vector binary, signatures array<int>"
    ).checkpoint()

    bucket = ["label", "size", "table", "signature"]
    entries = signed.select("*", F.posexplode("signatures").alias("table", "signature"))
    crowded = entries.groupBy(bucket).agg(F.count("*").alias("members")).where("members > 1")
    parts = crowded.select(*bucket, F.ceil(F.col("members") / BLOCK).cast("int").alias("parts"))
    dealt = salted_join(entries, parts, bucket, "inner").withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"))
    blocks = (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy(*bucket, F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"))
        .agg(F.collect_list(F.struct("rep", "copies", "part", "vector", "signatures")).alias("members"))
        .select("table", "lo", "hi", "members")
    )
    found = blocks.mapInArrow(_linked(threshold), "rep long, links long, root long").checkpoint()

    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "rep", "root")
    summary = (
        distinct.join(counts, "rep", "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            "label",
            "values",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    joined = salted_join(rows, summary, ["label", "values"])
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored embeddings within each label."""
    return vector_links(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
