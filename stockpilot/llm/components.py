"""Connected components of a graph given as an edge table.

Alternates two steps on edges ``(child, parent)`` with ``child > parent``: link
each child's parents to its smallest parent, then replace every parent by that
parent's own smallest parent. Neither step adds edges, and both end in stars
around the smallest member. A hub's edges are spread over salted keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(rows: DataFrame, per_key: DataFrame, keys: str | list[str], how: str = "left") -> DataFrame:
    """Join many rows a key with one row a key, each key's rows dealt over several tasks."""
    keys = [keys] if isinstance(keys, str) else keys
    salts = F.explode(F.array(*[F.lit(i) for i in range(SALTS)]))
    spread = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    return spread.join(per_key.withColumn("_salt", salts), [*keys, "_salt"], how).drop("_salt")


def _smallest_parent(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("top"))


def connected_components(edges: DataFrame, a: str, b: str, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` of every node on an edge between two nodes.

    ``component`` is the smallest node reachable. Nulls and loops are ignored,
    repeated edges count once, and no edges give an empty table. Each round is
    checkpointed to the cluster's shared folder.
    """
    edges = (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        top = _smallest_parent(edges)
        linked = salted_join(edges, top, "child", "inner")
        gathered = linked.select(
            F.when(F.col("parent") == F.col("top"), F.col("child")).otherwise(F.col("parent")).alias("child"),
            F.col("top").alias("parent"),
            (F.col("parent") != F.col("top")).alias("changed"),
        )
        gathered = gathered.groupBy("child", "parent").agg(F.max("changed").alias("changed")).checkpoint()
        above = _smallest_parent(gathered).select(F.col("child").alias("parent"), F.col("top").alias("above"))
        raised = salted_join(gathered, above, "parent")
        raised = (
            raised.select("child", F.coalesce("above", "parent").alias("parent"), (F.col("changed") | F.col("above").isNotNull()).alias("changed"))
            .groupBy("child", "parent")
            .agg(F.max("changed").alias("changed"))
            .checkpoint()
        )
        edges = raised.select("child", "parent")
        if raised.where("changed").isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(roots)
