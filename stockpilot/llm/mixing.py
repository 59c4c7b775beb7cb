"""Mixing sources to target weights by hierarchical budgets.

Weights are set at each level of a tree such as domain, language, source. A
budget of tokens runs down the tree in proportion to them. Where a branch cannot
use its share, even by repeating its texts for the allowed number of epochs, the
rest goes to its siblings first, and further up only when they are full as well.
Each leaf then takes its texts in a seeded order until its budget is spent.

All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.tables import read_table
from .stored import stored

UNNAMED = "(none)"
_PLACE_BITS, _COARSE_BITS = 63, 12


def word_count(text: str) -> Column:
    """Tokens of a text for budgeting: its white-space characters and one more; none if empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    spaces = F.length(content) - F.length(F.translate(content, " \t\n\r", ""))
    return F.when(content == "", 0).otherwise(spaces + 1).cast("long")


def _weight(column: str, weights: Mapping[str, float]) -> Column:
    found = F.lit(1.0)
    for name, weight in weights.items():
        found = F.when(F.col(column) == name, F.lit(float(weight))).otherwise(found)
    return found


def _share_out(nodes: DataFrame, parents: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, up to their ``room``.

    In the order in which children fill up, each is offered its fair part of what
    those before it left; the first that does not fill up sets the rate for the rest.
    """
    siblings = Window.partitionBy(*parents)
    filling = siblings.orderBy("ratio", name)
    used = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    offered = nodes.withColumn("ratio", F.col("room") / F.col("weight")).withColumn("fair", (F.col("budget") - used) / onward)
    not_full = F.when(F.col("ratio") > F.col("fair"), F.struct("ratio", name, "fair"))
    rate = F.min(not_full).over(siblings)["fair"]
    return offered.withColumn("budget", F.least("room", F.coalesce(rate * F.col("weight"), F.col("room"))))


def leaf_budgets(supply: DataFrame, weights: Mapping[str, Mapping[str, float]], total: float, max_epochs: int) -> DataFrame:
    """``supply`` (one row a leaf: the levels in ``weights``, then ``tokens``) with each leaf's ``budget``."""
    levels = list(weights)
    leaves = supply.withColumn("room", F.col("tokens") * float(max_epochs)).withColumn("budget", F.lit(float(total)))
    for level in levels:
        leaves = leaves.where(_weight(level, weights[level]) > 0)
    for depth, level in enumerate(levels):
        path = levels[: depth + 1]
        nodes = leaves.groupBy(*path).agg(F.sum("room").alias("room"), F.first("budget").alias("budget"))
        shared = _share_out(nodes.withColumn("weight", _weight(level, weights[level])), path[:-1], level)
        leaves = leaves.drop("budget").join(shared.select(*path, "budget"), path)
    return leaves.drop("room")


def mix_sources(
    docs: DataFrame,
    key: str,
    text: str,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    total: float | None = None,
    max_epochs: int = 4,
    seed: int = 23,
) -> DataFrame:
    """``docs`` as drawn for training, with ``mix_<level>``, ``mix_tokens`` and ``mix_epoch`` put last.

    ``levels`` names the levels of the tree from the top and gives each one's value
    for a row; null is the branch ``(none)``. ``weights`` has target weights by level
    and value (1 if not listed; 0 leaves a branch out). ``total`` is the budget in
    tokens, by default as many as there are. A leaf with more budget than texts
    repeats them, each time as one more epoch; its last epoch takes the texts that
    come first in a seeded order and fit the rest of the budget.

    Null and empty texts hold no tokens and are left out. Rows that share a key are
    drawn together. An empty table gives an empty result.
    """
    tree = [f"mix_{name}" for name in levels]
    by_level = {f"mix_{name}": weights.get(name, {}) for name in levels}
    values = [F.coalesce(value.cast("string"), F.lit(UNNAMED)).alias(f"mix_{name}") for name, value in levels.items()]
    place = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    rows = docs.select("*", *values, word_count(text).alias("mix_tokens"), place.alias("mix_place")).where("mix_tokens > 0")
    rows = rows.withColumn("mix_part", F.shiftright("mix_place", _PLACE_BITS - _COARSE_BITS).cast("int"))

    # Token sums of 4096 slices of each leaf's order, so that no leaf is sorted whole.
    slices = stored(rows.groupBy(*tree, "mix_part").agg(F.sum("mix_tokens").alias("tokens")), "mix-slices")
    supply = slices.groupBy(*tree).agg(F.sum("tokens").alias("tokens"))
    total = total if total is not None else supply.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(supply, by_level, total, max_epochs).select(
        *tree, F.floor(F.col("budget") / F.col("tokens")).alias("full"), (F.col("budget") % F.col("tokens")).alias("rest")
    )
    upto = F.sum("tokens").over(Window.partitionBy(*tree).orderBy("mix_part"))
    cut = slices.withColumn("before", upto - F.col("tokens")).join(plan, tree).where("before <= rest and rest < before + tokens")
    cut = stored(cut.select(*tree, "full", F.col("mix_part").alias("cut_part"), (F.col("rest") - F.col("before")).alias("left")), "mix-cuts")

    in_cut = rows.select(*tree, "mix_part", "mix_place", "mix_tokens").join(cut, tree).where("mix_part = cut_part")
    running = F.sum("mix_tokens").over(Window.partitionBy(*tree).orderBy("mix_place"))  # equal places count together
    last = in_cut.withColumn("running", running).where("running <= left").groupBy(*tree).agg(F.max("mix_place").alias("last"))
    below_cut = F.shiftleft(F.col("cut_part").cast("long"), _PLACE_BITS - _COARSE_BITS) - 1
    limits = stored(cut.join(last, tree, "left").select(*tree, "full", F.coalesce("last", below_cut).alias("last")), "mix-limits")

    epochs = F.col("full") + (F.col("mix_place") <= F.col("last")).cast("long")
    drawn = rows.join(limits, tree).withColumn("mix_epochs", epochs).where("mix_epochs > 0")
    drawn = drawn.withColumn("mix_epoch", F.explode(F.sequence(F.lit(1), F.col("mix_epochs").cast("int"))))
    return drawn.select(*docs.columns, *tree, "mix_tokens", "mix_epoch")


# Target weights of the training mix. Long texts count as a domain of their own.
LONG_FROM = 4000
TARGET_WEIGHTS = {"domain": {"long": 1, "short": 1}, "lang": {"en": 4, "de": 2, "fr": 2, "es": 2, UNNAMED: 1}, "source": {}}


def mix_documents(docs: DataFrame) -> DataFrame:
    """Draw documents to the target weights of domains, languages and, equally, sources."""
    length = F.length(F.coalesce("text", F.lit("")))
    levels = {"domain": F.when(length >= LONG_FROM, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, "doc_id", "text", levels, TARGET_WEIGHTS)


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on, in which epochs, so that the target weights are met."""
    drawn = mix_documents(read_table(spark, folder, "documents"))
    return drawn.select(
        "doc_id", F.col("mix_domain").alias("domain"), F.col("mix_lang").alias("lang"), F.col("mix_source").alias("source"),
        F.col("mix_tokens").alias("n_tokens"), F.col("mix_epoch").alias("epoch"),
    )
