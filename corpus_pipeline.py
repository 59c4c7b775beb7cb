"""Documents to training data, stage by stage.

Each stage takes the documents that the stage before it kept, and its result is
stored before the next one starts, so a run can resume from any of them.

A null text counts as an empty one: it is neither toxic nor a copy nor contaminated,
and has no tokens to draw. Repeated rows are judged alike, but near duplicates keep one
row of each group. Further columns pass through whatever their names, and an empty table
gives an empty result.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm.components import salted_join
from stockpilot.llm.decontamination import without_passages
from stockpilot.llm.mixing import mix_documents
from stockpilot.llm.ngram_join import ngram_components
from stockpilot.llm.stored import stored
from stockpilot.llm.token_files import store_documents
from stockpilot.llm.toxicity import TOXIC_FROM, score_toxicity, train_toxicity
from stockpilot.session import run_dir
from stockpilot.sources.tables import read_table


COLUMNS = ("doc_id", "text", "lang", "source")


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that stages work on, and all others out of their way in one."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in COLUMNS]
    return docs.select(*[c for c in COLUMNS if c in docs.columns], (F.struct(*others) if others else F.lit(None)).alias("others"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs``."""
    return rows.select(*[F.col(c) if c in COLUMNS else F.col("others").getField(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that score as toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _unpacked(score_toxicity(_packed(docs), model).where(F.col("score") < TOXIC_FROM), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group (5-word shingles, similarity 0.8), that with the smallest ``doc_id``.

    Rows are told apart by a number of their own, so repeated and missing ``doc_id`` are compared as well.
    """
    rows = stored(_packed(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = ngram_components(rows, "_row", "text").select("_row", "component_id")
    members = stored(groups.join(rows.select("_row", "doc_id"), "_row"), "near-duplicate-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = members.groupBy("component_id").agg(F.min(order)["_row"].alias("first"), F.count("*").alias("size")).where("size > 1")
    dropped = stored(salted_join(members, first, "component_id", "inner").where("_row <> first").select("_row"), "near-duplicates")
    return _unpacked(rows.join(dropped, "_row", "left_anti"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents to the target weights; one that is drawn for several epochs is repeated."""
    return _unpacked(mix_documents(_packed(docs)), docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the texts as token files and return their index."""
    return store_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_targets),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the last one's result."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
