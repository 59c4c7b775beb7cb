"""Token counts with a digest cache.

A text's count depends only on its content and on the tokenizer, so counts are
stored under a digest of each. A run joins its texts to the stored counts,
encodes every missing content once and appends it to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import read_table
from .components import salted_join

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def load_counter(path: str) -> Callable[[str], int]:
    """Count tokens as the library of a ``.json`` or ``.model`` tokenizer file does."""
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text, num_threads=1))
    raise ValueError(f"no tokenizer library reads {path!r}: a .json or .model file is needed")


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer: its file and the version of the library that reads it."""
    import sentencepiece
    import tokenizers

    library = tokenizers.__version__ if path.endswith(".json") else sentencepiece.__version__
    with open(path, "rb") as file:
        return hashlib.sha256(library.encode() + b"\0" + file.read()).hexdigest()


def _counted(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(path)
        for batch in batches:
            counts = [count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    return run


def _stored(spark: SparkSession, cache: str, version: str) -> DataFrame:
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, key: str, text: str, tokenizer: str, cache: str, limit: int = 4096) -> DataFrame:
    """``(key, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    Counts leave out begin, end and other added tokens. A null text counts as
    empty. Equal texts are encoded once, and not at all when ``cache`` (a Parquet
    folder, made if missing) already holds them. ``tokenizer`` is a file that
    every executor can open. Repeated rows are each returned; other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest"), content.alias("content"))
    misses = rows.select("digest", "content").dropDuplicates(["digest"]).join(_stored(spark, cache, version), "digest", "left_anti")
    counted = misses.mapInArrow(_counted(tokenizer), "digest binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    sizes = rows.select("key", "digest", F.octet_length("content").cast("long").alias("n_bytes"))
    return salted_join(sizes, _stored(spark, cache, version), "digest").select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a 4096-token context.

    ``tokenizer`` defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``;
    without a ``cache`` folder to keep, a run starts one of its own.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), "doc_id", "text", tokenizer, cache or run_dir(spark, "token-counts"))
