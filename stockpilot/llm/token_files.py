"""Training text as compressed files of token ids.

Texts are encoded in ascending key order, each closed by an end id, and stored
as range-coded blocks. A file is a Parquet table with one row a block, so
Spark's writer commits whole files only and blocks can be read in parallel:
``shard`` (the task that wrote it) and ``block`` give the order, ``keys`` and
``lengths`` the texts in the block, ``payload`` the coded ids.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import run_dir
from ..sources.tables import read_table
from .id_codec import decode_ids, encode_ids

BLOCK_IDS = 1 << 19
END_ID = 2
_CACHED_WORDS = 200_000
# Separators for Python's str.split that are not white space to tokenizers.
_OTHER_SPLITS = re.compile("[\x1c-\x1f]")


# Letters, then perhaps a stop: the words that are not looked at any closer.
_PLAIN_WORD = re.compile(r"([^\W\d_]+)([.,;:!?]*)")
_LAST_SIMPLE_LETTER, _DOTTED_I = "\u024f", "\u0130"


def _byte_characters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte, by Latin-1 code."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _WordIds(dict):
    """Ids of each word met, as bytes. A full store keeps the words met again while the next one fills."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.pieces, self.characters = tokenizer, tokenizer.model.tokenize, _byte_characters()
        self.older: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if not plain or not plain[1].isalpha() or max(word) > _LAST_SIMPLE_LETTER or _DOTTED_I in word:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif plain[2]:
            return self[plain[1]] + self[plain[2]]
        elif (lower := word.lower()) != word:
            return self[lower]
        else:
            ids = [piece.id for piece in self.pieces(word.encode().decode("latin-1").translate(self.characters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        found = self.older.pop(word, None) or self._ids(word)
        if len(self) >= _CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found


_encoders: dict[tuple[str, bool], Callable[[str], bytes]] = {}


def text_encoder(path: str, word_by_word: bool) -> Callable[[str], bytes]:
    """A function from text to its ids as little-endian 32-bit integers.

    ``word_by_word`` is for lower-casing vocabularies that drop white space: their
    words are encoded independently, so each is encoded once and remembered.
    """
    if (path, word_by_word) not in _encoders:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def whole(text: str) -> bytes:
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

        words = _WordIds(tokenizer)

        def by_word(text: str) -> bytes:
            return whole(text) if _OTHER_SPLITS.search(text) else b"".join(map(words.__getitem__, text.split()))

        _encoders[path, word_by_word] = by_word if word_by_word else whole
    return _encoders[path, word_by_word]


BLOCK_SCHEMA = "shard int, block int, keys array<long>, lengths array<long>, payload binary"


def _coded(path: str, word_by_word: bool, end: int):
    """Task function: code texts in their order, whole texts to a block."""
    closing = np.array([end], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path, word_by_word)
        shard, block = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        parts: list[bytes] = []
        size = 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            lengths = [len(p) // 4 for p in parts]
            columns = [
                pa.array([shard], pa.int32()),
                pa.array([block], pa.int32()),
                pa.array([keys], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int64())),
                pa.array([encode_ids(ids)], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["shard", "block", "keys", "lengths", "payload"])

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                keys.append(key.as_py())
                parts.append(encode(text.as_py() or "") + closing)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield closed()
                    keys, parts, size, block = [], [], 0, block + 1
        if keys:
            yield closed()
        pa.default_memory_pool().release_unused()  # workers live on between tasks

    return run


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", word_by_word: bool = False, end: int = END_ID
) -> None:
    """Write the ids of every text of ``docs`` to ``path``, in ascending key order.

    A null text is written as an empty one, which is its end id alone. Rows that
    share a key stand together, ordered by text. An empty table gives an empty
    file. Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(_coded(tokenizer, word_by_word, end), BLOCK_SCHEMA).write.parquet(path)


def _decoded(summary: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block, keys, lengths, payload in zip(*batch.columns, strict=True):
                raw = memoryview(decode_ids(payload.as_py()).tobytes())
                sizes = lengths.values.to_numpy()
                stops = np.cumsum(sizes)
                texts = [raw[4 * (stop - size) : 4 * stop] for stop, size in zip(stops, sizes, strict=True)]
                n = len(sizes)
                if summary:
                    last = pa.array([zlib.crc32(t) for t in texts], pa.int64())
                else:
                    last = pa.array([np.frombuffer(t, dtype="<u4").astype(np.int32) for t in texts], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(shard, n), pa.repeat(block, n), keys.values, pa.array(stops - sizes), lengths.values, last],
                    names=["shard", "block", "key", "offset", "n_tokens", "ids_crc32" if summary else "ids"],
                )
        pa.default_memory_pool().release_unused()

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(shard, block, key, offset, n_tokens, ids)``: every text's ids, end id included."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    return blocks.mapInArrow(_decoded(False), "shard int, block int, key long, offset long, n_tokens long, ids array<int>")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """``(key, start, n_tokens, ids_crc32)`` of every text, from the decoded files.

    ``start`` counts the ids of all texts before it.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("shard", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("ids"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("ids").alias("ids"))  # one row a writing task
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before.orderBy("shard")), F.lit(0)).alias("shard_start"))
    in_shard = F.coalesce(F.sum("ids").over(before.partitionBy("shard").orderBy("block")), F.lit(0))
    starts = sizes.select("shard", "block", in_shard.alias("block_start")).join(shards, "shard")
    texts = blocks.mapInArrow(_decoded(True), "shard int, block int, key long, offset long, n_tokens long, ids_crc32 long")
    return texts.join(starts, ["shard", "block"]).select(
        "key", (F.col("shard_start") + F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Store all documents as token files, then list each document as read back.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``, and
    ``path`` to a new folder under the cluster's shared one.
    """
    return store_documents(spark, read_table(spark, folder, "documents"), tokenizer, path)


def store_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write ``docs`` with the word vocabulary and return their index."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = path or run_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer, word_by_word=True)
    return token_file_index(spark, path).withColumnRenamed("key", "doc_id")
