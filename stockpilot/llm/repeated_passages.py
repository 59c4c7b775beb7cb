"""Passages that stand in earlier text too, found by their word windows.

Every run of ``size`` words gets a Rabin-Karp hash from one running sum. The hashes
are dealt out in blocks of bounded size, where equal ones meet and all but the first
occurrence are marked. A text's marked windows merge into the longest intervals,
and what they cover is removed.

Windows move packed, in the order of the text. What a task can tell by itself never
travels: repeats within one chunk of text, and exact copies of a text met before.
Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .packing import pack, runs, unpack
from .words import mix, text_chunks, word_hashes

_BASE = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 1 << 24
_WHOLE = (1 << 63) - 1  # a start that stands for all windows of a text

ENTRY_SCHEMA = "part int, docs binary, starts binary, grams binary"
REMOVED = "array<struct<start:long,end:long>>"


def prefix_sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of the Rabin-Karp polynomial over words, and the inverse powers that place it."""
    powers = np.full((2, len(words) + 1), [[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64)
    powers[:, 0] = 1
    powers = np.cumprod(powers, axis=1, dtype=np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[0, :-1], dtype=np.uint64, out=sums[1:])
    return sums, powers[1]


def _entry(part: int, docs: np.ndarray, starts: np.ndarray, grams: np.ndarray | None = None) -> dict:
    return {"part": part, "docs": pack(docs), "starts": pack(starts), "grams": b"" if grams is None else pack(grams)}


def _entries(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary()), ("grams", pa.binary())]))


def _dealt(size: int, parts: int):
    """Task function: each chunk's first windows by hash block, and repeats found at once by text block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest: dict[int, int] = {}
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for row, last, data, begins in text_chunks(batch.column(1)):
                placed, _, words = word_hashes(data, fold=False)
                order = np.argsort(keys[row:last], kind="stable")  # equal windows are then met in the order of their texts
                cuts = np.searchsorted(placed, begins)
                sums, inverse = prefix_sums(words)
                digests = (sums[cuts[1:]] - sums[cuts[:-1]]) * inverse[cuts[:-1]]
                at, docs, starts, copies = [], [], [], []
                for i in order:
                    key, begin, end = int(keys[row + i]), int(cuts[i]), int(cuts[i + 1])
                    if end - begin < size:
                        continue
                    digest = int(digests[i]) ^ (end - begin)
                    first = smallest.get(digest, key + 1)
                    if first <= key:
                        if first < key:
                            copies.append(key)
                        continue
                    smallest[digest] = key
                    at.append(np.arange(begin, end - size + 1))
                    docs.append(np.full(end - size + 1 - begin, key))
                    starts.append(np.arange(end - size + 1 - begin))
                out = []
                for part, rows in runs(np.array(copies, np.int64) % parts):
                    found = np.array(copies)[rows]
                    out.append(_entry(parts + part, found, np.full(len(found), _WHOLE)))
                if at:
                    at, docs, starts = np.concatenate(at), np.concatenate(docs), np.concatenate(starts)
                    grams = mix((sums[at + size] - sums[at]) * inverse[at])
                    new = np.zeros(len(grams), bool)
                    new[np.unique(grams, return_index=True)[1]] = True
                    for part, rows in runs(docs[~new] % parts):
                        out.append(_entry(parts + part, docs[~new][rows], starts[~new][rows]))
                    docs, starts, grams = docs[new], starts[new], grams[new]
                    block = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                    out.extend(_entry(part, docs[rows], starts[rows], grams[rows]) for part, rows in runs(block))
                if out:
                    yield _entries(out)

    return run


def _joined(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([unpack(cell.as_py()) for cell in table[column]])


def _repeats(parts: int):
    """Group function over one block of hashes: all occurrences but the first, by text block."""

    def run(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        if part >= parts:
            return table.set_column(0, "part", pa.array([part - parts] * len(table), pa.int32()))
        grams = _joined(table, "grams")
        order = np.argsort(grams)
        equal = np.append(False, grams[order[1:]] == grams[order[:-1]])
        shared = order[equal | np.append(equal[1:], False)]
        grams = grams[shared]
        docs, starts = _joined(table, "docs")[shared].view(np.int64), _joined(table, "starts")[shared].view(np.int64)
        order = np.lexsort((starts, docs, grams))
        grams, docs, starts = grams[order], docs[order], starts[order]
        heads = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, np.int64)
        first = np.repeat(heads, np.diff(np.append(heads, len(grams))))
        later = (docs != docs[first]) | (starts != starts[first])
        docs, starts = docs[later], starts[later]
        return pa.Table.from_batches([_entries([_entry(p, docs[rows], starts[rows]) for p, rows in runs(docs % parts)])])

    return run


def merged(starts: np.ndarray, size: int, words: int) -> list[tuple[int, int]]:
    """The longest intervals that windows at these starts cover."""
    if len(starts) and starts[-1] == _WHOLE:
        return [(0, words)]
    breaks = np.flatnonzero(np.diff(starts) > size)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, -1)] + size).tolist(), strict=True))


def _kept(size: int):
    """Group function over one block of texts: what is left of each."""

    def run(texts: pa.Table, marked: pa.Table) -> pa.Table:
        windows: dict[int, np.ndarray] = {}
        if len(marked):
            docs, starts = _joined(marked, "docs").view(np.int64), _joined(marked, "starts").view(np.int64)
            windows = {key: np.unique(starts[rows]) for key, rows in runs(docs)}
        out: dict[str, list] = {"key": [], "n_words": [], "removed": [], "kept": []}
        for key, text in zip(texts["key"].to_pylist(), texts["text"], strict=True):
            words = (text.as_py() or "").encode().split()
            out["key"].append(key)
            out["n_words"].append(len(words))
            spans = merged(windows[key], size, len(words)) if key in windows else []
            out["removed"].append([{"start": a, "end": b} for a, b in spans])
            for a, b in reversed(spans):
                del words[a:b]
            out["kept"].append(b" ".join(words).decode())
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table({k: pa.array(v, t) for (k, v), t in zip(out.items(), (pa.int64(), pa.int64(), pa.list_(span), pa.string()), strict=True)})

    return run


def _odd_blocks(docs: DataFrame, text: str) -> int:
    """Blocks for texts of this total size. Keys are dealt by remainder, so the number is prime."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    number = 2 + total // _BLOCK_BYTES
    while any(number % k == 0 for k in range(2, int(number**0.5) + 1)):
        number += 1
    return number


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """``(key, n_words, removed, kept)`` for every row of ``docs``.

    A word goes if it lies in a run of ``size`` words that also starts earlier: in a
    text with a smaller key, or further ahead in the same text. ``removed`` lists the
    intervals of word numbers, ends exclusive, and ``kept`` is the rest joined by
    spaces. Words are what white space separates, compared as they are.

    Null texts are empty. Rows with a null key keep their text and remove nothing from
    others. Rows that repeat a key must repeat its text and come out alike. Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    parts = _odd_blocks(rows, "text")
    entries = rows.where("key is not null").mapInArrow(_dealt(size, parts), ENTRY_SCHEMA)
    marked = entries.groupBy("part").applyInArrow(_repeats(parts), ENTRY_SCHEMA)
    texts = rows.withColumn("part", F.coalesce(F.pmod("key", F.lit(parts)), F.pmod(F.xxhash64("text"), F.lit(parts))).cast("int"))
    out = texts.groupBy("part").cogroup(marked.groupBy("part")).applyInArrow(_kept(size), f"key long, n_words long, removed {REMOVED}, kept string")
    return out.withColumnRenamed("key", key)


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 20 words or more, and a digest of the rest."""
    out = without_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return out.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
