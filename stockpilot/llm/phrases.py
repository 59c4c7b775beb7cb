"""Phrases whose words keep company, mined from a weighted de Bruijn graph.

Nodes are runs of three words and edges runs of four, overlapping in a node. Every
word of the corpus adds one edge, the run of four words that starts with it, or the
shorter run up to the end of its piece. So the flow out of a node, plus the pieces
that end in it, is the count of its words, and the counts of two words and of single
ones follow in the same way: only the longest runs are ever counted from text.

Rare runs take no part. A first pass adds up all runs of one to four words in a table
of slots. A slot that stays below the least count proves its runs rare, and an edge
stops short of them as it does at the end of a piece. The table grows with the text up
to a bound. Beyond it more rare runs pass, which costs time but changes no count.

A node whose flow runs nearly all into one edge is part of a longer phrase and is
compacted into that edge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .packing import pack, runs, unpack
from .slots import RANGE_BITS, SlotFilter, slot_bits
from .stored import stored
from .words import mix, text_chunks, word_hashes

_PIECE_ENDS = b".,;:!?\n\v\f\r"
_WORD_ENDS = b" \t" + _PIECE_ENDS
_LONGEST = 4
_COUNTED_BYTES, _EDGE_BYTES = 1 << 20, 1 << 21  # text handled at once by each pass
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SALTS = 64


def _flags(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


class _Words:
    """The words of a chunk of texts, each language's own, and the runs that start with each."""

    def __init__(self, data: np.ndarray, begins: np.ndarray, langs: np.ndarray) -> None:
        self.data = data
        self.starts, self.ends, words = word_hashes(data, breaks=_flags(_WORD_ENDS))
        self.row = np.searchsorted(begins, self.starts, side="right") - 1
        self.hashes = mix(words ^ langs[self.row])
        piece = np.searchsorted(np.flatnonzero(_flags(_PIECE_ENDS)[data]), self.starts)
        followed = np.append(piece[1:] == piece[:-1], np.zeros(min(1, len(piece)), bool))
        self.runs = [(self.hashes, np.ones(len(piece), bool))]  # hashes of the runs from each word on, and which are whole
        for k in range(1, _LONGEST):
            run, whole = self.runs[-1]
            self.runs.append((mix(run * _STEP + np.roll(self.hashes, -k)), whole & np.roll(followed, 1 - k)))


def _chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list[str], np.ndarray, _Words]]:
    """``(language of each row, code of each row, words)`` of every chunk."""
    codes: dict[str, int] = {}
    for batch in batches:
        for row, last, data, begins in text_chunks(batch.column(1), most):
            langs = batch.column(0).slice(row, last - row).to_pylist()
            for lang in set(langs) - codes.keys():
                codes[lang] = int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8], "little")
            yield langs, np.array([codes[lang] for lang in langs], np.uint64), _Words(data, begins, np.array([codes[lang] for lang in langs], np.uint64))


def _slot_counts(bits: int, least: int):
    """Task function: how often runs fall into each slot, by range of slots."""
    shift = np.uint64(64 - bits)

    def counted(words: _Words) -> pa.RecordBatch:
        slots, counts = np.unique(np.concatenate([run[whole] >> shift for run, whole in words.runs]), return_counts=True)
        rows = [{"part": part, "slots": pack(slots[at], True), "counts": pack(np.minimum(counts[at], least))} for part, at in runs(slots >> np.uint64(RANGE_BITS))]
        return pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("slots", pa.binary()), ("counts", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words in _chunks(batches, _COUNTED_BYTES):
            if len(words.hashes):
                yield counted(words)

    return run


def _frequent_slots(least: int):
    """Group function over one range of slots: a bit for each that reaches the least count."""

    def run(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << RANGE_BITS, np.int64)
        for slots, counts in zip(table["slots"], table["counts"], strict=True):
            total[unpack(slots.as_py(), True) & np.uint64((1 << RANGE_BITS) - 1)] += unpack(counts.as_py()).view(np.int64)
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(total >= least).tobytes()], pa.binary())})

    return run


def _frequent_runs(texts: DataFrame, least: int) -> SlotFilter:
    """A filter that passes every run of words as frequent as that."""
    bits = slot_bits((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 8)
    counts = texts.mapInArrow(_slot_counts(bits, least), "part int, slots binary, counts binary")
    return SlotFilter(bits, counts.groupBy("part").applyInArrow(_frequent_slots(least), "part int, bits binary").toArrow())


RUN_SCHEMA = "w1 long, w2 long, w3 long, w4 long, n long, lang string, word string"


def _runs_of_words(frequent):
    """Task function: counted edges; the words on them by name; and each language's number of words."""
    def batch(words: np.ndarray, n: np.ndarray, langs: pa.Array, names: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array(w.view(np.int64)) for w in words), pa.array(n), langs, names], names=["w1", "w2", "w3", "w4", "n", "lang", "word"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = frequent.value.passes
        named = np.zeros(0, np.uint64)
        for langs, codes, words in _chunks(batches, _EDGE_BYTES):
            if not len(words.hashes):
                continue
            of_row = pa.array(langs)
            _, first, row_lang = np.unique(codes, return_index=True, return_inverse=True)
            totals = np.bincount(row_lang[words.row], minlength=len(first))
            nothing = np.zeros((_LONGEST, len(first)), np.uint64)
            yield batch(nothing, totals, of_row.take(pa.array(first)), pa.nulls(len(first), pa.string()))

            key, goes_on = words.hashes, np.ones(len(words.hashes), bool)
            edge = np.zeros((_LONGEST, len(words.hashes)), np.uint64)
            edge[0] = words.hashes
            for k, (hashes, whole) in enumerate(words.runs[1:], 1):
                goes_on = goes_on & whole & passes(hashes)
                edge[k], key = np.where(goes_on, np.roll(words.hashes, -k), 0), np.where(goes_on, hashes, key)
            longer = edge[1] > 0
            at = np.flatnonzero(longer | passes(words.hashes))
            _, first, n = np.unique(key[at], return_index=True, return_counts=True)
            yield batch(edge[:, at[first]], n, pa.nulls(len(n), pa.string()), pa.nulls(len(n), pa.string()))

            on_edge = np.flatnonzero(longer | np.append(False, longer[:-1]))
            found, at = np.unique(words.hashes[on_edge], return_index=True)
            new = ~np.isin(found, named, assume_unique=True)
            found, at = found[new], on_edge[at[new]]
            named = np.concatenate([named, found])
            names = [words.data[a:b].tobytes().lower().decode() for a, b in zip(words.starts[at], words.ends[at], strict=True)]
            own = np.zeros((_LONGEST, len(found)), np.uint64)
            own[0] = found
            yield batch(own, np.zeros(len(found), np.int64), of_row.take(pa.array(words.row[at])), pa.array(names, pa.string()))

    return run


def _counts_from_flow(edges: DataFrame, least: int) -> DataFrame:
    """``(words, n)`` of every run of up to four words that reaches the least count; each edge comes once."""
    columns = ["w1", "w2", "w3", "w4"]
    found, level = [], edges
    for k in range(_LONGEST, 0, -1):
        if k < _LONGEST:
            level = level.groupBy(*columns[:k]).agg(F.sum("n").alias("n"))
        found.append(level.where((F.col("n") >= least) & (F.col(columns[k - 1]) != 0)).select(F.array(*columns[:k]).alias("words"), "n"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _exact(column: str | F.Column) -> F.Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(20,0)")


def _scored(counts: DataFrame) -> DataFrame:
    """Every phrase with its weakest cut: ``(words, a, l, r, score)``."""
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("*", F.expr("slice(words, 1, k)").alias("left"), F.expr("slice(words, k + 1, size(words) - k)").alias("right"))
    cuts = cuts.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    cuts = cuts.withColumn("score", F.expr("(2000000BD * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    weakest = cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("words", "a", "cut.l", "cut.r", "cut.score")


def _compacted(phrases: DataFrame, counts: DataFrame, share: int) -> DataFrame:
    """Drop the phrases that go on as one longer phrase in ``share`` of a hundred cases.

    A still longer one needs no look: the phrase between the two is as frequent.
    """
    edges = counts.where(F.size("words") > 2)
    inner = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    flow = edges.select(inner.alias("words"), "n").groupBy("words").agg(F.max("n").alias("most"))
    kept = F.col("most").isNull() | (F.lit(100) * _exact("most") < F.lit(share) * _exact("a"))
    return phrases.join(flow, "words", "left").where(kept).drop("most")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000, share: int = 80) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of two to four words.

    ``a`` counts a phrase, at least ``least``; ``l`` and ``r`` count the two parts of
    its weakest cut, the one with the lowest score 2000000 * a / (l + r), rounded down;
    ``n`` counts all words of the language. A phrase that runs on as a longer one in
    ``share`` of a hundred cases is left out. Ties go to the more frequent phrase, then
    by its bytes. A-Z count as a-z. Phrases end at punctuation and line breaks.

    A null language is ``und`` and a null text empty. Repeated rows count each time.
    Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_runs(texts, least))
    found = texts.mapInArrow(_runs_of_words(frequent), RUN_SCHEMA)
    found = stored(found.groupBy("w1", "w2", "w3", "w4", "lang", "word").agg(F.sum("n").alias("n")), "phrase-edges")
    counts = stored(_counts_from_flow(found.where("lang is null"), least), "phrase-counts")
    names = found.where("word is not null").groupBy("w1").agg(F.min("word").alias("word"), F.min("lang").alias("lang"))
    totals = found.where("lang is not null and word is null").groupBy("lang").agg(F.sum("n").alias("n"))

    phrases = _compacted(_scored(counts), counts, share)
    spelt = phrases.select("*", F.posexplode("words").alias("at", "w1")).join(names, "w1").groupBy("words", "a", "l", "r", "score")
    spelt = spelt.agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
    spelt = spelt.select("lang", F.array_join("spelt.word", " ").alias("phrase"), "a", "l", "r", "score")
    order = F.col("score").desc(), F.col("a").desc(), F.col("phrase")
    salt = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))  # a language's best are among the best of its parts
    best = spelt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that stand out in each language's documents."""
    return collocations(read_table(spark, folder, "documents"))
