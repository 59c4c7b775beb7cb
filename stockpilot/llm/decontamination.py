"""Benchmark passages in documents, by fingerprints and weighted shingles.

A document is read in windows as long as each benchmark item. Every window that
holds a shingle of the benchmark gets a SimHash fingerprint, the sign of its
shingles' weighted bits. An index over blocks of the items' fingerprints finds all
items within a radius of 20 of 64 bits: two fingerprints that close agree to within
two bits on at least one of eight blocks. Candidates are verified by the exact
weighted Jaccard similarity of their shingles, where a shingle that the item lacks
weighs as much as the item's own do on average. A window without a benchmark shingle
has similarity 0 with every item, so leaving it out loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .stored import stored
from .words import hashed_texts, ngrams

SHINGLE = 5
RADIUS = 20
_BLOCKS, _BLOCK_BITS = 8, 8
_ITEMS_AT_ONCE = 50_000
_WINDOWS_AT_ONCE = 1 << 14


def _bit_signs(grams: np.ndarray) -> np.ndarray:
    """One row of 64 values +1 or -1 for each hash."""
    return np.unpackbits(np.ascontiguousarray(grams).view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Word hashes of each text, without regard to case and ASCII punctuation."""
    return hashed_texts(pc.utf8_lower(column), plain=True)


class ItemIndex:
    """Benchmark items of one length in words, found by the blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int, np.ndarray]], weight) -> None:
        self.items, self.weight = items, weight
        sums = np.stack([_bit_signs(g).T @ weight(g) for _, g in items])
        self.prints = np.packbits(sums > 0, axis=1)
        values = np.arange(1 << _BLOCK_BITS, dtype=np.uint8)
        self.near = [np.flatnonzero(np.bitwise_count(values ^ v) <= RADIUS // _BLOCKS) for v in values]
        self.listed = [[np.flatnonzero(self.prints[:, b] == v) for v in values] for b in range(_BLOCKS)]
        self.close: dict[tuple[int, int], np.ndarray] = {}

    def _listed_near(self, block: int, value: int) -> np.ndarray:
        if (block, value) not in self.close:
            self.close[block, value] = np.concatenate([self.listed[block][v] for v in self.near[value]])
        return self.close[block, value]

    def candidates(self, window: np.ndarray) -> np.ndarray:
        """The items whose fingerprint lies within the radius of ``window``."""
        found = np.unique(np.concatenate([self._listed_near(b, int(window[b])) for b in range(_BLOCKS)]))
        return found[np.bitwise_count(self.prints[found] ^ window).sum(axis=1) <= RADIUS]


class Benchmark:
    """All items, indexed by their length, with the weights of their shingles.

    A shingle weighs less the more different texts share it: ``grams`` lists all
    shingles of the items, ascending, and ``counts`` the texts that hold each.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], grams: np.ndarray, counts: np.ndarray) -> None:
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, words in items:
            if len(words):
                by_length.setdefault(len(words), []).append((item, np.unique(ngrams(words, SHINGLE))))
        self.grams = grams
        self.weights = (1 / counts).astype(np.float32)
        self.indexes = {length: ItemIndex(group, self.weight) for length, group in by_length.items()}
        pairs = sorted({(int(g), length) for length, group in by_length.items() for _, own in group for g in own})
        self.pair_grams = np.array([g for g, _ in pairs], dtype=np.uint64)
        self.pair_lengths = np.array([n for _, n in pairs], dtype=np.int64)

    def known(self, grams: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return self.grams[at] == grams

    def weight(self, grams: np.ndarray) -> np.ndarray:
        """Weights of shingles, 0 for those that no item holds."""
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[at] == grams, self.weights[at], np.float32(0))

    def _similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        both = np.intersect1d(window, item, assume_unique=True)
        own = float(self.weight(item).sum(dtype=np.float64))
        foreign = (len(window) - len(both)) * own / len(item)
        return float(self.weight(both).sum(dtype=np.float64)) / (own + foreign)

    def matches(self, words: np.ndarray, threshold: float) -> list[tuple[int, int, int, float]]:
        """``(item, first word, end word, similarity)``: the best window of each passage."""
        found: list[tuple[float, int, int, int]] = []
        if not len(self.grams):
            return []
        sizes = [SHINGLE] if len(words) >= SHINGLE else []
        sizes += [n for n in self.indexes if n < SHINGLE and n <= len(words)]
        for size in sizes or [len(words)]:
            grams = ngrams(words, size)
            hits = np.flatnonzero(self.known(grams)) if len(grams) else np.zeros(0, np.int64)
            if not len(hits):
                continue
            left, right = (np.searchsorted(self.pair_grams, grams[hits], side=s) for s in ("left", "right"))
            hit = np.repeat(hits, right - left)
            lengths = self.pair_lengths[np.concatenate([np.arange(a, b) for a, b in zip(left, right, strict=True)])]
            for length in np.unique(lengths):
                if min(length, SHINGLE) == size or len(words) < SHINGLE:
                    found += self._in_windows(grams, hit[lengths == length], int(length), size, threshold)
        found.sort(key=lambda m: (-m[0], m[1], m[2]))
        best: list[tuple[int, int, int, float]] = []
        for similarity, item, start, stop in found:  # of overlapping windows of an item the closest stays
            if not any(i == item and start < e and s < stop for i, s, e, _ in best):
                best.append((item, start, stop, similarity))
        return sorted(best)

    def _in_windows(self, grams: np.ndarray, hits: np.ndarray, length: int, size: int, threshold: float) -> Iterator[tuple[float, int, int, int]]:
        across = max(1, length - size + 1)  # shingles in a window
        last = max(0, len(grams) - across)
        marks = np.zeros(last + 2, dtype=np.int64)
        np.add.at(marks, np.clip(hits - across + 1, 0, last), 1)
        np.add.at(marks, np.minimum(hits, last) + 1, -1)
        starts = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
        index = self.indexes[length]
        breaks = np.flatnonzero(np.diff(starts) > across) + 1
        for run in np.split(starts, breaks):
            for at in range(0, len(run), _WINDOWS_AT_ONCE):
                begin = run[at : at + _WINDOWS_AT_ONCE]
                part = grams[begin[0] : begin[-1] + across]
                signs, weights = _bit_signs(part), self.weight(part)
                unknown = weights == 0
                ends = np.minimum(begin - begin[0] + across, len(part))

                def summed(values: np.ndarray, first=begin - begin[0], ends=ends) -> np.ndarray:
                    sums = np.zeros((len(values) + 1, values.shape[1]), dtype=np.float64)
                    np.cumsum(values, axis=0, out=sums[1:])
                    return sums[ends] - sums[first]

                usual = summed(weights[:, None]) / np.maximum(1, summed(~unknown[:, None]))  # what a known shingle of the window weighs
                prints = np.packbits(summed(signs * weights[:, None]) + usual * summed(signs * unknown[:, None]) > 1e-6, axis=1)
                for start, window in zip(begin, prints, strict=True):
                    for i in index.candidates(window):
                        item, own = index.items[i]
                        similarity = self._similarity(np.unique(grams[start : start + across]), own)
                        if similarity >= threshold:
                            yield similarity, item, int(start), int(start) + min(length, len(grams) + size - 1)


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each text's words, and its distinct shingles."""
    for batch in batches:
        found = [(ngrams(words, len(words)).view(np.int64)[0], np.unique(ngrams(words, SHINGLE)).view(np.int64)) for _, words in _words(batch.column(0)) if len(words)]
        codes, grams = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(grams, pa.list_(pa.int64()))], names=["code", "grams"])


def _benchmarks(items: DataFrame, key: str, text: str) -> Iterator[Benchmark]:
    """The items in groups of bounded size; one group unless the benchmark is huge.

    Shingles are counted over the items of all groups, each different text once.
    """
    rows = items.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("long").alias("item"), F.col(text).alias("text"))
    groups = max(1, -(-rows.count() // _ITEMS_AT_ONCE))
    shingles = "code long, grams array<long>"
    different = rows.select("text").mapInArrow(_item_shingles, shingles).groupBy("code").agg(F.first("grams").alias("grams"))
    counts = stored(different.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("n")), "benchmark-shingles")
    for group in range(groups):
        members = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group)
        part = members.toArrow().combine_chunks()
        held = members.select("text").mapInArrow(_item_shingles, shingles).select(F.explode("grams").alias("gram")).distinct()
        known = (counts.join(held, "gram", "left_semi") if groups > 1 else counts).toArrow()
        grams = known["gram"].to_numpy().view(np.uint64)
        order = np.argsort(grams)
        texts = part["text"].combine_chunks() if len(part) else pa.array([], pa.string())
        yield Benchmark([(part["item"][row].as_py(), words) for row, words in _words(texts)], grams[order], known["n"].to_numpy()[order])


def find_passages(docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str = "item_id", item_text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``(key, item_id, first_word, end_word, similarity)`` of every benchmark passage.

    Texts are compared without regard to case and ASCII punctuation; words are
    counted from 0. Null and empty texts and items match nothing. Repeated rows
    each give their matches; other columns are ignored; empty tables give none.
    """
    kind = docs.schema[key].dataType.simpleString()
    found = None
    for benchmark in _benchmarks(items, item_key, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(benchmark)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, matches = [], []
                for row, words in _words(batch.column(1)):
                    own = shared.value.matches(words, threshold)
                    rows += [row] * len(own)
                    matches += own
                columns = list(zip(*matches, strict=True)) or [[]] * 4
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    names=[key, "item_id", "first_word", "end_word", "similarity"],
                )

        part = docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, item_id long, first_word long, end_word long, similarity double")
        found = part if found is None else found.unionByName(part)
    return found


def without_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage, all columns kept."""
    for benchmark in _benchmarks(items, item_key, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(benchmark)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for row, words in _words(batch.column(batch.schema.get_field_index(text))):
                    clean[row] = not shared.value.matches(words, threshold)
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), "doc_id", "text")
