"""Documents linked by the Jaccard similarity of their word n-grams.

The links are the large entries of the product of the document by n-gram
incidence matrix with its transpose. The matrix is dealt out in column blocks,
where the n-grams that several documents share are found; then in row blocks,
where each document keeps its shared n-grams, rarest first. Bounds that follow from
the sizes of two sets discard nearly all work before any overlap is counted:

* a document with too few shared n-grams can link with none and drops out;
* two documents that link have one of their first, rarest n-grams in common, and
  enough n-grams after it.

What is left is multiplied in blocks: one document's column against up to
``_BLOCK_ROWS`` rows at a time, which adds up their overlap counts and drops the pairs
below the bound of their two sizes. Since a link inside a group that is already
connected changes nothing, each document is first multiplied with one leading
candidate, and only candidates across groups follow. Every pair that links ends in
one component; no other pair is joined.

N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components, salted_join
from .packing import pack, runs, unpack
from .stored import stored
from .words import hashed_texts, mix, ngram_set

_BUFFER = 1 << 19
_BLOCKS_AT_ONCE = 32
_BLOCK_ENTRIES = 1 << 20
_BLOCK_ROWS = 256
# N-grams that make up more than this share of all go round the column blocks.
_HEAVY_SHARE = 1e-5
_HEAVY_LEAST = 1000


def _digest(grams: np.ndarray) -> int:
    return int(mix(np.array([grams.sum(dtype=np.uint64) ^ np.uint64(len(grams))]))[0].view(np.int64))


class _Incidence:
    """The sets of a task's documents, exact copies met before left out."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.smallest: dict[int, int] = {}
        self.clear()

    def clear(self) -> None:
        self.docs: list[int] = []
        self.sets: list[np.ndarray] = []
        self.total = 0

    def add(self, doc: int, grams: np.ndarray) -> int:
        digest = _digest(grams)
        if len(grams) and self.smallest.get(digest, doc + 1) > doc:
            self.smallest[digest] = doc
            self.docs.append(doc)
            self.sets.append(grams)
            self.total += len(grams)
        return digest

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """All (n-gram, document) entries in the order of their n-grams."""
        grams = np.concatenate(self.sets)
        order = np.argsort(grams)
        docs = np.repeat(np.array(self.docs, dtype=np.int64), [len(s) for s in self.sets])
        return grams[order], docs[order]


def _profiled(size: int):
    """Task function: each document's set size and digest, and the n-grams common in this task."""

    def frequent(found: _Incidence) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(found.sets), return_counts=True)
        keep = counts >= max(2, found.total * _HEAVY_SHARE / 2)
        n = int(keep.sum())
        return pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.array(counts[keep].astype(np.int64)), pa.array(grams[keep].view(np.int64))], names=["doc", "n", "code"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Incidence(size)
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            sizes, digests = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
            for row, words in hashed_texts(batch.column(1)):
                grams = ngram_set(words, size)
                sizes[row], digests[row] = len(grams), found.add(int(docs[row]), grams)
                if found.total >= _BUFFER:
                    yield frequent(found)
                    found.clear()
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(sizes), pa.array(digests)], names=["doc", "n", "code"])
        if found.docs:
            yield frequent(found)

    return run


BLOCK_SCHEMA = "part int, docs binary, grams binary, counts binary"


def _block(part: int, docs: np.ndarray, grams: np.ndarray, counts: np.ndarray, ascending: bool) -> dict:
    return {"part": part, "docs": pack(docs), "grams": pack(grams, ascending), "counts": pack(counts)}


def _batch(blocks: list[dict]) -> pa.RecordBatch:
    schema = pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("grams", pa.binary()), ("counts", pa.binary())])
    return pa.RecordBatch.from_pylist(blocks, schema)


def _batches(blocks: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(blocks, _BLOCKS_AT_ONCE)):
        yield _batch(some)


def _by_row_block(docs: np.ndarray, grams: np.ndarray, counts: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for part, rows in runs(docs % parts):
        yield part, docs[rows], grams[rows], counts[rows]


def _dealt(size: int, parts: int, heavy: np.ndarray, heavy_counts: np.ndarray):
    """Task function: entries by column block; those of heavy n-grams by row block at once."""

    def blocks(found: _Incidence) -> Iterator[dict]:
        grams, docs = found.entries()
        if len(heavy):
            at = np.minimum(np.searchsorted(heavy, grams), len(heavy) - 1)
            known = heavy[at] == grams
            for p, d, g, c in _by_row_block(docs[known], grams[known], heavy_counts[at[known]], parts):
                yield _block(parts + p, d, g, c, False)
            grams, docs = grams[~known], docs[~known]
        column = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        cuts = np.searchsorted(column, np.arange(parts + 1, dtype=np.uint64))
        for p in np.flatnonzero(np.diff(cuts)):
            yield _block(int(p), docs[cuts[p] : cuts[p + 1]], grams[cuts[p] : cuts[p + 1]], np.zeros(0), True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Incidence(size)
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for row, words in hashed_texts(batch.column(1)):
                found.add(int(docs[row]), ngram_set(words, size))
                if found.total >= _BUFFER:
                    yield from _batches(blocks(found))
                    found.clear()
        if found.docs:
            yield from _batches(blocks(found))

    return run


def _shared(parts: int):
    """Group function over one column block: entries of n-grams in two documents or more."""

    def run(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        if part >= parts:
            return table.set_column(0, "part", pa.array([part - parts] * len(table), pa.int32()))
        docs = np.concatenate([unpack(d.as_py()) for d in table["docs"]])
        grams = np.concatenate([unpack(g.as_py(), True) for g in table["grams"]])
        order = np.argsort(grams)
        grams, docs = grams[order], docs[order].view(np.int64)
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        counts = np.diff(np.append(starts, len(grams)))
        counts = np.repeat(counts, counts)
        keep = counts > 1
        rows = [_block(p, d, g, c, False) for p, d, g, c in _by_row_block(docs[keep], grams[keep], counts[keep], parts)]
        return pa.Table.from_batches([_batch(rows)])

    return run


ROW_SCHEMA = "doc long, n long, rare long, grams binary, first array<long>"


def _rows(percent: int):
    """Group function over one row block: the documents that can link, their shared n-grams rarest first."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out: dict[str, list] = {"doc": [], "n": [], "rare": [], "grams": [], "first": []}
        if len(left) and len(right):
            docs, grams, counts = (np.concatenate([unpack(v.as_py()) for v in left[c]]) for c in ("docs", "grams", "counts"))
            order = np.lexsort((grams, counts, docs))
            docs, grams = docs[order].view(np.int64), grams[order]
            new = np.append(True, (docs[1:] != docs[:-1]) | (grams[1:] != grams[:-1]))
            docs, grams = docs[new], grams[new]
            found, at, shared = np.unique(docs, return_index=True, return_counts=True)
            wanted, sizes = right["doc"].to_numpy(), right["n"].to_numpy()
            where = np.minimum(np.searchsorted(found, wanted), len(found) - 1)
            can_link = (found[where] == wanted) & (100 * shared[where] >= percent * sizes)
            for i, n in zip(where[can_link], sizes[can_link], strict=True):
                own = grams[at[i] : at[i] + shared[i]]
                rare = int(n) - len(own)
                reach = int(n) - -(-percent * int(n) // 100) + 1  # a link's rarest common n-gram is among these
                out["doc"].append(int(found[i]))
                out["n"].append(int(n))
                out["rare"].append(rare)
                out["grams"].append(np.sort(own).tobytes())
                out["first"].append(own[: reach - rare].view(np.int64))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
        return pa.table([pa.array(v, t) for v, t in zip(out.values(), kinds, strict=True)], names=list(out))

    return run


def _multiplied(percent: int):
    """Task function: the pairs of each block whose overlap reaches the bound of their sizes.

    A block's column comes first, as a row without ``a``; then its rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column, size = np.zeros(0, np.uint64), 0
        for batch in batches:
            names, sizes, grams = batch.column("a"), batch.column("n").to_numpy(), batch.column("grams")
            heads = np.flatnonzero(names.is_null().to_numpy(zero_copy_only=False))
            linked = np.zeros(len(batch), bool)
            for start, stop in zip(np.append(-1, heads), np.append(heads, len(batch)), strict=True):
                if start >= 0:
                    column, size = np.frombuffer(grams[int(start)].as_py(), np.uint64), sizes[start]
                if stop - start < 2:
                    continue
                rows = [np.frombuffer(grams[i].as_py(), np.uint64) for i in range(start + 1, stop)]
                entries = np.concatenate(rows)
                met = column[np.minimum(np.searchsorted(column, entries), len(column) - 1)] == entries
                overlap = np.add.reduceat(met, np.cumsum([0, *map(len, rows[:-1])]), dtype=np.int64)
                linked[start + 1 : stop] = 100 * overlap >= percent * (sizes[start + 1 : stop] + size - overlap)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return run


def _links(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs that link, from blocks of one column ``b`` and some of its rows ``a``."""
    sizes = pairs.groupBy("b").agg(F.ceil(F.count("*") / F.lit(_BLOCK_ROWS)).alias("blocks"))
    dealt = salted_join(pairs.select("a", "b"), sizes, "b", "inner")
    dealt = stored(dealt.select("a", "b", F.pmod(F.xxhash64("a"), "blocks").alias("block")), "ngram-pairs")
    columns = dealt.select(F.lit(None).cast("long").alias("a"), "b", "block").distinct()
    entries = columns.join(rows.withColumnRenamed("doc", "b"), "b").unionByName(dealt.join(rows.withColumnRenamed("doc", "a"), "a"), allowMissingColumns=True)
    blocks = entries.select("a", "b", "block", "n", "grams").repartition("b", "block").sortWithinPartitions("b", "block", F.col("a").asc_nulls_first())
    return stored(blocks.mapInArrow(_multiplied(percent), "a long, b long"), "ngram-links")


def _reachable(percent: int, a: str, b: str):
    """Whether two documents that first meet at these places can still overlap enough."""
    least = F.ceil(F.lit(percent) * (F.col(f"{a}n") + F.col(f"{b}n")) / F.lit(100 + percent))
    return F.least(F.col(f"{a}n") - F.col(f"{a}at"), F.col(f"{b}n") - F.col(f"{b}at")) >= least


def ngram_components(docs: DataFrame, key: str, text: str, size: int = 5, percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row of ``docs``.

    Texts are sets of runs of ``size`` words (A-Z lower-cased, split at white
    space); a shorter text is one run of all its words. Two link when their Jaccard
    similarity is at least ``percent`` in a hundred, and ``component_id`` is the
    smallest key reachable over links. Null and empty texts link with nothing.
    A null key is returned without a component. Rows that repeat a key must repeat
    its text. Other columns are ignored; an empty table gives an empty result.
    """
    named = docs.select(F.col(key).cast("long").alias("doc"), text).where("doc is not null")
    profile = stored(named.mapInArrow(_profiled(size), "doc long, n long, code long"), "ngram-profile")
    sizes = profile.where("doc is not null")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    heavy = (
        profile.where("doc is null").groupBy("code").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= max(_HEAVY_LEAST, total * _HEAVY_SHARE / 2)).toArrow()
    )  # at most 2 / _HEAVY_SHARE n-grams
    codes, counts = heavy["code"].to_numpy().view(np.uint64), heavy["n"].to_numpy()
    order = np.argsort(codes)
    parts = 1 + 2 * (total // (2 * _BLOCK_ENTRIES) + 1)  # odd, so that even keys fill all blocks

    copies = sizes.where("n > 0").groupBy("code", "n").agg(F.min("doc").alias("rep"))
    entries = named.mapInArrow(_dealt(size, parts, codes[order], counts[order]), BLOCK_SCHEMA)
    shared = entries.groupBy("part").applyInArrow(_shared(parts), BLOCK_SCHEMA)
    wanted = copies.select(F.pmod("rep", F.lit(parts)).cast("int").alias("part"), F.col("rep").alias("doc"), "n")
    rows = stored(shared.groupBy("part").cogroup(wanted.groupBy("part")).applyInArrow(_rows(percent), ROW_SCHEMA), "ngram-rows")

    places = rows.select("doc", "n", "rare", F.posexplode("first").alias("at", "gram")).select("gram", "doc", "n", (F.col("at") + F.col("rare")).alias("at"))
    leaders = places.groupBy("gram").agg(F.min(F.struct("at", "doc", "n")).alias("b"), F.count("*").alias("members")).where("members > 1")
    leaders = stored(leaders.select("gram", "b"), "ngram-leaders")
    led = salted_join(places, leaders, "gram", "inner").where((F.col("doc") != F.col("b.doc")) & _reachable(percent, "", "b."))
    first = led.groupBy(F.col("doc").alias("a")).agg(F.min(F.struct("b.at", "b.doc"))["doc"].alias("b"))
    links = _links(first, rows, percent)

    groups = stored(connected_components(links, "a", "b"), "ngram-groups").withColumnRenamed("node", "doc")
    grouped = places.join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    grouped = stored(grouped, "ngram-places")
    main = leaders.select("gram", F.col("b.doc").alias("doc")).join(groups, "doc", "left").select("gram", F.coalesce("component", "doc").alias("main"))
    outside = salted_join(grouped, main, "gram", "inner").where("component <> main").drop("main")
    across = outside.alias("a").join(grouped.alias("b"), "gram").where((F.col("a.component") != F.col("b.component")) & _reachable(percent, "a.", "b."))
    rest = across.select(F.least("a.doc", "b.doc").alias("a"), F.greatest("a.doc", "b.doc").alias("b")).distinct()
    more = _links(rest, rows, percent)

    same = sizes.where("n > 0").join(stored(copies, "ngram-copies"), ["code", "n"]).where("doc <> rep").select(F.col("doc").alias("a"), F.col("rep").alias("b"))
    components = connected_components(links.unionByName(more).unionByName(same), "a", "b").withColumnRenamed("node", "doc")
    result = sizes.join(components, "doc", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )
    unnamed = docs.where(F.col(key).isNull()).select(
        F.lit(None).cast("long").alias(key), F.lit(0).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id")
    )
    return result.unionByName(unnamed)


def document_ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85 in 100."""
    return ngram_components(read_table(spark, folder, "documents"), "doc_id", "text", size=4, percent=85)
