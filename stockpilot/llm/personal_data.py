"""Personal data in text: patterns, and terms that give a person away.

Addresses and numbers are found by their patterns. Other words can reveal them as
well: if one address stands in most of the documents that hold a word, whoever
reads the word learns the address; and if most of those documents hold an address,
each another one, the word tells that somebody's address is there. How much is told by
the corpus: the share ``P(entity | word)`` and the bits it adds to ``P(entity)``, where
the entity is one address or a kind of them. Words above both thresholds are reported beside the patterns wherever they stand, in documents
without the address too, and are removed or replaced by their kind with them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import salted_join
from .stored import stored
from .words import hashed_texts, text_bytes, word_hashes

KINDS = ("email", "ip", "card", "phone", "term")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_NO_LETTER = r"[0-9]|[^\x00-\x7F\p{L}\p{M}]"  # what separates words beside ASCII punctuation
_LEAST_LETTERS = 3
_SLOTS = 1 << 24


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with what may stand before it, as far as the previous address, and a domain after it."""
    used, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > used and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            used = domain.end()
            yield start, used
        at = text.find("@", max(at + 1, used))


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` in code points, by kind as in ``KINDS`` and by start."""
    found = [(0, start, end) for start, end in _emails(text)]
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((1, m.start(), m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((2, m.start(), m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGITS.findall(m[0])) <= 15:
                found.append((3, m.start(), m.end()))
    return found


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])


def _letters(column: pa.Array) -> pa.Array:
    """The texts in lower case with white space for what is no letter, each character in its place."""
    return pc.replace_substring_regex(pc.utf8_lower(column), _NO_LETTER, " ")


def _placed_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends, in code points, of the words of a text."""
    data, offsets = text_bytes(_letters(pa.array([text], pa.string())))
    data = data[int(offsets[0]) : int(offsets[1])]
    starts, ends, hashes = word_hashes(data, plain=True)
    places = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = places[ends] - places[starts] >= _LEAST_LETTERS
    return hashes[long], places[starts[long]], places[ends[long]]


def _words_beside(text: str, spans: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a text outside all spans, and those that stand only inside them."""
    rest, at = [], 0
    for start, end in sorted(s[1:] for s in spans):
        rest.append(text[at : max(at, start)])
        at = max(at, end)
    beside = np.unique(_placed_words(" ".join([*rest, text[at:]]))[0])
    return beside.view(np.int64), np.setdiff1d(_placed_words(text)[0], beside).view(np.int64)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pattern spans of each text; where there are any, also what they hold and the words beside them."""
    for batch in batches:
        spans, entities, marks, words, inside = [], [], [], [], []
        for value in batch.column(2):
            text = value.as_py() or ""
            own = pattern_spans(text)
            spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in own])
            entities.append(sorted({text[start:end] for _, start, end in own}))
            marks.append([f"{kind}{min(text[s[1] : s[2]] for s in own if s[0] == kind)}" for kind in sorted({s[0] for s in own})])
            beside, within = _words_beside(text, own) if own else ([], [])
            words.append(beside)
            inside.append(within)
        kinds = (pa.list_(_SPAN), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()))
        columns = [pa.array(c, k) for c, k in zip((spans, entities, marks, words, inside), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["key", "code", "spans", "entities", "marks", "words", "inside"])


def _slots(words: DataFrame) -> np.ndarray:
    """A filter of fixed size that passes all ``words`` and few others."""
    found = words.select(F.pmod("word", F.lit(_SLOTS)).cast("int").alias("slot")).distinct().toArrow()
    out = np.zeros(_SLOTS, dtype=bool)
    out[found["slot"].to_numpy()] = True
    return out


def _passing(words: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return slots[words & np.uint64(_SLOTS - 1)]


def _term_counts(slots):
    """Task function: in how many texts of this task each word that passes the filter stands."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in batches:
            for _, words in hashed_texts(_letters(batch.column(0)), plain=True):
                sets.append(np.unique(words[_passing(words, slots.value)]))
                size += len(sets[-1])
                if size > 1 << 22:
                    yield counted(sets)
                    sets, size = [], 0
        if sets:
            yield counted(sets)

    return run


def _term_places(slots):
    """Task function: where the words that pass the filter stand."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in hashed_texts(_letters(batch.column(2)), plain=True):
                if not _passing(words, slots.value).any():
                    continue
                hashes, starts, ends = _placed_words(batch.column(2)[row].as_py())
                hit = _passing(hashes, slots.value)
                same = pa.array(np.full(int(hit.sum()), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), batch.column(1).take(same), pa.array(hashes[hit].view(np.int64)), pa.array(starts[hit]), pa.array(ends[hit])],
                    names=["key", "code", "word", "start", "end"],
                )

    return run


def revealing_terms(found: DataFrame, texts: DataFrame, text: str, least_share: float = 0.5, least_bits: float = 4.0, least_texts: int = 3) -> DataFrame:
    """``word``: hashes of the words that disclose an entity.

    ``found`` lists the entities and the words of each text that holds any. A word and
    an entity have met where both stand in one text, however far apart. They must meet
    in ``least_texts`` different texts, so that copies of one text prove nothing; a kind
    of entity must be met with as many different entities. Their share is weighed against
    the word's occurrences in all ``texts``.
    """
    holding = found.where(F.size("entities") > 0).groupBy("code").agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("marks").alias("marks"), F.first("words").alias("words"))
    holding = stored(holding, "disclosing-texts")
    named = holding.select("code", "copies", F.explode("entities").alias("entity"))
    holders = named.groupBy("entity").agg(F.sum("copies").alias("holders"), F.count("*").alias("texts")).where(F.col("texts") >= least_texts).drop("texts")
    repeated = salted_join(named.drop("copies"), holders, "entity", "inner").groupBy("code").agg(F.collect_list(F.struct("entity", "holders")).alias("entities"))
    pairs = holding.drop("entities").join(repeated, "code").select("copies", "words", F.explode("entities").alias("e")).select("copies", "e.*", F.explode("words").alias("word"))
    met = pairs.groupBy("entity", "holders", "word").agg(F.count("*").alias("texts"), F.sum("copies").alias("together"))
    marked = holding.select("copies", "words", F.explode("marks").alias("mark")).select("copies", "words", F.substring("mark", 1, 1).alias("entity"), F.xxhash64("mark").alias("mark"))
    of_kind = marked.groupBy("entity").agg(F.sum("copies").alias("holders"))  # one row a kind
    met_kind = marked.select("copies", "entity", "mark", F.explode("words").alias("word")).groupBy("entity", "word", "mark").agg(F.sum("copies").alias("copies"))
    met_kind = met_kind.groupBy("entity", "word").agg(F.count("*").alias("texts"), F.sum("copies").alias("together")).join(of_kind, "entity")
    met = stored(met.unionByName(met_kind).where(F.col("texts") >= least_texts), "disclosure-candidates")
    slots = texts.sparkSession.sparkContext.broadcast(_slots(met))
    inside = found.select(F.explode("inside").alias("word"), F.lit(-1).cast("long").alias("n"))  # reading an address is not reading a word that reveals it
    everywhere = texts.select(text).mapInArrow(_term_counts(slots), "word long, n long").unionByName(inside).groupBy("word").agg(F.sum("n").alias("n"))
    share = F.col("together") / F.col("n")
    bits = F.log2(share / (F.col("holders") / F.lit(max(1, found.count()))))
    return salted_join(met, everywhere, "word", "inner").where((share >= least_share) & (bits >= least_bits)).select("word").distinct()


def find_personal_data(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, code, spans)`` for every row: where personal data stands.

    ``spans`` holds ``(kind, start, end)`` in order of kind, an index into ``KINDS``,
    then start; ``code`` is a hash of the text. A null text counts as empty. Repeated
    rows are each returned; other columns are ignored; an empty table gives an
    empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(content).alias("code"), content.alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    span = "struct<kind:int,start:long,end:long>"
    found = stored(rows.mapInArrow(_scanned, f"key {kind}, code long, spans array<{span}>, entities array<string>, marks array<string>, words array<long>, inside array<long>"), "personal-data")
    terms = stored(revealing_terms(found, rows, "text"), "revealing-terms")
    slots = docs.sparkSession.sparkContext.broadcast(_slots(terms))
    places = rows.mapInArrow(_term_places(slots), f"key {kind}, code long, word long, start long, end long")
    told = salted_join(places, terms, "word", "inner").select("key", "code", F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end").alias("span"))
    told = told.groupBy("key", "code").agg(F.collect_set("span").alias("terms"))
    both = found.select("key", "code", "spans").alias("f").join(told.alias("t"), F.col("f.key").eqNullSafe(F.col("t.key")) & (F.col("f.code") == F.col("t.code")), "left")

    def outside(term):
        return ~F.exists("spans", lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"]))

    terms_beside = F.filter(F.coalesce(F.array_sort("terms"), F.array().cast(f"array<{span}>")), outside)
    return both.select(F.col("f.key").alias(key), F.col("f.code").alias("code"), F.concat("spans", terms_beside).alias("spans"))


def sanitise(docs: DataFrame, found: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with each span of ``find_personal_data`` replaced by its kind, such as ``[email]``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            out = []
            for value, spans in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                for span in sorted(spans or [], key=lambda s: (-s["start"], -s["end"])):
                    stop = min(span["end"], stop) if out and out[-1] is value else span["end"]
                    value = f"{value[: span['start']]}[{KINDS[span['kind']]}]{value[stop:]}"
                out.append(value)
            columns = [*batch.columns[:-1]]
            columns[at] = pa.array(out, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    code = F.xxhash64(F.coalesce(F.col(f"d.{text}"), F.lit("")))
    spans = found.select(F.col(key).alias("_key"), F.col("code").alias("_code"), F.col("spans").alias("_spans")).dropDuplicates(["_key", "_code"])
    joined = docs.alias("d").join(spans, F.col(f"d.{key}").eqNullSafe(F.col("_key")) & (code == F.col("_code")), "left").select("d.*", "_spans")
    return joined.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern spans, all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"), "doc_id", "text")
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(len(KINDS))]
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    return found.select("doc_id", *counts[:4], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[4])
