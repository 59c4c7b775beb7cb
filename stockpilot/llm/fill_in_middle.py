"""Texts rearranged for training a model to fill in the middle.

A text is cut at two code points into prefix, middle and suffix, and the middle
is moved behind the rest. Texts are bytes in UTF-8, where only characters beyond
ASCII take more than one byte. So an index holds just those characters: where
they stand and how many excess bytes they and the ones before them take. A cut
between code points becomes a cut between bytes by adding the excess before it,
found with one ``searchsorted`` for all texts of a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(frozen=True)
class FillRates:
    """Shares in a hundred: texts rearranged, and those of them that start with the suffix."""

    rearranged: int = 90
    suffix_first: int = 20


class ExceptionIndex:
    """Code points of neighbouring texts, from their multibyte characters alone."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        lead = np.flatnonzero(data >= 0xC0)
        extra = 1 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])
        self.places = lead - self.excess[:-1]  # in code points from the first text on
        self.starts = offsets - self.excess[np.searchsorted(lead, offsets)]
        self.lengths = np.diff(self.starts)

    def byte_cuts(self, cuts: np.ndarray) -> np.ndarray:
        """Where a cut after so many code points of each text falls in the bytes."""
        places = self.starts[:-1] + cuts
        return places + self.excess[np.searchsorted(self.places, places)]


def _draws(keys: pa.Array, seed: int) -> np.ndarray:
    """Four 32-bit numbers a key, the same on every run."""
    digests = b"".join(hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16] for key in keys.to_pylist())
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def _rearranged(seed: int, rates: FillRates):
    marks = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            if len(offsets) < 2:
                continue
            data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
            index = ExceptionIndex(data, offsets)
            draws = _draws(batch.column(0), seed)
            cuts = np.sort(draws[:, :2] % (index.lengths[:, None] + 1), axis=1)
            first, second = index.byte_cuts(cuts[:, 0]), index.byte_cuts(cuts[:, 1])
            view, forms, outputs = data.tobytes(), [], []
            for i in range(len(batch)):
                start, end = int(offsets[i]), int(offsets[i + 1])
                text = view[start:end]
                if not text or draws[i, 2] % 100 >= rates.rearranged or any(mark in text for mark in marks):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                a, b = int(first[i]) - start, int(second[i]) - start
                prefix, suffix = marks[0] + text[:a], marks[1] + text[b:]
                forms.append("spm" if draws[i, 3] % 100 < rates.suffix_first else "psm")
                outputs.append(b"".join([*((suffix, prefix) if forms[-1] == "spm" else (prefix, suffix)), marks[2], text[a:b]]))
            plain = np.array([form == "plain" for form in forms])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(index.lengths),
                    pa.array(forms),
                    pa.array(cuts[:, 0], mask=plain),
                    pa.array(cuts[:, 1] - cuts[:, 0], mask=plain),
                    pa.array(outputs, pa.binary()).cast(pa.string()),
                ],
                names=["key", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return run


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, rates: FillRates = FillRates()) -> DataFrame:
    """``(key, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, the text as it was. Cuts and form follow from ``seed`` and the key alone,
    so repeated rows come out alike and a null key counts as the word None. A null text
    is an empty one; empty texts and those that already hold a mark stay plain. Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(_rearranged(seed, rates), f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return out.withColumnRenamed("key", key)


def restored_text(output: str, form: str) -> Column:
    """The text that :func:`fill_in_middle` rearranged, as a column expression."""

    def split(rest: Column, mark: str) -> tuple[Column, Column]:
        head = F.substring_index(rest, mark, 1)
        return head, F.substring(rest, F.length(head) + F.lit(len(mark) + 1), F.length(rest))

    body = F.substring(output, F.lit(len(PREFIX) + 1), F.length(output))
    prefix, rest = split(body, SUFFIX)
    suffix, middle = split(rest, MIDDLE)
    psm = F.concat(prefix, middle, suffix)
    suffix, rest = split(body, PREFIX)
    prefix, middle = split(rest, MIDDLE)
    spm = F.concat(prefix, middle, suffix)
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged, with digests of the result and of the text restored from it."""
    out = fill_in_middle(read_table(spark, folder, "documents"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )
