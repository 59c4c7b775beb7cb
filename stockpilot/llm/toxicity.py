"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Non-negative positive-unlabelled learning: no text is taken to be clean. The
risk on clean text is the risk on unlabelled text less the toxic share of it,
which the class prior tells, and is kept from falling below zero. The classifier
is logistic over the presence of telling words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .words import hashed_texts

TOXIC_FROM = 0.5
# Standard deviations by which a word must be more common in toxic texts.
_LEAST_SURPRISE = 4.0


class ToxicityModel(NamedTuple):
    """Word hashes in ascending order, their weights, and the score of no words."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def held_out(key: str) -> Column:
    """A fifth of the rows, by their key: never used to learn a label."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets: list[bytes] = [b""] * batch.num_rows
        for row, words in hashed_texts(batch.column(1), plain=True):
            sets[row] = np.unique(words >> np.uint64(32)).astype("<u4").tobytes()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["positive", "words"])


def _telling_words(positive: list[np.ndarray], unlabelled: list[np.ndarray], n_words: int) -> np.ndarray:
    """The words whose share of toxic texts exceeds their share of all texts most surely."""
    words, in_positive = np.unique(np.concatenate(positive), return_counts=True)
    share = np.zeros(len(words))
    for text in unlabelled:
        at = np.minimum(np.searchsorted(words, text), len(words) - 1)
        share[at[words[at] == text]] += 1 / len(unlabelled)
    expected = share * len(positive)
    surprise = (in_positive - expected) / np.sqrt(expected * (1 - share) + 1)
    told = np.argsort(-surprise, kind="stable")[:n_words]
    return np.sort(words[told[surprise[told] >= _LEAST_SURPRISE]])


def _presence(texts: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), len(words)), dtype=np.float32)
    for i, text in enumerate(texts):
        out[i] = np.isin(words, text, assume_unique=True)
    return out


def fit_nonnegative_pu(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-3
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative PU risk with logistic loss (Adam)."""
    theta = np.zeros(positive.shape[1] + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)

    def outputs(x: np.ndarray) -> np.ndarray:
        return x @ theta[:-1].astype(np.float32) + theta[-1]

    def gradient(x: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(slope.astype(np.float32) @ x, slope.sum()) / len(x)

    for step in range(1, steps + 1):
        fp, fu = outputs(positive), outputs(unlabelled)
        toxic_p, toxic_u = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        clean_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        clean_slope = gradient(unlabelled, toxic_u) - prior * gradient(positive, toxic_p)
        slope = prior * gradient(positive, toxic_p - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        slope[:-1] += decay * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def decision_point(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The output from which to call a text toxic: where the same risk, counted in
    wrong decisions, is least. It lies halfway to the next lower unlabelled output."""
    positive, unlabelled = np.sort(positive), np.sort(unlabelled)
    missed = np.searchsorted(positive, positive) / len(positive)
    called = 1 - np.searchsorted(unlabelled, positive) / len(unlabelled)
    risk = prior * missed + np.maximum(0, called - prior * (1 - missed))
    cut = positive[len(risk) - 1 - int(risk[::-1].argmin())]
    below = int(np.searchsorted(unlabelled, cut))
    return float((cut + unlabelled[below - 1]) / 2) if below else float(cut)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    max_positive: int = 8_000,
    max_unlabelled: int = 16_000,
    n_words: int = 512,
    seed: int = 11,
) -> ToxicityModel:
    """Learn from the rows that are not held out.

    The classifier is fitted on at most ``max_positive`` confirmed toxic texts
    and ``max_unlabelled`` others, drawn by a hash of their key. The class prior
    is the toxic share of all labelled rows. Null labels are ignored; without a
    toxic text the model scores every text 0.
    """
    known = labels.where(~held_out(key) & F.col(toxic).isNotNull() & F.col(key).isNotNull())
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum((F.col(toxic) == 1).cast("long")), F.lit(0))).first()
    pool = docs.where(~held_out(key))
    n_pool = pool.count()
    if not n_toxic or not n_pool:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -np.inf)

    def drawn(rows: DataFrame, most: int, n: int) -> DataFrame:
        share = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / (1 << 30)
        return rows.where(share < most / n).limit(most) if n > most else rows.limit(most)

    confirmed = drawn(known.where(F.col(toxic) == 1), max_positive, n_toxic).select(key).distinct()
    positive = pool.join(F.broadcast(confirmed), key, "left_semi")
    rows = positive.select(F.lit(True).alias("positive"), text).unionByName(
        drawn(pool, max_unlabelled, n_pool).select(F.lit(False).alias("positive"), text)
    )
    sample = rows.mapInArrow(_word_sets, "positive boolean, words binary").toArrow()
    sets = [np.frombuffer(w.as_py(), dtype="<u4") for w in sample["words"]]
    is_positive = sample["positive"].to_pylist()
    toxic_sets = [s for s, p in zip(sets, is_positive, strict=True) if p]
    other_sets = [s for s, p in zip(sets, is_positive, strict=True) if not p]
    if not toxic_sets or not other_sets:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -np.inf)
    words = _telling_words(toxic_sets, other_sets, n_words)
    prior = min(0.95, max(0.001, n_toxic / n_known))
    toxic_words, other_words = _presence(toxic_sets, words), _presence(other_sets, words)
    weights, bias = fit_nonnegative_pu(toxic_words, other_words, prior)
    bias -= decision_point(toxic_words @ weights + bias, other_words @ weights + bias, prior)
    return ToxicityModel(words, weights, bias)


def _scores(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    out = np.full(len(column), model.bias)
    if len(model.words):
        for row, hashes in hashed_texts(column, plain=True):
            text = (hashes >> np.uint64(32)).astype(np.uint32)
            at = np.searchsorted(model.words, text)
            at[at == len(model.words)] = 0
            out[row] += model.weights[np.unique(at[model.words[at] == text])].sum()
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-out))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score`` (0 to 1, higher: more likely toxic) put last.

    Every whole text is scored; null and empty texts get the score of no words.
    A column already called ``score`` is replaced.
    """
    docs = docs.drop(score)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(model, batch.column(batch.schema.get_field_index(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, score])

    return docs.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
