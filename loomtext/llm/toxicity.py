"""Toxicity scores from non-negative positive-unlabelled learning.

Only confirmed toxic texts carry information; all other texts are unlabelled and hold some toxic ones too. The risk of a
classifier on clean text is estimated from the unlabelled texts less the share that toxic ones make up, and never lets
that estimate fall below zero, which is what would overfit.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from loomtext.llm.common import read
from loomtext.llm.language import fold

#: Texts of each kind that a model is fitted on, at most about so many; drawn by a hash of their ids.
TOXIC_SAMPLE = 4_000
OTHER_SAMPLE = 10_000
BITS = 20
#: Features must occur in so many toxic texts, and this many times as often there as in clean ones.
LEAST_TEXTS = 4
LEAST_LIFT = 5
#: Standard deviations by which the count of toxic texts with a feature may be too high.
SPREAD = 2.0
THRESHOLD = 0.7
#: A threshold chosen on held-out labels may lose one clean text in a hundred only for so many toxic ones in a hundred.
CLEAN_WORTH = 5
#: Distinct words whose weights a Python worker remembers; beyond it the memory is cleared.
WORD_CACHE = 1_000_000
_WORD = re.compile(r"[^\W\d_]{2,}")


def _word_features(word: str) -> tuple[int, ...]:
    """The word itself and its beginnings, which catch its inflected and compound forms."""
    parts = {word + "$", *(word[:n] for n in (4, 5, 6, 7) if len(word) >= n)}
    return tuple(xxhash.xxh3_64_intdigest(p.encode()) >> (64 - BITS) for p in sorted(parts))


def features(text: str | None) -> np.ndarray:
    """Distinct hashed features of a whole text."""
    words = set(_WORD.findall((text or "").lower()))
    return np.unique(np.fromiter((f for w in words for f in _word_features(w)), dtype=np.int32))


class ToxicityModel:
    """A weight for each of the chosen features, and the bias."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.weights, self.bias = weights, bias
        self.seen: set[str] = set()
        self.told: set[str] = set()
        self.telling: dict[str, tuple[int, ...]] = {}  # words with chosen features

    def score(self, text: str | None) -> float:
        """Between 0 and 1, higher for texts that are likelier toxic. Each feature counts once a text."""
        words = set(_WORD.findall((text or "").lower()))
        if len(self.seen) > WORD_CACHE:
            self.seen, self.told, self.telling = set(), set(), {}
        for word in words - self.seen:
            if found := tuple(f for f in _word_features(word) if f in self.weights):
                self.telling[word] = found
                self.told.add(word)
        self.seen |= words
        features_met = {f for word in words & self.told for f in self.telling[word]}
        total = self.bias + sum(self.weights[f] for f in sorted(features_met))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))


def fit_pu(toxic: list[np.ndarray], other: list[np.ndarray], prior: float, steps: int = 400,
           rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Fit on feature sets of toxic and of unlabelled texts; ``prior`` is the share of toxic texts among the latter.

    Without toxic texts the model gives every text a score near 0.
    """
    if not toxic or not other:
        return ToxicityModel({}, -5.0)
    in_toxic = np.bincount(np.concatenate(toxic), minlength=1 << BITS)
    in_other = np.bincount(np.concatenate(other), minlength=1 << BITS)
    # The unlabelled texts hold toxic ones too, so their rate is that of clean texts only after those are taken out. How
    # many there are is known the less, the fewer toxic texts have a feature; no more are taken out than is likely.
    sure = np.maximum(in_toxic - SPREAD * np.sqrt(in_toxic), 0)
    in_clean = np.maximum(in_other - prior * len(other) * sure / len(toxic), 0) / max(1 - prior, 1e-3)
    lift = (in_toxic / len(toxic)) / ((in_clean + 1) / len(other))
    chosen = np.flatnonzero((in_toxic >= LEAST_TEXTS) & (lift >= LEAST_LIFT)).astype(np.int32)

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        kept = [np.flatnonzero(np.isin(chosen, r, assume_unique=True)) for r in rows]
        return np.repeat(np.arange(len(rows)), [len(k) for k in kept]), np.concatenate(kept).astype(np.int64)

    sides = [(len(toxic), *matrix(toxic)), (len(other), *matrix(other))]
    weights, bias = np.zeros(len(chosen)), -1.0
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        outputs = [1 / (1 + np.exp(-np.clip(np.bincount(row, weights[col], n) + bias, -50, 50)))
                   for n, row, col in sides]
        # Logistic losses: -log(p) for "toxic", -log(1 - p) for "clean".
        clean_risk = -np.log1p(-outputs[1] * (1 - 1e-9)).mean() + prior * np.log1p(-outputs[0] * (1 - 1e-9)).mean()
        if clean_risk >= 0:
            slopes = [prior * (outputs[0] - 1) - prior * outputs[0], outputs[1]]
        else:  # the estimate has gone below zero: only undo that
            slopes = [prior * outputs[0], -outputs[1]]
        grads = np.zeros(len(chosen) + 1)
        for (n, row, col), slope in zip(sides, slopes, strict=True):
            grads[:-1] += np.bincount(col, slope[row] / n, len(chosen))
            grads[-1] += slope.mean()
        grads[:-1] += decay * weights
        first, second = 0.9 * first + 0.1 * grads, 0.99 * second + 0.01 * grads ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(dict(zip(chosen.tolist(), weights.tolist(), strict=True)), float(bias))


def _feature_rows(docs: DataFrame) -> list[np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(x) for x in batch.column(0).to_pylist()], pa.list_(pa.int32()))], ["found"])

    return [x.values.to_numpy() for x in docs.select("text").mapInArrow(run, "found array<int>").toArrow()["found"]]


def _known(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One label (doc_id, toxic) for each labelled id of ``docs``; an id labelled both ways counts as toxic."""
    return labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).join(docs.select("doc_id"), "doc_id", "left_semi")


def _drawn(df: DataFrame, most: int, of: int) -> DataFrame:
    return df.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(of, 1))))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of ``docs`` (doc_id, text), with ``labels`` (doc_id, toxic) naming confirmed ones.

    Null and repeated labels are ignored, and so are those of other documents. The share of toxic texts comes from all
    labels that are left.
    """
    known = _known(docs, labels)
    labelled, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    total = docs.count()
    if not toxic or not total:
        return fit_pu([], [], 0.0)
    # Bounded by TOXIC_SAMPLE, so the ids can go to every task.
    confirmed = F.broadcast(_drawn(known.where("toxic = 1"), TOXIC_SAMPLE, toxic).select("doc_id"))
    return fit_pu(_feature_rows(docs.join(confirmed, "doc_id", "left_semi")),
                  _feature_rows(_drawn(docs, OTHER_SAMPLE, total)), toxic / labelled)


def best_threshold(docs: DataFrame, labels: DataFrame, model: ToxicityModel) -> float:
    """The score from which a text counts as toxic, chosen on labelled documents that ``model`` has not seen.

    It gains the most toxic texts, less ``CLEAN_WORTH`` times the share of clean ones that it loses. All labels of ``docs``
    count. Without labels of both kinds it is ``THRESHOLD``.
    """
    known = _known(docs, labels)
    if known.select("toxic").distinct().count() < 2:
        return THRESHOLD
    # Scores are joined with the labels, not texts: they are far smaller.
    scored = score(docs.select("doc_id", "text"), model, "score__toxicity").select("doc_id", "score__toxicity").join(
        known, "doc_id")
    counts = np.zeros((2, 101))
    for r in scored.groupBy("toxic", F.floor(F.col("score__toxicity") * 100).cast("int").alias("cent")).count().collect():
        counts[r.toxic, r.cent] = r["count"]
    reached = counts[:, ::-1].cumsum(axis=1)[:, ::-1] / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    gain = reached[1] - CLEAN_WORTH * reached[0]
    return float(100 - np.argmax(gain[::-1])) / 100  # the highest of equally good ones


def score(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with a score column made from ``text`` alone; a column of that name is replaced.

    Null, empty and repeated texts are scored like any other, and texts of any length as a whole.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(x) for x in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from two of three folds of the labels."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    seen = F.coalesce(fold(F.col("doc_id"), 3), F.lit(0)) != 1
    model = fit(docs.where(seen), read(spark, root, "labels").where(seen))
    rows = score(docs, model, "score")
    return rows.select("doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"), "score",
                       (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
