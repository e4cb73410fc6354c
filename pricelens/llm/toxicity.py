"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight for each term the model has a short vector, and the product of
two terms' vectors is the weight of their occurring together: an insult and the
mention of a group can count for more than each alone.  Terms are words and the
first bytes of words, which inflected and compound forms share, hashed to buckets;
those that tell the labels apart best are the model's inputs, as present or
absent, whatever the text's length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.words import LOWER, mix, texts_as_bytes, window_hashes, word_hashes
from pricelens.sources.tables import read_table

BUCKET_BITS = 20
TOXIC_FROM = 0.7
START_BYTES = 4
_BREAKS = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class Training:
    """``max_rows`` labelled documents at most are learned from, chosen by a hash of their id.

    Of these, ``terms`` terms found in ``min_documents`` or more become inputs,
    with ``factors`` numbers each; ``decay`` pulls all weights towards zero.
    """

    max_rows: int = 16_000
    terms: int = 256
    min_documents: int = 4
    factors: int = 4
    decay: float = 3e-4
    steps: int = 400
    rate: float = 0.05


def term_buckets(data: bytes) -> np.ndarray:
    """The bucket of every term of a text, repeated ones included."""
    codes = LOWER[np.frombuffer(b" " + data + bytes(START_BYTES), np.uint8)]
    inside = ~_BREAKS[codes]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    first = np.zeros(len(starts), np.uint64)
    for k in range(START_BYTES):
        first = (first << np.uint64(8)) + codes[starts + k]
    terms = np.concatenate([mix(first), word_hashes(data, lower=True, breaks=_BREAKS)])
    return (terms >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass(frozen=True)
class FactorizationMachine:
    """``inputs`` are the sorted buckets that ``weights`` and ``factors`` belong to."""

    inputs: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def __post_init__(self):
        places = np.full(1 << BUCKET_BITS, -1, np.int32)
        places[self.inputs] = np.arange(len(self.inputs))
        object.__setattr__(self, "places", places)

    def score(self, buckets: np.ndarray) -> float:
        at = self.places[buckets]
        at = np.unique(at[at >= 0])
        vectors = self.factors[at]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def _informative(rows: list[np.ndarray], toxic: np.ndarray, training: Training) -> np.ndarray:
    """The buckets whose presence differs most between the labels, by the chi-square statistic."""
    size = 1 << BUCKET_BITS
    both = [np.bincount(np.concatenate([np.empty(0, np.int32), *group]), minlength=size) for group in (
        [row for row, label in zip(rows, toxic) if label],
        [row for row, label in zip(rows, toxic) if not label],
    )]
    seen, share = both[0] + both[1], toxic.mean()
    gain = (both[0] - seen * share) ** 2 / np.maximum(seen, 1)
    gain[seen < training.min_documents] = 0
    best = np.argsort(-gain, kind="stable")[: training.terms]
    return np.sort(best[gain[best] > 0]).astype(np.int32)


def fit(rows: list[np.ndarray], toxic: np.ndarray, training: Training = Training()) -> FactorizationMachine:
    """Fit by logistic loss; without both labels present, every text gets the labels' mean."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    inputs = _informative(rows, toxic, training) if 0 < toxic.sum() < len(toxic) else np.empty(0, np.int32)
    present = np.zeros((len(rows), len(inputs)), np.float32)
    for k, row in enumerate(rows):
        present[k] = np.isin(inputs, row, assume_unique=True)
    rng = np.random.default_rng(7)
    state = [np.array([bias]), np.zeros(len(inputs)), rng.normal(0, 0.05, (len(inputs), training.factors))]
    mean = [np.zeros_like(part) for part in state]
    square = [np.zeros_like(part) for part in state]
    for step in range(1, training.steps + 1 if len(inputs) else 1):
        sums = present @ state[2]
        margin = state[0] + present @ state[1] + (sums**2 - present @ state[2] ** 2).sum(axis=1) / 2
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / len(rows)
        slopes = [
            np.array([error.sum()]),
            present.T @ error + training.decay * state[1],
            present.T @ (error[:, None] * sums) - (present.T @ error)[:, None] * state[2] + training.decay * state[2],
        ]
        for part, slope, m, s in zip(state, slopes, mean, square):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            part -= training.rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(inputs, float(state[0][0]), state[1], state[2])


def _terms(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(term_buckets(data)) for data in texts_as_bytes(texts)], pa.list_(pa.int32()))

    return buckets(text)


def _sketch(text: Column) -> Column:
    """Four min-hashes of each text's three-word windows; near copies share at least one."""

    def lowest(data: bytes) -> list[int]:
        words = word_hashes(data, lower=True)
        windows = window_hashes(words, min(3, len(words))) if len(words) else np.zeros(1, np.uint64)
        return [int(mix(windows + np.uint64(k)).min() >> np.uint64(1)) for k in range(4)]

    @F.arrow_udf("array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array([lowest(data) for data in texts_as_bytes(texts)], pa.list_(pa.int64()))

    return sketch(text)


def fit_on(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> FactorizationMachine:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic``) covers.

    Null labels are none; a document labelled both ways is toxic.  Of near
    copies one is kept, or the words of a much copied text would seem to tell the labels.
    """
    chosen = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training.max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    text = F.col("text")
    found = texts.select("doc_id", "label", _terms(text).alias("terms"), _sketch(text).alias("sketch")).toArrow()
    terms, sketches, labelled = found.column("terms"), found.column("sketch").to_pylist(), found.column("label").to_numpy()
    seen: set[tuple[int, int]] = set()
    rows, toxic = [], []
    for k in np.argsort(found.column("doc_id").to_numpy(), kind="stable").tolist():
        keys = set(enumerate(sketches[k]))
        if not keys & seen:
            rows.append(terms[k].values.to_numpy())
            toxic.append(float(labelled[k]))
        seen |= keys
    return fit(rows, np.array(toxic), training)


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Score between 0 and 1 of each text; null and empty texts get the score of no terms."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(term_buckets(data)) for data in texts_as_bytes(texts)], pa.float64())

    return score(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a third, chosen by a checksum of the id, is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_on(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
