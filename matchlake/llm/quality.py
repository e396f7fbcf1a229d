"""Quality classifier: a support vector machine over naive Bayes features.

Features are indicators of byte trigrams and of how often a word follows
itself. Each is scaled by the log ratio of
its shares in good and in poor texts, and a linear hinge-loss model over the
scaled features is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from matchlake.llm.text_arrays import byte_blocks, word_hashes

TRIGRAM_BITS = 18
#: Trigram slots, then one for each power of two that the repeated words of a text can reach.
FEATURES = (1 << TRIGRAM_BITS) + 32
SAMPLE_ROWS = 8000


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text; it is taken to stand between spaces, so even an empty one has some."""
    for _, data, offsets in byte_blocks(texts):
        hashes, first = word_hashes(data, offsets)
        same = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])
        repeats = same[first[1:]] - same[np.minimum(first[:-1] + 1, first[1:])]
        for a, b, n in zip(offsets[:-1], offsets[1:], repeats.tolist(), strict=True):
            text = np.full(b - a + 3, 32, np.uint32)
            text[1 : b - a + 1] = data[a:b]
            codes = (text[:-2] | text[1:-1] << np.uint32(8) | text[2:] << np.uint32(16)) * np.uint32(2654435761)
            repeated = np.arange(n.bit_length(), dtype=np.uint32) + np.uint32(1 << TRIGRAM_BITS)
            yield np.concatenate([np.unique(codes >> np.uint32(32 - TRIGRAM_BITS)), repeated])


@dataclass
class Model:
    """``scale`` holds the log-count ratios, ``weights`` the fitted weights; the last two turn margins into scores."""

    scale: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        x = self.scale[features]
        return float(x @ self.weights[features]) / max(1e-9, float(np.sqrt(x @ x)))

    def score(self, features: np.ndarray) -> float:
        """Between 0 and 1; higher is better."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -30, 30))))


def log_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each feature, the log of its share in good texts over that in poor ones, smoothed by one."""
    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for features, label in zip(rows, good, strict=True):
        counts[int(label)][features] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float = 1.0, passes: int = 12):
    """Weights that minimise half their square norm plus ``cost`` times the hinge losses."""
    rng, weights, dual = np.random.default_rng(7), np.zeros(len(scale)), np.zeros(len(rows))
    unit = [scale[f] / max(1e-9, np.sqrt(np.square(scale[f]).sum())) for f in rows]
    sign = np.where(good, 1.0, -1.0)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            step = dual[i] - (sign[i] * (unit[i] @ weights[rows[i]]) - 1)
            step = min(max(step, 0.0), cost) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * sign[i] * unit[i]
    return weights


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-back margins, by Newton's method."""
    x, at = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        at = at - np.linalg.solve(curve, x.T @ (p - good) + 1e-2 * (at - [1, 0]))
    return max(float(at[0]), 1e-3), float(at[1])


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit to ``doc_id, text, quality`` rows (1 good, 0 poor).

    At most ``sample_rows`` of them are used, the first by a hash of ``doc_id``; their features, not their texts,
    come to the driver. With one class only, every text scores the share of that class, smoothed.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([f.tobytes() for f in text_features(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("quality"), found], ["quality", "features"])

    chosen = labelled.select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    table = chosen.mapInArrow(features, "quality int, features binary").toArrow()
    good = table["quality"].to_numpy() == 1
    rows = [np.frombuffer(f.as_buffer(), np.uint32) for f in table["features"]]
    order = np.argsort([hash_of(f) for f in rows], kind="stable")[:sample_rows]
    rows, good = [rows[i] for i in order], good[order]
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 1.0, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 0
    scale = log_ratios([r for r, h in zip(rows, held, strict=True) if not h], good[~held])
    weights = fit_hinge([r for r, h in zip(rows, held, strict=True) if not h], good[~held], scale)
    model = Model(scale, weights, 1.0, 0.0)
    model.slope, model.shift = calibrate(np.array([model.margin(rows[i]) for i in np.flatnonzero(held)]), good[held])
    return model


def hash_of(features: np.ndarray) -> int:
    """An order for training rows that does not depend on how they arrive."""
    return int((features.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).sum() >> np.uint64(8))


def sample_labelled(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, text, quality`` of at most ``sample_rows`` labelled documents, the first by a hash of ``doc_id``.

    Rows without a label are left out; of several labels for one document the lowest counts.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` with ``quality_score`` (0 to 1) of the whole text; null counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(f) for f in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], schema.names)

    docs = docs.drop("quality_score")
    schema = docs.withColumn("quality_score", F.lit(0.0)).schema
    return docs.mapInArrow(scored, schema)
