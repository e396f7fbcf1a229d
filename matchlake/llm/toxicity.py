"""Toxicity: significant toxic passages of a text, found as its maximum-scoring segments.

Every word scores the log-odds that it comes from a toxic text, less a fixed cost. The share of toxic uses of a word
has a Dirichlet prior around the share of its beginning, and so on down to that of all words, so unseen forms of a
toxic word count too. A linear-time scan finds all maximal segments of a text's word scores. How high segments reach by
chance in clean texts follows an extreme-value distribution. It tells which passages are significant, and the
surprise at a text's best segments together gives the text's score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SAMPLE_ROWS = 10_000
FOLDS = 5
#: Beginnings of a word that have counts of their own, in characters; the whole word has too.
BEGINNINGS = range(3, 6)
#: Uses that the shorter beginning's share is worth when a longer one is judged.
PRIOR = 2.0
#: What every word costs a segment, so that toxic words far apart are passages of their own.
WORD_COST = 1.5
#: Parts of words that are used less often in the sample have no counts of their own.
LEAST_USES = 3
#: A passage is significant when a clean text of the same length has fewer of its kind by chance.
CHANCE = 0.01
#: Word scores are counted in steps of this size when their distribution is fitted.
STEP, LOWEST, HIGHEST = 0.1, -10.0, 15.0
KNOWN_WORDS = 400_000

WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SEPARATORS = {c: " " for c in range(128) if not chr(c).isalnum()}


def words_of(text: str | None) -> list[str]:
    """The matches of ``WORD``, in order."""
    # White space beyond ASCII is a part of words, so only a plain space may cut.
    return [word for word in (text or "").translate(SEPARATORS).split(" ") if word]


def parts_of(word: str) -> list[str]:
    """The beginnings of a word from short to long, then the whole word with a closing mark; case doesn't matter."""
    word = word.lower()
    return [word[:n] for n in BEGINNINGS if n <= len(word)] + [f"{word} "]


class WordScores(dict):
    """Scores of words, from how often their parts occur in toxic and in clean texts; its items are words met so far."""

    def __init__(self, uses: dict[str, tuple[int, int]], total: tuple[int, int]):
        super().__init__()
        self.uses, self.share = uses, (total[0] + 1) / (total[0] + total[1] + 2)

    def __missing__(self, word: str) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        share = self.share
        for part in parts_of(word):
            toxic, clean = self.uses.get(part, (0, 0))
            share = (toxic + PRIOR * share) / (toxic + clean + PRIOR)
        score = math.log(share / (1 - share)) - math.log(self.share / (1 - self.share)) - WORD_COST
        self[word] = min(max(score, LOWEST), HIGHEST)
        return self[word]

    def of(self, text: str | None) -> np.ndarray:
        """The score of each word of a text. A word that raises it does so once; repeats only cost."""
        words = words_of(text)
        scores, met = np.fromiter(map(self.__getitem__, words), np.float64, len(words)), set()
        for at in np.flatnonzero(scores > 0).tolist():
            if words[at] in met:
                scores[at] = -WORD_COST
            met.add(words[at])
        return scores


def maximal_segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments ``(score, start, end)``, from left to right, in linear time.

    A candidate remembers the sum before it, the sum at its end and the nearest earlier candidate that begins lower.
    With that one it merges if the sum has risen since.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        low, high, start, before = float(sums[at]), float(sums[at + 1]), at, len(found) - 1
        while True:
            while before >= 0 and found[before][0] >= low:
                before = found[before][4]
            if before < 0 or found[before][1] >= high:
                break
            low, _, start, _, earlier = found[before]
            del found[before:]
            before = earlier
        found.append((low, high, start, at + 1, before))
    return [(high - low, start, end) for low, high, start, end, _ in found]


@dataclass
class Model:
    """Word uses by part and overall, the chance distribution of segment scores, and the curve that gives scores."""

    uses: dict[str, tuple[int, int]]
    total: tuple[int, int]
    decay: float = 1.0
    density: float = 1.0
    slope: float = 0.0
    shift: float = 0.0

    def by_chance(self, score: float, n_words: int) -> float:
        """How many segments with at least this score a clean text of ``n_words`` words is expected to have."""
        return self.density * n_words * math.exp(-self.decay * score)

    def surprise(self, segments: np.ndarray, n_words: int) -> float:
        """How unlikely a text's rare segments are together; at most 7.

        A clean text has one segment on average that reaches the level where :meth:`by_chance` is 1, and by how much
        it exceeds that level is exponentially distributed. All excesses of a text add up. The negative logarithm of
        the tail of such a sum grows with the square of its root.
        """
        level = max(math.log(self.density * max(n_words, 1)), 0.0)
        return min(math.sqrt(np.maximum(self.decay * segments - level, 0.0).sum()), 7.0)

    def probability(self, segments: np.ndarray, n_words: int) -> float:
        return 1 / (1 + math.exp(-min(max(self.slope * self.surprise(segments, n_words) + self.shift, -30), 30)))


def sample_labelled(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, text, toxic`` of at most ``sample_rows`` labelled documents, the first by a hash of ``doc_id``.

    Rows without a label are left out; of several labels for one document the highest counts.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit(labelled: DataFrame) -> Model:
    """Fit to ``doc_id, text, toxic`` rows, which :func:`sample_labelled` bounds.

    Word uses are counted by fold, so each text is judged by what the other folds have when the chance distribution
    and the curve are fitted. With labels of one kind only, every text scores the share of that kind, smoothed.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic"), F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"))
    kinds = [f"sum(if(fold = {fold} and toxic = {kind}, n, 0))" for fold in range(FOLDS) for kind in (1, 0)]
    counted = rows.mapInArrow(count_parts, "part string, fold int, toxic int, n long").groupBy("part")
    counted = counted.agg(F.array(*map(F.expr, kinds)).alias("n"), F.sum("n").alias("uses")).where(f"uses >= {LEAST_USES} or part = ''")
    table = counted.select("part", "n").toArrow()
    parts, uses = table["part"].to_pylist(), np.array(table["n"].to_pylist(), np.int64).reshape(-1, FOLDS, 2)

    def model_without(fold: int | None) -> Model:
        rest = uses.sum(1) - (0 if fold is None else uses[:, fold])
        found = dict(zip(parts, map(tuple, rest.tolist()), strict=True))
        return Model(found, found.pop("", (0, 0)))

    folds = [(m.uses, m.total) for m in map(model_without, range(FOLDS))]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = [WordScores(*fold) for fold in folds]
        for batch in batches:
            out = []
            for text, fold, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "fold", "toxic")), strict=True):
                found = scores[fold].of(text)
                steps = np.bincount(np.rint((found - LOWEST) / STEP).astype(int), minlength=N_STEPS)
                out.append({"toxic": toxic, "steps": steps, "segments": [s[0] for s in maximal_segments(found)]})
            yield pa.RecordBatch.from_pylist(out, pa.schema(JUDGED))

    judged = rows.mapInArrow(judge, "toxic int, steps array<long>, segments array<double>").toArrow().to_pylist()
    toxic = np.array([row["toxic"] == 1 for row in judged], bool)
    model = model_without(None)
    if toxic.all() or not toxic.any():
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        model.shift = float(np.log(share / (1 - share)))
        return model
    steps = np.array([row["steps"] for row in judged], float)
    tops = np.array([max(row["segments"], default=0.0) for row in judged])
    model.decay = decay_rate(steps[~toxic].sum(0))
    model.density = float(((~toxic).sum() + 1) / (steps.sum(1) * np.exp(-model.decay * tops))[~toxic].sum().clip(1))
    surprise = np.array([model.surprise(np.array(row["segments"]), n) for row, n in zip(judged, steps.sum(1), strict=True)])
    # A toxic label on a text no more surprising than most clean ones says nothing about the words; it may be wrong.
    told = ~toxic | (surprise > np.median(surprise[~toxic]))
    model.slope, model.shift = logistic_curve(surprise[told], toxic[told])
    return model


N_STEPS = round((HIGHEST - LOWEST) / STEP) + 1
JUDGED = [("toxic", pa.int32()), ("steps", pa.list_(pa.int64())), ("segments", pa.list_(pa.float64()))]


def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each part of a word occurs, by fold and label; the empty part counts all words."""
    for batch in batches:
        counts: dict[tuple[str, int, int], int] = {}
        for text, fold, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "fold", "toxic")), strict=True):
            for word in words_of(text):
                for part in ("", *parts_of(word)):
                    key = part, fold, toxic
                    counts[key] = counts.get(key, 0) + 1
        keys = list(zip(*counts, strict=True)) or [(), (), ()]
        columns = [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.int32())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], ["part", "fold", "toxic", "n"])


def decay_rate(steps: np.ndarray) -> float:
    """The rate at which chance segments get rarer with their score: where the mean of ``exp(rate * score)`` is 1."""
    values, share = LOWEST + STEP * np.arange(len(steps)), steps / max(steps.sum(), 1)
    low, high = 0.05, 5.0
    for _ in range(50):
        rate = (low + high) / 2
        low, high = (rate, high) if share @ np.exp(rate * values) < 1 else (low, rate)
    return low


def logistic_curve(x: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the labels, by Newton's method with halved steps."""
    x, at, held = np.column_stack([x, np.ones(len(x))]), np.zeros(2), np.array([0.1, 1e-3])

    def loss(at: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(positive, -1, 1) * (x @ at)).sum() + held @ at**2 / 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(held), x.T @ (p - positive) + held * at)
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at - step
    return max(float(at[0]), 1e-3), float(at[1])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` with ``toxicity`` (0 to 1) of the whole text; null counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model.uses, model.total)
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                words = scores.of(text)
                found.append(model.probability(np.array([s[0] for s in maximal_segments(words)]), len(words)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], schema.names)

    docs = docs.drop("toxicity")
    schema = docs.withColumn("toxicity", F.lit(0.0)).schema
    return docs.mapInArrow(scored, schema)


def passages(docs: DataFrame, model: Model, chance: float = CHANCE) -> DataFrame:
    """Every significant toxic passage: ``doc_id, start, passage, by_chance``, ``start`` in characters from 0."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model.uses, model.total)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = scores.of(text)
                rare = [(model.by_chance(s, len(words)), a, b) for s, a, b in maximal_segments(words)]
                if rare := [passage for passage in rare if passage[0] < chance]:
                    places = [match.span() for match in WORD.finditer(text)]
                    for expected, a, b in rare:
                        start, end = places[a][0], places[b - 1][1]
                        out.append((doc_id, start, text[start:end], expected))
            columns = list(zip(*out, strict=True)) or [(), (), (), ()]
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.float64())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "passage", "by_chance"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, "doc_id long, start long, passage string, by_chance double")
