"""Toxic passages of texts. All texts, insults included, are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from conftest import made_up_text
from matchlake.llm import toxicity

INSULTS = ["grobble", "snarfle", "twerpish", "blocknose"]


def plain_segments(scores: list[float], start: int = 0) -> list[tuple[float, int, int]]:
    """The best segment of a sequence, between those of what lies to its left and to its right."""
    sums = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best = max(sums, default=(0,))
    if best[0] <= 0:
        return []
    score, _, a, b = best
    return [*plain_segments(scores[:a], start), (score, start + a, start + b), *plain_segments(scores[b:], start + b)]


def test_segments_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(300):
        # Powers of two have no two sums alike, so there are no ties.
        scores = [rng.choice([-1, 1]) * 2.0**k for k in rng.sample(range(14), rng.randint(0, 12))]
        assert toxicity.maximal_segments(np.array(scores)) == plain_segments(scores)


@pytest.fixture(scope="module")
def texts():
    rng, rows = random.Random(4), []
    for k in range(600):
        words = made_up_text(5000 + k, rng.randint(5, 200)).split()
        if toxic := k % 6 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "!"]))
        rows.append((k, " ".join(words), int(toxic), "mine"))
    return rows


@pytest.fixture(scope="module")
def model(spark, texts):
    docs = spark.createDataFrame(texts[:400], "doc_id long, text string, toxic int, toxicity string")
    return toxicity.fit(toxicity.sample_labelled(docs, docs.select("doc_id", "toxic")))


def test_unseen_texts_are_told_apart(spark, texts, model):
    docs = spark.createDataFrame(texts[400:], "doc_id long, text string, toxic int, toxicity string")
    for row in toxicity.score(docs, model).collect():
        assert (row["toxicity"] >= 0.7) == bool(row["toxic"]), row["text"]


def test_passages_stand_where_they_say(spark, model):
    text = f"{made_up_text(1, 80)}. É! GROBBLE, {made_up_text(2, 80)}"
    docs = spark.createDataFrame([(1, text), (2, made_up_text(3, 90)), (3, None), (4, "")], "doc_id long, text string")
    (row,) = toxicity.passages(docs, model).collect()
    assert (row["doc_id"], row["passage"]) == (1, "GROBBLE")
    assert text[row["start"] :].startswith("GROBBLE")


def test_odd_texts_have_scores(odd_docs, no_docs, model):
    scores = [row["toxicity"] for row in toxicity.score(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= score < 0.7 for score in scores)
    assert toxicity.score(no_docs, model).count() == 0


def test_labels_of_one_kind(spark, odd_docs):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    for chosen, share in ((labels, 1 / 4), (labels.limit(0), 1 / 2)):
        model = toxicity.fit(toxicity.sample_labelled(odd_docs, chosen))
        assert {round(row["toxicity"], 6) for row in toxicity.score(odd_docs, model).collect()} == {share}
