from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchlake.llm import language_model, mixing, quality


def test_quality_of_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    model = quality.fit(quality.sample_labelled(docs, labels.where(~held_out)))
    scored = quality.score(docs, model).join(labels.where(held_out & F.col("quality").isNotNull()), "doc_id")
    right = (F.col("quality_score") >= 0.5).cast("int") == F.col("quality")
    assert scored.agg(F.avg(right.cast("int"))).first()[0] > 0.95


def test_quality_with_one_class_and_odd_texts(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (4, 1), (5, None), (None, 0)], "doc_id long, quality int")
    model = quality.fit(quality.sample_labelled(odd_docs, labels))
    assert {round(r[0], 2) for r in quality.score(odd_docs, model).select("quality_score").collect()} == {0.8}


def test_target_like_documents_score_lower(spark, no_docs):
    # Two made-up languages; the documents of the first are the target.
    texts = [(k, " ".join(f"{'ab'[k % 2]}{(k * 7 + j * j) % 11}" for j in range(80))) for k in range(40)]
    docs = spark.createDataFrame([*texts, (98, None), (99, "")], "doc_id long, text string")
    targets = spark.createDataFrame([(k,) for k in range(0, 20, 2)] + [(None,)], "doc_id long")
    score = {r["doc_id"]: r["score"] for r in language_model.score(docs, targets).collect()}
    assert max(score[k] for k in range(0, 40, 2)) < min(score[k] for k in range(1, 40, 2))
    assert score[98] == score[99] == 0 and language_model.score(no_docs, targets).count() == 0


def test_losses_follow_exact_counts_of_a_large_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 1 << 20)
    # Made-up words: 400,000 different ones, and as many bigrams that each occur in two documents.
    texts = {k: " ".join(f"v{(k % 200) * 2000 + j}" for j in range(2000)) for k in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    targets = spark.createDataFrame([(k,) for k in range(100)], "doc_id long")
    size, share = 400_000, language_model.PAIR_SHARE

    def loss(others: int, tokens: int) -> float:
        alone = (others + language_model.UNSEEN) / (tokens + language_model.UNSEEN * size)
        # All texts have a start, so the first word has many others as rivals.
        return -math.log(share * others + (1 - share) * alone)

    for row in language_model.score(docs, targets).collect():
        first = math.log(399) * (1 / 2000)
        assert row["n_tokens"] == 2000 and abs(row["background_loss"] - loss(1, 2 * size) - first) < 1e-3
        others = int(200 <= row["doc_id"] < 300)
        first = math.log(100) * others / 2000
        assert abs(row["target_loss"] - loss(others, size // 2) - first) < 1e-3


def plain_losses(texts: dict[int, str], targets: set[int]) -> dict[int, tuple[float, float]]:
    """Mean losses of each text under both models, counted word by word without the text itself."""
    size, found = len({w for t in texts.values() for w in t.split()}), {}
    for k, text in texts.items():
        words, means = text.split(), []
        for chosen in (targets, set(texts)):
            others = [texts[j].split() for j in chosen if j != k]
            word = Counter(w for t in others for w in t)
            before = Counter(w for t in others for w in [None, *t][: len(t)])
            pair = Counter(p for t in others for p in zip([None, *t], t))
            total = 0.0
            for p, w in zip([None, *words], words):
                # A text's own words are out of its counts but stay in the number of all words.
                tokens = sum(len(texts[j].split()) for j in chosen)
                alone = (word[w] + language_model.UNSEEN) / (tokens + language_model.UNSEEN * size)
                share = language_model.PAIR_SHARE
                total -= math.log(share * pair[p, w] / max(before[p], 1) + (1 - share) * alone)
            means.append(total / max(len(words), 1))
        found[k] = tuple(means)
    return found


@pytest.mark.parametrize("fan_out", [2048, 3])
def test_losses_match_a_plain_count(spark, monkeypatch, fan_out):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 400)
    monkeypatch.setattr(language_model, "FAN_OUT", fan_out)
    rng = random.Random(2)
    texts = {k: " ".join(f"v{rng.randrange(30)}" for _ in range(rng.randrange(60))) for k in range(60)}
    targets = set(range(0, 60, 3))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    scored = language_model.score(docs, spark.createDataFrame([(k,) for k in targets], "doc_id long")).collect()
    want = plain_losses(texts, targets)
    assert len(scored) == 60
    for row in scored:
        assert (row["target_loss"], row["background_loss"]) == pytest.approx(want[row["doc_id"]], abs=1e-9)


def test_every_prefix_of_the_mix_is_within_a_block_of_its_weights(spark):
    rows = [(k, "abc"[(k % 7 > 2) + (k % 7 > 5)]) for k in range(2100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {"a": 5, "b": 3, "c": 2}
    plan = spark.createDataFrame(list(weights.items()), "source string, weight int")
    mixed = mixing.interleave(docs, plan, block_rows=4).orderBy("mix_position").collect()
    assert len(mixed) == 2100 and len({r["mix_position"] for r in mixed}) == 2100
    seen = dict.fromkeys(weights, 0)
    for n, row in enumerate(mixed[:1200], 1):
        seen[row["source"]] += 1
        if n % 4 == 0:
            assert all(abs(seen[s] - n * w / 10) < 4 for s, w in weights.items())


def test_mix_keeps_every_row(odd_docs, no_docs):
    mixed = mixing.interleave(odd_docs, mixing.softened_weights(odd_docs))
    assert mixed.columns == [*odd_docs.columns, "mix_position"]
    assert sorted(map(str, mixed.drop("mix_position").collect())) == sorted(map(str, odd_docs.collect()))
    assert mixing.in_mixed_order(mixed).count() == odd_docs.count()
    assert mixing.interleave(no_docs, mixing.softened_weights(no_docs)).count() == 0
