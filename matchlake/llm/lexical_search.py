"""Ranked lexical search of all documents for a set of query texts.

Only words of the queries matter to a score, so a document comes down to its *bag*: how often it holds each of them,
and a length factor. Documents with identical bags form a class. A class is scored once, and its members take their
places by ascending ``doc_id``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from matchlake.plans.workspace import run_folder

TOP = 50
#: Queries that are searched for together; their words and weights go to every task.
ITEMS_A_BLOCK = 500
#: What separates words: ASCII other than letters and digits. ASCII capitals become small letters.
TO_WORDS = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return (text or "").encode().translate(TO_WORDS).split()


def rank(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. A null text has no words. Only scores above 0
    count; equal ones go by ascending ``doc_id``. Rows without an id are left out, and a repeated row takes its own
    place. Several texts of one item are searched as one. Items are taken in blocks of ``ITEMS_A_BLOCK``, for each of which the documents are read once.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "search")
    wanted = items.where("item_id is not null").select("item_id", "text").distinct()
    blocks = max(1, math.ceil(wanted.count() / ITEMS_A_BLOCK))
    found = []
    for block in range(blocks):
        words: dict[int, set[bytes]] = {}
        for row in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            words.setdefault(row["item_id"], set()).update(words_of(row["text"]))
        found.append(rank_block(docs, list(words.items()), top, f"{folder}/{block}"))
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    return best


def rank_block(docs: DataFrame, items: list[tuple[int, set[bytes]]], top: int, folder: str) -> DataFrame:
    """As :func:`rank`, for a block of items given as ids and words."""
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*(words for _, words in items)))
    place = {word: at for at, word in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, bags = [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                counts = sorted(Counter(filter(place.__contains__, words)).items())
                lengths.append(len(words))
                bags.append(np.array([(place[word], n) for word, n in counts], np.uint32).tobytes())
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "bag"])

    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known.mapInArrow(count, "doc_id long, n_words long, bag binary").write.parquet(f"{folder}/bags")
    bags = spark.read.parquet(f"{folder}/bags")
    with_words, words = bags.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * with_words + 2) / (2 * df + 1))) for df in document_counts(bags, len(vocabulary))])
    length_factor = F.expr(f"50 + (50 * n_words * {with_words}L) div {max(words, 1)}L")
    return best_of(classes(bags.where("doc_id is not null and length(bag) > 0").withColumn("m", length_factor), top), items, place, weights, top)


def document_counts(bags: DataFrame, n_words: int) -> np.ndarray:
    """In how many documents each query word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("bag").to_pylist()), np.uint32)[::2]
            total += np.bincount(held, minlength=n_words)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at], pa.int64())], ["word", "n"])

    counts = np.zeros(n_words, np.int64)
    for row in bags.select("bag").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return counts


def classes(bags: DataFrame, top: int) -> DataFrame:
    """Documents with the same bag and length factor: ``m, bag, members``, the ``top`` smallest ids in order.

    Rows meet by a hash and are compared as a whole. No list needs more members of a class than it has places. Each
    task drops the rest before the shuffle, so a class that holds much of the table stays small.
    """
    hashed = bags.select("doc_id", "m", "bag", F.xxhash64("m", "bag").alias("hash"))
    same = ["hash", "m", "bag"]
    first = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    kept = hashed.withColumn("place", first).where(F.col("place") <= top)
    return kept.groupBy(*same).agg(F.array_sort(F.collect_list("doc_id")).alias("members")).drop("hash")


def best_of(classes: DataFrame, items: list[tuple[int, set[bytes]]], place: dict[bytes, int], weights: np.ndarray, top: int) -> DataFrame:
    """Score every class for all items, keep each task's best documents and rank what the tasks kept."""
    ids = np.array([item_id for item_id, _ in items], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64)] * len(items)
        holds = np.zeros((len(place), len(items)))
        for at, (_, words) in enumerate(items):
            holds[[place[word] for word in words], at] = 1
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                scores = class_scores(part.column("bag").to_pylist(), part.column("m").to_numpy(), weights, holds)
                members = part.column("members").to_pylist()
                for at in range(len(items)):
                    least = max(1, best[at][-1, 0]) if len(best[at]) == top else 1
                    if len(high := np.flatnonzero(scores[:, at] >= least)):
                        rows = [(scores[row, at], doc_id) for row in high.tolist() for doc_id in members[row]]
                        rows = np.concatenate([best[at], np.array(rows, np.int64)])
                        best[at] = rows[np.lexsort((rows[:, 1], -rows[:, 0]))[:top]]
        rows = np.concatenate([np.zeros((0, 2), np.int64), *best])
        item = np.repeat(ids, [len(rows) for rows in best])
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(rows[:, 1]), pa.array(rows[:, 0])], ["item_id", "doc_id", "score"])

    candidates = classes.mapInArrow(score, "item_id long, doc_id long, score long")
    place_of = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return candidates.withColumn("rank", place_of).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def class_scores(bags: list[bytes], m: np.ndarray, weights: np.ndarray, holds: np.ndarray) -> np.ndarray:
    """Scores of classes (rows) for items (columns).

    Terms and sums are whole numbers below 2**53, which a product of floating-point matrices adds up exactly.
    """
    pairs = np.frombuffer(b"".join(bags), np.uint32).reshape(-1, 2).astype(np.int64)
    row = np.repeat(np.arange(len(bags)), [len(bag) // 8 for bag in bags])
    terms = np.zeros((len(bags), len(weights)))
    terms[row, pairs[:, 0]] = weights[pairs[:, 0]] * (1_000_000_000 * pairs[:, 1] // (1000 * pairs[:, 1] + 20 * m[row]))
    return (terms @ holds).astype(np.int64)
