"""Removal of word sequences seen in earlier documents, found in compressed full-text indexes.

Passages that may repeat (see ``passages``) are dealt to shards. Each shard
keeps the Burrows-Wheeler transform of its passages in a wavelet tree and
streams every passage against it: a backward search extends all windows by one
word at a time and leaves those that occur only once. What reaches the full
length is an interval of the index, whose earliest document is reported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from matchlake.llm.passages import LAST, Runs, Units, find_runs, identified, write_strings
from matchlake.llm.text_arrays import BASE, hashes_between, mix, words
from matchlake.plans.workspace import run_folder

WINDOW = 13
ANCHOR = 4
SHARD_PASSAGES = 20_000


class WaveletTree:
    """Counts how often a symbol occurs before a position, from one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.depth = max(1, int(symbols.max(initial=0)).bit_length())
        self.bits, self.ranks, self.zeros = [], [], []
        for level in reversed(range(self.depth)):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.frombuffer(packed.tobytes() + bytes(16 - len(packed) % 8), np.uint64)
            self.bits.append(words)
            self.ranks.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
            self.zeros.append(len(symbols) - int(ones.sum()))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The occurrences of each symbol before ``low`` and before ``high``."""
        start = np.zeros(len(symbol), np.int64)
        for depth, (bits, ranks, zeros) in enumerate(zip(self.bits, self.ranks, self.zeros, strict=True)):
            one = (symbol >> (self.depth - 1 - depth) & 1).astype(bool)
            found = []
            for at in (start, low, high):
                block = at >> 6
                mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones = ranks[block] + np.bitwise_count(bits[block] & mask)
                found.append(np.where(one, zeros + ones, at - ones))
            start, low, high = found
        return low - start, high - start


class PassageIndex:
    """An index of passages of words, with a document for each passage."""

    def __init__(self, passages: list[bytes], documents: np.ndarray):
        split = [passage.split(b" ") for passage in passages]
        sizes = np.array([len(words) for words in split])
        numbers = {word: k for k, word in enumerate({word for words in split for word in words}, 1)}
        # Each passage ends with symbol 0, which no search contains.
        self.text = np.array([k for words in split for k in (*map(numbers.__getitem__, words), 0)], np.int64)
        self.first = np.cumsum(sizes + 1) - sizes - 1
        self.sizes, self.owners = sizes, documents
        order = self.suffixes(np.repeat(np.cumsum(sizes + 1) - 1, sizes + 1))
        self.documents = np.append(np.repeat(documents, sizes + 1)[order], LAST)
        self.tree = WaveletTree(self.text[order - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.text))])

    def suffixes(self, end: np.ndarray) -> np.ndarray:
        """All suffixes in order, each up to the end of its passage; equal ones by position."""
        at, rank, width = np.arange(len(self.text)), self.text, 1
        while width < self.sizes.max() + 1:
            follows = np.where(at + width <= end, rank[np.minimum(at + width, len(at) - 1)] + 1, 0)
            _, rank = np.unique(rank * (len(at) + 2) + follows, return_inverse=True)
            width *= 2
        return np.argsort(rank, kind="stable")

    def earliest(self, window: int = WINDOW) -> list[np.ndarray]:
        """For each passage and each of its windows, the smallest document of any passage that holds the window."""
        counts = self.sizes - window + 1
        start = np.repeat(self.first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        own = np.repeat(self.owners, counts)
        low, high = np.zeros(len(start), np.int64), np.full(len(start), len(self.text))
        going = np.arange(len(start))
        for step in reversed(range(window)):
            symbol = self.text[start[going] + step]
            below, above = self.tree.rank(symbol, low[going], high[going])
            low[going], high[going] = self.smaller[symbol] + below, self.smaller[symbol] + above
            going = going[(above - below) > 1]
        if len(going):
            bounds = np.column_stack([low[going], high[going]]).ravel()
            own[going] = np.minimum.reduceat(self.documents, bounds)[::2]
        return np.split(own, np.cumsum(counts)[:-1])


def word_runs(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> tuple[Units, Runs]:
    """The words of a block and the runs of its windows of ``window`` words."""
    start, end, first = words(data, offsets)
    hashes = hashes_between(data, start, end)
    anchors = np.zeros(max(0, len(hashes) - ANCHOR + 1), np.uint64)
    for k in range(ANCHOR):
        anchors = mix(anchors * np.uint64(BASE) + hashes[k : k + len(anchors)])
    units = Units(start, end, first, anchors, hashes)
    return units, find_runs(units, window, ANCHOR)


def earliest_documents(strings: DataFrame, window: int) -> DataFrame:
    """``key, mark, earliest``: of each distinct passage, the smallest ``doc_id`` that each of its windows occurs in."""
    shards = strings.count() // SHARD_PASSAGES + 1
    distinct = strings.groupBy("key", "mark", "string").agg(F.min("doc").alias("document"))
    single = distinct.where("key is null").select("key", "mark", F.array("document").alias("earliest"))

    def search(table: pa.Table) -> pa.Table:
        index = PassageIndex(table["string"].to_pylist(), table["document"].to_numpy())
        found = pa.array(index.earliest(window), pa.list_(pa.int64()))
        return table.select(["key", "mark"]).append_column("earliest", found)

    shard = F.pmod("key", F.lit(shards)).alias("shard")
    rest = distinct.where("key is not null").groupBy(shard)
    return rest.applyInArrow(search, "key long, mark long, earliest array<long>").union(single)


def remove_seen(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by ``window`` words that also stand in a document with a smaller ``doc_id``.

    Words are runs of characters other than ASCII white space (null text: none); windows are judged on the texts as
    given. One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the other words, one space
    apart) and ``kept_sha256``. A row without a ``doc_id`` counts as the last document.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeated-words")
    docs = identified(docs)
    write_strings(
        docs, lambda data, offsets: word_runs(data, offsets, window), window, lambda text: b" ".join(text.split()), True,
        f"{folder}/strings",
    )
    found = spark.read.parquet(f"{folder}/strings")
    strings = found.where("string is not null")
    firsts = earliest_documents(strings, window)
    same = strings["key"].eqNullSafe(firsts["key"]) & (strings["mark"] == firsts["mark"])
    seen = strings.join(firsts, same).where(F.array_min("earliest") < F.col("doc"))
    seen = seen.select("doc", "tag", "low", F.posexplode("earliest").alias("k", "first")).where("first < doc")
    partly = seen.select("doc", "tag", F.col("low") + F.col("k"), F.col("low") + F.col("k") + window)
    spans = found.where("string is null").select("doc", "tag", "low", "end").union(partly)
    spans = spans.groupBy("doc", "tag").agg(F.collect_set(F.struct("low", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, kept = [], [], []
            for text, spans in zip(*batch.columns[1:], strict=True):
                words = text.as_py().split()
                covers = np.zeros(len(words) + 1, np.int64)
                for span in spans.as_py() or []:
                    covers[span["low"]] += 1
                    covers[span["end"]] -= 1
                left = np.flatnonzero(np.cumsum(covers)[:-1] == 0)
                n.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join([words[k] for k in left] if removed[-1] else words))
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            columns = [pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())]
            columns = [batch.column("doc_id"), *columns, pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    held = docs.join(spans, ["doc", "tag"], "left").select("doc_id", F.col("text").cast("binary"), "spans")
    return held.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept binary, kept_sha256 string")
