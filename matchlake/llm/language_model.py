"""Cross-entropy difference between a target and a background language model.

Both are interpolated bigram models over one vocabulary of words. A document's
score is how much more each of its tokens costs under the target model than
under the background model: the lower, the more it is like the target.

Counts are exact: every different word and bigram of all documents has its own,
under a 64-bit key. No task ever holds a whole model. Texts are dealt to chunks
of a fixed size, each chunk sends its own counts to where they are added up by
ranges of keys, and gets back the sums of just the keys that it has. However
common a word is, a chunk sends it once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from matchlake.llm.text_arrays import byte_blocks, mix, word_hashes
from matchlake.plans.workspace import run_folder

#: Text that one task holds at a time; more texts make more chunks.
CHUNK_BYTES = 1 << 23
#: Chunks whose keys, if all differ, are added up in one place.
RANGE_CHUNKS = 2
#: Packets that a chunk sends, and chunks in a team.
FAN_OUT = 2048
PAIR_SHARE = 0.7
#: Added to the count of every word, so that no word is impossible.
UNSEEN = 0.01


#: How often a key occurs, and how often as the last word of a text, in all texts and in those of the target.
COUNTS = ("n", "ends", "n_target", "ends_target")


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two keys of each token, as rows, and the number of tokens of each text.

    They stand for the word and for it together with the word before it; those of words are odd. The first word of a
    text follows a start mark.
    """
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, offsets in byte_blocks(texts):
        found, first = word_hashes(data, offsets)
        hashes.append(found)
        sizes.append(np.diff(first))
    word, sizes = np.concatenate(hashes), np.concatenate(sizes)
    before = np.concatenate([np.zeros(1, np.uint64), word[:-1]])[: len(word)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    odd = np.uint64(1)
    return np.stack([word | odd, mix(before * np.uint64(31) + word) & ~odd]), sizes


def chunk_texts(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a chunk, and which of them are listed as targets there."""
    docs, listed = table.filter(pc.invert(table["listed"])), table.filter(table["listed"])
    target = pc.is_in(docs["doc_id"], value_set=listed["doc_id"].combine_chunks())
    return docs, target.to_numpy().astype(bool)


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers with bytes of one significance together, so that small ones take little room."""
    data = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers of each row."""
    rows = []
    for value in column:
        packed = value.as_py()
        data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
        rows.append(np.frombuffer(data, np.uint8).reshape(8, -1).T.ravel().view("<i8"))
    return rows


PACKED = "range int, chunk int, keys binary, " + ", ".join(f"{c} binary" for c in COUNTS)
SUMMED = "chunk int, range int, words long, " + ", ".join(f"{c} binary, all_{c} long" for c in COUNTS)


def packets(chunk: int, first: int, bounds: np.ndarray, keys: np.ndarray, counts: list[np.ndarray]) -> pa.Table:
    """One row for each range, from ``first`` on, with its part of the ascending ``keys`` and of their ``COUNTS``."""
    cuts, ranges = np.searchsorted(keys, bounds), len(bounds) + 1
    columns = {"range": np.arange(first, first + ranges, dtype=np.int32), "chunk": np.full(ranges, chunk, np.int32)}
    columns["keys"] = [pack(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys, cuts)]
    return pa.table(columns | {name: [pack(n) for n in np.split(c, cuts)] for name, c in zip(COUNTS, counts, strict=True)})


def merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys of all packets in ascending order, the place of each packet's keys there, and the packets' ends."""
    keys = [np.cumsum(k.view(np.uint64), dtype=np.uint64) for k in unpack(table["keys"])]
    return *np.unique(np.concatenate(keys), return_inverse=True), np.cumsum([len(k) for k in keys])[:-1]


def sum_counts(table: pa.Table, at: np.ndarray, size: int) -> list[np.ndarray]:
    """Each of the ``COUNTS`` of merged packets, added up by key."""
    return [np.bincount(at, np.concatenate(unpack(table[name])), size).astype(np.int64) for name in COUNTS]


def add_up(table: pa.Table) -> pa.Table:
    """The packets of a range with the sums over all of them, and what the range adds to the sizes of the models."""
    found, at, cuts = merge(table)
    word = found % np.uint64(2) == 1
    columns = {"chunk": table["chunk"], "range": table["range"], "words": np.full(len(table), word.sum(), np.int64)}
    for name, sums in zip(COUNTS, sum_counts(table, at, len(found)), strict=True):
        columns[name] = [pack(n) for n in np.split(sums[at], cuts)]
        columns[f"all_{name}"] = np.full(len(table), sums[word].sum(), np.int64)
    return pa.table(columns)


def add_up_in_teams(own: DataFrame, parts: int, width: int) -> DataFrame:
    """What :func:`add_up` gives for the packets ``own``, each of whose ranges is cut into ``parts`` of ``width`` keys.

    Each team adds up the packets of its chunks for a range and sends one on to each part of it; the sums come back
    the same way. So packets grow in proportion to the chunks.
    """
    spark, path = own.sparkSession, f"{run_folder(own.sparkSession, 'word-counts')}/packets"
    own.write.parquet(path)
    team = F.floor(F.col("chunk") / FAN_OUT).cast("int")
    own = spark.read.schema(PACKED).parquet(path).withColumn("team", team)

    def gather(table: pa.Table) -> pa.Table:
        found, at, _ = merge(table)
        first = table["range"][0].as_py() * parts
        bounds = np.array([k * width for k in range(first + 1, first + parts)], np.uint64)
        return packets(table["team"][0].as_py(), first, bounds, found, sum_counts(table, at, len(found)))

    def hand_back(table: pa.Table, sums: pa.Table) -> pa.Table:
        _, at, cuts = merge(table)
        sums, columns = sums.sort_by("range"), {"chunk": table["chunk"], "range": table["range"]}
        for name in ("words", *(f"all_{c}" for c in COUNTS)):
            columns[name] = np.full(len(table), pc.sum(sums[name]).as_py(), np.int64)
        for name in COUNTS:
            columns[name] = [pack(n) for n in np.split(np.concatenate(unpack(sums[name]))[at], cuts)]
        return pa.table(columns).select(order)

    order = ["chunk", "range", "words", *(f"{a}{c}" for c in COUNTS for a in ("", "all_"))]
    sums = own.groupBy("range", "team").applyInArrow(gather, PACKED).groupBy("range").applyInArrow(add_up, SUMMED)
    whole = F.floor(F.col("range") / parts).cast("int").alias("whole")
    return own.groupBy("range", "team").cogroup(sums.groupBy(whole, "chunk")).applyInArrow(hand_back, SUMMED)


def count_keys(texts: DataFrame, ranges: int) -> DataFrame:
    """For each chunk and range of keys, the ``COUNTS`` over all texts of the chunk's keys in ascending order.

    Each row also has what its range adds to the sizes of the models: ``words`` (different ones) and the sum of each
    count over words, as ``all_n`` and so on.
    """
    parts = -(-ranges // FAN_OUT)
    ranges = -(-ranges // parts)
    width = (1 << 64) // max(ranges * parts, 2)
    bounds = np.array([k * parts * width for k in range(1, ranges)], np.uint64)

    def count(table: pa.Table) -> pa.Table:
        docs, target = chunk_texts(table)
        keys, sizes = token_keys(docs["text"].combine_chunks())
        found, at = np.unique(keys.ravel(), return_inverse=True)
        wanted, last = np.repeat(target, sizes), (np.cumsum(sizes) - 1)[sizes > 0]
        places = at, at[last], at[np.tile(wanted, 2)], at[last[wanted[last]]]
        counts = [np.bincount(place, minlength=len(found)) for place in places]
        return packets(table["chunk"][0].as_py(), 0, bounds, found, counts)

    own = texts.groupBy("chunk").applyInArrow(count, PACKED)
    return own.groupBy("range").applyInArrow(add_up, SUMMED) if parts == 1 else add_up_in_teams(own, parts, width)


def own_counts(row: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How often each key, given by its number, occurs in its own text."""
    _, at, n = np.unique(row * (key.max(initial=0) + 1) + key, return_inverse=True, return_counts=True)
    return n[at]


def losses(word: np.ndarray, before: np.ndarray, pair: np.ndarray, tokens: int, words: int) -> np.ndarray:
    """What each token costs in nats, from the counts of its word, of what stands before it and of the two together."""
    alone = (word + UNSEEN) / (tokens + UNSEEN * words)
    return -np.log(PAIR_SHARE * pair / np.maximum(before, 1) + (1 - PAIR_SHARE) * alone)


def score(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Score whole texts against the documents whose ``doc_id`` is in ``targets``.

    One row per document: ``doc_id, n_tokens, target_loss, background_loss`` (nats per token) and ``score``, the
    first less the second. A null or empty text has no tokens and zeros. The background is all documents. A text's
    own words never count in its favour: they are taken out of the models that have them.
    """
    chunks = (docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // CHUNK_BYTES + 1
    listed = targets.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("listed"))
    texts = docs.select("doc_id", "text", F.lit(False).alias("listed")).union(listed.where("doc_id is not null").distinct())
    chunk = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(chunks)).cast("int")
    texts = texts.withColumn("chunk", chunk)

    def scored(table: pa.Table, counts: pa.Table) -> pa.Table:
        docs, target = chunk_texts(table)
        keys, n = token_keys(docs["text"].combine_chunks())
        at = np.unique(keys.ravel(), return_inverse=True)[1].reshape(keys.shape)
        row, bounds = np.repeat(np.arange(len(n)), n), np.concatenate([[0], np.cumsum(n)])
        first = bounds[:-1][n > 0]
        own_word, own_pair = (own_counts(row, k) for k in at)
        own_before = own_word - (at[0] == at[0][bounds[1:][row] - 1])
        counts, costs = counts.sort_by("range"), []
        size = {c: pc.sum(counts[c]).as_py() for c in counts.column_names if counts[c].type == pa.int64()}
        for model, counted in (("_target", target[row].astype(np.int64)), ("", np.ones(len(row), np.int64))):
            total, ends = (np.concatenate(unpack(counts[c + model])) for c in ("n", "ends"))
            # A word stands before another wherever it doesn't end a text; the start mark does once in each text.
            before = np.roll((total - ends)[at[0]] - own_before * counted, 1)
            before[first] = size[f"all_ends{model}"] - counted[first]
            word, pair = total[at[0]] - own_word * counted, total[at[1]] - own_pair * counted
            cost = np.cumsum(losses(word, before, pair, size[f"all_n{model}"], size["words"]))
            cost = np.concatenate([[0.0], cost])[bounds]
            costs.append(np.diff(cost) / np.maximum(n, 1))
        columns = [docs["doc_id"], *map(pa.array, (n, *costs, costs[0] - costs[1]))]
        return pa.table(columns, ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    kinds = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"
    counts = count_keys(texts, chunks // RANGE_CHUNKS + 1)
    return texts.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(scored, kinds)
