"""Near-duplicate documents by weighted MinHash.

A text is a bag of five-word shingles, each weighted by its count. The range of
weights is cut at powers of two, and every shingle has a Poisson process on
each part; a point lies at a random whole weight and counts for texts that have
more of the shingle than that. Each register keeps the earliest point that
falls to it, so two texts agree in a register with a probability equal to the
weighted Jaccard similarity of their bags. Bands of registers find candidates,
whose bags are then compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from matchlake.llm.components import components
from matchlake.llm.text_arrays import BASE, byte_blocks, mix, shingle_hashes
from matchlake.plans.workspace import run_folder

BANDS, BAND_ROWS = 26, 5
REGISTERS = BANDS * BAND_ROWS
LIKENESS = 0.8
#: Texts of a bucket that are compared in one place, and texts that a task holds at a time.
BLOCK_TEXTS = 500
SHARD_TEXTS = 4000
#: Bits that mark which ids are needed, 16 MB in all whatever the size of the data, and bits in one row of them.
MARKS, ROW_MARKS = 1 << 27, 1 << 15


def bags(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle hashes of each text in ascending order, repeated as often as the shingle occurs."""
    for _, data, offsets in byte_blocks(texts):
        hashes, first = shingle_hashes(data, offsets)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.sort(hashes[a:b])


def weighted_parts(rows: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """For each part of the weight range that a shingle of a row reaches: row, seed, count and the part's ends."""
    lengths = np.array([len(r) for r in rows])
    flat, row = np.concatenate([np.zeros(0, np.uint64), *rows]), np.repeat(np.arange(len(rows)), lengths)
    starts = np.flatnonzero(np.concatenate([[True], (flat[1:] != flat[:-1]) | (row[1:] != row[:-1])])[: len(flat)])
    count, flat, row = np.diff(np.append(starts, len(flat))), flat[starts], row[starts]
    parts, low, high = [], 0, 1
    while len(row):
        ends = np.full((2, len(row)), [[low], [high]])
        parts.append((row, mix(flat + np.uint64(high * BASE % (1 << 64))), count, *ends))
        reach = count > high
        row, flat, count, low, high = row[reach], flat[reach], count[reach], high, 2 * high
    return tuple(map(np.concatenate, zip(*parts, strict=True))) if parts else ()


def signatures(rows: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """The earliest point in each register for each bag; infinite for an empty one."""
    earliest = np.full((len(rows), registers), np.inf)
    flat = earliest.reshape(-1)
    if not (parts := weighted_parts(rows)):
        return earliest
    row, seed, count, low, high = parts
    time, turn = np.zeros(len(row)), 0
    while len(row):
        turn += 1
        draw = mix(seed + np.uint64(turn * 0xD1342543DE82EF95 % (1 << 64)))
        # Of one draw, 32 bits give the wait for the next point, 16 its register and 16 its weight.
        wait = -np.log(((draw >> np.uint64(32)).astype(np.float64) + 0.5) / 2.0**32)
        time = time + wait / (high - low)
        register = ((draw & np.uint64(0xFFFF)).astype(np.int64) * registers) >> 16
        weight = low + ((((draw >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64) * (high - low)) >> 16)
        counts = weight < count
        np.minimum.at(flat, row[counts] * registers + register[counts], time[counts])
        going = time < earliest.max(axis=1)[row]
        row, seed, count, low, high, time = (x[going] for x in (row, seed, count, low, high, time))
    return earliest


def band_hashes(earliest: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash for each band of registers of each row."""
    points = np.ascontiguousarray(earliest).view(np.uint64).reshape(len(earliest), bands, -1)
    total = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), points.shape[:2]).copy()
    for k in range(points.shape[2]):
        total = mix(total * np.uint64(BASE) + points[:, :, k])
    return total.view(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of hashes in ascending order."""
    values, of, counts = np.unique(a, return_index=True, return_counts=True)
    in_b = np.searchsorted(b, values, "right") - np.searchsorted(b, values, "left")
    common = int(np.minimum(counts, in_b).sum())
    return common / max(1, len(a) + len(b) - common)


def text_key() -> Column:
    """A number for each text (null: empty), which tells rows of one ``doc_id`` apart."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def write_signatures(docs: DataFrame, path: str) -> None:
    """``doc_id``, ``text_key``, a digest of the text (null: empty) and its band hashes (none for a text without words)."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
            for at, _, offsets in byte_blocks(texts, 1 << 23):
                part = texts.slice(at, len(offsets) - 1)
                rows = list(bags(part))
                bands = band_hashes(signatures(rows))
                found = [b if len(r) else b[:0] for r, b in zip(rows, bands, strict=True)]
                digests = [hashlib.blake2b(t.as_buffer(), digest_size=16).digest() for t in part]
                ids = (batch.column(c).slice(at, len(part)) for c in ("doc_id", "text_key"))
                columns = [*ids, pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "digest", "bands"])

    kinds = "doc_id long, text_key long, digest binary, bands array<long>"
    docs.select("doc_id", "text", text_key()).mapInArrow(signed, kinds).write.parquet(path)


def likely_needed(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``id`` has its mark set by an ``id`` of ``needed``: all needed ones and few others.

    It spares other texts the shuffle of the exact join that follows. The marks have a fixed size, so they can be sent
    to every task; the more ids are needed, the more other texts pass.
    """
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    row, bit = F.floor(mark / ROW_MARKS), mark % ROW_MARKS
    marks = needed.groupBy(row.alias("row")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return texts.join(F.broadcast(marks), (row == F.col("row")) & is_set, "left_semi")


def write_bags(texts: DataFrame, needed: DataFrame, path: str) -> None:
    """The bags of those ``id, text`` rows whose ``id`` is in ``needed``."""

    def bagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([bag.tobytes() for bag in bags(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), found], ["id", "bag"])

    held = likely_needed(texts, needed).join(needed, "id", "left_semi").mapInArrow(bagged, "id long, bag binary")
    held.dropDuplicates(["id"]).write.parquet(path)


def verified(pairs: DataFrame, stored: DataFrame, least: float) -> DataFrame:
    """Those of the pairs ``a, b`` of ids whose bags are at least as alike as ``least``."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(c)] for c in ("one", "two"))
            close = pa.array([likeness(a, b) >= least for a, b in zip(*sides, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(close)

    one, two = (stored.select(F.col("id").alias(i), F.col("bag").alias(c)) for i, c in (("a", "one"), ("b", "two")))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(alike, "a long, b long")


def overlaps(rows: list[np.ndarray], first: int | None = None) -> np.ndarray:
    """How many shingles the ``first`` bags (default: all) have in common with each bag.

    These are products of rows of marks for shingles that several bags have.
    """
    flat, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    nth = np.concatenate([np.arange(len(r)) - np.searchsorted(r, r) for r in rows]).astype(np.uint64)
    _, feature, n = np.unique(mix(flat + nth * np.uint64(BASE)), return_inverse=True, return_counts=True)
    number = np.cumsum(n > 1) - 1
    row, feature = row[n[feature] > 1], number[feature[n[feature] > 1]]
    order = np.argsort(feature, kind="stable")
    row, feature = row[order], feature[order]
    total = np.zeros((len(rows[:first]), len(rows)), np.float32)
    for low in range(0, int(feature.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(feature, [low, low + 4096])
        marks = np.zeros((len(rows), 4096), np.float32)
        marks[row[a:b], feature[a:b] - low] = 1
        total += marks[:first] @ marks.T
    return total


def placed_texts(members: DataFrame) -> DataFrame:
    """Where texts of a bucket meet those of other classes: ``id, place, settled``. ``members``: ``bucket, id, class``.

    The texts of a bucket's largest class are ``settled`` and needn't meet each other. They and the rest are cut into
    blocks of ids; each block of the rest meets every other block in a place of its own.
    """
    sizes = members.groupBy("bucket", "class").agg(F.count("*").alias("n"))
    main, rest = F.max_by("class", F.struct("n", "class")).alias("main"), F.sum("n") - F.max("n")
    blocks, rest = (F.ceil(n / BLOCK_TEXTS).cast("int") for n in (F.max("n"), rest))
    sized = members.join(sizes.groupBy("bucket").agg(main, blocks.alias("blocks"), rest.alias("rest")), "bucket")
    settled, rest = F.col("class") == F.col("main"), F.col("rest")
    own = F.when(settled, rest + F.pmod(F.xxhash64("id"), "blocks")).otherwise(F.pmod(F.xxhash64("id"), rest)).cast("int")
    sized = sized.select("bucket", "id", settled.alias("settled"), own.alias("own"), "blocks", "rest")
    others = F.sequence(F.lit(0), F.when(F.col("settled"), rest).otherwise(rest + F.col("blocks")) - 1)
    met = F.explode(F.filter(others, lambda k: k != F.col("own"))).alias("other")
    place = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("place")
    return sized.select("bucket", "id", "settled", "own", met).select("id", place, "settled")


def linked_blocks(members: DataFrame, stored: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` between different classes of a bucket. ``members``: ``bucket, id, class``.

    Bags move to where they are compared instead of pairs. Of the links there, as many are returned as hold the texts
    together.
    """
    placed = placed_texts(members)
    shard = F.pmod("place", F.lit(placed.count() // SHARD_TEXTS + 1)).alias("shard")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("settled", "ascending")])
        settled = table["settled"].to_numpy()
        ids, places = table["id"].to_numpy(), table["place"].to_numpy()
        rows = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["bag"]]
        bounds = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1], [True]]))
        found = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a == 2:
                found += [(ids[a], ids[a + 1])] * (likeness(rows[a], rows[a + 1]) >= least)
            elif b - a > 2:
                sizes, first = np.array([len(r) for r in rows[a:b]]), int((~settled[a:b]).sum())
                common, links = overlaps(rows[a:b], first), np.zeros((b - a, b - a), bool)
                links[:first] = common / np.maximum(sizes[:first, None] + sizes - common, 1) >= least
                links |= links.T
                np.fill_diagonal(links, False)
                unseen = set(range(b - a))
                while unseen:
                    reached = [unseen.pop()]
                    for one in reached:
                        new = unseen.intersection(np.flatnonzero(links[one]).tolist())
                        unseen -= new
                        reached += new
                        found += [(ids[a + one], ids[a + k]) for k in new]
        one, two = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(one, pa.int64()), "b": pa.array(two, pa.int64())})

    return placed.join(stored, "id").groupBy(shard).applyInArrow(compare, "a long, b long")


def near_copy_classes(docs: DataFrame, least: float = LIKENESS, keyed: bool = False) -> DataFrame:
    """Class every document of ``doc_id, text`` with its near copies, directly or through others.

    One row per document: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of its class) and ``kept`` (whether that
    is its own). Equal texts are one class and are compared with others once. Texts without words match only equal
    ones. A row without a ``doc_id`` is kept, in no class. Rows that share a ``doc_id`` but differ in text are classed
    each by its own text; with ``keyed``, the column ``text_key`` tells them apart.

    Every bucket first compares its most central text with the rest, which settles groups of copies in one step per
    text; in buckets that then still hold different classes, all but the largest are compared with every other text.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-copies")
    write_signatures(docs, f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    # Tables in between leave joins free to spread a text that very many documents share.
    firsts = signed.where("doc_id is not null").groupBy("digest", "text_key").agg(F.min("doc_id").alias("first"))
    # A text goes by a number of its own, made from its first row, as a doc_id may have several texts.
    firsts.select("digest", "first", F.xxhash64("first", "text_key").alias("id")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    row_id = F.xxhash64("doc_id", "text_key").alias("id")
    own = signed.select(row_id, "digest", "bands").join(texts, ["digest", "id"], "left_semi").dropDuplicates(["id"])
    own.select("id", F.explode("bands").alias("bucket")).write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = buckets.join(shared, "bucket")
    # The text that meets the most others is most often the one that they were made from.
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    members.join(met, "id").select("bucket", "id", "met").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    write_bags(docs.select("doc_id", "text", text_key()).select(row_id, "text"), members.select("id").distinct(), f"{folder}/bags")
    stored = spark.read.parquet(f"{folder}/bags")
    centre = members.groupBy("bucket").agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("centre"))
    stars = members.join(centre, "bucket").where("id <> centre")
    stars = stars.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    verified(stars, stored, least).write.parquet(f"{folder}/stars")

    stars = components(spark.read.parquet(f"{folder}/stars"))
    members = members.join(stars, "id", "left").withColumn("class", F.coalesce("component", "id"))
    mixed = members.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"))
    mixed = members.select("bucket", "id", "class").join(mixed.where("low < high and n > 2"), "bucket", "left_semi")
    linked_blocks(mixed, stored, least).write.parquet(f"{folder}/rest")
    classes = components(stars.toDF("a", "b").union(spark.read.parquet(f"{folder}/rest")))

    classed = texts.join(classes, "id", "left").select("digest", "first", F.coalesce("component", "id").alias("class"))
    classed.write.parquet(f"{folder}/classed")
    classed = spark.read.parquet(f"{folder}/classed")
    names = classed.groupBy("class").agg(F.min("first").alias("class_id"))
    classed.join(names, "class").select("digest", "class_id").write.parquet(f"{folder}/classes")
    found = signed.select("doc_id", "text_key", "digest").join(spark.read.parquet(f"{folder}/classes"), "digest", "left")
    kept = F.coalesce(F.col("class_id") == F.col("doc_id"), F.lit(True))
    class_id = F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id")
    kept = F.when(F.col("doc_id").isNull(), True).otherwise(kept).alias("kept")
    return found.select("doc_id", class_id, kept, *["text_key"] * keyed)
