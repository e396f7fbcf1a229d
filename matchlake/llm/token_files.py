"""Token ids in directly addressable codes.

An id is split into chunks of 8 bits. The first level holds the lowest chunk of
every id, with a bit that says whether more follow; the next level holds the
next chunk of only those ids, and so on. A rank directory over the bits finds
an id's place in the next level, so any token can be read without decoding its
neighbours.

A token table is a Parquet folder with one row per segment of documents in
ascending id order: ``part`` and ``before`` (ids before the segment in its
part), the documents' ids and sizes, and the levels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from matchlake.llm.ordered import range_bounds, range_of
from matchlake.llm.tokens import encoder

SEGMENT_IDS = 1 << 19
RANK_BYTES = 64
LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT = pa.schema(
    [("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
    + [("sizes", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL))]
)
SEGMENT_DDL = (
    "part int, before long, n_ids long, doc_ids array<long>, sizes array<long>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


def encode(ids: np.ndarray) -> list[dict]:
    """The levels of an array of unsigned ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANK_BYTES)) if len(bits) else bits
        ranks = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[:-1].astype("<u4")
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> np.uint32(8)
    return levels


def decode(levels: list[dict]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        higher = ids
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids), bitorder="little").view(bool)
        ids[more] |= higher << np.uint32(8)
    return ids


def token_at(levels: list[dict], at: int) -> int:
    """One id, read through the rank directories alone."""
    found = 0
    for depth, level in enumerate(levels):
        found |= level["chunks"][at] << (8 * depth)
        bits, byte = level["more"], at // 8
        if not bits[byte] >> (at % 8) & 1:
            return found
        block = byte // RANK_BYTES
        before = int.from_bytes(bits[block * RANK_BYTES : byte], "little").bit_count()
        before += (bits[byte] & ((1 << (at % 8)) - 1)).bit_count()
        at = before + int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little")
    return found


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode whole texts (null: empty), end each with ``end_id`` and write them in ascending ``doc_id`` order.

    Each task writes one range of ids, so segments follow each other by ``part`` and ``before``. A null id comes
    first; rows with one id are ordered by text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bounds = range_bounds(docs, "doc_id")
    ranged = docs.withColumn("part", range_of("doc_id", bounds)).repartitionById(len(bounds) + 1, F.col("part"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, before, part = encoder(tokenizer).ids, 0, 0
        doc_ids, found, n = [], [], 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "before": before, "n_ids": n, "doc_ids": doc_ids, "sizes": list(map(len, found))}
            return pa.RecordBatch.from_pylist([row | {"levels": encode(np.concatenate(found))}], SEGMENT)

        for batch in batches:
            for doc_id, text, number in zip(*batch.columns, strict=True):
                part = number.as_py()
                doc_ids.append(doc_id.as_py())
                found.append(np.append(ids_of(text.as_py()), np.uint32(end_id)))
                n += len(found[-1])
                if n >= SEGMENT_IDS:
                    yield segment()
                    before += n
                    doc_ids, found, n = [], [], 0
        if found:
            yield segment()

    ranged.sortWithinPartitions("doc_id", "text").mapInArrow(segments, SEGMENT_DDL).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token table: ``doc_id``, ``start`` (ids of all documents before it) and its ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts, total = [], 0
    for part, n in totals:  # one row for each task that wrote
        starts.append((part, total))
        total += n
    starts = spark.createDataFrame(starts, "part int, part_start long")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in map(dict, (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))):
                ids, ends = decode(row["levels"]), np.cumsum(row["sizes"])
                begins = ends - row["sizes"]
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(begins, ends, strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["start"]), pa.array(texts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    placed = segments.join(F.broadcast(starts), "part").select(
        (F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "sizes", "levels"
    )
    return placed.mapInArrow(documents, "doc_id long, start long, ids binary")


def token_digests(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the unsigned CRC-32 of each document's ids."""
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return documents.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def crc(ids: np.ndarray) -> int:
    """The same checksum of an array of ids."""
    return zlib.crc32(ids.astype("<u4").tobytes())
