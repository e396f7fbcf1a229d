"""Bottom-k sketches of shingle hashes.

A sketch keeps the ``k`` smallest distinct hashes of a text's five-word
shingles. Sketches of parts merge into the sketch of the whole, and two
sketches estimate resemblance, containment and the number of shingles.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from matchlake.llm.ordered import range_bounds, range_of
from matchlake.llm.text_arrays import byte_blocks, shingle_hashes

SKETCH_SIZE = 128


def text_sketches(texts: pa.Array, k: int = SKETCH_SIZE) -> list[np.ndarray]:
    """The sketch of each text: ascending hashes, at most ``k``; none for a text without words."""
    found = []
    for _, data, offsets in byte_blocks(texts):
        hashes, first = shingle_hashes(data, offsets)
        found += [np.unique(hashes[a:b])[:k] for a, b in zip(first[:-1], first[1:], strict=True)]
    return found


def merge(sketches: list[np.ndarray], k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of all parts together."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *sketches]))[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles among all of both; 1 for two texts without any."""
    union = merge([a, b], k)
    return float(np.isin(union, np.intersect1d(a, b, True)).mean()) if len(union) else 1.0


def distinct_shingles(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) / (float(a[k - 1]) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, k) * distinct_shingles(merge([a, b], k), k)
    return min(1.0, common / distinct_shingles(a, k))


def to_text(sketch: np.ndarray) -> str:
    """A sketch as base64 of its big-endian hashes."""
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), ">u8").astype(np.uint64)


def fingerprint(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and the estimated number of distinct shingles of each text (null: empty)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_sketches(batch.column("text"), k)
            columns = [batch.column("doc_id"), pa.array(map(to_text, found), pa.string())]
            columns.append(pa.array([distinct_shingles(s, k) for s in found], pa.float64()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", "n_shingles"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, fingerprint string, n_shingles double")


EDITED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_with_edited(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """How far a fingerprint moves when the last quarter of a text is replaced.

    The last ``floor(n / 4)`` code points of a text give way to the first as many of the next document in
    ascending ``doc_id`` (after the last: the first). Rows with one id are ordered by text; a null id comes
    first, a null text is empty. Texts move once, to the task of their id range; the first document of a range
    also goes to the range before it, so no task needs another's rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranged = docs.withColumn("part", range_of("doc_id", bounds := range_bounds(docs, "doc_id")))
    firsts = ranged.groupBy("part").agg(F.min("doc_id"), F.max(F.col("doc_id").isNull())).orderBy("part").collect()
    # One row a range: its first id, and the range before it, which needs that document too.
    needed = [(part, None if null else first, firsts[at - 1][0]) for at, (part, first, null) in enumerate(firsts)]
    needed = docs.sparkSession.createDataFrame(needed, "part int, first long, before int")
    is_first = (ranged["part"] == needed["part"]) & ranged["doc_id"].eqNullSafe(needed["first"])
    own = F.struct(ranged["part"].alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("before").alias("part"), F.lit(True).alias("guest"))
    spread = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, guest))
    rows = ranged.join(F.broadcast(needed), is_first, "left").select("doc_id", "text", F.explode(spread).alias("to"))
    dealt = rows.repartitionById(len(bounds) + 1, F.col("to.part"))
    dealt = dealt.select("doc_id", "text", "to.guest").sortWithinPartitions("guest", "doc_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, whose next document isn't known yet
        done = False
        for batch in batches:
            for part in pieces(batch):
                if done:
                    continue
                rows = list(zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "guest")), strict=True))
                guest = next((i for i, row in enumerate(rows) if row[2]), None)
                done = guest is not None
                rows = ([held] if held else []) + (rows[: guest + 1] if done else rows)
                held = rows[-1]
                if len(rows) > 1:
                    yield edited_rows(rows, k)

    return dealt.mapInArrow(compare, EDITED)


def pieces(batch: pa.RecordBatch, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``most`` bytes of text."""
    for row, _, offsets in byte_blocks(batch.column("text"), most):
        yield batch.slice(row, len(offsets) - 1)


def edited_rows(rows: list[tuple], k: int) -> pa.RecordBatch:
    """The result for all rows but the last, each compared with the one after it."""
    texts = [row[1] for row in rows]
    edited = [a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(texts, texts[1:], strict=False)]
    own, changed = text_sketches(pa.array(texts), k), text_sketches(pa.array(edited, pa.string()), k)
    columns = {
        "doc_id": pa.array([row[0] for row in rows[:-1]], pa.int64()),
        "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
        "edited_sha256": pa.array(hashlib.sha256(t.encode()).hexdigest() for t in edited),
        "fingerprint": pa.array(map(to_text, own[:-1])),
        "edited_fingerprint": pa.array(map(to_text, changed)),
        "near_edited": pa.array([resemblance(a, b, k) for a, b in zip(own, changed, strict=False)]),
        "near_next": pa.array([resemblance(a, b, k) for a, b in zip(own, own[1:], strict=False)]),
    }
    return pa.RecordBatch.from_pydict(columns)
