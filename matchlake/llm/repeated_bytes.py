"""Removal of long repeated strings with a sparse suffix array.

Only suffixes at anchors whose hash repeats are sorted (see ``passages``). Two
suffixes are compared through prefix hashes: a binary search finds how far they
agree, so a comparison in the merge sort takes logarithmic time. Neighbours in
the order share the longest extensions to the right; the same search finds how
far they agree to the left. What is to be removed is then verified byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from matchlake.llm.passages import Runs, Units, find_runs, identified, write_strings
from matchlake.llm.text_arrays import BASE, BASE_INVERSE, BYTE_CODES, mix, powers, prefix_hashes, substring_hashes
from matchlake.plans.workspace import run_folder

LENGTH = 200
ANCHOR = 64
#: About as many strings are sorted together.
SHARD_STRINGS = 5_000


def byte_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[Units, Runs]:
    """The bytes of a block and the runs of its ``length``-byte windows."""
    at = np.arange(len(data))
    starts = at[: max(0, len(data) - ANCHOR + 1)]
    anchors = mix(substring_hashes(prefix_hashes(data), starts, starts + ANCHOR))
    units = Units(at, at + 1, offsets, anchors, BYTE_CODES[data])
    return units, find_runs(units, length, ANCHOR)


class Suffixes:
    """Strings laid end to end, each with a place ``at`` in it whose suffix is sorted."""

    def __init__(self, strings: list[bytes], at: np.ndarray, salt: int = 0):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.end = np.cumsum([len(s) for s in strings])
        self.begin = self.end - [len(s) for s in strings]
        self.at = self.begin + at
        codes = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(1000 * salt))[self.data]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(BASE, len(codes)), dtype=np.uint64)])
        self.back = powers(BASE_INVERSE, len(self.sums))

    def agree(self, i: np.ndarray, j: np.ndarray, to_right: bool = True) -> np.ndarray:
        """How many bytes from their places on, or before them, two strings have in common."""
        a, b = self.at[i], self.at[j]
        room = np.minimum(self.end[i] - a, self.end[j] - b) if to_right else np.minimum(a - self.begin[i], b - self.begin[j])
        low, high = np.zeros(len(a), np.int64), room
        while (low < high).any():
            middle = (low + high + 1) // 2
            p, q = (a, b) if to_right else (a - middle, b - middle)
            one = (self.sums[p + middle] - self.sums[p]) * self.back[p]
            same = one == (self.sums[q + middle] - self.sums[q]) * self.back[q]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def less(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether suffix ``i`` sorts before suffix ``j``; of equal ones, whether it has the smaller number."""
        n = self.agree(i, j)
        p, q = self.at[i] + n, self.at[j] + n
        over = (p >= self.end[i]).astype(int) - (q >= self.end[j])
        last = len(self.data) - 1
        byte = self.data[np.minimum(p, last)].astype(int) - self.data[np.minimum(q, last)]
        order = np.where(over != 0, -over, np.where(p >= self.end[i], 0, byte))
        return np.where(order == 0, i < j, order < 0)

    def order(self) -> np.ndarray:
        """The numbers of all suffixes in ascending order, by a merge sort that merges all runs of a length at once."""
        order, width = np.arange(len(self.at)), 1
        while width < len(order):
            place = np.arange(len(order))
            run = place // width
            other = (run ^ 1) * width
            low, high = np.minimum(other, len(order)), np.minimum(other + width, len(order))
            start = low.copy()
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                after = self.less(order[middle], order[open_])
                low[open_] = np.where(after, middle + 1, low[open_])
                high[open_] = np.where(after, high[open_], middle)
            merged = np.empty_like(order)
            merged[(run // 2) * 2 * width + place % width + low - start] = order
            order, width = merged, 2 * width
        return order


def repeated_part(strings: list[bytes], at: np.ndarray, copies: np.ndarray, length: int = LENGTH, salt: int = 0):
    """For each string, how many bytes before and after its place lie in ``length`` bytes that also occur elsewhere.

    ``copies`` says how often each string occurs; one that occurs twice repeats as a whole.
    """
    s = Suffixes(strings, at, salt)
    left, right = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    order = s.order()
    next_to = s.agree(order[:-1], order[1:])
    i, common, partners = np.arange(len(order) - 1), next_to, []
    distance = 1
    while len(i := i[common >= ANCHOR]):
        common = common[common >= ANCHOR]
        a, b = order[i], order[i + distance]
        before = s.agree(a, b, to_right=False)
        far = before + common >= length
        for one, two in ((a[far], b[far]), (b[far], a[far])):
            better = (before[far] > left[one]) | (common[far] > right[one])
            partners.append((one[better], two[better], before[far][better], common[far][better]))
            left[one], right[one] = np.maximum(left[one], before[far]), np.maximum(right[one], common[far])
        distance += 1
        inside = i + distance < len(order)
        i, common = i[inside], np.minimum(common[inside], next_to[i[inside] + distance - 1])
    if not all(verified(s, *group) for group in partners):
        return repeated_part(strings, at, copies, length, salt + 1)
    whole = copies > 1
    return np.where(whole, at, left), np.where(whole, s.end - s.at, right)


def verified(s: Suffixes, a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> bool:
    """Whether the bytes that the hashes call equal are."""
    sizes = left + right
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return bool((s.data[np.repeat(s.at[a] - left, sizes) + step] == s.data[np.repeat(s.at[b] - left, sizes) + step]).all())


def repeated_strings(strings: DataFrame, length: int) -> DataFrame:
    """``key, mark, left, right``: of each distinct string, how much around its anchor repeats elsewhere."""
    shards = strings.count() // SHARD_STRINGS + 1
    distinct = strings.groupBy("key", "mark", "string").agg(F.sum("copies").alias("n"), F.min("at").alias("at"))
    single = distinct.where("key is null and n > 1").select("key", "mark", "at", (length - F.col("at")).alias("right"))

    def sort(table: pa.Table) -> pa.Table:
        strings, at, n = table["string"].to_pylist(), table["at"].to_numpy(), table["n"].to_numpy()
        left, right = repeated_part(strings, at.astype(np.int64), n, length)
        table = table.select(["key", "mark"]).append_column("left", pa.array(left.astype(np.int32)))
        return table.append_column("right", pa.array(right.astype(np.int32)))

    shard = F.pmod("key", F.lit(shards)).alias("shard")
    rest = distinct.where("key is not null").groupBy(shard)
    return rest.applyInArrow(sort, "key long, mark long, left int, right int").where("right > 0").union(single)


def remove_repeated(docs: DataFrame, length: int = LENGTH, carried: Sequence[str] = ()) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes (null: empty). Strings may overlap each other and occur in one document or in several;
    they are judged on the texts as given. One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept`` (the remaining text, without characters that lost a part),
    ``kept_sha256`` (of all remaining bytes) and ``row``, which holds the ``carried`` columns.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeated-bytes")
    docs = identified(docs, carried)
    write_strings(docs, lambda data, offsets: byte_runs(data, offsets, length), length, bytes, False, f"{folder}/strings")
    found = spark.read.parquet(f"{folder}/strings")
    strings = found.where("string is not null")
    parts = repeated_strings(strings, length)
    same = strings["key"].eqNullSafe(parts["key"]) & (strings["mark"] == parts["mark"])
    anchor = F.col("low") + F.col("at")
    partly = strings.join(parts, same).select("doc", "tag", anchor - F.col("left"), anchor + F.col("right"))
    spans = found.where("string is null").select("doc", "tag", "low", "end").union(partly)
    spans = spans.groupBy("doc", "tag").agg(F.collect_set(F.struct("low", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [cut_spans(t.as_py(), s.as_py() or []) for t, s in zip(*batch.columns[2:], strict=True)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], schema.names)

    held = docs.join(spans, ["doc", "tag"], "left").select("row", "doc_id", F.col("text").cast("binary"), "spans")
    schema = held.select("row", "doc_id").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    schema = schema.add("kept", "string").add("kept_sha256", "string")
    return held.mapInArrow(remove, schema)


def cut_spans(text: bytes, spans: list[dict]) -> tuple[int, int, int, str, str]:
    """Sizes, number of maximal runs removed and what is left of a text without its spans."""
    kept, end, n = [], -1, 0
    for start, stop in sorted((s["low"], s["end"]) for s in spans):
        if start > end:
            kept.append(text[max(end, 0) : start])
            n += 1
        end = max(end, stop)
    kept = b"".join([*kept, text[max(end, 0) :]])
    return len(text), len(text) - len(kept), n, kept.decode(errors="ignore"), hashlib.sha256(kept).hexdigest()
