"""A trie of conversations by their turns: which openings they share, and what a cache of shared openings saves.

Conversations are sorted by the digests of their turns, so those that begin alike stand together. Each pair of
neighbours gives a candidate, their longest common prefix. A sparse table answers range-minimum queries over these
lengths, and each candidate binary-searches on its own how far to the left and to the right its prefix reaches. These
extents are the members of the trie's nodes.

The order is cut into ranges of conversations, one for each task. A prefix that reaches across a cut gets a part of
its sums from each range, and the parts are added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from matchlake.plans.workspace import run_folder

KEY = 16  # bytes of a turn's digest
SAMPLED_A_RANGE = 20
IDS_A_ROW = 1000
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = (
    "kind string, part int, node binary, parent binary, place long, ids string, conv_id long, depth long, "
    "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
COLUMNS = ("conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256")


def sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows ``conv_id, turn, role, text``: each turn's digest and number of words, in order.

    Turns go by ``turn``, null first, and repeated numbers by role and digest. A null role or text is empty. Rows
    without ``conv_id`` are left out. Texts are digested where they are read and don't move.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("key")
    n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words")
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), key, n_words).alias("turn")
    )
    in_order = F.array_sort(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(in_order.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["n_words"].alias("n_words"))).alias("turns")
    )


def nodes(found: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the :func:`sequences` in ``found``, each of which counts once.

    ``conv_id`` is the smallest member and ``depth`` the number of turns; ``parent_conv_id`` is the ``conv_id`` of the
    prefix with one turn less. ``n_convs`` counts members, ``n_children`` prefixes with one turn more, ``n_leaves``
    those in the subtree that nothing continues. ``saved_tokens`` adds up over the subtree the words of each prefix's
    last turn, for every member but the first. ``ends_sha256`` digests the ids of members that end here, in order and
    joined by commas. The root has no turns. Without conversations there are no nodes.
    """
    spark, folder = found.sparkSession, run_folder(found.sparkSession, "trie")
    found.mapInArrow(pack, "conv_id long, path binary, words binary").write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    cuts = range_cuts(paths)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            part = pa.array([bisect_right(cuts, row) for row in rows], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, part], [*batch.schema.names, "part"])

    def build(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        part = key[0].as_py()
        return range_nodes(part, rows, cuts[part][0] if part < len(cuts) else None)

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, words binary, part int")
    dealt.groupBy("part").applyInArrow(build, NODE).write.parquet(f"{folder}/nodes")
    return joined(spark.read.parquet(f"{folder}/nodes"))


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's digests and numbers of words as bytes."""
    for batch in batches:
        out = [(b"".join(t["key"] for t in turns), np.array([t["n_words"] for t in turns], np.int64).tobytes())
               for turns in batch.column("turns").to_pylist()]
        columns = [pa.array([row[at] for row in out], pa.binary()) for at in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", "path", "words"])


def range_cuts(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Conversations with which the ranges after the first begin, as many as the session has shuffle partitions.

    They come from a sample of ``SAMPLED_A_RANGE`` rows a range. Copies of one conversation are told apart by their
    id, so a range never has to hold all of them.
    """
    ranges = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, paths.count() // (SAMPLED_A_RANGE * ranges))
    sample = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0).select("path", "conv_id").collect()
    rows = sorted((bytes(row["path"]), row["conv_id"]) for row in sample)
    return sorted({rows[len(rows) * k // ranges] for k in range(1, ranges)}) if rows else []


def common_turns(a: bytes, b: bytes) -> int:
    """The length of the longest common prefix, in turns."""
    low, high = 0, min(len(a), len(b)) // KEY
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low * KEY : middle * KEY] == b[low * KEY : middle * KEY] else (low, middle - 1)
    return low


class RangeMinimum:
    """A sparse table: the minimum of every stretch whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << len(self.rows) - 1 <= len(values):
            last, half = self.rows[-1], 1 << len(self.rows) - 1
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each stretch from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        found = np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] - (1 << k) + 1])
        return found

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last sequence that share the ``depth``-turn prefix of sequence ``at``.

        Value ``i`` is what sequences ``i - 1`` and ``i`` have in common. Each search halves its stride on its own.
        """
        left, right, size = at.copy(), at.copy(), len(self.rows[0])
        for k in reversed(range(len(self.rows))):
            row, step = self.rows[k], 1 << k
            start = left - step + 1
            left = np.where((start >= 0) & (row[np.maximum(start, 0)] >= depth), left - step, left)
            start = right + 1
            fits = start + step <= size
            right = np.where(fits & (row[np.where(fits, start, 0)] >= depth), right + step, right)
        return left, right


def range_nodes(part: int, rows: pa.Table, following: bytes | None) -> pa.Table:
    """The nodes of one range of conversations; ``following`` is the path with which the next range begins.

    Nodes that may reach into other ranges are ``open``: their sums are a part of the whole. What exists once, such
    as a child, is counted in the last range that it reaches. ``ends`` rows hold ids of conversations that end at an
    open node.
    """
    order = sorted(zip(rows["path"].to_pylist(), rows["conv_id"].to_pylist(), rows["words"].to_pylist(), strict=True))
    ids = np.array([row[1] for row in order], np.int64)
    starts = np.array([k for k in range(len(order)) if not k or order[k][0] != order[k - 1][0]])
    paths, counts = [order[k][0] for k in starts], np.append(starts, len(order))
    words = np.frombuffer(b"".join(order[k][2] for k in starts), np.int64)
    lengths = np.array([len(path) // KEY for path in paths])
    first_word = np.cumsum(lengths) - lengths

    common = np.array([-1, *map(common_turns, paths, paths[1:]), -1])
    shared, smallest = RangeMinimum(common), RangeMinimum(np.minimum.reduceat(ids, starts))
    # Candidates: what neighbours have in common, and every whole sequence.
    run = np.arange(len(paths))
    left, right = shared.extents(np.concatenate([run[1:], run]), np.concatenate([common[1:-1], lengths]))
    reach = np.concatenate([common[1:-1], lengths])
    found = np.unique(np.column_stack([left, right, -reach]), axis=0)
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))]
    # Shorter prefixes down to the parent's have the same members.
    above = np.maximum(common[found[:, 0]], common[found[:, 1] + 1])
    each = -found[:, 2] - above
    left, right = np.repeat(found[:, 0], each), np.repeat(found[:, 1], each)
    depth = np.repeat(above + 1, each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    order_of = np.lexsort((depth, left))  # parents come before their subtrees, which follow without a gap
    left, right, depth = left[order_of], right[order_of], depth[order_of]

    onward = common_turns(paths[-1], following) if following is not None else -1
    continued = (right == len(paths) - 1) & (depth <= onward)
    is_open = continued | ((left == 0) if part else np.zeros(len(left), bool))
    n_convs = counts[right + 1] - counts[left]
    last_words = np.where(depth > 0, np.append(words, 0)[np.minimum(first_word[left] + depth - 1, len(words))], 0)
    is_leaf = (left == right) & (depth == lengths[left]) & ~continued
    after = np.searchsorted(left, right, "right")

    def subtree(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[after] - sums[:-1]

    parent_left, parent_right = shared.extents(left, np.maximum(depth - 1, 0))
    scale = int(depth.max()) + 1
    parent = np.searchsorted(left * scale + depth, parent_left * scale + depth - 1)
    has_parent = depth > 0
    conv_id = smallest.of(left, right)
    children = np.bincount(parent[has_parent & ~continued], minlength=len(left))

    # Names of open nodes, which all lie on the way to the first or to the last sequence.
    names = {0: prefix_names(paths[0], lengths[0]), len(paths) - 1: prefix_names(paths[-1], lengths[-1])}

    def name(at: int) -> bytes:
        return names[0 if left[at] == 0 else len(paths) - 1][depth[at]]

    parent_open = has_parent & is_open[np.where(has_parent, parent, 0)]
    ends_here = depth == lengths[left]
    ends, more = [], []
    for at in range(len(left)):
        own = ids[counts[left[at]] : counts[left[at] + 1]].tolist() if ends_here[at] else []
        ends.append(hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() if own and not is_open[at] else NO_ENDS)
        if is_open[at]:
            pieces = range(0, len(own), IDS_A_ROW)
            more += [("ends", part, name(at), k, ",".join(map(str, own[k : k + IDS_A_ROW]))) for k in pieces]
    at = range(len(left))
    columns = {
        "kind": pa.array(np.where(is_open, "open", "whole").tolist()),
        "part": pa.array([part] * len(left), pa.int32()),
        "node": pa.array([name(k) if is_open[k] else None for k in at], pa.binary()),
        "parent": pa.array([name(parent[k]) if parent_open[k] else None for k in at], pa.binary()),
        "place": pa.nulls(len(left), pa.int64()),
        "ids": pa.nulls(len(left), pa.string()),
        "conv_id": pa.array(conv_id),
        "depth": pa.array(depth.astype(np.int64)),
        "parent_conv_id": pa.array(conv_id[np.where(has_parent, parent, 0)], mask=~has_parent | parent_open),
        "n_convs": pa.array(n_convs.astype(np.int64)),
        "n_children": pa.array(children.astype(np.int64)),
        "n_leaves": pa.array(subtree(is_leaf).astype(np.int64)),
        "saved_tokens": pa.array(subtree((n_convs - ~continued) * last_words).astype(np.int64)),
        "ends_sha256": pa.array(ends, pa.string()),
    }
    table = pa.table(columns)
    extra = [dict(zip(("kind", "part", "node", "place", "ids"), row, strict=True)) for row in more]
    return pa.concat_tables([table, pa.Table.from_pylist(extra, table.schema)])


def prefix_names(path: bytes, length: int) -> list[bytes]:
    """A digest of each prefix of a path, from none of its turns to ``length``."""
    digest, names = hashlib.blake2b(digest_size=KEY), []
    for depth in range(length + 1):
        names.append(digest.copy().digest())
        digest.update(path[depth * KEY : (depth + 1) * KEY])
    return names


def joined(parts: DataFrame) -> DataFrame:
    """Whole nodes, with the parts of open ones added up.

    There are at most twice as many open rows as ranges times turns. Each range gets its own copy of the parents it
    refers to, so no join has a key with more rows than a range.
    """
    rows = parts.where("kind = 'open'")
    sums = [F.sum(name).cast("long").alias(name) for name in SUMS]
    merged = rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), *sums)
    known = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("known"))
    merged = merged.join(known, "parent", "left").join(end_digests(parts), "node", "left")
    merged = merged.withColumn("parent_conv_id", F.col("known")).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    referred = rows.select("part", F.col("node").alias("parent")).join(known, "parent")
    whole = parts.where("kind = 'whole'").join(referred, ["part", "parent"], "left")
    whole = whole.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "known"))
    return whole.select(*COLUMNS).unionByName(merged.select(*COLUMNS))


def end_digests(parts: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of open nodes where conversations end; a digest takes its ids as a stream, in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(node: bytes, ids) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [ids.hexdigest()]})

        held, ids = None, hashlib.sha256()
        for batch in batches:
            for node, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if held is not None and node != held:
                    yield row(held, ids)
                    ids = hashlib.sha256()
                ids.update(("," if node == held else "").encode() + text.encode())
                held = node
        if held is not None:
            yield row(held, ids)

    rows = parts.where("kind = 'ends'").select("node", "part", "place", "ids")
    in_order = rows.repartition("node").sortWithinPartitions("node", "part", "place")
    return in_order.select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")
