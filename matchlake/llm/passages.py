"""Stretches of text that may occur elsewhere, found without comparing texts.

Every window of a fixed length picks an anchor inside it by content alone (the
smallest hash), so equal windows pick the same one. Neighbouring windows with
one anchor form a run. A window can only repeat if its anchor's hash does, and
all windows that repeat it lie in runs with that hash.

Runs travel as packed arrays of a few numbers. Those that are equal as a whole
are settled by these alone; text is cut out only where runs differ but may share
a window, once for each different run. Short strings recur by chance, the more so
the more text there is; so runs must share a piece nearly as long as a window, not
just the anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from matchlake.llm.text_arrays import BASE, byte_blocks, mix, powers, substring_hashes
from matchlake.plans.workspace import shuffles_removed

#: Anchors in more different runs than this have their windows dealt to all tasks, each by its own digest.
COMMON = 1000
#: Stands for a missing ``doc_id``: no document is later.
LAST = (1 << 63) - 1
#: Windows with one anchor are told apart by where it lies in them, in so many ranges.
PIECES = 4
ENTRY = np.dtype(
    [("key", "<u4"), ("mark", "<u8"), ("doc", "<i8"), ("tag", "<i4"), ("number", "<u4"), ("pieces", "<u2", (PIECES,))]
)
#: About as many bytes are hashed at once; each takes over a hundred more meanwhile.
BLOCK = 1 << 19
REPEATS, CUT, SPREAD = 1, 2, 4


@dataclass
class Units:
    """The bytes or words of a block of texts.

    ``start`` and ``end`` place each unit in the block's bytes, ``first`` has the first unit of each text,
    ``anchors`` the hash that each unit has as an anchor, and ``codes`` its hash as content.
    """

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    anchors: np.ndarray
    codes: np.ndarray


@dataclass
class Runs:
    """Runs of a block in order: text, anchor hash, hash of the whole run, and its anchor and windows in the text.

    ``pieces`` has short hashes of what all windows with the anchor in one range of places have in common (0: no such
    window). Runs that share a window share one of them.
    """

    row: np.ndarray
    key: np.ndarray
    mark: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    pieces: np.ndarray

    @property
    def number(self) -> np.ndarray:
        """Each run's number within its text."""
        return np.arange(len(self.row)) - np.searchsorted(self.row, self.row)


def find_runs(units: Units, window: int, anchor: int) -> Runs:
    """The runs of windows of ``window`` units, each with an anchor of ``anchor`` units."""
    span, sizes = window - anchor + 1, np.diff(units.first)
    windows = np.maximum(sizes - window + 1, 0)
    if not windows.any():
        return Runs(*(np.zeros(0, np.int64) for _ in range(6)), np.zeros((0, PIECES), np.uint16))
    # The upper half of a hash decides, the position in the lower half breaks ties and says which one it was.
    least = units.anchors & np.uint64(0xFFFFFFFF00000000) | np.arange(len(units.anchors), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(units.anchors) - span + 1], least[span - width :])
    row = np.repeat(np.arange(len(sizes)), windows)
    at = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows) + units.first[row]
    chosen = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])]))
    low, high = at[starts], at[np.append(starts[1:], len(at)) - 1]
    row, chosen = row[starts], chosen[starts]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(units.codes * powers(BASE, len(units.codes)), dtype=np.uint64)])
    mark = substring_hashes(sums, low, high + window)
    pieces, step = np.zeros((len(row), PIECES), np.uint16), -(-span // PIECES)
    for k, least_before in enumerate(range(0, span, step)):
        most_before = min(least_before + step, span) - 1
        held = np.flatnonzero((chosen - high <= most_before) & (chosen - low >= least_before))
        piece = substring_hashes(sums, chosen[held] - least_before, chosen[held] - most_before + window)
        pieces[held, k] = mix(piece) % np.uint64(0xFFFF) + np.uint64(1)
    begin = units.first[row]
    return Runs(row, units.anchors[chosen], mark, chosen - begin, low - begin, high - begin, pieces)


def by_byte(entries: np.ndarray) -> bytes:
    """Entries with all their first bytes first, then all second ones: the many zeros then compress well."""
    return entries.view(np.uint8).reshape(len(entries), ENTRY.itemsize).T.tobytes()


def from_bytes(packed: pa.Scalar) -> np.ndarray:
    """The entries that :func:`by_byte` packed."""
    data = np.frombuffer(packed.as_buffer(), np.uint8).reshape(ENTRY.itemsize, -1)
    return np.ascontiguousarray(data.T).view(ENTRY).ravel()


def may_share(key: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Whether each of some different runs has a piece in common with another one of its anchor."""
    alike = np.zeros(len(key), bool)
    for k in range(PIECES):
        held = np.flatnonzero(pieces[:, k])
        _, same, n = np.unique(key[held] << 16 | pieces[held, k], return_inverse=True, return_counts=True)
        alike[held] |= n[same] > 1
    return alike


def identified(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``doc`` and ``tag``, which tells rows of one ``doc_id`` apart by their text, ``text`` (null: empty) and ``row``.

    ``row`` holds the ``carried`` columns, out of the way of the names used here.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in carried] or [F.lit(None).cast("boolean").alias("none")])
    text = F.coalesce("text", F.lit(""))
    doc = F.coalesce("doc_id", F.lit(LAST)).alias("doc")
    return docs.select("doc_id", doc, F.hash(text).alias("tag"), text.alias("text"), row.alias("row"))


def shared_runs(docs: DataFrame, find: Callable[[np.ndarray, np.ndarray], tuple[Units, Runs]], earlier: bool):
    """``doc, tag, states``: for each text, its runs that others share, as ``8 * number + state``.

    The state says whether all of the run ``REPEATS``, whether it is to be ``CUT`` out to be compared with runs that
    differ from it but may share a window, and whether these are so many that its windows are to be ``SPREAD``. With ``earlier``, only runs
    of smaller documents count as repeated.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tag = batch.column("doc").to_numpy(), batch.column("tag").to_numpy()
            found = [np.zeros(0, ENTRY)]
            for begin, data, offsets in byte_blocks(batch.column("text"), BLOCK):
                runs = find(data, offsets)[1]
                entries = np.zeros(len(runs.row), ENTRY)
                entries["key"], entries["mark"], entries["number"] = runs.key >> np.uint64(32), runs.mark, runs.number
                entries["doc"], entries["tag"] = doc[runs.row + begin], tag[runs.row + begin]
                entries["pieces"] = runs.pieces
                found.append(entries)
            entries = np.concatenate(found)
            part = entries["key"] % parts
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [by_byte(entries[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), pa.array(rows)], ["part", "runs"])

    def compare(table: pa.Table) -> pa.Table:
        entries = np.concatenate([from_bytes(r) for r in table["runs"]])
        entries = entries[np.argsort(entries["key"], kind="stable")]
        key = np.concatenate([[0], np.cumsum(entries["key"][1:] != entries["key"][:-1])])[: len(entries)]
        shared = np.bincount(key)[key] > 1 if len(key) else np.zeros(0, bool)
        entries, key = entries[shared], key[shared]
        order = np.lexsort((entries["number"], entries["tag"], entries["doc"], entries["mark"], key))
        entries, key = entries[order], key[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (entries["mark"][1:] != entries["mark"][:-1])])[: len(key)]
        group = np.cumsum(new) - 1
        alike = may_share(key[new], entries["pieces"][new].astype(np.int64))
        different = np.bincount(key[new], alike)[key] if len(key) else key
        if earlier:
            first = entries["doc"] == entries["doc"][new][group]
            repeats = ~first
        else:
            first, repeats = new, np.bincount(group)[group] > 1 if len(group) else new
        state = repeats * REPEATS + (first & alike[group]) * CUT + (different > COMMON) * SPREAD
        used = (state & (REPEATS | CUT)) > 0
        entries, state = entries[used], state[used]
        columns = [pa.array(np.ascontiguousarray(entries[c])) for c in ("doc", "tag")]
        return pa.table([*columns, pa.array(entries["number"].astype(np.int64) * 8 + state)], ["doc", "tag", "state"])

    rows = docs.select("doc", "tag", "text").mapInArrow(packed, "part int, runs binary")
    states = rows.groupBy("part").applyInArrow(compare, "doc long, tag int, state long")
    return states.groupBy("doc", "tag").agg(F.collect_set("state").alias("states"))


STRINGS = "doc long, tag int, low int, end int, key long, at int, copies int, string binary"


def write_strings(docs: DataFrame, find: Callable, window: int, clean: Callable, earlier: bool, path: str) -> None:
    """Write what the shared runs of each text say: spans that repeat, and strings that must be compared.

    A span has ``doc, tag, low, end`` in units. A string also has the ``key`` of its anchor, ``at`` (the anchor's
    place in it) and ``copies`` (2 if it is known to repeat); ``clean`` makes equal units equal bytes. Runs of common
    anchors have no key and give the digest of each window.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data, offsets in byte_blocks(batch.column("text"), BLOCK):
                rows, (units, runs) = [], find(data, offsets)
                text, first = data.tobytes(), np.searchsorted(runs.row, np.arange(len(offsets)))
                for i in range(len(offsets) - 1):
                    owner = tuple(batch.column(c)[begin + i].as_py() for c in ("doc", "tag"))
                    states = np.sort(batch.column("states")[begin + i].values.to_numpy())
                    chosen, unit = first[i] + (states >> 3), units.first[i]
                    whole = chosen[(states & REPEATS) > 0]
                    # Neighbouring runs that repeat give one span.
                    ends = np.flatnonzero(np.append(np.diff(whole) != 1, True)) if len(whole) else whole
                    starts = np.concatenate([[0], ends[:-1] + 1]) if len(whole) else whole
                    for a, b in zip(runs.low[whole[starts]].tolist(), runs.high[whole[ends]].tolist(), strict=True):
                        rows.append((*owner, a, b + window, None, None, None, None))
                    for run, state in zip(chosen.tolist(), states.tolist(), strict=True):
                        if not state & CUT:
                            continue
                        low, high, anchor = int(runs.low[run]), int(runs.high[run]), int(runs.anchor[run])
                        copies, key = 1 + (state & REPEATS), int(runs.key[run] >> np.uint64(32))
                        for p in range(low, high + 1) if state & SPREAD else (low,):
                            end = p + window if state & SPREAD else high + window
                            string = clean(text[units.start[unit + p] : units.end[unit + end - 1]])
                            if state & SPREAD:
                                string, key = hashlib.blake2b(string, digest_size=16).digest(), None
                            rows.append((*owner, p, end, key, anchor - p, copies, string))
                columns = zip(*rows, strict=True) if rows else [()] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema.names)

    kinds = {"doc": pa.int64(), "key": pa.int64(), "string": pa.binary()}
    schema = pa.schema([(c, kinds.get(c, pa.int32())) for c in ("doc", "tag", "low", "end", "key", "at", "copies", "string")])
    held = docs.select("doc", "tag", "text").join(shared_runs(docs, find, earlier), ["doc", "tag"])
    strings = held.mapInArrow(cut, STRINGS).withColumn("mark", F.xxhash64("string"))
    with shuffles_removed(docs.sparkSession):  # they hold all texts
        strings.write.parquet(path)
