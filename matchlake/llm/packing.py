"""Packing documents into training sequences with a grouping genetic algorithm.

A solution is a set of sequences, and crossover works on whole sequences: the
well-filled ones of one parent are injected into the other, the sequences there
that hold the same pieces dissolve, and the pieces they lose go where they fit
best. Each island evolves its own stretch of the documents' order. Sequences
that are full stay; the others migrate whole to fewer islands, each again a
stretch of that order, where they are packed anew, until one island is left.
A sequence is numbered by the place of its first piece in the order.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from matchlake.llm.ordered import range_bounds, range_of
from matchlake.llm.token_files import crc
from matchlake.llm.tokens import encoder
from matchlake.plans.workspace import run_folder

SEQUENCE_TOKENS = 2048
ISLAND_PIECES = 4096
FULL = 0.998
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECE}, place long, sequence_id long, offset long, settled boolean"
Groups = list[list[int]]


def best_fit(sizes: list[int], loose: list[int], groups: Groups, capacity: int) -> Groups:
    """Put each loose piece, in the order given, into the fullest group that has room for it."""
    groups = [list(g) for g in groups]
    room = sorted((capacity - sum(sizes[i] for i in g), k) for k, g in enumerate(groups))
    for i in loose:
        at = bisect_left(room, (sizes[i], -1))
        left, k = room.pop(at) if at < len(room) else (capacity, len(groups))
        if k == len(groups):
            groups.append([])
        groups[k].append(i)
        if left > sizes[i]:
            insort(room, (left - sizes[i], k))
    return groups


def fitness(sizes: list[int], groups: Groups, capacity: int) -> float:
    """Higher with fewer groups, and among as many with fuller and emptier ones instead of middling ones."""
    return sum((sum(sizes[i] for i in g) / capacity) ** 2 for g in groups) / max(1, len(groups))


def crossover(sizes: list[int], into: Groups, of: Groups, capacity: int, rng: random.Random) -> Groups:
    """Inject well-filled groups of one parent into the other and place what that displaces."""
    full = [g for g in of if sum(sizes[i] for i in g) >= FULL * capacity and rng.random() < 0.5]
    taken = {i for g in full for i in g}
    kept = [g for g in into if taken.isdisjoint(g)]
    held = taken.union(*kept)
    loose = sorted((i for g in into for i in g if i not in held), key=lambda i: -sizes[i])
    return best_fit(sizes, loose, kept + full, capacity)


def evolve(sizes: list[int], capacity: int, seed: int, given: Groups = (), population: int = 4, births: int = 12):
    """The best grouping found; ``given`` is one to start from. It stops at the least number of groups possible."""
    rng, least = random.Random(seed), -(-sum(sizes) // capacity)
    falling = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    living = [best_fit(sizes, falling, [], capacity)] + ([list(given)] if given else [])
    while len(living) < population and min(map(len, living)) > least:
        order = sorted(falling, key=lambda i: -sizes[i] * rng.uniform(0.7, 1))
        living.append(best_fit(sizes, order, [], capacity))

    def rank(groups: Groups) -> tuple[int, float]:
        return -len(groups), fitness(sizes, groups, capacity)

    for _ in range(births):
        living.sort(key=rank, reverse=True)
        if len(living[0]) <= least or len(living) < 2:
            break
        into, of = rng.sample(range(len(living)), 2)
        living[-1] = crossover(sizes, living[into], living[of], capacity, rng)
    return max(living, key=rank)


def pack_island(rows: pa.Table, capacity: int, last: bool) -> pa.Table:
    """Give each piece of an island a sequence and an offset in it; ``settled`` if the sequence is full.

    Pieces of a sequence follow their ``place``, and the first one's is the number of the sequence.
    """
    sizes, place, given = rows["length"].to_pylist(), rows["place"].to_pylist(), []
    if "sequence_id" in rows.column_names:
        _, number = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)
        given = [[] for _ in range(number.max() + 1)]
        for i, k in enumerate(number.tolist()):
            given[k].append(i)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    settled = np.ones(len(sizes), bool)
    for group in evolve(sizes, capacity, len(sizes), given):
        group, at = sorted(group, key=place.__getitem__), 0
        for i in group:
            sequence[i], offset[i] = place[group[0]], at
            at += sizes[i]
        settled[group] = last or at >= FULL * capacity
    rows = rows.select(["doc_id", "piece", "start", "length", "ids_crc32", "place"])
    for name, values in (("sequence_id", sequence), ("offset", offset), ("settled", settled)):
        rows = rows.append_column(name, pa.array(values))
    return rows


def file_order() -> list[Column]:
    """The order of rows in a folder of Parquet files that one job has written, for a table just read from there.

    Spark reads such files in an order of its own. A longer name has a higher number.
    """
    name = F.col("_metadata.file_name")
    return [F.length(name), name, F.col("_metadata.row_index")]


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS, order: Sequence[Column] = ()
) -> DataFrame:
    """Pack whole texts (null: empty) into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut, into pieces of ``capacity`` tokens and a rest. One row per
    piece: its document, number, start there, length, CRC-32 of its ids, sequence and offset in that. Sequences are
    numbered in the order of the documents, by default that in which Spark reads them: every stretch of
    ``ISLAND_PIECES`` is packed by itself, so a mix of sources holds from stretch to stretch. What fills no sequence
    there shares one with later pieces. Only narrow rows of pieces ever move between tasks.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer).ids
        for batch in batches:
            rows, of = [], []
            for i, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"], strict=True)):
                ids = np.append(ids_of(text.as_py()), np.uint32(end_id))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id.as_py(), piece, start, len(part), crc(part)))
                    of.append(i)
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), ARROW_PIECE, strict=True)] if rows else []
            if columns:
                by = batch["by"].take(pa.array(of, pa.int64()))
                yield pa.RecordBatch.from_arrays([*columns, by], [*ARROW_PIECE.names, "by"])

    def first_islands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, waiting = TaskContext.get().partitionId() << 40, []

        def island(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            places = pa.array(np.arange(place, place + len(rows)))
            return pack_island(rows.append_column("place", places), capacity, False).combine_chunks().to_batches()

        for batch in batches:
            waiting.append(batch)
            while sum(map(len, waiting)) >= ISLAND_PIECES:
                rows = pa.Table.from_batches(waiting)
                yield from island(rows[:ISLAND_PIECES])
                place, waiting = place + ISLAND_PIECES, rows[ISLAND_PIECES:].to_batches()
        if sum(map(len, waiting)):
            yield from island(pa.Table.from_batches(waiting))

    by = F.struct(*[c.alias(f"c{k}") for k, c in enumerate(order or [F.monotonically_increasing_id()])]).alias("by")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), by)
    kind = texts.schema["by"].dataType.simpleString()
    texts.mapInArrow(cut, f"{PIECE}, by {kind}").write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), pieces.count() // ISLAND_PIECES + 1)
    pieces = pieces.repartitionByRange(parts, "by", "piece").sortWithinPartitions("by", "piece").drop("by")
    pieces.mapInArrow(first_islands, PACKED).write.parquet(f"{folder}/0")
    done, turn = [], 0
    while True:
        packed = spark.read.parquet(f"{folder}/{turn}")
        done.append(packed.where("settled"))
        islands = -(-packed.where("not settled").count() // ISLAND_PIECES)
        if not islands:
            break
        turn += 1
        migrate(packed.where("not settled"), islands, turn, capacity).write.parquet(f"{folder}/{turn}")
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result.drop("settled", "place")


ARROW_PIECE = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
)


def migrate(pieces: DataFrame, islands: int, turn: int, capacity: int) -> DataFrame:
    """Deal sequences that aren't full whole to new islands, in their order, and pack these. The last turn settles all."""
    last = islands == 1 or turn >= 8
    island = range_of("sequence_id", range_bounds(pieces, "sequence_id", islands)).alias("island")
    return pieces.groupBy(island).applyInArrow(lambda rows: pack_island(rows, capacity, last), PACKED)
