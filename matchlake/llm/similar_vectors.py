"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors at a cosine of ``c`` are ``sqrt(2 - 2c)`` apart. Vectors are turned
onto their principal axes, put into grid cells of that width on the leading
ones, and sorted by cell. Stretches of this sequence are joined from the top
down: two whose boxes are further apart than the width hold no link and are
skipped, others are split until they are small enough to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from matchlake.llm.components import components
from matchlake.plans.workspace import run_folder

GRID_DIMENSIONS = 6
STRETCH_ROWS = 512
FAN_OUT = 8
LEAF_ROWS = 64


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array) -> np.ndarray:
    """A column of vectors of one length as unit rows in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in column.to_numpy(zero_copy_only=False)])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The axes of all vectors of this length, as columns, those along which they spread most first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                rows = np.column_stack([unit_rows(batch.column(0)), np.ones(len(batch))])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "x"])

    cells = vectors.select("vector").mapInArrow(products, "cell long, x double")
    cells = cells.groupBy("cell").agg(F.sum("x").alias("x")).orderBy("cell").toArrow()
    total = cells["x"].to_numpy().reshape(size + 1, size + 1)
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    spread = total[:-1, :-1] / max(total[-1, -1], 1) - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1]


STRETCH = "stretch long, label string, ids binary, copies binary, vectors binary, low array<double>, high array<double>"


def write_stretches(vectors: DataFrame, size: int, width: float, path: str) -> None:
    """Sort ``label, id, copies, vector`` rows by grid cell and write them in stretches with their boxes."""
    axes = principal_axes(vectors, size)
    leading = min(GRID_DIMENSIONS, size)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                turned = unit_rows(batch.column("vector")) @ axes
                cell = pa.array(list(np.floor(turned[:, :leading] / width).astype(np.int32)), pa.list_(pa.int32()))
                packed = pa.array([row.tobytes() for row in turned], pa.binary())
                columns = [*(batch.column(c) for c in ("label", "id", "copies")), cell, packed]
                yield pa.RecordBatch.from_arrays(columns, ["label", "id", "copies", "cell", "turned"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), object)
            starts = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), len(labels)]
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                for at in range(start, end, STRETCH_ROWS):
                    part = batch.slice(at, min(STRETCH_ROWS, end - at))
                    turned = np.frombuffer(b"".join(part.column("turned").to_pylist())).reshape(len(part), size)
                    ids, copies = (part.column(c).to_numpy().tobytes() for c in ("id", "copies"))
                    row = {"stretch": part.column("id")[0].as_py(), "label": labels[at], "ids": ids, "copies": copies}
                    lead = turned[:, :GRID_DIMENSIONS]
                    row |= {"vectors": turned.tobytes(), "low": lead.min(axis=0), "high": lead.max(axis=0)}
                    yield pa.RecordBatch.from_pylist([row], STRETCH_SCHEMA)

    celled = vectors.mapInArrow(cells, "label string, id long, copies long, cell array<int>, turned binary")
    ordered = celled.repartitionByRange("label", "cell", "id").sortWithinPartitions("label", "cell", "id")
    ordered.mapInArrow(stretches, STRETCH).write.parquet(path)


STRETCH_SCHEMA = pa.schema(
    [("stretch", pa.int64()), ("label", pa.string()), ("ids", pa.binary()), ("copies", pa.binary())]
    + [("vectors", pa.binary()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]
)


def close(width: float) -> Column:
    """Whether the boxes ``low, high`` and ``low2, high2`` are at most ``width`` apart, rounding aside."""

    def gap(side: Column) -> Column:
        return F.greatest(side["low"] - side["high2"], side["low2"] - side["high"], F.lit(0.0))

    gaps = F.transform(F.arrays_zip("low", "high", "low2", "high2"), gap)
    return F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x) <= (width + 1e-6) ** 2


def near_stretches(stretches: DataFrame, dimensions: int, width: float) -> DataFrame:
    """Pairs ``a <= b`` of stretches of one label that may hold links.

    The stretches of a label form a tree, ``FAN_OUT`` to a node. Pairs are taken from its top, and only those whose
    boxes are close are split into pairs of their children.
    """
    order = Window.partitionBy("label").orderBy("low", "stretch")
    nodes = stretches.select("label", "stretch", "low", "high", (F.row_number().over(order) - 1).alias("node"))
    levels, most = [nodes], nodes.agg(F.max("node")).first()[0] or 0
    while most >= FAN_OUT:
        sides = (("low", F.min), ("high", F.max))
        boxes = [F.array(*[of(F.get(c, F.lit(i))) for i in range(dimensions)]).alias(c) for c, of in sides]
        above = F.floor(F.col("node") / FAN_OUT).cast("int").alias("node")
        levels.append(levels[-1].groupBy("label", above).agg(*boxes))
        most //= FAN_OUT
    pairs = None
    for level in reversed(levels):
        one = level.withColumn("above", F.floor(F.col("node") / FAN_OUT).cast("int"))
        two = one.select("label", *[F.col(c).alias(f"{c}2") for c in one.columns if c != "label"])
        if pairs is None:
            both = one.join(two, "label")
        else:
            both = pairs.join(one, ["label", "above"]).join(two, ["label", "above2"])
        near = both.where((F.col("node") <= F.col("node2")) & close(width))
        pairs = near.select("label", F.col("node").alias("above"), F.col("node2").alias("above2"))
    return near.select(F.col("stretch").alias("a"), F.col("stretch2").alias("b"))


def linked(x: np.ndarray, y: np.ndarray, cosine: float, width: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """Split two stretches in halves until they are provably apart or small; then compare all their vectors."""
    todo = [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        one, two = x[a:b], y[c:d]
        gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
        if gap @ gap > (width + 1e-6) ** 2:
            continue
        if max(b - a, d - c) <= LEAF_ROWS:
            yield a, c, one @ two.T >= cosine
            continue
        halves = [(a, (a + b) // 2), ((a + b) // 2, b)] if b - a > LEAF_ROWS else [(a, b)]
        others = [(c, (c + d) // 2), ((c + d) // 2, d)] if d - c > LEAF_ROWS else [(c, d)]
        todo += [(*half, *other) for half in halves for other in others]


def join_stretches(a: dict, b: dict, cosine: float, width: float) -> pa.RecordBatch | None:
    """``id, n, root``: links of each vector across two stretches, and the smallest id that these lead to here."""
    same = a["ids"] == b["ids"]
    ids, copies = ([np.frombuffer(side[c], np.int64) for side in (a, b)] for c in ("ids", "copies"))
    x, y = (np.frombuffer(side["vectors"]).reshape(len(i), -1) for side, i in zip((a, b), ids, strict=True))
    links = np.zeros((len(x), len(y)), bool)
    for i, k, found in linked(x, y, cosine, width):
        links[i : i + found.shape[0], k : k + found.shape[1]] = found
    if same:
        np.fill_diagonal(links, False)
    n = [links @ copies[1], links.T @ copies[0]]
    roots = [i.copy() for i in ids]
    rows, columns = np.nonzero(links)
    while len(rows):
        least = np.minimum(roots[0][rows], roots[1][columns])
        before = roots[0].sum(dtype=object) + roots[1].sum(dtype=object)
        np.minimum.at(roots[0], rows, least)
        np.minimum.at(roots[1], columns, least)
        if same:
            roots = [np.minimum(*roots)] * 2
        if before == roots[0].sum(dtype=object) + roots[1].sum(dtype=object):
            break
    sides = [0] if same else [0, 1]
    found = [np.concatenate([side[k][n[k] > 0] for k in sides]) for side in (ids, n, roots)]
    return pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["id", "n", "root"])


def link_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``cosine`` (above 0).

    ``vectors`` has ``vec_id, label, embedding``. One row per row of it: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable by links, itself included) and ``kept``
    (whether that is its own). Vectors without a label, of another length, that are null, zero or hold a null or
    non-finite component link with nothing. Equal vectors are compared once, whatever their number.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "similar-vectors")
    width = float(np.sqrt(2 - 2 * cosine))
    vectors = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector"))
    usable_rows = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable("vector"))
    distinct = usable_rows.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    found = spark.createDataFrame([], "id long, n long, root long")
    for (size,) in distinct.select(F.size("vector")).distinct().collect():
        write_stretches(distinct.where(F.size("vector") == size), size, width, f"{folder}/stretches-{size}")
        stretches = spark.read.parquet(f"{folder}/stretches-{size}")
        near = near_stretches(stretches, min(size, GRID_DIMENSIONS), width)
        sides = [F.struct("ids", "copies", "vectors").alias(c) for c in ("one", "two")]
        one, two = stretches.select(F.col("stretch").alias("a"), sides[0]), stretches.select(F.col("stretch").alias("b"), sides[1])

        def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b in zip(batch.column("one"), batch.column("two"), strict=True):
                    yield join_stretches(a.as_py(), b.as_py(), cosine, width)

        pairs = near.join(one, "a").join(two, "b").select("one", "two")
        found = found.union(pairs.mapInArrow(joined, "id long, n long, root long"))
    found.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    roots = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    known = distinct.join(counts, "id", "left").join(roots, "id", "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    same = (vectors["label"] == known["_label"]) & (vectors["vector"] == known["_vector"])
    return vectors.join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
