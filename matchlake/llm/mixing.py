"""Mixing sources to target weights by proportionate-fair scheduling.

Time is a row of slots, one block of documents each. A source with weight
``w`` of ``W`` has its ``i``-th block (from 0) released at slot
``floor(i * W / w)`` and due by ``ceil((i + 1) * W / w)``. Taking the released
block with the earliest deadline at every slot meets them all, so at any slot
each source is less than one block away from its exact share. The plan repeats
every ``W`` slots: one period is worked out by a fold over its slots, and every
document finds its slot from its number within its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

PERIOD = 512
BLOCK_ROWS = 8


def softened_weights(docs: DataFrame, power: float = 0.5, period: int = PERIOD) -> DataFrame:
    """``source, weight``: whole weights in proportion to the source's number of documents to ``power``, 1 at least.

    A power below 1 brings small sources forward. Documents without a source are a source of their own.
    """
    counts = docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("size"))
    total = counts.agg(F.sum("size").alias("total"))
    weight = F.greatest(F.lit(1), F.round(F.col("size") * period / F.col("total")).cast("int"))
    return counts.join(F.broadcast(total)).select("source", weight.alias("weight"))


def earliest_deadline(slot: Column, done: Column, weights: Column, total: Column) -> Column:
    """The place of the source whose released block is due first; of those due together, the first."""

    def due(weight: Column, at: Column) -> Column:
        i = F.get(done, at)
        deadline = F.ceil((i + 1) * total / weight)
        return F.when(F.floor(i * total / weight) <= slot, F.struct(deadline.alias("due"), at.alias("at")))

    return F.array_min(F.transform(weights, due))["at"]


def schedule(weights: DataFrame) -> DataFrame:
    """One period of the plan: ``source, weight, total`` and the ``slot`` of the source's ``nth`` block in it."""
    sources = weights.where("weight > 0").agg(F.array_sort(F.collect_list(F.struct("source", "weight"))).alias("s"))
    sources = sources.where(F.size("s") > 0).select(
        "s.source", "s.weight", F.aggregate("s.weight", F.lit(0), lambda a, w: a + w).alias("total")
    )
    start = F.struct(F.transform("weight", lambda w: F.lit(0)).alias("done"), F.array().cast("array<int>").alias("taken"))

    def step(state: Column, slot: Column) -> Column:
        at = earliest_deadline(slot, state["done"], F.col("weight"), F.col("total"))
        done = F.transform(state["done"], lambda n, k: F.when(k == at, n + 1).otherwise(n))
        return F.struct(done.alias("done"), F.concat(state["taken"], F.array(at)).alias("taken"))

    slots = F.sequence(F.lit(0), F.col("total") - 1)
    taken = sources.withColumn("taken", F.aggregate(slots, start, step)["taken"])
    rows = taken.select("source", "weight", "total", F.posexplode("taken").alias("slot", "at"))
    nth = F.row_number().over(Window.partitionBy("at").orderBy("slot")) - 1
    return rows.select(
        F.get("source", "at").alias("source"), F.get("weight", "at").alias("weight"), "total", "slot", nth.alias("nth")
    )


def number_in_source(docs: DataFrame) -> DataFrame:
    """``source, row`` and ``number``, from 0 within each source, without ever gathering a source in one task.

    A source is split by a hash of ``doc_id``; the parts are numbered apart and then follow each other.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.groupBy(F.col("source").alias("of"), F.col("part").alias("at")).agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("source", "part").orderBy("doc_id", F.xxhash64("row"))) - 1
    same = docs["source"].eqNullSafe(sizes["of"]) & (docs["part"] == sizes["at"])
    numbered = docs.withColumn("within", within).join(sizes, same)
    return numbered.select("source", "row", (F.col("before") + F.col("within")).alias("number"))


def interleave(docs: DataFrame, weights: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` with ``mix_position``: in its order, sources follow their weights to within one block.

    Every document of a source in ``weights`` (``source, weight``, whole numbers) stays; one whose source isn't
    there or has no weight comes after all others, with a null position. When a source runs out, its slots stay
    empty and the others keep their proportions. An own column ``mix_position`` is replaced.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "mix_position"]).alias("row")
    numbered = number_in_source(docs.select("doc_id", "source", rest))
    plan = schedule(weights).select(F.col("source").alias("of"), "weight", "total", "slot", "nth")
    shares = plan.select(F.col("of").alias("sharing"), F.col("weight").alias("share")).distinct()
    numbered = numbered.join(F.broadcast(shares), numbered["source"].eqNullSafe(shares["sharing"]), "left")
    block = F.floor(F.col("number") / block_rows)
    same = numbered["source"].eqNullSafe(plan["of"]) & ((block % F.col("share")) == plan["nth"])
    slot = F.floor(block / F.col("weight")) * F.col("total") + F.col("slot")
    position = (slot * block_rows + F.col("number") % block_rows).cast("long")
    return numbered.join(F.broadcast(plan), same, "left").select("row.*", position.alias("mix_position"))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows of ``interleave`` laid out in the order of the mix, without its column.

    Each task gets the next stretch of positions, so files written from it follow each other in that order.
    """
    parts = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return mixed.repartitionByRange(parts, F.col("mix_position").asc_nulls_last()).sortWithinPartitions(
        F.col("mix_position").asc_nulls_last()
    ).drop("mix_position")
