"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from matchlake.plans.workspace import run_folder


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for the ends of all edges ``a, b`` (whole numbers), except the components' own smallest ids.

    A component is named after its smallest id. Each turn hangs the neighbours of an id on the smallest of them,
    first the larger ones, then the smaller; this about halves the distances, so turns grow with their logarithm.
    Every turn is written to the shared folder, and only a count and a checksum come to the driver.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "components")
    pair = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges.where("a <> b").select(*pair).distinct().write.parquet(f"{folder}/0")
    turn, before = 0, None
    while True:
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        least = least.select("of", F.least("of", "m").alias("m"))
        larger = both.join(least, both["a"] == least["of"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        hung = larger.join(lowest, larger["a"] == lowest["of"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung.where("a <> b").union(lowest.select("of", "m")).distinct().write.parquet(f"{folder}/{turn + 1}")
        turn, before = turn + 1, state
