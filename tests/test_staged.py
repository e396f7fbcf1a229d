"""Copies of staged lines. The lines are made up for the test."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from matchlake.sources.staged import once

LINES = [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), ("a", 2, "x"), ("b", 1, "x"), (None, None, None), (None, None, None), ("a", 1, "x")]
LISTING_DDL = "file_name STRING, line_no INT, line STRING"


def test_a_line_counts_once_however_often_it_is_listed(spark):
    lines = spark.createDataFrame(LINES, LISTING_DDL).repartition(3)
    assert Counter(map(tuple, once(lines, "line").collect())) == Counter([("x",)] * 3 + [("y",), (None,)])
    runs = lines.crossJoin(spark.createDataFrame([(1,), (2,)], "run INT"))
    assert Counter(r["run"] for r in once(runs, "run").collect()) == Counter({1: 5, 2: 5})


def test_a_task_that_reads_lines_does_not_gather_them(spark, tmp_path):
    spark.createDataFrame(LINES, LISTING_DDL).write.parquet(f"{tmp_path}/lines")
    found = once(spark.read.parquet(f"{tmp_path}/lines"), F.upper("line").alias("text"))
    reading = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[1]
    assert "FileScan" in reading and not any(step in reading for step in ("Aggregate", "Sort", "WindowGroupLimit"))
