"""Storage round trips: reruns replace only their own partitions and empty days stay readable."""

from __future__ import annotations

import json

import pytest

from matchlake.contract import TABLE_COLUMNS
from matchlake.operators.periods import date_spine, mondays
from matchlake.plans.lake import (
    read_raw_days,
    read_weekly_parquet,
    register_results_table,
    replace_partitions,
    scan_results_table,
    write_raw_days,
    write_weekly_parquet,
)
from matchlake.plans.workspace import run_folder, table_name
from matchlake.sources.raw_zone import MissingDays, read_raw_zone


def raw_rows(spark, rows):
    return spark.createDataFrame([(d, json.dumps(r)) for d, r in rows], "d INT, record STRING")


def test_raw_days_round_trip_with_empty_day(spark):
    root = f"{run_folder(spark, 'test-raw')}/raw"
    write_raw_days(raw_rows(spark, [(20240101, {"id": "1"}), (20240101, {"id": "2"}), (20240103, {"id": "3"})]),
                   root, [20240101, 20240102, 20240103])
    got = sorted((r["d"], json.loads(r["record"])["id"]) for r in read_raw_days(spark, root, [20240101, 20240102,
                                                                                                20240103]).collect())
    assert got == [(20240101, "1"), (20240101, "2"), (20240103, "3")]
    scan = read_raw_zone(spark, root, 20240101, 20240103, strict=True)
    assert scan.lines.count() == 3 and scan.missing_days.count() == 0


def test_rerun_replaces_requested_days_only(spark):
    root = f"{run_folder(spark, 'test-rerun')}/raw"
    write_raw_days(raw_rows(spark, [(20240101, {"id": "old1"}), (20240102, {"id": "old2"}),
                                    (20240103, {"id": "old3"})]), root, [20240101, 20240102, 20240103])
    # Day 2 comes back with no records: it must be emptied, not kept.
    write_raw_days(raw_rows(spark, [(20240101, {"id": "new1"})]), root, [20240101, 20240102])
    got = sorted(json.loads(r["record"])["id"] for r in read_raw_days(spark, root, [20240101, 20240102,
                                                                                    20240103]).collect())
    assert got == ["new1", "old3"]


def test_record_outside_requested_days_fails(spark):
    root = f"{run_folder(spark, 'test-stray')}/raw"
    with pytest.raises(Exception, match="outside the requested range"):
        write_raw_days(raw_rows(spark, [(20240105, {"id": "1"})]), root, [20240101])


def test_missing_day_is_reported_and_strict_scan_fails(spark):
    root = f"{run_folder(spark, 'test-missing')}/raw"
    write_raw_days(raw_rows(spark, [(20240101, {"id": "1"})]), root, [20240101])
    scan = read_raw_zone(spark, root, 20240101, 20240102)
    assert [r["d"] for r in scan.missing_days.collect()] == [20240102]
    with pytest.raises(MissingDays):
        read_raw_zone(spark, root, 20240101, 20240102, strict=True)


def test_reversed_range_is_an_error(spark):
    with pytest.raises(ValueError):
        date_spine(spark, 20240105, 20240101)
    assert date_spine(spark, 20240101, 20240107).count() == 7
    assert mondays(20240101, 20240115) == [20240101, 20240108, 20240115]


def test_weekly_parquet_replaces_only_weeks_in_batch(spark, small):
    from pyspark.sql import functions as F

    from matchlake.jobs import results_history

    target = f"{run_folder(spark, 'test-weeks')}/results"
    history = results_history(spark, small)
    write_weekly_parquet(history, target)
    before = {r[0]: r[1] for r in read_weekly_parquet(spark, target).groupBy("weekstarting").count().collect()}
    one_week = history.where(F.col("weekstarting") == 20240108).limit(3)
    write_weekly_parquet(one_week, target)
    after = {r[0]: r[1] for r in read_weekly_parquet(spark, target).groupBy("weekstarting").count().collect()}
    assert after[20240108] == 3
    assert {k: v for k, v in after.items() if k != 20240108} == {k: v for k, v in before.items() if k != 20240108}


def test_listed_week_without_rows_is_emptied(spark, small):
    from pyspark.sql import functions as F

    from matchlake.jobs import results_history

    target = f"{run_folder(spark, 'test-empty-week')}/results"
    history = results_history(spark, small)
    write_weekly_parquet(history, target)
    write_weekly_parquet(history.where(F.lit(False)), target, weeks=[20240115])
    left = read_weekly_parquet(spark, target)
    assert left.where("weekstarting = 20240115").count() == 0
    assert left.count() == history.where("weekstarting <> 20240115").count()


def test_replace_partitions_refuses_unlisted_keys(spark):
    df = spark.createDataFrame([(1, "a")], "k INT, v STRING")
    with pytest.raises(ValueError):
        replace_partitions(df, f"{run_folder(spark, 'test-keys')}/t", "k", [2])


def test_catalog_table_sees_new_weeks_and_prunes(spark, small):
    from pyspark.sql import functions as F

    from matchlake.jobs import results_history

    target = f"{run_folder(spark, 'test-catalog')}/results"
    history = results_history(spark, small)
    write_weekly_parquet(history.where(F.col("weekstarting") < 20240115), target)
    name = table_name("results")
    first = register_results_table(spark, name, target).count()
    write_weekly_parquet(history.where(F.col("weekstarting") >= 20240115), target)
    assert spark.table(name).count() == first  # not visible before the refresh
    assert register_results_table(spark, name, target).count() == history.count()
    scan = scan_results_table(spark, name, 20240108, 20240122)
    assert scan.columns == list(TABLE_COLUMNS)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(weekstarting" in plan
    with pytest.raises(ValueError):
        register_results_table(spark, "bad-name", target)
