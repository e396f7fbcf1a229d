"""Publishing into a lasting table, strict gates and the side reports, on hand-built lines and small tables."""

from __future__ import annotations

import json

import pytest

from matchlake import jobs
from matchlake.operators.quality import GateFailure
from matchlake.plans.workspace import run_folder, table_name

# A made-up fixture for the tests.
MATCH = {
    "id": "1",
    "competitors": [],
    "date": "2024-01-02T15:00Z",
    "link": "/m/1",
    "teams": [{"displayName": "Away", "score": 0}, {"displayName": "Home", "score": 1}],
    "venue": {"fullName": "Ground", "id": "9", "address": {"city": "X", "country": "Y"}},
    "status": {"detail": "FT"},
    "attnd": "1,000",
    "atVs": {"atVsText": "1 - 0"},
    "tableCaption": "Premier Division",
}


@pytest.fixture(scope="module")
def two_weeks(spark):
    """Staged lines of a week that passes the gates, with one line listed twice, and of a week without match ids."""
    folder = run_folder(spark, "test-two-weeks")
    good, bad = json.dumps(MATCH), json.dumps({**MATCH, "id": None})
    rows = [
        ("d=20240102-results.json", 1, good),
        ("d=20240102-results.json", 1, good),
        ("d=20240102-results.json", 2, good),
        ("d=20240109-results.json", 1, good),
        ("d=20240109-results.json", 2, bad),
    ]
    listing = spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING")
    listing.write.parquet(f"{folder}/result_lines.parquet")
    return folder


def test_strict_backfill_publishes_only_weeks_that_pass(spark, two_weeks):
    lake, table = run_folder(spark, "test-strict"), table_name("results")
    with pytest.raises(GateFailure, match="20240108: nulls"):
        jobs.backfill_results(spark, two_weeks, 20240101, 20240108, lake=lake, table=table, strict=True)
    assert [tuple(r) for r in spark.table(table).groupBy("weekstarting").count().collect()] == [(20240101, 2)]
    jobs.backfill_results(spark, two_weeks, 20240101, 20240108, lake=lake, table=table)
    counts = spark.table(table).groupBy("weekstarting").count().collect()
    assert sorted(map(tuple, counts)) == [(20240101, 2), (20240108, 1)]


def test_strict_week_that_fails_writes_no_rows(spark, two_weeks):
    lake, table = run_folder(spark, "test-strict-week"), table_name("results")
    with pytest.raises(GateFailure):
        jobs.publish_weekly_results(spark, two_weeks, 20240108, lake=lake, table=table, strict=True)
    assert not spark.catalog.tableExists(table)
    with pytest.raises(GateFailure):
        jobs.validation_report(spark, two_weeks, strict=True)


def test_weekly_jobs_fill_one_table(spark, small):
    lake, table = run_folder(spark, "test-one-table"), table_name("results")
    first = jobs.weekly_etl(spark, small, 20240108, lake=lake, table=table).count()
    second = jobs.weekly_etl(spark, small, 20240115, lake=lake, table=table).count()
    assert first and second and spark.table(table).count() == first + second
    jobs.weekly_etl(spark, small, 20240115, lake=lake, table=table)
    assert spark.table(table).count() == first + second


def test_missing_days_and_field_types(spark, two_weeks):
    missing = jobs.read_raw_range_missing_days(spark, two_weeks, 20240101, 20240103)
    assert sorted(r["d"] for r in missing.collect()) == [20240101, 20240103]
    types = {(r["weekstarting"], r["column_name"]): r for r in jobs.infer_raw_schema(spark, two_weeks).collect()}
    assert len(types) == 20 and all(r["passes_type_gate"] for r in types.values())
    assert types[20240101, "venue"]["table_kind"] == "struct"


def test_limited_report_is_part_of_the_whole(spark, small):
    whole = {tuple(r) for r in jobs.league_report(spark, small).collect()}
    some = [tuple(r) for r in jobs.league_report_limit(spark, small).collect()]
    assert len(some) <= len(whole) and set(some) <= whole
