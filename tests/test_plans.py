"""Physical plans: pruning and pushdown reach the scans, and no Python runs per row."""

from __future__ import annotations

from collections import Counter

import pytest

from matchlake import jobs
from matchlake.operators.reports import league_report
from matchlake.plans.lake import read_weekly_parquet, write_weekly_parquet
from matchlake.plans.workspace import run_folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_league_report_prunes_weeks_and_pushes_league(spark, small):
    target = f"{run_folder(spark, 'test-plan')}/results"
    write_weekly_parquet(jobs.results_history(spark, small), target)
    plan = plan_of(league_report(read_weekly_parquet(spark, target), 20240108, "Premier Division"))
    assert "PartitionFilters: [isnotnull(weekstarting" in plan
    assert "EqualTo(league_name,Premier Division)" in plan
    # Only the report's columns are read.
    assert "ReadSchema: struct<fixture_date:date,attendance:int,final_score:string,home_team:string" in plan
    assert "espn_match_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_staged_scan_pushes_file_name_filters(spark, small):
    plan = plan_of(jobs.match_results(spark, small))
    assert "StringStartsWith(file_name,d=)" in plan
    assert "StringEndsWith(file_name," in plan


@pytest.mark.parametrize("job", [jobs.parse_match_id, jobs.match_results, jobs.assign_week, jobs.validate_records])
def test_copies_are_removed_without_shuffling_the_text(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert exchanges and not any(" line#" in e or "(line#" in e for e in exchanges)


@pytest.mark.parametrize("job", [jobs.read_raw_range, jobs.read_raw_range_missing_days, jobs.day_coverage])
def test_staged_scans_read_only_the_requested_days(spark, small, job):
    plan = plan_of(job(spark, small, 20240108, 20240114))
    assert "GreaterThanOrEqual(file_name,d=20240108)" in plan and "LessThan(file_name,d=20240115)" in plan


def test_request_calendar_reads_only_the_requested_days(spark, small):
    plan = plan_of(jobs.date_spine(spark, small, 20240108, 20240114))
    assert "GreaterThanOrEqual(d,20240108)" in plan and "LessThanOrEqual(d,20240114)" in plan


@pytest.mark.parametrize(
    "job", [jobs.match_results, jobs.validation_report, jobs.explode_matches, jobs.control_totals]
)
def test_no_python_evaluation(spark, small, job):
    plan = plan_of(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_results_do_not_depend_on_ansi_or_time_zone(spark, small):
    base = Counter(tuple(r) for r in jobs.match_results(spark, small).collect())
    ansi, zone = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = Counter(tuple(r) for r in jobs.match_results(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert other == base


def test_results_do_not_depend_on_input_partitioning(spark, small):
    from matchlake.operators.flatten import match_results
    from matchlake.sources.staged import raw_records

    listing = jobs.staged_listing(spark, small)
    a = Counter(tuple(r) for r in match_results(raw_records(listing).where("is_record")).collect())
    b = Counter(tuple(r) for r in match_results(raw_records(listing.repartition(13)).where("is_record")).collect())
    assert a == b
