"""Every job with a SQL statement of its result is compared with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from sql_comparison import assert_same_rows
from matchlake import jobs
from matchlake.operators import fetch_history, flatten, linking, matches, periods, quality, reports, table_diff
from matchlake.plans import lake, publishing
from matchlake.sources import payloads, raw_zone, staged

CASES = {
    "parse_fixture_date": (jobs.parse_fixture_date, flatten.PARSE_FIXTURE_DATE_SQL),
    "parse_attendance": (jobs.parse_attendance, flatten.PARSE_ATTENDANCE_SQL),
    "parse_match_id": (jobs.parse_match_id, flatten.PARSE_MATCH_ID_SQL),
    "league_name": (jobs.league_name, flatten.LEAGUE_NAME_SQL),
    "flatten_venue": (jobs.flatten_venue, flatten.FLATTEN_VENUE_SQL),
    "match_status": (jobs.match_status, flatten.MATCH_STATUS_SQL),
    "split_home_away": (jobs.split_home_away, flatten.SPLIT_HOME_AWAY_SQL),
    "flatten_teams": (jobs.flatten_teams, flatten.FLATTEN_TEAMS_SQL),
    "flag_cancelled": (jobs.flag_cancelled, flatten.FLAG_CANCELLED_SQL),
    "final_score": (jobs.final_score, flatten.FINAL_SCORE_SQL),
    "match_results": (jobs.match_results, flatten.MATCH_RESULTS_SQL),
    "assign_week": (jobs.assign_week, periods.ASSIGN_WEEK_SQL),
    "read_raw_range": (jobs.read_raw_range, quality.READ_RAW_RANGE_SQL),
    "field_profile": (jobs.field_profile, quality.FIELD_PROFILE_SQL),
    "check_columns": (jobs.check_columns, quality.CHECK_COLUMNS_SQL),
    "check_types": (jobs.check_types, quality.CHECK_TYPES_SQL),
    "null_counts": (jobs.null_counts, quality.NULL_COUNTS_SQL),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "validation_report": (jobs.validation_report, quality.VALIDATION_REPORT_SQL),
    "quarantine_records": (jobs.quarantine_records, quality.QUARANTINE_RECORDS_SQL),
    "day_coverage": (jobs.day_coverage, raw_zone.DAY_COVERAGE_SQL),
    "date_spine": (jobs.date_spine, payloads.REQUEST_CALENDAR_SQL),
    "fetch_daily_payloads": (jobs.fetch_daily_payloads, payloads.CHOOSE_DAILY_PAGES_SQL),
    "failed_fetches": (jobs.failed_fetches, payloads.FAILED_FETCHES_SQL),
    "validate_records": (jobs.validate_records, quality.VALIDATE_RECORDS_SQL),
    "ingest_staged_files": (jobs.ingest_staged_files, staged.STAGED_FILE_PATHS_SQL),
    "publish_weekly_results": (jobs.publish_weekly_results, publishing.PUBLISH_WEEKLY_RESULTS_SQL),
    "backfill_results": (jobs.backfill_results, publishing.BACKFILL_RESULTS_SQL),
    "write_weekly_parquet": (jobs.write_weekly_parquet, lake.RESULTS_HISTORY_SQL),
    "replace_weeks_in_history": (jobs.replace_weeks_in_history, publishing.REPLACE_WEEKS_IN_HISTORY_SQL),
    "register_results_table": (jobs.register_results_table, lake.RESULTS_HISTORY_SQL),
    "scan_results_table": (jobs.scan_results_table, lake.SCAN_RESULTS_TABLE_SQL),
    "league_report": (jobs.league_report, reports.LEAGUE_REPORT_SQL),
    "league_report_from_raw": (jobs.league_report_from_raw, reports.LEAGUE_REPORT_FROM_RAW_SQL),
    "audit_run_pages": (jobs.audit_run_pages, fetch_history.PAGES_AT_RUNS_SQL),
    "outages": (lambda spark, folder: fetch_history.outages(jobs.fetch_log(spark, folder)), fetch_history.OUTAGES_SQL),
    "preview_republish": (jobs.preview_republish, table_diff.REPUBLISH_CHANGES_SQL),
    "link_unidentified_matches": (
        jobs.link_unidentified_matches,
        linking.link_matches_sql(matches.VALID_MATCHES_SQL, matches.CURRENT_MATCHES_SQL),
    ),
    "current_matches": (jobs.current_matches, matches.CURRENT_MATCHES_SQL),
    "league_standings": (jobs.league_standings, matches.LEAGUE_STANDINGS_SQL),
    "control_totals": (jobs.control_totals, reports.CONTROL_TOTALS_SQL),
    "request_date_drift": (jobs.request_date_drift, reports.REQUEST_DATE_DRIFT_SQL),
    "week_row_counts": (jobs.week_row_counts, reports.WEEK_ROW_COUNTS_SQL),
    "results_null_profile": (jobs.results_null_profile, reports.RESULTS_NULL_PROFILE_SQL),
    "repeated_match_ids": (jobs.repeated_match_ids, reports.REPEATED_MATCH_IDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small), small, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), odd, sql)
