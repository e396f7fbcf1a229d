"""Ready-to-run jobs over a folder of feed tables.

Each function takes a ``SparkSession`` and a folder holding the feed's
Parquet tables (``result_lines``, ``day_payloads``, ``results_history``) and
returns a DataFrame. Jobs that write keep their lake in a fresh folder under
the session's ``spark.checkpoint.dir`` and return what they wrote, read back;
the publishing jobs also take a lasting lake folder and table name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.contract import CONTRACT_FIELDS, REPORT_COLUMNS, RESULT_FIELDS, TABLE_COLUMNS, WEEK_COLUMN
from matchlake.operators import attendance, fetch_history, flatten, forecasts, linking, matches, periods, quality, ratings, reports, table_diff
from matchlake.plans import lake as lake_io, schedule
from matchlake.plans.landing import land_raw_days as land, landing_day_counts as day_counts
from matchlake.plans.publishing import Lake, backfill_results as backfill, publish_lines
from matchlake.plans.publishing import publish_weekly_results as publish_week
from matchlake.plans.workspace import run_folder, table_name
from matchlake.sources import files, payloads, raw_zone, staged, typed_raw

DEFAULT_START = 20240101
DEFAULT_END = 20240331
DEFAULT_WEEK = 20240108
DEFAULT_SPLIT = 20240304
RESULTS_TABLE = "football_results"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed table of ``folder`` by name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_lines")


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "day_payloads")


def results_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "results_history").select(*TABLE_COLUMNS)


def _typed(spark: SparkSession, folder: str, valid: bool = False) -> DataFrame:
    """Typed raw records, as often as they are listed; with ``valid`` only those that meet the contract."""
    lines = staged.raw_line_candidates(staged_listing(spark, folder))
    return typed_raw.typed_records(lines, ("d", "file_name", "line_no", "line"), valid)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-zone lines that are JSON objects, parsed, as often as they are listed."""
    return staged.raw_records(staged_listing(spark, folder)).where("is_record")


def _columns(spark: SparkSession, folder: str, *columns: Column) -> DataFrame:
    """``d, line_no`` and ``columns`` of every raw record."""
    return staged.once(_records(spark, folder), "d", "line_no", *columns)


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return staged.once(_typed(spark, folder), "d", "line_no", *flatten.typed_result_columns())


def read_typed_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record as typed columns, ready for SQL and for flattening."""
    return staged.once(_typed(spark, folder), "d", "line_no", *CONTRACT_FIELDS)


# ---------------------------------------------------------------------------
# Flattening, one result column family at a time


def parse_fixture_date(spark: SparkSession, folder: str) -> DataFrame:
    return _columns(spark, folder, flatten.fixture_date())


def parse_attendance(spark: SparkSession, folder: str) -> DataFrame:
    return _columns(spark, folder, flatten.attendance())


def parse_match_id(spark: SparkSession, folder: str) -> DataFrame:
    return _columns(spark, folder, flatten.match_id())


def league_name(spark: SparkSession, folder: str) -> DataFrame:
    return _columns(spark, folder, flatten.league_name())


def flatten_venue(spark: SparkSession, folder: str) -> DataFrame:
    return _columns(spark, folder, *flatten.venue_columns())


def match_status(spark: SparkSession, folder: str) -> DataFrame:
    return _columns(spark, folder, flatten.match_status())


def split_home_away(spark: SparkSession, folder: str) -> DataFrame:
    return _columns(
        spark,
        folder,
        flatten.side_member(F.col("record"), "home", "displayName").alias("home_team"),
        flatten.side_member(F.col("record"), "away", "displayName").alias("away_team"),
    )


def flatten_teams(spark: SparkSession, folder: str) -> DataFrame:
    return _columns(spark, folder, *flatten.side_columns("home"), *flatten.side_columns("away"))


def flag_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    return _columns(spark, folder, flatten.flag_cancelled())


def final_score(spark: SparkSession, folder: str) -> DataFrame:
    return _columns(spark, folder, flatten.final_score())


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    return _flat(spark, folder)


def assign_week(spark: SparkSession, folder: str) -> DataFrame:
    return periods.assign_week(staged.once(staged.raw_records(staged_listing(spark, folder)), "d", "is_record"))


# ---------------------------------------------------------------------------
# Raw-zone scans and checks


def read_raw_range(spark: SparkSession, folder: str, start: int = DEFAULT_START, end: int = DEFAULT_END,
                   strict: bool = False) -> DataFrame:
    scan = raw_zone.scan_range(staged.raw_lines(staged_listing(spark, folder), start, end), start, end, strict=strict)
    return scan.lines.select("d", "line_no", "line")


def read_raw_range_missing_days(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                                end: int = DEFAULT_END) -> DataFrame:
    """The requested days of a raw scan that hold no raw line."""
    lines = staged.raw_line_candidates(staged_listing(spark, folder), start, end)
    return raw_zone.scan_range(lines, start, end).missing_days


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.field_profile(quality.line_fields(staged.raw_records(staged_listing(spark, folder))))


def _weekly(spark: SparkSession, folder: str) -> quality.WeeklyProfile:
    return quality.WeeklyProfile.of(quality.line_fields(staged.raw_records(staged_listing(spark, folder))))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _weekly(spark, folder).check_columns()


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    return _weekly(spark, folder).check_types()


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _weekly(spark, folder).null_counts()


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _weekly(spark, folder).check_not_null()


def validation_report(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """The outcome of the gates per week; with ``strict`` a week that fails one raises ``GateFailure``."""
    report = _weekly(spark, folder).validation_report()
    if strict:
        quality.enforce(report)
    return report


def infer_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    return quality.inferred_types(staged.raw_records(staged_listing(spark, folder)))


def quarantine_records(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Write the raw lines that break the contract to the lake's quarantine, day by day, and return them."""
    target, listing = Lake(lake or run_folder(spark, "quarantine")).path("quarantine", "raw_lines"), staged_listing(spark, folder)
    stored = f"{run_folder(spark, 'quarantine-found')}/lines"
    quality.quarantine_records(staged.raw_records(listing)).write.parquet(stored)
    found = spark.read.parquet(stored)
    days = [row["d"] for row in staged.raw_line_candidates(listing).select("d").distinct().collect()]
    lake_io.replace_partitions(found, target, "d", days)
    if not days:
        return found
    return spark.read.schema(found.schema).parquet(target).where(F.col("d").isin(days)).select(found.columns)


def day_coverage(spark: SparkSession, folder: str, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    return raw_zone.day_coverage(staged_listing(spark, folder), start, end)


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_records(staged.parse_lines(staged.staged_lines(staged_listing(spark, folder))))


def project_contract_fields(spark: SparkSession, folder: str) -> DataFrame:
    return quality.project_contract_fields(staged.parse_lines(staged.staged_lines(staged_listing(spark, folder))))


# ---------------------------------------------------------------------------
# Daily pages and landing


def date_spine(spark: SparkSession, folder: str, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Every request day of the range, with how often it was requested and answered.

    ``request_date, d, n_requests, n_ok``: the calendar of a landing run,
    both ends included, set against the fetch log, so a day nobody asked for
    shows up with zero requests instead of going unnoticed.
    """
    fetches = raw_zone.in_range(fetch_log(spark, folder), start, end)
    return payloads.request_calendar(periods.date_spine(spark, start, end), fetches)


def fetch_daily_payloads(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                         end: int = DEFAULT_END) -> DataFrame:
    return payloads.choose_daily_pages(fetch_log(spark, folder), start, end).pages


def failed_fetches(spark: SparkSession, folder: str, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Edition-days in range whose requests all failed, with their latest status."""
    return payloads.choose_daily_pages(fetch_log(spark, folder), start, end).failed


def explode_matches(spark: SparkSession, folder: str) -> DataFrame:
    pages = payloads.choose_daily_pages(fetch_log(spark, folder)).pages
    return payloads.explode_matches(pages).matches.select(*payloads.MATCH_COLUMNS)


def rejected_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen pages that cannot be read as leagues of matches, with the reason."""
    pages = payloads.choose_daily_pages(fetch_log(spark, folder)).pages
    return payloads.explode_matches(pages).rejected


def land_raw_days(spark: SparkSession, folder: str, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    lake = Lake(run_folder(spark, "land"))
    return land(spark, fetch_log(spark, folder), lake, start, end).records


def landing_day_counts(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                       end: int = DEFAULT_END) -> DataFrame:
    """Land the range, then count per request day what went where, to reconcile the run."""
    lake = Lake(run_folder(spark, "land-counts"))
    return day_counts(spark, land(spark, fetch_log(spark, folder), lake, start, end), start, end)


def write_raw_daily(spark: SparkSession, folder: str, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    lake = Lake(run_folder(spark, "raw"))
    return land(spark, fetch_log(spark, folder), lake, start, end).records


def plan_refetches(spark: SparkSession, folder: str) -> DataFrame:
    """The pages to ask for again: never received, unreadable, or fetched before their matches had finished."""
    fetches = fetch_log(spark, folder)
    items = payloads.page_items(payloads.choose_daily_pages(fetches).pages)
    status = flatten.match_status(F.col("item"))
    return fetch_history.pages_to_refetch(fetches, items.select("fetch_id", "reason", status))


def audit_run_pages(spark: SparkSession, folder: str) -> DataFrame:
    """For each publish run, the pages that stood when it started and whether they still stand."""
    return fetch_history.pages_at_runs(read_table(spark, folder, "publish_runs"), fetch_log(spark, folder))


def ingest_staged_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Copy every staged file to the path in ``target`` that its name maps to, and return what is there."""
    target = target or run_folder(spark, "ingest")
    files.write_files(staged.staged_file_paths(staged_listing(spark, folder)), target)
    return files.read_files(spark, target)


# ---------------------------------------------------------------------------
# Publishing the weekly results table


def publish_weekly_results(spark: SparkSession, folder: str, week: int = DEFAULT_WEEK, lake: str | None = None,
                           table: str | None = None, strict: bool = False) -> DataFrame:
    """Publish the staged lines of one week and return its rows of the results table.

    ``lake`` is the folder and ``table`` the catalog name that successive runs
    fill; without them the run keeps its rows to itself. With ``strict`` a week
    that fails a gate is not published and raises ``GateFailure``.
    """
    lines = staged.raw_line_candidates(staged_listing(spark, folder), *periods.week_days(week))
    target = Lake(lake or run_folder(spark, "publish"))
    return publish_week(spark, lines, target, table or table_name(RESULTS_TABLE), week, strict, repeated=True).results


def backfill_results(spark: SparkSession, folder: str, first_week: int = 20240101, last_week: int = 20240325,
                     lake: str | None = None, table: str | None = None, strict: bool = False) -> DataFrame:
    """As :func:`publish_weekly_results`, for every week from ``first_week`` to ``last_week`` in one run."""
    weeks = periods.mondays(first_week, last_week)
    days = periods.week_days(weeks[0])[0], periods.week_days(weeks[-1])[1]
    lines = staged.raw_line_candidates(staged_listing(spark, folder), *days)
    target, name = Lake(lake or run_folder(spark, "backfill")), table or table_name(RESULTS_TABLE)
    return backfill(spark, lines, target, name, first_week, last_week, strict, repeated=True).results


def weekly_etl(spark: SparkSession, folder: str, week: int = DEFAULT_WEEK, lake: str | None = None,
               table: str | None = None, strict: bool = False) -> DataFrame:
    """Land one week's pages, then publish it; ``lake``, ``table`` and ``strict`` as above."""
    target = Lake(lake or run_folder(spark, "weekly"))
    first, last = periods.week_days(week)
    land(spark, fetch_log(spark, folder), target, first, last)
    lines = raw_zone.read_raw_zone(spark, target.raw, first, last).lines
    name = table or table_name(RESULTS_TABLE)
    return publish_lines(spark, lines, target, name, weeks=[first], strict=strict, replace_weeks=True).results


def scheduled_weekly_etl(spark: SparkSession, folder: str, first_week: int = 20240101, last_week: int = 20240325,
                         lake: str | None = None, table: str | None = None) -> DataFrame:
    """Fill one results table as the weekly job does when it runs every Monday.

    The run for a week starts at midnight (UTC) on the Monday after it and knows only the pages fetched until then.
    Returns the whole table, read by name.
    """
    name = table or table_name(RESULTS_TABLE)
    target = Lake(lake or run_folder(spark, "scheduled"))
    schedule.run_schedule(spark, fetch_log(spark, folder), target, name, first_week, last_week)
    return schedule.published(spark, name)


def refresh_late_weeks(spark: SparkSession, folder: str, first_week: int = 20240101, last_week: int = 20240325,
                       lake: str | None = None, table: str | None = None) -> DataFrame:
    """Publish again the weeks whose pages came or changed after their scheduled run; one row per week.

    ``lake`` and ``table`` are those that scheduled runs filled; without them the schedule is run first.
    """
    fetches, name = fetch_log(spark, folder), table or table_name(RESULTS_TABLE)
    target = Lake(lake or run_folder(spark, "refresh"))
    if lake is None:
        schedule.run_schedule(spark, fetches, target, name, first_week, last_week)
    return schedule.refresh_late_weeks(spark, fetches, target, name, first_week, last_week)


def week_gate_history(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """The gates' outcome for every logged publish run, added to the lasting table at ``history``."""
    runs, lines = read_table(spark, folder, "publish_runs"), read_table(spark, folder, "run_lines")
    return schedule.record_outcomes(spark, schedule.run_outcomes(runs, lines), history or run_folder(spark, "gate-history"))


def replay_publish_runs(spark: SparkSession, folder: str, lake: str | None = None, table: str | None = None) -> DataFrame:
    """The results table that all logged publish runs leave; a run that fails a gate changes nothing."""
    runs, lines = read_table(spark, folder, "publish_runs"), read_table(spark, folder, "run_lines")
    target = Lake(lake or run_folder(spark, "replay"))
    return schedule.replay_runs(spark, runs, lines, target, table or table_name(RESULTS_TABLE))


def write_weekly_parquet(spark: SparkSession, folder: str) -> DataFrame:
    target = f"{run_folder(spark, 'weekly-parquet')}/results"
    lake_io.write_weekly_parquet(results_history(spark, folder), target)
    return lake_io.read_weekly_parquet(spark, target)


def replace_weeks_in_history(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(run_folder(spark, "replace-weeks"))
    lake_io.write_weekly_parquet(results_history(spark, folder), lake.results)
    name = table_name(RESULTS_TABLE)
    lake_io.register_results_table(spark, name, lake.results)
    publish_lines(spark, staged.raw_line_candidates(staged_listing(spark, folder)), lake, name, repeated=True)
    return spark.table(name).select(*TABLE_COLUMNS)


def preview_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Which rows of the results table publishing the staged lines again would add or remove; nothing is written."""
    new = quality.with_week(staged.once(_typed(spark, folder, valid=True), "d", *flatten.typed_result_columns()))
    return table_diff.republish_changes(results_history(spark, folder), new.select(*TABLE_COLUMNS))


def register_results_table(spark: SparkSession, folder: str) -> DataFrame:
    target = f"{run_folder(spark, 'register')}/results"
    lake_io.write_weekly_parquet(results_history(spark, folder), target)
    return lake_io.register_results_table(spark, table_name(RESULTS_TABLE), target)


def scan_results_table(spark: SparkSession, folder: str, from_week: int = 20240108,
                       to_week: int = 20240122) -> DataFrame:
    target = f"{run_folder(spark, 'scan')}/results"
    lake_io.write_weekly_parquet(results_history(spark, folder), target)
    name = table_name(RESULTS_TABLE)
    lake_io.register_results_table(spark, name, target)
    return lake_io.scan_results_table(spark, name, from_week, to_week)


# ---------------------------------------------------------------------------
# Reports


def league_report(spark: SparkSession, folder: str, min_week: int = DEFAULT_WEEK,
                  league: str = "Premier Division") -> DataFrame:
    return reports.league_report(results_history(spark, folder), min_week, league)


def league_report_limit(spark: SparkSession, folder: str, min_week: int = DEFAULT_WEEK,
                        league: str = "Premier Division") -> DataFrame:
    return reports.league_report_limit(results_history(spark, folder), min_week, league)


def league_report_from_raw(spark: SparkSession, folder: str, min_week: int = DEFAULT_WEEK,
                           league: str = "Premier Division") -> DataFrame:
    """The league report answered from staged raw lines, without a published table."""
    rows = quality.with_week(staged.once(_typed(spark, folder, valid=True), "d", *flatten.typed_result_columns()))
    return rows.where((F.col(WEEK_COLUMN) >= min_week) & (F.col("league_name") == F.lit(league))).select(
        *REPORT_COLUMNS
    )


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.control_totals(_flat(spark, folder))


def request_date_drift(spark: SparkSession, folder: str) -> DataFrame:
    return reports.request_date_drift(_flat(spark, folder))


def week_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.week_row_counts(results_history(spark, folder))


def results_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.results_null_profile(results_history(spark, folder))


def repeated_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeated_match_ids(results_history(spark, folder))


def attendance_summary(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """Matches, attendance and teams by week, country and league with subtotals, from summaries kept per week."""
    path = summaries or run_folder(spark, "attendance")
    attendance.keep_summaries(results_history(spark, folder), path)
    return attendance.attendance_levels(spark, path)


def gate_typed_table(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Check columns, types and nulls of the published results; ``strict`` raises ``GateFailure`` when one fails."""
    expected = {name: kind.lower() for name, kind in RESULT_FIELDS} | {WEEK_COLUMN: "int"}
    required = ("fixture_date", "espn_match_id", "home_team", "away_team", "match_status")
    report = quality.gate_table(read_table(spark, folder, "results_history"), expected, required)
    if strict:
        quality.enforce_table(report)
    return report


# ---------------------------------------------------------------------------
# Matches over time


def current_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each match once, as last listed in the raw zone."""
    return matches.current_matches(
        _typed(spark, folder, valid=True).select("d", "line_no", *flatten.typed_result_columns())
    )


def league_standings(spark: SparkSession, folder: str) -> DataFrame:
    """The table of every league from its finished matches."""
    return matches.league_standings(current_matches(spark, folder))


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The strength of every league's teams, from their results and their opponents' strength."""
    return ratings.team_ratings(matches.match_sides(matches.finished_matches(current_matches(spark, folder))))


def forecast_results(spark: SparkSession, folder: str, split: int = DEFAULT_SPLIT) -> DataFrame:
    """How likely each outcome of the matches from day ``split`` on is, learnt from the finished ones before it."""
    stored = run_folder(spark, "matches")
    current_matches(spark, folder).write.parquet(stored)
    return forecasts.forecast_results(spark.read.parquet(stored), periods.as_date(split))


def link_unidentified_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The match that each raw record without a usable id most likely is."""
    rows = staged.once(_typed(spark, folder, valid=True), "d", "line_no", *flatten.typed_result_columns())
    return linking.link_matches(rows.where("espn_match_id is null"), current_matches(spark, folder))


def page_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Matches added, removed or changed between successive fetches of the same page."""
    pages = fetch_log(spark, folder).where("http_status = 200")
    stored = f"{run_folder(spark, 'page-changes')}/matches"
    matches.page_matches(pages).write.parquet(stored)
    return matches.page_changes(pages.select("fetch_id", "edition", "d", "fetched_at"), spark.read.parquet(stored))
