"""The weekly job on its schedule, the refresh of weeks whose pages came late, and the history of publish runs.

A scheduled run for a week starts at midnight (UTC) on the Monday after it and
knows only the pages fetched until then. It records which pages it chose, so a
later refresh can tell the weeks for which another page stands by now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.contract import RESULT_COLUMNS, RESULTS_DDL, TABLE_COLUMNS, WEEK_COLUMN
from matchlake.functions.values import date_to_day_key, day_key_to_date
from matchlake.operators.flatten import result_columns
from matchlake.operators.periods import mondays, week_days
from matchlake.operators.quality import WeeklyProfile, field_kinds, with_errors, with_week
from matchlake.plans.lake import path_exists, register_results_table, replace_partitions, write_weekly_parquet
from matchlake.plans.landing import land_days, requested_days
from matchlake.plans.publishing import Lake, publish_lines
from matchlake.sources.payloads import choose_daily_pages
from matchlake.sources.raw_zone import read_raw_zone
from matchlake.sources.staged import once, parse_lines, raw_line_candidates

CHOICE_DDL = f"edition STRING, d INT, fetch_id BIGINT, {WEEK_COLUMN} INT"


def _standing_pages(fetches: DataFrame, first: int, last: int) -> DataFrame:
    return with_week(choose_daily_pages(fetches, first, last).pages.select("edition", "d", "fetch_id"))


def run_weeks(spark: SparkSession, fetches: DataFrame, lake: Lake, table: str, weeks: list[int]) -> None:
    """Land and publish exactly these weeks from ``fetches`` and record which pages they were made of."""
    first, last = weeks[0], week_days(weeks[-1])[1]
    days = [day for week in weeks for day in requested_days(*week_days(week))]
    of_weeks = fetches.where(F.col("d").isin(days))
    land_days(spark, of_weeks, lake, days)
    lines = read_raw_zone(spark, lake.raw, first, last).lines.where(F.col("d").isin(days))
    publish_lines(spark, lines, lake, table, weeks=weeks, replace_weeks=True)
    replace_partitions(_standing_pages(of_weeks, first, last), lake.path("chosen_pages"), WEEK_COLUMN, weeks)


def run_schedule(spark: SparkSession, fetches: DataFrame, lake: Lake, table: str, first_week: int, last_week: int) -> None:
    """What the scheduled runs of all these weeks leave, each made of the pages fetched before it started.

    No two weeks share a request day, so one pass serves them all.
    """
    start = (F.unix_date(F.trunc(day_key_to_date(F.col("d")), "week")) + 7) * 86400
    known = fetches.where(F.unix_seconds("fetched_at") < start)
    run_weeks(spark, known, lake, table, mondays(first_week, last_week))


def published(spark: SparkSession, table: str) -> DataFrame:
    """The whole results table by name; no rows when no run has written any yet."""
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], RESULTS_DDL)
    return spark.table(table).select(*TABLE_COLUMNS)


def refresh_late_weeks(spark: SparkSession, fetches: DataFrame, lake: Lake, table: str, first_week: int,
                       last_week: int) -> DataFrame:
    """Publish again those weeks for which other pages stand now than when they were last run.

    One row per week: ``weekstarting, n_late_pages, n_rows_before, n_rows_after, refreshed``. Only counts per week
    come to the driver. A second refresh over the same fetches writes nothing.
    """
    weeks = mondays(first_week, last_week)
    now = _standing_pages(fetches, weeks[0], week_days(weeks[-1])[1])
    known = lake.path("chosen_pages")
    used = spark.read.schema(CHOICE_DDL).parquet(known) if path_exists(spark, known) else spark.createDataFrame([], CHOICE_DDL)

    def per_week(rows: DataFrame) -> dict[int, int]:
        return {r[WEEK_COLUMN]: r["count"] for r in rows.groupBy(WEEK_COLUMN).count().collect()}

    def table_rows() -> dict[int, int]:
        return per_week(published(spark, table))

    late = per_week(now.join(used, ["edition", "d", "fetch_id"], "left_anti"))
    before = table_rows()
    if late:
        run_weeks(spark, fetches, lake, table, sorted(late))
    after = table_rows() if late else before
    rows = [(week, late.get(week, 0), before.get(week, 0), after.get(week, 0), week in late) for week in weeks]
    ddl = f"{WEEK_COLUMN} INT, n_late_pages BIGINT, n_rows_before BIGINT, n_rows_after BIGINT, refreshed BOOLEAN"
    return spark.createDataFrame(rows, ddl)


def _run_lines(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Parsed raw lines of every run's own days, as often as they are listed."""
    days = runs.select("run_id", date_to_day_key(F.col("start_date")).alias("first"),
                       date_to_day_key(F.col("end_date")).alias("last"))
    lines = raw_line_candidates(listing, carried=("run_id",)).join(days, "run_id").where("d between first and last")
    return parse_lines(lines)


def run_outcomes(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """The gates' outcome for every publish run, all runs in one pass over their lines.

    ``weekstarting`` is the run's first day. A run without records lacks every column.
    """
    fields = field_kinds(F.col("record"), F.col("is_record")).alias("fields")
    # The profile keeps apart what has different labels; here a label is a run.
    lines = once(_run_lines(runs, listing), F.col("run_id").alias(WEEK_COLUMN), "is_record", fields)
    report = WeeklyProfile.of(lines).validation_report().withColumnRenamed(WEEK_COLUMN, "run_id")
    has_records = F.coalesce(F.col("n_records") > 0, F.lit(False))
    return runs.join(report, "run_id", "left").select(
        date_to_day_key(F.col("start_date")).alias(WEEK_COLUMN),
        "run_id",
        "started_at",
        (has_records & F.coalesce("passed", F.lit(False))).alias("passed"),
        F.when(has_records, F.col("first_failure")).otherwise("columns").alias("first_failure"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
    )


def record_outcomes(spark: SparkSession, outcomes: DataFrame, history: str) -> DataFrame:
    """Add runs that the history at ``history`` lacks, and return all of it with each label's first pass."""
    if path_exists(spark, history):
        seen = spark.read.schema(outcomes.schema).parquet(history).select("run_id")
        outcomes = outcomes.join(seen, "run_id", "left_anti").select(outcomes.columns)
    outcomes.write.mode("append").parquet(history)
    passed_at = F.min(F.when(F.col("passed"), F.col("started_at"))).over(Window.partitionBy(WEEK_COLUMN))
    return spark.read.schema(outcomes.schema).parquet(history).withColumn("first_passed_at", passed_at)


def replay_runs(spark: SparkSession, runs: DataFrame, listing: DataFrame, lake: Lake, table: str) -> DataFrame:
    """Leave the results table as all runs, carried out in order of their start, would leave it.

    A run replaces its whole label or, when a gate fails, nothing. So each label ends with its last passing run, and
    only those runs' lines are flattened and written, all labels at once. Their invalid lines go to the quarantine.
    Labels whose last passing run came with an earlier log stay as that left them.
    """
    outcomes = record_outcomes(spark, run_outcomes(runs, listing), lake.path("reports", "runs"))
    last = outcomes.where("passed").groupBy(WEEK_COLUMN).agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
    last = last.join(runs.select("run_id"), "run_id", "left_semi")
    labels = [r[WEEK_COLUMN] for r in last.select(WEEK_COLUMN).collect()]
    if labels:
        checked = with_errors(_run_lines(runs.join(last, "run_id"), listing)).join(last, "run_id")
        valid = F.size("errors") == 0
        rows = once(checked.where(valid), WEEK_COLUMN, *result_columns()).select(*RESULT_COLUMNS, WEEK_COLUMN)
        write_weekly_parquet(rows, lake.results, weeks=labels)
        invalid = once(checked.where(~valid), WEEK_COLUMN, "d", "file_name", "line_no", "line", "errors")
        replace_partitions(invalid, lake.quarantined_lines, WEEK_COLUMN, labels)
    if path_exists(spark, lake.results):
        register_results_table(spark, table, lake.results)
    return published(spark, table)
