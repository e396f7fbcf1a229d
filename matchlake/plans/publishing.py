"""Publishing raw lines as the weekly results table.

One publish run takes raw lines (from a staged listing or read back from the
raw zone), labels each with the week of its request day and then:

1. **Checks** every line in one pass — parse, record contract, field kinds for
   the weekly gates and the 21 flattened columns — and writes that to a
   staging folder inside the lake. This is the only pass over the JSON text;
   it also cuts the lineage, so a lost executor later on recomputes from
   Parquet instead of re-parsing.
2. Writes the **validation report** per week (gates: columns, types, nulls). In
   strict mode a run with a refused week stops here and writes no results.
3. Writes the **quarantine** of lines that break the record contract.
4. Writes the valid lines' rows into the **results table**, replacing only the
   partitions of the weeks in the run, and refreshes the catalog table.

Weeks are written in parallel; a large week is split over several tasks by
the rebalance step of the writer.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.contract import RESULT_COLUMNS, RESULTS_DDL, WEEK_COLUMN
from matchlake.operators.flatten import result_columns
from matchlake.operators.reports import VALID_RESULTS_SQL
from matchlake.operators.periods import check_range, day_key, mondays, week_days
from matchlake.operators.quality import (
    WeeklyProfile,
    contract_errors,
    enforce,
    field_kinds,
    with_week,
)
from matchlake.plans.lake import path_exists, register_results_table, replace_partitions, write_weekly_parquet
from matchlake.sources.raw_zone import scan_range
from matchlake.sources.staged import once, parse_lines


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake root."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw(self) -> str:
        return self.path("raw")

    @property
    def results(self) -> str:
        return self.path("results")

    @property
    def validation_reports(self) -> str:
        return self.path("reports", "validation")

    @property
    def failed_fetches(self) -> str:
        return self.path("reports", "failed_fetches")

    @property
    def quarantined_lines(self) -> str:
        return self.path("quarantine", "lines")

    @property
    def quarantined_records(self) -> str:
        return self.path("quarantine", "records")

    @property
    def quarantined_payloads(self) -> str:
        return self.path("quarantine", "payloads")

    @property
    def progress(self) -> str:
        return self.path("_progress")

    def staging(self, job: str) -> str:
        return self.path("_staging", f"{job}-{uuid.uuid4().hex}")


def checked_lines(lines: DataFrame, repeated: bool = False) -> DataFrame:
    """One pass over raw lines: week, contract errors, field kinds and flattened columns.

    ``lines`` has ``d, file_name, line_no, line``. The result keeps the line
    text only for lines that fail the contract (the quarantine needs it).
    With ``repeated``, a line that is listed several times counts once.
    """
    parsed = with_week(parse_lines(lines))
    record, is_record = F.col("record"), F.col("is_record")
    # The errors are computed in their own step, so the two uses below read a column.
    checked = parsed.select("*", contract_errors(record, is_record).alias("errors"))
    columns = (
        "d",
        WEEK_COLUMN,
        "file_name",
        "line_no",
        F.when(F.size("errors") > 0, F.col("line")).alias("line"),
        "errors",
        is_record.alias("is_record"),
        field_kinds(record, is_record).alias("fields"),
        *result_columns(record),
    )
    return once(checked, *columns) if repeated else checked.select(*columns)


def _write_partitioned(df: DataFrame, path: str, column: str) -> None:
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


RESULTS_TABLE_DDL = RESULTS_DDL
REPORT_DDL = "passed BOOLEAN, first_failure STRING, n_lines BIGINT, n_records BIGINT, weekstarting INT"
QUARANTINE_DDL = "d INT, file_name STRING, line_no INT, line STRING, errors ARRAY<STRING>, weekstarting INT"


class Published(NamedTuple):
    results: DataFrame
    report: DataFrame
    quarantine: DataFrame
    missing_days: DataFrame


def publish_lines(
    spark: SparkSession,
    lines: DataFrame,
    lake: Lake,
    table: str,
    weeks: list[int] | None = None,
    strict: bool = False,
    keep_staging: bool = False,
    replace_weeks: bool = False,
    repeated: bool = False,
) -> Published:
    """Gate, quarantine, flatten and publish raw lines; the core of every publish job.

    ``lines`` holds ``d, file_name, line_no, line`` for the requested days only.
    With ``weeks`` the week label of each line is checked to be one of them;
    with ``replace_weeks`` those of them without lines are emptied too. With
    ``repeated``, a line that is listed several times counts once. With
    ``strict``, nothing but the report is written for a week that fails a
    gate; once the other weeks are published, :class:`GateFailure` names it.
    Returns the published rows of the run's weeks read back by table name,
    and the run's validation report and quarantine read back from the lake.
    """
    staging = lake.staging("publish")
    checked_lines(lines, repeated).write.parquet(staging)
    try:
        return _publish_staged(spark, spark.read.parquet(staging), lake, table, weeks, strict, replace_weeks)
    finally:
        if not keep_staging:
            _delete(spark, staging)


def _publish_staged(
    spark: SparkSession,
    staged: DataFrame,
    lake: Lake,
    table: str,
    weeks: list[int] | None,
    strict: bool,
    replace_weeks: bool,
) -> Published:
    profile = WeeklyProfile.of(staged)
    # The weeks of the run come from the checkpointed profile: one row per week.
    run_weeks = sorted(r[WEEK_COLUMN] for r in profile.counts.select(WEEK_COLUMN).collect())
    if weeks is not None and not set(run_weeks) <= set(weeks):
        raise ValueError(f"lines fall in weeks {run_weeks}, outside the requested {weeks}")
    if replace_weeks:
        run_weeks = sorted({*run_weeks, *(weeks or [])})

    report = profile.validation_report()
    if run_weeks:
        _write_partitioned(report, lake.validation_reports, WEEK_COLUMN)
    written_report = _read_weeks(spark, lake.validation_reports, run_weeks, REPORT_DDL)
    if strict and written_report is not None:
        refused = [r[WEEK_COLUMN] for r in written_report.where("not passed").select(WEEK_COLUMN).collect()]
        staged = staged.where(~F.col(WEEK_COLUMN).isin(refused))
        run_weeks = [week for week in run_weeks if week not in refused]

    bad, good = F.size("errors") > 0, F.size("errors") == 0
    quarantine = staged.where(bad).select(WEEK_COLUMN, "d", "file_name", "line_no", "line", "errors")
    if run_weeks:
        # One small aggregate (a row per week) tells which weeks have rows in each output.
        per_week = staged.groupBy(WEEK_COLUMN).agg(
            F.count_if(bad).alias("n_bad"), F.count_if(good).alias("n_good")
        ).collect()
        replace_partitions(
            quarantine, lake.quarantined_lines, WEEK_COLUMN, run_weeks,
            present={r[WEEK_COLUMN] for r in per_week if r["n_bad"]},
        )
        rows = staged.where(good).select(*RESULT_COLUMNS, WEEK_COLUMN)
        write_weekly_parquet(
            rows, lake.results, weeks=run_weeks, present={r[WEEK_COLUMN] for r in per_week if r["n_good"]}
        )
    if path_exists(spark, lake.results):
        results = register_results_table(spark, table, lake.results).where(F.col(WEEK_COLUMN).isin(run_weeks))
    else:
        results = spark.createDataFrame([], RESULTS_TABLE_DDL)
    if strict and written_report is not None:
        enforce(written_report)
    return Published(
        results,
        _or_empty(spark, written_report, REPORT_DDL),
        _or_empty(spark, _read_weeks(spark, lake.quarantined_lines, run_weeks, QUARANTINE_DDL), QUARANTINE_DDL),
        spark.createDataFrame([], "d INT"),
    )


def _or_empty(spark: SparkSession, df: DataFrame | None, ddl: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], ddl)


def _read_weeks(spark: SparkSession, path: str, weeks: list[int], ddl: str) -> DataFrame | None:
    if not weeks or not path_exists(spark, path):
        return None
    # The schema is given: a write of no rows leaves a folder without data files.
    return spark.read.schema(ddl).parquet(path).where(F.col(WEEK_COLUMN).isin(weeks))


def publish_weekly_results(
    spark: SparkSession,
    lines: DataFrame,
    lake: Lake,
    table: str,
    week: int = 20240108,
    strict: bool = False,
    repeated: bool = False,
) -> Published:
    """Publish one week: request days ``week`` to ``week + 6`` of ``lines``.

    ``lines``: raw lines ``d, file_name, line_no, line`` (any days; only the
    week's are used). Missing days of the week are reported; a week without
    raw lines writes nothing. ``strict`` and ``repeated`` are those of
    :func:`publish_lines`.
    """
    first, last = week_days(week)
    scan = scan_range(lines, first, last)
    missing = scan.missing_days
    out = publish_lines(spark, scan.lines, lake, table, weeks=[day_key(week)], strict=strict, repeated=repeated)
    return out._replace(missing_days=missing)


def backfill_results(
    spark: SparkSession,
    lines: DataFrame,
    lake: Lake,
    table: str,
    first_week: int = 20240101,
    last_week: int = 20240325,
    strict: bool = False,
    repeated: bool = False,
) -> Published:
    """Publish every week from ``first_week`` to ``last_week`` in one run.

    Each line goes to the week of its request day; each week replaces its own
    partition, so running it again on the same input changes nothing. The
    catalog is refreshed once, after all weeks are written. ``strict`` and
    ``repeated`` are those of :func:`publish_lines`.
    """
    labels = mondays(first_week, last_week)
    check_range(labels[0], labels[-1])
    first, last = week_days(labels[0])[0], week_days(labels[-1])[1]
    scan = scan_range(lines, first, last)
    out = publish_lines(spark, scan.lines, lake, table, weeks=labels, strict=strict, repeated=repeated)
    return out._replace(missing_days=scan.missing_days)


# DuckDB: what the results table holds after publishing view result_lines.
BACKFILL_RESULTS_SQL = f"select * from ({VALID_RESULTS_SQL}) where weekstarting between 20240101 and 20240325"
PUBLISH_WEEKLY_RESULTS_SQL = f"select * from ({VALID_RESULTS_SQL}) where weekstarting = 20240108"

# DuckDB: the published history with every week of view result_lines republished.
REPLACE_WEEKS_IN_HISTORY_SQL = f"""
with batch as ({VALID_RESULTS_SQL})
select * from batch
union all
select * from results_history where weekstarting not in (select weekstarting from batch)
"""
