"""Reports over flattened results and over the published results table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.contract import REPORT_COLUMNS, TABLE_COLUMNS, WEEK_COLUMN
from matchlake.functions.values import day_key_to_date
from matchlake.operators.flatten import MATCH_RESULTS_SQL
from matchlake.operators.quality import VALID_RAW_RECORDS_SQL
from matchlake.sources.staged import RAW_RECORDS_SQL

# ---------------------------------------------------------------------------
# Over the published table (21 results columns and weekstarting)


def league_report(results: DataFrame, min_week: int = 20240108, league: str = "Premier Division") -> DataFrame:
    """One league's rows from a minimum week label on, in the report's columns.

    The week label is compared as given (not rounded to a Monday) and the
    league name exactly, case and spaces included. On a week-partitioned table
    the week predicate prunes partitions; both predicates reach the Parquet
    scan as pushed filters.
    """
    return results.where((F.col(WEEK_COLUMN) >= F.lit(min_week)) & (F.col("league_name") == F.lit(league))).select(
        *REPORT_COLUMNS
    )


def league_report_limit(
    results: DataFrame, min_week: int = 20240108, league: str = "Premier Division", n: int = 10
) -> DataFrame:
    """Any ``n`` rows of the league report, as an ad hoc query without an order returns them."""
    return league_report(results, min_week, league).limit(n)


# DuckDB: the league report over view results_history.
LEAGUE_REPORT_SQL = f"""
select {", ".join(REPORT_COLUMNS)} from results_history
where weekstarting >= 20240108 and league_name = 'Premier Division'
"""


def week_row_counts(results: DataFrame) -> DataFrame:
    """Per week label: rows, cancelled rows and rows dated outside the label's seven days."""
    start = day_key_to_date(F.col(WEEK_COLUMN))
    outside = F.col("fixture_date").isNotNull() & (
        (F.col("fixture_date") < start) | (F.col("fixture_date") > F.date_add(start, 6))
    )
    return results.groupBy(WEEK_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("flag_cancelled") == 1).alias("n_flagged"),
        F.count_if(outside).alias("n_outside"),
    )


WEEK_ROW_COUNTS_SQL = """
select weekstarting, count(*)::bigint as n_rows,
       count(*) filter (where flag_cancelled = 1)::bigint as n_flagged,
       count(*) filter (where fixture_date is not null and (
           fixture_date < strptime(weekstarting::varchar, '%Y%m%d')::date
           or fixture_date > strptime(weekstarting::varchar, '%Y%m%d')::date + 6))::bigint as n_outside
from results_history group by weekstarting
"""

# Columns the flattening can leave empty, with their profile names.
NULLABLE_RESULT_COLUMNS = (
    ("fixture_date", "null_fixture_date"),
    ("attendance", "null_attendance"),
    ("espn_match_id", "null_match_id"),
    ("home_team", "null_home_team"),
    ("venue_id", "null_venue_id"),
    ("city", "null_city"),
)


def results_null_profile(results: DataFrame) -> DataFrame:
    """Per week label: rows and nulls in each column the flattening can leave empty."""
    return results.groupBy(WEEK_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(name) for c, name in NULLABLE_RESULT_COLUMNS],
    )


RESULTS_NULL_PROFILE_SQL = (
    "select weekstarting, count(*)::bigint as n_rows, "
    + ", ".join(f"count(*) filter (where {c} is null)::bigint as {n}" for c, n in NULLABLE_RESULT_COLUMNS)
    + " from results_history group by weekstarting"
)


def repeated_match_ids(results: DataFrame) -> DataFrame:
    """Match ids held by more than one row, with their row and week counts.

    Counted in two aggregation steps, (id, week) then id, each with a map-side
    partial aggregate, so a frequent id never gathers its rows in one task.
    """
    per_week = (
        results.where(F.col("espn_match_id").isNotNull())
        .groupBy("espn_match_id", WEEK_COLUMN)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_week.groupBy("espn_match_id")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_weeks"))
        .where(F.col("n_rows") > 1)
    )


REPEATED_MATCH_IDS_SQL = """
select espn_match_id, count(*)::bigint as n_rows, count(distinct weekstarting)::bigint as n_weeks
from results_history where espn_match_id is not null
group by espn_match_id having count(*) > 1
"""

# ---------------------------------------------------------------------------
# Over flattened raw records (d, line_no and the 21 results columns)


def control_totals(flat: DataFrame) -> DataFrame:
    """One row of control totals reconciling a flattening run; zeros, never nulls."""
    drift = F.col("fixture_date").isNotNull() & (F.col("fixture_date") != day_key_to_date(F.col("d")))
    return flat.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("d").alias("n_days"),
        F.count_if(F.col("flag_cancelled") == 1).alias("n_flagged"),
        F.count_if(F.col("attendance").isNull()).alias("n_null_attendance"),
        F.coalesce(F.sum(F.col("attendance").cast("bigint")), F.lit(0)).alias("sum_attendance"),
        F.count_if(F.col("home_team").isNull()).alias("n_null_home_team"),
        F.count_if(F.col("venue_id").isNull()).alias("n_null_venue_id"),
        F.count_if(F.col("city").isNull()).alias("n_null_city"),
        F.count_if(drift).alias("n_date_drift"),
    )


def request_date_drift(flat: DataFrame) -> DataFrame:
    """Records whose fixture date differs from their request day, with the days between."""
    request_day = day_key_to_date(F.col("d"))
    return flat.where(F.col("fixture_date").isNotNull() & (F.col("fixture_date") != request_day)).select(
        "d", "line_no", "fixture_date", F.datediff(request_day, F.col("fixture_date")).alias("days_apart")
    )


# DuckDB: control totals over the flattened raw records of view result_lines.
CONTROL_TOTALS_SQL = f"""
select count(*)::bigint as n_rows, count(distinct d)::bigint as n_days,
       count(*) filter (where flag_cancelled = 1)::bigint as n_flagged,
       count(*) filter (where attendance is null)::bigint as n_null_attendance,
       coalesce(sum(attendance), 0)::bigint as sum_attendance,
       count(*) filter (where home_team is null)::bigint as n_null_home_team,
       count(*) filter (where venue_id is null)::bigint as n_null_venue_id,
       count(*) filter (where city is null)::bigint as n_null_city,
       count(*) filter (where fixture_date is not null
                        and fixture_date <> strptime(d::varchar, '%Y%m%d')::date)::bigint as n_date_drift
from ({MATCH_RESULTS_SQL})
"""

REQUEST_DATE_DRIFT_SQL = f"""
select d, line_no, fixture_date, (strptime(d::varchar, '%Y%m%d')::date - fixture_date)::integer as days_apart
from ({MATCH_RESULTS_SQL})
where fixture_date is not null and fixture_date <> strptime(d::varchar, '%Y%m%d')::date
"""

_FLAT_COLUMNS_SQL = MATCH_RESULTS_SQL.replace("select d, line_no,", "select d, line_no, weekstarting,", 1).replace(
    f"from ({RAW_RECORDS_SQL}) where is_record", f"from ({VALID_RAW_RECORDS_SQL})"
)

# DuckDB: flattened rows of the raw records valid under the contract, with week label.
VALID_RESULTS_SQL = f"select {', '.join(TABLE_COLUMNS)} from ({_FLAT_COLUMNS_SQL})"

LEAGUE_REPORT_FROM_RAW_SQL = f"""
select {", ".join(REPORT_COLUMNS)} from ({VALID_RESULTS_SQL})
where weekstarting >= 20240108 and league_name = 'Premier Division'
"""
