"""Request days and the weeks they are published under.

Three dates meet in this pipeline and nothing ties them together: the request
day ``d`` a page was fetched for, the ``fixture_date`` a record carries, and the
``weekstarting`` label of the run that publishes it. The week always comes from
the request day, so a stray record dated in another week can never cause a
neighbouring week's partition to be overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.contract import WEEK_COLUMN
from matchlake.functions.values import date_to_day_key, day_key_to_date, week_label
from matchlake.sources.staged import RAW_RECORDS_SQL


def as_date(day: int | str | dt.date) -> dt.date:
    """A ``yyyyMMdd`` integer or text, ISO text or date, as a date."""
    if isinstance(day, dt.date):
        return day
    text = str(day)
    return dt.datetime.strptime(text, "%Y-%m-%d" if "-" in text else "%Y%m%d").date()


def day_key(day: int | str | dt.date) -> int:
    """A day as its ``yyyyMMdd`` integer."""
    return int(as_date(day).strftime("%Y%m%d"))


def check_range(start: int | str | dt.date, end: int | str | dt.date) -> tuple[dt.date, dt.date]:
    """Both ends as dates; raises ``ValueError`` when start is after end."""
    first, last = as_date(start), as_date(end)
    if first > last:
        raise ValueError(f"start day {first} is after end day {last}")
    return first, last


def date_spine(spark: SparkSession, start: int | str | dt.date, end: int | str | dt.date) -> DataFrame:
    """One row per day from start to end, both included: ``request_date DATE, d INT``.

    Raises ``ValueError`` when start is after end (a bare ``sequence`` would
    count down instead).
    """
    first, last = check_range(start, end)
    days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    return (
        spark.range(1)
        .select(F.explode(days).alias("request_date"))
        .select("request_date", date_to_day_key(F.col("request_date")).alias("d"))
    )


def week_days(week: int | str | dt.date) -> tuple[int, int]:
    """First and last request day (``yyyyMMdd``) of the seven days from ``week`` on."""
    first = as_date(week)
    return day_key(first), day_key(first + dt.timedelta(days=6))


def mondays(first_week: int | str | dt.date, last_week: int | str | dt.date) -> list[int]:
    """Every Monday label from the Monday of ``first_week`` to ``last_week``, as yyyyMMdd."""
    first, last = check_range(first_week, last_week)
    monday = first - dt.timedelta(days=first.weekday())
    labels = []
    while monday <= last:
        labels.append(day_key(monday))
        monday += dt.timedelta(days=7)
    return labels


def assign_week(lines: DataFrame) -> DataFrame:
    """Per request day ``d`` of parsed raw lines: its week label and record count."""
    return lines.groupBy("d").agg(
        week_label(day_key_to_date(F.col("d"))).alias(WEEK_COLUMN),
        F.count_if(F.col("is_record")).alias("n_records"),
    )


# DuckDB: week label and record count of each request day, over view result_lines.
ASSIGN_WEEK_SQL = """
select d, strftime(date_trunc('week', strptime(d::varchar, '%Y%m%d')), '%Y%m%d')::integer as weekstarting,
       count(*) filter (where is_record)::bigint as n_records
from ({raw}) group by d
""".format(raw=RAW_RECORDS_SQL)
