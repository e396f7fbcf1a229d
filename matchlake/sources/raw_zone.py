"""The raw zone: one JSON Lines folder per request day, ``<root>/d=yyyyMMdd/``.

Scans take a range of request days and read only those days' folders, so a
run never lists the whole lake. A requested day that was never landed is
reported, or fails the scan in strict mode; a landed day without matches is
an empty folder and reads as no rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.contract import RAW_FILE_PATTERN
from matchlake.functions.values import is_blank
from matchlake.operators.periods import check_range, date_spine, day_key
from matchlake.sources.staged import files_of_days


class MissingDays(RuntimeError):
    """Raised by a strict scan when requested days were never landed."""


class RangeScan(NamedTuple):
    lines: DataFrame
    missing_days: DataFrame


def in_range(lines: DataFrame, start, end) -> DataFrame:
    first, last = check_range(start, end)
    lo, hi = int(first.strftime("%Y%m%d")), int(last.strftime("%Y%m%d"))
    return lines.where(F.col("d").between(lo, hi))


def _raise_if_missing(missing: DataFrame) -> None:
    # The missing-day list is bounded by the length of the range.
    days = [r["d"] for r in missing.orderBy("d").collect()]
    if days:
        raise MissingDays(f"requested days never landed: {', '.join(map(str, days))}")


def scan_range(lines: DataFrame, start, end, strict: bool = False) -> RangeScan:
    """Raw lines with ``d`` in range, and the requested days that have none.

    ``lines`` has at least ``d``; with ``strict`` a missing day raises
    :class:`MissingDays` before any line is returned.
    """
    spark = lines.sparkSession
    selected = in_range(lines, start, end)
    missing = date_spine(spark, start, end).select("d").join(selected.select("d").distinct(), "d", "left_anti")
    if strict:
        _raise_if_missing(missing)
    return RangeScan(selected, missing)


def day_folders(root: str, start, end) -> list[tuple[int, str]]:
    """``(d, path)`` of each requested day's folder under ``root``."""
    first, last = check_range(start, end)
    days = []
    day = first
    while day <= last:
        key = int(day.strftime("%Y%m%d"))
        days.append((key, f"{root.rstrip('/')}/d={key}"))
        day = day.fromordinal(day.toordinal() + 1)
    return days


def read_raw_zone(spark: SparkSession, root: str, start, end, strict: bool = False) -> RangeScan:
    """Read the landed JSON Lines of the requested days from a raw-zone folder.

    Returns ``d, file_name, line_no, line`` (``line_no`` is NULL: the landed
    files carry no positions) for the non-blank lines, and the requested days
    whose folder does not exist. Only existing day folders are passed to the
    reader, with ``basePath`` set so ``d`` comes from the folder names.
    """
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    present, absent = [], []
    for key, path in day_folders(root, start, end):
        p = jvm.org.apache.hadoop.fs.Path(path)
        (present if p.getFileSystem(hadoop_conf).exists(p) else absent).append(key)
    if strict and absent:
        raise MissingDays(f"requested days never landed: {', '.join(map(str, absent))}")
    missing = spark.createDataFrame([(d,) for d in absent], "d INT")
    if not present:
        empty = spark.createDataFrame([], "d INT, file_name STRING, line_no INT, line STRING")
        return RangeScan(empty, missing)
    text = (
        spark.read.option("basePath", root)
        .text([f"{root.rstrip('/')}/d={d}" for d in present])
        .select(
            F.col("d").cast("int").alias("d"),
            F.col("_metadata.file_name").alias("file_name"),
            F.lit(None).cast("int").alias("line_no"),
            F.col("value").alias("line"),
        )
        .where(~is_blank(F.col("line")))
    )
    return RangeScan(text, missing)


def day_coverage(listing: DataFrame, start=20240101, end=20240331) -> DataFrame:
    """Per requested day: ``landed``, ``blank`` or ``missing``, its line count and other files.

    ``listing`` is a staged listing (``file_name, line_no, line``). A day's raw
    file is ``d=yyyyMMdd-results.json``; ``other_files`` counts the other file
    names starting with ``d=yyyyMMdd``, such as re-uploads and partial copies.
    The per-day aggregate is computed before the join, so the join only meets
    one row per day on each side.
    """
    spark = listing.sparkSession
    name = F.col("file_name")
    prefix = F.regexp_extract(name, r"^d=([0-9]{8})", 1)
    exact = name.rlike(RAW_FILE_PATTERN)
    first, last = check_range(start, end)
    per_line = (
        files_of_days(listing, day_key(first), day_key(last))
        .select(
            prefix.try_cast("int").alias("d"),
            name,
            "line_no",
            exact.alias("exact"),
            is_blank(F.col("line")).alias("blank"),
        )
        .where(F.col("d").isNotNull())
        .distinct()
    )
    per_day = per_line.groupBy("d").agg(
        F.max("exact").alias("has_file"),
        F.count_if(F.col("exact") & ~F.col("blank")).alias("n_lines"),
        F.count_distinct(F.when(~F.col("exact"), name)).alias("other_files"),
    )
    spine = date_spine(spark, start, end).select("d")
    joined = spine.join(per_day, "d", "left")
    status = (
        F.when(F.col("n_lines") > 0, "landed").when(F.coalesce(F.col("has_file"), F.lit(False)), "blank").otherwise(
            "missing"
        )
    )
    return joined.select(
        "d",
        status.alias("status"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.col("other_files"), F.lit(0)).cast("bigint").alias("other_files"),
    )


# DuckDB: day coverage of view result_lines for 2024-01-01 to 2024-03-31.
DAY_COVERAGE_SQL = r"""
with spine as (
    select cast(strftime(x, '%Y%m%d') as integer) as d
    from generate_series(date '2024-01-01', date '2024-03-31', interval 1 day) t(x)
), lines as (
    select distinct try_cast(regexp_extract(file_name, '^d=([0-9]{8})', 1) as integer) as d,
           file_name, line_no,
           regexp_full_match(file_name, 'd=[0-9]{8}-results\.json') as exact,
           not regexp_matches(line, '\S') as blank
    from result_lines where starts_with(file_name, 'd=')
), per_day as (
    select d, bool_or(exact) as has_file,
           count(*) filter (where exact and not blank) as n_lines,
           count(distinct case when not exact then file_name end) as other_files
    from lines where d is not null group by d
)
select s.d,
       case when coalesce(n_lines, 0) > 0 then 'landed' when coalesce(has_file, false) then 'blank'
            else 'missing' end as status,
       coalesce(n_lines, 0)::bigint as n_lines, coalesce(other_files, 0)::bigint as other_files
from spine s left join per_day p on s.d = p.d
"""
