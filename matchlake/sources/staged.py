"""Staged JSON Lines files, as listed from the staging folder.

A staged listing holds one row per line of a staged file:
``file_name STRING, line_no INT, line STRING``. A file listed twice gives rows
that are equal in ``(file_name, line_no)``; these are exact copies. Jobs first
extract what they need from each line and then remove the copies
(:func:`once`), so the shuffle carries those columns and not the text.

Only files named exactly ``d=yyyyMMdd-results.json`` for a real calendar day
belong to the raw zone; re-uploaded copies (``... (1).json``), partial uploads
(``.tmp``) and other naming schemes are kept out of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.contract import RAW_FILE_PATTERN
from matchlake.functions.values import (
    accept_repeated_names,
    date_to_day_key,
    day_key_to_date,
    is_blank,
    is_json_object_text,
    parse_json,
)

STAGED_COLUMNS = ("file_name", "line_no", "line")

# DuckDB: the raw lines of a staged listing registered as view result_lines.
RAW_LINES_SQL = r"""
select cast(substr(file_name, 3, 8) as integer) as d, file_name, line_no, line
from (
    select distinct file_name, line_no, line
    from result_lines
    where regexp_full_match(file_name, 'd=[0-9]{8}-results\.json')
      and try_strptime(substr(file_name, 3, 8), '%Y%m%d') is not null
)
where regexp_matches(line, '\S')
"""

# DuckDB: raw lines with the JSON-object test and the parsed value.
RAW_RECORDS_SQL = f"""
select *, coalesce(try(json_type(line)) = 'OBJECT', false) as is_record,
       case when try(json_type(line)) = 'OBJECT' then json(line) end as j
from ({RAW_LINES_SQL})
"""


def _request_day(file_name: Column) -> Column:
    return day_key_to_date(F.regexp_extract(file_name, RAW_FILE_PATTERN, 1))


def files_of_days(listing: DataFrame, first: int, last: int) -> DataFrame:
    """The part of a listing whose file names start with a day from ``first`` to ``last`` (yyyyMMdd).

    A range of names reaches the Parquet scan, which skips the row groups outside it.
    """
    name = F.col("file_name")
    return listing.where((name >= f"d={first}") & (name < f"d={last + 1}"))


def raw_line_candidates(listing: DataFrame, first: int | None = None, last: int | None = None,
                        carried: tuple[str, ...] = ()) -> DataFrame:
    """Non-blank raw-zone lines with their request day ``d`` and ``carried`` columns, copies not yet removed.

    With ``first`` and ``last`` (yyyyMMdd) only lines of those days. The tests
    on the file name reach the Parquet scan as pushed filters, so other files
    are skipped at the source.
    """
    name = F.col("file_name")
    if first is not None:
        listing = files_of_days(listing, first, last)
    return (
        listing.select(*STAGED_COLUMNS, *carried)
        .where(name.startswith("d=") & name.endswith("-results.json"))
        .where(_request_day(name).isNotNull() & ~is_blank(F.col("line")))
        .select(date_to_day_key(_request_day(name)).alias("d"), *STAGED_COLUMNS, *carried)
    )


def raw_lines(listing: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """The raw zone's lines: ``d INT, file_name, line_no, line``, each line once."""
    return raw_line_candidates(listing, first, last).distinct()


def staged_lines(listing: DataFrame) -> DataFrame:
    """Non-blank lines of every staged file, copies not yet removed."""
    return listing.select(*STAGED_COLUMNS).where(~is_blank(F.col("line")))


def once(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of staged lines, once for a line that is listed repeatedly.

    Lines are copies when file, line number and text are the same; a hash
    stands for the text, which therefore stays out of the shuffle. Rows are
    compared only after it: most lines have no copy, so a task that reads a
    large file would gather all of its rows for nothing.
    """
    found = lines.select(F.xxhash64("line").alias("_text"), F.struct("file_name", "line_no").alias("_line"), *columns)
    copies = Window.partitionBy(*found.columns).orderBy("_text")
    first = found.withColumn("_copy_of", F.lag("_text").over(copies)).where("_copy_of is null")
    return first.drop("_text", "_line", "_copy_of")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``record`` (the line's JSON object as a Variant, else NULL) and ``is_record``.

    The parse feeds a one-element ``explode``: a filter on ``is_record`` can
    then not be pushed beneath the parse and re-evaluate it, so every line is
    parsed exactly once however the result is filtered later.
    """
    accept_repeated_names(lines.sparkSession)
    parsed = lines.select("*", F.explode(F.array(parse_json(F.col("line")))).alias("_parsed"))
    is_record = is_json_object_text(F.col("line"), F.col("_parsed"))
    return parsed.select(
        *lines.columns,
        F.when(is_record, F.col("_parsed")).alias("record"),
        is_record.alias("is_record"),
    )


def raw_records(listing: DataFrame) -> DataFrame:
    """Raw lines as often as they are listed, parsed: ``d, file_name, line_no, line, record, is_record``.

    Take columns of it with :func:`once`.
    """
    return parse_lines(raw_line_candidates(listing))


def lake_path(file_name: Column) -> Column:
    """The lake path of a staged file: every '-' in its name becomes '/'."""
    return F.replace(file_name, F.lit("-"), F.lit("/"))


def staged_file_paths(listing: DataFrame) -> DataFrame:
    """Every staged line under its lake path, blank lines included, copies not yet removed."""
    return listing.select(lake_path(F.col("file_name")).alias("path"), "line_no", "line")


# DuckDB: staged lines under their lake paths.
STAGED_FILE_PATHS_SQL = """
select distinct replace(file_name, '-', '/') as path, line_no, line from result_lines
"""
