"""Comparing whole tables, repeated rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.contract import TABLE_COLUMNS, WEEK_COLUMN
from matchlake.operators.reports import VALID_RESULTS_SQL


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that one table holds more often than the other: all columns, ``change`` and ``n_copies``.

    ``change`` is ``added`` when ``after`` has more copies. Nulls equal each other. Copies are counted in one grouping
    with a partial step, so rows that many copies share are cheap.
    """
    columns = before.columns
    both = before.withColumn("_n", F.lit(-1)).union(after.select(columns).withColumn("_n", F.lit(1)))
    counted = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change")
    return counted.select(*columns, change, F.abs("_n").alias("n_copies"))


def republish_changes(published: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that publishing ``new`` would add to or remove from ``published``, whose other weeks stay as they are."""
    weeks = new.select(WEEK_COLUMN).distinct()
    return row_changes(published.join(weeks, WEEK_COLUMN, "left_semi").select(*TABLE_COLUMNS), new)


# DuckDB: what republishing the weeks of view result_lines would change in view results_history.
_COLUMNS = ", ".join(TABLE_COLUMNS)
REPUBLISH_CHANGES_SQL = f"""
with new as ({VALID_RESULTS_SQL}), counted as (
    select {_COLUMNS}, sum(n) as n from (
        select {_COLUMNS}, 1 as n from new
        union all select {_COLUMNS}, -1 from results_history where {WEEK_COLUMN} in (select {WEEK_COLUMN} from new)
    ) group by all
)
select {_COLUMNS}, case when n > 0 then 'added' else 'removed' end as change, abs(n)::bigint as n_copies
from counted where n <> 0
"""
