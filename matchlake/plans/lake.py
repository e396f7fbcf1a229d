"""Writing and reading the lake: raw day folders, weekly Parquet and the catalog table.

Every write replaces whole partitions and only the partitions it is given:
the raw zone by request day, the results table by week label. A rerun of the
same input therefore leaves the lake exactly as one run would.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.contract import RESULTS_DDL, TABLE_COLUMNS, WEEK_COLUMN

_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _writer(df: DataFrame, partition_column: str, max_records_per_file: int | None):
    # Rebalance by the partition column: adaptive execution then splits a large
    # partition into advisory-sized tasks instead of funnelling it through one,
    # and merges small ones, so each partition gets few, evenly sized files.
    balanced = df.hint("rebalance", partition_column)
    writer = balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_column)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    return writer


def replace_partitions(
    df: DataFrame,
    path: str,
    column: str,
    keys,
    max_records_per_file: int | None = None,
    present=None,
) -> None:
    """Write ``df`` as Parquet partitioned by ``column``, replacing exactly the partitions ``keys``.

    ``present``, when the caller already knows it, is the set of keys that
    have rows; it saves a pass over ``df`` to find them.

    Keys with rows are replaced by one dynamic-overwrite write. A key without
    rows whose partition already exists is overwritten with an empty data
    file that carries the schema, so rows an earlier run left there are gone;
    on a fresh folder that costs nothing. Other partitions stay untouched.
    ``df`` must hold only listed keys.
    """
    keys = set(keys)
    if present is None:
        written = {r[column] for r in df.select(column).distinct().collect()}  # at most len(keys) rows
    else:
        written = set(present)
    stray = written - keys
    if stray:
        raise ValueError(f"rows for {column} values outside the requested ones: {sorted(stray)}")
    if written:
        _writer(df, column, max_records_per_file).parquet(path)
    spark = df.sparkSession
    stale = [k for k in sorted(keys - written) if path_exists(spark, f"{path.rstrip('/')}/{column}={k}")]
    if stale:
        empty = spark.createDataFrame([], df.drop(column).schema)
        for key in stale:
            empty.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={key}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def write_raw_days(
    records: DataFrame,
    root: str,
    days: list[int],
    max_records_per_file: int | None = None,
    present: set[int] | None = None,
) -> None:
    """Write ``d, record`` rows as JSON Lines folders ``<root>/d=yyyyMMdd/``.

    Every day in ``days`` is replaced wholly, in one dynamic-overwrite write:
    a requested day without records receives one blank line, so it becomes a
    readable folder holding no record (JSON Lines readers skip blank lines)
    and keeps no old lines. ``present``, when the caller knows it, is the set
    of days with records; otherwise every day gets the blank line.
    Days not listed are left untouched; a record for an unlisted day fails
    the write.
    """
    spark = records.sparkSession
    listed = F.col("d").isin(*days)
    values = records.select(
        F.col("d").cast("int").alias("d"),
        F.when(listed, F.col("record"))
        .otherwise(F.raise_error(F.concat(F.lit("record for a day outside the requested range: "), F.col("d"))))
        .alias("value"),
    )
    blank = spark.createDataFrame([(d, "") for d in days if d not in (present or ())], "d INT, value STRING")
    _writer(values.unionByName(blank), "d", max_records_per_file).text(root)


def read_raw_days(spark: SparkSession, root: str, days: list[int]) -> DataFrame:
    """``d, record`` of the listed day folders, blank lines skipped."""
    paths = [f"{root.rstrip('/')}/d={d}" for d in days]
    if not paths:
        return spark.createDataFrame([], "d INT, record STRING")
    text = spark.read.option("basePath", root).text(paths)
    return text.where(F.col("value").rlike(r"\S")).select(F.col("d").cast("int").alias("d"),
                                                          F.col("value").alias("record"))


def write_weekly_parquet(
    results: DataFrame, target: str, max_records_per_file: int | None = None, weeks=None, present=None
) -> None:
    """Write results rows partitioned by ``weekstarting``, replacing only the weeks present.

    With ``weeks``, exactly those weeks are replaced, and a listed week
    without rows is emptied; ``present`` is as for :func:`replace_partitions`.
    """
    rows = results.select(*TABLE_COLUMNS)
    if weeks is None:
        _writer(rows, WEEK_COLUMN, max_records_per_file).parquet(target)
    else:
        replace_partitions(rows, target, WEEK_COLUMN, weeks, max_records_per_file, present=present)


def read_weekly_parquet(spark: SparkSession, target: str) -> DataFrame:
    """Read a week-partitioned results folder with its declared schema."""
    return spark.read.schema(RESULTS_DDL).parquet(target).select(*TABLE_COLUMNS)


def _check_name(name: str) -> str:
    if not _TABLE_NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def register_results_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Publish a week-partitioned results folder as catalog table ``name``.

    Creates the external table over ``location`` when it does not exist (with
    the declared columns and ``weekstarting`` as partition column) and then
    recovers its partitions, so every week written so far is visible to SQL by
    name. Call it again after each publish to pick up new weeks. An existing
    table at another location is refused rather than re-pointed.
    """
    name = _check_name(name)
    if spark.catalog.tableExists(name):
        current = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        here = current[0]["data_type"] if current else None
        if here is not None and here.rstrip("/").removeprefix("file:") != location.rstrip("/").removeprefix("file:"):
            raise ValueError(f"table {name} already exists at {here}, not at {location}")
    else:
        spark.sql(
            f"CREATE TABLE {name} ({RESULTS_DDL}) USING parquet PARTITIONED BY ({WEEK_COLUMN}) "
            f"LOCATION '{location}'"
        )
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*TABLE_COLUMNS)


def scan_results_table(spark: SparkSession, name: str, from_week: int = 20240108, to_week: int = 20240122) -> DataFrame:
    """Rows of catalog table ``name`` whose week label is in range, both ends included.

    The predicate is on the partition column only, so partitions outside the
    range are pruned from the scan (``PartitionFilters`` in the plan).
    """
    return (
        spark.table(_check_name(name))
        .where(F.col(WEEK_COLUMN).between(from_week, to_week))
        .select(*TABLE_COLUMNS)
    )


# DuckDB: a results folder written from, and read back as, view results_history.
RESULTS_HISTORY_SQL = f"select {', '.join(TABLE_COLUMNS)} from results_history"
SCAN_RESULTS_TABLE_SQL = RESULTS_HISTORY_SQL + " where weekstarting between 20240108 and 20240122"
