"""Stream runs that keep the lake equal to the batch jobs while rows arrive.

Landing stream
    Fetch-log rows (``day_payloads``) arrive in any order and split. A log in
    the lake, partitioned by ``(d, batch_id)``, keeps the responses that have
    stood for an edition and day. Of each micro-batch only those that
    supersede what stands are added to it, and only their request days are
    landed again. A failed retry or an older response that arrives late is
    neither kept nor makes any day be written.

Publish stream
    Staged lines (``result_lines``) arrive in any order, late lines included.
    Each micro-batch is appended to a line log partitioned by ``(d,
    batch_id)``; every week the batch touched is then published again from
    the log of that week's days, with copies removed, so a repeated staged
    row counts once however far apart its copies arrive.

Outage stream
    The same fetch-log rows, without their pages, are appended to a log of
    requests. Outages are read off the whole log, so a request that arrives
    late joins, splits or lengthens them as if it had come in time.

All logs are written with dynamic partition overwrite keyed by the batch id,
so a micro-batch that Spark replays after a failure rewrites its own log
partition instead of adding a second copy, and the rebuild it triggers is a
whole-partition replace. Together with the stream checkpoint this makes a stop
and restart lose and repeat nothing.

Only the request days or week labels a batch touched reach the driver; they
are bounded by the length of the calendar range, never by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake.contract import TABLE_COLUMNS
from matchlake.operators.fetch_history import outages
from matchlake.operators.periods import as_date, check_range, day_key, mondays, week_days
from matchlake.plans.landing import land_days, requested_days
from matchlake.plans.lake import path_exists, write_raw_days
from matchlake.plans.publishing import Lake, publish_lines
from matchlake.sources.staged import raw_line_candidates

FETCH_LOG_DDL = (
    "fetch_id BIGINT, edition STRING, url STRING, fetched_at TIMESTAMP, http_status INT, payload STRING, "
    "d INT, batch_id BIGINT"
)
LINE_LOG_DDL = "file_name STRING, line_no INT, line STRING, d INT, batch_id BIGINT"


def _append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch under ``(d, batch_id)``; a replay replaces its own partitions."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .hint("rebalance", "d")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("d", "batch_id")
        .parquet(path)
    )


def _superseding(batch: DataFrame, log: DataFrame) -> DataFrame:
    """The rows of ``batch`` that stand for their edition and day instead of what ``log`` has, payloads unread there.

    The latest success stands, and the latest failure while there is none.
    """
    order = F.struct(F.col("http_status").eqNullSafe(200).alias("ok"), "fetched_at", "fetch_id")
    latest = batch.groupBy("edition", "d").agg(F.max(order).alias("latest"))
    standing = log.groupBy("edition", "d").agg(F.max(order).alias("standing"))
    new = latest.join(standing, ["edition", "d"], "left").where("standing is null or latest > standing")
    return batch.join(new.select("latest.fetch_id"), "fetch_id", "left_semi")


def _days_in(batch: DataFrame) -> list[int]:
    # One row per request day of the batch: bounded by the calendar, not the data.
    return sorted(r["d"] for r in batch.select("d").distinct().collect())


def _stream_checkpoint(spark: SparkSession, lake: Lake, name: str, checkpoint: str | None) -> str:
    return checkpoint or lake.path("_checkpoints", name)


def land_stream(
    spark: SparkSession,
    fetches: DataFrame,
    lake: Lake,
    start=20240101,
    end=20240331,
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start landing a streaming fetch log into ``lake``'s raw zone.

    ``fetches`` is a streaming DataFrame with the fetch-log columns
    ``fetch_id, edition, d, url, fetched_at, http_status, payload``. Days
    outside ``start``..``end`` are ignored. Every requested day that has no
    folder yet is created empty first, so the raw zone is readable for the
    whole range from the start. ``trigger`` defaults to ``availableNow``; the
    caller awaits the returned query.
    """
    days = requested_days(start, end)
    lo, hi = days[0], days[-1]
    missing = [d for d in days if not path_exists(spark, f"{lake.raw}/d={d}")]
    if missing:
        write_raw_days(spark.createDataFrame([], "d INT, record STRING"), lake.raw, missing)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        ranged = batch.where(F.col("d").between(lo, hi)).select(
            "fetch_id", "edition", "url", "fetched_at", "http_status", "payload", "d"
        )
        log_path, of_batch = lake.path("stream", "fetch_log"), F.col("batch_id") == batch_id
        if path_exists(spark, log_path):
            # Without the batch's own rows, so that a batch carried out again chooses as it did before.
            ranged = _superseding(ranged, spark.read.schema(FETCH_LOG_DDL).parquet(log_path).where(~of_batch))
        _append_batch(ranged, batch_id, log_path)
        log = spark.read.schema(FETCH_LOG_DDL).parquet(log_path)
        touched = _days_in(log.where(of_batch))
        if not touched:
            return
        land_days(spark, log.where(F.col("d").isin(touched)).drop("batch_id"), lake, touched)

    writer = fetches.writeStream.foreachBatch(land_batch).option(
        "checkpointLocation", _stream_checkpoint(spark, lake, "land", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def publish_stream(
    spark: SparkSession,
    listing: DataFrame,
    lake: Lake,
    table: str,
    first_week: int = 20240101,
    last_week: int = 20240325,
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start publishing a streaming staged listing into the weekly results table.

    ``listing`` is a streaming DataFrame of staged lines ``file_name,
    line_no, line``. Lines of request days outside the weeks from
    ``first_week`` to ``last_week`` are ignored, as the backfill ignores them.
    Each touched week is gated, quarantined and written again from all of its
    lines so far, and the catalog table ``table`` is refreshed.
    """
    labels = mondays(first_week, last_week)
    check_range(labels[0], labels[-1])
    lo, hi = week_days(labels[0])[0], week_days(labels[-1])[1]
    log_path = lake.path("stream", "line_log")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        lines = raw_line_candidates(batch).where(F.col("d").between(lo, hi))
        _append_batch(lines.select("file_name", "line_no", "line", "d"), batch_id, log_path)
        touched_days = _days_in(lines)
        weeks = sorted({day_key(_monday(d)) for d in touched_days})
        if not weeks:
            return
        day_sets = [d for w in weeks for d in requested_days(*week_days(w))]
        log = spark.read.schema(LINE_LOG_DDL).parquet(log_path)
        week_lines = log.where(F.col("d").isin(day_sets)).select("d", "file_name", "line_no", "line")
        publish_lines(spark, week_lines, lake, table, weeks=weeks, repeated=True)

    writer = listing.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", _stream_checkpoint(spark, lake, "publish", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


REQUEST_LOG_DDL = "edition STRING, fetch_id BIGINT, fetched_at TIMESTAMP, http_status INT, d INT, batch_id BIGINT"


def follow_requests(spark: SparkSession, fetches: DataFrame, lake: Lake, checkpoint: str | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the requests of a streaming fetch log for :func:`outages_so_far`."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        _append_batch(batch.select("edition", "fetch_id", "fetched_at", "http_status", "d"), batch_id, lake.path("stream", "requests"))

    writer = fetches.writeStream.foreachBatch(keep).option(
        "checkpointLocation", _stream_checkpoint(spark, lake, "requests", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def outages_so_far(spark: SparkSession, lake: Lake) -> DataFrame:
    """The outages of every edition in what :func:`follow_requests` has kept (see ``fetch_history.outages``)."""
    log = lake.path("stream", "requests")
    kept = spark.read.schema(REQUEST_LOG_DDL).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], REQUEST_LOG_DDL)
    return outages(kept)


def _monday(d: int) -> dt.date:
    day = as_date(d)
    return day - dt.timedelta(days=day.weekday())


def await_stream(query: StreamingQuery) -> None:
    """Wait for a stream started with ``availableNow`` and re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def results_of(spark: SparkSession, table: str) -> DataFrame:
    """The results table by name, with its week column."""
    return spark.table(table).select(*TABLE_COLUMNS)
