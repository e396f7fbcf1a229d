"""What a fetch log tells about its pages: which to ask for again, which a publish run saw, and when fetching failed.

A log row is one request: ``fetch_id, edition, d, url, fetched_at, http_status``. Only status 200 is a success.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.values import date_to_day_key

#: Statuses of matches that are still to come or under way.
OPEN_STATUSES = ("Scheduled", "HT", "Live")


def pages_to_refetch(fetches: DataFrame, matches: DataFrame, statuses: tuple[str, ...] = OPEN_STATUSES) -> DataFrame:
    """Pages to ask for again: ``edition, d, reason, n_unfinished, fetch_id, url, n_requests``.

    ``matches`` has ``fetch_id, reason, match_status`` for every match and every unusable page among the standing
    pages. A page's reason is ``failed`` when no request succeeded, ``unusable``, or ``unfinished`` when some of its
    matches have one of the ``statuses``. ``url`` is that of the latest request.
    """
    order = F.struct("fetched_at", "fetch_id")
    asked = fetches.groupBy("edition", "d").agg(
        F.max(F.when(F.col("http_status") == 200, order))["fetch_id"].alias("fetch_id"),
        F.max_by("url", order).alias("url"),
        F.count("*").alias("n_requests"),
    )
    pages = matches.groupBy("fetch_id").agg(
        F.max(F.col("reason").isNotNull()).alias("unusable"),
        F.count_if(F.col("match_status").isin(*statuses)).alias("n_open"),
    )
    reason = (
        F.when(F.col("fetch_id").isNull(), "failed").when(F.col("unusable"), "unusable").when(F.col("n_open") > 0, "unfinished")
    )
    n_unfinished = F.when(F.col("reason") == "unfinished", F.col("n_open")).otherwise(0).cast("long").alias("n_unfinished")
    found = asked.join(pages, "fetch_id", "left").withColumn("reason", reason).where("reason is not null")
    return found.select("edition", "d", "reason", n_unfinished, "fetch_id", "url", "n_requests")


def pages_at_runs(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """The fixtures pages that stood when each publish run started, as an as-of join.

    Each successful fetch stands from its own time until the next one of its page arrives; before the first, nothing
    stands. A run meets these spans by request day and keeps the one in which it started, so every pair of run and page
    gives one row: ``run_id, edition, d, fetch_id, fetched_at, current_fetch_id, state``. A response at the moment of
    the start is too late. ``state`` is ``late``, ``current`` or ``replaced``.
    """
    page = Window.partitionBy("edition", "d")
    in_order = page.orderBy("fetched_at", "fetch_id")
    known = fetches.where("http_status = 200").select(
        "edition",
        "d",
        "fetch_id",
        "fetched_at",
        F.lead("fetched_at").over(in_order).alias("until"),
        F.row_number().over(in_order).alias("place"),
        F.max(F.struct("fetched_at", "fetch_id")).over(page)["fetch_id"].alias("current_fetch_id"),
    )
    nothing = F.struct(F.lit(None).cast("long").alias("fetch_id"), F.lit(None).cast("timestamp").alias("fetched_at"), F.col("fetched_at").alias("until"))
    own = F.struct("fetch_id", "fetched_at", "until")
    spans = known.select("edition", "d", "current_fetch_id", F.inline(F.when(F.col("place") == 1, F.array(nothing, own)).otherwise(F.array(own))))
    each_day = F.transform(F.sequence("start_date", "end_date", F.expr("interval 1 day")), date_to_day_key)
    days = runs.where("start_date <= end_date").select("run_id", "started_at", F.explode(each_day).alias("d"))
    began = (F.col("fetched_at").isNull() | (F.col("fetched_at") < F.col("started_at"))) & (
        F.col("until").isNull() | (F.col("started_at") <= F.col("until"))
    )
    state = F.when(F.col("fetch_id").isNull(), "late").when(F.col("fetch_id") == F.col("current_fetch_id"), "current").otherwise("replaced")
    return days.join(spans, "d").where(began).select(
        "run_id", "edition", "d", "fetch_id", "fetched_at", "current_fetch_id", state.alias("state")
    )


def _join_runs(stretches: DataFrame, *by: str) -> DataFrame:
    """Join neighbouring stretches of equal outcome; ``first`` and ``last`` are a stretch's end requests."""
    in_order = Window.partitionBy(*by).orderBy("first")
    changed = F.coalesce(F.lag("failed").over(in_order) != F.col("failed"), F.lit(True)).cast("int")
    numbered = stretches.withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_order))
    return numbered.groupBy(*by, "run").agg(
        F.first("failed").alias("failed"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")
    )


def outages(fetches: DataFrame) -> DataFrame:
    """Unbroken runs of failed requests of an edition, in order of ``fetched_at`` and ``fetch_id``.

    ``edition, first_fetch_id, started_at, recovered_at, n_failed, last_status``; ``recovered_at`` is NULL while no
    request has succeeded since. Requests are joined by day first, so what meets in one place for an edition is a few
    stretches a day, not all its requests.
    """
    request = F.struct("fetched_at", "fetch_id", "http_status")
    each = fetches.select(
        "edition",
        F.to_date("fetched_at").alias("day"),
        (F.col("http_status") != 200).alias("failed"),
        request.alias("first"),
        request.alias("last"),
        F.lit(1).cast("long").alias("n"),
    )
    joined = _join_runs(_join_runs(each, "edition", "day"), "edition")
    following = F.lead("first").over(Window.partitionBy("edition").orderBy("first"))
    return joined.withColumn("following", following).where("failed").select(
        "edition",
        F.col("first.fetch_id").alias("first_fetch_id"),
        F.col("first.fetched_at").alias("started_at"),
        F.col("following.fetched_at").alias("recovered_at"),
        F.col("n").alias("n_failed"),
        F.col("last.http_status").alias("last_status"),
    )


# DuckDB: pages as publish runs found them, over views publish_runs and day_payloads.
PAGES_AT_RUNS_SQL = """
with ok as (select * from day_payloads where http_status = 200),
pages as (select edition, d, arg_max(fetch_id, (fetched_at, fetch_id)) as current_fetch_id from ok group by all),
seen as (
    select run_id, p.edition, p.d, p.current_fetch_id,
      (select max((fetched_at, fetch_id)) from ok where ok.edition = p.edition and ok.d = p.d and ok.fetched_at < r.started_at) as s
    from publish_runs r join pages p on try_strptime(p.d::varchar, '%Y%m%d')::date between r.start_date and r.end_date
)
select run_id, edition, d, s[2] as fetch_id, s[1] as fetched_at, current_fetch_id,
  case when s is null then 'late' when s[2] = current_fetch_id then 'current' else 'replaced' end as state
from seen
"""

# DuckDB: outages per edition in view day_payloads.
OUTAGES_SQL = """
with r as (
    select *, count(*) filter (where http_status = 200) over (
        partition by edition order by fetched_at, fetch_id rows between unbounded preceding and current row) as successes,
      min(fetched_at) filter (where http_status = 200) over (
        partition by edition order by fetched_at, fetch_id rows between current row and unbounded following) as recovered_at
    from day_payloads
)
select edition, arg_min(fetch_id, (fetched_at, fetch_id)) as first_fetch_id, min(fetched_at) as started_at,
  any_value(recovered_at) as recovered_at, count(*) as n_failed, arg_max(http_status, (fetched_at, fetch_id)) as last_status
from r where http_status <> 200 group by edition, successes
"""
