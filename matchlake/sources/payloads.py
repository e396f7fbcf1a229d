"""Fetched daily fixtures pages and the matches inside them.

A fetch log holds one row per request of one edition's fixtures page for one
request day: ``fetch_id, edition, d, url, fetched_at, http_status, payload``.
Requests fail and are retried, and pages are fetched again later with newer
statuses, so for every ``(edition, d)`` one response is chosen to stand as that
day's page: the latest successful one.

A good page is ``{"events": [[match, ...], ...], ...}``, one inner list per
league. A page that cannot be read that way is *unusable* and is set aside
with a reason; it never counts as a day without matches, which would erase a
good day on a rerun.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.values import accept_repeated_names, parse_json, whole_text_json
from matchlake.operators.periods import check_range, day_key

#: Chosen pages whose keys may be broadcast; a key takes a few dozen bytes.
BROADCAST_PAGES = 500_000

PAGE_COLUMNS = ("fetch_id", "edition", "d", "fetched_at", "payload")


class ChosenPages(NamedTuple):
    pages: DataFrame
    failed: DataFrame


def choose_daily_pages(fetches: DataFrame, start=None, end=None) -> ChosenPages:
    """The standing page of each ``(edition, d)``, and edition-days that only failed.

    With ``start`` and ``end`` only request days in that range count; the range reaches the scan.

    The choice is made on the narrow key columns first: one aggregate per
    ``(edition, d)`` picks the latest successful ``(fetched_at, fetch_id)``.
    Only then are the payloads joined back by ``fetch_id``. Up to
    ``BROADCAST_PAGES`` chosen keys are counted and sent to every task, so
    payloads stay where they are read; with more the join shuffles both sides.
    ``failed`` lists ``edition, d, latest_status, latest_fetched_at`` for the
    edition-days without a successful response.
    """
    ranged = fetches
    if start is not None:
        first, last = check_range(start, end)
        ranged = fetches.where(F.col("d").between(day_key(first), day_key(last)))
    order = F.struct("fetched_at", "fetch_id")
    ok = F.col("http_status") == 200
    per_key = ranged.groupBy("edition", "d").agg(
        F.max(F.when(ok, order)).alias("chosen"),
        F.max_by(F.col("http_status"), order).alias("latest_status"),
        F.max("fetched_at").alias("latest_fetched_at"),
    )
    chosen = per_key.where(F.col("chosen").isNotNull()).select(F.col("chosen.fetch_id").alias("fetch_id"))
    if chosen.limit(BROADCAST_PAGES + 1).count() <= BROADCAST_PAGES:
        chosen = F.broadcast(chosen)
    pages = ranged.join(chosen, "fetch_id", "left_semi").select(*PAGE_COLUMNS)
    failed = per_key.where(F.col("chosen").isNull()).select("edition", "d", "latest_status", "latest_fetched_at")
    return ChosenPages(pages, failed)


# DuckDB: the chosen pages of view day_payloads for 2024-01-01 to 2024-03-31.
CHOOSE_DAILY_PAGES_SQL = """
select fetch_id, edition, d, fetched_at, payload from (
    select *, row_number() over (partition by edition, d order by fetched_at desc, fetch_id desc) as rn
    from day_payloads where http_status = 200 and d between 20240101 and 20240331
) where rn = 1
"""


def request_calendar(spine: DataFrame, fetches: DataFrame) -> DataFrame:
    """Days of ``spine`` with their request and success counts from a fetch log.

    The fetch log is reduced to one row per day before the join, so the join
    meets one row per day on each side however many requests there were.
    """
    per_day = fetches.groupBy("d").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("http_status") == 200).alias("n_ok"),
    )
    return spine.join(per_day, "d", "left").select(
        "request_date",
        "d",
        F.coalesce(F.col("n_requests"), F.lit(0)).cast("bigint").alias("n_requests"),
        F.coalesce(F.col("n_ok"), F.lit(0)).cast("bigint").alias("n_ok"),
    )


# DuckDB: the request calendar of 2024-01-01 to 2024-03-31 over view day_payloads.
REQUEST_CALENDAR_SQL = """
with spine as (
    select x::date as request_date, cast(strftime(x, '%Y%m%d') as integer) as d
    from generate_series(date '2024-01-01', date '2024-03-31', interval 1 day) t(x)
), per_day as (
    select d, count(*) as n_requests, count(*) filter (where http_status = 200) as n_ok
    from day_payloads group by d
)
select s.request_date, s.d, coalesce(n_requests, 0)::bigint as n_requests, coalesce(n_ok, 0)::bigint as n_ok
from spine s left join per_day p on s.d = p.d
"""

# DuckDB: edition-days of 2024-01-01 to 2024-03-31 in view day_payloads whose requests all failed.
FAILED_FETCHES_SQL = """
select edition, d, arg_max(http_status, (fetched_at, fetch_id)) as latest_status, max(fetched_at) as latest_fetched_at
from day_payloads where d between 20240101 and 20240331
group by edition, d having count(*) filter (where http_status = 200) = 0
"""


class Matches(NamedTuple):
    matches: DataFrame
    rejected: DataFrame


def _page_reason(payload: Column, is_object: Column, leagues: Column) -> Column:
    """Why a page cannot be read as leagues of matches; NULL for a usable page.

    ``leagues`` is NULL when ``events`` is anything but an array of arrays. What it is instead is only looked up then.
    """

    def events(kind: str) -> Column:
        return whole_text_json(payload, f"events {kind}")["events"]

    return (
        F.when(payload.isNull(), F.lit("no payload"))
        .when(~is_object & parse_json(payload).isNotNull() & ~payload.rlike(r"^\s*\{"), F.lit("not a JSON object"))
        .when(~is_object, F.lit("not JSON"))
        .when(leagues.isNull() & events("STRING").isNull(), F.lit("no events"))
        .when(leagues.isNull() & events("ARRAY<VARIANT>").isNull(), F.lit("events is not an array"))
        .when(leagues.isNull() | F.exists(leagues, lambda league: league.isNull()), F.lit("a league is not an array"))
    )


def page_items(pages: DataFrame) -> DataFrame:
    """Every match of every page, and one row per unusable page, from a single parse.

    Returns ``fetch_id, edition, d, reason, league_index, match_index, item``:
    for an unusable page one row with its ``reason`` and NULL indexes; for a
    usable page one row per match with ``item`` the match as a Variant. A page
    is parsed where it is read, into matches at once, so it may be of any
    size; the reason and the index-aware unnesting both read them, and one
    ``explode`` emits matches and rejected pages from the same pass.
    """
    accept_repeated_names(pages.sparkSession)
    payload = F.col("payload")
    parsed = pages.select(
        "fetch_id", "edition", "d", "payload", F.explode(F.array(whole_text_json(payload, "events ARRAY<ARRAY<VARIANT>>"))).alias("_page")
    )
    leagues = F.col("_page.events")
    reason = _page_reason(payload, F.col("_page").isNotNull(), leagues)
    items = F.flatten(
        F.transform(
            F.col("_leagues"),
            lambda league, i: F.transform(
                league, lambda m, j: F.struct(i.alias("league_index"), j.alias("match_index"), m.alias("item"))
            ),
        )
    )
    # A rejected page yields one placeholder element, a usable one its matches
    # (none for empty leagues), so a plain explode gives exactly the rows wanted.
    placeholder = F.array(
        F.struct(
            F.lit(None).cast("int").alias("league_index"),
            F.lit(None).cast("int").alias("match_index"),
            F.lit(None).cast("variant").alias("item"),
        )
    )
    with_reason = parsed.select("fetch_id", "edition", "d", leagues.alias("_leagues"), reason.alias("reason"))
    rows = with_reason.select(
        "fetch_id",
        "edition",
        "d",
        "reason",
        F.explode(F.when(F.col("reason").isNull(), items).otherwise(placeholder)).alias("_x"),
    )
    return rows.select(
        "fetch_id",
        "edition",
        "d",
        "reason",
        F.col("_x.league_index").cast("int").alias("league_index"),
        F.col("_x.match_index").cast("int").alias("match_index"),
        F.col("_x.item").alias("item"),
    )


def match_rows(items: DataFrame) -> DataFrame:
    """The match rows of :func:`page_items`, with the match as text and as a record.

    Adds ``match`` (JSON text), ``record`` (the match when it is a JSON object,
    else NULL) and ``is_record``.
    """
    item = F.col("item")
    text = F.to_json(item)
    is_record = F.coalesce(text.startswith("{"), F.lit(False))
    return items.where(F.col("reason").isNull()).select(
        "fetch_id",
        "edition",
        "d",
        "league_index",
        "match_index",
        text.alias("match"),
        F.when(is_record, item).alias("record"),
        is_record.alias("is_record"),
    )


def explode_matches(pages: DataFrame) -> Matches:
    """One row per match of each usable page, and the unusable pages with a reason.

    ``matches``: ``fetch_id, edition, d, league_index, match_index, match,
    record, is_record``; indexes count from 0 in payload order and ``match``
    is the element as JSON text. Empty ``events`` or empty leagues give no
    rows. ``rejected``: ``fetch_id, edition, d, reason``.
    """
    items = page_items(pages)
    rejected = items.where(F.col("reason").isNotNull()).select("fetch_id", "edition", "d", "reason")
    return Matches(match_rows(items), rejected)


MATCH_COLUMNS = ("fetch_id", "edition", "d", "league_index", "match_index", "match")
