"""Matches over time: how each stands now, what changed between fetches, and league tables.

The feed lists a match again whenever it is moved, played or corrected. These
operators follow a match by its id through those listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.contract import RESULT_COLUMNS
from matchlake.operators.flatten import MATCH_RESULTS_SQL, final_score, fixture_date, match_id, match_status
from matchlake.operators.quality import VALID_RAW_RECORDS_SQL
from matchlake.sources.payloads import match_rows, page_items

#: Statuses of matches that were played to an end: full time, extra time, penalties.
FINISHED_STATUSES = ("FT", "AET", "FT-Pens")

#: What a change of a match is measured by.
WATCHED_COLUMNS = ("match_status", "final_score", "fixture_date")


def current_matches(rows: DataFrame) -> DataFrame:
    """Each match of flattened rows once, as last listed: on the latest day, there on the last line.

    The row stays whole; nothing is filled in from earlier ones. Rows without a
    match id cannot be told to be the same match, so each line of them stays.
    ``rows`` may hold copies of a line.
    """
    columns = ("d", "line_no", *RESULT_COLUMNS)
    unknown = F.col("espn_match_id").isNull()
    match = ["espn_match_id", *[F.when(unknown, F.col(c)).alias(f"_{c}") for c in ("d", "line_no")]]
    last = F.max_by(F.struct(*columns), F.struct("d", "line_no")).alias("last")
    return rows.groupBy(*match).agg(last).select("last.*")


def finished_matches(matches: DataFrame, finished: tuple[str, ...] = FINISHED_STATUSES) -> DataFrame:
    """Matches whose status is one of ``finished`` and whose teams and scores are known."""
    return matches.where(F.col("match_status").isin(*finished)).dropna(
        subset=["home_team", "away_team", "home_score", "away_score"]
    )


def match_sides(matches: DataFrame) -> DataFrame:
    """Finished matches from both sides: ``league_name, team, opponent, won`` (1, 0 for a draw, or -1)."""
    lead = F.signum(F.col("home_score") - F.col("away_score")).cast("int")
    home = F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"), lead.alias("won"))
    away = F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"), (-lead).alias("won"))
    return matches.select("league_name", F.inline(F.array(home, away)))


def league_standings(matches: DataFrame, finished: tuple[str, ...] = FINISHED_STATUSES) -> DataFrame:
    """Every league's table from matches that are listed once each.

    A match counts when its status is one of ``finished`` and both teams and
    scores are known: 3 points for a win, 1 for a draw. Teams are placed by
    points, goal difference and goals; full ties share a position.
    """
    known = finished_matches(matches, finished)

    def side(own: str, other: str):
        scores = F.col(f"{own}_score").alias("scored"), F.col(f"{other}_score").alias("conceded")
        return F.struct(F.col(f"{own}_team").alias("team"), *scores)

    sides = known.select("league_name", F.inline(F.array(side("home", "away"), side("away", "home"))))
    scored, conceded = F.col("scored"), F.col("conceded")
    table = sides.groupBy("league_name", "team").agg(
        F.count("*").alias("played"),
        F.count_if(scored > conceded).alias("won"),
        F.count_if(scored == conceded).alias("drawn"),
        F.count_if(scored < conceded).alias("lost"),
        F.sum("scored").alias("goals_for"),
        F.sum("conceded").alias("goals_against"),
    )
    table = table.withColumn("points", 3 * F.col("won") + F.col("drawn"))
    best = [F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for")]
    position = F.rank().over(Window.partitionBy("league_name").orderBy(*best)).cast("bigint")
    return table.withColumn("position", position)


def page_matches(pages: DataFrame) -> DataFrame:
    """The watched columns of every match of the pages: ``fetch_id, reason, espn_match_id, place, state``.

    An unusable page has one row, with its ``reason``. ``place`` orders the
    matches of a page. Store it before use: making it parses every page.
    """
    items = page_items(pages)
    unusable = items.where(F.col("reason").isNotNull()).select("fetch_id", "reason")
    found = match_rows(items).select(
        "fetch_id",
        match_id(),
        F.struct("league_index", "match_index").alias("place"),
        F.struct(match_status(), final_score(), fixture_date()).alias("state"),
    )
    return found.where(F.col("espn_match_id").isNotNull()).unionByName(unusable, allowMissingColumns=True)


def page_changes(pages: DataFrame, matches: DataFrame) -> DataFrame:
    """What each usable page changed against the one fetched before it for the same edition and day.

    ``pages``: ``fetch_id, edition, d, fetched_at`` of successful fetches;
    ``matches``: their stored :func:`page_matches`. One row per page and match
    that was ``added``, ``removed`` or ``changed``, with the watched columns
    before and after. Every match goes to its own page as new and to the next
    page as old, so that one grouping meets both.
    """
    usable = pages.join(matches.where(F.col("reason").isNotNull()), "fetch_id", "left_anti")
    order = Window.partitionBy("edition", "d").orderBy("fetched_at", "fetch_id")
    pairs = usable.select(
        "edition", "d", F.lag("fetch_id").over(order).alias("before"), F.col("fetch_id").alias("page")
    ).where(F.col("before").isNotNull())
    side = F.inline(
        F.array(
            F.struct(F.col("before").alias("fetch_id"), F.lit("old").alias("side")),
            F.struct(F.col("page").alias("fetch_id"), F.lit("new").alias("side")),
        )
    )
    listed = matches.where(F.col("reason").isNull()).join(pairs.select("page", "edition", "d", side), "fetch_id")

    def state(name: str):
        return F.max_by(F.when(F.col("side") == name, F.col("state")), F.when(F.col("side") == name, F.col("place")))

    met = listed.groupBy("page", "edition", "d", "espn_match_id").agg(state("old").alias("old"), state("new").alias("new"))
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change")
    )
    values = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in WATCHED_COLUMNS for side in ("old", "new")]
    differs = ~F.col("old").eqNullSafe(F.col("new"))
    return met.where(differs).select(F.col("page").alias("fetch_id"), "edition", "d", "espn_match_id", change, *values)


# DuckDB: the flattened valid records of view result_lines.
VALID_MATCHES_SQL = f"select * from ({MATCH_RESULTS_SQL}) join (select d, line_no from ({VALID_RAW_RECORDS_SQL})) using (d, line_no)"

# DuckDB: every match of view result_lines as last listed.
CURRENT_MATCHES_SQL = f"""
select d, line_no, {", ".join(RESULT_COLUMNS)} from (
    select *, row_number() over (partition by espn_match_id order by d desc, line_no desc) as rn
    from ({VALID_MATCHES_SQL})
) where rn = 1 or espn_match_id is null
"""

# DuckDB: the tables of all leagues in view result_lines.
LEAGUE_STANDINGS_SQL = f"""
with m as (
    select * from ({CURRENT_MATCHES_SQL}) where match_status in ('FT', 'AET', 'FT-Pens')
      and home_team is not null and away_team is not null and home_score is not null and away_score is not null
), s as (
    select league_name, home_team as team, home_score as f, away_score as a from m
    union all select league_name, away_team, away_score, home_score from m
), t as (
    select league_name, team, count(*) as played, count(*) filter (where f > a) as won,
           count(*) filter (where f = a) as drawn, count(*) filter (where f < a) as lost,
           sum(f)::bigint as goals_for, sum(a)::bigint as goals_against
    from s group by all
)
select *, 3 * won + drawn as points, rank() over (
    partition by league_name order by 3 * won + drawn desc, goals_for - goals_against desc, goals_for desc) as position
from t
"""
