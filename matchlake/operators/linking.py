"""Linking records without a usable match id to the same match listed elsewhere with one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
MOST_DAYS = 1


def plain_text(text: Column) -> Column:
    """A name without outer white space, in lower case."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def _names(rows: DataFrame, name: str) -> DataFrame:
    teams = F.explode(F.array("home", "away")).alias(name)
    return rows.select("league", teams).where(f"{name} is not null").distinct()


def link_matches(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """The match that each row of ``unknown`` most likely is: ``d, line_no, linked_match_id, distance``.

    A candidate has the same league, a date at most a day away, and a home and an away team at most two edits from
    the row's own. The fewest edits decide, then the fewest days, then the smallest id. Rows without a candidate have
    NULLs.

    Spellings are compared once for each pair of names of a league, not for each pair of matches: names are few,
    however often a league plays. Records then meet by exact names and dates.

    Joins of matches are merge joins: Spark takes these parsed columns for far smaller than they are, and would
    broadcast them.
    """
    texts = [plain_text(F.col(column)).alias(name) for column, name in (("league_name", "league"), ("home_team", "home"), ("away_team", "away"))]
    rows = unknown.select("d", "line_no", "fixture_date", *texts)
    listed = known.where("espn_match_id is not null and fixture_date is not null").select("espn_match_id", F.col("fixture_date").alias("played"), *texts)
    edits = F.levenshtein("name", "listed_name", MOST_EDITS)
    alike = _names(rows, "name").join(_names(listed, "listed_name"), "league").withColumn("edits", edits).where("edits >= 0")
    home, away = [
        alike.select("league", F.col("name").alias(side), F.col("listed_name").alias(f"listed_{side}"), F.col("edits").alias(f"{side}_edits"))
        for side in ("home", "away")
    ]
    near_days = F.explode(F.array(*[F.date_add("fixture_date", k) for k in range(-MOST_DAYS, MOST_DAYS + 1)])).alias("played")
    wanted = rows.select("*", near_days).where("played is not null").join(home.hint("merge"), ["league", "home"])
    wanted = wanted.join(away.hint("merge"), ["league", "away"])
    matches = listed.select("espn_match_id", "played", "league", F.col("home").alias("listed_home"), F.col("away").alias("listed_away"))
    found = wanted.join(matches.hint("merge"), ["league", "played", "listed_home", "listed_away"])
    total = (F.col("home_edits") + F.col("away_edits")).alias("distance")
    rank = F.struct(total, F.abs(F.date_diff("played", "fixture_date")).alias("days"), F.col("espn_match_id").alias("id"))
    best = found.groupBy("d", "line_no").agg(F.min(rank).alias("best"))
    links = rows.select("d", "line_no").join(best.hint("merge"), ["d", "line_no"], "left")
    return links.select("d", "line_no", F.col("best.id").alias("linked_match_id"), F.col("best.distance").alias("distance"))


def link_matches_sql(rows: str, current: str) -> str:
    """DuckDB: links of the rows of one query to those of another, by comparing every pair of a league."""
    return f"""
with u as ({rows}), c as ({current}), pairs as (
    select u.d, u.line_no, c.espn_match_id as id, abs(u.fixture_date - c.fixture_date) as days,
      levenshtein(lower(trim(u.home_team)), lower(trim(c.home_team))) as h,
      levenshtein(lower(trim(u.away_team)), lower(trim(c.away_team))) as a
    from u join c on lower(trim(u.league_name)) = lower(trim(c.league_name)) and abs(u.fixture_date - c.fixture_date) <= 1
    where u.espn_match_id is null and c.espn_match_id is not null
), best as (select d, line_no, min((h + a, days, id)) as b from pairs where h <= 2 and a <= 2 group by all)
select u.d, u.line_no, b[3] as linked_match_id, b[1]::integer as distance
from u left join best using (d, line_no) where u.espn_match_id is null
"""
