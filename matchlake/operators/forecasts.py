"""Forecasts of home wins, draws and away wins from the results of earlier matches.

The outcomes' shares among all earlier matches are tilted towards the side with
the better record. How far a lead in the records tilts them is learnt too: of
``SLOPES``, that counts which makes the known outcomes likeliest when each match
is left out of both teams' records. Where records say little, it is the least.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.matches import finished_matches, match_sides

SLOPES = tuple(0.05 * 1.5**k for k in range(12))
#: Drawn matches added to each team's record, so that a few results say little.
EVEN_MATCHES = 10
OUTCOMES = ("home", "draw", "away")


def outcome() -> Column:
    """``home``, ``draw`` or ``away`` by the two scores."""
    home, away = F.col("home_score"), F.col("away_score")
    return F.when(home > away, "home").when(home < away, "away").when(home == away, "draw")


def chances(lead: Column, shares: dict[str, float], slope: float) -> dict[str, Column]:
    """The chance of each outcome for a ``lead`` of the home side's record over the away side's."""
    tilt = F.exp(slope * lead)
    weights = {"home": shares["home"] * tilt, "draw": F.lit(shares["draw"]), "away": shares["away"] / tilt}
    total = weights["home"] + weights["draw"] + weights["away"]
    return {name: weight / total for name, weight in weights.items()}


def with_lead(matches: DataFrame, records: DataFrame, own: Column) -> DataFrame:
    """Matches with ``lead``, from -2 to 2. ``own`` is what the match itself has added to the home side's record.

    It is null for a match that the records don't have. A team without a record counts as an even one.
    """
    within = F.when(own.isNull(), 0).otherwise(1)
    own = F.coalesce(own, F.lit(0))
    for side in ("home", "away"):
        record = records.select(
            F.col("league_name").alias(f"{side}_league"), F.col("team").alias(f"{side}_known"),
            F.col("played").alias(f"{side}_played"), F.col("won").alias(f"{side}_won"),
        )
        same = F.col("league_name").eqNullSafe(F.col(f"{side}_league")) & (F.col(f"{side}_team") == F.col(f"{side}_known"))
        matches = matches.join(record, same, "left")

    def strength(side: str, won: Column) -> Column:
        known = (F.col(f"{side}_won") - won) / (F.col(f"{side}_played") - within + EVEN_MATCHES)
        return F.coalesce(known, F.lit(0.0))

    return matches.withColumn("lead", strength("home", own) - strength("away", -own))


def forecast_results(matches: DataFrame, split: dt.date) -> DataFrame:
    """Forecast matches dated ``split`` or later from the finished ones before it.

    ``matches`` lists each match once; store it before use, as each step reads it. One row per later match that is
    finished or ``Scheduled`` and has both teams: ``d, line_no, league_name, fixture_date, home_team, away_team``, its ``outcome`` (null if not finished) and
    ``p_home, p_draw, p_away``. Without earlier matches all three are equally likely. Only the number of each outcome
    and one sum per slope come to the driver.
    """
    matches = matches.dropna(subset=["fixture_date", "home_team", "away_team"])
    before = finished_matches(matches.where(F.col("fixture_date") < F.lit(split))).withColumn("outcome", outcome())
    records = match_sides(before).groupBy("league_name", "team").agg(F.count("*").alias("played"), F.sum("won").alias("won"))
    counts = before.agg(*[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES]).first()
    total = sum(counts) + len(OUTCOMES)
    shares = {name: (counts[name] + 1) / total for name in OUTCOMES}

    def loss(slope: float) -> Column:
        of = chances(F.col("lead"), shares, slope)
        return F.sum(-F.log(F.coalesce(*[F.when(F.col("outcome") == name, of[name]) for name in OUTCOMES])))

    result = F.signum(F.col("home_score") - F.col("away_score")).cast("int")
    losses = with_lead(before, records, result).agg(*[loss(slope).alias(f"s{k}") for k, slope in enumerate(SLOPES)]).first()
    slope = min(zip(losses, SLOPES, strict=True))[1] if losses[0] is not None else SLOPES[0]

    later = matches.where(F.col("fixture_date") >= F.lit(split))
    finished = finished_matches(later).withColumn("outcome", outcome())
    scheduled = later.where("match_status = 'Scheduled'").withColumn("outcome", F.lit(None).cast("string"))
    asked = with_lead(finished.unionByName(scheduled), records, F.lit(None).cast("int"))
    of = chances(F.col("lead"), shares, slope)
    columns = ("d", "line_no", "league_name", "fixture_date", "home_team", "away_team", "outcome")
    return asked.select(*columns, *[of[name].alias(f"p_{name}") for name in OUTCOMES])
