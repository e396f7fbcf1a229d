"""Team strength from results and the strength of opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 1e-8


def solve_ratings(team: np.ndarray, opponent: np.ndarray, met: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Ratings ``r`` with ``(2 + played) * r - sum of opponents' r = base``, by conjugate gradients.

    ``team``, ``opponent`` and ``met`` list how often teams (numbers from 0) met, each pair from both sides.
    """
    size = len(base)
    diagonal = 2 + np.bincount(team, met, size)

    def product(x: np.ndarray) -> np.ndarray:
        return diagonal * x - np.bincount(team, met * x[opponent], size)

    rating = np.full(size, 0.5)
    rest = base - product(rating)
    step, square = rest.copy(), rest @ rest
    # The smallest eigenvalue is 2 or more, so no rating is further off than half the length of the rest.
    while square > PRECISION**2:
        image = product(step)
        length = square / (step @ image)
        rating, rest = rating + length * step, rest - length * image
        step, square = rest + (rest @ rest) / square * step, rest @ rest
    return rating


def team_ratings(sides: DataFrame) -> DataFrame:
    """``league_name, team, played, rating`` from finished matches seen from both sides.

    ``sides`` has ``league_name, team, opponent, won`` with ``won`` 1, 0 or -1. A team's rating times
    ``2 + played`` is 1, plus half of its wins less losses, plus its opponents' ratings, once for each match. All
    teams of a league are solved for together, from one row for each pair of teams that met, however often they did.
    """
    pairs = sides.groupBy("league_name", "team", "opponent").agg(F.count("*").alias("met"), F.sum("won").alias("won"))

    def solve(league: pd.DataFrame) -> pd.DataFrame:
        numbers, teams = pd.factorize(league["team"])
        opponents = pd.Index(teams).get_indexer(league["opponent"])
        met, won = league["met"].to_numpy(float), league["won"].to_numpy(float)
        base = 1 + np.bincount(numbers, won, len(teams)) / 2
        played = np.bincount(numbers, met, len(teams)).astype(np.int64)
        rating = solve_ratings(numbers, opponents, met, base)
        return pd.DataFrame({"league_name": league["league_name"].iloc[0], "team": teams, "played": played, "rating": rating})

    return pairs.groupBy("league_name").applyInPandas(solve, "league_name string, team string, played bigint, rating double")
