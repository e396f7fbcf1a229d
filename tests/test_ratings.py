"""Team ratings compared with a direct solution of their equations."""

from __future__ import annotations

import numpy as np

from matchlake import jobs
from matchlake.operators.matches import finished_matches, match_sides
from matchlake.operators.ratings import team_ratings


def test_equal_a_direct_solution(spark, small):
    played = finished_matches(jobs.current_matches(spark, small)).collect()
    found = {(row["league_name"], row["team"]): row for row in jobs.team_ratings(spark, small).collect()}
    leagues = {row["league_name"] for row in played}
    for league in leagues:
        matches = [row for row in played if row["league_name"] == league]
        teams = sorted({team for row in matches for team in (row["home_team"], row["away_team"])})
        matrix, base = 2 * np.eye(len(teams)), np.ones(len(teams))
        for row in matches:
            home, away = teams.index(row["home_team"]), teams.index(row["away_team"])
            for own, other, lead in ((home, away, 1), (away, home, -1)):
                matrix[own, own] += 1
                matrix[own, other] -= 1
                base[own] += lead * np.sign(row["home_score"] - row["away_score"]) / 2
        ratings = [found.pop((league, team))["rating"] for team in teams]
        np.testing.assert_allclose(ratings, np.linalg.solve(matrix, base), atol=1e-7)
        np.testing.assert_allclose(np.mean(ratings), 0.5, atol=1e-7)
    assert leagues and not found


def test_drawn_matches_and_no_matches(spark):
    schema = "league_name string, home_team string, away_team string, home_score long, away_score long"
    drawn = spark.createDataFrame([("L", "a", "b", 1, 1), ("L", "b", "c", 0, 0), ("M", "a", "a", 2, 2)], schema)
    rows = team_ratings(match_sides(drawn)).collect()
    assert sorted((row["league_name"], row["team"], row["played"]) for row in rows) == [("L", "a", 1), ("L", "b", 2), ("L", "c", 1), ("M", "a", 2)]
    assert all(abs(row["rating"] - 0.5) < 1e-9 for row in rows)
    assert team_ratings(match_sides(drawn.limit(0))).count() == 0
