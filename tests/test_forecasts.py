"""Forecasts from earlier results: order of strength, odd rows, and no worse than constant forecasts."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from matchlake import jobs
from matchlake.operators.forecasts import forecast_results

SCHEMA = (
    "d int, line_no int, league_name string, fixture_date date, home_team string, away_team string, "
    "home_score long, away_score long, match_status string"
)
SPLIT = dt.date(2024, 3, 4)


def test_better_records_give_better_chances(spark):
    before, after = dt.date(2024, 2, 1), SPLIT
    rows = [(1, k, "L", before, "strong", f"t{k}", 2, 0, "FT") for k in range(20)]
    rows += [(2, k, "L", before, "weak", f"t{k}", 0, 1, "FT") for k in range(20)]
    rows += [(3, 0, "L", after, "strong", "t1", None, None, "Scheduled"), (3, 1, "L", after, "weak", "t1", 1, 1, "FT")]
    rows += [(3, 2, None, after, "new", "other", 0, 3, "FT"), (3, 3, "L", after, "t1", "strong", None, None, "Scheduled")]
    rows += [(3, 4, "L", after, "a", "b", None, None, "Postponed"), (3, 5, "L", None, "a", "b", 1, 0, "FT")]
    rows += [(3, 6, "L", after, "a", None, 1, 0, "FT"), (3, 7, "L", after, "t1", "weak", None, None, "Scheduled")]
    matches = spark.createDataFrame(rows, SCHEMA)
    found = {row["line_no"]: row for row in forecast_results(matches, SPLIT).collect()}
    assert {k: row["outcome"] for k, row in found.items()} == {0: None, 1: "draw", 2: "away", 3: None, 7: None}
    assert found[0]["p_home"] > found[2]["p_home"] > found[1]["p_home"]
    assert found[3]["p_away"] > found[7]["p_away"]
    assert all(abs(row["p_home"] + row["p_draw"] + row["p_away"] - 1) < 1e-9 for row in found.values())
    unlearnt = forecast_results(matches.where("d = 3"), SPLIT).collect()
    assert len(unlearnt) == 5 and all(abs(row["p_draw"] - 1 / 3) < 1e-9 for row in unlearnt)
    assert forecast_results(matches.limit(0), SPLIT).count() == 0


def test_later_matches_are_forecast_no_worse_than_by_shares(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    played = [r for r in jobs.forecast_results(spark, folder).collect() if r["outcome"]]
    loss = -sum(math.log(r[f"p_{r['outcome']}"]) for r in played) / len(played)
    actual = Counter(r["outcome"] for r in played)
    least = -sum(n * math.log(n / len(played)) for n in actual.values()) / len(played)
    assert len(played) > 100 and loss <= 1.02 * least
