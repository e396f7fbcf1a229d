"""Links of records without an id. All matches are made up for the test."""

from __future__ import annotations

import datetime as dt

from matchlake.operators.linking import link_matches

COLUMNS = "d int, line_no int, espn_match_id int, fixture_date date, league_name string, home_team string, away_team string"


def test_matches_are_not_broadcast(spark, tmp_path, capsys):
    day = dt.date(2024, 1, 2)
    unknown = [(1, 1, None, day, "Cup", "Aston", "Burry"), (1, 2, None, None, "Cup", "Aston", "Bury")]
    known = [(2, 1, 7, dt.date(2024, 1, 3), " cup", "ASTON", "Bury"), (2, 2, 8, day, "Cup", "Aston", "Barrow")]
    for name, rows in (("unknown", unknown), ("known", known)):
        spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/{name}")
    links = link_matches(*(spark.read.parquet(f"{tmp_path}/{name}") for name in ("unknown", "known")))
    links.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 4
    assert sorted(map(tuple, links.collect())) == [(1, 1, 7, 1), (1, 2, None, None)]
