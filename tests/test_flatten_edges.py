"""Flattening of hand-written records, including the odd shapes the feed sends."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from matchlake.functions.values import date_prefix, lenient_int
from matchlake.operators.flatten import match_results
from matchlake.sources.staged import parse_lines


def team(name, score=None, **extra):
    body = {"displayName": name, "abbrev": name[:3].upper(), "shortName": name.split()[0], "logo": f"{name}.png"}
    if score is not None:
        body["score"] = score
    body.update(extra)
    return body


def record(**overrides):
    body = {
        "id": "401",
        "competitors": [],
        "date": "2024-01-06T15:00Z",
        "link": "/m/401",
        "teams": [team("Away Town", 1), team("Home City", 2)],
        "venue": {"fullName": "Ground", "id": "77", "address": {"city": "Leeds", "country": "England"}},
        "status": {"detail": "FT"},
        "attnd": "31,250",
        "atVs": {"atVsText": "2 - 1"},
        "tableCaption": "Premier Division",
    }
    body.update(overrides)
    return {k: v for k, v in body.items() if v is not ...}


def flat(spark, *records):
    lines = [(20240106, i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
    df = spark.createDataFrame(lines, "d INT, line_no INT, line STRING")
    rows = match_results(parse_lines(df).where("is_record")).orderBy("line_no").collect()
    return [r.asDict() for r in rows]


def test_home_is_second_team(spark):
    row = flat(spark, record())[0]
    assert (row["home_team"], row["home_score"], row["away_team"], row["away_score"]) == ("Home City", 2, "Away Town", 1)
    assert row["final_score"] == "2 - 1"
    assert row["attendance"] == 31250
    assert row["espn_match_id"] == 401
    assert row["fixture_date"] == dt.date(2024, 1, 6)
    assert (row["venue_name"], row["venue_id"], row["city"], row["country"]) == ("Ground", 77, "Leeds", "England")


def test_fewer_than_two_teams_blank_both_sides(spark):
    one, none, three = flat(
        spark,
        record(teams=[team("Solo")]),
        record(teams=[]),
        record(teams=[team("A"), team("B"), team("C")]),
    )
    for row in (one, none):
        assert all(row[f"{side}{suffix}"] is None for side in ("home", "away") for suffix in
                   ("_team", "_team_abbrev", "_score", "_team_short", "_logo"))
    assert (three["home_team"], three["away_team"]) == ("B", "A")


def test_teams_that_are_not_a_list_give_no_sides(spark):
    (row,) = flat(spark, record(teams={}))
    assert row["home_team"] is None and row["away_team"] is None


@pytest.mark.parametrize(
    "status, flag, score",
    [("Canceled", 1, "N/A"), ("Postponed", 1, "N/A"), ("Cancelled", 0, "2 - 1"), ("postponed", 0, "2 - 1"),
     ("FT", 0, "2 - 1")],
)
def test_cancel_flag_is_exact(spark, status, flag, score):
    (row,) = flat(spark, record(status={"detail": status}))
    assert (row["flag_cancelled"], row["final_score"], row["match_status"]) == (flag, score, status)


def test_missing_status_flags_zero(spark):
    a, b = flat(spark, record(status={}), record(status=None))
    assert a["flag_cancelled"] == 0 and b["flag_cancelled"] == 0
    assert a["match_status"] is None and b["match_status"] is None


def test_team_scores_are_not_masked_when_cancelled(spark):
    (row,) = flat(spark, record(status={"detail": "Canceled"}))
    assert row["final_score"] == "N/A" and row["home_score"] == 2


def test_missing_venue_levels(spark):
    a, b, c = flat(spark, record(venue={}), record(venue={"fullName": "X", "id": 5}), record(venue=None))
    assert (a["venue_name"], a["venue_id"], a["city"]) == (None, None, None)
    assert (b["venue_name"], b["venue_id"], b["city"], b["country"]) == ("X", 5, None, None)
    assert c["venue_name"] is None


def test_numbers_where_text_is_expected(spark):
    (row,) = flat(spark, record(id=12345, attnd=900))
    assert row["espn_match_id"] == 12345 and row["attendance"] == 900


def test_unicode_and_caption_kept_as_given(spark):
    (row,) = flat(spark, record(tableCaption="PREMIER DIVISION ", teams=[team("Åre IF"), team("Málaga CF")]))
    assert row["league_name"] == "PREMIER DIVISION "
    assert row["home_team"] == "Málaga CF"


def test_lines_that_are_not_objects_are_not_records(spark):
    df = spark.createDataFrame(
        [(1, "null"), (2, "[]"), (3, '"text"'), (4, '{"id": "1"'), (5, "{}"), (6, ' {"a": 1}')],
        "line_no INT, line STRING",
    )
    got = {r["line_no"]: r["is_record"] for r in parse_lines(df).collect()}
    assert got == {1: False, 2: False, 3: False, 4: False, 5: True, 6: True}


@pytest.mark.parametrize(
    "text, value",
    [("31250", 31250), ("12345.5", 12345), (" 42 ", 42), ("-3", -3), ("+7", 7), ("N/A", None), ("", None),
     ("0", 0), ("2147483648", None), ("1e3", None), ("tbd-7", None), (None, None)],
)
def test_lenient_int(spark, text, value):
    assert spark.createDataFrame([(text,)], "t STRING").select(lenient_int("t")).first()[0] == value


@pytest.mark.parametrize(
    "text, value",
    [("2024-01-06T23:30Z", dt.date(2024, 1, 6)), ("2024-01-06T23:30-05:00", dt.date(2024, 1, 6)),
     ("2024-01-06", dt.date(2024, 1, 6)), ("TBD", None), ("", None), ("2024-02-30", None),
     ("2024-02-29T12:00Z", dt.date(2024, 2, 29))],
)
def test_date_prefix_keeps_written_day(spark, text, value):
    assert spark.createDataFrame([(text,)], "t STRING").select(date_prefix("t")).first()[0] == value


def test_flattening_keeps_row_count_and_flag_never_null(spark, small):
    from matchlake import jobs

    flat_rows = jobs.match_results(spark, small)
    records = jobs._records(spark, small).select("file_name", "line_no").distinct()
    assert flat_rows.count() == records.count()
    assert flat_rows.where("flag_cancelled is null").count() == 0
    assert flat_rows.where("flag_cancelled = 1 and final_score <> 'N/A'").count() == 0
