from __future__ import annotations

import datetime as dt
import json

import pytest

from matchlake import jobs
from matchlake.operators import quality


def page(*leagues) -> str:
    """A fixtures page, made up for the tests."""
    return json.dumps({"events": leagues})


def listed(match: int, status: str, score: str = "v", day: str = "2024-01-02") -> dict:
    return {"id": str(match), "status": {"detail": status}, "atVs": {"atVsText": score}, "date": f"{day}T15:00Z"}


def test_changes_between_pages(spark, tmp_path):
    fetches = [
        (1, 200, page([listed(1, "Scheduled"), listed(2, "Scheduled")])),
        (2, 200, "<html>"),
        (3, 500, None),
        (4, 200, page([listed(1, "FT", "2 - 1"), listed(3, "old"), listed(3, "FT")], [listed(2, "Scheduled")])),
        (5, 200, page()),
        (6, 200, page([listed(2, "Scheduled"), {"id": "none"}, None])),
    ]
    rows = [(k, "main", 20240102, dt.datetime(2024, 1, 3, k), status, text) for k, status, text in fetches]
    rows.append((7, "other", 20240102, dt.datetime(2024, 1, 3), 200, page([listed(9, "FT")])))
    schema = "fetch_id long, edition string, d int, fetched_at timestamp, http_status int, payload string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/day_payloads.parquet")
    found = {
        (r["fetch_id"], r["espn_match_id"], r["change"], r["old_match_status"], r["new_match_status"])
        for r in jobs.page_changes(spark, str(tmp_path)).collect()
    }
    assert found == {
        (4, 1, "changed", "Scheduled", "FT"),
        (4, 3, "added", None, "FT"),
        (5, 1, "removed", "FT", None),
        (5, 2, "removed", "Scheduled", None),
        (5, 3, "removed", "FT", None),
        (6, 2, "added", None, "Scheduled"),
    }


def test_typed_table_gates(spark):
    table = spark.createDataFrame([(1, None, "a", 2), (None, None, "b", 3)], "id int, day date, Name string, n long")
    expected = {"id": "int", "day": "date", "name": "string", "n": "int"}
    report = quality.gate_table(table, expected, ("day",))
    assert {r["column_name"]: (r["actual"], r["null_count"], r["failure"]) for r in report.collect()} == {
        "id": ("int", 1, None),
        "day": ("date", 2, "nulls"),
        "name": (None, None, "missing"),
        "Name": ("string", 0, "extra"),
        "n": ("bigint", 0, "type"),
    }
    with pytest.raises(quality.GateFailure, match="day: nulls"):
        quality.enforce_table(report)
    empty = quality.gate_table(table.where("false"), expected, ("day",)).where("column_name = 'day'").first()
    assert (empty["null_count"], empty["failure"]) == (0, None)
