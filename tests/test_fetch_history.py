"""Pages to ask for again; the log is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from matchlake import jobs


def test_reasons_to_ask_again(spark, tmp_path):
    def page(*statuses):
        return json.dumps({"events": [[{"id": "1", "status": {"detail": status}} for status in statuses]]})

    rows = [
        (1, "a", 1, "u1", 5, 200, page("FT", "Scheduled")),
        (2, "a", 1, "u2", 6, 500, None),
        (3, "A", 1, "u3", 5, 404, None),
        (4, "b", 1, "u4", 5, 200, "<html>"),
        (5, "c", 1, "u5", 5, 200, page("HT")),
        (6, "c", 1, "u6", 5, 200, page("FT", None)),
        (7, "d", 1, "u7", 5, 200, '{"events":[]}'),
        (8, "e", 1, "u8", 5, 200, page("Live", "Live", "HT", "live")),
    ]
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(*row[:4], at + dt.timedelta(hours=row[4]), *row[5:]) for row in rows]
    schema = "fetch_id long, edition string, d int, url string, fetched_at timestamp, http_status int, payload string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/day_payloads.parquet")
    assert sorted(map(tuple, jobs.plan_refetches(spark, str(tmp_path)).collect())) == [
        ("A", 1, "failed", 0, None, "u3", 1),
        ("a", 1, "unfinished", 1, 1, "u2", 2),
        ("b", 1, "unusable", 0, 4, "u4", 1),
        ("e", 1, "unfinished", 3, 8, "u8", 1),
    ]
