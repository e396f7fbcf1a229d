"""The streams over small hand-built inputs: superseded pages, late copies and restarts."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from matchlake.plans.publishing import Lake, backfill_results
from matchlake.plans.workspace import run_folder, table_name
from matchlake.sources.staged import raw_lines
from matchlake.streaming.runs import await_stream, publish_stream, results_of

FETCH_DDL = (
    "fetch_id BIGINT, edition STRING, d INT, url STRING, fetched_at TIMESTAMP, http_status INT, payload STRING"
)
LISTING_DDL = "file_name STRING, line_no INT, line STRING"


def match(match_id: str, day: str = "2024-01-02") -> dict:
    # A made-up fixture for the test.
    return {
        "id": match_id,
        "competitors": [],
        "date": f"{day}T15:00Z",
        "link": f"/m/{match_id}",
        "teams": [{"displayName": "Away", "score": 0}, {"displayName": "Home", "score": 1}],
        "venue": {"fullName": "Ground", "id": "9", "address": {"city": "X", "country": "Y"}},
        "status": {"detail": "FT"},
        "attnd": "1,000",
        "atVs": {"atVsText": "1 - 0"},
        "tableCaption": "Premier Division",
    }


def fetch(fetch_id: int, hour: int, ids: list[str], status: int = 200):
    payload = json.dumps({"events": [[match(i) for i in ids]]}) if status == 200 else None
    at = dt.datetime(2024, 1, 2, hour)
    return (fetch_id, "main", 20240102, "/x?d=20240102&edition=main", at, status, payload)


def test_publish_stream_counts_copies_once_and_equals_backfill(spark):
    folder = run_folder(spark, "test-stream-publish")
    lake, source = Lake(f"{folder}/lake"), f"{folder}/source"
    name = table_name("results")
    rows = [
        ("d=20240102-results.json", 1, json.dumps(match("1"))),
        ("d=20240102-results.json", 2, json.dumps(match("2"))),
        ("d=20240109-results.json", 1, json.dumps(match("3", "2024-01-09"))),
        ("d=20240109-results.json", 2, "{broken"),
        ("d=20240102-results (1).json", 1, json.dumps(match("9"))),
    ]
    batches = [rows[:2], rows[2:], [rows[0]]]  # the last batch repeats a staged row
    for batch in batches:
        spark.createDataFrame(batch, LISTING_DDL).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(LISTING_DDL).option("maxFilesPerTrigger", 1).parquet(source)
        await_stream(publish_stream(spark, stream, lake, name, 20240101, 20240108))
    streamed = Counter(tuple(r) for r in results_of(spark, name).collect())

    batch_lake = Lake(f"{folder}/batch")
    listing = spark.createDataFrame(rows, LISTING_DDL)
    expected = backfill_results(spark, raw_lines(listing), batch_lake, table_name("results"), 20240101, 20240108)
    assert streamed == Counter(tuple(r) for r in expected.results.collect())
    assert sorted(r["espn_match_id"] for r in results_of(spark, name).collect()) == [1, 2, 3]
