from __future__ import annotations

import datetime as dt
import json

from matchlake import jobs
from test_publishing import MATCH


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)


def test_late_pages_wait_for_the_refresh(spark, tmp_path):
    def page(n):
        return json.dumps({"events": [[MATCH] * n]})

    rows = [
        (1, "main", 20240102, at(3), 200, page(1)),
        (2, "main", 20240102, at(9), 200, page(3)),
        (3, "main", 20240109, at(10), 200, page(2)),
        (4, "late", 20240103, at(20), 200, page(1)),
    ]
    schema = "fetch_id long, edition string, d int, fetched_at timestamp, http_status int, payload string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/day_payloads.parquet")
    where = dict(first_week=20240101, last_week=20240115, lake=f"{tmp_path}/lake", table="scheduled_results")

    def weeks(rows):
        return sorted(map(tuple, rows.groupBy("weekstarting").count().collect()))

    for _ in range(2):
        assert weeks(jobs.scheduled_weekly_etl(spark, str(tmp_path), **where)) == [(20240101, 1), (20240108, 2)]
    first = jobs.refresh_late_weeks(spark, str(tmp_path), **where).collect()
    assert [tuple(r) for r in first] == [
        (20240101, 2, 1, 4, True), (20240108, 0, 2, 2, False), (20240115, 0, 0, 0, False)
    ]
    again = jobs.refresh_late_weeks(spark, str(tmp_path), **where).collect()
    assert [tuple(r) for r in again] == [
        (20240101, 0, 4, 4, False), (20240108, 0, 2, 2, False), (20240115, 0, 0, 0, False)
    ]


def test_replay_keeps_the_last_run_that_passes(spark, tmp_path):
    day = dt.date(2024, 1, 3)
    runs = [(k, at(10 + k), day, dt.date(2024, 1, 9)) for k in (1, 2, 3, 4)] + [(5, at(9), dt.date(2024, 1, 8), day)]
    good, no_link = json.dumps(MATCH), json.dumps({**MATCH, "link": None})
    bad, name = json.dumps({**MATCH, "id": None}), "d=20240108-results.json"
    lines = [(1, name, 1, bad), (2, name, 1, good), (2, name, 1, good), (2, name, 2, good), (2, name, 3, no_link)]
    lines += [(2, name, 4, " "), (2, "d=20240110-results.json", 1, bad), (3, name, 1, "{"), (9, name, 1, good)]
    spark.createDataFrame(runs, "run_id long, started_at timestamp, start_date date, end_date date").write.parquet(
        f"{tmp_path}/publish_runs.parquet"
    )
    spark.createDataFrame(lines, "run_id long, file_name string, line_no int, line string").write.parquet(
        f"{tmp_path}/run_lines.parquet"
    )
    for _ in range(2):
        history = jobs.week_gate_history(spark, str(tmp_path), f"{tmp_path}/history").orderBy("run_id").collect()
        assert [(r["run_id"], r["weekstarting"], r["passed"], r["first_failure"], r["n_lines"], r["n_records"])
                for r in history] == [
            (1, 20240103, False, "nulls", 1, 1), (2, 20240103, True, None, 3, 3), (3, 20240103, False, "columns", 1, 0),
            (4, 20240103, False, "columns", 0, 0), (5, 20240108, False, "columns", 0, 0),
        ]
        assert history[0]["first_passed_at"] == history[1]["started_at"] and history[4]["first_passed_at"] is None
        table = jobs.replay_publish_runs(spark, str(tmp_path), f"{tmp_path}/lake", "replayed_results")
        assert [r["weekstarting"] for r in table.collect()] == [20240103, 20240103]


def write_log(spark, folder, runs: list[tuple], lines: list[tuple]) -> str:
    spark.createDataFrame(runs, "run_id long, started_at timestamp, start_date date, end_date date").write.parquet(
        f"{folder}/publish_runs.parquet"
    )
    spark.createDataFrame(lines, "run_id long, file_name string, line_no int, line string").write.parquet(
        f"{folder}/run_lines.parquet"
    )
    return str(folder)


def test_replay_of_a_second_log_keeps_the_weeks_of_the_first(spark, tmp_path):
    good = json.dumps(MATCH)
    logs = [
        write_log(spark, tmp_path / f"log{k}", [(k, at(10 + k), dt.date(2024, 1, day), dt.date(2024, 1, day + 6))],
                  [(k, f"d=202401{day:02}-results.json", 1, line)])
        for k, (day, line) in enumerate([(1, good), (8, good), (1, "{")])
    ]
    for log, weeks in zip(logs, ([20240101], [20240101, 20240108], [20240101, 20240108]), strict=True):
        table = jobs.replay_publish_runs(spark, log, f"{tmp_path}/lake", "two_logs_results")
        assert sorted(row["weekstarting"] for row in table.collect()) == weeks


def test_replay_without_a_passing_run_has_no_rows(spark, tmp_path):
    log = write_log(spark, tmp_path, [(1, at(9), dt.date(2024, 1, 1), dt.date(2024, 1, 7))], [(1, "d=20240101-results.json", 1, "{")])
    assert jobs.replay_publish_runs(spark, log, f"{tmp_path}/lake", "no_results").count() == 0
