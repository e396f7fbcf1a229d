"""Which lines and pages count as JSON, and how their numbers are read. All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from matchlake.operators.flatten import match_id as match_id_of
from matchlake.sources.payloads import choose_daily_pages, explode_matches
from matchlake.sources.staged import parse_lines


@pytest.mark.parametrize(
    ("line", "is_record", "match_id"),
    [
        ('{"id":1} garbage', False, None),
        ('{"id":1}{"id":2}', False, None),
        ('{"id":1},{"id":2}', False, None),
        ('{"id":1}]', False, None),
        ('{"id":1,"id":2}', True, 2),
        ('{"id":1e3}', True, None),
        (' {"id":"12.5"} ', True, 12),
        ("null", False, None),
    ],
)
def test_a_record_is_one_whole_json_object(spark, line, is_record, match_id):
    rows = parse_lines(spark.createDataFrame([(line,)], "line string"))
    assert tuple(rows.select("is_record", match_id_of(rows["record"])).first()) == (is_record, match_id)


def test_pages_of_every_day_are_read_and_need_to_end_after_their_value(spark):
    page = '{"events": [[{"id": 1}], []]}'
    rows = [(k, "main", 20240400 + k, datetime(2024, 4, 3), 200, text) for k, text in enumerate([page, page + " x"], 1)]
    log = spark.createDataFrame(rows, "fetch_id long, edition string, d int, fetched_at timestamp, http_status int, payload string")
    found = explode_matches(choose_daily_pages(log).pages)
    assert [(r["d"], r["match"]) for r in found.matches.collect()] == [(20240401, '{"id":1}')]
    assert [(r["d"], r["reason"]) for r in found.rejected.collect()] == [(20240402, "not JSON")]
