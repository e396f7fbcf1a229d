"""Pages are parsed where they are read, and set aside with a reason when they cannot be used."""

from __future__ import annotations

from matchlake import jobs
from matchlake.sources.payloads import explode_matches


def test_reasons_of_unusable_pages(spark):
    reasons = {
        None: "no payload",
        "<html>": "not JSON",
        '{"events":[]': "not JSON",
        '{"events":[]} x': "not JSON",
        "[1]": "not a JSON object",
        '{"meta":1}': "no events",
        '{"events":null}': "no events",
        '{"events":{}}': "events is not an array",
        '{"events":[[],null]}': "a league is not an array",
        '{"events":[[],{}]}': "a league is not an array",
    }
    rows = [(k, "main", 20240101, payload) for k, payload in enumerate([*reasons, '{"events":[]}', '{"events":[[]]}'])]
    pages = spark.createDataFrame(rows, "fetch_id int, edition string, d int, payload string")
    found = explode_matches(pages)
    assert {row["fetch_id"]: row["reason"] for row in found.rejected.collect()} == dict(enumerate(reasons.values()))
    assert found.matches.count() == 0


def test_page_text_is_not_shuffled(spark, small):
    matches = jobs.explode_matches(spark, small)
    plan = matches._jdf.queryExecution().executedPlan().toString()
    exchanges = plan.split("Exchange hashpartitioning")[1:]
    assert "payload" in plan and not any("payload" in part.split("\n", 1)[0] for part in exchanges)
    assert "SortMergeJoin" not in plan and "repartition" not in plan.lower()
