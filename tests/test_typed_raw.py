"""Raw lines as typed columns. The odd lines are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.operators.flatten import result_columns, typed_result_columns
from matchlake.operators.quality import contract_errors
from matchlake.sources.staged import parse_lines
from matchlake.sources.typed_raw import TYPED_RECORDS_SQL, parse_typed, typed_errors, typed_records
from sql_comparison import duck

ODD_LINES = [
    '{"id":1.50,"attnd":1e3,"competitors":[1,"a",{"b":1}],"date":true,"venue":"q","status":{},"atVs":{"atVsText":-0.0}}',
    '{"teams":[{"displayName":{"x":1},"abbrev":"[A]"},"no",null,{"displayName":"z","score":3.0}],"tableCaption":" Ü "}',
    '{"id":"a","id":"b","teams":{},"competitors":{},"venue":[],"Date":"x"}',
    '{"id":"\\u0041 \\n","teams":[],"status":{"detail":"{q}"},"venue":{"fullName":[1],"id":7.90,"address":{"city":5}}}',
    '{"teams":[{"score":"1"},{"score":2}],"venue":{"address":"none"},"status":{"detail":false},"attnd":"1,234"}',
    "{}",
]
NO_RECORDS = [
    *["[]", "null", '"x"', "7", '{"id":1} x', '{"id":1},{"id":2}', '{"id":1},{"_end":"x"}] y', "{'id':1}", '{"id":NaN}', '{"id":01}', '{"id":'],
    '{"id":1},"end of text"] x',
]


def plain(value):
    """A row's value with structs and lists as tuples."""
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_equals_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    cursor = duck(folder).execute(TYPED_RECORDS_SQL)
    at = [column[0] for column in cursor.description].index("competitors")

    def rows(found):
        for row in found:
            competitors = row[at] if row[at] is None else [json.dumps(json.loads(element), sort_keys=True) for element in row[at]]
            yield repr((*map(plain, row[:at]), competitors, *map(plain, row[at + 1 :])))

    assert sorted(rows(jobs.read_typed_raw(spark, folder).collect())) == sorted(rows(cursor.fetchall()))


def test_odd_values(spark):
    lines = spark.createDataFrame(list(enumerate(ODD_LINES + NO_RECORDS)), "n int, line string")
    found = {row["n"]: row for row in typed_records(lines, ("n",)).collect()}
    assert sorted(found) == list(range(len(ODD_LINES)))
    first = found[0]
    assert (first["id"], first["attnd"], first["date"], first["atVs"]["atVsText"]) == ("1.50", "1e3", "true", "-0.0")
    assert (first["competitors"], first["venue"], first["status"]["detail"]) == (["1", '"a"', '{"b":1}'], None, None)
    teams = found[1]["teams"]
    assert [team and (team["displayName"], team["score"]) for team in teams] == [(None, None), None, None, ("z", "3.0")]
    assert (teams[0]["abbrev"], found[1]["tableCaption"]) == ("[A]", " Ü ")
    assert (found[2]["id"], found[2]["teams"], found[2]["competitors"], found[2]["venue"], found[2]["date"]) == ("b", *[None] * 4)
    assert (found[3]["teams"], found[3]["status"]["detail"]) == ([], "{q}")
    assert plain(found[3]["venue"]) == (None, "7.90", ("5", None))


def test_checks_and_flat_columns_equal_those_of_parsed_records(spark):
    lines = spark.createDataFrame(list(enumerate(ODD_LINES + NO_RECORDS[:-1])), "n int, line string")
    old = parse_lines(lines)
    errors = old.select("n", contract_errors(F.col("record"), F.col("is_record")))
    assert sorted(parse_typed(lines).select("n", typed_errors()).collect()) == sorted(errors.collect())
    # Texts given as objects or as numbers with a fraction differ on purpose.
    flat = old.where("is_record and n not in (0, 1, 3)").select("n", *result_columns())
    typed = typed_records(lines, ("n",)).where("n not in (0, 1, 3)").select("n", *typed_result_columns())
    assert sorted(map(repr, typed.collect())) == sorted(map(repr, flat.collect()))
