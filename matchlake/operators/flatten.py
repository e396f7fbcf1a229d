"""Flattening of parsed match records into the 21-column results row.

Each function takes a DataFrame with a ``record`` Variant column holding one
JSON object per row and adds or returns plain columns. None of them adds or
drops a row; a record that lacks a field simply gives NULL for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.contract import CANCELLED_STATUSES, TEAM_MEMBERS
from matchlake.sources.staged import RAW_RECORDS_SQL
from matchlake.functions.values import (
    date_prefix,
    integer_text,
    lenient_int,
    number_text_at,
    member,
    text_at,
)

# Default record column; every function reads it through the Variant getters.
RECORD = "record"


def string_at(record: Column, path: str) -> Column:
    """A member's text only when it is a JSON string; NULL for any other kind."""
    return F.when(F.schema_of_variant(member(record, path)) == "STRING", text_at(record, path))


def fixture_date(record: Column | str = RECORD) -> Column:
    """The match date as written in ``date``, with no time-zone shift."""
    return date_prefix(string_at(record, "$.date")).alias("fixture_date")


def attendance(record: Column | str = RECORD) -> Column:
    """Spectators: ``attnd`` without its thousands commas, as a lenient int."""
    return lenient_int(F.replace(number_text_at(record, "$.attnd"), F.lit(","), F.lit(""))).alias("attendance")


def match_id(record: Column | str = RECORD) -> Column:
    """The feed's match id as a 32-bit integer; NULL when it is not numeric."""
    return lenient_int(number_text_at(record, "$.id")).alias("espn_match_id")


def league_name(record: Column | str = RECORD) -> Column:
    """The record's own league caption, exactly as given."""
    return string_at(record, "$.tableCaption").alias("league_name")


def venue_columns(record: Column | str = RECORD) -> list[Column]:
    """Venue name, integer venue id, city and country; a missing level gives NULL below it."""
    return [
        text_at(record, "$.venue.fullName").alias("venue_name"),
        lenient_int(number_text_at(record, "$.venue.id")).alias("venue_id"),
        text_at(record, "$.venue.address.city").alias("city"),
        text_at(record, "$.venue.address.country").alias("country"),
    ]


def match_status(record: Column | str = RECORD) -> Column:
    """The status text unchanged."""
    return text_at(record, "$.status.detail").alias("match_status")


def has_both_sides(record: Column | str = RECORD) -> Column:
    """True when ``teams`` is an array of at least two elements."""
    return member(record, "$.teams[1]").isNotNull()


# Position of each side in the teams array: home is the second element.
SIDE_INDEX = {"home": 1, "away": 0}


def side_member(record: Column, side: str, name: str) -> Column:
    """A member of one side's team object; NULL unless both sides are present."""
    return F.when(has_both_sides(record), text_at(record, f"$.teams[{SIDE_INDEX[side]}].{name}"))


def side_columns(side: str, record: Column | str = RECORD) -> list[Column]:
    """Name, abbreviation, score, short name and logo of one side."""
    columns = []
    for name, suffix in TEAM_MEMBERS:
        value = side_member(record, side, name)
        if name == "score":
            value = integer_text(value)
        columns.append(value.alias(f"{side}{suffix}"))
    return columns


def flag_cancelled_of(status: Column) -> Column:
    """1 when a status text is exactly one of the cancelled statuses, else 0; never NULL."""
    return F.coalesce(status.isin(*CANCELLED_STATUSES), F.lit(False)).cast("int")


def flag_cancelled(record: Column | str = RECORD) -> Column:
    return flag_cancelled_of(text_at(record, "$.status.detail")).alias("flag_cancelled")


def final_score(record: Column | str = RECORD) -> Column:
    """``N/A`` for a cancelled match, otherwise the feed's own score text."""
    flagged = flag_cancelled_of(text_at(record, "$.status.detail")) == 1
    return F.when(flagged, F.lit("N/A")).otherwise(text_at(record, "$.atVs.atVsText")).alias("final_score")


def result_columns(record: Column | str = RECORD) -> list[Column]:
    """The 21 results columns, in published order."""
    return [
        fixture_date(record),
        attendance(record),
        final_score(record),
        match_id(record),
        *side_columns("home", record),
        *side_columns("away", record),
        league_name(record),
        *venue_columns(record),
        match_status(record),
        flag_cancelled(record),
    ]


def typed_result_columns() -> list[Column]:
    """The 21 results columns from the typed contract fields (see ``sources.typed_raw``), in published order."""
    both = F.size("teams") >= 2

    def side(name: str) -> list[Column]:
        texts = {suffix: F.when(both, F.get("teams", F.lit(SIDE_INDEX[name]))[member]) for member, suffix in TEAM_MEMBERS}
        return [(integer_text(text) if suffix == "_score" else text).alias(name + suffix) for suffix, text in texts.items()]

    status = F.col("status.detail")
    flag = flag_cancelled_of(status)
    return [
        date_prefix(F.col("date")).alias("fixture_date"),
        lenient_int(F.replace("attnd", F.lit(","), F.lit(""))).alias("attendance"),
        F.when(flag == 1, F.lit("N/A")).otherwise(F.col("atVs.atVsText")).alias("final_score"),
        lenient_int(F.col("id")).alias("espn_match_id"),
        *side("home"),
        *side("away"),
        F.col("tableCaption").alias("league_name"),
        F.col("venue.fullName").alias("venue_name"),
        lenient_int(F.col("venue.id")).alias("venue_id"),
        F.col("venue.address.city").alias("city"),
        F.col("venue.address.country").alias("country"),
        status.alias("match_status"),
        flag.alias("flag_cancelled"),
    ]


def match_results(records: DataFrame, keep: tuple[str, ...] = ("d", "line_no")) -> DataFrame:
    """Flatten parsed records into ``keep`` columns followed by the 21 results columns."""
    return records.select(*keep, *result_columns())


# DuckDB: lenient int of a text expression (sign, digits, optional fraction; 32-bit).
def _lenient_int_sql(text: str) -> str:
    return f"try_cast(nullif(regexp_extract(trim({text}), '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') as integer)"


def _side_sql(side: str, index: int) -> str:
    both = "json_array_length(j, '$.teams') >= 2 and json_type(j, '$.teams') = 'ARRAY'"

    def at(name: str) -> str:
        return f"case when {both} then json_extract_string(j, '$.teams[{index}].{name}') end"

    score = f"try_cast(nullif(regexp_extract(trim({at('score')}), '^(-?[0-9]+)$', 1), '') as bigint)"
    return (
        f"{at('displayName')} as {side}_team, {at('abbrev')} as {side}_team_abbrev, "
        f"{score} as {side}_score, {at('shortName')} as {side}_team_short, {at('logo')} as {side}_logo"
    )


_STATUS_SQL = "json_extract_string(j, '$.status.detail')"
_FLAG_SQL = f"coalesce({_STATUS_SQL} in ('Canceled', 'Postponed'), false)::integer"

# DuckDB: the 21 results columns of every raw record, keyed by d and line_no,
# over view result_lines. Written independently of the Spark expressions above.
MATCH_RESULTS_SQL = f"""
select d, line_no,
  case when json_type(j, '$.date') = 'VARCHAR' then try_cast(nullif(regexp_extract(
      json_extract_string(j, '$.date'), '^\\s*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([T ].*|\\s*)$', 1), '') as date)
  end as fixture_date,
  {_lenient_int_sql("replace(json_extract_string(j, '$.attnd'), ',', '')")} as attendance,
  case when {_FLAG_SQL} = 1 then 'N/A' else json_extract_string(j, '$.atVs.atVsText') end as final_score,
  {_lenient_int_sql("json_extract_string(j, '$.id')")} as espn_match_id,
  {_side_sql("home", 1)},
  {_side_sql("away", 0)},
  case when json_type(j, '$.tableCaption') = 'VARCHAR' then json_extract_string(j, '$.tableCaption') end
      as league_name,
  json_extract_string(j, '$.venue.fullName') as venue_name,
  {_lenient_int_sql("json_extract_string(j, '$.venue.id')")} as venue_id,
  json_extract_string(j, '$.venue.address.city') as city,
  json_extract_string(j, '$.venue.address.country') as country,
  {_STATUS_SQL} as match_status,
  {_FLAG_SQL} as flag_cancelled
from ({RAW_RECORDS_SQL}) where is_record
"""


def columns_sql(*columns: str) -> str:
    """DuckDB: ``d, line_no`` and some results columns of every raw record."""
    return f"select d, line_no, {', '.join(columns)} from ({MATCH_RESULTS_SQL})"


PARSE_FIXTURE_DATE_SQL = columns_sql("fixture_date")
PARSE_ATTENDANCE_SQL = columns_sql("attendance")
PARSE_MATCH_ID_SQL = columns_sql("espn_match_id")
LEAGUE_NAME_SQL = columns_sql("league_name")
FLATTEN_VENUE_SQL = columns_sql("venue_name", "venue_id", "city", "country")
MATCH_STATUS_SQL = columns_sql("match_status")
SPLIT_HOME_AWAY_SQL = columns_sql("home_team", "away_team")
FLATTEN_TEAMS_SQL = columns_sql(
    *[f"{side}{suffix}" for side in ("home", "away") for _, suffix in TEAM_MEMBERS]
)
FLAG_CANCELLED_SQL = columns_sql("flag_cancelled")
FINAL_SCORE_SQL = columns_sql("final_score")
