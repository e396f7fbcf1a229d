"""The record contract of the fixtures feed and the shape of the published tables.

Every name here is data the pipeline must agree on with the feed and with the
readers of the results table, so it lives in one place and is imported
everywhere else.
"""

from __future__ import annotations

# The ten top-level fields every match record must carry, in contract order.
# Error lists name failing fields in this order.
CONTRACT_FIELDS = (
    "id",
    "competitors",
    "date",
    "link",
    "teams",
    "venue",
    "status",
    "attnd",
    "atVs",
    "tableCaption",
)

# JSON kind each contract field must have.
DECLARED_KINDS = {
    "id": "string",
    "competitors": "array",
    "date": "string",
    "link": "string",
    "teams": "array",
    "venue": "object",
    "status": "object",
    "attnd": "string",
    "atVs": "object",
    "tableCaption": "string",
}

# Fields the weekly null gate requires, in the order the gate checks them.
REQUIRED_FIELDS = ("date", "id", "teams", "status")

# Status texts that mark a match as cancelled; matched exactly, case included.
CANCELLED_STATUSES = ("Canceled", "Postponed")

# Column name under which lines that are not JSON objects are reported.
CORRUPT_RECORD = "_corrupt_record"

# The six JSON kinds a value can have.

# Gates of the weekly validation, in the order they are evaluated.
GATES = ("columns", "types", "nulls")

# Staged file name of one request day, for example d=20240105-results.json.
RAW_FILE_PATTERN = r"^d=([0-9]{8})-results\.json$"

# The flat results row, in published column order, with its types.
RESULT_FIELDS = (
    ("fixture_date", "DATE"),
    ("attendance", "INT"),
    ("final_score", "STRING"),
    ("espn_match_id", "INT"),
    ("home_team", "STRING"),
    ("home_team_abbrev", "STRING"),
    ("home_score", "BIGINT"),
    ("home_team_short", "STRING"),
    ("home_logo", "STRING"),
    ("away_team", "STRING"),
    ("away_team_abbrev", "STRING"),
    ("away_score", "BIGINT"),
    ("away_team_short", "STRING"),
    ("away_logo", "STRING"),
    ("league_name", "STRING"),
    ("venue_name", "STRING"),
    ("venue_id", "INT"),
    ("city", "STRING"),
    ("country", "STRING"),
    ("match_status", "STRING"),
    ("flag_cancelled", "INT"),
)
RESULT_COLUMNS = tuple(name for name, _ in RESULT_FIELDS)

# Partition column of the results table: the yyyyMMdd label of the run's week.
WEEK_COLUMN = "weekstarting"
TABLE_COLUMNS = RESULT_COLUMNS + (WEEK_COLUMN,)
RESULTS_DDL = ", ".join(f"{n} {t}" for n, t in RESULT_FIELDS) + f", {WEEK_COLUMN} INT"

# Per-side members of a team object and the result column suffix each feeds.
TEAM_MEMBERS = (
    ("displayName", "_team"),
    ("abbrev", "_team_abbrev"),
    ("score", "_score"),
    ("shortName", "_team_short"),
    ("logo", "_logo"),
)

# Columns of the league report, in order.
REPORT_COLUMNS = (
    "fixture_date",
    "league_name",
    "flag_cancelled",
    "home_team",
    "home_score",
    "away_team",
    "away_score",
    "final_score",
    "attendance",
    "venue_name",
    "country",
)
