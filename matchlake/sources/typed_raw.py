"""Raw lines as typed columns: the ten contract fields with the nested members that the results table needs.

A line is parsed once, into these members and nothing else. The reader takes any value for a text, also an object, and
respells numbers with a fraction. Such values are rare: a line that may hold one is read again, with the kind of every
value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.contract import CONTRACT_FIELDS, CORRUPT_RECORD, TEAM_MEMBERS
from matchlake.functions.values import accept_repeated_names, member, whole_text_json
from matchlake.sources.staged import RAW_RECORDS_SQL

TEAM_TEXTS = tuple(name for name, _ in TEAM_MEMBERS)
TEXT_FIELDS = ("id", "date", "link", "attnd", "tableCaption")
NESTED_TEXTS = (
    *[f"teams.{name}" for name in TEAM_TEXTS],
    "venue.fullName",
    "venue.id",
    "venue.address.city",
    "venue.address.country",
    "status.detail",
    "atVs.atVsText",
)

NESTED_DDL = f"""
teams ARRAY<STRUCT<{", ".join(f"{name}: STRING" for name in TEAM_TEXTS)}>>,
venue STRUCT<fullName: STRING, id: STRING, address: STRUCT<city: STRING, country: STRING>>,
status STRUCT<detail: STRING>, atVs STRUCT<atVsText: STRING>
"""
# The contract asks for the kind of the texts at the top, which a variant keeps.
PARSED_DDL = f"{', '.join(f'{name} VARIANT' for name in TEXT_FIELDS)}, competitors ARRAY<VARIANT>, {NESTED_DDL}"

# How an object, an array or a number with a fraction or an exponent begins when it is read as text.
UNLIKE_TEXT = r"(?m)^(?:[\[{]|-?[0-9]+[.eE])"


def _as_text(value: Column, name: str) -> Column:
    """A scalar as text: a JSON string unchanged, a number or boolean as written; NULL for objects and arrays.

    A variant keeps a number's value but not its spelling. Only one with a fraction or an exponent can be spelled in
    several ways; it is looked up in the line, behind the member's ``name``.
    """
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    spelled = F.regexp_extract_all("line", F.lit(rf'"{name}"\s*:\s*(-?[0-9][-+.0-9eE]*)'), F.lit(1))
    number = F.try_variant_get(value, "$", "double")
    as_written = F.get(F.filter(spelled, lambda found: found.try_cast("double") == number), F.lit(0))
    return F.when(kind.isin("STRING", "BIGINT", "BOOLEAN"), text).when(
        kind.startswith("DECIMAL") | (kind == "DOUBLE"), F.coalesce(as_written, text)
    )


def _nested_by_kind() -> Column:
    """The members of ``NESTED_DDL`` with each text judged by its kind, and NULL for a team that is no object."""
    whole = F.try_parse_json("line")

    def is_object(value: Column) -> Column:
        return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()

    def struct(value: Column, *texts: str, **more: Column) -> Column:
        members = [_as_text(member(value, f"$.{name}"), name).alias(name) for name in texts]
        return F.when(is_object(value), F.struct(*members, *[column.alias(name) for name, column in more.items()]))

    address = struct(member(whole, "$.venue.address"), "city", "country")
    listed = F.try_variant_get(whole, "$.teams", "array<variant>")
    return F.struct(
        F.transform(listed, lambda team: struct(team, *TEAM_TEXTS)).alias("teams"),
        struct(member(whole, "$.venue"), "fullName", "id", address=address).alias("venue"),
        struct(member(whole, "$.status"), "detail").alias("status"),
        struct(member(whole, "$.atVs"), "atVsText").alias("atVs"),
    )


def parse_typed(lines: DataFrame) -> DataFrame:
    """Add ``parsed`` and ``nested`` to raw lines: the texts at the top, and the members of ``NESTED_DDL``.

    Both are NULL when the line is not one JSON object.
    """
    accept_repeated_names(lines.sparkSession)
    # The one-element explodes keep later steps from repeating a parse.
    parsed = lines.select("*", F.explode(F.array(whole_text_json(F.col("line"), PARSED_DDL))).alias("parsed"))
    names = ("teams", "venue", "status", "atVs")
    lost_teams = F.col("parsed.teams").isNull() & F.col("line").contains('"teams"')
    by_kind = F.col("parsed").isNotNull() & (lost_teams | F.concat_ws("\n", *[F.col(f"parsed.{name}") for name in NESTED_TEXTS]).rlike(UNLIKE_TEXT))
    nested = F.when(by_kind, _nested_by_kind()).otherwise(F.struct(*[F.col(f"parsed.{name}").alias(name) for name in names]))
    return parsed.select("*", F.explode(F.array(nested)).alias("nested"))


def typed_errors() -> Column:
    """Failing contract fields of a :func:`parse_typed` row in contract order; ``[_corrupt_record]`` without a record."""

    def fits(name: str) -> Column:
        if name in TEXT_FIELDS:
            return F.coalesce(F.schema_of_variant(F.col(f"parsed.{name}")) == "STRING", F.lit(False))
        return F.col(f"parsed.{name}" if name == "competitors" else f"nested.{name}").isNotNull()

    flags = [F.when(~fits(name), F.lit(name)) for name in CONTRACT_FIELDS]
    return F.when(F.col("parsed").isNull(), F.array(F.lit(CORRUPT_RECORD))).otherwise(F.array_compact(F.array(*flags)))


def typed_columns() -> list[Column]:
    """The ten contract fields of a :func:`parse_typed` row with their table types, in contract order.

    What is absent, null or of another kind than its column is NULL. ``{}`` gives a struct of NULLs. ``competitors``
    holds JSON text.
    """

    def column(name: str) -> Column:
        if name in TEXT_FIELDS:
            return _as_text(F.col(f"parsed.{name}"), name)
        if name == "competitors":
            return F.transform("parsed.competitors", lambda element: F.to_json(element))
        return F.col(f"nested.{name}")

    return [column(name).alias(name) for name in CONTRACT_FIELDS]


def typed_records(lines: DataFrame, keep: tuple[str, ...], valid: bool = False) -> DataFrame:
    """``keep`` and the typed contract fields of every line that is a record; with ``valid``, that meets the contract."""
    parsed = parse_typed(lines).where("parsed is not null")
    if valid:
        parsed = parsed.where(F.size(typed_errors()) == 0)
    return parsed.select(*keep, *typed_columns())


# DuckDB: the typed records of view result_lines. Numbers are given as DuckDB spells them.
def _text_sql(value: str, path: str) -> str:
    kind = f"json_type({value}, '{path}')"
    return f"case when {kind} not in ('OBJECT', 'ARRAY', 'NULL') then json_extract_string({value}, '{path}') end"


def _struct_sql(value: str, path: str, **members: str) -> str:
    fields = ", ".join(f"'{name}': {sql}" for name, sql in members.items())
    return f"case when json_type({value}, '{path}') = 'OBJECT' then {{{fields}}} end"


def _list_sql(path: str, element: str) -> str:
    return f"case when json_type(j, '{path}') = 'ARRAY' then list_transform(json_extract(j, '{path}[*]'), lambda e: {element}) end"


_TEXTS_SQL = {name: _text_sql("j", f"$.{name}") for name in TEXT_FIELDS}
_ADDRESS_SQL = _struct_sql("j", "$.venue.address", **{n: _text_sql("j", f"$.venue.address.{n}") for n in ("city", "country")})
_VENUE_SQL = {name: _text_sql("j", f"$.venue.{name}") for name in ("fullName", "id")} | {"address": _ADDRESS_SQL}
_COLUMNS_SQL = _TEXTS_SQL | {
    "competitors": _list_sql("$.competitors", "e::varchar"),
    "teams": _list_sql("$.teams", _struct_sql("e", "$", **{name: _text_sql("e", f"$.{name}") for name in TEAM_TEXTS})),
    "venue": _struct_sql("j", "$.venue", **_VENUE_SQL),
    "status": _struct_sql("j", "$.status", detail=_text_sql("j", "$.status.detail")),
    "atVs": _struct_sql("j", "$.atVs", atVsText=_text_sql("j", "$.atVs.atVsText")),
}
TYPED_RECORDS_SQL = f"""
select d, line_no, {", ".join(f'{_COLUMNS_SQL[name]} as "{name}"' for name in CONTRACT_FIELDS)}
from ({RAW_RECORDS_SQL}) where is_record
"""
