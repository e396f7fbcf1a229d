"""Record contract checks and the weekly publish gates.

Checking happens at two levels:

* **Per record** (:func:`validate_records`): a line is valid when it is a JSON
  object whose ten contract fields are present, not null and of the declared
  JSON kind. Invalid lines are quarantined with the names of their failing
  fields; valid ones go on to be flattened.
* **Per week** (the gates): the union of top-level columns must equal the
  contract (:func:`check_columns`), non-null values must have the declared kind
  (:func:`check_types`) and the four required fields must hold no nulls
  (:func:`null_counts`, :func:`check_not_null`). :func:`validation_report`
  evaluates them in that order and decides whether a week may be published.

All weekly gates derive from one small aggregate, the weekly field profile
``(weekstarting, field, kind, n_rows)``. It is computed in a single pass over
the parsed lines with map-side partial aggregation, so the shuffle carries at
most weeks x fields x kinds rows however large the input is; every gate after
that works on this tiny table and needs neither a join with the data nor a
cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.contract import (
    CONTRACT_FIELDS,
    CORRUPT_RECORD,
    DECLARED_KINDS,
    GATES,
    REQUIRED_FIELDS,
    WEEK_COLUMN,
)
from matchlake.plans.workspace import checkpoint_root
from matchlake.sources.staged import RAW_LINES_SQL, RAW_RECORDS_SQL, once
from matchlake.functions.values import (
    day_key_to_date,
    has_kind,
    json_kind,
    member,
    week_label,
)

# Default record column; every function reads it through the Variant getters.
RECORD = "record"


class GateFailure(RuntimeError):
    """Raised when a week fails a publish gate in strict mode."""


def record_kinds(record: Column | str = RECORD) -> Column:
    """Map of each top-level key of a JSON object to the JSON kind of its value."""
    entries = F.map_entries(F.try_variant_get(record, "$", "map<string,variant>"))
    return F.map_from_entries(
        F.transform(entries, lambda e: F.struct(e["key"].alias("field"), json_kind(e["value"]).alias("kind")))
    )


def field_kinds(record: Column, is_record: Column) -> Column:
    """Array of ``(field, kind)`` for a line: its keys, or ``_corrupt_record`` once."""
    corrupt = F.array(F.struct(F.lit(CORRUPT_RECORD).alias("field"), F.lit("string").alias("kind")))
    as_entries = F.transform(
        F.map_entries(record_kinds(record)), lambda e: F.struct(e["key"].alias("field"), e["value"].alias("kind"))
    )
    return F.when(is_record, as_entries).otherwise(corrupt)


def contract_errors(record: Column, is_record: Column) -> Column:
    """Failing contract field names in contract order; ``[_corrupt_record]`` for non-objects."""
    flags = [
        F.when(F.coalesce(~has_kind(member(record, f"$.{name}"), DECLARED_KINDS[name]), F.lit(True)), F.lit(name))
        for name in CONTRACT_FIELDS
    ]
    failing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return F.when(is_record, failing).otherwise(F.array(F.lit(CORRUPT_RECORD)))


def with_week(lines: DataFrame, day_column: str = "d") -> DataFrame:
    """Add ``weekstarting``, the Monday on or before the request day, as yyyyMMdd."""
    return lines.withColumn(WEEK_COLUMN, week_label(day_key_to_date(F.col(day_column))))


# ---------------------------------------------------------------------------
# Per-record checks


def with_errors(parsed: DataFrame) -> DataFrame:
    """Add ``errors``, the failing contract fields of each parsed line.

    The list comes out of a one-element ``explode``, so later filters and
    projections read it as a column and cannot inline the check a second
    time.
    """
    errors = contract_errors(F.col("record"), F.col("is_record"))
    return parsed.select("*", F.explode(F.array(errors)).alias("errors"))


def validate_records(parsed: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """``keys, valid, errors`` for every parsed line (see ``parse_lines``), copies of a line once."""
    return once(with_errors(parsed), *keys, (F.size("errors") == 0).alias("valid"), "errors")


def quarantine_records(parsed: DataFrame, keys: tuple[str, ...] = ("d", "line_no")) -> DataFrame:
    """Lines that break the record contract: ``keys, line, errors``, copies of a line once."""
    return once(with_errors(parsed).where(F.size("errors") > 0), *keys, "line", "errors")


def contract_fields_json(record: Column | str = RECORD) -> Column:
    """The record reduced to its ten contract fields, as JSON text, nested content whole."""
    whole = F.try_variant_get(record, "$", "map<string,variant>")
    return F.to_json(F.map_filter(whole, lambda k, v: k.isin(*CONTRACT_FIELDS)))


def project_contract_fields(parsed: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Valid records reduced to the ten contract fields: ``keys, record``, copies of a line once."""
    errors = contract_errors(F.col("record"), F.col("is_record"))
    return once(parsed.where(F.size(errors) == 0), *keys, contract_fields_json().alias("record"))


# ---------------------------------------------------------------------------
# Field profile and weekly gates


def line_fields(parsed: DataFrame) -> DataFrame:
    """``weekstarting, is_record, fields`` of parsed raw lines, copies of a line once."""
    fields = field_kinds(F.col("record"), F.col("is_record")).alias("fields")
    return once(with_week(parsed), WEEK_COLUMN, "is_record", fields)


def field_profile(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Count ``(field, kind)`` over the lines of :func:`line_fields`, optionally per ``by`` columns.

    A line that is not a JSON object counts once as ``(_corrupt_record, string)``.
    """
    pairs = lines.select(*by, F.explode("fields").alias("fk"))
    return pairs.groupBy(*by, F.col("fk.field").alias("field"), F.col("fk.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


class WeeklyProfile:
    """The weekly field profile and line counts of a set of parsed raw lines; both are small."""

    def __init__(self, profile: DataFrame, counts: DataFrame):
        self.profile = profile
        self.counts = counts

    @classmethod
    def of(cls, lines: DataFrame, materialize: bool = True) -> "WeeklyProfile":
        """Profile and counts from lines holding ``weekstarting, is_record, fields``.

        One aggregate produces both: every line adds one entry with a NULL
        field (kind ``record`` or ``line``) next to its ``(field, kind)``
        entries, so line and record counts come out of the same shuffle as the
        profile. The result is a few rows per week; with ``materialize`` it is
        checkpointed, so each gate reads it instead of the raw lines again.
        """
        line_entry = F.struct(
            F.lit(None).cast("string").alias("field"),
            F.when(F.col("is_record"), F.lit("record")).otherwise(F.lit("line")).alias("kind"),
        )
        pairs = lines.select(WEEK_COLUMN, F.explode(F.concat(F.col("fields"), F.array(line_entry))).alias("fk"))
        both = pairs.groupBy(WEEK_COLUMN, F.col("fk.field").alias("field"), F.col("fk.kind").alias("kind")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        if materialize:
            checkpoint_root(lines.sparkSession)
            both = both.checkpoint()
        counts = both.where(F.col("field").isNull()).groupBy(WEEK_COLUMN).agg(
            F.sum("n_rows").cast("bigint").alias("n_lines"),
            F.coalesce(F.sum(F.when(F.col("kind") == "record", F.col("n_rows"))), F.lit(0)).cast("bigint").alias(
                "n_records"
            ),
        )
        return cls(both.where(F.col("field").isNotNull()), counts)

    def check_columns(self) -> DataFrame:
        """``weekstarting, column_name, status``: contract columns missing, extra columns."""
        present = self.profile.groupBy(WEEK_COLUMN).agg(
            *[F.max(F.col("field") == name).alias(name) for name in CONTRACT_FIELDS]
        )
        # A week without records, or whose records have no field at all, lacks every one of them.
        weeks = self.counts.select(WEEK_COLUMN)
        present = weeks.join(present, WEEK_COLUMN, "left").na.fill(False)
        missing = (
            present.unpivot(WEEK_COLUMN, list(CONTRACT_FIELDS), "column_name", "present")
            .where(~F.col("present"))
            .select(WEEK_COLUMN, "column_name", F.lit("missing").alias("status"))
        )
        extra = (
            self.profile.where(~F.col("field").isin(*CONTRACT_FIELDS))
            .select(WEEK_COLUMN, F.col("field").alias("column_name"), F.lit("extra").alias("status"))
            .distinct()
        )
        return missing.unionByName(extra)

    def check_types(self) -> DataFrame:
        """``weekstarting, column_name, expected, actual, n_rows`` for undeclared kinds."""
        declared = F.create_map(*[x for name in CONTRACT_FIELDS for x in (F.lit(name), F.lit(DECLARED_KINDS[name]))])
        expected = F.element_at(declared, F.col("field"))
        return self.profile.where(
            F.col("field").isin(*CONTRACT_FIELDS) & (F.col("kind") != "null") & (F.col("kind") != expected)
        ).select(
            WEEK_COLUMN,
            F.col("field").alias("column_name"),
            expected.alias("expected"),
            F.col("kind").alias("actual"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
        )

    def null_counts(self) -> DataFrame:
        """``weekstarting, column_name, null_count``: four rows per week, zeros included.

        A record without the key, or with JSON null for it, counts as null, so
        the count is the week's records minus those holding a non-null value.
        """
        held = self.profile.groupBy(WEEK_COLUMN).agg(
            *[
                F.sum(F.when((F.col("field") == name) & (F.col("kind") != "null"), F.col("n_rows"))).alias(name)
                for name in REQUIRED_FIELDS
            ]
        )
        per_week = self.counts.join(held, WEEK_COLUMN, "left").select(
            WEEK_COLUMN,
            *[(F.col("n_records") - F.coalesce(F.col(name), F.lit(0))).alias(name) for name in REQUIRED_FIELDS],
        )
        return per_week.unpivot(WEEK_COLUMN, list(REQUIRED_FIELDS), "column_name", "null_count").select(
            WEEK_COLUMN, "column_name", F.col("null_count").cast("bigint").alias("null_count")
        )

    def check_not_null(self) -> DataFrame:
        """The null counts above zero: the required fields that block a week."""
        return self.null_counts().where(F.col("null_count") > 0)

    def validation_report(self) -> DataFrame:
        """``weekstarting, passed, first_failure, n_lines, n_records`` per week."""
        failures = [
            self.check_columns().select(WEEK_COLUMN).distinct().withColumn("gate", F.lit(0)),
            self.check_types().select(WEEK_COLUMN).distinct().withColumn("gate", F.lit(1)),
            self.check_not_null().select(WEEK_COLUMN).distinct().withColumn("gate", F.lit(2)),
        ]
        first = failures[0].unionByName(failures[1]).unionByName(failures[2]).groupBy(WEEK_COLUMN).agg(
            F.min("gate").alias("gate")
        )
        gate = F.col("gate")
        gate_name = F.when(gate == 0, GATES[0]).when(gate == 1, GATES[1]).when(gate == 2, GATES[2])
        return self.counts.join(first, WEEK_COLUMN, "left").select(
            WEEK_COLUMN,
            F.col("gate").isNull().alias("passed"),
            gate_name.alias("first_failure"),
            F.col("n_lines").cast("bigint").alias("n_lines"),
            F.col("n_records").cast("bigint").alias("n_records"),
        )


def inferred_types(parsed: DataFrame) -> DataFrame:
    """Per week and top-level field, the merged type Spark infers for its values.

    ``inferred_type`` merges the values' Variant schemas (``VARIANT`` when
    kinds conflict); ``table_kind`` is the leading word the type gate
    compares (string, array, struct, number, boolean) and ``passes_type_gate``
    whether it matches the contract. A field that is null throughout becomes a
    column of text. Copies of a line change no merged type.
    """
    entries = with_week(parsed).where("is_record").select(
        WEEK_COLUMN, F.explode(F.map_entries(F.try_variant_get("record", "$", "map<string,variant>"))).alias("e")
    )
    merged = entries.groupBy(WEEK_COLUMN, F.col("e.key").alias("column_name")).agg(
        F.schema_of_variant_agg(F.col("e.value")).alias("inferred_type")
    )
    t = F.col("inferred_type")
    table_kind = (
        F.when(t.startswith("OBJECT"), "struct")
        .when(t.startswith("ARRAY"), "array")
        .when(t.isin("STRING", "VARIANT", "VOID"), "string")
        .when(t == "BOOLEAN", "boolean")
        .otherwise("number")
    )
    declared_table = F.create_map(
        *[
            x
            for name in CONTRACT_FIELDS
            for x in (F.lit(name), F.lit({"object": "struct"}.get(DECLARED_KINDS[name], DECLARED_KINDS[name])))
        ]
    )
    return merged.select(
        WEEK_COLUMN,
        "column_name",
        "inferred_type",
        table_kind.alias("table_kind"),
        F.coalesce(table_kind == F.element_at(declared_table, F.col("column_name")), F.lit(True)).alias(
            "passes_type_gate"
        ),
    )


def enforce(report: DataFrame) -> None:
    """Raise :class:`GateFailure` naming every week of ``report`` that did not pass."""
    failed = report.where(~F.col("passed")).select(WEEK_COLUMN, "first_failure").orderBy(WEEK_COLUMN).collect()
    if failed:
        detail = ", ".join(f"{r[WEEK_COLUMN]}: {r['first_failure']}" for r in failed)
        raise GateFailure(f"weeks refused by the publish gates: {detail}")


# ---------------------------------------------------------------------------
# Gates of a table whose columns are typed already


def gate_table(table: DataFrame, expected: dict[str, str], required: tuple[str, ...]) -> DataFrame:
    """Check a typed table's columns: ``column_name, expected, actual, null_count, failure``.

    One row for each column that is expected or present; names are
    case-sensitive and their order is free. ``failure`` is the first that
    applies of ``missing``, ``extra``, ``type`` and ``nulls`` (in a ``required``
    column). All nulls are counted in one pass.
    """
    actual = {field.name: field.dataType.simpleString() for field in table.schema}
    by_place = table.toDF(*[f"c{i}" for i in range(len(actual))])
    counts = [F.count_if(F.col(name).isNull()).alias(name) for name in by_place.columns]
    places = dict(zip(actual, by_place.columns, strict=True))
    text = F.lit(None).cast("string")

    def row(name: str) -> Column:
        nulls = F.col(places[name]) if name in actual else F.lit(None).cast("bigint")
        if name not in actual:
            failure = F.lit("missing")
        elif name not in expected:
            failure = F.lit("extra")
        elif expected[name] != actual[name]:
            failure = F.lit("type")
        else:
            failure = F.when(nulls > 0, "nulls") if name in required else text
        types = [F.lit(kinds[name]) if name in kinds else text for kinds in (expected, actual)]
        return F.struct(
            F.lit(name).alias("column_name"),
            types[0].alias("expected"),
            types[1].alias("actual"),
            nulls.alias("null_count"),
            failure.alias("failure"),
        )

    rows = F.array(*[row(name) for name in {**expected, **actual}])
    return by_place.agg(F.count("*").alias("n_rows"), *counts).select(F.inline(rows))


def enforce_table(report: DataFrame) -> None:
    """Raise :class:`GateFailure` naming every column of a :func:`gate_table` report that failed."""
    failed = report.where("failure is not null").collect()
    if failed:
        detail = ", ".join(f"{r['column_name']}: {r['failure']}" for r in failed)
        raise GateFailure(f"table refused by the gates: {detail}")


# ---------------------------------------------------------------------------
# DuckDB statements of the same checks over view result_lines, written
# independently of the Spark expressions above.

_KIND_SQL = """case json_type(value) when 'VARCHAR' then 'string' when 'NULL' then 'null'
  when 'BOOLEAN' then 'boolean' when 'ARRAY' then 'array' when 'OBJECT' then 'object'
  else 'number' end"""

_WEEK_SQL = "strftime(date_trunc('week', strptime(d::varchar, '%Y%m%d')), '%Y%m%d')::integer"

_CONTRACT_SQL = "values " + ", ".join(f"('{n}', '{DECLARED_KINDS[n]}', {i})" for i, n in enumerate(CONTRACT_FIELDS))

# One row per (line, top-level field): kind of its value; non-objects once as _corrupt_record.
FIELD_KINDS_SQL = f"""
with rec as ({RAW_RECORDS_SQL})
select d, {_WEEK_SQL} as weekstarting, file_name, line_no, e.key as field,
       {_KIND_SQL.replace("value", "e.value")} as kind
from rec, json_each(rec.j) e where is_record
union all
select d, {_WEEK_SQL}, file_name, line_no, '{CORRUPT_RECORD}', 'string' from rec where not is_record
"""

FIELD_PROFILE_SQL = f"select field, kind, count(*)::bigint as n_rows from ({FIELD_KINDS_SQL}) group by field, kind"

_WEEKS_SQL = f"""
select {_WEEK_SQL} as weekstarting, count(*)::bigint as n_lines,
       count(*) filter (where is_record)::bigint as n_records
from ({RAW_RECORDS_SQL}) group by 1
"""

CHECK_COLUMNS_SQL = f"""
with fk as ({FIELD_KINDS_SQL}), weeks as ({_WEEKS_SQL}), contract(name, kind, pos) as ({_CONTRACT_SQL})
select w.weekstarting, c.name as column_name, 'missing' as status
from weeks w cross join contract c
where not exists (select 1 from fk where fk.weekstarting = w.weekstarting and fk.field = c.name)
union all
select distinct weekstarting, field, 'extra' from fk where field not in (select name from contract)
"""

CHECK_TYPES_SQL = f"""
with fk as ({FIELD_KINDS_SQL}), contract(name, kind, pos) as ({_CONTRACT_SQL})
select weekstarting, field as column_name, c.kind as expected, fk.kind as actual, count(*)::bigint as n_rows
from fk join contract c on fk.field = c.name
where fk.kind <> 'null' and fk.kind <> c.kind
group by 1, 2, 3, 4
"""

NULL_COUNTS_SQL = f"""
with rec as ({RAW_RECORDS_SQL}), req(name) as (values {", ".join(f"('{n}')" for n in REQUIRED_FIELDS)})
select {_WEEK_SQL} as weekstarting, req.name as column_name,
       count(*) filter (where is_record and coalesce(json_type(j, '$."' || req.name || '"'), 'NULL') = 'NULL')::bigint
           as null_count
from rec cross join req group by 1, 2
"""

CHECK_NOT_NULL_SQL = f"select * from ({NULL_COUNTS_SQL}) where null_count > 0"

VALIDATION_REPORT_SQL = f"""
with weeks as ({_WEEKS_SQL}),
f as (
  select distinct weekstarting, 0 as gate from ({CHECK_COLUMNS_SQL})
  union all select distinct weekstarting, 1 from ({CHECK_TYPES_SQL})
  union all select distinct weekstarting, 2 from ({CHECK_NOT_NULL_SQL})
), first as (select weekstarting, min(gate) as gate from f group by 1)
select w.weekstarting, first.gate is null as passed,
       case first.gate when 0 then 'columns' when 1 then 'types' when 2 then 'nulls' end as first_failure,
       n_lines, n_records
from weeks w left join first using (weekstarting)
"""

# Contract errors of a parsed line ``j`` (NULL when not a JSON object).
_ERRORS_SQL = (
    "case when j is null then ['" + CORRUPT_RECORD + "'] else list_filter(["
    + ", ".join(
        f"case when coalesce(json_type(j, '$.{n}'), 'NULL') not in "
        + {"string": "('VARCHAR')", "array": "('ARRAY')", "object": "('OBJECT')"}[DECLARED_KINDS[n]]
        + f" then '{n}' end"
        for n in CONTRACT_FIELDS
    )
    + "], lambda x: x is not null) end"
)

QUARANTINE_RECORDS_SQL = f"""
select d, line_no, line, errors from (select *, {_ERRORS_SQL} as errors from ({RAW_RECORDS_SQL}))
where len(errors) > 0
"""

# Every non-blank staged line of any file, each (file_name, line_no) once.
STAGED_RECORDS_SQL = r"""
select file_name, line_no, line,
       case when try(json_type(line)) = 'OBJECT' then json(line) end as j
from (select distinct file_name, line_no, line from result_lines where regexp_matches(line, '\S'))
"""

VALIDATE_RECORDS_SQL = f"""
select file_name, line_no, len(errors) = 0 as valid, errors
from (select *, {_ERRORS_SQL} as errors from ({STAGED_RECORDS_SQL}))
"""

# Raw records valid under the record contract, with their request-day week.
VALID_RAW_RECORDS_SQL = f"""
select *, {_WEEK_SQL} as weekstarting from ({RAW_RECORDS_SQL}) where len({_ERRORS_SQL}) = 0
"""

READ_RAW_RANGE_SQL = f"select d, line_no, line from ({RAW_LINES_SQL}) where d between 20240101 and 20240331"
