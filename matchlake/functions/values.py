"""Column expressions that read JSON values and turn feed text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign and digits, optionally a dot and digits; group 1 is the integer part.
LENIENT_INT_PATTERN = r"^\s*([+-]?[0-9]+)(?:[.][0-9]+)?\s*$"

# A whole number written as digits, with an optional minus sign.
INTEGER_TEXT_PATTERN = r"^\s*(-?[0-9]+)\s*$"

# A calendar date yyyy-MM-dd, alone or followed by 'T' or a space and anything.
DATE_PREFIX_PATTERN = r"(?s)^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ].*|\s*)$"

# JSON white space, which may surround a document.
JSON_SPACE = " \t\r\n"


# Stands behind a text while it is parsed, to show where its value ends.
END_OF_TEXT = "end of text"


def parse_json(text: Column) -> Column:
    """Parse text that is one JSON value into a Variant; any other text gives SQL NULL.

    The parser stops after the first value it finds. The text is therefore
    parsed as the first of two elements, and must leave the second in place.
    """

    def only_value(pair: Column) -> Column:
        ends = F.try_variant_get(pair, "$[1]", "string") == END_OF_TEXT
        return F.when(ends & member(pair, "$[2]").isNull(), member(pair, "$[0]"))

    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_OF_TEXT}"]')))
    return F.get(F.transform(F.array(pair), only_value), F.lit(0))


def whole_text_json(text: Column, ddl: str) -> Column:
    """Read text that is one JSON object into a struct with the fields of ``ddl``; any other text gives NULL.

    A field whose value has another type is NULL. The reader stops after the first value it finds, so the text is read
    as the first of two list elements. The second holds a hash of the text, which the text itself can't foresee.
    """
    fields = T.StructType.fromDDL(ddl).fields
    pair = T.ArrayType(T.StructType([*fields, T.StructField("_end", T.StringType())]))
    end = F.xxhash64(text).cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"'), end, F.lit('"}]')), pair, strict)

    def first(found: Column) -> Column:
        ends = (F.size(found) == 2) & (F.get(found, F.lit(1))["_end"] == end)
        value = F.get(found, F.lit(0))
        return F.when(ends & value.isNotNull(), F.struct(*[value[field.name].alias(field.name) for field in fields]))

    return F.get(F.transform(F.array(read), first), F.lit(0))


def accept_repeated_names(spark: SparkSession) -> None:
    """Let the session read objects that repeat a name, keeping its last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def member(value: Column, path: str) -> Column:
    """Member of a Variant at a JSON path such as ``$.venue.id``.

    Absent members and members of the wrong container give SQL NULL; a JSON
    null gives a Variant null, which :func:`json_kind` reports as ``null``.
    """
    return F.try_variant_get(value, path, "variant")


def json_kind(value: Column) -> Column:
    """The JSON kind of a Variant: string, number, boolean, null, array or object.

    Containers are recognised by a cast that only succeeds for them, so the
    type of a large object or array is found without deriving its schema;
    ``schema_of_variant`` is only asked about scalars, where it is cheap.
    """
    scalar = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(F.try_variant_get(value, "$", "map<string,variant>").isNotNull(), F.lit("object"))
        .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), F.lit("array"))
        .when(scalar == "STRING", F.lit("string"))
        .when(scalar == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def has_kind(value: Column, kind: str) -> Column:
    """True when a Variant has the JSON ``kind``; NULL when the value is absent.

    Cheaper than comparing :func:`json_kind`: only the one test the kind
    needs is made, and containers are tested by cast, not by their schema.
    """
    if kind == "object":
        return F.when(value.isNotNull(), F.try_variant_get(value, "$", "map<string,variant>").isNotNull())
    if kind == "array":
        return F.when(value.isNotNull(), F.try_variant_get(value, "$", "array<variant>").isNotNull())
    if kind == "null":
        return F.is_variant_null(value)
    if kind == "string":
        return F.schema_of_variant(value) == "STRING"
    return json_kind(value) == kind


def text_at(value: Column, path: str) -> Column:
    """A member as text: strings unchanged, numbers as written, containers as JSON."""
    return F.try_variant_get(value, path, "string")


def number_text_at(value: Column, path: str) -> Column:
    """As :func:`text_at`, but NULL for a number written with an exponent, which text would not show as written."""
    with_exponent = F.coalesce(F.schema_of_variant(member(value, path)) == "DOUBLE", F.lit(False))
    return F.when(~with_exponent, text_at(value, path))


def is_json_object_text(text: Column, parsed: Column) -> Column:
    """True when ``text`` parsed and is a JSON object (first non-space char is '{')."""
    return parsed.isNotNull() & F.ltrim(text, F.lit(JSON_SPACE)).startswith("{")


def is_blank(text: Column) -> Column:
    """True for empty text or text of white space only."""
    return ~text.rlike(r"\S")


def lenient_int(text: Column) -> Column:
    """Integer part of a number written as text, as a 32-bit int.

    Trimmed text that is an optional sign and digits, optionally followed by a
    dot and digits, gives its integer part; anything else, or a value outside
    the 32-bit range, gives NULL. ``31250`` and ``12345.5`` give 31250 and
    12345; ``N/A``, empty text and ``tbd-7`` give NULL.
    """
    return F.regexp_extract(text, LENIENT_INT_PATTERN, 1).try_cast("int")


def integer_text(text: Column) -> Column:
    """A whole number written as digits, as a 64-bit integer; anything else NULL."""
    return F.regexp_extract(text, INTEGER_TEXT_PATTERN, 1).try_cast("bigint")


def date_prefix(text: Column) -> Column:
    """The calendar date a date or date-time text starts with, with no zone shift.

    ``2024-01-06T23:30-05:00`` gives 2024-01-06; ``TBD`` or ``2024-02-30`` NULL.
    """
    return F.regexp_extract(text, DATE_PREFIX_PATTERN, 1).try_cast("date")


def day_key_to_date(day_key: Column) -> Column:
    """A ``yyyyMMdd`` integer or text as a date; impossible days give NULL."""
    return F.try_to_date(day_key.cast("string"), "yyyyMMdd")


def date_to_day_key(day: Column) -> Column:
    """A date as its ``yyyyMMdd`` integer."""
    return F.date_format(day, "yyyyMMdd").cast("int")


def week_label(day: Column) -> Column:
    """The Monday on or before a date, as a ``yyyyMMdd`` integer."""
    return date_to_day_key(F.trunc(day, "week"))
