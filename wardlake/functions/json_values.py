"""Strict parsing of JSON whose fields may have any type. A field of the wrong type is read as null."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    substring,
    to_json,
    try_parse_json,
    when,
)

from wardlake.functions.mappings import map_lookup

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    **dict.fromkeys("tf", "boolean"),
    **dict.fromkeys("-0123456789", "number"),
}


def is_valid_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one strictly valid JSON value."""
    wrapped = concat(lit('{"value":'), text, lit(',"complete":true}'))
    parsed = from_json(wrapped, "complete boolean", STRICT_JSON_OPTIONS)
    return (_is_single_json_value(text) & parsed["complete"]).eqNullSafe(True)


def parse_strict_json(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value.

    Duplicate keys keep their last value. Spark only allows them through a session config, so this function enables
    that config on the active session as a side effect.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return when(_is_single_json_value(text), try_parse_json(text))


def _is_single_json_value(text: Column) -> Column:
    """Check for a single JSON value by wrapping it in an array, as Spark otherwise ignores trailing content."""
    return json_array_length(concat(lit("["), text, lit(",0]"))) == 2


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``array`` or ``object``, or null for a missing field or JSON null."""
    return map_lookup(substring(to_json(value), 1, 1), _TYPE_BY_FIRST_CHARACTER)


def as_object(value: Column) -> Column:
    return value.try_cast("map<string,variant>")


def as_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_text_or_integer(value: Column) -> Column:
    """Return a string unchanged, or an integer of any length cast to a string."""
    return when(
        schema_of_variant(value).rlike(r"^(STRING|BIGINT|DECIMAL\((19|[23]\d),0\))"),
        value.cast("string"),
    )


def as_number(value: Column) -> Column:
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
