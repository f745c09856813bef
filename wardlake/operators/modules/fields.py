"""Field-level validation: schema checks for modules and range checks for extracted disease progressions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    map_entries,
    posexplode_outer,
    struct,
    transform,
    transform_values,
    when,
)

from wardlake.frames import alias_columns
from wardlake.functions.json_values import (
    as_number,
    as_object,
    json_type,
    parse_strict_json,
)
from wardlake.functions.mappings import map_lookup

# Required and optional fields of a module and its states, mapped to their JSON types.
MODULE_REQUIRED_FIELDS = {"name": "string", "states": "object"}
STATE_REQUIRED_FIELDS = {"type": "string"}
STATE_OPTIONAL_FIELDS = {
    "codes": "array",
    "direct_transition": "string",
    "distributed_transition": "array",
    "complex_transition": "array",
    "chronic": "boolean",
    "assign_to_attribute": "string",
    "target_encounter": "string",
}

# Allowed ranges and units for a disease progression stage.
STAGE_RANGES = {
    "min_age": (0, 120),
    "max_age": (0, 120),
    "duration_mean": (0, math.inf),
}
DURATION_UNITS = ("days", "weeks", "months", "years")
_PROGRESSION_SCHEMA = (
    "struct<stages:array<struct<min_age:variant,max_age:variant,duration_mean:variant,duration_unit:string,"
    "transitions:array<struct<probability:variant>>>>>"
)


def find_field_errors(files_df: DataFrame) -> DataFrame:
    """Return one row per ``problem``: ``invalid_json``, or a ``missing``, ``extra`` or ``wrong_type`` field.

    ``state_name`` is null for module-level fields.
    """
    null_name = lit(None).cast("string")
    module = col("module")
    fields = col("members")
    is_module = col("state_name").isNull()
    states = map_entries(
        transform_values(as_object(module["states"]), lambda _, state: as_object(state))
    )
    objects = concat(
        array(struct(null_name.alias("key"), module.alias("value"))),
        coalesce(states, array()),
    )
    errors = (
        when(
            is_module & fields.isNull(),
            array(_error_struct(null_name, lit("invalid_json"))),
        )
        .when(is_module, _check_fields(fields, MODULE_REQUIRED_FIELDS, {}))
        .otherwise(_check_fields(fields, STATE_REQUIRED_FIELDS, STATE_OPTIONAL_FIELDS))
    )
    return (
        files_df.select(
            "file_id", as_object(parse_strict_json(col("module_json"))).alias("module")
        )
        .select("file_id", inline(objects).alias("state_name", "members"))
        .select("file_id", "state_name", inline(errors))
        .filter(col("problem").isNotNull())
    )


def _check_fields(
    fields: Column, required: Mapping[str, str], optional: Mapping[str, str]
) -> Column:
    def check_field(entry: Column) -> Column:
        expected_type = map_lookup(entry["key"], {**required, **optional})
        error = when(expected_type.isNull(), "extra").when(
            json_type(entry["value"]) != expected_type, "wrong_type"
        )
        return _error_struct(entry["key"], error)

    required_checks = (
        _error_struct(lit(name), when(json_type(fields[name]).isNull(), "missing"))
        for name in required
    )
    return concat(transform(map_entries(fields), check_field), array(*required_checks))


def _error_struct(field: Column, error: Column) -> Column:
    return struct(field.alias("field"), error.alias("problem"))


def find_range_errors(files_df: DataFrame) -> DataFrame:
    """Return one row per invalid age, duration, unit or probability in ``progression_json``, or for malformed JSON."""
    null_value = lit(None).cast("double")
    stage = col("stage")

    def build_check(
        field: str,
        is_invalid: Column,
        value: Column = null_value,
        transition_number: Column | int = 0,
    ) -> Column:
        details = {
            "transition_number": lit(transition_number),
            "field": lit(field),
            "bad_number": value,
        }
        return struct(*alias_columns(details), is_invalid.alias("breached"))

    def check_range(
        parent: Column, field: str, bounds: tuple, transition_number: Column | int = 0
    ) -> Column:
        value = as_number(parent[field])
        return build_check(field, ~value.between(*bounds), value, transition_number)

    stage_checks = array(
        build_check("json", col("invalid")),
        build_check("duration_unit", ~stage["duration_unit"].isin(*DURATION_UNITS)),
        *(check_range(stage, field, bounds) for field, bounds in STAGE_RANGES.items()),
    )
    transition_checks = transform(
        stage["transitions"], lambda x, i: check_range(x, "probability", (0, 1), i + 1)
    )
    document = col("document")
    return (
        files_df.filter(col("progression_json").isNotNull())
        .select("file_id", parse_strict_json(col("progression_json")).alias("document"))
        .select(
            "file_id",
            document.isNull().alias("invalid"),
            posexplode_outer(document.try_cast(_PROGRESSION_SCHEMA)["stages"]).alias(
                "index", "stage"
            ),
        )
        .select(
            "file_id",
            coalesce(col("index") + 1, lit(0)).alias("stage_number"),
            inline(concat(stage_checks, coalesce(transition_checks, array()))),
        )
        .filter("breached")
        .drop("breached")
    )
