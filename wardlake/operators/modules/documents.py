"""Parsing of module JSON documents. Drafts may be arbitrarily malformed and must never fail the job.

Each document is parsed as a variant and cast to the expected schema, so only nonconforming fields become null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    map_entries,
    struct,
    transform,
)

from wardlake.functions.json_values import (
    as_number,
    as_text,
    as_text_or_integer,
    parse_strict_json,
)

_BRANCHES_SCHEMA = "array<struct<transition:variant,distribution:variant>>"
_STATE_SCHEMA = (
    "struct<type:variant,codes:array<struct<system:variant,code:variant>>,direct_transition:variant,"
    f"distributed_transition:{_BRANCHES_SCHEMA},complex_transition:array<struct<distributions:{_BRANCHES_SCHEMA}>>>"
)
_MODULE_SCHEMA = f"struct<states:map<string,{_STATE_SCHEMA}>>"


def parse_module_states(module_json: Column) -> Column:
    """Parse states into an array of ``key`` (name) and ``value`` structs, or null if ``states`` is not an object."""
    return map_entries(
        parse_strict_json(module_json).try_cast(_MODULE_SCHEMA)["states"]
    )


def explode_states(files_df: DataFrame) -> DataFrame:
    """Explode each parseable module into one row per state: ``file_id``, ``state_name`` and ``state``."""
    states = inline(parse_module_states(col("module_json"))).alias(
        "state_name", "state"
    )
    return files_df.select("file_id", states)


def state_type(state: Column) -> Column:
    return as_text(state["type"])


def declared_codes(state: Column) -> Column:
    """Return a state's codes as an array of ``code_system`` and ``code`` structs."""

    def parse_code(entry: Column) -> Column:
        return struct(
            as_text(entry["system"]).alias("code_system"),
            as_text_or_integer(entry["code"]).alias("code"),
        )

    return transform(_or_empty(state["codes"]), parse_code)


def branch_lists(state: Column) -> Column:
    """Return a state's branch lists: the distributed transition first, then one per complex transition condition."""
    complex_lists = transform(
        _or_empty(state["complex_transition"]),
        lambda case: _or_empty(case["distributions"]),
    )
    return concat(array(_or_empty(state["distributed_transition"])), complex_lists)


def probabilities(branches: Column) -> Column:
    return transform(branches, lambda branch: as_number(branch["distribution"]))


def targets_by_kind(state: Column) -> dict[str, Column]:
    """Return a state's target names, keyed by transition kind: ``direct``, ``distributed`` and ``complex``."""
    complex_branches = flatten(
        array_compact(state["complex_transition"]["distributions"])
    )
    raw_targets = {
        "direct": array(state["direct_transition"]),
        "distributed": state["distributed_transition"]["transition"],
        "complex": complex_branches["transition"],
    }
    return {
        kind: array_compact(transform(_or_empty(names), as_text))
        for kind, names in raw_targets.items()
    }


def targets(state: Column) -> Column:
    """Return the target names of all of a state's transitions, including duplicates."""
    return concat(*targets_by_kind(state).values())


def _or_empty(array_col: Column) -> Column:
    return coalesce(array_col, array())
