"""Structural validation of state machines. Each module is a single row, so no check requires a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_intersect,
    array_repeat,
    array_size,
    arrays_zip,
    col,
    exists,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from wardlake.frames import alias_columns
from wardlake.operators.modules.documents import (
    branch_lists,
    declared_codes,
    parse_module_states,
    probabilities,
    explode_states,
    state_type,
    targets,
    targets_by_kind,
)
from wardlake.operators.modules.paths import shortest_path_lengths

# Allowed state types and code systems.
STATE_TYPES = (
    "Initial",
    "Terminal",
    "ConditionOnset",
    "MedicationOrder",
    "Observation",
    "Procedure",
    "Encounter",
    "Delay",
    "Death",
    "SetAttribute",
    "CarePlanStart",
    "CarePlanEnd",
)
CODE_SYSTEMS = ("ICD-10-CM", "SNOMED-CT", "LOINC", "RxNorm")
MAX_ATTEMPTS = 5
STRUCTURE_ERROR_COLUMNS = (
    "bad_types",
    "missing_targets",
    "orphan_states",
    "bad_systems",
    "bad_probabilities",
)


def with_structure_errors(files_df: DataFrame) -> DataFrame:
    """Add a ``readable`` flag and, for readable drafts, ``terminal_reachable`` and the ``STRUCTURE_ERROR_COLUMNS``.

    Each error column lists the state name once per error, except ``missing_targets``, which lists distinct targets.
    """

    def list_error_states(count_fn: Callable[[Column], Column]) -> Column:
        return flatten(
            transform(
                "states",
                lambda entry: array_repeat(entry["key"], count_fn(entry["value"])),
            )
        )

    def count_invalid_systems(state: Column) -> Column:
        return _count(
            declared_codes(state),
            lambda code: _is_null_or_not_in(code["code_system"], CODE_SYSTEMS),
        )

    def count_invalid_probabilities(state: Column) -> Column:
        return _count(probabilities(flatten(branch_lists(state))), _is_out_of_range)

    graph, distances = col("graph"), col("steps")
    reachable_nodes = F.filter(graph, lambda _, index: distances[index].isNotNull())
    return _with_graph(
        files_df.withColumn("states", parse_module_states(col("module_json")))
    ).withColumns(
        {
            "readable": graph.isNotNull(),
            "bad_types": F.filter(
                graph, lambda node: _is_null_or_not_in(node["type"], STATE_TYPES)
            )["name"],
            "missing_targets": array_except(flatten(graph["targets"]), graph["name"]),
            "orphan_states": F.filter(
                graph, lambda _, index: distances[index].isNull()
            )["name"],
            "terminal_reachable": exists(
                reachable_nodes, lambda node: node["type"].eqNullSafe("Terminal")
            ),
            "bad_systems": list_error_states(count_invalid_systems),
            "bad_probabilities": list_error_states(count_invalid_probabilities),
        }
    )


def validate_modules(files_df: DataFrame) -> DataFrame:
    """Return each draft's error counts and ``decision``: ``valid``, ``refine``, or ``abort`` if no attempts remain."""
    counts_df = with_structure_errors(files_df).withColumns(
        {name: array_size(name) for name in STRUCTURE_ERROR_COLUMNS}
    )
    is_valid = col("terminal_reachable") & (greatest(*STRUCTURE_ERROR_COLUMNS) == 0)
    decision = when(is_valid, "valid").otherwise(refine_or_abort())
    result_cols = [
        name
        for name in counts_df.columns
        if name in ("readable", "terminal_reachable", *STRUCTURE_ERROR_COLUMNS)
    ]
    return counts_df.select("file_id", *result_cols, decision.alias("decision"))


def refine_or_abort() -> Column:
    return when(col("attempt") >= MAX_ATTEMPTS, "abort").otherwise("refine")


def compute_state_distances(files_df: DataFrame) -> DataFrame:
    """Return each state's shortest distance from an Initial state and to a Terminal state (null if no path exists)."""
    graph_df = _with_graph(
        files_df.select(
            "file_id", parse_module_states(col("module_json")).alias("states")
        )
    )
    graph_df = graph_df.withColumn(
        "steps_back", shortest_path_lengths("graph", "Terminal", backwards=True)
    )
    columns = {
        "state_name": "graph.name",
        "state_type": "graph.type",
        "steps_from_initial": "steps",
        "steps_to_terminal": "steps_back",
    }
    return graph_df.select(
        "file_id", inline(arrays_zip(*columns.values())).alias(*columns)
    )


def find_dangling_transitions(files_df: DataFrame) -> DataFrame:
    """Return the distinct transition targets that are not defined in their module, per state and transition kind."""

    def get_dangling_targets(entry: Column) -> Column:
        fields_per_kind = (
            {
                "state_name": entry["key"],
                "kind": lit(kind),
                "names": array_intersect(names, "missing"),
            }
            for kind, names in targets_by_kind(entry["value"]).items()
        )
        return array(*(struct(*alias_columns(fields)) for fields in fields_per_kind))

    modules_df = files_df.select(
        "file_id", parse_module_states(col("module_json")).alias("states")
    )
    missing_targets = array_except(
        flatten(transform("states.value", targets)), "states.key"
    )
    dangling_transitions = when(
        size("missing") > 0, flatten(transform("states", get_dangling_targets))
    )
    return (
        modules_df.withColumn("missing", missing_targets)
        .select("file_id", inline(dangling_transitions))
        .select("file_id", "state_name", "kind", explode("names").alias("target"))
    )


def sum_branch_probabilities(files_df: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return each non-empty branch list's ``total`` probability and whether it is a valid distribution (``sound``)."""
    prob_lists = transform(branch_lists(col("state")), probabilities)
    lists_df = explode_states(files_df).select(
        "file_id", "state_name", posexplode(prob_lists).alias("list_number", "chances")
    )
    totals_df = lists_df.filter(size("chances") > 0).withColumns(
        {
            "branches": size("chances"),
            "total": aggregate(
                array_compact("chances"), lit(0.0), lambda acc, x: acc + x
            ),
            "out_of_range": _count(col("chances"), _is_out_of_range),
        }
    )
    is_valid = (col("out_of_range") == 0) & (F.abs(col("total") - 1) <= tolerance)
    return totals_df.withColumn("sound", is_valid).drop("chances")


def _with_graph(modules_df: DataFrame) -> DataFrame:
    """Add the ``graph`` built from a module's ``states`` and each state's distance from an Initial one (``steps``)."""

    def build_node(entry: Column) -> Column:
        state = entry["value"]
        return struct(
            entry["key"].alias("name"),
            state_type(state).alias("type"),
            targets(state).alias("targets"),
        )

    return modules_df.withColumn("graph", transform("states", build_node)).withColumn(
        "steps", shortest_path_lengths("graph", "Initial")
    )


def _count(array_col: Column, predicate: Callable[[Column], Column]) -> Column:
    return array_size(F.filter(array_col, predicate))


def _is_null_or_not_in(value: Column, allowed_values: Sequence[str]) -> Column:
    return value.isNull() | ~value.isin(*allowed_values)


def _is_out_of_range(chance: Column) -> Column:
    return ~chance.between(0, 1)
