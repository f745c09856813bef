"""Parse and summarise module trial run output: ``STATE name``, ``CODE system code`` and ``PATIENT number`` lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    when,
)

from wardlake.operators.modules.documents import declared_codes, parse_module_states
from wardlake.operators.modules.structure import CODE_SYSTEMS

TRIAL_PATIENTS = 50


def error_lines() -> Column:
    """Return the stderr lines that contain ``ERROR``, in order."""
    return F.filter(
        split(coalesce("run_stderr", lit("")), "\n"),
        lambda line: line.contains("ERROR"),
    )


def dead_states(state_names: Column) -> Column:
    """Return the sorted state names that the run never entered, or null if there was no run."""
    return sort_array(array_except(state_names, _extract_output_values("STATE")))


def missing_codes(states: Column) -> Column:
    """Return the declared codes (as ``system code``) missing from the run output, or null if there was no run."""
    codes = flatten(transform(states, declared_codes))
    declared = array_compact(
        transform(
            codes, lambda code: concat(code["code_system"], lit(" "), code["code"])
        )
    )
    return array_except(declared, _extract_output_values("CODE"))


def terminal_seen() -> Column:
    """Return whether any patient reached a Terminal state, or null if there was no run."""
    return col("run_stdout").contains("Terminal")


def summarise_trial_runs(
    files_df: DataFrame, requested_patients: int = TRIAL_PATIENTS
) -> DataFrame:
    """Return one row per trial run with its error lines, generated patient count and unvisited states."""
    patients_generated = array_size(_extract_output_values("PATIENT"))
    return files_df.filter(col("run_stdout").isNotNull()).select(
        "file_id",
        error_lines().alias("error_lines"),
        patients_generated.alias("patients_generated"),
        (patients_generated / requested_patients).alias("success_rate"),
        terminal_seen().alias("terminal_seen"),
        dead_states(parse_module_states(col("module_json"))["key"]).alias(
            "dead_states"
        ),
    )


def compute_code_coverage(files_df: DataFrame) -> DataFrame:
    """For each declared code, check that its system is allowed and count its declaring states and run occurrences."""
    states = parse_module_states(col("module_json"))["value"]
    codes_per_state = transform(
        states, lambda state: array_distinct(declared_codes(state))
    )
    declared_df = (
        files_df.select(
            "file_id",
            col("run_stdout").isNotNull().alias("was_run"),
            inline(flatten(codes_per_state)),
        )
        .dropna()
        .groupBy("file_id", "was_run", "code_system", "code")
        .agg(count("*").cast("int").alias("states"))
        .withColumn("line", concat_ws(" ", lit("CODE"), "code_system", "code"))
    )
    lines_df = files_df.select(
        "file_id", explode(split("run_stdout", "\n")).alias("line")
    )
    code_counts_df = (
        lines_df.filter(col("line").startswith("CODE "))
        .groupBy("file_id", "line")
        .count()
    )
    return declared_df.join(code_counts_df, ["file_id", "line"], "left").select(
        "file_id",
        "code_system",
        "code",
        col("code_system").isin(*CODE_SYSTEMS).alias("allowed_system"),
        "states",
        when(col("was_run"), coalesce("count", lit(0))).cast("int").alias("times_seen"),
    )


def _extract_output_values(keyword: str) -> Column:
    """Extract the text after ``keyword`` from each stdout line that starts with it."""
    return regexp_extract_all("run_stdout", lit(rf"(?:\A|\n){keyword} ([^\n]*)"))
