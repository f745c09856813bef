"""Feedback for module authors: the issues to fix in each draft and authoring progress per disease."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wardlake.operators.modules.structure import refine_or_abort, with_structure_errors
from wardlake.operators.modules.trials import (
    dead_states,
    error_lines,
    missing_codes,
    terminal_seen,
)


def issues(files_df: DataFrame) -> DataFrame:
    """Return one row per issue found by the structural checks or the trial run, numbered within each file.

    ``subject`` identifies the state, target, code or error line. Each draft is parsed once for all checks.
    """
    issues_df = with_structure_errors(files_df).select(
        "file_id", posexplode(_collect_issues()).alias("index", "issue")
    )
    return issues_df.select(
        "file_id", (col("index") + 1).alias("issue_number"), "issue.*"
    )


def evaluate_drafts(files_df: DataFrame) -> DataFrame:
    """Return each draft's ``issues`` count and a ``decision`` based on both its structure and its trial run.

    Drafts with no issues are ``valid``, or ``untried`` if not yet run. All others are marked ``refine`` or ``abort``.
    """
    counts_df = with_structure_errors(files_df).withColumn(
        "issues", size(_collect_issues())
    )
    decision = (
        when(col("issues") > 0, refine_or_abort())
        .when(isnull("run_stdout"), "untried")
        .otherwise("valid")
    )
    return counts_df.select(
        "file_id",
        "disease_name",
        "attempt",
        "submitted_at",
        "issues",
        decision.alias("decision"),
    )


def _collect_issues() -> Column:
    draft_level_subjects = array(lit(None).cast("string"))
    subjects_by_type = {
        "unreadable": when(~col("readable"), draft_level_subjects),
        "unknown_type": col("bad_types"),
        "missing_target": col("missing_targets"),
        "orphan_state": col("orphan_states"),
        "no_terminal": when(~col("terminal_reachable"), draft_level_subjects),
        "unknown_code_system": col("bad_systems"),
        "impossible_probability": col("bad_probabilities"),
        "run_error": error_lines(),
        "dead_state": dead_states(col("states.key")),
        "missing_code": missing_codes(col("states.value")),
        "run_never_ended": when(~terminal_seen(), draft_level_subjects),
    }

    def build_issues(issue_type: str, subjects: Column) -> Column:
        sorted_subjects = sort_array(array_distinct(coalesce(subjects, array())))
        return transform(
            sorted_subjects,
            lambda x: struct(lit(issue_type).alias("problem"), x.alias("subject")),
        )

    return concat(
        *(
            build_issues(issue_type, subjects)
            for issue_type, subjects in subjects_by_type.items()
        )
    )


def summarise_authoring_progress(decisions_df: DataFrame) -> DataFrame:
    """Summarise evaluated drafts by disease: draft counts, first valid attempt and latest ``decision``.

    ``accepted_file_id`` identifies the latest valid draft, which is the one to pass to the simulator.
    """
    is_valid = col("decision") == "valid"
    sort_key = struct("submitted_at", "file_id")
    return decisions_df.groupBy("disease_name").agg(
        count("*").alias("drafts"),
        count_if(is_valid).alias("valid_drafts"),
        F.min(when(is_valid, col("attempt"))).alias("first_valid_attempt"),
        F.max(when(is_valid, sort_key))["file_id"].alias("accepted_file_id"),
        max_by("decision", sort_key).alias("latest_decision"),
    )
