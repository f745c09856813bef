"""Validation jobs for the ``module_files`` dataset, in which each row holds a draft module and its trial run."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.modules import feedback, fields, structure, trials
from wardlake.sources.datasets import read_dataset
from wardlake.sources.namespace import DERIVED, open_namespace
from wardlake.sources.scans import repartition_small_scan


def _read_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_dataset(spark, data_dir, "module_files"))


def module_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each draft's structure, decide whether to accept, refine or abandon it, and save the report."""
    report = structure.validate_modules(_read_drafts(spark, data_dir))
    return open_namespace(spark, output_dir, DERIVED).save("module_validation", report)


def build_module_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered list of the structural and trial run issues to fix in each draft."""
    return feedback.issues(_read_drafts(spark, data_dir))


def evaluate_module_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one decision per draft, based on both its structure and its trial run."""
    return feedback.evaluate_drafts(_read_drafts(spark, data_dir))


def summarize_authoring_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each disease's draft count, which draft to accept, and whether the latest needs revision."""
    return feedback.summarise_authoring_progress(
        evaluate_module_drafts(spark, data_dir)
    )


def find_module_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find syntax errors, missing or unexpected fields, and type mismatches."""
    return fields.find_field_errors(_read_drafts(spark, data_dir))


def find_module_dangling_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transitions whose target state is not defined in the module."""
    return structure.find_dangling_transitions(_read_drafts(spark, data_dir))


def check_module_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each state is reachable and whether it can reach a terminal state."""
    return structure.compute_state_distances(_read_drafts(spark, data_dir))


def check_module_branch_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the probabilities of each branching transition sum to one."""
    return structure.sum_branch_probabilities(_read_drafts(spark, data_dir))


def check_module_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each declared code uses an allowed code system and appears in the trial run."""
    return trials.compute_code_coverage(_read_drafts(spark, data_dir))


def build_module_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trial run's errors, patients, success rate and unvisited states."""
    return trials.summarise_trial_runs(_read_drafts(spark, data_dir))


def find_progression_range_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range ages, durations and probabilities in the extracted disease progressions."""
    return fields.find_range_errors(_read_drafts(spark, data_dir))
