"""Tests for physical plan properties that affect performance at scale but are not visible in job output."""

import re

import pytest

from tests.support import get_executed_plan
from wardlake.plans import discover_jobs


def plan(spark, data_dir, job_name):
    return get_executed_plan(discover_jobs()[job_name](spark, data_dir))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("flatten_patients", 0),
        ("flatten_observations", 0),
        ("retinopathy_conditions", 0),
        ("laplace_release", 0),
        ("gaussian_release", 0),
        ("lab_panel", 1),
        ("approx_lab_quantiles", 1),
        ("prolonged_stay_labels", 1),
        ("orphan_keys", 2),
        ("group_centroids", 2),
    ],
)
def test_simple_jobs_avoid_python_udfs_and_extra_shuffles(
    spark, sample, name, shuffles
):
    plan_text = plan(spark, sample, name)
    assert plan_text.count("Exchange ") == shuffles
    assert not re.search("Python|Arrow|Pandas", plan_text)


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("retinopathy_conditions", "StringContains(condition_text", "clinical_status"),
        ("lab_panel", "In(code", "observation_text"),
        ("prolonged_stay_labels", "EqualTo(class_code,IMP)", "file_source"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample, name, pushed, unread
):
    plan_text = plan(spark, sample, name)
    assert pushed in plan_text.partition("PushedFilters")[2]
    assert unread not in plan_text


def test_patient_trajectories_reuses_visits_and_scans_observations_once(spark, sample):
    trajectories_df = discover_jobs()["patient_trajectories"](spark, sample)
    trajectories_df.toArrow()
    assert (
        get_executed_plan(trajectories_df)
        .partition("== Initial Plan ==")[0]
        .count("observations.parquet")
        == 1
    )


def test_image_dataset_split_prunes_content_column(spark, sample):
    assert "content" not in plan(spark, sample, "image_dataset_split")


@pytest.mark.parametrize("name", ["masked_sequences", "private_aggregates"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(spark, sample, name))
