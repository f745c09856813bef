import math
from collections import defaultdict
from statistics import NormalDist, fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_matches_distribution,
    read_dataset_rows,
    laplace_cdf,
    fit_logistic_regression,
    collect_rows_by_key,
    collect_rows,
    settings,
)
from wardlake.operators.privacy import noise
from wardlake.plans.privacy import jobs
from wardlake.sources.datasets import read_dataset


def clip_finite(value, low=-math.inf, high=math.inf):
    return (
        min(max(value, low), high)
        if value is not None and math.isfinite(value)
        else None
    )


def extract_noise(released, data_dir, column, *bounds):
    """Return the noise per record ID, asserting that outputs are null exactly where inputs are null or non-finite."""
    raw = {
        row["record_id"]: clip_finite(row[column], *bounds)
        for row in read_dataset_rows(data_dir, "study_records")
    }
    noisy = {key: row[f"{column}_dp"] for key, row in released.items()}
    assert {key: value is None for key, value in noisy.items()} == {
        key: value is None for key, value in raw.items()
    }
    return {key: noisy[key] - value for key, value in raw.items() if value is not None}


@pytest.mark.parametrize("data", ["odd_data", "sample"])
def test_laplace_scale_equals_sensitivity_over_epsilon(spark, request, data):
    data_dir = request.getfixturevalue(data)
    released = collect_rows_by_key(jobs.laplace_release(spark, data_dir), "record_id")
    assert {row["noise_scale"] for row in released.values()} == {20}
    assert_matches_distribution(
        extract_noise(released, data_dir, "systolic_bp").values(), laplace_cdf(20)
    )


@pytest.mark.parametrize("data", ["odd_data", "sample"])
def test_gaussian_noise_is_calibrated_to_the_clipped_range(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sigma = 150 * math.sqrt(2 * math.log(125_000)) / 0.5
    released = collect_rows_by_key(jobs.gaussian_release(spark, data_dir), "record_id")
    assert [*{row["sigma"] for row in released.values()}] == [pytest.approx(sigma)]
    assert_matches_distribution(
        extract_noise(released, data_dir, "systolic_bp", 70, 220).values(),
        NormalDist(0, sigma).cdf,
    )


@pytest.mark.parametrize("data", ["odd_data", "sample"])
def test_noise_scale_matches_sensitivity_class_budget(spark, request, data):
    data_dir = request.getfixturevalue(data)
    released = collect_rows_by_key(
        jobs.publish_class_budget_release(spark, data_dir), "record_id"
    )
    noise_by_id = extract_noise(released, data_dir, "billing_cost", 0, 5000)
    for class_name, epsilon in noise.CLASS_BUDGETS.items():
        record_ids = [
            key
            for key in noise_by_id
            if released[key]["sensitivity_class"] == class_name
        ]
        assert {released[key]["noise_scale"] for key in record_ids} == {5000 / epsilon}
        assert_matches_distribution(
            [noise_by_id[key] for key in record_ids], laplace_cdf(5000 / epsilon)
        )


def test_noise_depends_on_secret_and_scale_but_not_row_order(
    spark, odd_data, reordered_odd_data
):
    def sample_noise(data_dir, **job_kwargs):
        released = collect_rows_by_key(
            jobs.laplace_release(spark, data_dir, **job_kwargs), "record_id"
        )
        return list(extract_noise(released, odd_data, "systolic_bp").values())

    baseline = sample_noise(odd_data)
    assert sample_noise(reordered_odd_data) == baseline
    assert abs(np.corrcoef(baseline, sample_noise(odd_data, epsilon=1.0))[0, 1]) < 0.2
    with settings(spark, {noise.SECRET_SETTING: "another made-up secret"}):
        assert abs(np.corrcoef(baseline, sample_noise(odd_data))[0, 1]) < 0.2


def test_noisy_value_does_not_leak_low_order_bits(spark):
    perturbed_cols, extreme_cols = (
        [noise.add_laplace_noise(lit(x), 20.0, "made up", "test", col("id"))]
        for x in (100 + 1e-9, 1e308)
    )
    baseline_col = noise.add_laplace_noise(
        lit(100.0), 20.0, "made up", "test", col("id")
    )
    assert all(
        a == b and math.isfinite(c)
        for a, b, c in spark.range(50)
        .select(baseline_col, *perturbed_cols, *extreme_cols)
        .collect()
    )


@pytest.mark.parametrize(
    "epsilon, delta", [(1, 1e-5), (0, 1e-5), (0.5, 0), (0.5, 1), (math.nan, 1e-5)]
)
def test_gaussian_mechanism_rejects_out_of_range_epsilon_or_delta(
    spark, no_data, epsilon, delta
):
    with pytest.raises(ValueError, match="between 0 and 1"):
        jobs.gaussian_release(spark, no_data, epsilon, delta)


def test_rejects_invalid_privacy_budgets(spark, no_data):
    with pytest.raises(ValueError, match="more than the global budget"):
        noise.add_noise_by_class(
            spark.range(1), "id", (0, 1), "made up", {"high": 0.5, "low": 0.6}
        )
    with pytest.raises(ValueError, match="epsilon must be a positive number"):
        jobs.laplace_release(spark, no_data, epsilon=0)


def test_private_totals_bound_subject_contributions_and_include_empty_cells(
    spark, odd_data
):
    contribution_counts = defaultdict(int)
    costs = defaultdict(list)
    for row in sorted(
        read_dataset_rows(odd_data, "study_records"), key=lambda row: row["record_id"]
    ):
        cost = clip_finite(row["billing_cost"], 0, 5000)
        in_published_cell = all(
            row[name] in values for name, values in jobs.PUBLISHED_CELLS.items()
        )
        if (
            in_published_cell
            and None not in (cost, row["subject_id"])
            and contribution_counts[row["subject_id"]] < 3
        ):
            contribution_counts[row["subject_id"]] += 1
            costs[row["age_group"], row["gender"]].append(cost)

    records_df = read_dataset(spark, odd_data, "study_records")
    low_noise_df = noise.compute_noisy_totals(
        records_df, jobs.PUBLISHED_CELLS, "billing_cost", (0, 5000), 1e9, "made up"
    )
    for cell, row in collect_rows_by_key(low_noise_df, "age_group", "gender").items():
        assert (row["noisy_count"], row["noisy_sum"]) == pytest.approx(
            (len(costs[cell]), sum(costs[cell])), abs=0.01
        )

    released = collect_rows_by_key(
        jobs.private_aggregates(spark, odd_data), "age_group", "gender"
    )
    assert len(released) == 44
    assert (
        0.4
        < fmean(
            abs(row["noisy_count"] - len(costs[cell])) for cell, row in released.items()
        )
        / 6
        < 2
    )
    assert (
        0.4
        < fmean(
            abs(row["noisy_sum"] - sum(costs[cell])) for cell, row in released.items()
        )
        / 30_000
        < 2
    )
    for row in released.values():
        assert row["noisy_mean"] == (
            row["noisy_sum"] / row["noisy_count"] if row["noisy_count"] >= 1 else None
        )


def test_risk_scaled_noise_reduces_accuracy_less_than_flat_noise(spark, more_odd_data):
    valid_rows = [
        (row["age"], systolic_bp, row["readmitted"], row["record_id"] % 5 == 0)
        for row in read_dataset_rows(more_odd_data, "study_records")
        if (systolic_bp := clip_finite(row["systolic_bp"], 70, 220))
        and row["age"] is not None
        and row["readmitted"] in (0, 1)
    ]
    dataset = np.array(valid_rows)
    train = dataset[dataset[:, 3] == 0]
    test = dataset[dataset[:, 3] == 1]
    *weights, intercept = fit_logistic_regression(train[:, :2], train[:, 2])

    report = collect_rows(jobs.privacy_utility(spark, more_odd_data))
    accuracy = {row["variant"]: row["accuracy"] for row in report}
    assert {(row["train_rows"], row["test_rows"]) for row in report} == {
        (len(train), len(test))
    }
    assert accuracy["raw"] == pytest.approx(
        np.mean((test[:, :2] @ weights + intercept > 0) == test[:, 2]), abs=0.003
    )
    assert accuracy["raw"] > accuracy["by_class"] > accuracy["flat"]
