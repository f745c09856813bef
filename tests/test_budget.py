import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    assert_matches_distribution,
    read_dataset_rows,
    laplace_cdf,
    collect_rows,
    settings,
    collect_sorted_values,
)
from wardlake.operators.privacy import budget, noise
from wardlake.plans.privacy import jobs
from wardlake.sources.namespace import Namespace
from wardlake.sources.versioned import VersionedTable


def test_requests_are_released_reused_or_refused_with_calibrated_noise(spark, odd_data):
    rows = collect_rows(jobs.budgeted_releases(spark, odd_data))
    records = {
        row["record_id"]: row for row in read_dataset_rows(odd_data, "study_records")
    }
    outcomes = [
        (1, "released", 0.25),
        (2, "released", 0.75),
        (3, "reused", 0.75),
        (5, "released", 1.0),
    ]
    counts = Counter((row["request"], row["status"], row["spent"]) for row in rows)
    assert counts == {**dict.fromkeys(outcomes, len(records)), (4, "refused", 0.75): 1}

    noise_by_request = defaultdict(dict)
    for row in (row for row in rows if row["status"] != "refused"):
        column, epsilon = jobs.BUDGET_REQUESTS[row["request"] - 1]
        (low, high), value = (
            jobs.COLUMN_BOUNDS[column],
            records[row["record_id"]][column],
        )
        assert row["noise_scale"] == pytest.approx(
            (high - low) / (row["share"] * epsilon)
        )
        if value is None or not math.isfinite(value):
            assert row["value_dp"] is None
        else:
            noise_by_request[row["request"]][row["record_id"]] = (
                row["value_dp"] - min(max(value, low), high)
            ) / row["noise_scale"]
    assert noise_by_request[1] == noise_by_request[3]
    for samples in noise_by_request.values():
        assert_matches_distribution(samples.values(), laplace_cdf(1.0))


def test_ledger_persists_across_runs_and_is_charged_before_release_is_written(
    spark, tmp_path
):
    def request_release(age, epsilon=0.5):
        records_df = spark.range(20).select(
            col("id").alias("record_id"), lit("low").alias("sensitivity_class")
        )
        with_age_df = records_df.withColumn(
            "age", when(col("record_id") == 0, age).otherwise(30)
        )
        receipt, released_df = budget.release_column(
            Namespace(spark, tmp_path), with_age_df, "age", (0, 120), epsilon, "made up"
        )
        return (
            receipt.status,
            receipt.spent,
            set(collect_sorted_values(released_df, "value_dp")),
        )

    original_append = VersionedTable.append

    def fail_on_release_append(table, *args):
        if table.name == budget.COLUMN_RELEASES.name:
            raise InterruptedError
        original_append(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "append", fail_on_release_append)
        request_release(30)
    retry_result = request_release(30)
    changed_result = request_release(31)
    assert (retry_result[:2], changed_result[:2]) == (
        ("reused", 0.5),
        ("released", 1.0),
    )
    assert len(retry_result[2] | changed_result[2]) == 40
    assert request_release(32, epsilon=0.01) == ("refused", 1.0, set())
    assert request_release(30) == ("reused", 1.0, retry_result[2])


def test_laplace_release_requires_a_secret(spark, no_data):
    with settings(spark, {noise.SECRET_SETTING: ""}), pytest.raises(
        ValueError, match="need a secret"
    ):
        jobs.laplace_release(spark, no_data)
