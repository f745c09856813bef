import math
from collections import Counter, defaultdict
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import read_dataset_rows, make_df, collect_rows_by_key, collect_rows
from wardlake.operators.privacy import correlation, slicing
from wardlake.operators.privacy.mondrian import DIMENSIONS, mondrian
from wardlake.plans.privacy import jobs
from wardlake.sources.datasets import read_dataset


def count_by_columns(rows, *columns):
    return Counter(tuple(row[name] for name in columns) for row in rows)


def diversity(rows):
    return len({row["primary_diagnosis_code"] for row in rows} - {None})


def reference_mondrian_buckets(records):
    """Return each record's bucket ID and bucket size using the textbook Mondrian algorithm."""

    def get_span(rows, name):
        return max(row[name] for row in rows) - min(row[name] for row in rows)

    def split(rows, bucket_id):
        for name in sorted(
            DIMENSIONS,
            key=lambda name: -get_span(rows, name) / (global_spans[name] or math.inf),
        ):
            median = median_low(row[name] for row in rows)
            halves = [row for row in rows if row[name] <= median], [
                row for row in rows if row[name] > median
            ]
            if all(len(half) >= 5 and diversity(half) >= 4 for half in halves):
                return split(halves[0], f"{bucket_id}0") | split(
                    halves[1], f"{bucket_id}1"
                )
        return {row["record_id"]: (bucket_id, len(rows)) for row in rows}

    valid_rows = [
        row
        for row in records
        if all(
            row[name] is not None and math.isfinite(row[name]) for name in DIMENSIONS
        )
    ]
    global_spans = {name: get_span(valid_rows, name) for name in DIMENSIONS}
    return {row["record_id"]: (None, None) for row in records} | split(valid_rows, "r")


def collect_buckets(df):
    return {
        key: (row["bucket_id"], row["bucket_size"])
        for key, row in collect_rows_by_key(df, "record_id").items()
    }


@pytest.mark.parametrize(
    "data, task_rows", [("odd_data", None), ("odd_data", 25), ("sample", 1_000)]
)
def test_single_task_and_distributed_mondrian_match_reference(
    spark, request, data, task_rows
):
    data_dir = request.getfixturevalue(data)
    result_df = mondrian(
        read_dataset(spark, data_dir, "study_records"), task_rows=task_rows
    )
    assert collect_buckets(result_df) == reference_mondrian_buckets(
        read_dataset_rows(data_dir, "study_records")
    )


def test_mondrian_does_not_split_large_group_of_duplicate_points(spark):
    point = {"age": 50, "systolic_bp": 120.0, "billing_cost": 1.0}
    records = [
        point | {"record_id": record_id, "primary_diagnosis_code": str(record_id % 5)}
        for record_id in range(100)
    ]
    for record in records[:10]:
        record["billing_cost"] = 2.0 + record["record_id"]
    assert collect_buckets(
        mondrian(make_df(spark, "study_records", records), task_rows=20)
    ) == reference_mondrian_buckets(records)


def test_slicing_preserves_column_group_values_within_buckets(spark, odd_data):
    records = read_dataset_rows(odd_data, "study_records")
    buckets = defaultdict(list)
    for row in records:
        pressure = row["systolic_bp"]
        lower_bound = (
            math.floor(pressure / 10) * 10
            if pressure is not None and math.isfinite(pressure)
            else None
        )
        row["systolic_masked"] = (
            None if lower_bound is None else f"{lower_bound}.0-{lower_bound + 10}.0"
        )
        row["bucket_id"] = "_".join(
            value for value in (row["age_group"], row["gender"]) if value is not None
        )
        buckets[row["bucket_id"]].append(row)
    min_diversity = min(map(diversity, buckets.values()))
    expected = {
        min_diversity: records,
        min_diversity
        + 1: [row | {"bucket_id": slicing.FALLBACK_BUCKET} for row in records],
    }

    result_df = jobs.slicing_release(spark, odd_data, list(expected))
    assert result_df.columns == [
        "l_value",
        "bucket_id",
        *slicing.FIXED_GROUPS[0],
        *slicing.FIXED_GROUPS[1],
    ]
    released_rows = collect_rows(result_df)
    for l_value, expected_rows in expected.items():
        actual_rows = [row for row in released_rows if row["l_value"] == l_value]
        for group in slicing.FIXED_GROUPS:
            assert count_by_columns(
                actual_rows, "bucket_id", *group
            ) == count_by_columns(expected_rows, "bucket_id", *group)


def test_slicing_ignores_row_order(spark, odd_data, reordered_odd_data):
    original_df, reordered_df = (
        jobs.slicing_release(spark, data_dir, [3])
        for data_dir in (odd_data, reordered_odd_data)
    )
    assert Counter(original_df.collect()) == Counter(reordered_df.collect())


def test_column_groups_are_permuted_across_whole_bucket_regardless_of_block_count(
    spark,
):
    def collect_shuffled_rows(estimated_size):
        df = spark.range(20_000).selectExpr(
            "id", "'all' AS bucket_id", "id AS a", "id AS b", "id AS c"
        )
        df = df.withColumn("bucket_size", lit(estimated_size))
        return sorted(
            slicing.shuffle_groups(df, ["a", "b", "c"], "made up", "id")
            .select(*"abc")
            .collect()
        )

    multi_block_rows = collect_shuffled_rows(1_000_000)
    assert collect_shuffled_rows(1) == multi_block_rows
    columns = np.array(multi_block_rows).T
    assert (np.sort(columns) == np.arange(20_000)).all()
    assert np.abs(np.corrcoef(columns) - np.eye(3)).max() < 0.03
    assert (columns[0] == columns[1]).sum() < 8


def test_fallback_bucket_is_suppressed_when_not_l_diverse(spark):
    diagnoses = {
        "rich": ["a", "b", "c", "d"],
        "poor": ["a", "b", None],
        "poorer": ["c", "c"],
    }
    rows = [
        {"gender": name, "primary_diagnosis_code": code}
        for name, codes in diagnoses.items()
        for code in codes
    ]
    df = make_df(spark, "study_records", rows).withColumn("bucket_id", col("gender"))
    for l_value, expected_fallback in (
        (3, (slicing.FALLBACK_BUCKET, "merged", 5)),
        (4, (None, "suppressed", 5)),
    ):
        repaired_rows = collect_rows(slicing.repair_buckets(df, l_value))
        assert count_by_columns(
            repaired_rows, "bucket_id", "outcome", "bucket_size"
        ) == {("rich", "kept", 4): 4, expected_fallback: 5}


def test_attribute_is_assigned_to_first_group_where_all_members_correlate_with_it():
    correlated_pairs = {
        frozenset(pair): 0.08 for pair in ("ab", "bc", "cd", "ad", "bd")
    }
    assert correlation.group_correlated_attributes(
        defaultdict(float, correlated_pairs), "abcde"
    ) == [["a", "b", "d"], ["c"], ["e"]]


def test_column_groups_detect_known_dependence(spark, odd_data):
    records = read_dataset_rows(odd_data, "study_records")
    pair = ("medication_code", "primary_diagnosis_code")
    drug_counts, diagnosis_counts = (count_by_columns(records, name) for name in pair)
    mutual_information = sum(
        count
        / len(records)
        * math.log(
            count * len(records) / (drug_counts[drug,] * diagnosis_counts[diagnosis,])
        )
        for (drug, diagnosis), count in count_by_columns(records, *pair).items()
    )
    groups = collect_rows_by_key(jobs.column_groups(spark, odd_data), "column_name")
    assert [groups[name]["group_number"] for name in correlation.ATTRIBUTES] == [
        1,
        2,
        3,
        4,
        4,
        5,
    ]
    assert groups["medication_code"]["weakest_link"] == pytest.approx(
        mutual_information
    )
    assert groups["gender"]["weakest_link"] is None


def test_mondrian_slicing_releases_diverse_buckets_and_preserves_correlated_columns(
    spark, odd_data
):
    records = read_dataset_rows(odd_data, "study_records")
    buckets = reference_mondrian_buckets(records)
    records = [
        row | {"bucket_id": buckets[row["record_id"]][0] or "unplaced"}
        for row in records
    ]
    released_rows = collect_rows(jobs.build_mondrian_slicing_release(spark, odd_data))

    assert list(released_rows[0]) == [
        "bucket_id",
        *correlation.ATTRIBUTES,
        "systolic_masked",
    ]
    for group in (
        ["medication_code", "primary_diagnosis_code"],
        ["age_group"],
        ["gender"],
        ["procedure_code"],
    ):
        assert count_by_columns(released_rows, "bucket_id", *group) == count_by_columns(
            records, "bucket_id", *group
        )
    for (bucket_id,) in count_by_columns(released_rows, "bucket_id"):
        assert (
            diversity(row for row in released_rows if row["bucket_id"] == bucket_id)
            >= 4
        )
    linkage_columns = ["bucket_id", *correlation.ATTRIBUTES]
    match_counts = count_by_columns(released_rows, *linkage_columns) & count_by_columns(
        records, *linkage_columns
    )
    assert match_counts.total() < len(records) / 4


def test_slicing_keeps_dependence_within_groups_and_weakens_it_between_them(
    spark, odd_data
):
    report = collect_rows_by_key(
        jobs.slicing_utility(spark, odd_data), "column_a", "column_b"
    )
    assert [
        row["share_kept"] for row in report.values() if row["same_group"]
    ] == pytest.approx([1, 1])
    assert report["medication_code", "primary_diagnosis_code"]["share_kept"] < 0.2
