import hashlib
from collections import Counter
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.support import (
    read_dataset_rows,
    make_df,
    collect_rows_by_key,
    collect_rows,
    collect_sorted_values,
)
from wardlake import schemas
from wardlake.frames import create_local_df
from wardlake.operators.privacy import budget, lineage, noise, releases
from wardlake.plans.privacy import jobs
from wardlake.sources.namespace import PROTECTED, Namespace


@pytest.fixture
def protected(spark, tmp_path):
    return Namespace(spark, tmp_path / "warehouse", PROTECTED)


def test_age_group_release_suppresses_low_diversity_groups_and_resamples_noise_for_new_data(
    spark, namespace, protected
):
    diagnoses = {"40-49": "abcc", None: "abc", "50-59": ["a", "b", None]}
    rows = [
        {"age_group": group, "primary_diagnosis_code": code}
        for group in diagnoses
        for code in diagnoses[group]
    ]
    rows = [
        row | {"record_id": i, "billing_cost": 10.0, "medication_code": str(i)}
        for i, row in enumerate(rows)
    ]
    source = namespace.adopt(
        schemas.STUDY_RECORDS, make_df(spark, "study_records", rows)
    )

    release_id = releases.release_by_age_group(source, protected, "made-up secret")
    events = collect_rows_by_key(
        lineage.verify_release(protected, release_id), "partition_value"
    )
    assert {
        group: (row["row_count"], row["verified"]) for group, row in events.items()
    } == {
        "40-49": (4, True),
        None: (3, True),
    }
    provenance = [
        events[None][name]
        for name in ("source_snapshot", "epsilon", "l_value", "slicing_schema")
    ]
    assert provenance == [
        "study_records@1",
        0.5,
        3,
        "primary_diagnosis_code,billing_cost|medication_code",
    ]
    release_df = spark.read.parquet(lineage.release_path(protected, release_id))
    assert "record_id" not in release_df.columns
    assert collect_sorted_values(
        release_df.filter(col("age_group").isNull()), "medication_code"
    ) == ["4", "5", "6"]

    source.overwrite(source.read().orderBy(desc("record_id")))
    assert (
        releases.release_by_age_group(source, protected, "made-up secret") == release_id
    )
    source.overwrite(source.read().withColumn("age", lit(40)))
    new_release_id = releases.release_by_age_group(source, protected, "made-up secret")
    new_costs = collect_sorted_values(
        spark.read.parquet(lineage.release_path(protected, new_release_id)),
        "billing_cost",
    )
    assert {10.0, *collect_sorted_values(release_df, "billing_cost")}.isdisjoint(
        new_costs
    )
    epsilon_spent = {
        row["release_id"]: row["epsilon_spent"]
        for row in collect_rows(lineage.list_releases(protected))
    }
    assert epsilon_spent == {release_id: 0.5, new_release_id: 1.0}

    with pytest.raises(budget.BudgetExceeded):
        releases.release_by_age_group(source, protected, "made-up secret", epsilon=0.1)
    assert lineage.list_releases(protected).count() == 2


def test_verification_detects_modified_truncated_and_added_files(
    spark, protected, tmp_path
):
    intact = ["odd /=%+", "", None]
    tampered = ["changed", "emptied", "extended"]
    df = create_local_df(spark, [(name,) for name in intact + tampered], "name string")
    release_id = lineage.publish_release(
        protected, df, lineage.Provenance("t@1", 1, {"all": 1.0}, 1, []), by="name"
    )

    changed_path, emptied_path, extended_path = (
        next(tmp_path.rglob(f"folder=is-{name}/*.parquet")) for name in tampered
    )
    original_bytes = changed_path.read_bytes()
    changed_path.write_bytes(original_bytes[:10] + b"!" + original_bytes[11:])
    emptied_path.write_bytes(b"")
    extended_path.with_name("more.parquet").write_bytes(original_bytes)
    extra_partition_dir = changed_path.parent.with_name("folder=is-planted")
    extra_partition_dir.mkdir()
    (extra_partition_dir / "new.parquet").write_bytes(original_bytes)

    events = collect_rows_by_key(
        lineage.verify_release(protected, release_id), "folder"
    )
    assert {
        row["partition_value"] for row in events.values() if row["verified"]
    } == set(intact)
    assert {name for name, row in events.items() if not row["verified"]} == {
        f"is-{x}" for x in [*tampered, "planted"]
    }
    assert events["is-changed"]["file_hashes"] == [
        hashlib.sha256(original_bytes).hexdigest()
    ]


def test_governed_release_excludes_raw_measures_and_records_lineage(
    spark, odd_data, tmp_path
):
    records = read_dataset_rows(odd_data, "study_records")
    released = collect_rows(jobs.publish_governed_release(spark, odd_data, tmp_path))

    assert (
        not {
            "record_id",
            "subject_id",
            "address_zip",
            "age",
            "systolic_bp",
            "billing_cost",
        }
        & released[0].keys()
    )
    get_code_pair = itemgetter("primary_diagnosis_code", "medication_code")
    assert Counter(map(get_code_pair, released)) == Counter(map(get_code_pair, records))
    assert {row["billing_cost_dp"] for row in released} & {
        row["billing_cost"] for row in records
    } == {None}
    for bucket_id in {row["bucket_id"] for row in released}:
        assert (
            len(
                {
                    row["primary_diagnosis_code"]
                    for row in released
                    if row["bucket_id"] == bucket_id
                }
                - {None}
            )
            >= 5
        )

    assert Counter(
        map(str, collect_rows(jobs.publish_governed_release(spark, odd_data, tmp_path)))
    ) == Counter(map(str, released))
    (event,) = collect_rows(
        Namespace(spark, tmp_path, PROTECTED)[lineage.LINEAGE.name].read()
    )
    assert (event["row_count"], dict(event["class_budgets"])) == (
        len(records),
        noise.CLASS_BUDGETS,
    )
