from collections import Counter
from datetime import date

import pytest

from tests.support import (
    read_dataset_rows,
    make_df,
    collect_rows_by_key,
    collect_rows,
    write_datasets,
)
from wardlake import schemas
from wardlake.operators import maintenance
from wardlake.plans.quality.jobs import table_row_counts
from wardlake.plans.tables import jobs
from wardlake.sources.namespace import Namespace

TABLE_NAMES = [spec.name for spec in schemas.CLINICAL_TABLES]


def make_df_for_load_days(spark, table_name, *days):
    return make_df(
        spark,
        table_name,
        [{"file_source": f"landing/2026-01-0{day}/a.json"} for day in days],
    )


def test_initialise_creates_only_missing_tables(spark, namespace):
    namespace.adopt(schemas.PATIENTS, make_df_for_load_days(spark, "patients", 1, 1))
    assert maintenance.initialise_tables(namespace) == TABLE_NAMES[1:]
    assert maintenance.initialise_tables(namespace) == []

    column_metadata = collect_rows_by_key(
        maintenance.describe_tables(namespace), "table_name", "column_name"
    )
    assert len(column_metadata) == 39
    assert [
        key for key, row in column_metadata.items() if row["partition_transform"]
    ] == [("patients", "birth_date")]
    assert column_metadata["encounters", "period_start"]["column_type"] == "timestamp"
    assert (
        spark.table("raw_landing.patients").count()
        == column_metadata["patients", "mrn"]["table_rows"]
        == 2
    )
    assert spark.table("raw_landing.conditions").dtypes == list(
        schemas.CONDITIONS.columns.items()
    )


def test_history_lists_one_append_per_load_newest_first(spark, odd_data, tmp_path):
    history = collect_rows(jobs.table_history(spark, odd_data, tmp_path))
    for name in TABLE_NAMES:
        counts_by_date = Counter(
            date.fromisoformat(row["file_source"].split("/")[1])
            for row in read_dataset_rows(odd_data, name)
        )
        commits = sorted(
            (row for row in history if row["table_name"] == name),
            key=lambda row: -row["recency"],
        )
        assert [(row["load_date"], row["added_rows"]) for row in commits] == sorted(
            counts_by_date.items()
        )
        assert [row["parent_id"] for row in commits] == [
            None,
            *(row["snapshot_id"] for row in commits[:-1]),
        ]
        assert [row["committed_at"] for row in commits] == sorted(
            row["committed_at"] for row in commits
        )
        assert (commits[-1]["recency"], commits[-1]["total_rows"]) == (
            1,
            counts_by_date.total(),
        )

    counts = collect_rows_by_key(
        table_row_counts(spark, f"{tmp_path}/raw_landing"), "table_name"
    )
    assert counts["observations"]["row_count"] == len(
        read_dataset_rows(odd_data, "observations")
    )


def test_history_logs_missing_table_and_continues(spark, namespace, caplog):
    namespace.adopt(schemas.ENCOUNTERS, make_df_for_load_days(spark, "encounters", 1))
    assert (
        len(
            collect_rows(
                maintenance.get_snapshot_history(namespace, ["patients", "encounters"])
            )
        )
        == 1
    )
    assert "no table raw_landing.patients" in caplog.text


def test_delete_batch_is_idempotent(spark, odd_data, tmp_path):
    first_run = collect_rows_by_key(
        jobs.delete_batch(spark, odd_data, tmp_path, date(2026, 1, 3)), "load_date"
    )
    second_run = collect_rows_by_key(
        jobs.delete_batch(spark, odd_data, tmp_path, date(2026, 1, 3)), "load_date"
    )
    assert first_run.pop(date(2026, 1, 3))["rows_after"] == 0
    assert second_run == first_run
    assert [
        snapshot.operation
        for snapshot in Namespace(spark, tmp_path)["observations"].history()
    ] == ["append", "delete"]


@pytest.mark.parametrize("job", [jobs.delete_batch, jobs.snapshot_rollback])
def test_destructive_warehouse_jobs_require_explicit_target(
    spark, odd_data, tmp_path, job
):
    with pytest.raises(ValueError, match="say which"):
        job(spark, odd_data, tmp_path)


def test_reimport_loads_late_arriving_files_for_existing_date(spark, namespace):
    rows = [
        {"file_source": f"landing/2026-01-01/{name}.json"} for name in ("early", "late")
    ]
    for input_rows in (rows[:1], rows, rows):
        maintenance.import_loads(
            namespace, {"conditions": make_df(spark, "conditions", input_rows)}
        )
        namespace.adopt(schemas.PATIENTS, make_df(spark, "patients", input_rows))
        assert (
            namespace["conditions"].row_count
            == namespace["patients"].row_count
            == len(input_rows)
        )


@pytest.mark.parametrize("entry, damaged", [(2, "encounters"), (4, "conditions")])
@pytest.mark.parametrize("is_lost", [False, True])
def test_corrupt_or_missing_commit_fails_only_affected_table(
    spark, namespace, tmp_path, entry, damaged, is_lost
):
    for name in ("encounters", "conditions"):
        maintenance.import_loads(
            namespace, {name: make_df_for_load_days(spark, name, 1)}
        )
    commit_path = tmp_path / f"warehouse/raw_landing/_commits/{entry:010d}.json"
    if is_lost:
        commit_path.unlink()
    else:
        commit_path.write_text("deliberately corrupted for the test")

    report = collect_rows_by_key(
        maintenance.recover_and_create_tables(Namespace(spark, tmp_path / "warehouse")),
        "table_name",
    )
    expected = dict.fromkeys(TABLE_NAMES, "created") | {
        "encounters": "recovered",
        "conditions": "recovered",
        damaged: "failed",
    }
    assert {name: row["status"] for name, row in report.items()} == expected


def test_time_travel_reflects_deletes_and_rollbacks(spark, namespace, tmp_path):
    def append_conditions(day, *patient_ids):
        table.append(
            make_df(
                spark,
                "conditions",
                [{"patient_id": patient_id} for patient_id in patient_ids],
            ),
            [f"2026-01-0{day}"],
        )

    table = namespace.ensure(schemas.CONDITIONS.with_columns(code="string"))
    append_conditions(1, "a", "a", None)
    append_conditions(2, "a", "b")
    table.overwrite(make_df(spark, "conditions", [{"patient_id": "c"}]))
    table.rollback(1)
    append_conditions(4, "b")
    report = collect_rows_by_key(
        jobs.summarize_condition_snapshots(
            spark, write_datasets(tmp_path / "none"), tmp_path / "warehouse"
        ),
        "as_of_date",
    )
    counts = {
        as_of_date and as_of_date.day: (row["row_count"], row["patients"])
        for as_of_date, row in report.items()
    }
    assert counts == {1: (3, 1), 2: (5, 2), None: (1, 1), 4: (4, 2)}
