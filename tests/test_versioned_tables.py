from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from tests.support import (
    fail_first_task_attempt,
    get_executed_plan,
    collect_rows_by_key,
    collect_rows,
    collect_sorted_values,
)
from wardlake.frames import create_local_df
from wardlake.schemas import Partitioning, TableSpec
from wardlake.sources.namespace import Namespace
from wardlake.sources.versioned import count_rows_per_day

NOTES = TableSpec("notes", {"id": "bigint", "day": "date", "text": "string"})
BY_MONTH = (Partitioning("month", "month", "day"),)


def notes(spark, *ids):
    """Build a DataFrame of notes, where note n is dated the first day of month n."""
    return create_local_df(
        spark,
        [(note_id, date(2026, note_id, 1), f"note {note_id}") for note_id in ids],
        NOTES.ddl,
    )


def list_data_files(tmp_path: Path) -> set[Path]:
    return set(tmp_path.rglob("*.parquet"))


def reopen_namespace(namespace: Namespace) -> Namespace:
    return Namespace(
        namespace.spark, namespace.folder.uri.rpartition("/")[0], namespace.name
    )


@pytest.fixture
def table(spark, namespace):
    """Create a table with three snapshots that append notes 1 and 2, then 3, then 4."""
    table = namespace.ensure(NOTES)
    for ids in ((1, 2), (3,), (4,)):
        table.append(notes(spark, *ids))
    return table


def test_missing_or_unwritten_table_has_no_snapshot(spark, namespace):
    assert namespace.current_snapshot_id("notes") is None
    table = namespace.ensure(NOTES)
    table.append(notes(spark))
    assert namespace.current_snapshot_id("notes") is None
    assert table.read().dtypes == list(NOTES.columns.items())
    assert table.read().isEmpty()
    with pytest.raises(KeyError, match="no table"):
        namespace["other"]


def test_time_travel_works_after_reopening_namespace(namespace, table):
    table = reopen_namespace(namespace)["notes"]
    first, second, third = table.history()
    assert [snapshot.total_rows for snapshot in table.history()] == [2, 3, 4]
    assert (first.parent_id, second.parent_id, third.parent_id) == (
        None,
        first.snapshot_id,
        second.snapshot_id,
    )
    assert collect_sorted_values(table.read(first.snapshot_id), "id") == [1, 2]
    assert collect_sorted_values(
        table.read(table.snapshot_at(second.committed_at)), "id"
    ) == [1, 2, 3]
    with pytest.raises(ValueError, match="no snapshot"):
        table.read(99)


def test_rollback_resets_current_snapshot_without_changing_data_files(
    spark, namespace, table, tmp_path
):
    files_before = list_data_files(tmp_path)
    table.rollback(1)
    assert list_data_files(tmp_path) == files_before
    assert reopen_namespace(namespace).current_snapshot_id("notes") == 1

    table.append(notes(spark, 5))
    assert table.history()[-1].parent_id == 1
    assert collect_sorted_values(table.read(), "id") == [1, 2, 5]
    assert collect_sorted_values(table.read(3), "id") == [1, 2, 3, 4]
    with pytest.raises(ValueError, match="not an ancestor"):
        table.rollback(3)


def test_delete_rewrites_only_partially_deleted_segments(table, tmp_path):
    files_before = list_data_files(tmp_path)
    table.delete_where(col("id") == 3)
    assert list_data_files(tmp_path) == files_before

    table.delete_where(when(col("id") == 1, True))
    assert len(list_data_files(tmp_path) - files_before) == 1
    assert collect_sorted_values(table.read(), "id") == [2, 4]

    table.delete_where(col("id") == 1)
    assert [snapshot.operation for snapshot in table.history()[3:]] == [
        "delete",
        "delete",
    ]


def test_table_can_be_overwritten_from_itself(table):
    table.overwrite(table.read().withColumn("id", col("id") * 10))
    assert collect_sorted_values(table.read(), "id") == [10, 20, 30, 40]
    assert table.row_count == 4


def test_staged_and_failed_writes_are_invisible(spark, namespace, table):
    table.stage(notes(spark, 9))
    failing_expr = "if(id = 8, raise_error('broken on purpose'), '') AS text"
    with pytest.raises(Exception, match="broken on purpose"):
        table.append(spark.range(9).selectExpr("id", "NULL AS day", failing_expr))
    assert collect_sorted_values(reopen_namespace(namespace)["notes"].read(), "id") == [
        1,
        2,
        3,
        4,
    ]


def test_rows_are_written_and_counted_once_after_task_retries(spark, namespace):
    table = namespace.ensure(NOTES)
    table.append(fail_first_task_attempt(notes(spark, 1, 2, 3)))
    assert collect_sorted_values(table.read(), "id") == [1, 2, 3]
    assert table.row_count == 3


def test_schema_evolution_does_not_rewrite_files_or_restore_dropped_values(
    spark, namespace, tmp_path
):
    table = namespace.adopt(NOTES, notes(spark, 1))
    files_before = list_data_files(tmp_path)
    table.alter(
        rename={"text": "body"},
        drop=["day"],
        add={"day": "date", "text": "int"},
        move_last=["id"],
    )
    assert list_data_files(tmp_path) == files_before

    table.append(
        create_local_df(spark, [("new", date(2026, 2, 2), 7, 2)], table.spec.ddl)
    )
    stored_df = reopen_namespace(namespace)["notes"].read()
    assert stored_df.columns == ["body", "day", "text", "id"]
    assert collect_rows_by_key(stored_df, "id") == collect_rows_by_key(
        spark.table(namespace.register("notes")), "id"
    )
    assert collect_rows_by_key(stored_df, "id") == {
        1: {"body": "note 1", "day": None, "text": None, "id": 1},
        2: {"body": "new", "day": date(2026, 2, 2), "text": 7, "id": 2},
    }


@pytest.mark.parametrize(
    "change", [{"drop": ["nope"]}, {"rename": {"text": "id"}}, {"drop": ["day"]}]
)
def test_invalid_schema_changes_are_rejected(namespace, change):
    table = namespace.ensure(TableSpec("notes", NOTES.columns, BY_MONTH))
    with pytest.raises(ValueError, match="columns"):
        table.alter(**change)
    assert table.schema_version == 1


def test_range_read_prunes_partitions_after_partition_evolution(
    spark, namespace, tmp_path
):
    table = namespace.adopt(NOTES, notes(spark, 1, 2))
    table.alter(partitioning=BY_MONTH)
    table.append(notes(spark, 3, 4, 5))
    # Corrupt an out-of-range partition so the read fails unless it is pruned.
    for file in tmp_path.rglob("month=2026-05-01/*.parquet"):
        file.write_text("not Parquet")

    in_range_df = table.read_between("day", date(2026, 1, 15), date(2026, 4, 15))
    assert sorted(row["id"] for row in collect_rows(in_range_df)) == [2, 3, 4]
    assert "PartitionFilters: [isnotnull(month" in get_executed_plan(in_range_df)


def test_write_splits_only_skewed_partitions_across_tasks(spark, namespace, tmp_path):
    day_expr = "if(id % 3 = 0, date'2026-01-01', add_months(date'2000-01-01', int(id % 50))) AS day"
    skewed_df = spark.range(0, 6_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", day_expr, "'' AS text"
    )
    namespace.adopt(TableSpec("notes", NOTES.columns, BY_MONTH), skewed_df)
    assert len(list(tmp_path.rglob("month=2026-01-01/*.parquet"))) > 1
    assert (
        len(list_data_files(tmp_path)) <= 51 + spark.sparkContext.defaultParallelism + 8
    )


@pytest.mark.parametrize("partitioning", [(), BY_MONTH])
def test_daily_segments_from_one_write_can_be_committed_separately(
    spark, namespace, partitioning
):
    table = namespace.ensure(TableSpec("notes", NOTES.columns, partitioning))
    df = notes(spark, 1, 2, 3).withColumn("day", lit(date(2026, 1, 1)))
    load_day = when(col("id") < 3, date_add("day", col("id").cast("int")))
    first_segment, _, undated_segment = table.stage_by_day(
        df, load_day, count_rows_per_day(df, load_day)
    ).values()
    namespace.commit(
        [
            table.change("append", [first_segment]),
            table.change("append", [undated_segment]),
        ]
    )

    assert collect_sorted_values(table.read(1), "id") == [1]
    assert collect_sorted_values(spark.table(namespace.register("notes")), "id") == [
        1,
        3,
    ]
    assert table.segments_with(["2026-01-02"]) == [first_segment]


def test_stage_by_day_rejects_row_count_mismatch(spark, namespace):
    with pytest.raises(RuntimeError, match="changed"):
        namespace.ensure(NOTES).stage_by_day(
            notes(spark, 1), col("day"), {date(2026, 1, 1): 2}
        )
