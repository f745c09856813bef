from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import fhir
from tests.support import (
    fail_first_task_attempt,
    collect_rows_by_key,
    collect_rows,
    collect_sorted_values,
)
from wardlake.sources import files, scratch
from wardlake.sources.datasets import stream_dataset
from wardlake.sources.storage import Folder


def test_read_landing_returns_whole_files_with_folder_date(spark, tmp_path):
    landing_rows = [
        fhir.make_landing_row(9, "a", "{\n}\n"),
        fhir.make_landing_row(9, "Zoë 100% a+b", ""),
        fhir.make_landing_row(10, "é #1%20+", "ü"),
    ]
    root = fhir.write_landing_files(tmp_path / "2020-02-02", *landing_rows)
    (tmp_path / "2020-02-02/landing/2026-01-09/notes.txt").write_text("not a bundle")

    expected = {
        row["file_path"]: {
            key: row[key] for key in ("file_path", "landing_date", "content")
        }
        for row in landing_rows
    }
    assert collect_rows_by_key(files.read_landing(spark, root), "file_path") == expected
    assert collect_sorted_values(
        files.read_landing(spark, root, date(2026, 1, 10)), "content"
    ) == ["ü"]


def test_read_landing_supports_json_lines(spark, tmp_path):
    root = fhir.write_landing_files(
        tmp_path, fhir.make_landing_row(9, "a", '{"n": 1}\n\n{"n": 2}\n')
    )
    lines = collect_rows(files.read_landing(spark, root, multiline=False))
    assert [(row["file_path"], row["content"]) for row in lines] == [
        ("landing/2026-01-09/a.json", '{"n": 1}'),
        ("landing/2026-01-09/a.json", '{"n": 2}'),
    ]


def test_read_landing_allows_empty_root_but_raises_for_missing_date(spark, tmp_path):
    assert files.read_landing(spark, tmp_path).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        files.read_landing(spark, tmp_path, date(2026, 1, 9))


def test_stream_dataset_raises_for_missing_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_dataset(spark, tmp_path, "observations")


def test_scratch_tables_use_checkpoint_dir_and_tolerate_task_retries(spark):
    materialized_df, total = scratch.materialize_with_metric(
        fail_first_task_attempt(spark.range(0, 10, 1, 2)), F.sum("id")
    )
    assert (collect_sorted_values(materialized_df, "id"), total) == (
        list(range(10)),
        45,
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_readers_include_hidden_files(spark, tmp_path):
    contents = {
        "plain": "1",
        "_under": "2",
        ".dot é%20": "3",
        "_empty": "",
        "_a=b": "4",
    }
    root = fhir.write_landing_files(
        tmp_path,
        *(
            fhir.make_landing_row(9, name, content)
            for name, content in contents.items()
        ),
    )
    actual = {
        row["file_path"]: row["content"]
        for row in collect_rows(files.read_landing(spark, root))
    }
    assert actual == {
        f"landing/2026-01-09/{name}.json": content for name, content in contents.items()
    }
    assert collect_sorted_values(
        files.read_landing(spark, root, multiline=False), "content"
    ) == ["1", "2", "3", "4"]

    (tmp_path / "landing/_drafts").mkdir()
    (tmp_path / "landing/_drafts/deep.json").write_text("5")
    assert collect_sorted_values(files.read_objects(spark, root), "content") == [
        b"",
        b"1",
        b"2",
        b"3",
        b"4",
        b"5",
    ]


@pytest.mark.parametrize("is_reachable", [True, False])
def test_hidden_files_are_copied_only_when_arrow_cannot_open_filesystem(
    spark, tmp_path, monkeypatch, is_reachable
):
    if is_reachable:
        monkeypatch.setattr(
            Folder, "copy_in", lambda *_: pytest.fail("a hidden file was copied")
        )
    else:
        assert not files._arrow_reaches("viewfs://store/_a.json")
        monkeypatch.setattr(files, "_arrow_reaches", lambda uri: False)
    root = fhir.write_landing_files(
        tmp_path,
        *(
            fhir.make_landing_row(9, name, "\ufeff1\r\né\r3\n\n4")
            for name in ("a", "_a #?")
        ),
    )
    for multiline in (True, False):
        landing_df = files.read_landing(spark, root, multiline=multiline)
        is_hidden = col("file_path").contains("/_")
        assert (
            collect_sorted_values(landing_df.filter(is_hidden), "content")
            == collect_sorted_values(landing_df.filter(~is_hidden), "content")
            != []
        )


def test_release_materialized_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = scratch.materialize(source_df)
    scratch.release_materialized(source_df, materialized_df)
    assert source_df.count() == 3
    assert not any(
        Path(uri.removeprefix("file:")).exists() for uri in materialized_df.inputFiles()
    )


def test_overlapping_contexts_restore_shuffle_cleanup_setting(spark):
    original_conf = spark.conf.getAll
    first_context = scratch.short_lived_shuffles(spark)
    second_context = scratch.short_lived_shuffles(spark)
    with first_context:
        second_context.__enter__()
        (changed_key,) = dict(spark.conf.getAll.items() - original_conf.items())
    second_context.__exit__(None, None, None)
    assert spark.conf.get(changed_key) == "false"
