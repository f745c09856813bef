import json
from collections import Counter

import pytest

from tests import fhir
from tests.support import settings, collect_sorted_values
from wardlake import cli
from wardlake.operators.privacy.noise import SECRET_SETTING
from wardlake.sources.datasets import get_dataset_path
from wardlake.sources.namespace import Namespace


@pytest.fixture
def wardlake(spark, tmp_path):
    return lambda *args: cli.main(
        ["--warehouse", str(tmp_path / "warehouse"), *map(str, args)]
    )


def test_ingest_query_rollback_and_delete_end_to_end(spark, wardlake, tmp_path, capsys):
    root = fhir.write_landing_files(
        tmp_path,
        fhir.make_landing_row(9, "a", fhir.bundle(fhir.patient(), fhir.condition())),
        fhir.make_landing_row(10, "a", fhir.bundle(fhir.condition(id=None))),
        fhir.make_landing_row(11, "a", fhir.bundle(fhir.condition(7))),
    )
    assert wardlake("validate") == 1
    assert wardlake("init", "--codes") == 0
    exit_codes = [
        wardlake("ingest", "--root", root, "--date", f"2026-01-{day:02d}")
        for day in (9, 10, 11)
    ]
    assert exit_codes == [0, 1, 0]
    assert "not_null on condition_id" in capsys.readouterr().out

    assert wardlake("validate") == 0
    assert (
        wardlake(
            "sql",
            "SELECT code FROM raw_landing.conditions",
            "--save",
            tmp_path / "codes",
        )
        == 0
    )
    assert (
        collect_sorted_values(spark.read.parquet(str(tmp_path / "codes")), "code")
        == ["DX-M10.0"] * 2
    )

    assert wardlake("rollback", "conditions", "--snapshot", 1) == 0
    assert wardlake("delete-load", "patients", "--date", "2026-01-09") == 0
    assert wardlake("history") == 0
    assert "delete" in capsys.readouterr().out
    namespace = Namespace(spark, tmp_path / "warehouse")
    assert (namespace["patients"].row_count, namespace["conditions"].row_count) == (
        0,
        1,
    )


def test_validate_reports_failed_rules_for_every_table(wardlake, odd_data, capsys):
    assert wardlake("run", "table_history", "--data", odd_data, "--store") == 0
    capsys.readouterr()
    assert wardlake("validate") == 1
    stdout = capsys.readouterr().out
    assert stdout.count("FAILED") == 5
    assert "in_set" in stdout


@pytest.mark.parametrize("date", [[], ["--date", "09.01.2026"]])
def test_ingest_requires_an_iso_date(wardlake, date):
    with pytest.raises(SystemExit):
        wardlake("ingest", "--root", "anywhere", *date)


def test_run_passes_command_line_parameters_to_job(spark, wardlake, odd_data, tmp_path):
    output_path = str(tmp_path / "noised")
    options = ["column=billing_cost", "epsilon=0.25", "sensitivity=100"]
    assert (
        wardlake(
            "run",
            "laplace_release",
            *options,
            "--data",
            odd_data,
            "--save",
            output_path,
        )
        == 0
    )
    noised_df = spark.read.parquet(output_path)
    assert (noised_df.columns[-1], noised_df.first().noise_scale) == (
        "billing_cost_dp",
        400,
    )


def test_slicing_is_deterministic_only_with_a_configured_secret(
    spark, wardlake, odd_data, tmp_path
):
    def run_slice_extract(output_name, secret):
        with settings(spark, {SECRET_SETTING: secret}):
            wardlake(
                "slice-extract",
                get_dataset_path(odd_data, "study_records"),
                "-l",
                2,
                "--save",
                tmp_path / output_name,
            )
        return Counter(spark.read.parquet(str(tmp_path / output_name)).collect())

    assert run_slice_extract("a", "made-up secret") == run_slice_extract(
        "b", "made-up secret"
    )
    assert run_slice_extract("c", "") != run_slice_extract("d", "")


def test_imported_datasets_are_available_to_jobs_and_sql(
    wardlake, odd_data, tmp_path, capsys
):
    assert (
        wardlake(
            "import-dataset",
            "knowledge_edges",
            get_dataset_path(odd_data, "knowledge_edges"),
        )
        == 0
    )
    assert (
        wardlake("register-images", get_dataset_path(odd_data, "retinal_images")) == 0
    )
    assert (
        wardlake(
            "run", "image_dataset_split", "--data", tmp_path / "warehouse/raw_landing"
        )
        == 0
    )
    assert (
        wardlake("sql", "SELECT DISTINCT relation FROM raw_landing.knowledge_edges")
        == 0
    )
    stdout = capsys.readouterr().out
    assert "images/59.png" in stdout
    assert "interacts_with" in stdout


def test_check_modules_passes_only_if_all_modules_are_valid(wardlake, tmp_path):
    modules_dir = tmp_path / "modules"
    modules_dir.mkdir()
    states = {
        "A": {"type": "Initial", "direct_transition": "B"},
        "B": {"type": "Terminal"},
    }
    (modules_dir / "sound.json").write_text(
        json.dumps({"name": "sound", "states": states})
    )
    assert wardlake("check-modules", modules_dir) == 0
    (modules_dir / "empty.json").touch()
    assert wardlake("check-modules", modules_dir) == 1


def test_extract_violating_l_diversity_is_not_written(wardlake, odd_data, tmp_path):
    assert (
        wardlake(
            "slice-extract",
            get_dataset_path(odd_data, "study_records"),
            "-l",
            999,
            "--save",
            tmp_path / "x",
        )
        == 1
    )
    assert not (tmp_path / "x").exists()


def test_replay_loads_corrected_file_and_clears_quarantine(spark, wardlake, tmp_path):
    root = fhir.write_landing_files(
        tmp_path,
        fhir.make_landing_row(
            9, "a", fhir.bundle(fhir.condition(), fhir.condition(7, code=None))
        ),
    )
    assert (
        wardlake(
            "ingest", "--root", root, "--date", "2026-01-09", "--policy", "quarantine"
        )
        == 0
    )
    fhir.write_landing_files(
        tmp_path,
        fhir.make_landing_row(9, "a", fhir.bundle(fhir.condition(), fhir.condition(7))),
    )
    assert wardlake("replay", "--root", root, "--date", "2026-01-09") == 0
    namespace = Namespace(spark, tmp_path / "warehouse")
    assert (namespace["conditions"].row_count, namespace["quarantine"].row_count) == (
        2,
        0,
    )
