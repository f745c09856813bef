"""Streaming results must match the batch SQL over all files despite restarts, late files and replayed micro-batches."""

import os
from datetime import datetime

import pytest

from tests import fhir
from tests.support import make_df, collect_rows_by_key, collect_rows
from wardlake.operators.analytics.patients import get_numeric_results
from wardlake.operators.ingestion.resources import PATIENT
from wardlake.streaming import bundles, labs


def test_incremental_ingestion_includes_empty_and_hidden_files(
    spark, namespace, tmp_path
):
    valid_bundle = fhir.bundle(fhir.patient())
    root = fhir.write_landing_files(
        tmp_path,
        fhir.make_landing_row(10, "sound", valid_bundle),
        fhir.make_landing_row(10, "empty", ""),
    )
    bundles.ingest_new_files(namespace, root, [PATIENT])
    partially_valid_bundle = fhir.bundle(fhir.patient(), fhir.patient(gender="F"))
    fhir.write_landing_files(
        tmp_path,
        fhir.make_landing_row(9, "_late", valid_bundle),
        fhir.make_landing_row(10, "half", partially_valid_bundle),
    )
    bundles.ingest_new_files(namespace, root, [PATIENT])

    assert namespace["patients"].read().count() == 2
    assert namespace["patients"].spec == PATIENT.table
    validation_results = collect_rows(namespace[bundles.LANDED_FILES.name].read())
    assert sorted(
        (row["file_path"].rpartition("/")[2], row["failed_rules"])
        for row in validation_results
    ) == [
        ("_late.json", []),
        ("empty.json", ["json"]),
        ("half.json", ["Patient.gender"]),
        ("sound.json", []),
    ]


def test_upsert_exposes_latest_result_per_key_in_sql_and_rewrites_only_affected_buckets(
    spark, namespace
):
    def upsert_and_read(day, value, patient_ids):
        observation = {
            "code": "LB-HR",
            "value": value,
            "effective_date": datetime(2025, 1, day),
            "file_source": "a",
        }
        batch_df = make_df(
            spark,
            "observations",
            [observation | {"patient_id": patient_id} for patient_id in patient_ids],
        )
        labs.upsert_results(table, get_numeric_results(batch_df))
        return {
            key: row["number"]
            for key, row in collect_rows_by_key(
                spark.table(namespace.register(table.name)), "patient_id"
            ).items()
        }

    table = namespace.ensure(labs.LATEST_LABS)
    initial_values = dict.fromkeys("abcdefghijklmnop", 60)
    assert upsert_and_read(5, "60", initial_values) == initial_values
    assert upsert_and_read(6, "99", "a") == initial_values | {"a": 99}
    assert len(table.history()[-1].removed) == 1 < len(table.segments())
    assert upsert_and_read(1, "80", "az") == initial_values | {"a": 99, "z": 80}
