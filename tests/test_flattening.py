import json
from datetime import date, datetime
from random import Random

import pytest

from tests import fhir
from tests.support import (
    make_df,
    collect_rows_by_key,
    collect_rows,
    collect_sorted_values,
)
from wardlake.operators.ingestion import resources
from wardlake.operators.ingestion.bundles import flatten, count_resources

SOURCE = "landing/2026-01-09/0.json"
FOREIGN_KEYS = {"patient_id": fhir.uuid(1), "encounter_id": fhir.uuid(2)}
EXPECTED = {
    "Patient": {
        "patient_id": fhir.uuid(1),
        "birth_date": date(1971, 3, 9),
        "death_date": None,
        "first_name": "Maren",
        "last_name": "Quillon",
        "gender": "female",
        "address_city": "Eastwick",
        "address_state": "Northshire",
        "address_zip": "01234",
        "marital_status": "Widowed",
        "mrn": "record-7",
    },
    "Encounter": {
        **FOREIGN_KEYS,
        "status": "finished",
        "class_code": "IMP",
        "class_display": None,
        "period_start": datetime(2021, 3, 14, 6, 30),
        "period_end": datetime(2021, 3, 14, 8, 0, 0, 250_000),
    },
    "Condition": {
        **FOREIGN_KEYS,
        "condition_id": fhir.uuid(3),
        "clinical_status": "resolved",
        "condition_text": "Gout",
    },
    "Observation": {
        **FOREIGN_KEYS,
        "observation_id": fhir.uuid(4),
        "observation_text": "Pulse",
        "value": "64",
        "value_unit": "/min",
        "effective_date": datetime(2021, 3, 14, 2, 30),
    },
    "Procedure": {
        "procedure_id": fhir.uuid(5),
        "patient_id": fhir.uuid(1),
        "procedure_text": "Joint aspiration",
        "procedure_date": datetime(2021, 3, 15),
    },
}


def make_landing_df(spark, *contents):
    return make_df(
        spark,
        "landing_bundles",
        [fhir.make_landing_row(9, str(i), text) for i, text in enumerate(contents)],
    )


@pytest.mark.parametrize("kind", resources.CLINICAL_TYPES, ids=lambda kind: kind.name)
def test_resource_flattens_to_row_matching_table_schema(spark, kind):
    bundle = fhir.bundle(
        fhir.patient(),
        fhir.encounter(),
        fhir.condition(),
        fhir.observation(),
        fhir.procedure(),
    )
    flattened_df = flatten(make_landing_df(spark, bundle), kind)
    assert flattened_df.dtypes == list(kind.table.columns.items())
    assert collect_rows(flattened_df) == [EXPECTED[kind.name] | {"file_source": SOURCE}]


def test_observation_value_is_verbatim_quantity_or_concept_code(spark):
    literals = ["120", "7.0", "7.10", "0.0001", "-0", "1e3", "12345678901234567890.5"]
    template = fhir.bundle(fhir.observation(valueQuantity={"value": "NUMBER"}))
    coded_bundle = fhir.bundle(
        fhir.observation(
            valueQuantity=None, valueCodeableConcept=fhir.concept("Yes", "LA-1")
        )
    )
    landing_df = make_landing_df(
        spark,
        coded_bundle,
        *(template.replace('"NUMBER"', literal) for literal in literals),
    )
    assert collect_sorted_values(
        flatten(landing_df, resources.OBSERVATION), "value"
    ) == sorted([*literals, "LA-1"])


def test_text_that_looks_like_a_quantity_is_unchanged(spark):
    text = 'noted as "value": 7.10, twice'
    landing_df = make_landing_df(
        spark, fhir.bundle(fhir.observation(code={"text": text}))
    )
    assert collect_sorted_values(
        flatten(landing_df, resources.OBSERVATION), "observation_text"
    ) == [text]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    clinic = {
        "resourceType": "Organization",
        "name": "Clinic",
        "address": {"city": "Eastwick", "line": ["1"]},
    }
    malformed_patient = fhir.patient(
        2,
        name="Just text",
        address={"city": "Flat", "gender": "male"},
        maritalStatus=["x"],
    )
    landing_df = make_landing_df(
        spark, fhir.bundle(clinic, malformed_patient, fhir.patient())
    )
    rows = collect_rows_by_key(flatten(landing_df, resources.PATIENT), "patient_id")
    assert rows[fhir.uuid(1)] == EXPECTED["Patient"] | {"file_source": SOURCE}
    non_null_fields = {
        name: value for name, value in rows[fhir.uuid(2)].items() if value is not None
    }
    assert non_null_fields.keys() == {
        "patient_id",
        "birth_date",
        "gender",
        "mrn",
        "file_source",
    }
    assert non_null_fields["gender"] == "female"


def test_flattening_fuzzed_resources_matches_python_reference(spark):
    rng = Random(11)

    def fuzz(value):
        """Corrupt a JSON value by shuffling its keys and randomly replacing objects and arrays with other values."""
        if isinstance(value, dict | list) and rng.random() < 0.15:
            return rng.choice(
                [
                    "text",
                    "",
                    7,
                    True,
                    None,
                    [],
                    {},
                    ["text"],
                    [[value]],
                    {"inner": value},
                ]
            )
        if isinstance(value, dict):
            return {
                name: fuzz(value[name]) for name in rng.sample(list(value), len(value))
            }
        return [fuzz(item) for item in value] if isinstance(value, list) else value

    def resolve_path(value, path):
        for segment in path:
            if segment == "[]":
                value = value[0] if isinstance(value, list) and value else None
            else:
                value = value.get(segment) if isinstance(value, dict) else None
        return value

    bundles = [
        [fuzz(fhir.patient(3 * bundle_index + offset)) for offset in range(3)]
        for bundle_index in range(150)
    ]
    paths = {
        name: field.paths[0]
        for name, field in resources.PATIENT.members.items()
        if not field.convert
    }
    patients = [
        resource
        for bundle in bundles
        for resource in bundle
        if resolve_path(resource, ["resourceType"]) == "Patient"
    ]
    flattened_df = flatten(
        make_landing_df(spark, *(fhir.bundle(*bundle) for bundle in bundles)),
        resources.PATIENT,
    )
    rows = collect_rows_by_key(flattened_df, "patient_id")
    assert len(rows) == len(patients)
    for patient in patients:
        for name, path in paths.items():
            actual = rows[patient["id"]][name]
            expected = resolve_path(patient, path)
            assert (
                actual if isinstance(expected, str | None) else json.loads(actual)
            ) == expected


def test_malformed_json_yields_no_partial_resources(spark):
    bundle = fhir.bundle(fhir.patient(1), fhir.patient(2))
    # Deliberately corrupted documents.
    corrupted = [
        bundle[:-40],
        bundle[:-1],
        bundle + bundle,
        f"{bundle}}}",
        f"{bundle} x",
        f'{bundle},"more":1',
        "",
    ]
    counts = collect_rows_by_key(
        count_resources(make_landing_df(spark, bundle, "{}", *corrupted)),
        "resource_type",
    )
    assert {name: (row["files"], row["resources"]) for name, row in counts.items()} == {
        "Patient": (1, 2),
        "(empty)": (1, 0),
        "(unreadable)": (len(corrupted), 0),
    }
