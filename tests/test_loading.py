from dataclasses import replace

import pytest

from tests import fhir
from tests.support import (
    make_df,
    collect_rows_by_key,
    collect_rows,
    stopping_before_commit,
    collect_sorted_values,
)
from wardlake.operators import quality
from wardlake.operators.ingestion import loading, merging
from wardlake.operators.ingestion.resources import (
    CLINICAL_TYPES,
    CONDITION,
    PATIENT,
    FieldMapping,
    ResourceType,
)
from wardlake.schemas import CLINICAL_TABLES, TableSpec

VALID_BUNDLE = fhir.bundle(*fhir.make_clinical_resources())
MISSING_CODE_BUNDLE = fhir.bundle(fhir.condition(code=None))
TWO_TYPES = (PATIENT, CONDITION)


def files(spark, *file_specs):
    return make_df(
        spark, "landing_bundles", [fhir.make_landing_row(*spec) for spec in file_specs]
    )


def count_stored_rows(namespace, resource_types=CLINICAL_TYPES):
    return [
        namespace[resource_type.table.name].read().count()
        for resource_type in resource_types
    ]


def test_failed_table_rolls_back_and_skips_remaining_tables_for_load_date(
    spark, namespace
):
    landing_df = files(
        spark,
        (9, "a", VALID_BUNDLE),
        (9, "b", MISSING_CODE_BUNDLE),
        (10, "a", fhir.bundle(fhir.condition(8))),
    )
    batches = loading.load_table_by_table(namespace, landing_df)

    assert [batch.status for batch in batches[:5]] == [
        "committed",
        "committed",
        "rolled_back",
        "not_run",
        "not_run",
    ]
    assert [batch.status for batch in batches[5:]] == [
        "skipped",
        "skipped",
        "committed",
        "skipped",
        "skipped",
    ]
    assert batches[2].failed_rules == ["not_null on condition_text"]
    assert (
        [batch.table_rows for batch in batches[5:]]
        == count_stored_rows(namespace)
        == [1, 1, 1, 0, 0]
    )

    rolled_back_snapshot, current_snapshot = namespace["conditions"].history()
    assert current_snapshot.parent_id is None
    assert collect_sorted_values(
        namespace["conditions"].read(rolled_back_snapshot.snapshot_id), "condition_text"
    ) == ["Gout", None]


@pytest.mark.parametrize(
    "load",
    [
        loading.load_table_by_table,
        loading.load_atomically,
        loading.load_with_quarantine,
    ],
)
def test_interrupted_load_commits_nothing_and_rerun_loads_only_new_files(
    spark, namespace, load
):
    namespace.create_missing([*CLINICAL_TABLES, loading.QUARANTINE])
    with stopping_before_commit():
        load(namespace, files(spark, (9, "a", VALID_BUNDLE)), TWO_TYPES)
    assert not any(namespace[name].history() for name in namespace.table_names())

    load(namespace, files(spark, (9, "a", VALID_BUNDLE)), TWO_TYPES)
    load(
        namespace,
        files(
            spark, (9, "a", VALID_BUNDLE), (9, "late", fhir.bundle(fhir.condition()))
        ),
        TWO_TYPES,
    )
    assert count_stored_rows(namespace, TWO_TYPES) == [1, 2]
    assert len(namespace["patients"].history()) == 1


def test_rejected_date_can_be_reloaded_after_correction(spark, namespace):
    batches = loading.load_atomically(
        namespace,
        files(spark, (9, "a", VALID_BUNDLE), (9, "b", MISSING_CODE_BUNDLE)),
        TWO_TYPES,
    )
    assert [(batch.status, batch.failing_rows) for batch in batches] == [
        ("rejected", 0),
        ("rejected", 1),
    ]
    assert count_stored_rows(namespace, TWO_TYPES) == [0, 0]

    loading.load_atomically(
        namespace,
        files(spark, (9, "a", VALID_BUNDLE), (9, "b", VALID_BUNDLE)),
        TWO_TYPES,
    )
    assert count_stored_rows(namespace, TWO_TYPES) == [2, 2]
    assert (
        namespace["patients"].history()[0].committed_at
        == namespace["conditions"].history()[0].committed_at
    )


def test_each_resource_is_either_published_or_quarantined(spark, namespace):
    mixed_bundle = fhir.bundle(
        {"resourceType": "Claim"},
        *fhir.make_clinical_resources(),
        fhir.patient(id="short", gender="F")
    )
    quarantine = loading.load_with_quarantine(
        namespace,
        files(spark, (9, "mixed", mixed_bundle), (9, "cut", VALID_BUNDLE[:-9])),
    )
    assert count_stored_rows(namespace) == [1, 1, 1, 1, 1]
    assert {
        row["entry_index"]: (row["resource_id"], row["reasons"])
        for row in collect_rows(quarantine.read())
    } == {
        -1: (None, ["json"]),
        6: ("short", ["gender", "id_length"]),
    }


def test_rule_tolerance_applies_to_checked_rows_only(spark, namespace):
    lenient_type = replace(
        PATIENT, rules=[quality.in_set("gender", "gender", ["female"], mostly=0.5)]
    )
    genders_by_day = {9: ["female", "F"], 10: ["female", "F", "F", None, None]}
    file_specs = (
        (
            day,
            "a",
            fhir.bundle(
                *(fhir.patient(gender=gender) for gender in genders_by_day[day])
            ),
        )
        for day in genders_by_day
    )
    batches = loading.load_atomically(
        namespace, files(spark, *file_specs), [lenient_type]
    )
    assert [batch.status for batch in batches] == ["committed", "rejected"]


def test_loads_custom_resource_type(spark, namespace):
    immunization_type = ResourceType(
        "Immunization",
        TableSpec(
            "immunizations",
            {"immunization_id": "string", "vaccine": "string", "file_source": "string"},
        ),
        {
            "immunization_id": FieldMapping("id"),
            "vaccine": FieldMapping("vaccineCode.text", "vaccineCode.coding[].code"),
        },
        [quality.not_null("vaccine", "vaccine")],
    )
    resource = {
        "resourceType": "Immunization",
        "id": "1",
        "vaccineCode": {"coding": [{"code": "VX-1"}]},
    }
    loading.load_table_by_table(
        namespace,
        files(spark, (9, "a", fhir.bundle(resource))),
        [PATIENT, immunization_type],
    )
    assert collect_sorted_values(namespace["immunizations"].read(), "vaccine") == [
        "VX-1"
    ]


def test_populates_code_column_added_by_schema_evolution(spark, namespace):
    namespace.ensure(CONDITION.table).alter(add={"code": "string"})
    loading.load_atomically(
        namespace, files(spark, (9, "a", VALID_BUNDLE)), [CONDITION]
    )
    assert collect_sorted_values(namespace["conditions"].read(), "code") == ["DX-M10.0"]


def test_patient_upsert_is_order_independent(spark, namespace):
    older_file = (9, "a", fhir.bundle(fhir.patient(1, gender="male"), fhir.patient(2)))
    newer_file = (
        10,
        "a",
        fhir.bundle(fhir.patient(1, gender="other"), fhir.patient(1, gender=None)),
    )
    table = namespace.ensure(merging.CURRENT_PATIENTS)
    merging.merge_patients(table, files(spark, newer_file))
    with stopping_before_commit():
        merging.merge_patients(table, files(spark, older_file))
    assert table.read().count() == 1

    merged = collect_rows_by_key(
        merging.merge_patients(table, files(spark, older_file)), "patient_id"
    )
    outcomes = [(row["gender"], row["action"]) for _, row in sorted(merged.items())]
    assert outcomes == [(None, "kept"), ("female", "inserted")]
    rows_before = collect_rows_by_key(table.read(), "patient_id")
    merging.merge_patients(table, files(spark, older_file, newer_file))
    assert collect_rows_by_key(table.read(), "patient_id") == rows_before


@pytest.mark.parametrize(
    "load",
    [
        loading.load_table_by_table,
        loading.load_atomically,
        loading.load_with_quarantine,
        loading.replay_mended,
    ],
)
def test_corrected_resource_is_loaded_once_and_removed_from_quarantine(
    spark, namespace, load
):
    invalid_bundle = fhir.bundle(
        fhir.condition(1, code=None), fhir.condition(1), fhir.condition(2)
    )
    landing_df = files(
        spark,
        (9, "a", invalid_bundle),
        (9, "cut", VALID_BUNDLE[:-9]),
        (9, "never", MISSING_CODE_BUNDLE),
    )
    quarantine = loading.load_with_quarantine(namespace, landing_df, [CONDITION])

    corrected_bundle = fhir.bundle(
        fhir.condition(1, code={"text": "Mended"}), fhir.condition(1), fhir.condition(2)
    )
    corrected_df = files(spark, (9, "a", corrected_bundle), (9, "cut", VALID_BUNDLE))
    with stopping_before_commit():
        load(namespace, corrected_df, [CONDITION])
    assert (namespace["conditions"].row_count, quarantine.row_count) == (2, 3)
    for _ in range(2):
        load(namespace, corrected_df, [CONDITION])
        assert collect_sorted_values(
            namespace["conditions"].read(), "condition_text"
        ) == ["Gout", "Gout", "Gout", "Mended"]
        assert collect_sorted_values(quarantine.read(), "file_path") == [
            "landing/2026-01-09/never.json"
        ]


def test_quarantine_updates_reasons_and_retains_entries_when_file_is_malformed(
    spark, namespace
):
    def load_and_get_reasons(content):
        quarantine = loading.load_with_quarantine(
            namespace, files(spark, (9, "a", content)), [PATIENT]
        )
        return collect_sorted_values(quarantine.read(), "reasons")

    assert load_and_get_reasons(fhir.bundle(fhir.patient(id="short", gender="F"))) == [
        ["gender", "id_length"]
    ]
    assert load_and_get_reasons("{") == [["gender", "id_length"], ["json"]]
    assert load_and_get_reasons(fhir.bundle(fhir.patient(id="short"))) == [
        ["id_length"]
    ]


@pytest.mark.parametrize("tail", ['],"x":[1', "]}", ",{}", '],"complete":true}'])
def test_json_with_trailing_content_is_quarantined(spark, namespace, tail):
    quarantine = loading.load_with_quarantine(
        namespace, files(spark, (9, "a", VALID_BUNDLE + tail)), [CONDITION]
    )
    assert (
        namespace["conditions"].row_count,
        collect_sorted_values(quarantine.read(), "reasons"),
    ) == (0, [["json"]])
