"""Check jobs against hand-computed results on small synthetic inputs covering ties, nulls and boundary values."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, write_datasets
from wardlake.plans import discover_jobs


def hour(offset: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=offset)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [
        {"file_source": "a"} | dict(zip(columns.split(), row, strict=True))
        for row in values
    ]


def make_edge_rows(relation: str, *edges: tuple) -> list[dict]:
    return rows(
        "relation source_code target_code weight",
        *((relation, *edge, None)[:4] for edge in edges),
    )


def make_numbered_rows(id_column: str, columns: str, *values: tuple) -> list[dict]:
    return rows(
        f"{id_column} {columns}", *((row_id, *row) for row_id, row in enumerate(values))
    )


PATIENTS = rows(
    "patient_id gender birth_date death_date file_source",
    ("leap", "male", date(1900, 1, 1), None, "a"),
    ("leap", "female", date(2000, 2, 29), date(2010, 2, 28), "b"),
    ("unborn", None, date(2026, 1, 2), None, "a"),
    (None, "male", date(1950, 1, 1), None, "a"),
)
LAB_RESULTS = rows(
    "observation_id patient_id code value effective_date file_source",
    ("1", "leap", "LB-SBP", "150", hour(1), "z"),
    ("2", "leap", "LB-SBP", "140", hour(2), "a"),
    ("3", "leap", "LB-SBP", "99.5", hour(2), "b"),
    ("3", "leap", "LB-SBP", "120", hour(2), "b"),
    (None, "leap", "LB-SBP", " 88", hour(9), "b"),
    ("4", "leap", "LB-HR", "-1", hour(3), "a"),
    ("5", "unborn", "LB-HR", "60", None, "a"),
)
STAYS = rows(
    "patient_id encounter_id class_code period_start period_end",
    ("p", "week", "IMP", hour(0), None),
    ("p", "week", "IMP", hour(5), hour(168)),
    ("p", "longer", "IMP", hour(888), hour(1056.5)),
    ("p", "reversed", "IMP", hour(1777), hour(1776)),
    ("p", "visit", "AMB", hour(169), hour(170)),
    *[("q", "instant", "IMP", hour(3), hour(3))] * 2,
    (None, "nobody", "IMP", hour(0), hour(1)),
)
HIERARCHY = make_edge_rows(
    "is_a", ("a", "b"), ("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("a", "d")
)

# Maps each job name to its input datasets and expected output rows.
EXAMPLES = {
    "patient_summary": (
        {
            "patients": PATIENTS,
            "observations": LAB_RESULTS,
            "encounters": rows(
                "encounter_id patient_id period_start",
                ("e", "leap", hour(4)),
                (None, "leap", hour(1)),
            ),
        },
        [
            ("leap", "female", 10, "10-19", 1, 0, 4, 0, hour(1), hour(4)),
            ("unborn", *[None] * 3, 0, 0, 1, 0, None, None),
        ],
    ),
    "lab_panel": (
        {"observations": LAB_RESULTS},
        [("leap", 120.0, None, -1.0, None, None, None, hour(3))],
    ),
    "analytic_base": (
        {
            "patients": PATIENTS,
            "observations": LAB_RESULTS,
            "encounters": rows(
                "encounter_id period_start",
                ("e", hour(9)),
                ("e", hour(1)),
                ("f", hour(2)),
            ),
            "conditions": rows(
                "patient_id encounter_id code",
                ("leap", "e", "Z"),
                ("leap", "f", "B"),
                ("leap", "?", "A"),
            ),
            "medications": rows(
                "patient_id started_at code",
                ("leap", hour(1), "b"),
                ("leap", hour(1), "B"),
            ),
            "clinical_procedures": rows(
                "patient_id procedure_date code",
                ("leap", None, "P"),
                ("leap", hour(1), None),
            ),
        },
        [("leap", "10-19", "female", 120.0, "Z", "B", None), ("unborn", *[None] * 6)],
    ),
    "cohort_sizes": (
        {
            "knowledge_edges": make_edge_rows(
                "in_cohort",
                *[("x", "heart_and_brain")] * 2,
                ("y", "diabetic_retinopathy"),
            ),
            "conditions": rows(
                "condition_id patient_id code",
                ("1", "leap", "x"),
                ("1", "leap", "y"),
                ("2", None, "x"),
            ),
            "observations": LAB_RESULTS,
        },
        [
            ("leukemia_chemotherapy", 0, 0, 2_500_000, 0.0),
            ("diabetic_retinopathy", 1, 5, 3_000_000, 5 / 3_000_000),
            ("heart_and_brain", 1, 5, 4_500_000, 5 / 4_500_000),
        ],
    ),
    "domain_correlation": (
        {
            "patients": rows("patient_id", *zip("ppqrs")),
            "knowledge_edges": make_edge_rows(
                "in_domain", ("x", "eye"), ("y", "heart"), ("z", "none")
            ),
            "conditions": rows(
                "patient_id code",
                ("p", "x"),
                ("p", "x"),
                ("q", "x"),
                ("p", "y"),
                ("stranger", "z"),
            ),
        },
        [
            ("eye", "eye", 2, 1.0),
            ("heart", "heart", 1, 1.0),
            ("eye", "heart", 1, 1 / math.sqrt(3)),
            ("heart", "eye", 1, 1 / math.sqrt(3)),
            *((domain, "none", 0, None) for domain in ("eye", "heart", "none")),
            *(("none", domain, 0, None) for domain in ("eye", "heart")),
        ],
    ),
    "prolonged_stay_labels": (
        {"encounters": STAYS},
        [
            ("p", "week", hour(0), hour(168), 168.0, False),
            ("p", "longer", hour(888), hour(1056.5), 168.5, True),
            ("p", "reversed", hour(1777), hour(1776), None, None),
            ("q", "instant", hour(3), hour(3), 0.0, False),
        ],
    ),
    "readmission_labels": (
        {"encounters": STAYS},
        [
            ("p", "week", hour(168), hour(888), True),
            ("p", "longer", hour(1056.5), hour(1777), False),
            ("q", "instant", hour(3), None, False),
        ],
    ),
    "orphan_keys": (
        {
            "patients": PATIENTS,
            "encounters": rows("encounter_id patient_id", ("e", "Leap"), (None, None)),
            "conditions": rows(
                "patient_id encounter_id", ("leap", ""), ("leap", ""), (None, "e")
            ),
        },
        [
            ("encounters", "patient_id", "Leap", 1),
            ("conditions", "encounter_id", "", 2),
        ],
    ),
    "cross_catalog_join": (
        {
            "patients": PATIENTS,
            "patient_embeddings": make_numbered_rows(
                "embedding_id",
                "patient_id readmitted",
                ("leap", 1),
                ("leap", 0),
                ("leap", None),
                ("unborn", None),
                ("?", 1),
            ),
            "study_records": make_numbered_rows(
                "record_id",
                "age_group gender readmitted",
                (None, None, 1),
                ("0-9", "female", 0),
            ),
        },
        [
            (None, "female", 3, 0, 0.5, None),
            (None, None, 1, 1, None, 1.0),
            ("0-9", "female", 0, 1, None, 0.0),
        ],
    ),
    "k_anonymity_check": (
        {
            "study_records": make_numbered_rows(
                "record_id", "address_zip", *[(None,)] * 5, *[("",)] * 2
            )
        },
        [
            (2, 2, 2, 0, 0, 0.0, True),
            (5, 2, 2, 1, 2, 2 / 7, False),
            (10, 2, 2, 2, 7, 1.0, False),
        ],
    ),
    # The median is 100 and the median absolute deviation is 2, so outliers are more than 10.38 from the median.
    "sensitivity_classes": (
        {
            "study_records": make_numbered_rows(
                "record_id",
                "gender systolic_bp",
                *zip(
                    "aaaaabbb",
                    (98, 100, 100, 110.3, 89.6, 100, 102, math.nan),
                    strict=True,
                ),
            )
        },
        [
            *((record_id, 5, False, "medium") for record_id in range(4)),
            (4, 5, True, "high"),
            *((record_id, 3, False, "high") for record_id in (5, 6, 7)),
        ],
    ),
    "transition_matrix": (
        {
            "observations": rows(
                "patient_id code effective_date",
                *[("p", "a", hour(0))] * 2,
                ("p", "B", hour(0)),
                ("p", "a", hour(99)),
                ("p", "c", hour(99.5)),
                ("p", "undated", None),
                ("q", "alone", hour(100)),
            )
        },
        [("B", "a", 1, 1.0), ("a", "a", 1, 0.5), ("a", "c", 1, 0.5)],
    ),
    "taxonomy_closure": (
        {"knowledge_edges": HIERARCHY},
        [
            ("a", "b", 1),
            ("a", "c", 2),
            ("a", "d", 1),
            ("b", "c", 1),
            ("b", "d", 2),
            ("c", "b", 1),
            ("c", "d", 1),
        ],
    ),
    "taxonomy_rollup": (
        {
            "knowledge_edges": HIERARCHY,
            "conditions": rows("patient_id code", ("p", "a"), ("p", "c"), (None, "d")),
            "medications": rows(
                "patient_id code", ("p", "a"), ("q", "c"), ("q", "unknown")
            ),
        },
        [
            ("a", 1, 1, 1),
            ("b", 2, 2, 0),
            ("c", 2, 2, 2),
            ("d", 2, 2, 0),
            ("unknown", 1, 1, 1),
        ],
    ),
    "rule_violations": (
        {
            "knowledge_edges": make_edge_rows(
                "requires", ("cut", "x", 0.5), ("cut", "y"), ("scan", "z", 3.0)
            ),
            "encounters": rows("encounter_id period_start", ("e", hour(5))),
            "conditions": rows(
                "patient_id encounter_id code",
                ("p", "e", "y"),
                ("p", "?", "z"),
                ("q", "e", "x"),
            ),
            "clinical_procedures": rows(
                "patient_id code procedure_date",
                *[("p", "cut", hour(4))] * 2,
                ("p", "cut", hour(5)),
                ("p", "scan", hour(6)),
                ("p", "free", hour(0)),
                ("q", "cut", hour(5)),
            ),
        },
        [("p", 3, 2, 4.0, hour(4)), ("q", 1, 0, 0.0, None)],
    ),
    "drug_interactions": (
        {
            "knowledge_edges": make_edge_rows(
                "interacts_with",
                ("b", "a", 2.0),
                ("a", "b"),
                ("a", "a", 9.0),
                ("c", "a"),
            ),
            "medications": rows(
                "patient_id code started_at ended_at",
                ("p", "a", hour(0), hour(10)),
                ("p", "a", hour(0), None),
                ("p", "b", hour(0), hour(1)),
                ("p", "b", hour(7.5), hour(20)),
                ("p", "b", hour(10), hour(11)),
                ("p", "c", hour(5), hour(5)),
                ("q", "a", hour(8750), None),
                ("q", "c", hour(8755), None),
            ),
        },
        [
            ("p", "a", "b", 2, hour(0), 2.5, 2.0),
            ("q", "a", "c", 1, hour(8755), 5.0, None),
        ],
    ),
    "embedding_dimensions": (
        {
            "patients": PATIENTS,
            "conditions": rows(
                "condition_id patient_id code",
                *[("1", "leap", "DX-Z1")] * 2,
                ("2", "leap", "DX-B1"),
                (None, "leap", "DX-A"),
            ),
            "patient_embeddings": make_numbered_rows(
                "embedding_id",
                "patient_id age_group",
                ("leap", "10-19"),
                ("unborn", None),
            ),
        },
        [
            (0, "leap", "10-19", "DX-B", None, True),
            (1, "unborn", None, None, None, False),
        ],
    ),
    "outcome_cube": (
        {
            "patient_embeddings": make_numbered_rows(
                "embedding_id",
                "patient_id age_group readmitted",
                ("p", "0-9", 1),
                ("p", None, 0),
            )
        },
        [
            *(
                (grouping_id, "0-9", None, None, 1, 1, 1.0, None, None)
                for grouping_id in range(4)
            ),
            *(
                (grouping_id, None, None, None, 1, 1, 0.0, None, None)
                for grouping_id in range(4)
            ),
            *(
                (grouping_id, None, None, None, 2, 1, 0.5, None, None)
                for grouping_id in range(4, 8)
            ),
        ],
    ),
    "group_covariance": (
        {
            "patient_embeddings": make_numbered_rows(
                "embedding_id",
                "diagnosis_category embedding",
                (None, [1e5 + 1, 4.0] + [7.0] * 30),
                (None, [1e5 + 3, 0.0] + [7.0] * 30),
                (None, [1.0] * 31),
                ("one", [1.0] * 32),
            )
        },
        [
            row
            for a in range(32)
            for b in range(a, 32)
            for row in (
                (
                    None,
                    a,
                    b,
                    2,
                    {(0, 0): 2.0, (0, 1): -4.0, (1, 1): 8.0}.get((a, b), 0.0),
                ),
                ("one", a, b, 1, None),
            )
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected jobs concurrently, since jobs this small spend most of their time waiting."""
    jobs = discover_jobs()
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        name: write_datasets(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in job_names
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                lambda name: jobs[name](spark, data_dirs[name]).toArrow(), name
            )
            for name in job_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    actual = results[name].result()
    expected = [
        dict(zip(actual.column_names, row, strict=True)) for row in EXAMPLES[name][1]
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected))
