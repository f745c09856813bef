"""Small edge-case datasets. All data is synthetic, including the deliberately corrupted documents.

Values are sampled from short lists, so nulls, ties, duplicate keys and duplicate rows occur in every combination.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests import fhir

PATIENTS = [fhir.uuid(i) for i in range(1, 13)]
PATIENT_IDS = [*PATIENTS, *[PATIENTS[0]] * 6, None, "", "unknown", f"{PATIENTS[1]} "]
ENCOUNTER_IDS = [*(f"visit-{i}" for i in range(60)), None, ""]
DIAGNOSIS_CODES = [
    "DX-A01.0",
    "DX-A01.1",
    "DX-A02.0",
    "DX-B01.0",
    "DX-B02.0",
    "DX-C01.0",
    "dx-a01.0",
    "DX-É",
    "D",
    "",
    None,
]
LAB_CODES = [
    "LB-SBP",
    "LB-SBP",
    "LB-DBP",
    "LB-HR",
    "LB-WBC",
    "LB-PLT",
    "LB-COG",
    "lb-hr",
    "Ａ",
    "\U0001d400",
    None,
]
PROCEDURE_CODES = ["PR-1", "PR-2", "PR-3", "PR-4", None]
DRUG_CODES = ["RX-A01.0", "RX-A02.0", "RX-B01.0", "RX-C01.0", None]
LAB_VALUES = [
    "120",
    "80.5",
    "-3",
    "007",
    "0.0",
    "<0.5",
    "7,2",
    "NaN",
    " 88",
    "1e3",
    "5.",
    "12\n",
    "٣",
    "",
    None,
]
AGE_GROUPS = ["30-39", "40-49", "40-49", "40-49", "100-109", "", None]
GENDERS = ["male", "female", "female", "other", "F", "", None]

_FIRST_DAY = datetime(2020, 3, 8, 2, 30)
TIMES = [
    *(
        _FIRST_DAY + timedelta(hours=hours)
        for hours in (0, 1, 2, 24, 48, 168, 169, 720, 721, 744, 888, 9000)
    ),
    datetime(2020, 3, 8, 23, 59, 59, 999_999),
    datetime(2020, 3, 9),
    datetime(1969, 12, 31, 23),
    datetime(2026, 1, 1),
    None,
]
SOURCES = [
    f"landing/2026-01-0{day}/{name}.json" for day in range(1, 8) for name in ("a", "B")
]


def generate_datasets() -> dict[str, list[dict]]:
    random = Random(7)
    builders = (
        landing_bundles,
        patients,
        encounters,
        conditions,
        observations,
        clinical_procedures,
        medications,
        retinal_images,
        study_records,
        patient_embeddings,
        knowledge_edges,
        module_files,
    )
    datasets = {builder.__name__: builder(random) for builder in builders}
    # Add a patient with only a diagnosis followed by the procedure that requires it, so any swap violates a rule.
    common_fields = {
        "patient_id": "orderly",
        "encounter_id": "orderly visit",
        "file_source": SOURCES[0],
    }
    datasets["encounters"].append(common_fields | {"period_start": TIMES[0]})
    datasets["conditions"].append(common_fields | {"code": "DX-C01.0"})
    datasets["clinical_procedures"].append(
        common_fields | {"code": "PR-2", "procedure_date": TIMES[4]}
    )
    # Add one patient at exactly the maximum trajectory length and another that exceeds it by one event.
    for length in (512, 513):
        observation_rows = _generate_rows(
            random,
            length,
            patient_id=[f"{length} events"],
            code=LAB_CODES[:6],
            file_source=SOURCES,
        )
        for i, row in enumerate(observation_rows):
            datasets["observations"].append(
                row | {"effective_date": _FIRST_DAY + timedelta(hours=i)}
            )
    return datasets


def _generate_rows(random: Random, count: int, **choices: list) -> list[dict]:
    return [
        {name: random.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _generate_fact_rows(
    random: Random, count: int, id_column: str, **choices: list
) -> list[dict]:
    ids = [*(f"id-{i}" for i in range(count // 2)), "", *[None] * 5]
    choices = {
        id_column: ids,
        "patient_id": PATIENT_IDS,
        "file_source": SOURCES,
        **choices,
    }
    rows = _generate_rows(random, count, **choices)
    return rows + random.choices(rows, k=count // 5)


def _generate_label(random: Random, latent_mean: float) -> int | None:
    return random.choice([*[int(random.gauss(latent_mean) > 0)] * 10, 2, None])


def patients(random: Random) -> list[dict]:
    birth_dates = [
        date(1980, 2, 29),
        date(1986, 1, 1),
        date(1986, 1, 2),
        date(1920, 7, 31),
        date(2026, 1, 2),
        None,
    ]
    death_dates = [
        date(2019, 2, 28),
        date(2020, 2, 28),
        date(1950, 1, 1),
        date(2030, 1, 1),
        None,
        None,
        None,
    ]
    rows = []
    for patient_id in [*PATIENTS[:10], None, "", PATIENTS[10][:35], "never seen"]:
        for source in random.sample(SOURCES, random.randint(1, 3)):
            (row,) = _generate_rows(
                random,
                1,
                birth_date=birth_dates,
                death_date=death_dates,
                gender=GENDERS,
                last_name=["Öz", None],
            )
            rows += [
                row | {"patient_id": patient_id, "file_source": source}
            ] * random.randint(1, 2)
    return rows


def encounters(random: Random) -> list[dict]:
    class_codes = ["IMP", "IMP", "IMP", "AMB", "imp", None]
    choices = {
        "encounter_id": ENCOUNTER_IDS[10:],
        "class_code": class_codes,
        "period_start": TIMES,
        "period_end": TIMES,
    }
    return _generate_fact_rows(random, 150, "encounter_id", **choices)


def conditions(random: Random) -> list[dict]:
    texts = [
        "Background diabetic retinopathy",
        "Background diabetic retinopathy ",
        "Severe non-proliferative diabetic retinopathy",
        "Retinopathy",
        "Hypertensive retinopathy",
        "Größenwahn",
        "",
        None,
    ]
    choices = {
        "clinical_status": ["active", "Active", "", None],
        "condition_text": texts,
        "code": DIAGNOSIS_CODES,
    }
    return _generate_fact_rows(
        random, 120, "condition_id", encounter_id=ENCOUNTER_IDS, **choices
    )


def observations(random: Random) -> list[dict]:
    choices = {
        "value": LAB_VALUES,
        "value_unit": ["mmHg", "", None],
        "effective_date": TIMES,
        "code": LAB_CODES,
    }
    texts = ["Pulse", "Pulse", "", None]
    return _generate_fact_rows(
        random,
        1500,
        "observation_id",
        encounter_id=ENCOUNTER_IDS,
        observation_text=texts,
        **choices,
    )


def clinical_procedures(random: Random) -> list[dict]:
    return _generate_fact_rows(
        random,
        80,
        "procedure_id",
        procedure_text=["Biopsy", ""],
        procedure_date=TIMES,
        code=PROCEDURE_CODES,
    )


def medications(random: Random) -> list[dict]:
    return _generate_fact_rows(
        random, 250, "medication_id", started_at=TIMES, ended_at=TIMES, code=DRUG_CODES
    )


def retinal_images(random: Random) -> list[dict]:
    rows = _generate_rows(
        random,
        60,
        patient_id=[patient_id for patient_id in PATIENT_IDS if patient_id is not None],
        encounter_id=ENCOUNTER_IDS[40:],
        diagnosis_code=DIAGNOSIS_CODES,
        condition_text=["Background diabetic retinopathy"],
        modality=["CFP", "oct", None],
        generated_at=TIMES,
        content=[b"\x89PNG one", b"\x89PNG two", b"\x89P", b"", None],
    )
    rows = [
        row | {"image_id": f"image-{i}", "minio_path": f"images/{i}.png"}
        for i, row in enumerate(rows)
    ]
    return rows + rows[:9]


def study_records(random: Random, count: int = 600) -> list[dict]:
    """Generate records where medication correlates with diagnosis and readmission with age. Other columns are independent."""
    rows = _generate_rows(
        random,
        count,
        subject_id=[*range(80), *[0] * 40, None],
        age=[*range(30, 50), 104, None],
        age_group=AGE_GROUPS,
        gender=GENDERS,
        marital_status=["Single"],
        address_zip=[*["01000"] * 8, "02000", "", None],
        systolic_bp=[
            *range(100, 140),
            120.5,
            0.0,
            -0.0,
            -1.0,
            999.0,
            math.nan,
            math.inf,
            None,
        ],
        billing_cost=[
            *range(0, 4000, 100),
            *[250.0] * 20,
            -50.0,
            9e9,
            math.nan,
            -math.inf,
            None,
        ],
        primary_diagnosis_code=DIAGNOSIS_CODES,
        procedure_code=PROCEDURE_CODES,
    )
    for row in rows:
        row["readmitted"] = _generate_label(random, ((row["age"] or 40) - 40) / 3)
    rows += _generate_rows(
        random,
        9,
        age_group=["0-9", "10-19"],
        gender=GENDERS,
        primary_diagnosis_code=DIAGNOSIS_CODES,
    )
    for i, row in enumerate(rows):
        correlated_drug = DRUG_CODES[
            DIAGNOSIS_CODES.index(row["primary_diagnosis_code"]) % len(DRUG_CODES)
        ]
        row |= {
            "record_id": i - 20,
            "medication_code": random.choice(
                [correlated_drug, correlated_drug, *DRUG_CODES[:1]]
            ),
        }
    return rows


def patient_embeddings(random: Random, count: int = 400) -> list[dict]:
    """Generate embeddings where each outcome correlates with one of the three highest-variance dimensions."""
    rows = _generate_rows(
        random,
        count,
        patient_id=[*PATIENTS, "", "unknown"],
        age_group=["30-39", "30-39", "30-39", "", None],
        diagnosis_category=["DX-A", "DX-A", "DX-B", 'odd/"=%', None],
        medication_class=["RX-A", "RX-A", "null", None],
    )
    for i, row in enumerate(rows):
        vector = [random.gauss(1, 8 / (dim + 1)) for dim in range(32)]
        row |= {"embedding_id": i - 10, "embedding": vector}
        for dim, outcome in enumerate(("readmitted", "progressed", "long_stay")):
            row[outcome] = _generate_label(random, (vector[dim] - 1) / 2)
    valid_vector = rows[-1]["embedding"]
    invalid_vectors = [
        None,
        [],
        valid_vector[1:],
        [*valid_vector, 0.0],
        *(
            [value, *valid_vector[1:]]
            for value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    for row, vector in zip(rows, [*invalid_vectors, valid_vector], strict=False):
        row["embedding"] = vector
    rows[-1]["diagnosis_category"] = "alone"
    return rows


def knowledge_edges(_: Random) -> list[dict]:
    ancestor_chain = ["DX-A01.0", *(f"level-{depth}" for depth in range(9)), "level-6"]
    edges = [
        *(
            (child, "is_a", parent, None)
            for child, parent in zip(ancestor_chain, ancestor_chain[1:], strict=False)
        ),
        ("DX-A01.0", "is_a", "level-0", 2.0),
        ("DX-A01.0", "is_a", "level-4", None),
        ("DX-A01.1", "is_a", "DX-A01.0", None),
        ("RX-A01.0", "is_a", "level-8", None),
        ("PR-1", "is_a", "PR-1", None),
        ("DX-A01.0", "in_domain", "heart", None),
        ("DX-A01.0", "in_domain", "heart", 1.0),
        ("DX-A01.0", "in_domain", "brain", None),
        ("DX-B01.0", "in_domain", "brain", None),
        ("DX-C01.0", "in_domain", "eye", None),
        ("never diagnosed", "in_domain", "skin", None),
        ("DX-A01.0", "in_cohort", "heart_and_brain", None),
        ("DX-A01.0", "in_cohort", "heart_and_brain", None),
        ("DX-A01.0", "in_cohort", "diabetic_retinopathy", None),
        ("DX-B01.0", "in_cohort", "diabetic_retinopathy", None),
        ("DX-B02.0", "in_cohort", "another study", None),
        ("PR-1", "requires", "DX-A01.0", 0.5),
        ("PR-1", "requires", "DX-B01.0", None),
        ("PR-2", "requires", "DX-C01.0", 3.0),
        ("PR-2", "requires", "DX-C01.0", 2.0),
        ("PR-3", "requires", "PR-3", 0.25),
        ("RX-A01.0", "interacts_with", "RX-B01.0", 1.0),
        ("RX-B01.0", "interacts_with", "RX-A01.0", 2.0),
        ("RX-C01.0", "interacts_with", "RX-A01.0", None),
        ("RX-A02.0", "interacts_with", "RX-A02.0", 3.0),
    ]
    return [
        dict(
            zip(("source_code", "relation", "target_code", "weight"), edge, strict=True)
        )
        for edge in edges
    ]


def landing_bundles(_: Random) -> list[dict]:
    valid_bundle = fhir.bundle(
        *fhir.make_clinical_resources(), fhir.medication_request()
    )
    tolerated_resources = [
        fhir.patient(
            2,
            birthDate="1984",
            gender=None,
            name=[],
            address=None,
            identifier=[],
            maritalStatus={},
        ),
        fhir.patient(
            2,
            birthDate="1984-02",
            name=[{"given": []}],
            deceasedDateTime="2020-12-31T23:30:00-05:00",
        ),
        fhir.patient(
            40, name=[{"family": 'Žofie   "Q"'}], deceasedDateTime="2021-02-30"
        ),
        fhir.encounter(
            subject={"reference": "Patient/1"}, period={"start": "2021", "end": "soon"}
        ),
        fhir.condition(
            encounter=None, clinicalStatus={"coding": []}, code={"text": ""}
        ),
        fhir.observation(
            valueQuantity={"value": 7.0}, subject={"reference": "x urn:uuid:urn:uuid:9"}
        ),
        fhir.observation(
            valueQuantity={"value": None},
            valueCodeableConcept=fhir.concept("Yes", "LA-1"),
        ),
        fhir.observation(
            valueQuantity=None,
            effectiveDateTime="2021-13-01",
            component=[{"valueQuantity": {}}],
        ),
        fhir.procedure(performedPeriod=None, performedDateTime="2021-03-15"),
        {
            "resourceType": "Organization",
            "name": "Clinic",
            "address": {"city": "Eastwick"},
        },
        {
            "resourceType": "Location",
            "code": [{"text": "ward"}],
            "subject": "none",
            "class": "B",
            "period": 3,
        },
        {"resourceType": "patient"},
        {"id": "without a type"},
    ]
    payloads_by_day = {
        9: [
            valid_bundle,
            valid_bundle,
            fhir.bundle(*tolerated_resources),
            fhir.bundle(*reversed(tolerated_resources), indent=None),
        ],
        10: [
            "",
            " \n",
            valid_bundle[:-30],
            valid_bundle + valid_bundle,
            f"Here it is: {valid_bundle}",
            valid_bundle.replace('"', "'"),
            f"{valid_bundle}}}",
        ],
        11: [
            "{}",
            "[]",
            "null",
            "7",
            '{"entry": null}',
            '{"entry": []}',
            '{"entry": [{}, null, {"resource": null}]}',
        ],
        12: [
            valid_bundle,
            fhir.bundle(
                fhir.condition(code={"coding": []}),
                fhir.procedure(id=None, subject=None, code=None),
            ),
        ],
        13: [
            valid_bundle,
            fhir.bundle(
                fhir.patient(id="short", birthDate="1990-02-30", gender="F"),
                fhir.patient(id=None),
            ),
        ],
        14: [
            fhir.bundle(
                fhir.encounter(period={"start": "2021-03-14T25:00:00Z"}),
                fhir.medication_request(subject=None),
            )
        ],
        15: [
            fhir.bundle(
                fhir.patient(3),
                fhir.observation(),
                fhir.observation(),
                fhir.medication_request(authoredOn=None),
            )
        ],
    }
    return [
        fhir.make_landing_row(day, f"file {i}", text)
        for day, texts in payloads_by_day.items()
        for i, text in enumerate(texts)
    ]


def module_files(random: Random) -> list[dict]:
    state_names = ["Start", "Wait", "Treat", "End", "Ünused", "two words"]
    targets = [*state_names, *state_names, "end", "End ", "", 7, None]

    def generate_list_field(make_item, max_items: int = 3) -> object:
        """Return a list of generated items, occasionally substituting a null or a value of the wrong type."""
        items = [
            random.choice([make_item(), make_item(), make_item(), None, "item"])
            for _ in range(random.randint(0, max_items))
        ]
        return random.choice([items, items, items, items, None, "text", {}])

    def sample_fields(**fields: object) -> dict:
        return {name: value for name, value in fields.items() if random.random() < 0.75}

    def generate_transition() -> dict:
        probability = random.choice(
            [0.5, 0.5, 0.25, 1, 0, -0.1, 1.5, "0.5", True, None]
        )
        return sample_fields(
            transition=random.choice(targets), distribution=probability
        )

    def generate_code() -> dict:
        system = random.choice(["LOINC", "SNOMED-CT", "loinc", 4, None])
        return sample_fields(
            system=system, code=random.choice(["1-8", 44054006, "44054006", 1.5, None])
        )

    def generate_state() -> object:
        fields = sample_fields(
            type=random.choice(
                ["Initial", "Terminal", "Delay", "Procedure", "initial", 3, None]
            ),
            codes=generate_list_field(generate_code),
            direct_transition=random.choice(targets),
            distributed_transition=generate_list_field(generate_transition),
            complex_transition=generate_list_field(
                lambda: sample_fields(
                    condition={}, distributions=generate_list_field(generate_transition)
                ),
                2,
            ),
            chronic=random.choice([True, "true", None]),
            remarks=None,
        )
        return random.choice([*[fields] * 9, None, [], "text"])

    def generate_stage() -> dict:
        return sample_fields(
            min_age=random.choice([0, -1, 120, None]),
            max_age=random.choice([120.5, 60, 999]),
            duration_mean=random.choice([0, -0.5, 3]),
            duration_unit=random.choice(["days", "Years", "", None]),
            transitions=[
                sample_fields(probability=random.choice([0, 1, 1.01, -2, None]))
                for _ in range(2)
            ],
        )

    valid_module = {
        "name": "sound",
        "states": {
            "A": {"type": "Initial", "direct_transition": "B"},
            "B": {"type": "Terminal"},
        },
    }
    valid_json = json.dumps(valid_module)
    malformed_modules = [None, "", "null", "[]", "{}", '{"name": 1, "states": []}']
    malformed_modules += [
        valid_json[:-2],
        f"Here it is: {valid_json}",
        f"{valid_json} Done.",
    ]
    fuzzed_modules = [
        json.dumps(
            {
                **sample_fields(name="drawn", extra=1),
                "states": {
                    name: generate_state()
                    for name in random.sample(state_names, num_states)
                },
            }
        )
        for num_states in [0, *[1, 3, 5, 6] * 10]
    ]
    stdout_lines = [
        "STATE Start",
        "STATE End ",
        "STATE two words",
        "CODE LOINC 1-8",
        "CODE LOINC 44054006",
        "PATIENT 1",
    ]
    stdout_lines += [
        "PATIENTS",
        "patient 2",
        "Terminal\r",
        "STATE Wait\r",
        " STATE Treat",
        "",
    ]
    return [
        {
            "file_id": file_id,
            "disease_name": random.choice(["gout", "Gout", "sepsis", "asthma"]),
            "attempt": random.choice([0, 1, 5, 6]),
            "submitted_at": random.choice(TIMES[:3]),
            "module_json": module_json,
            "progression_json": random.choice(
                [
                    *[json.dumps({"stages": [generate_stage(), generate_stage()]})] * 9,
                    None,
                    "{",
                    "{}",
                ]
            ),
            "run_stdout": random.choice(
                [
                    *[
                        "".join(
                            f"{line}\n" for line in random.choices(stdout_lines, k=9)
                        )
                    ]
                    * 5,
                    "",
                    None,
                ]
            ),
            "run_stderr": random.choice(
                ["ERROR one\nerror two\nan ERROR\nERROR one\n", "", None]
            ),
        }
        for file_id, module_json in enumerate(
            [valid_json, valid_json, valid_json, *malformed_modules, *fuzzed_modules]
        )
    ]
