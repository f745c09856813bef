"""Builders for FHIR resources and landing files. All people and personal details are synthetic test data."""

import json
from datetime import date, datetime
from pathlib import Path


def uuid(number: int) -> str:
    return f"00000000-0000-4000-8000-{number:012d}"


def make_reference(number: int) -> dict:
    return {"reference": f"urn:uuid:{uuid(number)}"}


def concept(text: str, code: str) -> dict:
    return {
        "text": text,
        "coding": [
            {"system": "local", "code": code, "display": "not the text"},
            {"code": "second"},
        ],
    }


def patient(number: int = 1, **members: object) -> dict:
    return {
        "resourceType": "Patient",
        "id": uuid(number),
        "birthDate": "1971-03-09",
        "gender": "female",
        "name": [
            {"family": "Quillon", "given": ["Maren", "Ilse"]},
            {"family": "Earlier"},
        ],
        "address": [
            {"city": "Eastwick", "state": "Northshire", "postalCode": "01234"},
            {"city": "Elsewhere"},
        ],
        "maritalStatus": {"text": "Widowed"},
        "identifier": [{"value": "record-7"}, {"value": "other"}],
        **members,
    }


def _make_event_resource(resource_type: str, number: int, members: dict) -> dict:
    return {
        "resourceType": resource_type,
        "id": uuid(number),
        "subject": make_reference(1),
        "encounter": make_reference(2),
        **members,
    }


def encounter(number: int = 2, **members: object) -> dict:
    period = {"start": "2021-03-14T02:30:00-04:00", "end": "2021-03-14T08:00:00.25Z"}
    defaults = {
        "status": "finished",
        "class": {"code": "IMP", "display": "inpatient"},
        "period": period,
    }
    return _make_event_resource("Encounter", number, defaults | members)


def condition(number: int = 3, **members: object) -> dict:
    defaults = {
        "code": concept("Gout", "DX-M10.0"),
        "clinicalStatus": {"coding": [{"code": "resolved"}]},
    }
    return _make_event_resource("Condition", number, defaults | members)


def observation(number: int = 4, **members: object) -> dict:
    defaults = {
        "code": concept("Pulse", "LB-HR"),
        "valueQuantity": {"value": 64, "unit": "/min"},
        "effectiveDateTime": "2021-03-14T02:30:00",
    }
    return _make_event_resource("Observation", number, defaults | members)


def procedure(number: int = 5, **members: object) -> dict:
    defaults = {
        "code": concept("Joint aspiration", "PR-1001"),
        "performedPeriod": {"start": "2021-03-15"},
    }
    return _make_event_resource("Procedure", number, defaults | members)


def medication_request(number: int = 6, **members: object) -> dict:
    defaults = {
        "medicationCodeableConcept": concept("Tablet", "RX-M04.0"),
        "authoredOn": "2021-03-15T09:00:00+01:00",
        "dispenseRequest": {"validityPeriod": {"end": "2021-04"}},
    }
    return _make_event_resource("MedicationRequest", number, defaults | members)


def make_clinical_resources(number: int = 1) -> list[dict]:
    """Build one valid resource for each of the five clinical types."""
    return [
        builder(number)
        for builder in (patient, encounter, condition, observation, procedure)
    ]


def bundle(*resources: dict, indent: int | None = 1) -> str:
    return json.dumps(
        {
            "resourceType": "Bundle",
            "entry": [{"resource": resource} for resource in resources],
        },
        indent=indent,
    )


def make_landing_row(day: int, name: str, content: str) -> dict:
    """Build a ``landing_bundles`` row for the given day in January 2026."""
    return {
        "file_path": f"landing/2026-01-{day:02d}/{name}.json",
        "landing_date": date(2026, 1, day),
        "landed_at": datetime(2026, 1, day, 6),
        "content": content,
    }


def write_landing_files(root: Path, *files: dict) -> str:
    for file in files:
        path = root / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["content"], encoding="utf-8")
    return str(root)
