"""Definitions of the ingested FHIR resource types. To support a new type, just add a ``ResourceType``."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, struct

from wardlake import schemas
from wardlake.functions.clinical import linked_id
from wardlake.functions.times import iso_date, iso_timestamp
from wardlake.operators.quality import SUITES, Rule


class FieldMapping:
    """Source mapping for a column: the first non-null value in ``paths``, read as a string and passed to ``convert``.

    Paths use dot notation, and ``[]`` selects the first element of an array. With no paths, the column is null.
    Set ``numeric`` when the first path holds a JSON number, to preserve its digits exactly as written.
    """

    def __init__(
        self,
        *paths: str,
        convert: Callable[[Column], Column] | None = None,
        numeric: bool = False
    ):
        self.paths = [path.replace("[]", ".[]").split(".") for path in paths]
        self.convert = convert
        self.numeric = numeric

    def of(self, resource: Column) -> Column:
        candidates = [_extract_path(resource, path) for path in self.paths] or [
            lit(None).cast("string")
        ]
        raw_value = coalesce(*candidates) if len(candidates) > 1 else candidates[0]
        return self.convert(raw_value) if self.convert else raw_value


def _extract_path(value: Column, path: Sequence[str]) -> Column:
    for part in path:
        value = get(value, 0) if part == "[]" else value[part]
    return value


@dataclass(frozen=True)
class ResourceType:
    """A FHIR ``resourceType`` with its target table, column mappings and data quality rules."""

    name: str
    table: schemas.TableSpec
    members: Mapping[str, FieldMapping]
    rules: Sequence[Rule]

    def flatten(self, resource: Column, file_path: Column) -> Column:
        """Flatten a resource into a struct with the target table's columns."""
        columns = {
            name: mapping.of(resource)
            for name, mapping in self.members.items()
            if name in self.table.columns
        }
        columns["file_source"] = file_path
        return struct(*(columns[name].alias(name) for name in self.table.columns))

    def with_code(self) -> "ResourceType":
        """Return this type with a trailing ``code`` column from its first coding, if it has a mapping for one."""
        return (
            replace(self, table=self.table.with_columns(code="string"))
            if "code" in self.members
            else self
        )


_ID = FieldMapping("id")
_SUBJECT = FieldMapping("subject.reference", convert=linked_id)
_ENCOUNTER = FieldMapping("encounter.reference", convert=linked_id)
_TEXT = FieldMapping("code.text")
_CODE = FieldMapping("code.coding[].code")

PATIENT = ResourceType(
    "Patient",
    schemas.PATIENTS,
    {
        "patient_id": _ID,
        "birth_date": FieldMapping("birthDate", convert=iso_date),
        "death_date": FieldMapping("deceasedDateTime", convert=iso_date),
        "first_name": FieldMapping("name[].given[]"),
        "last_name": FieldMapping("name[].family"),
        "gender": FieldMapping("gender"),
        "address_city": FieldMapping("address[].city"),
        "address_state": FieldMapping("address[].state"),
        "address_zip": FieldMapping("address[].postalCode"),
        "marital_status": FieldMapping("maritalStatus.text"),
        "mrn": FieldMapping("identifier[].value"),
    },
    SUITES["patients"],
)
ENCOUNTER = ResourceType(
    "Encounter",
    schemas.ENCOUNTERS,
    {
        "encounter_id": _ID,
        "patient_id": _SUBJECT,
        "status": FieldMapping("status"),
        "class_code": FieldMapping("class.code"),
        "class_display": FieldMapping(),
        "period_start": FieldMapping("period.start", convert=iso_timestamp),
        "period_end": FieldMapping("period.end", convert=iso_timestamp),
    },
    SUITES["encounters"],
)
CONDITION = ResourceType(
    "Condition",
    schemas.CONDITIONS,
    {
        "condition_id": _ID,
        "patient_id": _SUBJECT,
        "encounter_id": _ENCOUNTER,
        "clinical_status": FieldMapping("clinicalStatus.coding[].code"),
        "condition_text": _TEXT,
        "code": _CODE,
    },
    SUITES["conditions"],
)
OBSERVATION = ResourceType(
    "Observation",
    schemas.OBSERVATIONS,
    {
        "observation_id": _ID,
        "patient_id": _SUBJECT,
        "encounter_id": _ENCOUNTER,
        "observation_text": _TEXT,
        "value": FieldMapping(
            "valueQuantity.value", "valueCodeableConcept.coding[].code", numeric=True
        ),
        "value_unit": FieldMapping("valueQuantity.unit"),
        "effective_date": FieldMapping("effectiveDateTime", convert=iso_timestamp),
        "code": _CODE,
    },
    SUITES["observations"],
)
PROCEDURE = ResourceType(
    "Procedure",
    schemas.PROCEDURES,
    {
        "procedure_id": _ID,
        "patient_id": _SUBJECT,
        "procedure_text": _TEXT,
        "procedure_date": FieldMapping("performedPeriod.start", convert=iso_timestamp),
        "code": _CODE,
    },
    SUITES["clinical_procedures"],
)
MEDICATION_REQUEST = ResourceType(
    "MedicationRequest",
    schemas.MEDICATIONS,
    {
        "medication_id": _ID,
        "patient_id": _SUBJECT,
        "encounter_id": _ENCOUNTER,
        "medication_text": FieldMapping("medicationCodeableConcept.text"),
        "started_at": FieldMapping("authoredOn", convert=iso_timestamp),
        "ended_at": FieldMapping(
            "dispenseRequest.validityPeriod.end", convert=iso_timestamp
        ),
        "code": FieldMapping("medicationCodeableConcept.coding[].code"),
    },
    SUITES["medications"],
)

# Listed in load order: parent tables come before the tables that reference them.
CLINICAL_TYPES = (PATIENT, ENCOUNTER, CONDITION, OBSERVATION, PROCEDURE)
