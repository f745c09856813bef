"""Explicit schemas for the clinical tables and other datasets. The library never uses schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import trunc


@dataclass(frozen=True)
class Partitioning:
    """A partition field ``name``, derived from ``column`` by a ``month``, ``day`` or ``identity`` transform."""

    name: str
    transform: str
    column: str

    def __post_init__(self):
        if self.transform not in ("month", "day", "identity"):
            raise ValueError(f"unknown partition transform {self.transform!r}")

    @property
    def type(self) -> str:
        return "string" if self.transform == "identity" else "date"

    def of(self, value: Column) -> Column:
        value = value.cast(self.type)
        return trunc(value, "month") if self.transform == "month" else value


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its name, nullable columns with their SQL types, and partitioning."""

    name: str
    columns: Mapping[str, str]
    partitioning: tuple[Partitioning, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    def with_columns(self, **columns: str) -> "TableSpec":
        return replace(self, columns={**self.columns, **columns})

    def unpartitioned(self) -> "TableSpec":
        return replace(self, partitioning=())


PATIENTS = TableSpec(
    "patients",
    {
        "patient_id": "string",
        "birth_date": "date",
        "death_date": "date",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "address_city": "string",
        "address_state": "string",
        "address_zip": "string",
        "marital_status": "string",
        "mrn": "string",
        "file_source": "string",
    },
    (Partitioning("birth_month", "month", "birth_date"),),
)
ENCOUNTERS = TableSpec(
    "encounters",
    {
        "encounter_id": "string",
        "patient_id": "string",
        "status": "string",
        "class_code": "string",
        "class_display": "string",
        "period_start": "timestamp_ntz",
        "period_end": "timestamp_ntz",
        "file_source": "string",
    },
)
CONDITIONS = TableSpec(
    "conditions",
    {
        "condition_id": "string",
        "patient_id": "string",
        "encounter_id": "string",
        "clinical_status": "string",
        "condition_text": "string",
        "file_source": "string",
    },
)
OBSERVATIONS = TableSpec(
    "observations",
    {
        "observation_id": "string",
        "patient_id": "string",
        "encounter_id": "string",
        "observation_text": "string",
        "value": "string",
        "value_unit": "string",
        "effective_date": "timestamp_ntz",
        "file_source": "string",
    },
)
PROCEDURES = TableSpec(
    "clinical_procedures",
    {
        "procedure_id": "string",
        "patient_id": "string",
        "procedure_text": "string",
        "procedure_date": "timestamp_ntz",
        "file_source": "string",
    },
)
CLINICAL_TABLES = (PATIENTS, ENCOUNTERS, CONDITIONS, OBSERVATIONS, PROCEDURES)

MEDICATIONS = TableSpec(
    "medications",
    {
        "medication_id": "string",
        "patient_id": "string",
        "encounter_id": "string",
        "medication_text": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "file_source": "string",
        "code": "string",
    },
)
RETINAL_IMAGES = TableSpec(
    "retinal_images",
    {
        "image_id": "string",
        "patient_id": "string",
        "encounter_id": "string",
        "diagnosis_code": "string",
        "condition_text": "string",
        "modality": "string",
        "minio_path": "string",
        "generated_at": "timestamp_ntz",
    },
    (Partitioning("generated_day", "day", "generated_at"),),
)
LANDING_BUNDLES = TableSpec(
    "landing_bundles",
    {
        "file_path": "string",
        "landing_date": "date",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
)
STUDY_RECORDS = TableSpec(
    "study_records",
    {
        "record_id": "bigint",
        "subject_id": "bigint",
        "age": "int",
        "age_group": "string",
        "gender": "string",
        "marital_status": "string",
        "address_zip": "string",
        "systolic_bp": "double",
        "billing_cost": "double",
        "primary_diagnosis_code": "string",
        "medication_code": "string",
        "procedure_code": "string",
        "readmitted": "int",
    },
)
PATIENT_EMBEDDINGS = TableSpec(
    "patient_embeddings",
    {
        "embedding_id": "bigint",
        "patient_id": "string",
        "history_until": "timestamp_ntz",
        "age_group": "string",
        "diagnosis_category": "string",
        "medication_class": "string",
        "embedding": "array<float>",
        "readmitted": "int",
        "progressed": "int",
        "long_stay": "int",
    },
    (
        Partitioning("by_age_group", "identity", "age_group"),
        Partitioning("by_diagnosis_category", "identity", "diagnosis_category"),
        Partitioning("by_medication_class", "identity", "medication_class"),
    ),
)
IMAGE_FEATURES = TableSpec(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
KNOWLEDGE_EDGES = TableSpec(
    "knowledge_edges",
    {
        "source_code": "string",
        "relation": "string",
        "target_code": "string",
        "weight": "double",
    },
)
MODULE_FILES = TableSpec(
    "module_files",
    {
        "file_id": "bigint",
        "disease_name": "string",
        "attempt": "int",
        "submitted_at": "timestamp_ntz",
        "progression_json": "string",
        "module_json": "string",
        "run_stdout": "string",
        "run_stderr": "string",
    },
)
