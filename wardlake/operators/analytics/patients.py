"""Per-patient views of the clinical tables.

Every fact table is reduced with map-side partial aggregation before it is joined to another. This avoids skew: even a
patient with a third of all observations only adds the cost of scanning those rows.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, max_by, struct, when

from wardlake.frames import alias_columns, union_all
from wardlake.functions.clinical import (
    REPORT_DATE,
    age_group,
    age_in_years,
    code_category,
)
from wardlake.functions.numbers import is_plain_decimal
from wardlake.operators.skew import lookup_join

# Maps column name to observation code for each test in the standard panel.
LAB_PANEL = {
    "systolic_bp": "LB-SBP",
    "diastolic_bp": "LB-DBP",
    "pulse": "LB-HR",
    "white_cells": "LB-WBC",
    "platelets": "LB-PLT",
    "cognitive_score": "LB-COG",
}


def get_latest_demographics(
    patients: DataFrame, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each patient's ``gender``, ``age`` and ``age_group`` from their most recently loaded row."""
    latest = (
        patients.filter(col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            max_by(struct("gender", "birth_date", "death_date"), "file_source").alias(
                "row"
            )
        )
    )
    age = age_in_years(col("row.birth_date"), col("row.death_date"), as_of)
    return latest.select("patient_id", "row.gender", age.alias("age")).withColumn(
        "age_group", age_group(col("age"))
    )


def get_diagnosis_events(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return conditions as ``patient_id, event_time, code``, timestamped with their encounter's earliest start.

    Conditions with no encounter start time are dropped.
    """
    start_times = encounters.select("encounter_id", "period_start").dropna()
    start_times = start_times.groupBy("encounter_id").agg(
        F.min("period_start").alias("event_time")
    )
    diagnoses = (
        conditions.select("patient_id", "encounter_id", "code").dropna().distinct()
    )
    return lookup_join(diagnoses, start_times, ["encounter_id"], "inner").select(
        "patient_id", "event_time", "code"
    )


def select_coded_events(df: DataFrame, time_column: str) -> DataFrame:
    """Select ``patient_id, event_time, code``, dropping rows where any of them is null."""
    return df.select(
        "patient_id", col(time_column).alias("event_time"), "code"
    ).dropna()


def get_numeric_results(observations: DataFrame) -> DataFrame:
    """Return observations with a patient, code, date and plain decimal value, parsing the value into ``number``."""
    valid = observations.dropna(subset=["patient_id", "code", "effective_date"]).filter(
        is_plain_decimal(col("value"))
    )
    numeric_value = col("value").try_cast("double").alias("number")
    return valid.select(
        "patient_id", "code", "effective_date", "file_source", numeric_value
    )


def result_recency_key() -> Column:
    """Return a key that sorts ``get_numeric_results`` from oldest to latest: by time, then source file, then value."""
    return struct("effective_date", "file_source", "number")


def pivot_latest_results(
    observations: DataFrame, tests: Mapping[str, str] = LAB_PANEL
) -> DataFrame:
    """Pivot to one row per patient with each test's latest value and ``latest_at``. ``tests`` maps column to code."""
    latest = {
        name: F.max(when(col("code") == code, result_recency_key()))["number"]
        for name, code in tests.items()
    }
    return (
        get_numeric_results(observations.filter(col("code").isin(*tests.values())))
        .groupBy("patient_id")
        .agg(*alias_columns(latest), F.max("effective_date").alias("latest_at"))
    )


def summarise_patients(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    procedures: DataFrame,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return each patient's demographics, distinct record count per fact table, and first and last visit."""
    facts = {
        "encounter": encounters,
        "condition": conditions,
        "observation": observations,
        "procedure": procedures,
    }
    records = union_all(
        df.withColumns({"kind": lit(index), "id": col(f"{kind}_id")})
        for index, (kind, df) in enumerate(facts.items())
    )
    counts = {
        f"{kind}_count": count(when(col("kind") == index, col("id")))
        for index, kind in enumerate(facts)
    }
    totals = (
        records.filter(col("patient_id").isNotNull())
        .groupBy("patient_id", "kind", "id")
        .agg(
            F.min("period_start").alias("first_visit"),
            F.max("period_start").alias("last_visit"),
        )
        .groupBy("patient_id")
        .agg(
            *alias_columns(counts),
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
        )
    )
    return (
        get_latest_demographics(patients, as_of)
        .join(totals, "patient_id", "left")
        .fillna(0, list(counts))
    )


def build_slicing_input(
    patients: DataFrame,
    observations: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
    procedures: DataFrame,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return each patient's age group, gender, latest systolic BP, and first diagnosis, medication and procedure."""
    events = {
        "primary_diagnosis_code": diagnoses,
        "medication_code": select_coded_events(medications, "started_at"),
        "procedure_code": select_coded_events(procedures, "procedure_date"),
    }
    event = struct("event_time", "code")
    first_codes = (
        union_all(
            df.select("patient_id", event.alias(name)) for name, df in events.items()
        )
        .groupBy("patient_id")
        .agg(*(F.min(name)["code"].alias(name) for name in events))
    )
    systolic_bp = pivot_latest_results(
        observations, {"systolic_bp": LAB_PANEL["systolic_bp"]}
    ).drop("latest_at")
    demographics = get_latest_demographics(patients, as_of).select(
        "patient_id", "age_group", "gender"
    )
    return demographics.join(systolic_bp, "patient_id", "left").join(
        first_codes, "patient_id", "left"
    )


def get_most_frequent_category(
    df: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Return each patient's code category with the most distinct records, breaking ties by the smallest category."""
    return (
        df.dropna(subset=["patient_id", id_column, "code"])
        .groupBy("patient_id", code_category("code").alias(output_column))
        .agg((-count_distinct(id_column)).alias("rarity"))
        .groupBy("patient_id")
        .agg(F.min(struct("rarity", output_column))[output_column].alias(output_column))
    )
