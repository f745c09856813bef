"""Inpatient stays and the prediction targets derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, stack, when

from wardlake.functions.times import hours_since_epoch, hours_between
from wardlake.operators.skew import lookup_join, with_preceding_aggregates
from wardlake.sources.scratch import materialize


def build_inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Return one row per patient and inpatient encounter, with its earliest start and latest end."""
    return (
        encounters.filter(col("class_code") == "IMP")
        .dropna(subset=["patient_id", "encounter_id"])
        .groupBy("patient_id", "encounter_id")
        .agg(
            F.min("period_start").alias("stay_start"),
            F.max("period_end").alias("stay_end"),
        )
    )


def label_prolonged(stays: DataFrame, threshold_days: float = 7) -> DataFrame:
    """Add ``stay_hours`` and a ``prolonged`` label for stays longer than ``threshold_days``.

    Both are null if the stay is still open or ends before it starts.
    """
    start = col("stay_start")
    end = col("stay_end")
    hours = when(start <= end, hours_between(start, end))
    return stays.withColumns(
        {"stay_hours": hours, "prolonged": hours > threshold_days * 24}
    )


def label_readmissions(stays: DataFrame, window_days: float = 30) -> DataFrame:
    """Label each completed stay with whether the patient was readmitted within ``window_days``.

    ``next_start`` is the first admission at or after discharge. It is found by combining each patient's admissions
    and discharges into one timeline and scanning it in reverse chronological order.
    """
    stays = materialize(stays)
    start = col("stay_start")
    end = col("stay_end")
    timeline = (
        stays.select(
            "patient_id",
            stack(lit(2), start, lit(1), end, lit(0)).alias("time", "admits"),
        )
        .dropna()
        .groupBy("patient_id", "time")
        .agg(F.sum("admits").alias("admissions"))
    )
    timeline = with_preceding_aggregates(
        timeline,
        ["patient_id"],
        -hours_since_epoch(col("time")),
        [desc("time")],
        later_start=(F.min, when(col("admissions") > 0, col("time"))),
    ).withColumnRenamed("time", "stay_end")

    discharges = lookup_join(
        stays.filter(start <= end), timeline, ["patient_id", "stay_end"]
    )
    # A zero-length stay starts at its discharge time and must not count as its own readmission.
    next_start = when(col("admissions") > (start == end).cast("int"), end).otherwise(
        col("later_start")
    )
    readmitted = (hours_between(end, next_start) <= window_days * 24).eqNullSafe(True)
    return discharges.select(
        "patient_id",
        "encounter_id",
        "stay_end",
        next_start.alias("next_start"),
        readmitted.alias("readmitted"),
    )
