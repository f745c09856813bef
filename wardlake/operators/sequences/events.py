"""Coded events (``patient_id, event_time, code``) and the visits, transitions and vocabulary derived from them.

A patient's events are ordered by time, then code. The data may be heavily skewed towards one patient, so events are
first partitioned by day or hour, and only one row per day or hour enters a per-patient window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    first,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from wardlake.frames import create_local_df, alias_columns, union_all
from wardlake.functions.times import hours_since_epoch
from wardlake.operators.analytics.patients import (
    select_coded_events,
    get_diagnosis_events,
)
from wardlake.operators.skew import lookup_join, with_row_number

PAD, MASK = "[PAD]", "[MASK]"


def build_coded_events(
    observations: DataFrame,
    procedures: DataFrame,
    medications: DataFrame,
    conditions: DataFrame,
    encounters: DataFrame,
) -> DataFrame:
    """Union and deduplicate observations, procedures, medications and diagnoses that have a patient, time and code."""
    sources = [
        select_coded_events(observations, "effective_date"),
        select_coded_events(procedures, "procedure_date"),
        select_coded_events(medications, "started_at"),
        get_diagnosis_events(conditions, encounters),
    ]
    return union_all(sources).distinct()


def visits(events: DataFrame) -> DataFrame:
    """Group events into one row per patient and day, with its ``visit_number``, ``first_position`` and ``codes``."""
    daily_codes = events.groupBy(
        "patient_id", col("event_time").cast("date").alias("visit_date")
    ).agg(sort_array(collect_set(struct("event_time", "code")))["code"].alias("codes"))
    # Only the daily counts are shuffled by patient. The code arrays stay partitioned by patient and day.
    daily_counts = daily_codes.select(
        "patient_id", "visit_date", size("codes").alias("size")
    )
    running_window = (
        Window.partitionBy("patient_id")
        .orderBy("visit_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    visit_offsets = daily_counts.withColumns(
        {
            "visit_number": row_number().over(running_window),
            "first_position": F.sum("size").over(running_window) - col("size"),
        }
    )
    indexed = lookup_join(daily_codes, visit_offsets, ["patient_id", "visit_date"])
    return indexed.select(
        "patient_id", "visit_number", "visit_date", "first_position", "codes"
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Count the ``transitions`` from ``from_code`` to ``to_code`` between consecutive events of the same patient."""
    hourly_window = Window.partitionBy("patient_id", "hour").orderBy(
        "event_time", "code"
    )
    within_hour_pairs = events.withColumn(
        "hour", hours_since_epoch(col("event_time"))
    ).select(
        "patient_id",
        "hour",
        first("code")
        .over(hourly_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("opening_code"),
        col("code").alias("from_code"),
        lead("code").over(hourly_window).alias("to_code"),
    )
    next_hour_first_code = lead("opening_code").over(
        Window.partitionBy("patient_id").orderBy("hour")
    )
    cross_hour_pairs = within_hour_pairs.filter(col("to_code").isNull()).withColumn(
        "to_code", next_hour_first_code
    )
    return (
        within_hour_pairs.unionByName(cross_hour_pairs)
        .filter(col("to_code").isNotNull())
        .groupBy("from_code", "to_code")
        .agg(count("*").alias("transitions"))
    )


def with_transition_probability(counts: DataFrame) -> DataFrame:
    """Add each transition's probability given ``from_code``. A window partition has at most one row per code."""
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_code"))
    return counts.withColumn("probability", col("transitions") / outgoing_total)


def build_vocabulary(events: DataFrame, count_patients: bool = True) -> DataFrame:
    """Assign each code a ``token_id`` from 1 by descending frequency. Padding has id 0, and the mask has the last id.

    Counting each code's ``patients`` as well as its ``events`` costs an extra shuffle and is not needed for encoding.
    """
    aggregations = {"events": count("event_time")}
    if count_patients:
        aggregations["patients"] = count_distinct("patient_id")
    counts = events.groupBy("code").agg(
        lit(1).alias("section"), *alias_columns(aggregations)
    )
    special_tokens = create_local_df(
        events.sparkSession, [(PAD, 0), (MASK, 2)], "code string, section int"
    )
    ranked = with_row_number(
        union_all([counts, special_tokens]).fillna(0),
        ["section", desc("events"), "code"],
        "number",
    )
    return ranked.select(
        (col("number") - 1).cast("int").alias("token_id"), "code", *aggregations
    )


def get_mask_token_id(vocabulary: DataFrame) -> int:
    """Return the ``[MASK]`` token id, which is the highest id in the vocabulary."""
    return vocabulary.agg(F.max("token_id")).first()[0]
