"""Classifier inputs: point-in-time patient features at each admission, and outcome labels for the stay.

Stays are never joined to full event histories. Each event is assigned once, to the patient's next admission. Cumulative
sums over admissions then give each stay its full history, so the cost stays linear however many stays a patient has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from wardlake.frames import alias_columns, union_all
from wardlake.functions.clinical import age_group, age_in_years, code_category
from wardlake.functions.times import hours_since_epoch
from wardlake.operators.analytics.patients import (
    select_coded_events,
    get_diagnosis_events,
)
from wardlake.operators.analytics.stays import (
    build_inpatient_stays,
    label_prolonged,
    label_readmissions,
)
from wardlake.operators.sequences.encoders import (
    EMBEDDING_DIM,
    FIXED_POINT_SCALE,
    random_code_vector,
)
from wardlake.operators.skew import (
    lookup_join,
    with_preceding_aggregates,
    with_row_number,
)
from wardlake.schemas import PATIENT_EMBEDDINGS
from wardlake.sources.scratch import materialize

STAY_EMBEDDINGS = PATIENT_EMBEDDINGS.with_columns(
    encounter_id="string", events="bigint"
)
_CATEGORIES = ("diagnosis_category", "medication_class")
_AXIS_COLUMNS = [f"axis_{axis}" for axis in range(EMBEDDING_DIM)]
_ADMISSION_KEYS = ["patient_id", "history_until"]


def build_stay_embeddings(
    encounters: DataFrame,
    patients: DataFrame,
    observations: DataFrame,
    procedures: DataFrame,
    medications: DataFrame,
    conditions: DataFrame,
    seed: int,
) -> DataFrame:
    """Build one ``STAY_EMBEDDINGS`` row per completed inpatient stay from the events strictly before admission.

    The embedding is the mean of those events' code vectors, or null if there are none. The vectors are random rather
    than fitted, since fitting on the tables would leak future events into earlier embeddings. ``progressed`` requires
    external follow-up data and is left null.
    """
    stays = materialize(build_inpatient_stays(encounters))
    labelled = label_prolonged(stays).join(
        label_readmissions(stays), ["patient_id", "encounter_id"]
    )
    labelled = labelled.selectExpr(
        "patient_id",
        "encounter_id",
        "stay_start AS history_until",
        "int(readmitted)",
        "int(prolonged) AS long_stay",
    )
    indexed = with_row_number(
        materialize(labelled), ["patient_id", "encounter_id"], "embedding_id"
    )

    sources = [
        select_coded_events(observations, "effective_date"),
        select_coded_events(procedures, "procedure_date"),
        select_coded_events(medications, "started_at").withColumn(
            "medication_class", code_category("code")
        ),
        get_diagnosis_events(conditions, encounters).withColumn(
            "diagnosis_category", code_category("code")
        ),
    ]
    events = union_all(sources).groupBy("patient_id", "event_time", "code")
    events = materialize(
        events.agg(*alias_columns({name: F.max(name) for name in _CATEGORIES}))
    )
    histories = _aggregate_histories(
        events, indexed.select(*_ADMISSION_KEYS).distinct(), seed
    )

    birth_dates = patients.groupBy("patient_id").agg(
        max_by("birth_date", "file_source").alias("birth_date")
    )
    age = age_in_years(col("birth_date"), lit(None), col("history_until").cast("date"))
    enriched = lookup_join(
        lookup_join(indexed, histories, _ADMISSION_KEYS), birth_dates, ["patient_id"]
    )
    derived_cols = {"age_group": age_group(age), "progressed": lit(None).cast("int")}
    return enriched.withColumns(derived_cols).select(*STAY_EMBEDDINGS.columns)


def _aggregate_histories(
    events: DataFrame, admissions: DataFrame, seed: int
) -> DataFrame:
    """Compute each admission's count of prior ``events``, their most frequent categories and their ``embedding``."""
    timeline = union_all(
        [events, admissions.withColumn("event_time", col("history_until"))]
    )
    # Sort by descending time, with events first on ties, so an admission is only assigned strictly earlier events.
    reverse_order = -hours_since_epoch(col("event_time")), [
        desc("event_time"),
        isnull("code"),
    ]
    assigned_events = with_preceding_aggregates(
        timeline,
        ["patient_id"],
        *reverse_order,
        history_until=(F.min, col("history_until")),
    )
    assigned_events = materialize(
        assigned_events.dropna(subset=["code", "history_until"])
    )

    sum_cols = {
        "events": lit(1),
        **dict(zip(_AXIS_COLUMNS, random_code_vector("code", seed), strict=True)),
    }
    aggregations = {name: (F.sum, col(name)) for name in sum_cols} | {
        name: (F.min, col(name)) for name in _CATEGORIES
    }
    contributions = union_all(
        [
            assigned_events.select(*_ADMISSION_KEYS, *alias_columns(sum_cols)),
            _running_category_counts(assigned_events),
        ]
    )
    increments = contributions.groupBy(*_ADMISSION_KEYS).agg(
        *alias_columns(
            {name: agg_func(name) for name, (agg_func, _) in aggregations.items()}
        )
    )
    admission_timeline = union_all(
        [materialize(increments), admissions.withColumn("is_asked", lit(True))]
    )
    order = hours_since_epoch(col("history_until")), ["history_until", "is_asked"]
    mean_vector = array(
        *(
            (col(axis) / col("events") / FIXED_POINT_SCALE).cast("float")
            for axis in _AXIS_COLUMNS
        )
    )
    return (
        with_preceding_aggregates(
            admission_timeline, ["patient_id"], *order, **aggregations
        )
        .filter("is_asked")
        .select(
            *_ADMISSION_KEYS,
            zeroifnull("events").alias("events"),
            *alias_columns({name: col(name)["category"] for name in _CATEGORIES}),
            when(col("events") > 0, mean_vector).alias("embedding"),
        )
    )


def _running_category_counts(assigned_events: DataFrame) -> DataFrame:
    """Emit each category's cumulative count when it increases, negated so that a running minimum yields the mode."""
    categories = assigned_events.unpivot(
        _ADMISSION_KEYS, list(_CATEGORIES), "kind", "category"
    ).dropna()
    counts = materialize(categories.groupBy(categories.columns).count())
    order = hours_since_epoch(col("history_until")), ["history_until"]
    counts = with_preceding_aggregates(
        counts, ["patient_id", "kind", "category"], *order, before=(F.sum, col("count"))
    )
    sort_key = struct(
        (-col("count") - zeroifnull("before")).alias("rarity"), "category"
    )
    return counts.select(
        *_ADMISSION_KEYS,
        *alias_columns(
            {name: when(col("kind") == name, sort_key) for name in _CATEGORIES}
        ),
    )
