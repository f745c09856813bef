"""Retinal imaging metadata: build image requests, register images and link them to visits."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    lower,
    sort_array,
    when,
    xxhash64,
)

from wardlake.frames import union_all
from wardlake.functions.draws import seeded_bits, uniform
from wardlake.functions.mappings import map_lookup
from wardlake.operators.skew import lookup_join
from wardlake.schemas import RETINAL_IMAGES
from wardlake.sources.namespace import Namespace
from wardlake.sources.scratch import materialize, materialize_with_metric
from wardlake.sources.versioned import VersionedTable

# Imaging service prompts, keyed by diagnosis text.
PROMPTS_BY_TEXT = {
    "Background diabetic retinopathy": "Retinal photograph, mild NPDR, few microaneurysms, hard exudates",
    "Moderate non-proliferative diabetic retinopathy": (
        "OCT B-scan, moderate NPDR, intraretinal fluid, cotton wool spots"
    ),
    "Severe non-proliferative diabetic retinopathy": "Retinal photograph, severe NPDR, venous beading, IRMA",
    "Proliferative diabetic retinopathy with new vessels": "CFP, proliferative DR, neovascularization of the disc",
}
DEFAULT_PROMPT = "Retinal fundus photograph"

SPLIT_FRACTIONS = {"train": 0.8, "val": 0.1, "test": 0.1}
MAX_BROADCAST_IMAGES = 5_000_000


def filter_by_phrase(
    conditions: DataFrame, phrase: str, ignore_case: bool = False
) -> DataFrame:
    """Return the conditions whose ``condition_text`` contains ``phrase``."""
    text = col("condition_text")
    return conditions.filter(
        lower(text).contains(phrase.lower()) if ignore_case else text.contains(phrase)
    )


def image_prompt(
    diagnosis: Column, prompts: Mapping[str, str] = PROMPTS_BY_TEXT
) -> Column:
    """Look up the prompt for a diagnosis by exact match, falling back to ``DEFAULT_PROMPT``."""
    return coalesce(map_lookup(diagnosis, prompts), lit(DEFAULT_PROMPT))


def build_image_requests(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """One prompt for each pair of a diabetic retinopathy diagnosis and a stored row of its patient."""
    diagnoses = filter_by_phrase(conditions, "diabetic retinopathy").select(
        "patient_id", "encounter_id", "condition_text"
    )
    matched_df = diagnoses.join(patients.select("patient_id"), "patient_id")
    return matched_df.withColumn("prompt", image_prompt(col("condition_text")))


def register_images(namespace: Namespace, incoming_df: DataFrame) -> VersionedTable:
    """Append metadata for images that are not yet registered, deduplicated by ``image_id``."""
    table = namespace.ensure(RETINAL_IMAGES)
    images = incoming_df.select(*RETINAL_IMAGES.columns).dropDuplicates(["image_id"])
    table.append(
        materialize(
            images.join(table.read().select("image_id"), "image_id", "left_anti")
        )
    )
    return table


def assign_splits(
    df: DataFrame, key: str, seed: int, fractions: Mapping[str, float] = SPLIT_FRACTIONS
) -> DataFrame:
    """Assign a deterministic ``split`` from the key and seed, so it is stable as other rows are added or removed."""
    if abs(sum(fractions.values()) - 1) > 1e-9:
        raise ValueError("the shares must add up to 1")
    draw = uniform(seeded_bits(seed, "split", key))
    *bounds, (last_split, _) = zip(
        fractions, accumulate(fractions.values()), strict=True
    )
    return df.withColumn(
        "split",
        coalesce(
            *(when(draw < upper, name) for name, upper in bounds), lit(last_split)
        ),
    )


def link_to_visits(
    images: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    broadcast_limit: int = MAX_BROADCAST_IMAGES,
) -> DataFrame:
    """Enrich images that have a diagnosis code with the visit's start, findings and whether it recorded that diagnosis.

    Facts are aggregated per visit before the join to images. With at most ``broadcast_limit`` images, their visit key
    hashes are broadcast to prefilter the fact tables, which avoids shuffling unrelated visits.
    """
    join_keys = ["patient_id", "encounter_id"]
    coded_df = images.filter(col("diagnosis_code").isNotNull()).select(
        "image_id", "diagnosis_code", "minio_path", *join_keys
    )
    coded_df, image_count = materialize_with_metric(coded_df.distinct(), count("*"))
    facts = union_all(
        [
            encounters.select(*join_keys, "period_start"),
            conditions.select(*join_keys, col("code").alias("diagnosis")),
            observations.select(*join_keys, col("code").alias("finding")),
        ]
    ).dropna(subset=join_keys)
    if image_count <= broadcast_limit:
        visit_hashes = broadcast(
            coded_df.select(xxhash64(*join_keys).alias("imaged_visit"))
        )
        facts = facts.join(
            visit_hashes, xxhash64(*join_keys) == col("imaged_visit"), "left_semi"
        )
    visits = facts.groupBy(*join_keys).agg(
        F.min("period_start").alias("visit_start"),
        collect_set("diagnosis").alias("diagnoses"),
        sort_array(collect_set("finding")).alias("findings"),
    )
    return lookup_join(coded_df, visits, join_keys).select(
        "image_id",
        "diagnosis_code",
        "patient_id",
        "minio_path",
        "visit_start",
        array_contains("diagnoses", col("diagnosis_code"))
        .eqNullSafe(True)
        .alias("diagnosed"),
        coalesce("findings", array()).alias("findings"),
    )
