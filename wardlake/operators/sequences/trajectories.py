"""Build trajectories: one row per patient with their earliest events, up to the model's maximum sequence length."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wardlake.functions.draws import seeded_bits, uniform
from wardlake.operators.skew import lookup_join

MAX_LENGTH = 512
MASK_RATE = 0.15


def build_trajectories(
    events: DataFrame,
    vocabulary: DataFrame | None = None,
    requirements: DataFrame | None = None,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Aggregate each patient's events into ordered ``codes``, their ``length``, a ``truncated`` flag and ``visits``.

    A visit is the ``start`` and ``length`` of one day's codes; ``history_from`` and ``history_until`` are the first and
    last retained event times. Passing ``vocabulary`` adds ``token_ids`` (null for unknown codes), and passing
    ``requirements`` adds the ``rules`` that apply to the trajectory's codes.

    Spark pushes window limits below 1,000 down to the map side, so long histories are truncated before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy("patient_id").orderBy("event_time", "code")
    )
    # Keep one extra event to detect truncation.
    first_events = events.withColumn("number", row_number).filter(
        col("number") <= max_length + 1
    )
    fields, extra_aggs = ["event_time", "code"], []
    if vocabulary is not None:
        first_events = lookup_join(
            first_events,
            vocabulary.filter(col("events") > 0).select("code", "token_id"),
            ["code"],
        )
        fields.append("token_id")
    if requirements is not None:
        rules = requirements.select(
            "code", struct("code", "justified_by", "penalty").alias("rule")
        )
        first_events = lookup_join(first_events, rules, ["code"])
        extra_aggs.append(array_distinct(collect_list("rule")).alias("rules"))

    aggregated = first_events.groupBy("patient_id").agg(
        F.slice(sort_array(collect_list(struct(*fields))), 1, max_length).alias(
            "events"
        ),
        (count("*") > max_length).alias("truncated"),
        *extra_aggs,
    )
    derived_columns = {
        "codes": col("events.code"),
        "length": size("events"),
        "history_from": element_at("events", 1)["event_time"],
        "history_until": element_at("events", -1)["event_time"],
        "starts": expr(
            "filter(sequence(0, size(events) - 1),"
            " i -> i = 0 OR to_date(events[i].event_time) != to_date(events[i - 1].event_time))"
        ),
        **({} if vocabulary is None else {"token_ids": col("events.token_id")}),
    }
    visits_sql = "transform(starts, (start, i) -> struct(start, coalesce(get(starts, i + 1), length) - start AS length))"
    return (
        aggregated.withColumns(derived_columns)
        .withColumn("visits", expr(visits_sql))
        .drop("events", "starts")
    )


def count_trajectory_transitions(trajectories: DataFrame) -> DataFrame:
    """Count the ``transitions`` for each consecutive (``from_code``, ``to_code``) pair within trajectories."""
    bigrams = arrays_zip(
        col("codes").alias("from_code"),
        F.slice("codes", 2, col("length")).alias("to_code"),
    )
    return (
        trajectories.select(inline(bigrams))
        .filter(col("to_code").isNotNull())
        .groupBy("from_code", "to_code")
        .agg(count("*").alias("transitions"))
    )


def pad_ids(ids: Column, max_length: int = MAX_LENGTH) -> Column:
    """Right-pad ``ids`` with zeros to ``max_length``."""
    return concat(ids, array_repeat(lit(0), max_length - size(ids)))


def position_ids(length: Column) -> Column:
    return sequence(lit(0), length - 1)


def mask(
    tokens: Column,
    mask_token: object,
    seed: int,
    *keys: str,
    rate: float = MASK_RATE,
    no_target: object = None
) -> tuple[Column, Column]:
    """Mask each position with probability ``rate`` and return the masked tokens and their targets.

    The targets hold the original token at masked positions and ``no_target`` elsewhere.
    """

    def is_masked(position: Column) -> Column:
        return uniform(seeded_bits(seed, "mask", *keys, position)) < rate

    return (
        transform(
            tokens,
            lambda token, position: when(is_masked(position), mask_token).otherwise(
                token
            ),
        ),
        transform(
            tokens,
            lambda token, position: when(is_masked(position), token).otherwise(
                no_target
            ),
        ),
    )
