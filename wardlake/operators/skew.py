"""Skew-resistant joins, running aggregates, row numbering and medians.

A window partitioned by a key sends all of that key's rows to one task, and Spark's exact ``median`` collects a group's
distinct values in one buffer. These operators produce the same results without either bottleneck.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.frames import create_local_df, alias_columns, union_all
from wardlake.sources.scratch import materialize

MEDIAN_BUFFER_VALUES = 100_000
NARROW_BROADCAST_ROWS = 200_000
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 100
_MAX_SALTS = 10_000
_GRID_STEPS = 500
_SKETCH_ACCURACY = 2 * _GRID_STEPS
# The median bounds span up to four grid steps, and each bound may be off by half a step.
_NARROWING_FACTOR = _GRID_STEPS // 5


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` onto ``rows`` using null-safe equality on ``keys``.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits skewed
    partitions. Splitting requires both inputs to come directly from a shuffle, which is not the case for a plain join
    against an aggregate on the same key. A null-safe join shuffles on its own derived keys, so it always qualifies.

    AQE detects skew by compressed size, so it can miss exact duplicates. Deduplicate first where possible.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_by: Column | str,
    how: str = "left",
    broadcast_rows: int = 0,
) -> DataFrame:
    """Run ``lookup_join`` with hot keys salted. ``lookup_df`` is read several times, so it should be materialized.

    Its ``count_col`` column holds each key's row count in ``rows``. A bounded set of the hottest keys is broadcast;
    their rows are salted by the hash of ``salt_by``, and their ``lookup_df`` row is replicated for each salt. A key
    that falls outside the limit is no more frequent than any of those, so it has at most 1/10,000 of the rows.

    If ``lookup_df`` has at most ``broadcast_rows`` rows, it is broadcast instead. Enable this only for narrow rows.
    """
    if broadcast_rows and lookup_df.count() <= broadcast_rows:
        return lookup_join(rows, broadcast(lookup_df), keys, how)
    hot_keys = (
        lookup_df.filter(col(count_col) > _ROWS_PER_SALT)
        .orderBy(desc(count_col), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    salt_counts = broadcast(
        hot_keys.select(
            *keys,
            least(ceil(col(count_col) / _ROWS_PER_SALT), lit(_MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted_rows = lookup_join(rows, salt_counts, keys).withColumn(
        "_salt", pmod(xxhash64(salt_by), num_salts)
    )
    replicated_lookup = lookup_join(lookup_df, salt_counts, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(
        salted_rows.drop("_salts"),
        replicated_lookup.drop("_salts"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    **measures: tuple[Callable[[Column | str], Column], Column],
) -> DataFrame:
    """For each ``name=(F.sum | F.min | F.max, value)``, add that aggregate over the preceding rows of the same key.

    ``block`` splits a key's rows into contiguous ranges and must be non-decreasing in ``order_by`` order. Each block
    is scanned independently, prefixed with a carry-in row that aggregates all earlier blocks. The per-key window
    therefore processes only one row per block. ``rows`` is read twice.
    """
    aggregates = {name: agg_func(name) for name, (agg_func, _) in measures.items()}
    rows = rows.withColumns(
        {"_block": block, **{name: value for name, (_, value) in measures.items()}}
    )

    def build_running_aggregates(
        partition_cols: Sequence[str], *order_cols: Column | str
    ) -> dict[str, Column]:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: aggregate.over(preceding_window)
            for name, aggregate in aggregates.items()
        }

    block_aggregates = rows.groupBy(*keys, "_block").agg(*alias_columns(aggregates))
    carry_in_rows = block_aggregates.withColumns(
        build_running_aggregates(keys, "_block")
    ).dropna(how="all", subset=list(measures))
    return (
        union_all(
            [
                rows.withColumn("_is_row", lit(True)),
                carry_in_rows.withColumn("_is_row", lit(False)),
            ]
        )
        .withColumns(build_running_aggregates([*keys, "_block"], "_is_row", *order_by))
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_index_per_key(
    rows: DataFrame, keys: Sequence[str], output_col: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based index per key in ``order_by`` order, breaking ties arbitrarily.

    Rows are materialized with their partition ID, so blocks are stable across task retries and even exact duplicates
    need not be shuffled to a single task.
    """
    materialized = materialize(rows.withColumn("_task", spark_partition_id()))
    indexed = with_preceding_aggregates(
        materialized,
        keys,
        struct(*order_by, "_task"),
        [],
        **{output_col: (F.sum, lit(1))},
    )
    return indexed.withColumn(output_col, zeroifnull(output_col)).drop("_task")


def with_chunk_id(
    rows: DataFrame, keys: Sequence[str], output_col: str, chunk_size: int
) -> DataFrame:
    """Add a zero-based chunk ID that splits each key's rows into chunks of at most ``chunk_size``.

    Rows are counted per key first. If no key exceeds ``chunk_size``, every ID is 0 and the rows are not shuffled.
    """
    if (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(col("_rows") > chunk_size)
        .isEmpty()
    ):
        return rows.withColumn(output_col, lit(0).cast("long"))
    return with_index_per_key(rows, keys, output_col).withColumn(
        output_col, floor(col(output_col) / chunk_size)
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global one-based row number in ``order_by`` order, using a range-partitioned sort and partition offsets."""
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled, so materialize the rows to fix them before anything depends on them.
    sorted_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )

    offsets, running_count = [], 0
    for partition_id, first_id, count in sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets.append((partition_id, running_count + 1 - first_id))
        running_count += count
    with_offsets = sorted_df.join(
        create_local_df(rows.sparkSession, offsets, "_range int, _shift bigint"),
        "_range",
        "left",
    )
    return with_offsets.select(
        *rows.columns, (col("_id") + col("_shift")).alias(output_col)
    )


def clamp_around_median(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_group_size: int,
    buffer_values: int = MEDIAN_BUFFER_VALUES,
) -> DataFrame:
    """Return ``keys`` and numeric ``columns``, clamped to at most about ``buffer_values`` distinct values per key.

    Clamping to bounds that contain the median preserves it. A quantile sketch bounds the median within its guaranteed
    rank error, and values outside are clamped to those bounds. Each pass leaves at most 1% of the values distinct,
    after which Spark's exact percentiles are safe on a group of any size.
    """
    double_columns = {name: col(name).cast("double") for name in columns}
    initial_bounds = array(lit(float("-inf")), lit(float("inf")))
    rows = rows.select(*keys, *alias_columns(double_columns))
    with_bounds = rows.withColumn(
        "_brackets", struct(*alias_columns(dict.fromkeys(columns, initial_bounds)))
    )
    while max_group_size > buffer_values:
        narrowed_bounds = {
            name: _narrow_median_bounds(col(name), col("_brackets")[name])
            for name in columns
        }
        bounds_df = materialize(
            with_bounds.groupBy(*keys).agg(
                struct(*alias_columns(narrowed_bounds)).alias("_brackets")
            )
        )
        with_bounds = (
            lookup_join(rows, bounds_df, keys)
            if keys
            else rows.withColumn("_brackets", bounds_df.scalar())
        )
        max_group_size //= _NARROWING_FACTOR

    def clamp(value: Column, bounds: Column) -> Column:
        return (
            when(value < bounds[0], bounds[0])
            .when(value > bounds[1], bounds[1])
            .otherwise(value)
        )

    return with_bounds.select(
        *keys,
        *alias_columns(
            {name: clamp(col(name), col("_brackets")[name]) for name in columns}
        ),
    )


def _narrow_median_bounds(value: Column, bounds: Column) -> Column:
    """An aggregate: the quantiles of the values inside a bracket that lie just below and just above the middle."""
    in_bounds_value = when((value > bounds[0]) & (value < bounds[1]), value)
    probabilities = expr(
        f"array({', '.join(f'{step / _GRID_STEPS}D' for step in range(_GRID_STEPS + 1))})"
    )
    quantiles = percentile_approx(in_bounds_value, probabilities, _SKETCH_ACCURACY)
    median_rank = F.count(value) / 2 - count_if(value <= bounds[0])

    def rank_to_grid_step(rank: Column) -> Column:
        return try_divide(rank * _GRID_STEPS, F.count(in_bounds_value))

    # An out-of-range grid index yields null, in which case the previous bound is kept.
    low = get(
        quantiles, (floor(rank_to_grid_step(median_rank - 1)) - 1).try_cast("int")
    )
    high = get(
        quantiles, (ceil(rank_to_grid_step(median_rank + 1)) + 1).try_cast("int")
    )
    is_at_low = median_rank + 1 <= 0
    is_at_high = median_rank > F.count(in_bounds_value)
    old_low = F.min(bounds[0])
    old_high = F.max(bounds[1])
    return array(
        when(is_at_high, old_high).otherwise(coalesce(low, old_low)),
        when(is_at_low, old_low).otherwise(coalesce(high, old_high)),
    )
