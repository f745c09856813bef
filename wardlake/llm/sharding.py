"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only native Spark expressions.

A key's shard depends only on the key and the number of shards, so there is no hash ring to store or broadcast. Scaling
from n to m shards moves the minimum fraction of rows, (m - n) / m, and moves them only into the new shards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    floor,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wardlake.llm.columns import unwrap_rows, wrap_rows
from wardlake.operators.skew import with_chunk_id, with_preceding_aggregates
from wardlake.sources.scratch import materialize, release_materialized

# The multiplier of the paper's linear congruential generator (LCG).
_MULTIPLIER = 2862933555777941757
_LOW_32_BITS = 2**32 - 1
# A key needs about ln(num_shards) jumps, or 22 at the maximum shard count. The probability that any 64-bit key
# exceeds this limit is below 1e-30.
_MAX_JUMPS = 128
_BLOCK_BITS = 12
PART_ROWS = 2**16


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard ID for a 64-bit key."""
    if not 1 <= num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit number, not {num_shards}"
        )

    def jump(state: Column, _: Column) -> Column:
        stride = lit(float(2**31)) / (shiftrightunsigned(state["draw"], 33) + 1)
        next_shard = floor((state["shard"] + 1) * stride)
        return when(
            next_shard < num_shards,
            make_state(next_shard, _next_lcg_state(state["draw"])),
        ).otherwise(state)

    def make_state(shard: Column, lcg_state: Column) -> Column:
        return struct(shard.alias("shard"), lcg_state.alias("draw"))

    iterations = array_repeat(lit(0), min(num_shards - 1, _MAX_JUMPS))
    return aggregate(
        iterations, make_state(lit(0).cast("long"), _next_lcg_state(key)), jump
    )["shard"].cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard ID for a key of any type. Null is hashed like any other key."""
    return jump_hash(xxhash64(key), num_shards)


def with_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", part_rows: int = PART_ROWS
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard, ordered by key hash.

    Slots are computed over thousands of hash ranges per shard, so no task processes a whole shard. Rows with equal
    keys, including null, share a shard and get consecutive slots in arbitrary order. To handle skew, a key's rows
    beyond ``part_rows`` are split into chunks of that size, which are numbered by other tasks and get the last slots
    of their hash range.
    """
    sharded_df = wrap_rows(
        df, key=col(key), hash=xxhash64(key), shard=shard_for_key(key, num_shards)
    )
    chunked_df = with_chunk_id(sharded_df, ["hash"], "part", part_rows)
    block_id = col("hash").bitwiseAND(-(2 ** (64 - _BLOCK_BITS))) + col("part")
    indexed_df = with_preceding_aggregates(
        chunked_df, ["shard"], block_id, ["hash", "key"], slot=(F.sum, lit(1))
    )
    return unwrap_rows(
        indexed_df, {"shard": col("shard"), "slot": coalesce("slot", lit(0))}
    )


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with ``shard`` and ``new_shard``. Requires no shuffle."""
    sharded_df = wrap_rows(
        df,
        shard=shard_for_key(key, num_shards),
        new_shard=shard_for_key(key, new_num_shards),
    )
    return unwrap_rows(
        sharded_df.filter("shard != new_shard"),
        {name: col(name) for name in ("shard", "new_shard")},
    )


def write_shards(
    df: DataFrame, output_path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard, with a contiguous range of slots in each file."""
    sharded_df = materialize(with_shards(df, num_shards, key))
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(output_path))
    release_materialized(sharded_df)


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * multiplier + 1`` modulo 2**64, using 32-bit halves because Spark raises on overflow."""
    high_factor, low_factor = divmod(_MULTIPLIER + 2**31, 2**32)
    low_factor -= 2**31
    high = shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_BITS)
    result_low = low * low_factor + 1
    result_high = (
        shiftright(result_low, 32)
        + low * high_factor
        + (high * low_factor).bitwiseAND(_LOW_32_BITS)
    )
    return shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_LOW_32_BITS))
