"""Permute trajectories so that a model can learn to distinguish original histories from reordered ones.

A pair is a struct of two position or visit indices ``a < b``. Either kind converts to a swap: two spans of the
trajectory to exchange. Sampling is deterministic for a given seed and patient.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    concat,
    get,
    greatest,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from wardlake.functions.draws import uniform_index, seeded_bits


def has_multiple_visits() -> Column:
    """Compare the first and last event dates, because filtering on ``visits`` would make Spark compute it twice."""
    return col("history_from").cast("date") < col("history_until").cast("date")


def can_be_reordered() -> Column:
    """Check for at least two visits and two distinct codes, which guarantees two positions that differ in both."""
    return has_multiple_visits() & (array_min("codes") != array_max("codes"))


def no_swap() -> Column:
    empty_span = struct(lit(0).alias("start"), lit(0).alias("length"))
    return struct(empty_span.alias("first"), empty_span.alias("second"))


def code_swap(pair: Column) -> Column:
    first, second = (
        struct(pair[field].alias("start"), lit(1).alias("length")) for field in "ab"
    )
    return struct(first.alias("first"), second.alias("second"))


def visit_swap(pair: Column) -> Column:
    return struct(
        get("visits", pair["a"]).alias("first"),
        get("visits", pair["b"]).alias("second"),
    )


def apply_swap(items: Column, swap: Column) -> Column:
    """Return the array with the two spans of ``swap`` exchanged, preserving the order within each span."""
    first, second = swap["first"], swap["second"]
    first_end = first["start"] + first["length"]
    second_end = second["start"] + second["length"]
    return concat(
        F.slice(items, 1, first["start"]),
        stretch(items, second),
        F.slice(items, first_end + 1, second["start"] - first_end),
        stretch(items, first),
        F.slice(items, second_end + 1, F.size(items)),
    )


def stretch(items: Column, span: Column) -> Column:
    """Slice ``items`` by the span's zero-based ``start`` and its ``length``."""
    return F.slice(items, span["start"] + 1, span["length"])


def random_visit_pair(seed: int) -> Column:
    """Sample a pair of visits uniformly. The trajectory must have at least two visits."""
    visit_index = _random_index(F.size("visits"), seed, "one visit")
    offset = 1 + _random_index(F.size("visits") - 1, seed, "other visit")
    return _sorted_pair(visit_index, (visit_index + offset) % F.size("visits"))


def random_code_pair(seed: int) -> Column:
    """Uniformly sample a pair of positions in different visits. The trajectory must have at least two visits.

    To avoid enumerating pairs, count them per visit, sample a pair index, and scan the visits to resolve it.
    """

    def count_codes_after(visit: Column) -> Column:
        return col("length") - visit["start"] - visit["length"]

    def scan_visit(acc: Column, visit: Column) -> Column:
        remaining = acc["left"]
        num_pairs = visit["length"] * count_codes_after(visit)
        candidate = _sorted_pair(
            visit["start"] + (remaining / count_codes_after(visit)).cast("int"),
            col("length") - 1 - remaining % count_codes_after(visit),
        )
        pair = when(remaining.between(0, num_pairs - 1), candidate).otherwise(
            acc["pair"]
        )
        return struct((remaining - num_pairs).alias("left"), pair.alias("pair"))

    total_pairs = aggregate(
        "visits",
        lit(0),
        lambda acc, visit: acc + visit["length"] * count_codes_after(visit),
    )
    pair_index = _random_index(total_pairs, seed, "code pair")
    initial_state = struct(
        pair_index.alias("left"), lit(None).cast("struct<a:int,b:int>").alias("pair")
    )
    return aggregate("visits", initial_state, scan_visit)["pair"]


def with_effective_swap_pairs(trajectories: DataFrame, seed: int) -> DataFrame:
    """Add a random ``code_pair`` and ``visit_pair`` whose swaps change the codes; null where no such pair exists."""
    return _with_effective_visit_pair(
        _with_effective_code_pair(trajectories, seed), seed
    )


def _with_effective_code_pair(trajectories: DataFrame, seed: int) -> DataFrame:
    """Add ``code_pair``, falling back to a position with a different code if the sampled codes are equal.

    Any such position is valid, because its visit differs from that of at least one sampled position.
    """
    codes = col("codes")
    sampled_pair = col("code_pair")
    fallback = col("_spare")
    sampled_code = get(codes, sampled_pair["a"])
    candidates = F.filter(
        sequence(lit(0), col("length") - 1),
        lambda position: codes[position] != sampled_code,
    )

    def get_visit_number(position: Column) -> Column:
        return F.size(F.filter("visits", lambda visit: visit["start"] <= position))

    retained_position = when(
        get_visit_number(fallback) == get_visit_number(sampled_pair["a"]),
        sampled_pair["b"],
    ).otherwise(sampled_pair["a"])
    return (
        trajectories.withColumn(
            "code_pair", when(can_be_reordered(), random_code_pair(seed))
        )
        .transform(
            _with_fallback_candidate,
            when(sampled_code == get(codes, sampled_pair["b"]), candidates),
            seed,
            "spare code",
        )
        .withColumn(
            "code_pair",
            when(fallback.isNull(), sampled_pair).otherwise(
                _sorted_pair(fallback, retained_position)
            ),
        )
        .drop("_spare")
    )


def _with_effective_visit_pair(trajectories: DataFrame, seed: int) -> DataFrame:
    """Add ``visit_pair``, falling back to adjacent visits if the sampled swap is a no-op.

    If every adjacent swap is also a no-op, all visits repeat the same pattern and the pair is null.
    """
    sampled_pair = col("visit_pair")
    fallback = col("_spare")

    def changes_codes(pair: Column) -> Column:
        return apply_swap(col("codes"), visit_swap(pair)) != col("codes")

    candidates = F.filter(
        sequence(lit(0), F.size("visits") - 2),
        lambda index: changes_codes(_sorted_pair(index, index + 1)),
    )
    return (
        trajectories.withColumn(
            "visit_pair", when(can_be_reordered(), random_visit_pair(seed))
        )
        .transform(
            _with_fallback_candidate,
            when(~changes_codes(sampled_pair), candidates),
            seed,
            "spare visit",
        )
        .withColumn(
            "visit_pair",
            when(changes_codes(sampled_pair), sampled_pair).when(
                fallback.isNotNull(), _sorted_pair(fallback, fallback + 1)
            ),
        )
        .drop("_spare")
    )


def _with_fallback_candidate(
    trajectories: DataFrame, candidates: Column, seed: int, purpose: str
) -> DataFrame:
    """Add ``_spare``: a randomly sampled candidate, or null if there are none."""
    sampled_candidate = get("_spare", _random_index(F.size("_spare"), seed, purpose))
    return trajectories.withColumn("_spare", candidates).withColumn(
        "_spare", sampled_candidate
    )


def build_order_examples(trajectories: DataFrame, seed: int) -> DataFrame:
    """Return two examples per reorderable trajectory: the original (``label`` 1) and a permutation (``label`` 0)."""
    with_pairs = with_effective_swap_pairs(
        trajectories.filter(can_be_reordered()), seed
    )
    use_visit_swap = col("visit_pair").isNotNull() & (
        _random_index(lit(2), seed, "method") == 0
    )
    with_swaps = with_pairs.withColumns(
        {
            "method": when(use_visit_swap, "rvs").otherwise("rcs"),
            "swap": when(use_visit_swap, visit_swap(col("visit_pair"))).otherwise(
                code_swap(col("code_pair"))
            ),
        }
    )
    original = (lit(1), "length", lit("original"), "codes")
    permuted = (lit(0), "length", "method", apply_swap(col("codes"), col("swap")))
    examples = stack(lit(2), *original, *permuted).alias(
        "label", "length", "method", "codes"
    )
    return with_swaps.select("patient_id", examples)


def _random_index(size: Column, seed: int, purpose: str) -> Column:
    return uniform_index(size, seeded_bits(seed, purpose, "patient_id"))


def _sorted_pair(left: Column, right: Column) -> Column:
    return struct(least(left, right).alias("a"), greatest(left, right).alias("b"))
