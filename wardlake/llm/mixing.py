"""Mix sources to target weights by sampling whole documents to fill each source's budget.

Each source is first repeated for as many full epochs as its target allows. Filling the remainder is a subset-sum
problem, solved on the source's histogram of exact lengths rather than on individual documents. The solution gives the
number of documents of each length that get an extra copy, and a seeded hash (the "draw") determines which ones.

Histogram size is bounded by the token count of the longest document, regardless of source size. Ranking within each
source and length is split across hash ranges, so hot sources and heavily duplicated rows do not skew a single task.
Only the draws are ranked, which gives each length a cutoff that documents can be compared against in any partition.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.llm.columns import unwrap_rows, wrap_rows
from wardlake.operators.skew import (
    NARROW_BROADCAST_ROWS,
    lookup_join,
    salted_lookup_join,
    with_preceding_aggregates,
    with_row_number,
    with_index_per_key,
)
from wardlake.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
)

KNAPSACK_TOKENS = 2**16
_RANGE_BITS = 12
_BIN_COLUMNS = ("source", "size")


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return a ``weight`` per ``source``, repeating ``weight_cycle`` over sources in code point order, nulls last."""
    sources = docs.select(col(source).alias("source")).distinct()
    numbered = with_row_number(sources, [asc_nulls_last("source")], "number")
    weight = get(
        lit([float(value) for value in weight_cycle]),
        ((col("number") - 1) % len(weight_cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def with_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    size: str,
    budget: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    broadcast_rows: int = NARROW_BROADCAST_ROWS,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, and its source's ``source_size`` and ``target``.

    ``weights`` has ``source`` and ``weight`` columns. Missing sources get zero weight, and null is a valid source.
    ``budget`` is split across sources and defaults to the sum of ``size``. Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed by weight. Copy counts within a source differ by at most one.

    Documents with a null or non-positive size contribute nothing and get no copies. Duplicate rows count as separate
    documents. The result is deterministic for a given seed, regardless of input order; ties go to the smaller key.

    ``docs`` is read at least twice. Its rows are not shuffled if the histograms have at most ``broadcast_rows`` bins,
    and are shuffled once otherwise. The result is the same either way.
    """
    rows = wrap_rows(
        docs,
        key=col(key),
        source=col(source),
        size=greatest(col(size).cast("long"), lit(0)),
        draw=xxhash64(lit(seed), key),
    )
    draws = materialize(
        rows.groupBy(*_BIN_COLUMNS, "draw").agg(count("*").alias("tied"))
    )
    histograms = draws.groupBy(*_BIN_COLUMNS).agg(F.sum("tied").alias("documents"))
    quotas = _compute_quotas(
        lookup_join(
            histograms, _compute_targets(draws, weights, budget, max_copies), ["source"]
        ),
        seed,
    )
    needs_tiebreak = (col("places") > 0) & (col("places") < col("tied"))
    cutoffs, tiebreak_count = materialize_with_metric(
        _compute_cutoffs(draws, quotas), count_if(needs_tiebreak)
    )
    release_materialized(draws)

    mix_plan = salted_lookup_join(
        rows, cutoffs, _BIN_COLUMNS, "documents", "draw", "left", broadcast_rows
    )
    mix_plan = mix_plan.withColumn("turn", lit(0))
    is_at_cutoff = col("draw") == col("cutoff")
    if tiebreak_count:
        is_tied = is_at_cutoff & needs_tiebreak
        mix_plan = mix_plan.filter(~is_tied).unionByName(
            with_index_per_key(mix_plan.filter(is_tied), _BIN_COLUMNS, "turn", ["key"])
        )
    is_selected = (col("draw") < col("cutoff")) | (
        is_at_cutoff & (col("turn") < col("places"))
    )
    copies = (
        when(col("size") > 0, col("epochs") + is_selected.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    return unwrap_rows(
        mix_plan,
        {"source_size": col("source_size"), "target": col("target"), "copies": copies},
    )


def replicate_rows(docs: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row by the count in its ``copies`` column, then drop that column."""
    rows = wrap_rows(docs, copy=explode(array_repeat(lit(True), col(copies))))
    return unwrap_rows(rows).drop(copies)


def _compute_targets(
    draws: DataFrame, weights: DataFrame, budget: float | None, max_copies: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise tokens per unit weight until uncapped sources absorb the rest."""
    sizes = draws.groupBy("source").agg(
        F.sum(col("size") * col("tied")).alias("source_size")
    )
    weighted = lookup_join(
        sizes,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
    )
    sources = materialize(
        weighted.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            ((total_size if budget is None else budget) - (capped_size or 0))
            / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "source",
                "source_size",
                least(col("weight") * level, cap).alias("target"),
            )
        level = next_level


def _compute_quotas(histograms: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of documents that get an extra copy, per source and length."""
    columns = [*_BIN_COLUMNS, "documents", "source_size", "target"]

    def compute_source_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("size", "descending")])
        epochs, remainder = divmod(
            round(histogram["target"][0].as_py()),
            histogram["source_size"][0].as_py() or 1,
        )
        quota = fit_budget(
            histogram["size"].to_numpy(),
            histogram["documents"].to_numpy(),
            remainder,
            seed,
        )
        bins = histogram.select(columns)
        return bins.append_column(
            "epochs", [np.full(len(quota), epochs)]
        ).append_column("quota", [quota])

    schema = histograms.select(columns).schema
    return histograms.groupBy("source").applyInArrow(
        compute_source_quotas, schema.add("epochs", "long").add("quota", "long")
    )


def _compute_cutoffs(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the draw that fills the quota per source and length. ``places`` is the quota left for rows tied at it."""
    hash_range = shiftright("draw", 64 - _RANGE_BITS)
    running_counts = with_preceding_aggregates(
        draws, _BIN_COLUMNS, hash_range, ["draw"], before=(F.sum, col("tied"))
    )
    preceding_count = zeroifnull("before")
    # A zero quota uses the first draw as its cutoff.
    is_cutoff = (greatest("quota", lit(1)) - preceding_count).between(1, col("tied"))
    cutoffs = (
        lookup_join(running_counts, quotas, _BIN_COLUMNS, "inner")
        .filter(is_cutoff)
        .withColumn("places", col("quota") - preceding_count)
    )
    return cutoffs.drop("before", "quota").withColumnRenamed("draw", "cutoff")


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length, ordered longest first, to select to fill ``budget``.

    The same fraction of documents is first selected from every length, which preserves the length distribution. This
    leaves a bounded remainder, the larger of ``KNAPSACK_TOKENS`` and four times the longest document that fits the
    budget, which a knapsack solver fills.
    """
    selected = np.zeros(len(lengths), np.int64)
    remainder = max(KNAPSACK_TOKENS, 4 * int(lengths[lengths <= budget].max(initial=0)))
    if budget > remainder:
        fraction = (budget - remainder) / int(lengths @ counts)
        carry = 0.0
        for i in np.flatnonzero(lengths):
            carry += fraction * lengths[i] * counts[i]
            selected[i] = min(carry // lengths[i], counts[i])
            carry -= selected[i] * lengths[i]
    return selected + solve_bounded_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), seed
    )


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts per length whose total length is closest to ``budget``, preferring the lower total on a tie.

    Binary splitting groups the documents of each length into bundles of 1, 2, 4 and so on, which can form any count.
    Bundles are processed in seeded random order, and the first bundle to reach each sum is recorded for backtracking.
    """
    bundles = []
    for i in np.flatnonzero((lengths > 0) & (lengths <= 2 * budget)):
        remaining = min(counts[i], 2 * budget // lengths[i])
        bundle_size = 1
        while remaining > 0:
            bundles.append((i, min(bundle_size, remaining)))
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
    np.random.default_rng(seed % 2**64).shuffle(bundles)

    is_reachable = np.arange(2 * budget + 1) == 0
    backpointers = np.zeros(2 * budget + 1, np.int32)
    for bundle_id, (i, bundle_size) in enumerate(bundles):
        if is_reachable[budget]:
            break
        bundle_tokens = lengths[i] * bundle_size
        new_sums = (
            np.flatnonzero(
                is_reachable[:-bundle_tokens] & ~is_reachable[bundle_tokens:]
            )
            + bundle_tokens
        )
        is_reachable[new_sums], backpointers[new_sums] = True, bundle_id

    sums = np.flatnonzero(is_reachable)
    selected = np.zeros(len(lengths), np.int64)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        i, bundle_size = bundles[backpointers[total]]
        selected[i] += bundle_size
        total -= lengths[i] * bundle_size
    return selected
