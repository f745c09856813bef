from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.support import collect_rows_by_key, collect_sorted_values
from wardlake.frames import create_local_df
from wardlake.llm.mixing import (
    fit_budget,
    solve_bounded_knapsack,
    replicate_rows,
    assign_cyclic_weights,
    with_copy_counts,
)

DDL = "doc_id long, source string, size long"


def mixed(spark, rows, weights, **options):
    weights_df = create_local_df(spark, weights.items(), "source string, weight double")
    return with_copy_counts(
        create_local_df(spark, rows, DDL), weights_df, "size", **options
    )


def test_knapsack_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    for seed in range(300):
        lengths, counts, budget = (
            rng.integers(0, 40, 4),
            rng.integers(0, 6, 4),
            int(rng.integers(0, 200)),
        )
        selected_counts = solve_bounded_knapsack(lengths, counts, budget, seed)
        reachable_totals = (
            np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
        )
        assert (selected_counts <= counts).all()
        assert selected_counts @ lengths == min(
            reachable_totals, key=lambda total: (abs(total - budget), total)
        )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(5_000, -1, -1)
    counts = np.random.default_rng(0).integers(10**5, 10**7, 5_001)
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert selected_counts @ lengths == budget
    assert (selected_counts / counts)[:-50] == pytest.approx(1 / 3, abs=0.01)


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs = create_local_df(spark, zip(["b", None, "é", "B", "a", "b"]), "source string")
    assert dict(assign_cyclic_weights(docs, (1, 2, 3)).collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_capped_targets_are_redistributed_and_met_with_whole_docs(spark):
    sizes = {
        "hot": [7] * 1_000 + list(range(1, 77)),
        "tiny": [4, 6],
        None: [50] * 16 + [7] * 2,
        "unweighed": [250],
    }
    rows = [(source, size) for source in sizes for size in sizes[source]] + [
        ("tiny", None),
        ("empty", 0),
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    mixed_rows = collect_rows_by_key(
        mixed(spark, rows_with_ids, {"hot": 3, "tiny": 16, None: 1, "empty": 5}),
        "doc_id",
    ).values()

    # With a total budget of 11,000, "tiny" hits its cap immediately; the null source only after redistribution.
    targets = {"hot": 8_528, "tiny": 30, None: 2_442, "unweighed": 0, "empty": 0}
    assert {row["source"]: row["target"] for row in mixed_rows} == pytest.approx(
        targets
    )
    sampled_sizes = Counter()
    for row in mixed_rows:
        sampled_sizes[row["source"]] += (row["size"] or 0) * row["copies"]
    assert sampled_sizes == Counter(targets)
    assert {row["copies"] for row in mixed_rows if row["source"] == "hot"} == {0, 1}
    assert {row["copies"] for row in mixed_rows if row["source"] is None} == {3}
    assert {row["copies"] for row in mixed_rows if not row["size"]} == {0}


def test_sampling_equal_length_docs_depends_only_on_seed(spark):
    rows = [(doc_id, "a", 10) for doc_id in range(200)]

    def sample_doc_ids(rows, seed):
        return collect_sorted_values(
            replicate_rows(mixed(spark, rows, {"a": 1}, budget=500, seed=seed)),
            "doc_id",
        )

    sampled_ids = sample_doc_ids(rows, seed=1)
    assert len(sampled_ids) == 50
    assert (
        sampled_ids
        == sample_doc_ids(rows[::-1], seed=1)
        != sample_doc_ids(rows, seed=2)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
@pytest.mark.parametrize("budget", [0, 70, 130, 470])
def test_quota_is_met_exactly_when_cutoff_falls_within_duplicate_rows(
    spark, budget, broadcast_rows
):
    rows = [(key, "a", 10) for key in (1, 2, None) for _ in range(10)]
    copies = collect_sorted_values(
        mixed(spark, rows, {"a": 1}, budget=budget, broadcast_rows=broadcast_rows),
        "copies",
    )
    assert (len(copies), 10 * sum(copies)) == (30, budget)
    assert max(copies) - min(copies) <= 1


def test_shuffles_docs_only_when_cutoffs_exceed_broadcast_threshold(spark):
    rows = [(doc_id, "ab"[doc_id % 3 == 0], 1 + doc_id % 4) for doc_id in range(3_000)]
    broadcast_df, shuffled_df = (
        mixed(spark, rows, {"a": 1, "b": 2}, broadcast_rows=threshold)
        for threshold in (8, 7)
    )
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (broadcast_df, shuffled_df)
    ]
    assert "hashpartitioning" not in plans[0] and "_salt" in plans[1]
    assert collect_rows_by_key(broadcast_df, "doc_id") == collect_rows_by_key(
        shuffled_df, "doc_id"
    )
