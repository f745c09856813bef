import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_rows_by_key, collect_rows
from wardlake.frames import create_local_df
from wardlake.llm.components import connected_components
from wardlake.llm.darts import compute_signatures
from wardlake.llm.near_duplicates import NearDuplicateDetector


def apply_random_edits(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def reference_duplicate_clusters(texts):
    """Return each text's connected component ID, linking all pairs with weighted Jaccard similarity >= 0.8."""
    weighted_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        counts = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        weighted_sets.append(
            Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})
        )
    total_weights, cluster_ids = [weights.total() for weights in weighted_sets], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        overlap = sum(
            min(weighted_sets[i][shingle], weighted_sets[j][shingle])
            for shingle in weighted_sets[i].keys() & weighted_sets[j].keys()
        )
        if overlap >= 0.8 * (total_weights[i] + total_weights[j] - overlap) - 1e-9:
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("elements", [1, 3, 40, 5_000])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(elements):
    rng = np.random.default_rng(elements)
    shingles = rng.integers(0, 2**63, elements).astype(np.uint64)
    left_weights, right_weights = rng.uniform(0.2, 4, (2, elements))
    signatures = compute_signatures(
        [(shingles, left_weights), (shingles, right_weights)], 4096
    )
    similarity = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert (
        compute_signatures([(shingles, right_weights)], 4096) == signatures[1]
    ).all()


@pytest.mark.parametrize(
    "finder",
    [
        NearDuplicateDetector(),
        NearDuplicateDetector(tile_bytes=8_000, broadcast_rows=0),
    ],
)
def test_clusters_match_all_pairs_reference(spark, finder):
    base_text = generate_text(2, 150)
    shared_prefix = generate_text(3, 150)
    edit_chain = [generate_text(4, 150)]
    boundary_words = generate_text(5, 104).split()
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 100),
        "ONE",
        *(" ".join(boundary_words[:num_words]) for num_words in (104, 84, 67)),
        *[base_text] * 5,
        *(apply_random_edits(base_text, seed, 1 + seed % 6) for seed in range(50)),
        *(
            apply_random_edits(
                f"{shared_prefix} {generate_text(100 + seed // 2, 30)}", seed, 1
            )
            for seed in range(40)
        ),
        *(f"{shared_prefix} {generate_text(200 + seed, 80)}" for seed in range(20)),
        *edit_chain,
    ]
    Random(0).shuffle(texts)
    expected = reference_duplicate_clusters(texts)
    actual = collect_rows_by_key(finder.with_classes(documents(spark, texts)), "doc_id")
    assert [actual[doc_id]["class_id"] for doc_id in range(len(texts))] == expected
    assert all(
        row["class_size"] == expected.count(row["class_id"]) for row in actual.values()
    )


def test_deduplicate_keeps_one_row_per_cluster_with_duplicate_or_null_keys(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, apply_random_edits(text_a, 1, 1)),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (5, text_c),
    ]
    deduplicated_rows = collect_rows(
        NearDuplicateDetector().deduplicate(
            create_local_df(spark, rows, "doc_id long, text string")
        )
    )
    assert Counter(
        (row["doc_id"], row["text"][:20]) for row in deduplicated_rows
    ) == Counter([(5, text_a[:20]), (None, text_b[:20]), (5, text_c[:20])])


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2_000, leaf) for leaf in range(1_000, 2_001)),
    ]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "one long, other long")
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys(range(1_001, 2_001), 1_000),
    }
