import math
import tracemalloc
from collections import Counter, defaultdict
from contextlib import contextmanager
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import PandasCogroupedOps
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_rows_by_key
from wardlake.llm import hashed_keys, suffix_tree
from wardlake.llm.suffix_tree import MIXING_WEIGHTS, fit_suffix_tree, score_texts
from wardlake.sources.scans import estimate_scan_bytes
from wardlake.sources.scratch import materialize

END, RARE, LEAST = None, b"", 8


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


def generated(seed):
    """Generate random letters, except that "a b" is always followed by "c" and "d" by a rare word."""
    rng, words = Random(seed), []
    for _ in range(150):
        if words[-2:] == ["a", "b"]:
            words.append("C")
        else:
            words.append(
                f"w{rng.randrange(3_000)}"
                if words[-1:] == ["d"]
                else rng.choice("abcde")
            )
    return " ".join(words)


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree model, using word tuples as contexts."""

    def __init__(self, texts):
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.mass = self.words.total() + len(self.words) + 1
        self.after = defaultdict(Counter)
        for text in texts:
            for history, symbol, _ in self.steps(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][symbol] += 1
        self.weights = {
            context: self.weight(context) for context in list(self.after) if context
        }

    def steps(self, text):
        symbols = [
            token if token is END or self.words[token] >= LEAST else RARE
            for token in tokenize(text)
        ]
        return [
            (tuple(symbols[max(i - 3, 0) : i]), symbols[i], token)
            for i, token in enumerate(tokenize(text))
        ]

    def weight(self, context):
        counts = self.after[context]
        parent_counts = self.after[context[1:]]
        total = counts.total()
        if RARE in context or total < LEAST:
            return 0

        def compute_divergence(weight):
            lifts = {
                symbol: (counts[symbol] - 1)
                / (total - 1)
                * (parent_counts.total() - 1)
                / max(parent_counts[symbol] - 1, 1)
                for symbol in counts
            }
            return round(
                sum(
                    counts[symbol]
                    / total
                    * math.log(weight * lifts[symbol] + 1 - weight)
                    for symbol in counts
                ),
                9,
            )

        max_divergence, weight = max(
            (compute_divergence(weight), weight) for weight in MIXING_WEIGHTS
        )
        return weight if max_divergence >= max(0.01, math.log(total) / total) else 0

    def probability(self, context, symbol):
        if not context:
            smoothed_counts = {
                token: count + 1
                for token, count in self.after[()].items()
                if token != RARE
            }
            return (
                smoothed_counts.get(symbol, self.mass - sum(smoothed_counts.values()))
                / self.mass
            )
        weight = self.weights.get(context, 0)
        counts = self.after[context]
        return weight * counts[symbol] / max(counts.total(), 1) + (
            1 - weight
        ) * self.probability(context[1:], symbol)

    def scores(self, text):
        steps = self.steps(text)
        base_score = sum(
            math.log10((self.words[token] + 1) / self.mass) for _, _, token in steps
        )
        log_lift = sum(
            math.log10(self.probability(context, symbol) / self.probability((), symbol))
            for context, symbol, _ in steps
        )
        return (
            len(steps),
            sum(token in self.words for _, _, token in steps),
            base_score,
            base_score + log_lift,
        )


TRAINING_TEXTS = [*map(generated, range(60)), generated(0), *EDGE_CASE_TEXTS[:-1]]


@pytest.fixture(scope="module")
def model(spark):
    return fit_suffix_tree(documents(spark, TRAINING_TEXTS), min_count=LEAST)


@pytest.mark.parametrize("broadcast_entries", [0, 200, 10**6])
def test_scores_match_reference_for_any_broadcast_limit(
    spark, model, broadcast_entries
):
    texts = [generated(100), generated(3), *EDGE_CASE_TEXTS]
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    scores_by_id = collect_rows_by_key(
        score_texts(
            model, documents(spark, texts), broadcast_entries=broadcast_entries
        ),
        "doc_id",
    )
    assert (model.tokens, model.distinct_tokens) == (
        reference.words.total(),
        len(reference.words),
    )
    for doc_id, text in enumerate(texts):
        assert tuple(scores_by_id[doc_id].values())[1:] == pytest.approx(
            reference.scores(text), rel=1e-9
        )


def test_scores_match_reference_when_tree_exceeds_broadcast_and_filter_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(hashed_keys, "_MAX_BITS", 64)
    training_texts = TRAINING_TEXTS + [
        generate_text(seed, 40) for seed in range(4) for _ in range(LEAST - 1 + seed)
    ]
    model = fit_suffix_tree(
        documents(spark, training_texts), min_count=LEAST, broadcast_entries=50
    )
    assert 0 < len(model.alphabet.listed) <= 50 < model.alphabet.others.count()
    texts = [
        generated(100),
        *(generate_text(seed, 60) for seed in range(5)),
        *EDGE_CASE_TEXTS[:-1],
    ]
    reference = ReferenceSuffixTree(training_texts)
    scores_by_id = collect_rows_by_key(
        score_texts(model, documents(spark, texts), broadcast_entries=50), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        assert tuple(scores_by_id[doc_id].values())[1:] == pytest.approx(
            reference.scores(text), rel=1e-9
        )


def test_scores_match_reference_when_hot_shards_are_split_and_batched(
    spark, model, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_SHARD_TOKENS", 20)
    monkeypatch.setattr(suffix_tree, "_WAVE_GRAMS", 100)
    texts = [*map(generated, range(100, 110)), *["a b c " * 50] * 10]
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    scores_by_id = collect_rows_by_key(
        score_texts(model, documents(spark, texts).repartition(4)), "doc_id"
    )
    assert 0 < len(model.layout.trunk) < model.contexts.count()
    for doc_id, text in enumerate(texts):
        assert tuple(scores_by_id[doc_id].values())[1:] == pytest.approx(
            reference.scores(text), rel=1e-9
        )


def test_fitting_and_scoring_materialize_bounded_bytes_per_token(spark, monkeypatch):
    def generate_random_walk_text(seed):
        steps = Random(seed).choices(range(40), k=10_000)
        return " ".join(f"w{position % 1_000}" for position in accumulate(steps))

    def materialize_and_record_size(df):
        materialized_df = materialize(df)
        sizes.append(estimate_scan_bytes(materialized_df))
        return materialized_df

    sizes = []
    docs_df = documents(spark, [*map(generate_random_walk_text, range(40))]).coalesce(2)
    monkeypatch.setattr(suffix_tree, "materialize", materialize_and_record_size)
    model = fit_suffix_tree(docs_df)
    assert all(
        row["score"] > row["base_score"]
        for row in score_texts(model, docs_df, broadcast_entries=2_000).collect()
    )
    assert sum(sizes) < 12 * model.tokens


@pytest.fixture
def peak_megabytes(spark, monkeypatch, tmp_path):
    """Return a callable reporting the peak Python worker memory (MiB) of any mapInArrow or cogrouped UDF call."""
    log_path = tmp_path / "peaks"
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow
    original_apply_in_arrow = PandasCogroupedOps.applyInArrow

    @contextmanager
    def record_peak_memory():
        tracemalloc.start()
        try:
            yield
            with log_path.open("a") as log_file:
                log_file.write(f"{tracemalloc.get_traced_memory()[1]}\n")
        finally:
            tracemalloc.stop()

    def traced_map_in_arrow(df, func, schema):
        def process_partition(batches):
            with record_peak_memory():
                yield from func(batches)

        return original_map_in_arrow(df, process_partition, schema)

    def traced_apply_in_arrow(groups, func, schema):
        def process_group(left, right):
            with record_peak_memory():
                return func(left, right)

        return original_apply_in_arrow(groups, process_group, schema)

    monkeypatch.setattr(df_class, "mapInArrow", traced_map_in_arrow)
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", traced_apply_in_arrow)
    return lambda: max(map(int, log_path.read_text().split())) / 2**20


def copies(spark, text, num_rows, partitions):
    return spark.range(num_rows, numPartitions=partitions).select(
        col("id").alias("doc_id"), lit(text).alias("text")
    )


def test_fits_large_partition_with_bounded_memory(spark, peak_megabytes):
    model = fit_suffix_tree(
        copies(spark, "alpha bravo delta " * 500, 3_000, partitions=1)
    )
    assert (model.tokens, model.distinct_tokens) == (3_000 * 1_501, 4)
    assert {
        row["occurrences"] for row in model.contexts.where("depth = 1").collect()
    } == {3_000 * 500}
    assert peak_megabytes() < 90


def test_scores_skewed_input_exactly_with_bounded_memory(spark, model, peak_megabytes):
    text = "a b " * 5_000
    scored_rows = (
        score_texts(model, copies(spark, text, 200, partitions=10))
        .drop("doc_id")
        .collect()
    )
    assert [*map(tuple, scored_rows)] == [
        pytest.approx(ReferenceSuffixTree(TRAINING_TEXTS).scores(text), rel=1e-9)
    ] * 200
    assert peak_megabytes() < 40


def test_scoring_preserves_session_arrow_batch_limit(spark, model):
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    score_texts(model, documents(spark, ["a b"]))
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_limit
        != f"{suffix_tree._BLOCK_BYTES}b"
    )


def test_retains_informative_context_regardless_of_corpus_size(spark):
    phrase = "one two three four"
    model = fit_suffix_tree(
        documents(spark, [phrase] * LEAST + ["filler " * 10_000] * 100)
    )
    (row,) = score_texts(model, documents(spark, [phrase])).collect()
    assert row["score"] > row["base_score"] + 15


def test_prunes_uninformative_contexts(model):
    contexts_pdf = model.contexts.toPandas()
    candidates_by_depth = contexts_pdf.groupby("depth").size()
    retained_by_depth = contexts_pdf.query("weight > 0").groupby("depth").size()
    assert candidates_by_depth[3] > 50 and retained_by_depth.get(3, 0) <= 2
    assert 1 <= retained_by_depth[2] < candidates_by_depth[2] / 2


def test_held_out_likelihood_exceeds_unigram_baseline(spark, model):
    scores_by_id = collect_rows_by_key(
        score_texts(
            model,
            documents(spark, [*map(generated, range(200, 210)), generate_text(0, 150)]),
        ),
        "doc_id",
    )
    out_of_domain_row = scores_by_id.pop(10)
    assert all(
        row["score"] > row["base_score"] + 5 > out_of_domain_row["score"]
        for row in scores_by_id.values()
    )


def test_empty_model_returns_zero_scores_and_no_known_tokens(spark):
    scores_by_id = collect_rows_by_key(
        score_texts(fit_suffix_tree(documents(spark, [])), documents(spark, ["a b"])),
        "doc_id",
    )
    assert scores_by_id[0] == {
        "doc_id": 0,
        "n_tokens": 3,
        "n_known": 0,
        "base_score": 0.0,
        "score": 0.0,
    }
