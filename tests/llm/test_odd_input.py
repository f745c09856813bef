"""Test every operator and pipeline stage against empty tables, nulls, duplicate rows and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, length, lit

import corpus_pipeline
from tests.llm.corpus import generate_text
from tests.support import fail_first_task_attempt, collect_rows
from wardlake.frames import run_concurrently, create_local_df
from wardlake.llm import compression, jobs, mixing, neighbours, sharding, suffix_tree
from wardlake.llm.chat_audit import audit_text_turns
from wardlake.llm.near_duplicates import NearDuplicateDetector
from wardlake.llm.secret_scans import BlobLedger
from wardlake.llm.token_counts import with_token_counts
from wardlake.llm.tokenizing import resolve_tokenizer_path
from wardlake.sources.scratch import resolve_output_folder

DDL = "doc_id long, text string, lang string, source string, n_chars long"
ROWS = [
    (None, None, None, None, None),
    (None, generate_text(0, 60), None, None, 400),
    (1, generate_text(1, 60), "en", "a", 400),
    (1, generate_text(1, 60), "en", "a", 400),
    (2, "", "en", "b", 0),
    (3, generate_text(3, 20_000), None, "b", None),
]
CONFLICTING_COLUMNS = "row Key hash size count length start block node root digest blob_id rank copies _salt _block vector".split()


def nearest(docs):
    vectors_df = docs.withColumns(
        {"vec_id": "doc_id", "embedding": array(length("text").cast("float"))}
    )
    return neighbours.search(neighbours.build_index(vectors_df), vectors_df, 5, 1.0)


def formatted(docs):
    turns_df = docs.withColumns(
        {"conv_id": "doc_id", "turn": "n_chars", "role": "lang"}
    )
    return audit_text_turns(turns_df, resolve_tokenizer_path(jobs.COUNTING_TOKENIZER))


def stage(stage_fn):
    return lambda docs: stage_fn(docs.sparkSession, docs, "")


# Maps each name to (operator, expected output row count for ROWS).
OPERATORS = {
    "quality": (compression.with_quality, 6),
    "scores": (
        lambda docs: suffix_tree.score_texts(
            suffix_tree.fit_suffix_tree(docs, max_depth=1), docs
        ),
        6,
    ),
    "secrets": (
        lambda docs: BlobLedger(
            docs.sparkSession, resolve_output_folder(docs.sparkSession)
        ).with_secrets(docs),
        6,
    ),
    "shards": (lambda docs: sharding.with_shards(docs, 3), 6),
    "classes": (NearDuplicateDetector().with_classes, 6),
    "neighbours": (nearest, 2),
    "copies": (
        lambda docs: mixing.with_copy_counts(
            docs, mixing.assign_cyclic_weights(docs, [1]), "n_chars"
        ),
        6,
    ),
    "tokens": (
        lambda docs: with_token_counts(
            docs, resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
        ),
        6,
    ),
    "chat": (formatted, 4),
    "quality stage": (stage(corpus_pipeline.drop_low_quality), 4),
    "dedup stage": (stage(corpus_pipeline.drop_near_duplicates), 4),
    "secrets stage": (stage(corpus_pipeline.redact_secrets), 6),
    "mixing stage": (stage(corpus_pipeline.mix_sources), 10),
    # The long text is split into 12 pieces.
    "packing stage": (stage(corpus_pipeline.pack_sequences), 5 + 12),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_empty_tables_and_column_collisions(spark, name):
    operator, expected_count = OPERATORS[name]
    docs = create_local_df(spark, ROWS, DDL).coalesce(2)
    input_dfs = [
        docs,
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))),
        create_local_df(spark, [], DDL),
    ]
    baseline, collision_result, empty_result = run_concurrently(
        spark, lambda df: operator(df).toArrow(), input_dfs
    )

    assert (len(baseline), len(empty_result), empty_result.column_names) == (
        expected_count,
        0,
        baseline.column_names,
    )
    for column in set(baseline.column_names) - {"score", "base_score"}:
        assert Counter(map(str, collision_result[column])) == Counter(
            map(str, baseline[column])
        )
    if "lang" in baseline.column_names:
        assert all(
            set(collision_result[column].to_pylist()) == {"mine"}
            for column in set(CONFLICTING_COLUMNS) - set(baseline.column_names)
        )


@pytest.mark.parametrize("name", ["secrets", "classes", "packing stage"])
def test_task_retries_do_not_change_results(spark, name):
    docs = create_local_df(spark, ROWS, DDL).coalesce(2)
    baseline, retried = (
        Counter(map(str, collect_rows(OPERATORS[name][0](df))))
        for df in (docs, fail_first_task_attempt(docs))
    )
    assert baseline == retried
