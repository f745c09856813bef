import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    collect_rows_by_key,
    collect_rows,
)
from wardlake.llm import jobs
from wardlake.llm.tokenizing import resolve_tokenizer_path
from wardlake.sql_text import load_sql


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), EDGE_CASE_TEXTS)


@pytest.mark.parametrize("data", ["odd_corpus", "sample"])
@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.compression_quality, "word_measures"),
        (jobs.secret_findings, "generic_secret_counts"),
        (jobs.source_mix, "source_sizes"),
    ],
)
def test_job_matches_reference_sql(spark, request, job, statement, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_sql(jobs, statement)).to_arrow_table()
    assert_same_rows(
        job(spark, data_dir).select(*expected.column_names).toArrow(), expected
    )


def test_bands_do_not_reject_docs_labelled_high_quality(spark, sample):
    high_quality_ids = {
        row["doc_id"] for row in read_dataset_rows(sample, "labels") if row["quality"]
    }
    quality_by_id = collect_rows_by_key(
        jobs.compression_quality(spark, sample), "doc_id"
    )
    assert high_quality_ids and all(
        quality_by_id[doc_id]["kept"] or quality_by_id[doc_id]["base_failed"]
        for doc_id in high_quality_ids
    )


def test_job_and_pipeline_drop_most_low_quality_docs_that_pass_base_rules(
    spark, sample
):
    quality_by_id = collect_rows_by_key(
        jobs.compression_quality(spark, sample).filter("NOT base_failed"), "doc_id"
    )
    low_quality_ids = {
        row["doc_id"]
        for row in read_dataset_rows(sample, "labels")
        if not row["quality"]
    } & quality_by_id.keys()
    docs = jobs.read_table(spark, sample, "documents")
    retained_ids = set(
        collect_rows_by_key(
            corpus_pipeline.drop_low_quality(spark, docs, sample), "doc_id"
        )
    )
    assert retained_ids == {
        doc_id for doc_id, row in quality_by_id.items() if row["kept"]
    }
    assert len(low_quality_ids & retained_ids) < len(low_quality_ids) / 2


def test_pipeline_applies_fitted_bands_to_rare_lengths_in_large_corpus(spark, tmp_path):
    def truncate(text):
        return text.encode()[:10_000].decode(errors="ignore")

    # Deliberately corrupted synthetic text that would pass the wide default bands.
    corrupted_text = truncate(generate_text(99, 3_000).replace(" ", "### "))
    long_texts = [truncate(generate_text(seed, 3_000)) for seed in range(15)]
    short_text = generate_text(0, 60)
    data_dir = write_corpus(
        tmp_path,
        [corrupted_text, *long_texts, *(f"{short_text} {i}" for i in range(30_000))],
    )
    filtered_df = corpus_pipeline.drop_low_quality(
        spark, jobs.read_table(spark, data_dir, "documents"), data_dir
    )
    assert set(collect_rows_by_key(filtered_df.filter("doc_id < 16"), "doc_id")) == set(
        range(1, 16)
    )


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_docs(spark, sample):
    rows = collect_rows(jobs.suffix_tree_scores(spark, sample))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2)
        for row in rows
    )
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in rows if not row["held_out"])
    }
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [generate_text(seed, 100) for seed in range(40)]
    # The password is a dummy test value.
    dirty_texts = [
        f"{generate_text(40, 100)} password=made-up-value",
        "spam " * 100,
        clean_texts[2],
        f"{clean_texts[6]} more",
        None,
    ]
    pieces = collect_rows(
        corpus_pipeline.run(spark, write_corpus(tmp_path, clean_texts + dirty_texts))
    )

    copy_counts = Counter(piece["doc_id"] for piece in pieces)
    assert not copy_counts.keys() & {41, 42, 43, 44}
    # Sources "B", "a", "é" and null have weights 1, 2, 3 and 1.
    source_counts = Counter(doc_id % 4 for doc_id in copy_counts.elements())
    assert [source_counts[source] for source in (1, 0, 2, 3)] == [6, 12, 18, 6]

    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER).removeprefix("file://")
    )
    redacted_token_ids = [
        *tokenizer.encode(
            f"{generate_text(40, 100)} [REDACTED]", add_special_tokens=False
        ).ids,
        jobs.END_ID,
    ]
    checksums = {piece["ids_crc32"] for piece in pieces if piece["doc_id"] == 40}
    assert checksums == {zlib.crc32(np.array(redacted_token_ids, "<u4").tobytes())}
