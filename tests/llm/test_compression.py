import base64
from random import Random

import pytest
import zstandard

from tests.llm.corpus import documents, generate_text
from tests.support import read_dataset_rows, collect_rows_by_key, collect_sorted_values
from wardlake.llm import compression
from wardlake.llm.compression import (
    QualityRules,
    drop_low_quality,
    fit_rules,
    with_quality,
)


def noise(seed, num_words):
    return " ".join(
        base64.b64encode(Random(seed + i).randbytes(45)).decode()
        for i in range(num_words)
    )


def evaluate_quality(spark, texts, rules=QualityRules()):
    rows_by_id = collect_rows_by_key(
        with_quality(documents(spark, texts), rules), "doc_id"
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_keeps_prose_of_varying_lengths(spark):
    assert all(
        row["kept"]
        for row in evaluate_quality(
            spark,
            [
                generate_text(num_words, num_words)
                for num_words in (50, 80, 300, 3_000, 200_000)
            ],
        )
    )


def test_reports_rejection_reason_for_each_failure_type(spark):
    # Deliberately corrupted synthetic texts.
    expected_reasons = {
        None: "too_short",
        "": "too_short",
        generate_text(1, 49): "too_short",
        "buy it now " * 40: "repeated_words",
        " ".join(
            f"aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa{i}" for i in range(200)
        ): "repetitive",
        noise(0, 200): "incompressible",
        generate_text(2, 1_000) + " " + noise(0, 80): "junk_chunks",
        generate_text(3, 1_000) + " " + "=" * 4_500: "junk_chunks",
        generate_text(4, 5_000) + " " + noise(0, 40): None,
    }
    rows = evaluate_quality(spark, list(expected_reasons))
    assert [row["reason"] for row in rows] == list(expected_reasons.values())
    assert [row["base_failed"] for row in rows] == [True] * 4 + [False] * 5
    assert [row["kept"] for row in rows] == [False] * 8 + [True]
    assert rows[0]["ratio"] is None


def test_counts_match_hand_computed_values(spark):
    (row,) = evaluate_quality(spark, ["a b c d\n#é😀 a b c\n \n \na b c d\nx\xa0y <|>"])
    counts = [
        row[name]
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    assert counts == [14, 20, 4, 1, 11]


def test_ratio_bounds_are_inclusive_and_interpolated_by_length(spark):
    text = generate_text(5, 100)
    size = len(text.encode())
    ratio = (
        len(
            zstandard.ZstdCompressor(level=3, write_content_size=False).compress(
                text.encode()
            )
        )
        / size
    )
    (boundary_row,) = evaluate_quality(
        spark, [text], QualityRules(bands=((size, ratio, ratio),))
    )
    assert boundary_row["kept"] and boundary_row["ratio"] == ratio

    (midpoint_row,) = evaluate_quality(
        spark, [text], QualityRules(bands=((size / 2, 0.2, 1.0), (size * 2, 0.4, 0.8)))
    )
    assert (
        midpoint_row["least_ratio"],
        midpoint_row["greatest_ratio"],
    ) == pytest.approx((0.3, 0.9))


@pytest.mark.parametrize("is_labelled", [True, False])
def test_fitted_bands_reject_held_out_low_quality_docs_that_pass_base_rules(
    spark, sample, is_labelled
):
    docs, labels_df = (
        spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rules = fit_rules(
        docs.filter("doc_id % 2 = 0"),
        labels_df.filter("quality = 1") if is_labelled else None,
    )
    held_out = collect_rows_by_key(
        with_quality(docs.filter("doc_id % 2 = 1"), rules).filter("NOT base_failed"),
        "doc_id",
    )
    label_rows = [
        row for row in read_dataset_rows(sample, "labels") if row["doc_id"] in held_out
    ]
    low_quality_kept, high_quality_kept = (
        [
            held_out[row["doc_id"]]["kept"]
            for row in label_rows
            if row["quality"] == label
        ]
        for label in (0, 1)
    )
    assert sum(low_quality_kept) < 0.5 * len(low_quality_kept)
    assert sum(high_quality_kept) > 0.98 * len(high_quality_kept)


def test_fit_rules_ignores_row_order_and_uses_defaults_for_small_samples(spark):
    docs = documents(spark, [generate_text(seed, 100 + seed) for seed in range(200)])
    rules = fit_rules(docs)
    assert QualityRules() != rules == fit_rules(docs.repartition(5))
    assert evaluate_quality(spark, [generate_text(0, 50_000)], rules)[0]["kept"]
    assert fit_rules(docs.filter("doc_id < 10")) == QualityRules()


@pytest.mark.parametrize("is_labelled", [True, False])
def test_fits_separate_band_for_rare_long_texts(spark, is_labelled):
    long_texts = [
        generate_text(seed, 3_000).encode()[:10_000].decode(errors="ignore")
        for seed in range(16)
    ]
    docs = documents(
        spark,
        [
            *(f"{generate_text(seed % 50, 60)} {seed}" for seed in range(30_000)),
            *long_texts,
        ],
    )
    rules = fit_rules(docs, docs.select("doc_id") if is_labelled else None)
    assert 10_000 in [length for length, _, _ in rules.bands]


def test_fit_rules_uses_every_chunk_of_long_texts(spark):
    # Deliberately corrupted synthetic texts: the second of about 100 chunks is a single repeated character.
    docs = documents(
        spark,
        [
            f"{generate_text(seed, 50)} {'=' * 2_000} {generate_text(seed, 20_000)}"
            for seed in range(32)
        ],
    )
    rules = fit_rules(docs, docs.select("doc_id"))
    assert {length: min_ratio for length, min_ratio, _ in rules.chunk_bands}[
        rules.chunk_bytes
    ] < 0.05


def test_bands_are_unchanged_when_labels_exceed_broadcast_threshold(spark, monkeypatch):
    docs = documents(spark, [generate_text(seed, 100 + seed) for seed in range(200)])
    labels_df = spark.range(0, 200, 2).toDF("doc_id")
    rules = fit_rules(docs, labels_df)
    monkeypatch.setattr(compression, "NARROW_BROADCAST_ROWS", 0)
    assert (
        fit_rules(docs)
        != rules
        == fit_rules(docs.union(docs), labels_df.union(labels_df))
    )


def test_drop_low_quality_preserves_columns(spark):
    filtered_df = drop_low_quality(
        documents(spark, [None, generate_text(6, 100), "spam " * 100])
    )
    assert (filtered_df.columns, collect_sorted_values(filtered_df, "doc_id")) == (
        ["doc_id", "text"],
        [1],
    )
