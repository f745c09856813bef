from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from tests.support import collect_rows_by_key, settings, write_datasets
from wardlake.plans.sequences import jobs


def observations(histories):
    start = datetime(2020, 1, 1)
    return [
        {
            "patient_id": patient_id,
            "code": code,
            "effective_date": start + timedelta(hours=hour),
            "file_source": "a",
        }
        for patient_id, codes in histories.items()
        for hour, code in enumerate(codes)
    ]


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, the format used by ONNX files."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    encoded = b""
    for field_number, value in fields:
        value = value.encode() if isinstance(value, str) else value
        if isinstance(value, int):
            encoded += encode_varint(field_number * 8) + encode_varint(value)
        else:
            encoded += (
                encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
            )
    return encoded


def build_sum_model() -> bytes:
    """Build an ONNX model that outputs the element-wise sum of the 512 token IDs and the 512 position IDs."""
    int64_tensor = encode_protobuf((1, encode_protobuf((1, 7))))
    tokens, positions, total = (
        encode_protobuf((1, name), (2, int64_tensor))
        for name in ("tokens", "positions", "total")
    )
    node = encode_protobuf((1, "tokens"), (1, "positions"), (2, "total"), (4, "Add"))
    graph = encode_protobuf(
        (1, node), (2, "encoder"), (11, tokens), (11, positions), (12, total)
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 14))))


def test_onnx_encoder_receives_padded_token_ids_from_stored_vocabulary(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    train_dir = write_datasets(
        tmp_path / "earlier", observations=observations({"p": "aab"})
    )
    jobs.code_vocabulary(spark, train_dir, tmp_path / "out")
    model_path = tmp_path / "encoder.onnx"
    model_path.write_bytes(build_sum_model())

    data_dir = write_datasets(
        tmp_path / "later",
        observations=observations({"short": "b?a", "long": "b" * 600}),
    )
    embeddings = collect_rows_by_key(
        jobs.embed_trajectories(spark, data_dir, tmp_path / "out", str(model_path)),
        "patient_id",
    )
    token_a, token_b, mask_token = 1, 2, 3
    assert embeddings["short"]["embedding"] == [
        token_b + 0,
        mask_token + 1,
        token_a + 2,
        *[0] * 509,
    ]
    # The long history splits into windows of 512 and 88 events, combined with a length-weighted average.
    weighted_mean = [
        (token_b + position) * (1 if position < 88 else 512 / 600)
        for position in range(512)
    ]
    assert embeddings["long"]["embedding"] == pytest.approx(weighted_mean)
    assert (embeddings["short"]["length"], embeddings["long"]["length"]) == (3, 600)


def test_baseline_encoder_separates_cohorts_and_persists_across_runs(spark, tmp_path):
    rng = Random(5)
    histories = {
        f"{cohort_codes}{i}": rng.choices(cohort_codes, k=30)
        for cohort_codes in ("abcd", "wxyz")
        for i in range(100)
    }
    data_dir = write_datasets(tmp_path, observations=observations(histories))
    embeddings = collect_rows_by_key(
        jobs.embed_trajectories(spark, data_dir, tmp_path / "out"), "patient_id"
    )

    vectors = np.array(
        [embeddings[patient_id]["embedding"] for patient_id in histories]
    ).reshape(2, 100, 32)
    centroids = vectors[:, :50].mean(axis=1)
    held_out = vectors[:, 50:]
    nearest_centroid = np.linalg.norm(held_out[:, :, None] - centroids, axis=3).argmin(
        axis=2
    )
    assert (nearest_centroid == [[0], [1]]).mean() > 0.95

    new_data_dir = write_datasets(
        tmp_path / "later",
        observations=observations({"again": histories["abcd0"], "new": "?"}),
    )
    new_embeddings = collect_rows_by_key(
        jobs.embed_trajectories(spark, new_data_dir, tmp_path / "out"), "patient_id"
    )
    assert new_embeddings["again"]["embedding"] == embeddings["abcd0"]["embedding"]
    assert new_embeddings["new"]["embedding"] == [0] * 32


def test_embeddings_use_full_history_and_are_invariant_to_row_order_and_partitioning(
    spark, tmp_path
):
    codes = Random(6).choices("abcdef", k=700)
    rows = observations(
        {"one": codes, "equal": codes, "changed": [*codes[:599], "z", *codes[600:]]}
    )
    baseline = collect_rows_by_key(
        jobs.embed_trajectories(
            spark, write_datasets(tmp_path / "a", observations=rows)
        ),
        "patient_id",
    )
    assert (
        baseline["one"]["embedding"]
        == baseline["equal"]["embedding"]
        != baseline["changed"]["embedding"]
    )
    assert baseline["one"]["history_until"] == rows[699]["effective_date"]
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        reordered_dir = write_datasets(tmp_path / "b", files=3, observations=rows[::-1])
        assert (
            collect_rows_by_key(
                jobs.embed_trajectories(spark, reordered_dir), "patient_id"
            )
            == baseline
        )
