from collections import Counter

import numpy as np
import pytest

from wardlake.llm.arrays import split_and_hash_words
from wardlake.llm.parcels import encode_shard_blobs, decode_shard_blobs


@pytest.mark.parametrize(
    "values", [[0], [0, 255, 256], [1, 2**23, 2**31], [-(2**63), -1, 5, 2**63 - 1]]
)
def test_records_round_trip_through_shard_blobs(values):
    rng = np.random.default_rng(0)
    fields = rng.choice(values, (3, 200))
    shards = rng.integers(5, size=200)
    blobs = encode_shard_blobs(fields, shards).to_pylist()
    decoded = [
        (blob["shard"], *record)
        for blob in blobs
        for record in decode_shard_blobs([blob["packed"]], 3).T
    ]
    assert Counter(decoded) == Counter(zip(shards, *fields, strict=True))


def test_sums_exceeding_input_dtype_do_not_overflow():
    fields = np.array([[7, 7, 7, 8], [2**30, 2**30, 1, 2]], np.int32)
    blobs = encode_shard_blobs(fields, np.array([0, 0, 1, 1]), summed=True)
    assert decode_shard_blobs(blobs["packed"].to_pylist(), 2).tolist() == [
        [7, 7, 8],
        [2**31, 1, 2],
    ]


def test_hashes_match_if_and_only_if_words_are_equal():
    words = [
        b"x" * size + suffix
        for size in range(20)
        for suffix in (b"\0", b"\0\0", b"y", b"\x1c", "é".encode())
    ]
    texts = [
        b"",
        b" ".join(words),
        b" \n",
        b"\t\x0b\x0c\r\n".join(words[::-1]) + b" ",
        b"y",
        b"",
    ]
    hashes, word_counts = split_and_hash_words(texts)
    assert word_counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(hashes, b" ".join(texts).split(), strict=True)))
        == len(set(hashes))
        == len(words)
    )
