from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_rows_by_key, collect_rows
from wardlake.frames import create_local_df
from wardlake.llm.jobs import PACKING_TOKENIZER
from wardlake.llm.packing import (
    assemble_sequences,
    partition_by_differencing,
    pack_into_windows,
    pack,
    tokenize_into_pieces,
)
from wardlake.llm.tokenizing import resolve_tokenizer_path


def loads(lengths, window_ids):
    return sorted(np.bincount(window_ids, lengths).astype(int))


def test_differencing_matches_textbook_partitions():
    two_way = np.array([8, 7, 6, 5, 4])
    three_way = np.array([8, 7, 6, 5, 4])
    assert loads(two_way, partition_by_differencing(two_way, 2)) == [14, 16]
    assert loads(three_way, partition_by_differencing(three_way, 3)) == [8, 11, 11]


def test_windows_are_added_until_none_overflows():
    lengths = np.array([6, 6, 6, 6, 6])
    assert loads(lengths, pack_into_windows(lengths, 10)) == [6] * 5
    assert loads(lengths, pack_into_windows(lengths, 12)) == [6, 12, 12]


def test_docs_can_be_reconstructed_from_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed * 7) for seed in range(60))]
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    packed_df = pack(
        tokenize_into_pieces(documents(spark, texts), tokenizer_path, 2, 512),
        512,
        block_pieces=100,
    )
    sequences = collect_rows_by_key(
        assemble_sequences(packed_df, 512, pad_id=7), "sequence_id"
    )
    token_ids = {
        sequence_id: np.frombuffer(row["ids"], "<u4").tolist()
        for sequence_id, row in sequences.items()
    }

    reconstructed = defaultdict(list)
    for piece in collect_rows(packed_df.orderBy("start")):
        assert piece["start"] == len(reconstructed[piece["doc_id"]])
        assert piece["offset"] in sequences[piece["sequence_id"]]["piece_offsets"]
        reconstructed[piece["doc_id"]] += token_ids[piece["sequence_id"]][
            piece["offset"] : piece["offset"] + piece["length"]
        ]
    tokenizer = Tokenizer.from_file(tokenizer_path.removeprefix("file://"))
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in enumerate(texts)
    }
    assert sum(row["tokens"] for row in sequences.values()) == sum(
        map(len, reconstructed.values())
    )
    assert all(
        token_ids[sequence_id][row["tokens"] :] == [7] * (512 - row["tokens"])
        for sequence_id, row in sequences.items()
    )


def test_packing_has_low_padding_and_ignores_input_order(spark):
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.4, 0.9, 3_000)
        .clip(1, 4096)
        .astype(int)
        .tolist()
    )
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    forward_result, reversed_result = (
        collect_rows_by_key(
            pack(
                create_local_df(
                    spark, input_rows, "doc_id long, start long, length long"
                ),
                4096,
            ),
            "doc_id",
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert sum(lengths) > 0.98 * 4096 * len(
        {row["sequence_id"] for row in forward_result.values()}
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_raises_on_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack(
            create_local_df(
                spark, [(1, 0, length)], "doc_id long, start long, length long"
            ),
            10,
        )
