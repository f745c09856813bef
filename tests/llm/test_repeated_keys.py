"""Skew tests: half of the rows have a null id and the same length, but no task may receive a large share of them."""

from collections import Counter, defaultdict

import pytest

from tests.support import largest_shuffle_share, collect_rows, settings
from wardlake.frames import create_local_df
from wardlake.llm.mixing import with_copy_counts
from wardlake.llm.packing import pack
from wardlake.llm.sharding import with_shards

NUM_ROWS = 20_000


@pytest.fixture
def rows(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        yield spark.range(0, NUM_ROWS, 1, 32).selectExpr(
            "if(id % 2 = 0, NULL, id) AS doc_id",
            "'web' AS source",
            "0 AS start",
            "if(id % 2 = 0, 10, 11 + id % 50) AS length",
            "md5(string(id)) AS text",
        )


def test_packing_distributes_duplicate_keys_across_blocks(rows):
    packed_df = pack(rows, 128, block_pieces=100)
    assert largest_shuffle_share(packed_df) < 0.2
    pieces = sorted(collect_rows(packed_df), key=lambda piece: piece["offset"])
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert len({piece["text"] for piece in pieces}) == len(pieces) == NUM_ROWS
    assert max(sequence_lengths.values()) <= 128


def test_sharding_assigns_slots_for_hot_key_without_skew(rows):
    sharded_df = with_shards(rows, 3, part_rows=100)
    assert largest_shuffle_share(sharded_df) < 0.2
    result_rows = collect_rows(sharded_df)
    slots_by_shard = defaultdict(list)
    for row in result_rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert len({row["text"] for row in result_rows}) == len(result_rows) == NUM_ROWS
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({row["shard"] for row in result_rows if row["doc_id"] is None}) == 1


def test_mixing_distributes_tied_rows_across_tasks(spark, rows):
    weights_df = create_local_df(spark, [("web", 1.0)], "source string, weight double")
    mixed_df = with_copy_counts(rows, weights_df, "length", budget=200_000)
    assert largest_shuffle_share(mixed_df) < 0.2
    result_rows = collect_rows(mixed_df)
    assert len(result_rows) == NUM_ROWS
    assert sum(row["length"] * row["copies"] for row in result_rows) == 200_000
