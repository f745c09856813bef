import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.support import evaluate, get_executed_plan, collect_rows
from wardlake.frames import create_local_df
from wardlake.llm.sharding import jump_hash, find_moved_rows, with_shards, write_shards


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 24, 1_000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(Random(seed).getrandbits(64) - 2**63 for seed in range(500)),
    ]
    expected = [reference_jump_hash(key, shards) for key in keys]
    assert evaluate(spark, lambda key: jump_hash(key, shards), "long", keys) == expected


def test_adding_shards_moves_minimal_rows_to_new_shards_only(spark):
    moved_rows = collect_rows(find_moved_rows(spark.range(20_000), 24, 30, "id"))
    assert {row["new_shard"] for row in moved_rows} == set(range(24, 30))
    assert len(moved_rows) == pytest.approx(20_000 * 6 / 30, rel=0.05)


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark):
    keys = [*range(6_000), None, None, 7, 7]
    sharded_df = with_shards(create_local_df(spark, zip(keys), "doc_id long"), 3)
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for row in collect_rows(sharded_df):
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_key[row["doc_id"]].add(row["shard"])
    assert all(
        sorted(slots) == list(range(len(slots))) and 1_800 < len(slots) < 2_200
        for slots in slots_by_shard.values()
    )
    assert Counter(map(len, shards_by_key.values())) == {1: 6_001}
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sharded_df))


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(spark.range(200), tmp_path / "shards", 4, "id")
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "id", "shard", "slot"
    )
    assert sorted(written_df.collect()) == sorted(
        with_shards(spark.range(200), 4, "id").collect()
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="positive"):
        with_shards(spark.range(1), 0, "id")
