from collections import Counter
from random import Random
from statistics import median_high, median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    floor,
    spark_partition_id,
)

from tests.support import (
    fail_first_task_attempt,
    largest_shuffle_share,
    get_executed_plan,
    collect_rows_by_key,
    collect_rows,
    settings,
)
from wardlake.frames import create_local_df
from wardlake.operators import skew


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(spark):
    df = create_local_df(
        spark, [(1, "a"), (2, None), (3, ""), (4, "b")], "id int, key string"
    )
    lookup_df = create_local_df(spark, [("a", 10), (None, 20)], "key string, value int")
    actual = {
        row["id"]: row["value"]
        for row in collect_rows(skew.lookup_join(df, lookup_df, ["key"]))
    }
    assert actual == {1: 10, 2: 20, 3: None, 4: None}


def test_lookup_supports_aqe_skew_join(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        df = spark.range(0, 50_000, 1, 8).withColumn(
            "key", expr("if(id % 20 = 0, id, -1)")
        )
        joined_df = skew.lookup_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.toArrow()) == 50_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_preceding_aggregates_match_sequential_scan(spark):
    rng = Random(1)
    keys = ["hot", "hot", "cold", None]
    values = [None, *range(-3, 9)]
    rows = [(rng.choice(keys), time, rng.choice(values)) for time in range(400)]
    result_df = skew.with_preceding_aggregates(
        create_local_df(spark, rows, "key string, time int, value int"),
        ["key"],
        floor(col("time") / 7),
        ["time"],
        total=(F.sum, col("value")),
        least=(F.min, col("value")),
        greatest=(F.max, col("value")),
    )
    actual = collect_rows_by_key(result_df, "time")
    assert len(actual) == len(rows)
    for key, time, _ in rows:
        preceding = [
            value
            for other_key, _, value in rows[:time]
            if other_key == key and value is not None
        ]
        expected = (
            (sum(preceding), min(preceding), max(preceding))
            if preceding
            else (None, None, None)
        )
        assert (
            actual[time]["total"],
            actual[time]["least"],
            actual[time]["greatest"],
        ) == expected


def test_index_per_key_is_ordered_and_contiguous_after_task_retries(spark):
    df = spark.range(0, 600, 1, 4).selectExpr(
        "nullif(id % 2, 1) AS key", "id % 3 AS place"
    )
    indexed_rows = collect_rows_by_key(
        skew.with_index_per_key(
            fail_first_task_attempt(df), ["key"], "turn", ["place"]
        ),
        "key",
        "turn",
    )
    expected = {(key, index): index // 100 for key in (0, None) for index in range(300)}
    assert {row_key: row["place"] for row_key, row in indexed_rows.items()} == expected


def test_index_per_key_distributes_hot_key_across_tasks(spark):
    df = spark.range(0, 20_000, 1, 32).selectExpr(
        "'hot' AS key", "md5(string(id)) AS payload"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_shuffle_share(skew.with_index_per_key(df, ["key"], "turn")) < 0.2


@pytest.mark.parametrize("part_rows", [3, 7])
def test_chunks_are_full_except_last_per_key(spark, part_rows):
    row_counts = {None: 7, "a": 3, "b": 1}
    df = create_local_df(spark, zip(Counter(row_counts).elements()), "key string")
    chunk_sizes = Counter(
        map(tuple, skew.with_chunk_id(df, ["key"], "part", part_rows).collect())
    )
    assert chunk_sizes == Counter(
        (key, index // part_rows)
        for key, count in row_counts.items()
        for index in range(count)
    )


def test_row_numbers_are_ordered_across_range_partitions(spark):
    numbered_df = skew.with_row_number(spark.range(300_000), [desc("id")], "number")
    assert numbered_df.where("id + number = 300000").count() == 300_000
    assert "SinglePartition" not in get_executed_plan(numbered_df)


@pytest.mark.parametrize("buffer_values", [300, 5])
def test_clamping_preserves_median_bounds_and_limits_distinct_values(
    spark, buffer_values
):
    rng = Random(2)
    groups = {
        "spread": [rng.lognormvariate(0, 4) for _ in range(20_000)],
        "odd size": [rng.random() for _ in range(9_999)],
        "two clumps": [1.0] * 3_000 + [2.0] * 3_000,
        "clump just below the middle": [5.0] * 4_999
        + [5 + rng.random() for _ in range(5_001)],
        "clump just above the middle": [rng.random() for _ in range(5_000)]
        + [5.0] * 5_000,
        "few values": [float(rng.randrange(9)) for _ in range(5_000)],
        **{f"tiny {size}": [rng.random() for _ in range(size)] for size in range(1, 8)},
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_df(spark, rows, "key string, value double")
    clamped_pdf = (
        skew.clamp_around_median(df, ["key"], ["value"], 20_000, buffer_values)
        .toPandas()
        .dropna()
    )
    for key, original in groups.items():
        clamped = clamped_pdf.value[clamped_pdf.key == key].tolist()
        assert (len(clamped), median_low(clamped), median_high(clamped)) == (
            len(original),
            *median_bounds(original),
        ), key
        assert len(set(clamped)) <= buffer_values + 2, key


def test_clamping_without_keys(spark):
    squares_df = spark.range(10_001).select((col("id") ** 2).alias("value"))
    clamped_df = skew.clamp_around_median(
        squares_df, [], ["value"], 10_001, buffer_values=200
    )
    median, distinct_count = clamped_df.agg(
        F.median("value"), count_distinct("value")
    ).first()
    assert median == 5_000**2
    assert distinct_count <= 200


def median_bounds(values):
    return median_low(values), median_high(values)


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_salted_lookup_returns_each_row_once_and_distributes_hot_key(
    spark, broadcast_rows
):
    df = spark.range(0, 6_000, 1, 6).selectExpr("id", "if(id % 2 = 0, NULL, id) AS key")
    lookup_df = create_local_df(
        spark,
        [(None, 3_000, "hot"), (1, 1, "cold"), (-5, 500, "unused")],
        "key long, n long, v string",
    )
    unoptimized_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, unoptimized_conf):
        joined_df = skew.salted_lookup_join(
            df, lookup_df, ["key"], "n", "id", broadcast_rows=broadcast_rows
        )
        actual = joined_df.select("v", spark_partition_id()).collect()
    assert Counter(value for value, _ in actual) == {
        "hot": 3_000,
        "cold": 1,
        None: 2_999,
    }
    assert (
        max(
            Counter(
                partition_id for value, partition_id in actual if value == "hot"
            ).values()
        )
        < 1_000
    )
