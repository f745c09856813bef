import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from random import Random

from pyspark.sql.functions import col

from tests import odd_rows
from tests.support import (
    read_dataset_rows,
    collect_rows_by_key,
    collect_rows,
    collect_sorted_values,
    write_datasets,
)
from wardlake.frames import create_local_df
from wardlake.operators.analytics import cohorts, estimates, paging
from wardlake.plans.analytics import jobs


def test_every_page_can_be_fetched_from_its_cursor(spark):
    ids = ["", "B", "B", "a", "b", "b", "b", "c", "é"]
    df = create_local_df(spark, [(row_id,) for row_id in [None, *ids]], "id string")
    pages = sorted(
        collect_rows(paging.build_page_index(df, "id", 2)),
        key=lambda page: page["page_number"],
    )
    fetched = [
        collect_sorted_values(
            paging.fetch_page(df, "id", page["after_cursor"], 2), "id"
        )
        for page in pages
    ]

    assert fetched == [ids[:3], ids[3:7], ids[7:]]
    assert [
        (page["first_id"], page["last_id"], page["row_count"]) for page in pages
    ] == [(page[0], page[-1], len(page)) for page in fetched]
    assert paging.fetch_page(df, "id", "é", 2).isEmpty()


def test_pair_counts_are_exact_for_baskets_exceeding_band_size(spark):
    baskets = [
        list(range(150)),
        list(range(64, 150)),
        list(range(0, 150, 2)),
        [3, 4],
        [3, 4],
        [],
    ]
    pair_counts_df = cohorts.count_item_pairs(
        create_local_df(spark, [(basket,) for basket in baskets], "items array<int>")
    )
    expected = Counter(
        pair for basket in baskets for pair in combinations_with_replacement(basket, 2)
    )
    assert {
        pair: row["baskets"]
        for pair, row in collect_rows_by_key(pair_counts_df, "item_a", "item_b").items()
    } == expected


def test_small_patient_counts_are_exact(spark, odd_data):
    patients = defaultdict(list)
    for row in read_dataset_rows(odd_data, "observations"):
        if None not in (row["patient_id"], row["code"], row["effective_date"]):
            for year in (row["effective_date"].year, None):
                patients[row["code"], year].append(row["patient_id"])
    actual = collect_rows_by_key(
        jobs.approx_code_reach(spark, odd_data), "code", "care_year"
    )
    assert {
        key: (row["row_count"], row["patients_estimate"]) for key, row in actual.items()
    } == {key: (len(ids), len(set(ids))) for key, ids in patients.items()}


def test_large_patient_counts_are_within_tolerance_and_invariant_to_duplicates_and_partitioning(
    spark,
):
    def estimate_counts(copies, num_partitions):
        df = spark.range(0, 60_000 * copies, 1, num_partitions).selectExpr(
            "string(id % 60000) AS patient_id",
            "explode(array(900, 5000, 60000)) AS code",
            "make_timestamp_ntz(int(2020 + id % 2), 1, 1, 0, 0, 0) AS effective_date",
        )
        result_df = estimates.estimate_patients_per_test(
            df.filter(col("patient_id").cast("int") < col("code"))
        )
        return {
            key: row["patients_estimate"]
            for key, row in collect_rows_by_key(result_df, "code", "care_year").items()
        }

    baseline = estimate_counts(copies=1, num_partitions=1)
    assert estimate_counts(copies=3, num_partitions=7) == baseline
    for (patient_count, year), estimate in baseline.items():
        assert abs(estimate / (patient_count / 2 if year else patient_count) - 1) < 0.1


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    rng = Random(4)
    frequent_code_rows = [
        {"code": "LB-X", "value_unit": "g", "value": f"{rng.gauss(0, 50):.2f}"}
        for _ in range(40_000)
    ]
    observations = odd_rows.observations(rng) + frequent_code_rows
    groups = defaultdict(list)
    for row in observations:
        if row["code"] is not None and re.fullmatch(
            r"-?[0-9]+(\.[0-9]+)?", row["value"] or ""
        ):
            groups[row["code"], row["value_unit"]].append(float(row["value"]))
    data_dir = write_datasets(tmp_path, files=5, observations=observations)
    actual = collect_rows_by_key(
        jobs.approx_lab_quantiles(spark, data_dir), "code", "value_unit"
    )

    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        values = sorted(groups[key])
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        tolerance = 0.001 * len(values) + 1
        for name, quantile in estimates.PERCENTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
