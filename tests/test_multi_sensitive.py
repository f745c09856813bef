import math
from collections import Counter, defaultdict
from operator import itemgetter
from random import Random

import pytest

from tests.support import make_df, collect_rows_by_key, collect_rows, write_datasets
from wardlake.operators.privacy.mondrian import mondrian
from wardlake.operators.privacy.releases import SENSITIVE_ATTRIBUTES
from wardlake.plans.privacy import jobs
from wardlake.sources.namespace import PROTECTED, Namespace

AXES = ("age", "systolic_bp")


def records(count):
    rng = Random(3)
    codes = dict(
        zip(
            SENSITIVE_ATTRIBUTES,
            ([*"abcdefg"], [*"mmmmnop", None], [*"xxyz", None]),
            strict=True,
        )
    )
    return [
        {
            "record_id": record_id,
            "age": rng.randrange(90),
            "systolic_bp": float(rng.randrange(90, 200)),
        }
        | {name: rng.choice(values) for name, values in codes.items()}
        for record_id in range(count)
    ]


def get_bounds(rows):
    return tuple(agg(row[axis] for row in rows) for axis in AXES for agg in (min, max))


def reference_buckets(rows, global_bounds):
    bounds = get_bounds(rows)
    for offset in sorted(
        (0, 2),
        key=lambda i: -(bounds[i + 1] - bounds[i])
        / (global_bounds[i + 1] - global_bounds[i]),
    ):
        get_value = itemgetter(AXES[offset // 2])
        median = sorted(map(get_value, rows))[(len(rows) - 1) // 2]
        halves = [row for row in rows if get_value(row) <= median], [
            row for row in rows if get_value(row) > median
        ]
        if all(
            len({row[name] for row in half} - {None}) >= 3
            for half in halves
            for name in SENSITIVE_ATTRIBUTES
        ):
            return [
                bucket
                for half in halves
                for bucket in reference_buckets(half, global_bounds)
            ]
    return [rows]


@pytest.mark.parametrize("unplaced, withheld", [(2, 2), (60, 0)])
def test_buckets_match_recursive_reference_and_preserve_values(
    spark, tmp_path, unplaced, withheld
):
    rows = records(800)
    for i, row in enumerate(rows[:unplaced]):
        row.update({"age": None} if i % 2 else {"systolic_bp": math.nan})
    expected = {
        get_bounds(bucket): bucket
        for bucket in reference_buckets(rows[unplaced:], get_bounds(rows[unplaced:]))
    }
    if not withheld:
        expected[(None,) * 4] = rows[:unplaced]

    released = defaultdict(list)
    for row in collect_rows(
        jobs.multi_sensitive_release(
            spark, write_datasets(tmp_path, study_records=rows), tmp_path / "out"
        )
    ):
        released[row["age_low"], row["age_high"], row["bp_low"], row["bp_high"]].append(
            row
        )
    assert released.keys() == expected.keys()
    for key, bucket in expected.items():
        assert {row["bucket_size"] for row in released[key]} == {len(bucket)}
        for get_column_group in (
            itemgetter(SENSITIVE_ATTRIBUTES[0]),
            itemgetter(*SENSITIVE_ATTRIBUTES[1:]),
        ):
            assert Counter(map(get_column_group, released[key])) == Counter(
                map(get_column_group, bucket)
            )
    get_sensitive_values = itemgetter(*SENSITIVE_ATTRIBUTES)
    assert (
        sum(
            Counter(map(get_sensitive_values, released[key]))
            == Counter(map(get_sensitive_values, expected[key]))
            for key in expected
        )
        < 3
    )
    assert (
        Namespace(spark, tmp_path / "out", PROTECTED)["multi_sensitive_withheld"]
        .read()
        .first()[0]
        == withheld
    )


def test_distributed_splits_match_single_task_splits_with_multiple_sensitive_attributes(
    spark,
):
    df = make_df(spark, "study_records", records(100))
    single_task_df, distributed_df = (
        mondrian(df, AXES, 1, 3, SENSITIVE_ATTRIBUTES, task_rows=size)
        for size in (100, 1)
    )
    assert collect_rows_by_key(single_task_df, "record_id") == collect_rows_by_key(
        distributed_df, "record_id"
    )
