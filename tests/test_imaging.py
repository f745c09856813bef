import hashlib
from collections import Counter
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    evaluate,
    make_df,
    collect_rows_by_key,
    collect_rows,
    run_sql,
    collect_sorted_values,
)
from wardlake.operators import imaging
from wardlake.operators.integrity import compute_object_digests
from wardlake.plans.imaging import jobs
from wardlake.sources.datasets import read_datasets
from wardlake.sources.files import read_objects
from wardlake.sql_text import load_sql


def test_second_batch_registers_only_new_images(spark, namespace, tmp_path):
    image = {
        "image_id": "a",
        "generated_at": datetime(2026, 1, 2, 23, 59),
        "content": b"pixels",
    }
    imaging.register_images(namespace, make_df(spark, "retinal_images", [image, image]))
    table = imaging.register_images(
        namespace, make_df(spark, "retinal_images", [image, {"image_id": "b"}])
    )

    assert collect_sorted_values(table.read(), "image_id") == ["a", "b"]
    assert "content" not in table.spec.columns
    assert len(list(tmp_path.rglob("generated_day=2026-01-02/*.parquet"))) == 1


def test_link_to_visits_matches_reference_sql_above_broadcast_limit(spark, odd_data):
    tables = read_datasets(
        spark, odd_data, "retinal_images", "encounters", "conditions", "observations"
    )
    linked_df = imaging.link_to_visits(*tables, broadcast_limit=0)
    assert_same_rows(
        linked_df.toArrow(), run_sql(load_sql(jobs, "cross_modal_lookup"), odd_data)
    )


def test_prompt_lookup_by_code_falls_back_to_default(spark):
    get_prompt = partial(
        imaging.image_prompt, prompts={"DX-E11.3": "a prompt made up for the test"}
    )
    prompts = evaluate(spark, get_prompt, "string", ["DX-E11.3", "I10"])
    assert prompts == ["a prompt made up for the test", imaging.DEFAULT_PROMPT]


def test_splits_match_fractions_and_are_stable_after_filtering(spark):
    images_df = spark.range(20_000).withColumn("image_id", col("id").cast("string"))
    splits = {
        row["id"]: row["split"]
        for row in collect_rows(imaging.assign_splits(images_df, "image_id", seed=1))
    }
    fractions = {
        name: count / len(splits) for name, count in Counter(splits.values()).items()
    }
    assert fractions == pytest.approx(imaging.SPLIT_FRACTIONS, abs=0.01)

    subset_df = imaging.assign_splits(
        images_df.filter("id % 7 = 0").repartition(3), "image_id", seed=1
    )
    assert all(row["split"] == splits[row["id"]] for row in collect_rows(subset_df))
    with pytest.raises(ValueError, match="add up"):
        imaging.assign_splits(images_df, "image_id", 1, {"train": 0.8, "test": 0.1})


def test_each_image_gets_one_split(spark, odd_data, reordered_odd_data):
    splits = collect_rows_by_key(jobs.image_dataset_split(spark, odd_data), "image_id")
    assert splits.keys() == {
        row["image_id"] for row in read_dataset_rows(odd_data, "retinal_images")
    }
    assert (
        collect_rows_by_key(
            jobs.image_dataset_split(spark, reordered_odd_data), "image_id"
        )
        == splits
    )


def test_directory_scan_detects_empty_and_duplicate_files(spark, tmp_path):
    contents = {"p1/a.png": b"same", "p2/b c.png": b"same", "p2/empty.png": b""}
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    digests = collect_rows_by_key(
        compute_object_digests(read_objects(spark, str(tmp_path))), "path"
    )
    assert {
        path: (row["byte_count"], row["sha256"], row["copies"])
        for path, row in digests.items()
    } == {
        f"file:{tmp_path}/{name}": (
            len(content),
            hashlib.sha256(content).hexdigest(),
            2 if content else 1,
        )
        for name, content in contents.items()
    }
