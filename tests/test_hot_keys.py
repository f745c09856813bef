"""Check that shuffles avoid partition skew when one patient, subject or bucket accounts for half of all rows."""

import pytest

from tests.support import largest_shuffle_share, settings
from wardlake.frames import run_concurrently
from wardlake.plans import discover_jobs
from wardlake.sources.datasets import DATASETS, get_dataset_path

NUM_ROWS = 60_000


def skewed_key_expr(key_expr: str, hot: str = "'hot'") -> str:
    return f"if(id % 2 = 0, {hot}, {key_expr})"


def drawn(salt: str, num_values: int | str) -> str:
    return f"pmod(xxhash64('{salt}', id), {num_values})"


TIMESTAMP_EXPR = f"timestampadd(SECOND, {drawn('time', 'DAYS_COVERED * 86400')}, timestamp_ntz'2020-01-01 00:00:00')"
COLUMN_EXPRS = {
    **dict.fromkeys(
        ["encounter_id", "condition_id", "observation_id", "procedure_id"],
        "md5(string(id))",
    ),
    **dict.fromkeys(
        ["period_start", "effective_date", "procedure_date", "started_at"],
        TIMESTAMP_EXPR,
    ),
    **dict.fromkeys(["period_end", "ended_at"], f"{TIMESTAMP_EXPR} + INTERVAL 3 DAYS"),
    **dict.fromkeys(
        ["code", "primary_diagnosis_code", "medication_code"],
        f"md5(string({drawn('code', 400)}))",
    ),
    "patient_id": skewed_key_expr("md5(string(id div 200))"),
    "file_source": "'landing/2026-01-01/a.json'",
    "class_code": "'IMP'",
    "record_id": "id",
    "subject_id": skewed_key_expr("id", hot="0"),
    "age_group": skewed_key_expr(
        "concat(id % 9 + 1, '0-', id % 9 + 1, '9')", hot="'40-49'"
    ),
    "gender": "'female'",
    "billing_cost": drawn("cost", 5_000),
    "source_code": "md5(string(id))",
    "relation": "element_at(array('interacts_with', 'requires'), int(id % 2 + 1))",
    "target_code": "md5(string(id + 1))",
}


def write_skewed_data(spark, data_dir, days):
    def write_dataset(spec):
        exprs = {
            name: COLUMN_EXPRS.get(name, "NULL").replace("DAYS_COVERED", str(days))
            for name in spec.columns
        }
        columns = (
            f"CAST({exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in spec.columns.items()
        )
        df = spark.range(0, 400 if spec.name == "knowledge_edges" else NUM_ROWS, 1, 2)
        df.selectExpr(*columns).write.parquet(get_dataset_path(data_dir, spec.name))

    run_concurrently(spark, write_dataset, DATASETS.values())
    return data_dir


@pytest.fixture(scope="module")
def hot_data(spark, tmp_path_factory):
    return write_skewed_data(spark, str(tmp_path_factory.mktemp("hot")), days=100)


@pytest.fixture(scope="module")
def hot_day(spark, tmp_path_factory):
    return write_skewed_data(spark, str(tmp_path_factory.mktemp("day")), days=1)


@pytest.mark.parametrize(
    "name",
    [
        "patient_summary",
        "patient_trajectories",
        "transition_matrix",
        "masked_sequences",
        "readmission_labels",
        "drug_interactions",
        "rule_violations",
        "slicing_release",
        "private_aggregates",
    ],
)
def test_hot_key_does_not_skew_shuffle_partitions(spark, hot_data, name):
    assert measure_job_skew(spark, hot_data, name) < 0.2


@pytest.mark.parametrize(
    "name", ["transition_matrix", "readmission_labels", "drug_interactions"]
)
def test_single_day_hot_key_does_not_skew_shuffle_partitions(spark, hot_day, name):
    assert measure_job_skew(spark, hot_day, name) < 0.2


def measure_job_skew(spark, data_dir, job_name):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        return largest_shuffle_share(discover_jobs()[job_name](spark, data_dir))
