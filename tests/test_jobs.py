"""Tests for all built-in jobs: results match the reference SQL, and empty input is handled."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_same_rows, get_executed_plan, run_sql
from wardlake.plans import discover_jobs
from wardlake.sql_text import load_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [
    name
    for name, job in JOBS.items()
    if Path(inspect.getfile(job)).with_name(f"{name}.sql").exists()
]
EMPTY_INPUT_ROW_COUNTS = {
    "budgeted_releases": 1,
    "code_vocabulary": 2,
    "cohort_sizes": 3,
    "column_groups": 6,
    "content_digest": 1,
    "k_anonymity_check": 3,
    "mutual_information": 15,
    "private_aggregates": 44,
    "privacy_utility": 3,
    "quality_rule_results": 16,
    "slicing_utility": 6,
    "table_row_counts": 5,
    "validate_tables": 5,
}


@pytest.fixture(scope="module")
def runs(spark, request):
    """Map each selected (job, dataset) to a future of (rows, plan). These small jobs mostly wait, so run them concurrently."""

    def run_job(name, data_dir):
        result_df = JOBS[name](spark, data_dir)
        return result_df.toArrow(), get_executed_plan(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    catalog_pool = ThreadPoolExecutor(1)
    yield {
        (case["name"], case["data"]): (
            catalog_pool if case["name"] == "cross_catalog_join" else pool
        ).submit(run_job, case["name"], request.getfixturevalue(case["data"]))
        for case in selected_cases
    }
    for executor in (pool, catalog_pool):
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["odd_data", "sample"])
def test_job_matches_reference_sql(runs, request, name, data):
    rows, plan = runs[name, data].result()
    assert len(rows)
    assert_same_rows(
        rows,
        run_sql(
            load_sql(inspect.getmodule(JOBS[name]), name), request.getfixturevalue(data)
        ),
    )
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["no_data"])
def test_job_runs_on_empty_datasets(runs, name, data):
    rows, _ = runs[name, data].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
