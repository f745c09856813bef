"""Shared test helpers for running SQL in DuckDB, comparing results, and writing small datasets."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.frames import create_local_df
from wardlake.sources.datasets import DATASETS, get_dataset_path
from wardlake.sources.storage import Folder

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<float>": pa.list_(pa.float32()),
}


def sample_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(dataset_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the dataset's schema. Columns missing from a row are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[sql_type]
            for column, sql_type in DATASETS[dataset_name].columns.items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, dataset_name: str, rows: list[dict]) -> DataFrame:
    columns = DATASETS[dataset_name].columns
    return create_local_df(
        spark,
        ([row.get(column) for column in columns] for row in rows),
        DATASETS[dataset_name].ddl,
    )


def append_parquet_file(
    folder: Path | str, dataset_name: str, rows: list[dict]
) -> Path:
    """Append a Parquet file to a dataset and return its path."""
    dataset_dir = Path(get_dataset_path(str(folder), dataset_name))
    dataset_dir.mkdir(parents=True, exist_ok=True)
    file_path = dataset_dir / f"part-{len(list(dataset_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(dataset_name, rows), file_path)
    return file_path


def write_datasets(folder: Path, files: int = 1, **rows: list[dict]) -> str:
    """Write every dataset into ``folder``. Datasets missing from ``rows`` are written empty."""
    for dataset_name in DATASETS:
        for file_index in range(files):
            append_parquet_file(
                folder, dataset_name, rows.get(dataset_name, [])[file_index::files]
            )
    return str(folder)


def read_dataset_rows(data_dir: str, dataset_name: str) -> list[dict]:
    return pq.read_table(get_dataset_path(data_dir, dataset_name)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_rows_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict indexed by key, using a tuple for composite keys. Keys must be unique."""
    rows = collect_rows(df)
    rows_by_key = {
        (
            tuple(row[name] for name in key_columns)
            if key_columns[1:]
            else row[key_columns[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls last."""
    values = df.select(column).toArrow()[0].to_pylist()
    return sorted(values, key=lambda value: (value is None, value))


def evaluate(
    spark: SparkSession, func: Callable[..., Column], arg_types: str, inputs: Iterable
) -> list:
    """Evaluate a column function on each input. ``arg_types`` lists its arguments' SQL types, separated by spaces."""
    column_types = {
        f"argument_{index}": sql_type
        for index, sql_type in enumerate(arg_types.split())
    }
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    input_df = create_local_df(
        spark,
        rows,
        ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items()),
    )
    return input_df.select(func(*map(col, column_types))).toArrow()[0].to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_shuffle_share(df: DataFrame) -> float:
    """Execute ``df`` and return the largest fraction of a shuffle's bytes sent to a single partition."""
    assert len(df.toArrow())
    shuffle_sizes = list(_iter_shuffle_sizes(df._jdf.queryExecution().executedPlan()))
    # Ignore small shuffles, since skew across a few summary rows is harmless.
    return max(
        max(sizes) / sum(sizes)
        for sizes in shuffle_sizes
        if sum(sizes) > 0.05 * max(map(sum, shuffle_sizes))
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """Simulate executor loss by failing each task's first attempt after it emits its rows. The rows are unchanged."""

    def yield_then_fail_once(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return rows.mapInArrow(yield_then_fail_once, rows.schema)


@contextmanager
def stopping_before_commit() -> Iterator[None]:
    """Interrupt the block at its first ``Folder.publish_text`` call and assert that the interruption occurs."""

    def interrupt(*_: object) -> None:
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", interrupt)
        yield


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for dataset_name in DATASETS:
            connection.execute(
                f"CREATE VIEW {dataset_name} AS SELECT * FROM read_parquet('{get_dataset_path(data_dir, dataset_name)}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=False
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_distribution(
    samples: Iterable[float], cdf: Callable[[float], float]
) -> None:
    """Run a Kolmogorov-Smirnov test against ``cdf``, with a false rejection rate of about 1 in 100,000."""
    expected = np.array([cdf(sample) for sample in sorted(samples)])
    observed = np.arange(1, len(expected) + 1) / len(expected)
    assert np.abs(observed - expected).max() < 2.5 / math.sqrt(len(expected))


def laplace_cdf(scale: float) -> Callable[[float], float]:
    return lambda x: 0.5 + math.copysign(0.5 - math.exp(-abs(x) / scale) / 2, x)


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1e-9
) -> np.ndarray:
    """Return the weights (intercept last) minimising summed log loss plus a ``ridge / 2`` L2 penalty on feature weights."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([ridge] * features.shape[1] + [1e-12])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probabilities = 0.5 + np.tanh(design @ weights / 2) / 2
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def _iter_shuffle_sizes(plan) -> Iterator[list[int]]:
    """Yield the partition sizes in bytes for each shuffle in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "ShuffleQueryStage" and plan.mapStats().isDefined():
        yield list(plan.mapStats().get().bytesByPartitionId())
    if node_name == "AdaptiveSparkPlan":
        yield from _iter_shuffle_sizes(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _iter_shuffle_sizes(plan.plan())
    for index in range(plan.children().size()):
        yield from _iter_shuffle_sizes(plan.children().apply(index))


def _to_sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple[str, str]:
        is_exact = [
            not isinstance(
                value[0] if isinstance(value, list) and value else value, float
            )
            for value in row
        ]
        return repr(
            [value for value, exact in zip(row, is_exact, strict=True) if exact]
        ), repr(row)

    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
