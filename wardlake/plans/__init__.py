"""Built-in jobs. Each takes a SparkSession and a directory of Parquet datasets and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory in the cluster's shared scratch
space. The ``.sql`` files next to the jobs are equivalent DuckDB queries, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``<package>.jobs`` module, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{package.name}.jobs")
        for package in pkgutil.iter_modules(__path__)
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
