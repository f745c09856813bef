"""Maintain each patient's latest result per lab test from a stream of observations.

Every micro-batch is merged into the buckets that hold its patients, so each snapshot has one row per patient and test.
The max aggregation is order-independent and idempotent, so late rows and replayed batches need no special handling.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators.analytics.patients import (
    get_numeric_results,
    result_recency_key,
)
from wardlake.schemas import TableSpec
from wardlake.sources.namespace import Namespace
from wardlake.sources.scratch import materialize, release_materialized
from wardlake.sources.versioned import VersionedTable
from wardlake.streaming.running import start_stream

LATEST_LABS = TableSpec(
    "latest_labs",
    {
        "patient_id": "string",
        "code": "string",
        "number": "double",
        "effective_date": "timestamp_ntz",
        "file_source": "string",
    },
)


def upsert_results(table: VersionedTable, results: DataFrame) -> None:
    """Upsert a micro-batch from ``get_numeric_results``, keeping the latest result per patient and test."""
    latest = materialize(_get_latest_per_test(results))
    table.merge(
        latest,
        ["patient_id"],
        lambda existing: _get_latest_per_test(existing.unionByName(latest)),
    )
    release_materialized(latest)


def start_latest_labs(
    namespace: Namespace, observations: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that keeps the ``latest_labs`` table up to date."""
    table = namespace.ensure(LATEST_LABS)
    return start_stream(
        get_numeric_results(observations),
        namespace,
        table.name,
        partial(upsert_results, table),
        trigger_interval,
    )


def _get_latest_per_test(results: DataFrame) -> DataFrame:
    latest = results.groupBy("patient_id", "code").agg(
        F.max(result_recency_key()).alias("latest")
    )
    return latest.select("patient_id", "code", "latest.*").select(*LATEST_LABS.columns)
