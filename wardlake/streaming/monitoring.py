"""Evaluate observation data quality rules per load date as rows are appended."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.clinical import load_date
from wardlake.operators.quality import SUITES, status
from wardlake.schemas import TableSpec
from wardlake.sources.namespace import Namespace
from wardlake.streaming.running import start_stream

OBSERVATION_QUALITY = "observation_quality"
_NULL_COUNT_COLUMNS = {
    "id": "null_ids",
    "subject": "null_patients",
    "text": "null_texts",
}


def compute_quality_by_load_date(observations: DataFrame) -> DataFrame:
    """Compute the row count, violations per rule and status for each load date of a batch or streaming DataFrame."""
    violations = {
        _NULL_COUNT_COLUMNS[rule.reason]: rule.broken_by(col(rule.column))
        for rule in SUITES["observations"]
    }
    counts = observations.groupBy(load_date().alias("load_date")).agg(
        count("*").alias("row_count"),
        *(count_if(violation).alias(name) for name, violation in violations.items()),
        count_if(greatest(*violations.values())).alias("failing_rows"),
    )
    return counts.withColumn("status", status(col("failing_rows")))


def start_quality_monitor(
    namespace: Namespace, observations: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that keeps the ``observation_quality`` table up to date.

    The state is one row of counters per date, so no watermark is needed and late rows are always counted.
    """
    metrics = compute_quality_by_load_date(observations)
    table = namespace.ensure(TableSpec(OBSERVATION_QUALITY, dict(metrics.dtypes)))
    return start_stream(
        metrics,
        namespace,
        OBSERVATION_QUALITY,
        table.overwrite,
        trigger_interval,
        mode="complete",
    )
