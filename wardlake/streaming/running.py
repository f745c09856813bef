"""Start streaming queries that commit micro-batches to versioned tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.sources.namespace import Namespace


def start_stream(
    stream_df: DataFrame,
    namespace: Namespace,
    checkpoint_name: str,
    commit: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``commit``.

    The query runs every ``trigger_interval`` (e.g. ``"1 minute"``), or by default processes available data and stops.
    The checkpoint is stored alongside the tables under ``checkpoint_name``, so a restart resumes from it. Spark replays
    interrupted micro-batches, so ``commit`` must be idempotent.
    """

    def commit_batch(batch_df: DataFrame, _: int) -> None:
        namespace.refresh()
        commit(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{namespace.folder.uri}/_streams/{checkpoint_name}"
    ).start()
