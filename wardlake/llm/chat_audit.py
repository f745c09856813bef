"""Round-trip digests of formatted conversations, used to verify that the content and loss masks are correct."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, concat, length, lit, size, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.llm.chat import (
    format_conversations,
    extract_loss_text,
    parse_turns,
    text_parts,
    with_expanded_tokens,
)

_COUNT_COLUMNS = (
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_attachments",
    "expanded_tokens",
)
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_BATCH_ROWS = 256


def audit_text_turns(turns_df: DataFrame, tokenizer: str) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, and return the ``conversation_digests``."""
    formatted_df = format_conversations(
        turns_df.withColumn("parts", text_parts("text"))
    )
    return conversation_digests(with_expanded_tokens(formatted_df, tokenizer))


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and two SHA-256 digests per conversation, using only the formatted output.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the text
    covered by the loss mask. Hashing is order-dependent, so segments are sorted and streamed one at a time.
    """
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns("text"),
            "loss": extract_loss_text(col("text"), col("loss_spans")),
        }
    )
    turn_texts = transform(
        "turns",
        lambda turn: concat(
            turn["role"], lit("\n"), array_join(turn["parts"]["text"], ""), lit("\n")
        ),
    )
    segments_df = parsed_df.select(
        "conv_id",
        "segment",
        size("turns").alias("n_turns"),
        length("loss").alias("loss_chars"),
        length("text").alias("formatted_chars"),
        size("attachments").alias("n_attachments"),
        "expanded_tokens",
        array_join(turn_texts, "").cast("binary").alias("turns_sha256"),
        col("loss").cast("binary").alias("loss_sha256"),
    )
    columns = [
        f"conv_id {segments_df.dtypes[0][1]}",
        *(f"{name} long" for name in _COUNT_COLUMNS),
    ]
    schema = StructType.fromDDL(
        ", ".join([*columns, *(f"{name} string" for name in _DIGEST_COLUMNS)])
    )
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        conversations = (
            _aggregate_segments(conv_id, group)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(conversations, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        segments_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(aggregate_partition, schema)
    )


def _aggregate_segments(conv_id: object, segments: Iterator[dict]) -> dict:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    digests = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
    for segment in segments:
        for name in counts:
            counts[name] += segment[name]
        for name, digest in digests.items():
            digest.update(segment[name])
    return {
        "conv_id": conv_id,
        **counts,
        **{name: digest.hexdigest() for name, digest in digests.items()},
    }
