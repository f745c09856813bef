"""Vectors packed into blocks: dense matrices of bounded size, each holding rows of a single group.

A group can span any number of blocks and tasks, so one group may contain every row. Spark joins each block to its
group's parameters and aggregates the per-block results; numpy only processes one block at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_ROWS = 8_192
_BLOCK_SCHEMA = "group string, rows bigint, dtype string, matrix binary, tags binary"


def pack_blocks(
    df: DataFrame, vector: Column | str, tag: Column | str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Pack each partition's rows by ``group``, without a shuffle. ``tag`` is an integer stored with each vector."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            batch = batch if pending is None else pa.concat_batches([pending, batch])
            group_ranges = pairwise(
                [0, *pc.run_end_encode(batch["group"]).run_ends.to_pylist()]
            )
            *blocks, pending = (
                batch.slice(offset, min(block_rows, end - offset))
                for start, end in group_ranges
                for offset in range(start, end, block_rows)
            )
            if blocks:
                yield pa.RecordBatch.from_pylist(
                    [_encode_block(block) for block in blocks]
                )
        if pending is not None:
            yield pa.RecordBatch.from_pylist([_encode_block(pending)])

    tagged = df.select("group", vector, tag).toDF("group", "vector", "tag")
    return tagged.sortWithinPartitions("group").mapInArrow(
        pack_partition, _BLOCK_SCHEMA
    )


def _encode_block(batch: pa.RecordBatch) -> dict:
    values = batch["vector"].flatten().to_numpy()
    return {
        "group": batch["group"][0].as_py(),
        "rows": len(batch),
        "dtype": values.dtype.str,
        "matrix": values.tobytes(),
        "tags": batch["tag"].to_numpy().astype(np.int64).tobytes(),
    }


def decode_matrix(block: dict) -> np.ndarray:
    """Decode a block into a float64 matrix with one vector per row."""
    return (
        np.frombuffer(block["matrix"], block["dtype"])
        .astype(np.float64)
        .reshape(block["rows"], -1)
    )


def decode_tags(block: dict) -> np.ndarray:
    return np.frombuffer(block["tags"], np.int64)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each block or group as a dictionary, with array columns converted to numpy arrays."""
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        yield from (
            dict(zip(batch.schema.names, values, strict=True))
            for values in zip(*columns, strict=True)
        )


def map_rows(df: DataFrame, func: Callable[[dict], dict], ddl: str) -> DataFrame:
    """Apply ``func`` to each block or group. Arrays are passed as numpy arrays; unchanged columns pass through."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | func(row) for row in iter_rows([batch])], arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def sum_arrays(column: str) -> Column:
    """Sum equal-length arrays element-wise, with map-side partial aggregation."""
    return vector_to_array(Summarizer.sum(array_to_vector(col(column)))).alias(column)
