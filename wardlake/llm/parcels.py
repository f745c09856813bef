"""Serialize small integer records into one compressed blob per shard, so a shuffle moves only a few bytes for each."""

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard

SHARD_BLOB_DDL = "shard long, records long, packed binary"
# Number of low-order bits that each leading field contributes to the sort key within a shard.
_SORT_BITS = (12, 12, 8, 8)


def encode_shard_blobs(
    fields: np.ndarray, shards: np.ndarray, summed: bool = False
) -> pa.RecordBatch:
    """Encode one ``SHARD_BLOB_DDL`` row per non-empty shard. ``fields`` has shape (num_fields, num_records).

    Records are approximately sorted and split into byte planes, so runs and small values compress well. With
    ``summed``, adjacent records that match on all but the last field are merged by summing that field. Fields are
    reordered one at a time to avoid holding a second copy of the records in memory.
    """
    order = _approximate_argsort(fields, shards)
    shards = shards.take(order)
    last_field = fields[-1].take(order)
    is_shard_start = np.diff(shards, prepend=-1) != 0
    if summed:
        is_run_start = is_shard_start.copy()
        for field in fields[:-1]:
            is_run_start[1:] |= np.diff(field.take(order)) != 0
        last_field = np.add.reduceat(
            last_field, np.flatnonzero(is_run_start), dtype=np.int64
        )
        order, shards, is_shard_start = (
            order[is_run_start],
            shards[is_run_start],
            is_shard_start[is_run_start],
        )

    max_value = int(max(fields.max(initial=0), last_field.max(initial=0)))
    byte_width = 8 if fields.min(initial=0) < 0 else max_value.bit_length() // 8 + 1
    byte_planes = np.empty((byte_width, len(fields), len(order)), np.uint8)
    for field_idx, field in enumerate(
        chain((values.take(order) for values in fields[:-1]), [last_field])
    ):
        for byte_idx in range(byte_width):
            byte_planes[byte_idx, field_idx] = field >> 8 * byte_idx
    starts = np.flatnonzero(is_shard_start)
    compressor = zstandard.ZstdCompressor(level=1)
    sizes = np.diff(starts, append=len(shards))
    chunks = (
        byte_planes[:, :, start : start + size].copy().data
        for start, size in zip(starts, sizes, strict=True)
    )
    blobs = pa.array(
        [bytes([byte_width]) + compressor.compress(chunk) for chunk in chunks],
        pa.binary(),
    )
    return pa.record_batch({"shard": shards[starts], "records": sizes, "packed": blobs})


def decode_shard_blobs(blobs: Iterable[bytes], num_fields: int) -> np.ndarray:
    """Decode blobs and concatenate their records in order, as int32 if all byte widths are below 4, else int64."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(blob[1:]), np.uint8).reshape(blob[0], num_fields, -1)
        for blob in blobs
    ]
    byte_width = 4 if all(len(chunk) < 4 for chunk in chunks) else 8
    offset = 0
    records = np.zeros(
        (num_fields, sum(chunk.shape[2] for chunk in chunks)), f"<i{byte_width}"
    )
    byte_view = records.view(np.uint8).reshape(*records.shape, byte_width)
    for chunk in chunks:
        for byte_idx, plane in enumerate(chunk):
            byte_view[:, offset : offset + chunk.shape[2], byte_idx] = plane
        offset += chunk.shape[2]
    return records


def _approximate_argsort(fields: np.ndarray, shards: np.ndarray) -> np.ndarray:
    sort_key = shards.astype(np.int64)
    for field, bits in zip(fields, _SORT_BITS, strict=False):
        sort_key <<= bits
        sort_key |= field & (2**bits - 1)
    return np.argsort(sort_key)
