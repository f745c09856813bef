"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

``tokenize_into_pieces`` splits only documents longer than a sequence. ``pack`` hash-partitions the pieces into
bounded-size blocks, spreading duplicates and long documents evenly, then divides each block into balanced windows.
``assemble_sequences`` concatenates the token IDs. Packing needs only lengths, so its input can omit the token IDs.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    nullifzero,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from wardlake.frames import get_shuffle_partitions
from wardlake.llm.arrays import iter_values, iter_text_blocks, run_offsets
from wardlake.llm.columns import unwrap_rows, to_utf8, wrap_rows
from wardlake.llm.tokenizing import BLOCK_BYTES, ID_TYPE, make_worker_cache_getter
from wardlake.operators.skew import with_chunk_id
from wardlake.sources.scratch import materialize_with_metric

BLOCK_PIECES = 1024
_REPEATS_TOGETHER = 8
_WINDOW_BITS = 24


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``key``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32 token IDs). A null or empty
    text yields one piece containing only ``end_id``. Duplicate rows yield duplicate pieces, and null keys are kept.
    """
    get_cache = make_worker_cache_getter(docs.sparkSession, tokenizer)
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()
    width = ID_TYPE.itemsize

    def tokenize_block(texts: list[bytes], row_offset: int) -> Iterator[tuple]:
        for row, encoded in enumerate(get_cache().encode(texts), row_offset):
            ids = encoded + eos_bytes
            n_ids = len(ids) // width
            for start in range(0, n_ids, capacity):
                yield row, start, min(capacity, n_ids - start), n_ids, ids[
                    start * width : (start + capacity) * width
                ]

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for block in iter_text_blocks(iter_values(batch["text"]), BLOCK_BYTES):
                row_indices, *columns = map(
                    pa.array, zip(*tokenize_block(block, row_offset), strict=True)
                )
                yield pa.record_batch(
                    [batch["key"].take(row_indices), *columns],
                    ["key", "start", "length", "doc_tokens", "ids"],
                )
                row_offset += len(block)

    texts = docs.select(col(key).alias("key"), to_utf8(text).alias("text"))
    schema = f"key {texts.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(tokenize_partition, schema).withColumnRenamed("key", key)


def pack(
    pieces: DataFrame,
    capacity: int,
    key: str = "doc_id",
    block_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``key``, ``start`` and a ``length`` of 1 to ``capacity``.

    Pieces in a sequence are contiguous from offset 0 and total at most ``capacity`` tokens. Sequence IDs are unique but
    not consecutive. Ties are broken by key and start, so the result is independent of input order. Duplicate pieces are
    all kept, and heavily duplicated ones are spread across blocks. A null or out-of-range length raises ``ValueError``.
    """
    rows = wrap_rows(
        pieces, key=col(key), start=col("start"), length=col("length").cast("long")
    )
    metrics = struct(
        count("*").alias("all"),
        count_if(col("length").between(1, capacity)).alias("fitting"),
    )
    rows, (num_pieces, num_valid) = materialize_with_metric(rows, metrics)
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length between 1 and {capacity}"
        )

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [("length", "descending"), ("key", "ascending"), ("start", "ascending")]
        )
        lengths = block["length"].to_numpy()
        windows = pack_into_windows(lengths, capacity)
        order = np.argsort(windows, kind="stable")
        windows = windows[order]
        offsets = run_offsets(lengths[order])
        return pa.table(
            {
                "row": block["row"].take(order),
                "sequence_id": block["block"][0].as_py() << _WINDOW_BITS | windows,
                "offset": offsets - offsets[np.searchsorted(windows, windows)],
            }
        )

    key_cols = ["key", "start", "length"]
    chunked = with_chunk_id(rows, key_cols, "part", _REPEATS_TOGETHER)
    # xxhash64 ignores nulls, so chunk 0 is hashed on the key columns alone and only later chunks are salted.
    piece_hash = xxhash64(*key_cols, nullifzero("part"))
    blocks = chunked.withColumn(
        "block", pmod(piece_hash, lit(num_pieces // block_pieces + 1))
    )
    schema = rows.select("row").schema.add("sequence_id", "long").add("offset", "long")
    grouped = blocks.repartition(
        get_shuffle_partitions(pieces.sparkSession), "block"
    ).groupBy("block")
    return unwrap_rows(
        grouped.applyInArrow(pack_block, schema),
        {c: col(c) for c in ("sequence_id", "offset")},
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``capacity``, the unpadded token count and the piece offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        F.sum("length").alias("tokens"),
        sorted_pieces["offset"].alias("piece_offsets"),
    )


def pack_into_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign pieces to windows, starting from the minimum count and adding more until none exceeds ``capacity``."""
    num_windows = -(-lengths.sum() // capacity)
    while True:
        windows = partition_by_differencing(lengths, num_windows)
        overflow = np.maximum(np.bincount(windows, lengths) - capacity, 0).sum()
        if not overflow:
            return windows
        num_windows += int(-(-overflow // capacity))


def partition_by_differencing(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Partition pieces into ``num_windows`` windows of nearly equal load using the largest differencing method.

    Each piece starts as a partial partition with one non-empty window. The two partitions with the largest load spread
    are merged, pairing the heaviest windows of one with the lightest of the other, until one remains. Each window is
    identified by a root piece (-1 while empty), and ``parents`` is the union-find forest linking pieces to their roots.
    """
    parents = np.arange(len(lengths) + 1)
    empty_loads = np.zeros(num_windows, np.int64)
    empty_roots = np.full(num_windows, -1)
    heap = [
        (-length, piece_id, None) for piece_id, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)

    def pop_max_spread() -> tuple[int, np.ndarray, np.ndarray]:
        _, piece_id, partition = heapq.heappop(heap)
        if partition is None:
            partition = empty_loads.copy(), empty_roots.copy()
            partition[0][-1], partition[1][-1] = lengths[piece_id], piece_id
        return piece_id, *partition

    while len(heap) > 1:
        (partition_id, loads, roots), (_, other_loads, other_roots) = (
            pop_max_spread(),
            pop_max_spread(),
        )
        loads = loads + other_loads[::-1]
        new_roots = np.maximum(roots, other_roots[::-1])
        parents[np.minimum(roots, other_roots[::-1])] = new_roots
        order = loads.argsort(kind="stable")
        heapq.heappush(
            heap,
            (
                int(loads[order[0]] - loads[order[-1]]),
                partition_id,
                (loads[order], new_roots[order]),
            ),
        )

    parents = parents[:-1]
    while (parents != parents[parents]).any():
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]
