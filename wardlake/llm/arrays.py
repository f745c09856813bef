"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_words(words: Sequence[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_and_hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts like ``bytes.split`` and return a flat array of word hashes and the word count of each text.

    Words of up to 16 bytes are read as one or two integers to avoid allocating a Python object per word.
    """
    buffer = b" ".join([b"", *texts, b" " * 8])
    byte_view = np.frombuffer(buffer, np.uint8)
    is_space = (byte_view == 0x20) | ((byte_view >= 0x09) & (byte_view <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    hashes += sizes.view(np.uint64) * GOLDEN_GAMMA
    long_idx = np.flatnonzero(sizes > 8)
    hashes[long_idx] = mix64(
        hashes[long_idx]
        ^ (
            uint64_view[starts[long_idx] + 8]
            & _LOW_BYTE_MASKS.take(sizes[long_idx] - 8, mode="clip")
        )
    )
    long_idx = long_idx[sizes[long_idx] > 16]
    hashes[long_idx] = hash_words(
        [
            buffer[start : start + size]
            for start, size in zip(starts[long_idx], sizes[long_idx], strict=True)
        ]
    )
    return hashes, np.diff(
        np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts])), prepend=0
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each n-gram of ``ngram_size`` words."""
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes


def run_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each run (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - run_offsets(lengths)[run_ids]


def to_list_array(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def iter_values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Lazily convert Arrow values to Python objects to avoid holding a second copy of the batch in memory."""
    return (value.as_py() for value in column)


def iter_text_blocks(
    texts: Iterable[bytes], block_bytes: int, row_bytes: int = 64
) -> Iterator[list[bytes]]:
    """Group whole texts into blocks of about ``block_bytes``, counting ``row_bytes`` of overhead per text."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text) + row_bytes
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block
