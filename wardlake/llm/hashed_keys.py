"""Key hashing and a Bloom filter for testing, within a task, whether a table might contain a key."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

from wardlake.llm.arrays import GOLDEN_GAMMA, mix64

_LOW_63_BITS = 2**63 - 1
_BITS_PER_KEY = 16
_MAX_BITS = 2**27
_PROBE_SHIFTS = (0, 32)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a non-negative hash for each pair of integers."""
    mixed = np.add(first, 1, dtype=np.int64)
    mixed *= GOLDEN_GAMMA.view(np.int64)
    mixed += second
    return np.bitwise_and(
        mix64(mixed.view(np.uint64)).view(np.int64), _LOW_63_BITS, out=mixed
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of at most 16 MB, used to drop most non-matching keys before a join.

    There are no false negatives. The false positive rate rises as the filter fills.
    """

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> Self:
        num_bits = min(
            max(2 ** (rows.count() * _BITS_PER_KEY).bit_length(), 64), _MAX_BITS
        )
        probes = array(
            *(
                shiftright(key, shift).bitwiseAND(num_bits - 1)
                for shift in _PROBE_SHIFTS
            )
        )
        by_word = rows.select(explode(probes).alias("bit")).groupBy(
            expr("int(bit div 64)").alias("place")
        )
        nonzero_words = by_word.agg(
            expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word")
        ).toArrow()
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        probes = (
            (keys >> shift).astype(np.int32) & (64 * len(self.words) - 1)
            for shift in _PROBE_SHIFTS
        )
        byte_view = self.words.view(np.uint8)
        return np.all(
            [
                (byte_view.take(bits >> 3) >> (bits.astype(np.uint8) & 7)) & 1
                for bits in probes
            ],
            axis=0,
        )
