"""DartMinHash signatures of weighted word shingles (Christiani, 2020), computed in batches of texts.

Each shingle's hash seeds a Poisson process of points ("darts") in the weight-rank plane, so a shingle has the same
darts in every text. A dart hits a text if its height is below the shingle's weight in that text. Each dart is assigned
to one signature coordinate, which stores its lowest-ranked hit. The probability that two texts match in a coordinate
equals their weighted Jaccard similarity.

Darts are generated in rank regions of doubling size until every coordinate is filled. This costs about
``shingles + k log k`` hashes for ``k`` coordinates, compared with ``shingles * k`` for classic MinHash.
"""

from itertools import count

import numpy as np

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    hash_words,
    mix64,
    expand_runs,
    hash_ngrams,
)

_FIRST_REGION = 0.25
_UNSET = np.iinfo(np.uint64).max
# Bit fields of a dart's hash, least significant first: coordinate, height, rank within the region.
_FIELD_BITS = 20
_FIELD_MASK = np.uint64(2**_FIELD_BITS - 1)
_REGION_BITS = 6

WeightedSet = tuple[np.ndarray, np.ndarray]


def weighted_shingles(text: bytes, shingle_size: int) -> WeightedSet:
    """Return the hashes of a text's distinct word shingles and their weights, 1 + ln(occurrences).

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words, even an empty one, yields one shingle.
    """
    word_hashes = hash_words(text.lower().split())
    shingles, occurrences = np.unique(
        hash_ngrams(word_hashes, min(shingle_size, len(word_hashes))),
        return_counts=True,
    )
    return shingles, 1 + np.log(occurrences)


def compute_signatures(
    weighted_sets: list[WeightedSet], signature_size: int
) -> np.ndarray:
    """Return one signature row per set, identifying the lowest-ranked dart per coordinate. Sets must be non-empty."""
    elements, weights = map(np.concatenate, zip(*weighted_sets, strict=True))
    set_ids = np.repeat(
        np.arange(len(weighted_sets)), [len(shingles) for shingles, _ in weighted_sets]
    )
    # Split each weight into unit intervals. Only the last interval can be partially covered.
    element_ids, intervals = expand_runs(np.ceil(weights).astype(np.int64))
    set_ids = set_ids[element_ids]
    height_limits = (
        np.minimum(weights[element_ids] - intervals, 1) * 2**_FIELD_BITS
    ).astype(np.uint64)
    seeds = mix64(mix64(elements[element_ids]) + intervals.view(np.uint64))

    signatures = np.full((len(weighted_sets), signature_size), _UNSET)
    for region in count():
        seeds += GOLDEN_GAMMA
        draws = mix64(seeds)
        draw_ids, ordinals = expand_runs(_poisson(draws, _FIRST_REGION * 2**region))
        darts = mix64(draws[draw_ids] + ordinals.view(np.uint64) * GOLDEN_GAMMA)
        coordinates = (
            (darts & _FIELD_MASK) * np.uint64(signature_size) >> _FIELD_BITS
        ).view(np.int64)
        ranks = darts >> _REGION_BITS | np.uint64(region << 64 - _REGION_BITS)
        ranks[darts >> _FIELD_BITS & _FIELD_MASK >= height_limits[draw_ids]] = _UNSET
        np.minimum.at(
            signatures.reshape(-1),
            set_ids[draw_ids] * signature_size + coordinates,
            ranks,
        )

        is_incomplete = (signatures == _UNSET).any(axis=1)[set_ids]
        if not is_incomplete.any():
            return signatures
        set_ids = set_ids[is_incomplete]
        height_limits = height_limits[is_incomplete]
        seeds = seeds[is_incomplete]


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one 64-bit LSH key per signature and band. Keys from different bands match only by hash collision."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for coordinates in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys * GOLDEN_GAMMA + coordinates)
    return keys.view(np.int64)


def _poisson(draws: np.ndarray, mean: float) -> np.ndarray:
    """Convert uniform 64-bit integers to Poisson samples by inverse transform sampling."""
    outcomes = np.arange(1, mean + 10 * mean**0.5 + 20)
    cdf = np.cumsum(np.exp(np.append(0, np.cumsum(np.log(mean / outcomes))) - mean))
    return np.searchsorted((cdf * 2**53).astype(np.uint64), draws >> 11)
