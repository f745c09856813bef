"""Deterministic random sampling based on a seed and a row key.

Unlike ``rand()``, results do not depend on row order or partitioning, so a retried task produces the same values.
Sampling has two steps: ``seeded_bits`` (or ``keyed_digest`` followed by ``bits_from_digest``) hashes a key to 64 random
bits, then a distribution function maps the bits to a number. Privacy jobs use bits from a keyed digest, which cannot be
predicted without the secret.
"""

import hmac
import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    cos,
    floor,
    lit,
    log,
    sha2,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

_FRACTION_BITS = 52


def seeded_bits(seed: int, purpose: str, *key_columns: Column | str) -> Column:
    """Return fast, non-cryptographic random bits for sampling, independent across purposes and keys."""
    return xxhash64(lit(f"{seed}/{purpose}"), *key_columns)


def keyed_digest(secret: str, purpose: str, key: Column) -> Column:
    """Return the keyed SHA-256 of a value. The query plan contains a key derived for ``purpose``, never the secret."""
    if not secret:
        raise ValueError("the secret must not be empty")
    derived_key = hmac.digest(secret.encode(), purpose.encode(), "sha256").hex()[:32]
    return sha2(concat(lit(f"secret-key:{derived_key}/"), key.cast("string")), 256)


def bits_from_digest(digest: Column, index: Column | int = 0) -> Column:
    """Derive 64 random bits from a ``keyed_digest`` and an ``index``, so that multiple samples can reuse one digest."""
    return xxhash64(lit(index), digest)


def uniform(bits: Column) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (shiftrightunsigned(bits, 64 - _FRACTION_BITS) + 0.5) / float(
        2**_FRACTION_BITS
    )


def uniform_index(count: Column, bits: Column) -> Column:
    """Sample an integer uniformly from 0 to ``count - 1``."""
    return floor(uniform(bits) * count).cast("int")


def laplace_noise(bits: Column) -> Column:
    """Sample Laplace noise (mean 0, scale 1) as an exponential variate signed by an otherwise unused bit."""
    return log(uniform(bits)) * (bits.bitwiseAND(1) * 2 - 1)


def normal(radius_bits: Column, angle_bits: Column) -> Column:
    """Sample standard normal noise using the Box-Muller transform."""
    return sqrt(-2 * log(uniform(radius_bits))) * cos(2 * math.pi * uniform(angle_bits))
