"""Deterministic pseudorandom values derived from a hash of the row key.

Unlike `rand`, they don't depend on partitioning or row order, so task retries and reruns produce the same values.
`salt` keeps the values independent across steps that share a seed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_FRACTION_BITS = 53


def shuffle_key(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a 64-bit hash for sorting rows in pseudorandom order."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = shiftrightunsigned(shuffle_key(salt, seed, *keys), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)


def choice(
    salt: str, seed: int, num_choices: Column | int, *keys: Column | str
) -> Column:
    """Return a pseudorandom integer in [0, `num_choices`)."""
    return pmod(shuffle_key(salt, seed, *keys), lit(num_choices)).cast("int")
