"""Keyed, salted hashes for repeatable sampling, splitting and fold assignment.

``h`` is the first 8 hex digits of ``md5(salt || ':' || key)`` read as an unsigned
integer.  It depends only on the row's key, so a keyed draw is the same on every run,
under any partitioning, and in any engine that has MD5 (rows sharing a key share a draw).
Use a different salt per purpose so that draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_hash(key: Column | str, salt: str) -> Column:
    """Unsigned 32-bit hash of the key's decimal text, as a bigint."""
    digest = F.md5(F.concat(F.lit(salt + ":"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_fraction(key: Column | str, salt: str) -> Column:
    """The key's hash scaled to [0, 1)."""
    return key_hash(key, salt) / F.lit(TWO_TO_32)


def hash_bucket(key: Column | str, salt: str, buckets: int) -> Column:
    """The key's hash modulo ``buckets``, as an int in [0, buckets)."""
    return (key_hash(key, salt) % F.lit(buckets)).cast("int")
