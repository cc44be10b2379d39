"""Column expressions: JVM-side, codegen-friendly building blocks for the operators."""

from paxcast.functions.buckets import flag_equals, range_bucket, range_flag
from paxcast.functions.crosses import cross
from paxcast.functions.hashing import hash_bucket, hash_fraction, key_hash
from paxcast.functions.timeparse import elapsed_minutes, parse_day_first, utc_hour, utc_month

__all__ = [
    "cross",
    "elapsed_minutes",
    "flag_equals",
    "hash_bucket",
    "hash_fraction",
    "key_hash",
    "parse_day_first",
    "range_bucket",
    "range_flag",
    "utc_hour",
    "utc_month",
]
