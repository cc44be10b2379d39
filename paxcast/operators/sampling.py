"""Sampling, train/validation splitting and cross-validation folds.

Two families:

* ``sample_fraction`` uses Spark's seeded Bernoulli sampler: each row is kept
  independently, repeatable for the same seed and partitioning.
* The keyed operators draw from a salted hash of the row key (see
  ``paxcast.functions.hashing``).  They need no sort and no shuffle, give the same rows
  under any partitioning, and keep repeated records of one key together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.functions import hash_bucket, hash_fraction


def sample_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample without replacement; ``fraction`` must lie in [0, 1]."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"sample fraction must lie in [0, 1], got {fraction}")
    if fraction == 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyed_sample(
    df: DataFrame, fraction: float, key: str = preset.KEY, salt: str = preset.SAMPLE_SALT
) -> DataFrame:
    """Keep rows whose key hash fraction is below ``fraction``; stable under repartitioning."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"sample fraction must lie in [0, 1], got {fraction}")
    return df if fraction == 1.0 else df.where(hash_fraction(key, salt) < F.lit(fraction))


def assign_split(
    df: DataFrame,
    train_fraction: float = preset.TRAIN_FRACTION,
    key: str = preset.KEY,
    salt: str = preset.SPLIT_SALT,
    column: str = "split",
) -> DataFrame:
    """Tag each row ``train`` (key hash fraction below ``train_fraction``) or ``validation``."""
    is_train = hash_fraction(key, salt) < F.lit(train_fraction)
    return df.withColumn(column, F.when(is_train, "train").otherwise("validation"))


def train_validation_split(
    df: DataFrame,
    train_fraction: float = preset.TRAIN_FRACTION,
    key: str = preset.KEY,
    salt: str = preset.SPLIT_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Disjoint keyed split into (train, validation); together they equal the input."""
    frac = hash_fraction(key, salt)
    return df.where(frac < F.lit(train_fraction)), df.where(frac >= F.lit(train_fraction))


def assign_folds(
    df: DataFrame, k: int, key: str = preset.KEY, salt: str = preset.FOLD_SALT, column: str = "fold"
) -> DataFrame:
    """Add ``fold`` = key hash modulo ``k``; rows sharing a key share a fold."""
    if k < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {k}")
    return df.withColumn(column, hash_bucket(key, salt, k))
