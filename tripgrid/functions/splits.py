"""Deterministic assignment of trips to dataset splits and folds, based only on a seeded hash of the trip ID."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
VALIDATION = "validation"
HOLDOUT = "holdout"
SPLIT_SEED = 6


def _hash_order_id(seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("order_id")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def assign_split(
    seed: int = SPLIT_SEED, train_pct: int = 70, validation_pct: int = 20
) -> Column:
    """Assign each trip to the train, validation or holdout split by hashing `order_id`."""
    bucket = _hash_order_id(seed) % 100
    return (
        F.when(bucket < train_pct, TRAIN)
        .when(bucket < train_pct + validation_pct, VALIDATION)
        .otherwise(HOLDOUT)
    )


def assign_fold(n_folds: int, seed: int = SPLIT_SEED) -> Column:
    """Assign each trip to a zero-based cross-validation fold by hashing `order_id`."""
    return (_hash_order_id(seed) % n_folds).cast("int")


def is_in_split(name: str) -> Column:
    return F.col("split") == name
