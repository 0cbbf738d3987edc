"""Repeatable train / validation / test assignment from a hash of the key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 42
TRAIN_BELOW = 64
VALIDATION_BELOW = 80


def split_bucket(key: Column | str, seed: int = SPLIT_SEED) -> Column:
    """Bucket 0..99: the first 8 hex digits of md5('<seed>:<key>'), modulo 100.

    The bucket depends on the key alone, so it never changes with partitioning
    or row order, unlike a seeded random split.
    """
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_name(bucket: Column | str) -> Column:
    col = F.col(bucket) if isinstance(bucket, str) else bucket
    return (F.when(col < TRAIN_BELOW, F.lit("train"))
            .when(col < VALIDATION_BELOW, F.lit("validation"))
            .otherwise(F.lit("test")))
