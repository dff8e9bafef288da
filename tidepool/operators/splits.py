"""Reproducible splits by a seeded hash of each row's key.

``randomSplit`` depends on partitioning and row order; a hash of the key does
not, so a split is the same on every run and every cluster, and each row is
placed without any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.keys import unit_hash

KEY = ("topic_partition", "msg_offset")


def part_of(seed: int, weights: Sequence[float], key: Sequence[str] = KEY) -> Column:
    """1-based part number: part i when u falls below the i-th cumulative weight."""
    u = unit_hash(seed, *key)
    bounds, total = [], 0.0
    for w in weights[:-1]:
        total += w
        bounds.append(round(total, 12))
    expr = None
    for i, b in enumerate(bounds, start=1):
        expr = F.when(u < b, F.lit(i)) if expr is None else expr.when(u < b, F.lit(i))
    last = F.lit(len(weights))
    return (expr.otherwise(last) if expr is not None else last).cast("int")


def split_three_way(df: DataFrame, seed: int = 12345, weights: Sequence[float] = (0.33, 0.33, 0.34),
                    key: Sequence[str] = KEY) -> DataFrame:
    """Adds ``part`` 1, 2 or 3: disjoint parts of about the given weights."""
    return df.withColumn("part", part_of(seed, weights, key))


def split_train_test(df: DataFrame, seed: int, train_share: float = 0.8,
                     key: Sequence[str] = KEY) -> DataFrame:
    """Adds ``split``: 'train' when the seeded hash is below the share, else 'test'."""
    return df.withColumn("split", F.when(unit_hash(seed, *key) < train_share, F.lit("train"))
                         .otherwise(F.lit("test")))
