"""Exact-size, seeded sampling of entities (all rows of each picked entity).

Keys are ordered by a seeded 64-bit hash.  Instead of a global sort (one task),
keys are counted per hash prefix (4,096 buckets, a bounded table that reaches
the driver), whole buckets below the boundary are taken, and only the boundary
bucket is ranked.  The pick depends only on the keys, the fraction and the
seed, never on partitioning.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX_BITS = 12


def sample_size(fraction: float, population: int) -> int:
    """``round(fraction * population)`` with halves rounded up, in exact decimal arithmetic."""
    return int((Decimal(str(fraction)) * population).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def pick_keys(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Distinct non-null keys, exactly ``round(fraction * N)`` of them, chosen by seeded hash."""
    keys = (
        df.select(key)
        .where(F.col(key).isNotNull())
        .distinct()
        .withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
        .withColumn("_prefix", F.shiftright("_h", 64 - PREFIX_BITS))
    )
    counts = sorted((r["_prefix"], r["count"]) for r in keys.groupBy("_prefix").count().collect())
    n = sample_size(fraction, sum(c for _, c in counts))
    taken, boundary, remainder = 0, None, 0
    for prefix, count in counts:
        if taken + count <= n:
            taken += count
            continue
        boundary, remainder = prefix, n - taken
        break
    if boundary is None:
        return keys.select(key) if n > 0 else keys.where(F.lit(False)).select(key)
    below = keys.where(F.col("_prefix") < boundary).select(key)
    if remainder == 0:
        return below
    edge = (
        keys.where(F.col("_prefix") == boundary)
        .withColumn("_r", F.row_number().over(Window.partitionBy("_prefix").orderBy("_h", key)))
        .where(F.col("_r") <= remainder)
        .select(key)
    )
    return below.unionByName(edge)


def sample_entities(df: DataFrame, key: str, fraction: float = 0.4, seed: int = 0) -> DataFrame:
    """Every row of each picked entity, repeats kept, and no row of any other."""
    return df.join(pick_keys(df, key, fraction, seed), key, "left_semi").select(*df.columns)
