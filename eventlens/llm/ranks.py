"""Exact ranks over large groups without gathering a group in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_count(rows: int) -> int:
    """As many buckets as each bucket has rows: neither number outgrows a task."""
    return max(1, math.isqrt(rows))


def hash_bucket(hashed: Column, buckets: int) -> Column:
    """The bucket of a 64-bit hash; buckets ascend with the (unsigned) hash."""
    return F.floor(F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53)) * buckets).cast("long")


def add_rank(df: DataFrame, name: str, bucket: str, order: Sequence[Column], within: Sequence[str] = ()) -> DataFrame:
    """Add the zero-based rank of each row in the order (`bucket`, *`order`) within its group.

    `bucket` is a column that ascends with the order and splits every group
    into parts small enough to sort in one task; only the parts' sizes are
    summed over a whole group.  The columns in `within` must not be NULL.
    """
    keys = [*within, bucket]
    part = Window.partitionBy(*keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(*within).orderBy(bucket)) - F.col("_rows")
    starts = sizes.select(*keys, before.alias("_before"))
    ranked = df.withColumn(name, F.row_number().over(part.orderBy(*order)).cast("long") - 1)
    return ranked.join(starts, keys).withColumn(name, F.col(name) + F.col("_before")).drop("_before")
