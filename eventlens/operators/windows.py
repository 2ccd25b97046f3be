"""Window-style operators: running totals, ranks, shares, Pareto cut, top-k.

Per-key windows put every row of a key in one task.  Where a key can be hot
(one owner with a large share of the rows) the running total is split: the
first ordering column subdivides each key, per-subgroup totals are prefixed
over a small table, and each subgroup runs its own window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    name: str = "running_total",
) -> DataFrame:
    """Cumulative sum of ``value`` per ``key`` in ``order`` (a total order), one row per input row.

    The first column of ``order`` splits each key: rows are summed per (key,
    first column) subgroup, the subgroup totals are prefixed per key, and the
    row-level window runs per subgroup.  A hot key is therefore spread over as
    many tasks as it has distinct values of the first ordering column.
    """
    split, rest = order[0], list(order[1:])
    sub = df.groupBy(key, split).agg(F.sum(value).alias("_sub_total"))
    before = Window.partitionBy(key).orderBy(split).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sub.select(key, split, F.coalesce(F.sum("_sub_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, split).orderBy(*rest).rowsBetween(Window.unboundedPreceding, 0) if rest else (
        Window.partitionBy(key, split).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rows = df.withColumn("_within", F.sum(value).over(within))
    out = rows.join(offsets, [key, split], "inner")
    return out.select(*df.columns, (F.col("_offset") + F.col("_within")).cast("bigint").alias(name))


def sequence_rank(key: str, order: Sequence[str | Column]) -> Column:
    """1-based position per key in a total order (ties broken by the later columns)."""
    return F.row_number().over(Window.partitionBy(key).orderBy(*order))


def share_of_group(value: str, by: Sequence[str]) -> Column:
    """``value`` as a percentage of its group total."""
    return F.lit(100.0) * F.try_divide(F.col(value).cast("double"), F.sum(value).over(Window.partitionBy(*by)))


def top_k(df: DataFrame, by: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in the total order ``by``, numbered 1..k.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition; only those rows are ranked.
    """
    best = df.orderBy(*by).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*by)).cast("int"))


def pareto_cut(
    weights: DataFrame, item: str, weight: str, share: float = 0.8, extra: int = 1
) -> DataFrame:
    """Heaviest items until ``share`` of the total is reached, plus ``extra`` more.

    ``weights`` has one row per item (already aggregated, so the single ordered
    window below runs over the item domain, not over raw rows).  Item ``i``
    (ranked by weight descending, then item) is kept when the sum of weights
    of ranks ``1 .. i - 1 - extra`` is below ``share * total``.
    """
    order = Window.orderBy(F.col(weight).desc(), F.col(item).asc())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    lagged = order.rowsBetween(Window.unboundedPreceding, -1 - extra)
    everything = Window.partitionBy(F.lit(1))
    ranked = weights.select(
        item,
        weight,
        F.row_number().over(order).cast("int").alias("rank"),
        F.coalesce(F.sum(weight).over(lagged), F.lit(0.0)).alias("_before"),
        F.sum(weight).over(upto).alias("_upto"),
        F.sum(weight).over(everything).alias("_total"),
    )
    return ranked.where(F.col("_before") < F.lit(share) * F.col("_total")).select(
        item, weight, "rank", F.try_divide(F.col("_upto"), F.col("_total")).alias("cum_share")
    )
