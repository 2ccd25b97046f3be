"""Descriptive statistics: quantiles, box statistics, profiles, correlations, histograms.

Exact quantiles (linear interpolation between the closest ranks) are found
by rank, without holding a group's values in one task: values are counted
(partial aggregation), range-partitioned on (group, value), each partition's
per-group totals are prefixed over a small table, and every value learns the
global rank interval it covers.  Only the values at the wanted ranks are
kept.  ``approx_quantiles`` is the one-pass sketch (``percentile_approx``).
Every other statistic of several columns is one aggregate, then unpivoted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import cut_lineage


def _quantile_rows(values: Column, probs: Sequence[float]) -> Column:
    """``inline`` generator of (prob, value) pairs from an array of results."""
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    return F.inline(
        F.transform(probs_arr, lambda p, i: F.struct(p.alias("prob"), F.get(values, i).alias("value")))
    )


def quantiles_by(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Exact quantiles of non-NULL ``value`` per group: columns ``by..., prob, value``.

    Groups without values are absent; NULL is a group like any other.  Values
    are reduced to (group, value, count) rows, which are range partitioned and
    stored once; each value then learns its global rank interval from a small
    prefix table of per-(partition, group) totals.
    """
    keys = list(by)
    spark = df.sparkSession
    counts = (
        df.select(*keys, F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(counts.repartitionByRange(parts, *keys, "_v").withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_t"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *keys,
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*keys)).alias("_n"),
    )
    within = Window.partitionBy("_pid", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("_cum", F.sum("_c").over(within)).alias("v")
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ("_pid", *keys)]
    located = placed.join(offsets.alias("o"), reduce(and_, same)).select("v.*", "_off", "_n")
    end = F.col("_off") + F.col("_cum")
    start = end - F.col("_c")
    targets = []
    for p in probs:
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        lo, hi = F.floor(pos), F.ceil(pos)
        for side, rank in ((0, lo), (1, hi)):
            targets.append(
                F.struct(F.lit(float(p)).alias("prob"), F.lit(side).alias("side"), rank.alias("r"), (pos - lo).alias("frac"))
            )
    hits = F.filter(F.array(*targets), lambda t: (t["r"] >= start) & (t["r"] < end))
    picked = located.select(*keys, "_v", F.explode(hits).alias("t"))
    ends = picked.groupBy(*keys, F.col("t.prob").alias("prob")).agg(
        F.max(F.when(F.col("t.side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("t.side") == 1, F.col("_v"))).alias("_hi"),
        F.max("t.frac").alias("_frac"),
    )
    return ends.select(
        *keys, "prob", (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("value")
    )


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """One row per prob: exact quantile of non-NULL values (NULL when there are none)."""
    found = quantiles_by(df, col, probs)
    wanted = df.sparkSession.createDataFrame([(float(p),) for p in probs], "prob double")
    return wanted.join(found, "prob", "left").select("prob", "value")


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row per prob: a value whose rank is within ``1 / accuracy`` of the target rank."""
    agg = df.agg(
        F.percentile_approx(F.col(col).cast("double"), F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("_q")
    )
    return agg.select(_quantile_rows(F.col("_q"), probs))


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of ``value`` per group.

    Quartiles are one aggregate per group; the per-group fences (one row per
    group) are joined back and the whiskers and outliers are a second
    conditional aggregate.
    """
    present = df.where(F.col(value).isNotNull())
    sizes = present.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))
    q = quantiles_by(present, value, [0.25, 0.5, 0.75], by).groupBy(*by).agg(
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    quart = sizes.join(q, list(by), "inner").withColumns(
        {
            "_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    v = F.col(value).cast("double")
    fenced = present.join(quart.select(*by, "_lo", "_hi"), list(by), "inner")
    whiskers = fenced.groupBy(*by).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
    )
    return quart.drop("_lo", "_hi").join(whiskers, list(by), "inner")


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Type, count, mean, sample deviation, min, exact quartiles and max of each column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    types = dict(df.dtypes)
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols
    ])))
    quarts = quantiles_by(stacked, "x", [0.25, 0.5, 0.75], ["feature"]).groupBy("feature").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    base = wide.select(F.inline(F.array(*rows)))
    out = base.join(quarts, "feature", "left")
    return out.select("feature", "data_type", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-NULL.

    NULL when fewer than two pairs or when either side is constant on them.
    One aggregate computes all pairwise moments.
    """
    aggs = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            aggs += [
                F.count_if(both).alias(f"{a}__{b}__n"),
                F.covar_samp(xa, xb).alias(f"{a}__{b}__cov"),
                F.stddev_samp(xa).alias(f"{a}__{b}__sa"),
                F.stddev_samp(xb).alias(f"{a}__{b}__sb"),
            ]
    wide = df.agg(*aggs)
    rows = []
    for a in cols:
        for b in cols:
            n, cov, sa, sb = (F.col(f"{a}__{b}__{s}") for s in ("n", "cov", "sa", "sb"))
            corr = F.when((n >= 2) & (sa > 0) & (sb > 0), F.try_divide(cov, sa * sb))
            corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))
            if a == b:
                corr = F.when(corr.isNotNull(), F.lit(1.0))
            rows.append(
                F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), corr.alias("correlation"), n.alias("pairs"))
            )
    return wide.select(F.inline(F.array(*rows)))


def equal_width_bins(df: DataFrame, cols: Sequence[str], bins: int) -> DataFrame:
    """Adds ``<col>__bin`` (1-based equal-width bin over [min, max]; max in the last bin)."""
    bounds = df.agg(*[F.min(c).cast("double").alias(f"{c}__lo") for c in cols], *[
        F.max(c).cast("double").alias(f"{c}__hi") for c in cols
    ]).first()
    out = df
    for c in cols:
        lo, hi = bounds[f"{c}__lo"], bounds[f"{c}__hi"]
        x = F.col(c).cast("double")
        if lo is None:
            b = F.lit(None).cast("int")
        elif lo == hi:
            b = F.when(x.isNotNull(), F.lit(1))
        else:
            raw = F.floor((x - F.lit(lo)) / (F.lit(hi) - F.lit(lo)) * F.lit(bins)).cast("int") + 1
            b = F.when(x.isNotNull(), F.least(raw, F.lit(bins)))
        out = out.withColumn(f"{c}__bin", b)
    return out


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Row counts per bin pair for every pair of columns (x <= y by name, diagonal included).

    Bin edges come from the whole input; with ``by`` the counts are split per
    group on those shared edges, so group distributions are comparable.
    """
    binned = equal_width_bins(df, cols, bins)
    pairs = sorted((a, b) for a in cols for b in cols if a <= b)
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("feature_x"),
                F.lit(b).alias("feature_y"),
                F.col(f"{a}__bin").alias("bin_x"),
                F.col(f"{b}__bin").alias("bin_y"),
            )
            for a, b in pairs
        ]
    )
    cells = binned.select(*by, F.inline(entries)).where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
    return cells.groupBy(*by, "feature_x", "feature_y", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("rows"))
