"""Frequent itemsets and association rules.

Itemsets come from MLlib's distributed FP-growth.  Rules are derived here
rather than with MLlib's rule generator, which only emits single-item
consequents: every frequent itemset of size two or more is split into every
non-empty antecedent / consequent pair with a bit mask, and both sides'
supports are looked up by joining the itemset table on the sorted item arrays
(frequent itemsets are closed under subsets, so every side is present).
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, items: str = "items", min_support: float = 0.01) -> DataFrame:
    """Every itemset contained in at least ``min_support`` of the baskets.

    Columns: ``items`` (ascending), ``size``, ``freq``, ``support``.
    """
    total = baskets.count()
    if total == 0:
        return baskets.sparkSession.createDataFrame([], "items array<bigint>, size int, freq bigint, support double")
    model = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=1.0).fit(baskets.select(items))
    found = model.freqItemsets
    return found.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(float(total))).alias("support"),
    )


def association_rules(itemsets: DataFrame, min_lift: float = 0.5) -> DataFrame:
    """Every split of every itemset of size >= 2 into antecedent and consequent, with metrics."""
    multi = itemsets.where(F.col("size") >= 2)
    masks = multi.select(
        "items",
        "support",
        F.explode(F.expr("sequence(1, (1 << size) - 2)")).alias("mask"),
    )

    def side(bit: int):
        return F.expr(f"filter(items, (x, i) -> ((mask >> i) & 1) = {bit})")

    splits = masks.select(side(1).alias("antecedent"), side(0).alias("consequent"), "support")
    lookup = itemsets.select("items", "support")
    ant = lookup.select(F.col("items").alias("antecedent"), F.col("support").alias("antecedent_support"))
    con = lookup.select(F.col("items").alias("consequent"), F.col("support").alias("consequent_support"))
    rules = splits.join(ant, "antecedent", "inner").join(con, "consequent", "inner")
    confidence = F.col("support") / F.col("antecedent_support")
    rules = rules.select(
        "antecedent",
        "consequent",
        "antecedent_support",
        "consequent_support",
        "support",
        confidence.alias("confidence"),
    )
    rules = rules.select(
        "*",
        (F.col("confidence") / F.col("consequent_support")).alias("lift"),
        (F.col("support") - F.col("antecedent_support") * F.col("consequent_support")).alias("leverage"),
        F.when(
            F.col("confidence") < 1.0, (F.lit(1.0) - F.col("consequent_support")) / (F.lit(1.0) - F.col("confidence"))
        ).alias("conviction"),
    )
    return rules.where(F.col("lift") >= F.lit(min_lift))


def rule_item_pairs(rules: DataFrame) -> DataFrame:
    """One row per (antecedent element, consequent element) of every rule."""
    return rules.select(
        "antecedent",
        "consequent",
        F.explode("antecedent").alias("antecedent_item"),
        "support",
        "confidence",
        "lift",
    ).select(
        "antecedent",
        "consequent",
        "antecedent_item",
        F.explode("consequent").alias("consequent_item"),
        "support",
        "confidence",
        "lift",
    )
