"""Content bundles: which playlists are listened to together.

Playlists that are listened to long on average but are not among the most
played are selected; each listener's selected playlists form a basket; baskets
are mined for frequent itemsets and association rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.mining import association_rules, frequent_itemsets, rule_item_pairs
from eventlens.operators.stats import quantiles_by
from eventlens.session import cut_lineage, read_table


def item_selection(
    listens: DataFrame, item: str = "playlist_id", measure: str = "actual_minutes", mean_q: float = 0.75,
    count_q: float = 0.99,
) -> DataFrame:
    """Items whose mean measure is at least its ``mean_q`` quantile across items and whose
    row count is below its ``count_q`` quantile.

    The two thresholds are exact quantiles over the per-item table, found in
    one grouped quantile pass over both measures; they reach the driver as
    two scalars.  The table is stored first, so that thresholds and filters see
    the same means.
    """
    per_item = listens.groupBy(item).agg(
        F.avg(measure).alias("mean_minutes"), F.count(F.lit(1)).alias("listens")
    ).where(F.col("mean_minutes").isNotNull())
    per_item = cut_lineage(per_item, "items")
    stacked = per_item.select(
        F.inline(F.array(
            F.struct(F.lit("m").alias("measure"), F.col("mean_minutes").cast("double").alias("x")),
            F.struct(F.lit("c").alias("measure"), F.col("listens").cast("double").alias("x")),
        ))
    )
    found = {(r["measure"], r["prob"]): r["value"] for r in quantiles_by(stacked, "x", [mean_q, count_q], ["measure"]).collect()}
    m, c = found.get(("m", float(mean_q))), found.get(("c", float(count_q)))
    if m is None:
        return per_item
    return per_item.where((F.col("mean_minutes") >= F.lit(m)) & (F.col("listens") < F.lit(c)))


def build_baskets(listens: DataFrame, selected: DataFrame, basket: str = "user_id", item: str = "playlist_id") -> DataFrame:
    """Each basket's distinct selected items, ascending; baskets without one are absent."""
    kept = listens.select(basket, item).join(selected.select(item), item, "left_semi")
    return kept.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("items"))


def listener_baskets(listens: DataFrame) -> DataFrame:
    return build_baskets(listens, item_selection(listens))


def content_bundles(listens: DataFrame, min_support: float = 0.01, min_lift: float = 0.5) -> DataFrame:
    rules = association_rules(frequent_itemsets(listener_baskets(listens), min_support=min_support), min_lift)
    return rule_item_pairs(rules)


def item_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_selection(read_table(spark, data_dir, "listens"))


def listener_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listener_baskets(read_table(spark, data_dir, "listens"))


def frequent_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_itemsets(listener_baskets(read_table(spark, data_dir, "listens")))


def association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return association_rules(frequent_itemsets(listener_baskets(read_table(spark, data_dir, "listens"))))


def content_bundles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_bundles(read_table(spark, data_dir, "listens"))


ITEM_SELECTION_SQL = """
WITH p AS (SELECT playlist_id, avg(actual_minutes) AS mean_minutes, CAST(count(*) AS BIGINT) AS listens
           FROM listens GROUP BY playlist_id HAVING avg(actual_minutes) IS NOT NULL),
q AS (SELECT quantile_cont(mean_minutes, 0.75) AS m, quantile_cont(listens, 0.99) AS c FROM p)
SELECT p.* FROM p, q WHERE p.mean_minutes >= q.m AND p.listens < q.c
"""

LISTENER_BASKETS_SQL = f"""
WITH {ITEM_SELECTION_SQL.strip().replace("WITH ", "", 1).rsplit("SELECT p.*", 1)[0].rstrip().rstrip(",")},
sel AS (SELECT p.playlist_id FROM p, q WHERE p.mean_minutes >= q.m AND p.listens < q.c)
SELECT user_id, list_sort(list(DISTINCT playlist_id)) AS items
FROM listens WHERE playlist_id IN (SELECT playlist_id FROM sel)
GROUP BY user_id
"""
