"""Which retail customers are about to stop ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.customers import ORDER_EVENT, read_events
from eventlens.session import cut_lineage

DAYS = 90
HABITS = ["log_orders", "log_recent", "log_idle", "log_known"]


def order_habits(orders: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """Each customer's habits up to `at`, and whether no order followed within `days`.

    The habits are logarithms of the number of orders, of those within the last
    `days`, and of the days since the last and the first order.
    """
    past, next_end = F.col("at") <= F.lit(at), F.lit(at + dt.timedelta(days))
    idle = F.date_diff(F.lit(at), F.max(F.when(past, F.col("at"))))
    known = F.date_diff(F.lit(at), F.min("at"))
    habits = orders.where(F.col("at") <= next_end).groupBy("anonymous_id").agg(
        F.count_if(past).alias("orders"),
        F.log1p(F.count_if(past)).alias("log_orders"),
        F.log1p(F.count_if(past & (F.col("at") > F.lit(at - dt.timedelta(days))))).alias("log_recent"),
        F.log1p(idle).alias("log_idle"),
        F.log1p(known).alias("log_known"),
        (F.count_if(~past) == 0).alias("churned"),
    )
    return habits.where("orders > 0")


def churn_scores(events: DataFrame, days: int = DAYS, as_of: dt.datetime | None = None) -> DataFrame:
    """Per customer with an order up to `as_of`: the predicted chance of no order in the `days` after it, and what happened.

    A logistic regression learns from the customers as they were `days` before
    `as_of`, whose next `days` are known by then; nothing later is used.  If
    none of them came back, or all did, or there were none, the score is
    1 / (1 + orders).  `as_of` is by default `days` before the latest order.
    Repeated events count once.
    """
    orders = events.where(F.col("event_name") == ORDER_EVENT).groupBy("anonymous_id", "id").agg(F.min("at").alias("at"))
    orders = cut_lineage(orders, "orders")
    if as_of is None:
        latest = orders.agg(F.max("at")).first()[0]
        as_of = (latest or dt.datetime(1970, 1, 1)) - dt.timedelta(days)
    now = order_habits(orders, as_of, days)
    before = order_habits(orders.where(F.col("at") <= F.lit(as_of)), as_of - dt.timedelta(days), days)
    before = cut_lineage(before.withColumn("label", F.col("churned").cast("double")), "habits")

    score = 1 / (1 + F.col("orders"))
    if before.select("label").distinct().count() == 2:
        vectors = VectorAssembler(inputCols=HABITS, outputCol="features")
        model = LogisticRegression(regParam=0.1, maxIter=100).fit(vectors.transform(before))
        now = model.transform(vectors.transform(now))
        score = F.round(vector_to_array("probability")[1], 9)
    return now.select("anonymous_id", score.alias("churn_score"), "churned")


def churn_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each retail customer not to order again within 90 days."""
    return churn_scores(read_events(spark, data_dir))


CHURNED_CUSTOMERS_SQL = """
WITH orders AS (SELECT DISTINCT anonymous_id, id, "at" FROM raw_events WHERE event_name = 'erp_order_completed'),
     bounds AS (SELECT max("at") - INTERVAL 90 DAY AS as_of FROM orders)
SELECT anonymous_id, count(*) FILTER (WHERE "at" <= as_of) AS orders, count(*) FILTER (WHERE "at" > as_of) = 0 AS churned
FROM orders, bounds GROUP BY anonymous_id HAVING orders > 0
"""
