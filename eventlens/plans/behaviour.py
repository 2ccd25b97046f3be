"""How retail customers come back, visit and find their way to an order, from the packed event log.

A few customers, such as the walk-in code, hold a large share of all events.
Their events are therefore treated day by day, and only one row per customer
and day is carried on to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.plans.customers import (
    MONEY,
    ORDER_EVENT,
    event_string,
    events_to_orders,
    parsed_bags,
    read_events,
)
from eventlens.session import cut_lineage, shared_path, table_pattern

VIEW_EVENT = "page_view"
GAP = "30 minutes"
VISITS_SCHEMA = (
    "anonymous_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, events bigint, page_views bigint, orders bigint, "
    "revenue decimal(20,2)"
)


def customer_retention(events: DataFrame) -> DataFrame:
    """Per month of the first order and months since: customers, those who ordered again, and their share.

    Each customer is one set of active months, which merges before the
    shuffle; months without anyone are filled in over the small table of counts.
    """
    month = F.year("at") * 12 + F.month("at") - 1
    months = events.where(F.col("event_name") == ORDER_EVENT).groupBy("anonymous_id").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months").alias("first")
    counts = months.select(first, F.explode("months").alias("month")).groupBy("first", "month").agg(F.count("*").alias("active"))
    last = F.max("month").over(Window.partitionBy())
    sizes = counts.withColumn("last", last).where("first = month").select("first", F.col("active").alias("customers"), "last")
    grid = sizes.select("first", "customers", F.explode(F.sequence("first", "last")).alias("month"))
    active = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(counts, ["first", "month"], "left").select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("first")).alias("months_since"),
        "customers",
        active.alias("active"),
        (active / F.col("customers")).alias("retention"),
    )


def order_attribution(events: DataFrame) -> DataFrame:
    """Each order with the page its customer viewed last before it.

    Orders and views are merged in the order of time.  A window over a day of
    a customer finds views of the same day; the last view of each day is
    handed on to the days after it.
    """
    bags = parsed_bags(events.where(F.col("event_name") == VIEW_EVENT))
    views = bags.select("anonymous_id", "at", "id", event_string("properties.path").alias("path"))
    views = views.groupBy("anonymous_id", "at").agg(F.min(F.struct("id", "path")).alias("view"))
    view = F.struct(F.col("view.id").alias("id"), "at", F.col("view.path").alias("path"))
    orders = events_to_orders(events).select("id", "anonymous_id", "at", "total_value")
    rows = orders.unionByName(views.select("anonymous_id", "at", view.alias("view")), allowMissingColumns=True)
    rows = rows.withColumn("day", F.to_date("at"))

    upto = Window.partitionBy("anonymous_id", "day").orderBy("at", F.col("view").isNotNull())
    upto = upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("seen", F.last("view", ignorenulls=True).over(upto)).where("view IS NULL").drop("view")
    before = Window.partitionBy("anonymous_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("anonymous_id", "day").agg(F.max_by("view", F.when(F.col("view").isNotNull(), F.col("at"))).alias("latest"))
    days = days.select("anonymous_id", "day", F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    placed = placed.join(days, ["anonymous_id", "day"]).withColumn("seen", F.coalesce("seen", "earlier"))
    return placed.select(
        F.col("id").alias("order_id"),
        "anonymous_id",
        F.col("at").alias("ordered_at"),
        "total_value",
        F.col("seen.id").alias("view_id"),
        F.col("seen.at").alias("viewed_at"),
        F.col("seen.path").alias("path"),
    )


def visit_events(events: DataFrame) -> DataFrame:
    """What a visit needs of each event (batch or stream): customer, time, kind and the value of an order."""
    order = F.col("event_name") == ORDER_EVENT
    value = event_string("properties.total_value", "n").try_cast(MONEY)
    return parsed_bags(events).select(
        "id",
        "anonymous_id",
        "at",
        (F.col("event_name") == VIEW_EVENT).cast("bigint").alias("page_views"),
        order.cast("bigint").alias("orders"),
        F.when(order, value).alias("revenue"),
    )


def _visit_totals(events):
    return [
        F.sum(events).cast("bigint").alias("events"),
        F.sum("page_views").alias("page_views"),
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    ]


def customer_visits(events: DataFrame, gap: str = GAP) -> DataFrame:
    """Visits of each customer: events with less than ``gap`` between neighbours.

    Visits are first found within each day, then those that go on past
    midnight are joined.
    """
    rows = visit_events(events).distinct().withColumns({"day": F.to_date("at"), "start": F.col("at"), "end": F.col("at"), "events": F.lit(1)})
    for keys in (["anonymous_id", "day"], ["anonymous_id"]):
        order = Window.partitionBy(*keys).orderBy("start", "end")
        begins = F.coalesce(F.col("start") - F.lag("end").over(order) >= F.expr(f"INTERVAL {gap}"), F.lit(True))
        numbered = rows.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        rows = numbered.groupBy(*keys, "visit").agg(F.min("start").alias("start"), F.max("end").alias("end"), *_visit_totals("events"))
    return rows.select("anonymous_id", F.col("start").alias("visit_start"), F.col("end").alias("visit_end"), "events", "page_views", "orders", "revenue")


def run_visits(events: DataFrame, path: str, checkpoint: str, gap: str = GAP) -> DataFrame:
    """The same visits from a stream of events, which may arrive in any order; processes all that is available.

    Spark keeps the open visits as state and merges them when an event falls
    between two.  It also merges events that lie exactly the window's length
    apart, which is therefore just short of ``gap``.  The table is written
    whole after each batch, under its id.
    """
    spark = events.sparkSession
    rows = visit_events(events).dropDuplicates(["id"])
    visits = rows.groupBy("anonymous_id", F.session_window("at", f"{gap} -1 microseconds").alias("visit")).agg(
        F.min("at").alias("visit_start"), F.max("at").alias("visit_end"), *_visit_totals(F.lit(1))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.drop("visit").write.mode("overwrite").parquet(f"{path}/{batch_id}")
        spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("overwrite").parquet(f"{path}/latest")

    writer = visits.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer.trigger(availableNow=True).start().awaitTermination()
    latest = spark.read.parquet(f"{path}/latest").first().batch_id
    return spark.read.schema(VISITS_SCHEMA).parquet(f"{path}/{latest}")


def daily_reach(events: DataFrame, precision: int = 14) -> DataFrame:
    """A sketch of the distinct customers of each day and kind of event.

    Each sketch takes at most 2^``precision`` bytes.  New days can be appended.
    """
    sketch = F.hll_sketch_agg("anonymous_id", F.lit(precision))
    return events.groupBy(F.to_date("at").alias("day"), "event_name").agg(sketch.alias("customers"))


def customer_reach(daily: DataFrame) -> DataFrame:
    """Approximate distinct customers by day, month and overall, per kind of event and (NULL) for all, from daily sketches alone."""
    periods = {"day": F.col("day"), "month": F.trunc("day", "month"), "all": F.lit(None).cast("date")}
    period = F.inline(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in periods.items()]))
    rows = daily.select("event_name", "customers", period).where("period = 'all' OR period_start IS NOT NULL")
    rows = rows.select("period", "period_start", "customers", F.explode(F.array("event_name", F.lit(None))).alias("event_name"))
    merged = rows.groupBy("period", "period_start", "event_name").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.withColumn("customers", F.hll_sketch_estimate("customers"))


def customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention(read_events(spark, data_dir))


def customer_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the daily sketches to a table and answers every period from it."""
    return customer_reach(cut_lineage(daily_reach(read_events(spark, data_dir)), "daily_reach"))


def order_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_attribution(read_events(spark, data_dir))


def customer_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_visits(read_events(spark, data_dir))


def streamed_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits from the event log read as a stream."""
    root = shared_path(spark, "streams", "visits", unique=True)
    schema = read_events(spark, data_dir).schema
    events = spark.readStream.schema(schema).parquet(table_pattern(data_dir, "raw_events"))
    return run_visits(events, f"{root}/table", f"{root}/checkpoint")


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT anonymous_id, date_trunc('month', "at")::DATE AS m FROM raw_events WHERE event_name = 'erp_order_completed'),
f AS (SELECT anonymous_id, min(m) AS c FROM o GROUP BY 1),
s AS (SELECT c, count(*) AS customers FROM f GROUP BY 1),
g AS (SELECT c, customers, unnest(range(0, 1 + datediff('month', c, (SELECT max(m) FROM o)))) AS k FROM s),
a AS (SELECT c, datediff('month', c, m) AS k, count(*) AS active FROM o JOIN f USING (anonymous_id) GROUP BY 1, 2)
SELECT c AS cohort_month, k::INTEGER AS months_since, customers, coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention
FROM g LEFT JOIN a USING (c, k)
"""

EXACT_REACH_SQL = """
WITH e AS (SELECT "at"::DATE AS d, event_name AS e, anonymous_id AS c FROM raw_events),
p AS (SELECT 'day' AS period, d AS period_start, e, c FROM e
      UNION ALL SELECT 'month', date_trunc('month', d)::DATE, e, c FROM e
      UNION ALL SELECT 'all', NULL, e, c FROM e)
SELECT period, period_start, e AS event_name, count(DISTINCT c) AS customers FROM p GROUP BY ALL
UNION ALL SELECT period, period_start, NULL, count(DISTINCT c) FROM p GROUP BY ALL
"""
