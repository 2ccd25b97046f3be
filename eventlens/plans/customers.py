"""Customer features from a retail event log with packed property bags.

The log stores each event's properties as two pairs of parallel list-literal
texts (string keys and values, numeric keys and values).  Bags are parsed with
native expressions, keys are looked up by position, and the per-customer
features (recency, frequency, monetary, discount) come from one aggregate per
event kind joined on the customer.  Exact repeated events share an id and are
removed by a shuffle on the id, which stays balanced even when one customer
code (the walk-in code) holds a large share of all rows; per-customer sums use
map-side partial aggregation for the same reason.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.numbers import MONEY, line_discount, safe_ratio
from eventlens.functions.text import LIST_ITEM, LIST_LITERAL, has_repeated, lookup, parse_list
from eventlens.operators.reshape import pivot_properties
from eventlens.operators.sampling import sample_entities
from eventlens.session import read_table, shared_path
from eventlens.sources.files import read_csv, write_csv

ORDER_EVENT = "erp_order_completed"
ITEM_EVENT = "erp_item_order_completed"
FLAGGED_GROUPS = ("N7-CCDC", "N07-CCDC")
PROPERTY_COLUMNS = ("str_properties_keys", "str_properties_vals", "num_properties_keys", "num_properties_vals")

RAW_EVENTS_SCHEMA = (
    "id string, tenant_id string, anonymous_id string, session_id string, event_name string, "
    "at timestamp_ntz, scope string, str_properties_keys string, str_properties_vals string, "
    "num_properties_keys string, num_properties_vals string"
)

FEATURES_SCHEMA = (
    "anonymous_id string, last_order_at timestamp_ntz, recency_days int, frequency bigint, "
    "monetary decimal(20,2), item_discount decimal(20,2), discount_pct double"
)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event log, read with its declared schema."""
    return spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/raw_events.parquet")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event (rows sharing an id are whole copies, so a hash ``distinct`` is exact)."""
    return events.distinct()


def extract_events(
    events: DataFrame,
    names: Sequence[str] = (ORDER_EVENT, ITEM_EVENT),
    start: str | dt.datetime = "2021-01-01 00:00:00",
    end: str | dt.datetime = "2022-06-30 23:59:59",
) -> DataFrame:
    """Events of the given names inside ``[start, end]``; both filters reach the scan."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return events.where(F.col("event_name").isin(list(names)) & F.col("at").between(lo, hi))


def qualified_customers(events: DataFrame, names: Sequence[str] = (ORDER_EVENT, ITEM_EVENT)) -> DataFrame:
    """Rows of the given names, for customers that have every one of those names."""
    wanted = events.where(F.col("event_name").isin(list(names)))
    qualifying = (
        wanted.groupBy("anonymous_id")
        .agg(F.count_distinct("event_name").alias("_names"))
        .where(F.col("_names") == len(set(names)))
        .select("anonymous_id")
    )
    return wanted.join(qualifying, "anonymous_id", "left_semi").select(*events.columns)


def parsed_bags(events: DataFrame) -> DataFrame:
    """Adds ``skeys, svals, nkeys, nvals`` arrays parsed from the four bag texts."""
    return events.withColumns(
        {
            "skeys": parse_list("str_properties_keys"),
            "svals": parse_list("str_properties_vals"),
            "nkeys": parse_list("num_properties_keys"),
            "nvals": parse_list("num_properties_vals"),
        }
    )


def properties_long(events: DataFrame) -> DataFrame:
    """One row per (event, bag, position) of both property bags.

    Keys and values pair by position; the shorter list is padded with NULL.
    """
    events = events.select("id", "anonymous_id", "event_name", "at", *PROPERTY_COLUMNS)
    bags = parsed_bags(distinct_events(events))

    def entries(bag: str, keys: str, vals: str, numeric: bool):
        def entry(k, v):
            return F.struct(
                F.lit(bag).alias("bag"),
                k.alias("prop_key"),
                (F.lit(None).cast("string") if numeric else v).alias("str_value"),
                (v.try_cast("double") if numeric else F.lit(None).cast("double")).alias("num_value"),
            )

        return F.zip_with(F.col(keys), F.col(vals), entry)

    both = F.array(
        F.struct(F.lit("str").alias("b"), entries("str", "skeys", "svals", False).alias("e")),
        F.struct(F.lit("num").alias("b"), entries("num", "nkeys", "nvals", True).alias("e")),
    )
    per_bag = bags.select("id", "anonymous_id", "event_name", "at", F.inline(both))
    return per_bag.select(
        "id", "anonymous_id", "event_name", "at", F.posexplode("e").alias("p", "x")
    ).select(
        "id",
        "anonymous_id",
        "event_name",
        "at",
        F.col("x.bag").alias("bag"),
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("x.prop_key").alias("prop_key"),
        F.col("x.str_value").alias("str_value"),
        F.col("x.num_value").alias("num_value"),
    )


def _guarded(value, repeated):
    """``value`` unless a bag repeats a key, in which case the query fails."""
    return F.when(repeated, F.raise_error(F.lit("a property bag holds the same key twice"))).otherwise(value)


def event_string(key: str, bag: str = "s"):
    """The value of ``key`` in a parsed bag (``s``: texts, ``n``: numbers), as text; a bag that repeats a key fails the query."""
    found = lookup(F.col(f"{bag}keys"), F.col(f"{bag}vals"), key)
    return _guarded(found, has_repeated(F.col("skeys")) | has_repeated(F.col("nkeys")))


def item_lines(events: DataFrame) -> DataFrame:
    """One wide row per item event: price, quantity, net amount, product group and discount.

    Bags are parsed and the few needed values extracted first; copies of an
    event then collapse with a hash ``distinct`` over those narrow rows, so
    the shuffle carries numbers, not the raw bag texts.
    """
    bags = parsed_bags(events.where(F.col("event_name") == ITEM_EVENT)).withColumn(
        "_rep", has_repeated(F.col("skeys")) | has_repeated(F.col("nkeys"))
    )
    rep = F.col("_rep")

    def s(key):
        return _guarded(lookup(F.col("skeys"), F.col("svals"), key), rep)

    def n(key):
        return _guarded(lookup(F.col("nkeys"), F.col("nvals"), key).try_cast(MONEY), rep)

    lines = bags.select(
        _guarded(F.col("id"), rep).alias("id"),
        "anonymous_id",
        "at",
        s("properties.order").alias("order_code"),
        s("properties.nh_vt7").alias("product_group"),
        s("properties.sku").alias("sku"),
        n("properties.gia_ban").alias("unit_price"),
        n("properties.so_luong").alias("quantity"),
        n("properties.t_tien_sau_ck").alias("net_amount"),
    ).distinct()
    return lines.withColumn("line_discount", line_discount("unit_price", "quantity", "net_amount"))


def events_to_orders(events: DataFrame) -> DataFrame:
    """One row per order event: customer, time, order code, total and discount."""
    bags = parsed_bags(events.where(F.col("event_name") == ORDER_EVENT)).withColumn(
        "_rep", has_repeated(F.col("skeys")) | has_repeated(F.col("nkeys"))
    )
    rep = F.col("_rep")
    return bags.select(
        _guarded(F.col("id"), rep).alias("id"),
        "anonymous_id",
        "at",
        _guarded(lookup(F.col("skeys"), F.col("svals"), "properties.order"), rep).alias("order_code"),
        _guarded(lookup(F.col("nkeys"), F.col("nvals"), "properties.total_value").try_cast(MONEY), rep).alias(
            "total_value"
        ),
        _guarded(lookup(F.col("nkeys"), F.col("nvals"), "properties.discount_value").try_cast(MONEY), rep).alias(
            "discount_value"
        ),
    ).distinct()


ORDER_STRING_KEYS = ("properties.order", "properties.channel", "properties.store")
ORDER_NUMBER_KEYS = ("properties.total_value", "properties.discount_value")


def order_properties_wide(events: DataFrame) -> DataFrame:
    """Order events with one column per property, by pivoting the long property rows.

    The string and numeric bags are pivoted separately on the event and
    left-joined to the distinct order events; a key given twice in one bag
    fails the query.  Shared columns equal ``events_to_orders``.
    """
    orders = events.where(F.col("event_name") == ORDER_EVENT)
    ids = ["id", "anonymous_id", "at"]
    base = orders.select(*ids).distinct()
    long = properties_long(orders)
    strings = pivot_properties(
        long.where(F.col("bag") == "str"), ids, "prop_key", "str_value", ORDER_STRING_KEYS,
        ["order_code", "channel", "store"],
    )
    numbers = pivot_properties(
        long.where(F.col("bag") == "num"), ids, "prop_key", "num_value", ORDER_NUMBER_KEYS,
        ["total_value", "discount_value"],
    )
    wide = base.join(strings, ids, "left").join(numbers, ids, "left")
    return wide.select(
        *ids, "order_code", "channel", "store",
        F.col("total_value").cast(MONEY).alias("total_value"), F.col("discount_value").cast(MONEY).alias("discount_value"),
    )


def _money_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def customer_discounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order-level and item-level discount per customer (NULL for a kind the customer lacks)."""
    by_order = orders.groupBy("anonymous_id").agg(_money_sum("discount_value").alias("order_discount"))
    by_line = lines.groupBy("anonymous_id").agg(_money_sum("line_discount").alias("item_discount"))
    return by_order.join(by_line, "anonymous_id", "full")


def latest_order_time(events: DataFrame):
    """The latest order-event time of a raw log, the default reference date.

    Copies do not change a maximum, so this reads only two pruned columns of
    the log and parses nothing.
    """
    return events.where(F.col("event_name") == ORDER_EVENT).agg(F.max("at")).first()[0]


def customer_features(orders: DataFrame, lines: DataFrame, as_of, without_groups: Sequence[str] = ()) -> DataFrame:
    """Recency, frequency, monetary and item discount per customer with both kinds of event.

    Customers with a line in one of the product groups ``without_groups`` are left out.
    """
    ref = F.lit(as_of).cast("timestamp_ntz")
    by_order = orders.groupBy("anonymous_id").agg(
        F.max("at").alias("last_order_at"),
        F.count(F.lit(1)).alias("frequency"),
        _money_sum("total_value").alias("monetary"),
    )
    flagged = F.count_if(F.col("product_group").isin(list(without_groups)))
    by_line = lines.groupBy("anonymous_id").agg(
        _money_sum("line_discount").alias("item_discount"), flagged.alias("flagged_lines")
    ).where("flagged_lines = 0")
    both = by_order.join(by_line, "anonymous_id", "inner")
    days = F.floor(F.timestamp_diff("SECOND", F.col("last_order_at"), ref) / F.lit(86400)).cast("int")
    return both.select(
        "anonymous_id",
        "last_order_at",
        days.alias("recency_days"),
        "frequency",
        "monetary",
        "item_discount",
        (F.lit(100.0) * safe_ratio("item_discount", "monetary")).alias("discount_pct"),
    )


def flagged_customers(lines: DataFrame, codes: Sequence[str] = FLAGGED_GROUPS) -> DataFrame:
    """Customers with lines in flagged product groups, with their line count and spend."""
    return (
        lines.where(F.col("product_group").isin(list(codes)))
        .groupBy("anonymous_id")
        .agg(F.count(F.lit(1)).alias("flagged_lines"), _money_sum("net_amount").alias("flagged_spend"))
    )


def property_coverage(events: DataFrame) -> DataFrame:
    """Rows and filled values of every column per event name (one shuffle of per-name counts)."""
    columns = [c for c in events.columns if c != "event_name"]

    def present(c: str):
        filled = F.col(c).isNotNull()
        if c in PROPERTY_COLUMNS:
            filled = filled & (F.col(c) != "[]")
        return F.count_if(filled).alias(c)

    wide = events.groupBy("event_name").agg(F.count(F.lit(1)).alias("_rows"), *[present(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(
        "event_name", f"stack({len(columns)}, {stacked}) AS (column_name, present)", "_rows AS rows"
    ).select("event_name", "column_name", "rows", F.col("present").cast("bigint").alias("present"))


# ---------------------------------------------------------------- jobs


def extract_order_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and item events of the default range, handed over as a CSV extract."""
    extract = extract_events(read_events(spark, data_dir))
    path = write_csv(extract, shared_path(spark, "extracts", "order_events", unique=True))
    return read_csv(spark, path, RAW_EVENTS_SCHEMA, multi_line=True)


def sample_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events of a seeded 40% of customers."""
    return sample_entities(read_events(spark, data_dir), "anonymous_id", fraction=0.4, seed=0)


def qualified_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return qualified_customers(read_events(spark, data_dir))


def event_properties_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return properties_long(read_events(spark, data_dir))


def item_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_lines(read_events(spark, data_dir))


def events_to_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_to_orders(read_events(spark, data_dir))


def customer_discounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_events(spark, data_dir)
    return customer_discounts(events_to_orders(events), item_lines(events))


def rfmd_features(events: DataFrame, as_of=None) -> DataFrame:
    """Customer features of a raw event log (qualifying customers only)."""
    if as_of is None:
        as_of = latest_order_time(events)
    return customer_features(events_to_orders(events), item_lines(events), as_of)


def customer_rfmd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature job: raw log to features, exported as CSV and returned as exported."""
    features = rfmd_features(read_events(spark, data_dir))
    path = write_csv(features, shared_path(spark, "exports", "customer_rfmd", unique=True))
    return read_csv(spark, path, FEATURES_SCHEMA)


def flagged_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagged_customers(item_lines(read_events(spark, data_dir)))


def rfmd_without_flagged(events: DataFrame, codes: Sequence[str] = FLAGGED_GROUPS, as_of=None) -> DataFrame:
    if as_of is None:
        as_of = latest_order_time(events)
    return customer_features(events_to_orders(events), item_lines(events), as_of, codes)


def rfmd_without_flagged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfmd_without_flagged(read_events(spark, data_dir))


def order_properties_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_properties_wide(read_events(spark, data_dir))


def property_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return property_coverage(read_table(spark, data_dir, "raw_events"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# The same definitions written independently in DuckDB SQL; the list-literal
# grammar is shared with the Spark parser above.


def _duck_list(text: str, cast: str | None = None) -> str:
    item = LIST_ITEM.replace("'", "''")
    whole = LIST_LITERAL.replace("'", "''")
    value = "CASE WHEN t IN ('None', 'nan') THEN NULL WHEN left(t, 1) IN ('''', '\"') THEN substr(t, 2, length(t) - 2) ELSE t END"
    if cast:
        value = f"TRY_CAST({value} AS {cast})"
    return (
        f"CASE WHEN regexp_full_match({text}, '{whole}') "
        f"THEN list_transform(regexp_extract_all({text}, '({item})', 1), lambda t: {value}) ELSE [] END"
    )


def _duck_get(keys: str, vals: str, key: str) -> str:
    return f"{vals}[list_position({keys}, '{key}')]"


_DUCK_PARSED = f"""
ev AS (SELECT DISTINCT * FROM raw_events),
parsed AS (
  SELECT id, anonymous_id, event_name, "at",
         {_duck_list('str_properties_keys')} AS sk, {_duck_list('str_properties_vals')} AS sv,
         {_duck_list('num_properties_keys')} AS nk, {_duck_list('num_properties_vals')} AS nv
  FROM ev),
orders AS (
  SELECT id, anonymous_id, "at", {_duck_get('sk', 'sv', 'properties.order')} AS order_code,
         TRY_CAST({_duck_get('nk', 'nv', 'properties.total_value')} AS DECIMAL(20,2)) AS total_value,
         TRY_CAST({_duck_get('nk', 'nv', 'properties.discount_value')} AS DECIMAL(20,2)) AS discount_value
  FROM parsed WHERE event_name = 'erp_order_completed'),
lines0 AS (
  SELECT id, anonymous_id, "at", {_duck_get('sk', 'sv', 'properties.order')} AS order_code,
         {_duck_get('sk', 'sv', 'properties.nh_vt7')} AS product_group,
         {_duck_get('sk', 'sv', 'properties.sku')} AS sku,
         TRY_CAST({_duck_get('nk', 'nv', 'properties.gia_ban')} AS DECIMAL(20,2)) AS unit_price,
         TRY_CAST({_duck_get('nk', 'nv', 'properties.so_luong')} AS DECIMAL(20,2)) AS quantity,
         TRY_CAST({_duck_get('nk', 'nv', 'properties.t_tien_sau_ck')} AS DECIMAL(20,2)) AS net_amount
  FROM parsed WHERE event_name = 'erp_item_order_completed'),
lines AS (SELECT *, CAST(unit_price * quantity - net_amount AS DECIMAL(20,2)) AS line_discount FROM lines0),
by_order AS (
  SELECT anonymous_id, max("at") AS last_order_at, count(*) AS frequency,
         CAST(coalesce(sum(total_value), 0) AS DECIMAL(20,2)) AS monetary
  FROM orders GROUP BY anonymous_id),
by_line AS (
  SELECT anonymous_id, CAST(coalesce(sum(line_discount), 0) AS DECIMAL(20,2)) AS item_discount
  FROM lines GROUP BY anonymous_id),
features AS (
  SELECT o.anonymous_id, o.last_order_at,
         CAST(floor(date_diff('second', o.last_order_at, (SELECT max("at") FROM orders)) / 86400) AS INTEGER) AS recency_days,
         CAST(o.frequency AS BIGINT) AS frequency, o.monetary, l.item_discount,
         100.0 * CAST(l.item_discount AS DOUBLE) / NULLIF(CAST(o.monetary AS DOUBLE), 0) AS discount_pct
  FROM by_order o JOIN by_line l ON o.anonymous_id = l.anonymous_id),
flagged AS (
  SELECT anonymous_id, CAST(count(*) AS BIGINT) AS flagged_lines,
         CAST(coalesce(sum(net_amount), 0) AS DECIMAL(20,2)) AS flagged_spend
  FROM lines WHERE product_group IN ('N7-CCDC', 'N07-CCDC') GROUP BY anonymous_id)"""

EVENT_PROPERTIES_LONG_SQL = f"""
WITH {_DUCK_PARSED},
idx AS (
  SELECT *, generate_series(1, greatest(len(sk), len(sv))) AS s_idx, generate_series(1, greatest(len(nk), len(nv))) AS n_idx
  FROM parsed)
SELECT id, anonymous_id, event_name, "at", 'str' AS bag, CAST(i AS INTEGER) AS pos, sk[i] AS prop_key,
       sv[i] AS str_value, CAST(NULL AS DOUBLE) AS num_value
FROM (SELECT *, unnest(s_idx) AS i FROM idx)
UNION ALL
SELECT id, anonymous_id, event_name, "at", 'num' AS bag, CAST(i AS INTEGER) AS pos, nk[i] AS prop_key,
       CAST(NULL AS VARCHAR) AS str_value, TRY_CAST(nv[i] AS DOUBLE) AS num_value
FROM (SELECT *, unnest(n_idx) AS i FROM idx)
"""

ITEM_LINES_SQL = f"WITH {_DUCK_PARSED}\nSELECT * FROM lines"

EVENTS_TO_ORDERS_SQL = f"WITH {_DUCK_PARSED}\nSELECT * FROM orders"

ORDER_PROPERTIES_WIDE_SQL = f"""
WITH {_DUCK_PARSED}
SELECT id, anonymous_id, "at", {_duck_get('sk', 'sv', 'properties.order')} AS order_code,
       {_duck_get('sk', 'sv', 'properties.channel')} AS channel, {_duck_get('sk', 'sv', 'properties.store')} AS store,
       CAST(TRY_CAST({_duck_get('nk', 'nv', 'properties.total_value')} AS DOUBLE) AS DECIMAL(20,2)) AS total_value,
       CAST(TRY_CAST({_duck_get('nk', 'nv', 'properties.discount_value')} AS DOUBLE) AS DECIMAL(20,2)) AS discount_value
FROM parsed WHERE event_name = 'erp_order_completed'
"""

CUSTOMER_DISCOUNTS_SQL = f"""
WITH {_DUCK_PARSED},
od AS (SELECT anonymous_id, CAST(coalesce(sum(discount_value), 0) AS DECIMAL(20,2)) AS order_discount FROM orders GROUP BY 1),
ld AS (SELECT anonymous_id, CAST(coalesce(sum(line_discount), 0) AS DECIMAL(20,2)) AS item_discount FROM lines GROUP BY 1)
SELECT coalesce(od.anonymous_id, ld.anonymous_id) AS anonymous_id, od.order_discount, ld.item_discount
FROM od FULL OUTER JOIN ld ON od.anonymous_id = ld.anonymous_id
"""

CUSTOMER_RFMD_SQL = f"WITH {_DUCK_PARSED}\nSELECT * FROM features"

FLAGGED_CUSTOMERS_SQL = f"WITH {_DUCK_PARSED}\nSELECT * FROM flagged"

RFMD_WITHOUT_FLAGGED_SQL = (
    f"WITH {_DUCK_PARSED}\nSELECT * FROM features WHERE anonymous_id NOT IN (SELECT anonymous_id FROM flagged)"
)

_RAW_COLUMNS = ", ".join(f'"{field.split()[0]}"' for field in RAW_EVENTS_SCHEMA.split(", "))

EXTRACT_ORDER_EVENTS_SQL = f"""
SELECT {_RAW_COLUMNS} FROM raw_events
WHERE event_name IN ('erp_order_completed', 'erp_item_order_completed')
  AND "at" BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2022-06-30 23:59:59'
"""

QUALIFIED_CUSTOMERS_SQL = f"""
SELECT {_RAW_COLUMNS} FROM raw_events
WHERE event_name IN ('erp_order_completed', 'erp_item_order_completed')
  AND anonymous_id IN (
    SELECT anonymous_id FROM raw_events
    WHERE event_name IN ('erp_order_completed', 'erp_item_order_completed')
    GROUP BY anonymous_id HAVING count(DISTINCT event_name) = 2)
"""

PROPERTY_COVERAGE_SQL = """
SELECT event_name, column_name, CAST(count(*) AS BIGINT) AS rows, CAST(sum(filled) AS BIGINT) AS present
FROM (
  SELECT event_name, c.column_name,
         CASE WHEN c.val IS NOT NULL AND NOT (c.is_bag AND c.val = '[]') THEN 1 ELSE 0 END AS filled
  FROM raw_events,
       LATERAL (VALUES ('id', id, false), ('tenant_id', tenant_id, false), ('anonymous_id', anonymous_id, false),
                       ('session_id', session_id, false), ('at', CAST("at" AS VARCHAR), false), ('scope', scope, false),
                       ('str_properties_keys', str_properties_keys, true), ('str_properties_vals', str_properties_vals, true),
                       ('num_properties_keys', num_properties_keys, true), ('num_properties_vals', num_properties_vals, true))
       AS c(column_name, val, is_bag))
GROUP BY event_name, column_name
"""
