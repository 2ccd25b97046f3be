"""Ingestion of monthly taxi-trip deliveries.

CSV deliveries are converted to Parquet, landed under a raw area with an
external catalog table over them, loaded month by month into a
month-partitioned table (a rerun replaces only its month), saved as a managed
table, or loaded into a relational database in batches.  Every write is a
parallel Spark write; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.dates import month_label, parse_timestamp
from eventlens.functions.numbers import MONEY
from eventlens.operators.windows import running_total, share_of_group
from eventlens.session import shared_path
from eventlens.sources.catalog import ensure_database, list_tables, load_month, register_external_table, save_managed_table
from eventlens.sources.files import publish_dataset

TRIPS_SCHEMA = (
    "vendor_id int, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count int, "
    "trip_distance double, ratecode_id int, store_and_fwd_flag string, pu_location_id int, do_location_id int, "
    "payment_type int, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double"
)
TRIP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
JDBC_BATCH_ROWS = 100_000


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TRIPS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/taxi_trips.parquet")


def with_parsed_times(trips: DataFrame) -> DataFrame:
    """Pick-up and drop-off texts replaced by zone-less timestamps (NULL when unparseable)."""
    return trips.withColumns({c: parse_timestamp(c, TRIP_TIME_FORMAT) for c in TIME_COLUMNS})


def monthly_load(trips: DataFrame, target: str, month: str) -> DataFrame:
    """Write the trips picked up in ``month`` (``yyyy-MM``) into that partition only; return it."""
    parsed = with_parsed_times(trips).withColumn("month", month_label("tpep_pickup_datetime"))
    load_month(parsed.where(F.col("month") == month), target, month)
    schema = ", ".join([*_parsed_schema(), "month string"])
    return trips.sparkSession.read.schema(schema).parquet(target).where(F.col("month") == month)


def zone_revenue(trips: DataFrame) -> DataFrame:
    """Trips and revenue per month and pickup zone, with the zone's percentage of the month's revenue."""
    rows = with_parsed_times(trips).where(F.col("tpep_pickup_datetime").isNotNull())
    zones = rows.groupBy(month_label("tpep_pickup_datetime").alias("month"), "pu_location_id").agg(
        F.count("*").alias("trips"), F.sum(F.col("total_amount").cast(MONEY)).cast(MONEY).alias("revenue")
    )
    return zones.withColumn("revenue_pct", share_of_group("revenue", ["month"]))


def zone_peak_trips(trips: DataFrame) -> DataFrame:
    """The most taxis that each zone has under way at a pickup of the month, and when first.

    Pickups add one trip to their zone, drop-offs take one away.  The changes
    are summed per moment, then over time: within each day by a window, and
    between days by one row for each.
    """
    rows = with_parsed_times(trips).select(F.col("pu_location_id").alias("zone"), *(F.col(c) for c in TIME_COLUMNS))
    rows = rows.where(F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
    changes = F.inline(F.array(*(
        F.struct(F.col(c).alias("moment"), F.lit(up).alias("pickups"), F.lit(up or -1).alias("change"))
        for c, up in zip(TIME_COLUMNS, (1, 0))
    )))
    moments = rows.select("zone", changes).groupBy("zone", "moment").agg(F.sum("pickups").alias("pickups"), F.sum("change").alias("change"))
    moments = moments.select("zone", F.to_date("moment").alias("day"), "moment", "pickups", "change")
    loads = running_total(moments, "zone", ["day", "moment"], "change", "load").where("pickups > 0")
    return loads.groupBy(month_label("moment").alias("month"), F.col("zone").alias("pu_location_id")).agg(
        F.sum("pickups").alias("pickups"), F.max("load").alias("peak"),
        F.min(F.struct((-F.col("load")).alias("load"), "moment"))["moment"].alias("peak_at"),
    )


def _parsed_schema() -> list[str]:
    fields = [f.strip() for f in TRIPS_SCHEMA.split(",")]
    return [f"{f.split()[0]} timestamp_ntz" if f.split()[0] in TIME_COLUMNS else f for f in fields]


def load_jdbc(trips: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table with the trips (times parsed), inserting in batches of 100,000 rows."""
    (
        with_parsed_times(trips)
        .write.mode("overwrite")
        .option("batchsize", str(JDBC_BATCH_ROWS))
        .option("truncate", "false")
        .jdbc(url, table, properties=properties or {})
    )


# ---------------------------------------------------------------- jobs


def publish_trip_table_job(spark: SparkSession, data_dir: str, name: str = "taxi_trips_raw") -> DataFrame:
    """Lands the trips under <root>/raw/<name> and registers an external table over the folder."""
    root = shared_path(spark, "lake")
    location = publish_dataset(read_trips(spark, data_dir), root, name)
    return register_external_table(spark, name, location)


def zone_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_revenue(read_trips(spark, data_dir))


def zone_peak_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_peak_trips(read_trips(spark, data_dir))


def monthly_trip_load_job(spark: SparkSession, data_dir: str, month: str = "2021-01") -> DataFrame:
    return monthly_load(read_trips(spark, data_dir), shared_path(spark, "lake", "trips_by_month"), month)


def managed_trip_table_job(
    spark: SparkSession, data_dir: str, database: str = "trip_warehouse", table: str = "taxi_trips"
) -> DataFrame:
    """Creates the database on demand, overwrites the managed table, lists it and reads it back."""
    ensure_database(spark, database, shared_path(spark, "warehouse", database, unique=True))
    saved = save_managed_table(read_trips(spark, data_dir), database, table)
    if table not in list_tables(spark, database):
        raise RuntimeError(f"{database}.{table} is missing from the catalog listing")
    return saved


_COLUMNS = ", ".join(f.strip().split()[0] for f in TRIPS_SCHEMA.split(","))

TRIPS_AS_STORED_SQL = f"SELECT {_COLUMNS} FROM taxi_trips"

MONTHLY_TRIP_LOAD_SQL = f"""
WITH t AS (
  SELECT * REPLACE (try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
                    try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime)
  FROM taxi_trips)
SELECT {_COLUMNS}, strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM t
WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2021-01'
"""

ZONE_REVENUE_SQL = """
WITH t AS (SELECT strftime(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month, pu_location_id,
                  total_amount::DECIMAL(20, 2) AS amount FROM taxi_trips),
z AS (SELECT month, pu_location_id, count(*) AS trips, sum(amount)::DECIMAL(20, 2) AS revenue FROM t WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT *, 100 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month), 0)::DOUBLE AS revenue_pct FROM z
"""
