"""Catalog tables: managed, bucketed, external and month-partitioned; SQL views.

Databases may be given an explicit location (a shared folder), so managed
tables never land in a folder only one machine can see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{where}")


def save_managed_table(
    df: DataFrame, database: str, table: str, location: str | None = None
) -> DataFrame:
    """Overwrite ``database.table`` with ``df`` and read it back by name."""
    spark = df.sparkSession
    ensure_database(spark, database, location)
    name = f"{database}.{table}"
    df.write.mode("overwrite").format("parquet").saveAsTable(quote(name))
    return spark.table(quote(name))


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables in ``database`` (catalog metadata only)."""
    return [t.name for t in spark.catalog.listTables(database)]


def save_bucketed(
    df: DataFrame, database: str, table: str, key: str, buckets: int = 3, location: str | None = None
) -> DataFrame:
    """Hash-bucketed, bucket-sorted table on ``key``; returns the table read back.

    Every task writes its own file of each bucket, so the number of writers
    follows the input rather than the number of buckets.
    """
    spark = df.sparkSession
    ensure_database(spark, database, location)
    name = f"{database}.{table}"
    (
        df.write.mode("overwrite")
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(quote(name))
    )
    return spark.table(quote(name))


def register_external_table(spark: SparkSession, name: str, location: str, source: str = "parquet") -> DataFrame:
    """Catalog table over existing files (no data is copied).

    An external table of that name is registered anew, which leaves its old
    files alone; a managed one is refused, as dropping it would delete data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table")
        spark.sql(f"DROP TABLE {quote(name)}")
    spark.catalog.createTable(name, path=location, source=source)
    return spark.table(name)


def load_month(df: DataFrame, path: str, month: str, month_col: str = "month") -> None:
    """Replace one month of a month-partitioned Parquet table, also when there are no rows for it."""
    df.drop(month_col).write.mode("overwrite").parquet(f"{path}/{month_col}={month}")


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and answer ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
