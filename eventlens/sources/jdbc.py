"""Relational sources: a time-ranged event extract over JDBC.

The read is split into ``num_partitions`` parallel range queries on a numeric
or date column; the name and time filters are Catalyst filters that the JDBC
source pushes into each query's WHERE clause.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_events_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    names: Sequence[str],
    start: str | dt.datetime,
    end: str | dt.datetime,
    partition_column: str,
    lower_bound: int | str,
    upper_bound: int | str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Events of the given names with ``at`` in ``[start, end]`` (both ends included)."""
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    return df.where(F.col("event_name").isin(list(names)) & F.col("at").between(F.lit(start), F.lit(end)))
