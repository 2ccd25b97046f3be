"""Lowest temperature reading per station, in degrees Fahrenheit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numbers import format_measure, tenths_to_fahrenheit

READINGS_FIELDS = [(0, "station", "string"), (2, "kind", "string"), (3, "tenths", "double")]


def station_minimum(readings: DataFrame, kind: str = "TMIN") -> DataFrame:
    """Per station: the lowest reading of ``kind`` (tenths of a degree Celsius) in Fahrenheit.

    Columns ``station, kind, tenths``; the minimum is taken on the raw tenths
    (a partial aggregate) and converted once per station.
    """
    lowest = (
        readings.where((F.col("kind") == kind) & F.col("tenths").isNotNull())
        .groupBy("station")
        .agg(F.min("tenths").alias("_min"))
    )
    min_f = tenths_to_fahrenheit("_min")
    return lowest.select("station", min_f.alias("min_f"), format_measure(min_f, "F").alias("min_text"))
