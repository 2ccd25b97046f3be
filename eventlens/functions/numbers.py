"""Numeric column expressions; all are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating-point ratio; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def tenths_to_fahrenheit(tenths: Column | str) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, ``x * 0.1 * (9 / 5) + 32``."""
    return col_of(tenths).cast("double") * F.lit(0.1) * (F.lit(9.0) / F.lit(5.0)) + F.lit(32.0)


def line_discount(price: Column | str, quantity: Column | str, net: Column | str) -> Column:
    """Line discount ``price * quantity - net`` in exact decimal arithmetic."""
    gross = col_of(price).cast(MONEY) * col_of(quantity).cast(MONEY)
    return (gross - col_of(net).cast(MONEY)).cast(MONEY)


def clean_number(text: Column | str) -> Column:
    """Exported number text to double: trimmed, a lone dash means 0, junk gives NULL."""
    t = F.trim(col_of(text))
    return F.when(t == "-", F.lit(0.0)).otherwise(t.try_cast("double"))


def format_measure(value: Column | str, unit: str, decimals: int = 2) -> Column:
    """Value with a fixed number of decimals (half up) followed by a unit, e.g. ``12.35F``."""
    rounded = F.round(col_of(value).cast("decimal(38,10)"), decimals).cast(f"decimal(38,{decimals})")
    return F.concat(rounded.cast("string"), F.lit(unit))
