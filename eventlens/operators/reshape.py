"""Reshaping: key-value rows to columns, two-way tables, transposition, unions.

Pivots always take their column values explicitly, so the output schema is
fixed and Spark does not first collect the distinct values to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_properties(
    long: DataFrame, ids: Sequence[str], key: str, value: str, keys: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """One row per id tuple and one column per key; a key given twice for one id fails the query."""
    names = list(names or keys)
    wide = long.where(F.col(key).isin(list(keys))).groupBy(*ids).agg(
        *[F.count_if(F.col(key) == k).alias(f"_n{i}") for i, k in enumerate(keys)],
        *[F.max(F.when(F.col(key) == k, F.col(value))).alias(f"_v{i}") for i, k in enumerate(keys)],
    )
    checked = [
        F.when(F.col(f"_n{i}") > 1, F.raise_error(F.lit(f"key {k} appears twice for one row")))
        .otherwise(F.col(f"_v{i}"))
        .alias(n)
        for i, (k, n) in enumerate(zip(keys, names))
    ]
    return wide.select(*ids, *checked)


def crosstab(df: DataFrame, row: str, col: str, values: Sequence[str], measure: Column, fill=None) -> DataFrame:
    """Two-way table: one row per ``row`` value, one column per listed ``col`` value."""
    table = df.groupBy(row).pivot(col, list(values)).agg(measure)
    if fill is not None:
        table = table.fillna(fill, subset=list(values))
    return table


def transpose_summary(wide: DataFrame, index: str, columns: Sequence[str], new_index: str, values: Sequence[str]) -> DataFrame:
    """Swap the axes of a small two-way table: ``columns`` become rows, ``values`` of ``index`` become columns."""
    long = wide.unpivot([index], list(columns), new_index, "_value")
    return long.groupBy(new_index).pivot(index, list(values)).agg(F.first("_value"))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Positional union of frames with duplicates removed."""
    return reduce(lambda a, b: a.union(b), frames).distinct()


def zip_to_json(names: Column, values: Column, name_key: str = "city", value_key: str = "cases") -> Column:
    """Pair two arrays up to the shorter one, strip each name's leading space, serialise as JSON text."""
    n = F.least(F.size(names), F.size(values))
    pairs = F.zip_with(
        F.slice(names, 1, n), F.slice(values, 1, n),
        lambda a, b: F.struct(F.ltrim(a).alias(name_key), b.alias(value_key)),
    )
    return F.to_json(pairs)
