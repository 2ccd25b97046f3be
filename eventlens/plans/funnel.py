"""Shop conversion funnel: browse, checkout and purchase, overall and per day.

The counting unit is a distinct (browse date, user).  Later stages are matched on
the user only, as a chain of left joins: a unit reaches stage k when its user has
a row of every stage from 2 to k.  Each stage is reduced to one row per user
before the join (map-side partial aggregation), so a very active user never
multiplies rows and a hot user key stays one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.numbers import safe_ratio
from eventlens.session import read_table

STAGES = ("browse", "checkout", "purchase")


def reached_stages(
    actions: DataFrame,
    stages: Sequence[str] = STAGES,
    user: str = "user_id",
    action: str = "action",
    date: str = "action_date",
) -> DataFrame:
    """One row per funnel unit with a boolean column per stage.

    Columns: ``<first stage>_date``, ``user``, then one flag per stage.
    """
    first, later = stages[0], list(stages[1:])
    acts = actions.where(F.col(user).isNotNull())
    units = (
        acts.where(F.col(action) == first)
        .select(F.col(date).alias(f"{first}_date"), F.col(user))
        .distinct()
    )
    if not later:
        return units.withColumn(first, F.lit(True))
    per_user = (
        acts.where(F.col(action).isin(later))
        .groupBy(user)
        .agg(*[F.bool_or(F.col(action) == s).alias(f"_has_{s}") for s in later])
    )
    joined = units.join(per_user, user, "left")
    flags = [F.lit(True).alias(first)]
    chain = F.lit(True)
    for s in later:
        chain = chain & F.coalesce(F.col(f"_has_{s}"), F.lit(False))
        flags.append(chain.alias(s))
    return joined.select(f"{first}_date", user, *flags)


def _funnel_aggregates(stages: Sequence[str]):
    counts = [F.count_if(F.col(s)).cast("bigint").alias(s) for s in stages]
    return counts


def _with_rates(df: DataFrame, stages: Sequence[str]) -> DataFrame:
    rates = [
        safe_ratio(F.col(b), F.col(a)).alias(f"{a}_to_{b}") for a, b in zip(stages[:-1], stages[1:])
    ]
    return df.select(*df.columns, *rates)


def funnel(actions: DataFrame, stages: Sequence[str] = STAGES, **columns: str) -> DataFrame:
    """Stage counts and step conversion rates over all units (one row)."""
    units = reached_stages(actions, stages, **columns)
    return _with_rates(units.agg(*_funnel_aggregates(stages)), stages)


def funnel_by_period(actions: DataFrame, stages: Sequence[str] = STAGES, **columns: str) -> DataFrame:
    """Stage counts and rates per first-stage date, in date order."""
    units = reached_stages(actions, stages, **columns)
    period = f"{stages[0]}_date"
    daily = units.groupBy(period).agg(*_funnel_aggregates(stages))
    return _with_rates(daily, stages).orderBy(period)


def funnel_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel of the web-shop action log."""
    return funnel(read_table(spark, data_dir, "shop_actions"))


def daily_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel of the web-shop action log per browse date."""
    return funnel_by_period(read_table(spark, data_dir, "shop_actions"))


FUNNEL_UNITS_SQL = """
WITH acts AS (SELECT * FROM shop_actions WHERE user_id IS NOT NULL),
units AS (SELECT DISTINCT action_date AS browse_date, user_id FROM acts WHERE action = 'browse'),
chk AS (SELECT DISTINCT user_id FROM acts WHERE action = 'checkout'),
pur AS (SELECT DISTINCT user_id FROM acts WHERE action = 'purchase'),
flags AS (
  SELECT u.browse_date,
         chk.user_id IS NOT NULL AS checkout,
         chk.user_id IS NOT NULL AND pur.user_id IS NOT NULL AS purchase
  FROM units u LEFT JOIN chk ON u.user_id = chk.user_id LEFT JOIN pur ON u.user_id = pur.user_id
)"""

FUNNEL_TOTALS_SQL = FUNNEL_UNITS_SQL + """
SELECT CAST(count(*) AS BIGINT) AS browse,
       CAST(count_if(checkout) AS BIGINT) AS checkout,
       CAST(count_if(purchase) AS BIGINT) AS purchase,
       CAST(count_if(checkout) AS DOUBLE) / NULLIF(count(*), 0) AS browse_to_checkout,
       CAST(count_if(purchase) AS DOUBLE) / NULLIF(count_if(checkout), 0) AS checkout_to_purchase
FROM flags
"""

DAILY_FUNNEL_SQL = FUNNEL_UNITS_SQL + """
SELECT browse_date,
       CAST(count(*) AS BIGINT) AS browse,
       CAST(count_if(checkout) AS BIGINT) AS checkout,
       CAST(count_if(purchase) AS BIGINT) AS purchase,
       CAST(count_if(checkout) AS DOUBLE) / NULLIF(count(*), 0) AS browse_to_checkout,
       CAST(count_if(purchase) AS DOUBLE) / NULLIF(count_if(checkout), 0) AS checkout_to_purchase
FROM flags GROUP BY browse_date ORDER BY browse_date
"""
