"""A/B comparison of the shop funnel between two groups of users."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.funnel import FUNNEL_UNITS_SQL, STAGES, reached_stages
from eventlens.session import read_table

DRAWS = 20_000
DRAWS_AT_ONCE = 1_000
COMPARISON_SCHEMA = (
    "browse_a bigint, purchase_a bigint, browse_b bigint, purchase_b bigint, rate_a double, rate_b double, "
    "difference double, low double, high double"
)


def dealt_variant(user: Column) -> Column:
    """Half of the users, by the first digit of the MD5 of their id, are variant a and the others b."""
    return F.when(F.md5(user) < "8", "a").otherwise("b")


def _redrawn_rates(kinds: np.ndarray, draws: int, rng: np.random.Generator) -> np.ndarray:
    """Rates of as many users drawn anew, given rows of units, converted units and users."""
    users = kinds[:, 2].sum()
    rates = []
    for start in range(0, draws, DRAWS_AT_ONCE):
        drawn = rng.multinomial(users, kinds[:, 2] / users, min(DRAWS_AT_ONCE, draws - start)) @ kinds[:, :2]
        rates.append(drawn[:, 1] / drawn[:, 0])
    return np.concatenate(rates)


def compare_conversion(actions: DataFrame, stages: Sequence[str] = STAGES, draws: int = DRAWS, seed: int = 0) -> DataFrame:
    """Conversion of both variants from the first stage to the last, and the 95% interval of the difference (one row).

    The interval is a bootstrap over users.  Users with equal numbers of units
    are alike to it, so Spark counts the users of each kind, and drawing users
    with replacement is a multinomial draw over these counts.  Their number is
    bounded by the days of the log, however many users there are.  A variant
    without units has no rate; the difference and its interval are then NULL.
    """
    first, last = stages[0], stages[-1]
    units = reached_stages(actions, stages)
    users = units.groupBy("user_id").agg(F.count("*").alias(first), F.count_if(last).alias(last))
    kinds = users.groupBy(dealt_variant(F.col("user_id")).alias("variant"), first, last).agg(F.count("*").alias("users"))
    kinds = kinds.agg(F.sort_array(F.collect_list(F.struct("variant", first, last, "users"))).alias("kinds"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in batch.column(0).to_pylist():
                rng = np.random.default_rng(seed)
                row, redrawn = {}, {}
                for variant in "ab":
                    rows = [(kind[first], kind[last], kind["users"]) for kind in found if kind["variant"] == variant]
                    table = np.array(rows, np.int64).reshape(-1, 3)
                    reached = [int(n) for n in table[:, 2] @ table[:, :2]]
                    row[f"browse_{variant}"], row[f"purchase_{variant}"] = reached
                    if rows:
                        row[f"rate_{variant}"] = reached[1] / reached[0]
                        redrawn[variant] = _redrawn_rates(table, draws, rng)
                if len(redrawn) == 2:
                    row["difference"] = row["rate_b"] - row["rate_a"]
                    ends = np.quantile(redrawn["b"] - redrawn["a"], [0.025, 0.975], method="inverted_cdf")
                    row["low"], row["high"] = ends.tolist()
                columns = [pair.split() for pair in COMPARISON_SCHEMA.split(", ")]
                types = {"bigint": pa.int64(), "double": pa.float64()}
                yield pa.RecordBatch.from_pylist([row], pa.schema([(name, types[kind]) for name, kind in columns]))

    return kinds.mapInArrow(compared, COMPARISON_SCHEMA)


def ab_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion from browsing to buying of two halves of the web shop's users."""
    return compare_conversion(read_table(spark, data_dir, "shop_actions"))


VARIANT_COUNTS_SQL = FUNNEL_UNITS_SQL + """,
dealt AS (
  SELECT md5(user_id) < '8' AS is_a, purchase FROM (
    SELECT u.user_id, chk.user_id IS NOT NULL AND pur.user_id IS NOT NULL AS purchase
    FROM units u LEFT JOIN chk ON u.user_id = chk.user_id LEFT JOIN pur ON u.user_id = pur.user_id))
SELECT count_if(is_a)::BIGINT AS browse_a, count_if(is_a AND purchase)::BIGINT AS purchase_a,
       count_if(NOT is_a)::BIGINT AS browse_b, count_if(NOT is_a AND purchase)::BIGINT AS purchase_b
FROM dealt
"""
