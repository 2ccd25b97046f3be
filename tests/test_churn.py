"""Churn scores: outcomes against SQL, and ranking against the plain count of orders."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.plans.churn import CHURNED_CUSTOMERS_SQL, churn_scores, churn_scores_job
from eventlens.plans.customers import read_events
from tests.conftest import data_root
from tests.oracle import duck_rows

SCHEMA = "id string, anonymous_id string, event_name string, at timestamp_ntz"


def ranked_share(scores, churned):
    """Share of pairs of a churned and another customer in which the churned one scores higher; ties count half."""
    scores, churned = np.array(scores, float), np.array(churned, bool)
    lost, kept = scores[churned], np.sort(scores[~churned])
    wins = np.searchsorted(kept, lost, "left") + np.searchsorted(kept, lost, "right")
    return wins.sum() / 2 / (len(lost) * len(kept))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_scores_rank_like_order_counts_or_better(spark, size):
    folder = f"{data_root()}/{size}"
    _, rows = duck_rows(folder, CHURNED_CUSTOMERS_SQL)
    got = {row.anonymous_id: row for row in churn_scores_job(spark, folder).collect()}
    assert {key: row.churned for key, row in got.items()} == {key: churned for key, _, churned in rows}
    assert all(0 <= row.churn_score <= 1 for row in got.values())
    churned = [row[2] for row in rows]
    found, plain = ranked_share([got[row[0]].churn_score for row in rows], churned), ranked_share([-row[1] for row in rows], churned)
    print(size, len(rows), found, plain)
    if len(rows) >= 1000:
        assert found >= plain - 0.03


def test_later_orders_change_no_score(spark, sf001):
    events = read_events(spark, sf001)
    as_of = events.agg(F.max("at")).first()[0] - dt.timedelta(150)
    scores = [
        {row.anonymous_id: row.churn_score for row in churn_scores(some, as_of=as_of).collect()}
        for some in (events, events.where(F.col("at") <= F.lit(as_of)))
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_small_tables(spark):
    assert churn_scores(spark.createDataFrame([], SCHEMA)).collect() == []
    day = dt.datetime(2024, 1, 1)
    rows = [("1", "a", 0), ("1", "a", 0), ("2", "b", 0), ("3", "b", 90), ("4", "c", 91)]
    rows = [(i, who, "erp_order_completed", day + dt.timedelta(days)) for i, who, days in rows]
    got = churn_scores(spark.createDataFrame(rows, SCHEMA), as_of=day).collect()
    assert sorted(map(tuple, got)) == [("a", 0.5, True), ("b", 0.5, False)]
