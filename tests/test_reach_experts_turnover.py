"""Distinct customers, expert ranks, broker turnover and the A/B comparison against plain versions, on rows made up for the tests."""

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest

from eventlens.plans import behaviour, experiments, experts, trades
from eventlens.streaming.trades import TICKS_SCHEMA, read_turnover, run_turnover, turnover_writer
from tests.oracle import assert_same, duck_rows, rows_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reach_is_close_to_exact_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    columns, exact = duck_rows(folder, behaviour.EXACT_REACH_SQL)
    found = behaviour.customer_reach_job(spark, folder)
    assert found.columns == columns
    got = {tuple(row[:3]): row[3] for row in found.collect()}
    want = {row[:3]: row[3] for row in exact}
    assert got.keys() == want.keys()
    assert all(abs(got[key] - n) <= max(2, 0.08 * n) for key, n in want.items())
    assert np.mean([abs(got[key] - n) / n for key, n in want.items() if n]) <= 0.02


def test_turnover_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(trades.broker_turnover_job(spark, folder), folder, trades.BROKER_TURNOVER_SQL)


def test_resends_count_once_across_restarts_and_repeated_batches(spark, tmp_path):
    value = '{"CreatedTime": "2024-03-04 09:00:00", "Type": "BUY", "Amount": 5, "BrokerCode": null}'
    # Equal messages at 10:00, 10:08, 10:16 and 10:30, the last but one in a later run of offsets.
    rows = [("t", 0, i, dt.datetime(2024, 3, 4, 10, m), "k", value) for i, m in ((0, 0), (1, 8), (2_000_000, 16), (2_000_001, 30))]
    for cut in range(1, 4):
        log, table, checkpoint = (f"{tmp_path}/{cut}/{name}" for name in ("log", "table", "checkpoint"))
        for some in (rows[:cut], rows[cut:]):
            spark.createDataFrame(some, TICKS_SCHEMA).coalesce(1).write.mode("append").parquet(log)
            run_turnover(spark.readStream.schema(TICKS_SCHEMA).parquet(log), table, checkpoint)
        turnover_writer(table, f"{checkpoint}/last_sent")(spark.createDataFrame(rows[cut:], TICKS_SCHEMA), 1)
        assert [tuple(row) for row in read_turnover(spark, table).collect()] == [(dt.date(2024, 3, 4), None, 2, 10, 0, 10)]


def exact_ranks(links):
    people = sorted({person for pair in links for person in pair})
    place = {person: i for i, person in enumerate(people)}
    step = np.zeros((len(people), len(people)))
    for (asker, answerer), answers in links.items():
        step[place[answerer], place[asker]] = answers
    sums = step.sum(0)
    step = np.where(sums > 0, step / np.where(sums > 0, sums, 1), 1 / len(people))
    ranks = np.linalg.solve(np.eye(len(people)) - 0.85 * step, np.full(len(people), 0.15 / len(people)))
    return dict(zip(people, ranks))


def test_expert_ranks_solve_the_equations(spark, sf0001):
    rows = duck_rows(sf0001, """
        SELECT q.owner_user_id::BIGINT, a.owner_user_id::BIGINT FROM answers a JOIN questions q ON a.parent_id = q.id
        WHERE q.owner_user_id <> 'NA' AND a.owner_user_id <> 'NA' AND q.owner_user_id <> a.owner_user_id""")[1]
    links, given = defaultdict(int), defaultdict(int)
    for asker, answerer in rows:
        links[asker, answerer] += 1
        given[answerer] += 1
    want = exact_ranks(links)
    got = {row.user_id: row for row in experts.expert_ranking_job(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    assert all(row["rank"] == pytest.approx(want[who], rel=1e-3) and row.answers == given[who] for who, row in got.items())


def test_expert_ranks_of_few_people(spark):
    schema = "asker bigint, answerer bigint, answers bigint"
    assert experts.rank_experts(spark.createDataFrame([], schema)).collect() == []
    got = rows_of(experts.rank_experts(spark.createDataFrame([(1, 2, 1)], schema)))[1]
    assert [(who, answers, round(rank, 6)) for who, answers, rank in sorted(got)] == [(1, 0, 0.350877), (2, 1, 0.649123)]
    circle = experts.rank_experts(spark.createDataFrame([(1, 2, 3), (2, 1, 1)], schema)).collect()
    assert [row["rank"] for row in circle] == pytest.approx([0.5, 0.5])


def test_conversion_counts_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(experiments.ab_conversion_job(spark, folder).select("browse_a", "purchase_a", "browse_b", "purchase_b"), folder, experiments.VARIANT_COUNTS_SQL)


ACTIONS = "user_id string, action string, action_date date, item_id int"


def test_interval_covers_the_right_share_of_all_draws(spark):
    def acts(user, days, buys):
        rows = [(user, "browse", dt.date(2023, 3, 1 + day), 1) for day in range(days)]
        return rows + [(user, action, dt.date(2023, 3, 9), 1) for action in ("checkout", "purchase") if buys]

    people = [(f"u{i}", 1 + i % 3, i % 2 == 0) for i in range(9)]
    frame = spark.createDataFrame([row for person in people for row in acts(*person)], ACTIONS)
    sides = dict(frame.select("user_id", experiments.dealt_variant(frame.user_id)).distinct().collect())
    rates = {}
    for side in "ab":
        units = [(days, days * buys) for user, days, buys in people if sides[user] == side]
        draws = itertools.product(units, repeat=len(units))
        rates[side] = np.array([sum(bought for _, bought in draw) / sum(seen for seen, _ in draw) for draw in draws])
    row = experiments.compare_conversion(frame.unionByName(frame)).first()
    all_differences = np.subtract.outer(rates["b"], rates["a"]).ravel()
    assert np.mean(all_differences <= row.low) >= 0.01 and np.mean(all_differences < row.low) <= 0.05
    assert np.mean(all_differences >= row.high) >= 0.01 and np.mean(all_differences > row.high) <= 0.05
    assert row.difference == row.rate_b - row.rate_a


def test_variant_without_units(spark):
    assert tuple(experiments.compare_conversion(spark.createDataFrame([], ACTIONS)).first()) == (0, 0, 0, 0, None, None, None, None, None)
    one = spark.createDataFrame([("x", "browse", dt.date(2023, 3, 1), 1), (None, "browse", dt.date(2023, 3, 1), 1)], ACTIONS)
    row = experiments.compare_conversion(one).first()
    assert sorted([row.browse_a, row.browse_b]) == [0, 1] and (row.difference, row.low, row.high) == (None, None, None)
