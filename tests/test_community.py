import datetime as dt

import pytest

from eventlens.plans import community as qa
from tests.oracle import assert_same

CASES = [
    ("normalized_questions_job", "NORMALIZED_QUESTIONS_SQL"),
    ("keyword_mentions_job", "KEYWORD_MENTIONS_SQL"),
    ("top_domains_job", "TOP_DOMAINS_SQL"),
    ("running_score_job", "RUNNING_SCORE_SQL"),
    ("score_in_period_job", "SCORE_IN_PERIOD_SQL"),
    ("busy_threads_job", "BUSY_THREADS_SQL"),
    ("active_users_job", "ACTIVE_USERS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(getattr(qa, job)(spark, sf001), sf001, getattr(qa, sql))


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(getattr(qa, job)(spark, odd), odd, getattr(qa, sql), allow_empty=True)


def test_keyword_tokens_are_exact(spark):
    df = spark.createDataFrame([("Java java Java, C++ Java",), (None,)], "body string")
    got = {r.language: r.mentions for r in qa.keyword_mentions(df).collect()}
    assert got == {"Java": 2, "C++": 1}


def test_same_day_answers(spark):
    q = spark.createDataFrame([(1, 7, dt.date(2010, 1, 1))], "id bigint, owner_user_id bigint, creation_date date")
    rows = [(i, 1, 100, dt.date(2010, 1, 1), 0) for i in range(6)] + [
        (10 + i, 1, 200, dt.date(2010, 1, 2), 0) for i in range(6)
    ]
    a = spark.createDataFrame(rows, "id bigint, parent_id bigint, owner_user_id bigint, creation_date date, score int")
    got = [r.owner_user_id for r in qa.active_users(q, a).collect()]
    assert got == [100]


def test_running_total_ties_and_hot_owner(spark):
    rows = [(i, 1, dt.date(2010, 1, 1 + i % 3), i % 5) for i in range(30)] + [(100, 2, dt.date(2010, 1, 1), 4)]
    df = spark.createDataFrame(rows, "id bigint, owner_user_id bigint, creation_date date, score int")
    got = {r.id: r.running_score for r in qa.running_score(df).collect()}
    acc, want = {}, {}
    for i, o, d, s in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        acc[o] = acc.get(o, 0) + s
        want[i] = acc[o]
    assert got == want
