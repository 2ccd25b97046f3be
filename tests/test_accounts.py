import datetime as dt

import pytest

from eventlens.plans import accounts as ac
from tests.oracle import assert_same

CASES = [
    ("validated_user_append_job", "VALIDATED_USER_APPEND_SQL"),
    ("validated_post_append_job", "VALIDATED_POST_APPEND_SQL"),
    ("posts_with_owner_job", "POSTS_WITH_OWNER_SQL"),
    ("cascade_delete_users_job", "CASCADE_DELETE_USERS_SQL"),
    ("lookup_users_job", "LOOKUP_USERS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    d = request.getfixturevalue(which)
    assert_same(getattr(ac, job)(spark, d), d, getattr(ac, sql))


UTC = dt.timezone.utc


def test_user_rules_in_order(spark):
    t = dt.datetime(2022, 1, 1, tzinfo=UTC)
    # Made-up sign-ups covering each rule.
    rows = [
        (1, " a@x.org ", "h1", t),
        (1, "b@x.org", "h2", t + dt.timedelta(days=1)),  # same id, later: duplicate_id
        (2, "A@X.ORG", "h3", t + dt.timedelta(days=2)),  # same e-mail ignoring case: duplicate_email
        (3, "no-at.example", "h4", t),  # bad_email
        (4, "c@x.org", None, t),  # missing
        (5, "d e@x.org", "h5", None),  # white space inside: bad_email
        (6, "e@x.org", "h6", None),  # accepted, created_at from the load time
    ]
    df = spark.createDataFrame(rows, "id bigint, email string, password string, created_at timestamp")
    got = {(r.id, r.email): (r.accepted, r.reason) for r in ac.validate_users(df).collect()}
    assert got == {
        (1, "a@x.org"): (True, None),
        (1, "b@x.org"): (False, "duplicate_id"),
        (2, "A@X.ORG"): (False, "duplicate_email"),
        (3, "no-at.example"): (False, "bad_email"),
        (4, "c@x.org"): (False, "missing"),
        (5, "d e@x.org"): (False, "bad_email"),
        (6, "e@x.org"): (True, None),
    }
    existing = spark.createDataFrame([(6, "other@x.org", "h", t)], ac.USERS_SCHEMA)
    again = {r.id: r.reason for r in ac.validate_users(df, existing).where("id = 6").collect()}
    assert again == {6: "duplicate_id"}


def test_passwords_never_leave_reports(spark, sf001):
    for job in ("validated_user_append_job", "posts_with_owner_job", "lookup_users_job"):
        df = getattr(ac, job)(spark, sf001)
        assert not any("password" in f.lower() for f in df.schema.simpleString().split(","))


def test_cascade_keeps_other_posts(spark):
    t = dt.datetime(2022, 1, 1, tzinfo=UTC)
    users = spark.createDataFrame([(1, "a@x.org", "h", t), (2, "b@x.org", "h", t)], ac.USERS_SCHEMA)
    posts = spark.createDataFrame(
        [(10, "t", "c", True, t, 1), (11, "t", "c", True, t, 2)], ac.POSTS_SCHEMA
    )
    u, p = ac.cascade_delete(users, posts, [1, 99])
    assert [r.id for r in u.collect()] == [2] and [r.id for r in p.collect()] == [11]
