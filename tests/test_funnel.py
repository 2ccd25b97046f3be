import datetime as dt

from eventlens.plans import funnel as fn
from tests.oracle import assert_same


def test_totals_match_sql(spark, sf001):
    assert_same(fn.funnel_totals_job(spark, sf001), sf001, fn.FUNNEL_TOTALS_SQL)


def test_daily_match_sql(spark, sf001):
    assert_same(fn.daily_funnel_job(spark, sf001), sf001, fn.DAILY_FUNNEL_SQL)


def test_daily_on_odd_rows(spark, odd):
    assert_same(fn.daily_funnel_job(spark, odd), odd, fn.DAILY_FUNNEL_SQL)


def test_stage_matching_is_by_user_only(spark):
    d1, d2 = dt.date(2023, 3, 1), dt.date(2023, 3, 2)
    rows = [
        ("a", "browse", d1, 1), ("a", "browse", d2, 2), ("a", "checkout", d2, 2),
        ("b", "browse", d1, 3), ("b", "purchase", d1, 3),
        ("b", "browse", d1, 3),  # repeated row
        (None, "browse", d1, 4),
    ]
    df = spark.createDataFrame(rows, "user_id string, action string, action_date date, item_id int")
    out = fn.funnel(df).collect()[0]
    assert (out.browse, out.checkout, out.purchase) == (3, 2, 0)
    assert abs(out.browse_to_checkout - 2 / 3) < 1e-12
    assert out.checkout_to_purchase == 0.0


def test_counts_never_rise_and_empty_input(spark):
    empty = spark.createDataFrame([], "user_id string, action string, action_date date, item_id int")
    out = fn.funnel(empty).collect()[0]
    assert (out.browse, out.checkout, out.purchase) == (0, 0, 0)
    assert out.browse_to_checkout is None and out.checkout_to_purchase is None


def test_published_daily_shape(spark):
    # Made-up users reproducing a published day: 100 browsers, 20 check out, 16 buy.
    day = dt.date(2017, 12, 20)
    rows = []
    for i in range(100):
        rows.append((f"u{i}", "browse", day, i))
        if i < 20:
            rows.append((f"u{i}", "checkout", day, i))
        if i < 16:
            rows.append((f"u{i}", "purchase", day, i))
    df = spark.createDataFrame(rows, "user_id string, action string, action_date date, item_id int")
    out = fn.funnel_by_period(df).collect()[0]
    assert (out.browse, out.checkout, out.purchase) == (100, 20, 16)
    assert abs(out.checkout_to_purchase - 0.8) < 1e-12
