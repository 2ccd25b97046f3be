import datetime as dt

import pytest

from eventlens.plans import customers as cu
from eventlens.operators.sampling import pick_keys, sample_entities, sample_size
from tests.oracle import assert_same

CASES = [
    ("event_properties_long_job", "EVENT_PROPERTIES_LONG_SQL"),
    ("item_lines_job", "ITEM_LINES_SQL"),
    ("events_to_orders_job", "EVENTS_TO_ORDERS_SQL"),
    ("customer_discounts_job", "CUSTOMER_DISCOUNTS_SQL"),
    ("customer_rfmd_job", "CUSTOMER_RFMD_SQL"),
    ("flagged_customers_job", "FLAGGED_CUSTOMERS_SQL"),
    ("rfmd_without_flagged_job", "RFMD_WITHOUT_FLAGGED_SQL"),
    ("extract_order_events_job", "EXTRACT_ORDER_EVENTS_SQL"),
    ("qualified_customers_job", "QUALIFIED_CUSTOMERS_SQL"),
    ("property_coverage_job", "PROPERTY_COVERAGE_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(getattr(cu, job)(spark, sf001), sf001, getattr(cu, sql))


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(getattr(cu, job)(spark, odd), odd, getattr(cu, sql), allow_empty=True)


def _events(spark, rows):
    full = []
    for r in rows:
        rid, cust, name, at, sk, sv, nk, nv = r
        full.append((rid, "t", cust, None, name, at, "erp", sk, sv, nk, nv))
    return spark.createDataFrame(full, cu.RAW_EVENTS_SCHEMA)


def test_list_parsing_edge_cases(spark):
    from eventlens.functions.text import parse_list

    df = spark.createDataFrame(
        [("['a', \"b, c\", None]",), ("[1.5, nan, -2]",), ("[]",), ("[1, 2",), ("junk",), (None,), ("['x',]",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_list("t")).collect()]
    assert got == [["a", "b, c", None], ["1.5", None, "-2"], [], [], [], [], ["x"]]
    nums = [r[0] for r in df.select(parse_list("t", "double")).collect()]
    assert nums[1] == [1.5, None, -2.0]


def test_rfmd_worked_case(spark):
    t0 = dt.datetime(2022, 1, 10, 12, 0, 0)
    rows = [
        ("o1", "c", "erp_order_completed", t0, "['properties.order']", "['SO1']", "['properties.total_value']", "[100.0]"),
        ("o2", "c", "erp_order_completed", t0 - dt.timedelta(days=3), "['properties.order']", "[None]",
         "['properties.total_value']", "[50.0]"),
        ("o2", "c", "erp_order_completed", t0 - dt.timedelta(days=3), "['properties.order']", "[None]",
         "['properties.total_value']", "[50.0]"),  # repeated event
        ("i1", "c", "erp_item_order_completed", t0, "['properties.order', 'properties.nh_vt7']", "['SO1', 'NH1']",
         "['properties.gia_ban', 'properties.so_luong', 'properties.t_tien_sau_ck']", "[60.0, 2.0, 100.0]"),
        ("o3", "d", "erp_order_completed", t0, "[]", "[]", "[]", "[]"),  # no item event: not qualified
    ]
    out = cu.rfmd_features(_events(spark, rows), as_of=t0 + dt.timedelta(days=1, hours=23)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.frequency, float(r.monetary), float(r.item_discount), r.recency_days) == (2, 150.0, 20.0, 1)
    assert abs(r.discount_pct - 100 * 20 / 150) < 1e-9


def test_repeated_key_fails(spark):
    rows = [("o1", "c", "erp_order_completed", dt.datetime(2022, 1, 1), "['properties.order', 'properties.order']",
             "['a', 'b']", "[]", "[]")]
    with pytest.raises(Exception):
        cu.events_to_orders(_events(spark, rows)).collect()


def test_sample_is_exact_and_seeded(spark):
    df = spark.range(0, 1001).selectExpr("cast(id % 333 as string) as k", "id")
    assert sample_size(0.4, 333) == 133
    picked = pick_keys(df, "k", 0.4, seed=7)
    a = sorted(r.k for r in picked.collect())
    b = sorted(r.k for r in pick_keys(df.repartition(5), "k", 0.4, seed=7).collect())
    assert len(a) == 133 and a == b
    out = sample_entities(df, "k", 0.4, 7)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    full = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    assert set(counts) == set(a) and all(counts[k] == full[k] for k in counts)
    assert sample_size(0.5, 5) == 3
