import pytest

from eventlens.plans import accounts, bundles, community, customers, funnel, listeners, trades, trips


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_event_filters_reach_the_scan(spark, sf001):
    plan = plan_of(customers.item_lines_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,erp_item_order_completed)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("tenant_id" not in line and "session_id" not in line and "scope" not in line for line in scan)


def test_extract_filters_reach_the_scan(spark, sf001):
    df = customers.extract_events(customers.read_events(spark, sf001))
    plan = plan_of(df)
    assert "In(event_name" in plan and "GreaterThanOrEqual(at" in plan


@pytest.mark.parametrize(
    "job",
    [
        funnel.daily_funnel_job,
        customers.customer_discounts_job,
        listeners.journey_links_job,
        listeners.category_mix_job,
        listeners.segment_box_stats_job,
        bundles.listener_baskets_job,
        community.top_domains_job,
        community.active_users_job,
        accounts.posts_with_owner_job,
        trades.decode_trades_job,
        trips.monthly_trip_load_job,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_partial_aggregation_before_customer_shuffle(spark, sf001):
    plan = plan_of(customers.customer_discounts_job(spark, sf001))
    assert "partial_sum" in plan
