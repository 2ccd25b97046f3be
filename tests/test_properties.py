import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens.operators.windows import pareto_cut, running_total
from eventlens.plans import funnel as fn
from eventlens.plans import listeners as ls

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
DAY0 = dt.date(2023, 3, 1)

actions = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["u1", "u2", "u3", "u4"])),
        st.sampled_from(["browse", "checkout", "purchase", "other"]),
        st.integers(0, 3),
    ),
    max_size=30,
)


@SLOW
@given(actions)
def test_funnel_counts_never_rise_and_days_add_up(spark, rows):
    df = spark.createDataFrame(
        [(u, a, DAY0 + dt.timedelta(days=d), 1) for u, a, d in rows],
        "user_id string, action string, action_date date, item_id int",
    )
    total = fn.funnel(df).first()
    assert total.browse >= total.checkout >= total.purchase
    daily = fn.funnel_by_period(df).collect()
    assert sum(r.browse for r in daily) == total.browse
    assert sum(r.checkout for r in daily) == total.checkout
    assert sum(r.purchase for r in daily) == total.purchase


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.sampled_from(["female", "male", "other", "no information", None, "x"]),
                          st.floats(1.5, 500, allow_nan=False)), min_size=1, max_size=25))
def test_shares_add_to_100(spark, rows):
    df = spark.createDataFrame(rows, "category string, gender string, actual_minutes double")
    sums = {}
    for r in ls.mix(df, ["category"]).collect():
        sums[r.gender_group] = sums.get(r.gender_group, 0.0) + r.share_pct
    assert all(abs(v - 100.0) < 1e-9 for v in sums.values())


@SLOW
@given(st.lists(st.floats(0.5, 100, allow_nan=False), min_size=1, max_size=12))
def test_pareto_is_a_prefix_and_extra_adds_at_most_one(spark, weights):
    df = spark.createDataFrame([(f"i{i:02d}", w) for i, w in enumerate(weights)], "item string, w double")
    with_extra = sorted(r["rank"] for r in pareto_cut(df, "item", "w", 0.8, 1).collect())
    without = sorted(r["rank"] for r in pareto_cut(df, "item", "w", 0.8, 0).collect())
    assert with_extra == list(range(1, len(with_extra) + 1))
    assert without == list(range(1, len(without) + 1))
    assert len(without) <= len(with_extra) <= len(without) + 1


@SLOW
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 4), st.integers(-5, 5)), min_size=1, max_size=40),
       st.integers(1, 7))
def test_running_total_matches_python_under_repartitioning(spark, rows, parts):
    data = [(i, o, DAY0 + dt.timedelta(days=d), s) for i, (o, d, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, owner bigint, day date, score int").repartition(parts)
    got = {r.id: r.total for r in running_total(df, "owner", ["day", "id"], "score", "total").collect()}
    acc, want = {}, {}
    for i, o, d, s in sorted(data, key=lambda r: (r[1], r[2], r[0])):
        acc[o] = acc.get(o, 0) + s
        want[i] = acc[o]
    assert got == want


def test_features_do_not_depend_on_partitioning(spark, sf001):
    from eventlens.plans.customers import read_events, rfmd_features

    events = read_events(spark, sf001)
    a = sorted(map(tuple, rfmd_features(events).collect()))
    b = sorted(map(tuple, rfmd_features(events.repartition(13)).collect()))
    assert a == b


@SLOW
@given(st.integers(0, 400), st.sampled_from([0.0, 0.1, 0.25, 0.4, 0.5, 1.0]), st.integers(0, 5), st.integers(1, 9))
def test_sampling_is_exact_and_partition_free(spark, n_keys, fraction, seed, parts):
    from eventlens.operators.sampling import pick_keys, sample_size

    df = spark.range(0, n_keys * 2).selectExpr(f"cast(id % {max(n_keys, 1)} as string) as k")
    a = sorted(r.k for r in pick_keys(df, "k", fraction, seed).collect())
    b = sorted(r.k for r in pick_keys(df.repartition(parts), "k", fraction, seed).collect())
    assert a == b
    assert len(a) == sample_size(fraction, len({r.k for r in df.collect()}))
