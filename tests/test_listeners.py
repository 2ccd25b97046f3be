import datetime as dt

import pytest

from eventlens.operators.stats import approx_quantiles, exact_quantiles, quantiles_by
from eventlens.operators.windows import pareto_cut
from eventlens.plans import listeners as ls
from tests.oracle import assert_same

CASES = [
    ("cohort_activity_job", "COHORT_ACTIVITY_SQL"),
    ("category_mix_job", "CATEGORY_MIX_SQL"),
    ("subcategory_mix_job", "SUBCATEGORY_MIX_SQL"),
    ("pareto_subcategories_job", "PARETO_SUBCATEGORIES_SQL"),
    ("top_category_mix_job", "TOP_CATEGORY_MIX_SQL"),
    ("journey_steps_job", "JOURNEY_STEPS_SQL"),
    ("journey_nodes_job", "JOURNEY_NODES_SQL"),
    ("journey_links_job", "JOURNEY_LINKS_SQL"),
    ("listen_quantiles_job", "LISTEN_QUANTILES_SQL"),
    ("segment_box_stats_job", "SEGMENT_BOX_STATS_SQL"),
    ("friends_by_age_job", "FRIENDS_BY_AGE_SQL"),
    ("respondents_by_country_job", "RESPONDENTS_BY_COUNTRY_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(getattr(ls, job)(spark, sf001), sf001, getattr(ls, sql), rel=1e-9)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(getattr(ls, job)(spark, odd), odd, getattr(ls, sql), allow_empty=True, rel=1e-9)


def test_pareto_examples(spark):
    def kept(weights, extra):
        df = spark.createDataFrame([(chr(97 + i), float(w)) for i, w in enumerate(weights)], "item string, w double")
        return sorted(r.item for r in pareto_cut(df, "item", "w", 0.8, extra).collect())

    assert kept([50, 25, 15, 6, 4], 1) == ["a", "b", "c", "d"]
    assert kept([50, 25, 15, 6, 4], 0) == ["a", "b", "c"]
    assert kept([50, 30, 10, 6, 4], 1) == ["a", "b", "c"]
    assert kept([50, 30, 10, 6, 4], 0) == ["a", "b"]


def test_other_gender_group(spark):
    rows = [("x", "other", 10.0), ("y", "no information", 30.0)]
    df = spark.createDataFrame(rows, "category string, gender string, actual_minutes double")
    got = {r.category: r.share_pct for r in ls.mix(df, ["category"]).collect()}
    assert got == {"x": 25.0, "y": 75.0}


def test_journey_example(spark):
    t0 = dt.datetime(2021, 9, 1, 10, 0, 0)
    rows = [(1, "C", t0), (1, "A", t0 + dt.timedelta(seconds=10)), (1, "C", t0 + dt.timedelta(seconds=20)),
            (1, "B", t0 + dt.timedelta(seconds=40))]
    df = spark.createDataFrame(
        [(u, c, t.strftime("%Y-%m-%d %H:%M:%S"), None, None) for u, c, t in rows],
        "user_id bigint, category string, datetime string, date string, time string",
    )
    got = [(r.step, r.category, r.next_category, r.gap_seconds) for r in ls.journey_steps(df).orderBy("step").collect()]
    assert got == [(1, "C", "A", 10), (2, "A", "B", 30)]


def test_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "v double")
    got = {r.prob: r.value for r in exact_quantiles(df, "v", [0.25, 0.99]).collect()}
    assert abs(got[0.25] - 1.75) < 1e-12 and abs(got[0.99] - 9.82) < 1e-12
    empty = spark.createDataFrame([], "v double")
    assert [r.value for r in exact_quantiles(empty, "v", [0.5]).collect()] == [None]


def test_approx_quantile_rank_error(spark, sf001):
    listens = spark.read.parquet(f"{sf001}/listens.parquet")
    values = sorted(r[0] for r in listens.where("actual_minutes is not null").select("actual_minutes").collect())
    n = len(values)
    out = sorted((r.prob, r.value) for r in approx_quantiles(listens, "actual_minutes", ls.QUANTILE_PROBS).collect())
    prev = None
    for p, v in out:
        ranks = [i for i, x in enumerate(values) if x == v]
        assert ranks, "value is not an input value"
        target = p * (n - 1)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n
        assert prev is None or v >= prev
        prev = v


def test_quantiles_match_interpolated_values(spark):
    values = [float(v % 7) for v in range(50)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.prob: r.value for r in quantiles_by(df, "v", [0.0, 0.25, 0.99, 1.0]).collect()}
    ordered = sorted(values)
    for prob, value in got.items():
        low = int(prob * 49)
        high = min(low + 1, 49)
        assert abs(value - (ordered[low] + (prob * 49 - low) * (ordered[high] - ordered[low]))) < 1e-9
