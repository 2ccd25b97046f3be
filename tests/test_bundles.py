from itertools import combinations

import pytest

from eventlens.operators.mining import association_rules, frequent_itemsets, rule_item_pairs
from eventlens.plans import bundles as bu
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [("item_selection_job", "ITEM_SELECTION_SQL"), ("listener_baskets_job", "LISTENER_BASKETS_SQL")])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    d = request.getfixturevalue(which)
    assert_same(getattr(bu, job)(spark, d), d, getattr(bu, sql), allow_empty=(which == "odd"))


def brute_itemsets(baskets, min_support):
    """Exact support counts, level by level: a k-set is counted only if all its (k-1)-subsets are frequent."""
    n = len(baskets)
    sets = [frozenset(b) for b in baskets]
    need = min_support * n
    found = {}
    level = {frozenset([x]) for b in sets for x in b}
    while level:
        counts = {c: sum(1 for b in sets if c <= b) for c in level}
        frequent = {c: v for c, v in counts.items() if v >= need}
        found.update({tuple(sorted(c)): v for c, v in frequent.items()})
        keys = list(frequent)
        nxt = set()
        for i in range(len(keys)):
            for j in range(i + 1, len(keys)):
                u = keys[i] | keys[j]
                if len(u) == len(keys[i]) + 1 and all(u - {x} in frequent for x in u):
                    nxt.add(u)
        level = nxt
    return found, n


def test_itemsets_and_rules_match_brute_force(spark, sf001):
    listens = spark.read.parquet(f"{sf001}/listens.parquet")
    baskets_df = bu.listener_baskets(listens)
    baskets = [r.items for r in baskets_df.collect()]
    want, n = brute_itemsets(baskets, 0.01)
    its = frequent_itemsets(baskets_df)
    got = {tuple(r.items): r.freq for r in its.collect()}
    assert got == want and got
    rules = association_rules(its).collect()
    sup = {k: v / n for k, v in want.items()}
    expected = set()
    for items in want:
        if len(items) < 2:
            continue
        for r in range(1, len(items)):
            for ant in combinations(items, r):
                con = tuple(x for x in items if x not in ant)
                lift = (sup[items] / sup[ant]) / sup[con]
                if lift >= 0.5:
                    expected.add((ant, con))
    assert {(tuple(r.antecedent), tuple(r.consequent)) for r in rules} == expected
    for r in rules:
        items = tuple(sorted(r.antecedent + r.consequent))
        assert abs(r.support - sup[items]) < 1e-12
        assert abs(r.confidence - sup[items] / sup[tuple(r.antecedent)]) < 1e-9


def test_worked_rules(spark):
    baskets = spark.createDataFrame([([1, 2, 3],), ([4],)], "items array<bigint>")
    its = frequent_itemsets(baskets, min_support=0.01)
    assert its.count() == 8
    rules = association_rules(its).collect()
    assert len(rules) == 12
    for r in rules:
        assert (r.support, r.confidence, r.lift, r.conviction) == (0.5, 1.0, 2.0, None)
    pairs = rule_item_pairs(association_rules(its))
    assert pairs.count() == sum(len(r.antecedent) * len(r.consequent) for r in rules)
