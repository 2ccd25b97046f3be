import pytest
from pyspark.sql import functions as F

from eventlens.operators.reshape import crosstab, pivot_properties, transpose_summary, union_by_name, union_distinct, zip_to_json
from eventlens.plans import community, customers, listeners
from tests.oracle import assert_same, rows_of

ADDED = [
    (customers, "order_properties_wide_job", "ORDER_PROPERTIES_WIDE_SQL"),
    (community, "active_answerer_ids_job", "ACTIVE_ANSWERER_IDS_SQL"),
    (listeners, "category_gender_share_job", "CATEGORY_GENDER_SHARE_SQL"),
]


@pytest.mark.parametrize("module,job,sql", ADDED)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_added_queries_match_sql(spark, request, module, job, sql, which):
    d = request.getfixturevalue(which)
    assert_same(getattr(module, job)(spark, d), d, getattr(module, sql), allow_empty=(which == "odd"))


def test_pivot_equals_key_lookup(spark, sf001):
    wide = customers.order_properties_wide_job(spark, sf001).select(
        "id", "anonymous_id", "at", "order_code", "total_value", "discount_value"
    )
    direct = customers.events_to_orders_job(spark, sf001)
    assert sorted(rows_of(wide)[1], key=repr) == sorted(rows_of(direct)[1], key=repr)


def test_union_form_equals_one_pass(spark, sf001):
    a = {r[0] for r in community.active_answerer_ids_job(spark, sf001).collect()}
    b = {r.owner_user_id for r in community.active_users_job(spark, sf001).collect()}
    assert a == b and a


def test_pivot_fails_on_repeated_key(spark):
    long = spark.createDataFrame([(1, "k", "a"), (1, "k", "b")], "id int, key string, value string")
    with pytest.raises(Exception):
        pivot_properties(long, ["id"], "key", "value", ["k"]).collect()


def test_crosstab_and_transpose(spark):
    df = spark.createDataFrame([("x", "f", 1.0), ("x", "m", 2.0), ("y", "f", 3.0)], "row string, col string, v double")
    wide = crosstab(df, "row", "col", ["f", "m"], F.sum("v"), fill=0.0)
    assert sorted(map(tuple, wide.collect())) == [("x", 1.0, 2.0), ("y", 3.0, 0.0)]
    flipped = transpose_summary(wide, "row", ["f", "m"], "col", ["x", "y"])
    assert sorted(map(tuple, flipped.collect())) == [("f", 1.0, 3.0), ("m", 2.0, 0.0)]


def test_unions(spark):
    a = spark.createDataFrame([(1, "a")], "id int, s string")
    b = spark.createDataFrame([(2,)], "id int")
    assert sorted(map(tuple, union_by_name([a, b]).collect()), key=repr) == [(1, "a"), (2, None)]
    assert sorted(r.id for r in union_distinct([b, b, b]).collect()) == [2]


def test_zip_to_json_pairs_up_to_shorter(spark):
    df = spark.createDataFrame([([" Ha Noi", " Hue", " Extra"], [1200, 5])], "n array<string>, c array<bigint>")
    assert df.select(zip_to_json(F.col("n"), F.col("c"))).first()[0] == '[{"city":"Ha Noi","cases":1200},{"city":"Hue","cases":5}]'
