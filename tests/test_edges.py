import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.functions.dates import parse_timestamp
from eventlens.functions.text import json_object, parse_list
from eventlens.operators.stats import quantiles_by
from eventlens.plans import accounts
from eventlens.plans.community import owner_id
from eventlens.sources.catalog import load_month, register_external_table
from eventlens.operators.mining import association_rules, frequent_itemsets
from eventlens.operators.stats import box_stats, exact_quantiles, quantiles_by
from eventlens.operators.windows import pareto_cut
from eventlens.plans import listeners as ls
from eventlens.session import shared_path
from eventlens.streaming import trades as trades_stream


def test_empty_baskets_and_rules(spark):
    empty = spark.createDataFrame([], "items array<bigint>")
    its = frequent_itemsets(empty)
    assert its.count() == 0 and association_rules(its).count() == 0


def test_empty_inputs_give_empty_outputs(spark):
    cohort = spark.createDataFrame([], "category string, gender string, actual_minutes double")
    assert ls.mix(cohort, ["category"]).count() == 0
    weights = spark.createDataFrame([], "item string, w double")
    assert pareto_cut(weights, "item", "w").count() == 0
    listens = spark.createDataFrame([], "user_id bigint, category string, datetime string, date string, time string")
    assert ls.journey_steps(listens).count() == 0
    values = spark.createDataFrame([], "g int, v double")
    assert box_stats(values, "v", ["g"]).count() == 0
    assert quantiles_by(values, "v", [0.5], ["g"]).count() == 0
    assert [r.value for r in exact_quantiles(values, "v", [0.5]).collect()] == [None]


def test_one_value_quantiles(spark):
    values = spark.createDataFrame([(1, 4.0), (1, 4.0)], "g int, v double")
    got = sorted((r.prob, r.value) for r in quantiles_by(values, "v", [0.0, 0.5, 1.0], ["g"]).collect())
    assert got == [(0.0, 4.0), (0.5, 4.0), (1.0, 4.0)]


def test_grouped_histogram_shares_edges(spark):
    from eventlens.operators.stats import histogram

    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("b", 5.0), ("b", 10.0)], "g string, x double")
    got = sorted((r.g, r.bin_x, r.rows) for r in histogram(df, ["x"], bins=2, by=["g"]).collect())
    assert got == [("a", 1, 1), ("a", 2, 1), ("b", 2, 2)]
    total = sorted((r.bin_x, r.rows) for r in histogram(df, ["x"], bins=2).collect())
    assert total == [(1, 1), (2, 3)]


def test_long_lists_parse(spark):
    items = ", ".join(f"'k{i}'" for i in range(10_000))
    df = spark.createDataFrame([(f"[{items}]",)], "t string")
    assert df.select(F.size(parse_list("t"))).first()[0] == 10_000


def test_times_keep_their_wall_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("2021-03-14 02:30:00",), ("2021-03-14 02:30",)], "t string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(parse_timestamp("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2021-03-14 02:30:00", None]


def test_json_objects_stand_alone(spark):
    texts = ['{"a": 1}', '{"a": 1} x', '{"a": 1}, {"a": 2}', '[{"a": 1}]', "null", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(json_object(F.col("t"), "struct<a: int>")["a"]).collect()]
    assert got == [1, None, None, None, None, None]


def test_all_digits_excludes_line_ends(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("NA",)], "t string")
    assert [r[0] for r in df.select(owner_id("t")).collect()] == [12, None, None]


def test_an_empty_month_replaces_the_old_one(spark, tmp_path):
    rows = spark.createDataFrame([(1, "2021-01")], "id int, month string")
    path = str(tmp_path / "months")
    load_month(rows, path, "2021-01")
    load_month(rows.withColumn("month", F.lit("2021-02")), path, "2021-02")
    load_month(rows.where("id > 1"), path, "2021-01")
    table = spark.read.schema("id int, month string").parquet(path)
    assert [tuple(r) for r in table.collect()] == [(1, "2021-02")]


def test_null_is_a_group_of_quantiles(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, v double")
    assert {tuple(r) for r in quantiles_by(df, "v", [0.5], ["g"]).collect()} == {(None, 0.5, 2.0), ("a", 0.5, 5.0)}


def test_a_registered_table_follows_its_folder(spark, tmp_path):
    for name, rows in (("old", 3), ("new", 7)):
        spark.range(rows).write.parquet(str(tmp_path / name))
        assert register_external_table(spark, "followed_folder", str(tmp_path / name)).count() == rows
    spark.sql("DROP TABLE followed_folder")


def test_only_whole_json_objects_count(spark):
    texts = ['{"a":1}', ' {"a":1}\n', "{'a':1}", '{"a":NaN}', '{"a":1} ]', '{"a":1}]', '{"a":1},{"a":2}', '{"a":1} x', '[{"a":1}]', '{"a":1', "", '{"a":1,"_end":3}']
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, t string")
    got = {r.i for r in rows.where(json_object(F.col("t"), "struct<a: int>").isNotNull()).select("i").collect()}
    assert got == {0, 1, 11}


def test_window_table_keeps_one_row_per_window(spark):
    path = shared_path(spark, "tests", "windows", unique=True)
    trades_stream.init_window_table(spark, path)
    write = trades_stream.window_table_writer(path)

    def batch(*rows):
        rows = [(dt.datetime(2024, 3, day, 10), dt.datetime(2024, 3, day, 10, 15), buy, 0) for day, buy in rows]
        return spark.createDataFrame(rows, trades_stream.TOTALS_SCHEMA)

    def table():
        return sorted((r.window_start.day, r.total_buy) for r in trades_stream.read_window_table(spark, path).collect())

    write(batch((1, 5), (2, 6)), 0)
    write(batch((2, 9), (3, 1)), 1)
    assert table() == [(1, 5), (2, 9), (3, 1)]
    write(batch((1, 70), (2, 70)), 0)
    write(batch((2, 70)), 1)
    assert table() == [(1, 5), (2, 9), (3, 1)]


def test_copies_and_shared_keys_of_sign_ups(spark):
    at = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [(1, "a@x.org", "p", at)] * 3 + [(1, "b@x.org", "p", at), (2, "A@x.org", "q", at), (None, "c@x.org", "p", at)]
    got = accounts.validate_users(spark.createDataFrame(rows, accounts.USERS_SCHEMA)).collect()
    assert sorted((r.id or 0, r.email, r.reason or "") for r in got) == [
        (0, "c@x.org", "missing"), (1, "a@x.org", "duplicate_email"), (1, "a@x.org", "duplicate_id"), (1, "a@x.org", "duplicate_id"),
        (1, "b@x.org", "duplicate_id"), (2, "A@x.org", ""),
    ]
