"""Visits, retention and attribution against plain versions, on event rows made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from eventlens.plans import behaviour, trades
from eventlens.session import read_table
from tests.oracle import assert_same, rows_of

SCHEMA = (
    "id string, anonymous_id string, event_name string, at timestamp_ntz, str_properties_keys string, str_properties_vals string, "
    "num_properties_keys string, num_properties_vals string"
)
START = dt.datetime(2024, 1, 30, 22)


def event(i, who, name, minute, path=None, total=None):
    keys = ("['properties.path']", f"['{path}']") if path else ("[]", "[]")
    sums = ("['properties.total_value']", f"[{total}]") if total else ("[]", "[]")
    return (f"e{i:04}", who, name, START + dt.timedelta(minutes=minute), *keys, *sums)


@pytest.fixture(scope="module")
def made_up():
    chosen = random.Random(5)
    names = ["page_view", "page_view", "search", behaviour.ORDER_EVENT]
    rows = []
    for i in range(700):
        name = chosen.choice(names)
        who = "guest" if i % 3 else f"c{chosen.randrange(9)}"
        total = chosen.choice([None, 10.5, 20]) if name == behaviour.ORDER_EVENT else None
        rows.append(event(i, who, name, chosen.randrange(0, 9000, 10), chosen.choice([None, "/a", "/b"]), total))
    return rows + rows[:40]


def plain_visits(rows):
    visits = []
    by_customer = defaultdict(list)
    for row in set(rows):
        by_customer[row[1]].append(row)
    for who, events in by_customer.items():
        last = None
        for row in sorted(events, key=lambda row: row[3]):
            if last is None or row[3] - last >= dt.timedelta(minutes=30):
                visits.append([who, row[3], row[3], 0, 0, 0, 0.0])
            last, visit = row[3], visits[-1]
            visit[2] = last
            visit[3] += 1
            visit[4] += row[2] == "page_view"
            visit[5] += row[2] == behaviour.ORDER_EVENT
            visit[6] += float(row[7].strip("[]") or 0)
    return sorted(map(tuple, visits))


def test_visits_equal_plain_ones_in_batch_and_stream(spark, made_up, tmp_path):
    want = plain_visits(made_up)
    events = spark.createDataFrame(made_up, SCHEMA)
    assert sorted(rows_of(behaviour.customer_visits(events))[1]) == want
    for part in range(3):
        spark.createDataFrame(made_up[part::3], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/log")
    streamed = behaviour.run_visits(stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert sorted(rows_of(streamed)[1]) == want


def test_a_pause_of_the_whole_gap_starts_a_visit(spark):
    rows = [event(i, "a", "search", minute) for i, minute in enumerate((60, 89, 118, 148))]
    assert sorted(r.events for r in behaviour.customer_visits(spark.createDataFrame(rows, SCHEMA)).collect()) == [1, 3]


def test_orders_get_the_last_view_before_them(spark, made_up):
    got = {r.order_id: (r.view_id, r.path) for r in behaviour.order_attribution(spark.createDataFrame(made_up, SCHEMA)).collect()}
    rows = set(made_up)
    want = {}
    for order in (row for row in rows if row[2] == behaviour.ORDER_EVENT):
        views = [row for row in rows if row[1] == order[1] and row[2] == "page_view" and row[3] < order[3]]
        latest = max((row[3] for row in views), default=None)
        view = min((row for row in views if row[3] == latest), default=None)
        want[order[0]] = (view[0], view[5].strip("[']") or None) if view else (None, None)
    assert got == want


def test_retention(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_same(behaviour.customer_retention_job(spark, folder), folder, behaviour.CUSTOMER_RETENTION_SQL)


def test_months_without_anyone_have_rows(spark):
    rows = [event(0, "a", behaviour.ORDER_EVENT, 0), event(1, "b", behaviour.ORDER_EVENT, 0), event(2, "a", behaviour.ORDER_EVENT, 60 * 24 * 40)]
    got = behaviour.customer_retention(spark.createDataFrame(rows, SCHEMA)).orderBy("months_since").collect()
    assert [r.active for r in got] == [2, 0, 1]
    assert behaviour.customer_retention(spark.createDataFrame([], SCHEMA)).collect() == []


def test_streams_read_tables_of_one_file_and_of_many(spark, made_up, tmp_path):
    events = spark.createDataFrame(made_up, SCHEMA)
    want = sorted(rows_of(behaviour.customer_visits(events))[1])
    events.repartition(3).write.parquet(f"{tmp_path}/many/raw_events.parquet")
    events.coalesce(1).write.parquet(f"{tmp_path}/parts")
    (tmp_path / "one").mkdir()
    next((tmp_path / "parts").glob("*.parquet")).rename(tmp_path / "one" / "raw_events.parquet")
    for folder in ("one", "many"):
        assert sorted(rows_of(behaviour.streamed_visits_job(spark, f"{tmp_path}/{folder}"))[1]) == want


def test_trade_streams_read_a_folder_of_files(spark, odd, tmp_path):
    read_table(spark, odd, "trade_ticks").repartition(3).write.parquet(f"{tmp_path}/trade_ticks.parquet")
    want = sorted(rows_of(trades.trade_window_totals_job(spark, odd))[1])
    assert want and sorted(rows_of(trades.trade_window_totals_job(spark, str(tmp_path)))[1]) == want
