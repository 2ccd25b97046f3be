"""Recommendations, archived trades, response times, daily cases and taxi zones."""

import datetime as dt
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from eventlens.plans import community, recommendations, trades, trips
from eventlens.plans.trips import TRIPS_SCHEMA
from eventlens.streaming.trades import TICKS_SCHEMA, archive_writer, read_archive, read_quarantine, run_archive
from tests.oracle import assert_same


def test_recommendations(spark, odd, sf001, monkeypatch):
    assert_same(recommendations.playlist_recommendations_job(spark, sf001), sf001, recommendations.PLAYLIST_RECOMMENDATIONS_SQL)
    monkeypatch.setattr(recommendations, "BLOCK", 3)
    assert_same(recommendations.playlist_recommendations_job(spark, odd), odd, recommendations.PLAYLIST_RECOMMENDATIONS_SQL)


@pytest.mark.parametrize(("heard", "similar", "step"), [(40, 10**6, 10**6), (10**6, 50, 7), (100, 300, 200)])
def test_recommendations_by_blocks(spark, monkeypatch, heard, similar, step):
    # Made-up listeners, few of whom share a playlist, so that many candidates have no score.
    chosen = random.Random(1)
    rows = [(user, 10 * (user % 6) + chosen.randrange(14)) for user in range(60) for _ in range(5)] + [(None, 3), (None, 4)]
    for name, value in (("HEARD_ROWS", heard), ("SIMILAR_ROWS", similar), ("STEP", step)):
        monkeypatch.setattr(recommendations, name, value)
    got = recommendations.playlist_recommendations(spark.createDataFrame(rows, "user_id long, playlist_id long"), k=3)
    con = duckdb.connect()
    con.execute("CREATE TABLE listens (user_id BIGINT, playlist_id BIGINT)")
    con.executemany("INSERT INTO listens VALUES (?, ?)", rows)
    want = con.sql(recommendations.PLAYLIST_RECOMMENDATIONS_SQL.replace("rank <= 10", "rank <= 3")).fetchall()
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_response_times(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_same(community.question_response_job(spark, folder), folder, community.QUESTION_RESPONSE_SQL)


def test_zone_revenue(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_same(trips.zone_revenue_job(spark, folder), folder, trips.ZONE_REVENUE_SQL)


def test_zone_peaks_equal_a_plain_count(spark, odd):
    got = {(r.month, r.pu_location_id): (r.pickups, r.peak, r.peak_at) for r in trips.zone_peak_trips_job(spark, odd).collect()}
    zones = defaultdict(list)
    for row in trips.with_parsed_times(trips.read_trips(spark, odd)).collect():
        start, end = row.tpep_pickup_datetime, row.tpep_dropoff_datetime
        if start and end and end > start:
            zones[row.pu_location_id].append((start, end))
    want = {}
    for zone, taken in zones.items():
        pickups = Counter(start.strftime("%Y-%m") for start, _ in taken)
        for start, _ in taken:
            month, load = start.strftime("%Y-%m"), sum(a <= start < b for a, b in taken)
            _, peak, at = want.get((month, zone), (0, 0, dt.datetime.max))
            if (load, at) > (peak, start):
                peak, at = load, start
            want[month, zone] = (pickups[month], peak, at)
    assert got == want


def test_a_trip_that_ends_at_a_pickup_is_no_longer_under_way(spark):
    times = [("10:00", "10:20"), ("10:10", "10:30"), ("10:20", "10:40")]
    rows = [{"pu_location_id": 4, "tpep_pickup_datetime": f"2021-02-03 {a}:00", "tpep_dropoff_datetime": f"2021-02-03 {b}:00"} for a, b in times]
    row = trips.zone_peak_trips(spark.createDataFrame(rows, TRIPS_SCHEMA)).first()
    assert (row.pickups, row.peak, row.peak_at) == (3, 2, dt.datetime(2021, 2, 3, 10, 10))


def test_archive(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_same(trades.archive_trades_job(spark, folder), folder, trades.ARCHIVE_TRADES_SQL)


def test_archive_survives_restarts_and_repeated_batches(spark, tmp_path):
    good = '{"CreatedTime": "2024-03-04 10:00:00", "Type": "%s", "Amount": 5, "BrokerCode": null}'
    values = [good % "BUY", good % "SELL", good % "buy", "{", good % "BUY", good % "BUY" + "]"]
    rows = [("t", 0, i, dt.datetime(2024, 3, 4), "k", value) for i, value in enumerate(values)]
    archive, quarantine, log = (f"{tmp_path}/{name}" for name in ("archive", "quarantine", "log"))
    for some in (rows[:3], rows[3:]):
        spark.createDataFrame(some, TICKS_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        run_archive(spark.readStream.schema(TICKS_SCHEMA).parquet(log), archive, quarantine, f"{tmp_path}/checkpoint")
    archive_writer(archive, quarantine)(spark.createDataFrame(rows[3:], TICKS_SCHEMA), 1)
    assert sorted(r.offset for r in read_archive(spark, archive).collect()) == [0, 1, 4]
    assert sorted(tuple(r) for r in read_quarantine(spark, quarantine).collect()) == [(2, values[2]), (3, "{"), (5, values[5])]
