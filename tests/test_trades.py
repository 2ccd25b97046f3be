import datetime as dt

import pytest

from eventlens.plans import trades as tr
from eventlens.session import shared_path
from eventlens.streaming.trades import (
    decode_trades,
    init_update_log,
    latest_rows,
    run_window_totals,
    tumbling_totals,
    update_log_writer,
)
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [("decode_trades_job", "DECODE_TRADES_SQL"),
                                     ("trade_window_totals_job", "TRADE_WINDOW_TOTALS_SQL"),
                                     ("trade_windows_upsert_job", "TRADE_WINDOW_TOTALS_SQL")])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    d = request.getfixturevalue(which)
    assert_same(getattr(tr, job)(spark, d), d, getattr(tr, sql))


def _msgs(spark, rows):
    return spark.createDataFrame(
        [("trades", 0, i, dt.datetime(2024, 3, 4), "K", v) for i, v in enumerate(rows)],
        "topic string, partition int, offset bigint, timestamp timestamp_ntz, key string, value string",
    )


def trade(t, kind, amount):
    return f'{{"CreatedTime": "2024-03-04 {t}:00", "Type": "{kind}", "Amount": {amount}, "BrokerCode": "X"}}'


def test_window_example(spark):
    msgs = _msgs(spark, [trade("10:05", "BUY", 500), trade("10:12", "BUY", 300), trade("10:20", "BUY", 800),
                         trade("10:40", "BUY", 900), trade("10:25", "SELL", 400), trade("10:48", "SELL", 600),
                         '{"CreatedTime": "2024-03-04 10:15:00", "Type": "buy", "Amount": 7}',  # unknown case
                         '{"CreatedTime": "2024-03-04 10:30:00", "Type": "BUY", "Amo'])  # truncated
    got = sorted((r.window_start.strftime("%H:%M"), r.total_buy, r.total_sell)
                 for r in tumbling_totals(decode_trades(msgs)).collect())
    assert got == [("10:00", 800, 0), ("10:15", 800, 400), ("10:30", 900, 0), ("10:45", 0, 600)]


def test_stream_equals_batch_and_replay_is_idempotent(spark, tmp_path):
    msgs = _msgs(spark, [trade("10:05", "BUY", 500), trade("11:12", "SELL", 300)])
    src = str(tmp_path / "src")
    msgs.write.parquet(src)
    root = shared_path(spark, "tests", "stream", unique=True)
    stream = spark.readStream.schema(msgs.schema).parquet(src)
    out = run_window_totals(stream, f"{root}/table", f"{root}/ck")
    batch = tumbling_totals(decode_trades(msgs))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))
    # Deliver batch 0 again with the same rows: the table does not change.
    before = sorted(map(tuple, latest_rows(spark, f"{root}/table").collect()))
    update_log_writer(f"{root}/table")(batch, 0)
    assert sorted(map(tuple, latest_rows(spark, f"{root}/table").collect())) == before


def test_late_message_revises_window_after_restart(spark, tmp_path):
    src = str(tmp_path / "src")
    root = shared_path(spark, "tests", "restart", unique=True)
    init_update_log(spark, f"{root}/table")
    first = _msgs(spark, [trade("10:05", "BUY", 500), trade("19:05", "BUY", 1)])
    first.write.mode("append").parquet(src)
    schema = first.schema
    run_window_totals(spark.readStream.schema(schema).parquet(src), f"{root}/table", f"{root}/ck")
    # Nine hours late, arriving after the restart.
    late = _msgs(spark, [trade("10:10", "BUY", 200)]).selectExpr("topic", "partition", "offset + 10 AS offset",
                                                                  "timestamp", "key", "value")
    late.write.mode("append").parquet(src)
    out = run_window_totals(spark.readStream.schema(schema).parquet(src), f"{root}/table", f"{root}/ck")
    got = {r.window_start.strftime("%H:%M"): r.total_buy for r in out.collect()}
    assert got == {"10:00": 700, "19:00": 1}


def test_watermark_drops_only_too_late_messages(spark, tmp_path):
    from eventlens.streaming.trades import start_window_totals

    src = str(tmp_path / "src")
    root = shared_path(spark, "tests", "watermark", unique=True)
    init_update_log(spark, f"{root}/table")
    schema = None
    # One file per micro-batch.  Late rows are judged against the watermark
    # of the batch before, so the late message comes in the third file.
    for i, rows in enumerate([[trade("12:00", "BUY", 1)], [trade("12:05", "BUY", 2)],
                              [trade("10:05", "BUY", 7), trade("11:30", "BUY", 5)]]):
        df = _msgs(spark, rows).selectExpr("topic", "partition", f"offset + {10 * i} AS offset", "timestamp", "key", "value")
        df.coalesce(1).write.mode("append").parquet(src)
        schema = df.schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
    start_window_totals(stream, f"{root}/table", f"{root}/ck", watermark="1 hour").awaitTermination()
    got = {r.window_start.strftime("%H:%M"): r.total_buy for r in latest_rows(spark, f"{root}/table").collect()}
    assert got == {"12:00": 3, "11:30": 5}
