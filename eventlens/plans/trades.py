"""Trade jobs over the broker topic table: decoding and streamed window totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import read_table, shared_path, table_pattern
from eventlens.streaming.trades import decode_trades, read_topic_files, run_archive, run_turnover, run_window_table, run_window_totals


def decode_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_trades(read_table(spark, data_dir, "trade_ticks"))


def _stream_totals(spark: SparkSession, data_dir: str, name: str, run=run_window_totals) -> DataFrame:
    root = shared_path(spark, "streams", name, unique=True)
    messages = read_topic_files(spark, table_pattern(data_dir, "trade_ticks"))
    return run(messages, f"{root}/table", f"{root}/checkpoint")


def trade_window_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the topic from its first message into an update log; returns the final totals."""
    return _stream_totals(spark, data_dir, "trade_window_totals")


def trade_windows_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same stream, upserting each micro-batch's changed windows into a table keyed by window."""
    return _stream_totals(spark, data_dir, "trade_windows_upsert", run_window_table)


def archive_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the topic into an archive of usable trades by date, next to a quarantine of other messages; returns the archive."""
    root = shared_path(spark, "streams", "archive_trades", unique=True)
    messages = read_topic_files(spark, table_pattern(data_dir, "trade_ticks"))
    return run_archive(messages, f"{root}/archive", f"{root}/quarantine", f"{root}/checkpoint")


def broker_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the topic into daily amounts bought and sold by each broker, counting trades that were sent again once."""
    return _stream_totals(spark, data_dir, "broker_turnover", run_turnover)


_DECODED = """
j AS (SELECT "offset", CASE WHEN json_valid(value) THEN value END AS v0 FROM trade_ticks),
k AS (SELECT "offset", CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v FROM j),
decoded AS (
  SELECT "offset",
         try_strptime(json_extract_string(v, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S') AS created_time,
         json_extract_string(v, '$.Type') AS type,
         CASE WHEN json_type(v, '$.Amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.Amount') AS BIGINT) END AS amount,
         json_extract_string(v, '$.BrokerCode') AS broker_code
  FROM k),
trades AS (
  SELECT *, CASE WHEN type = 'BUY' THEN amount ELSE 0 END AS buy, CASE WHEN type = 'SELL' THEN amount ELSE 0 END AS sell
  FROM decoded)"""

DECODE_TRADES_SQL = f"""
WITH {_DECODED}
SELECT "offset", created_time, type, amount, broker_code, CAST(buy AS BIGINT) AS buy, CAST(sell AS BIGINT) AS sell FROM trades
"""

TRADE_WINDOW_TOTALS_SQL = f"""
WITH {_DECODED}
SELECT time_bucket(INTERVAL 15 MINUTE, created_time) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, created_time) + INTERVAL 15 MINUTE AS window_end,
       CAST(coalesce(sum(buy), 0) AS BIGINT) AS total_buy, CAST(coalesce(sum(sell), 0) AS BIGINT) AS total_sell
FROM trades WHERE created_time IS NOT NULL GROUP BY 1, 2
"""

ARCHIVE_TRADES_SQL = f"""
WITH {_DECODED}
SELECT "offset", created_time, type, amount, broker_code, CAST(created_time AS DATE) AS trade_date
FROM trades WHERE created_time IS NOT NULL AND amount IS NOT NULL AND type IN ('BUY', 'SELL')
"""

BROKER_TURNOVER_SQL = f"""
WITH {_DECODED},
sent AS (
  SELECT t.*, m."timestamp" AS sent, lag(m."timestamp") OVER (PARTITION BY m.key, m.value ORDER BY m."offset") AS before
  FROM trades t JOIN trade_ticks m USING ("offset")
  WHERE created_time IS NOT NULL AND amount IS NOT NULL AND type IN ('BUY', 'SELL'))
SELECT CAST(created_time AS DATE) AS trade_date, broker_code, count(*) AS trades, CAST(sum(buy) AS BIGINT) AS bought,
       CAST(sum(sell) AS BIGINT) AS sold, CAST(sum(buy) - sum(sell) AS BIGINT) AS net
FROM sent WHERE before IS NULL OR sent > before + INTERVAL 10 MINUTE GROUP BY 1, 2
"""
