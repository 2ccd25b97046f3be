"""Windowed buy and sell totals from a broker topic, with Structured Streaming.

Messages are decoded by the same function in batch and in streaming.  The
stateful aggregate is a 15-minute tumbling window on the message's own event
time; without a watermark every late message still counts (state is kept for
every window), with one the state of old windows is released and messages
older than the watermark are dropped (Spark judges a micro-batch's rows
against the watermark of the batch before it).

The sink is an update log: in update mode each micro-batch carries only the
windows that changed, and ``foreachBatch`` writes them under their batch id
with dynamic partition overwrite.  A replayed batch id rewrites its own
partition with the same rows, so replays are idempotent, and the current table
is the row from the highest batch id of each window (one partial aggregate).
A second sink keeps one row per window instead: it rewrites the days that a
micro-batch touches.  Offsets and state live in the checkpoint folder, so a restarted query resumes
where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.dates import parse_timestamp
from eventlens.functions.text import json_object

TICKS_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp_ntz, key string, value string"
TRADE_FIELDS = "CreatedTime string, Type string, Amount bigint, BrokerCode string"
TOTALS_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, total_buy bigint, total_sell bigint"
WINDOW_TABLE_SCHEMA = TOTALS_SCHEMA + ", batch_id bigint, day date"
ARCHIVE_SCHEMA = "offset bigint, created_time timestamp_ntz, type string, amount bigint, broker_code string, trade_date date"
QUARANTINE_SCHEMA = "offset bigint, value string"
TURNOVER_SCHEMA = "trade_date date, broker_code string, trades bigint, bought bigint, sold bigint"
LAST_SENT_SCHEMA = "message string, run bigint, sent timestamp_ntz"
WINDOW = "15 minutes"
RESEND_LIMIT = "10 minutes"
#: How far receive times may run backwards from one message to a later one.
DISORDER = "1 day"
#: Offsets that are compared in one task at most for one message that is sent over and over.
RUN_OFFSETS = 1_000_000


def read_topic_files(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Broker messages landed as Parquet files, read as a stream from the first file."""
    reader = spark.readStream.schema(TICKS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic from the earliest offset, with the value as text (needs the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
    )
    return raw.select(
        "topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def decode_trades(messages: DataFrame, *keep: str) -> DataFrame:
    """Typed trades with event time and separate buy and sell amounts, after the columns to ``keep`` (batch or stream)."""
    trades = messages.select("offset", *keep, json_object(F.col("value"), f"struct<{TRADE_FIELDS}>").alias("t"))
    amount = F.col("t.Amount")
    kind = F.col("t.Type")
    return trades.select(
        "offset",
        *keep,
        parse_timestamp(F.col("t.CreatedTime"), "yyyy-MM-dd HH:mm:ss").alias("created_time"),
        kind.alias("type"),
        amount.alias("amount"),
        F.col("t.BrokerCode").alias("broker_code"),
        F.when(kind == "BUY", amount).otherwise(F.lit(0)).cast("bigint").alias("buy"),
        F.when(kind == "SELL", amount).otherwise(F.lit(0)).cast("bigint").alias("sell"),
    )


def is_usable() -> Column:
    """Whether a decoded trade has a time, an amount and a known type."""
    usable = F.col("created_time").isNotNull() & F.col("amount").isNotNull() & F.col("type").isin("BUY", "SELL")
    return F.coalesce(usable, F.lit(False))


def tumbling_totals(trades: DataFrame, width: str = WINDOW, watermark: str | None = None) -> DataFrame:
    """Buy and sell totals per half-open event-time window aligned to the epoch."""
    rows = trades.where(F.col("created_time").isNotNull())
    time_col = "created_time"
    if watermark:
        rows = rows.withColumn("event_time", F.col("created_time").cast("timestamp")).withWatermark(
            "event_time", watermark
        )
        time_col = "event_time"
    totals = rows.groupBy(F.window(time_col, width).alias("w")).agg(
        F.coalesce(F.sum("buy"), F.lit(0)).cast("bigint").alias("total_buy"),
        F.coalesce(F.sum("sell"), F.lit(0)).cast("bigint").alias("total_sell"),
    )
    return totals.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "total_buy",
        "total_sell",
    )


def update_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch's changed rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def init_update_log(spark: SparkSession, path: str, schema: str = TOTALS_SCHEMA) -> None:
    """Create an empty log folder, so the table can be read before the first batch lands."""
    spark.createDataFrame([], schema + ", batch_id bigint").write.mode("append").partitionBy("batch_id").parquet(path)


def latest_rows(spark: SparkSession, path: str, key: str = "window_start", schema: str = TOTALS_SCHEMA) -> DataFrame:
    """The current table of an update log: each key's row from its highest batch id."""
    log = spark.read.schema(schema + ", batch_id bigint").parquet(path)
    columns = [f.strip().split(" ")[0] for f in schema.split(",")]
    others = [c for c in columns if c != key]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("r"))
    return latest.select(key, *[F.col(f"r.{c}").alias(c) for c in others])


def init_window_table(spark: SparkSession, path: str) -> None:
    """Create the folders of a window table and of its staged days where they are missing."""
    empty = spark.createDataFrame([], WINDOW_TABLE_SCHEMA)
    empty.write.mode("append").partitionBy("day").parquet(path)
    empty.write.mode("append").parquet(staged_days(path))


def staged_days(path: str) -> str:
    return path.rstrip("/") + "_staged"


def read_window_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WINDOW_TABLE_SCHEMA).parquet(path)


def window_table_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function keeping one row per window in a table partitioned by day.

    Only the days that a batch touches are rewritten, from a staged copy.  An
    older batch delivered again is ignored.  The latest one publishes its staged
    copy again, which completes a rewrite that was cut short and otherwise
    changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table, staged = read_window_table(spark, path), read_window_table(spark, staged_days(path))
        latest = table.agg(F.max("batch_id")).first()[0]
        if latest is not None and batch_id < latest:
            return
        if staged.where(F.col("batch_id") == batch_id).isEmpty():
            batch = batch.persist()
            try:
                new = batch.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "day": F.to_date("window_start")})
                kept = table.join(new.select("day").distinct(), "day", "left_semi")
                kept = kept.join(new.select("window_start"), "window_start", "left_anti")
                # The windows of the touched days are few; their one file appears whole or not at all.
                kept.unionByName(new).coalesce(1).write.mode("overwrite").parquet(staged_days(path))
            finally:
                batch.unpersist()
        days = read_window_table(spark, staged_days(path))
        days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)

    return write


def run_window_table(
    messages: DataFrame, path: str, checkpoint: str, width: str = WINDOW, watermark: str | None = None
) -> DataFrame:
    """Process every available message into a table with one row per window; returns that table."""
    spark = messages.sparkSession
    init_window_table(spark, path)
    totals = tumbling_totals(decode_trades(messages), width, watermark)
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer.foreachBatch(window_table_writer(path)).trigger(availableNow=True).start().awaitTermination()
    return read_window_table(spark, path).drop("batch_id", "day")


def start_window_totals(
    messages: DataFrame,
    sink_path: str,
    checkpoint: str,
    width: str = WINDOW,
    watermark: str | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start the windowed-totals query in update mode into an update log.

    ``trigger`` is a processing-time interval such as ``"1 minute"``; without
    one the query processes everything available and stops.
    """
    totals = tumbling_totals(decode_trades(messages), width, watermark)
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(update_log_writer(sink_path))
    )
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def run_window_totals(
    messages: DataFrame, sink_path: str, checkpoint: str, width: str = WINDOW, watermark: str | None = None
) -> DataFrame:
    """Process every available message, then return the current totals table."""
    spark = messages.sparkSession
    init_update_log(spark, sink_path)
    query = start_window_totals(messages, sink_path, checkpoint, width, watermark)
    query.awaitTermination()
    return latest_rows(spark, sink_path)


def archive_writer(archive: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function dealing messages to an archive of usable trades and a quarantine of all others.

    Both tables hold the rows of each batch in partitions of its own.  A batch
    delivered again, also after it was cut short between the two, writes those
    partitions anew and adds nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = decode_trades(batch, "value").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        usable = is_usable()
        trades = rows.where(usable).select("offset", "created_time", "type", "amount", "broker_code", "batch_id", F.to_date("created_time").alias("trade_date"))
        for part, path, keys in ((trades, archive, ["trade_date", "batch_id"]), (rows.where(~usable).select("offset", "value", "batch_id"), quarantine, ["batch_id"])):
            part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)

    return write


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA + ", batch_id bigint").parquet(path).drop("batch_id")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA + ", batch_id bigint").parquet(path).drop("batch_id")


def run_archive(messages: DataFrame, archive: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Land every available message in one of the two tables; returns the archive."""
    spark = messages.sparkSession
    spark.createDataFrame([], ARCHIVE_SCHEMA + ", batch_id bigint").write.mode("append").partitionBy("trade_date", "batch_id").parquet(archive)
    init_update_log(spark, quarantine, QUARANTINE_SCHEMA)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(archive_writer(archive, quarantine))
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_archive(spark, archive)


def last_sent(trades: DataFrame, earlier: DataFrame) -> DataFrame:
    """When each message was last sent in each run of offsets, after the state of ``earlier`` batches."""
    runs = trades.groupBy("message", "run").agg(F.max_by("timestamp", "offset").alias("sent"))
    return earlier.unionByName(runs)


def without_resends(trades: DataFrame, runs: DataFrame, limit: str = RESEND_LIMIT) -> DataFrame:
    """Trades less those whose message was sent before, not more than ``limit`` earlier.

    Messages are compared within runs of offsets; the first of each run is
    compared with the last of the run before it.
    """
    within = Window.partitionBy("message", "run").orderBy("offset")
    before = Window.partitionBy("message").orderBy("run")
    runs = runs.select("message", "run", F.lag("sent").over(before).alias("sent_before"))
    rows = trades.withColumn("previous", F.lag("timestamp").over(within)).join(runs, ["message", "run"])
    previous = F.coalesce("previous", "sent_before")
    return rows.where(previous.isNull() | (F.col("timestamp") > previous + F.expr(f"INTERVAL {limit}")))


def turnover_writer(path: str, state: str, limit: str = RESEND_LIMIT) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function adding up the trades of each batch by day and broker, re-sent ones left out.

    The time each message was last sent is kept in one of two folders in turn.
    A batch delivered again therefore meets the state it met before and writes
    the same rows.  Messages too old to matter leave the state.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = F.floor(F.col("offset") / RUN_OFFSETS)
        keyed = batch.withColumns({"message": F.md5(F.to_json(F.struct("key", "value"))), "run": run})
        trades = decode_trades(keyed, "timestamp", "message", "run").where(is_usable()).persist()
        try:
            earlier = spark.createDataFrame([], LAST_SENT_SCHEMA)
            if batch_id:
                earlier = spark.read.schema(LAST_SENT_SCHEMA).parquet(f"{state}/{(batch_id - 1) % 2}")
            runs = last_sent(trades, earlier)
            newest = F.lit(runs.agg(F.max("sent").cast("string")).first()[0]).cast("timestamp_ntz")
            latest = runs.groupBy("message").agg(F.max_by("sent", "run").alias("sent")).select("message", F.lit(-1).cast("bigint").alias("run"), "sent")
            recent = F.col("sent") >= newest - F.expr(f"INTERVAL {limit}") - F.expr(f"INTERVAL {DISORDER}")
            latest.where(recent).write.mode("overwrite").parquet(f"{state}/{batch_id % 2}")
            totals = without_resends(trades, runs, limit).groupBy(F.to_date("created_time").alias("trade_date"), "broker_code")
            totals = totals.agg(F.count("*").alias("trades"), F.sum("buy").alias("bought"), F.sum("sell").alias("sold"))
            update_log_writer(path)(totals, batch_id)
        finally:
            trades.unpersist()

    return write


def read_turnover(spark: SparkSession, path: str) -> DataFrame:
    """Trades and amounts of each day and broker, added up over all batches."""
    sums = [F.sum(name).alias(name) for name in ("trades", "bought", "sold")]
    totals = spark.read.schema(TURNOVER_SCHEMA + ", batch_id bigint").parquet(path).groupBy("trade_date", "broker_code").agg(*sums)
    return totals.withColumn("net", F.col("bought") - F.col("sold"))


def run_turnover(messages: DataFrame, path: str, checkpoint: str, limit: str = RESEND_LIMIT) -> DataFrame:
    """Process every available message; returns the trades and amounts of each day and broker so far."""
    spark = messages.sparkSession
    init_update_log(spark, path, TURNOVER_SCHEMA)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(turnover_writer(path, f"{checkpoint}/last_sent", limit))
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_turnover(spark, path)
