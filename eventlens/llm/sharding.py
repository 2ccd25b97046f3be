"""Split a corpus into shards that all have the mixture of the whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.ranks import add_rank, bucket_count, hash_bucket
from eventlens.session import read_table


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7
) -> DataFrame:
    """Deal all documents into `shards` shards by proportional stratified interleaving.

    The rows of each source are shuffled by a seeded hash and ranked; a row's
    fractional rank is its place in its source between 0 and 1.  In the order
    of fractional ranks every stretch holds the sources in proportion, so
    equal cuts of that order give shards of the same mixture whose row counts
    differ by one at most.

    Returns id, `size` (UTF-8 bytes plus 1), `text_crc32`, `shard` (from 0)
    and `slot` (gapless from 0 within the shard).  Rows without a source form
    a source of their own; equal rows are dealt like any others; no rows give
    no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("_hash"),
    )
    total = docs.count()
    buckets = bucket_count(total)
    order = [F.col("_hash"), F.col("_id"), F.col("text_crc32"), F.col("size")]
    rows = rows.withColumn("_bucket", hash_bucket(F.col("_hash"), buckets))
    rows = add_rank(rows, "_rank", "_bucket", order, within=["_source"]).drop("_bucket")

    sizes = rows.groupBy("_source").agg(F.count(F.lit(1)).alias("_rows"))
    placed = rows.join(sizes, "_source").withColumn("_place", (F.col("_rank") + 0.5) / F.col("_rows"))
    placed = placed.withColumn("_bucket", F.floor(F.col("_place") * buckets).cast("long"))
    placed = add_rank(placed, "_row", "_bucket", [F.col("_place"), *order])
    shard = F.expr(f"_row * {shards} div {max(total, 1)}")
    return placed.withColumn("shard", shard.cast("int")).select(
        F.col("_id").alias(id_col),
        "size",
        "text_crc32",
        "shard",
        F.expr(f"_row - (cast(shard AS long) * {total} + {shards - 1}) div {shards}").alias("slot"),
    )


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most.

    `law` names that promise; `grown_shard` stays NULL, since another number
    of shards deals the rows anew.
    """
    dealt = assign_shards(read_table(spark, data_dir, "documents"), shards=16)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
