"""Token ids as Parquet list columns that allow selective reads."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.word_tokens import shared_encoder, text_slices, tokenizer_file
from eventlens.session import read_table, shared_path

#: Row groups of 32 MB hold enough ids for a dictionary to pay; pages of 64 KB let the page index skip most of a group.
LAYOUT = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
}


def write_token_files(
    docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write them to `path` in ascending id order.

    Columns: `doc_id`, `part` (ascending with the ids; the rows of a part are
    consecutive), `n_tokens` and `ids`, a list that ends with `end_id`.  Ids
    are dictionary-coded, lengths and document ids delta-coded where a
    dictionary doesn't pay; each file has column and offset indexes, so a
    reader of a few documents or of `n_tokens` alone skips the other pages.
    A NULL or empty text has only the end id.  No rows give an empty table.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in batches:
            for start, texts in text_slices(batch.column(2)):
                ends, ids = encoder.encode(texts)
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(len(ends))
                rows = batch.slice(start, len(texts))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                columns = [rows.column(0), rows.column(1), pa.array(np.diff(ends), pa.int64()), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "n_tokens", "ids"])

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.select("doc_id", F.spark_partition_id().alias("part"), "text")
    tokens = ordered.mapInArrow(encoded, "doc_id long, part int, n_tokens long, ids array<int>")
    tokens.write.options(**LAYOUT).parquet(path)


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Per document of a token table: `start` (ids of all documents before it), `n_tokens` and `ids_crc32`.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy()
            ids = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            columns = [batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "n_tokens", "ids_crc32"])

    rows = tokens.select("doc_id", "part", "ids").mapInArrow(
        summed, "doc_id long, part int, n_tokens long, ids_crc32 long"
    )
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    parts = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("start", within - F.col("n_tokens")).join(parts, "part")
    return placed.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents as token files, each ending with id 1, and read their checksums back."""
    path = shared_path(spark, "tokens", unique=True)
    definition = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    write_token_files(read_table(spark, data_dir, "documents"), path, definition, end_id=1)
    return token_checksums(spark.read.parquet(path))
