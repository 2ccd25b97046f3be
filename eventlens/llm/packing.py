"""Pack documents into token sequences of a fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.ranks import add_rank, bucket_count, hash_bucket
from eventlens.llm.word_tokens import shared_encoder, text_slices, tokenizer_file
from eventlens.session import cut_lineage, read_table


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Equal lengths are placed together: bins with the same room left form runs,
    and each step fills one run as best-fit would fill its bins one by one.
    Returns slots (length, first, pieces, sequence, offset): the pieces of a
    length from rank `first` on lie at `offset` in the sequences from
    `sequence` on, one piece in each.  The number of slots depends on the
    number of different lengths, not of documents.
    """
    rooms: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def leave(room: int, first: int, bins: int) -> None:
        if room and bins:
            if room not in runs:
                insort(rooms, room)
            runs[room].append((first, bins))

    slots, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, bins = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first, bins = capacity, opened, -(-left // (capacity // length))
                opened += bins
            copies = min(room // length, left)
            used = min(bins, left // copies)
            for copy in range(copies):
                slots.append((length, rank, used, first, capacity - room + copy * length))
                rank += used
            left -= used * copies
            leave(room - copies * length, first, used)
            leave(room, first + used, bins - used)
    return slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to a stored table of pieces (`doc_id`, `piece`, `length`, ...).

    The histogram of lengths (at most `capacity` rows) is planned where the
    job is started; each piece then takes the slot of its rank among the
    pieces of its length.  No rows give no rows.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(
        plan_slots(counts, capacity), "length long, first long, pieces long, sequence long, offset long"
    )
    slots = slots.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "sequence", "offset"))).alias("slots"))
    hashed = pieces.withColumn("_hash", F.xxhash64("doc_id", "piece"))
    hashed = hashed.withColumn("_bucket", hash_bucket(F.col("_hash"), bucket_count(sum(counts.values()))))
    ranked = add_rank(hashed, "_rank", "_bucket", [F.col(c) for c in ("_hash", "doc_id", "piece")], within=["length"])
    placed = ranked.join(F.broadcast(slots), "length")
    slot = F.element_at(F.filter("slots", lambda slot: slot["first"] <= F.col("_rank")), -1)
    placed = placed.withColumn("_slot", slot)
    return placed.select(
        *pieces.columns,
        (F.col("_slot.sequence") + F.col("_rank") - F.col("_slot.first")).alias("sequence_id"),
        F.col("_slot.offset").alias("offset"),
    )


def tokenized_pieces(
    docs: DataFrame, definition: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts, each with `end_id` at its end, and cut those longer than `capacity` into pieces.

    Returns `doc_id`, `piece` (from 0), `start` (ids of the document before
    the piece), `length` and `ids_crc32` (of the ids as little-endian 32-bit
    integers).  A NULL or empty text gives one piece that holds the end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                ends, ids = encoder.encode(texts)
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(len(ends))
                sizes = np.diff(ends)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[doc] - start)
                first = 4 * (ends[doc] + start)
                raw = memoryview(np.ascontiguousarray(ids, "<i4")).cast("B")
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(first.tolist(), (first + 4 * length).tolist())]
                columns = [
                    batch.column(0).take(pa.array(doc + row)),
                    pa.array(piece, pa.int32()),
                    *(pa.array(values, pa.int64()) for values in (start, length, sums)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize all documents and pack them into as few sequences of `capacity` tokens as best-fit needs.

    Returns the columns of `tokenized_pieces` with `sequence_id` and `offset`.
    """
    return pack(cut_lineage(tokenized_pieces(docs, definition, capacity, end_id, id_col, text_col), "pieces"), capacity)


def packed_sequences_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, each document ending with id 0."""
    definition = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return pack_documents(read_table(spark, data_dir, "documents"), definition)
