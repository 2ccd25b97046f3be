"""Byte-level BPE with Spark's higher-order functions."""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.pretokens import split_words
from eventlens.llm.word_tokens import SLICE_BYTES, give_back_memory, text_slices, tokenizer_file
from eventlens.session import read_table

#: Bits of a token id; a state entry holds the rank of a pair, a place in the word and an id.
ID_BITS = 20
PLACE_BITS = 23
NO_RANK = (1 << ID_BITS) - 1
#: The fold takes time that grows with the square of a word's length, so longer words are merged with a heap.
LONGEST_FOLD = 256


def read_ranks(lines: str) -> dict[bytes, int]:
    """The ranks of a rank file: one base64 piece and its rank a line."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(str.split, lines.splitlines()) if piece}


def merge_table(ranks: Mapping[bytes, int], seed: int = 0) -> tuple[list[int], list[int]]:
    """The rank of every pair of pieces that merges, as a table in which each pair has its own slot.

    A pair (x, y) has its place at `offsets[x] + y`; the slot there holds x and
    the rank of the merged piece.  Pieces with many partners are placed first.
    """
    partners: dict[int, dict[int, int]] = {}
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            one, other = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if one is not None and other is not None:
                partners.setdefault(one, {})[other] = rank
    top = max(ranks.values(), default=0) + 1
    offsets, slots = np.zeros(top, np.int64), np.full(8 * sum(map(len, partners.values())) + 2 * top, -1, np.int64)
    drawn = np.random.default_rng(seed)
    for one, merged in sorted(partners.items(), key=lambda item: (-len(item[1]), item[0])):
        others = np.fromiter(merged, np.int64, len(merged))
        while (slots[others + (offset := int(drawn.integers(len(slots) - top)))] >= 0).any():
            pass
        offsets[one] = offset
        slots[others + offset] = one << ID_BITS | np.fromiter(merged.values(), np.int64, len(merged))
    return offsets.tolist(), slots.tolist()


def rank_table(ranks: Mapping[bytes, int]) -> Column:
    """`merge_table` as a literal."""
    offsets, slots = merge_table(ranks)
    return F.from_json(F.lit(json.dumps({"offsets": offsets, "slots": slots})), "offsets array<int>, slots array<long>")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, where the plan would repeat it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merge_ranked(word: Column, offsets: Column, slots: Column) -> Column:
    """The token ids of one word, given as the ids of its bytes.

    A fold merges the leftmost pair of the lowest rank until no pair has a
    rank.  Each entry of the state is one number: the rank of its piece and the
    next, its place, and its id.  The smallest entry is thus the next to merge,
    and its rank is the id of the merged piece.
    """

    def entry(one: Column, other: Column, place: Column) -> Column:
        slot = F.get(slots, F.get(offsets, one.cast("int")) + other.cast("int"))

        def packed(found: Column) -> Column:
            rank = F.when(F.shiftright(found, ID_BITS) == one, found.bitwiseAND(NO_RANK)).otherwise(F.lit(NO_RANK).cast("long"))
            return F.shiftleft(rank, ID_BITS + PLACE_BITS).bitwiseOR(place).bitwiseOR(one)

        return _let(slot, packed)

    def token(packed: Column) -> Column:
        return packed.bitwiseAND(NO_RANK)

    def place(packed: Column) -> Column:
        return packed.bitwiseAND(((1 << PLACE_BITS) - 1) << ID_BITS)

    def step(state: Column, _: Column) -> Column:
        def merge(best: Column) -> Column:
            merged = F.shiftright(best, ID_BITS + PLACE_BITS)

            def changed(packed: Column, at: Column) -> Column:
                return (
                    F.when(packed == best, entry(merged, token(F.get(state, at + 2)), place(best)))
                    .when(F.get(state, at + 1) == best, entry(token(packed), merged, place(packed)))
                    .when((at > 0) & (F.get(state, at - 1) == best), F.lit(None))
                    .otherwise(packed)
                )

            return F.when(merged == NO_RANK, state).otherwise(F.array_compact(F.transform(state, changed)))

        return _let(F.array_min(state), merge)

    start = F.transform(word, lambda one, at: entry(one.cast("long"), F.get(word, at + 1), F.shiftleft(at.cast("long"), ID_BITS)))

    def folded(state: Column) -> Column:
        done = F.shiftright(F.array_min(state), ID_BITS + PLACE_BITS) == NO_RANK
        steps = F.slice(word, 1, F.when(done, 0).otherwise(F.size(word) - 1))
        return F.transform(F.aggregate(steps, state, step), lambda packed: token(packed).cast("int"))

    return _let(start, folded)


def merge_long(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """The same merges for one very long word, with a heap of pairs."""
    after, before = list(range(1, len(word) + 2)), list(range(-1, len(word)))
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = after[start]
        if middle < 0 or middle >= len(word) or after[middle] != end:
            continue  # one of the two pieces has merged since
        after[start], after[middle] = end, -1
        if end < len(word):
            before[end] = start
        for one, other in ((before[start], end), (start, after[end] if end < len(word) else -1)):
            if one >= 0 and other > 0 and (rank := ranks.get(word[one:other])) is not None:
                heapq.heappush(pairs, (rank, one, other))
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks[word[at : after[at]]])
        at = after[at]
    return ids


#: Texts of one block share their distinct words; larger blocks repeat fewer words, smaller ones take less memory.
BLOCK_BYTES = 32 << 20
BLOCK = "doc_id array<long>, ends array<int>, places array<int>, words array<array<int>>"


def first_ids(words: pa.Array, ranks: Mapping[bytes, int], pieces: pa.Array) -> pa.Array:
    """The ids that merging starts with: those of a word's bytes, or a single one if the whole word is a piece.

    Very long words are given merged, as no pair of their tokens has a rank.
    """
    of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
    ids = pc.index_in(words, pieces)
    whole = pc.is_valid(ids).to_numpy(zero_copy_only=False)
    ranked = np.fromiter(ranks.values(), np.int32, len(ranks))
    sizes = np.where(whole, 1, pc.binary_length(words).to_numpy())
    long = {int(i): merge_long(words[int(i)].as_py(), ranks) for i in np.flatnonzero(sizes > LONGEST_FOLD)}
    # A whole word and a long one keep as many of their bytes as they have ids.
    for i, tokens in long.items():
        sizes[i] = len(tokens)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    raw = b"".join([word[:size] for word, size in zip(words.to_pylist(), sizes.tolist())])
    flat = of_byte[np.frombuffer(raw, np.uint8)]
    flat[ends[:-1][whole]] = ranked[ids.drop_null().to_numpy()]
    for i, tokens in long.items():
        flat[ends[i] : ends[i + 1]] = tokens
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))


def word_blocks(batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Turn ids and texts into one row per block: its distinct words as ids, and the words of each text by place."""
    pieces = pa.array(ranks, pa.large_binary())
    for batch in batches:
        for start, texts in text_slices(batch.column(1), BLOCK_BYTES):
            ends, words = [np.zeros(1, np.int64)], []
            for _, some in text_slices(texts, SLICE_BYTES):
                first, found = split_words(some)
                ends.append(first[1:] + ends[-1][-1])
                words.append(found)
            coded = pa.concat_arrays(words).dictionary_encode()
            del words, found, some
            distinct = first_ids(coded.dictionary.cast(pa.large_binary()), ranks, pieces)
            ids = batch.column(0).slice(start, len(texts))
            ends = pa.array(np.concatenate(ends[1:]), pa.int32())
            columns = [ids, ends, coded.indices, distinct]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column) for column in columns]
            yield pa.RecordBatch.from_arrays(lists, ["doc_id", "ends", "places", "words"])
            del coded, distinct, columns, lists
            give_back_memory()


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts by a rank file and decode them again.

    Blocks of texts list their distinct words; Spark folds the ranked merges
    over each of these once, and every text strings together the ids of its
    words.  Decoding joins the bytes of the pieces.  No data is shuffled.

    Returns one row per input row: id, `n_tokens`, `ids_sha256` (of the ids as
    little-endian 32-bit integers) and `decoded_sha256` (of the decoded
    bytes).  A NULL or empty text has no ids.  Words of more than 256 bytes
    are merged by the task that splits the text.
    """
    context = docs.sparkSession.sparkContext
    pieces, known_ranks = context.broadcast({rank: piece for piece, rank in ranks.items()}), context.broadcast(dict(ranks))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, ends, places, encoded = (column[row].values for column in batch.columns)
                flat = np.ascontiguousarray(encoded.flatten().to_numpy(zero_copy_only=False), "<i4")
                sizes = pc.list_value_length(encoded).to_numpy(zero_copy_only=False)
                cuts = [0, *np.cumsum(sizes).tolist()]
                raw, known = flat.tobytes(), [pieces.value[i] for i in flat.tolist()]
                ids = [raw[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]
                words = [b"".join(known[a:b]) for a, b in zip(cuts, cuts[1:])]
                start, counts, sums, texts = 0, [], [], []
                for end in ends.to_pylist():
                    at = places[start:end].to_numpy().tolist()
                    start, text_ids = end, b"".join([ids[i] for i in at])
                    counts.append(len(text_ids) // 4)
                    sums.append(hashlib.sha256(text_ids).hexdigest())
                    texts.append(hashlib.sha256(b"".join([words[i] for i in at])).hexdigest())
                columns = [doc_ids, pa.array(counts, pa.int64()), pa.array(sums, pa.string()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                del flat, known, ids, words, raw
                give_back_memory()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return word_blocks(batches, known_ranks.value)

    def merged(table: Column) -> Column:
        return F.transform("words", lambda word: merge_ranked(word, table["offsets"], table["slots"]))

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = texts.mapInArrow(split, BLOCK)
    blocks = blocks.select("doc_id", "ends", "places", _let(rank_table(ranks), merged).alias("ids"))
    rows = blocks.mapInArrow(joined, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return rows.withColumnRenamed("doc_id", id_col)


def encoded_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents by the multilingual byte-level ranks and decode them again."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return encode_and_decode(read_table(spark, data_dir, "documents"), ranks)
