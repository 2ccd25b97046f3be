"""Token counts by a byte-level BPE tokenizer compiled to a finite-state transducer."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.pretokens import split_words
from eventlens.llm.word_tokens import text_slices, tokenizer_file
from eventlens.session import read_table


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, with the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + i): byte for i, byte in enumerate(rest)}


class CountingTransducer:
    """Reads the bytes of a word and tells with each byte by how much the word's number of tokens changes.

    The encoding of every prefix ends with one certain token.  That token is
    the suffix which may follow the last token of what stands before it, where
    two tokens may follow each other if merging their joined bytes gives back
    just these two.  So what the future needs of a prefix is bounded: the
    longest suffix that could still grow into a token, and for each place in
    it the last token there and its distance in tokens.  Prefixes that agree
    in this share a state; states and transitions are compiled when a text
    first needs them, and `most_states` bounds their number.
    """

    def __init__(self, definition: str, most_states: int = 1_000_000):
        parsed = json.loads(definition)
        letters = byte_letters()
        vocabulary = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if set(token) <= letters.keys()}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in parsed["model"]["merges"]]
        ids = parsed["model"]["vocab"]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = [token["content"] for token in parsed["added_tokens"]]
        self.single = [vocabulary[bytes([byte])] for byte in range(256)]
        self.pieces = {i: piece for piece, i in vocabulary.items()}
        self.vocabulary = {piece: i for piece, i in vocabulary.items() if self._merge(piece) == [i]}
        self.growing = {piece[:size] for piece in self.vocabulary for size in range(1, len(piece))}
        self.follows: dict[tuple[int, int], bool] = {}
        self.most_states = most_states
        self._forget()

    def _forget(self) -> None:
        begin = (b"", (-1,), (0,))
        self.keys = [begin]
        self.states = {begin: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def _merge(self, piece: bytes) -> list[int]:
        ids = [self.single[byte] for byte in piece]
        while len(ids) > 1:
            rank, at = min((self.merges.get(pair, (len(self.merges), 0))[0], i) for i, pair in enumerate(zip(ids, ids[1:])))
            if rank == len(self.merges):
                break
            ids[at : at + 2] = [self.merges[ids[at], ids[at + 1]][1]]
        return ids

    def _may_follow(self, before: int, token: int) -> bool:
        if before < 0:
            return True
        pair = (before, token)
        if pair not in self.follows:
            self.follows[pair] = self._merge(self.pieces[before] + self.pieces[token]) == [before, token]
        return self.follows[pair]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        suffix, last, distance = self.keys[state]
        grown = suffix + bytes([byte])
        for at in range(len(grown)):
            token = self.vocabulary.get(grown[at:])
            if token is not None and self._may_follow(last[at], token):
                break
        count = distance[at] + 1
        keep = 0
        while keep < len(grown) and grown[keep:] not in self.growing:
            keep += 1
        key = (grown[keep:], (*last[keep:], token), tuple(d - count for d in (*distance[keep:], count)))
        if key not in self.states:
            self.states[key] = len(self.keys)
            self.keys.append(key)
        return self.states[key], count

    def count(self, words: Iterable[bytes]) -> list[int]:
        """The number of tokens of each word."""
        counts = []
        for word in words:
            if len(self.keys) > self.most_states:
                self._forget()
            steps, state, total = self.steps, 0, 0
            for byte in word:
                step = steps.get(state << 8 | byte)
                if step is None:
                    step = steps[state << 8 | byte] = self._compile(state, byte)
                state, emitted = step
                total += emitted
            counts.append(total)
        return counts


_COUNTERS: dict[int, CountingTransducer] = {}


def _shared_counter(definition: str) -> CountingTransducer:
    """The transducer of this Python worker, kept with its states from task to task."""
    key = hash(definition)
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = CountingTransducer(definition)
    return _COUNTERS[key]


def text_token_counts(texts: pa.Array, counter: CountingTransducer) -> np.ndarray:
    """Tokens of each text of a column without NULLs; a special token inside a text counts as one."""
    owner = np.arange(len(texts))
    totals = np.zeros(len(texts), np.int64)
    for token in counter.special:
        if pc.any(pc.match_substring(texts, token)).as_py():
            parts = pc.split_pattern(texts, token)
            sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
            totals += np.bincount(owner, sizes - 1, len(totals)).astype(np.int64)
            texts, owner = parts.flatten(), np.repeat(owner, sizes)
    first, words = split_words(texts)
    coded = words.dictionary_encode()
    counts = np.array(counter.count(coded.dictionary.cast(pa.large_binary()).to_pylist()), np.int64)
    before = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy(zero_copy_only=False)])])
    np.add.at(totals, owner, np.diff(before[first]))
    return totals


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024) -> DataFrame:
    """Count the tokens of whole texts as the tokenizer would encode them, without encoding them.

    Returns one row per input row: id, `n_bytes` (UTF-8), `n_tokens` (special
    tokens are recognised inside texts, none are added) and `over_limit`
    (more than `limit` tokens).  A NULL or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _shared_counter(shared.value)
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                sizes = pc.binary_length(texts).cast(pa.int64())
                totals = pa.array(text_token_counts(texts, counter), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), sizes, totals], ["doc_id", "n_bytes", "n_tokens"]
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return rows.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("doc_id", id_col)


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of all documents, and whether they exceed a context of 1,024."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
