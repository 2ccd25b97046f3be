"""Document fingerprints from content-defined chunks."""

from __future__ import annotations

import base64
import hashlib
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.llm.word_tokens import give_back_memory

#: Chunk sizes in bytes.  Cuts are rarer before the usual size than after it, which keeps sizes close to it.
SMALLEST, USUAL, LARGEST = 16, 48, 128
RARE, OFTEN = 0x3F0000, 0x0F0000
ENTRY = np.dtype([("digest", "<u4"), ("size", "u1")])


@cache
def _gear() -> np.ndarray:
    """A fixed random number for each byte."""
    return np.array([int.from_bytes(hashlib.blake2b(bytes([b]), digest_size=4).digest()) for b in range(256)], np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a text end.

    A rolling gear hash over the last 16 bytes decides, so a cut depends only
    on the text just before it and an insertion moves no later chunk's bounds
    relative to its text.
    """
    rolled = _gear()[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8):
        rolled[shift:] = rolled[shift:] + (rolled[:-shift] << np.uint32(shift))
    found = np.flatnonzero((rolled & OFTEN) == 0)
    rare = ((rolled[found] & RARE) == 0).tolist()
    ends, start = [], 0
    for end, is_rare in zip((found + 1).tolist(), rare):
        while end - start > LARGEST:
            start += LARGEST
            ends.append(start)
        if end - start >= (SMALLEST if is_rare else USUAL):
            ends.append(end)
            start = end
    while start < len(data):
        start = min(start + LARGEST, len(data))
        ends.append(start)
    return ends


def text_fingerprint(text: str | None) -> str:
    """The set of a text's chunk digests with their sizes, as base64; empty for an empty or NULL text."""
    data = (text or "").encode()
    if not data:
        return ""
    ends = chunk_ends(data)
    view = memoryview(data)
    chunks = {xxhash.xxh32_intdigest(view[a:b]): b - a for a, b in zip([0, *ends], ends)}
    return base64.b64encode(np.array(sorted(chunks.items()), ENTRY).tobytes()).decode()


def contained_share(own: str, other: str) -> float:
    """The share of a fingerprint's text, by size of its chunks, that the other has as well: 0 to 1.

    Two empty fingerprints are alike (1); an empty one and another are not (0).
    """
    if own == other:
        return 1.0
    mine, theirs = (np.frombuffer(base64.b64decode(x), ENTRY) for x in (own, other))
    if not len(mine) or not len(theirs):
        return 0.0
    shared = np.isin(mine["digest"], theirs["digest"], assume_unique=True)
    return float(mine["size"][shared].sum(dtype=np.int64) / mine["size"].sum(dtype=np.int64))


def _fingerprints(texts: pd.Series) -> pd.Series:
    found = texts.map(text_fingerprint)
    give_back_memory()
    return found


def _contained(own: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([contained_share(a or "", b or "") for a, b in zip(own, other)], dtype=float)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a column of texts; equal texts have equal fingerprints."""
    return F.pandas_udf(_fingerprints, "string")(text)


def containment(own: Column, other: Column) -> Column:
    """How much of the texts behind the fingerprints `own` is in those behind `other`, from 0 to 1."""
    return F.pandas_udf(_contained, "double")(own, other)
