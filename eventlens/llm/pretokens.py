"""Cut texts into the words of byte-level BPE, data-parallel.

The usual split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

is a finite-state transducer over twelve states: it reads one class of
character at a time and tells where words start, at most one character late.
A chunk of characters is then a map from the state before it to the state
after it.  The maps of all chunks are composed by a parallel prefix scan,
after which every chunk knows its first state and tells its word starts, all
chunks at once.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

START, LETTER, NUMBER, OTHER, BLANK, SPACE, BLANKS, SPACES, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L = range(12)
STATES = 12
#: Classes of characters; single letters are those that may follow a quote.
CLASSES = ["letter", "number", "other", "blank", "space", "quote", "stmd", "r", "v", "l", "e"]
HERE, BEFORE = 1, 2
CHUNK = 64
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": 0, "N": 1}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], 2) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = CLASSES.index("space")
    table[ord(" ")] = CLASSES.index("blank")
    table[ord("'")] = CLASSES.index("quote")
    for letters in CLASSES[6:]:
        table[[ord(c) for c in letters]] = CLASSES.index(letters)
    return table


@cache
def transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state and emitted word starts for (class, state); classes from len(CLASSES) on begin a new text."""
    runs = {"number": NUMBER, "other": OTHER, "blank": BLANK, "space": SPACE}

    def begin(kind: str) -> tuple[int, int]:
        return (QUOTE if kind == "quote" else runs.get(kind, LETTER)), HERE

    def step(state: int, kind: str) -> tuple[int, int]:
        letter = kind not in runs and kind != "quote"
        joined = LETTER if letter else runs.get(kind, OTHER)
        white = kind in ("blank", "space")
        if state in (BLANK, SPACE, BLANKS, SPACES):
            if white:
                return (BLANKS if kind == "blank" else SPACES), 0
            late = BEFORE if state in (BLANKS, SPACES) else 0
            if state in (BLANK, BLANKS):
                return joined, late
            after, starts = begin(kind)
            return after, starts | late
        if state in (QUOTE_R, QUOTE_V, QUOTE_L):
            if kind == ("l" if state == QUOTE_L else "e"):
                return START, 0
            after, starts = step(LETTER, kind)
            return after, starts | BEFORE
        if state == QUOTE:
            ends = {"stmd": START, "r": QUOTE_R, "v": QUOTE_V, "l": QUOTE_L, "other": OTHER, "quote": OTHER}
            return (ends[kind], 0) if kind in ends else begin(kind)
        if state != START and joined == state:
            return state, 0
        return begin(kind)

    after = np.empty((2 * len(CLASSES), STATES), np.uint8)
    starts = np.empty_like(after)
    for i, kind in enumerate(CLASSES):
        for state in range(STATES):
            after[i, state], starts[i, state] = step(state, kind)
            after[i + len(CLASSES), state], new = begin(kind)
            starts[i + len(CLASSES), state] = new | (BEFORE if state in (QUOTE_R, QUOTE_V, QUOTE_L) else 0)
    return after.ravel(), starts.ravel()


def word_starts(classes: np.ndarray) -> np.ndarray:
    """Whether a word starts at each character, from the characters' classes."""
    after, starts = transducer()
    size = len(classes)
    chunks = -(-(size + 1) // CHUNK)
    padded = np.full(chunks * CHUNK, len(CLASSES), np.intp)
    padded[:size] = classes
    columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T) * STATES
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (chunks, 1))
    for column in columns:
        maps = after[column[:, None] + maps]
    shift = 1
    while shift < chunks:
        maps[shift:] = np.take_along_axis(maps[shift:], maps[:-shift].astype(np.intp), 1)
        shift *= 2
    state = np.concatenate([[START], maps[:-1, START]]).astype(np.uint8)
    told = np.empty((CHUNK, chunks), np.uint8)
    for column, row in zip(columns, told):
        at = column + state
        row[:] = starts[at]
        state = after[at]
    told = told.T.ravel()
    return ((told[:size] & HERE) | (told[1 : size + 1] & BEFORE)) > 0


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words of a column of large strings without NULLs: the first word of each text, and one past the last, then all words."""
    texts = pa.concat_arrays([texts])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.empty(0, np.uint8)
    ends = ends - ends[0]
    leads = np.flatnonzero((raw & 0xC0) != 0x80)
    first = raw[leads]
    points = first.astype(np.int32)
    long = np.flatnonzero(first >= 0xC0)
    at, head = leads[long], first[long].astype(np.int32)
    low = [raw[np.minimum(at + k, len(raw) - 1)].astype(np.int32) & 0x3F for k in (1, 2, 3)]
    two, three = (head & 0x1F) << 6 | low[0], (head & 0x0F) << 12 | low[0] << 6 | low[1]
    four = (head & 0x07) << 18 | low[0] << 12 | low[1] << 6 | low[2]
    points[long] = np.where(head < 0xE0, two, np.where(head < 0xF0, three, four))
    classes = character_classes()[points].astype(np.intp)
    classes[np.searchsorted(leads, ends[:-1][np.diff(ends) > 0])] += len(CLASSES)
    offsets = np.append(leads[np.flatnonzero(word_starts(classes))], len(raw)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw))
    return np.searchsorted(offsets[:-1], ends), words
