"""Encode Arrow batches of text with a word-level tokenizer of the `tokenizers` library.

For tokenizers that lower-case their input and drop white space, the ids of a
text are the ids of its words, one after the other.  Each distinct word of a
batch goes through the library once and is remembered, so the cost of a corpus
follows its vocabulary more than its length.
"""

from __future__ import annotations

import ctypes
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in `folder` (default: the folder that TOKENIZER_DIR names).

    It is read where the job is started and travels with the tasks, so
    executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def give_back_memory() -> None:
    """Return freed memory to the system: Spark keeps idle Python workers, and what they hold counts for the executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into runs of about `most_bytes`, each with its first row; NULLs become empty.

    Each run is a copy whose data begin at 0, as some of Arrow's text
    functions misread columns that begin later.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        part = pa.concat_arrays([texts.slice(start, stop - start)])
        yield start, pc.fill_null(part.cast(pa.large_string()), "")
        start = stop
    give_back_memory()


class WordEncoder:
    """Ids of whole texts, equal to `encode(text, add_special_tokens=False)`; remembers up to `remembered` words."""

    def __init__(self, definition: str, remembered: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        known = self.known
        new = [word for word in words if word not in known]
        if len(known) + len(new) > self.remembered:
            known.clear()
            new = words
        for at in range(0, len(new), 5_000):
            some = new[at : at + 5_000]
            for word, encoded in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[word] = array("i", encoded.ids).tobytes()
        return [known[word] for word in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets (one more than texts) and ids of a column of texts without NULLs."""
        # A blank between a letter or digit and a following ASCII mark changes no id, as a token never spans the two,
        # nor does the case of ASCII letters; both make more words equal.  U+0130 is left out, as its lower case ends
        # with a mark of its own, and so are texts with special tokens.
        plain = pc.replace_substring_regex(texts, r"([^\PL\x{130}]|\pN)([!-/:-@\[-`{-~])", r"\1 \2")
        plain = pc.ascii_lower(plain)
        for token in self.special:
            plain = pc.if_else(pc.match_substring(texts, token, ignore_case=True), texts, plain)
        words = pc.split_pattern(pc.replace_substring(plain, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        pieces = self._ids(coded.dictionary.to_pylist())
        at = coded.indices.to_numpy(zero_copy_only=False)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        starts = np.cumsum(sizes) - sizes
        counts = sizes[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        source = np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], counts)
        ids = np.frombuffer(b"".join(pieces), np.int32)[source]
        first = words.offsets.to_numpy(zero_copy_only=False)
        return ends[first - first[0]], ids


_ENCODERS: dict[int, WordEncoder] = {}


def shared_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, kept with its words from task to task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]
