"""Words that differ from another by one letter, and the frequent spelling that each goes back to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import cut_lineage

#: Words whose tree one task builds in memory; words in a leaf of it; words read to lay out the cells.
CELL, LEAF, SAMPLE = 50_000, 128, 200_000
#: Letters are counted in groups by their code point; a word's vector tells which groups it has, and which twice or more.
GROUPS = 32
FOUND = ["a", "n_a", "b", "n_b"]


def letter_vectors(words: list[str]) -> np.ndarray:
    """The letter counts of words up to two, as 64 bits: one edit sets at most one of them and clears at most one."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % GROUPS
    rows = np.repeat(np.arange(len(words)), lengths)
    counts = np.bincount(rows * GROUPS + letters, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
    return np.packbits(np.concatenate([counts > 0, counts > 1], axis=1), axis=1, bitorder="little").view("<u8").ravel()


def best_split(vectors: np.ndarray) -> int | None:
    """The bit that divides the vectors most evenly; None if all are equal."""
    bits = np.unpackbits(vectors.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    shares = np.abs(bits.mean(axis=0) - 0.5)
    best = int(np.argmin(shares))
    return best if shares[best] < 0.5 else None


def has_bit(vectors: np.ndarray, bit: int) -> np.ndarray:
    return (vectors >> np.uint64(bit) & np.uint64(1)).astype(bool)


def layout(vectors: np.ndarray, words_each: float, most: float = CELL) -> tuple | int:
    """A k-d tree (bit, without it, with it) over a sample; its leaves, numbered later, stand for up to `most` words."""
    bit = best_split(vectors) if len(vectors) * words_each > most else None
    if bit is None:
        return 0
    to_right = has_bit(vectors, bit)
    return bit, layout(vectors[~to_right], words_each, most), layout(vectors[to_right], words_each, most)


def reached_cells(tree: tuple | int, vectors: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per leaf of `tree` the vectors with a word near it that has up to `more` further bits and up to `fewer` of theirs less.

    This is the range search with a box: a side of a split is left out once the allowed edits are used up.
    """
    first = 0

    def visit(node: tuple | int, rows: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        nonlocal first
        if node == 0:
            first += 1
            yield first - 1, rows
            return
        bit, left, right = node
        has = has_bit(vectors[rows], bit)
        for side, stays, budget in ((left, ~has, fewer), (right, has, more)):
            into = stays | (budget > 0)
            spent = budget[into] - ~stays[into]
            both = (more[into], spent) if side is left else (spent, fewer[into])
            yield from visit(side, rows[into], *both)

    size = len(vectors)
    yield from visit(tree, np.arange(size), np.full(size, more, np.int8), np.full(size, fewer, np.int8))


def one_edit(short: str, long: str) -> bool:
    """Whether one replaced letter, or one more letter in `long`, makes the words equal."""
    at = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short != long and short[at + (len(short) == len(long)) :] == long[at + 1 :]


def halves(words: list[str], length: int) -> np.ndarray:
    """Hashes of the first and last half, as they are in a word of `length` letters; an edit leaves one of them alone."""
    cut = length // 2
    return np.array([[hash(word[:cut]), hash(word[len(word) - length + cut :])] for word in words], np.int64).reshape(-1, 2)


def near_pairs(words: list[str], others: list[str], longer: bool) -> list[tuple[int, int]]:
    """Pairs of a word and another (one letter longer, if `longer`) that one edit makes equal.

    A k-d tree over the letter vectors of `others` is searched for all words
    at once; the order of letters decides in its leaves.
    """
    if not words or not others:
        return []
    length = len(words[0])
    vectors, points = letter_vectors(words), letter_vectors(others)
    ends, point_ends = halves(words, length), halves(others, length)
    pairs: list[tuple[int, int]] = []

    def compare(rows: np.ndarray, at: np.ndarray) -> None:
        step = max(1, (1 << 20) // len(at))
        for some in (rows[i : i + step] for i in range(0, len(rows), step)):
            near = np.bitwise_count(vectors[some][:, None] ^ points[at][None, :]) <= 2
            near &= (ends[some][:, None, :] == point_ends[at][None, :, :]).any(axis=2)
            left, right = np.nonzero(near)
            found = zip(some[left].tolist(), at[right].tolist())
            pairs.extend((i, j) for i, j in found if one_edit(words[i], others[j]))

    def visit(rows: np.ndarray, at: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> None:
        if not len(rows) or not len(at):
            return
        bit = best_split(points[at]) if len(at) > LEAF else None
        if bit is None:
            compare(rows, at)
            return
        has, with_bit = has_bit(vectors[rows], bit), has_bit(points[at], bit)
        into = ~has | (fewer > 0)
        visit(rows[into], at[~with_bit], more[into], fewer[into] - has[into])
        into = has | (more > 0)
        visit(rows[into], at[with_bit], more[into] - ~has[into], fewer[into])

    visit(np.arange(len(words)), np.arange(len(others)), np.ones(len(words), np.int8), np.full(len(words), int(not longer), np.int8))
    return pairs


def cell_trees(words: DataFrame, most: int) -> dict[int, tuple | int]:
    """For each length with more than `most` words, a tree that deals them to cells; laid out by a sample of up to SAMPLE words."""
    sizes = {row.length: row.n for row in words.groupBy("length").agg(F.count("*").alias("n")).where(F.col("n") > most).collect()}
    if not sizes:
        return {}
    share = min(1.0, SAMPLE / 1.1 / sum(sizes.values()))
    chosen = words.where(F.col("length").isin(list(sizes))).where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20))
    sample = chosen.select("word", "length").limit(SAMPLE).toPandas()
    return {
        int(length): layout(letter_vectors(list(some)), sizes[int(length)] / len(some), most)
        for length, some in sample.groupby("length")["word"]
    }


def near_words(words: DataFrame, cell_words: int = CELL) -> DataFrame:
    """Pairs of words (`a`, `b`) that differ by one inserted, deleted or replaced letter, each once, with their `n_a` and `n_b`.

    Words are dealt to cells by their length and letters.  Each is compared
    with its cell, and sent to the other cells of its length and to those of
    words one letter longer that a word near it can be in.
    """
    words = words.withColumn("length", F.char_length("word"))
    trees = cell_trees(words, cell_words)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                some = batch.take(pa.array(rows))
                vectors = letter_vectors(some.column(0).to_pylist())
                home = np.zeros(len(rows), np.int64)
                for cell, inside in reached_cells(trees.get(length, 0), vectors, 0, 0):
                    home[inside] = cell
                sent = [(length, "home", home, np.arange(len(rows)))]
                for cell, inside in reached_cells(trees.get(length, 0), vectors, 1, 1):
                    inside = inside[home[inside] < cell]
                    sent.append((length, "same", np.full(len(inside), cell), inside))
                for cell, inside in reached_cells(trees.get(length + 1, 0), vectors, 1, 0):
                    sent.append((length + 1, "shorter", np.full(len(inside), cell), inside))
                for target, role, cells, inside in sent:
                    part = some.take(pa.array(inside))
                    extra = [pa.array(np.full(len(inside), target), pa.int32()), pa.array(cells, pa.int32()), pa.array([role] * len(inside), pa.string())]
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *extra], ["word", "n", "length", "cell", "role"])

    def compared(table: pa.Table) -> pa.Table:
        found: list[tuple] = []
        sides = {role: table.filter(pa.compute.equal(table["role"], role)) for role in ("home", "same", "shorter")}
        words = {role: (side["word"].to_pylist(), side["n"].to_pylist()) for role, side in sides.items()}
        home, counts = words["home"]
        for role, (some, n) in words.items():
            pairs = near_pairs(some, home, longer=role == "shorter")
            found += [(some[i], n[i], home[j], counts[j]) for i, j in pairs if role != "home" or i < j]
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*found) if found else [[]] * 4, kinds)], FOUND)

    cells = words.select("word", "n", "length").mapInArrow(dealt, "word string, n long, length int, cell int, role string")
    return cells.groupBy("length", "cell").applyInArrow(compared, "a string, n_a long, b string, n_b long")


def spelling_variants(occurrences: DataFrame, word_col: str = "word", least_letters: int = 7, times: int = 10, cell_words: int = CELL) -> DataFrame:
    """Trace each word back to a much more frequent spelling that differs by one letter.

    `occurrences` has one row for each time a word occurs.  Words of fewer
    than `least_letters` letters, those that occur once and NULLs are left
    out; upper and lower case are different letters.

    Returns per word: `word`; `form`, its most frequent near word (one letter
    inserted, deleted or replaced; of equally frequent ones the smallest), if
    that occurs `times` as often or more, else NULL; `root`, where following
    the forms ends; `n`, how often it occurs; `n_near`, its near words; and
    `form_n`, how often the form occurs.  No words give no rows.

    The words of a length whose letter vectors are all equal share a cell.
    """
    words = occurrences.select(F.col(word_col).alias("word")).where(F.char_length("word") >= least_letters)
    words = cut_lineage(words.groupBy("word").agg(F.count("*").alias("n")).where("n >= 2"), "words")
    pairs = cut_lineage(near_words(words, cell_words), "near")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best)
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("best.order"))
    known = known.withColumn("form_n", F.when(F.col("form_n") >= times * F.col("n"), F.col("form_n")))
    known = cut_lineage(known.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("best.near"))).drop("best"), "forms")

    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.where("next IS NOT NULL").isEmpty():
            break
        roots = roots.drop("next")
    known = known.join(roots.drop("next"), "word", "left")
    return known.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
