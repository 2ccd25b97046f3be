"""Groups of documents whose sets of word shingles are nearly equal."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.word_tokens import text_slices
from eventlens.session import cut_lineage, read_table

#: A prefix asks for up to so many shared shingles; checking one pair costs as much as reading so many index entries.
MOST_MATCHES, CHECK_COST = 4, 50
#: The most frequent shingles whose counts travel with the tasks (16 bytes each).
COMMON = 100_000
#: Slots of the parity of a small set; with fewer, too many that differ a little more than allowed would be compared.
LEAST_SLOTS = 256


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted, distinct 64-bit shingle hashes of each text of a column without NULLs.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text of fewer than `size` words has its whole sequence as
    its only shingle; one without words has none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat, first = words.flatten(), words.offsets.to_numpy(zero_copy_only=False)
    full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(full)])[first - first[0]].tolist()
    coded = flat.filter(pa.array(full)).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in coded.dictionary.to_pylist()], np.uint64)
    hashed = hashes[coded.indices.to_numpy(zero_copy_only=False)]
    spread, mixed = np.uint64(0x9E3779B97F4A7C15), hashed.copy()
    for shift in range(1, size):
        mixed = mixed[: len(hashed) - shift]
        mixed = (mixed ^ mixed >> np.uint64(29)) * spread + hashed[shift:]
    mixed = (mixed ^ mixed >> np.uint64(32)) * spread
    sets = []
    for start, end in zip(ends, ends[1:]):
        if end - start >= size:
            found = np.unique(mixed[start : end - size + 1])
        else:
            found = np.array([xxhash.xxh3_64_intdigest(hashed[start:end].tobytes())] if end > start else [], np.uint64)
        sets.append(found.view(np.int64))
    return sets


def common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, with their document counts.

    Every few megabytes of text report those that it has several times, so rare
    ones are missed and counts are slightly low.  They only decide in which
    order shingles are compared, never the result.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column(1)):
                found, counts = np.unique(np.concatenate(shingle_sets(texts, size)), return_counts=True)
                often = counts >= 3
                yield pa.RecordBatch.from_arrays([pa.array(found[often]), pa.array(counts[often])], ["shingle", "n"])

    rows = docs.mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = rows.orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow().sort_by("shingle")
    return table["shingle"].to_numpy(), table["n"].to_numpy()


def prefix_of(found: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """The rarest shingles of a set that a similar one must share, their usual number, and how many must be shared.

    Sets that are `percent` alike share at least one of the first
    n - ceil(n * percent / 100) + 1 shingles of either, and k of the first
    k - 1 more.  A larger k costs longer lists but fewer candidates; each
    document takes the k with the lowest estimate.
    """
    n = len(found)
    needed = -(-n * percent // 100)
    at = np.minimum(np.searchsorted(common, found), max(len(common) - 1, 0))
    seen = np.where(common[at] == found, counts[at], 1) if len(common) else np.ones(n, np.int64)
    order = np.argsort(seen, kind="stable")[: n - needed + MOST_MATCHES]
    usual, lists = n - needed + 1, np.cumsum(seen[order])
    options = range(1, min(MOST_MATCHES, needed) + 1)
    costs = [lists[usual + k - 2] + CHECK_COST * (lists[usual + k - 2] - usual - k + 1) / k for k in options]
    matches = 1 + int(np.argmin(costs))
    return found[order[: usual + matches - 1]], usual, matches


def parity_of(found: np.ndarray, percent: int) -> np.ndarray:
    """For each of a number of slots, whether an odd number of shingles falls into it, packed into bits.

    The number is a power of two, at least LEAST_SLOTS and three times the number of shingles
    in which sets that are `percent` alike can differ.  Between sets that have
    little in common about half of the slots differ, which is more than that.
    """
    differ = 2 * len(found) * (100 - percent) // (100 + percent)
    slots = max(LEAST_SLOTS, 1 << (3 * differ).bit_length())
    odd = np.bincount(found & (slots - 1), minlength=slots) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def shingle_prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row of `docs` (id, text): `n_shingles`, a `digest` and the `parity` of the whole set, and the set's prefix."""
    common, counts = common_shingles(docs, size)
    shared = docs.sparkSession.sparkContext.broadcast((common, counts))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                sets = shingle_sets(texts, size)
                prefixes = [prefix_of(s, *shared.value, percent) if len(s) else (s, 0, 0) for s in sets]
                columns = [
                    batch.column(0).slice(start, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([parity_of(s, percent) for s in sets], pa.list_(pa.int64())),
                    pa.array([prefix for prefix, _, _ in prefixes], pa.list_(pa.int64())),
                    pa.array([usual for _, usual, _ in prefixes], pa.int32()),
                    pa.array([matches for _, _, matches in prefixes], pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest", "parity", "prefix", "usual", "matches"])

    kinds = "id long, n_shingles long, digest binary, parity array<long>, prefix array<long>, usual int, matches int"
    return docs.mapInArrow(signed, kinds)


def similar_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) whose texts' shingle sets are at least `percent` alike."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for start, left in text_slices(batch.column(2), 4 << 20):
                for at, right in text_slices(batch.column(3).slice(start, len(left)), 4 << 20):
                    own = left.slice(at, len(right)).dictionary_encode()
                    sets, others = shingle_sets(own.dictionary, size), shingle_sets(right, size)
                    alike = []
                    for i, other in zip(own.indices.to_pylist(), others):
                        both = len(np.intersect1d(sets[i], other, assume_unique=True))
                        alike.append(100 * both >= percent * (len(sets[i]) + len(other) - both))
                    first = start + at
                    rows = batch.slice(first, len(right)).filter(pa.array(alike))
                    yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1)], ["a", "b"])

    # Written first, so that Spark knows its size and needn't shuffle all texts where few are compared.
    ends = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    texts = cut_lineage(texts.join(ends, "id", "left_semi"), "texts")
    sides = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    sides = sides.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return sides.select("a", "b", "text_a", "text_b").mapInArrow(checked, "a long, b long")


def _may_be_alike(left: str, right: str, percent: int) -> Column:
    """Whether two sets can be `percent` alike, by their sizes and parities (columns `n` and `parity` of either side).

    Slots of different parity hold at least one shingle each that only one of
    the sets has, so they bound the number of such shingles from below.  If
    one set has twice the slots, its halves are laid over each other.
    """
    n, parity = ([F.col(f"{side}.{name}") for side in (left, right)] for name in ("n", "parity"))
    slots = F.least(*map(F.size, parity))

    def folded(own: Column) -> Column:
        halves = F.slice(own, 1, slots), F.slice(own, slots + 1, slots)
        return F.when(F.size(own) > slots, F.zip_with(*halves, lambda a, b: a.bitwiseXOR(b))).otherwise(own)

    bits = F.zip_with(*map(folded, parity), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    differ = F.aggregate(bits, F.lit(0), lambda total, bit: total + bit)
    sizes = 100 * F.least(*n) >= percent * F.greatest(*n)
    return F.when(sizes, (100 + percent) * differ <= (100 - percent) * (n[0] + n[1])).otherwise(False)


def similar_groups(
    docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents by chains of texts whose shingle sets have a Jaccard similarity of `percent` / 100 or more.

    Documents with equal sets count as one.  An index of rare shingles finds
    candidates, parities of the sets rule most of them out, and whole texts decide.  First each document is compared with
    two leaders of every index entry, which joins most copies at a cost
    linear in their number; then only pairs between groups that still share
    entries are counted and compared, so no link between groups is missed.

    `docs` is read several times and should be a stored table; ids should be
    unique.  Returns one row per input row: id, `n_shingles` and
    `component_id`, the smallest id of its group.  Texts without words are
    alone in their group; rows without an id belong to the group of their text.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(shingle_prefixes(docs, size, percent), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("node")).where("node IS NOT NULL")
    nodes = signed.join(classes, (signed["id"] == classes["node"]) & (signed["digest"] == classes["digest"]), "left_semi")

    entries = nodes.select(
        F.col("id").alias("node"), "usual", "matches", F.posexplode("prefix").alias("place", "shingle")
    ).withColumn("level", F.greatest(F.col("place") - F.col("usual") + 2, F.lit(1)))
    entries = entries.select("shingle", "node", "level", "matches")
    leaders = entries.groupBy("shingle").agg(
        F.count("node").alias("nodes"), F.min("node").alias("low"), F.max("node").alias("high")
    )
    shared = cut_lineage(entries.join(leaders.where("nodes > 1").drop("nodes"), "shingle"), "shared")

    sets = nodes.select(F.col("id").alias("node"), F.col("n_shingles").alias("n"), "parity").distinct()
    leading = F.explode(F.array("low", "high"))
    star = shared.select("node", leading.alias("lead")).where("node != lead")
    star = star.select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct()
    near = star.join(sets.alias("l"), F.col("a") == F.col("l.node")).join(sets.alias("r"), F.col("b") == F.col("r.node"))
    star = cut_lineage(near.where(_may_be_alike("l", "r", percent)).select("a", "b"), "pairs")
    links = cut_lineage(similar_pairs(star, docs, size, percent), "links")

    roots = connected_components(links)
    grouped = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = grouped.select("shingle", "node", "level", "matches", "root")
    tops = grouped.groupBy("shingle", "root").count().groupBy("shingle")
    tops = tops.agg(F.max_by("root", F.struct("count", "root")).alias("top"), F.count("root").alias("roots"))
    open_entries = grouped.join(tops.where("roots > 1").drop("roots"), "shingle").join(sets, "node")
    open_entries = cut_lineage(open_entries, "open")
    left, right = open_entries.where("root != top").alias("l"), open_entries.alias("r")
    once = (F.col("r.root") == F.col("r.top")) | (F.col("l.node") < F.col("r.node"))
    level = F.greatest("l.level", "r.level") <= F.least("l.matches", "r.matches")
    apart = (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.root") != F.col("r.root")) & once & level
    met = left.join(right, apart & _may_be_alike("l", "r", percent))
    met = met.groupBy(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))
    met = met.agg(F.count("*").alias("found"), F.min(F.least("l.matches", "r.matches")).alias("needed"))
    rest = cut_lineage(met.where("found >= needed").select("a", "b").join(star, ["a", "b"], "left_anti"), "pairs")
    links = links.unionByName(similar_pairs(rest, docs, size, percent))

    roots = connected_components(links)
    members = classes.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("component_id"))
    rows = signed.select("id", "n_shingles", "digest").join(members, "digest", "left")
    return rows.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_equal_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents linked by 3-word shingle sets that are 90 % alike."""
    return similar_groups(read_table(spark, data_dir, "documents"), percent=90, size=3)
