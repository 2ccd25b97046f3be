"""Rule statistics of texts, and an isolation forest that finds texts with odd ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.word_tokens import text_slices
from eventlens.session import cut_lineage, read_table

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower", "n_marks"]
SYMBOLS, MARKS = b"#*$%&|<>", b"!?.,;:"
TYPICAL = 200
#: Trees of a forest, their greatest depth, and the examples that each gets at least.
TREES, DEPTH, TREE_ROWS = 100, 8, 256


def _codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Equal values get equal numbers from 0 on."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[ends])


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """`COUNTS` of each text of a column of large strings without NULLs.

    Words are runs of characters other than ASCII white space.  A duplicate
    line has a word and equals an earlier line of its text.  Repeated words
    lie in a window of eight words that its text has twice or more.
    """
    texts = pa.concat_arrays([texts])
    words = pc.ascii_split_whitespace(texts)
    flat, first = words.flatten(), words.offsets.to_numpy(zero_copy_only=False)
    full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(full)])[first - first[0]]
    flat = flat.filter(pa.array(full))
    doc = np.repeat(np.arange(len(texts)), np.diff(ends))

    window, size = _codes(flat), 1
    while size < WINDOW and len(window) > size:
        window = _codes(window[:-size] * (len(flat) + 1) + window[size:])
        size *= 2
    repeated = np.zeros(len(flat) + 1, np.int64)
    if size == WINDOW and len(window):
        inside = np.flatnonzero(doc[: len(window)] == doc[WINDOW - 1 :])
        found = _codes(window[inside] * len(texts) + doc[inside])
        again = inside[np.bincount(found)[found] > 1] if len(found) else inside
        np.add.at(repeated, again, 1)
        np.add.at(repeated, again + WINDOW, -1)
    repeated = np.cumsum(repeated)[:-1] > 0

    lines = pc.split_pattern(texts, "\n")
    flat_lines = lines.flatten()
    owner = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy(zero_copy_only=False)))
    written = pc.not_equal(pc.ascii_trim(flat_lines, " \t\n\v\f\r"), "").to_numpy(zero_copy_only=False)
    owner = owner[written]
    keys = _codes(flat_lines.filter(pa.array(written))) * len(texts) + owner
    _, kept = np.unique(keys, return_index=True)
    n_lines = np.bincount(owner, minlength=len(texts))

    bytes_ends = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[: bytes_ends[-1]] if data is not None else np.empty(0, np.uint8)
    kinds = np.zeros(256, np.uint8)
    kinds[list(SYMBOLS)], kinds[65:91], kinds[97:123], kinds[list(MARKS)] = 1, 2, 3, 4
    kind = kinds[raw]
    symbols, upper, lower, marks = (_per_text(kind == k, bytes_ends) for k in (1, 2, 3, 4))
    chars = _per_text(pc.utf8_length(flat).to_numpy(zero_copy_only=False), ends)
    counts = [np.diff(ends), chars, symbols, n_lines - np.bincount(owner[kept], minlength=len(texts))]
    return dict(zip(COUNTS, [*counts, _per_text(repeated, ends), n_lines, upper, lower, marks]))


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `text_statistics` of whole texts, one row per input row.

    A NULL text has no words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                counts = text_statistics(texts)
                columns = [pa.array(counts[name], pa.int64()) for name in COUNTS]
                ids = batch.column(0).slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *COUNTS])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(counted, ", ".join(["doc_id long", *(f"{name} long" for name in COUNTS)]))


def rule_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics as shares, so that long and short texts compare.

    Shares of a short text scatter, which alone would make it odd; `TYPICAL`
    usual words are therefore added to each text.
    """
    c = {name: np.asarray(values, float) for name, values in counts.items()}
    words, letters = c["n_words"] + TYPICAL, c["n_upper"] + c["n_lower"] + 5 * TYPICAL
    columns = [
        c["n_symbols"] / (c["n_words"] + TYPICAL / 4),
        (c["n_upper"] + 0.03 * 5 * TYPICAL) / letters,
        (c["word_chars"] + 5 * TYPICAL) / words,
        (c["n_marks"] + 0.14 * TYPICAL) / words,
    ]
    return np.stack(columns, 1)


def batch_features(batch: pa.RecordBatch) -> np.ndarray:
    return rule_features({name: batch.column(name).to_numpy() for name in COUNTS})


def usual_path(rows: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree of so many rows."""
    n = np.maximum(rows, 2.0)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, np.clip(np.asarray(rows) - 1.0, 0, 1))


class IsolationForest:
    """Random splits isolate odd rows early: a short mean path makes a high score (0 to 1).

    All trees share one list of nodes; the first `TREES` are the roots.  An
    inner node has its left child at `left` and its right one behind it.
    """

    def __init__(self) -> None:
        self.feature, self.left = np.zeros(TREES, np.int64), np.full(TREES, -1)
        self.cut, self.path, self.usual = np.zeros(TREES), np.zeros(TREES), 1.0

    def walk(self, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The leaves that rows reach from their nodes (one row of nodes for each of `rows`)."""
        at = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            left = self.left[nodes]
            nodes = np.where(left >= 0, left + (rows[at, self.feature[nodes]] > self.cut[nodes]), nodes)
        return nodes

    def split(self, node: int, feature: int, cut: float) -> None:
        self.feature[node], self.cut[node], self.left[node] = feature, cut, len(self.left)
        self.feature, self.left = np.append(self.feature, [0, 0]), np.append(self.left, [-1, -1])
        self.cut, self.path = np.append(self.cut, [0.0, 0.0]), np.append(self.path, [0.0, 0.0])

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for start in range(0, len(rows), 1000):
            part = rows[start : start + 1000]
            total[start : start + 1000] = self.path[self.walk(part, np.tile(np.arange(TREES), (len(part), 1)))].sum(1)
        return np.round(2.0 ** (-total / TREES / self.usual), 4)


def grow_forest(examples: DataFrame, good: int, bad: int, seed: int = 7) -> IsolationForest:
    """A forest grown level by level from all `examples` (`place`, `good` and `COUNTS`).

    The examples are dealt out among the trees by `place`; few of them go to
    several trees, so that each has enough.  All bad ones together weigh as
    much as one to 50 good ones, as texts that are common aren't odd.
    """
    forest, random = IsolationForest(), np.random.default_rng(seed)
    copies = min(TREES, -(-TREES * TREE_ROWS // (good + bad)))
    weight = min(1.0, (1 + good // 50) / max(bad, 1))
    forest.usual = float(usual_path((good + weight * bad) * copies / TREES)) or 1.0
    n_features = rule_features({name: np.zeros(1) for name in COUNTS}).shape[1]
    lows, highs = [f"low{i}" for i in range(n_features)], [f"high{i}" for i in range(n_features)]
    first = 0  # nodes from here on are new

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(forest.left) - first
        rows_of = np.zeros((2, size), np.int64)
        low, high = np.full((size, n_features), np.inf), np.full((size, n_features), -np.inf)
        for batch in batches:
            rows = batch_features(batch)
            trees = (batch.column("place").to_numpy()[:, None] + np.arange(copies)) % TREES
            nodes = forest.walk(rows, trees) - first
            at, copy = np.nonzero(nodes >= 0)
            nodes = nodes[at, copy]
            np.add.at(rows_of, (batch.column("good").to_numpy(zero_copy_only=False)[at].astype(int), nodes), 1)
            np.minimum.at(low, nodes, rows[at])
            np.maximum.at(high, nodes, rows[at])
        seen = np.flatnonzero(rows_of.sum(0))
        columns = [seen + first, *rows_of[:, seen], *low[seen].T, *high[seen].T]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["node", "bad", "good", *lows, *highs])

    schema = ", ".join(["node long, bad long, good long", *(f"{name} double" for name in lows + highs)])
    totals = [F.sum("bad").alias("bad"), F.sum("good").alias("good"), *(F.min(c).alias(c) for c in lows), *(F.max(c).alias(c) for c in highs)]
    for level in range(DEPTH + 1):
        nodes = examples.mapInArrow(spans, schema).groupBy("node").agg(*totals).orderBy("node").collect()
        first = len(forest.left)
        for row in nodes:
            low, high = np.array([row[c] for c in lows]), np.array([row[c] for c in highs])
            open_features = np.flatnonzero(high > low)
            if level < DEPTH and len(open_features):
                at = random.choice(open_features)
                forest.split(row.node, at, min(random.uniform(low[at], high[at]), np.nextafter(high[at], low[at])))
            else:
                forest.path[row.node] = level + usual_path(row.good + weight * row.bad)
        if len(forest.left) == first:
            break
    return forest


def calibrated_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, most_lost: float) -> float:
    """The score above which a row is odd, from the numbers of good and bad rows of each score in ascending order.

    It has the best balanced accuracy of those that lose at most `most_lost` of the good rows.
    """
    if not good.sum() or not bad.sum():
        return np.inf
    lost, caught = 1 - np.cumsum(good) / good.sum(), 1 - np.cumsum(bad) / bad.sum()
    return float(scores[np.argmax(np.where(lost <= most_lost, caught - lost, -1.0))])


def failed_rules() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_lost: float = 0.002,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Keep or reject each document by fixed rules and by an isolation forest over its statistics.

    Fixed rules reject texts of fewer than 20 words and those with more than
    30 % repeated words.  The forest is grown from all labelled documents
    (`doc_id`, `quality`) that pass them; its threshold is the best one on all
    their labels that loses at most `most_lost` of the good ones.  Without
    labels of both kinds only the fixed rules judge.  The labelled texts are
    taken from `examples` (`doc_id`, `text`), by default from `docs`; where
    `docs` has been filtered before, its own labelled rows lack the bad texts
    that the threshold needs.

    Returns one row per input row: id, the first five `COUNTS`, `base_failed`,
    `oddness` (the forest's score) and `kept`.
    """
    failed = failed_rules()
    labels = labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("_id"), (F.col("quality") == 1).alias("good"))
    rows = cut_lineage(statistics(docs, id_col, text_col), "text-statistics")
    # Labels are joined to the short rows of statistics, as a join with the texts would shuffle all of them.
    known = rows if examples is None else statistics(examples)
    known = known.where(~failed).join(labels, F.col("doc_id") == F.col("_id"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(TREES)).alias("place")
    known = cut_lineage(known.select(place, "good", *COUNTS), "labelled-statistics")
    good, bad = known.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    forest = grow_forest(known, good, bad) if good + bad else None

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd = forest.score(batch_features(batch)) if forest else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odd, pa.float64())], [*batch.schema.names, "oddness"])

    def with_oddness(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(scored, ", ".join([*(f"{name} {kind}" for name, kind in rows.dtypes), "oddness double"]))

    limit = np.inf
    if good and bad:
        counts = with_oddness(known).groupBy("oddness").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        counts = counts.orderBy("oddness").toPandas()
        limit = calibrated_threshold(*(counts[c].to_numpy() for c in ("oddness", "good", "bad")), most_lost)
    rows = with_oddness(rows).select("doc_id", *COUNTS[:5], "oddness").withColumn("base_failed", failed)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("oddness") <= limit)).withColumnRenamed("doc_id", id_col)


def judged_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by rules and by how odd their statistics are."""
    return judge_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
