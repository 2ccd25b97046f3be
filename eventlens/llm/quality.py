"""A quality classifier trained by two views that teach each other."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from eventlens.llm.word_tokens import give_back_memory, text_slices
from eventlens.session import cut_lineage, read_table

CONTENT, FIELDS = 512, 16
#: Rows whose features a task holds as numbers at a time; partitions whose sums are added up without a stage between.
BLOCK = 2_000
#: Text described at a time; it takes some 40 times as much memory.
TEXT_BYTES = 1 << 20
#: Byte kinds whose shares describe a page's form: blanks, line ends, capitals, small letters, digits, stops, other marks.
KINDS = [b" \t", b"\n\r", bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~"]


def content_counts(texts: pa.Array) -> np.ndarray:
    """Numbers of hashed three-byte sequences in each large string."""
    texts = pa.concat_arrays([texts])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]].astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    if len(raw) < 3:
        return np.zeros((len(texts), CONTENT), np.int64)
    mixed = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435769) >> np.uint32(32 - CONTENT.bit_length() + 1)
    inside = owner[:-2] == owner[2:]
    counts = np.bincount(owner[:-2][inside] * CONTENT + mixed[inside], minlength=len(texts) * CONTENT)
    return counts.reshape(len(texts), CONTENT)


def content_view(counts: np.ndarray) -> np.ndarray:
    """Roots of the shares of `content_counts`, a row of unit length for each text."""
    rows = np.sqrt(counts).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)


def packed_counts(counts: np.ndarray) -> list[bytes]:
    """Each row's low bytes before its high ones, which are nearly all 0 and so take no room in a compressed file."""
    planes = counts.astype("<u4").view(np.uint8).reshape(len(counts), CONTENT, 4).transpose(0, 2, 1)
    return [row.tobytes() for row in planes]


def unpacked_counts(rows: list[bytes]) -> np.ndarray:
    planes = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), 4, CONTENT).transpose(0, 2, 1)
    return np.ascontiguousarray(planes).view("<u4")[:, :, 0]


def page_view(texts: pa.Array, languages: pa.Array, sources: pa.Array) -> np.ndarray:
    """What is known of a page besides its words: language, source, size, and the kinds of characters it is set in."""
    texts = pa.concat_arrays([texts])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]]
    kinds = np.zeros(256, np.int64)
    for i, kind in enumerate(KINDS):
        kinds[list(kind)] = i + 1
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    width = len(KINDS) + 1
    counts = np.bincount(owner * width + kinds[raw], minlength=len(texts) * width).reshape(len(texts), width)
    size = np.diff(ends)[:, None]
    fields = np.zeros((len(texts), 2 * FIELDS))
    for at, column in enumerate((languages, sources)):
        slots = [xxhash.xxh32_intdigest(value or "") % FIELDS for value in column.to_pylist()]
        fields[np.arange(len(texts)), at * FIELDS + np.array(slots, int)] = 1
    return np.hstack([np.sqrt((counts + 0.5) / (size + 0.5 * width)), np.log1p(size) / 10, fields]).astype(np.float32)


def chance_of(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def logistic_sums(rows: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number, loss, slope and upper half of the curvature of a logistic regression, summed over rows."""
    rows = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float64)
    logits = np.clip(rows @ weights, -30, 30)
    chance = chance_of(logits)
    loss = (np.logaddexp(0, logits) - good * logits).sum()
    curve = (rows * np.maximum(chance * (1 - chance), 1e-6)[:, None]).T @ rows
    return np.concatenate([[len(rows), loss], rows.T @ (chance - good), curve[np.triu_indices(len(weights))]])


def minimise(
    measure: Callable[[list[np.ndarray]], Sequence[np.ndarray]], weights: list[np.ndarray], penalty: float = 1.0, steps: int = 40
) -> list[np.ndarray]:
    """Fit several ridge-penalised logistic regressions by Newton's method.

    `measure` returns the `logistic_sums` of all of them at once.  A step that
    raises a loss is shortened.
    """
    tried, changes, least = list(weights), [np.zeros(len(w)) for w in weights], [np.inf] * len(weights)
    for _ in range(steps):
        for i, sums in enumerate(measure(tried)):
            size = len(tried[i])
            ridge = np.append(np.full(size - 1, penalty), 1e-3)
            loss = sums[1] + (ridge * tried[i] ** 2).sum() / 2
            if loss > least[i]:
                changes[i] = changes[i] / 4
                continue
            curve = np.zeros((size, size))
            curve[np.triu_indices(size)] = sums[2 + size :]
            curve += np.triu(curve, 1).T + np.diag(ridge)
            weights = [*weights[:i], tried[i], *weights[i + 1 :]]
            changes[i], least[i] = np.linalg.solve(curve, sums[2 : 2 + size] + ridge * tried[i]), loss
        if max(np.abs(change).max() for change in changes) < 1e-4:
            break
        tried = [w - change for w, change in zip(weights, changes)]
    return weights


@dataclass
class LogisticModel:
    """Ridge-penalised logistic regression."""

    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> LogisticModel:
        start = np.zeros(rows.shape[1] + 1)
        return cls(minimise(lambda weights: [logistic_sums(rows, good, weights[0])], [start], penalty)[0])

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(rows @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class CoTrained:
    """Two models of one view each, with a scale and an offset that make their logits comparable."""

    views: list[tuple[LogisticModel, LogisticModel]]
    prior: float

    def logits(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        return [scale.logits(model.logits(view)[:, None]) for (model, scale), view in zip(self.views, rows)]

    def chance(self, logits: list[np.ndarray]) -> np.ndarray:
        """Both views' evidence added to the share of good documents."""
        return chance_of(sum(logits) - self.prior)


def taught_sums(pool: DataFrame, teachers: list[LogisticModel], weights: list[np.ndarray], certain: float) -> list[np.ndarray]:
    """`logistic_sums` of both views over the rows of `pool` (`content`, `page`) that the other view's teacher is certain of.

    Each task adds up its rows, so what is gathered doesn't grow with them.
    """
    sizes = [2 + len(w) + len(w) * (len(w) + 1) // 2 for w in weights]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(size) for size in sizes]
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                content, page = (column.to_pylist() for column in batch.slice(start, BLOCK).columns)
                views = [content_view(unpacked_counts(content)), np.frombuffer(b"".join(page), "<f4").reshape(len(page), -1)]
                chances = [chance_of(teacher.logits(rows)) for teacher, rows in zip(teachers, views)]
                for view, chance in enumerate(reversed(chances)):
                    sure = np.maximum(chance, 1 - chance) >= certain
                    total[view] += logistic_sums(views[view][sure], chance[sure] > 0.5, weights[view])
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(total).tobytes()], pa.binary())], ["sums"])
        give_back_memory()

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in batch.column(0).to_pylist())  # always added in the same order
        if rows:
            total = sum(np.frombuffer(row) for row in rows)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = pool.select("content", "page").mapInArrow(measured, "sums binary")
    parts = parts.repartition(math.isqrt(pool.rdd.getNumPartitions()) + 1).mapInArrow(added, "sums binary")
    total = sum((np.frombuffer(row) for row in parts.toArrow()["sums"].to_pylist()), np.zeros(sum(sizes)))
    return np.split(total, [sizes[0]])


def co_train(labelled: list[np.ndarray], good: np.ndarray, pool: DataFrame, rounds: int = 4, certain: float = 0.98) -> CoTrained:
    """Fit the views in turns: what one is certain of in the unlabelled pool, the other learns.

    Every round covers the whole pool, a stored table of both views' features.
    What is learnt from it weighs at most as much as the labelled rows, however
    many documents it has.  A third of the labelled rows only calibrates the
    final models.
    """
    held = np.arange(len(good)) % 3 == 0
    models = [LogisticModel.fit(rows[~held], good[~held]) for rows in labelled]
    for _ in range(rounds - 1):

        def measure(weights: list[np.ndarray], teachers: list[LogisticModel] = models) -> list[np.ndarray]:
            own = [logistic_sums(rows[~held], good[~held], w) for rows, w in zip(labelled, weights)]
            taught = taught_sums(pool, teachers, weights, certain)
            return [sums + other * min(1, sums[0] / max(other[0], 1)) for sums, other in zip(own, taught)]

        models = [LogisticModel(weights) for weights in minimise(measure, [model.weights for model in models])]
    scales = [LogisticModel.fit(m.logits(rows[held])[:, None], good[held], 0.1) for m, rows in zip(models, labelled)]
    share = np.clip(good[held].mean(), 0.01, 0.99)
    return CoTrained(list(zip(models, scales)), float(np.log(share / (1 - share))))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_labelled: int = 9_000,
    examples: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score every document by two co-trained classifiers, one of its content and one of its page.

    They are fitted on at most `most_labelled` labelled documents (`doc_id`,
    `quality` 1 or 0), chosen by a hash of their ids, whose features are
    gathered, and on all documents without a label, whose features are stored
    in the shared folder.  Labels without a quality are ignored.  Without
    labels of both kinds, or with fewer than 30 labelled documents, every
    document is accepted.  Repeated rows are judged alike; no rows give none.

    They are learnt from `examples` (`doc_id`, `text`), by default from `docs`.
    Both may have `lang` and `source`, which the page view uses.  Returns one
    row per input row: id, the columns of `docs` named in `keep`,
    `content_logit`, `page_logit` (calibrated evidence of either view),
    `quality` (chance of being good) and `accepted` (a chance of at least one
    half).
    """

    def described_by(some: DataFrame, id_name: str, text_name: str) -> list[Column]:
        page = [(F.col(c) if c in some.columns else F.lit(None)).cast("string").alias(c) for c in ("lang", "source")]
        return [F.col(id_name).cast("long").alias("doc_id"), F.col(text_name).alias("text"), *page]

    rows = docs.select(*described_by(docs, id_col, text_col))
    if examples is not None:
        rows = examples.select(*described_by(examples, "doc_id", "text"))
    hashed = F.xxhash64("doc_id")
    labels = labels.select("doc_id", F.col("quality").cast("double").alias("good")).where("good IS NOT NULL")
    chosen = labels.join(rows.select("doc_id"), "doc_id", "left_semi").orderBy(hashed, "doc_id").limit(most_labelled)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(2), TEXT_BYTES):
                part = batch.slice(start, len(texts))
                page = [row.astype("<f4").tobytes() for row in page_view(texts, part.column(3), part.column(4))]
                columns = [pa.array(view, pa.binary()) for view in (packed_counts(content_counts(texts)), page)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], ["doc_id", "good", "content", "page"])

    def features(some: DataFrame) -> DataFrame:
        some = some.select("doc_id", "good", "text", "lang", "source")
        return some.mapInArrow(described, "doc_id long, good double, content binary, page binary")

    sample = features(rows.join(F.broadcast(chosen), "doc_id")).toArrow().sort_by("doc_id")
    good, model = sample["good"].to_numpy(), None
    if len(np.unique(good)) == 2 and len(good) >= 30:
        page = np.frombuffer(b"".join(sample["page"].to_pylist()), "<f4").reshape(len(good), -1)
        views = [content_view(unpacked_counts(sample["content"].to_pylist())), page]
        others = features(rows.withColumn("good", F.lit(None).cast("double"))).join(labels, "doc_id", "left_anti")
        model = co_train(views, good, cut_lineage(others.select("content", "page"), "features"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1), TEXT_BYTES):
                part = batch.slice(start, len(texts))
                if model:
                    logits = model.logits([content_view(content_counts(texts)), page_view(texts, part.column(2), part.column(3))])
                    chance = model.chance(logits)
                else:
                    logits, chance = [np.zeros(len(texts))] * 2, np.ones(len(texts))
                columns = [pa.array(values, pa.float64()) for values in (*logits, chance)]
                yield pa.RecordBatch.from_arrays([part.column(0), *part.columns[4:], *columns], kinds.names)

    kinds = StructType().add(id_col, LongType())
    for field in docs.select(*keep).schema:
        kinds.add(field.name, field.dataType)
    for name in ("content_logit", "page_logit", "quality"):
        kinds.add(name, DoubleType())
    carried = [F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)]
    judged = docs.select(*described_by(docs, id_col, text_col), *carried).mapInArrow(scored, kinds)
    return judged.withColumn("accepted", F.col("quality") >= 0.5)


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
