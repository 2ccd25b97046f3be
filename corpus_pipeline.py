"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept.  All but the last return the
columns of `documents` (doc_id, text, lang, source and n_chars) and `row_key`,
by which they match rows: a doc_id may be NULL or occur several times.
Further columns of `documents` are left out, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.boilerplate import remove_shared_lines
from eventlens.llm.packing import pack_documents
from eventlens.llm.quality import score_quality
from eventlens.llm.similar_sets import similar_groups
from eventlens.llm.text_rules import judge_texts
from eventlens.llm.word_tokens import tokenizer_file
from eventlens.session import cut_lineage, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_columns(docs: DataFrame) -> list[str]:
    return [name for name in COLUMNS if name in docs.columns]


def number_rows(docs: DataFrame) -> DataFrame:
    """Add `row_key`, unique and ascending with doc_id; rows without a doc_id come last."""
    order = [F.col("doc_id").asc_nulls_last(), F.col("row_key")]
    placed = docs.withColumn("row_key", F.monotonically_increasing_id())
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.withColumn("row_key", F.monotonically_increasing_id())


def with_keys(docs: DataFrame) -> DataFrame:
    """`docs` with stored row keys, which it has unless a stage is used alone."""
    if "row_key" in docs.columns:
        return docs.select(*known_columns(docs), "row_key")
    return cut_lineage(number_rows(docs.select(*known_columns(docs))), "rows")


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, with new row keys."""
    docs, labels = docs.select(*known_columns(docs)), read_table(spark, data_dir, "labels")
    scored = score_quality(number_rows(docs), labels, "row_key", examples=docs, keep=docs.columns)
    return scored.where("accepted").select(*docs.columns, "row_key")


def keep_regular(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the text rules, learnt from all labelled documents, also those dropped before."""
    docs = with_keys(docs)
    labels, examples = read_table(spark, data_dir, "labels"), read_table(spark, data_dir, "documents")
    kept = judge_texts(docs, labels, "row_key", examples=examples).where("kept")
    return docs.join(kept.select("row_key"), "row_key", "left_semi")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; those with nothing else are gone."""
    docs = with_keys(docs)
    cleaned = remove_shared_lines(docs.select("row_key", "text", "source"), "row_key")
    left = cleaned.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    others = docs.select("row_key", "doc_id", "lang", "source")
    return left.join(others, "row_key").select(
        "doc_id", "text", "lang", "source", F.char_length("text").cast("long").alias("n_chars"), "row_key"
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest row key of each group of near duplicates."""
    docs = with_keys(docs)
    first = similar_groups(docs, id_col="row_key").where("row_key = component_id")
    return docs.join(first.select("row_key"), "row_key", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("quality rules", keep_regular),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
