"""Remove lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import cut_lineage, read_table

SKETCH_BITS = 12


def _line_hashes(text: Column) -> Column:
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: F.xxhash64(F.trim(line)))


def _blank() -> Column:
    return F.xxhash64(F.lit(""))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines (`line`, `site`, `id`) found on at least `min_sites` sites, with the first document that has each.

    One HyperLogLog sketch per line estimates its spread.  Estimates within
    three standard errors of the threshold (one site at least) are settled by
    an exact distinct count over just those lines.

    Lines near or above the threshold are stored first.  Spark then knows
    their size, and while they are few, a very common line is not gathered
    in one task to join them.
    """
    margin = max(1.0, 3 * 1.04 / 2 ** (SKETCH_BITS / 2) * min_sites)
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("id").alias("keeper")
    )
    spread = cut_lineage(spread.where(F.col("sites") >= min_sites - margin), "spread")
    clear = spread.where(F.col("sites") > min_sites + margin).select("line", "keeper")
    close = spread.where(F.abs(F.col("sites") - min_sites) <= margin)
    exact = lines.select("line", "site").join(close, "line", "left_semi").distinct().groupBy("line").count()
    settled = exact.where(F.col("count") >= min_sites).select("line")
    return cut_lineage(clear.unionByName(close.select("line", "keeper").join(settled, "line", "left_semi")), "shared-lines")


def remove_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = 3
) -> DataFrame:
    """Drop every line that occurs on `min_sites` or more distinct sites from all documents but its first.

    Lines are compared without surrounding blanks; blank lines always stay.
    The document with the smallest id keeps its copy, so no text is lost from
    the corpus altogether.  Rows without a site count as one site of their
    own.  Returns one row per input row: id, `text` (what is left, in order;
    NULL stays NULL) and `removed_lines`.  Rows with a NULL id keep their
    whole text.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.concat(F.lit("="), F.col(site_col).cast("string")), F.lit("")).alias("site"),
    )
    lines = rows.select("id", "site", F.explode(F.array_distinct(_line_hashes(F.col("text")))).alias("line"))
    lines = lines.where((F.col("line") != _blank()) & F.col("id").isNotNull())
    shared = shared_lines(lines, min_sites)
    found = lines.join(shared, "line").where(F.col("id") != F.col("keeper"))
    drops = found.groupBy("id").agg(F.collect_set("line").alias("drops"))
    marked = rows.join(drops, "id", "left")
    pairs = F.arrays_zip(F.split("text", "\n", -1).alias("line"), _line_hashes(F.col("text")).alias("hash"))
    kept = F.filter(pairs, lambda pair: ~F.array_contains(F.col("drops"), pair["hash"]))
    changed = F.col("drops").isNotNull() & F.col("text").isNotNull()
    left = F.when(changed, F.array_join(F.transform(kept, lambda pair: pair["line"]), "\n")).otherwise(F.col("text"))
    removed = F.when(changed, F.size(F.split("text", "\n", -1)) - F.size(kept)).otherwise(0)
    return marked.select(F.col("id").alias(id_col), left.alias("text"), removed.cast("int").alias("removed_lines"))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that three or more sites share."""
    return remove_shared_lines(read_table(spark, data_dir, "documents"))
