"""Playlists to recommend to each listener, from what listeners with the same playlists have heard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.session import cut_lineage, read_table

#: A listener's playlists are paired in blocks of about so many, so a very active one is spread over tasks.
BLOCK = 256
#: Similarities are summed as whole numbers of this unit, which gives the same sum in any order.
UNIT = 10**12
DIGITS = 6
#: One group scores the listeners of about so many heard playlists for candidates with about so many similarities.
HEARD_ROWS, SIMILAR_ROWS = 500_000, 1_000_000
#: About so many similarities are summed at a time.
STEP = 250_000


def heard_together(heard: DataFrame) -> DataFrame:
    """For every two playlists (`playlist_id` < `other`) the number of listeners who heard both."""
    sizes = heard.groupBy("user_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("playlist_id"), F.col("blocks")).alias("block")
    blocks = heard.join(sizes, "user_id").groupBy("user_id", block).agg(F.collect_list("playlist_id").alias("items"))
    left = blocks.select("user_id", "items")
    right = blocks.select("user_id", F.col("items").alias("others"))
    pairs = left.join(right, "user_id").select(F.explode("items").alias("playlist_id"), "others")
    pairs = pairs.select("playlist_id", F.explode("others").alias("other")).where("playlist_id < other")
    return pairs.groupBy("playlist_id", "other").agg(F.count("*").alias("both"))


def _best_cells(cells: np.ndarray, values: np.ndarray, heard: np.ndarray, users: int, width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells (listener * width + candidate) with their rounded sums; hopeless ones are left out where most cells are filled."""
    dense = users * width <= 4 * len(cells)
    if dense:
        found = np.arange(users * width)
    else:
        found, cells = np.unique(cells, return_inverse=True)
    sums = np.zeros(len(found), np.int64)
    np.add.at(sums, cells, values)
    sums[heard if dense else np.isin(found, heard)] = 0
    unit = UNIT // 10**DIGITS
    sums = (sums + unit // 2) // unit
    least = 1
    if dense and width > k:
        rows = sums.reshape(users, width)
        least = np.repeat(np.maximum(np.partition(rows, width - k, axis=1)[:, width - k], 1), width)
    kept = sums >= least
    return found[kept], sums[kept]


def score_candidates(heard: pa.Table, alike: pa.Table, k: int) -> pa.Table:
    """Scores of the candidates in `alike` for the listeners in `heard`, with at least each listener's best ``k`` not heard."""
    listeners = heard["user_id"].combine_chunks().dictionary_encode("encode")
    users = listeners.indices.to_numpy()
    order = np.argsort(users, kind="stable")
    users, playlists = users[order], heard["playlist_id"].to_numpy()[order]
    known_user = heard["user_id"].is_valid().to_numpy()[order]

    alike = alike.sort_by("playlist_id").combine_chunks()
    similar = alike["similar"].combine_chunks()
    candidates, others = np.unique(similar.flatten().field("other").to_numpy(), return_inverse=True)
    values, width = similar.flatten().field("similarity").to_numpy(), len(candidates)
    rows = alike["playlist_id"].to_numpy()
    starts = np.concatenate([[0], np.cumsum(similar.value_lengths().to_numpy())])
    row = np.minimum(np.searchsorted(rows, playlists), len(rows) - 1)
    sizes = np.where(rows[row] == playlists, starts[row + 1] - starts[row], 0)
    own = np.minimum(np.searchsorted(candidates, playlists), width - 1)
    is_candidate = (candidates[own] == playlists) & known_user

    firsts = np.flatnonzero(np.diff(users, prepend=-1))
    before = np.concatenate([[0], np.cumsum(sizes)])
    out, at = [], 0
    while at < len(firsts):
        end = max(at + 1, int(np.searchsorted(before[firsts], before[firsts[at]] + STEP)))
        part = slice(firsts[at], firsts[end] if end < len(firsts) else len(users))
        user, size = users[part].astype(np.int64) - at, sizes[part]
        places = np.arange(size.sum()) + np.repeat(starts[row[part]] - np.cumsum(size) + size, size)
        cells = np.repeat(user * width, size) + others[places]
        taken = (user * width + own[part])[is_candidate[part]]
        found, scores = _best_cells(cells, values[places], taken, end - at, width, k)
        out.append((found // width + at, candidates[found % width], scores))
        at = end
    who, what, scores = (np.concatenate(column) for column in zip(*out))
    return pa.table({"user_id": listeners.dictionary.take(pa.array(who)), "playlist_id": what, "score": scores / 10**DIGITS})


def playlist_recommendations(listens: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` playlists per listener, not heard yet, that are most similar to all those heard.

    Two playlists are as similar as the cosine of their listeners:
    n(both) / sqrt(n(one) * n(other)).  Ties go to the smaller playlist.
    Blocks of listeners meet blocks of candidates, and each pair of blocks
    hands on only the best candidates, not a row for every listener, playlist
    heard and candidate.
    """
    heard = cut_lineage(listens.select("user_id", "playlist_id").distinct(), "heard")
    sizes = heard.groupBy("playlist_id").agg(F.count("*").alias("n"))
    others = sizes.select(F.col("playlist_id").alias("other"), F.col("n").alias("n_other"))
    alike = heard_together(heard).join(sizes, "playlist_id").join(others, "other")
    similarity = F.round(F.col("both") / F.sqrt(F.col("n").cast("double") * F.col("n_other")) * UNIT).cast("long")
    alike = cut_lineage(alike.select("playlist_id", "other", similarity.alias("similarity")), "similarities")
    alike = alike.union(alike.select("other", "playlist_id", "similarity"))

    parts, lists = max(1, -(-heard.count() // HEARD_ROWS)), max(1, -(-alike.count() // SIMILAR_ROWS))
    part, candidates = F.pmod(F.xxhash64("user_id"), F.lit(parts)), F.pmod(F.xxhash64("other"), F.lit(lists))
    every = {n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (parts, lists)}
    sent = heard.where("playlist_id IS NOT NULL").select(part.alias("part"), every[lists].alias("candidates"), "user_id", "playlist_id")
    similar = alike.groupBy(candidates.alias("candidates"), "playlist_id").agg(F.collect_list(F.struct("other", "similarity")).alias("similar"))
    similar = similar.select(every[parts].alias("part"), "candidates", "playlist_id", "similar")

    kinds = dict(heard.dtypes)
    schema = f"user_id {kinds['user_id']}, playlist_id {kinds['playlist_id']}, score double"

    def scored(heard: pa.Table, alike: pa.Table) -> pa.Table:
        if heard.num_rows and alike.num_rows:
            return score_candidates(heard, alike, k)
        return pa.table({"user_id": heard["user_id"][:0], "playlist_id": heard["playlist_id"][:0], "score": pa.array([], pa.float64())})

    pairs = sent.groupBy("part", "candidates").cogroup(similar.groupBy("part", "candidates"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "playlist_id")
    ranked = pairs.applyInArrow(scored, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "playlist_id", "score")


def playlist_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return playlist_recommendations(read_table(spark, data_dir, "listens"))


PLAYLIST_RECOMMENDATIONS_SQL = """
WITH heard AS (SELECT DISTINCT user_id, playlist_id FROM listens),
n AS (SELECT playlist_id, count(*) AS n FROM heard GROUP BY 1),
pair AS (SELECT a.playlist_id AS p, b.playlist_id AS q, count(*) AS n FROM heard a JOIN heard b USING (user_id)
         WHERE a.playlist_id <> b.playlist_id GROUP BY 1, 2),
alike AS (SELECT p, q, pair.n / sqrt(np.n * nq.n::DOUBLE) AS s FROM pair
          JOIN n np ON np.playlist_id = p JOIN n nq ON nq.playlist_id = q),
scores AS (SELECT user_id, q AS playlist_id, round(sum(s), 6) AS score FROM heard JOIN alike ON playlist_id = p GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, playlist_id) AS rank
           FROM scores ANTI JOIN heard USING (user_id, playlist_id) WHERE score > 0)
SELECT user_id, CAST(rank AS INTEGER) AS rank, playlist_id, score FROM ranked WHERE rank <= 10
"""
