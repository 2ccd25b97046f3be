"""Listener analytics for an audio-book and podcast app.

A cohort is a set of listens by profiled users of one tier and chosen
marketing segments.  From it come the category mix per gender group, the
Pareto sub-categories, the journey flow graph (first touch of each category,
step by step) and the per-segment box statistics.

Dimension tables (profiles, segments) are joined to each other first, since
both hold one row per user, and the result is joined to the listens once.  The
join strategy is left to adaptive execution: it broadcasts a side only when
the runtime size of that side is under the broadcast threshold, and splits
skewed user partitions of the listens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.dates import parse_timestamp, seconds_between
from eventlens.operators.reshape import crosstab
from eventlens.operators.stats import approx_quantiles, box_stats, exact_quantiles
from eventlens.operators.windows import pareto_cut, share_of_group
from eventlens.session import read_table
from eventlens.sources.catalog import query_view

LISTEN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
QUANTILE_PROBS = (0.25, 0.5, 0.75, 0.99)


def cohort_activity(
    listens: DataFrame,
    profiles: DataFrame,
    segments: DataFrame,
    tier: str = "free",
    labels: Sequence[str] | None = None,
    min_minutes: float = 1.0,
) -> DataFrame:
    """Listens longer than ``min_minutes`` by profiled users of ``tier`` and ``labels``."""
    seg = segments.where(F.lower(F.trim(F.col("type_user"))) == tier.lower())
    if labels is not None:
        seg = seg.where(F.col("main_cluster_description").isin(list(labels)))
    users = seg.select("user_id", "type_user", "main_cluster_id", "main_cluster_description").join(
        profiles.select("user_id", "gender"), "user_id", "inner"
    )
    long_listens = listens.where(F.col("actual_minutes") > F.lit(min_minutes)).select(
        "user_id", "playlist_id", "playlist_name", "category", "sub_category", "actual_minutes", "datetime"
    )
    return long_listens.join(users, "user_id", "inner").select(
        "user_id",
        "playlist_id",
        "playlist_name",
        "category",
        "sub_category",
        "actual_minutes",
        "datetime",
        "gender",
        "type_user",
        "main_cluster_id",
        "main_cluster_description",
    )


def gender_group(gender: str = "gender"):
    """female and male as stored; other and no information merge into Other; else NULL."""
    g = F.col(gender)
    return F.when(g.isin("female", "male"), g).when(g.isin("other", "no information"), F.lit("Other"))


def mix(cohort: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Minutes and share of the gender group's minutes for each combination of ``levels``."""
    grouped = (
        cohort.withColumn("gender_group", gender_group())
        .where(F.col("gender_group").isNotNull())
        .groupBy("gender_group", *levels)
        .agg(F.sum("actual_minutes").alias("minutes"))
    )
    return grouped.withColumn("share_pct", share_of_group("minutes", ["gender_group"]))


GENDER_GROUPS = ("female", "male", "Other")


def category_gender_share(cohort: DataFrame) -> DataFrame:
    """Category rows by gender-group columns: each group's percentage of its own minutes.

    The wide layout of ``mix(cohort, ["category"])``; the group columns are
    fixed, so the pivot needs no pass to discover them.  Missing cells are 0.
    """
    return crosstab(mix(cohort, ["category"]), "category", "gender_group", GENDER_GROUPS,
                    F.first("share_pct"), fill=0.0)


def subcategory_weights(listens: DataFrame) -> DataFrame:
    return listens.groupBy("sub_category").agg(F.sum("actual_minutes").alias("weight"))


def pareto_subcategories(listens: DataFrame, share: float = 0.8, extra: int = 1) -> DataFrame:
    """Sub-categories carrying ``share`` of all listening minutes, plus ``extra`` beyond the cut."""
    return pareto_cut(subcategory_weights(listens), "sub_category", "weight", share, extra)


def top_category_mix(cohort: DataFrame, kept: DataFrame) -> DataFrame:
    """Gender mix over the kept sub-categories only, shares rescaled to 100 per group."""
    sub = mix(cohort, ["category", "sub_category"]).join(kept.select("sub_category"), "sub_category", "left_semi")
    grouped = sub.groupBy("gender_group", "sub_category").agg(F.sum("minutes").alias("minutes"))
    return grouped.withColumn("share_pct", share_of_group("minutes", ["gender_group"]))


def listen_time(listens: DataFrame):
    """Listen time from ``datetime``, else from ``date`` and ``time``; NULL when neither parses."""
    return F.coalesce(
        parse_timestamp("datetime", LISTEN_TIME_FORMAT),
        parse_timestamp(F.concat_ws(" ", F.col("date"), F.col("time")), LISTEN_TIME_FORMAT),
    )


def journey_steps(listens: DataFrame, categories: Sequence[str] | None = None, max_step: int = 8) -> DataFrame:
    """First touch of each category per user, ordered into steps with the next category.

    The per-(user, category) minimum is a partial aggregate, so the ordered
    window afterwards sees one row per category a user touched.
    """
    firsts = (
        listens.select("user_id", "category", listen_time(listens).alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy("user_id", "category")
        .agg(F.min("t").alias("first_at"))
    )
    order = Window.partitionBy("user_id").orderBy("first_at", "category")
    steps = firsts.select(
        "user_id",
        F.row_number().over(order).cast("int").alias("step"),
        "category",
        "first_at",
        F.lead("category").over(order).alias("next_category"),
        F.lead("first_at").over(order).alias("next_at"),
    )
    steps = steps.where((F.col("step") <= max_step) & F.col("next_category").isNotNull())
    if categories is not None:
        steps = steps.where(F.col("category").isin(list(categories)))
    return steps.withColumn("gap_seconds", seconds_between("first_at", "next_at").cast("bigint"))


def journey_transitions(steps: DataFrame) -> DataFrame:
    """Users and mean gap per (step, category, next category): one aggregate of the steps."""
    return steps.groupBy("step", "category", "next_category").agg(
        F.count(F.lit(1)).alias("users"), F.avg("gap_seconds").alias("mean_gap_seconds")
    )


def journey_nodes(transitions: DataFrame) -> DataFrame:
    """Every (step, category) at either end of a transition, numbered from 0.

    Built from the aggregated transitions, so the numbering window runs over
    the distinct node set, bounded by steps times categories, not by users.
    """
    ends = transitions.select("step", "category").union(
        transitions.select((F.col("step") + 1).cast("int").alias("step"), F.col("next_category").alias("category"))
    ).distinct()
    return ends.select(
        (F.row_number().over(Window.orderBy("step", "category")) - 1).cast("int").alias("node_id"), "step", "category"
    )


def journey_links(transitions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each transition with the node ids of its source and target."""
    src = nodes.select(F.col("node_id").alias("source"), "step", "category")
    dst = nodes.select(
        F.col("node_id").alias("target"),
        (F.col("step") - 1).cast("int").alias("step"),
        F.col("category").alias("next_category"),
    )
    joined = transitions.join(src, ["step", "category"], "inner").join(dst, ["step", "next_category"], "inner")
    return joined.select("source", "target", "step", "category", "next_category", "users", "mean_gap_seconds")


def minutes_per_listener(listens: DataFrame) -> DataFrame:
    return listens.groupBy("user_id").agg(F.sum("actual_minutes").alias("minutes"))


def segment_box_stats(listens: DataFrame, segments: DataFrame) -> DataFrame:
    """Box-plot numbers of listening minutes per listener for each segment."""
    per_user = minutes_per_listener(listens).join(segments.select("user_id", "main_cluster_id"), "user_id", "inner")
    stats = box_stats(per_user, "minutes", ["main_cluster_id"])
    return stats.select(
        "main_cluster_id",
        F.col("count").alias("listeners"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "outliers",
    )


def friends_by_age(profiles: DataFrame) -> DataFrame:
    """Mean followed-friend count per age (NULL ages left out)."""
    return (
        profiles.where(F.col("age").isNotNull())
        .groupBy("age")
        .agg(F.avg("friends").alias("mean_friends"), F.count(F.lit(1)).alias("listeners"))
    )


RESPONDENTS_BY_COUNTRY_VIEW_SQL = """
SELECT country, count(*) AS listeners
FROM listener_profiles
WHERE age IS NOT NULL AND age < {below_age}
GROUP BY country
"""


def respondents_by_country(profiles: DataFrame, below_age: int = 40) -> DataFrame:
    """Listeners under ``below_age`` per country, answered in SQL over a temporary view."""
    return query_view(profiles, "listener_profiles", RESPONDENTS_BY_COUNTRY_VIEW_SQL.format(below_age=int(below_age)))


# ---------------------------------------------------------------- jobs


def _cohort(spark: SparkSession, data_dir: str, tier: str = "free") -> DataFrame:
    return cohort_activity(
        read_table(spark, data_dir, "listens"),
        read_table(spark, data_dir, "listener_profiles"),
        read_table(spark, data_dir, "listener_segments"),
        tier=tier,
    )


def cohort_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir)


def category_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix(_cohort(spark, data_dir), ["category"])


def category_gender_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_gender_share(_cohort(spark, data_dir))


def subcategory_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix(_cohort(spark, data_dir), ["category", "sub_category"])


def pareto_subcategories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto_subcategories(read_table(spark, data_dir, "listens"))


def top_category_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = pareto_subcategories(read_table(spark, data_dir, "listens"))
    return top_category_mix(_cohort(spark, data_dir), kept)


def journey_steps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return journey_steps(read_table(spark, data_dir, "listens"))


def journey_nodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return journey_nodes(journey_transitions(journey_steps(read_table(spark, data_dir, "listens"))))


def journey_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    transitions = journey_transitions(journey_steps(read_table(spark, data_dir, "listens")))
    return journey_links(transitions, journey_nodes(transitions))


def listen_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_quantiles(read_table(spark, data_dir, "listens"), "actual_minutes", QUANTILE_PROBS)


def approx_listen_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(read_table(spark, data_dir, "listens"), "actual_minutes", QUANTILE_PROBS)


def segment_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_box_stats(read_table(spark, data_dir, "listens"), read_table(spark, data_dir, "listener_segments"))


def friends_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends_by_age(read_table(spark, data_dir, "listener_profiles"))


def respondents_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return respondents_by_country(read_table(spark, data_dir, "listener_profiles"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COHORT = """
cohort AS (
  SELECT l.user_id, l.playlist_id, l.playlist_name, l.category, l.sub_category, l.actual_minutes, l.datetime,
         p.gender, s.type_user, s.main_cluster_id, s.main_cluster_description
  FROM listens l
  JOIN listener_segments s ON l.user_id = s.user_id
  JOIN listener_profiles p ON l.user_id = p.user_id
  WHERE l.actual_minutes > 1 AND lower(trim(s.type_user)) = 'free'),
grouped AS (
  SELECT *, CASE WHEN gender IN ('female', 'male') THEN gender
                 WHEN gender IN ('other', 'no information') THEN 'Other' END AS gender_group
  FROM cohort)"""

COHORT_ACTIVITY_SQL = f"WITH {_COHORT}\nSELECT * FROM cohort"

CATEGORY_MIX_SQL = f"""
WITH {_COHORT},
m AS (SELECT gender_group, category, sum(actual_minutes) AS minutes FROM grouped
      WHERE gender_group IS NOT NULL GROUP BY gender_group, category)
SELECT gender_group, category, minutes, 100.0 * minutes / sum(minutes) OVER (PARTITION BY gender_group) AS share_pct FROM m
"""

CATEGORY_GENDER_SHARE_SQL = f"""
WITH {_COHORT},
m AS (SELECT gender_group, category, sum(actual_minutes) AS minutes FROM grouped
      WHERE gender_group IS NOT NULL GROUP BY gender_group, category),
s AS (SELECT gender_group, category, 100.0 * minutes / sum(minutes) OVER (PARTITION BY gender_group) AS share_pct FROM m)
SELECT category,
       coalesce(max(CASE WHEN gender_group = 'female' THEN share_pct END), 0.0) AS female,
       coalesce(max(CASE WHEN gender_group = 'male' THEN share_pct END), 0.0) AS male,
       coalesce(max(CASE WHEN gender_group = 'Other' THEN share_pct END), 0.0) AS "Other"
FROM s GROUP BY category
"""

SUBCATEGORY_MIX_SQL = f"""
WITH {_COHORT},
m AS (SELECT gender_group, category, sub_category, sum(actual_minutes) AS minutes FROM grouped
      WHERE gender_group IS NOT NULL GROUP BY gender_group, category, sub_category)
SELECT gender_group, category, sub_category, minutes,
       100.0 * minutes / sum(minutes) OVER (PARTITION BY gender_group) AS share_pct FROM m
"""

_PARETO = """
w AS (SELECT sub_category, sum(actual_minutes) AS weight FROM listens GROUP BY sub_category),
r AS (SELECT sub_category, weight,
             CAST(row_number() OVER (ORDER BY weight DESC, sub_category) AS INTEGER) AS rank,
             coalesce(sum(weight) OVER (ORDER BY weight DESC, sub_category ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING), 0) AS before,
             sum(weight) OVER (ORDER BY weight DESC, sub_category ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
             sum(weight) OVER () AS total
      FROM w),
kept AS (SELECT sub_category, weight, rank, upto / total AS cum_share FROM r WHERE before < 0.8 * total)"""

PARETO_SUBCATEGORIES_SQL = f"WITH {_PARETO}\nSELECT * FROM kept"

TOP_CATEGORY_MIX_SQL = f"""
WITH {_COHORT}, {_PARETO},
m AS (SELECT gender_group, sub_category, sum(actual_minutes) AS minutes FROM grouped
      WHERE gender_group IS NOT NULL AND sub_category IN (SELECT sub_category FROM kept)
      GROUP BY gender_group, sub_category)
SELECT gender_group, sub_category, minutes, 100.0 * minutes / sum(minutes) OVER (PARTITION BY gender_group) AS share_pct FROM m
"""

_STEPS = """
t AS (SELECT user_id, category,
             coalesce(try_strptime(datetime, '%Y-%m-%d %H:%M:%S'),
                      try_strptime(concat_ws(' ', date, time), '%Y-%m-%d %H:%M:%S')) AS ts
      FROM listens),
f AS (SELECT user_id, category, min(ts) AS first_at FROM t WHERE ts IS NOT NULL GROUP BY user_id, category),
o AS (SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS step, category, first_at,
             lead(category) OVER w AS next_category, lead(first_at) OVER w AS next_at
      FROM f WINDOW w AS (PARTITION BY user_id ORDER BY first_at, category)),
steps AS (SELECT *, CAST(date_diff('second', first_at, next_at) AS BIGINT) AS gap_seconds
          FROM o WHERE step <= 8 AND next_category IS NOT NULL),
ends AS (SELECT step, category FROM steps UNION SELECT step + 1, next_category FROM steps),
nodes AS (SELECT CAST(row_number() OVER (ORDER BY step, category) - 1 AS INTEGER) AS node_id, step, category FROM ends)"""

JOURNEY_STEPS_SQL = f"WITH {_STEPS}\nSELECT * FROM steps"

JOURNEY_NODES_SQL = f"WITH {_STEPS}\nSELECT * FROM nodes"

JOURNEY_LINKS_SQL = f"""
WITH {_STEPS},
l AS (SELECT step, category, next_category, CAST(count(*) AS BIGINT) AS users, avg(gap_seconds) AS mean_gap_seconds
      FROM steps GROUP BY step, category, next_category)
SELECT s.node_id AS source, d.node_id AS target, l.step, l.category, l.next_category, l.users, l.mean_gap_seconds
FROM l JOIN nodes s ON s.step = l.step AND s.category = l.category
       JOIN nodes d ON d.step = l.step + 1 AND d.category = l.next_category
"""

LISTEN_QUANTILES_SQL = """
WITH q AS (SELECT quantile_cont(actual_minutes, [0.25, 0.5, 0.75, 0.99]) AS v FROM listens)
SELECT p.prob, q.v[p.i] AS value
FROM q, (VALUES (0.25, 1), (0.5, 2), (0.75, 3), (0.99, 4)) AS p(prob, i)
"""

SEGMENT_BOX_STATS_SQL = """
WITH per AS (
  SELECT s.main_cluster_id, m.minutes
  FROM (SELECT user_id, sum(actual_minutes) AS minutes FROM listens GROUP BY user_id) m
  JOIN listener_segments s ON m.user_id = s.user_id
  WHERE m.minutes IS NOT NULL),
q AS (SELECT main_cluster_id, CAST(count(*) AS BIGINT) AS listeners,
             quantile_cont(minutes, 0.25) AS q1, quantile_cont(minutes, 0.5) AS median, quantile_cont(minutes, 0.75) AS q3
      FROM per GROUP BY main_cluster_id)
SELECT q.main_cluster_id, q.listeners, q.q1, q.median, q.q3,
       min(CASE WHEN per.minutes >= q.q1 - 1.5 * (q.q3 - q.q1) THEN per.minutes END) AS lower_whisker,
       max(CASE WHEN per.minutes <= q.q3 + 1.5 * (q.q3 - q.q1) THEN per.minutes END) AS upper_whisker,
       CAST(count_if(per.minutes < q.q1 - 1.5 * (q.q3 - q.q1) OR per.minutes > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN per ON q.main_cluster_id = per.main_cluster_id
GROUP BY q.main_cluster_id, q.listeners, q.q1, q.median, q.q3
"""

FRIENDS_BY_AGE_SQL = """
SELECT age, avg(friends) AS mean_friends, CAST(count(*) AS BIGINT) AS listeners
FROM listener_profiles WHERE age IS NOT NULL GROUP BY age
"""

RESPONDENTS_BY_COUNTRY_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS listeners
FROM listener_profiles WHERE age IS NOT NULL AND age < 40 GROUP BY country
"""
