"""Reports over a Q&A site's questions and answers.

Questions arrive as an exported document collection: ids and owners as text
with ``NA`` for missing values, dates as ISO text with a literal ``Z``.
Everything is normalised once on input; the reports are aggregates, a top-k
and a running total, each aggregating before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.dates import ISO_ZULU, parse_timestamp
from eventlens.functions.text import extract_matches, url_host
from eventlens.operators.reshape import union_distinct
from eventlens.operators.windows import running_total, top_k
from eventlens.operators.stats import quantiles_by
from eventlens.session import shared_path
from eventlens.sources.catalog import save_bucketed

QUESTIONS_SCHEMA = (
    "id bigint, owner_user_id string, creation_date string, closed_date string, score int, body string"
)
ANSWERS_SCHEMA = "id bigint, parent_id bigint, owner_user_id string, creation_date string, score int"

# Programming-language names counted as whole, case-sensitive tokens.
LANGUAGES = ("Java", "Python", "C++", "C#", "Go", "Ruby", "Javascript", "PHP", "HTML", "CSS", "SQL")

# A link: scheme, then letters, digits or underscore of any script, dots,
# hyphens and percent-escapes.
LINK_PATTERN = r"https?://(?:[\p{L}\p{Nd}_.\-]|%[0-9A-Fa-f]{2})+"


def owner_id(text: Column | str) -> Column:
    """Owner text to bigint: ``NA`` and anything not all digits become NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(QUESTIONS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/questions.parquet")


def read_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ANSWERS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/answers.parquet")


def normalize_questions(questions: DataFrame) -> DataFrame:
    """Missing markers to NULL, owners to bigint, ISO dates to timestamps and dates."""
    created = parse_timestamp("creation_date", ISO_ZULU)
    closed = parse_timestamp("closed_date", ISO_ZULU)
    return questions.select(
        "id",
        owner_id("owner_user_id").alias("owner_user_id"),
        created.alias("creation_ts"),
        created.cast("date").alias("creation_date"),
        closed.alias("closed_ts"),
        closed.cast("date").alias("closed_date"),
        "score",
        "body",
    )


def normalize_answers(answers: DataFrame) -> DataFrame:
    return answers.select(
        "id",
        "parent_id",
        owner_id("owner_user_id").alias("owner_user_id"),
        parse_timestamp("creation_date", ISO_ZULU).cast("date").alias("creation_date"),
        "score",
    )


def keyword_mentions(questions: DataFrame, vocabulary=LANGUAGES, text: str = "body") -> DataFrame:
    """Occurrences of each vocabulary word as an exact white-space-delimited token.

    Tokens are filtered inside each row before exploding, so only matches
    become rows.
    """
    vocab = F.array(*[F.lit(w) for w in vocabulary])
    hits = F.filter(F.split(F.col(text), r"\s+"), lambda t: F.array_contains(vocab, t))
    return (
        questions.select(F.explode(hits).alias("language"))
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def top_domains(questions: DataFrame, k: int = 5, text: str = "body") -> DataFrame:
    """The ``k`` hosts linked most often; matches containing ``...`` are dropped."""
    links = questions.select(F.explode(extract_matches(text, LINK_PATTERN)).alias("link"))
    counts = (
        links.where(~F.col("link").contains("..."))
        .select(url_host("link").alias("host"))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    return top_k(counts, [F.col("links").desc(), F.col("host").asc()], k).select("rank", "host", "links")


def running_score(questions: DataFrame) -> DataFrame:
    """Cumulative score per known owner by creation date, then id."""
    known = questions.where(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull())
    base = known.select("id", "owner_user_id", "creation_date", "score")
    return running_total(base, "owner_user_id", ["creation_date", "id"], "score", "running_score")


def score_in_period(
    questions: DataFrame, start: dt.date = dt.date(2008, 1, 1), end: dt.date = dt.date(2009, 1, 1)
) -> DataFrame:
    """Total score per owner of questions created in ``[start, end]``."""
    return (
        questions.where(F.col("owner_user_id").isNotNull() & F.col("creation_date").between(F.lit(start), F.lit(end)))
        .groupBy("owner_user_id")
        .agg(F.sum("score").cast("bigint").alias("total_score"))
    )


def busy_threads(questions: DataFrame, bucketed_answers: DataFrame, above: int = 5) -> DataFrame:
    """Questions with more than ``above`` answers.

    Answers are counted per parent on the bucketed table (its buckets already
    cluster the parent id, so the count needs no exchange) before the join.
    """
    counts = (
        bucketed_answers.groupBy("parent_id")
        .agg(F.count(F.lit(1)).alias("answer_count"))
        .where(F.col("answer_count") > above)
    )
    joined = questions.join(counts.hint("merge"), questions["id"] == counts["parent_id"], "inner")
    return joined.select("id", "owner_user_id", "creation_date", "answer_count")


def active_users(
    questions: DataFrame, answers: DataFrame, count: int = 50, score: int = 500, same_day: int = 5
) -> DataFrame:
    """Answer owners above any bound: answer count, total answer score, same-day answers.

    One left join supplies the parent's date; one conditional aggregate then
    computes all three measures in a single pass over the answers.
    """
    parents = questions.select(F.col("id").alias("parent_id"), F.col("creation_date").alias("_parent_date"))
    known = answers.where(F.col("owner_user_id").isNotNull())
    joined = known.join(parents, "parent_id", "left")
    per_owner = joined.groupBy("owner_user_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
        F.count_if(F.col("creation_date") == F.col("_parent_date")).alias("same_day_answers"),
    )
    return per_owner.where(
        (F.col("answers") > count) | (F.col("total_score") > score) | (F.col("same_day_answers") > same_day)
    )


def question_response(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per month of asking: questions, those with an answer, and the median hours to the first one."""
    asked = questions.select("id", parse_timestamp("creation_date", ISO_ZULU).alias("asked_at")).where("asked_at IS NOT NULL")
    firsts = answers.select(F.col("parent_id").alias("id"), parse_timestamp("creation_date", ISO_ZULU).alias("answered_at"))
    firsts = firsts.groupBy("id").agg(F.min("answered_at").alias("first_at"))
    hours = F.timestamp_diff("SECOND", F.col("asked_at"), F.col("first_at")) / 3600
    rows = asked.join(firsts, "id", "left").select(F.trunc("asked_at", "month").alias("month"), hours.alias("hours"))
    months = rows.groupBy("month").agg(F.count("*").alias("questions"), F.count("hours").alias("answered"))
    medians = quantiles_by(rows, "hours", [0.5], ["month"]).select("month", F.col("value").alias("median_hours"))
    share = (F.col("answered") / F.col("questions")).alias("answered_share")
    return months.join(medians, "month", "left").select("month", "questions", "answered", share, "median_hours")


def active_answerer_ids(
    questions: DataFrame, answers: DataFrame, count: int = 50, score: int = 500, same_day: int = 5
) -> DataFrame:
    """Owner ids active by any bound, as the distinct union of three single-bound id sets.

    Same-day answers come from an inner join on the parent id and the date.
    This three-pass form checks ``active_users``, which computes the same set
    in one conditional aggregate and should be preferred on large tables.
    """
    known = answers.where(F.col("owner_user_id").isNotNull())
    by_count = known.groupBy("owner_user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > count)
    by_score = known.groupBy("owner_user_id").agg(F.sum("score").alias("s")).where(F.col("s") > score)
    parents = questions.select(F.col("id").alias("parent_id"), F.col("creation_date").alias("_day"))
    same = known.join(
        parents, (known["parent_id"] == parents["parent_id"]) & (known["creation_date"] == parents["_day"]), "inner"
    )
    by_day = same.groupBy("owner_user_id").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") > same_day)
    return union_distinct([t.select("owner_user_id") for t in (by_count, by_score, by_day)])


# ---------------------------------------------------------------- jobs


def normalized_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_questions(read_questions(spark, data_dir))


def keyword_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_mentions(read_questions(spark, data_dir))


def top_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_domains(read_questions(spark, data_dir))


def running_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_score(normalize_questions(read_questions(spark, data_dir)))


def score_in_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_in_period(normalize_questions(read_questions(spark, data_dir)))


def busy_threads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves answers bucketed by parent into 3 buckets, then joins the table read back."""
    location = shared_path(spark, "warehouse", "qa", unique=True)
    database = "qa_" + location.rsplit("/", 1)[-1]
    table = save_bucketed(read_answers(spark, data_dir), database, "answers", "parent_id", 3, location)
    questions = normalize_questions(read_questions(spark, data_dir))
    return busy_threads(questions, table)


def question_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return question_response(read_questions(spark, data_dir), read_answers(spark, data_dir))


def active_answerer_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = normalize_questions(read_questions(spark, data_dir))
    return active_answerer_ids(questions, normalize_answers(read_answers(spark, data_dir)))


def active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = normalize_questions(read_questions(spark, data_dir))
    return active_users(questions, normalize_answers(read_answers(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NORMALIZED = """
nq AS (
  SELECT id,
         CASE WHEN regexp_full_match(owner_user_id, '[0-9]+') THEN TRY_CAST(owner_user_id AS BIGINT) END AS owner_user_id,
         try_strptime(creation_date, '%Y-%m-%dT%H:%M:%SZ') AS creation_ts,
         CAST(try_strptime(creation_date, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS creation_date,
         try_strptime(closed_date, '%Y-%m-%dT%H:%M:%SZ') AS closed_ts,
         CAST(try_strptime(closed_date, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS closed_date,
         score, body
  FROM questions)"""

NORMALIZED_QUESTIONS_SQL = f"WITH {_NORMALIZED}\nSELECT * FROM nq"

KEYWORD_MENTIONS_SQL = """
SELECT tok AS language, CAST(count(*) AS BIGINT) AS mentions
FROM (SELECT unnest(regexp_split_to_array(body, '\\s+')) AS tok FROM questions)
WHERE tok IN ('Java', 'Python', 'C++', 'C#', 'Go', 'Ruby', 'Javascript', 'PHP', 'HTML', 'CSS', 'SQL')
GROUP BY tok
"""

TOP_DOMAINS_SQL = """
WITH m AS (SELECT unnest(regexp_extract_all(body, 'https?://(?:[\\pL\\p{Nd}_.\\-]|%[0-9A-Fa-f]{2})+')) AS link FROM questions),
h AS (SELECT regexp_extract(link, '//(.*)$', 1) AS host FROM m WHERE strpos(link, '...') = 0),
c AS (SELECT host, CAST(count(*) AS BIGINT) AS links FROM h GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY links DESC, host) AS INTEGER) AS rank, host, links
FROM c ORDER BY links DESC, host LIMIT 5
"""

RUNNING_SCORE_SQL = f"""
WITH {_NORMALIZED}
SELECT id, owner_user_id, creation_date, score,
       CAST(sum(score) OVER (PARTITION BY owner_user_id ORDER BY creation_date, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_score
FROM nq WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL
"""

SCORE_IN_PERIOD_SQL = f"""
WITH {_NORMALIZED}
SELECT owner_user_id, CAST(sum(score) AS BIGINT) AS total_score
FROM nq WHERE owner_user_id IS NOT NULL AND creation_date BETWEEN DATE '2008-01-01' AND DATE '2009-01-01'
GROUP BY owner_user_id
"""

BUSY_THREADS_SQL = f"""
WITH {_NORMALIZED},
c AS (SELECT parent_id, CAST(count(*) AS BIGINT) AS answer_count FROM answers GROUP BY parent_id HAVING count(*) > 5)
SELECT nq.id, nq.owner_user_id, nq.creation_date, c.answer_count FROM nq JOIN c ON nq.id = c.parent_id
"""

ACTIVE_USERS_SQL = f"""
WITH {_NORMALIZED},
na AS (
  SELECT parent_id, score,
         CASE WHEN regexp_full_match(owner_user_id, '[0-9]+') THEN TRY_CAST(owner_user_id AS BIGINT) END AS owner_user_id,
         CAST(try_strptime(creation_date, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS creation_date
  FROM answers),
agg AS (
  SELECT na.owner_user_id, CAST(count(*) AS BIGINT) AS answers, CAST(coalesce(sum(na.score), 0) AS BIGINT) AS total_score,
         CAST(count_if(na.creation_date = nq.creation_date) AS BIGINT) AS same_day_answers
  FROM na LEFT JOIN nq ON na.parent_id = nq.id
  WHERE na.owner_user_id IS NOT NULL GROUP BY na.owner_user_id)
SELECT * FROM agg WHERE answers > 50 OR total_score > 500 OR same_day_answers > 5
"""

ACTIVE_ANSWERER_IDS_SQL = "SELECT owner_user_id FROM (" + ACTIVE_USERS_SQL + ")"

QUESTION_RESPONSE_SQL = """
WITH q AS (SELECT id, try_strptime(creation_date, '%Y-%m-%dT%H:%M:%SZ') AS t FROM questions),
a AS (SELECT parent_id AS id, min(try_strptime(creation_date, '%Y-%m-%dT%H:%M:%SZ')) AS f FROM answers GROUP BY 1),
r AS (SELECT date_trunc('month', t)::DATE AS month, datediff('second', t, f) / 3600 AS hours FROM q LEFT JOIN a USING (id) WHERE t IS NOT NULL)
SELECT month, count(*) AS questions, count(hours) AS answered, count(hours) / count(*) AS answered_share, median(hours) AS median_hours
FROM r GROUP BY 1
"""
