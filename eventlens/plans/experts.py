"""Ranking the people of the Q&A site by whom they answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.community import normalize_answers, normalize_questions, read_answers, read_questions
from eventlens.session import cut_lineage

PASSED_ON = 0.85
STEPS_PER_TABLE = 5


def answer_links(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Who answered whom, and how often: answers to stored questions of another known owner."""
    asked = normalize_questions(questions).select(F.col("id").alias("parent_id"), F.col("owner_user_id").alias("asker"))
    given = normalize_answers(answers).select("parent_id", F.col("owner_user_id").alias("answerer"))
    pairs = given.join(asked, "parent_id").where("asker <> answerer")
    return pairs.groupBy("asker", "answerer").agg(F.count("*").alias("answers"))


def rank_experts(links: DataFrame, passed_on: float = PASSED_ON, tolerance: float = 5e-5) -> DataFrame:
    """People with the answers they gave and their rank; ranks add up to 1.

    Everyone starts with one unit and passes a share of what arrives to those
    who answered them, in proportion to their answers.  A person's rank is
    the share of all that ever arrived at them.  What people without an answer
    would hand to everybody changes all ranks by one factor, so it needs no
    step of its own.  It ends when the last arrivals are below ``tolerance``
    of what each person has; the number of steps depends on ``passed_on``, not
    on the number of people.
    """
    links = cut_lineage(links, "answer_links")
    sums = links.groupBy("asker").agg(F.sum("answers").alias("all_answers"))
    shares = links.join(sums, "asker").select("asker", "answerer", (F.col("answers") * passed_on / F.col("all_answers")).alias("share"))
    shares = cut_lineage(shares, "answer_shares")
    given = links.select(F.col("answerer").alias("user_id"), "answers").unionByName(links.select(F.col("asker").alias("user_id"), F.lit(0).alias("answers")))
    given = cut_lineage(given.groupBy("user_id").agg(F.sum("answers").alias("answers")), "answers_given")

    people = given.select("user_id", F.lit(1.0).alias("arrived"), F.lit(1.0).alias("total"))
    while True:
        for _ in range(STEPS_PER_TABLE):
            passed = shares.join(people, F.col("asker") == F.col("user_id")).groupBy("answerer").agg(F.sum(F.col("share") * F.col("arrived")).alias("passed"))
            arrived = F.coalesce("passed", F.lit(0.0))
            people = people.join(passed, F.col("user_id") == F.col("answerer"), "left").select("user_id", arrived.alias("arrived"), (F.col("total") + arrived).alias("total"))
        people = cut_lineage(people, "expert_ranks")
        newest, total = people.agg(F.max(F.col("arrived") / F.col("total")), F.sum("total")).first()
        if not newest or newest <= tolerance:
            return given.join(people, "user_id").select("user_id", "answers", (F.col("total") / F.lit(total)).alias("rank"))


def expert_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experts among all who asked or answered: those who answer people of high rank."""
    return rank_experts(answer_links(read_questions(spark, data_dir), read_answers(spark, data_dir)))
