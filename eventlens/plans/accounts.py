"""Batch integrity rules for a posting service's users and posts tables.

The single-row rules of the service (required fields, e-mail shape, unique id
and e-mail, existing owner, defaults) are applied to whole batches.  Every
input row gets exactly one outcome: accepted, or rejected with the first rule
it breaks.  Duplicates within a batch keep one row chosen by a total order
(a minimum per key; rows tied on the stated order fall back to the smallest id
or owner), and clashes with rows already stored are anti/semi joins,
so nothing is collected to the driver.  Tables are Parquet folders; a delete
writes a new version of each table next to the old one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import read_table, shared_path

LOAD_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# No white space of any script, such as a no-break space.
EMAIL_SHAPE = r"(?U)^[^@\s]+@[^@\s]*\.[^@\s]*\z"
USERS_SCHEMA = "id bigint, email string, password string, created_at timestamp"
POSTS_SCHEMA = "id bigint, title string, content string, published boolean, created_at timestamp, owner_id bigint"


def _first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        out = F.when(failed, F.lit(name)).otherwise(out)
    return out


def _with_copies(rows: DataFrame) -> DataFrame:
    """One row per group of whole copies, with their number in ``_copies``."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))


def _flag_later(rows: DataFrame, flag: str, key: Column, eligible: Column, order: Sequence[str]) -> DataFrame:
    """Add ``flag``: true for every eligible row but the first (in ``order``) of its key.

    The first row is a minimum per key, which aggregates before its shuffle,
    so rows that share a key need not meet in one task.
    """
    key = F.struct(key)  # so that a missing key counts as one, too
    first = rows.where(eligible).groupBy(key.alias("_key")).agg(F.min(F.struct(*order)).alias("_first"))
    joined = rows.join(first, F.when(eligible, key) == F.col("_key"), "left")
    later = eligible & (F.struct(*order) != F.col("_first"))
    return joined.withColumn(flag, F.coalesce(later, F.lit(False))).drop("_key", "_first")


def _each_copy(rows: DataFrame, reason: Column, eligible: Column) -> DataFrame:
    """Expand copies again: the first has its ``reason``, further copies of an eligible row share its id."""
    rows = rows.withColumn("_reason", reason).withColumn("_eligible", eligible)
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    repeated = F.col("_eligible") & (F.col("_copy") > 1)
    return rows.withColumn("reason", F.when(repeated, F.lit("duplicate_id")).otherwise(F.col("_reason")))


def validate_users(
    batch: DataFrame, existing: DataFrame | None = None, load_time: dt.datetime = LOAD_TIME
) -> DataFrame:
    """Each sign-up with ``accepted`` and ``reason`` (first failed rule); keeps the password column."""
    rows = batch.select(
        "id",
        F.trim("email").alias("email"),
        "password",
        F.coalesce(F.col("created_at"), F.lit(load_time).cast("timestamp")).alias("created_at"),
    )
    missing = F.col("id").isNull() | F.col("email").isNull() | F.col("password").isNull()
    bad_email = ~F.col("email").rlike(EMAIL_SHAPE)
    order = ["created_at", "email", "password", "id"]
    rows = _with_copies(rows)

    if existing is not None:
        ids = existing.select(F.col("id").alias("_eid")).distinct()
        mails = existing.select(F.lower(F.trim("email")).alias("_email_key")).distinct()
        rows = rows.join(ids, rows["id"] == ids["_eid"], "left").withColumn("_id_taken", F.col("_eid").isNotNull())
        rows = rows.withColumn("_email_key", F.lower("email"))
        rows = rows.join(mails.withColumn("_email_taken", F.lit(True)), "_email_key", "left")
        id_taken, email_taken = F.col("_id_taken"), F.coalesce(F.col("_email_taken"), F.lit(False))
    else:
        id_taken = email_taken = F.lit(False)

    rows = rows.withColumn("_valid", ~F.coalesce(missing | bad_email, F.lit(True)))
    rows = _flag_later(rows, "_later_id", F.col("id"), F.col("_valid"), order)
    rows = rows.withColumn("_dup_id", F.col("_valid") & (id_taken | F.col("_later_id")))
    rows = _flag_later(rows, "_later_email", F.lower("email"), F.col("_valid") & ~F.col("_dup_id"), order)
    reason = _first_failure(
        [
            ("missing", missing),
            ("bad_email", F.coalesce(bad_email, F.lit(False))),
            ("duplicate_id", F.col("_dup_id")),
            ("duplicate_email", email_taken | F.col("_later_email")),
        ]
    )
    return _each_copy(rows, reason, F.col("_valid")).select(
        "id", "email", "password", "created_at", F.col("reason").isNull().alias("accepted"), "reason"
    )


def validate_posts(batch: DataFrame, users: DataFrame, load_time: dt.datetime = LOAD_TIME) -> DataFrame:
    """Each post with ``accepted`` and ``reason``; ``users`` holds the accepted user ids."""
    owners = users.select(F.col("id").alias("_owner")).distinct()
    rows = batch.select(
        "id",
        "owner_id",
        "title",
        "content",
        F.coalesce(F.col("published"), F.lit(True)).alias("published"),
        F.coalesce(F.col("created_at"), F.lit(load_time).cast("timestamp")).alias("created_at"),
    ).join(owners, F.col("owner_id") == F.col("_owner"), "left")
    missing = F.col("title").isNull() | F.col("content").isNull() | F.col("owner_id").isNull()
    unknown = F.col("_owner").isNull()
    rows = _with_copies(rows).withColumn("_valid", ~missing & ~unknown)
    order = ["created_at", "title", "content", "owner_id", "published"]
    rows = _flag_later(rows, "_later_id", F.col("id"), F.col("_valid"), order)
    reason = _first_failure([("missing", missing), ("unknown_owner", unknown), ("duplicate_id", F.col("_later_id"))])
    return _each_copy(rows, reason, F.col("_valid")).select(
        "id", "owner_id", "title", "content", "published", "created_at",
        F.col("reason").isNull().alias("accepted"), "reason",
    )


def append_outcome(report: DataFrame, table_path: str, rejects_path: str, columns: Sequence[str]) -> DataFrame:
    """Stage the report once, append accepted rows to the table and write the rejects.

    Returns the staged report, so the outcome returned is the outcome written.
    """
    staging = rejects_path.rstrip("/") + "_report"
    report.write.mode("overwrite").parquet(staging)
    staged = report.sparkSession.read.parquet(staging)
    staged.where("accepted").select(*columns).write.mode("append").parquet(table_path)
    staged.where("NOT accepted").write.mode("overwrite").parquet(rejects_path)
    return staged


def posts_with_owner(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted posts with their owner nested as public fields (never the password)."""
    owner = users.select(
        F.col("id").alias("owner_id"),
        F.struct(F.col("id"), F.col("email"), F.col("created_at")).alias("owner"),
    )
    return posts.join(owner, "owner_id", "inner").select(
        "id", "title", "content", "published", "created_at", "owner"
    )


def cascade_delete(users: DataFrame, posts: DataFrame, user_ids: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """Users without the listed ids, and posts without those users' posts."""
    gone = users.sparkSession.createDataFrame([(int(i),) for i in user_ids], "id bigint")
    kept_users = users.join(gone, "id", "left_anti")
    kept_posts = posts.join(gone.withColumnRenamed("id", "owner_id"), "owner_id", "left_anti")
    return kept_users, kept_posts


def lookup_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer (kind, value) requests by id or exact e-mail, with a found flag."""
    public = users.select("id", "email", "created_at")
    by_id = requests.where(F.col("kind") == "id").join(
        public, F.col("value").try_cast("bigint") == public["id"], "left"
    )
    by_email = requests.where(F.col("kind") == "email").join(public, requests["value"] == public["email"], "left")
    other = requests.where(~F.col("kind").isin("id", "email") | F.col("kind").isNull()).select(
        "kind", "value", F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("timestamp").alias("created_at"),
    )
    cols = ["kind", "value", "id", "email", "created_at"]
    answered = by_id.select(*cols).unionByName(by_email.select(*cols)).unionByName(other)
    return answered.select("kind", "value", F.col("id").isNotNull().alias("found"), "id", "email", "created_at")


# ---------------------------------------------------------------- jobs


def _users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_users(read_table(spark, data_dir, "app_users"))


def _accepted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _users_report(spark, data_dir).where("accepted")


def _accepted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_posts(read_table(spark, data_dir, "app_posts"), _accepted_users(spark, data_dir)).where("accepted")


def validated_user_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates the sign-up batch, appends accepted users and writes the rejects."""
    root = shared_path(spark, "accounts", unique=True)
    staged = append_outcome(_users_report(spark, data_dir), f"{root}/users", f"{root}/user_rejects",
                            ["id", "email", "password", "created_at"])
    return staged.select("id", "email", "created_at", "accepted", "reason")


def validated_post_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates the post batch against accepted users, appends accepted posts, writes rejects."""
    root = shared_path(spark, "accounts", unique=True)
    report = validate_posts(read_table(spark, data_dir, "app_posts"), _accepted_users(spark, data_dir))
    staged = append_outcome(report, f"{root}/posts", f"{root}/post_rejects",
                            ["id", "title", "content", "published", "created_at", "owner_id"])
    return staged.select("id", "owner_id", "title", "published", "created_at", "accepted", "reason")


def posts_with_owner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_with_owner(_accepted_posts(spark, data_dir), _accepted_users(spark, data_dir))


# Users removed by the cascade job; the last id matches no user and has no effect.
DELETED_USERS = (1, 2, 3, -1)


def cascade_delete_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the accepted users and posts, deletes the listed users and their posts."""
    root = shared_path(spark, "accounts", unique=True)
    _accepted_users(spark, data_dir).drop("accepted", "reason").write.parquet(f"{root}/users/v1")
    _accepted_posts(spark, data_dir).drop("accepted", "reason").write.parquet(f"{root}/posts/v1")
    users = spark.read.parquet(f"{root}/users/v1")
    posts = spark.read.parquet(f"{root}/posts/v1")
    kept_users, kept_posts = cascade_delete(users, posts, DELETED_USERS)
    kept_users.write.parquet(f"{root}/users/v2")
    kept_posts.write.parquet(f"{root}/posts/v2")
    return spark.read.parquet(f"{root}/posts/v2").select("id", "owner_id", "title", "published", "created_at")


def lookup_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Looks up every sign-up's id and e-mail, as sent, against the accepted users."""
    batch = read_table(spark, data_dir, "app_users")
    requests = batch.select(F.lit("id").alias("kind"), F.col("id").cast("string").alias("value")).unionByName(
        batch.select(F.lit("email").alias("kind"), F.col("email").alias("value"))
    )
    return lookup_users(_accepted_users(spark, data_dir), requests)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_USERS = """
u0 AS (SELECT id, trim(email) AS email, password, coalesce(created_at, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS created_at
       FROM app_users),
u1 AS (SELECT *, CASE WHEN id IS NULL OR email IS NULL OR password IS NULL THEN 'missing'
                      WHEN NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]*\\.[^@\\s]*') THEN 'bad_email' END AS r1
       FROM u0),
u2 AS (SELECT *, CASE WHEN r1 IS NULL AND row_number() OVER (PARTITION BY id, r1 IS NULL ORDER BY created_at, email, password) > 1
                      THEN 'duplicate_id' END AS r2 FROM u1),
u3 AS (SELECT *, CASE WHEN r1 IS NULL AND r2 IS NULL
                       AND row_number() OVER (PARTITION BY lower(email), r1 IS NULL AND r2 IS NULL ORDER BY created_at, email, password, id) > 1
                      THEN 'duplicate_email' END AS r3 FROM u2),
users AS (SELECT id, email, password, created_at, coalesce(r1, r2, r3) AS reason FROM u3),
ok_users AS (SELECT * FROM users WHERE reason IS NULL),
p0 AS (SELECT p.id, p.owner_id, p.title, p.content, coalesce(p.published, true) AS published,
              coalesce(p.created_at, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS created_at,
              CASE WHEN p.title IS NULL OR p.content IS NULL OR p.owner_id IS NULL THEN 'missing'
                   WHEN p.owner_id NOT IN (SELECT id FROM ok_users) THEN 'unknown_owner' END AS r1
       FROM app_posts p),
p1 AS (SELECT *, CASE WHEN r1 IS NULL AND row_number() OVER (PARTITION BY id, r1 IS NULL ORDER BY created_at, title, content, owner_id, published) > 1
                      THEN 'duplicate_id' END AS r2 FROM p0),
posts AS (SELECT id, owner_id, title, content, published, created_at, coalesce(r1, r2) AS reason FROM p1),
ok_posts AS (SELECT * FROM posts WHERE reason IS NULL)"""

VALIDATED_USER_APPEND_SQL = f"""
WITH {_USERS}
SELECT id, email, created_at, reason IS NULL AS accepted, reason FROM users
"""

VALIDATED_POST_APPEND_SQL = f"""
WITH {_USERS}
SELECT id, owner_id, title, published, created_at, reason IS NULL AS accepted, reason FROM posts
"""

POSTS_WITH_OWNER_SQL = f"""
WITH {_USERS}
SELECT p.id, p.title, p.content, p.published, p.created_at,
       struct_pack(id := u.id, email := u.email, created_at := u.created_at) AS owner
FROM ok_posts p JOIN ok_users u ON p.owner_id = u.id
"""

CASCADE_DELETE_USERS_SQL = f"""
WITH {_USERS}
SELECT id, owner_id, title, published, created_at FROM ok_posts WHERE owner_id NOT IN (1, 2, 3, -1)
"""

LOOKUP_USERS_SQL = f"""
WITH {_USERS},
req AS (SELECT 'id' AS kind, CAST(id AS VARCHAR) AS value FROM app_users
        UNION ALL SELECT 'email', email FROM app_users)
SELECT r.kind, r.value, u.id IS NOT NULL AS found, u.id, u.email, u.created_at
FROM req r LEFT JOIN ok_users u
  ON (r.kind = 'id' AND TRY_CAST(r.value AS BIGINT) = u.id) OR (r.kind = 'email' AND r.value = u.email)
"""
