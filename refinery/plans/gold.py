"""Gold: the three count marts over the clean silver rows.

``publish`` overwrites the three mart tables and logs one audit row with the
``user_activity`` row count. The read-only queries compute the same marts
lazily from bronze through the clean-only path of the silver split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.columns import normalized, utc_date
from refinery.operators import marts
from refinery.operators.joins import hot_keys, lookup_join
from refinery.operators.quality import clean_rows
from refinery.plans.entities import COMMENTS, POSTS
from refinery.plans.silver import CLEAN_COMMENTS_SQL, CLEAN_POSTS_SQL, SilverTables, refine
from refinery.sources.audit import AuditLog
from refinery.sources import tables
from refinery.sources.workspace import Workspace, new_workspace


@dataclass(frozen=True)
class GoldTables:
    user_activity: str
    comments_per_post: str
    user_engagement: str

    @classmethod
    def in_workspace(cls, ws: Workspace) -> "GoldTables":
        return cls(ws.table(marts.USER_ACTIVITY), ws.table(marts.COMMENTS_PER_POST),
                   ws.table(marts.USER_ENGAGEMENT))


def publish(clean_posts: DataFrame, clean_comments: DataFrame, out: GoldTables,
            audit: AuditLog | None) -> None:
    """Build and overwrite the three marts."""

    def work() -> int:
        per_post = marts.comments_per_post(clean_comments)
        n = tables.replace(marts.user_activity(clean_posts), out.user_activity)
        tables.replace(per_post, out.comments_per_post)
        tables.replace(marts.user_engagement(clean_posts, clean_comments, per_post), out.user_engagement)
        return n

    if audit is None:
        work()
        return
    with audit.stage("gold", "gold_aggregation") as run:
        run.count = work()


def read_marts(spark: SparkSession, out: GoldTables) -> DataFrame:
    return marts.long_marts(spark.read.table(out.user_activity), spark.read.table(out.comments_per_post),
                            spark.read.table(out.user_engagement))


def clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    return clean_rows(POSTS.bronze(spark, folder), POSTS.keys, POSTS.payload)


def clean_comments(spark: SparkSession, folder: str) -> DataFrame:
    return clean_rows(COMMENTS.bronze(spark, folder), COMMENTS.keys, COMMENTS.payload)


def gold_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Split both entities into silver tables, then publish the three marts; returns them long."""
    ws = new_workspace(spark, "gold")
    audit = AuditLog(spark, ws.table("audit_log"))
    posts_out = SilverTables.in_workspace(ws, POSTS.name)
    comments_out = SilverTables.in_workspace(ws, COMMENTS.name)
    refine(POSTS.bronze(spark, folder), posts_out, audit, POSTS.name, POSTS.keys, POSTS.payload)
    refine(COMMENTS.bronze(spark, folder), comments_out, audit, COMMENTS.name, COMMENTS.keys, COMMENTS.payload)
    out = GoldTables.in_workspace(ws)
    publish(spark.read.table(posts_out.clean), spark.read.table(comments_out.clean), out, audit)
    return read_marts(spark, out)


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Clean posts per author."""
    return marts.user_activity(clean_posts(spark, folder))


def comments_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Clean comments per post id, whether or not the post is clean."""
    return marts.comments_per_post(clean_comments(spark, folder))


def user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Clean comments received by each author on their clean posts."""
    return marts.user_engagement(clean_posts(spark, folder), clean_comments(spark, folder))


def comment_post_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean comment with its clean post; the post's clashing columns get a ``post_`` prefix."""
    comments = clean_comments(spark, folder)
    posts = clean_posts(spark, folder).select(
        F.col("id").alias("post_id"), "userId", "title", F.col("body").alias("post_body"),
        F.col("ingestion_time").alias("post_ingestion_time"),
        F.col("ingestion_date").alias("post_ingestion_date"), "tag")
    # Hot posts are found on the raw comment scan, which is cheaper than the clean comments.
    hot = hot_keys(COMMENTS.bronze(spark, folder), "postId")
    joined = lookup_join(comments, posts, "postId", "post_id", hot)
    return joined.select(*comments.columns, "post_id", "userId", "title", "post_body",
                         "post_ingestion_time", "post_ingestion_date", "tag")


#: Levels of the engagement cube, by Spark's grouping id of (week, tag).
CUBE_LEVELS = {0: "week_tag", 1: "week", 2: "tag", 3: "all"}


def engagement_facts(spark: SparkSession, folder: str) -> DataFrame:
    """``week, tag, postId, email, comments`` of the clean comments on clean posts.

    A comment belongs to the week in which it was first seen, named by its Monday (UTC); NULL if no copy has a time.
    """
    bronze = COMMENTS.bronze(spark, folder)
    first_seen = bronze.filter("id is not null").groupBy("id").agg(F.min("ingestion_time").alias("_first"))
    comments = clean_comments(spark, folder).select("id", "postId", normalized("email").alias("email")).join(first_seen, "id")
    posts = clean_posts(spark, folder).select(F.col("id").alias("_post"), normalized("tag").alias("tag"))
    joined = lookup_join(comments, posts, "postId", "_post", hot_keys(bronze, "postId"))
    week = F.date_sub(F.next_day(utc_date(F.col("_first")), "Mon"), 7)
    return joined.groupBy(week.alias("week"), "tag", "postId", "email").agg(F.count(F.lit(1)).alias("comments"))


def cube_engagement(facts: DataFrame) -> DataFrame:
    """Comments, commented posts and distinct commenters by week and tag, with all subtotals.

    Distinct counts don't add up, so every level counts its own; the facts are
    already merged by post and address, which leaves little to repeat for each level.
    """
    sets = [[F.col("week"), F.col("tag")], [F.col("week")], [F.col("tag")], []]
    cube = facts.groupingSets(sets, F.col("week"), F.col("tag")).agg(
        F.grouping_id().alias("_level"), F.sum("comments").alias("comments"), F.count_distinct("postId").alias("posts"),
        F.count_distinct("email").alias("commenters"))
    names = F.element_at(F.create_map(*[F.lit(x) for pair in CUBE_LEVELS.items() for x in pair]), F.col("_level").cast("int"))
    # Comments without a week count in no weekly group; no comment at all makes no total.
    real = (F.col("comments") > 0) & (F.col("week").isNotNull() | (F.col("_level") >= 2))
    return cube.filter(real).select(names.alias("level"), "week", "tag", "comments", "posts", "commenters")


def engagement_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The mart of comments, posts and commenters by week and tag, with subtotals, written as a gold table."""
    ws = new_workspace(spark, "engagement")
    table = ws.table("engagement_cube")
    with AuditLog(spark, ws.table("audit_log")).stage("gold", "engagement_cube") as run:
        run.count = tables.replace(cube_engagement(engagement_facts(spark, folder)), table)
    return spark.read.table(table)


def marts_from_bronze(posts: DataFrame, comments: DataFrame, post_payload: list[str] | None = None,
                      comment_payload: list[str] | None = None) -> DataFrame:
    """Split two bronze histories keyed on ``id`` and return the three marts over their clean rows, long."""
    return marts.gold_marts(clean_rows(posts, ("id",), post_payload), clean_rows(comments, ("id",), comment_payload))


# Expected-result SQL (DuckDB dialect) over the landed tables, used by the tests.

USER_ACTIVITY_SQL = f"""
SELECT userId, count(*) AS total_posts FROM ({CLEAN_POSTS_SQL}) GROUP BY userId
"""

COMMENTS_PER_POST_SQL = f"""
SELECT postId, count(*) AS total_comments FROM ({CLEAN_COMMENTS_SQL}) GROUP BY postId
"""

USER_ENGAGEMENT_SQL = f"""
SELECT p.userId, count(*) AS comments_received
FROM ({CLEAN_COMMENTS_SQL}) c JOIN ({CLEAN_POSTS_SQL}) p ON c.postId = p.id
GROUP BY p.userId
"""

GOLD_MARTS_SQL = f"""
SELECT 'user_activity' AS mart, userId AS group_id, total_posts AS total FROM ({USER_ACTIVITY_SQL})
UNION ALL SELECT 'comments_per_post', postId, total_comments FROM ({COMMENTS_PER_POST_SQL})
UNION ALL SELECT 'user_engagement', userId, comments_received FROM ({USER_ENGAGEMENT_SQL})
"""

COMMENT_POST_JOIN_SQL = f"""
SELECT c.id, c.postId, c.name, c.email, c.body, c.ingestion_time, c.ingestion_date,
       p.id AS post_id, p.userId, p.title, p.body AS post_body, p.ingestion_time AS post_ingestion_time,
       p.ingestion_date AS post_ingestion_date, p.tag
FROM ({CLEAN_COMMENTS_SQL}) c JOIN ({CLEAN_POSTS_SQL}) p ON c.postId = p.id
"""

ENGAGEMENT_CUBE_SQL = f"""
WITH seen AS (SELECT id, min(ingestion_time) AS first_seen FROM comment_versions GROUP BY id),
     facts AS (SELECT CAST(date_trunc('week', timezone('UTC', first_seen)) AS DATE) AS week,
                      lower(regexp_replace(p.tag, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')) AS tag, c.postId,
                      lower(regexp_replace(c.email, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')) AS email
               FROM ({CLEAN_COMMENTS_SQL}) c JOIN ({CLEAN_POSTS_SQL}) p ON c.postId = p.id JOIN seen ON seen.id = c.id)
SELECT 'week_tag' AS level, week, tag, count(*) AS comments, count(DISTINCT postId) AS posts, count(DISTINCT email) AS commenters
FROM facts WHERE week IS NOT NULL GROUP BY week, tag
UNION ALL SELECT 'week', week, NULL, count(*), count(DISTINCT postId), count(DISTINCT email)
FROM facts WHERE week IS NOT NULL GROUP BY week
UNION ALL SELECT 'tag', NULL, tag, count(*), count(DISTINCT postId), count(DISTINCT email) FROM facts GROUP BY tag
UNION ALL SELECT 'all', NULL, NULL, count(*), count(DISTINCT postId), count(DISTINCT email) FROM facts HAVING count(*) > 0
"""
