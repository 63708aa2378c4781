"""Change history: the polls at which a record's content actually changed.

Per id, the copies are reduced to one row per poll (the one the silver order
ranks first within that poll), ordered by time and compared with their
predecessor. All three windows partition by ``id`` alone, so Spark shuffles
once and reuses that partitioning for the later windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.columns import changed_columns, col, utc_date
from refinery.operators.asof import as_of_join
from refinery.operators.joins import hot_keys
from refinery.operators.quality import clean_rows
from refinery.operators.versions import latest_with_keys_present, order_for
from refinery.plans.entities import COMMENTS, ENTITIES, POSTS, Entity
from refinery.plans.silver import CLEAN_COMMENTS_SQL, RANKED_POSTS_SQL


def polls(df: DataFrame, entity: Entity) -> DataFrame:
    """One row per (id, ingestion_time), non-NULL both, ordered within id by time, with its predecessor.

    Adds ``_first`` (the id's first poll) and ``prev_<col>`` for every payload column.
    """
    df = df.filter(F.col("id").isNotNull() & F.col("ingestion_time").isNotNull())
    within_poll = [F.col("ingestion_time").asc()] + [col(c).asc_nulls_last() for c in entity.tiebreak] + [
        F.col("ingestion_date").asc_nulls_last()]
    w = Window.partitionBy("id").orderBy(*within_poll)
    one = (df.withColumn("_prev_time", F.lag("ingestion_time").over(w))
           .filter(F.col("_prev_time").isNull() | (F.col("_prev_time") != F.col("ingestion_time")))
           .drop("_prev_time"))
    by_time = Window.partitionBy("id").orderBy("ingestion_time")
    out = one.withColumn("_first", F.row_number().over(by_time) == 1)
    for c in entity.tiebreak:
        out = out.withColumn("prev_" + c, F.lag(col(c)).over(by_time))
    return out


def _change_history(df: DataFrame, entity: Entity) -> DataFrame:
    p = polls(df, entity)
    changed = F.when(F.col("_first"), F.lit("created")).otherwise(changed_columns(entity.tiebreak, "prev_"))
    out = p.withColumn("changed", changed).filter(F.col("changed") != "")
    return out.select("id", "ingestion_time",
                      F.row_number().over(Window.partitionBy("id").orderBy("ingestion_time")).alias("version_no"),
                      "changed")


def post_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Polls at which a post was created or its userId, title, body or tag changed."""
    return _change_history(POSTS.bronze(spark, folder), POSTS)


def comment_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Polls at which a comment was created or its postId, name, email or body changed."""
    return _change_history(COMMENTS.bronze(spark, folder), COMMENTS)


def moved_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive polls between which a comment's postId changed from one post to another."""
    p = polls(COMMENTS.bronze(spark, folder), COMMENTS)
    moved = F.col("prev_postId").isNotNull() & F.col("postId").isNotNull() & (
        F.col("prev_postId") != F.col("postId"))
    return p.filter(moved).select("id", "ingestion_time", F.col("prev_postId").alias("from_post"),
                                  F.col("postId").alias("to_post"))


def daily_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and UTC day: ids seen first, versions that changed, and unchanged re-polls."""
    parts = []
    for entity in ENTITIES:
        p = polls(entity.bronze(spark, folder), entity)
        differs = changed_columns(entity.tiebreak, "prev_") != ""
        kind = F.when(F.col("_first"), F.lit("new")).when(differs, F.lit("changed")).otherwise(F.lit("unchanged"))
        parts.append(p.select(utc_date(F.col("ingestion_time")).alias("day"), kind.alias("kind"))
                     .groupBy("day").agg(F.count(F.when(F.col("kind") == "new", 1)).alias("new_ids"),
                                         F.count(F.when(F.col("kind") == "changed", 1)).alias("changed"),
                                         F.count(F.when(F.col("kind") == "unchanged", 1)).alias("unchanged"))
                     .select(F.lit(entity.name).alias("entity"), "day", "new_ids", "changed", "unchanged"))
    return parts[0].unionByName(parts[1])


def post_timeline(posts: DataFrame) -> DataFrame:
    """The post version in force from each poll on: ``id, seen_at, title, body`` and whether the latest one reads differently.

    Copies are trimmed to one for each id and poll before anything else, so no id has more rows than there were polls.
    """
    timed = posts.filter(F.col("ingestion_time").isNotNull())
    order = order_for(timed, ("id", "ingestion_time"), [c for c in POSTS.payload if c != "id"])
    seen = latest_with_keys_present(timed, order).select("id", F.col("ingestion_time").alias("seen_at"), "title", "body")
    newest = seen.groupBy("id").agg(F.max_by(F.struct("title", "body"), "seen_at").alias("_now"))
    differs = ~(F.col("title").eqNullSafe(F.col("_now.title")) & F.col("body").eqNullSafe(F.col("_now.body")))
    return seen.join(newest, "id").withColumn("differs_now", differs).drop("_now")


def comment_post_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean comment with its post's text when the comment was first seen, and whether the post has changed since."""
    bronze = COMMENTS.bronze(spark, folder)
    first_seen = bronze.filter("id is not null").groupBy("id").agg(F.min("ingestion_time").alias("first_seen"))
    comments = clean_rows(bronze, COMMENTS.keys, COMMENTS.payload).select("id", "postId").join(first_seen, "id")
    joined = as_of_join(comments, post_timeline(POSTS.bronze(spark, folder)), "postId", "id", "first_seen", "seen_at",
                        hot_keys(bronze, "postId"), out="_post")
    return joined.select("id", "postId", "first_seen", F.col("_post.seen_at").alias("post_seen_at"),
                         F.col("_post.title").alias("post_title"), F.col("_post.body").alias("post_body"), "_post.differs_now")


# Expected-result SQL (DuckDB dialect) over the landed tables, used by the tests.
def _polls_sql(table: str, payload: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in payload)
    lags = ", ".join(f"lag({c}) OVER (PARTITION BY id ORDER BY ingestion_time) AS prev_{c}" for c in payload)
    return f"""
SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_time) = 1 AS is_first, {lags}
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, ingestion_time
                                                  ORDER BY {order}, ingestion_date ASC NULLS LAST) AS k
                     FROM {table} WHERE id IS NOT NULL AND ingestion_time IS NOT NULL) WHERE k = 1)"""


def _changed_sql(payload: list[str]) -> str:
    parts = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in payload)
    return f"concat_ws(',', {parts})"


def _history_sql(table: str, payload: list[str]) -> str:
    return f"""
SELECT id, ingestion_time, CAST(row_number() OVER (PARTITION BY id ORDER BY ingestion_time) AS INTEGER)
         AS version_no, changed
FROM (SELECT id, ingestion_time, CASE WHEN is_first THEN 'created' ELSE {_changed_sql(payload)} END AS changed
      FROM ({_polls_sql(table, payload)}))
WHERE changed <> ''"""


POST_CHANGE_HISTORY_SQL = _history_sql("post_versions", list(POSTS.tiebreak))
COMMENT_CHANGE_HISTORY_SQL = _history_sql("comment_versions", list(COMMENTS.tiebreak))

MOVED_COMMENTS_SQL = f"""
SELECT id, ingestion_time, prev_postId AS from_post, postId AS to_post
FROM ({_polls_sql("comment_versions", list(COMMENTS.tiebreak))})
WHERE prev_postId IS NOT NULL AND postId IS NOT NULL AND prev_postId <> postId
"""


def _churn_sql(entity: str, table: str, payload: list[str]) -> str:
    return f"""
SELECT '{entity}' AS entity, CAST(timezone('UTC', ingestion_time) AS DATE) AS day,
       count(*) FILTER (WHERE is_first) AS new_ids,
       count(*) FILTER (WHERE NOT is_first AND {_changed_sql(payload)} <> '') AS changed,
       count(*) FILTER (WHERE NOT is_first AND {_changed_sql(payload)} = '') AS unchanged
FROM ({_polls_sql(table, payload)}) GROUP BY 2"""


DAILY_CHURN_SQL = (_churn_sql("posts", "post_versions", list(POSTS.tiebreak)) + " UNION ALL "
                   + _churn_sql("comments", "comment_versions", list(COMMENTS.tiebreak)))

COMMENT_POST_AS_OF_SQL = f"""
WITH p AS ({RANKED_POSTS_SQL}),
     c AS (SELECT c.id, c.postId, s.first_seen FROM ({CLEAN_COMMENTS_SQL}) c
           JOIN (SELECT id, min(ingestion_time) AS first_seen FROM comment_versions GROUP BY id) s USING (id)),
     held AS (SELECT c.id, min(p.rn) AS rn FROM c JOIN p ON p.id = c.postId AND p.ingestion_time <= c.first_seen GROUP BY c.id)
SELECT c.id, c.postId, c.first_seen, v.ingestion_time AS post_seen_at, v.title AS post_title, v.body AS post_body,
       CASE WHEN v.id IS NOT NULL THEN v.title IS DISTINCT FROM n.title OR v.body IS DISTINCT FROM n.body END AS differs_now
FROM c LEFT JOIN held USING (id) LEFT JOIN p v ON v.id = c.postId AND v.rn = held.rn
       LEFT JOIN p n ON n.id = c.postId AND n.rn = 1
"""
