"""Reports over the bronze history and the silver routing.

All of these are lazy DataFrames over the landed tables. Aggregations run
partial-then-final, top-k lists use Spark's take-ordered operator, and joins
against the (hot) comment side run on per-post aggregates or through the
hot-key split of ``lookup_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.columns import all_present, col, first_failing_rule, normalized
from refinery.operators import marts
from refinery.operators.joins import hot_keys, lookup_join
from refinery.operators.quality import CLEAN, DUPLICATES, QUARANTINE, REASON, ROUTE, split_versions
from refinery.operators.versions import VersionOrder, latest, order_for, rank_versions, route_latest
from refinery.plans.entities import COMMENTS, ENTITIES, POSTS, Entity
from refinery.plans.gold import clean_comments, clean_posts
from refinery.plans.silver import (CLEAN_COMMENTS_SQL, CLEAN_POSTS_SQL, RANKED_COMMENTS_SQL, RANKED_POSTS_SQL,
                                   SILVER_SPLIT_COMMENTS_SQL, SILVER_SPLIT_POSTS_SQL)
from refinery.sources import tables
from refinery.sources.workspace import new_workspace


def _order(df: DataFrame, entity: Entity) -> VersionOrder:
    return order_for(df, entity.keys, entity.payload)


def current_post_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every post id, valid or not; the NULL ids give one row."""
    df = POSTS.bronze(spark, folder)
    return latest(df, _order(df, POSTS))


def _version_rank(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    df = entity.bronze(spark, folder)
    return rank_versions(df, _order(df, entity)).select(*df.columns, "version_rank")


def post_version_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze post row numbered within its id, newest first."""
    return _version_rank(spark, folder, POSTS)


def comment_version_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze comment row numbered within its id, newest first."""
    return _version_rank(spark, folder, COMMENTS)


def _first_version(spark: SparkSession, folder: str, entity: Entity, kept: list[str],
                   rules: list[tuple[str, str]]) -> DataFrame:
    """The first silver design: latest per id over ``kept``, checked on a few columns only."""
    df = entity.bronze(spark, folder).select(*kept)
    payload = [c for c in kept if c not in ("ingestion_time", "ingestion_date")]
    top = latest(df, order_for(df, entity.keys, payload))
    required = [c for c, _ in rules]
    labelled = top.select(*kept, F.when(all_present(required), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
                          .alias(ROUTE), first_failing_rule(rules).alias(REASON))
    ws = new_workspace(spark, f"first_silver_{entity.name}")
    clean_table, quarantine_table = ws.table(f"{entity.name}_clean"), ws.table(f"{entity.name}_quarantine")
    staged = labelled.persist()
    try:
        tables.replace(staged.filter(F.col(ROUTE) == CLEAN).drop(ROUTE, REASON), clean_table)
        tables.append_evolving(staged.filter(F.col(ROUTE) == QUARANTINE).drop(ROUTE), quarantine_table)
    finally:
        staged.unpersist()
    none = F.lit(None).cast("string")
    return (spark.read.table(clean_table).select(*kept, F.lit(CLEAN).alias(ROUTE), none.alias(REASON))
            .unionByName(spark.read.table(quarantine_table).select(*kept, F.lit(QUARANTINE).alias(ROUTE),
                                                                   F.col(REASON))))


def first_version_silver_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest post per id over the fixed columns, validated on id and userId only."""
    kept = ["id", "userId", "title", "body", "ingestion_time", "ingestion_date"]
    return _first_version(spark, folder, POSTS, kept, [("id", "Missing ID"), ("userId", "Missing userId")])


def first_version_silver_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Latest comment per id, validated on id, postId and email only."""
    kept = ["id", "postId", "name", "email", "body", "ingestion_time", "ingestion_date"]
    return _first_version(spark, folder, COMMENTS, kept,
                          [("id", "Missing ID"), ("postId", "Missing postId"), ("email", "Missing email")])


def silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity: bronze rows against clean + quarantine + duplicates, and clean id uniqueness."""
    parts = []
    for entity in ENTITIES:
        df = entity.bronze(spark, folder)
        routed = split_versions(df, entity.keys, entity.payload)
        parts.append(routed.agg(
            F.lit(entity.name).alias("entity"),
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count(F.when(F.col(ROUTE) == CLEAN, 1)).alias("clean_rows"),
            F.count(F.when(F.col(ROUTE) == QUARANTINE, 1)).alias("quarantine_rows"),
            F.count(F.when(F.col(ROUTE) == DUPLICATES, 1)).alias("duplicate_rows"),
            F.count(F.when(F.col("id").isNull(), 1)).alias("null_key_rows"),
            F.count_distinct(F.when(F.col(ROUTE) == CLEAN, F.col("id"))).alias("clean_distinct_ids"),
        ))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("balanced", (F.col("bronze_rows") == F.col("clean_rows") + F.col("quarantine_rows")
                                       + F.col("duplicate_rows"))
                          & (F.col("clean_rows") == F.col("clean_distinct_ids")))


def quarantine_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined latest versions counted once per NULL required column."""
    parts = []
    for entity in ENTITIES:
        df = entity.bronze(spark, folder)
        q = split_versions(df, entity.keys, entity.payload).filter(F.col(ROUTE) == QUARANTINE)
        counts = q.agg(F.count(F.lit(1)).alias("_total"),
                       *[F.count(F.when(col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(entity.payload)])
        per_col = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("rows"))
                                      for i, c in enumerate(entity.payload)]))
        parts.append(counts.select("_total", per_col.alias("p")).filter(F.col("p.rows") > 0)
                     .select(F.lit(entity.name).alias("entity"), "p.column_name", "p.rows",
                             (F.col("p.rows") / F.col("_total")).alias("share")))
    return parts[0].unionByName(parts[1])


def hidden_valid_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids whose newest version is invalid while an older one was valid."""
    df = POSTS.bronze(spark, folder).filter(F.col("id").isNotNull())
    order = _order(df, POSTS)
    window = Window.partitionBy("id").orderBy(*order.columns(df))
    valid = all_present(list(POSTS.payload))
    ranked = df.select("id", "ingestion_time", F.row_number().over(window).alias("rk"), valid.alias("ok"))
    per_id = ranked.groupBy("id").agg(
        F.max(F.when((F.col("rk") == 1) & ~F.col("ok"), True)).alias("latest_invalid"),
        F.max(F.when(F.col("rk") == 1, F.col("ingestion_time"))).alias("latest_time"),
        F.min(F.when(F.col("ok"), F.struct(F.col("rk"), F.col("ingestion_time")))).alias("best_valid"),
        F.count(F.when(F.col("ok"), 1)).alias("valid_versions"))
    return (per_id.filter(F.col("latest_invalid") & (F.col("valid_versions") > 0))
            .select("id", "latest_time", F.col("best_valid.ingestion_time").alias("last_valid_time"),
                    "valid_versions"))


def payload_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per bronze column, over all rows and over the latest version per id."""
    parts = []
    for entity in ENTITIES:
        df = entity.bronze(spark, folder)
        flagged = route_latest(df, _order(df, entity))
        aggs = [F.count(F.lit(1)).alias("_rows"), F.count(F.when(F.col("_latest"), 1)).alias("_latest_rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count(F.when(col(c).isNull(), 1)).alias(f"_n{i}"))
            aggs.append(F.count(F.when(F.col("_latest") & col(c).isNull(), 1)).alias(f"_l{i}"))
        one = flagged.agg(*aggs)
        per_col = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                     F.col(f"_l{i}").alias("latest_nulls"))
            for i, c in enumerate(df.columns)]))
        parts.append(one.select(F.lit(entity.name).alias("entity"), F.col("_rows").alias("rows"),
                                F.col("_latest_rows").alias("latest_rows"), per_col.alias("p"))
                     .select("entity", "p.column_name", "rows", "p.nulls", "latest_rows", "p.latest_nulls"))
    return parts[0].unionByName(parts[1])


def same_batch_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that arrived more than once in one batch with differing content."""
    parts = []
    for entity in ENTITIES:
        df = entity.bronze(spark, folder).filter(F.col("id").isNotNull() & F.col("ingestion_time").isNotNull())
        tuple_ = F.struct(*[col(c) for c in entity.tiebreak])
        parts.append(df.groupBy("id", "ingestion_time").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(tuple_).alias("variants"))
            .filter(F.col("variants") >= 2)
            .select(F.lit(entity.name).alias("entity"), "id", "ingestion_time", "rows", "variants"))
    return parts[0].unionByName(parts[1])


def daily_ingest_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and ingestion day: rows, distinct ids, NULL-id rows and batches."""
    parts = []
    for entity in ENTITIES:
        df = entity.bronze(spark, folder)
        parts.append(df.groupBy("ingestion_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
            F.count(F.when(F.col("id").isNull(), 1)).alias("null_id_rows"),
            F.count_distinct("ingestion_time").alias("batches"))
            .select(F.lit(entity.name).alias("entity"), "ingestion_date", "rows", "distinct_ids",
                    "null_id_rows", "batches"))
    return parts[0].unionByName(parts[1])


def _positions(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` numbered from 1 (top-k, then a window over k rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def most_versioned_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 post ids with the most bronze copies."""
    df = POSTS.bronze(spark, folder).filter(F.col("id").isNotNull())
    per_id = df.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.struct("userId", "title", "body", "tag")).alias("distinct_versions"),
        F.min("ingestion_time").alias("first_seen"), F.max("ingestion_time").alias("last_seen"))
    top = _positions(per_id, [F.col("versions").desc(), F.col("id").asc()], 100)
    return top.select("position", "id", "versions", "distinct_versions", "first_seen", "last_seen")


def vanished_posts(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Clean posts with no row in the last ``days`` days before the newest poll.

    The clean row is the latest version, so its time is the id's greatest
    non-NULL time (or NULL when the id never had one); no join is needed.
    """
    bronze = POSTS.bronze(spark, folder)
    horizon = bronze.agg(F.max("ingestion_time")).scalar()
    cutoff = horizon - F.expr(f"INTERVAL {int(days)} DAYS")
    clean = clean_posts(spark, folder)
    silent = F.floor((F.unix_micros(horizon) - F.unix_micros(F.col("ingestion_time"))) / F.lit(86_400_000_000))
    return (clean.filter(F.col("ingestion_time").isNull() | (F.col("ingestion_time") <= cutoff))
            .select("id", F.col("ingestion_time").alias("last_seen"), silent.cast("bigint").alias("silent_days")))


def uncommented_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean posts that no clean comment points to."""
    commented = marts.comments_per_post(clean_comments(spark, folder))
    posts = clean_posts(spark, folder)
    return posts.join(commented, posts["id"] == commented["postId"], "left_anti").select("id", "userId")


def orphan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Clean comments whose post is not clean, and whether that post id was ever seen."""
    comments = clean_comments(spark, folder)
    post_ids = clean_posts(spark, folder).select(F.col("id").alias("_pid"))
    targets = marts.comments_per_post(comments).select(F.col("postId").alias("_orphan"))
    orphans = targets.join(post_ids, targets["_orphan"] == post_ids["_pid"], "left_anti")
    ever = POSTS.bronze(spark, folder).filter(F.col("id").isNotNull()).select(F.col("id").alias("_seen")).distinct()
    flagged = (orphans.join(ever, orphans["_orphan"] == ever["_seen"], "left")
               .select("_orphan", F.col("_seen").isNotNull().alias("post_seen")))
    hot = hot_keys(COMMENTS.bronze(spark, folder), "postId")
    return lookup_join(comments.select("id", "postId"), flagged, "postId", "_orphan", hot).select(
        "id", "postId", "post_seen")


def author_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: clean posts, comments received, comments per post and uncommented posts."""
    posts = clean_posts(spark, folder)
    comments = clean_comments(spark, folder)
    per_post = marts.comments_per_post(comments)
    activity = marts.user_activity(posts)
    engagement = marts.user_engagement(posts, comments, per_post)
    uncommented = (posts.join(per_post, posts["id"] == per_post["postId"], "left_anti")
                   .groupBy("userId").agg(F.count(F.lit(1)).alias("uncommented")))
    received = F.coalesce(F.col("comments_received"), F.lit(0)).cast("bigint")
    return (activity.join(engagement, "userId", "left").join(uncommented, "userId", "left")
            .select("userId", F.col("total_posts").alias("posts"), received.alias("comments_received"),
                    (received / F.col("total_posts")).alias("comments_per_post"),
                    F.coalesce(F.col("uncommented"), F.lit(0)).cast("bigint").alias("uncommented")))


def top_commented_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten post ids with most clean comments, and whether each post is clean."""
    per_post = marts.comments_per_post(clean_comments(spark, folder))
    top = _positions(per_post, [F.col("total_comments").desc(), F.col("postId").asc()], 10)
    posts = clean_posts(spark, folder)
    # At most ten ids: the broadcast side is bounded by the limit.
    found = posts.join(F.broadcast(top.select(F.col("postId").alias("_p"))), posts["id"] == F.col("_p"),
                       "left_semi").select(F.col("id").alias("_found"))
    return (top.join(found, top["postId"] == found["_found"], "left")
            .select("position", "postId", "total_comments", F.col("_found").isNotNull().alias("has_clean_post")))


def top_engaged_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten authors with most clean comments received on clean posts."""
    posts = clean_posts(spark, folder)
    engagement = marts.user_engagement(posts, clean_comments(spark, folder))
    top = _positions(engagement, [F.col("comments_received").desc(), F.col("userId").asc()], 10)
    activity = marts.user_activity(posts.join(F.broadcast(top.select("userId")), "userId", "left_semi"))
    return (top.join(activity, "userId", "left")
            .select("position", "userId", "comments_received", F.col("total_posts").alias("posts")))


def prolific_commenters(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 normalised addresses with most clean comments."""
    comments = clean_comments(spark, folder).select(normalized("email").alias("email"), "postId")
    per_email = comments.groupBy("email").agg(F.count(F.lit(1)).alias("comments"),
                                              F.count_distinct("postId").alias("distinct_posts"))
    top = _positions(per_email, [F.col("comments").desc(), F.col("email").asc()], 100)
    return top.select("position", "email", "comments", "distinct_posts")


def content_duplicate_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of clean comments repeating one content under different ids on the same post."""
    comments = clean_comments(spark, folder)
    groups = comments.groupBy("postId", normalized("email").alias("_email"), "name", "body").agg(
        F.min("id").alias("first_id"), F.sort_array(F.collect_set("id")).alias("ids"))
    return (groups.withColumn("copies", F.size("ids").cast("bigint")).filter(F.col("copies") >= 2)
            .select("first_id", "postId", "ids", "copies"))


# Expected-result SQL (DuckDB dialect) over the landed tables, used by the tests.

POST_COLUMNS_SQL = "id, userId, title, body, ingestion_time, ingestion_date, tag"
COMMENT_COLUMNS_SQL = "id, postId, name, email, body, ingestion_time, ingestion_date"
# Both-ends white space removal followed by lower-casing.
NORMALIZED_EMAIL_SQL = r"lower(regexp_replace(email, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'))"

CURRENT_POST_SNAPSHOT_SQL = f"SELECT {POST_COLUMNS_SQL} FROM ({RANKED_POSTS_SQL}) WHERE rn = 1"
POST_VERSION_RANK_SQL = f"SELECT {POST_COLUMNS_SQL}, CAST(rn AS INTEGER) AS version_rank FROM ({RANKED_POSTS_SQL})"
COMMENT_VERSION_RANK_SQL = f"SELECT {COMMENT_COLUMNS_SQL}, CAST(rn AS INTEGER) AS version_rank FROM ({RANKED_COMMENTS_SQL})"

FIRST_VERSION_SILVER_POSTS_SQL = """
SELECT id, userId, title, body, ingestion_time, ingestion_date,
       CASE WHEN id IS NOT NULL AND userId IS NOT NULL THEN 'clean' ELSE 'quarantine' END AS route,
       CASE WHEN id IS NULL THEN 'Missing ID' WHEN userId IS NULL THEN 'Missing userId' END AS error_reason
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_time DESC NULLS LAST,
             userId ASC NULLS LAST, title ASC NULLS LAST, body ASC NULLS LAST,
             ingestion_date ASC NULLS LAST) AS rn FROM post_versions)
WHERE rn = 1
"""

FIRST_VERSION_SILVER_COMMENTS_SQL = """
SELECT id, postId, name, email, body, ingestion_time, ingestion_date,
       CASE WHEN id IS NOT NULL AND postId IS NOT NULL AND email IS NOT NULL THEN 'clean'
            ELSE 'quarantine' END AS route,
       CASE WHEN id IS NULL THEN 'Missing ID' WHEN postId IS NULL THEN 'Missing postId'
            WHEN email IS NULL THEN 'Missing email' END AS error_reason
FROM ({ranked}) WHERE rn = 1
""".format(ranked=RANKED_COMMENTS_SQL)


def _reconciliation_sql(entity: str, split: str) -> str:
    return f"""
SELECT '{entity}' AS entity, count(*) AS bronze_rows,
       count(*) FILTER (WHERE route = 'clean') AS clean_rows,
       count(*) FILTER (WHERE route = 'quarantine') AS quarantine_rows,
       count(*) FILTER (WHERE route = 'duplicates') AS duplicate_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_key_rows,
       count(DISTINCT CASE WHEN route = 'clean' THEN id END) AS clean_distinct_ids,
       count(*) = count(*) FILTER (WHERE route IN ('clean', 'quarantine', 'duplicates'))
         AND count(*) FILTER (WHERE route = 'clean') = count(DISTINCT CASE WHEN route = 'clean' THEN id END)
         AS balanced
FROM ({split})"""


SILVER_RECONCILIATION_SQL = (_reconciliation_sql("posts", SILVER_SPLIT_POSTS_SQL) + " UNION ALL "
                             + _reconciliation_sql("comments", SILVER_SPLIT_COMMENTS_SQL))


def _quarantine_sql(entity: str, split: str, columns: list[str]) -> str:
    per_column = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS rows FROM q WHERE {c} IS NULL" for c in columns)
    return f"""
SELECT * FROM (
  WITH q AS (SELECT * FROM ({split}) WHERE route = 'quarantine')
  SELECT '{entity}' AS entity, column_name, rows, rows / (SELECT count(*) FROM q) AS share
  FROM ({per_column}) WHERE rows > 0)"""


QUARANTINE_REASON_SUMMARY_SQL = (
    _quarantine_sql("posts", SILVER_SPLIT_POSTS_SQL, ["id", "userId", "title", "body", "tag"]) + " UNION ALL "
    + _quarantine_sql("comments", SILVER_SPLIT_COMMENTS_SQL, ["id", "postId", "name", "email", "body"]))

HIDDEN_VALID_POSTS_SQL = f"""
WITH r AS (SELECT *, (id IS NOT NULL AND userId IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
                      AND tag IS NOT NULL) AS ok
           FROM ({RANKED_POSTS_SQL}) WHERE id IS NOT NULL),
     g AS (SELECT id, max(CASE WHEN rn = 1 THEN ingestion_time END) AS latest_time,
                  bool_or(rn = 1 AND NOT ok) AS latest_invalid,
                  min(rn) FILTER (WHERE ok) AS best_rn, count(*) FILTER (WHERE ok) AS valid_versions
           FROM r GROUP BY id)
SELECT g.id, g.latest_time, r.ingestion_time AS last_valid_time, g.valid_versions
FROM g JOIN r ON r.id = g.id AND r.rn = g.best_rn
WHERE g.latest_invalid AND g.valid_versions > 0
"""


def _null_profile_sql(entity: str, table: str, ranked: str, columns: list[str]) -> str:
    return " UNION ALL ".join(f"""
SELECT '{entity}' AS entity, '{c}' AS column_name,
       (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM {table} WHERE {c} IS NULL) AS nulls,
       (SELECT count(*) FROM ({ranked}) WHERE rn = 1) AS latest_rows,
       (SELECT count(*) FROM ({ranked}) WHERE rn = 1 AND {c} IS NULL) AS latest_nulls""" for c in columns)


PAYLOAD_NULL_PROFILE_SQL = (
    _null_profile_sql("posts", "post_versions", RANKED_POSTS_SQL, POST_COLUMNS_SQL.split(", "))
    + " UNION ALL "
    + _null_profile_sql("comments", "comment_versions", RANKED_COMMENTS_SQL, COMMENT_COLUMNS_SQL.split(", ")))


def _conflicts_sql(entity: str, table: str, payload: str) -> str:
    return f"""
SELECT '{entity}' AS entity, id, ingestion_time, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants
FROM (SELECT id, ingestion_time, count(*) AS n FROM {table}
      WHERE id IS NOT NULL AND ingestion_time IS NOT NULL GROUP BY id, ingestion_time, {payload})
GROUP BY id, ingestion_time HAVING count(*) >= 2"""


SAME_BATCH_CONFLICTS_SQL = (_conflicts_sql("posts", "post_versions", "userId, title, body, tag") + " UNION ALL "
                            + _conflicts_sql("comments", "comment_versions", "postId, name, email, body"))


def _volume_sql(entity: str, table: str) -> str:
    return f"""
SELECT '{entity}' AS entity, ingestion_date, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE id IS NULL) AS null_id_rows, count(DISTINCT ingestion_time) AS batches
FROM {table} GROUP BY ingestion_date"""


DAILY_INGEST_VOLUME_SQL = _volume_sql("posts", "post_versions") + " UNION ALL " + _volume_sql(
    "comments", "comment_versions")

MOST_VERSIONED_POSTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY versions DESC, id ASC) AS INTEGER) AS position, id, versions,
         distinct_versions,
         first_seen, last_seen
  FROM (SELECT id, CAST(sum(n) AS BIGINT) AS versions, count(*) AS distinct_versions, min(t0) AS first_seen,
               max(t1) AS last_seen
        FROM (SELECT id, count(*) AS n, min(ingestion_time) AS t0, max(ingestion_time) AS t1
              FROM post_versions WHERE id IS NOT NULL GROUP BY id, userId, title, body, tag)
        GROUP BY id))
WHERE position <= 100
"""

VANISHED_POSTS_SQL = f"""
WITH last AS (SELECT id, max(ingestion_time) AS last_seen FROM post_versions GROUP BY id),
     h AS (SELECT max(ingestion_time) AS horizon FROM post_versions)
SELECT c.id, l.last_seen,
       CAST(floor((epoch_us((SELECT horizon FROM h)) - epoch_us(l.last_seen)) / 86400000000) AS BIGINT)
         AS silent_days
FROM ({CLEAN_POSTS_SQL}) c JOIN last l ON l.id = c.id
WHERE l.last_seen IS NULL OR l.last_seen <= (SELECT horizon FROM h) - INTERVAL 7 DAY
"""

UNCOMMENTED_POSTS_SQL = f"""
SELECT p.id, p.userId FROM ({CLEAN_POSTS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_COMMENTS_SQL}) c WHERE c.postId = p.id)
"""

ORPHAN_COMMENTS_SQL = f"""
SELECT c.id, c.postId, EXISTS (SELECT 1 FROM post_versions v WHERE v.id = c.postId) AS post_seen
FROM ({CLEAN_COMMENTS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_POSTS_SQL}) p WHERE p.id = c.postId)
"""

AUTHOR_SCORECARD_SQL = f"""
WITH p AS ({CLEAN_POSTS_SQL}), c AS ({CLEAN_COMMENTS_SQL}),
     received AS (SELECT p.userId, count(*) AS n FROM c JOIN p ON c.postId = p.id GROUP BY p.userId),
     lonely AS (SELECT userId, count(*) AS n FROM p WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.postId = p.id)
                GROUP BY userId)
SELECT a.userId, a.posts, coalesce(r.n, 0) AS comments_received, coalesce(r.n, 0) / a.posts AS comments_per_post,
       coalesce(l.n, 0) AS uncommented
FROM (SELECT userId, count(*) AS posts FROM p GROUP BY userId) a
LEFT JOIN received r ON r.userId = a.userId LEFT JOIN lonely l ON l.userId = a.userId
"""

TOP_COMMENTED_POSTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_comments DESC, postId ASC) AS INTEGER) AS position, postId,
         total_comments,
         EXISTS (SELECT 1 FROM ({CLEAN_POSTS_SQL}) p WHERE p.id = t.postId) AS has_clean_post
  FROM (SELECT postId, count(*) AS total_comments FROM ({CLEAN_COMMENTS_SQL}) GROUP BY postId) t)
WHERE position <= 10
"""

TOP_ENGAGED_USERS_SQL = f"""
WITH p AS ({CLEAN_POSTS_SQL}), c AS ({CLEAN_COMMENTS_SQL})
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY e.n DESC, e.userId ASC) AS INTEGER) AS position, e.userId,
         e.n AS comments_received,
         (SELECT count(*) FROM p p2 WHERE p2.userId = e.userId) AS posts
  FROM (SELECT p.userId, count(*) AS n FROM c JOIN p ON c.postId = p.id GROUP BY p.userId) e)
WHERE position <= 10
"""

PROLIFIC_COMMENTERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY comments DESC, email ASC) AS INTEGER) AS position, email, comments,
         distinct_posts
  FROM (SELECT {NORMALIZED_EMAIL_SQL} AS email, count(*) AS comments, count(DISTINCT postId) AS distinct_posts
        FROM ({CLEAN_COMMENTS_SQL}) GROUP BY 1))
WHERE position <= 100
"""

CONTENT_DUPLICATE_COMMENTS_SQL = f"""
SELECT min(id) AS first_id, postId, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id) AS copies
FROM ({CLEAN_COMMENTS_SQL})
GROUP BY postId, {NORMALIZED_EMAIL_SQL}, name, body HAVING count(DISTINCT id) >= 2
"""


# Key columns whose hot values decide how the jobs partition their work.
PROFILED_KEYS = (("posts", "id"), ("posts", "userId"), ("comments", "id"), ("comments", "postId"))


def heavy_key_profile(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Key values (NULL included) holding at least ``share`` of a bronze table's rows.

    Counts are exact and combined map-side; the per-table totals are scalar
    aggregates. This is the data behind the jobs' hot-key handling.
    """
    parts = []
    for entity, column in PROFILED_KEYS:
        df = (POSTS if entity == "posts" else COMMENTS).bronze(spark, folder)
        total = df.agg(F.count(F.lit(1))).scalar()
        counts = df.groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(F.lit(entity).alias("entity"), F.lit(column).alias("column_name"), "key_value",
                                   "rows", (F.col("rows") / total).alias("share"))
                     .filter(F.col("share") >= share))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


HEAVY_KEY_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT * FROM (SELECT '{entity}' AS entity, '{column}' AS column_name, {column} AS key_value, count(*) AS rows,
                      count(*) / (SELECT count(*) FROM {entity[:-1]}_versions) AS share
               FROM {entity[:-1]}_versions GROUP BY {column}) WHERE share >= 0.01""" for entity, column in PROFILED_KEYS)
