"""Count marts over the clean tables, and the child-to-parent join.

Counts use partial aggregation, so a hot group (one post drawing a tenth of
all comments) is combined map-side before the shuffle. Comments received per
author are counted per post first and only then joined to the posts, which
are unique per id: the join sees one row per post on each side and no key is
hot, unlike a join of every comment row with its post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.columns import col

USER_ACTIVITY = "user_activity"
COMMENTS_PER_POST = "comments_per_post"
USER_ENGAGEMENT = "user_engagement"


def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-NULL ``key`` value, as ``key, name``."""
    return (df.filter(col(key).isNotNull()).groupBy(col(key).alias(key))
            .agg(F.count(F.lit(1)).alias(name)))


def user_activity(clean_posts: DataFrame) -> DataFrame:
    """Clean posts per author: ``userId, total_posts``."""
    return count_by(clean_posts, "userId", "total_posts")


def comments_per_post(clean_comments: DataFrame) -> DataFrame:
    """Clean comments per post id, orphans included: ``postId, total_comments``."""
    return count_by(clean_comments, "postId", "total_comments")


def user_engagement(clean_posts: DataFrame, clean_comments: DataFrame,
                    per_post: DataFrame | None = None) -> DataFrame:
    """Clean comments received per author of clean posts: ``userId, comments_received``.

    Equal to counting the inner join of comments with posts, but the join runs
    on per-post totals, so it is small and free of skew.
    """
    per_post = comments_per_post(clean_comments) if per_post is None else per_post
    owners = clean_posts.select(F.col("id").alias("_post"), F.col("userId"))
    return (per_post.join(owners, per_post["postId"] == owners["_post"])
            .groupBy("userId").agg(F.sum("total_comments").cast("bigint").alias("comments_received")))


def long_marts(activity: DataFrame, per_post: DataFrame, engagement: DataFrame) -> DataFrame:
    """The three marts in one long frame: ``mart, group_id, total``."""
    return (activity.select(F.lit(USER_ACTIVITY).alias("mart"), F.col("userId").alias("group_id"),
                            F.col("total_posts").alias("total"))
            .unionByName(per_post.select(F.lit(COMMENTS_PER_POST).alias("mart"),
                                         F.col("postId").alias("group_id"),
                                         F.col("total_comments").alias("total")))
            .unionByName(engagement.select(F.lit(USER_ENGAGEMENT).alias("mart"),
                                           F.col("userId").alias("group_id"),
                                           F.col("comments_received").alias("total"))))


def gold_marts(clean_posts: DataFrame, clean_comments: DataFrame) -> DataFrame:
    per_post = comments_per_post(clean_comments)
    return long_marts(user_activity(clean_posts), per_post,
                      user_engagement(clean_posts, clean_comments, per_post))
