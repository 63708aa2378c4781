"""Incremental silver and gold: merge only what changed since the last run.

The clean snapshot is kept together with the latest *invalid* version of each
id (the rows the silver split quarantines). Both are needed: a late change row
that ranks below an invalid latest version must not make the id clean. A merge
takes the change set, reads only the touched buckets of both state tables,
picks the new latest version per id among the stored and the new rows, and
rewrites those buckets. Applying the same change set twice gives the same
state, because the stored latest version outranks or equals every change row
that produced it.

The gold marts are then adjusted from the clean-table diff alone: each removed
or replaced clean row retracts its old contribution and each inserted or
replacing row adds its new one, so only the touched groups are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.columns import all_present
from refinery.operators import marts, merge
from refinery.operators.quality import CLEAN, QUARANTINE, ROUTE, split_versions
from refinery.operators.versions import latest_with_keys_present, order_for
from refinery.plans.entities import COMMENTS, POSTS, Entity
from refinery.sources.audit import AuditLog
from refinery.sources.workspace import Workspace, new_workspace

CUTOFF = datetime(2026, 5, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class CleanState:
    """The clean snapshot and the latest invalid versions, both bucketed by id."""

    entity: Entity
    clean: str
    invalid: str

    @classmethod
    def in_workspace(cls, ws: Workspace, entity: Entity) -> "CleanState":
        return cls(entity, ws.table(f"{entity.name}_clean"), ws.table(f"{entity.name}_invalid_latest"))


def build_state(bronze: DataFrame, state: CleanState) -> None:
    """Full silver split of ``bronze`` into the two state tables, which have equally many buckets."""
    e = state.entity
    routed = split_versions(bronze, e.keys, e.payload).persist(StorageLevel.MEMORY_AND_DISK)
    cols = bronze.columns
    try:
        buckets = merge.buckets_for(routed.filter(F.col(ROUTE) == CLEAN).count())
        merge.create_bucketed(routed.filter(F.col(ROUTE) == CLEAN).select(*cols), state.clean, e.keys, buckets)
        merge.create_bucketed(routed.filter((F.col(ROUTE) == QUARANTINE) & F.col("id").isNotNull())
                              .select(*cols), state.invalid, e.keys, buckets)
    finally:
        routed.unpersist()


@dataclass(frozen=True)
class CleanDiff:
    """Clean rows before and after a merge, for the ids the change set touched."""

    old: DataFrame
    new: DataFrame


@dataclass(frozen=True)
class PlannedUpsert:
    """A merge computed but not yet applied: the new latest rows of the touched buckets."""

    state: CleanState
    buckets: list[int]
    newest: DataFrame
    diff: CleanDiff
    candidates: DataFrame
    changes: DataFrame

    def invalid(self) -> DataFrame:
        """Rows of the change set that are invalid latest versions after the merge, and its rows without id."""
        invalid = self.newest.filter(~all_present(list(self.state.entity.payload))).drop(merge.BUCKET)
        changed = self.changes.select(*invalid.columns)
        return invalid.intersect(changed).unionByName(changed.filter(F.col("id").isNull()))

    def superseded(self) -> DataFrame:
        """Rows of the change set and of the stored latest versions that are no longer the latest."""
        return self.candidates.exceptAll(self.newest.drop(merge.BUCKET).select(*self.candidates.columns))


def plan_upsert(spark: SparkSession, state: CleanState, changes: DataFrame) -> PlannedUpsert:
    """Compute the merge of ``changes`` into the state, materialised, without touching the tables."""
    e = state.entity
    keyed = changes.filter(F.col("id").isNotNull())
    n_buckets = merge.bucket_count(spark, state.clean)
    buckets = merge.touched_buckets(keyed, e.keys, n_buckets)
    cols = spark.read.table(state.clean).drop(merge.BUCKET).columns
    stored_clean = merge.read_buckets(spark, state.clean, buckets).select(*cols)
    stored_invalid = merge.read_buckets(spark, state.invalid, buckets).select(*cols)
    candidates = stored_clean.unionByName(stored_invalid).unionByName(keyed.select(*cols))
    newest = latest_with_keys_present(candidates, order_for(candidates, e.keys, e.payload))
    newest = merge.with_bucket(newest, e.keys, n_buckets).checkpoint(eager=True)
    valid = all_present(list(e.payload))
    ids = keyed.select("id").distinct()
    old = stored_clean.join(ids, "id", "left_semi").checkpoint(eager=True)
    new = newest.filter(valid).drop(merge.BUCKET).join(ids, "id", "left_semi")
    return PlannedUpsert(state, buckets, newest, CleanDiff(old, new), candidates, changes)


def apply_upsert(spark: SparkSession, planned: PlannedUpsert) -> None:
    """Rewrite the touched buckets of both state tables; safe to repeat."""
    valid = all_present(list(planned.state.entity.payload))
    merge.rewrite_buckets(spark, planned.state.clean, planned.newest.filter(valid), planned.buckets)
    merge.rewrite_buckets(spark, planned.state.invalid, planned.newest.filter(~valid), planned.buckets)


def upsert(spark: SparkSession, state: CleanState, changes: DataFrame) -> CleanDiff:
    """Merge ``changes`` into the clean state; returns the clean rows that left and arrived."""
    planned = plan_upsert(spark, state, changes)
    apply_upsert(spark, planned)
    return planned.diff


def _upsert_job(spark: SparkSession, folder: str, entity: Entity, cutoff: datetime = CUTOFF) -> DataFrame:
    ws = new_workspace(spark, f"upsert_{entity.name}")
    bronze = entity.bronze(spark, folder)
    before = bronze.filter(F.col("ingestion_time") < F.lit(cutoff))
    changes = bronze.filter((F.col("ingestion_time") >= F.lit(cutoff)) | F.col("ingestion_time").isNull())
    state = CleanState.in_workspace(ws, entity)
    build_state(before, state)
    upsert(spark, state, changes)
    return spark.read.table(state.clean).select(*bronze.columns)


def clean_posts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Clean posts built from rows before the cutoff, then merged with every later row."""
    return _upsert_job(spark, folder, POSTS)


def clean_comments_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Clean comments built from rows before the cutoff, then merged with every later row."""
    return _upsert_job(spark, folder, COMMENTS)


# ---- gold ----

@dataclass(frozen=True)
class GoldState:
    user_activity: str
    comments_per_post: str
    user_engagement: str

    @classmethod
    def in_workspace(cls, ws: Workspace) -> "GoldState":
        return cls(ws.table("user_activity"), ws.table("comments_per_post"), ws.table("user_engagement"))


def build_gold(clean_posts: DataFrame, clean_comments: DataFrame, gold: GoldState) -> None:
    per_post = marts.comments_per_post(clean_comments)
    # No mart has more groups than its input has rows, and those are in the files' footers.
    by_author, by_post = merge.buckets_for(clean_posts.count()), merge.buckets_for(clean_comments.count())
    merge.create_bucketed(marts.user_activity(clean_posts), gold.user_activity, ["userId"], by_author)
    merge.create_bucketed(per_post, gold.comments_per_post, ["postId"], by_post)
    merge.create_bucketed(marts.user_engagement(clean_posts, clean_comments, per_post), gold.user_engagement,
                          ["userId"], by_author)


def _signed(df: DataFrame, key: str, sign: int, weight: str | None = None) -> DataFrame:
    amount = F.lit(sign) if weight is None else F.lit(sign) * F.col(weight)
    return df.select(F.col(key).alias("_k"), amount.cast("bigint").alias("_d"))


def _apply(spark: SparkSession, table: str, key: str, value: str, delta: DataFrame) -> None:
    """Add per-key deltas to a bucketed count table; totals that fall to 0 leave it."""
    summed = delta.groupBy("_k").agg(F.sum("_d").alias("_d")).filter(F.col("_d") != 0)
    summed = summed.checkpoint(eager=True)
    buckets = merge.bucket_count(spark, table)
    touched = merge.touched_buckets(summed.select(F.col("_k").alias(key)), [key], buckets)
    if not touched:
        return
    stored = merge.read_buckets(spark, table, touched).drop(merge.BUCKET)
    joined = stored.join(summed, stored[key] == summed["_k"], "full")
    total = F.coalesce(F.col(value), F.lit(0)) + F.coalesce(F.col("_d"), F.lit(0))
    fresh = joined.select(F.coalesce(F.col(key), F.col("_k")).alias(key), total.cast("bigint").alias(value))
    fresh = merge.with_bucket(fresh.filter(F.col(value) > 0), [key], buckets)
    merge.rewrite_buckets(spark, table, fresh, touched)


@dataclass(frozen=True)
class MartDeltas:
    """Signed per-group changes of the three marts (``_k`` group key, ``_d`` change)."""

    user_activity: DataFrame
    comments_per_post: DataFrame
    user_engagement: DataFrame


def gold_deltas(spark: SparkSession, current_posts: DataFrame, current_per_post: DataFrame,
                post_diff: CleanDiff, comment_diff: CleanDiff) -> MartDeltas:
    """Mart changes implied by the clean-table diffs of both entities.

    ``current_posts`` (``id, userId``) and ``current_per_post`` (``postId,
    total_comments``) are the state before the diffs are applied; only their
    rows for touched posts are read.
    """
    # Comments per post: each arriving clean comment adds one to its post, each leaving one retracts one.
    cpp_delta = _signed(comment_diff.new, "postId", 1).unionByName(_signed(comment_diff.old, "postId", -1))
    cpp_delta = cpp_delta.groupBy("_k").agg(F.sum("_d").alias("_d")).filter(F.col("_d") != 0)
    # Posts whose engagement contribution may change: their clean row changed or their comment count did.
    touched_posts = (post_diff.old.select(F.col("id").alias("_p"))
                     .unionByName(post_diff.new.select(F.col("id").alias("_p")))
                     .unionByName(cpp_delta.select(F.col("_k").alias("_p"))).distinct())
    old_cpp = current_per_post.join(touched_posts, F.col("postId") == F.col("_p"), "left_semi").select(
        F.col("postId").alias("_p"), F.col("total_comments").alias("_old_n"))
    counts = (touched_posts.join(old_cpp, "_p", "left")
              .join(cpp_delta, touched_posts["_p"] == cpp_delta["_k"], "left")
              .select("_p", F.coalesce(F.col("_old_n"), F.lit(0)).alias("_old_n"),
                      (F.coalesce(F.col("_old_n"), F.lit(0)) + F.coalesce(F.col("_d"), F.lit(0))).alias("_new_n")))
    # Owners before and after: changed posts from the diff, unchanged ones from the current clean posts.
    changed_ids = post_diff.old.select("id").unionByName(post_diff.new.select("id")).distinct()
    unchanged = (current_posts.join(touched_posts, F.col("id") == F.col("_p"), "left_semi")
                 .join(changed_ids, "id", "left_anti"))
    old_owner = post_diff.old.select("id", "userId").unionByName(unchanged)
    new_owner = post_diff.new.select("id", "userId").unionByName(unchanged)
    gain = new_owner.join(counts, F.col("id") == F.col("_p")).select(
        F.col("userId").alias("_k"), F.col("_new_n").cast("bigint").alias("_d"))
    loss = old_owner.join(counts, F.col("id") == F.col("_p")).select(
        F.col("userId").alias("_k"), (-F.col("_old_n")).cast("bigint").alias("_d"))
    # Frozen now: it reads the current comments-per-post counts, which the caller updates next.
    engagement = gain.unionByName(loss).checkpoint(eager=True)
    activity = _signed(post_diff.new, "userId", 1).unionByName(_signed(post_diff.old, "userId", -1))
    return MartDeltas(activity, cpp_delta, engagement)


def adjust_gold(spark: SparkSession, gold: GoldState, posts: CleanState, post_diff: CleanDiff,
                comment_diff: CleanDiff) -> None:
    """Apply the clean-table diffs of both entities to the three marts.

    Reads the clean posts after the merge: unchanged posts have the same owner before and after.
    """
    current_posts = spark.read.table(posts.clean).select("id", "userId")
    d = gold_deltas(spark, current_posts, spark.read.table(gold.comments_per_post).drop(merge.BUCKET),
                    post_diff, comment_diff)
    _apply(spark, gold.user_activity, "userId", "total_posts", d.user_activity)
    _apply(spark, gold.comments_per_post, "postId", "total_comments", d.comments_per_post)
    _apply(spark, gold.user_engagement, "userId", "comments_received", d.user_engagement)


def refresh_from(spark: SparkSession, folder: str, ws: Workspace, cutoff: datetime = CUTOFF) -> tuple[dict[str, CleanState], GoldState]:
    """Clean tables and marts built from the rows before the cutoff, then brought up to date with only the later ones."""
    audit = AuditLog(spark, ws.table("audit_log"))
    states, diffs = {}, {}
    for entity in (POSTS, COMMENTS):
        bronze = entity.bronze(spark, folder)
        state = CleanState.in_workspace(ws, entity)
        build_state(bronze.filter(F.col("ingestion_time") < F.lit(cutoff)), state)
        states[entity.name] = state
    gold = GoldState.in_workspace(ws)
    build_gold(spark.read.table(states["posts"].clean).drop(merge.BUCKET),
               spark.read.table(states["comments"].clean).drop(merge.BUCKET), gold)
    for entity in (POSTS, COMMENTS):
        bronze = entity.bronze(spark, folder)
        changes = bronze.filter((F.col("ingestion_time") >= F.lit(cutoff)) | F.col("ingestion_time").isNull())
        diffs[entity.name] = upsert(spark, states[entity.name], changes)
    with audit.stage("gold", "gold_aggregation") as run:
        adjust_gold(spark, gold, states["posts"], diffs["posts"], diffs["comments"])
        run.count = spark.read.table(gold.user_activity).count()
    return states, gold


def gold_marts_incremental(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Gold marts built before the cutoff, then adjusted from the clean-table changes after it."""
    _, gold = refresh_from(spark, folder, new_workspace(spark, "gold_incremental"), cutoff)
    return marts.long_marts(spark.read.table(gold.user_activity).drop(merge.BUCKET),
                            spark.read.table(gold.comments_per_post).drop(merge.BUCKET),
                            spark.read.table(gold.user_engagement).drop(merge.BUCKET))
