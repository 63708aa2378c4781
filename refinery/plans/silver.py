"""Silver: split bronze history into clean, quarantine and duplicates tables.

One window over the bronze history routes every row; the routed frame is
persisted so the three writes share one evaluation (a lost block is
recomputed, and the routing is deterministic up to the order of fully
identical copies, so the tables still agree). Clean is overwritten, the two
reject tables are appended to (or overwritten, for repeatable reruns), and one
audit row records the clean count observed during the write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.quality import CLEAN, DUPLICATES, QUARANTINE, REASON, ROUTE, split_versions
from refinery.plans.entities import COMMENTS, POSTS, Entity
from refinery.sources import tables
from refinery.sources.audit import AuditLog
from refinery.sources.workspace import Workspace, new_workspace


@dataclass(frozen=True)
class SilverTables:
    clean: str
    quarantine: str
    duplicates: str

    @classmethod
    def in_workspace(cls, ws: Workspace, table: str) -> "SilverTables":
        return cls(ws.table(f"{table}_clean"), ws.table(f"{table}_quarantine"),
                   ws.table(f"{table}_duplicates"))


@dataclass(frozen=True)
class SilverCounts:
    clean: int
    quarantine: int
    duplicates: int


def refine(bronze: DataFrame, out: SilverTables, audit: AuditLog | None, table_name: str,
           keys: Sequence[str] = ("id",), payload: Sequence[str] | None = None,
           required: Sequence[str] | None = None, reject_mode: str = "append") -> SilverCounts:
    """Run the silver split of ``bronze`` and write the three tables."""

    def work() -> SilverCounts:
        routed = split_versions(bronze, keys, payload, required).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clean = routed.filter(F.col(ROUTE) == CLEAN).drop(ROUTE, REASON)
            quarantine = routed.filter(F.col(ROUTE) == QUARANTINE).drop(ROUTE)
            duplicates = routed.filter(F.col(ROUTE) == DUPLICATES).drop(ROUTE, REASON)
            n_clean = tables.replace(clean, out.clean)
            if reject_mode == "overwrite":
                n_quarantine = tables.replace(quarantine, out.quarantine)
                n_duplicates = tables.replace(duplicates, out.duplicates)
            else:
                n_quarantine = tables.append_evolving(quarantine, out.quarantine)
                n_duplicates = tables.append_evolving(duplicates, out.duplicates)
        finally:
            routed.unpersist()
        return SilverCounts(n_clean, n_quarantine, n_duplicates)

    if audit is None:
        return work()
    with audit.stage("silver", table_name) as run:
        counts = work()
        run.count = counts.clean
    return counts


def read_routed(spark: SparkSession, out: SilverTables) -> DataFrame:
    """The three silver tables as one frame with ``route`` and ``error_reason``."""
    clean = spark.read.table(out.clean)
    cols = clean.columns
    none = F.lit(None).cast("string")
    parts = [
        clean.select(*cols, F.lit(CLEAN).alias(ROUTE), none.alias(REASON)),
        spark.read.table(out.quarantine).select(*cols, F.lit(QUARANTINE).alias(ROUTE), F.col(REASON)),
        spark.read.table(out.duplicates).select(*cols, F.lit(DUPLICATES).alias(ROUTE), none.alias(REASON)),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _split_job(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    ws = new_workspace(spark, f"silver_{entity.name}")
    audit = AuditLog(spark, ws.table("audit_log"))
    out = SilverTables.in_workspace(ws, entity.name)
    refine(entity.bronze(spark, folder), out, audit, entity.name, entity.keys, entity.payload)
    return read_routed(spark, out)


def silver_split_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Route every bronze post row to clean, quarantine (with reasons) or duplicates, writing all three."""
    return _split_job(spark, folder, POSTS)


def silver_split_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Route every bronze comment row to clean, quarantine (with reasons) or duplicates, writing all three."""
    return _split_job(spark, folder, COMMENTS)


def routed(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """The silver routing of an entity as a lazy frame, without writing."""
    return split_versions(entity.bronze(spark, folder), entity.keys, entity.payload)


# Expected-result SQL (DuckDB dialect) over the landed tables, used by the tests.
# Version order: newest ingestion_time first, then the payload columns, then the date.
RANKED_POSTS_SQL = """
SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY ingestion_time DESC NULLS LAST, userId ASC NULLS LAST,
    title ASC NULLS LAST, body ASC NULLS LAST, tag ASC NULLS LAST, ingestion_date ASC NULLS LAST) AS rn
FROM post_versions
"""

RANKED_COMMENTS_SQL = """
SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY ingestion_time DESC NULLS LAST, postId ASC NULLS LAST,
    name ASC NULLS LAST, email ASC NULLS LAST, body ASC NULLS LAST, ingestion_date ASC NULLS LAST) AS rn
FROM comment_versions
"""

POST_INVALID_SQL = "(id IS NULL OR userId IS NULL OR title IS NULL OR body IS NULL OR tag IS NULL)"
COMMENT_INVALID_SQL = "(id IS NULL OR postId IS NULL OR name IS NULL OR email IS NULL OR body IS NULL)"

CLEAN_POSTS_SQL = f"""
SELECT id, userId, title, body, ingestion_time, ingestion_date, tag
FROM ({RANKED_POSTS_SQL}) WHERE rn = 1 AND NOT {POST_INVALID_SQL}
"""

CLEAN_COMMENTS_SQL = f"""
SELECT id, postId, name, email, body, ingestion_time, ingestion_date
FROM ({RANKED_COMMENTS_SQL}) WHERE rn = 1 AND NOT {COMMENT_INVALID_SQL}
"""

SILVER_SPLIT_POSTS_SQL = f"""
SELECT id, userId, title, body, ingestion_time, ingestion_date, tag,
       CASE WHEN rn > 1 THEN 'duplicates' WHEN {POST_INVALID_SQL} THEN 'quarantine' ELSE 'clean' END AS route,
       CASE WHEN rn = 1 AND {POST_INVALID_SQL} THEN concat_ws('; ',
            CASE WHEN id IS NULL THEN 'id is NULL' END, CASE WHEN userId IS NULL THEN 'userId is NULL' END,
            CASE WHEN title IS NULL THEN 'title is NULL' END, CASE WHEN body IS NULL THEN 'body is NULL' END,
            CASE WHEN tag IS NULL THEN 'tag is NULL' END) END AS error_reason
FROM ({RANKED_POSTS_SQL})
"""

SILVER_SPLIT_COMMENTS_SQL = f"""
SELECT id, postId, name, email, body, ingestion_time, ingestion_date,
       CASE WHEN rn > 1 THEN 'duplicates' WHEN {COMMENT_INVALID_SQL} THEN 'quarantine' ELSE 'clean' END AS route,
       CASE WHEN rn = 1 AND {COMMENT_INVALID_SQL} THEN concat_ws('; ',
            CASE WHEN id IS NULL THEN 'id is NULL' END, CASE WHEN postId IS NULL THEN 'postId is NULL' END,
            CASE WHEN name IS NULL THEN 'name is NULL' END, CASE WHEN email IS NULL THEN 'email is NULL' END,
            CASE WHEN body IS NULL THEN 'body is NULL' END) END AS error_reason
FROM ({RANKED_COMMENTS_SQL})
"""
