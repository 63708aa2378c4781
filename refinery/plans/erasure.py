"""Erasing one commenter from every layer.

All versions that carry the address go, and so do all other versions of the same
comments. Bronze is what tells which comments those are, so it is erased last: a run that
stops before can simply be repeated. Comments without id form one group, whose latest
version may have been the commenter's; that group is split anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.bodies import body_parts, body_without, few_at_once
from refinery.functions.columns import col, normalized, utc_date
from refinery.operators import marts
from refinery.operators.quality import DUPLICATES, QUARANTINE, REASON, ROUTE, split_versions
from refinery.plans import bronze
from refinery.plans.entities import COMMENTS, POSTS
from refinery.plans.gold import GoldTables, publish
from refinery.plans.reports import NORMALIZED_EMAIL_SQL
from refinery.plans.silver import CLEAN_POSTS_SQL, COMMENT_INVALID_SQL, RANKED_COMMENTS_SQL, SilverTables, refine
from refinery.sources import landing, tables
from refinery.sources.audit import AuditLog
from refinery.sources.rewrite import finish_replacement, replace_rows
from refinery.sources.workspace import new_workspace

ADDRESS = "relay.bot@zeta-relay.example"
#: The day of a landed response, by which its table is laid out.
LANDED_ON = "landed_on"


def wrote(address: str, email: str = "email") -> Column:
    """Whether an address column names the commenter, whatever its case and padding."""
    return F.coalesce(normalized(email) == address.strip().lower(), F.lit(False))


def without_commenter(rows: DataFrame, address: str, ids: DataFrame) -> DataFrame:
    """Rows that neither carry the address nor share an id with one that does."""
    return rows.filter(~wrote(address)).join(ids, "id", "left_anti").select(*[col(c) for c in rows.columns])


def erase_from_days(spark: SparkSession, table: str, day: str, touched: DataFrame, remaining: DataFrame) -> None:
    """Replace those days of ``table`` that ``touched`` has rows of."""
    days = [r[0] for r in touched.select(day).distinct().collect()]  # one row a day
    if days:
        known = [d for d in days if d is not None]
        chosen = col(day).isin(known) | (col(day).isNull() if len(known) < len(days) else F.lit(False))
        replace_rows(table, remaining.filter(chosen), [{day: d} for d in days])


def erase_from_responses(spark: SparkSession, table: str, sources: list[int], address: str, ids: DataFrame) -> None:
    """Cut the commenter's records out of landed bodies of the given sources; all other text stays as it was received."""
    finish_replacement(spark, table)
    landed = spark.read.table(table)
    records = (landed.filter(F.col("source_id").isin(sources)).select("response_id", LANDED_ON, F.explode(body_parts("body")).alias("_r"))
               .select("response_id", LANDED_ON, "_r.*"))
    marked = records.join(ids.withColumn("_known", F.lit(True)), "id", "left").filter(wrote(address) | F.col("_known"))
    cuts = (marked.groupBy("response_id", LANDED_ON).agg(F.collect_set(F.struct("start", "end")).alias("_cuts")).checkpoint())
    cut = landed.join(cuts.drop(LANDED_ON), "response_id", "left")
    erase_from_days(spark, table, LANDED_ON, cuts, cut.withColumn("body", body_without("body", "_cuts")).drop("_cuts"))


def erase(spark: SparkSession, address: str, table: str, silver: SilverTables, gold: GoldTables, clean_posts: DataFrame,
          responses: str, sources: list[int]) -> None:
    """Remove the commenter from landed ``responses``, the silver and gold tables and the bronze ``table``."""
    for name in (table, silver.clean, silver.quarantine, silver.duplicates):
        finish_replacement(spark, name)
    history = spark.read.table(table)
    ids = history.filter(wrote(address) & F.col("id").isNotNull()).select("id").distinct().checkpoint()
    with few_at_once(spark):
        erase_from_responses(spark, responses, sources, address, ids)
    replace_rows(silver.clean, without_commenter(spark.read.table(silver.clean), address, ids))
    nameless = history.filter(F.col("id").isNull() & ~wrote(address))
    routed = split_versions(nameless, COMMENTS.keys, COMMENTS.payload).checkpoint()
    for name, route in ((silver.quarantine, QUARANTINE), (silver.duplicates, DUPLICATES)):
        kept = without_commenter(spark.read.table(name).filter("id is not null"), address, ids)
        replace_rows(name, kept.unionByName(routed.filter(F.col(ROUTE) == route).drop(ROUTE, *([] if route == QUARANTINE else [REASON]))))
    comments = spark.read.table(silver.clean)
    per_post = marts.comments_per_post(comments)
    tables.replace(per_post, gold.comments_per_post)
    tables.replace(marts.user_engagement(clean_posts, comments, per_post), gold.user_engagement)
    gone = history.join(ids.withColumn("_known", F.lit(True)), "id", "left").filter(wrote(address) | F.col("_known"))
    erase_from_days(spark, table, bronze.BRONZE_PARTITION, gone, without_commenter(history, address, ids))


def erase_commenter(spark: SparkSession, folder: str, address: str = ADDRESS) -> DataFrame:
    """Build all layers from the landed tables, erase one commenter, and report the rows of each table before and after."""
    ws = new_workspace(spark, "erasure")
    audit = AuditLog(spark, ws.table("audit_log"))
    silver, gold, posts = SilverTables.in_workspace(ws, "comments"), GoldTables.in_workspace(ws), SilverTables.in_workspace(ws, "posts")
    table, responses = ws.table("comments"), ws.table("api_responses")
    tables.append_evolving(COMMENTS.bronze(spark, folder), table, [bronze.BRONZE_PARTITION])
    landed = landing.api_responses(spark, folder)
    tables.append_evolving(landed.withColumn(LANDED_ON, utc_date(F.col("requested_at"))), responses, [LANDED_ON])
    refine(POSTS.bronze(spark, folder), posts, audit, "posts", POSTS.keys, POSTS.payload)
    refine(spark.read.table(table), silver, audit, "comments", COMMENTS.keys, COMMENTS.payload)
    clean_posts = spark.read.table(posts.clean)
    publish(clean_posts, spark.read.table(silver.clean), gold, audit)
    names = {"comments": table, "comments_clean": silver.clean, "comments_quarantine": silver.quarantine, "comments_duplicates": silver.duplicates,
             "comments_per_post": gold.comments_per_post, "user_engagement": gold.user_engagement}
    before = {name: spark.read.table(t).count() for name, t in names.items()}
    with audit.stage("bronze", "comments_erasure") as run:
        erase(spark, address, table, silver, gold, clean_posts, responses,
              [s.source_id for s in bronze.load_sources(spark, folder) if s.entity == "comments"])
        run.count = before["comments"] - spark.read.table(table).count()
    return spark.createDataFrame([(name, before[name], spark.read.table(t).count()) for name, t in names.items()],
                                 "table_name string, rows_before bigint, rows_after bigint")


LAYERS = ("comments", "comments_clean", "comments_quarantine", "comments_duplicates", "comments_per_post", "user_engagement")


def _layers_sql(comments: str) -> str:
    """Rows of the six tables computed from the given comment versions (DuckDB dialect), one column each."""
    clean = f"rn = 1 AND NOT {COMMENT_INVALID_SQL.replace('id IS', 'r.id IS', 1).replace('body', 'r.body')}"
    return f"""
SELECT count(*) AS comments, count(*) FILTER ({clean}) AS comments_clean, count(*) FILTER (rn = 1 AND NOT ({clean})) AS comments_quarantine,
       count(*) FILTER (rn > 1) AS comments_duplicates, count(DISTINCT postId) FILTER ({clean}) AS comments_per_post,
       count(DISTINCT p.userId) FILTER ({clean}) AS user_engagement
FROM ({RANKED_COMMENTS_SQL.replace("comment_versions", comments)}) r LEFT JOIN ({CLEAN_POSTS_SQL}) p ON p.id = r.postId"""


_TABLES_SQL = " UNION ALL ".join(f"SELECT '{name}' AS table_name, b.{name} AS rows_before, a.{name} AS rows_after FROM b, a" for name in LAYERS)
ERASE_COMMENTER_SQL = f"""
WITH marked AS (SELECT *, coalesce({NORMALIZED_EMAIL_SQL} = '{ADDRESS}', false) AS own FROM comment_versions),
     remaining AS (SELECT * FROM marked WHERE NOT own AND (id IS NULL OR id NOT IN (SELECT id FROM marked WHERE own AND id IS NOT NULL))),
     b AS ({_layers_sql("comment_versions")}), a AS ({_layers_sql("remaining")})
{_TABLES_SQL}
"""
