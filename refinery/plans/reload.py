"""Reloading bronze by day: what the landed responses hold takes the place of the days it covers.

An append would double the rows of a day that is loaded again. Here every day that has
new rows is replaced whole, so a second run leaves the same rows as the first. Days
without new rows stay, and so do rows without a day.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.columns import utc_date
from refinery.plans import bronze
from refinery.plans.entities import ENTITIES
from refinery.sources import payloads, tables
from refinery.sources.audit import AuditLog
from refinery.sources.rewrite import finish_replacement, replace_rows
from refinery.sources.workspace import new_workspace


def reload_days(spark: SparkSession, responses: DataFrame, fields: payloads.SourceFields, table: str) -> list[date]:
    """Replace the days of ``table`` that the accepted ones of ``responses`` (classified) cover; returns those days.

    Fields that the table lacks and some accepted record holds become columns; older rows read NULL in them.
    """
    finish_replacement(spark, table)
    responses = responses.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = bronze.bronze_rows(responses, fields)
        lacking = set(rows.columns) - set(spark.read.table(table).columns)
        rows = rows.drop(*bronze.unheld_fields(responses, fields, lacking))
        tables.evolve(spark, table, rows.schema)
        loaded = responses.filter((F.col("outcome") == payloads.LOADED) & (F.col("records") > 0))
        days = [r[0] for r in loaded.select(utc_date(F.col("requested_at"))).distinct().collect()]  # one row a day
        if days:
            replace_rows(table, tables.align(rows, spark.read.table(table).schema.fields), [{bronze.BRONZE_PARTITION: d} for d in days])
    finally:
        responses.unpersist()
    return days


def bronze_reload_days(spark: SparkSession, folder: str) -> DataFrame:
    """Reload both bronze tables from all landed responses; rows of every day before and after."""
    ws = new_workspace(spark, "reload")
    audit, sources, report = AuditLog(spark, ws.table("audit_log")), bronze.load_sources(spark, folder), []
    for entity in ENTITIES:
        table = ws.table(f"bronze_{entity.name}")
        tables.append_evolving(entity.bronze(spark, folder), table, [bronze.BRONZE_PARTITION])

        def sizes() -> dict[date | None, int]:
            return {r[0]: r[1] for r in spark.read.table(table).groupBy(bronze.BRONZE_PARTITION).count().collect()}  # one row a day

        before = sizes()
        with audit.stage("bronze", entity.name) as run:
            days = set(reload_days(spark, bronze.classified(spark, folder, entity.name, sources), bronze.source_fields(sources, entity.name), table))
            after = sizes()
            run.count = sum(after.get(d, 0) for d in days)
        report += [(entity.name, d, before.get(d, 0), after.get(d, 0), d in days) for d in before.keys() | after.keys()]
    return spark.createDataFrame(report, "entity string, ingestion_date date, rows_before bigint, rows_after bigint, replaced boolean")


# Expected-result SQL (DuckDB dialect) over the landed tables, used by the tests.
BRONZE_RELOAD_DAYS_SQL = f"""
WITH old AS (SELECT 'posts' AS entity, ingestion_date, count(*) AS n FROM post_versions GROUP BY 2
             UNION ALL SELECT 'comments', ingestion_date, count(*) FROM comment_versions GROUP BY 2),
     fresh AS (SELECT o.entity, CAST(timezone('UTC', a.at) AS DATE) AS ingestion_date, CAST(sum(o.records) AS BIGINT) AS n
               FROM ({bronze.RESPONSE_BATCH_OUTCOMES_SQL}) o
               JOIN (SELECT response_id, any_value(requested_at) AS at FROM api_responses GROUP BY 1) a USING (response_id)
               WHERE o.outcome = 'loaded' AND o.entity IN ('posts', 'comments') GROUP BY 1, 2)
SELECT coalesce(old.entity, fresh.entity) AS entity, coalesce(old.ingestion_date, fresh.ingestion_date) AS ingestion_date,
       coalesce(old.n, 0) AS rows_before, coalesce(fresh.n, old.n) AS rows_after, fresh.n IS NOT NULL AS replaced
FROM old FULL JOIN fresh ON old.entity = fresh.entity AND old.ingestion_date = fresh.ingestion_date
"""
