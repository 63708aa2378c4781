"""Repair of quarantined records from their own history.

A record is in quarantine because its latest version lacks a field. Each missing field
takes the value of the newest version that still had it, on its own, so one record may
draw on several versions. Records that become whole move to the clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.columns import all_present, col
from refinery.operators.quality import REASON
from refinery.operators.versions import latest_with_keys_present, order_for
from refinery.plans.entities import ENTITIES, Entity
from refinery.plans.silver import RANKED_COMMENTS_SQL, RANKED_POSTS_SQL, SilverTables, refine
from refinery.sources import tables
from refinery.sources.audit import AuditLog
from refinery.sources.rewrite import finish_replacement, replace_rows
from refinery.sources.workspace import new_workspace


def fill_missing(quarantined: DataFrame, history: DataFrame, entity: Entity) -> DataFrame:
    """``quarantined`` with its missing fields filled from ``history``, and ``_found``: what was found for each of them.

    ``_found`` lists ``column_name``, ``value`` (as text) and ``found_at``; the last two
    are NULL where no version has a value. Values are combined before the shuffle, so a
    record with very many versions is no burden.
    """
    fields = list(entity.tiebreak)
    copies = history.join(quarantined.select("id"), "id", "left_semi")
    newness = order_for(copies, entity.keys, entity.payload).sort_key(copies)
    newest = copies.groupBy("id").agg(*[
        F.min_by(F.struct(col(c).alias("value"), "ingestion_time"), F.when(col(c).isNotNull(), newness)).alias(f"_{c}") for c in fields])
    missing = [F.when(col(c).isNull(), F.struct(
        F.lit(c).alias("column_name"), F.col(f"_{c}.value").cast("string").alias("value"),
        F.col(f"_{c}.ingestion_time").alias("found_at"))) for c in fields]
    rest = [c for c in quarantined.columns if c not in fields]
    return quarantined.join(newest, "id", "left").select(
        *[col(c) for c in rest], *[F.coalesce(col(c), F.col(f"_{c}.value")).alias(c) for c in fields],
        F.array_compact(F.array(*missing)).alias("_found"))


def repair(spark: SparkSession, history: DataFrame, out: SilverTables, entity: Entity, report: str) -> int:
    """Move quarantined records that can be made whole to the clean table; returns how many it gained.

    ``report`` gets one row per missing field. Others stay in quarantine as they are.
    A record that clean already holds is not added again, so a stopped repair can be repeated.
    """
    finish_replacement(spark, out.quarantine)
    quarantine = spark.read.table(out.quarantine)
    latest = latest_with_keys_present(quarantine.drop(REASON), order_for(quarantine.drop(REASON), entity.keys, entity.payload))
    filled = fill_missing(latest, history, entity).withColumn("repaired", all_present(list(entity.payload))).checkpoint()
    tables.replace(filled.select("id", F.explode("_found").alias("_f"), "repaired").select("id", "_f.*", "repaired"), report)
    whole = filled.filter("repaired").drop("_found", "repaired")
    gained = tables.append_evolving(whole.join(spark.read.table(out.clean).select("id"), "id", "left_anti").checkpoint(), out.clean)
    replace_rows(out.quarantine, quarantine.join(whole.select("id"), "id", "left_anti"))
    return gained


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Split both entities, repair what is in quarantine, and list every missing field with what was found for it."""
    ws = new_workspace(spark, "repair")
    audit, reports = AuditLog(spark, ws.table("audit_log")), []
    for entity in ENTITIES:
        out, history = SilverTables.in_workspace(ws, entity.name), entity.bronze(spark, folder)
        refine(history, out, audit, entity.name, entity.keys, entity.payload)
        with audit.stage("silver", f"{entity.name}_repair") as run:
            run.count = repair(spark, history, out, entity, ws.table(f"{entity.name}_repairs"))
        reports.append(spark.read.table(ws.table(f"{entity.name}_repairs")).select(F.lit(entity.name).alias("entity"), "*"))
    return reports[0].unionByName(reports[1])


def _repair_sql(entity: Entity, ranked: str) -> str:
    """Expected-result SQL (DuckDB dialect) of one entity's repairs."""
    missing = " UNION ALL ".join(
        f"""SELECT q.id, '{c}' AS column_name, CAST(v.{c} AS VARCHAR) AS value, v.ingestion_time AS found_at
            FROM r q LEFT JOIN r v ON v.id = q.id AND v.rn = (SELECT min(rn) FROM r WHERE r.id = q.id AND r.{c} IS NOT NULL)
            WHERE q.rn = 1 AND q.id IS NOT NULL AND q.{c} IS NULL""" for c in entity.tiebreak)
    return f"""SELECT '{entity.name}' AS entity, *, bool_and(value IS NOT NULL) OVER (PARTITION BY id) AS repaired
               FROM (WITH r AS ({ranked}) {missing})"""


QUARANTINE_REPAIR_SQL = f"{_repair_sql(ENTITIES[0], RANKED_POSTS_SQL)} UNION ALL {_repair_sql(ENTITIES[1], RANKED_COMMENTS_SQL)}"
