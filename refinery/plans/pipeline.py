"""Whole refreshes: bronze, then silver, then gold, in one application.

``run_all`` ingests every landed response into the bronze tables, re-splits
silver for posts and comments over the grown bronze history, and republishes
the gold marts. A rejected response fails only its own audit row; a failed
silver or gold stage raises and stops the stages after it. Bronze may carry
read-only history (the landed version tables): it is read together with the
appended rows, aligned by column name, so history is never copied.

``config_refresh`` runs bronze and silver per enabled feed source with that
source's own key and required columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.quality import CLEAN, DUPLICATES, QUARANTINE, ROUTE, split_versions
from refinery.operators.versions import INGESTION_COLUMNS
from refinery.plans import bronze
from refinery.plans.gold import GoldTables, publish, read_marts
from refinery.plans.silver import SilverTables, refine
from refinery.sources import landing, payloads, tables
from refinery.sources.audit import AuditLog, utc_now
from refinery.sources.workspace import Layers, Workspace, new_workspace


@dataclass(frozen=True)
class BronzeTable:
    """An appendable bronze table, optionally in front of read-only history."""

    table: str
    history: DataFrame | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        appended = spark.read.table(self.table)
        if self.history is None:
            return appended
        return self.history.unionByName(appended, allowMissingColumns=True)


def run_all(spark: SparkSession, folder: str, ws: Workspace | Layers, clock: Callable[[], datetime] = utc_now,
            with_history: bool = True, run_at: datetime | None = None) -> GoldTables:
    """Bronze for both entities, silver for both, then gold; returns the gold tables.

    ``run_at`` (a UTC time) replaces the clock: every audit row of the run then
    carries that one time, which makes reruns reproducible.
    """
    if run_at is not None:
        clock = fixed_clock(run_at)
    audit = AuditLog(spark, ws.table("audit_log"), clock)
    sources = bronze.load_sources(spark, folder)
    # One parse of every landed response, shared by both entities' ingest.
    classified = bronze.classified_all(spark, folder, sources).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    bronzes = {}
    try:
        for entity, landed_table in (("posts", landing.POST_VERSIONS), ("comments", landing.COMMENT_VERSIONS)):
            history = landing.read_landed(spark, folder, landed_table) if with_history else None
            table = ws.table(f"bronze_{entity}")
            if history is not None:
                bronze.create_bronze_like(spark, history.schema, table)
            fields = bronze.source_fields(sources, entity)
            bronze.ingest(spark, classified.filter(F.col("entity") == entity), fields, table, audit,
                          ws.table(f"{entity}_ingested"), clock)
            bronzes[entity] = BronzeTable(table, history)
    finally:
        classified.unpersist()
    silver = {}
    for entity in ("posts", "comments"):
        df = bronzes[entity].read(spark)
        out = SilverTables.in_workspace(ws, entity)
        refine(df, out, audit, entity, keys=("id",))
        silver[entity] = out
    gold = GoldTables.in_workspace(ws)
    publish(spark.read.table(silver["posts"].clean), spark.read.table(silver["comments"].clean), gold, audit)
    return gold


def fixed_clock(at: datetime) -> Callable[[], datetime]:
    """A clock that always reads ``at``."""
    def clock() -> datetime:
        return at
    return clock


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed responses, re-split silver, republish gold; returns the marts long."""
    ws = new_workspace(spark, "refresh")
    return read_marts(spark, run_all(spark, folder, ws, run_at=utc_now()))


#: The data tables of a refresh, by layer.
LAYER_TABLES = {
    "bronze": ("posts", "comments"),
    "silver": tuple(f"{entity}_{part}" for entity in ("posts", "comments") for part in (CLEAN, QUARANTINE, DUPLICATES)),
    "gold": ("user_activity", "comments_per_post", "user_engagement"),
}


def refresh_layers(spark: SparkSession, folder: str, layers: Layers = Layers()) -> DataFrame:
    """A whole refresh into the given schemas; returns ``layer, table_name, row_count`` of its data tables.

    Bronze starts as a copy of the landed history. If no landed response holds
    a record, the run fails before it writes any data table.
    """
    layers.create(spark)
    audit = AuditLog(spark, layers.table("audit_log"))
    sources = bronze.load_sources(spark, folder)
    with audit.failures("bronze", "api_responses"):
        responses = bronze.with_source(spark, landing.api_responses(spark, folder), sources)
        bronze.require_records(bronze.classified_all(spark, folder, sources, responses))
        for entity, landed_table in (("posts", landing.POST_VERSIONS), ("comments", landing.COMMENT_VERSIONS)):
            if not spark.catalog.tableExists(layers.table(f"bronze_{entity}")):
                tables.append_evolving(landing.read_landed(spark, folder, landed_table), layers.table(f"bronze_{entity}"),
                                       [bronze.BRONZE_PARTITION])
    run_all(spark, folder, layers, with_history=False)
    counts = [spark.read.table(f"`{layers.catalog}`.`{getattr(layers, layer)}`.`{name}`")
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
              for layer, names in LAYER_TABLES.items() for name in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def named_layers_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A whole refresh into fresh schemas of the session's catalog, with the rows of every data table."""
    run = uuid.uuid4().hex[:12]
    layers = Layers(spark.catalog.currentCatalog(), f"bronze_{run}", f"silver_{run}", f"gold_{run}")
    return refresh_layers(spark, folder, layers)


def stage_audit_records(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows one full bronze, silver and gold refresh appends."""
    ws = new_workspace(spark, "audited_refresh")
    run_all(spark, folder, ws)
    return spark.read.table(ws.table("audit_log"))


def _source_routing(df: DataFrame, keys: tuple[str, ...], payload: list[str],
                    required: tuple[str, ...] | None) -> DataFrame:
    return split_versions(df, keys, payload, None if required is None else list(required))


def config_refresh(spark: SparkSession, folder: str, ws: Workspace,
                   clock: Callable[[], datetime] = utc_now) -> DataFrame:
    """Bronze and silver per enabled source, by its configured keys and required columns.

    Returns one row per enabled source with its bronze, clean, quarantine and duplicate counts.
    """
    audit = AuditLog(spark, ws.table("audit_log"), clock)
    sources = bronze.load_sources(spark, folder)
    # One parse of every landed response, shared by all sources.
    responses = bronze.classified_all(spark, folder, sources).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _refresh_sources(spark, sources, responses, ws, audit, clock)
    finally:
        responses.unpersist()


def _refresh_sources(spark: SparkSession, sources: list[bronze.Source], responses: DataFrame, ws: Workspace, audit: AuditLog,
                     clock: Callable[[], datetime]) -> DataFrame:
    results = []
    for s in sorted((s for s in sources if s.enabled), key=lambda s: s.source_id):
        fields = payloads.SourceFields(s.entity, {s.source_id: payloads.declared_fields(s.declared_schema)}
                                       if s.declared_schema else {})
        kept = [f.name for f in (fields.by_source.get(s.source_id) or fields.default)]
        mine = responses.filter(F.col("source_id") == s.source_id)
        prefix = f"{s.target_table}_{s.source_id}"
        table = ws.table(f"bronze_{prefix}")
        with audit.stage("bronze", s.target_table) as run:
            run.count = bronze.ingest(spark, mine, fields, table, None, ws.table(f"{prefix}_ingested"), clock).rows
        df = spark.read.table(table).select(*kept, *INGESTION_COLUMNS) if spark.catalog.tableExists(table) else None
        if df is None:
            results.append((s.source_id, s.target_table, 0, 0, 0, 0))
            continue
        out = SilverTables.in_workspace(ws, prefix)
        counts = refine(df, out, audit, s.target_table, keys=s.key_columns, payload=kept,
                        required=None if s.required_columns is None else list(s.required_columns))
        total = counts.clean + counts.quarantine + counts.duplicates
        results.append((s.source_id, s.target_table, total, counts.clean, counts.quarantine, counts.duplicates))
    return spark.createDataFrame(results, "source_id bigint, target_table string, bronze_rows bigint, "
                                          "clean_rows bigint, quarantine_rows bigint, duplicate_rows bigint")


def config_driven_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Per enabled feed source: ingest and split by its own key and required columns; report the routing."""
    return config_refresh(spark, folder, new_workspace(spark, "config_refresh"))


def source_routing(spark: SparkSession, folder: str) -> DataFrame:
    """The routing of every enabled source's rows, lazily, without writing (used to check the refresh)."""
    sources = bronze.load_sources(spark, folder)
    parts = []
    for s in sorted((s for s in sources if s.enabled), key=lambda s: s.source_id):
        fields = payloads.SourceFields(s.entity, {s.source_id: payloads.declared_fields(s.declared_schema)}
                                       if s.declared_schema else {})
        kept = [f.name for f in (fields.by_source.get(s.source_id) or fields.default)]
        mine = payloads.classify(bronze.landed_by(spark, folder, s), fields)
        rows = bronze.bronze_rows(mine, fields).select(*kept, *INGESTION_COLUMNS)
        routed = _source_routing(rows, s.key_columns, kept, s.required_columns)
        parts.append(routed.groupBy().agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count(F.when(F.col(ROUTE) == CLEAN, 1)).alias("clean_rows"),
            F.count(F.when(F.col(ROUTE) == QUARANTINE, 1)).alias("quarantine_rows"),
            F.count(F.when(F.col(ROUTE) == DUPLICATES, 1)).alias("duplicate_rows"))
            .select(F.lit(s.source_id).cast("bigint").alias("source_id"), F.lit(s.target_table).alias("target_table"),
                    "bronze_rows", "clean_rows", "quarantine_rows", "duplicate_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
