"""Bronze: parse landed responses into record rows and append them by day.

The feed configuration (``feed_sources``) is a small table of endpoints; it is
read once on the driver to build the per-source parsing rules and is
broadcast where it is joined. Landed responses are deduplicated by
``response_id`` (a response landed twice is one response), classified once,
and the accepted ones are exploded into records that are appended to a
bronze table partitioned by ``ingestion_date``, growing its schema when an
accepted record holds a kept field that is new. Every response gets one audit row, and a ledger of
ingested response ids (with a started/done protocol) makes a rerun load every
response exactly once, even after an interrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.columns import type_name, utc_date
from refinery.sources import landing, payloads, tables
from refinery.sources.audit import AUDIT_SCHEMA, FAILED, SUCCESS, AuditLog, utc_now
from refinery.sources.workspace import Workspace, new_workspace

BRONZE_PARTITION = "ingestion_date"


@dataclass(frozen=True)
class Source:
    source_id: int
    entity: str
    url: str
    target_table: str
    key_columns: tuple[str, ...]
    required_columns: tuple[str, ...] | None
    declared_schema: str | None
    enabled: bool


def load_sources(spark: SparkSession, folder: str) -> list[Source]:
    """The endpoint configuration; a fixed-size table, read once on the driver."""
    rows = landing.feed_sources(spark, folder).collect()
    return [Source(r["source_id"], r["entity"], r["url"], r["target_table"], tuple(r["key_columns"] or ()),
                   None if r["required_columns"] is None else tuple(r["required_columns"]),
                   r["declared_schema"], bool(r["enabled"])) for r in rows]


def source_fields(sources: list[Source], entity: str) -> payloads.SourceFields:
    declared = {s.source_id: payloads.declared_fields(s.declared_schema)
                for s in sources if s.entity == entity and s.declared_schema}
    return payloads.SourceFields(entity, declared)


def all_source_fields(sources: list[Source]) -> payloads.SourceFields:
    """Kept fields of every source, declared or its entity's default: one parser for all responses."""
    fields = {s.source_id: (payloads.declared_fields(s.declared_schema) if s.declared_schema
                            else payloads.DEFAULT_FIELDS.get(s.entity, ())) for s in sources}
    return payloads.SourceFields("", fields)


def classified_all(spark: SparkSession, folder: str, sources: list[Source],
                   responses: DataFrame | None = None) -> DataFrame:
    """Every distinct landed response classified in one pass, whatever its entity."""
    responses = landed(spark, folder, sources) if responses is None else responses
    return payloads.classify(responses, all_source_fields(sources))


def source_frame(spark: SparkSession, sources: list[Source]) -> DataFrame:
    schema = "source_id bigint, entity string, source_url string, target_table string"
    return spark.createDataFrame([(s.source_id, s.entity, s.url, s.target_table) for s in sources], schema)


#: Up to so many responses that landed several times are looked up in memory.
MOST_REPEATED = 1_000_000


def landed_once(responses: DataFrame) -> DataFrame:
    """One row of each response; ``responses`` must be read from Parquet files.

    Copies are found by id and place alone, so no body is shuffled. If there are
    too many repeated ids to hand to every task, all rows are shuffled by id.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    copies = (responses.select("response_id", place.alias("_kept")).groupBy("response_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_kept").alias("_kept")).filter("_n > 1").drop("_n").persist())
    if copies.count() > MOST_REPEATED:
        return responses.dropDuplicates(["response_id"])
    placed = responses.select("*", place.alias("_place")).join(F.broadcast(copies), "response_id", "left")
    return placed.filter(F.col("_kept").isNull() | (F.col("_kept") == F.col("_place"))).select(*responses.columns)


def landed(spark: SparkSession, folder: str, sources: list[Source]) -> DataFrame:
    """Distinct landed responses with their source's entity and target table."""
    return with_source(spark, landed_once(landing.api_responses(spark, folder)), sources)


def landed_by(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Distinct landed responses of one source; those of the others are left out first."""
    mine = landing.api_responses(spark, folder).filter(F.col("source_id") == source.source_id)
    return with_source(spark, landed_once(mine), [source])


def with_source(spark: SparkSession, responses: DataFrame, sources: list[Source]) -> DataFrame:
    # The endpoint list has one row per configured source: a bounded broadcast.
    return responses.join(F.broadcast(source_frame(spark, sources)), "source_id", "left")


def classified(spark: SparkSession, folder: str, entity: str,
               sources: list[Source] | None = None, responses: DataFrame | None = None) -> DataFrame:
    sources = load_sources(spark, folder) if sources is None else sources
    responses = landed(spark, folder, sources) if responses is None else responses
    return payloads.classify(responses.filter(F.col("entity") == entity), source_fields(sources, entity))


def bronze_rows(classified_responses: DataFrame, fields: payloads.SourceFields) -> DataFrame:
    """Record rows of the accepted responses, stamped with the response's request time."""
    recs = payloads.records(classified_responses, fields, extra=["requested_at"])
    names = [f.name for f in fields.all_fields()]
    return recs.select(*names, F.col("requested_at").alias("ingestion_time"),
                       utc_date(F.col("requested_at")).alias("ingestion_date"))


class NoRecords(ValueError):
    """No landed response of the batch yielded a record."""


def require_records(classified_responses: DataFrame) -> None:
    """Fail before any write when no response of the batch was accepted with at least one record."""
    accepted = classified_responses.filter((F.col("outcome") == payloads.LOADED) & (F.col("records") > 0))
    if accepted.isEmpty():
        raise NoRecords("No data fetched from API: no response of the batch yielded a record")


def unheld_fields(accepted: DataFrame, fields: payloads.SourceFields, names: set[str]) -> list[str]:
    """Those of ``names`` that no record of an accepted response holds."""
    wanted = [f for f in fields.all_fields() if f.name in names]
    if not wanted:
        return []

    def held(field: payloads.Field) -> F.Column:
        return F.max(F.exists("_records", lambda r: fields.holds(r, field))).alias(field.name)

    found = accepted.filter(F.col("outcome") == payloads.LOADED).agg(*[held(f) for f in wanted]).first()
    return [f.name for f in wanted if not found[f.name]]


@dataclass(frozen=True)
class IngestResult:
    responses: int
    rows: int


def ingest(spark: SparkSession, responses: DataFrame, fields: payloads.SourceFields, table: str,
           audit: AuditLog | None, ledger: str, clock: Callable[[], datetime] = utc_now,
           strict: bool = False) -> IngestResult:
    """Append the records of not-yet-ingested ``responses`` (already classified) to ``table``.

    The ledger makes a rerun load every response exactly once. Before any row
    is written, the pending responses are recorded as ``started``; after the
    rows are stored they are recorded as ``done``. A rerun skips ``done``
    responses. A response left ``started`` by an interrupted run may already
    have its rows in bronze: what all earlier responses of its request time
    should have stored, less what bronze holds for that time, is appended (a
    multiset difference, so identical records of different responses all stay).
    With ``strict``, a batch in which no response yields a record fails
    before anything is written. With ``audit``, each response gets a run record,
    and a run that breaks gets one with the cause.

    An existing table gets those columns it lacks that some accepted record holds.
    """
    start = clock()
    responses = responses.drop("body")  # the parsed records stand for it, and are kept in memory below
    pending, recovering = responses, None
    if spark.catalog.tableExists(ledger):
        log = spark.read.table(ledger)
        done = log.filter(F.col("state") == LEDGER_DONE).select("response_id")
        pending = pending.join(done, "response_id", "left_anti")
        started = log.filter(F.col("state") == LEDGER_STARTED).select("response_id").distinct()
        recovering = started.join(done, "response_id", "left_anti")
    pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with nullcontext() if audit is None else audit.failures("bronze", fields.entity):
            if strict:
                require_records(pending)
            run_id = str(uuid.uuid4())
            tables.append_evolving(_ledger_rows(pending, run_id, LEDGER_STARTED), ledger)
            rows = bronze_rows(pending, fields)
            if spark.catalog.tableExists(table):
                new = set(rows.columns) - set(spark.read.table(table).columns)
                rows = rows.drop(*unheld_fields(pending, fields, new))
                if recovering is not None:
                    tables.evolve(spark, table, rows.schema)
                    rows = _missing_rows(spark, responses, pending, recovering, fields, table, rows.columns)
            written = tables.append_evolving(rows, table, partition_by=[BRONZE_PARTITION])
            end = clock()
            n = tables.append_evolving(_ledger_rows(pending, run_id, LEDGER_DONE), ledger)
        if audit is not None:
            audit.append_frame(response_audit(pending, start, end))
    finally:
        pending.unpersist()
    return IngestResult(n, written)


LEDGER_STARTED = "started"
LEDGER_DONE = "done"


def _ledger_rows(pending: DataFrame, run_id: str, state: str) -> DataFrame:
    return pending.select("response_id", "source_id", "outcome", F.lit(run_id).alias("run_id"),
                          F.lit(state).alias("state"))


def _missing_rows(spark: SparkSession, responses: DataFrame, pending: DataFrame, recovering: DataFrame,
                  fields: payloads.SourceFields, table: str, columns: list[str]) -> DataFrame:
    """Rows to append: all rows of fresh responses, and for interrupted ones only those not yet stored.

    The table has all ``columns``; the others are held by no record that is to be stored.
    """
    again = pending.join(recovering, "response_id", "left_semi")
    fresh = pending.join(recovering, "response_id", "left_anti")
    stored = spark.read.table(table)
    times = again.select("requested_at").distinct()
    earlier = responses.join(fresh.select("response_id"), "response_id", "left_anti").join(times, "requested_at", "left_semi")
    same_time = (stored.join(times.withColumnRenamed("requested_at", "ingestion_time"), "ingestion_time", "left_semi")
                 .select(*columns))
    return (bronze_rows(fresh, fields).select(*columns)
            .unionByName(bronze_rows(earlier, fields).select(*columns).exceptAll(same_time)))


def response_audit(pending: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """One audit row per response: SUCCESS with its record count, or FAILED with the cause."""
    ok = F.col("outcome") == payloads.LOADED
    message = F.concat(F.col("cause"), F.lit(" (response "), F.col("response_id").cast("string"),
                       F.lit(", "), F.coalesce(F.col("url"), F.lit("")), F.lit(")"),
                       F.when(F.col("error").isNotNull(), F.concat(F.lit(": "), F.col("error"))).otherwise(""))
    return pending.select(
        F.expr("uuid()").alias("audit_id"), F.lit("bronze").alias("layer"),
        F.col("target_table").alias("table_name"),
        F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(ok, F.col("records")).cast("bigint").alias("record_count"),
        F.lit(start).cast("timestamp").alias("start_time"), F.lit(end).cast("timestamp").alias("end_time"),
        F.when(ok, F.lit("")).otherwise(message).alias("error_message"))


def create_bronze_like(spark: SparkSession, schema: T.StructType, table: str) -> None:
    tables.create_like(spark, schema, table, partition_by=[BRONZE_PARTITION])


def _ingest_job(spark: SparkSession, folder: str, entity: str, landed_table: str) -> tuple[Workspace, str]:
    ws = new_workspace(spark, f"bronze_{entity}")
    sources = load_sources(spark, folder)
    table = ws.table(entity)
    create_bronze_like(spark, landing.read_landed(spark, folder, landed_table).schema, table)
    ingest(spark, classified(spark, folder, entity, sources), source_fields(sources, entity), table,
           AuditLog(spark, ws.table("audit_log")), ws.table(f"{entity}_ingested"))
    return ws, table


def bronze_ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed post responses and append their records to a bronze posts table."""
    _, table = _ingest_job(spark, folder, "posts", landing.POST_VERSIONS)
    return spark.read.table(table).select("id", "userId", "title", "body", "tag", "ingestion_time",
                                          "ingestion_date")


def bronze_ingest_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed comment responses and append their records, nested fields included."""
    _, table = _ingest_job(spark, folder, "comments", landing.COMMENT_VERSIONS)
    stored = spark.read.table(table)
    kept = [T.StructField(f.name, f.dtype) for f in payloads.COMMENT_FIELDS]
    stamps = [stored.schema[c] for c in ("ingestion_time", "ingestion_date")]
    return tables.align(stored, kept + stamps).select("id", "postId", "name", "email", "body", "meta", "labels",
                                                      "ingestion_time", "ingestion_date")


def bronze_schema_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze tables' columns after the landed responses are appended, in introduction order."""
    rows = []
    for entity, landed_table in (("posts", landing.POST_VERSIONS), ("comments", landing.COMMENT_VERSIONS)):
        _, table = _ingest_job(spark, folder, entity, landed_table)
        for i, f in enumerate(tables.columns(spark, table), start=1):
            rows.append((entity, f.name, i, type_name(f.dataType)))
    return spark.createDataFrame(rows, "entity string, column_name string, position int, spark_type string")


def response_batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed response: loaded or failed, its record count and the cause."""
    sources = load_sources(spark, folder)
    every = classified_all(spark, folder, sources, with_source(spark, landing.api_responses(spark, folder), sources))
    # Copies of a response are dropped last, so that no body is shuffled.
    return (every.select("response_id", "source_id", "entity", "outcome", "records", "cause")
            .dropDuplicates(["response_id"]))


def fetch_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: responses by outcome, retries, empty and unparseable bodies, double landings."""
    raw = landing.api_responses(spark, folder)
    twice = (raw.groupBy("source_id", "response_id").agg(F.count(F.lit(1)).alias("_copies"))
             .groupBy("source_id").agg(F.count(F.when(F.col("_copies") > 1, 1)).alias("landed_twice")))
    parsed = payloads.whole_json(F.col("body"))
    as_array = F.try_variant_get(parsed, "$", "array<variant>")
    is_object = F.try_variant_get(parsed, "$", "map<string,variant>").isNotNull()
    ok = F.col("status") == 200
    # What is needed of the bodies is taken before copies are dropped, so that no body is shuffled.
    distinct = raw.select("response_id", "source_id", "status", "attempt", (ok & (F.size(as_array) == 0)).alias("_empty"),
                          (ok & as_array.isNull() & ~is_object).alias("_unparseable")).dropDuplicates(["response_id"])
    per_source = distinct.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(ok, 1)).alias("ok"),
        F.count(F.when(F.col("status").isNotNull() & ~ok, 1)).alias("http_errors"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("timeouts"),
        F.count(F.when(F.col("attempt") == 2, 1)).alias("retries"),
        F.count(F.when((F.col("attempt") == 2) & ok, 1)).alias("retries_ok"),
        F.count(F.when(F.col("_empty"), 1)).alias("empty"),
        F.count(F.when(F.col("_unparseable"), 1)).alias("unparseable"))
    urls = source_frame(spark, load_sources(spark, folder)).select("source_id", F.col("source_url").alias("url"))
    return (per_source.join(twice, "source_id").join(F.broadcast(urls), "source_id", "left")
            .select("source_id", "url", "responses", "ok", "http_errors", "timeouts", "retries", "retries_ok",
                    "empty", "unparseable", "landed_twice"))


def parse_declared_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Field values of accepted responses from sources that declare a schema, one row per record and field."""
    sources = [s for s in load_sources(spark, folder) if s.declared_schema]
    parts = []
    for s in sources:
        fields = payloads.SourceFields(s.entity, {s.source_id: payloads.declared_fields(s.declared_schema)})
        mine = payloads.classify(landed_by(spark, folder, s), fields)
        accepted = mine.filter(F.col("outcome") == payloads.LOADED)
        exploded = accepted.select("response_id", F.posexplode("_records").alias("record_no", "_r"))
        declared = fields.by_source[s.source_id]
        values = F.array(*[F.struct(F.lit(f.name).alias("field"),
                                    payloads.typed(payloads.field_value(F.col("_r"), f.name), T.StringType(),
                                                   strict=False).alias("value")) for f in declared])
        parts.append(exploded.select("response_id", F.col("record_no").cast("int").alias("record_no"),
                                     F.explode(values).alias("_v")).select("response_id", "record_no",
                                                                            "_v.field", "_v.value"))
    if not parts:
        return spark.createDataFrame([], "response_id bigint, record_no int, field string, value string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def infer_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and top-level field: inferred type, how often present and null, first and last seen."""
    sources = load_sources(spark, folder)
    responses = landed(spark, folder, sources).filter((F.col("status") == 200) & F.col("entity").isNotNull())
    recs = responses.select("entity", "requested_at", F.explode(payloads.records_of(F.col("body"))).alias("_r"))
    fields = recs.select("entity", "requested_at", F.explode(
        F.try_variant_get(F.col("_r"), "$", "map<string,variant>")).alias("field", "_v"))
    agg = fields.groupBy("entity", "field").agg(
        F.schema_of_variant_agg("_v").alias("_schema"),
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.is_variant_null("_v"), 1)).alias("nulls"),
        F.min("requested_at").alias("first_seen"), F.max("requested_at").alias("last_seen"))
    return agg.select("entity", "field", spark_type(F.col("_schema")).alias("spark_type"), "present", "nulls",
                      "first_seen", "last_seen")


def spark_type(variant_schema) -> F.Column:
    """Map a merged VARIANT schema string to the ingest jobs' type names.

    Integers stay BIGINT, numbers with a fraction become DOUBLE, mixed kinds
    (VARIANT) and all-null fields (VOID) become STRING, objects become STRUCT.
    """
    s = F.regexp_replace(variant_schema, r"DECIMAL\(\d+,0\)", "BIGINT")
    s = F.regexp_replace(s, r"DECIMAL\(\d+,\d+\)", "DOUBLE")
    s = F.regexp_replace(s, r"\bVARIANT\b", "STRING")
    s = F.regexp_replace(s, r"\bVOID\b", "STRING")
    s = F.regexp_replace(s, r"\bOBJECT<", "STRUCT<")
    s = F.regexp_replace(s, r": ", ":")
    return F.regexp_replace(s, r", ", ",")


# Expected-result SQL (DuckDB dialect) over the landed tables, used by the tests.
def _kept_check_sql(fields: list[tuple[str, str]]) -> str:
    """All kept fields of record ``x`` hold the right JSON kind, are null or are missing."""
    kinds = {"int": "('BIGINT', 'UBIGINT')", "str": "('VARCHAR')"}
    parts = []
    for name, kind in fields:
        kept = f"(declared_schema IS NULL OR regexp_matches(declared_schema, '(^|,)\\s*{name}\\s'))"
        t = f"json_type(x, '$.{name}')"
        parts.append(f"(NOT {kept} OR {t} IS NULL OR {t} = 'NULL' OR {t} IN {kinds[kind]})")
    return " AND ".join(parts)


_POST_CHECK_SQL = _kept_check_sql([("userId", "int"), ("id", "int"), ("title", "str"), ("body", "str"),
                                   ("tag", "str")])
_COMMENT_CHECK_SQL = _kept_check_sql([("postId", "int"), ("id", "int"), ("name", "str"), ("email", "str"),
                                      ("body", "str")])

RESPONSE_BATCH_OUTCOMES_SQL = f"""
WITH r AS (SELECT response_id, any_value(source_id) AS source_id, any_value(status) AS status,
                  any_value(body) AS body FROM api_responses GROUP BY response_id),
     j AS (SELECT r.*, s.entity, s.declared_schema FROM r LEFT JOIN feed_sources s USING (source_id)),
     p AS (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
                   CASE WHEN json_type(body) = 'OBJECT' THEN [CAST(body AS JSON)]
                        WHEN json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(
                             from_json(body, '["JSON"]'), lambda x: json_type(x) = 'OBJECT')), true)
                        THEN from_json(body, '["JSON"]') END END AS recs FROM j),
     c AS (SELECT *, CASE WHEN status IS NULL THEN 'timeout'
                          WHEN status <> 200 THEN 'http ' || CAST(status AS VARCHAR)
                          WHEN recs IS NULL THEN 'malformed'
                          WHEN len(recs) = 0 THEN 'empty'
                          WHEN NOT list_bool_and(list_transform(recs, lambda x: CASE WHEN entity = 'posts'
                               THEN {_POST_CHECK_SQL} ELSE {_COMMENT_CHECK_SQL} END)) THEN 'type mismatch'
                     END AS cause FROM p)
SELECT response_id, source_id, entity, CASE WHEN cause IS NULL THEN 'loaded' ELSE 'failed' END AS outcome,
       CAST(CASE WHEN cause IS NULL THEN len(recs) ELSE 0 END AS BIGINT) AS records, cause
FROM c
"""

FETCH_OUTCOME_SUMMARY_SQL = """
WITH twice AS (SELECT source_id, count(*) FILTER (WHERE n > 1) AS landed_twice
               FROM (SELECT source_id, response_id, count(*) AS n FROM api_responses GROUP BY 1, 2) GROUP BY 1),
     r AS (SELECT response_id, any_value(source_id) AS source_id, any_value(status) AS status,
                  any_value(attempt) AS attempt, any_value(body) AS body FROM api_responses GROUP BY 1),
     shaped AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS shape FROM r),
     sized AS (SELECT *, CASE WHEN shape = 'ARRAY' THEN json_array_length(body) END AS n FROM shaped)
SELECT sized.source_id, any_value(s.url) AS url, count(*) AS responses,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       count(*) FILTER (WHERE attempt = 2) AS retries,
       count(*) FILTER (WHERE attempt = 2 AND status = 200) AS retries_ok,
       count(*) FILTER (WHERE status = 200 AND n = 0) AS empty,
       count(*) FILTER (WHERE status = 200 AND coalesce(shape NOT IN ('ARRAY', 'OBJECT'), true)) AS unparseable,
       any_value(t.landed_twice) AS landed_twice
FROM sized JOIN twice t USING (source_id) LEFT JOIN feed_sources s USING (source_id)
GROUP BY sized.source_id
"""
