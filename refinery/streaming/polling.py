"""Polling on schedule as a stream: request, land and ingest under one checkpoint.

Requesting a URL can't be undone or repeated with the same answer. So each micro-batch
first stores all its answers as one partition, and bronze is filled from what is stored.
A batch that is replayed after a stop finds its answers there and requests nothing; only
one that stopped before they were stored requests again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans import bronze
from refinery.sources import landing, tables
from refinery.sources.http import LANDED_SCHEMA, Transport, fetch, urllib_transport
from refinery.sources.workspace import Workspace, new_workspace
from refinery.streaming import jobs


def stream_fetch_and_land(spark: SparkSession, folder: str, files_per_trigger: int | None = None, ws: Workspace | None = None,
                          transport: Transport = urllib_transport, timeout: float = 10.0) -> DataFrame:
    """Every scheduled poll of an enabled source, requested as its URL is written, with its answer.

    A poll that was queued several times is one poll. One whose request fails has a row as
    well, with the error, and doesn't hold up the others. Accepted answers are appended to
    the workspace's bronze tables, and each answer gets a row in its run log.
    """
    ws = ws or new_workspace(spark, "stream_polls")
    sources = bronze.load_sources(spark, folder)
    # The endpoint list is a configuration table of fixed size: a bounded broadcast.
    enabled = F.broadcast(bronze.source_frame(spark, [s for s in sources if s.enabled]))
    responses, audit_table = ws.table("api_responses"), ws.table("audit_log")
    schema = spark.createDataFrame([], f"poll_id bigint, {LANDED_SCHEMA}, {jobs.BATCH} bigint").schema
    tables.create_like(spark, schema, responses, [jobs.BATCH])

    def poll_batch(batch: DataFrame, batch_id: int) -> None:
        if jobs.has_batch(spark, responses, batch_id):
            batch.write.format("noop").mode("overwrite").save()  # the stream still has to note these polls as seen
        else:
            jobs.write_batch(fetch(batch, transport, timeout, key="poll_id"), responses, batch_id, reader=spark)
        landed = (spark.read.table(responses).filter(F.col(jobs.BATCH) == batch_id).drop(jobs.BATCH)
                  .withColumnRenamed("poll_id", "response_id").join(enabled, "source_id"))
        for entity in ("posts", "comments"):
            jobs.bronze_batch(spark, landed, entity, sources, ws.table(f"bronze_{entity}"), audit_table, batch_id)

    due = jobs.source(spark, folder, landing.POLL_REQUESTS, files_per_trigger).dropDuplicates(["poll_id"]).join(enabled.select("source_id"), "source_id")
    jobs.drain(due.writeStream.foreachBatch(poll_batch), ws.path("_checkpoints/polls"))
    return spark.read.table(responses).select("poll_id", "source_id", "url", "requested_at", "status", "body", "error")
