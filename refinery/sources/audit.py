"""The run log: one row per stage run.

Each stage run appends one record with its layer, table, status, the number of
rows of its main output, its start and end, and the error text on failure.
Success is logged only after the stage's writes have finished, outside the
error handler, so a failing audit write can never relabel a finished stage;
on failure the original error is always re-raised.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType([
    T.StructField("audit_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
])

SUCCESS = "SUCCESS"
FAILED = "FAILED"


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def ensure_table(spark: SparkSession, name: str) -> None:
    """Create the audit table (and its database) if absent."""
    if "." in name:
        database = name.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in AUDIT_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet")


@dataclass
class AuditLog:
    """Appends run records to one table; ``clock`` is injectable for repeatable runs."""

    spark: SparkSession
    table: str
    clock: Callable[[], datetime] = utc_now
    created: bool = field(default=False, init=False)

    def _ensure(self) -> None:
        if not self.created:
            ensure_table(self.spark, self.table)
            self.created = True

    def record(self, layer: str, table_name: str, status: str, start: datetime, end: datetime,
               record_count: int | None = None, error_message: str = "") -> None:
        self.record_many([(layer, table_name, status, record_count, start, end, error_message)])

    def record_many(self, rows: Iterable[tuple]) -> None:
        """Append several run records in one write; each gets a fresh id."""
        self._ensure()
        data = [(str(uuid.uuid4()), *r) for r in rows]
        if data:
            self.spark.createDataFrame(data, AUDIT_SCHEMA).write.insertInto(self.table)

    def append_frame(self, runs: DataFrame) -> None:
        """Append run records computed by Spark (one per response, say); ids are generated there."""
        self._ensure()
        runs.select(*AUDIT_SCHEMA.names).write.insertInto(self.table)

    @contextmanager
    def failures(self, layer: str, table_name: str):
        """Log FAILED with the cause if the body breaks, and raise the error again."""
        start = self.clock()
        try:
            yield
        except Exception as exc:
            end = self.clock()
            try:
                self.record(layer, table_name, FAILED, start, end, None, _describe(exc))
            finally:
                raise exc

    @contextmanager
    def stage(self, layer: str, table_name: str):
        """Time a stage; the body sets ``run.count``. Logs SUCCESS after it, FAILED on error."""
        run = StageRun(start=self.clock())
        with self.failures(layer, table_name):
            yield run
        end = self.clock()
        self.record(layer, table_name, SUCCESS, run.start, end, run.count, "")

    def read(self) -> DataFrame:
        self._ensure()
        return self.spark.read.table(self.table)


@dataclass
class StageRun:
    start: datetime
    count: int | None = None


def _describe(exc: BaseException) -> str:
    text = str(exc).strip()
    return f"{type(exc).__name__}: {text}" if text else type(exc).__name__
