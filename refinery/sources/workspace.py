"""Where jobs keep the tables and checkpoints they write.

The shared folder comes from the session's ``spark.checkpoint.dir`` (on a
cluster this names shared storage that every executor can reach). Only when it
is unset does the workspace fall back to a folder under the SQL warehouse,
which is shared storage by definition of a catalog. Each workspace is a fresh
database with its own location, so concurrent runs never collide.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set on the context if it was unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return folder or current
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return folder


@dataclass(frozen=True)
class Workspace:
    """A database whose tables live in one run-specific folder."""

    spark: SparkSession
    database: str
    location: str

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.database)


@dataclass(frozen=True)
class Layers:
    """One catalog with a schema for each layer, for jobs that keep their tables under names of the user's choice.

    Silver and gold hold their data tables; the bronze schema also holds the run log and the ingest ledgers.
    """

    catalog: str = "logs"
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"

    def create(self, spark: SparkSession) -> None:
        for schema in (self.bronze, self.silver, self.gold):
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.catalog}`.`{schema}`")

    def table(self, name: str) -> str:
        if name in ("user_activity", "comments_per_post", "user_engagement"):
            return f"`{self.catalog}`.`{self.gold}`.`{name}`"
        if name.endswith(("_clean", "_quarantine", "_duplicates")):
            return f"`{self.catalog}`.`{self.silver}`.`{name}`"
        return f"`{self.catalog}`.`{self.bronze}`.`{name.removeprefix('bronze_')}`"


def new_workspace(spark: SparkSession, label: str) -> Workspace:
    """Create a fresh database for one run of a job, under the shared folder."""
    run = uuid.uuid4().hex[:12]
    database = f"{label}_{run}"
    location = f"{shared_dir(spark).rstrip('/')}/refinery/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return Workspace(spark, database, location)
