"""Upserts into Parquet tables by rewriting only the buckets a change touches.

Plain Parquet has no row-level update, so keyed tables are laid out in hash
buckets of their key (a partition column ``_bucket``). A merge reads only the
touched buckets, computes their new contents, cuts the lineage with a
checkpoint (the job must not read the files it replaces) and overwrites just
those partitions with dynamic partition overwrite. The work is proportional to
the buckets the change set touches, not to the table. How many buckets a table
has follows from its size when it is created and is stored with it. A bucket that ends up
empty is dropped explicitly, since an overwrite with no rows for it would
leave its old files in place. The set of touched buckets is bounded by the
bucket count, so it is safe to bring to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.columns import col

BUCKET = "_bucket"
BUCKETS_PROPERTY = "refinery.buckets"
ROWS_PER_BUCKET = 1_000_000
# Few enough partitions for a catalog; beyond them buckets grow, and more tasks write each.
LEAST_BUCKETS, MOST_BUCKETS = 8, 4096
# For tables that start empty and are filled by a stream.
STREAM_BUCKETS = 64
# Cap on rows per written file, so that a large bucket is still written as several files.
MAX_ROWS_PER_FILE = 5_000_000


def _by_bucket(df: DataFrame) -> DataFrame:
    """Rows of a bucket together, split over as many writing tasks as their size asks for."""
    return df.hint("rebalance", F.col(BUCKET))


def buckets_for(rows: int) -> int:
    """How many buckets a table of ``rows`` rows is laid out in."""
    return min(MOST_BUCKETS, max(LEAST_BUCKETS, ceil(rows / ROWS_PER_BUCKET)))


def bucket_count(spark: SparkSession, table: str) -> int:
    """The number of buckets ``table`` was created with."""
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return int(properties[BUCKETS_PROPERTY])


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[col(k) for k in keys]), F.lit(buckets)).cast("int")


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(keys, buckets))


def create_bucketed(df: DataFrame, table: str, keys: Sequence[str], buckets: int) -> None:
    """Write ``df`` as a new table partitioned by the hash bucket of ``keys``."""
    (_by_bucket(with_bucket(df, keys, buckets)).write.format("parquet").mode("overwrite")
     .option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(BUCKET).saveAsTable(table))
    df.sparkSession.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")


def touched_buckets(changes: DataFrame, keys: Sequence[str], buckets: int) -> list[int]:
    """The distinct buckets of the change set (at most ``buckets`` values)."""
    return sorted(r[0] for r in changes.select(bucket_of(keys, buckets).alias(BUCKET)).distinct().collect())


def read_buckets(spark: SparkSession, table: str, buckets: list[int]) -> DataFrame:
    """Only the named partitions of a bucketed table (partition pruning)."""
    return spark.read.table(table).filter(F.col(BUCKET).isin(buckets))


def rewrite_buckets(spark: SparkSession, table: str, fresh: DataFrame, buckets: list[int]) -> None:
    """Replace the partitions ``buckets`` of ``table`` with ``fresh`` (which carries ``_bucket``)."""
    columns = spark.read.table(table).columns
    staged = _by_bucket(fresh.select(*columns)).checkpoint(eager=True)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        staged.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    present = {r[0] for r in staged.select(BUCKET).distinct().collect()}
    for b in buckets:
        if b not in present:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({BUCKET} = {int(b)})")
    spark.catalog.refreshTable(table)
