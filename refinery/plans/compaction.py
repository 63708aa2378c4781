"""Compaction: fewer, larger files in tables that small updates have left in many.

Only partitions with more files than their size asks for are rewritten. Their rows are
compared with the old ones before they take their place, and a stop midway is made good
by the next run. Tables that a stream appends to have a partition for each micro-batch;
all but the latest batch, which may still be replayed, are merged first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.columns import col
from refinery.operators import merge
from refinery.plans import incremental
from refinery.sources.rewrite import Partition, finish_replacement, replace_rows
from refinery.sources.workspace import new_workspace

FILE_BYTES = 256 * 1024 * 1024
BATCH = "_batch"
#: The batch number of rows from settled batches.
SETTLED = -1


class ContentChanged(RuntimeError):
    """The rewritten rows differ from the old ones, which stay."""


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def files(spark: SparkSession, table: str) -> DataFrame:
    """One row per data file that readers of ``table`` open: its partition, ``path``, ``bytes`` and ``rows``. Reads no column."""
    return (spark.read.table(table).select(*[col(c) for c in partition_columns(spark, table)], "_metadata.file_path", "_metadata.file_size")
            .groupBy(*[col(c) for c in partition_columns(spark, table)], F.col("file_path").alias("path"))
            .agg(F.first("file_size").alias("bytes"), F.count(F.lit(1)).alias("rows")))


def fingerprint(rows: DataFrame, names: list[str]) -> tuple:
    """Row count and sum of row hashes: equal for the same rows in any order, NULLs, case and repeats included."""
    # Each value has its place in the hashed array, so that a NULL can't trade places with its neighbour.
    sums = [F.sum(F.xxhash64(F.lit(seed), *[x for c in names for x in (col(c).isNull(), col(c))]).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(rows.agg(F.count(F.lit(1)), *sums).first())


def within(columns: list[str], partitions: list[Partition]) -> Column:
    """Whether a row belongs to one of the partitions."""
    if len(columns) == 1 and all(p[columns[0]] is not None for p in partitions):
        return col(columns[0]).isin([p[columns[0]] for p in partitions])
    chosen = F.lit(False)
    for p in partitions:
        same = F.lit(True)
        for c in columns:
            same = same & col(c).eqNullSafe(F.lit(p[c]))
        chosen = chosen | same
    return chosen


def rewrite(table: str, old: DataFrame, new: DataFrame, partitions: list[Partition] | None, spread: Column) -> None:
    """Put ``new`` in the place of ``old`` after comparing all but the batch numbers."""
    names = [c for c in old.columns if c != BATCH]
    before = fingerprint(old, names)

    def unchanged(stored: DataFrame) -> None:
        if fingerprint(stored, names) != before:
            raise ContentChanged(f"rewriting {table} would change its rows")

    replace_rows(table, new, partitions, spread, unchanged)


def settle_batches(spark: SparkSession, table: str) -> None:
    """Give the rows of all but the latest micro-batch one common batch number."""
    columns = partition_columns(spark, table)
    found = [r.asDict() for r in spark.read.table(table).select(*[col(c) for c in columns]).distinct().collect()]  # one row a partition
    latest = max((p[BATCH] for p in found), default=SETTLED)
    old = [p for p in found if p[BATCH] != latest]
    if all(p[BATCH] == SETTLED for p in old):
        return
    touched = old + [p for p in ({**p, BATCH: SETTLED} for p in old) if p not in old]
    touched = [p for k, p in enumerate(touched) if p not in touched[:k]]
    rows = spark.read.table(table).filter(within(columns, old))
    rewrite(table, rows, rows.withColumn(BATCH, F.lit(SETTLED).cast("bigint")), touched, F.lit(0))


def compact(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the partitions of ``table`` that have more files than ``file_bytes`` each would fill."""
    finish_replacement(spark, table)
    columns = partition_columns(spark, table)
    if BATCH in columns:
        settle_batches(spark, table)
    while True:  # merged files pack better, which may call for fewer still
        wanted = F.greatest(F.lit(1), F.ceil(F.sum("bytes") / F.lit(file_bytes)))
        crowded = (files(spark, table).groupBy(*[col(c) for c in columns]).agg(F.count(F.lit(1)).alias("_files"), wanted.alias("_wanted"))
                   .filter("_files > _wanted").collect())  # at most one row a partition
        if not crowded:
            return
        names = spark.read.table(table).columns
        parts = [{c: r[c] for c in columns} for r in crowded]
        rows = spark.read.table(table)
        rows = rows.filter(within(columns, parts)) if columns else rows
        most = max(r["_wanted"] for r in crowded)
        share = F.lit(0)
        if most > 1:
            sizes = spark.createDataFrame([(*[r[c] for c in columns], r["_wanted"]) for r in crowded],
                                          ", ".join([f"`_p{k}` {dict(rows.dtypes)[c]}" for k, c in enumerate(columns)] + ["_wanted bigint"]))
            same = F.lit(True)
            for k, c in enumerate(columns):
                same = same & col(c).eqNullSafe(F.col(f"_p{k}"))
            rows = rows.join(F.broadcast(sizes), same).select(*[col(c) for c in names], "_wanted")
            share = F.pmod(F.xxhash64(*[col(c) for c in names]), F.col("_wanted"))
        replaced = rows.select(*[col(c) for c in names])
        rewrite(table, replaced, rows, parts if columns else None, share)


def clean_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the clean tables and marts that incremental updates leave; rows and files of each, before and after."""
    states, gold = incremental.refresh_from(spark, folder, new_workspace(spark, "compaction"))
    names = {"posts_clean": states["posts"].clean, "comments_clean": states["comments"].clean, "user_activity": gold.user_activity,
             "comments_per_post": gold.comments_per_post, "user_engagement": gold.user_engagement}
    report = []
    for name, table in names.items():
        def sizes() -> tuple[int, int]:
            return tuple(files(spark, table).agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count(F.lit(1))).first())

        before = sizes()
        compact(spark, table)
        after = sizes()
        report.append((name, before[0], after[0], before[1], after[1]))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint")
