"""Replacing rows of a catalog table so that a stop midway loses and doubles none.

Spark overwrites Parquet partitions by deleting their files first, so a run that stops
right then would lose them. Here the new rows are first stored whole in a table beside
the old one, and marked as pending together with the partitions they replace. Only then
are the partitions overwritten. Whatever rewrites the table next finishes a pending
replacement first; doing so twice changes nothing. One writer at a time is assumed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PENDING = "refinery.pending"
SPREAD = "_spread"
#: Values of a table's partition columns; NULL is None.
Partition = Mapping[str, object]


def beside(table: str) -> str:
    """The name of the table that holds pending rows of ``table``."""
    return f"{table[:-1]}__next`" if table.endswith("`") else f"{table}__next"


@contextmanager
def overwriting_partitions(spark: SparkSession) -> Iterator[None]:
    """Overwrites replace only the partitions that the new rows belong to."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def quoted(text: str) -> str:
    """``text`` as a SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_partition(spark: SparkSession, table: str, partition: Partition) -> None:
    values = ", ".join(f"`{c}` = " + ("NULL" if v is None else quoted(str(v))) for c, v in partition.items())
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({values})")


def replace_rows(table: str, fresh: DataFrame, partitions: Sequence[Partition] | None = None,
                 spread: Column | None = None, check: Callable[[DataFrame], None] = lambda _: None) -> None:
    """Put ``fresh`` in the place of the given partitions of ``table``, or of all its rows if none are named.

    ``fresh`` may read the table; its rows must belong to those partitions. Rows of a
    partition with the same ``spread`` go to one file; without it, Spark chooses by size.
    ``check`` gets the stored rows before anything is replaced, and may raise.
    """
    spark = fresh.sparkSession
    finish_replacement(spark, table)
    columns = [F.col(f"`{c}`") for c in spark.read.table(table).columns]
    stored = fresh.select(*columns, *([] if spread is None else [spread.alias(SPREAD)]))
    stored.write.format("parquet").mode("overwrite").saveAsTable(beside(table))
    check(spark.read.table(beside(table)).drop(SPREAD))
    listed = json.dumps(None if partitions is None else [{c: None if v is None else str(v) for c, v in p.items()} for p in partitions])
    spark.sql(f"ALTER TABLE {beside(table)} SET TBLPROPERTIES ('{PENDING}' = {quoted(listed)})")
    finish_replacement(spark, table)


def finish_replacement(spark: SparkSession, table: str) -> bool:
    """Carry out the replacement that a stopped run left pending, if there is one; tells whether there was."""
    if not spark.catalog.tableExists(beside(table)):
        return False
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {beside(table)}").collect()}
    if PENDING not in properties:
        return False
    partitions, rows = json.loads(properties[PENDING]), spark.read.table(beside(table))
    names = [F.col(f"`{c}`") for c in (partitions or [{}])[0]]
    if SPREAD in rows.columns:
        laid_out = rows.repartition(*names, SPREAD).drop(SPREAD)
    else:
        laid_out = rows.hint("rebalance", *names)
    if partitions is None:
        laid_out.write.insertInto(table, overwrite=True)
    elif partitions:
        with overwriting_partitions(spark):
            laid_out.write.insertInto(table, overwrite=True)
        filled = {tuple(r) for r in rows.select(*[c.cast("string") for c in names]).distinct().collect()}
        for p in partitions:
            if tuple(p.values()) not in filled:
                drop_partition(spark, table, p)
    spark.catalog.refreshTable(table)
    # Without its rows the table beside is no longer pending.
    spark.createDataFrame([], rows.schema).write.format("parquet").mode("overwrite").saveAsTable(beside(table))
    return True
