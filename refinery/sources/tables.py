"""Catalog tables: read, append with a growing schema, replace.

Parquet tables in Spark's session catalog stand in for a transactional table
format. A Parquet append rejects both extra and missing columns, so schema
growth is explicit: new columns are added with ``ALTER TABLE ... ADD COLUMNS``
and each batch is aligned to the table before it is inserted. A column whose
type differs from the table's is a conflict and is rejected, never widened.

A partitioned datasource table keeps its partition columns last, so the order
in which columns were introduced is kept as a table property; ``columns``
returns that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.columns import col

ORDER_PROPERTY = "refinery.column_order"


class SchemaConflict(ValueError):
    """A batch holds a column whose type differs from the table's."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    return a.simpleString() == b.simpleString()


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.table(name)


def columns(spark: SparkSession, name: str) -> list[T.StructField]:
    """The table's fields in the order they were introduced."""
    physical = {f.name: f for f in spark.read.table(name).schema.fields}
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    order = props.get(ORDER_PROPERTY)
    if not order:
        return list(physical.values())
    names = [n for n in order.split(",") if n in physical]
    names += [n for n in physical if n not in names]
    return [physical[n] for n in names]


def _set_order(spark: SparkSession, name: str, names: Sequence[str]) -> None:
    value = ",".join(names).replace("'", "")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{ORDER_PROPERTY}' = '{value}')")


def create_like(spark: SparkSession, schema: T.StructType, name: str,
                partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Create an empty table with ``schema`` unless it exists."""
    if spark.catalog.tableExists(name):
        return
    empty = spark.createDataFrame([], schema)
    writer = empty.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    _set_order(spark, name, schema.names)


def evolve(spark: SparkSession, name: str, incoming: T.StructType) -> list[T.StructField]:
    """Add the incoming columns the table lacks; raise on a type conflict.

    Returns the table's fields after the change, in introduction order.
    """
    current = columns(spark, name)
    by_name = {f.name: f for f in current}
    added = []
    for field in incoming.fields:
        have = by_name.get(field.name)
        if have is None:
            if isinstance(field.dataType, T.NullType):
                field = T.StructField(field.name, T.StringType(), True)
            added.append(field)
        elif not (_same_type(have.dataType, field.dataType) or isinstance(field.dataType, T.NullType)):
            raise SchemaConflict(
                f"column {field.name} is {field.dataType.simpleString()} in the batch "
                f"but {have.dataType.simpleString()} in {name}")
    if added:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({ddl})")
        _set_order(spark, name, [f.name for f in current] + [f.name for f in added])
        spark.catalog.refreshTable(name)
    return current + added


def align(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """``df`` with exactly ``fields``, in order; missing columns read NULL."""
    have = set(df.columns)
    return df.select(*[
        (col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in fields
    ])


def append_evolving(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                    fmt: str = "parquet") -> int:
    """Append ``df`` to ``name``, creating the table or growing its schema first.

    Returns the number of rows written, counted by the write itself.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        def create(d: DataFrame) -> None:
            d.write.format(fmt).mode("append").partitionBy(*partition_by).saveAsTable(name)

        schema = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.NullType)
                                             else f.dataType, True) for f in df.schema.fields])
        n = counted(align(df, schema.fields), create)
        _set_order(spark, name, schema.names)
        return n
    evolve(spark, name, df.schema)
    physical = spark.read.table(name).schema.fields
    aligned = align(df, physical)
    return counted(aligned, lambda d: d.write.insertInto(name))


def replace(df: DataFrame, name: str, fmt: str = "parquet") -> int:
    """Overwrite ``name`` with ``df``; returns the number of rows written."""
    return counted(df, lambda d: d.write.format(fmt).mode("overwrite").saveAsTable(name))


def counted(df: DataFrame, write) -> int:
    """Run ``write`` on ``df`` and return its row count, observed during the same job."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get.get("rows", 0) or 0)
