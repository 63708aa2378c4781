"""As-of join: each event with the version of its key that was in force at the event's time.

Events and versions are merged into one timeline per key, and the last version is
carried forward over the events that follow it. The work is one sort of both inputs:
no event is paired with every version of its key. Keys that draw a notable share of the
events are spread over salts, with their versions repeated for each salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.columns import col
from refinery.operators.joins import SALTS, hot_keys


def as_of_join(events: DataFrame, versions: DataFrame, key: str, version_key: str, time: str, version_time: str,
               hot: DataFrame | None = None, salts: int = SALTS, out: str = "in_force") -> DataFrame:
    """Every row of ``events`` with a struct ``out`` of the newest ``versions`` row at or before its time.

    ``versions`` must hold one row for each key and time. ``out`` is NULL for an event
    without key or time, and for one that no version precedes; versions without key or
    time are never in force. ``hot`` may name the hot keys (column ``_hot``).
    """
    hot = hot_keys(events, key) if hot is None else hot
    # At most about one over the hot fraction: a bounded broadcast.
    flags = F.broadcast(hot.select("_hot", F.lit(True).alias("_is_hot")).distinct())
    spread = F.pmod(F.xxhash64(*[col(c) for c in events.columns], F.spark_partition_id()), F.lit(salts))
    happened = events.select(col(key).alias("_key"), col(time).alias("_time"), F.struct(*[col(c) for c in events.columns]).alias("_event"),
                             spread.alias("_spread"))
    # An event without key is spread as well: all of them would meet in one task.
    happened = (happened.join(flags, F.col("_key") == F.col("_hot"), "left")
                .withColumn("_salt", F.when(F.col("_is_hot") | F.col("_key").isNull(), F.col("_spread")).otherwise(0)))
    known = versions.filter(col(version_key).isNotNull() & col(version_time).isNotNull()).select(
        col(version_key).alias("_key"), col(version_time).alias("_time"), F.struct(*[col(c) for c in versions.columns]).alias("_version"))
    known = (known.join(flags, F.col("_key") == F.col("_hot"), "left")
             .withColumn("_salt", F.explode(F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                             .otherwise(F.array(F.lit(0))))))
    both = (happened.select("_key", "_salt", "_time", "_event")
            .unionByName(known.select("_key", "_salt", "_time", "_version"), allowMissingColumns=True))
    # NULL times sort before all versions; of equal times the version comes first.
    timeline = (Window.partitionBy("_key", "_salt").orderBy(F.col("_time").asc_nulls_first(), F.col("_event").isNotNull())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn(out, F.last("_version", ignorenulls=True).over(timeline))
    return carried.filter(F.col("_event").isNotNull()).select("_event.*", out)
