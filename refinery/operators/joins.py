"""A many-to-one join that stays balanced when a few parent keys are hot.

Joining every comment row to its post sends all rows of a key to one task;
when one post draws a large share of the comments, that task does a large
share of the join. Here the join is salted for hot keys only:

* Hot keys are those holding at least ``hot_fraction`` of a sample of the
  child rows, so there are at most about ``1 / hot_fraction`` of them; that
  bounded frame is broadcast. A key missed by the sample only costs balance,
  never correctness, since every key still joins.
* A child row of a hot key gets a salt in ``[0, salts)`` from a hash of its
  content and input partition (deterministic, and it spreads even piles of
  identical copies); its parent row is repeated once per salt. Other keys use
  salt 0 and are not repeated. One shuffle join on (key, salt) then spreads
  each hot key over ``salts`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.columns import col

HOT_FRACTION = 0.001
SALTS = 32
SAMPLE = 0.05


def hot_keys(df: DataFrame, key: str, hot_fraction: float = HOT_FRACTION, sample: float = SAMPLE,
             seed: int = 17) -> DataFrame:
    """Keys holding at least ``hot_fraction`` of a sample of ``df``, as a one-column frame ``_hot``."""
    s = df.select(col(key).alias("_hot")).filter(F.col("_hot").isNotNull()).sample(sample, seed)
    per_key = s.groupBy("_hot").agg(F.count(F.lit(1)).alias("_n"))
    total = per_key.agg(F.sum("_n")).scalar()
    return per_key.filter(F.col("_n") >= total * F.lit(hot_fraction)).select("_hot")


def lookup_join(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                hot: DataFrame | None = None, salts: int = SALTS) -> DataFrame:
    """Inner join of ``child`` rows to the unique ``parent`` row with the same key.

    ``parent`` must be unique in ``parent_key``; column names must not clash.
    ``hot`` may name the hot keys (column ``_hot``), for instance found on a
    cheaper upstream table; by default they are sampled from ``child``.
    """
    hot = hot_keys(child, child_key) if hot is None else hot
    # At most about 1 / hot_fraction keys: a bounded broadcast.
    flags = F.broadcast(hot.select(F.col("_hot"), F.lit(True).alias("_is_hot")).distinct())
    spread = F.pmod(F.xxhash64(*[col(c) for c in child.columns], F.spark_partition_id()), F.lit(salts))
    tagged = (child.join(flags, child[child_key] == flags["_hot"], "left")
              .withColumn("_salt", F.when(F.col("_is_hot"), spread).otherwise(F.lit(0)))
              .drop("_hot", "_is_hot"))
    fanned = (parent.join(flags, parent[parent_key] == flags["_hot"], "left")
              .withColumn("_salt", F.explode(F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                             .otherwise(F.array(F.lit(0)))))
              .drop("_hot", "_is_hot").withColumnRenamed("_salt", "_parent_salt"))
    joined = tagged.join(fanned, (tagged[child_key] == fanned[parent_key])
                         & (tagged["_salt"] == fanned["_parent_salt"]))
    return joined.drop("_salt", "_parent_salt")
