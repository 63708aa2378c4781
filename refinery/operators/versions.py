"""Version ordering of a record history.

Bronze keeps every polled copy of each record. Within a key the copies are
ordered newest first by ``ingestion_time`` (NULL last), then by the payload
columns ascending (NULL last), then by ``ingestion_date``; the first is the
latest version. Ties that survive all of that are fully identical rows, so
which copy comes first cannot change any result.

Rows whose key columns are all NULL form a single group, and in dirty feeds
that group can grow without bound; any other key may also pile up copies.
Such heavy groups (the all-NULL key always, plus keys that hold a notable
share of a sample) never go through a window keyed on them, which would put
each in one task:

* ``rank_versions`` ranks them with a range-partitioned sort and
  per-(partition, key) offsets, so the work is spread over many tasks.
* ``route_latest`` only needs their first rows, found with a two-level top-1:
  rows are spread over salt buckets by a hash of their content and input
  partition, each bucket keeps its best row, and the best bucket wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.columns import col, sortable
from refinery.sources.workspace import shared_dir

TIME = "ingestion_time"
DATE = "ingestion_date"
INGESTION_COLUMNS = (TIME, DATE)

# Heavy key groups: a key holding at least this share of a sample of the rows.
HEAVY_FRACTION = 0.001
HEAVY_SAMPLE = 0.02
# Salt buckets a heavy group is spread over before its top-1.
HEAVY_SALTS = 64


@dataclass(frozen=True)
class VersionOrder:
    """Key columns and the ordering of versions within a key."""

    keys: tuple[str, ...]
    tiebreak: tuple[str, ...]
    time: str = TIME
    date: str | None = DATE

    def columns(self, df: DataFrame) -> list[Column]:
        types = {f.name: f.dataType for f in df.schema.fields}
        order = [col(self.time).desc_nulls_last()]
        order += [sortable(col(c), types[c]).asc_nulls_last() for c in self.tiebreak]
        if self.date and self.date in types:
            order.append(col(self.date).asc_nulls_last())
        return order

    def sort_key(self, df: DataFrame) -> Column:
        """One struct whose ascending order equals the version order (NULL-last per field)."""
        types = {f.name: f.dataType for f in df.schema.fields}
        parts = [col(self.time).isNull(), -F.unix_micros(col(self.time))]
        for c in self.tiebreak:
            v = sortable(col(c), types[c])
            parts += [v.isNull(), v]
        if self.date and self.date in types:
            parts += [col(self.date).isNull(), col(self.date)]
        return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def order_for(df: DataFrame, keys: Sequence[str], payload: Sequence[str] | None = None) -> VersionOrder:
    """The default order: tie-break on the payload columns that are not keys, in table order."""
    if payload is None:
        payload = [c for c in df.columns if c not in INGESTION_COLUMNS]
    return VersionOrder(tuple(keys), tuple(c for c in payload if c not in keys))


def heavy_groups(df: DataFrame, keys: Sequence[str], fraction: float = HEAVY_FRACTION,
                 sample: float = HEAVY_SAMPLE, seed: int = 29) -> DataFrame:
    """Key values holding at least ``fraction`` of a sample of ``df``, plus the all-NULL key.

    At most about ``1 / fraction`` rows (plus one), so the frame can be broadcast.
    A heavy key missed by the sample is still handled correctly, only by the
    ordinary window.
    """
    s = df.select(*[col(k) for k in keys]).sample(sample, seed)
    per_key = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = per_key.agg(F.sum("_n")).scalar()
    heavy = per_key.filter(F.col("_n") >= total * F.lit(fraction)).select(*keys)
    types = {f.name: f.dataType for f in df.schema.fields}
    null_key = df.sparkSession.range(1).select(*[F.lit(None).cast(types[k]).alias(k) for k in keys])
    return heavy.unionByName(null_key).distinct()


def _split_heavy(df: DataFrame, keys: Sequence[str], heavy: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(light rows, heavy rows): membership by a broadcast of the bounded heavy-key frame."""
    heavy = heavy_groups(df, keys) if heavy is None else heavy
    marks = F.broadcast(heavy.select(*[col(k).alias(f"_h{i}") for i, k in enumerate(keys)],
                                     F.lit(True).alias("_heavy")))
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(marks[f"_h{i}"])
        cond = c if cond is None else cond & c
    marked = df.join(marks, cond, "left").drop(*[f"_h{i}" for i in range(len(keys))])
    light = marked.filter(F.col("_heavy").isNull()).drop("_heavy")
    heavy_rows = marked.filter(F.col("_heavy").isNotNull()).drop("_heavy")
    return light, heavy_rows


def _keys_match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[prefix + k])
        cond = c if cond is None else cond & c
    return cond


def rank_versions(df: DataFrame, order: VersionOrder, rank_col: str = "version_rank",
                  heavy: DataFrame | None = None) -> DataFrame:
    """Every row with its 1-based position within its key, newest first, without gaps."""
    light, heavy_rows = _split_heavy(df, order.keys, heavy)
    window = Window.partitionBy(*[col(k) for k in order.keys]).orderBy(*order.columns(df))
    ranked = light.withColumn(rank_col, F.row_number().over(window))
    return ranked.unionByName(_rank_heavy(heavy_rows, order, rank_col))


def _rank_heavy(group: DataFrame, order: VersionOrder, rank_col: str) -> DataFrame:
    """Rank large groups without putting any of them in one task.

    Range-partition by key and version order (plus a content salt so that a
    pile of identical copies can span partitions), sort within partitions, and
    add to each row's position within its key in its partition the number of
    rows of that key in earlier partitions. The per-(partition, key) counts
    hold at most partitions + keys rows, a bound set by the plan. The indexed
    rows are checkpointed so that both uses see the same assignment.
    """
    shared_dir(group.sparkSession)
    keys = list(order.keys)
    cols = group.columns
    salt = F.xxhash64(*[col(c) for c in cols], F.spark_partition_id())
    ordering = [col(k).asc() for k in keys] + order.columns(group) + [F.col("_salt").asc()]
    spread = (group.withColumn("_salt", salt)
              .repartitionByRange(*ordering)
              .sortWithinPartitions(*ordering)
              .withColumn("_mid", F.monotonically_increasing_id()))
    local = spread.select(*[col(c) for c in cols], F.shiftright(F.col("_mid"), 33).alias("_part"),
                          F.col("_mid")).checkpoint(eager=True)
    stats = local.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(*[col(k).alias("_o_" + k) for k in keys], "_part", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = local.join(F.broadcast(offsets), _keys_match(local, offsets, keys, "_o_")
                        & (local["_part"] == offsets["_part"]))
    return joined.select(*[local[c] for c in cols],
                         (F.col("_offset") + local["_mid"] - F.col("_first") + 1).cast("int").alias(rank_col))


def min_above(df: DataFrame, order: VersionOrder, value: str, out: str,
              heavy: DataFrame | None = None) -> DataFrame:
    """Every row with the minimum of ``value`` over the rows that rank above it in its key.

    NULL for a key's first row. Light keys use one running window; heavy keys
    are range-partitioned by key and version order, take a running minimum
    within each (partition, key) and combine it with the minimum of the same
    key in earlier partitions (a frame of at most partitions + keys rows).
    """
    shared_dir(df.sparkSession)
    keys = list(order.keys)
    light, heavy_rows = _split_heavy(df, keys, heavy)
    above = Window.partitionBy(*[col(k) for k in keys]).orderBy(*order.columns(df)).rowsBetween(
        Window.unboundedPreceding, -1)
    light = light.withColumn(out, F.min(col(value)).over(above))
    cols = heavy_rows.columns
    salt = F.xxhash64(*[col(c) for c in cols], F.spark_partition_id())
    ordering = [col(k).asc() for k in keys] + order.columns(heavy_rows) + [F.col("_salt").asc()]
    local = (heavy_rows.withColumn("_salt", salt).repartitionByRange(*ordering).sortWithinPartitions(*ordering)
             .withColumn("_mid", F.monotonically_increasing_id())
             .select(*[col(c) for c in cols], F.shiftright(F.col("_mid"), 33).alias("_part"), F.col("_mid"))
             .checkpoint(eager=True))
    in_part = Window.partitionBy("_part", *keys).orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    local = local.withColumn("_local_min", F.min(col(value)).over(in_part))
    stats = local.groupBy("_part", *keys).agg(F.min(col(value)).alias("_part_min"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = stats.select(*[col(k).alias("_p_" + k) for k in keys], F.col("_part").alias("_p_part"),
                          F.min("_part_min").over(earlier).alias("_earlier_min"))
    joined = local.join(F.broadcast(prefix), _keys_match(local, prefix, keys, "_p_")
                        & (local["_part"] == prefix["_p_part"]), "left")
    heavy_out = joined.select(*[local[c] for c in cols],
                              F.least(F.col("_local_min"), F.col("_earlier_min")).alias(out))
    return light.unionByName(heavy_out)


def route_latest(df: DataFrame, order: VersionOrder, flag: str = "_latest",
                 heavy: DataFrame | None = None) -> DataFrame:
    """Every row with a boolean ``flag`` that is true for exactly one row per key: the latest.

    One window over ``(key, salt)``, where the salt is 0 for ordinary keys and
    a content hash in ``[0, HEAVY_SALTS)`` for heavy ones, so a heavy key is
    spread over many tasks. For ordinary keys the window's first row is the
    answer; for a heavy key it is the first row of the bucket that holds the
    key's best row, found by a minimum aggregate that Spark combines map-side
    (one small row per heavy key and task, then a bounded broadcast). The
    input rows are shuffled once.
    """
    keys = list(order.keys)
    cols = df.columns
    heavy = heavy_groups(df, keys) if heavy is None else heavy
    marks = F.broadcast(heavy.select(*[col(k).alias(f"_h_{k}") for k in keys], F.lit(True).alias("_heavy")))
    marked = df.join(marks, _keys_match(df, marks, keys, "_h_"), "left").select(
        *[df[c] for c in cols], F.coalesce(F.col("_heavy"), F.lit(False)).alias("_heavy"))
    spread = F.pmod(F.xxhash64(*[col(c) for c in cols], F.spark_partition_id()), F.lit(HEAVY_SALTS))
    salted = marked.withColumn("_salt", F.when(F.col("_heavy"), spread).otherwise(F.lit(0)))
    in_bucket = Window.partitionBy(*[col(k) for k in keys], F.col("_salt")).orderBy(*order.columns(df))
    ranked = salted.withColumn("_bucket_rank", F.row_number().over(in_bucket))
    # The best row of each heavy key, by a map-side-combined minimum: its bucket's first row is the latest.
    best = (salted.filter(F.col("_heavy"))
            .groupBy(*keys).agg(F.min(F.struct(order.sort_key(df).alias("_key"), F.col("_salt"))).alias("_best"))
            .select(*[col(k).alias("_b_" + k) for k in keys], F.col("_best._salt").alias("_best_salt")))
    joined = ranked.join(F.broadcast(best), _keys_match(ranked, best, keys, "_b_")
                         & (ranked["_salt"] == best["_best_salt"]), "left")
    first = F.col("_bucket_rank") == 1
    latest_flag = F.when(F.col("_heavy"), first & F.col("_best_salt").isNotNull()).otherwise(first)
    return joined.select(*[ranked[c] for c in cols], F.coalesce(latest_flag, F.lit(False)).alias(flag))


def latest(df: DataFrame, order: VersionOrder) -> DataFrame:
    """The latest version of each key, valid or not; the input's columns unchanged."""
    return route_latest(df, order).filter(F.col("_latest")).drop("_latest")


def superseded(df: DataFrame, order: VersionOrder) -> DataFrame:
    """Every version that is not the latest of its key."""
    return route_latest(df, order).filter(~F.col("_latest")).drop("_latest")


def latest_with_keys_present(df: DataFrame, order: VersionOrder) -> DataFrame:
    """Latest version of every key that has no NULL key column.

    A top-1 per key: Spark inserts a window group limit below the shuffle, so
    each map task forwards only its best copy of every key.
    """
    present = df
    for k in order.keys:
        present = present.filter(col(k).isNotNull())
    window = Window.partitionBy(*[col(k) for k in order.keys]).orderBy(*order.columns(df))
    return present.withColumn("_rn", F.row_number().over(window)).filter(F.col("_rn") == 1).drop("_rn")
