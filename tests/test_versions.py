"""Version ranking and latest-per-key routing, including groups that hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from refinery.operators.versions import heavy_groups, order_for, rank_versions, route_latest


def _made_up_history(spark):
    # Made-up bronze rows: key 7 holds most rows (with exact copies), NULL keys form a second pile.
    big = spark.range(30000).select(
        F.when(F.col("id") % 10 < 6, F.lit(7)).when(F.col("id") % 10 < 8, F.lit(None)).otherwise(F.col("id") % 300)
        .cast("bigint").alias("id"),
        (F.col("id") % 13).cast("string").alias("title"),
        F.when(F.col("id") % 17 == 0, F.lit(None)).otherwise(F.timestamp_seconds(F.col("id") % 97 * 3600))
        .alias("ingestion_time"),
        F.to_date(F.timestamp_seconds(F.col("id") % 97 * 3600)).alias("ingestion_date"))
    return big.repartition(6)


def _window_rank(df, order):
    w = Window.partitionBy("id").orderBy(*order.columns(df))
    return df.withColumn("version_rank", F.row_number().over(w))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_heavy_groups_include_the_hot_key_and_the_null_key(spark):
    df = _made_up_history(spark)
    keys = {r["id"] for r in heavy_groups(df, ["id"]).collect()}
    assert 7 in keys and None in keys


def test_rank_matches_a_plain_window(spark):
    df = _made_up_history(spark)
    order = order_for(df, ["id"], ["id", "title"])
    got = rank_versions(df, order)
    assert _rows(got) == _rows(_window_rank(df, order))


def test_latest_flag_matches_a_plain_window(spark):
    df = _made_up_history(spark)
    order = order_for(df, ["id"], ["id", "title"])
    got = route_latest(df, order).filter("_latest").drop("_latest")
    want = _window_rank(df, order).filter("version_rank = 1").drop("version_rank")
    assert _rows(got) == _rows(want)
    counts = route_latest(df, order).groupBy("id").agg(F.sum(F.col("_latest").cast("int")).alias("n"))
    assert counts.filter("n != 1").count() == 0


def test_min_above_matches_a_plain_window(spark):
    from refinery.operators.versions import min_above

    df = _made_up_history(spark)
    order = order_for(df, ["id"], ["id", "title"])
    w = Window.partitionBy("id").orderBy(*order.columns(df)).rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.min("ingestion_date").over(w))
    got = min_above(df, order, "ingestion_date", "m")
    # Rows tied in every ordered column may swap places; compare per key and version the multiset of results.
    def key(frame):
        return sorted(((r["id"], r["title"], str(r["ingestion_time"]), str(r["m"])) for r in frame.collect()),
                      key=repr)
    assert key(got) == key(want)
