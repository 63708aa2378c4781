"""Replaying the daily silver schedule over the post history, in one pass.

Running the split once per day over all rows up to that day repeats the same
window every day. Instead, one window per id finds, for every row, the first
day on which a version ranking above it has landed (``better_from``). A row
landed on day ``D`` is then the latest version of its id on the days
``[D, better_from)`` and a superseded copy from ``max(D, better_from)`` on, so
every day's routing follows from two dates per row. Daily counts come from
adding +1/-1 at the interval ends and taking running sums over the calendar,
whose length is the number of days, not the number of rows.

The tables the schedule would have written are produced the same way: the
clean snapshot of each day is written as its own dated partition, and the
reject tables receive every row once for each run that routed it there, which
is what appending after every run leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.columns import all_present
from refinery.operators.versions import min_above, order_for
from refinery.plans.entities import POSTS, Entity
from refinery.sources import tables
from refinery.sources.workspace import new_workspace


def intervals(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Rows with a date, with ``valid`` and ``better_from`` (NULL when no better version ever lands)."""
    df = bronze.filter(F.col("ingestion_date").isNotNull())
    order = order_for(df, entity.keys, entity.payload)
    flagged = min_above(df, order, "ingestion_date", "better_from")
    return flagged.withColumn("valid", all_present(list(entity.payload)))


def _calendar_bounds(df: DataFrame):
    return df.agg(F.min("ingestion_date")).scalar(), df.agg(F.max("ingestion_date")).scalar()


def _latest_days(first, last) -> tuple:
    """Start and end (inclusive) of the days a row is the latest version, clipped to the calendar."""
    end = F.coalesce(F.date_sub(F.col("better_from"), 1), last)
    return F.col("ingestion_date"), end


def _dup_start():
    return F.when(F.col("better_from").isNotNull(), F.greatest(F.col("ingestion_date"), F.col("better_from")))


def daily_counts(iv: DataFrame, first, last) -> DataFrame:
    """Per calendar day: bronze, clean, quarantine and duplicate rows of that day's split."""
    start, end = _latest_days(first, last)
    latest = F.col("ingestion_date") < F.coalesce(F.col("better_from"), F.date_add(last, 1))
    kind = F.when(latest & F.col("valid"), F.lit("clean")).when(latest, F.lit("quarantine"))
    events = iv.select(
        F.explode(F.array(
            F.struct(F.col("ingestion_date").alias("day"), F.lit("bronze").alias("k"), F.lit(1).alias("d")),
            F.struct(start.alias("day"), kind.alias("k"), F.lit(1).alias("d")),
            F.struct(F.date_add(end, 1).alias("day"), kind.alias("k"), F.lit(-1).alias("d")),
            F.struct(_dup_start().alias("day"), F.lit("duplicates").alias("k"), F.lit(1).alias("d")),
        )).alias("e")).select("e.*").filter(F.col("k").isNotNull() & F.col("day").isNotNull())
    per_day = events.groupBy("day").agg(*[
        F.sum(F.when(F.col("k") == k, F.col("d")).otherwise(0)).alias(k)
        for k in ("bronze", "clean", "quarantine", "duplicates")])
    # The calendar has one row per day between the first and last landing: a bounded frame.
    calendar = iv.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    daily = calendar.join(per_day, "day", "left").na.fill(0)
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", *[F.sum(k).over(running).cast("bigint").alias(k)
                                 for k in ("bronze", "clean", "quarantine", "duplicates")])


def _days(start, end):
    return F.explode(F.sequence(start, end))


def daily_backfill_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """For every ingestion day, the post split as it stood at the end of that day.

    Writes each day's clean snapshot as its own dated partition.
    """
    bronze = POSTS.bronze(spark, folder)
    iv = intervals(bronze, POSTS).checkpoint()
    first, last = _calendar_bounds(bronze)
    ws = new_workspace(spark, "backfill")
    start, end = _latest_days(first, last)
    snapshots = (iv.filter(F.col("valid") & (start <= end))
                 .select(*bronze.columns, _days(start, end).alias("snapshot_day")))
    snapshots.write.format("parquet").partitionBy("snapshot_day").saveAsTable(ws.table("posts_clean_daily"))
    counts = daily_counts(iv, first, last)
    return counts.select("day", F.col("bronze").alias("bronze_rows"), F.col("clean").alias("clean_rows"),
                         F.col("quarantine").alias("quarantine_rows"), F.col("duplicates").alias("duplicate_rows"))


def repeated_silver_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Final sizes of the silver post tables after one run per day, with the silver write modes (clean overwritten, rejects appended)."""
    bronze = POSTS.bronze(spark, folder)
    iv = intervals(bronze, POSTS).checkpoint()
    first, last = _calendar_bounds(bronze)
    ws = new_workspace(spark, "replay")
    start, end = _latest_days(first, last)
    cols = bronze.columns
    final_clean = iv.filter(F.col("valid") & F.col("better_from").isNull()).select(*cols)
    tables.replace(final_clean, ws.table("posts_clean"))
    quarantined = iv.filter(~F.col("valid") & (start <= end)).select(*cols, _days(start, end).alias("_run"))
    tables.append_evolving(quarantined.drop("_run"), ws.table("posts_quarantine"))
    superseded = iv.filter(F.col("better_from").isNotNull()).select(*cols, _days(_dup_start(), F.lit(last)).alias("_run"))
    tables.append_evolving(superseded.drop("_run"), ws.table("posts_duplicates"))
    runs = F.size(F.sequence(first, last)).cast("bigint").alias("runs")
    sizes = [spark.read.table(ws.table(f"posts_{t}")).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows", runs) for t in ("clean", "quarantine", "duplicates")]
    return sizes[0].unionByName(sizes[1]).unionByName(sizes[2])


# Expected-result SQL (DuckDB dialect): the literal schedule, one split per calendar day.
DAILY_SPLITS_SQL = """
WITH bounds AS (SELECT min(ingestion_date) AS lo, max(ingestion_date) AS hi FROM post_versions),
     days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY))
                          AS DATE) AS day FROM bounds),
     upto AS (SELECT days.day, p.* FROM days JOIN post_versions p ON p.ingestion_date <= days.day),
     ranked AS (SELECT *, row_number() OVER (
                    PARTITION BY day, id ORDER BY ingestion_time DESC NULLS LAST, userId ASC NULLS LAST,
                    title ASC NULLS LAST, body ASC NULLS LAST, tag ASC NULLS LAST,
                    ingestion_date ASC NULLS LAST) AS rn,
                  (id IS NOT NULL AND userId IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
                   AND tag IS NOT NULL) AS ok
                FROM upto)
SELECT days.day, count(r.rn) AS bronze_rows,
       count(*) FILTER (WHERE r.rn = 1 AND r.ok) AS clean_rows,
       count(*) FILTER (WHERE r.rn = 1 AND NOT r.ok) AS quarantine_rows,
       count(*) FILTER (WHERE r.rn > 1) AS duplicate_rows
FROM days LEFT JOIN ranked r ON r.day = days.day GROUP BY days.day
"""

DAILY_BACKFILL_SNAPSHOTS_SQL = DAILY_SPLITS_SQL

REPEATED_SILVER_RUNS_SQL = f"""
WITH d AS ({DAILY_SPLITS_SQL})
SELECT 'clean' AS table_name, (SELECT clean_rows FROM d ORDER BY day DESC LIMIT 1) AS rows,
       (SELECT count(*) FROM d) AS runs
UNION ALL SELECT 'quarantine', CAST((SELECT sum(quarantine_rows) FROM d) AS BIGINT), (SELECT count(*) FROM d)
UNION ALL SELECT 'duplicates', CAST((SELECT sum(duplicate_rows) FROM d) AS BIGINT), (SELECT count(*) FROM d)
"""
