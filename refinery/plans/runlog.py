"""Reports over the run log (one row per stage run).

Rows repeated under one ``audit_id`` are copies of one run and count once;
they are removed with a distinct on ``audit_id`` before anything else. Table
names are compared after trimming and lower-casing. Per-stage groups are few
and large, so every per-group figure is a partial aggregate (top-1 through a
struct minimum, quantiles through Spark's bounded-memory sketch) rather than
a window partitioned by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.columns import normalized, seconds_between, strip_edges, utc_date
from refinery.sources import landing

QUANTILE_ACCURACY = 100_000


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct runs with the table name normalised."""
    log = landing.audit_log(spark, folder).dropDuplicates(["audit_id"])
    return log.withColumn("table_name", normalized("table_name"))


def _timed(df: DataFrame) -> DataFrame:
    ok = F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))
    return df.filter(ok).withColumn("seconds", seconds_between(F.col("start_time"), F.col("end_time")))


def audit_stage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per layer and table: runs, failures, success rate, mean duration and last start."""
    df = runs(spark, folder)
    ok = F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))
    secs = F.when(ok, seconds_between(F.col("start_time"), F.col("end_time")))
    return df.groupBy("layer", "table_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("failures"),
        (F.count(F.when(F.col("status") == "SUCCESS", 1)) / F.count(F.lit(1))).alias("success_rate"),
        F.avg(secs).alias("avg_seconds"),
        F.max("start_time").alias("last_start"))


def audit_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent run of each layer and table; ties go to the smaller audit_id."""
    df = runs(spark, folder)
    best = F.min(F.struct(
        (-F.unix_micros("start_time")).alias("k0"), F.col("audit_id").alias("k1"),
        F.col("status"), F.col("start_time"), F.col("end_time"), F.col("record_count"),
        F.col("error_message"))).alias("best")
    return df.groupBy("layer", "table_name").agg(best).select(
        "layer", "table_name", F.col("best.k1").alias("audit_id"), "best.status", "best.start_time",
        "best.end_time", "best.record_count", "best.error_message")


def error_class(message) -> F.Column:
    """First line of the message, cut before its first ':', trimmed; NULL stays NULL."""
    first_line = F.regexp_extract(message, r"^([^\r\n]*)", 1)
    return strip_edges(F.substring_index(first_line, ":", 1))


def audit_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs grouped by layer and error class."""
    df = runs(spark, folder).filter(F.col("status") == "FAILED")
    return df.groupBy("layer", error_class(F.col("error_message")).alias("error_class")).agg(
        F.count(F.lit(1)).alias("failures"), F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"))


def missed_stage_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days on which a layer and table had no successful run.

    Each group expands the calendar with a generator on its own row; the
    successful days are then removed with an anti join.
    """
    df = runs(spark, folder).withColumn("day", utc_date(F.col("start_time")))
    first = df.agg(F.min("day")).scalar()
    last = df.agg(F.max("day")).scalar()
    groups = df.select("layer", "table_name").distinct()
    calendar = groups.select("layer", "table_name", F.explode(F.sequence(first, last)).alias("day"))
    done = df.filter(F.col("status") == "SUCCESS").select("layer", "table_name", "day").distinct()
    return calendar.join(done, ["layer", "table_name", "day"], "left_anti")


def audit_daily_record_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and layer: successful runs, runs that recorded a count, and the records."""
    df = runs(spark, folder).filter(F.col("status") == "SUCCESS")
    return df.groupBy(utc_date(F.col("start_time")).alias("day"), "layer").agg(
        F.count(F.lit(1)).alias("success_runs"), F.count("record_count").alias("counted_runs"),
        F.sum("record_count").cast("bigint").alias("records"))


def audit_duration_outliers(spark: SparkSession, folder: str, factor: float = 5.0) -> DataFrame:
    """Runs longer than ``factor`` times the lower median of their layer and table."""
    df = _timed(runs(spark, folder))
    medians = df.groupBy("layer", "table_name").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").alias("median_seconds"))
    # One row per layer and table: a bounded frame, broadcast to the runs.
    flagged = df.join(F.broadcast(medians), ["layer", "table_name"])
    flagged = flagged.filter((F.col("median_seconds") > 0)
                             & (F.col("seconds") > F.lit(factor) * F.col("median_seconds")))
    return flagged.select("audit_id", "layer", "table_name", "seconds", "median_seconds",
                          (F.col("seconds") / F.col("median_seconds")).alias("ratio"))


def stage_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 95th and 99th percentile run duration per layer, from a bounded-memory sketch."""
    df = _timed(runs(spark, folder))
    q = F.percentile_approx("seconds", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return df.groupBy("layer").agg(F.count(F.lit(1)).alias("runs"), q.alias("q")).select(
        "layer", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


# Expected-result SQL (DuckDB dialect) over the landed tables, used by the tests.
RUNS_SQL = r"""
SELECT audit_id, any_value(layer) AS layer,
       lower(regexp_replace(any_value(table_name), '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS table_name,
       any_value(status) AS status, any_value(record_count) AS record_count, any_value(start_time) AS start_time,
       any_value(end_time) AS end_time, any_value(error_message) AS error_message
FROM audit_log GROUP BY audit_id
"""

AUDIT_STAGE_SUMMARY_SQL = f"""
SELECT layer, table_name, count(*) AS runs, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       count(*) FILTER (WHERE status = 'SUCCESS') / count(*) AS success_rate,
       avg(CASE WHEN end_time >= start_time THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END)
         AS avg_seconds,
       max(start_time) AS last_start
FROM ({RUNS_SQL}) GROUP BY layer, table_name
"""

AUDIT_LATEST_STATUS_SQL = f"""
SELECT layer, table_name, audit_id, status, start_time, end_time, record_count, error_message FROM (
  SELECT *, row_number() OVER (PARTITION BY layer, table_name ORDER BY start_time DESC, audit_id ASC) AS rn
  FROM ({RUNS_SQL})) WHERE rn = 1
"""

AUDIT_ERROR_COUNTS_SQL = rf"""
SELECT layer, error_class, count(*) AS failures, min(start_time) AS first_seen, max(start_time) AS last_seen
FROM (SELECT *, regexp_replace(split_part(regexp_extract(error_message, '^([^\r\n]*)', 1), ':', 1),
                               '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS error_class
      FROM ({RUNS_SQL}) WHERE status = 'FAILED')
GROUP BY layer, error_class
"""

MISSED_STAGE_DAYS_SQL = f"""
WITH r AS (SELECT *, CAST(timezone('UTC', start_time) AS DATE) AS day FROM ({RUNS_SQL})),
     g AS (SELECT DISTINCT layer, table_name FROM r),
     cal AS (SELECT layer, table_name,
                    CAST(unnest(generate_series(CAST((SELECT min(day) FROM r) AS TIMESTAMP),
                                                CAST((SELECT max(day) FROM r) AS TIMESTAMP),
                                                INTERVAL 1 DAY)) AS DATE) AS day FROM g)
SELECT cal.layer, cal.table_name, cal.day FROM cal
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.layer = cal.layer AND r.table_name = cal.table_name
                  AND r.day = cal.day AND r.status = 'SUCCESS')
"""

AUDIT_DAILY_RECORD_VOLUME_SQL = f"""
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, layer, count(*) AS success_runs,
       count(record_count) AS counted_runs, CAST(sum(record_count) AS BIGINT) AS records
FROM ({RUNS_SQL}) WHERE status = 'SUCCESS' GROUP BY 1, 2
"""

AUDIT_DURATION_OUTLIERS_SQL = f"""
WITH d AS (SELECT audit_id, layer, table_name, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds
           FROM ({RUNS_SQL}) WHERE end_time IS NOT NULL AND end_time >= start_time),
     o AS (SELECT *, row_number() OVER (PARTITION BY layer, table_name ORDER BY seconds) AS pos,
                  count(*) OVER (PARTITION BY layer, table_name) AS n FROM d),
     m AS (SELECT layer, table_name, seconds AS median_seconds FROM o WHERE pos = CAST(ceil(n / 2) AS BIGINT))
SELECT d.audit_id, d.layer, d.table_name, d.seconds, m.median_seconds, d.seconds / m.median_seconds AS ratio
FROM d JOIN m USING (layer, table_name)
WHERE m.median_seconds > 0 AND d.seconds > 5 * m.median_seconds
"""
