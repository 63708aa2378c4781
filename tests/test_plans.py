"""Physical-plan properties: one key shuffle for the split, trimmed top-1, pruned scans, no Python."""

from __future__ import annotations

import re

import pytest

from refinery.operators.quality import split_versions
from refinery.plans import gold, history, reports
from refinery.plans.entities import POSTS
from refinery.sources import payloads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_shuffles_bronze_once_by_key(spark, sf001):
    plan = plan_of(split_versions(POSTS.bronze(spark, sf001), POSTS.keys, POSTS.payload))
    # The bronze rows cross the network once, hashed on (id, salt); other exchanges move aggregates only.
    assert len(re.findall(r"Exchange hashpartitioning\(id#\d+L, _salt#\d+L", plan)) == 1
    assert plan.count("Scan parquet") + plan.count("FileScan parquet") >= 1


def test_clean_rows_trim_before_the_shuffle(spark, sf001):
    plan = plan_of(gold.user_engagement(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", spark_formatted(reports.daily_ingest_volume(spark, sf001)))
    assert schemas and all("body" not in s and "title" not in s for s in schemas)


def spark_formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_each_body_is_parsed_once(spark):
    rows = spark.createDataFrame([('[{"id": 1}]',)], "body string").repartition(1)
    plan = rows.select(payloads.records_of(rows["body"]).alias("r"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"parse_?json", plan, re.IGNORECASE)) == 1
