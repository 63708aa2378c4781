"""Readers for the landed feed tables.

A landing folder holds one Parquet dataset per table: ``feed_sources``,
``api_responses``, ``post_versions``, ``comment_versions``, ``audit_log`` and
``poll_requests``.
Every read is lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.sources.payloads import accept_repeated_keys

FEED_SOURCES = "feed_sources"
API_RESPONSES = "api_responses"
POST_VERSIONS = "post_versions"
COMMENT_VERSIONS = "comment_versions"
AUDIT_LOG = "audit_log"
POLL_REQUESTS = "poll_requests"


def landed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table as a lazy DataFrame."""
    return spark.read.parquet(landed_path(folder, name))


def post_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, POST_VERSIONS)


def comment_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, COMMENT_VERSIONS)


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    accept_repeated_keys(spark)
    return read_landed(spark, folder, API_RESPONSES)


def feed_sources(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, FEED_SOURCES)


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, AUDIT_LOG)
