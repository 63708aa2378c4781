"""Validation and routing of record versions.

The silver split deduplicates first and validates second: the latest version
of each key is ``clean`` when none of its required columns is NULL and
``quarantine`` otherwise; every older version is a ``duplicates`` row. An
invalid newest version therefore hides a valid older one, and a key missing
from later polls keeps its last version.

Routing is one column computed over one window, so the three outputs always
agree and, as multisets, add up to the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.columns import all_present, col, null_reasons
from refinery.operators.versions import INGESTION_COLUMNS, VersionOrder, order_for, route_latest

CLEAN = "clean"
QUARANTINE = "quarantine"
DUPLICATES = "duplicates"
ROUTE = "route"
REASON = "error_reason"


def payload_columns(df: DataFrame) -> list[str]:
    """All columns except the two ingestion columns, in table order."""
    return [c for c in df.columns if c not in INGESTION_COLUMNS]


def valid_rows(df: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in any required column (default: every payload column)."""
    required = payload_columns(df) if required is None else list(required)
    return df.filter(all_present(required))


def quarantine_rows(df: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """The exact complement of ``valid_rows``, labelled with every failing column."""
    required = payload_columns(df) if required is None else list(required)
    return df.filter(~all_present(required)).withColumn(REASON, null_reasons(required))


def split_versions(df: DataFrame, keys: Sequence[str] = ("id",),
                   payload: Sequence[str] | None = None,
                   required: Sequence[str] | None = None,
                   order: VersionOrder | None = None) -> DataFrame:
    """Every input row with ``route`` and ``error_reason``.

    ``payload`` is the tie-break column list (default: the non-ingestion
    columns in table order); ``required`` defaults to every payload column, and
    an empty list makes every latest version clean.
    """
    payload = payload_columns(df) if payload is None else list(payload)
    required = payload if required is None else list(required)
    order = order or order_for(df, keys, payload)
    flagged = route_latest(df, order)
    valid = all_present(required)
    route = (F.when(F.col("_latest") & valid, F.lit(CLEAN))
             .when(F.col("_latest"), F.lit(QUARANTINE))
             .otherwise(F.lit(DUPLICATES)))
    reason = F.when(F.col("_latest") & ~valid, null_reasons(required))
    return flagged.select(*[col(c) for c in df.columns], route.alias(ROUTE), reason.alias(REASON))


def clean_rows(df: DataFrame, keys: Sequence[str] = ("id",),
               payload: Sequence[str] | None = None,
               required: Sequence[str] | None = None) -> DataFrame:
    """Only the clean rows of ``split_versions``, computed without the reject paths.

    When every key column is required, the NULL-key group can never be clean,
    so it is dropped at the scan and the latest-per-key search becomes a top-1
    that Spark trims before the shuffle.
    """
    from refinery.operators.versions import latest_with_keys_present

    payload = payload_columns(df) if payload is None else list(payload)
    required = payload if required is None else list(required)
    order = order_for(df, keys, payload)
    if not set(keys) <= set(required):
        return split_versions(df, keys, payload, required).filter(F.col(ROUTE) == CLEAN).drop(ROUTE, REASON)
    return latest_with_keys_present(df, order).filter(all_present(required))
