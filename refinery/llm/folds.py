"""Repeatable folds of documents by their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id, written as text, leaves ``fold`` when divided by ``folds``; false for a null id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == fold, F.lit(False))


def share(column: str, salt: int) -> Column:
    """A number from 0 up to 1 that depends only on the value and the salt."""
    return F.pmod(F.xxhash64(F.col(column), F.lit(salt)), F.lit(1 << 20)) / float(1 << 20)
