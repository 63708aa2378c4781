"""Taking landed response bodies apart without changing the text of what stays.

JSON functions write a value anew, with other spacing and digits. These two work on
positions in the text instead, so every record that is kept stays as it was received.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BETWEEN = re.compile(r"[\s,]*")
COMMA_AFTER, COMMA_BEFORE = re.compile(r"\s*,\s*"), re.compile(r"\s*,\s*\Z")
ID, EMAIL = re.compile(r'"id"\s*:\s*(\d+)\s*[,}]'), re.compile(r'"email"\s*:\s*"((?:[^"\\]|\\.)*)')
LARGEST = 2 ** 63
#: So many bodies are handed to Python at once; each may hold hundreds of records.
BODIES_AT_ONCE = 100


@contextmanager
def few_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside hand bodies to Python in small batches, so its memory doesn't grow with the table."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, BODIES_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def parts(body: str) -> Iterator[tuple[int, int, int | None, str | None]]:
    """Start, end, ``id`` and ``email`` of each record of a body: an array of records, or a single one.

    What can't be read, such as the record at which a body is cut off, is one last part.
    """
    decoder = json.JSONDecoder()
    at = BETWEEN.match(body).end()
    if body[at:at + 1] == "[":
        at = BETWEEN.match(body, at + 1).end()
    while at < len(body) and body[at] != "]":
        try:
            record, end = decoder.raw_decode(body, at)
        except (ValueError, RecursionError):
            rest = body[at:]
            known, email = ID.search(rest), EMAIL.search(rest)
            yield at, len(body), known and int(known[1]) % LARGEST, email and email[1]
            return
        record = record if isinstance(record, dict) else {}
        known, email = record.get("id"), record.get("email")
        yield (at, end, known if isinstance(known, int) and not isinstance(known, bool) and abs(known) < LARGEST else None,
               email if isinstance(email, str) else None)
        at = BETWEEN.match(body, end).end()


def without(body: str, spans: list[tuple[int, int]]) -> str:
    """``body`` without the given parts and the commas that set them off; a body that was a single record becomes an empty array."""
    single = not body.lstrip().startswith("[")
    for start, end in sorted(spans, reverse=True):
        after, before = COMMA_AFTER.match(body, end), COMMA_BEFORE.search(body[:start])
        if after:
            end = after.end()
        elif before:
            start = before.start()
        body = body[:start] + body[end:]
    return "[]" if single and not body.strip() else body


def body_parts(body: Column | str) -> Column:
    """The records of a body as an array of ``start, end, id, email``; see ``parts``."""
    @F.pandas_udf("array<struct<start: int, end: int, id: bigint, email: string>>")
    def run(bodies: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "end", "id", "email"), p)) for p in parts(b or "")] for b in bodies], dtype=object)
    return run(body)


def body_without(body: Column | str, spans: Column | str) -> Column:
    """The body without the given parts, an array of ``start, end``; whole where that is NULL."""
    @F.pandas_udf("string")
    def run(bodies: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([b if cut is None else without(b, [(s["start"], s["end"]) for s in cut]) for b, cut in zip(bodies, spans)], dtype=object)
    return run(body, spans)
