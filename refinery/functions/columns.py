"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters stripped from both ends when an address or name is normalised:
# space, tab, line feed, carriage return, form feed and vertical tab.
EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def col(name: str) -> Column:
    """A column reference that survives dots and other odd characters in names."""
    return F.col(f"`{name.replace('`', '``')}`")


def strip_edges(c: Column | str) -> Column:
    """Remove white space at both ends of a string; inner spaces stay."""
    c = col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, EDGE_SPACE, "")


def normalized(c: Column | str) -> Column:
    """Trim both ends, then lower-case: the canonical form of emails and table names."""
    return F.lower(strip_edges(c))


def all_present(names: Sequence[str]) -> Column:
    """True when no named column is NULL; with no names every row passes.

    Only SQL NULL fails: empty strings, NaN and arrays holding NULL are present.
    """
    if not names:
        return F.lit(True)
    cond = col(names[0]).isNotNull()
    for n in names[1:]:
        cond = cond & col(n).isNotNull()
    return cond


def null_reasons(names: Sequence[str]) -> Column:
    """'<column> is NULL' for every NULL column, in order, joined by '; '; NULL if none."""
    if not names:
        return F.lit(None).cast("string")
    parts = [F.when(col(n).isNull(), F.lit(f"{n} is NULL")) for n in names]
    return F.when(~all_present(names), F.concat_ws("; ", *parts))


def first_failing_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Label of the first rule whose column is NULL; ``rules`` is (column, label) pairs."""
    expr = None
    for name, label in reversed(rules):
        expr = F.when(col(name).isNull(), F.lit(label)) if expr is None else (
            F.when(col(name).isNull(), F.lit(label)).otherwise(expr))
    return expr if expr is not None else F.lit(None).cast("string")


def sortable(c: Column, dtype: T.DataType) -> Column:
    """A value that orders like ``c``; maps have no order, so they sort by their JSON text."""
    if isinstance(dtype, T.MapType) or _holds_map(dtype):
        return F.to_json(c)
    return c


def _holds_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.StructType):
        return any(_holds_map(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _holds_map(dtype.elementType)
    return False


def changed_columns(names: Sequence[str], prev_prefix: str) -> Column:
    """Comma-separated names of columns that differ from their ``prev_prefix`` twin.

    NULL equals NULL; strings compare exactly.
    """
    parts = [F.when(~col(n).eqNullSafe(col(prev_prefix + n)), F.lit(n)) for n in names]
    return F.concat_ws(",", *parts)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as DOUBLE, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def type_name(dtype: T.DataType) -> str:
    """SQL type name in the form the ingest jobs report, e.g. ``STRUCT<lang:STRING,score:DOUBLE>``."""
    if isinstance(dtype, T.StructType):
        return "STRUCT<" + ",".join(f"{f.name}:{type_name(f.dataType)}" for f in dtype.fields) + ">"
    if isinstance(dtype, T.ArrayType):
        return f"ARRAY<{type_name(dtype.elementType)}>"
    if isinstance(dtype, T.MapType):
        return f"MAP<{type_name(dtype.keyType)},{type_name(dtype.valueType)}>"
    simple = {
        T.LongType: "BIGINT", T.IntegerType: "INT", T.ShortType: "SMALLINT", T.ByteType: "TINYINT",
        T.StringType: "STRING", T.DoubleType: "DOUBLE", T.FloatType: "FLOAT",
        T.BooleanType: "BOOLEAN", T.TimestampType: "TIMESTAMP", T.TimestampNTZType: "TIMESTAMP_NTZ",
        T.DateType: "DATE", T.BinaryType: "BINARY",
    }
    for cls, name in simple.items():
        if isinstance(dtype, cls):
            return name
    return dtype.simpleString().upper()
