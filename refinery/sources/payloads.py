"""Parsing landed HTTP responses into records, on the executors.

Each response body is parsed once into Spark's VARIANT type. A response is
accepted only when its status is 200 and its body is a JSON array of objects
or a single object (one record), and when every kept field of every record
holds the right kind of JSON value (or is missing or null). Acceptance is
all-or-nothing per response: one mistyped field rejects the whole response,
because a partial batch would silently lose records.

Kinds come from ``schema_of_variant``: integers report ``BIGINT``, numbers
with a fraction ``DECIMAL(p,s)`` or ``DOUBLE``, strings ``STRING``, null
``VOID``. The checks and the typed extraction are column expressions, so the
whole parse runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOADED = "loaded"
FAILED = "failed"


@dataclass(frozen=True)
class Field:
    """A kept payload field: its name, Spark type, and whether a wrong kind rejects the response."""

    name: str
    dtype: T.DataType
    checked: bool = True


# Fields kept from post and comment records when a source declares no schema, in this order.
POST_FIELDS = (
    Field("userId", T.LongType()), Field("id", T.LongType()), Field("title", T.StringType()),
    Field("body", T.StringType()), Field("tag", T.StringType()),
)
COMMENT_FIELDS = (
    Field("postId", T.LongType()), Field("id", T.LongType()), Field("name", T.StringType()),
    Field("email", T.StringType()), Field("body", T.StringType()),
    Field("meta", T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]),
          checked=False),
    Field("labels", T.ArrayType(T.StringType()), checked=False),
)
DEFAULT_FIELDS = {"posts": POST_FIELDS, "comments": COMMENT_FIELDS}


def declared_fields(ddl: str) -> tuple[Field, ...]:
    """Fields of a DDL list such as ``id BIGINT, title STRING``; all of them are checked."""
    schema = T._parse_datatype_string(ddl)
    if not isinstance(schema, T.StructType):
        schema = T.StructType([T.StructField("value", schema)])
    return tuple(Field(f.name, f.dataType) for f in schema.fields)


def _path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def field_value(record: Column, name: str) -> Column:
    """The field's value as VARIANT; SQL NULL when the field is missing."""
    return F.try_variant_get(record, _path(name), "variant")


def kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def fits(v: Column, dtype: T.DataType) -> Column:
    """True when ``v`` is missing, JSON null, or of a JSON kind that ``dtype`` accepts."""
    # A missing value counts as null, so that each value is looked at once.
    k = F.coalesce(kind(v), F.lit("VOID"))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return k.isin("VOID", "BIGINT")
    if isinstance(dtype, T.StringType):
        return k.isin("VOID", "STRING")
    if isinstance(dtype, T.BooleanType):
        return k.isin("VOID", "BOOLEAN")
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return k.isin("VOID", "BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    if isinstance(dtype, (T.StructType, T.MapType)):
        return (k == "VOID") | k.startswith("OBJECT")
    if isinstance(dtype, T.ArrayType):
        return (k == "VOID") | k.startswith("ARRAY")
    return (k == "VOID") | F.try_variant_get(v, "$", dtype.simpleString()).isNotNull()


def typed(v: Column, dtype: T.DataType, strict: bool = True) -> Column:
    """The field's value cast to ``dtype``; NULL for missing or JSON null."""
    getter = F.variant_get if strict else F.try_variant_get
    return getter(v, "$", dtype.simpleString())


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session read objects that name a key twice, which is valid JSON; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def whole_json(body: Column) -> Column:
    """The body as VARIANT; NULL unless it is one JSON value and nothing follows it.

    The parser stops after the first value, so the body is read as a field that another one must follow.
    """
    framed = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit(',"end":1}')))
    return let(framed, lambda j: F.when(F.try_variant_get(j, "$.end", "int") == 1, F.try_variant_get(j, "$.v", "variant")))


def records_of(body: Column) -> Column:
    """The body's records as ARRAY<VARIANT>: the array itself, or a one-element array for an object.

    NULL when the body is NULL, not JSON, neither an array nor an object, or an
    array holding anything but objects.
    """
    def from_array(items: Column, v: Column) -> Column:
        is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
        all_objects = F.forall(items, lambda r: F.try_variant_get(r, "$", "map<string,variant>").isNotNull())
        return F.when(items.isNotNull(), F.when(all_objects, items)).when(is_object, F.array(v))

    return let(whole_json(body), lambda v: let(F.try_variant_get(v, "$", "array<variant>"), lambda items: from_array(items, v)))


@dataclass(frozen=True)
class SourceFields:
    """Kept fields per source id; sources not listed keep the entity's default fields."""

    entity: str
    by_source: dict[int, tuple[Field, ...]]

    @property
    def default(self) -> tuple[Field, ...]:
        return DEFAULT_FIELDS.get(self.entity, ())

    def all_fields(self) -> list[Field]:
        """Every field any source keeps: defaults first, then declared extras in order."""
        seen: dict[str, Field] = {f.name: f for f in self.default}
        for fields in self.by_source.values():
            for f in fields:
                seen.setdefault(f.name, f)
        return list(seen.values())

    def _per_source(self, build) -> Column:
        """CASE over the sources with their own field list; the default list otherwise."""
        expr = None
        for sid, fields in sorted(self.by_source.items()):
            branch = build(fields)
            expr = (F.when(F.col("source_id") == F.lit(sid), branch) if expr is None
                    else expr.when(F.col("source_id") == F.lit(sid), branch))
        default = build(self.default)
        return default if expr is None else expr.otherwise(default)

    def record_fits(self, record: Column) -> Column:
        def build(fields: Iterable[Field]) -> Column:
            cond = F.lit(True)
            for f in fields:
                if f.checked:
                    cond = cond & fits(field_value(record, f.name), f.dtype)
            return cond
        return self._per_source(build)

    def holds(self, record: Column, field: Field) -> Column:
        """Whether the record has the field and its source keeps it."""
        def build(fields: Iterable[Field]) -> Column:
            return field_value(record, field.name).isNotNull() if field.name in {f.name for f in fields} else F.lit(False)
        return self._per_source(build)

    def value(self, record: Column, field: Field) -> Column:
        """The field's typed value for sources that keep it, NULL for the others."""
        def build(fields: Iterable[Field]) -> Column:
            mine = {f.name: f for f in fields}.get(field.name)
            if mine is None:
                return F.lit(None).cast(field.dtype)
            return typed(field_value(record, field.name), mine.dtype, strict=mine.checked).cast(field.dtype)
        return self._per_source(build)


def classify(responses: DataFrame, fields: SourceFields) -> DataFrame:
    """Per response: its records, whether it is accepted, how many records it yields and why not.

    Adds ``_records`` (ARRAY<VARIANT>), ``outcome``, ``records`` and ``cause``.
    """
    accept_repeated_keys(responses.sparkSession)
    recs = records_of(F.col("body"))
    staged = responses.withColumn("_records", F.when(F.col("status") == 200, recs))
    all_fit = F.forall(F.col("_records"), lambda r: fields.record_fits(r))
    cause = (F.when(F.col("status").isNull(), F.lit("timeout"))
             .when(F.col("status") != 200, F.concat(F.lit("http "), F.col("status").cast("string")))
             .when(F.col("_records").isNull(), F.lit("malformed"))
             .when(F.size("_records") == 0, F.lit("empty"))
             .when(~all_fit, F.lit("type mismatch")))
    staged = staged.withColumn("cause", cause)
    loaded = F.col("cause").isNull()
    return staged.select(
        "*", F.when(loaded, F.lit(LOADED)).otherwise(F.lit(FAILED)).alias("outcome"),
        F.when(loaded, F.size("_records")).otherwise(F.lit(0)).cast("bigint").alias("records"))


def records(classified: DataFrame, fields: SourceFields, extra: Sequence[str] = ()) -> DataFrame:
    """One row per record of each accepted response, with the kept fields typed.

    ``extra`` columns of the response (``requested_at``, say) are carried along,
    and ``record_no`` is the record's 0-based position in its body.
    """
    accepted = classified.filter(F.col("outcome") == LOADED)
    exploded = accepted.select("source_id", *extra, F.posexplode("_records").alias("record_no", "_r"))
    cols = [fields.value(F.col("_r"), f).alias(f.name) for f in fields.all_fields()]
    return exploded.select("source_id", *extra, "record_no", *cols)
