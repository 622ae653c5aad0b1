"""Topic message payloads: the envelope, JSON values and fit classification."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_COLUMNS = ["kafka_timestamp", "topic", "partition", "offset"]

# Spark's topic source schema.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


class PayloadCollision(ValueError):
    """A payload field is named like an envelope column."""


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_object(text: Column) -> Column:
    """The text as a variant if it is one JSON object and nothing else, else null.

    Spark's parser stops after the first value, so the text is parsed as the
    only item of a list, where anything that follows it shows.
    """
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = F.try_variant_get(items, "$[0]", "variant")
    alone = F.try_variant_get(items, "$[1]", "variant").isNull()
    return F.when(alone & F.schema_of_variant(first).startswith("OBJECT"), first)


def envelope(df: DataFrame) -> list[Column]:
    return [
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
    ]


def check_collisions(payload_schema: T.StructType) -> None:
    clash = [f.name for f in payload_schema.fields if f.name in ENVELOPE_COLUMNS]
    if clash:
        raise PayloadCollision(f"payload fields named like envelope columns: {clash}")


def decode_json_payload(value: Column, ddl: str) -> Column:
    """Message bytes as UTF-8 JSON parsed with a DDL schema; bad JSON gives null fields."""
    return F.from_json(value.cast("string"), ddl)


def flatten_json_topic(df: DataFrame, ddl: str) -> DataFrame:
    """Envelope columns, then each top-level field of the JSON payload."""
    schema = ddl_schema(df.sparkSession, ddl)
    check_collisions(schema)
    parsed = df.select(*envelope(df), decode_json_payload(F.col("value"), ddl).alias("__payload"))
    return parsed.select(*ENVELOPE_COLUMNS, *[F.col(f"__payload.{f.name}").alias(f.name) for f in schema.fields])


def ddl_schema(spark, ddl: str) -> T.StructType:
    return spark.createDataFrame([], ddl).schema


def json_kind(value_variant: Column, path: str) -> Column:
    """The JSON type of the value at ``path`` (``STRING``, ``BIGINT``, ``DOUBLE``,
    ``OBJECT<...>``...), ``VOID`` for JSON null, SQL null when the field is missing."""
    return F.schema_of_variant(F.try_variant_get(value_variant, path, "variant"))


def kind_fits(kind: Column, dtype: T.DataType) -> Column:
    """True when a JSON type fits a declared Spark type; null and missing always fit."""
    if isinstance(dtype, T.StringType):
        ok = kind == "STRING"
    elif isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        ok = kind == "BIGINT"
    elif isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        ok = kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    elif isinstance(dtype, T.BooleanType):
        ok = kind == "BOOLEAN"
    elif isinstance(dtype, T.StructType):
        ok = kind.startswith("OBJECT")
    elif isinstance(dtype, T.ArrayType):
        ok = kind.startswith("ARRAY")
    else:
        ok = F.lit(True)
    return kind.isNull() | (kind == "VOID") | ok


def json_fit_outcome(value: Column, schema: T.StructType) -> Column:
    """Classify a JSON message value against a payload schema.

    ``null_value``, ``empty_value``, ``invalid_json`` (not one JSON object as
    UTF-8), ``type_mismatch`` (a declared field, nested ones included, holds a
    non-null value of another JSON type) or ``fits``.
    """
    text = value.cast("string")

    def fits(parsed: Column) -> Column:
        every = F.lit(True)

        def fits_type(dtype: T.DataType) -> Callable[[Column], Column]:
            return lambda kind: kind_fits(kind, dtype)

        def walk(prefix: str, st: T.StructType):
            nonlocal every
            for f in st.fields:
                path = f"{prefix}.{f.name}"
                every = every & _once(json_kind(parsed, path), fits_type(f.dataType))
                if isinstance(f.dataType, T.StructType):
                    walk(path, f.dataType)

        walk("$", schema)
        return F.when(parsed.isNull(), "invalid_json").when(~every, "type_mismatch").otherwise("fits")

    return (
        F.when(value.isNull(), "null_value")
        .when(F.length(value) == 0, "empty_value")
        .when(~F.is_valid_utf8(text), "invalid_json")
        .otherwise(_once(json_object(text), fits))
    )
