"""Topic messages: decoding to bronze rows and topic health reports.

Messages arrive with Spark's topic source schema (key, value, topic,
partition, offset, timestamp, timestampType), whether they are read live from
the broker or replayed from stored files.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import avro, payloads
from strata.functions.text import utf8_text
from strata.session import ship_package

AVRO_OUTCOMES = ("null_value", "bad_magic", "short_frame", "unknown_schema", "undecodable_body", "decoded")


def ingest_topic_json(messages: DataFrame, json_schema: str) -> DataFrame:
    """Envelope columns then the payload fields; every message is kept."""
    return payloads.flatten_json_topic(messages, json_schema)


def json_payload_failure_report(messages: DataFrame, json_schema: str) -> DataFrame:
    schema = payloads.ddl_schema(messages.sparkSession, json_schema)
    return (
        messages.select(payloads.json_fit_outcome(F.col("value"), schema).alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def subject_versions(registry: DataFrame, subject: str) -> list[tuple[int, int, str]]:
    """(version, schema_id, schema) of a subject, oldest first (registry metadata)."""
    rows = (
        registry.where(F.col("subject") == subject)
        .select("version", "schema_id", "schema")
        .orderBy("version")
        .collect()
    )
    return [(r["version"], int(r["schema_id"]), r["schema"]) for r in rows]


def all_schemas(registry: DataFrame) -> dict[int, str]:
    return {int(r["schema_id"]): r["schema"] for r in registry.select("schema_id", "schema").collect()}


def reader_schema(registry: DataFrame, subject: str, version: int | None = None) -> str:
    """The subject's schema at ``version``, or its latest version."""
    versions = subject_versions(registry, subject)
    if not versions:
        raise LookupError(f"no schema registered for subject {subject!r}")
    if version is None:
        return versions[-1][2]
    for v, _, text in versions:
        if v == version:
            return text
    raise LookupError(f"subject {subject!r} has no version {version}")


def decode_avro_topic(
    messages: DataFrame,
    registry: DataFrame,
    subject: str,
    mode: str = "PERMISSIVE",
    reader_version: int | None = None,
) -> DataFrame:
    """Envelope columns then the reader schema's fields of each framed Avro value."""
    reader = reader_schema(registry, subject, reader_version)
    decoded = avro.decode_registry_frames(
        messages, "value", all_schemas(registry), reader, mode=mode, out_col="__payload"
    )
    fields = [f["name"] for f in avro.parse_schema(reader)["fields"]]
    return decoded.select(
        *payloads.envelope(decoded), *[F.col(f"__payload.{n}").alias(n) for n in fields]
    )


def avro_decode_failure_report(messages: DataFrame, registry: DataFrame) -> DataFrame:
    ship_package(messages.sparkSession)
    schemas = all_schemas(registry)
    value = F.col("value")
    pre = avro.frame_outcome_precheck(value, list(schemas))
    decodable = avro.is_decodable(schemas)
    outcome = F.coalesce(
        pre, F.when(decodable(value), F.lit("decoded")).otherwise(F.lit("undecodable_body"))
    )
    sid = F.when(
        outcome.isin("unknown_schema", "undecodable_body", "decoded"),
        avro.frame_schema_id(value).cast("int"),
    )
    return (
        messages.select(outcome.alias("outcome"), sid.alias("schema_id"))
        .groupBy("outcome", "schema_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def schema_registry_compatibility(registry: DataFrame) -> DataFrame:
    """For each subject and ordered pair of its versions, whether the reader can read the writer.

    Pairs come from joining the registry with itself on the subject; a
    subject has a handful of versions, and every ordered pair is the answer.
    """
    ship_package(registry.sparkSession)

    @F.pandas_udf(T.BooleanType())
    def compatible(readers: pd.Series, writers: pd.Series) -> pd.Series:
        return pd.Series([avro.can_read(r, w) for r, w in zip(readers, writers)], dtype=bool)

    r = registry.select("subject", F.col("version").alias("reader_version"), F.col("schema").alias("reader_schema"))
    w = registry.select("subject", F.col("version").alias("writer_version"), F.col("schema").alias("writer_schema"))
    pairs = r.join(w, on="subject").where(F.col("reader_version") != F.col("writer_version"))
    return pairs.select(
        "subject",
        F.col("reader_version").cast("int").alias("reader_version"),
        F.col("writer_version").cast("int").alias("writer_version"),
        compatible("reader_schema", "writer_schema").alias("compatible"),
    )


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .select(
            "topic", "partition", "first_offset", "last_offset", "messages",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
            "first_time", "last_time",
        )
    )


def topic_redeliveries(messages: DataFrame) -> DataFrame:
    copies = messages.groupBy("topic", "key", "value").agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy("topic").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("distinct_messages"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
        F.count_if(F.col("n") > 1).alias("copied_pairs"),
    )


def message_craft(messages: DataFrame):
    """The message key as UTF-8 text: the craft code of position topics."""
    return utf8_text(F.col("key"))
