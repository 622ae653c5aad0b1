"""Topic decoding and topic report jobs over a folder of input tables.

The topic tables hold messages in Spark's topic source schema. The ingestion
jobs stream them into bronze tables as they would stream a broker's topic; the
reports read them as stored messages.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import text
from strata.functions.geo import longitude_difference
from strata.operators.contract_ops import latest_per_key
from strata.plans import inputs
from strata.plans import topics as tp
from strata.plans.bronze import ingest_spec
from strata.session import configure, run_dir
from strata.sources.landing import Locations
from strata.sources.tables import TableStore
from strata.specs import BronzeSpec, load_specs

JSON_TOPIC = "telemetry.positions.json"
AVRO_TOPIC = "telemetry.positions.avro"


def _t(spark, tables_dir, name):
    configure(spark)
    return inputs.read_table(spark, tables_dir, name)


def spec_for_format(spark: SparkSession, tables_dir: str, fmt: str) -> BronzeSpec:
    specs = [s for s in load_specs(_t(spark, tables_dir, "bronze_specs")) if s.format == fmt]
    if not specs:
        raise LookupError(f"no bronze spec of format {fmt!r}")
    return specs[0]


def load_topic(spark: SparkSession, tables_dir: str, store: TableStore, fmt: str) -> BronzeSpec:
    """Stream a topic's stored messages into its bronze table, from the first offset."""
    spec = dataclasses.replace(spec_for_format(spark, tables_dir, fmt), starting_offsets="earliest")
    locations = Locations(topic_files={
        JSON_TOPIC: (tables_dir, "topic_messages.parquet"),
        AVRO_TOPIC: (tables_dir, "topic_avro_messages.parquet"),
    })
    ingest_spec(spark, store, spec, locations, run_dir(spark, "streams"), _t(spark, tables_dir, "registry_schemas"))
    return spec


def ingest_topic_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze table of the JSON topic after one run."""
    store = inputs.fresh_store(spark, "bronze")
    return store.read(load_topic(spark, tables_dir, store, "kafka_json").target)


def ingest_topic_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze table of the Avro topic after one run."""
    store = inputs.fresh_store(spark, "bronze")
    return store.read(load_topic(spark, tables_dir, store, "kafka_avro").target)


def decoded_json_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = spec_for_format(spark, tables_dir, "kafka_json")
    return tp.ingest_topic_json(_t(spark, tables_dir, "topic_messages"), spec.json_schema)


def json_payload_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = spec_for_format(spark, tables_dir, "kafka_json")
    return tp.json_payload_failure_report(_t(spark, tables_dir, "topic_messages"), spec.json_schema)


def decoded_avro_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = spec_for_format(spark, tables_dir, "kafka_avro")
    return tp.decode_avro_topic(
        _t(spark, tables_dir, "topic_avro_messages"),
        _t(spark, tables_dir, "registry_schemas"),
        spec.effective_subject,
        mode=spec.from_avro_mode or "PERMISSIVE",
    )


def decode_avro_pinned_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = spec_for_format(spark, tables_dir, "kafka_avro")
    return tp.decode_avro_topic(
        _t(spark, tables_dir, "topic_avro_messages"),
        _t(spark, tables_dir, "registry_schemas"),
        spec.effective_subject,
        mode="PERMISSIVE",
        reader_version=1,
    )


def avro_decode_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.avro_decode_failure_report(
        _t(spark, tables_dir, "topic_avro_messages"), _t(spark, tables_dir, "registry_schemas")
    )


def schema_registry_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.schema_registry_compatibility(_t(spark, tables_dir, "registry_schemas"))


def _both_topics(spark, tables_dir):
    return _t(spark, tables_dir, "topic_messages").unionByName(_t(spark, tables_dir, "topic_avro_messages"))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.topic_offset_gaps(_both_topics(spark, tables_dir))


def topic_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.topic_redeliveries(_both_topics(spark, tables_dir))


# -- positions from every feed ------------------------------------------------
def _second_of(ts):
    return F.floor(F.unix_micros(ts) / 1_000_000).cast("bigint")


def feed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed positions of the file feed and both topics in one shape.

    Columns: craft (cleaned), second, latitude, longitude, source, arrival and
    precedence (greater wins: Avro topic, then JSON topic, then file feed).
    """
    from strata.jobs.silver_jobs import typed_positions

    typed = typed_positions(spark, tables_dir).select(
        text.clean_craft("craft").alias("craft"),
        F.col("timestamp").alias("second"),
        "latitude", "longitude",
        F.lit("bronze_json").alias("source"),
        F.col("ingested_at").alias("arrival"),
        F.lit(1).alias("precedence"),
    )
    js = decoded_json_topic(spark, tables_dir).select(
        text.clean_craft("craft").alias("craft"),
        _second_of(F.col("observed_at").try_cast("timestamp")).alias("second"),
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        F.lit("topic_json").alias("source"),
        F.col("kafka_timestamp").alias("arrival"),
        F.lit(2).alias("precedence"),
    )
    av = decoded_avro_topic(spark, tables_dir).select(
        text.clean_craft("craft").alias("craft"),
        _second_of(F.col("ts")).alias("second"),
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        F.lit("topic_avro").alias("source"),
        F.col("kafka_timestamp").alias("arrival"),
        F.lit(3).alias("precedence"),
    )
    rows = typed.unionByName(js).unionByName(av)
    return rows.where(F.col("craft").isNotNull() & F.col("second").isNotNull())


def unified_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feed_positions(spark, tables_dir)
    best = latest_per_key(rows, ["craft", "second"], ["precedence", "arrival", "latitude", "longitude"])
    return best.select("craft", "second", "latitude", "longitude", "source")


def cross_source_position_agreement(spark: SparkSession, tables_dir: str, tolerance_deg: float = 0.001) -> DataFrame:
    rows = feed_positions(spark, tables_dir).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    b = rows.where(F.col("source") == "bronze_json").select(
        "craft", "second", F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon")
    )
    t = rows.where(F.col("source") == "topic_json").select(
        "craft", "second", F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon")
    )
    pairs = b.join(t, on=["craft", "second"]).select(
        F.abs(F.col("b_lat") - F.col("t_lat")).alias("dlat"),
        longitude_difference(F.col("b_lon"), F.col("t_lon")).alias("dlon"),
    )
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if((F.col("dlat") <= tolerance_deg) & (F.col("dlon") <= tolerance_deg)).alias("agreeing"),
        F.max("dlat").alias("max_lat_diff"),
        F.max("dlon").alias("max_lon_diff"),
    )
