"""Streaming jobs over the stored topic messages.

The topic tables are replayed as streams (same schema as the broker source),
each job runs until it has caught up, and the job returns the table its
stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.silver_jobs import TOPIC_CONTRACT
from strata.jobs.topic_jobs import AVRO_TOPIC, JSON_TOPIC, spec_for_format
from strata.plans import inputs
from strata.session import run_dir
from strata.sources.landing import Locations
from strata.sources.topics import topic_stream
from strata.streaming import topic_streams as ts


def _locations(tables_dir: str) -> Locations:
    return Locations(
        topic_files={
            JSON_TOPIC: (tables_dir, "topic_messages.parquet"),
            AVRO_TOPIC: (tables_dir, "topic_avro_messages.parquet"),
        }
    )


def _run(spark) -> ts.StreamRun:
    return ts.StreamRun(checkpoint=run_dir(spark, "stream"))


def stream_dedupe_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = inputs.fresh_store(spark, "streams")
    messages = topic_stream(spark, JSON_TOPIC, _locations(tables_dir), "earliest")
    ts.dedupe_messages(spark, messages, store, "topic_first_copies", _run(spark))
    return ts.first_copies(store, "topic_first_copies")


def stream_latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = inputs.fresh_store(spark, "streams")
    spec = spec_for_format(spark, tables_dir, "kafka_json")
    messages = topic_stream(spark, JSON_TOPIC, _locations(tables_dir), "earliest")
    ts.latest_positions(spark, messages, spec.json_schema, store, "latest_positions", _run(spark))
    return store.read("latest_positions").select(
        "craft", "observed_at", "lat", "lon", "status", "partition", "offset"
    )


def stream_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = inputs.fresh_store(spark, "streams")
    loc = _locations(tables_dir)
    both = topic_stream(spark, JSON_TOPIC, loc, "earliest").unionByName(
        topic_stream(spark, AVRO_TOPIC, loc, "earliest")
    )
    ts.window_counts(spark, both, store, "window_counts", _run(spark))
    return store.read("window_counts")


def stream_late_drop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per craft and 10-minute observation window: messages counted and messages
    dropped because they arrived more than an hour after they were observed."""
    store = inputs.fresh_store(spark, "streams")
    spec = spec_for_format(spark, tables_dir, "kafka_json")
    messages = topic_stream(spark, JSON_TOPIC, _locations(tables_dir), "earliest")
    ts.late_drop_counts(spark, messages, spec.json_schema, store, "late_drop_counts", _run(spark))
    return store.read("late_drop_counts")


def continuous_topic_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = inputs.fresh_store(spark, "silver")
    store.attach("load_marks", inputs.table_path(tables_dir, "load_marks"))
    spec = spec_for_format(spark, tables_dir, "kafka_json")
    contract = inputs.contract(spark, tables_dir, TOPIC_CONTRACT)
    messages = topic_stream(spark, JSON_TOPIC, _locations(tables_dir), "earliest")
    ts.continuous_silver(spark, messages, spec.json_schema, store, contract, _run(spark))
    return store.read(contract.destination_table)


def volume_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans.anomaly import hourly_arrivals, volume_anomalies

    arrivals = hourly_arrivals(
        [
            ("position_bronze", inputs.read_table(spark, tables_dir, "position_bronze"), F.col("ingested_at")),
            ("topic_messages", inputs.read_table(spark, tables_dir, "topic_messages"), F.col("timestamp")),
            ("topic_avro_messages", inputs.read_table(spark, tables_dir, "topic_avro_messages"), F.col("timestamp")),
        ]
    )
    return volume_anomalies(arrivals)
