"""Topic messages as streaming sources.

A topic is read from its broker with Spark's topic source, or replayed from
stored message files that have the same schema. Either way the stream's
checkpoint keeps the read position, so a restart resumes after the last
committed message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.payloads import TOPIC_SCHEMA
from strata.sources.landing import STREAM_OPTIONS, Locations


def _stored_messages(stored: tuple[str, str]) -> str:
    """The path of stored messages: files or folders of files that match a pattern in a folder.

    In braces a plain name is a pattern too, which lets the stream read a single file.
    """
    folder, pattern = stored
    return f"{folder.rstrip('/')}/{{{pattern}}}"


def topic_stream(
    spark: SparkSession, topic: str, locations: Locations, starting_offsets: str = "latest"
) -> DataFrame:
    """A streaming DataFrame of the topic's messages in the topic source schema."""
    stored = locations.topic_files.get(topic)
    if stored is not None:
        return (
            spark.readStream.format("parquet")
            .schema(TOPIC_SCHEMA)
            .option("maxFileAge", STREAM_OPTIONS["maxFileAge"])
            .load(_stored_messages(stored))
        )
    if not locations.bootstrap_servers:
        raise ValueError(f"no broker address and no stored messages for topic {topic!r}")
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", locations.bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def held_offsets(spark: SparkSession, topic: str, locations: Locations) -> dict[str, int]:
    """The greatest offset that the stored messages of a topic have now, by partition.

    Empty for a topic on a broker, which itself knows where its end is.
    """
    if topic not in locations.topic_files:
        return {}
    messages = spark.read.schema(TOPIC_SCHEMA).parquet(_stored_messages(locations.topic_files[topic]))
    return {str(r["partition"]): r["last"] for r in messages.groupBy("partition").agg(F.max("offset").alias("last")).collect()}
