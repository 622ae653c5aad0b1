"""Structured Streaming jobs over topic messages.

Every job writes through ``foreachBatch`` into a table store, recording the
batch id in the table's manifest, so a batch replayed after a failure is not
applied twice; the stream checkpoint keeps the read position and the
operator state.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.payloads import TOPIC_SCHEMA, flatten_json_topic
from strata.functions.text import clean_craft, utf8_text
from strata.operators.contract_ops import latest_per_key
from strata.operators.keyed_tables import BUCKET, BUCKETS, merge_into, with_key_bucket
from strata.operators.upsert import upsert_if_newer
from strata.plans.silver import RefreshOptions, refresh_silver
from strata.sources.staging import staged
from strata.sources.tables import TableStore
from strata.specs import DataContract


@dataclass(frozen=True)
class StreamRun:
    """How a job's stream runs: until caught up (``available_now``) or on a timer."""

    checkpoint: str
    available_now: bool = True
    processing_time: str = "10 seconds"


def _batch_once(store: TableStore, table: str, key: str, batch_id: int) -> bool:
    m = store.manifest(table)
    return m is None or batch_id > m.props.get(key, -1)


def _start(df: DataFrame, fn, run: StreamRun, output_mode: str = "append"):
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(fn)
        .option("checkpointLocation", run.checkpoint)
    )
    if run.available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return None
    q = writer.trigger(processingTime=run.processing_time).start()
    return q


# -- first copy of each message ------------------------------------------------
MESSAGE_ID = ["topic", "partition", "offset"]


def _replaced(table: str) -> str:
    """Table of the kept messages that an earlier copy has taken the place of."""
    return f"{table}_replaced"


def first_copies(store: TableStore, table: str) -> DataFrame:
    """The messages that ``dedupe_messages`` keeps: the first copy of each key and value seen so far."""
    kept = store.read(table)
    if store.exists(_replaced(table)):
        kept = kept.join(store.read(_replaced(table)), MESSAGE_ID, "left_anti")
    return kept.select(*TOPIC_SCHEMA.fieldNames())


def dedupe_messages(
    spark: SparkSession,
    messages: DataFrame,
    store: TableStore,
    table: str,
    run: StreamRun,
    redelivery_window_seconds: int = 600,
):
    """Keep the first copy (least timestamp, partition, offset) of each key and value.

    Copies are equal in key and value byte for byte (null equal to null) and
    have timestamps within ``redelivery_window_seconds`` of each other; they may arrive in any
    order. Each micro-batch keeps its own first copies with a native top-1 and
    compares them with the kept messages of the same time, give or take the
    window. A copy that is earlier than the kept one is appended too, and the
    kept one's id goes to a small table of replaced messages, so neither table
    is ever rewritten. ``first_copies`` reads the result.
    """
    marker = f"stream_batch.{table}"
    window_micros = redelivery_window_seconds * 1_000_000
    order = ["timestamp", "partition", "offset"]

    def write(batch: DataFrame, batch_id: int) -> None:
        if not _batch_once(store, table, marker, batch_id):
            return
        with staged(first_per_group(batch, ["key", "value"], order), "first-copies") as firsts:
            span = firsts.agg(F.unix_micros(F.min("timestamp")).alias("lo"), F.unix_micros(F.max("timestamp")).alias("hi")).first()
            if span["lo"] is None:
                return
            if store.exists(table):
                near = F.col("timestamp").between(
                    F.timestamp_micros(F.lit(span["lo"] - window_micros)), F.timestamp_micros(F.lit(span["hi"] + window_micros))
                )
                kept = first_copies(store, table).where(near).select(F.col("key").alias("k"), F.col("value").alias("v"), F.struct(*order, "topic").alias("kept"))
                found = firsts.join(kept, F.col("key").eqNullSafe(F.col("k")) & F.col("value").eqNullSafe(F.col("v")), "left")
                earlier = F.struct(*order, "topic") < F.col("kept")
                with staged(found.where(F.col("kept").isNull() | earlier), "new-copies") as found:
                    # ids first: a run that stops in between appends the same messages when it is repeated
                    if _batch_once(store, _replaced(table), marker, batch_id):
                        replaced = found.where("kept is not null").select(*(F.col("kept")[c].alias(c) for c in MESSAGE_ID))
                        store.append(_replaced(table), replaced, props={marker: batch_id})
                    store.append(table, found.select(*TOPIC_SCHEMA.fieldNames()), props={marker: batch_id})
            else:
                store.append(table, firsts.select(*TOPIC_SCHEMA.fieldNames()), props={marker: batch_id})

    return _start(messages, write, run)


def first_per_group(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row that sorts first by ``order`` ascending in each group (nulls equal)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


# -- latest position per craft ------------------------------------------------
def latest_positions(
    spark: SparkSession,
    json_messages: DataFrame,
    json_schema: str,
    store: TableStore,
    table: str,
    run: StreamRun,
):
    """Upsert, per craft, the latest observed position of each micro-batch.

    A batch row replaces the stored one only when it is newer by
    (observed_at, kafka_timestamp, partition, offset), so an older
    observation arriving late never wins.
    """
    rows = flatten_json_topic(json_messages, json_schema)
    shaped = rows.select(
        clean_craft("craft").alias("craft"),
        F.col("observed_at").try_cast("timestamp").alias("observed_at"),
        "lat", "lon", "status", "partition", "offset", "kafka_timestamp",
    ).where(F.col("craft").isNotNull() & F.col("observed_at").isNotNull())
    marker = f"stream_batch.{table}"
    order = ["observed_at", "kafka_timestamp", "partition", "offset"]

    def write(batch: DataFrame, batch_id: int) -> None:
        if not _batch_once(store, table, marker, batch_id):
            return

        def newer(current: DataFrame, best: DataFrame) -> DataFrame:
            ranked = (df.withColumn("__rank", F.struct(*order)) for df in (current, best))
            return upsert_if_newer(*ranked, ["craft"], "__rank")

        merge_into(store, table, latest_per_key(batch, ["craft"], order), ["craft"], newer, {marker: batch_id})

    return _start(shaped, write, run)


# -- windowed counts ------------------------------------------------------------
def _open_windows(table: str) -> str:
    """Table of the windows that can still change."""
    return f"{table}_open"


def _added(*counts: DataFrame) -> DataFrame:
    """Window counts added up; null crafts are a group of their own."""
    both = counts[0]
    for more in counts[1:]:
        both = both.unionByName(more)
    keys = [c for c in both.columns if c != "messages"]
    return both.groupBy(*keys).agg(F.sum("messages").alias("messages"))


def window_counts(
    spark: SparkSession,
    messages: DataFrame,
    store: TableStore,
    table: str,
    run: StreamRun,
    window: str = "10 minutes",
    lateness_seconds: int = 3600,
    time_column: str = "timestamp",
    craft_column=None,
):
    """Messages per (topic, craft, tumbling window) of ``time_column``; every message counts.

    A window is written to the table once, when the greatest time seen has
    passed its end by ``lateness_seconds``. Until then its count is kept with those of the
    other open windows, which are few whatever the table's size. A message
    that comes later still is added to its window's row in the table. When the
    stream ends because it has caught up, the open windows are written as well.
    """
    craft = craft_column if craft_column is not None else utf8_text(F.col("key"))
    shaped = messages.select("topic", craft.alias("craft"), F.col(time_column).alias("at"))
    marker, latest = f"stream_batch.{table}", f"latest.{table}"
    keys = ["topic", "craft", "window_start", "window_end"]

    def settle(counted: DataFrame, batch_id: int, micros: int | None) -> None:
        """Write the windows that end by ``micros`` (all if null) and keep the others open."""
        done = F.lit(True) if micros is None else F.unix_micros("window_end") <= micros
        if _batch_once(store, table, marker, batch_id):
            merge_into(store, table, counted.where(done), keys, lambda old, new: with_key_bucket(_added(old.drop(BUCKET), new.drop(BUCKET)), keys, store.manifest(table).props[BUCKETS]), {marker: batch_id})
        store.overwrite(_open_windows(table), counted.where(~done), props={marker: batch_id})

    def write(batch: DataFrame, batch_id: int) -> None:
        state = store.manifest(_open_windows(table))
        if state is not None and batch_id <= state.props.get(marker, -1):
            return
        w = F.window("at", window)
        fresh = batch.where("at is not null").groupBy("topic", "craft", w.alias("w")).agg(F.count("*").alias("messages"))
        fresh = fresh.select("topic", "craft", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages")
        with staged(fresh if state is None else _added(store.read(_open_windows(table), state), fresh), "windows") as counted:
            seen = [state.props.get(latest)] if state is not None else []
            seen.append(batch.agg(F.unix_micros(F.max("at"))).first()[0])
            newest = max((t for t in seen if t is not None), default=None)
            settle(counted, batch_id, -(1 << 62) if newest is None else newest - lateness_seconds * 1_000_000)
            store.set_props(_open_windows(table), {latest: newest})

    query = _start(shaped, write, run)
    if query is None and store.exists(_open_windows(table)):
        state = store.manifest(_open_windows(table))
        # a half step after the last batch, so that the next one still follows
        with staged(store.read(_open_windows(table), state), "windows") as counted:
            settle(counted, state.props[marker] + 0.5, None)
    return query


# -- contract loads per micro-batch --------------------------------------------
def continuous_silver(
    spark: SparkSession,
    json_messages: DataFrame,
    json_schema: str,
    store: TableStore,
    contract: DataContract,
    run: StreamRun,
):
    """Type, deduplicate, clean and upsert each micro-batch under a contract.

    The stream's checkpoint decides what is new, so the batch is loaded whole
    (the stored mark is still advanced for batch loads that follow).
    """
    rows = flatten_json_topic(json_messages, json_schema)
    marker = f"stream_batch.{contract.destination_table}"
    options = RefreshOptions(lenient_casts=True, use_mark=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not _batch_once(store, contract.destination_table, marker, batch_id):
            return
        batch = batch.persist()
        try:
            refresh_silver(spark, store, contract, source=batch, options=options,
                           extra_props={marker: batch_id})
        finally:
            batch.unpersist()

    return _start(rows, write, run)


def late_drop_counts(
    spark: SparkSession,
    json_messages: DataFrame,
    json_schema: str,
    store: TableStore,
    table: str,
    run: StreamRun,
    window: str = "10 minutes",
    lateness_seconds: int = 3600,
):
    """Per craft and observation-time window: messages kept and messages dropped as late.

    A message is late when it reached the topic more than ``lateness_seconds``
    after it was observed. The stream's watermark on observation time trails
    by the same lateness, so state for old windows is released and messages
    behind the watermark are dropped by Spark as well.
    """
    rows = flatten_json_topic(json_messages, json_schema).select(
        clean_craft("craft").alias("craft"),
        F.col("observed_at").try_cast("timestamp").alias("observed_at"),
        "kafka_timestamp",
    ).where(F.col("craft").isNotNull() & F.col("observed_at").isNotNull())
    delay = F.unix_micros("kafka_timestamp") - F.unix_micros("observed_at")
    late = delay > F.lit(lateness_seconds * 1_000_000)
    counts = (
        rows.withWatermark("observed_at", f"{lateness_seconds} seconds")
        .groupBy("craft", F.window("observed_at", window).alias("w"))
        .agg(F.count_if(~late).alias("messages"), F.count_if(late).alias("dropped_late"))
        .select(
            "craft", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "messages", "dropped_late",
        )
    )
    marker = f"stream_batch.{table}"

    def write(batch: DataFrame, batch_id: int) -> None:
        if not _batch_once(store, table, marker, batch_id):
            return
        merge_into(store, table, batch, ["craft", "window_start"], props={marker: batch_id})

    return _start(counts, write, run, output_mode="update")
