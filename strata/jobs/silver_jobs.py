"""Silver load jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, runs its load in a fresh table store
under the shared checkpoint folder and returns the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.topic_jobs import load_topic
from strata.operators import contract_ops as ops
from strata.operators.marks import mark_literal, read_mark
from strata.plans import gold, inputs
from strata.plans.gold_refresh import build_daily_crafts, refresh_daily_crafts
from strata.plans.landing_reports import landed_rows, records_below_mark
from strata.plans.silver import RefreshOptions, changes_table, refresh_silver, run_report
from strata.session import configure
from strata.sources.tables import conform
from strata.functions.timefns import utc_day

POSITIONS_CONTRACT = "1"
TOPIC_CONTRACT = "2"
AVRO_CONTRACT = "3"
CSV_CONTRACT = "4"
CRAFTS_CONTRACT = "5"

LENIENT = RefreshOptions(lenient_casts=True)
# New silver tables of positions are laid out by the UTC day of the observation
# second, kept out of reads, so later loads rewrite only the days they touch.
BY_DAY = RefreshOptions(lenient_casts=True, partition_by_day_of="timestamp", hide_partition_column=True)


# Other silver tables are laid out by a hash of their key, so later loads rewrite
# only the parts that their keys fall in.
BY_KEY = RefreshOptions(lenient_casts=True, key_buckets=16)


def typed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze positions projected and leniently cast to contract 1's columns."""
    configure(spark)
    c = inputs.contract(spark, tables_dir, POSITIONS_CONTRACT)
    return ops.map_columns(inputs.read_table(spark, tables_dir, "position_bronze"), c)


def clean_positions_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze positions with contract 1's quality procedures applied in order."""
    configure(spark)
    c = inputs.contract(spark, tables_dir, POSITIONS_CONTRACT)
    typed = ops.map_columns(inputs.read_table(spark, tables_dir, "position_bronze"), c)
    return ops.apply_quality_procedures(typed, c)[0]


def dedupe_bronze_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest bronze row per raw (craft, timestamp), no cleaning, all bronze columns."""
    configure(spark)
    bronze = inputs.read_table(spark, tables_dir, "position_bronze")
    order = ["ingested_at", "message", "position.latitude", "position.longitude", "source_file"]
    return ops.latest_per_key(bronze, ["craft", "timestamp"], order)


def _refresh_positions(spark, tables_dir, options=BY_KEY, *, with_silver=True, with_marks=True):
    store = inputs.silver_store(spark, tables_dir, with_silver=with_silver, with_marks=with_marks)
    c = inputs.contract(spark, tables_dir, POSITIONS_CONTRACT)
    result = refresh_silver(spark, store, c, options=options)
    return store, c, result


def refresh_silver_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental load of contract 1 into the existing silver table (lenient casts)."""
    store, c, _ = _refresh_positions(spark, tables_dir)
    return store.read(c.destination_table)


def first_load_silver_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of contract 1: no mark, no silver table; everything is scanned."""
    store, c, _ = _refresh_positions(spark, tables_dir, BY_DAY, with_silver=False, with_marks=False)
    return store.read(c.destination_table)


def strict_cast_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract 1 refresh with strict casts; a bad value fails the run and changes nothing."""
    store = inputs.silver_store(spark, tables_dir)
    c = inputs.contract(spark, tables_dir, POSITIONS_CONTRACT)
    try:
        refresh_silver(spark, store, c, options=RefreshOptions(lenient_casts=False))
    except ops.CastError:
        pass
    return store.read(c.destination_table)


def marks_after_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mark table after one contract 1 refresh."""
    store, _, _ = _refresh_positions(spark, tables_dir)
    return store.read("load_marks").select(
        "destination_table", "contract_id", "watermark_column", "watermark_value"
    )


def idle_refresh_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two refreshes in a row; the second finds nothing new and changes nothing."""
    store, c, _ = _refresh_positions(spark, tables_dir)
    refresh_silver(spark, store, c, options=LENIENT)
    return store.read(c.destination_table)


def upsert_only_if_newer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract 1 refresh that replaces a matched row only with a newer one."""
    store, c, _ = _refresh_positions(
        spark, tables_dir, RefreshOptions(lenient_casts=True, only_if_newer=True)
    )
    return store.read(c.destination_table)


def refresh_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage counts of one contract 1 refresh, as one row."""
    _, _, result = _refresh_positions(
        spark, tables_dir, RefreshOptions(lenient_casts=True, collect_stats=True)
    )
    r = run_report(result)
    row = [(r["scanned"], r["deduplicated"], r["dropped_null"], r["recleaned"],
            r["updated"], r["inserted"], r["new_mark"])]
    schema = ("scanned bigint, deduplicated bigint, dropped_null bigint, recleaned bigint, "
              "updated bigint, inserted bigint, new_mark_micros bigint")
    df = spark.createDataFrame(row, schema)
    return df.withColumn("new_mark", F.timestamp_micros("new_mark_micros")).drop("new_mark_micros")


def partitioned_silver_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract 1 refresh on a silver table partitioned by UTC observation day."""
    from strata.functions.timefns import utc_day_of_seconds

    store = inputs.silver_store(spark, tables_dir, with_silver=False)
    c = inputs.contract(spark, tables_dir, POSITIONS_CONTRACT)
    existing = inputs.read_table(spark, tables_dir, "position_silver")
    store.overwrite(
        c.destination_table,
        existing.withColumn("day", utc_day_of_seconds(F.col("timestamp"))),
        partition_by=["day"],
    )
    refresh_silver(
        spark, store, c,
        options=RefreshOptions(lenient_casts=True, partition_by_day_of="timestamp"),
    )
    return store.read(c.destination_table)


def silver_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that one contract 1 refresh inserted or replaced, with their old and new values."""
    store, c, _ = _refresh_positions(spark, tables_dir, RefreshOptions(lenient_casts=True, keep_changes=True))
    return store.read(changes_table(c.destination_table))


def recover_skipped_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after loading the landed records that came too late for the stored mark.

    They replace only older rows, and the mark stays where it is.
    """
    store = inputs.silver_store(spark, tables_dir)
    c = inputs.contract(spark, tables_dir, POSITIONS_CONTRACT)
    mark = read_mark(store.read("load_marks"), c.contract_id)
    late = records_below_mark(inputs.read_table(spark, tables_dir, "position_landing"), mark.micros if mark else None)
    bronze = store.read(c.source_table).schema
    source = conform(landed_rows(late, bronze), bronze)
    refresh_silver(spark, store, c, source=source, options=RefreshOptions(lenient_casts=True, only_if_newer=True, use_mark=False))
    return store.read(c.destination_table)


# First UTC day that the positions feed was ingested.
FEED_STARTED = dt.date(2026, 3, 1)


def daily_batch_backfill(spark: SparkSession, tables_dir: str, first_day: dt.date = FEED_STARTED) -> DataFrame:
    """Contract 1 loaded from scratch, one UTC day of ingest time per run, from ``first_day`` on.

    The first run sees all rows ingested up to the end of its day, and those without an ingest time.
    """
    store = inputs.silver_store(spark, tables_dir, with_silver=False, with_marks=False)
    c = inputs.contract(spark, tables_dir, POSITIONS_CONTRACT)
    bronze = store.read("bronze_positions")
    last_day = max(bronze.agg(F.max(utc_day("ingested_at"))).first()[0] or first_day, first_day)
    for n in range((last_day - first_day).days + 1):
        end = dt.datetime.combine(first_day + dt.timedelta(days=n + 1), dt.time(), dt.timezone.utc)
        seen = bronze.where(F.col("ingested_at").isNull() | (F.col("ingested_at") < mark_literal(int(end.timestamp()) * 1_000_000)))
        refresh_silver(spark, store, c, source=seen, options=BY_DAY)
    return store.read(c.destination_table)


def refresh_silver_crafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract 5: the current version of each craft from the registry change feed."""
    store = inputs.silver_store(spark, tables_dir, with_silver=False, with_marks=False)
    c = inputs.contract(spark, tables_dir, CRAFTS_CONTRACT)
    refresh_silver(spark, store, c, options=BY_KEY)
    return store.read(c.destination_table)


def refresh_silver_topic_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract 2 end to end: JSON topic messages to bronze, then silver."""
    store = inputs.fresh_store(spark, "silver")
    store.attach("load_marks", inputs.table_path(tables_dir, "load_marks"))
    load_topic(spark, tables_dir, store, "kafka_json")
    c = inputs.contract(spark, tables_dir, TOPIC_CONTRACT)
    refresh_silver(spark, store, c, options=BY_KEY)
    return store.read(c.destination_table)


def craft_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each craft's statuses over time, from the silver rows of contract 2."""
    return gold.craft_status_history(refresh_silver_topic_positions(spark, tables_dir))


def refresh_gold_daily_crafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract 1 refresh carried on into the daily craft report, with ``refreshed`` for the craft days it touched."""
    store = inputs.silver_store(spark, tables_dir)
    c = inputs.contract(spark, tables_dir, POSITIONS_CONTRACT)
    build_daily_crafts(store, c.destination_table)
    return refresh_daily_crafts(spark, store, c, BY_KEY)


def refresh_silver_avro_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract 3 end to end: registry-framed Avro messages to bronze, then silver."""
    store = inputs.fresh_store(spark, "silver")
    load_topic(spark, tables_dir, store, "kafka_avro")
    c = inputs.contract(spark, tables_dir, AVRO_CONTRACT)
    refresh_silver(spark, store, c, options=BY_KEY)
    return store.read(c.destination_table)
