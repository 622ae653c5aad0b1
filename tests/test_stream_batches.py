"""Streams whose messages come in several batches out of time order, and upserts by key bucket. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.payloads import TOPIC_SCHEMA
from strata.operators.keyed_tables import merge_into
from strata.plans.silver import RefreshOptions, refresh_silver
from strata.session import run_dir
from strata.sources.tables import TableStore
from strata.specs import DataContract
from strata.streaming import topic_streams as ts

NOON = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


def run_batches(spark, job, batches):
    """Run ``job`` on a stream once after each batch of ``(key, value, offset, minutes after noon)`` has arrived."""
    folder, checkpoint = run_dir(spark, "messages"), run_dir(spark, "stream")
    for batch in batches:
        rows = [(k, v, "made-up", 0, o, NOON + dt.timedelta(minutes=m), 0) for k, v, o, m in batch]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        job(spark.readStream.schema(TOPIC_SCHEMA).parquet(folder), ts.StreamRun(checkpoint))


def test_first_copy_wins_across_batches(spark):
    store = TableStore(spark, run_dir(spark, "copies"))
    run_batches(spark, lambda m, run: ts.dedupe_messages(spark, m, store, "copies", run), [
        [(b"a", b"1", 5, 5), (b"b", b"1", 6, 6), (None, None, 7, 7)],
        [(b"a", b"1", 2, 2), (None, None, 8, 8), (b"c", b"1", 20, -400)],
        [(b"a", b"1", 1, 1), (b"a", b"1", 9, 9), (b"c", b"1", 10, -401), (b"a", b"2", 3, 3)],
    ])
    assert sorted(r.offset for r in ts.first_copies(store, "copies").collect()) == [1, 3, 6, 7, 10]


def test_late_messages_count_in_their_window(spark):
    store = TableStore(spark, run_dir(spark, "windows"))
    seen = []

    def job(messages, run):
        ts.window_counts(spark, messages, store, "windows", run)
        seen.append({(r.craft, int((r.window_start.replace(tzinfo=dt.timezone.utc) - NOON).total_seconds() // 60)): r.messages for r in store.read("windows").collect()})

    run_batches(spark, job, [
        [(b"a", b"", 0, 1), (b"a", b"", 1, 2), (None, b"", 2, 3)],
        [(b"a", b"", 3, -359), (b"b", b"", 4, 200)],
        [(b"a", b"", 5, 3), (None, b"", 6, 4), (b"a", b"", 7, -358)],
    ])
    assert seen[0] == {("a", 0): 2, (None, 0): 1}
    assert seen[2] == {("a", 0): 3, (None, 0): 2, ("a", -360): 2, ("b", 200): 1}


def files(store, table):
    return set(store.read(table).inputFiles())


def test_merge_rewrites_only_the_buckets_of_its_keys(spark):
    store = TableStore(spark, run_dir(spark, "buckets"))
    merge_into(store, "t", spark.range(200).selectExpr("id", "'old' AS v"), ["id"], buckets=8)
    before = files(store, "t")
    merge_into(store, "t", spark.createDataFrame([(7, "new"), (1000, "new"), (None, "new")], "id long, v string"), ["id"])
    got = store.read("t")
    assert got.columns == ["id", "v"] and got.count() == 202
    assert {r.id for r in got.where("v = 'new'").collect()} == {7, 1000, None}
    assert len(before & files(store, "t")) >= 5 and before - files(store, "t")


def test_silver_load_keeps_the_files_of_untouched_buckets(spark):
    store = TableStore(spark, run_dir(spark, "silver-buckets"))
    columns = [{"source_column": c, "destination_column": c, "nullable": True, "cast": False} for c in ("id", "v", "at")]
    contract = DataContract.from_record({
        "contract_id": "made-up", "source_table": "raw.t", "destination_table": "clean.t", "pk_columns": "id",
        "watermark_column": "at", "ordering_column": "at", "column_mapping": columns,
    })
    rows = spark.range(300).select("id", F.lit("old").alias("v"), F.lit(NOON).alias("at"))
    options = RefreshOptions(key_buckets=8)
    store.append("raw.t", rows)
    refresh_silver(spark, store, contract, options=options)
    before = files(store, "clean.t")
    store.append("raw.t", rows.where("id < 2").select("id", F.lit("new").alias("v"), F.lit(NOON + dt.timedelta(hours=1)).alias("at")))
    refresh_silver(spark, store, contract, options=options)
    got = store.read("clean.t")
    assert got.columns == ["id", "v", "at", "write_date"]
    assert (got.count(), got.where("v = 'new'").count()) == (300, 2)
    assert len(before & files(store, "clean.t")) >= 6
    assert refresh_silver(spark, store, contract, options=options).outcome == "no_new_data"


def test_unpartitioned_table_takes_on_key_buckets(spark):
    store = TableStore(spark, run_dir(spark, "silver-attached"))
    columns = [{"source_column": c, "destination_column": c, "nullable": True, "cast": False} for c in ("id", "at")]
    contract = DataContract.from_record({
        "contract_id": "made-up", "source_table": "raw", "destination_table": "clean", "pk_columns": "id",
        "watermark_column": "at", "ordering_column": "at", "column_mapping": columns,
    })
    old = run_dir(spark, "old")
    spark.range(50).select("id", F.lit(NOON).alias("at"), F.lit("2026-01-01 12:00:00").alias("write_date")).write.parquet(old)
    store.attach("clean", old)
    store.append("raw", spark.range(40, 60).select("id", F.lit(NOON).alias("at")))
    refresh_silver(spark, store, contract, options=RefreshOptions(key_buckets=4))
    assert store.manifest("clean").hidden == ["key_bucket"]
    assert store.read("clean").columns == ["id", "at", "write_date"] and store.read("clean").distinct().count() == 60
