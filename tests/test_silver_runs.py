"""Silver load variants and the laws their runs must keep."""

import pytest
from pyspark.sql import functions as F

from strata.jobs import reference_sql
from strata.jobs import silver_jobs as jobs
from strata.plans import inputs
from strata.plans.silver import RefreshOptions, refresh_silver
from tests.compare import assert_same, duck

SILVER = ["craft", "timestamp", "latitude", "longitude", "message", "ingested_at"]


def test_refresh_run_report_counts_and_laws(spark, medium):
    df = jobs.refresh_run_report(spark, medium)
    assert_same(df, duck(medium), reference_sql.load("refresh_run_report"))
    r = df.collect()[0]
    assert r.scanned == r.deduplicated + r.dropped_null + r.recleaned + r.updated + r.inserted
    before = spark.read.parquet(f"{medium}/position_silver.parquet").count()
    after = jobs.refresh_silver_positions(spark, medium).count()
    assert after == before + r.inserted


def test_partitioned_write_keeps_untouched_partition_files(spark, small):
    from strata.functions.timefns import utc_day_of_seconds

    store = inputs.silver_store(spark, small, with_silver=False)
    c = inputs.contract(spark, small, "1")
    silver = spark.read.parquet(f"{small}/position_silver.parquet")
    store.overwrite(
        c.destination_table,
        silver.withColumn("day", utc_day_of_seconds(F.col("timestamp"))),
        partition_by=["day"],
    )
    before = dict(store.manifest(c.destination_table).dirs)
    refresh_silver(spark, store, c, options=RefreshOptions(lenient_casts=True, partition_by_day_of="timestamp"))
    after = store.manifest(c.destination_table).dirs
    kept = [k for k in before if before[k] == after.get(k)]
    written = [k for k in after if before.get(k) != after[k]]
    assert kept and written
    batch_days = {
        str(r[0]) if r[0] is not None else None
        for r in store.read(c.destination_table).where(F.col("write_date") != "2026-01-01 00:00:00")
        .join(silver.select("craft", "timestamp"), ["craft", "timestamp"], "left_anti")
        .select("day").distinct().collect()
    }
    assert {d for d in batch_days if d is not None} <= set(written)


def test_idle_second_run_changes_nothing(spark, small):
    store = inputs.silver_store(spark, small)
    c = inputs.contract(spark, small, "1")
    first = refresh_silver(spark, store, c, options=RefreshOptions(lenient_casts=True))
    table_version = store.manifest(c.destination_table).version
    marks_version = store.manifest("load_marks").version
    second = refresh_silver(spark, store, c, options=RefreshOptions(lenient_casts=True))
    assert first.outcome == "loaded" and second.outcome == "no_new_data"
    assert store.manifest(c.destination_table).version == table_version
    assert store.manifest("load_marks").version == marks_version
    assert second.new_mark == first.new_mark


def test_strict_casts_fail_and_change_nothing(spark, medium):
    df = jobs.strict_cast_refresh(spark, medium)
    con = duck(medium)
    bad = con.sql(
        "SELECT count(*) FROM position_bronze WHERE ingested_at > "
        "(SELECT watermark_value FROM load_marks WHERE contract_id = '1') "
        "AND position.latitude IS NOT NULL AND TRY_CAST(trim(position.latitude) AS DOUBLE) IS NULL"
    ).fetchall()[0][0]
    assert bad > 0
    assert_same(df, con, "SELECT * FROM position_silver")


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_topic_contract_end_to_end(spark, request, scale):
    d = request.getfixturevalue(scale)
    df = jobs.refresh_silver_topic_positions(spark, d)
    cols = ["craft", "seq", "observed_at", "lat", "lon", "alt_km", "status", "station", "kafka_timestamp"]
    assert df.columns == cols + ["write_date"]
    assert dict(df.dtypes)["alt_km"] == "float"
    assert_same(df, duck(d), reference_sql.load("refresh_silver_topic_positions"), cols)


def test_avro_contract_laws(spark, small):
    from strata.jobs import topic_jobs

    df = jobs.refresh_silver_avro_positions(spark, small)
    assert df.columns == ["craft", "ts", "lat", "lon", "status", "alt_km", "tags", "kafka_timestamp", "write_date"]
    keyed = df.where(F.col("craft").isNotNull() & F.col("ts").isNotNull())
    assert keyed.count() == keyed.select("craft", "ts").distinct().count()
    decoded = topic_jobs.ingest_topic_avro(spark, small)
    want_keys = decoded.where(F.col("craft").isNotNull() & F.col("ts").isNotNull()).select(
        F.upper(F.trim("craft")).alias("craft"), "ts").distinct().count()
    assert keyed.count() == want_keys
    undecodable = df.where(F.col("craft").isNull() & F.col("ts").isNull()).collect()
    newest_bad = decoded.where(F.col("craft").isNull() & F.col("ts").isNull()).agg(F.max("kafka_timestamp")).collect()[0][0]
    assert len(undecodable) == 1 and undecodable[0].kafka_timestamp == newest_bad
    assert df.where(F.col("status") != F.lower("status")).count() == 0


def test_hidden_day_partitions(spark, small):
    store = inputs.silver_store(spark, small, with_silver=False, with_marks=False)
    c = inputs.contract(spark, small, "1")
    refresh_silver(spark, store, c, options=jobs.BY_DAY)
    m = store.manifest(c.destination_table)
    assert m.partition_by == ["day"] and m.hidden == ["day"]
    assert store.read(c.destination_table).columns == SILVER + ["write_date"]
    assert "day" in store.read(c.destination_table, include_hidden=True).columns
    assert len(m.dirs) > 1


def test_avro_contract_matches_sql(spark, small):
    from strata.jobs import topic_jobs

    con = duck(small)
    con.register("avro_rows", topic_jobs.ingest_topic_avro(spark, small).toPandas())
    df = jobs.refresh_silver_avro_positions(spark, small)
    cols = ["craft", "ts", "lat", "lon", "status", "alt_km", "tags", "kafka_timestamp"]
    assert_same(df, con, reference_sql.load("refresh_silver_avro_positions"), cols)
