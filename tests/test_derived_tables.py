"""Tables kept up to date from other tables: archive, gold report, status history and field types."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.jobs import silver_jobs
from strata.plans import gold, inputs
from strata.plans.archive import archive_lines
from strata.plans.gold_refresh import DAILY_CRAFTS, build_daily_crafts, refresh_daily_crafts
from tests.compare import  spark_rows


def test_a_late_message_splits_a_stretch(spark):
    t = dt.datetime(2026, 3, 1, 23, 50, tzinfo=dt.timezone.utc)
    minutes = {1: (0, "ON"), 2: (30, "ON"), 3: (20, "OFF"), 4: (30, "ON"), 5: (90, "ON"), 6: (5, None)}
    rows = [("A", seq, t + dt.timedelta(minutes=m), status) for seq, (m, status) in minutes.items()]
    history = gold.craft_status_history(spark.createDataFrame(rows, "craft string, seq long, observed_at timestamp, status string"))
    got = [(r.first_seq, r.status, r.messages) for r in history.orderBy("valid_from").collect()]
    assert got == [(1, "ON", 1), (3, "OFF", 1), (2, "ON", 3)]


def test_gold_recomputes_only_touched_craft_days(spark, small):
    store = inputs.silver_store(spark, small)
    c = inputs.contract(spark, small, "1")
    build_daily_crafts(store, c.destination_table)
    # a made-up count shows which rows are computed again
    stale = store.read(DAILY_CRAFTS, include_hidden=True).withColumn("positions", F.lit(-1).cast("long"))
    store.replace_partitions(DAILY_CRAFTS, stale)
    first = refresh_daily_crafts(spark, store, c, silver_jobs.BY_KEY)
    assert first.where("refreshed").count() > 0
    assert first.where("refreshed = (positions = -1)").count() == 0
    again = refresh_daily_crafts(spark, store, c, silver_jobs.BY_KEY)
    assert again.where("refreshed").count() == 0
    assert spark_rows(again.drop("refreshed")) == spark_rows(first.drop("refreshed"))


def test_archive_takes_new_files_and_leaves_other_days_alone(spark):
    def files(*days_and_names):
        rows = [(name, dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc), n, line)
                for day, name in days_and_names for n, line in enumerate(["{}", "", "{}", None, "é"])]
        return spark.createDataFrame(rows, "file_path string, modified_at timestamp, line_no int, line string")

    store = inputs.fresh_store(spark, "archive")
    first = archive_lines(store, "lines", {"json": files((1, "a"), (2, "b")), "csv": files((1, "a"))})
    assert {tuple(r)[2:] for r in first.collect()} == {(1, 5, 6, 1)}
    before = store.manifest("lines")
    archive_lines(store, "lines", {"json": files((2, "b"))})
    assert store.manifest("lines").version == before.version
    later = archive_lines(store, "lines", {"json": files((2, "b"), (2, "c"))})
    assert {(r.source, r.day.day): (r.files, r.lines, r.archive_files) for r in later.collect()} == {
        ("json", 1): (1, 5, 1), ("json", 2): (2, 10, 1), ("csv", 1): (1, 5, 1)}
    after = store.manifest("lines")
    assert {k for k in after.dirs if after.dirs[k] != before.dirs[k]} == {"json/2026-03-02"}


def test_many_appends_leave_few_folders(spark):
    store = inputs.fresh_store(spark, "appends")
    for n in range(40):
        store.append("t", spark.range(n, n + 1).withColumn("late" if n > 20 else "early", F.lit(n)))
    assert [r.id for r in store.read("t").orderBy("id").collect()] == list(range(40))
    assert store.read("t").where("late = id or early = id").count() == 40
    assert len(store.manifest("t").dirs) == 1 + 2 + 7
