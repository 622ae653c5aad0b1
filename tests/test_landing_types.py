"""Landing files over several batches and runs: same rows and types as in one read. All files are made up for the tests."""

import gzip
import json
import os
import random
import time

import pytest
from strata.session import configure
from strata.sources.landing import Locations
from strata.sources import landing
from strata.specs import BronzeSpec


def spec(fmt, path, **more):
    return BronzeSpec(name=f"made-up-{fmt}", format=fmt, catalog="bronze", target_schema="t", target_table=fmt, source_path=str(path), **more)


def value(pick, depth=0):
    kinds = [None, 1, 2.5, "x", "2026-01-01T10:00:00", True, 10**20, [1, 2], [0.5], [None], []]
    return {pick.choice("abc"): value(pick, depth + 1)} if depth < 40 and pick.random() < 0.4 else pick.choice(kinds)


def test_many_files_are_listed_in_a_few_tasks(spark, tmp_path):
    configure(spark)
    for i in range(1100):
        (tmp_path / f"{i}.txt").write_text("line")
    spark.sparkContext.setJobGroup("listing", "lists files")
    try:
        files = spark.read.text([str(tmp_path / f"{i}.txt") for i in range(1100)])
        status = spark.sparkContext.statusTracker()
        stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [s.numTasks for s in stages] == [4 * spark.sparkContext.defaultParallelism]
    assert files.count() == 1100


def test_lines_of_json_files_as_sparks_text_reader_has_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", 100)
    files = {
        "ends.json": b'{"a": "1"}\r\n\n  \n{"a": "2"}\r{"a": "3"}', "empty.json": b"", "mark.json": b'\xef\xbb\xbf{"a": "\xc3\xa9\xe2\x82\xac"}\n',
        "bytes.json": b'{"a": "\xff\xc3"}\nno \xfe record\n', "large [1] {x}*.json": b'{"a": "many"}\n' * 20, "packed.json.gz": gzip.compress(b'{"a": "gz"}\n'),
    }
    for name, content in files.items():
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    batches = []

    def keep(batch, batch_id):
        lines = landing.keep_lines(batch, f"{tmp_path}/kept-{batch_id}", locations)
        batches.extend(lines.selectExpr("hex(line)", "source_file").collect())

    locations = Locations(landing_root=str(tmp_path))
    stream = landing.json_file_stream(spark, f"{tmp_path}/in", locations, 10000)
    stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{tmp_path}/stream").trigger(availableNow=True).start().awaitTermination()
    text = spark.read.text(f"{tmp_path}/in").select("value", landing.source_file_column(locations).alias("source_file"))
    assert sorted(batches) == sorted(text.where("value != ''").selectExpr("hex(value)", "source_file").collect())
