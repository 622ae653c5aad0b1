"""Jobs over topics whose stored messages are a folder of files. All messages are made up for the tests."""

import datetime as dt
import json
import struct

import pytest

from strata.functions.payloads import TOPIC_SCHEMA
from strata.jobs import silver_jobs, stream_jobs
from strata.jobs.topic_jobs import AVRO_TOPIC, JSON_TOPIC
from strata.session import run_dir

NOON = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)


def varint(n: int) -> bytes:
    """A number that is not negative, as Avro writes it."""
    n, out = n << 1, b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


@pytest.fixture(scope="module")
def folders(spark, small):
    """Tables with three JSON and two Avro messages, each in a file of its own."""
    root = run_dir(spark, "folders")
    for name in ("bronze_specs", "data_contracts", "load_marks", "registry_schemas"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")

    def send(table, topic, key, value, offset, at):
        message = [(key.encode(), value, topic, 0, offset, at, 0)]
        spark.createDataFrame(message, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")

    for offset, (craft, minute, status) in enumerate([("OBJ-01-00001", 0, "nominal"), ("OBJ-01-00001", 1, "fault"), ("OBJ-01-00002", 0, "nominal")]):
        at = NOON + dt.timedelta(minutes=minute)
        value = {"craft": craft, "seq": offset, "observed_at": at.strftime("%Y-%m-%dT%H:%M:%SZ"), "lat": 1.5, "lon": 2.5, "status": status}
        send("topic_messages", JSON_TOPIC, craft, json.dumps(value).encode(), offset, at)
    for offset in range(2):
        at = NOON + dt.timedelta(minutes=offset)
        body = varint(12) + b"OBJ-01-00001" + varint(int(at.timestamp()) * 1_000_000) + struct.pack("<dd", 1.5, 2.5) + varint(0)
        send("topic_avro_messages", AVRO_TOPIC, "OBJ-01-00001", b"\0" + struct.pack(">i", 101) + body, offset, at)
    return root


@pytest.mark.parametrize("job, rows", [
    (stream_jobs.continuous_topic_to_silver, 3),
    (silver_jobs.craft_status_history, 3),
    (silver_jobs.refresh_silver_avro_positions, 2),
    (silver_jobs.refresh_silver_topic_positions, 3),
    (stream_jobs.stream_dedupe_topic, 3),
    (stream_jobs.stream_late_drop_counts, 2),
    (stream_jobs.stream_latest_position, 2),
    (stream_jobs.stream_window_counts, 3),
])
def test_all_files_of_a_topic_folder_are_read(spark, folders, job, rows):
    assert job(spark, folders).count() == rows
