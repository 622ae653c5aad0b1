"""Topic decoding, Avro frames and topic-derived jobs."""

import json
import struct

import pytest
from pyspark.sql import functions as F

from strata.functions import avro, payloads
from strata.jobs import reference_sql, stream_jobs, topic_jobs
from strata.plans import topics as tp
from tests.compare import assert_same, duck

# Record schemas made up for the tests: version 1 and a version 2 that adds a
# nullable double with a default.
WRITER_1 = json.dumps({"type": "record", "name": "r", "fields": [
    {"name": "id", "type": "long"}, {"name": "name", "type": "string"}]})
READER_2 = json.dumps({"type": "record", "name": "r", "fields": [
    {"name": "id", "type": "long"}, {"name": "name", "type": "string"},
    {"name": "score", "type": ["null", "double"], "default": None}]})

VECTORS = [
    ("00" "00000001" "020261", (1, "a", None)),
    ("00" "00000002" "03026202000000000000f83f", (-2, "b", 1.5)),
    ("00" "00000002" "d8040000", (300, "", None)),
]
BAD = ["01" "00000001" "020261", "00" "00000009" "020261", "00" "00000001" "0202", None]


def frames_df(spark, hexes):
    return spark.createDataFrame([(None if h is None else bytes.fromhex(h),) for h in hexes], "value binary")


def test_avro_known_vectors_permissive(spark):
    df = frames_df(spark, [h for h, _ in VECTORS] + BAD)
    out = avro.decode_registry_frames(df, "value", {1: WRITER_1, 2: READER_2}, READER_2, "PERMISSIVE")
    got = [None if r.payload is None else (r.payload.id, r.payload.name, r.payload.score) for r in out.collect()]
    assert got == [v for _, v in VECTORS] + [None] * len(BAD)


@pytest.mark.parametrize("bad", BAD[:3])
def test_avro_failfast_stops_on_bad_value(spark, bad):
    df = frames_df(spark, [VECTORS[0][0], bad])
    out = avro.decode_registry_frames(df, "value", {1: WRITER_1, 2: READER_2}, READER_2, "FAILFAST")
    with pytest.raises(Exception):
        out.collect()


def _zigzag(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _encode_v2(rec) -> bytes:
    """A plain Avro binary encoder for the test schema, written independently of the decoder."""
    body = _zigzag(rec[0]) + _zigzag(len(rec[1].encode())) + rec[1].encode()
    body += _zigzag(0) if rec[2] is None else _zigzag(1) + struct.pack("<d", rec[2])
    return b"\x00" + (2).to_bytes(4, "big") + body


def test_avro_round_trip(spark):
    records = [(i * 7919 - 10**6, "n" * (i % 5) + "é", None if i % 3 else i / 4) for i in range(200)]
    df = spark.createDataFrame([(_encode_v2(r),) for r in records], "value binary")
    out = avro.decode_registry_frames(df, "value", {2: READER_2}, READER_2)
    got = [(r.payload.id, r.payload.name, r.payload.score) for r in out.collect()]
    assert got == records


def test_trailing_bytes_do_not_decode():
    w = avro.parse_schema(WRITER_1)
    with pytest.raises(avro.AvroDecodeError):
        avro.decode_body(bytes.fromhex("02026100"), w, w)


def test_schema_compatibility_rules():
    assert avro.can_read(READER_2, WRITER_1)
    assert avro.can_read(WRITER_1, READER_2)
    no_default = json.dumps({"type": "record", "name": "r", "fields": [
        {"name": "id", "type": "long"}, {"name": "extra", "type": "string"}]})
    assert not avro.can_read(no_default, WRITER_1)
    promoted = json.dumps({"type": "record", "name": "r", "fields": [{"name": "id", "type": "double"}]})
    assert avro.can_read(promoted, WRITER_1) and not avro.can_read(WRITER_1, promoted)


def test_topic_avro_rows_and_outcomes(spark, medium):
    decoded = topic_jobs.ingest_topic_avro(spark, medium)
    report = {(r.outcome, r.schema_id): r.messages for r in topic_jobs.avro_decode_failure_report(spark, medium).collect()}
    total = spark.read.parquet(f"{medium}/topic_avro_messages.parquet").count()
    assert decoded.count() == total == sum(report.values())
    ok = decoded.where(F.col("craft").isNotNull()).count()
    assert ok == sum(n for (o, _), n in report.items() if o == "decoded")
    v1 = topic_jobs.decode_avro_pinned_v1(spark, medium)
    assert v1.columns == ["kafka_timestamp", "topic", "partition", "offset", "craft", "ts", "lat", "lon", "status"]
    assert v1.where(F.col("craft").isNotNull()).count() == ok


def test_json_topic_fields_and_outcomes(spark, small):
    rows = topic_jobs.ingest_topic_json(spark, small)
    assert rows.columns[:4] == payloads.ENVELOPE_COLUMNS
    assert rows.count() == spark.read.parquet(f"{small}/topic_messages.parquet").count()
    report = {r.outcome: r.messages for r in topic_jobs.json_payload_failure_report(spark, small).collect()}
    assert sum(report.values()) == rows.count()


def test_json_fit_outcomes(spark):
    schema = payloads.ddl_schema(spark, "a int, b string, m struct<s: string>")
    values = [None, b"", b"{bad", b"[1]", b'{"a": "1"}', b'{"m": {"s": 5}}', b'{"a": 1, "x": "y"}', b"\xff{}"]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [r[0] for r in df.select(payloads.json_fit_outcome(F.col("value"), schema)).collect()]
    assert got == ["null_value", "empty_value", "invalid_json", "invalid_json", "type_mismatch",
                   "type_mismatch", "fits", "invalid_json"]


def test_json_fit_parses_a_value_once_for_all_fields(spark):
    few, many = (payloads.ddl_schema(spark, ", ".join(f"f{i} int" for i in range(n))) for n in (1, 9))
    parses = [str(payloads.json_fit_outcome(F.col("value"), s)).count("parse_json") for s in (few, many)]
    assert parses[0] == parses[1] > 0


def test_payload_collision_rejected(spark):
    df = spark.createDataFrame([], payloads.TOPIC_SCHEMA)
    with pytest.raises(payloads.PayloadCollision):
        payloads.flatten_json_topic(df, "offset bigint, a string")


def test_registry_compatibility_pairs(spark, small):
    rows = topic_jobs.schema_registry_compatibility(spark, small).collect()
    assert {(r.reader_version, r.writer_version) for r in rows} == {(1, 2), (2, 1)}
    assert all(r.compatible for r in rows)


def test_stream_dedupe_matches_first_copies(spark, medium):
    df = stream_jobs.stream_dedupe_topic(spark, medium)
    assert_same(df, duck(medium), reference_sql.load("stream_dedupe_topic"))


def test_stream_window_counts(spark, medium):
    df = stream_jobs.stream_window_counts(spark, medium)
    assert_same(df, duck(medium), reference_sql.load("stream_window_counts"))


def test_stream_latest_position_is_batch_latest(spark, small):
    df = stream_jobs.stream_latest_position(spark, small)
    rows = topic_jobs.ingest_topic_json(spark, small)
    shaped = rows.select(
        F.upper(F.trim("craft")).alias("craft"), F.col("observed_at").try_cast("timestamp").alias("observed_at"),
        "lat", "lon", "status", "partition", "offset", "kafka_timestamp",
    ).where(F.col("craft").isNotNull() & F.col("observed_at").isNotNull())
    from strata.operators.contract_ops import latest_per_key

    want = latest_per_key(shaped, ["craft"], ["observed_at", "kafka_timestamp", "partition", "offset"]).drop("kafka_timestamp")
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, want.select(*df.columns).collect()), key=repr)


def test_continuous_silver_equals_batch_load(spark, small):
    from strata.jobs import silver_jobs

    streamed = stream_jobs.continuous_topic_to_silver(spark, small).drop("write_date")
    batch = silver_jobs.refresh_silver_topic_positions(spark, small).drop("write_date")
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_unified_positions_one_row_per_key(spark, small):
    df = topic_jobs.unified_positions(spark, small)
    assert df.count() == df.select("craft", "second").distinct().count()
    assert df.where(F.col("craft").isNull() | F.col("second").isNull()).count() == 0
    sources = {r.source for r in df.select("source").distinct().collect()}
    assert sources <= {"topic_avro", "topic_json", "bronze_json"}


def test_avro_subject_versions(spark, small):
    reg = spark.read.parquet(f"{small}/registry_schemas.parquet")
    versions = tp.subject_versions(reg, "telemetry.positions.avro-value")
    assert [v for v, _, _ in versions] == [1, 2]


def test_avro_bytes_after_the_record_give_null(spark, small):
    reg = tp.all_schemas(spark.read.parquet(f"{small}/registry_schemas.parquet"))
    known = spark.read.parquet(f"{small}/topic_avro_messages.parquet").select("value")
    good = avro.decode_registry_frames(known, "value", reg, reg[101]).where("payload is not null").select("value").limit(5)
    longer = good.select(F.concat("value", F.lit(b"\x00")).alias("value"))
    decoded = avro.decode_registry_frames(longer, "value", reg, reg[101])
    assert decoded.count() == 5 and decoded.where("payload is not null").count() == 0


def test_stream_late_drop_counts(spark, medium):
    df = stream_jobs.stream_late_drop_counts(spark, medium)
    assert df.columns == ["craft", "window_start", "window_end", "messages", "dropped_late"]
    assert_same(df, duck(medium), reference_sql.load("stream_late_drop_counts"))
    assert df.agg(F.sum("dropped_late")).collect()[0][0] > 0
