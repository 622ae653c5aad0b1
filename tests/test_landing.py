"""Landing-file reports and approximate reports."""

import pytest
from pyspark.sql import functions as F

from strata.jobs import report_jobs
from tests.compare import duck


def test_distinct_crafts_estimate_within_five_percent(spark, medium):
    got = {r.day: r.crafts_estimate for r in report_jobs.distinct_crafts_per_day_approx(spark, medium).collect()}
    exact = {
        r[0]: r[1]
        for r in duck(medium).sql(
            """SELECT day, count(DISTINCT c) FROM (
                 SELECT CAST(to_timestamp("timestamp") AS DATE) AS day, upper(trim(craft, ' ')) AS c FROM position_bronze
                 UNION ALL SELECT CAST("timestamp" AS DATE), upper(trim(decode(key), ' ')) FROM topic_messages
                 UNION ALL SELECT CAST("timestamp" AS DATE), upper(trim(decode(key), ' ')) FROM topic_avro_messages)
               WHERE c IS NOT NULL AND day IS NOT NULL GROUP BY day"""
        ).fetchall()
    }
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_estimated_silver_rows_within_two_percent(spark, medium):
    r = report_jobs.estimated_silver_rows(spark, medium).collect()[0]
    exact = duck(medium).sql(
        """SELECT count(*), count(DISTINCT (upper(trim(craft, ' ')), "timestamp"))
                  FILTER (WHERE craft IS NOT NULL AND "timestamp" IS NOT NULL),
                  count(*) FILTER (WHERE craft IS NULL OR "timestamp" IS NULL)
           FROM position_bronze"""
    ).fetchall()[0]
    assert r.bronze_rows == exact[0] and r.null_key_rows == exact[2]
    assert abs(r.keys_estimate - exact[1]) <= 0.02 * exact[1]


def test_latency_quantiles_rank_error(spark, medium):
    got = {r.day: r for r in report_jobs.ingest_latency_quantiles(spark, medium).collect()}
    delays = {}
    for day, d in duck(medium).sql(
        """SELECT CAST(to_timestamp("timestamp") AS DATE), (epoch_us(ingested_at) - "timestamp" * 1000000) / 1e6
           FROM position_bronze WHERE "timestamp" IS NOT NULL AND ingested_at IS NOT NULL"""
    ).fetchall():
        delays.setdefault(day, []).append(d)
    assert set(got) == set(delays)
    import math

    for day, values in delays.items():
        values.sort()
        n = len(values)
        assert got[day].rows == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = getattr(got[day], name)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            target = math.ceil(q * n)
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_volume_model_flags_an_injected_outage(spark):
    """Hourly counts made up for the test: steady traffic with one silent hour."""
    import datetime as dt

    from strata.plans.anomaly import hourly_arrivals, volume_anomalies

    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for h in range(24 * 14):
        if h == 24 * 10 + 5:
            continue
        rows += [(start + dt.timedelta(hours=h, minutes=m),) for m in range(0, 60, 5)]
    df = spark.createDataFrame(rows, "t timestamp")
    out = volume_anomalies(hourly_arrivals([("s", df, F.col("t"))]))
    flagged = [r.hour for r in out.where("anomaly").collect()]
    assert flagged == [dt.datetime(2026, 3, 11, 5, 0)]
