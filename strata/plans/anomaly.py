"""Hourly arrival volume: a robust per-hour-of-day baseline and the hours that leave it.

The model is learned per source and hour of day: the median of the hourly
row counts and their median absolute deviation (MAD), both computed with
Spark's approximate percentile, which merges partial sketches across tasks.
An hour is flagged when its count lies more than ``threshold`` scaled MADs
from the median of its hour of day. Hours with no arrivals inside a source's
active span count as zero, so outages are flagged too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.timefns import utc_hour

# Scale that turns a MAD into a standard-deviation estimate for normal data.
MAD_SCALE = 1.4826


def hourly_arrivals(sources: list[tuple[str, DataFrame, Column]]) -> DataFrame:
    """Rows per (source, UTC hour), zero-filled over each source's span of hours."""
    parts = [df.select(F.lit(name).alias("source"), utc_hour(t).alias("hour")) for name, df, t in sources]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.where(F.col("hour").isNotNull()).groupBy("source", "hour").agg(F.count(F.lit(1)).alias("rows"))
    span = counts.groupBy("source").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = span.select(
        "source", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    return grid.join(counts, on=["source", "hour"], how="left").select(
        "source", "hour", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def volume_anomalies(arrivals: DataFrame, threshold: float = 4.0, accuracy: int = 10_000) -> DataFrame:
    """Every (source, hour) with its expected volume, robust score and anomaly flag."""
    hod = F.hour("hour").alias("hour_of_day")
    with_hod = arrivals.select("*", hod)
    medians = with_hod.groupBy("source", "hour_of_day").agg(
        F.percentile_approx("rows", 0.5, accuracy).cast("double").alias("expected")
    )
    dev = with_hod.join(medians, on=["source", "hour_of_day"]).withColumn(
        "abs_dev", F.abs(F.col("rows") - F.col("expected"))
    )
    mads = dev.groupBy("source", "hour_of_day").agg(
        F.percentile_approx("abs_dev", 0.5, accuracy).cast("double").alias("mad")
    )
    scale = F.greatest(F.col("mad") * MAD_SCALE, F.lit(1.0))
    scored = dev.join(mads, on=["source", "hour_of_day"]).withColumn(
        "score", (F.col("rows") - F.col("expected")) / scale
    )
    return scored.select(
        "source", "hour", "rows", "expected", "mad", "score",
        (F.abs(F.col("score")) > threshold).alias("anomaly"),
    )
