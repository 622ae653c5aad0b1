"""Gold reports over the silver positions table and the craft registry.

Silver rows are aggregated per craft (and day) before they meet the registry,
so the join moves one row per craft and day rather than one per position.
The registry side is one row per craft; Spark broadcasts it when its measured
size allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.geo import grid_cell, haversine_km
from strata.functions.timefns import epoch_seconds_to_ts, utc_day, utc_day_of_seconds
from strata.operators.contract_ops import latest_per_key
from strata.operators.sequences import running_count, with_previous


def current_registry(registry: DataFrame) -> DataFrame:
    """Newest version of each craft, with operator trimmed and orbit class normalised.

    Newest is the greatest ``updated_at``; ties go to the greater display name,
    operator and orbit class, nulls last.
    """
    latest = latest_per_key(
        registry, ["craft"], ["updated_at", "display_name", "operator", "orbit_class"]
    )
    return latest.select(
        "craft",
        F.col("display_name").alias("name"),
        F.trim("operator").alias("operator"),
        F.upper(F.trim("orbit_class")).alias("orbit_class"),
        "launched_on",
        "active",
        "updated_at",
    )


def observed(silver: DataFrame) -> DataFrame:
    """Silver rows with a craft and an observation second."""
    return silver.where(F.col("craft").isNotNull() & F.col("timestamp").isNotNull())


def daily_craft_summary(silver: DataFrame) -> DataFrame:
    rows = observed(silver)
    return rows.groupBy("craft", utc_day_of_seconds("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("positions"),
        epoch_seconds_to_ts(F.min("timestamp")).alias("first_seen"),
        epoch_seconds_to_ts(F.max("timestamp")).alias("last_seen"),
        F.count_if(F.col("message").isNotNull() & (F.col("message") != "success")).alias("non_success"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_coordinates"),
    )


def craft_last_position(silver: DataFrame, registry: DataFrame) -> DataFrame:
    last = latest_per_key(
        observed(silver), ["craft"], ["timestamp", "ingested_at", "latitude", "longitude"]
    )
    reg = current_registry(registry).select("craft", "name", "operator", "orbit_class")
    return last.join(reg, on="craft", how="left").select(
        "craft",
        epoch_seconds_to_ts("timestamp").alias("seen_at"),
        "latitude",
        "longitude",
        "name",
        "operator",
        "orbit_class",
    )


def orbit_class_daily_activity(silver: DataFrame, registry: DataFrame) -> DataFrame:
    per_craft_day = observed(silver).groupBy(
        "craft", utc_day_of_seconds("timestamp").alias("day")
    ).agg(F.count(F.lit(1)).alias("n"))
    reg = current_registry(registry).select("craft", "orbit_class")
    return (
        per_craft_day.join(reg, on="craft", how="left")
        .groupBy("orbit_class", "day")
        .agg(F.count(F.lit(1)).alias("crafts"), F.sum("n").alias("positions"))
    )


def operator_fleet_summary(registry: DataFrame, silver: DataFrame) -> DataFrame:
    per_craft = (
        silver.where(F.col("craft").isNotNull())
        .groupBy("craft")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    reg = current_registry(registry).select("craft", "operator", "active")
    return (
        reg.join(per_craft, on="craft", how="left")
        .groupBy("operator")
        .agg(
            F.count(F.lit(1)).alias("crafts"),
            F.count_if(F.col("active")).alias("active_crafts"),
            F.count_if(F.col("n").isNotNull()).alias("observed_crafts"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("positions"),
        )
    )


def stale_crafts(registry: DataFrame, silver: DataFrame, silence_seconds: int = 86_400) -> DataFrame:
    """Active crafts whose last silver observation is older than ``silence_seconds`` before
    the newest observation of all, or that were never observed."""
    rows = observed(silver)
    now = rows.agg(F.max("timestamp").alias("now")).collect()[0]["now"]
    last = rows.groupBy("craft").agg(F.max("timestamp").alias("last"))
    active = current_registry(registry).where(F.col("active")).select("craft")
    silent = F.lit(now) - F.col("last") if now is not None else F.lit(None).cast("bigint")
    return (
        active.join(last, on="craft", how="left")
        .withColumn("silent_seconds", silent.cast("bigint"))
        .where(F.col("last").isNull() | (F.col("silent_seconds") > silence_seconds))
        .select("craft", epoch_seconds_to_ts("last").alias("last_seen"), "silent_seconds")
    )


def position_density_grid(silver: DataFrame, cell_degrees: float = 10.0) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    rows = silver.where(
        F.col("timestamp").isNotNull()
        & lat.isNotNull() & lon.isNotNull()
        & ~F.isnan(lat) & ~F.isnan(lon)
        & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    )
    return rows.groupBy(
        utc_day_of_seconds("timestamp").alias("day"),
        grid_cell(lat, cell_degrees).alias("lat_cell"),
        grid_cell(lon, cell_degrees).alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("positions"), F.count_distinct("craft").alias("crafts"))


def position_jump_anomalies(silver: DataFrame, max_speed_kms: float = 12.0) -> DataFrame:
    """Consecutive observations of a craft whose implied ground speed exceeds ``max_speed_kms``."""
    lat, lon = F.col("latitude"), F.col("longitude")
    rows = observed(silver).where(
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    )
    rows = latest_per_key(rows, ["craft", "timestamp"], ["ingested_at"]).select(
        "craft", "timestamp", "latitude", "longitude"
    )
    paired = with_previous(
        rows, ["craft"], "timestamp", F.floor(F.col("timestamp") / 3600),
        ["latitude", "longitude"],
    ).where(F.col("prev_timestamp").isNotNull())
    km = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), lat, lon)
    seconds = (F.col("timestamp") - F.col("prev_timestamp")).cast("bigint")
    return (
        paired.select(
            "craft", "timestamp", "prev_timestamp", km.alias("km"), seconds.alias("seconds")
        )
        .withColumn("speed_kms", F.col("km") / F.col("seconds"))
        .where(F.col("speed_kms") > max_speed_kms)
    )


def observation_sessions(bronze: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each craft's observations separated by gaps over ``gap_seconds``.

    Repeated observations count. Sessions are numbered per craft with a
    bucketed running count, so no craft is processed in a single task.
    """
    rows = bronze.where(F.col("craft").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.upper(F.trim("craft")).alias("craft"), "timestamp"
    )
    per_second = rows.groupBy("craft", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    bucket = F.floor(F.col("timestamp") / 86_400)
    with_prev = with_previous(per_second, ["craft"], "timestamp", bucket, ["n"])
    starts = with_prev.withColumn(
        "__start",
        F.col("prev_timestamp").isNull() | ((F.col("timestamp") - F.col("prev_timestamp")) > gap_seconds),
    )
    numbered = running_count(starts, ["craft"], "timestamp", bucket, "__start", "__session")
    return (
        numbered.groupBy("craft", "__session")
        .agg(
            F.min("timestamp").alias("start"),
            F.max("timestamp").alias("end"),
            F.sum("n").alias("observations"),
        )
        .select(
            "craft",
            epoch_seconds_to_ts("start").alias("session_start"),
            epoch_seconds_to_ts("end").alias("session_end"),
            F.col("observations").cast("bigint").alias("observations"),
            (F.col("end") - F.col("start")).cast("bigint").alias("seconds"),
        )
    )


def craft_status_history(silver: DataFrame) -> DataFrame:
    """One row per unbroken stretch of a status, with the time from its first message to the next stretch.

    A craft's messages are ordered by ``observed_at``, then ``seq``, in daily
    buckets, so no craft is processed in a single task. Rows without a craft,
    seq, time or status are left out.
    """
    rows = silver.select("craft", "status", F.struct("observed_at", "seq").alias("at")).where(
        "craft is not null and status is not null and at.observed_at is not null and at.seq is not null"
    )
    day = utc_day("at.observed_at")
    paired = with_previous(rows, ["craft"], "at", day, ["status"])
    starts = paired.withColumn("starts", F.col("prev_at").isNull() | (F.col("status") != F.col("prev_status")))
    numbered = running_count(starts, ["craft"], "at", day, "starts", "stretch")
    # The first row of a stretch also tells the stretch before it when it ended.
    own = F.struct(F.col("stretch"), F.col("at"), F.col("status"), F.lit(None).cast("timestamp").alias("ended"))
    before = F.struct(
        (F.col("stretch") - 1).alias("stretch"),
        F.when(F.lit(False), F.col("at")).alias("at"),
        F.lit(None).cast("string").alias("status"),
        F.col("at.observed_at").alias("ended"),
    )
    told = numbered.select("craft", F.explode(F.when(F.col("starts"), F.array(own, before)).otherwise(F.array(own))).alias("t"))
    return (
        told.select("craft", "t.*")
        .where("stretch > 0")
        .groupBy("craft", "stretch")
        .agg(F.min("at").alias("at"), F.min("status").alias("status"), F.max("ended").alias("valid_to"), F.count("at").alias("messages"))
        .select("craft", F.col("at.seq").alias("first_seq"), "status", F.col("at.observed_at").alias("valid_from"), "valid_to", "messages")
    )


def positions_with_craft_history(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Each position with the registry attributes that its craft had when it was observed.

    A version holds from its ``updated_at`` until the next one of its craft. Of
    versions with the same instant the last by name, operator and orbit class
    counts: the others end as they begin, so a position meets one version at most.
    """
    second = F.ceil(F.unix_micros("updated_at") / 1_000_000)
    order = [F.col(c).asc_nulls_first() for c in ("updated_at", "display_name", "operator", "orbit_class")]
    versions = registry.select(
        F.col("craft").alias("of_craft"),
        F.col("display_name").alias("name"),
        F.trim("operator").alias("operator"),
        F.upper(F.trim("orbit_class")).alias("orbit_class"),
        F.col("updated_at").alias("valid_from"),
        second.alias("first_second"),
        F.lead(second).over(Window.partitionBy("craft").orderBy(*order)).alias("next_second"),
    )
    in_force = (
        (F.col("craft") == F.col("of_craft"))
        & (F.col("timestamp") >= F.col("first_second"))
        & (F.col("next_second").isNull() | (F.col("timestamp") < F.col("next_second")))
    )
    positions = silver.select("craft", "timestamp", "latitude", "longitude")
    return positions.join(versions, in_force, "left").drop("of_craft", "first_second", "next_second")
