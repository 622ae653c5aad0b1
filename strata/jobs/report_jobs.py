"""Gold and operations report jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)`` and returns the report as a lazy
DataFrame over the tables (a few read small metadata tables first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import text
from strata.functions.timefns import utc_day, utc_day_of_seconds
from strata.operators.marks import read_mark
from strata.plans import bronze_reports as br
from strata.plans import gold, inputs, silver_checks
from strata.plans.topics import message_craft
from strata.session import configure
from strata.specs import load_contracts

POSITIONS_CONTRACT = "1"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return inputs.read_table(spark, tables_dir, name)


# -- gold ---------------------------------------------------------------------
def daily_craft_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.daily_craft_summary(_t(spark, tables_dir, "position_silver"))


def craft_last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.craft_last_position(
        _t(spark, tables_dir, "position_silver"), _t(spark, tables_dir, "craft_registry")
    )


def orbit_class_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.orbit_class_daily_activity(
        _t(spark, tables_dir, "position_silver"), _t(spark, tables_dir, "craft_registry")
    )


def operator_fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.operator_fleet_summary(
        _t(spark, tables_dir, "craft_registry"), _t(spark, tables_dir, "position_silver")
    )


def stale_crafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.stale_crafts(
        _t(spark, tables_dir, "craft_registry"), _t(spark, tables_dir, "position_silver")
    )


def position_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.position_density_grid(_t(spark, tables_dir, "position_silver"))


def position_jump_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.position_jump_anomalies(_t(spark, tables_dir, "position_silver"))


def observation_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.observation_sessions(_t(spark, tables_dir, "position_bronze"))


def positions_with_craft_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.positions_with_craft_history(
        _t(spark, tables_dir, "position_silver"), _t(spark, tables_dir, "craft_registry")
    )


# -- bronze health ------------------------------------------------------------
def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.late_arrival_report(_t(spark, tables_dir, "position_bronze"))


def ingest_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.ingest_latency_quantiles(_t(spark, tables_dir, "position_bronze"))


def estimated_silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.estimated_silver_rows(_t(spark, tables_dir, "position_bronze"))


def pending_backlog_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    mark = read_mark(_t(spark, tables_dir, "load_marks"), POSITIONS_CONTRACT)
    return br.pending_backlog(_t(spark, tables_dir, "position_bronze"), mark.micros if mark else None)


def key_collisions_after_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.key_collisions_after_cleaning(_t(spark, tables_dir, "position_bronze"))


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = inputs.contract(spark, tables_dir, POSITIONS_CONTRACT)
    return br.cast_failure_report(_t(spark, tables_dir, "position_bronze"), c)


def bronze_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.bronze_validation_report(_t(spark, tables_dir, "position_bronze"))


def quarantine_bad_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route bronze rows to a clean table and a quarantine table; return the quarantine."""
    bronze = _t(spark, tables_dir, "position_bronze")
    tagged = br.with_quarantine_reason(bronze)
    store = inputs.fresh_store(spark, "quarantine")
    store.overwrite("bronze.telemetry.positions_clean", tagged.where(F.col("reason").isNull()).drop("reason"))
    store.overwrite("bronze.telemetry.positions_quarantine", tagged.where(F.col("reason").isNotNull()))
    return store.read("bronze.telemetry.positions_quarantine")


def silver_bronze_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.jobs.silver_jobs import clean_positions_text

    return silver_checks.silver_bronze_reconciliation(
        _t(spark, tables_dir, "position_silver"), clean_positions_text(spark, tables_dir)
    )


def mark_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    contracts = load_contracts(_t(spark, tables_dir, "data_contracts"))
    sources = {
        "bronze_positions": _t(spark, tables_dir, "position_bronze"),
        "craft_registry": _t(spark, tables_dir, "craft_registry"),
    }
    return silver_checks.mark_status_report(
        spark, contracts, _t(spark, tables_dir, "load_marks"), sources
    )


# -- across bronze and topics -------------------------------------------------
def _topic(spark, tables_dir, name):
    return _t(spark, tables_dir, name)


def hourly_ingest_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = _t(spark, tables_dir, "position_bronze").select(
        F.lit("position_bronze").alias("source"), F.col("ingested_at").alias("time"), F.col("craft")
    )
    parts = [bronze]
    for name in ("topic_messages", "topic_avro_messages"):
        t = _topic(spark, tables_dir, name)
        parts.append(t.select(F.lit(name).alias("source"), F.col("timestamp").alias("time"), message_craft(t).alias("craft")))
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return br.hourly_volume(union)


def key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [_t(spark, tables_dir, "position_bronze").select(F.lit("position_bronze").alias("source"), "craft")]
    for name in ("topic_messages", "topic_avro_messages"):
        t = _topic(spark, tables_dir, name)
        parts.append(t.select(F.lit(name).alias("source"), message_craft(t).alias("craft")))
    return br.key_skew(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def distinct_crafts_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = _t(spark, tables_dir, "position_bronze").select(
        utc_day_of_seconds("timestamp").alias("day"), text.clean_craft("craft").alias("craft")
    )
    parts = [bronze]
    for name in ("topic_messages", "topic_avro_messages"):
        t = _topic(spark, tables_dir, name)
        parts.append(t.select(utc_day("timestamp").alias("day"), text.clean_craft(message_craft(t)).alias("craft")))
    return br.distinct_crafts_per_day(parts[0].unionByName(parts[1]).unionByName(parts[2]))


# -- metadata checks ----------------------------------------------------------
def validate_data_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans.validation import validate_data_contracts as check

    return check(_t(spark, tables_dir, "data_contracts"))


def validate_bronze_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans.validation import validate_bronze_specs as check

    return check(_t(spark, tables_dir, "bronze_specs"))


# Gold spec of the daily craft report, the metadata form of ``daily_craft_summary``.
DAILY_CRAFT_GOLD_SPEC = """
{"name": "daily_craft_positions", "source_table": "silver_positions",
 "filters": [{"column": "craft", "op": "not_null"}, {"column": "timestamp", "op": "not_null"}],
 "group_by": [{"name": "craft", "column": "craft"},
              {"name": "day", "column": "timestamp", "derive": "utc_day_of_seconds"}],
 "metrics": [{"name": "positions", "fn": "count"},
             {"name": "first_seen", "fn": "min", "column": "timestamp", "derive": "seconds_to_timestamp"},
             {"name": "last_seen", "fn": "max", "column": "timestamp", "derive": "seconds_to_timestamp"},
             {"name": "non_success", "fn": "count_not_equal", "column": "message", "arg": "success"}]}
"""


def gold_from_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily craft report computed from its gold spec over the silver table."""
    from strata.plans.gold_specs import GoldSpec, build_gold

    return build_gold(GoldSpec.from_json(DAILY_CRAFT_GOLD_SPEC), _t(spark, tables_dir, "position_silver"))
