"""The daily craft report kept as a table that follows its silver table.

The table's manifest names the silver version it was made from. A refresh
recomputes only the craft days that the silver load changed. If a run stopped
between the two commits, the versions differ and the next one builds the table anew.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timefns import utc_day_of_seconds
from strata.operators.keyed_tables import merge_into
from strata.plans.gold import daily_craft_summary, observed
from strata.plans.silver import LOADED, RefreshOptions, changes_table, refresh_silver
from strata.sources.tables import TableStore
from strata.specs import DataContract

DAILY_CRAFTS = "gold_daily_crafts"
_KEYS = ["craft", "day"]
_SILVER_VERSION = "silver_version"


def _version(store: TableStore, table: str) -> dict:
    manifest = store.manifest(table)
    return {_SILVER_VERSION: None if manifest is None else manifest.version}


def build_daily_crafts(store: TableStore, silver_table: str, gold_table: str = DAILY_CRAFTS) -> None:
    """Make the gold table from the whole silver table, unless it is up to date."""
    gold, made_from = store.manifest(gold_table), _version(store, silver_table)
    if gold is not None and gold.props.get(_SILVER_VERSION) == made_from[_SILVER_VERSION]:
        return
    merge_into(store, gold_table, daily_craft_summary(store.read(silver_table)), _KEYS, props=made_from)


def refresh_daily_crafts(
    spark: SparkSession, store: TableStore, contract: DataContract, options: RefreshOptions, gold_table: str = DAILY_CRAFTS
) -> DataFrame:
    """Refresh the contract's silver table, then the craft days it changed in the gold table.

    Returns the gold table with ``refreshed``: whether this run inserted or
    replaced a silver row of that craft and day.
    """
    silver_table = options.destination_table or contract.destination_table
    if store.exists(silver_table):
        build_daily_crafts(store, silver_table, gold_table)
    result = refresh_silver(spark, store, contract, options=replace(options, keep_changes=True))
    if result.outcome != LOADED:
        return store.read(gold_table).withColumn("refreshed", F.lit(False))
    if not store.exists(gold_table):
        build_daily_crafts(store, silver_table, gold_table)
        return store.read(gold_table).withColumn("refreshed", F.lit(True))

    day = utc_day_of_seconds("timestamp").alias("day")
    touched = observed(store.read(changes_table(silver_table))).select("craft", day).distinct()
    first, last = observed(store.read(changes_table(silver_table))).agg(F.min("timestamp"), F.max("timestamp")).first()
    if first is not None:
        # the range of days reaches the scan, the join then picks the craft days
        rows = store.read(silver_table).where(F.col("timestamp").between(first // 86_400 * 86_400, last // 86_400 * 86_400 + 86_399))
        rows = rows.withColumn("day", utc_day_of_seconds("timestamp")).join(touched, _KEYS, "left_semi").drop("day")
        merge_into(store, gold_table, daily_craft_summary(rows), _KEYS, props=_version(store, silver_table))
    else:
        store.set_props(gold_table, _version(store, silver_table))
    marked = touched.withColumn("refreshed", F.lit(True))
    return store.read(gold_table).join(marked, _KEYS, "left").fillna({"refreshed": False})
