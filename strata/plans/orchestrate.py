"""Running everything the metadata describes: all bronze specs, then all contracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.marks import read_mark
from strata.plans.bronze import ingest_from_specs
from strata.plans.silver import RefreshOptions, refresh_silver
from strata.sources.landing import Locations
from strata.sources.tables import TableStore
from strata.specs import BronzeSpec, load_contracts

log = logging.getLogger(__name__)

FAILED = "failed"


def run_all_contracts(
    spark: SparkSession,
    store: TableStore,
    specs: list[BronzeSpec],
    contracts: DataFrame,
    locations: Locations,
    checkpoint_root: str,
    registry: DataFrame | None = None,
    options: RefreshOptions = RefreshOptions(lenient_casts=True),
) -> DataFrame:
    """Ingest every bronze spec, then refresh every contract; one row per contract.

    A contract that fails is reported as ``failed`` and does not stop the
    others; marks only move for contracts that loaded.
    """
    ingest_from_specs(spark, store, specs, locations, checkpoint_root, registry)
    rows = []
    for contract in load_contracts(contracts):
        try:
            outcome = refresh_silver(spark, store, contract, options=options).outcome
        except Exception:
            log.exception("contract %s failed", contract.contract_id)
            outcome = FAILED
        dest = options.destination_table or contract.destination_table
        dest_rows = store.read(dest).count() if store.exists(dest) else None
        marks = store.read(options.marks_table) if store.exists(options.marks_table) else None
        mark = read_mark(marks, contract.contract_id)
        rows.append((contract.contract_id, outcome, dest_rows, mark.micros if mark else None))
    df = spark.createDataFrame(
        rows, "contract_id string, outcome string, destination_rows bigint, mark_micros bigint"
    )
    return df.select(
        "contract_id", "outcome", "destination_rows", F.timestamp_micros("mark_micros").alias("mark")
    )
