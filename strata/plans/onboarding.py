"""Taking in a source from metadata files alone: its specs, its bronze table, its silver table."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from strata.plans.bronze import ingest_from_specs
from strata.plans.silver import RefreshOptions, RefreshResult, refresh_silver
from strata.sources.landing import Locations
from strata.sources.tables import TableStore
from strata.specs import BronzeSpec, DataContract


def read_metadata(spark: SparkSession, folder: str) -> tuple[list[BronzeSpec], list[DataContract]]:
    """Bronze specs and data contracts from the ``.json`` files anywhere under a folder.

    A file holds a ``contract_list``, one spec or a list of specs. Other files are ignored.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
    specs, contracts = [], []
    for row in files.select("_metadata.file_path", "value").orderBy("file_path").collect():
        try:
            document = json.loads(row.value)
        except ValueError as error:
            raise ValueError(f"{row.file_path} is not JSON") from error
        if isinstance(document, dict) and "contract_list" in document:
            contracts += [DataContract.from_record(c) for c in document["contract_list"]]
        else:
            specs += [BronzeSpec.from_record(s) for s in (document if isinstance(document, list) else [document])]
    return specs, contracts


def onboard_source(
    spark: SparkSession,
    store: TableStore,
    metadata_folder: str,
    contract_id: str,
    locations: Locations,
    checkpoint_root: str,
    options: RefreshOptions = RefreshOptions(lenient_casts=True, key_buckets=16),
) -> RefreshResult:
    """Load the bronze table that a contract reads, by the specs that fill it, then its silver table.

    Raises ``LookupError`` when no file holds the contract or a spec for its
    source table. Running it again loads only what is new.
    """
    specs, contracts = read_metadata(spark, metadata_folder)
    contract = next((c for c in contracts if c.contract_id == contract_id), None)
    if contract is None:
        raise LookupError(f"no file under {metadata_folder} holds data contract {contract_id!r}")
    filling = [s for s in specs if s.target == contract.source_table]
    if not filling:
        raise LookupError(f"no bronze spec under {metadata_folder} loads {contract.source_table}")
    for result in ingest_from_specs(spark, store, filling, locations, checkpoint_root):
        if result.error:
            raise result.error
    return refresh_silver(spark, store, contract, options=options)
