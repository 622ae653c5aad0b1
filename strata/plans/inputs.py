"""Reading the engine's input tables from a folder of Parquet files.

A table folder holds one ``<name>.parquet`` per table. Jobs that keep state
(silver tables, marks, stream checkpoints) work in a fresh table store under
the session's shared checkpoint folder, with the folder's existing tables
registered into it without copying.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import configure, run_dir
from strata.sources.tables import TableStore
from strata.specs import DataContract, load_contract


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def contract(spark: SparkSession, tables_dir: str, contract_id: str) -> DataContract:
    return load_contract(read_table(spark, tables_dir, "data_contracts"), contract_id)


def fresh_store(spark: SparkSession, label: str) -> TableStore:
    configure(spark)
    return TableStore(spark, run_dir(spark, label))


def silver_store(
    spark: SparkSession,
    tables_dir: str,
    *,
    with_silver: bool = True,
    with_marks: bool = True,
    label: str = "silver",
) -> TableStore:
    """A store holding bronze positions, and optionally the existing silver table and marks."""
    store = fresh_store(spark, label)
    store.attach("bronze.telemetry.bronze_positions", table_path(tables_dir, "position_bronze"))
    store.attach("craft_registry", table_path(tables_dir, "craft_registry"))
    if with_silver:
        store.attach("silver_positions", table_path(tables_dir, "position_silver"))
    if with_marks:
        store.attach("load_marks", table_path(tables_dir, "load_marks"))
    return store
