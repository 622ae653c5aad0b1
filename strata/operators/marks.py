"""Stored high-water marks: one control row per contract.

The mark table has the columns ``destination_table, contract_id,
watermark_column, watermark_value``. Marks are handled as integer
microseconds since the epoch on the driver, so no local time zone ever
touches them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.upsert import upsert_by_key
from strata.sources.tables import TableStore

MARK_SCHEMA = T.StructType(
    [
        T.StructField("destination_table", T.StringType(), True),
        T.StructField("contract_id", T.StringType(), True),
        T.StructField("watermark_column", T.StringType(), True),
        T.StructField("watermark_value", T.TimestampType(), True),
    ]
)


@dataclass(frozen=True)
class StoredMark:
    contract_id: str
    destination_table: str | None
    watermark_column: str | None
    micros: int | None


def mark_literal(micros: int):
    """A timestamp literal from epoch microseconds; folds to a constant, so it pushes down."""
    return F.timestamp_micros(F.lit(int(micros)))


def read_mark(marks: DataFrame | None, contract_id: str) -> StoredMark | None:
    """The stored mark row of a contract, or None when it has none."""
    if marks is None:
        return None
    rows = (
        marks.where(F.col("contract_id") == F.lit(str(contract_id)))
        .select(
            "destination_table",
            "watermark_column",
            F.unix_micros(F.col("watermark_value").cast("timestamp")).alias("micros"),
        )
        .limit(1)
        .collect()
    )
    if not rows:
        return None
    r = rows[0]
    return StoredMark(str(contract_id), r["destination_table"], r["watermark_column"], r["micros"])


def high_water_mark(df: DataFrame, column: str) -> int | None:
    """Greatest value of a timestamp column as epoch microseconds (partial then final max)."""
    row = df.agg(F.unix_micros(F.max(F.col(column))).alias("m")).collect()[0]
    return row["m"]


def advance_mark(
    spark: SparkSession,
    store: TableStore,
    marks_table: str,
    contract_id: str,
    destination_table: str,
    watermark_column: str,
    micros: int | None,
    previous: int | None = None,
) -> int | None:
    """Upsert the contract's mark row keyed by ``contract_id``.

    ``previous`` is the mark the run honoured (None when none applied). The
    stored mark never moves backwards from it and is never null. Returns the
    mark stored afterwards. The table is created on first use.
    """
    if micros is None:
        return previous
    new_value = micros if previous is None else max(previous, micros)
    if previous is not None and new_value == previous:
        return previous
    row = spark.createDataFrame(
        [(destination_table, str(contract_id), watermark_column, None)], MARK_SCHEMA
    ).withColumn("watermark_value", mark_literal(new_value))
    if not store.exists(marks_table):
        store.overwrite(marks_table, row)
    else:
        existing = store.read(marks_table).select(*MARK_SCHEMA.names)
        store.overwrite(marks_table, upsert_by_key(existing, row, ["contract_id"]))
    return new_value
