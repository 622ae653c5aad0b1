"""Checks of silver tables and stored marks against their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.marks import mark_literal
from strata.specs import DataContract

_VALUE_COLUMNS = ["latitude", "longitude", "message", "ingested_at"]


def silver_bronze_reconciliation(silver: DataFrame, bronze_clean: DataFrame) -> DataFrame:
    """Classify silver rows by what bronze says about their key.

    ``same``: a bronze row with the key has equal values (null equals null);
    ``differs``: bronze has the key but no such row; ``absent``: bronze lacks
    the key. ``bronze_rows`` counts bronze rows whose key is among the class's
    silver rows.
    """
    keys = ["craft", "timestamp"]
    s = silver.where(F.col("craft").isNotNull() & F.col("timestamp").isNotNull()).select(
        *keys, *_VALUE_COLUMNS
    )
    b = bronze_clean.where(F.col("craft").isNotNull() & F.col("timestamp").isNotNull())
    key_counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("bronze_rows"))
    full = (
        b.select(*keys, *_VALUE_COLUMNS).distinct().withColumn("__same", F.lit(True)).alias("f")
    )
    sa = s.alias("s")
    cond = [F.col(f"s.{k}") == F.col(f"f.{k}") for k in keys] + [
        F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")) for c in _VALUE_COLUMNS
    ]
    flagged = sa.join(full, on=cond, how="left").select(
        *[F.col(f"s.{k}").alias(k) for k in keys], F.col("f.__same").alias("__same")
    )
    with_counts = flagged.join(key_counts, on=keys, how="left")
    status = (
        F.when(F.col("__same"), "same")
        .when(F.col("bronze_rows").isNotNull(), "differs")
        .otherwise("absent")
    )
    # silver rows that share a key and a status stand for the same bronze rows
    per_key = with_counts.groupBy(status.alias("status"), *keys).agg(
        F.count(F.lit(1)).alias("rows"), F.max("bronze_rows").alias("bronze_rows")
    )
    return (
        per_key.groupBy("status")
        .agg(
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum("bronze_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        )
    )


def mark_status_report(
    spark: SparkSession,
    contracts: list[DataContract],
    marks: DataFrame,
    sources: dict[str, DataFrame],
) -> DataFrame:
    """One row per contract id found in the contracts or the mark table.

    ``rows_above_mark`` counts source rows strictly above the mark (all rows
    without a mark) for sources given in ``sources``, else null.
    """
    from strata.operators.contract_ops import convert

    mark_rows = {
        r["contract_id"]: r
        for r in marks.select(
            "contract_id", "destination_table",
            F.unix_micros(F.col("watermark_value").cast("timestamp")).alias("micros"),
        ).collect()
    }
    by_id = {c.contract_id: c for c in contracts}
    out = []
    for cid in sorted(set(by_id) | set(mark_rows)):
        c = by_id.get(cid)
        m = mark_rows.get(cid)
        micros = m["micros"] if m else None
        recorded = m["destination_table"] if m else None
        declared = c.destination_table if c else None
        matches = None if recorded is None or declared is None else recorded == declared
        above = None
        if c is not None and c.source_table in sources:
            src = sources[c.source_table]
            mapping = c.mapping_for(c.watermark_column)
            col = F.col(mapping.source_column if mapping else c.watermark_column)
            src_type = src.select(col).schema.fields[0].dataType
            if mapping is not None and mapping.cast and mapping.spark_type is not None:
                col = convert(col, src_type, mapping.spark_type)
            rows = src if micros is None else src.where(col > mark_literal(micros))
            above = rows.count()
        out.append((cid, c is not None, m is not None, micros, recorded, declared, matches, above))
    schema = "contract_id string, has_contract boolean, has_mark boolean, mark_micros bigint, " \
             "recorded_destination string, contract_destination string, " \
             "destination_matches boolean, rows_above_mark bigint"
    df = spark.createDataFrame(out, schema)
    return df.select(
        "contract_id", "has_contract", "has_mark",
        F.timestamp_micros("mark_micros").alias("mark"),
        "recorded_destination", "contract_destination", "destination_matches", "rows_above_mark",
    )
