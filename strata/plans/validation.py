"""Checks of contracts and bronze specs before they run.

Both metadata tables hold one row per contract or spec, and every check is a
row-level expression over that table, so the checks run as one Spark plan
with no driver-side loop over the metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.specs import BRONZE_FORMATS, KNOWN_PROCEDURES, TYPE_NAMES

# Formats a spec may use in this engine's metadata tables.
SPEC_FORMATS = ("json", "csv", "parquet", "kafka_json", "kafka_avro")
FILE_SPEC_FORMATS = ("json", "csv", "parquet")
TOPIC_SPEC_FORMATS = ("kafka_json", "kafka_avro")


def _names(text: Column) -> Column:
    """A comma list split, stripped of spaces, empty names dropped."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda s: F.trim(s))
    return F.filter(parts, lambda s: s != "")


def _finding(problem: str, detail: Column) -> Column:
    return F.struct(F.lit(problem).alias("problem"), detail.cast("string").alias("detail"))


def validate_data_contracts(contracts: DataFrame) -> DataFrame:
    """One row per problem found: ``contract_id, problem, detail``."""
    mapping = F.col("column_mapping")
    destinations = F.transform(mapping, lambda m: m["destination_column"])
    sources = F.transform(mapping, lambda m: m["source_column"])
    known_types = F.array(*[F.lit(t) for t in TYPE_NAMES])
    known_procs = F.array(*[F.lit(p) for p in KNOWN_PROCEDURES])
    keys = _names(F.col("pk_columns"))
    procs = F.coalesce(F.col("quality_procedures"), F.array())

    unknown_type = F.transform(
        F.filter(
            mapping,
            lambda m: F.coalesce(m["cast"], F.lit(True))
            & ~F.coalesce(F.array_contains(known_types, m["type"]), F.lit(False)),
        ),
        lambda m: _finding("unknown_type", m["destination_column"]),
    )
    unknown_procedure = F.transform(
        F.filter(procs, lambda p: ~F.array_contains(known_procs, p["procedure"])),
        lambda p: _finding("unknown_procedure", p["procedure"]),
    )
    proc_columns = F.flatten(F.transform(procs, lambda p: _names(p["columns"])))
    unknown_column = F.transform(
        F.filter(F.array_distinct(proc_columns), lambda c: ~F.array_contains(destinations, c)),
        lambda c: _finding("unknown_column", c),
    )
    key_not_mapped = F.transform(
        F.filter(keys, lambda k: ~F.array_contains(destinations, k)),
        lambda k: _finding("key_not_mapped", k),
    )
    ordering_not_mapped = F.when(
        ~F.array_contains(destinations, F.col("ordering_column")),
        F.array(_finding("ordering_not_mapped", F.col("ordering_column"))),
    ).otherwise(F.array())
    watermark_not_mapped = F.when(
        ~F.array_contains(destinations, F.col("watermark_column"))
        & ~F.array_contains(sources, F.col("watermark_column")),
        F.array(_finding("watermark_not_mapped", F.col("watermark_column"))),
    ).otherwise(F.array())
    key_nullable = F.transform(
        F.filter(mapping, lambda m: F.array_contains(keys, m["destination_column"]) & F.coalesce(m["nullable"], F.lit(True))),
        lambda m: _finding("key_nullable", m["destination_column"]),
    )
    duplicate_destination = F.transform(
        F.filter(
            F.array_distinct(destinations),
            lambda d: F.size(F.filter(destinations, lambda x: x == d)) > 1,
        ),
        lambda d: _finding("duplicate_destination", d),
    )
    findings = F.concat(
        unknown_type, unknown_procedure, unknown_column, key_not_mapped,
        ordering_not_mapped, watermark_not_mapped, key_nullable, duplicate_destination,
    )
    return (
        contracts.select("contract_id", F.explode(findings).alias("f"))
        .select("contract_id", "f.problem", "f.detail")
        .distinct()
    )


def validate_bronze_specs(specs: DataFrame) -> DataFrame:
    """One row per problem found: ``name, problem, detail``."""
    fmt = F.col("format")

    def missing(option: str, needed: Column) -> Column:
        return F.when(needed & F.col(option).isNull(), F.array(_finding("missing_option", F.lit(option)))).otherwise(F.array())

    unknown_format = F.when(
        ~fmt.isin(*SPEC_FORMATS), F.array(_finding("unknown_format", fmt))
    ).otherwise(F.array())
    bad_offsets = F.when(
        F.col("starting_offsets").isNotNull() & ~F.col("starting_offsets").isin("earliest", "latest"),
        F.array(_finding("bad_option", F.lit("starting_offsets"))),
    ).otherwise(F.array())
    bad_mode = F.when(
        F.col("from_avro_mode").isNotNull() & ~F.col("from_avro_mode").isin("FAILFAST", "PERMISSIVE"),
        F.array(_finding("bad_option", F.lit("from_avro_mode"))),
    ).otherwise(F.array())
    at_latest = F.when(
        fmt.isin(*TOPIC_SPEC_FORMATS)
        & (F.col("starting_offsets").isNull() | (F.col("starting_offsets") == "latest")),
        F.array(_finding("starts_at_latest", F.col("kafka_topic"))),
    ).otherwise(F.array())
    target = F.concat_ws(".", "catalog", "target_schema", "target_table")
    sharing = F.count(F.lit(1)).over(Window.partitionBy("catalog", "target_schema", "target_table"))
    specs = specs.withColumn("__sharing", sharing)
    shared = F.when(F.col("__sharing") > 1, F.array(_finding("shared_target", target))).otherwise(F.array())
    findings = F.concat(
        unknown_format,
        missing("source_path", fmt.isin(*FILE_SPEC_FORMATS)),
        missing("kafka_topic", fmt.isin(*TOPIC_SPEC_FORMATS)),
        missing("json_schema", fmt == "kafka_json"),
        bad_offsets, bad_mode, at_latest, shared,
    )
    return (
        specs.select("name", F.explode(findings).alias("f"))
        .select("name", "f.problem", "f.detail")
        .distinct()
    )


__all__ = ["validate_data_contracts", "validate_bronze_specs", "BRONZE_FORMATS"]
