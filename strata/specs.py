"""Data contracts and bronze ingestion specs.

Both are small metadata records. They can come from a metadata table (one row
per contract or spec) or from JSON documents, and become frozen dataclasses
that the operators turn into Column expressions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The type names a contract may use, and the Spark types they stand for.
TYPE_NAMES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "byte": T.ByteType(),
    "short": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}

# The quality procedures a contract may name.
KNOWN_PROCEDURES = ("lower_case_columns", "upper_case_columns", "strip_str_columns")

# The bronze formats a spec may name.
BRONZE_FORMATS = ("json", "csv", "parquet", "kafka_json", "kafka_avro", "xml")


def split_names(text) -> list[str]:
    """Split a comma list (or take a JSON array), strip spaces, drop empty names."""
    if text is None:
        return []
    if isinstance(text, (list, tuple)):
        items = list(text)
    else:
        items = str(text).split(",")
    return [str(s).strip() for s in items if str(s).strip()]


@dataclass(frozen=True)
class ColumnMapping:
    source_column: str
    destination_column: str
    type: str | None
    nullable: bool = True
    cast: bool = True

    @property
    def spark_type(self) -> T.DataType | None:
        return TYPE_NAMES.get(self.type) if self.type else None


@dataclass(frozen=True)
class QualityProcedure:
    procedure: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class DataContract:
    contract_id: str
    source_table: str
    destination_table: str
    pk_columns: tuple[str, ...]
    watermark_column: str
    ordering_column: str
    column_mapping: tuple[ColumnMapping, ...]
    quality_procedures: tuple[QualityProcedure, ...] = ()
    data_producer: str | None = None
    schedule: str | None = None

    @property
    def destination_columns(self) -> list[str]:
        return [m.destination_column for m in self.column_mapping]

    @property
    def required_columns(self) -> list[str]:
        return [m.destination_column for m in self.column_mapping if not m.nullable]

    def mapping_for(self, name: str) -> ColumnMapping | None:
        """The mapping whose destination, else whose source, is ``name``."""
        for m in self.column_mapping:
            if m.destination_column == name:
                return m
        for m in self.column_mapping:
            if m.source_column == name:
                return m
        return None

    @staticmethod
    def from_record(rec: dict) -> "DataContract":
        """Build from a metadata-table row or a JSON document.

        Accepts the flat table layout and the nested document layout with
        ``parameters``, ``source`` and ``destination`` objects.
        """
        params = rec.get("parameters", rec)

        def table_name(key):
            value = params.get(f"{key}_table") or rec.get(f"{key}_table")
            if value:
                return value
            obj = params.get(key)
            if isinstance(obj, dict):
                return ".".join(obj[k] for k in ("catalog", "schema", "table") if obj.get(k))
            return None

        mappings = []
        for m in params["column_mapping"] or []:
            m = dict(m)
            cast = m.get("cast")
            if cast is None:
                cast = m.get("force_cast")
            mappings.append(
                ColumnMapping(
                    source_column=m["source_column"],
                    destination_column=m["destination_column"],
                    type=m.get("type"),
                    nullable=bool(m.get("nullable", True)) if m.get("nullable") is not None else True,
                    cast=True if cast is None else bool(cast),
                )
            )
        procs = params.get("quality_procedures") or []
        if isinstance(procs, dict):
            procs = [{"procedure": k, "columns": v} for k, v in procs.items()]
        procedures = tuple(
            QualityProcedure(dict(p)["procedure"], tuple(split_names(dict(p).get("columns"))))
            for p in procs
        )
        schedule = params.get("schedule")
        if isinstance(schedule, dict):
            schedule = next(iter(schedule.values()), None)
        return DataContract(
            contract_id=str(rec["contract_id"]),
            source_table=table_name("source"),
            destination_table=table_name("destination"),
            pk_columns=tuple(split_names(params["pk_columns"])),
            watermark_column=params["watermark_column"],
            ordering_column=params["ordering_column"],
            column_mapping=tuple(mappings),
            quality_procedures=procedures,
            data_producer=rec.get("data_producer"),
            schedule=schedule,
        )


def _row_dict(row) -> dict:
    return row.asDict(recursive=True) if hasattr(row, "asDict") else dict(row)


def load_contract(contracts: DataFrame, contract_id: str) -> DataContract:
    """Look up one contract in a contract table; an unknown id raises ``KeyError``."""
    from pyspark.sql import functions as F

    rows = contracts.where(F.col("contract_id") == F.lit(str(contract_id))).limit(1).collect()
    if not rows:
        raise KeyError(f"no data contract with id {contract_id!r}")
    return DataContract.from_record(_row_dict(rows[0]))


def load_contracts(contracts: DataFrame) -> list[DataContract]:
    """All contracts of a (small, metadata) contract table, in id order."""
    rows = contracts.orderBy("contract_id").collect()
    return [DataContract.from_record(_row_dict(r)) for r in rows]


def contracts_from_json(text: str) -> list[DataContract]:
    doc = json.loads(text)
    items = doc.get("contract_list", doc) if isinstance(doc, dict) else doc
    if isinstance(items, dict):
        items = [items]
    return [DataContract.from_record(i) for i in items]


@dataclass(frozen=True)
class BronzeSpec:
    name: str
    format: str
    catalog: str
    target_schema: str
    target_table: str
    continuous: bool = False
    source_path: str | None = None
    separator: str | None = None
    kafka_topic: str | None = None
    starting_offsets: str | None = None
    json_schema: str | None = None
    value_subject: str | None = None
    from_avro_mode: str | None = None
    schema_evolution_mode: str | None = None
    description: str | None = None
    options: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def target(self) -> str:
        return f"{self.catalog}.{self.target_schema}.{self.target_table}"

    @property
    def effective_separator(self) -> str:
        return self.separator if self.separator is not None else "\t"

    @property
    def effective_subject(self) -> str | None:
        if self.value_subject:
            return self.value_subject
        return f"{self.kafka_topic}-value" if self.kafka_topic else None

    @property
    def effective_offsets(self) -> str:
        return self.starting_offsets or "latest"

    @property
    def effective_avro_mode(self) -> str:
        return self.from_avro_mode or "FAILFAST"

    @staticmethod
    def from_record(rec: dict) -> "BronzeSpec":
        conf = dict(rec.get("configuration") or {})
        merged = {**conf, **{k: v for k, v in rec.items() if k != "configuration"}}
        fmt = merged.get("format")
        if not fmt:
            fmt = _format_from_name(merged.get("name", ""))
        known = {f for f in BronzeSpec.__dataclass_fields__ if f != "options"}
        args = {k: merged.get(k) for k in known if k in merged}
        args["format"] = fmt
        args["continuous"] = bool(merged.get("continuous") or False)
        args.setdefault("catalog", merged.get("catalog"))
        args["target_schema"] = merged.get("target_schema") or merged.get("schema")
        if merged.get("kafka_starting_offsets") and not args.get("starting_offsets"):
            args["starting_offsets"] = merged["kafka_starting_offsets"]
        extra = {k: v for k, v in merged.items() if k not in known}
        return BronzeSpec(options=extra, **args)


def _format_from_name(name: str) -> str | None:
    """Specs named ``<kind>-<catalog>.<schema>.<table>`` carry their format in the kind."""
    kind = name.split("-", 1)[0]
    if kind.startswith("volume_"):
        return kind[len("volume_") :]
    if kind in ("kafka_json", "kafka_avro"):
        return kind
    return None


def load_specs(specs: DataFrame) -> list[BronzeSpec]:
    rows = specs.orderBy("name").collect()
    return [BronzeSpec.from_record(_row_dict(r)) for r in rows]


def load_spec_files(spark, path: str) -> list[BronzeSpec]:
    """Specs from the JSON files under a folder; a file holds one spec or a list of them.

    The folder is read as one multi-line JSON dataset (a top-level array gives
    one row per element), so any number of spec files is one Spark read.
    """
    df = spark.read.option("multiLine", "true").option("recursiveFileLookup", "true").json(path)
    if "_corrupt_record" in df.columns:
        df = df.where(df["_corrupt_record"].isNull()).drop("_corrupt_record")
    return sorted((BronzeSpec.from_record(_row_dict(r)) for r in df.collect()), key=lambda s: s.name)
