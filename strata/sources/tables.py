"""Named tables kept as Parquet directories with numbered manifests.

A table is a folder. Each committed change writes its data into new
directories and then a manifest ``_manifests/<version>.json`` that lists the
directories making up that version. Readers take the highest manifest, so
they see either the old or the new table, never a mix, and an interrupted
write leaves only unreferenced files behind.

Partitioned tables store one directory per partition value. Replacing a
partition writes a new directory for it and points the next manifest at it;
untouched partitions keep their files.

Names are ``catalog.schema.table``, ``schema.table`` or ``table``; the dotted
parts become nested folders under the store root.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import fs

_MANIFESTS = "_manifests"
_VERSION_COL = "strata_version"
# Appended folders of one level that are merged into a folder of the next level.
_MERGED_FOLDERS = 16
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class Manifest:
    version: int
    schema: T.StructType
    dirs: dict[str, str]
    partition_by: list[str] = field(default_factory=list)
    props: dict = field(default_factory=dict)
    hidden: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(
            {
                "version": self.version,
                "schema": json.loads(self.schema.json()),
                "dirs": self.dirs,
                "partition_by": self.partition_by,
                "hidden": self.hidden,
                "props": self.props,
            },
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> "Manifest":
        d = json.loads(text)
        return Manifest(
            version=d["version"],
            schema=T.StructType.fromJson(d["schema"]),
            dirs=d["dirs"],
            partition_by=d.get("partition_by", []),
            hidden=d.get("hidden", []),
            props=d.get("props", {}),
        )


def merge_schemas(old: T.StructType, new: T.StructType) -> T.StructType:
    """Widen ``old`` with fields only found in ``new``; stored types never change.

    Nested structs are merged field by field, new fields go at the end.
    """
    fields = []
    new_by_name = {f.name: f for f in new.fields}
    for f in old.fields:
        other = new_by_name.get(f.name)
        if (
            other is not None
            and isinstance(f.dataType, T.StructType)
            and isinstance(other.dataType, T.StructType)
        ):
            fields.append(T.StructField(f.name, merge_schemas(f.dataType, other.dataType), True))
        else:
            fields.append(T.StructField(f.name, f.dataType, True))
    known = {f.name for f in old.fields}
    fields.extend(T.StructField(f.name, f.dataType, True) for f in new.fields if f.name not in known)
    return T.StructType(fields)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape ``df`` to ``schema`` by name: missing fields null, types cast leniently.

    Struct fields are matched by name at every level, so a struct written
    with fields in another order or with fewer fields still lines up.
    """

    def shape(col, have: T.DataType | None, want: T.DataType):
        if have is None:
            return F.lit(None).cast(want)
        if have == want:
            return col
        if isinstance(want, T.StructType) and isinstance(have, T.StructType):
            have_fields = {f.name: f.dataType for f in have.fields}
            return F.when(
                col.isNotNull(),
                F.struct(*[
                    shape(col.getField(f.name), have_fields.get(f.name), f.dataType).alias(f.name)
                    for f in want.fields
                ]),
            )
        if isinstance(have, T.StringType):
            from strata.operators.contract_ops import convert

            return convert(col, have, want)
        return col.try_cast(want)

    have = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[shape(F.col(f"`{f.name}`"), have.get(f.name), f.dataType).alias(f.name) for f in schema.fields]
    )


class TableStore:
    """Tables under one root folder, read and written through Spark."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- names and schemas -------------------------------------------------
    def table_path(self, name: str) -> str:
        parts = [p for p in name.split(".") if p]
        if not parts:
            raise ValueError("empty table name")
        return "/".join([self.root, *parts])

    def create_schema(self, name: str) -> None:
        """Create the schema folder of a qualified table name if it is missing."""
        parts = [p for p in name.split(".") if p]
        if len(parts) > 1:
            fs.mkdirs(self.spark, "/".join([self.root, *parts[:-1]]))
        else:
            fs.mkdirs(self.spark, self.root)

    def resolve(self, name: str) -> str:
        """Folder of an existing table.

        A bare table name that is not a table of its own resolves to the one
        table of that name in any ``catalog.schema``, like a search path.
        """
        path = self.table_path(name)
        if "." in name or fs.exists(self.spark, f"{path}/{_MANIFESTS}"):
            return path
        found = fs.glob(self.spark, f"{self.root}/*/*/{name}/{_MANIFESTS}")
        if len(found) == 1:
            return found[0].rsplit("/", 1)[0]
        if len(found) > 1:
            raise LookupError(f"table name {name!r} is ambiguous: {found}")
        return path

    # -- manifests ---------------------------------------------------------
    def _versions(self, path: str) -> list[int]:
        names = fs.list_names(self.spark, f"{path}/{_MANIFESTS}")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def manifest(self, name: str) -> Manifest | None:
        path = self.resolve(name)
        versions = self._versions(path)
        if not versions:
            return None
        text = fs.read_text(self.spark, f"{path}/{_MANIFESTS}/{versions[-1]:010d}.json")
        return Manifest.from_json(text)

    def exists(self, name: str) -> bool:
        return self.manifest(name) is not None

    def _commit(self, name: str, manifest: Manifest) -> Manifest:
        fs.write_text_atomic(
            self.spark,
            f"{self.resolve(name)}/{_MANIFESTS}/{manifest.version:010d}.json",
            manifest.to_json(),
        )
        return manifest

    # -- reads -------------------------------------------------------------
    def read(self, name: str, manifest: Manifest | None = None, include_hidden: bool = False) -> DataFrame:
        """The table's current version; hidden partition columns only when asked for."""
        m = manifest or self.manifest(name)
        if m is None:
            raise LookupError(f"table {name} does not exist")
        paths = list(m.dirs.values())
        if not paths:
            return self.spark.createDataFrame([], m.schema)
        if not m.partition_by:
            return self.spark.read.schema(m.schema).parquet(*paths)
        read_schema = T.StructType(
            [*m.schema.fields, T.StructField(_VERSION_COL, T.StringType(), True)]
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.resolve(name))
            .parquet(*paths)
        )
        shown = [f.name for f in m.schema.fields if include_hidden or f.name not in m.hidden]
        return df.select(*[F.col(c) for c in shown])

    # -- writes ------------------------------------------------------------
    def _new_tag(self, version: int) -> str:
        return f"{version}-{uuid.uuid4().hex[:8]}"

    def _write_partitioned(self, name: str, df: DataFrame, partition_by: list[str], tag: str):
        base = self.resolve(name)
        # Rebalance on the partition columns: adaptive execution gathers each
        # partition value into few tasks (a few files per day rather than one
        # per task) and splits a value too large for one task.
        (
            df.hint("rebalance", *partition_by)
            .withColumn(_VERSION_COL, F.lit(tag))
            .write.mode("append")
            .partitionBy(*partition_by, _VERSION_COL)
            .parquet(base)
        )
        pattern = "/".join([base, *[f"{c}=*" for c in partition_by], f"{_VERSION_COL}={tag}"])
        written = {}
        for path in fs.glob(self.spark, pattern):
            parts = path.rstrip("/").split("/")[-(len(partition_by) + 1) : -1]
            key = "/".join(unquote(p.split("=", 1)[1]) for p in parts)
            written[key] = path
        return written

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        props: dict | Callable[[], dict] | None = None,
        hide_partition_columns: bool = False,
    ) -> Manifest:
        """Commit ``df`` as the whole next version of the table.

        ``props`` may be a function: it is called when the data is written and
        not yet committed, and by raising it keeps the table as it was.

        With ``hide_partition_columns`` the partition columns are kept out of
        reads: they only decide the layout (for example a day derived from a
        timestamp column), so readers see the table's own columns.
        """
        self.create_schema(name)
        current = self.manifest(name)
        version = 0 if current is None else current.version + 1
        tag = self._new_tag(version)
        partition_by = list(partition_by or [])
        if partition_by:
            dirs = self._write_partitioned(name, df, partition_by, tag)
        else:
            path = f"{self.resolve(name)}/data-{tag}"
            df.write.parquet(path)
            dirs = {"": path}
        if callable(props):
            try:
                props = props()
            except BaseException:
                for path in dirs.values():
                    fs.delete_tree(self.spark, path)
                raise
        merged_props = dict(current.props) if current else {}
        merged_props.update(props or {})
        return self._commit(
            name,
            Manifest(
                version, _nullable(df.schema), dirs, partition_by, merged_props,
                list(partition_by) if hide_partition_columns else [],
            ),
        )

    def append(self, name: str, df: DataFrame, props: dict | None = None) -> Manifest:
        """Add ``df``'s rows as new files; the stored schema widens to take new columns.

        Every 16 appended folders are merged into one, every 16 of those into a
        larger one, and so on. So a table of n appends has about log(n) folders
        to list, and each row is rewritten that often at most.
        """
        self.create_schema(name)
        current = self.manifest(name)
        if current is None:
            return self.overwrite(name, df, props=props)
        if current.partition_by:
            raise ValueError("append is for unpartitioned tables")
        version = current.version + 1
        tag = self._new_tag(version)
        path = f"{self.resolve(name)}/data-{tag}"
        schema = merge_schemas(current.schema, _nullable(df.schema))
        conform(df, schema).write.parquet(path)
        dirs = dict(current.dirs)
        dirs[tag] = path
        level = 0
        while len(full := [t for t in dirs if t and t.count("+") == level]) >= _MERGED_FOLDERS:
            merged = f"{self._new_tag(version)}{'+' * (level + 1)}"
            small = self.spark.read.schema(schema).parquet(*(dirs.pop(t) for t in full))
            dirs[merged] = f"{self.resolve(name)}/data-{merged}"
            small.hint("rebalance").write.parquet(dirs[merged])
            level += 1
        merged_props = dict(current.props)
        merged_props.update(props or {})
        return self._commit(name, Manifest(version, schema, dirs, [], merged_props))

    def replace_partitions(
        self, name: str, df: DataFrame, props: dict | None = None
    ) -> Manifest:
        """Write ``df`` as the new content of the partitions its rows fall in.

        Partitions holding no row of ``df`` keep their directories.
        """
        current = self.manifest(name)
        if current is None or not current.partition_by:
            raise ValueError(f"{name} is not a partitioned table")
        version = current.version + 1
        tag = self._new_tag(version)
        written = self._write_partitioned(name, df, current.partition_by, tag)
        dirs = dict(current.dirs)
        dirs.update(written)
        merged_props = dict(current.props)
        merged_props.update(props or {})
        return self._commit(
            name, Manifest(version, current.schema, dirs, current.partition_by, merged_props, current.hidden)
        )

    def set_props(self, name: str, props: dict) -> Manifest:
        """Commit a new version with the same data and updated properties."""
        current = self.manifest(name)
        if current is None:
            raise LookupError(name)
        merged = dict(current.props)
        merged.update(props)
        return self._commit(
            name,
            Manifest(
                current.version + 1, current.schema, current.dirs, current.partition_by, merged, current.hidden
            ),
        )

    def attach(self, name: str, path: str, props: dict | None = None) -> Manifest:
        """Register existing Parquet data as version 0 of a table, without copying it."""
        if self.exists(name):
            raise FileExistsError(name)
        self.create_schema(name)
        schema = _nullable(self.spark.read.parquet(path).schema)
        return self._commit(name, Manifest(0, schema, {"": path}, [], dict(props or {})))


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
