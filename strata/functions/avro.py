"""Registry-framed Avro message values.

A framed value is one zero byte, a four-byte big-endian schema id, then the
Avro binary body. The frame is split with native expressions. The body is
decoded on the executors, batch by batch through Arrow, with the writer
schema of its id resolved to a reader schema by field name (reader defaults
fill fields the writer lacks). Spark's own Avro module is not used where it is
present, because it accepts bytes left after the record: a message decodes
alike on every cluster.
"""

from __future__ import annotations

import json
import struct as _struct

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import ship_package

# -- the frame --------------------------------------------------------------


def frame_magic(value: Column) -> Column:
    return F.substring(value, 1, 1)


def frame_schema_id(value: Column) -> Column:
    """The big-endian id in bytes 2 to 5, null when the value is shorter than 5 bytes."""
    return F.when(
        F.length(value) >= 5, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    )


def frame_outcome_precheck(value: Column, known_ids: list[int]) -> Column:
    """Outcome decided from the frame alone, or null when the body must be decoded."""
    return (
        F.when(value.isNull(), "null_value")
        .when(frame_magic(value) != F.lit(bytes([0])), "bad_magic")
        .when(F.length(value) < 5, "short_frame")
        .when(~frame_schema_id(value).isin(known_ids), "unknown_schema")
    )


# -- schemas ----------------------------------------------------------------

_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


def _named(schema, names: dict, namespace: str | None = None):
    """Resolve named-type references and collect named types of a parsed schema."""
    if isinstance(schema, str):
        if schema in _PRIMITIVES:
            return schema
        full = schema if "." in schema or not namespace else f"{namespace}.{schema}"
        return names.get(full) or names.get(schema) or schema
    if isinstance(schema, list):
        return [_named(s, names, namespace) for s in schema]
    t = schema.get("type")
    if t in ("record", "enum", "fixed"):
        ns = schema.get("namespace", namespace)
        name = schema["name"]
        full = name if "." in name or not ns else f"{ns}.{name}"
        names[full] = schema
        names[name] = schema
        if t == "record":
            for f in schema["fields"]:
                f["type"] = _named(f["type"], names, ns)
        return schema
    if t == "array":
        schema["items"] = _named(schema["items"], names, namespace)
    elif t == "map":
        schema["values"] = _named(schema["values"], names, namespace)
    return schema


def parse_schema(text: str):
    return _named(json.loads(text), {})


def _type_name(s) -> str:
    if isinstance(s, str):
        return s
    if isinstance(s, list):
        return "union"
    return s["type"] if isinstance(s["type"], str) else _type_name(s["type"])


def spark_type(schema) -> T.DataType:
    """The Spark type a decoded value takes (logical timestamps stay epoch numbers here)."""
    if isinstance(schema, list):
        branches = [b for b in schema if _type_name(b) != "null"]
        if len(branches) == 1:
            return spark_type(branches[0])
        return T.StringType()
    t = _type_name(schema)
    if isinstance(schema, dict) and isinstance(schema.get("type"), dict):
        return spark_type(schema["type"])
    if t == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"])) for f in schema["fields"]])
    if t == "array":
        return T.ArrayType(spark_type(schema["items"]))
    if t == "map":
        return T.MapType(T.StringType(), spark_type(schema["values"]))
    return {
        "null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(),
        "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
        "bytes": T.BinaryType(), "string": T.StringType(), "enum": T.StringType(),
        "fixed": T.BinaryType(),
    }[t]


def logical_type(schema) -> str | None:
    if isinstance(schema, dict):
        return schema.get("logicalType")
    if isinstance(schema, list):
        branches = [b for b in schema if _type_name(b) != "null"]
        if len(branches) == 1:
            return logical_type(branches[0])
    return None


# -- binary decoding --------------------------------------------------------


class AvroDecodeError(ValueError):
    pass


class _Reader:
    __slots__ = ("buf", "pos")

    def __init__(self, buf: bytes, pos: int = 0):
        self.buf = buf
        self.pos = pos

    def take(self, n: int) -> bytes:
        end = self.pos + n
        if n < 0 or end > len(self.buf):
            raise AvroDecodeError("body ends early")
        out = self.buf[self.pos : end]
        self.pos = end
        return out

    def long(self) -> int:
        shift = 0
        acc = 0
        while True:
            if self.pos >= len(self.buf):
                raise AvroDecodeError("body ends early")
            b = self.buf[self.pos]
            self.pos += 1
            acc |= (b & 0x7F) << shift
            if not b & 0x80:
                break
            shift += 7
            if shift > 63:
                raise AvroDecodeError("varint too long")
        return (acc >> 1) ^ -(acc & 1)


def _read(r: _Reader, writer, reader):
    """Read one value written with ``writer`` and shape it as ``reader`` expects."""
    wt = _type_name(writer)
    if wt == "union":
        idx = r.long()
        if idx < 0 or idx >= len(writer):
            raise AvroDecodeError("bad union branch")
        branch = writer[idx]
        if reader is not None and _type_name(reader) == "union":
            target = _match_branch(branch, reader)
            return _read(r, branch, target)
        return _read(r, branch, reader)
    if reader is not None and _type_name(reader) == "union":
        return _read(r, writer, _match_branch(writer, reader))
    if isinstance(writer, dict) and isinstance(writer.get("type"), (dict, list)):
        return _read(r, writer["type"], reader)
    if wt == "null":
        return None
    if wt == "boolean":
        return r.take(1) != b"\x00"
    if wt in ("int", "long"):
        v = r.long()
        rt = _type_name(reader) if reader is not None else wt
        return float(v) if rt in ("float", "double") else v
    if wt == "float":
        return _struct.unpack("<f", r.take(4))[0]
    if wt == "double":
        return _struct.unpack("<d", r.take(8))[0]
    if wt in ("bytes", "string"):
        raw = r.take(r.long())
        rt = _type_name(reader) if reader is not None else wt
        if rt == "string":
            try:
                return raw.decode("utf-8")
            except UnicodeDecodeError as e:
                raise AvroDecodeError("bad utf-8") from e
        return bytes(raw)
    if wt == "fixed":
        return bytes(r.take(writer["size"]))
    if wt == "enum":
        i = r.long()
        symbols = writer["symbols"]
        if i < 0 or i >= len(symbols):
            raise AvroDecodeError("bad enum index")
        sym = symbols[i]
        if reader is not None and isinstance(reader, dict) and reader.get("type") == "enum":
            if sym not in reader["symbols"]:
                if "default" in reader:
                    return reader["default"]
                raise AvroDecodeError("enum symbol unknown to reader")
        return sym
    if wt == "array":
        items_r = reader["items"] if isinstance(reader, dict) and reader.get("type") == "array" else None
        out = []
        while True:
            n = r.long()
            if n == 0:
                break
            if n < 0:
                n = -n
                r.long()
            for _ in range(n):
                out.append(_read(r, writer["items"], items_r))
        return out
    if wt == "map":
        values_r = reader["values"] if isinstance(reader, dict) and reader.get("type") == "map" else None
        out = {}
        while True:
            n = r.long()
            if n == 0:
                break
            if n < 0:
                n = -n
                r.long()
            for _ in range(n):
                k = r.take(r.long()).decode("utf-8")
                out[k] = _read(r, writer["values"], values_r)
        return out
    if wt == "record":
        reader_fields = {f["name"]: f for f in reader["fields"]} if isinstance(reader, dict) and reader.get("type") == "record" else {}
        got = {}
        for f in writer["fields"]:
            rf = reader_fields.get(f["name"])
            value = _read(r, f["type"], rf["type"] if rf else None)
            if rf is not None:
                got[f["name"]] = value
        if reader_fields:
            for name, rf in reader_fields.items():
                if name not in got:
                    if "default" not in rf:
                        raise AvroDecodeError(f"reader field {name} has no default")
                    got[name] = _default(rf["default"], rf["type"])
            return {f["name"]: got[f["name"]] for f in reader["fields"]}
        return got
    raise AvroDecodeError(f"unsupported type {wt}")


def _default(value, schema):
    if isinstance(schema, list):
        schema = schema[0]
    t = _type_name(schema)
    if t == "array":
        return list(value or [])
    if t == "map":
        return dict(value or {})
    return value


def _match_branch(writer_branch, reader_union):
    wt = _type_name(writer_branch)
    for b in reader_union:
        if _type_name(b) == wt:
            return b
    promotions = {"int": ("long", "float", "double"), "long": ("float", "double"),
                  "float": ("double",), "string": ("bytes",), "bytes": ("string",)}
    for b in reader_union:
        if _type_name(b) in promotions.get(wt, ()):
            return b
    raise AvroDecodeError("no matching union branch")


def decode_body(body: bytes, writer, reader):
    """Decode a whole body; trailing bytes count as an error."""
    r = _Reader(body)
    value = _read(r, writer, reader)
    if r.pos != len(body):
        raise AvroDecodeError("trailing bytes after the value")
    return value


# -- the Spark job ----------------------------------------------------------


def decode_registry_frames(
    df: DataFrame,
    value_col: str,
    writer_schemas: dict[int, str],
    reader_schema: str,
    mode: str = "PERMISSIVE",
    out_col: str = "payload",
) -> DataFrame:
    """Add ``out_col``: the reader-schema record decoded from each framed value.

    In ``PERMISSIVE`` mode a value that is null, badly framed, of an unknown
    id or not fully decodable gives a null record; in ``FAILFAST`` mode it
    fails the job. Logical timestamp and date fields become Spark timestamps
    and dates.
    """
    if mode not in ("PERMISSIVE", "FAILFAST"):
        raise ValueError(f"unknown decode mode {mode!r}")
    ship_package(df.sparkSession)
    reader = parse_schema(reader_schema)
    raw_type = T.StructType([*spark_type(reader).fields, T.StructField("__decoded", T.BooleanType())])
    writers_text = {int(k): v for k, v in writer_schemas.items()}
    failfast = mode == "FAILFAST"

    @F.pandas_udf(raw_type)
    def decode(values: pd.Series) -> pd.DataFrame:
        rdr = parse_schema(reader_schema)
        writers = {k: parse_schema(v) for k, v in writers_text.items()}
        names = [f["name"] for f in rdr["fields"]]
        rows = []
        for v in values:
            rec = None
            try:
                if v is None:
                    raise AvroDecodeError("null value")
                b = bytes(v)
                if len(b) < 5 or b[0] != 0:
                    raise AvroDecodeError("bad frame")
                sid = int.from_bytes(b[1:5], "big")
                if sid not in writers:
                    raise AvroDecodeError(f"unknown schema id {sid}")
                rec = decode_body(b[5:], writers[sid], rdr)
            except AvroDecodeError as e:
                if failfast:
                    raise AvroDecodeError(f"undecodable message value: {e}") from e
                rec = None
            rows.append(rec)
        out = pd.DataFrame({n: [None if r is None else r[n] for r in rows] for n in names})
        out["__decoded"] = [r is not None for r in rows]
        return out

    raw = decode(F.col(value_col))
    decoded = df.withColumn(out_col, F.when(raw["__decoded"], raw.dropFields("__decoded")))
    fixes = {}
    for f in reader["fields"]:
        lt = logical_type(f["type"])
        c = F.col(f"{out_col}.{f['name']}")
        if lt == "timestamp-micros":
            fixes[f["name"]] = F.timestamp_micros(c)
        elif lt == "timestamp-millis":
            fixes[f["name"]] = F.timestamp_millis(c)
        elif lt == "date":
            fixes[f["name"]] = F.date_from_unix_date(c)
    if fixes:
        record = F.col(out_col)
        for name, fixed in fixes.items():
            record = record.withField(name, fixed)
        decoded = decoded.withColumn(out_col, F.when(F.col(out_col).isNotNull(), record))
    return decoded


def is_decodable(writer_schemas: dict[int, str]):
    """A pandas UDF returning, per framed value, whether its body decodes fully with its id's schema."""
    writers_text = {int(k): v for k, v in writer_schemas.items()}

    @F.pandas_udf(T.BooleanType())
    def decodable(values: pd.Series) -> pd.Series:
        writers = {k: parse_schema(v) for k, v in writers_text.items()}
        out = []
        for v in values:
            ok = False
            if v is not None:
                b = bytes(v)
                if len(b) >= 5 and b[0] == 0:
                    sid = int.from_bytes(b[1:5], "big")
                    if sid in writers:
                        try:
                            decode_body(b[5:], writers[sid], None)
                            ok = True
                        except AvroDecodeError:
                            ok = False
            out.append(ok)
        return pd.Series(out, dtype=bool)

    return decodable


# -- compatibility ----------------------------------------------------------

_PROMOTIONS = {
    "int": {"long", "float", "double"},
    "long": {"float", "double"},
    "float": {"double"},
    "string": {"bytes"},
    "bytes": {"string"},
}


def can_read(reader_text: str, writer_text: str) -> bool:
    """Whether data written with one record schema can be read with another.

    Every reader field missing from the writer needs a default; shared fields
    need the same type or an allowed promotion; written enum symbols must be
    known to the reader.
    """
    return _compatible(parse_schema(reader_text), parse_schema(writer_text))


def _compatible(reader, writer) -> bool:
    rt, wt = _type_name(reader), _type_name(writer)
    if isinstance(reader, dict) and isinstance(reader.get("type"), (dict, list)):
        return _compatible(reader["type"], writer)
    if isinstance(writer, dict) and isinstance(writer.get("type"), (dict, list)):
        return _compatible(reader, writer["type"])
    if wt == "union":
        return all(_compatible(reader, b) for b in writer)
    if rt == "union":
        return any(_compatible(b, writer) for b in reader)
    if rt != wt:
        return rt in _PROMOTIONS.get(wt, set())
    if rt == "record":
        wf = {f["name"]: f for f in writer["fields"]}
        for f in reader["fields"]:
            w = wf.get(f["name"])
            if w is None:
                if "default" not in f:
                    return False
            elif not _compatible(f["type"], w["type"]):
                return False
        return True
    if rt == "enum":
        return set(writer["symbols"]) <= set(reader["symbols"])
    if rt == "array":
        return _compatible(reader["items"], writer["items"])
    if rt == "map":
        return _compatible(reader["values"], writer["values"])
    if rt == "fixed":
        return reader.get("size") == writer.get("size")
    return True
