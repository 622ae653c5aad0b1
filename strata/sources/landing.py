"""Landing folders of JSON, CSV, Parquet and XML files as streaming sources.

Each bronze spec reads its landing folder with Spark's file source under a
schema kept between runs: for CSV, Parquet and XML the schema is inferred
from the landed files, merged into the stored one so it only ever widens, and
then fixed for the stream. JSON files are opened once: their lines are kept
together, learned from and loaded from there. CSV files are streamed as text lines too, and
each file's own header says which column a field belongs to. Files are taken
once each, tracked by the stream's checkpoint.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import merge_schemas

CORRUPT_COLUMN = "_corrupt_record"


@dataclass(frozen=True)
class Locations:
    """Where spec paths and topics live.

    ``landing_root`` prefixes the specs' absolute source paths (empty on a
    cluster whose specs hold full URIs). ``topic_files`` maps a topic name to
    a folder and a pattern of the files of stored messages in it, or of folders
    of such files, replayed instead of reading a broker; ``bootstrap_servers`` is used for the other topics.
    """

    landing_root: str = ""
    topic_files: dict = field(default_factory=dict, hash=False)
    bootstrap_servers: str | None = None

    def path(self, spec_path: str) -> str:
        if not self.landing_root:
            return spec_path
        return self.landing_root.rstrip("/") + "/" + spec_path.lstrip("/")


def source_file_column(locations: Locations) -> Column:
    """The landed file's path as the spec names it (the landing root removed)."""
    path = F.col("_metadata.file_path")
    if not locations.landing_root:
        return path
    root = re.sub("^file:(//)?(?=/)", "", locations.landing_root.rstrip("/"))
    pattern = "^(file:)?(//)?" + re.escape(root)
    return F.regexp_replace(path, pattern, "")


# -- schema inference --------------------------------------------------------
# A file stream forgets and skips files that are older than the newest one by more
# than this age, a week by default. Producers send files with old dates, so no
# file may ever be too old.
STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# JSON files up to this size are read as one value.
WHOLE_FILE_BYTES = 1 << 20
_KEPT = "line string, source_file string, file_path string"


def row_tag(spec) -> str:
    """The element that holds one record of an XML spec's files."""
    return (spec.options or {}).get("row_tag", "record")


def reader_options(fmt: str, spec) -> dict:
    if fmt == "json":
        return {"inferTimestamp": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    if fmt == "csv":
        return {"header": "true", "sep": spec.effective_separator, "mode": "PERMISSIVE"}
    if fmt == "xml":
        # attributes are columns like elements, and text is kept as it stands
        return {"rowTag": row_tag(spec), "attributePrefix": "", "ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    return {}


def infer_records(records: DataFrame, column: str, fmt: str, options: dict) -> T.StructType:
    """Infer the schema of JSON or XML records already in a DataFrame, on the JVM.

    Uses the same inference as reading files of the format (fields sorted by
    name, number with text becomes text, ISO date-time text becomes timestamp),
    so a stream that reads landing files as text can infer from what it holds.
    """
    spark = records.sparkSession
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    # Dataset.as(Encoder) turns the one text column into a Dataset[String]
    text = getattr(records.select(F.col(column).cast("string"))._jdf, "as")(encoder)
    reader = spark._jsparkSession.read()
    for k, v in options.items():
        reader = reader.option(k, v)
    schema = T.StructType.fromJson(json.loads(getattr(reader, fmt)(text).schema().json()))
    return T.StructType([f for f in schema.fields if f.name != CORRUPT_COLUMN])


def xml_record_stream(spark: SparkSession, path: str, locations: Locations, max_bytes: int, tag: str) -> DataFrame:
    """Landing XML files as a stream of single records with the file each came from.

    Files are cut at the records' end tags, so a record without one spoils
    neither the rest of its file nor the record that follows it: it comes as it is, cut short.
    """
    end = f"</{tag}>"
    texts = spark.readStream.format("text").options(**STREAM_OPTIONS, maxBytesPerTrigger=str(max_bytes), lineSep=end).load(path)
    # what stands before the first start tag lies between records; only the last record ends here
    pieces = F.split("value", rf"<{re.escape(tag)}(?=[\s>])")
    found = texts.select(F.posexplode(pieces).alias("at", "piece"), F.size(pieces).alias("n"), source_file_column(locations).alias("source_file")).where("at > 0")
    return found.select(F.concat(F.lit(f"<{tag}"), "piece", F.when(F.col("at") == F.col("n") - 1, end).otherwise("")).alias("line"), "source_file")


def json_file_stream(spark: SparkSession, path: str, locations: Locations, max_bytes: int) -> DataFrame:
    """Landing JSON files as a stream of ``source_file, content``, or of ``source_file, file_path`` where ``keep_lines`` reads the file.

    Landing files are small and many. Read as one value each they take a tenth of
    the time that Spark's line reader needs to open them. Large files, and those whose
    names may stand for compressed ones, are left to the line reader.
    """
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).options(**STREAM_OPTIONS, maxBytesPerTrigger=str(max_bytes)).load(path)
    whole = (F.col("_metadata.file_size") <= WHOLE_FILE_BYTES) & F.col("_metadata.file_name").rlike(r"\.(json|jsonl|ndjson)$")
    source = source_file_column(locations).alias("source_file")
    # both parts come from one source, so the folder is listed once
    return files.where(whole).select(source, "content", F.lit(None).cast("string").alias("file_path")).union(
        files.where(~whole).select(source, F.lit(None).cast("binary"), "path")
    )


def keep_lines(files: DataFrame, folder: str, locations: Locations) -> DataFrame:
    """Write the lines of a batch of ``json_file_stream`` to a new folder, as ``line, source_file``, and read them from there.

    Lines end as in Spark's text files; empty ones are left out.
    """
    # one character stands for each byte, so bytes that are no valid text stay as they are
    text = F.regexp_replace(F.decode("content", "ISO-8859-1"), "^\u00ef\u00bb\u00bf", "")
    lines = files.select("source_file", "file_path", F.explode_outer(F.split(text, "\r\n|\r|\n")).alias("text"))
    lines = lines.select(F.encode("text", "ISO-8859-1").cast("string").alias("line"), "source_file", "file_path")
    lines.where("file_path is not null or line != ''").write.parquet(folder)
    # a batch is limited in bytes, so it has few large files
    exact = F.regexp_replace("file_path", r"([\\{}\[\]*?])", r"\\$1")
    others = [r[0] for r in files.sparkSession.read.schema(_KEPT).parquet(folder).where("file_path is not null").select(exact).collect()]
    if others:
        kept = files.sparkSession.read.text(others).select(F.col("value").alias("line"), source_file_column(locations).alias("source_file"))
        kept.where("line != ''").write.mode("append").parquet(folder)
    return kept_lines(files.sparkSession, folder)


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that ``keep_lines`` wrote."""
    return spark.read.schema(_KEPT).parquet(folder).where("file_path is null").drop("file_path")


# -- delimited files ---------------------------------------------------------
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def infer_delimited_columns(lines: DataFrame) -> DataFrame:
    """Per folder, column names in first-seen order with their inferred types.

    ``lines`` has ``folder, sep, file_path, modified_at, line_no, line``.
    Returns ``folder, column, ordinal, data_type``.
    """
    stripped = lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
    headers = stripped.where((F.col("line_no") == 0) & (F.col("line") != "")).select(
        "folder", "file_path", "modified_at",
        F.posexplode(_split_by(F.col("line"), F.col("sep"))).alias("pos", "column"),
    )
    # first-seen order: files by modification time then path, names by position;
    # aggregated per (folder, column) first, so only one row per column is ranked
    first_seen = headers.groupBy("folder", "column").agg(
        F.min(F.struct("modified_at", "file_path", "pos")).alias("first")
    )
    ordinal = F.row_number().over(
        Window.partitionBy("folder").orderBy("first.modified_at", "first.file_path", "first.pos")
    )
    names = first_seen.select("folder", "column", ordinal.cast("int").alias("ordinal"))

    data = stripped.where((F.col("line_no") > 0) & (F.col("line") != "")).select(
        "folder", "file_path", F.posexplode(_split_by(F.col("line"), F.col("sep"))).alias("pos", "value")
    )
    named = data.join(headers.select("file_path", "pos", "column"), on=["file_path", "pos"], how="inner")
    v = F.col("value")
    nonempty = v != ""
    stats = named.groupBy("folder", "column").agg(
        F.count_if(nonempty).alias("n"),
        F.count_if(nonempty & ~v.rlike(WHOLE_NUMBER)).alias("not_whole"),
        F.count_if(nonempty & ~v.rlike(DECIMAL_NUMBER)).alias("not_decimal"),
        F.count_if(nonempty & ~v.rlike(TIMESTAMP_TEXT)).alias("not_timestamp"),
    )
    data_type = (
        F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, "string")
        .when(F.col("not_whole") == 0, "bigint")
        .when(F.col("not_decimal") == 0, "double")
        .when(F.col("not_timestamp") == 0, "timestamp")
        .otherwise("string")
    )
    return names.join(stats, on=["folder", "column"], how="left").select(
        "folder", "column", "ordinal", data_type.alias("data_type")
    )


def _split_by(line: Column, sep: Column) -> Column:
    """Split on a per-row separator outside double quotes, then unquote each field."""
    pattern = F.concat(
        F.regexp_replace(sep, r"([\\^$.|?*+()\[\]{}])", r"\\$1"),
        F.lit(r'(?=(?:[^"]*"[^"]*")*[^"]*$)'),
    )
    parts = F.split(line, pattern, -1)
    return F.transform(
        parts,
        lambda p: F.when(
            p.rlike(r'^".*"$'), F.regexp_replace(p.substr(F.lit(2), F.length(p) - 2), '""', '"')
        ).otherwise(p),
    )


_TYPE_BY_NAME = {"bigint": T.LongType(), "double": T.DoubleType(), "timestamp": T.TimestampType(), "string": T.StringType()}


def columns_to_schema(rows) -> T.StructType:
    """A schema from ``(column, ordinal, data_type)`` rows of one or more folders.

    Columns keep their first ordinal; a column typed differently across
    folders becomes string.
    """
    best: dict[str, tuple[int, str]] = {}
    for column, ordinal, data_type in rows:
        if column in best:
            o, t = best[column]
            best[column] = (min(o, ordinal), t if t == data_type else "string")
        else:
            best[column] = (ordinal, data_type)
    ordered = sorted(best.items(), key=lambda kv: kv[1][0])
    return T.StructType([T.StructField(c, _TYPE_BY_NAME[t], True) for c, (_, t) in ordered])


def csv_line_stream(spark: SparkSession, path: str, locations: Locations, max_bytes: int) -> DataFrame:
    """Landing CSV files as a stream of text lines with the file and the place in it each came from."""
    lines = spark.readStream.format("text").options(**STREAM_OPTIONS, maxBytesPerTrigger=str(max_bytes)).load(path)
    return lines.select(
        F.col("value").alias("line"), source_file_column(locations).alias("source_file"),
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def csv_cells(lines: DataFrame, sep: str) -> tuple[DataFrame, DataFrame]:
    """The headers and the data rows of a batch of ``csv_line_stream``, split into fields.

    A file may be cut into any number of pieces: headers have ``of_file,
    modified_at, names``, rows have ``source_file, names, cells`` with the names
    of their own file's header. Blank lines are skipped.
    """
    # a file's first block is read in order by one task, so its least row number is the header
    numbered = lines.withColumn("row", F.monotonically_increasing_id()).where(~F.col("line").rlike(r"^\s*$"))
    top = numbered.where("block_start = 0").groupBy("file_path").agg(F.min(F.struct("row", "line", "modified_at")).alias("top"))
    top = top.select(F.col("file_path").alias("of_file"), F.col("top.row").alias("top_row"), F.col("top.line").alias("header"), "top.modified_at")
    width = top.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(sep), F.lit(""))))).first()[0]
    fields = ", ".join(f"c{i} string" for i in range((width or 0) // len(sep) + 1))

    def split(line: Column) -> Column:
        parsed = F.from_csv(line, fields, {"sep": sep, "mode": "PERMISSIVE"})
        return F.array(*(parsed[name.split()[0]] for name in fields.split(", ")))

    top = top.withColumn("names", split(F.col("header"))).drop("header")
    rows = numbered.drop("modified_at").join(top, F.col("file_path") == F.col("of_file")).where("row != top_row")
    return top.select("of_file", "modified_at", "names"), rows.select("source_file", "names", split(F.col("line")).alias("cells"))


def parse_csv_lines(lines: DataFrame, schema: T.StructType, sep: str) -> DataFrame:
    """Rows of a batch of ``csv_line_stream``, each field placed by its own file's header.

    Columns of ``schema`` that a file lacks are null in its rows, as are values
    that do not fit the column's type. Of a name that a header repeats, the
    first column counts.
    """
    _, rows = csv_cells(lines, sep)

    def cell(field: T.StructField) -> Column:
        place = F.array_position("names", F.lit(field.name)).cast("int")
        return F.when(place > 0, F.get("cells", place - 1)).try_cast(field.dataType).alias(field.name)

    return rows.select(*(cell(f) for f in schema.fields if f.name != "source_file"), "source_file")


# -- streams -----------------------------------------------------------------
def landing_stream(
    spark: SparkSession, fmt: str, path: str, schema: T.StructType, spec, locations: Locations, max_bytes: int
) -> DataFrame:
    """A streaming DataFrame of the landing folder with a fixed schema plus ``source_file``."""
    reader = (
        spark.readStream.format(fmt)
        .schema(schema)
        .options(**reader_options(fmt, spec), **STREAM_OPTIONS, maxBytesPerTrigger=str(max_bytes))
    )
    df = reader.load(path)
    if "source_file" in schema.fieldNames():
        return df
    return df.withColumn("source_file", source_file_column(locations))


def widen(stored: T.StructType | None, inferred: T.StructType) -> T.StructType:
    return inferred if stored is None else merge_schemas(stored, inferred)


def combine_schemas(schemas: list[T.StructType]) -> T.StructType:
    """One schema for files inferred separately: fields by first appearance, a field
    typed differently in two places becomes string (structs merge field by field)."""

    def unify(a: T.DataType, b: T.DataType) -> T.DataType:
        if a == b:
            return a
        if isinstance(a, T.StructType) and isinstance(b, T.StructType):
            return combine_schemas([a, b])
        numeric = (T.LongType, T.DoubleType)
        if isinstance(a, numeric) and isinstance(b, numeric):
            return T.DoubleType()
        return T.StringType()

    fields: dict[str, T.DataType] = {}
    for s in schemas:
        for f in s.fields:
            fields[f.name] = unify(fields[f.name], f.dataType) if f.name in fields else f.dataType
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])
