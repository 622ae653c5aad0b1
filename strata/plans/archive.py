"""Landed lines packed into few large files a day, so that a reload need not open every landing file.

The archive is a table divided by source and UTC day of the file's
modification. A run adds the files that are not in it yet and rewrites only the days they fall in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.timefns import utc_day
from strata.session import session_settings
from strata.sources.tables import TableStore

_LINE = ["source", "file_path", "modified_at", "line_no", "line"]
_FILE = ["source", "file_path", "modified_at"]
_DAY = ["source", "day"]
# A day goes to one task and so to one file, unless its lines take more than this when compressed.
_TASK_BYTES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB"}


def _text_bytes() -> Column:
    return F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).cast("long")


def _matching(df: DataFrame, others: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Semi or anti join on columns that may be null."""
    keys = others.select(*(F.col(c).alias(f"other_{c}") for c in columns)).distinct()
    return df.join(keys, reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in columns)), how)


def _contents(lines: DataFrame) -> tuple:
    """Number of lines and a sum of their hashes, equal for equal lines in any order, repeats included."""
    return tuple(lines.agg(F.count("*"), F.sum(F.xxhash64(*_LINE).cast("decimal(38,0)"))).first())


def archive_lines(store: TableStore, table: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Archive the landed lines of each source (``file_path, modified_at, line_no, line``) and return the manifest.

    Blank and repeated lines are kept. The manifest is counted from the archive
    as written: per source and day its files, lines, bytes of text and archive
    files. Raises if the archive lacks a landed line. A landed file is taken to
    be complete and never changed; it may be removed once it is archived.
    """
    landed = reduce(DataFrame.unionAll, (df.withColumn("source", F.lit(name)).select(_LINE) for name, df in sources.items()))
    landed = landed.withColumn("day", utc_day("modified_at"))
    with session_settings(store.spark, _TASK_BYTES):
        if not store.exists(table):
            store.overwrite(table, landed, partition_by=_DAY)
        else:
            archived = store.read(table).select(landed.columns)
            new = _matching(landed, archived, _FILE, "left_anti")
            if not new.isEmpty():
                store.replace_partitions(table, new.unionAll(_matching(archived, new, _DAY, "left_semi")))

    written = store.read(table)
    if _contents(_matching(written, landed, _FILE, "left_semi")) != _contents(landed):
        raise RuntimeError(f"{table} does not hold exactly the landed lines")
    return written.withColumn("archive_file", F.input_file_name()).groupBy(_DAY).agg(
        F.count_distinct("file_path").alias("files"),
        F.count("*").alias("lines"),
        _text_bytes().alias("bytes"),
        F.count_distinct("archive_file").alias("archive_files"),
    )
