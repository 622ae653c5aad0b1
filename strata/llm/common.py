"""Pieces that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.session import run_dir

# A word is a run of characters other than ASCII white space. On UTF-8 bytes
# this is what ``bytes.split()`` returns.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Later steps read the files instead of repeating the work, and a lost
    executor costs only the tasks it ran.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(id_col: Column, remainder_of: int) -> Column:
    """Fold of a row: CRC-32 of its id written as text, modulo ``remainder_of``; a null id counts as empty text."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % remainder_of


def map_texts(df: DataFrame, text_col: str, schema: str, fn: Callable[[list[bytes]], dict[str, list]]) -> DataFrame:
    """Replace a text column by columns computed from it, a batch of rows at a time.

    ``fn`` takes the UTF-8 texts of a batch (empty bytes for null) and returns
    one list per column of ``schema``. The other columns of ``df`` pass
    through, but for those that a computed column of the same name replaces.
    """
    made = StructType.fromDDL(schema)
    rest = df.drop(text_col, *made.names)
    names = [*rest.columns, *made.names]
    kinds = list(to_arrow_schema(made).types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = fn([t or b"" for t in batch.column(0).to_pylist()])
            arrays = [pa.array(columns[c], type=k) for c, k in zip(made.names, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *arrays], names=names)

    out = StructType([*rest.schema.fields, *made.fields])
    return df.select(F.col(text_col).cast("binary"), *rest.columns).mapInArrow(run, out)


# A key filter holds at most this many bits (64 MB).
MAX_FILTER_BITS = 1 << 29


def key_filter(keys: DataFrame, bits_per_key: int = 16) -> Callable[[np.ndarray], np.ndarray]:
    """A test for tasks: may these 64-bit hashes be among the values of the one column of ``keys``?

    It never misses one. It wrongly admits about one in ``bits_per_key`` others or
    fewer, until the bitmap has its full size: with 16 bits at 32 million values. A longer list fills it more.
    """
    h = F.col(keys.columns[0])
    pages = min(keys.count() * bits_per_key // 32768 + 1, MAX_FILTER_BITS // 32768)
    bits = pages * 32768
    place = F.pmod(h, F.lit(bits)) + 1
    found = keys.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marked")).collect()
    bitmap = np.zeros((pages, 4096), np.uint8)
    for row in found:
        bitmap[row.page - 1] = np.frombuffer(row.marked, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def may_hold(hashes: np.ndarray) -> np.ndarray:
        at = hashes % bits
        return (shared.value[at >> 3] >> (at & 7)) & 1 == 1

    return may_hold
