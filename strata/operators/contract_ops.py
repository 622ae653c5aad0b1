"""Operators that turn bronze rows into silver rows under a data contract.

Each is a DataFrame-to-DataFrame function built from native expressions, so
the whole chain collapses into a few projections around one shuffle.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import text
from strata.specs import ColumnMapping, DataContract

_ROW_NUMBER = "__strata_rn"


class CastError(ValueError):
    """Raised when strict casting meets a value that does not convert."""


# -- casting ---------------------------------------------------------------
def convert(c: Column, source_type: T.DataType, target: T.DataType) -> Column:
    """Convert a column to ``target``; a value that does not convert becomes null.

    Text to a number accepts surrounding ASCII white space; floating types
    also accept decimal, exponent, NaN and infinity literals. Everything else
    goes through Spark's ``try_cast``.
    """
    if source_type == target:
        return c
    if isinstance(source_type, T.StringType):
        if isinstance(target, (T.DoubleType, T.FloatType)):
            parsed = text.parse_double(c)
            return parsed if isinstance(target, T.DoubleType) else parsed.cast("float")
        if isinstance(target, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return text.parse_integer(c, target.simpleString())
    return c.try_cast(target)


def _source_type(df: DataFrame, source_column: str) -> T.DataType:
    return df.select(F.col(source_column)).schema.fields[0].dataType


def mapped_column(df: DataFrame, m: ColumnMapping) -> tuple[Column, Column | None]:
    """The destination expression of one mapping and, when it casts, its failure test."""
    src = F.col(m.source_column)
    if not m.cast or m.spark_type is None:
        return src.alias(m.destination_column), None
    src_type = _source_type(df, m.source_column)
    converted = convert(src, src_type, m.spark_type)
    failed = None if src_type == m.spark_type else (src.isNotNull() & converted.isNull())
    return converted.alias(m.destination_column), failed


def map_columns(df: DataFrame, contract: DataContract) -> DataFrame:
    """Select, rename, cast and order the mapped columns, dropping all others.

    Dotted source names reach into structs. Casts are lenient here: values that
    do not convert become null. Use ``cast_failures`` to enforce strict casts.
    """
    return df.select(*[mapped_column(df, m)[0] for m in contract.column_mapping])


def cast_failure_flags(df: DataFrame, contract: DataContract) -> dict[str, Column]:
    """Per casting destination column, a boolean that is true where the cast fails."""
    flags = {}
    for m in contract.column_mapping:
        _, failed = mapped_column(df, m)
        if failed is not None:
            flags[m.destination_column] = failed
    return flags


# -- deduplication ---------------------------------------------------------
def _orderable(dt: T.DataType) -> bool:
    return not isinstance(dt, T.MapType)


def tie_break_columns(df: DataFrame, contract: DataContract) -> list[str]:
    """Columns that order the rows of one key, most significant first.

    The ordering column, then the watermark column when it differs, then every
    other non-key column in mapping order (atomic types before nested ones).
    """
    keys = set(contract.pk_columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    order = [contract.ordering_column]
    if contract.watermark_column in types and contract.watermark_column not in order:
        order.append(contract.watermark_column)
    rest = [
        c
        for c in contract.destination_columns
        if c not in keys and c not in order and c in types and _orderable(types[c])
    ]
    atomic = [c for c in rest if isinstance(types[c], T.AtomicType)]
    nested = [c for c in rest if not isinstance(types[c], T.AtomicType)]
    return [c for c in order if c in types] + atomic + nested


def latest_per_key(df: DataFrame, keys, order_columns) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order_columns`` descending, nulls last.

    Null key values form one group. Spark plans this as a partial top-1 before
    the shuffle and a final top-1 after it (``WindowGroupLimit``), so a hot key
    sends at most one row per map task across the network.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("latest_per_key needs at least one key column")
    order = [F.col(c).desc_nulls_last() for c in order_columns]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return (
        df.withColumn(_ROW_NUMBER, F.row_number().over(w))
        .where(F.col(_ROW_NUMBER) == 1)
        .drop(_ROW_NUMBER)
    )


def drop_null_rows(df: DataFrame, columns, how: str = "all") -> DataFrame:
    """Drop rows whose listed columns are all null (or any null with ``how='any'``).

    An empty list drops nothing. NaN counts as a value, not as null.
    """
    columns = [c for c in columns if c in df.columns]
    if not columns:
        return df
    nulls = [F.col(c).isNull() for c in columns]
    cond = nulls[0]
    for n in nulls[1:]:
        cond = (cond & n) if how == "all" else (cond | n)
    return df.where(~cond)


# -- quality procedures ----------------------------------------------------
def lower_case_columns(df: DataFrame, columns) -> DataFrame:
    return _apply_to(df, columns, F.lower)


def upper_case_columns(df: DataFrame, columns) -> DataFrame:
    return _apply_to(df, columns, F.upper)


def strip_str_columns(df: DataFrame, columns) -> DataFrame:
    """Remove leading and trailing U+0020 from the listed columns."""
    return _apply_to(df, columns, F.trim)


def _apply_to(df: DataFrame, columns, fn) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    for c in columns:
        if c not in df.columns:
            warnings.warn(f"quality procedure skips unknown column {c!r}", stacklevel=3)
    if not present:
        return df
    return df.withColumns({c: fn(F.col(c)) for c in present})


PROCEDURES = {
    "lower_case_columns": lower_case_columns,
    "upper_case_columns": upper_case_columns,
    "strip_str_columns": strip_str_columns,
}


def apply_quality_procedures(df: DataFrame, contract: DataContract) -> tuple[DataFrame, set[str]]:
    """Apply the contract's procedures in list order.

    Unknown procedures and columns are skipped with a warning. Returns the
    result and the set of columns a procedure changed.
    """
    touched: set[str] = set()
    for p in contract.quality_procedures:
        fn = PROCEDURES.get(p.procedure)
        if fn is None:
            warnings.warn(f"skipping unknown quality procedure {p.procedure!r}", stacklevel=2)
            continue
        df = fn(df, list(p.columns))
        touched.update(c for c in p.columns if c in df.columns)
    return df, touched


def stamp_write_date(df: DataFrame, write_date: str) -> DataFrame:
    return df.withColumn("write_date", F.lit(write_date))


def prepare_batch(df: DataFrame, contract: DataContract) -> DataFrame:
    """Typed rows to silver rows: keep latest per key, drop null rows, clean.

    When cleaning changes a key column, keys that became equal are resolved
    again with the same order. Both steps take a partial top-1 before their own
    shuffle, so no task receives all rows that share one part of the key.
    """
    keys = list(contract.pk_columns)
    order = tie_break_columns(df, contract)
    deduped = latest_per_key(df, keys, order)
    kept = drop_null_rows(deduped, contract.required_columns)
    cleaned, touched = apply_quality_procedures(kept, contract)
    if touched & set(keys):
        cleaned = latest_per_key(cleaned, keys, order)
    return cleaned
