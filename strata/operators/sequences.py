"""Per-key ordered operations that stay parallel when one key is hot.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a key holding a third of the data then runs in one task. Here the
rows of a key are also split by a time bucket. Each bucket is processed on its
own, and the few values that cross bucket edges (the last row of the previous
bucket, a running count) come from a small per-(key, bucket) summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__strata_bucket"
_LAST = "__strata_last"
_PREV_BUCKET_LAST = "__strata_prev_last"
_POS = "__strata_pos"


def with_previous(
    df: DataFrame,
    keys: list[str],
    order_column: str,
    bucket,
    columns: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row of the same key.

    Rows of a key are ordered by ``order_column``, which must be unique within a
    key; ``prefix + order_column`` is always added. ``bucket`` is an expression
    that never decreases along that order (for example the hour of a timestamp).
    """
    carried = [order_column, *[c for c in columns if c != order_column]]
    b = df.withColumn(_BUCKET, bucket)
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(order_column)
    lagged = b.select(
        "*",
        F.row_number().over(inner).alias(_POS),
        *[F.lag(F.col(c)).over(inner).alias(prefix + c) for c in carried],
    )
    summary = b.groupBy(*keys, _BUCKET).agg(
        F.max(F.struct(*[F.col(c) for c in carried])).alias(_LAST)
    )
    outer = Window.partitionBy(*keys).orderBy(_BUCKET)
    edges = summary.select(*keys, _BUCKET, F.lag(F.col(_LAST)).over(outer).alias(_PREV_BUCKET_LAST))
    joined = lagged.join(edges, on=[*keys, _BUCKET], how="left")
    first = F.col(_POS) == 1
    filled = {
        prefix + c: F.when(first, F.col(f"{_PREV_BUCKET_LAST}.{c}")).otherwise(F.col(prefix + c))
        for c in carried
    }
    return joined.withColumns(filled).drop(_BUCKET, _PREV_BUCKET_LAST, _POS)


def running_count(
    df: DataFrame,
    keys: list[str],
    order_column: str,
    bucket,
    flag: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` true up to and including each row.

    Counts run per key in ``order_column`` order. Per-bucket totals are summed
    over earlier buckets in a small table, then added to the in-bucket count.
    """
    b = df.withColumn(_BUCKET, bucket)
    flag_int = F.col(flag).cast("long")
    inner = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = b.withColumn(name, F.sum(flag_int).over(inner))
    totals = b.groupBy(*keys, _BUCKET).agg(F.sum(flag_int).alias("__strata_total"))
    outer = (
        Window.partitionBy(*keys)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *keys, _BUCKET, F.coalesce(F.sum("__strata_total").over(outer), F.lit(0)).alias("__strata_off")
    )
    return (
        local.join(offsets, on=[*keys, _BUCKET], how="left")
        .withColumn(name, F.col(name) + F.col("__strata_off"))
        .drop(_BUCKET, "__strata_off")
    )
