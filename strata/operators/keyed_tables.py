"""Stored tables laid out by a hash of their keys, so that an upsert rewrites only the parts it touches.

The hash bucket is a hidden partition column: readers see the table's own
columns. All rows of a key lie in one bucket, null keys included, so a batch
can only change the buckets its own keys fall in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.upsert import upsert_by_key
from strata.sources.staging import staged
from strata.sources.tables import Manifest, TableStore

BUCKET = "key_bucket"
# Manifest property with the number of buckets of a table laid out by key.
BUCKETS = "key_buckets"


def with_key_bucket(df: DataFrame, keys, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def touched_part(store: TableStore, table: str, manifest: Manifest, batch: DataFrame) -> DataFrame:
    """Rows of the stored partitions that rows of ``batch`` fall in, hidden columns included."""
    current = store.read(table, manifest, include_hidden=True)
    column = manifest.partition_by[0]
    values = [r[0] for r in batch.select(column).distinct().collect()]
    touched = F.col(column).isin([v for v in values if v is not None])
    return current.where(touched | F.col(column).isNull() if None in values else touched)


def merge_into(
    store: TableStore,
    table: str,
    batch: DataFrame,
    keys,
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    props: dict | None = None,
    buckets: int = 16,
) -> None:
    """Merge ``batch`` into a table laid out by its keys, which the first batch creates with ``buckets`` parts.

    ``merge`` takes the stored rows of the touched buckets and the batch and
    returns their new content; by default matched rows are replaced whole and the
    rest is inserted.
    """
    keys, props = list(keys), dict(props or {})
    manifest = store.manifest(table)
    if manifest is not None:
        buckets = manifest.props[BUCKETS]
    with staged(with_key_bucket(batch, keys, buckets), "merge") as batch:
        if manifest is None:
            store.overwrite(table, batch, partition_by=[BUCKET], props={**props, BUCKETS: buckets}, hide_partition_columns=True)
            return
        current = touched_part(store, table, manifest, batch)
        merged = upsert_by_key(current, batch, keys) if merge is None else merge(current, batch)
        store.replace_partitions(table, merged.select(*current.columns), props=props)
