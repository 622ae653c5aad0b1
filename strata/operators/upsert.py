"""Keyed upserts expressed as joins and unions.

Without a transactional table format, an upsert computes the next version of
the target: target rows whose key the batch does not hold, plus the batch.
Keys compare with ``=``, so a null key never matches and is always inserted.
The batch side is normally the small one; Spark's size-based join selection
broadcasts it when its measured size is under the broadcast threshold and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIT = "__strata_hit"
_OTHER_ORDER = "__strata_other_order"


def upsert_by_key(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Replace matched target rows whole with batch rows and insert the rest."""
    keys = list(keys)
    kept = target.join(batch.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def _newer(candidate, current):
    return (candidate > current) | (current.isNull() & candidate.isNotNull())


def upsert_if_newer(target: DataFrame, batch: DataFrame, keys, ordering_column: str) -> DataFrame:
    """Upsert where a matched target row is replaced only by a newer batch row.

    Newer means a greater ordering value, or a value where the target has none.
    A target row that is not replaced keeps all its columns, ``write_date`` too.
    """
    keys = list(keys)
    batch_side = batch.select(
        *keys, F.col(ordering_column).alias(_OTHER_ORDER), F.lit(True).alias(_HIT)
    )
    target_side = target.select(
        *keys, F.col(ordering_column).alias(_OTHER_ORDER), F.lit(True).alias(_HIT)
    )
    kept = (
        target.join(batch_side, on=keys, how="left")
        .where(
            F.col(_HIT).isNull()
            | ~F.coalesce(_newer(F.col(_OTHER_ORDER), F.col(ordering_column)), F.lit(False))
        )
        .select(*target.columns)
    )
    written = (
        batch.join(target_side, on=keys, how="left")
        .where(
            F.col(_HIT).isNull()
            | F.coalesce(_newer(F.col(ordering_column), F.col(_OTHER_ORDER)), F.lit(False))
        )
        .select(*batch.columns)
    )
    return kept.unionByName(written, allowMissingColumns=True)


def changed_rows(
    target: DataFrame, batch: DataFrame, keys, columns, ordering_column: str | None = None
) -> DataFrame:
    """What an upsert of ``batch`` does to ``target``: a row per replaced target row and per inserted row.

    ``change`` is update or insert. ``old_`` columns hold the replaced row's
    values, and ``changed`` names those of ``columns`` that differ (null equals
    null, NaN equals NaN); all of them are null for inserts. With
    ``ordering_column``, target rows that are not older stay and are left out.
    """
    keys, columns = list(keys), list(columns)
    old = target.select(*keys, *(F.col(c).alias(f"old_{c}") for c in columns), F.lit(True).alias(_HIT))
    pairs = batch.select(*keys, *columns).join(old, on=keys, how="left")
    replaced = F.col(_HIT).isNotNull()
    if ordering_column is not None:
        pairs = pairs.where(~replaced | F.coalesce(_newer(F.col(ordering_column), F.col(f"old_{ordering_column}")), F.lit(False)))
    differing = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in columns)))
    return pairs.select(
        F.when(replaced, "update").otherwise("insert").alias("change"),
        *keys, *columns, *(f"old_{c}" for c in columns), F.when(replaced, differing).alias("changed"),
    )


def matched_rows(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Batch rows whose key is present in the target."""
    keys = list(keys)
    return batch.join(target.select(*keys), on=keys, how="left_semi")
