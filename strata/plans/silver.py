"""Incremental silver loads driven by a data contract.

One run:

1. read the contract's stored mark; it applies only when the destination
   exists and is the one the mark was recorded for;
2. scan source rows whose watermark column is strictly above the mark (all
   rows on a first run), as a literal filter that reaches the Parquet scan;
3. map and cast the columns, keep the latest row per key, drop rows whose
   required columns are all null, apply the quality procedures (resolving keys
   again when a key column changed) and stamp ``write_date``;
4. write the result once: a new table's files where they stay, an existing
   table's batch to the shared folder. The same pass counts the scanned rows,
   takes their greatest watermark value and, for strict casting, counts values
   that would not convert. With nothing scanned the run ends with
   ``no_new_data``, with a bad value it fails, and in both cases nothing is committed;
5. commit the new table, or upsert the batch by key (optionally only for newer
   rows), rewriting only the day partitions or key buckets the batch touches;
6. advance the mark to the greatest scanned value, never backwards.

The destination's manifest records how far it has loaded. If a run stopped
between the table commit and the mark write, the next run finishes the mark
first and so does not load the same rows twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.timefns import utc_day_of_seconds
from strata.operators import contract_ops as ops
from strata.operators.keyed_tables import BUCKET, BUCKETS, touched_part, with_key_bucket
from strata.operators.marks import advance_mark, mark_literal, read_mark
from strata.operators.upsert import changed_rows, matched_rows, upsert_by_key, upsert_if_newer
from strata.session import write_date_text
from strata.sources.staging import staged
from strata.sources.tables import TableStore
from strata.specs import DataContract

LOADED = "loaded"
NO_NEW_DATA = "no_new_data"
NO_SOURCE = "no_source"


@dataclass
class RefreshResult:
    contract_id: str
    destination_table: str
    outcome: str
    previous_mark: int | None = None
    new_mark: int | None = None
    scanned: int = 0
    stats: dict = field(default_factory=dict)


@dataclass(frozen=True)
class RefreshOptions:
    lenient_casts: bool = False
    only_if_newer: bool = False
    partition_by_day_of: str | None = None
    partition_column: str = "day"
    marks_table: str = "load_marks"
    destination_table: str | None = None
    collect_stats: bool = False
    now: dt.datetime | None = None
    use_mark: bool = True
    hide_partition_column: bool = False
    keep_changes: bool = False
    # Lay the table out by a hash of its key in this many parts, unless it is partitioned by day.
    key_buckets: int | None = None


# Manifest property naming the column a day-partitioned table derives its day from.
_PARTITION_SOURCE = "partition_day_of"


def changes_table(destination: str) -> str:
    """Table that holds the changes of the destination's latest load, if the load keeps them."""
    return f"{destination}_changes"


def _loaded_through_key(contract_id: str) -> str:
    return f"loaded_through.{contract_id}"


def _watermark_expr(df: DataFrame, contract: DataContract):
    """The watermark as the contract maps it, plus its raw source column.

    The raw column is used for the scan filter when it already has the mapped
    type, which keeps the filter a plain comparison Parquet can skip on.
    """
    m = contract.mapping_for(contract.watermark_column)
    if m is None:
        raise ValueError(
            f"contract {contract.contract_id}: watermark column "
            f"{contract.watermark_column!r} is not mapped"
        )
    src = F.col(m.source_column)
    src_type = df.select(src).schema.fields[0].dataType
    if not m.cast or m.spark_type is None or src_type == m.spark_type:
        return src
    return ops.convert(src, src_type, m.spark_type)


def refresh_silver(
    spark: SparkSession,
    store: TableStore,
    contract: DataContract,
    source: DataFrame | None = None,
    options: RefreshOptions = RefreshOptions(),
    extra_props: dict | None = None,
) -> RefreshResult:
    """Run one incremental load of ``contract`` into its destination table.

    With ``options.use_mark`` off, the whole source is the batch (a stream's
    checkpoint already decided what is new); the mark still advances.
    ``extra_props`` are recorded in the destination's manifest with the load.
    """
    destination = options.destination_table or contract.destination_table
    if source is None:
        if not store.exists(contract.source_table):
            return RefreshResult(contract.contract_id, destination, NO_SOURCE)
        source = store.read(contract.source_table)

    # 1. the stored mark, finishing a mark write a stopped run left undone
    marks = store.read(options.marks_table) if store.exists(options.marks_table) else None
    stored = read_mark(marks, contract.contract_id)
    target = store.manifest(destination)
    previous = None
    if target is not None and stored is not None and stored.destination_table == destination:
        previous = stored.micros
    if target is not None:
        through = target.props.get(_loaded_through_key(contract.contract_id))
        if through is not None and (previous is None or through > previous):
            previous = advance_mark(
                spark, store, options.marks_table, contract.contract_id, destination,
                contract.watermark_column, through, previous,
            )

    # 2. scan above the mark
    wm = _watermark_expr(source, contract)
    filtered = previous is not None and options.use_mark
    scan = source.where(wm > mark_literal(previous)) if filtered else source

    # 3. silver rows, with the scan observed by whatever writes them
    flags = {} if options.lenient_casts else ops.cast_failure_flags(scan, contract)
    seen = Observation()
    metrics = [F.count(F.lit(1)).alias("rows"), F.unix_micros(F.max(wm)).alias("hi")]
    metrics += [F.count_if(flag).alias(f"fail_{i}") for i, flag in enumerate(flags.values())]
    batch = ops.prepare_batch(ops.map_columns(scan.observe(seen, *metrics), contract), contract)
    batch = ops.stamp_write_date(batch, write_date_text(options.now))
    layout = _layout(contract, target, options)
    if _PARTITION_SOURCE in layout:
        batch = batch.withColumn(options.partition_column, utc_day_of_seconds(F.col(layout[_PARTITION_SOURCE])))
    elif BUCKETS in layout:
        batch = with_key_bucket(batch, contract.pk_columns, layout[BUCKETS])

    def check() -> dict:
        """What the written batch was made of, as table properties; raises if it must not be committed."""
        found = seen.get
        if not found["rows"]:
            raise _NothingNew
        for i, name in enumerate(flags):
            if found[f"fail_{i}"]:
                raise ops.CastError(
                    f"contract {contract.contract_id}: {found[f'fail_{i}']} value(s) of column {name!r} do not convert to its contract type"
                )
        loaded = {} if found["hi"] is None else {_loaded_through_key(contract.contract_id): found["hi"]}
        return {**loaded, **layout, **(extra_props or {})}

    # 4. and 5. write once, check, commit the next table version
    stats: dict = {}
    partition_by = [options.partition_column] if _PARTITION_SOURCE in layout else [BUCKET] if BUCKETS in layout else None
    hide = options.hide_partition_column or BUCKETS in layout
    try:
        if target is None and not options.collect_stats and not options.keep_changes:
            store.overwrite(destination, batch, partition_by, check, hide)
        else:
            with staged(batch, f"batch-{contract.contract_id}") as batch:
                props = check()
                if options.collect_stats:
                    stats = _stage_counts(scan, contract, batch)
                _commit_batch(store, contract, destination, target, batch, partition_by, hide, props, options, stats)
    except _NothingNew:
        return RefreshResult(contract.contract_id, destination, NO_NEW_DATA, previous, previous)

    # 6. advance the mark after the table commit
    found = seen.get
    new_mark = advance_mark(
        spark, store, options.marks_table, contract.contract_id, destination,
        contract.watermark_column, found["hi"], previous,
    )
    return RefreshResult(contract.contract_id, destination, LOADED, previous, new_mark, found["rows"], stats)


class _NothingNew(Exception):
    """The scan had no rows."""


def _layout(contract: DataContract, target, options: RefreshOptions) -> dict:
    """How the destination is partitioned, as table properties: by day, by key bucket, or not.

    A partitioned table keeps its layout. One without partitions is rewritten
    whole by this load in any case, so it takes on key buckets if they are asked for.
    """
    day_of, buckets = options.partition_by_day_of, options.key_buckets
    if target is not None and target.partition_by:
        day_of, buckets = target.props.get(_PARTITION_SOURCE, day_of), target.props.get(BUCKETS)
        if buckets:
            day_of = None
    elif target is not None:
        day_of = None
    if day_of is None:
        return {BUCKETS: buckets} if buckets else {}
    if day_of not in contract.pk_columns:
        raise ValueError(f"contract {contract.contract_id}: {day_of!r} is not a key column, so a key could lie in two days")
    return {_PARTITION_SOURCE: day_of}


def _stage_counts(scan: DataFrame, contract: DataContract, batch: DataFrame) -> dict:
    typed = ops.map_columns(scan, contract)
    deduped = ops.latest_per_key(typed, contract.pk_columns, ops.tie_break_columns(typed, contract))
    return {
        "scanned": scan.count(),
        "after_dedup": deduped.count(),
        "after_drop": ops.drop_null_rows(deduped, contract.required_columns).count(),
        "batch_rows": batch.count(),
    }


def _commit_batch(store, contract, destination, target, batch, partition_by, hide, props, options, stats) -> None:
    """Write the staged batch as the new table, or upsert it into the current one."""
    keys = list(contract.pk_columns)
    values = [m.destination_column for m in contract.column_mapping if m.destination_column not in keys]

    def keep_changes(current, ordering_column=None):
        # written before the table: a run that stops in between is repeated and writes them anew
        if options.keep_changes:
            store.overwrite(changes_table(destination), changed_rows(current, batch, keys, values, ordering_column))

    if target is None:
        keep_changes(batch.limit(0))
        store.overwrite(destination, batch, partition_by, props, hide)
        stats["updated"] = 0
        return
    if target.partition_by:
        current = touched_part(store, destination, target, batch)
    else:
        current = store.read(destination, target)
        if partition_by:
            current = with_key_bucket(current, keys, props[BUCKETS])
    if options.collect_stats:
        stats["updated"] = matched_rows(current, batch, keys).count()
    keep_changes(current, contract.ordering_column if options.only_if_newer else None)
    if options.only_if_newer:
        merged = upsert_if_newer(current, batch, keys, contract.ordering_column)
    else:
        merged = upsert_by_key(current, batch, keys)
    merged = merged.select(*[F.col(c) for c in current.columns])
    if target.partition_by:
        store.replace_partitions(destination, merged, props=props)
    else:
        store.overwrite(destination, merged, partition_by, props, hide)


def run_report(result: RefreshResult) -> dict:
    """Counts of one refresh run: rows removed at each stage, updated, inserted."""
    s = result.stats
    scanned = s.get("scanned", 0)
    after_dedup = s.get("after_dedup", scanned)
    after_drop = s.get("after_drop", after_dedup)
    batch_rows = s.get("batch_rows", after_drop)
    updated = s.get("updated", 0)
    return {
        "scanned": scanned,
        "deduplicated": scanned - after_dedup,
        "dropped_null": after_dedup - after_drop,
        "recleaned": after_drop - batch_rows,
        "updated": updated,
        "inserted": batch_rows - updated,
        "new_mark": result.new_mark,
    }

