"""Gold aggregates described by metadata, like bronze specs and data contracts.

A gold spec names a source table, optional row filters, the grouping columns
(each a column name or a derived value) and the metrics. It compiles to one
``groupBy().agg()``: Spark combines partial aggregates in each task before the
shuffle, so a hot group costs no more than any other.

Example::

    {"name": "daily_positions", "source_table": "silver_positions",
     "filters": [{"column": "craft", "op": "not_null"}],
     "group_by": [{"name": "craft", "column": "craft"},
                  {"name": "day", "column": "timestamp", "derive": "utc_day_of_seconds"}],
     "metrics": [{"name": "positions", "fn": "count"},
                 {"name": "last_seen", "fn": "max", "column": "timestamp", "derive": "seconds_to_timestamp"}]}
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.timefns import epoch_seconds_to_ts, utc_day, utc_day_of_seconds, utc_hour

# Derived values a spec may ask for, by name.
DERIVED = {
    "utc_day": utc_day,
    "utc_hour": utc_hour,
    "utc_day_of_seconds": utc_day_of_seconds,
    "seconds_to_timestamp": epoch_seconds_to_ts,
    "upper": F.upper,
    "lower": F.lower,
    "trim": F.trim,
}

# Row filters a spec may use, by name.
FILTERS = {
    "not_null": lambda c, v: c.isNotNull(),
    "is_null": lambda c, v: c.isNull(),
    "eq": lambda c, v: c == F.lit(v),
    "ne": lambda c, v: c != F.lit(v),
    "gt": lambda c, v: c > F.lit(v),
    "ge": lambda c, v: c >= F.lit(v),
    "lt": lambda c, v: c < F.lit(v),
    "le": lambda c, v: c <= F.lit(v),
    "in": lambda c, v: c.isin(list(v)),
}


def _count_if_not(c: Column, v) -> Column:
    return F.count_if(c.isNotNull() & (c != F.lit(v)))


# Aggregate functions a spec may use, by name: (column, argument) -> Column.
METRICS = {
    "count": lambda c, v: F.count(F.lit(1)),
    "count_not_null": lambda c, v: F.count(c),
    "count_null": lambda c, v: F.count_if(c.isNull()),
    "count_distinct": lambda c, v: F.count_distinct(c),
    "approx_count_distinct": lambda c, v: F.approx_count_distinct(c, v or 0.01),
    "count_not_equal": _count_if_not,
    "sum": lambda c, v: F.sum(c),
    "min": lambda c, v: F.min(c),
    "max": lambda c, v: F.max(c),
    "avg": lambda c, v: F.avg(c),
    "approx_percentile": lambda c, v: F.percentile_approx(c, v, 10_000),
}


@dataclass(frozen=True)
class GoldSpec:
    name: str
    source_table: str
    group_by: tuple
    metrics: tuple
    filters: tuple = ()

    @staticmethod
    def from_record(rec: dict) -> "GoldSpec":
        return GoldSpec(
            name=rec["name"],
            source_table=rec["source_table"],
            group_by=tuple(dict(g) for g in rec.get("group_by", [])),
            metrics=tuple(dict(m) for m in rec["metrics"]),
            filters=tuple(dict(f) for f in rec.get("filters", [])),
        )

    @staticmethod
    def from_json(text: str) -> "GoldSpec":
        return GoldSpec.from_record(json.loads(text))


def _value(item: dict) -> Column | None:
    if item.get("column") is None:
        return None
    c = F.col(item["column"])
    derive = item.get("derive")
    if derive:
        if derive not in DERIVED:
            raise ValueError(f"unknown derived value {derive!r}")
        c = DERIVED[derive](c)
    return c


def build_gold(spec: GoldSpec, source: DataFrame) -> DataFrame:
    """The aggregate a gold spec describes, over ``source``."""
    df = source
    for f in spec.filters:
        op = f.get("op", "not_null")
        if op not in FILTERS:
            raise ValueError(f"unknown filter {op!r}")
        df = df.where(FILTERS[op](F.col(f["column"]), f.get("value")))
    groups = [_value(g).alias(g["name"]) for g in spec.group_by]
    aggs = []
    for m in spec.metrics:
        fn = m["fn"]
        if fn not in METRICS:
            raise ValueError(f"unknown metric {fn!r}")
        col = F.col(m["column"]) if m.get("column") else None
        agg = METRICS[fn](col, m.get("arg"))
        if m.get("derive"):
            agg = DERIVED[m["derive"]](agg)
        aggs.append(agg.alias(m["name"]))
    grouped = df.groupBy(*groups) if groups else df
    return grouped.agg(*aggs)
