"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets.

Rows are collected as Python objects on both sides (null and NaN stay
distinct), normalised, sorted and compared one by one; doubles compare to six
decimals and timestamps as UTC instants.
"""

import datetime as dt
import glob
import math
import os
import time

import duckdb

os.environ["TZ"] = "UTC"
time.tzset()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return (0,)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        if math.isinf(v):
            return (2, "inf" if v > 0 else "-inf")
        return (3, round(v, 6))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (6, bytes(v).hex())
    if hasattr(v, "asDict"):
        return (8, tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return (8, tuple(norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return (7, tuple(norm(x) for x in v))
    return (9, str(v))


def _sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return _sorted(tuple(r) for r in df.select(*columns).collect())


def duck_rows(con, sql: str, columns=None):
    rel = con.sql(sql)
    if columns:
        names = rel.columns
        idx = [names.index(c) for c in columns]
        return _sorted(tuple(r[i] for i in idx) for r in rel.fetchall())
    return _sorted(rel.fetchall())


def assert_same(df, con, sql: str, columns=None):
    columns = columns or df.columns
    left = spark_rows(df, columns)
    right = duck_rows(con, sql, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
