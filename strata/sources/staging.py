"""Materialise an intermediate result in the shared checkpoint folder.

Writing a batch once and reading it back cuts its lineage: later actions
reuse the files instead of recomputing the scan, a lost executor costs only
its own tasks, and Spark plans joins against the batch with its real size.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame

from strata.session import run_dir
from strata.sources import fs


@contextmanager
def staged(df: DataFrame, label: str = "stage"):
    """Stage ``df`` for the duration of a block, then remove the staged files.

    Only the folder this call created is removed, and only after the block
    (whose commits no longer need it) has finished.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs.delete_tree(spark, path)
