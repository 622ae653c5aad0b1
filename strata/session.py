"""Session settings and shared working folders.

Jobs that need scratch space (stream checkpoints, materialised batches, run
tables) put it under the shared folder named by ``spark.checkpoint.dir`` so
that every executor sees it and it survives executor loss.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC instants and adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Spark re-lists every landed file as its own path when it infers a schema and
# when a file stream reads a batch. Above a number of paths it spreads this over
# the executors, in up to 10,000 tasks unless told otherwise, most of which
# would hold a handful of files. A few tasks per core list them faster.
LISTING_TASKS_PER_CORE = 4
# On a single machine the driver lists this many files before tasks pay off.
LOCAL_LISTING_THRESHOLD = "1000"
# Spark packs small files into one read split by charging each file an
# assumed open cost; 4 MB fits remote object stores, local disks open files
# for far less, and a lower figure packs landing files into fewer tasks.
LOCAL_OPEN_COST = str(256 * 1024)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the engine depends on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    listing_tasks = spark.sparkContext.defaultParallelism * LISTING_TASKS_PER_CORE
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(listing_tasks))
    if spark.sparkContext.master.startswith("local"):
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", LOCAL_LISTING_THRESHOLD)
        spark.conf.set("spark.sql.files.openCostInBytes", LOCAL_OPEN_COST)
    ship_package(spark)
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Other session settings for the duration of a block."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in executor Python workers, once per application.

    The few Arrow-batched functions (Avro bodies, schema compatibility) run in
    Python workers, which import this package. When executors do not have it
    installed, a zip of the package is written to the shared checkpoint folder
    and added with ``addPyFile``, as ``--py-files`` would.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.join("strata", os.path.relpath(full, root)))
    from strata.sources import fs

    path = f"{checkpoint_dir(spark)}/code-{uuid.uuid4().hex[:12]}/strata.zip"
    fs.write_bytes(spark, path, buf.getvalue())
    sc.addPyFile(path)
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared working folder of the session.

    ``spark.checkpoint.dir`` comes first, then a folder given through
    ``SparkContext.setCheckpointDir``. A session on one machine that names
    neither gets a private folder of its own; a cluster session must name one,
    because its executors do not see each other's disks.
    """
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    named = context.getConf().get(CHECKPOINT_CONF)
    if named:
        if current.isEmpty():
            context.setCheckpointDir(named)
        return named.rstrip("/")
    if current.isEmpty():
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="strata-ckpt-"))
        current = context._jsc.sc().getCheckpointDir()
    return current.get().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def write_date_text(now: dt.datetime | None = None) -> str:
    """Run time as the text stamped into ``write_date``: UTC, second precision."""
    now = now or utc_now()
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc)
    return now.strftime("%Y-%m-%d %H:%M:%S")
