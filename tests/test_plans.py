"""Physical plan shape of the hot paths, and a split-invariance property of incremental loads."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.jobs import report_jobs, silver_jobs
from strata.operators import contract_ops as ops
from strata.operators.marks import mark_literal
from strata.plans import inputs
from strata.plans.silver import RefreshOptions, refresh_silver
from strata.session import run_dir
from strata.sources.tables import TableStore
from strata.specs import DataContract


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mark_filter_reaches_the_scan_and_top1_is_partial(spark, small):
    c = inputs.contract(spark, small, "1")
    bronze = spark.read.parquet(f"{small}/position_bronze.parquet")
    scan = bronze.where(F.col("ingested_at") > mark_literal(1_774_137_600_000_000))
    batch = ops.prepare_batch(ops.map_columns(scan, c), c)
    text = plan_text(batch)
    assert "GreaterThan(ingested_at" in text
    for below in text.split("Exchange")[1:]:
        assert below.index("WindowGroupLimit") < (below + "Scan").index("Scan")  # a top-1 before every shuffle
    assert "source_file" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_hot_key_is_limited_before_the_shuffle(spark, small):
    bronze = spark.read.parquet(f"{small}/position_bronze.parquet")
    latest = ops.latest_per_key(bronze, ["craft"], ["ingested_at"])
    text = plan_text(latest)
    exchange_at = text.index("Exchange")
    assert "Partial" in text[exchange_at:]


def test_reports_stay_on_the_jvm(spark, small):
    for job in (report_jobs.daily_craft_summary, report_jobs.observation_sessions,
                report_jobs.bronze_validation_report, report_jobs.key_skew_report,
                report_jobs.position_jump_anomalies, silver_jobs.typed_positions):
        text = plan_text(job(spark, small))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


CONTRACT = DataContract.from_record({
    "contract_id": "p", "source_table": "src", "destination_table": "dst",
    "pk_columns": "k", "watermark_column": "t", "ordering_column": "t",
    "column_mapping": [
        {"source_column": "k", "destination_column": "k", "type": "bigint", "nullable": False},
        {"source_column": "v", "destination_column": "v", "type": "string", "nullable": True},
        {"source_column": "t", "destination_column": "t", "type": "timestamp", "nullable": False},
    ],
    "quality_procedures": [{"procedure": "strip_str_columns", "columns": "v"}],
})

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

rows_strategy = st.lists(
    st.tuples(st.integers(0, 6), st.sampled_from(["a", " b", "c ", "d"]), st.integers(0, 20)),
    min_size=1, max_size=25,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, cuts=st.lists(st.integers(0, 20), max_size=3))
def test_split_loads_equal_one_load(spark, rows, cuts):
    """Rows made up by the test: loading in time-ordered parts equals loading once."""
    data = [(k, v, BASE + dt.timedelta(seconds=t)) for k, v, t in rows]
    schema = "k bigint, v string, t timestamp"
    opts = RefreshOptions(lenient_casts=True, now=dt.datetime(2026, 3, 2))

    once = TableStore(spark, run_dir(spark, "prop-once"))
    once.overwrite("src", spark.createDataFrame(data, schema))
    refresh_silver(spark, once, CONTRACT, options=opts)

    parts = TableStore(spark, run_dir(spark, "prop-parts"))
    bounds = sorted(set(cuts)) + [None]
    lower = None
    for b in bounds:
        chunk = [r for r in data if (lower is None or r[2] > BASE + dt.timedelta(seconds=lower))
                 and (b is None or r[2] <= BASE + dt.timedelta(seconds=b))]
        lower = b if b is not None else lower
        if not chunk:
            continue
        parts.append("src", spark.createDataFrame(chunk, schema))
        refresh_silver(spark, parts, CONTRACT, options=opts)
    a = sorted(map(tuple, once.read("dst").collect()))
    b = sorted(map(tuple, parts.read("dst").collect()))
    assert a == b
