"""Contract rules on small hand-built bronze rows (all values are made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata.operators import contract_ops as ops
from strata.plans.silver import RefreshOptions, refresh_silver
from strata.session import run_dir
from strata.sources.tables import TableStore
from strata.specs import DataContract, contracts_from_json

# A made-up contract for library loans: a loan is known by its branch and number, and the
# newest revision counts, in whatever order the branches export them.
CONTRACT_JSON = json.dumps({
    "contract_list": [{
        "contract_id": "loans",
        "parameters": {
            "source": {"catalog": "raw", "schema": "library", "table": "exports"},
            "destination": {"catalog": "clean", "schema": "library", "table": "loans"},
            "pk_columns": "branch, loan_no",
            "ordering_column": "revision",
            "watermark_column": "exported",
            "column_mapping": [
                {"source_column": "branch", "destination_column": "branch", "type": "string", "nullable": False},
                {"source_column": "loan.number", "destination_column": "loan_no", "type": "int", "nullable": False},
                {"source_column": "revision", "destination_column": "revision", "type": "int"},
                {"source_column": "loan.due", "destination_column": "due", "type": "date"},
                {"source_column": "fee", "destination_column": "fee", "type": "float"},
                {"source_column": "state", "destination_column": "state", "cast": False},
                {"source_column": "exported", "destination_column": "exported", "type": "timestamp"},
            ],
            "quality_procedures": {"upper_case_columns": "state"},
        },
    }],
})

BRONZE_SCHEMA = "branch string, loan struct<number:string,due:string>, revision int, fee string, state string, exported timestamp"


def at(hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2026, 2, 25, h, m, s, tzinfo=dt.timezone.utc)


def exports(spark, *items):
    """Exported rows from ``(branch, loan number, revision, state, time)``."""
    rows = [(b, (n, "2026-03-01"), r, "0.5", s, None if t is None else at(t)) for b, n, r, s, t in items]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


@pytest.fixture()
def contract() -> DataContract:
    return contracts_from_json(CONTRACT_JSON)[0]


@pytest.fixture()
def store(spark):
    return TableStore(spark, run_dir(spark, "rules"))


def states(store, contract):
    """State of every loan in the silver table, by branch and number."""
    rows = store.read(contract.destination_table).collect()
    return sorted((f"{r.branch}{r.loan_no}", r.state) for r in rows)


def mark_of(store, contract):
    r = store.read("load_marks").where(F.col("contract_id") == contract.contract_id).collect()[0]
    return r["watermark_value"].replace(tzinfo=dt.timezone.utc)


def test_contract_document_layout(contract):
    assert (contract.source_table, contract.destination_table) == ("raw.library.exports", "clean.library.loans")
    assert contract.pk_columns == ("branch", "loan_no")
    assert [m.destination_column for m in contract.column_mapping if not m.cast] == ["state"]
    assert contract.required_columns == ["branch", "loan_no"]


def test_three_runs_of_incremental_edge_cases(spark, store, contract):
    src = contract.source_table
    opts = RefreshOptions(lenient_casts=True, now=dt.datetime(2026, 2, 26, 0, 45, 1))
    store.append(src, exports(
        spark, ("N", "1", 1, "out", "10:00:00"), ("N", "1", 2, " back ", "10:00:05"), ("N", "2", 1, "\tout", "10:00:01"),
        ("N", "3", 9, "lost", "10:00:01"), ("N", "3", 4, "out", "10:00:04"), (None, "8", 1, "nobody", "10:00:02"), ("S", "1", 1, "undated", None),
    ))
    first = refresh_silver(spark, store, contract, options=opts)
    assert first.outcome == "loaded"
    assert states(store, contract) == [("N1", " BACK "), ("N2", "\tOUT"), ("N3", "LOST"), ("None8", "NOBODY"), ("S1", "UNDATED")]
    assert {r.due for r in store.read(contract.destination_table).collect()} == {dt.date(2026, 3, 1)}
    assert mark_of(store, contract) == at("10:00:05")

    # above the mark: an older revision, a new loan, a half-known key; at or below it: two loans that stay out
    store.append(src, exports(
        spark, ("N", "2", 0, "void", "10:00:06"), ("S", "7", 1, "new", "10:00:07"), (None, "8", 1, "nobody", "10:00:08"),
        ("S", "8", 1, "tie", "10:00:05"), ("S", "9", 1, "late", "09:59:00"),
    ))
    opts2 = RefreshOptions(lenient_casts=True, now=dt.datetime(2026, 2, 27, 0, 45, 1))
    refresh_silver(spark, store, contract, options=opts2)
    assert states(store, contract) == [
        ("N1", " BACK "), ("N2", "VOID"), ("N3", "LOST"), ("None8", "NOBODY"), ("None8", "NOBODY"), ("S1", "UNDATED"), ("S7", "NEW"),
    ]
    assert mark_of(store, contract) == at("10:00:08")
    written = {(r.branch, r.loan_no): r.write_date for r in store.read(contract.destination_table).collect()}
    assert written["N", 1] == "2026-02-26 00:45:01" and written["N", 2] == "2026-02-27 00:45:01"

    version = store.manifest(contract.destination_table).version
    third = refresh_silver(spark, store, contract, options=opts2)
    assert third.outcome == "no_new_data"
    assert store.manifest(contract.destination_table).version == version


def test_rerun_after_stop_between_write_and_mark(spark, store, contract):
    """A run that committed the table but not the mark: the rerun finishes the mark only."""
    store.append(contract.source_table, exports(spark, ("N", "1", 1, "a", "10:00:00"), (None, None, 1, "k", "10:00:01"), ("N", None, 1, "k", "10:00:01")))
    opts = RefreshOptions(lenient_casts=True)
    refresh_silver(spark, store, contract, options=opts)
    before = states(store, contract)
    # simulate the lost mark write: drop the mark table's row for the contract
    store.overwrite("load_marks", store.read("load_marks").where(F.lit(False)))
    again = refresh_silver(spark, store, contract, options=opts)
    assert again.outcome == "no_new_data"
    assert states(store, contract) == before == [("N1", "A"), ("NNone", "K")]
    assert mark_of(store, contract) == at("10:00:01")


def test_no_required_column_means_no_filter(spark):
    df = spark.createDataFrame([(None, None), (1, None)], "a int, b int")
    assert ops.drop_null_rows(df, []).count() == 2
    assert ops.drop_null_rows(df, ["a", "b"]).count() == 1
    assert ops.drop_null_rows(df, ["a", "b"], how="any").count() == 0


def test_composite_key_with_spaces_and_ties(spark):
    c = DataContract.from_record({
        "contract_id": "9", "source_table": "s", "destination_table": "d",
        "pk_columns": "a, b", "watermark_column": "t", "ordering_column": "t",
        "column_mapping": [
            {"source_column": x, "destination_column": x, "type": None, "nullable": True, "cast": False}
            for x in ("a", "b", "t", "v")
        ],
        "quality_procedures": [],
    })
    assert c.pk_columns == ("a", "b")
    df = spark.createDataFrame(
        [(1, 1, 5, "x"), (1, 1, 5, "y"), (1, 2, 5, "z"), (None, None, 1, "n1"), (None, None, 2, "n2")],
        "a int, b int, t int, v string",
    )
    out = ops.prepare_batch(df, c)
    got = sorted((r.a, r.b, r.v) for r in out.collect() if r.a is not None)
    assert got == [(1, 1, "y"), (1, 2, "z")]
    nulls = [r.v for r in out.collect() if r.a is None]
    assert nulls == ["n2"]


def test_bad_number_text_under_both_cast_modes(spark, store, contract):
    good = exports(spark, ("N", "1", 1, "out", "10:00:00"), ("N", "2", 1, "out", "10:00:01"), ("N", "3", 1, "out", "10:00:02"))
    fee = F.element_at(F.array(F.lit("x"), F.lit(" 1e1 "), F.lit("NaN")), F.col("loan.number").cast("int"))
    store.append(contract.source_table, good.withColumn("fee", fee))
    with pytest.raises(ops.CastError, match="fee"):
        refresh_silver(spark, store, contract, options=RefreshOptions(lenient_casts=False))
    assert not store.exists(contract.destination_table) and not store.exists("load_marks")
    refresh_silver(spark, store, contract, options=RefreshOptions(lenient_casts=True))
    got = {r.loan_no: r.fee for r in store.read(contract.destination_table).collect()}
    assert got[1] is None and got[2] == 10.0 and got[3] != got[3]


def test_unicode_case_and_space_rules(spark):
    df = spark.createDataFrame([("İyi", "straße", " a\t ")], "a string, b string, c string")
    c = DataContract.from_record({
        "contract_id": "u", "source_table": "s", "destination_table": "d", "pk_columns": "a",
        "watermark_column": "a", "ordering_column": "a",
        "column_mapping": [{"source_column": x, "destination_column": x, "type": "string", "nullable": True}
                           for x in "abc"],
        "quality_procedures": [
            {"procedure": "lower_case_columns", "columns": "a, b"},
            {"procedure": "strip_str_columns", "columns": "c"},
            {"procedure": "no_such_procedure", "columns": "a"},
        ],
    })
    with pytest.warns(UserWarning):
        out, touched = ops.apply_quality_procedures(df, c)
    r = out.collect()[0]
    assert r.a == "i̇yi" and r.b == "straße" and r.c == " a\t"
    assert touched == {"a", "b", "c"}
    twice, _ = ops.apply_quality_procedures(out, c)
    assert twice.collect() == out.collect()


def test_spec_files_one_or_many_per_file(spark, tmp_path):
    """Spec files made up for the test: one file with a single spec, one with a list."""
    from strata.specs import load_spec_files

    one = {"name": "volume_json-bronze.t.a", "catalog": "bronze", "target_schema": "t",
           "target_table": "a", "continuous": False,
           "configuration": {"source_path": "/landing/a/", "description": "first"}}
    many = [
        {"name": "volume_csv-bronze.t.b", "catalog": "bronze", "target_schema": "t", "target_table": "b",
         "continuous": False, "configuration": {"source_path": "/landing/b/", "separator": ";"}},
        {"name": "kafka_json-bronze.t.c", "catalog": "bronze", "target_schema": "t", "target_table": "c",
         "continuous": True, "configuration": {"kafka_topic": "x", "json_schema": "a int"}},
    ]
    (tmp_path / "one.json").write_text(json.dumps(one, indent=2))
    (tmp_path / "many.json").write_text(json.dumps(many, indent=2))
    specs = load_spec_files(spark, str(tmp_path))
    assert [(s.name, s.format) for s in specs] == [
        ("kafka_json-bronze.t.c", "kafka_json"), ("volume_csv-bronze.t.b", "csv"), ("volume_json-bronze.t.a", "json"),
    ]
    assert specs[1].effective_separator == ";" and specs[2].effective_separator == "\t"
    assert specs[0].effective_offsets == "latest" and specs[0].continuous
    assert specs[2].target == "bronze.t.a" and specs[2].description == "first"
