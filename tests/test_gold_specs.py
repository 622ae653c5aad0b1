"""Gold aggregates built from gold specs."""

import pytest
from strata.plans.gold_specs import GoldSpec, build_gold


def test_spec_without_groups_and_bad_names(spark):
    """Rows and names made up for the test."""
    df = spark.createDataFrame([("a", 1), ("b", None), ("a", 3)], "k string, v int")
    total = build_gold(GoldSpec.from_record({
        "name": "t", "source_table": "x",
        "metrics": [{"name": "n", "fn": "count"}, {"name": "s", "fn": "sum", "column": "v"},
                    {"name": "nulls", "fn": "count_null", "column": "v"},
                    {"name": "keys", "fn": "count_distinct", "column": "k"}],
    }), df).collect()[0]
    assert (total.n, total.s, total.nulls, total.keys) == (3, 4, 1, 2)
    with pytest.raises(ValueError):
        build_gold(GoldSpec.from_record({"name": "t", "source_table": "x",
                                         "metrics": [{"name": "n", "fn": "median_of_medians"}]}), df)
