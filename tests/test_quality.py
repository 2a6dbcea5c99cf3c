"""Checks count planted failures, let NULL pass all but not_null, and never drop rows."""

from pyspark.sql import functions as F

from tripkit.operators import quality


def test_planted_failures_are_counted(spark):
    rows = [(1, 5.0, 1), (1, 0.0, 6), (None, -1.0, None), (2, None, 0), (3, 2.0, 2)]
    df = spark.createDataFrame(rows, "id long, amount double, code long")
    checks = [
        quality.not_null("id"),
        quality.unique("id"),
        quality.positive("amount"),
        quality.non_negative("amount"),
        quality.accepted_values("code", [1, 2, 3, 4, 5]),
        quality.custom("row_count", F.count(F.lit(1)), expected=5),
    ]
    got = {(r.column_name, r.check_name): (r.observed, r.expected, r.passed)
           for r in quality.run_checks(df, "t", checks).collect()}
    assert got == {
        ("id", "not_null"): (1, 0, False),
        ("id", "unique"): (1, 0, False),
        ("amount", "positive"): (2, 0, False),
        ("amount", "non_negative"): (1, 0, False),
        ("code", "accepted_values"): (2, 0, False),
        (None, "row_count"): (5, 5, True),
    }
    assert df.count() == 5


def test_repeated_keys_groups_nulls(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, "c"), (2, "d")],
                               "k long, v string")
    got = {(r.k, r.copies) for r in quality.repeated_keys(df, ["k"]).collect()}
    assert got == {(None, 2), (1, 2)}


def test_checks_run_in_one_pass(spark):
    df = spark.range(10)
    out = quality.run_checks(df, "t", [quality.not_null("id"), quality.positive("id")])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range (") == 1
