from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.support.comparison import values
from tillhouse.operators import sieve
from tillhouse.operators.expectations import (
    accepted_values,
    list_failures,
    expect_never,
    not_null,
    relationship,
    run_expectations,
    summarize_expectations,
    unique,
)
from tillhouse.operators.rules import Rule, apply_rules
from tillhouse.sources.literals import create_literal_df


def test_counts_failures_for_each_expectation_type(spark):
    df = create_literal_df(
        spark, [(code,) for code in [*"aaabbc", "A", None, None]], "code string"
    )
    parent_df = create_literal_df(spark, [("b",), ("b",), (None,)], "known string")
    expectations = [
        unique("code"),
        not_null("code"),
        accepted_values("code", ["a"]),
        relationship("code", parent_df, "known"),
        expect_never("code", "is_z", col("code") == "z"),
    ]
    results_df = run_expectations(
        {"full": df, "empty": df.limit(0)},
        {"full": expectations, "empty": expectations},
    )
    assert values(
        results_df.filter("model = 'full'"), "test", "failures", "passed"
    ) == [
        ("accepted_values", 3, False),
        ("is_z", 0, True),
        ("not_null", 2, False),
        ("relationships", 5, False),
        ("unique", 2, False),
    ]
    assert values(results_df.filter("model = 'empty'"), "passed") == [True] * 5


def test_duplicate_key_count_is_exact_despite_fingerprint_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(
        sieve, "fingerprint", lambda *columns: pmod(xxhash64(*columns), lit(1000))
    )
    df = spark.range(1000).union(spark.range(10)).union(spark.range(5))
    results_df = summarize_expectations({"keys": df}, {"keys": [unique("id")]})
    assert values(results_df, "failures", "suspect_rows", "suspect_values") == [
        (10, 1015, 1000)
    ]


def test_failures_are_listed_per_row_or_per_value(spark):
    df = create_literal_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, ""), (4, None)], "id int, code string"
    )
    parent_df = create_literal_df(spark, [("b",), ("",)], "code string")
    expectations = [
        unique("code"),
        not_null("code"),
        accepted_values("code", ["a", "b"]),
        relationship("code", parent_df),
    ]
    failures_df = list_failures({"codes": df}, {"codes": expectations}, {"codes": "id"})
    assert values(failures_df, "test", "record_key", "value", "row_count") == [
        ("accepted_values", None, "", 1),
        ("not_null", "4", None, 1),
        ("relationships", "1", "a", 1),
        ("relationships", "1", "a", 1),
        ("unique", None, "a", 2),
    ]


def test_rule_evaluating_to_null_yields_null_flag_and_no_failure_reason(spark):
    rules = [
        Rule("negative", "is_negative", col("n") < 0),
        Rule("even", "is_even", col("n") % 2 == 0),
    ]
    assert values(
        apply_rules(create_literal_df(spark, [(-2,), (1,), (None,)], "n int"), rules)
    ) == [
        (-2, True, True, "negative|even"),
        (1, False, False, None),
        (None, None, None, None),
    ]
