"""Data quality tests. All tests on all tables run as one query, so a failing test never blocks another.

Each test selects the values it needs to check: every key for a uniqueness test, and only the violating values for a
row-level test. These are pre-aggregated within each task. Keys are shuffled as fingerprints, and the full key is
shuffled only when its fingerprint may be a duplicate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tillhouse.operators.dedup import prefilter_by_key
from tillhouse.operators.sieve import flag_possible_duplicates
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Expectation:
    """A data quality test on one column.

    ``evidence`` is the value to check, or null for rows that cannot fail. ``counts`` sets how failures are counted
    among the non-null values: per row (``rows``), per distinct value (``values``) or per duplicated value
    (``repeated``). Values found in the single-column DataFrame ``cleared_by`` are not failures.
    """

    column: str
    test: str
    evidence: Column
    counts: str = "rows"
    cleared_by: DataFrame | None = None


def expect_never(column: str, test_name: str, violation: Column) -> Expectation:
    """Build a test that fails once per row where ``violation`` is true."""
    return Expectation(column, test_name, when(violation, test_name))


def not_null(column: str) -> Expectation:
    """Build a test that fails once per row where ``column`` is null."""
    return expect_never(column, "not_null", col(column).isNull())


def unique(column: str) -> Expectation:
    """Build a test that fails once per duplicated non-null value."""
    return Expectation(column, "unique", col(column), counts="repeated")


def accepted_values(column: str, values: Sequence[object]) -> Expectation:
    """Build a test that fails once per distinct non-null value with no exact match in ``values``."""
    return Expectation(
        column,
        "accepted_values",
        when(~col(column).isin(*values), col(column)),
        counts="values",
    )


def relationship(
    column: str, parent_df: DataFrame, parent_column: str | None = None
) -> Expectation:
    """Build a test that fails once per row whose non-null value is missing from ``parent_df``."""
    return Expectation(
        column,
        "relationships",
        col(column),
        cleared_by=parent_df.select(parent_column or column),
    )


def run_expectations(
    models: Mapping[str, DataFrame], expectations: Mapping[str, Sequence[Expectation]]
) -> DataFrame:
    """Run each model's tests and return one row per test: model, column_name, test, failures and passed."""
    return summarize_expectations(models, expectations).drop(
        "suspect_rows", "suspect_values"
    )


def summarize_expectations(
    models: Mapping[str, DataFrame], expectations: Mapping[str, Sequence[Expectation]]
) -> DataFrame:
    """Return the :func:`run_expectations` results plus counts of ``suspect_rows`` and distinct ``suspect_values``.

    For a uniqueness test, these counts include every non-null key.
    """
    test_metadata = []
    suspect_dfs = []
    key_dfs = []
    count_dfs = []
    for model, model_tests in expectations.items():
        tests = dict(enumerate(model_tests, start=len(test_metadata)))
        test_metadata += [
            (test_id, model, e.column, e.test, e.counts) for test_id, e in tests.items()
        ]
        fk_tests = {
            test_id: e for test_id, e in tests.items() if e.cleared_by is not None
        }
        unique_tests = {
            test_id: e
            for test_id, e in tests.items()
            if e.counts == "repeated" and test_id not in fk_tests
        }
        if other_tests := {
            test_id: e
            for test_id, e in tests.items()
            if test_id not in fk_tests | unique_tests
        }:
            suspect_dfs.append(_extract_suspect_values(models[model], other_tests))
        if unique_tests:
            key_dfs.append(_extract_suspect_values(models[model], unique_tests))
        count_dfs += [
            _count_orphans(models[model], test_id, e) for test_id, e in fk_tests.items()
        ]

    if suspect_dfs:
        count_dfs.append(_count_values(suspect_dfs))
    if key_dfs:
        count_dfs.append(_count_keys(key_dfs))
    is_single_value = col("value").isNotNull()
    metrics_df = (
        reduce(DataFrame.union, count_dfs)
        .groupBy("number")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(when(is_single_value, 1).otherwise(col("rows"))).alias("values"),
            count_if(is_single_value & (col("rows") > 1)).alias("repeated"),
        )
    )
    tests_df = create_literal_df(
        metrics_df.sparkSession,
        test_metadata,
        "number int, model string, column_name string, test string, counts string",
    )
    failure_counts = (
        when(col("counts") == metric, col(metric))
        for metric in ("rows", "values", "repeated")
    )
    failures = coalesce(*failure_counts, lit(0))
    return tests_df.join(metrics_df, "number", "left").select(
        "model",
        "column_name",
        "test",
        failures.alias("failures"),
        (failures == 0).alias("passed"),
        *(
            coalesce(metric, lit(0)).alias(f"suspect_{metric}")
            for metric in ("rows", "values")
        ),
    )


def list_failures(
    models: Mapping[str, DataFrame],
    expectations: Mapping[str, Sequence[Expectation]],
    keys: Mapping[str, str],
) -> DataFrame:
    """Return one row per failure counted by :func:`run_expectations`.

    The columns are model, column_name, test, record_key, value and row_count. Tests that count rows list each failing
    row, with the model's key column from ``keys`` and the tested value as strings. Tests that count values list each
    failing value with its row count and a null record_key.
    """
    failure_dfs = (
        _list_model_failures(
            models[model], dict(enumerate(model_tests)), keys[model]
        ).select(lit(model).alias("model"), "*")
        for model, model_tests in expectations.items()
    )
    return reduce(DataFrame.union, failure_dfs)


def _list_model_failures(
    df: DataFrame, tests: dict[int, Expectation], key: str
) -> DataFrame:
    row_tests = {test_id: e for test_id, e in tests.items() if e.counts == "rows"}
    unique_tests = {
        test_id: e for test_id, e in tests.items() if e.counts == "repeated"
    }
    value_tests = {
        test_id: e
        for test_id, e in tests.items()
        if test_id not in row_tests | unique_tests
    }
    count_dfs = (
        [_count_values([_extract_suspect_values(df, value_tests)])]
        if value_tests
        else []
    )
    if unique_tests:
        count_dfs.append(
            _count_keys([_extract_suspect_values(df, unique_tests)]).filter(
                col("value").isNotNull() & (col("rows") > 1)
            )
        )
    failure_dfs = [
        count_df.select("number", lit(None).cast("string"), "value", "rows")
        for count_df in count_dfs
    ]
    if row_tests:
        failure_dfs.append(
            _find_failing_rows(df, row_tests, key).select(
                "number", "record_key", "value", lit(1).cast("long")
            )
        )
    column_names, test_names = (
        lit(list(labels))
        for labels in zip(*((e.column, e.test) for e in tests.values()), strict=True)
    )
    combined_df = reduce(DataFrame.union, failure_dfs).toDF(
        "number", "record_key", "value", "row_count"
    )
    labels = column_names[col("number")].alias("column_name"), test_names[
        col("number")
    ].alias("test")
    return combined_df.select(*labels, "record_key", "value", "row_count")


def _find_failing_rows(
    df: DataFrame, tests: dict[int, Expectation], key: str
) -> DataFrame:
    """Return the failing rows for each row-level test.

    Orphaned foreign keys are found among the distinct values first, to avoid shuffling rows with valid references.
    """

    def build_suspect_struct(test_id: int, test: Expectation) -> Column:
        value = col(test.column).cast("string")
        return when(
            test.evidence.isNotNull(),
            struct(lit(test_id).alias("number"), value.alias("value")),
        )

    def select_suspect_rows(selected_tests: dict[int, Expectation]) -> DataFrame:
        entries = inline(array(*starmap(build_suspect_struct, selected_tests.items())))
        return df.select(col(key).cast("string").alias("record_key"), entries).filter(
            "number IS NOT NULL"
        )

    non_fk_tests = {test_id: e for test_id, e in tests.items() if e.cleared_by is None}
    fk_tests = {test_id: e for test_id, e in tests.items() if e.cleared_by is not None}
    failure_dfs = [select_suspect_rows(non_fk_tests)] if non_fk_tests else []
    if fk_tests:
        join_key = struct("number", "value").alias("link")
        orphans_df = reduce(
            DataFrame.union,
            (_count_orphans(df, test_id, e) for test_id, e in fk_tests.items()),
        )
        orphan_keys_df = materialize(orphans_df.select(join_key))
        candidates_df = prefilter_by_key(
            select_suspect_rows(fk_tests).select("*", join_key), orphan_keys_df, "link"
        )
        failure_dfs.append(
            candidates_df.join(orphan_keys_df, "link", "left_semi").drop("link")
        )
    return reduce(DataFrame.unionByName, failure_dfs)


def _extract_suspect_values(df: DataFrame, tests: dict[int, Expectation]) -> DataFrame:
    values = array(
        *(expectation.evidence.cast("string") for expectation in tests.values())
    )
    suspect_df = df.select(posexplode(values).alias("position", "value")).filter(
        col("value").isNotNull()
    )
    return suspect_df.select(lit(list(tests))[col("position")].alias("number"), "value")


def _count_values(value_dfs: Sequence[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, value_dfs)
        .groupBy("number", "value")
        .agg(count("*").alias("rows"))
    )


def _count_keys(key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Count values that are rarely duplicated. Values known to be unique are grouped together under a null value."""
    flagged_df = flag_possible_duplicates(
        reduce(DataFrame.union, key_dfs), ["number", "value"]
    )
    return _count_values(
        [
            flagged_df.select(
                "number", when(col("may_repeat"), col("value")).alias("value")
            )
        ]
    )


def _count_orphans(df: DataFrame, test_id: int, test: Expectation) -> DataFrame:
    """Count the rows for each foreign key value missing from the parent.

    Values are compared as strings, or as longs when both sides are integral, to reduce shuffle size.
    """
    sides = df.select(test.evidence), test.cleared_by
    key_type = (
        "long"
        if all(isinstance(side.schema[0].dataType, IntegralType) for side in sides)
        else "string"
    )
    child_df, parent_df = (
        side.toDF("value").select(col("value").cast(key_type)) for side in sides
    )
    counts_df = (
        child_df.filter(col("value").isNotNull())
        .groupBy("value")
        .agg(count("*").alias("rows"))
    )
    orphans_df = counts_df.join(parent_df, "value", "left_anti")
    return orphans_df.select(
        lit(test_id).alias("number"), col("value").cast("string"), "rows"
    )
