"""Compute summary metrics for the source data and compare them with a baseline.

A scope is a predicate that selects the raw rows to measure. Multiple scopes let the metrics for the current tables and
for an earlier snapshot share the same scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, upper, when

from tillhouse.entities import BRANCHES, CUSTOMERS, TRANSACTIONS, RawTables
from tillhouse.operators.dedup import aggregate_by_key
from tillhouse.operators.profiling import summarize_each, total
from tillhouse.plans.source_profile import (
    Measures,
    amount_measures,
    has_conflicting_values,
    lag_measures,
    lag_seconds,
    summarize_master_keys,
    name_lacks_city,
    duplicate_measures,
)

# Absolute tolerance for comparing non-count metrics with their baseline.
_TOLERANCE = 0.05
_FRACTIONAL_METRICS = ("amount_min", "lag_mean", "lag_max")


def source_metrics(raw: RawTables, scopes: Mapping[str, Column]) -> DataFrame:
    """Return the 31 source metrics, with one row per ``metric`` and one value column per scope."""
    metric_dfs = [
        *_transaction_metrics(raw, scopes),
        *_customer_metrics(raw, scopes),
        *_branch_metrics(raw, scopes),
    ]
    return reduce(DataFrame.union, metric_dfs)


def compare_metrics(metrics: DataFrame) -> DataFrame:
    """Add ``is_match``, comparing computed and expected values. Counts must be equal, others within tolerance."""
    abs_diff = F.abs(col("computed") - col("expected"))
    is_match = when(
        col("metric").isin(*_FRACTIONAL_METRICS), abs_diff < _TOLERANCE
    ).otherwise(abs_diff == 0)
    return metrics.withColumn("is_match", is_match.eqNullSafe(True))


def compare_metrics_to_earlier_loads(
    raw: RawTables, loaded_before: datetime
) -> DataFrame:
    """Compare the current metrics with those of the rows ingested before ``loaded_before``."""
    scopes = {"computed": lit(True), "expected": col("ingestion_ts") < loaded_before}
    return compare_metrics(source_metrics(raw, scopes))


def compare_metrics_to_baseline(raw: RawTables, baseline: DataFrame) -> DataFrame:
    """Compare the current metrics with a ``baseline`` that has ``metric`` and ``expected`` columns."""
    return compare_metrics(
        source_metrics(raw, {"computed": lit(True)}).join(baseline, "metric", "left")
    )


def _aggregate_metrics(
    scopes: Iterable[str], df: DataFrame, build_measures: Callable[[str], Measures]
) -> DataFrame:
    """Evaluate ``build_measures(scope)`` for every scope in a single aggregation and return one row per metric."""
    by_scope = {scope: build_measures(scope) for scope in scopes}
    names = next(iter(by_scope.values()))
    by_metric = {
        name: {scope: exprs[name].cast("double") for scope, exprs in by_scope.items()}
        for name in names
    }
    return summarize_each(df, "metric", by_metric)


def _transaction_metrics(
    raw: RawTables, scopes: Mapping[str, Column]
) -> Iterator[DataFrame]:
    def build_row_measures(scope_name: str) -> Measures:
        scope = scopes[scope_name]
        measures = amount_measures(scope) | lag_measures(scope)
        return {
            "transactions_rows": count_if(scope),
            **{
                m: measures[m]
                for m in (
                    "amount_null",
                    "amount_negative",
                    "amount_min",
                    "neg_success",
                    "promo_null",
                )
            },
            "fk_c99999": count_if(
                scope & (col(CUSTOMERS.key) == CUSTOMERS.broken_marker)
            ),
            "fk_b999": count_if(scope & (col(BRANCHES.key) == BRANCHES.broken_marker)),
            "currency_usd": count_if(scope & (col("currency") == "USD")),
            "currency_idr": count_if(scope & (col("currency") == "IDR")),
            **{m: measures[m] for m in ("lag_mean", "lag_max", "lag_gt_1day")},
        }

    def build_key_measures(scope_name: str) -> Measures:
        measures = duplicate_measures(col(scope_name))
        return {
            "txn_unique": measures["unique_ids"],
            "txn_dup_ids": measures["duplicate_ids"],
        }

    transactions = raw.transactions.withColumns(
        {"lag_seconds": lag_seconds(), "currency": upper("currency")}
    )
    per_id = raw.transactions.groupBy(TRANSACTIONS.key).agg(
        *(count_if(s).alias(name) for name, s in scopes.items())
    )
    yield _aggregate_metrics(scopes, transactions, build_row_measures)
    yield _aggregate_metrics(scopes, per_id, build_key_measures)


def _customer_metrics(
    raw: RawTables, scopes: Mapping[str, Column]
) -> Iterator[DataFrame]:
    conflict_cols = {
        "conflict_email": "email",
        "conflict_phone": "phone_number",
        "conflict_birth_date": "birth_date",
        "conflict_occupation": "occupation",
        "conflict_income_band": "income_band",
        "conflict_kyc_status": "kyc_status",
    }

    def build_key_measures(scope_name: str) -> Measures:
        measures = duplicate_measures(col(f"{scope_name}_rows"))
        return {
            "customers_rows": measures["row_count"],
            "cust_dup_ids": measures["duplicate_ids"],
            "cust_dup_rows": measures["duplicate_rows"],
            "inactive_cust": total(f"{scope_name}_inactive"),
            "txn_ref_inactive_cust": total(f"{scope_name}_inactive_sales"),
        }

    conflict_flags = (
        has_conflicting_values(when(scope, col(column))).alias(f"{name}_{column}")
        for name, scope in scopes.items()
        for column in conflict_cols.values()
    )
    per_id = aggregate_by_key(raw.customers, [CUSTOMERS.key], *conflict_flags)
    yield _aggregate_metrics(
        scopes, summarize_master_keys(raw, CUSTOMERS, scopes), build_key_measures
    )
    yield _aggregate_metrics(
        scopes,
        per_id,
        lambda name: {
            m: count_if(f"{name}_{column}") for m, column in conflict_cols.items()
        },
    )


def _branch_metrics(
    raw: RawTables, scopes: Mapping[str, Column]
) -> Iterator[DataFrame]:
    def build_key_measures(scope_name: str) -> Measures:
        measures = duplicate_measures(col(f"{scope_name}_rows"))
        return {
            "branches_rows": measures["row_count"],
            "branch_dup_rows": measures["duplicate_rows"],
            "inactive_branch": total(f"{scope_name}_inactive"),
            "txn_ref_inactive_branch": total(f"{scope_name}_inactive_sales"),
        }

    def build_row_measures(scope_name: str) -> Measures:
        return {
            "branch_name_city_mismatch": count_if(
                scopes[scope_name] & name_lacks_city()
            )
        }

    yield _aggregate_metrics(
        scopes, summarize_master_keys(raw, BRANCHES, scopes), build_key_measures
    )
    yield _aggregate_metrics(scopes, raw.branches, build_row_measures)
