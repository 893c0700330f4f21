"""Warehouse data quality tests: 25 on staging, 19 on dimensions, 23 on fact and quarantine, and 4 invariants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, datediff, explode, lit, to_date, when

from tillhouse.operators.expectations import (
    Expectation,
    accepted_values,
    expect_never,
    not_null,
    relationship,
    summarize_expectations,
    unique,
)
from tillhouse.plans.monitors import volume_baseline
from tillhouse.plans.star import DIMENSION_KEYS

# Values that the source's data contract allows in each categorical column, as they appear in staging.
ACCEPTED_VALUES = {
    "currency": ("USD", "IDR"),
    "payment_method": ("Cash", "Credit Card", "Debit Card", "QRIS", "Transfer"),
    "transaction_status": ("SUCCESS", "PENDING", "FAILED"),
    "channel": ("BRANCH", "MOBILE", "PARTNER", "WEB"),
    "merchant_category": ("ELECTRONICS", "FASHION", "FOOD", "GROCERY", "TRAVEL"),
    "device_type": ("ANDROID", "IOS", "WEB"),
    "customer_status": ("ACTIVE", "INACTIVE"),
    "customer_segment": ("GOLD", "PLATINUM", "SILVER"),
    "kyc_status": ("PENDING", "REJECTED", "VERIFIED"),
    "region": ("CENTRAL", "EAST", "WEST"),
    "branch_status": ("ACTIVE", "INACTIVE"),
    "branch_type": ("FLAGSHIP", "PARTNER", "REGULAR"),
}

# Test types that check a single column.
COLUMN_TESTS = ("unique", "not_null", "accepted_values", "relationships")


def _build_expectations(
    keys: Sequence[str], filled: Sequence[str] = (), listed: Sequence[str] = ()
) -> list[Expectation]:
    return [
        *map(unique, keys),
        *map(not_null, [*keys, *filled]),
        *(accepted_values(column, ACCEPTED_VALUES[column]) for column in listed),
    ]


def staging_expectations() -> dict[str, list[Expectation]]:
    """Return the expectations for each staging table."""
    return {
        "stg_transactions": _build_expectations(
            keys=["transaction_id"],
            filled=[
                "transaction_ts",
                "transaction_date",
                "currency",
                "transaction_status",
                "updated_at",
            ],
            listed=[
                "currency",
                "payment_method",
                "transaction_status",
                "channel",
                "merchant_category",
                "device_type",
            ],
        ),
        "stg_customers": _build_expectations(
            keys=["customer_id"],
            filled=["customer_status"],
            listed=["customer_status", "customer_segment", "kyc_status"],
        ),
        "stg_branches": _build_expectations(
            keys=["branch_id"],
            filled=["branch_status"],
            listed=["region", "branch_status", "branch_type"],
        ),
    }


def dimension_expectations() -> dict[str, list[Expectation]]:
    """Return the expectations for each dimension."""
    return {
        "dim_customer": _build_expectations(
            keys=["customer_sk"],
            filled=["customer_id", "valid_from", "is_current"],
            listed=["customer_status", "customer_segment", "kyc_status"],
        ),
        "dim_branch": _build_expectations(
            keys=["branch_sk", "branch_id"], listed=["branch_status", "branch_type"]
        ),
        "dim_date": _build_expectations(keys=["date_sk"]),
        "dim_exchange_rate": _build_expectations(keys=["rate_sk"], filled=["currency"]),
    }


def mart_expectations(
    dimensions: Mapping[str, DataFrame],
) -> dict[str, list[Expectation]]:
    """Return the fact and quarantine expectations, including the fact's foreign key checks against ``dimensions``."""
    fact_expectations = _build_expectations(
        keys=["transaction_pk", "transaction_id"],
        filled=[
            *DIMENSION_KEYS.values(),
            "currency",
            "transaction_ts",
            "updated_at",
            "is_quarantined",
            "loaded_at",
        ],
        listed=["currency", "transaction_status"],
    )
    return {
        "fact_transactions": fact_expectations
        + [relationship(key, dimensions[name]) for name, key in DIMENSION_KEYS.items()],
        "transactions_rejected": _build_expectations(
            keys=["transaction_id"], filled=["dq_reason", "rejected_at"]
        ),
    }


def column_expectations(
    models: Mapping[str, DataFrame],
) -> dict[str, list[Expectation]]:
    """Return all 67 expectations for the staging, dimension, fact and quarantine tables."""
    return staging_expectations() | dimension_expectations() | mart_expectations(models)


def _invariants(today: date) -> dict[str, tuple[str, Column]]:
    """Map each fact table invariant to the column it checks and its violation condition."""
    not_quarantined = ~col("is_quarantined")
    return {
        "amount_non_negative": (
            "amount_original",
            not_quarantined & (col("amount_original") < 0),
        ),
        "no_future_date": (
            "transaction_ts",
            not_quarantined & (to_date("transaction_ts") > today),
        ),
        "quarantine_consistency": (
            "is_quarantined",
            not_quarantined == col("dq_reason").isNotNull(),
        ),
    }


def find_invariant_violations(fact: DataFrame, today: date) -> DataFrame:
    """Return one row per fact row and violated invariant, using a single scan."""
    violations = array(
        *(when(condition, test) for test, (_, condition) in _invariants(today).items())
    )
    days_ahead = when(
        col("test") == "no_future_date", datediff("transaction_ts", lit(today))
    )
    return (
        fact.withColumn("test", explode(violations))
        .filter(col("test").isNotNull())
        .select(
            "test",
            "transaction_id",
            "is_quarantined",
            "dq_reason",
            days_ahead.alias("days_in_future"),
        )
    )


def run_all_tests(models: Mapping[str, DataFrame], today: date) -> DataFrame:
    """Run all warehouse tests and return one row per test with its ``severity`` and ``status`` (pass, warn or fail).

    The test of today's volume only warns, because unusually low or high volume can be legitimate.
    """
    expectations = column_expectations(models)
    for test, (column, is_violated) in _invariants(today).items():
        expectations["fact_transactions"].append(
            expect_never(column, test, is_violated)
        )
    volume_result = volume_baseline(models["fact_transactions"], today, today).select(
        lit("fact_transactions").alias("model"),
        lit("transaction_ts").alias("column_name"),
        lit("volume_in_range").alias("test"),
        (~col("test_passed")).cast("long").alias("failures"),
        col("test_passed").alias("passed"),
        lit("warn").alias("severity"),
    )
    expectation_results = summarize_expectations(models, expectations).withColumn(
        "severity", lit("error")
    )
    results = expectation_results.unionByName(volume_result, allowMissingColumns=True)
    status = (
        when(col("passed"), "pass")
        .when(col("severity") == "warn", "warn")
        .otherwise("fail")
    )
    return results.withColumn("status", status)
