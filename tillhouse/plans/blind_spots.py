"""Reports on issues that the enforced data quality rules miss, to help decide whether to tighten the rules."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, trunc, try_divide

from tillhouse.operators.profiling import summarize_each
from tillhouse.plans.suites import ACCEPTED_VALUES
from tillhouse.plans.transactions import STAGED_COLUMNS

# Exchange rates are updated monthly, so a rate older than this at the time of use is stale.
MAX_RATE_AGE_DAYS = 31


def stricter_rules() -> dict[str, Column]:
    """Return candidate rules for staged transactions: suspicious conditions that do not trigger quarantine."""
    unlisted_value_checks = (
        ~col(name).isin(*values)
        for name, values in ACCEPTED_VALUES.items()
        if name in STAGED_COLUMNS
    )
    return {
        "no_sale_time": col("transaction_ts").isNull(),
        "no_update_time": col("updated_at").isNull(),
        "updated_before_sale": col("updated_at") < col("transaction_ts"),
        "no_customer": col("customer_id").isNull(),
        "no_branch": col("branch_id").isNull(),
        "no_exchange_rate": col("rate_to_idr").isNull(),
        "zero_amount": col("amount_original") == 0,
        "unlisted_value": reduce(operator.or_, unlisted_value_checks),
    }


def rule_impact(
    staged_df: DataFrame, candidate_rules: Mapping[str, Column]
) -> DataFrame:
    """Return failure counts and the projected quarantine rate for each candidate rule and for ``any`` of them."""
    is_rejected = col("dq_reason").isNotNull()
    measures = {
        rule: {
            "failing_rows": count_if(fails),
            "newly_rejected": count_if(fails & ~is_rejected),
            "quarantine_rate": try_divide(count_if(fails | is_rejected), count("*")),
        }
        for rule, fails in {
            **candidate_rules,
            "any": reduce(operator.or_, candidate_rules.values()),
        }.items()
    }
    return summarize_each(staged_df, "rule", measures)


def rate_coverage(
    converted_df: DataFrame, max_age_days: int = MAX_RATE_AGE_DAYS
) -> DataFrame:
    """Return the transaction count, missing-rate count and maximum rate age per currency and month of sale."""
    missing_rate_count = count_if(col("rate_date").isNull())
    oldest_rate_age = F.max(datediff("transaction_date", "rate_date"))
    return converted_df.groupBy(
        "currency", trunc("transaction_date", "month").alias("month")
    ).agg(
        count("*").alias("transactions"),
        missing_rate_count.alias("without_rate"),
        oldest_rate_age.alias("max_rate_age_days"),
        ((missing_rate_count > 0) | (oldest_rate_age > max_age_days)).alias(
            "needs_rate"
        ),
    )
