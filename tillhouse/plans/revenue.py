"""Revenue reports. Sales are pre-aggregated by join key so that hot keys do not skew the dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    to_date,
    trunc,
    when,
)

from tillhouse.functions.keys import UNKNOWN_ID, UNKNOWN_SK
from tillhouse.operators.dimensions import exclude_unknown_member
from tillhouse.plans.star import is_weekend


def filter_valid_sales(fact: DataFrame) -> DataFrame:
    """Return the rows that count as revenue: successful and not quarantined."""
    return fact.filter(
        ~col("is_quarantined") & (col("transaction_status") == "SUCCESS")
    )


def regional_revenue(
    fact: DataFrame, dim_branch: DataFrame, branch_key: str = "branch_sk"
) -> DataFrame:
    """Aggregate revenue by month, region and weekend flag. ``unconverted`` counts sales with no exchange rate."""
    day = to_date("transaction_ts")
    per_branch = (
        filter_valid_sales(fact)
        .filter(day.isNotNull())
        .groupBy(
            branch_key,
            trunc(day, "month").alias("month"),
            is_weekend(day).alias("is_weekend"),
        )
        .agg(
            count("*").alias("transactions"),
            count_if(col("amount_idr").isNull()).alias("unconverted"),
            F.sum("amount_idr").alias("revenue_idr"),
        )
    )
    regions = exclude_unknown_member(dim_branch, "branch_sk").select(
        branch_key, "region"
    )
    return (
        per_branch.join(regions, branch_key, "left")
        .groupBy(
            "month", coalesce("region", lit(UNKNOWN_ID)).alias("region"), "is_weekend"
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("transactions", "unconverted", "revenue_idr")
            )
        )
    )


def revenue_by_verification(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Aggregate revenue by the customer's KYC status at the time of sale and their current KYC status.

    Both are UNKNOWN for the unknown customer. A known customer without a status shows as MISSING.
    """
    status = coalesce("kyc_status", lit("MISSING"))
    current_status = F.max(when(col("is_current"), status)).over(
        Window.partitionBy("customer_id")
    )
    versions = exclude_unknown_member(dim_customer, "customer_sk").select(
        "customer_sk",
        "customer_id",
        status.alias("kyc_then"),
        current_status.alias("kyc_now"),
    )
    per_version = (
        filter_valid_sales(fact)
        .groupBy("customer_sk")
        .agg(count("*").alias("transactions"), F.sum("amount_idr").alias("revenue_idr"))
    )
    return (
        per_version.join(versions, "customer_sk", "left")
        .fillna(UNKNOWN_ID, ["kyc_then", "kyc_now"])
        .groupBy("kyc_then", "kyc_now")
        .agg(
            F.sum("transactions").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
            F.sum("revenue_idr").alias("revenue_idr"),
        )
    )


def daily_currency_totals(transactions: DataFrame) -> DataFrame:
    """Count and sum successful sales with a non-negative amount per day and currency, without currency conversion."""
    is_valid_sale = (col("transaction_status") == "SUCCESS") & (col("amount") >= 0)
    return (
        transactions.filter(is_valid_sale)
        .dropna(subset=["transaction_ts", "currency"])
        .groupBy(to_date("transaction_ts").alias("transaction_day"), "currency")
        .agg(count("*").alias("transactions"), F.sum("amount").alias("total_amount"))
    )


def daily_fact_summary(fact: DataFrame) -> DataFrame:
    """Return total, quarantined and unknown-member row counts per date key, with the total amount of clean rows."""
    return fact.groupBy("date_sk").agg(
        count("*").alias("transactions"),
        count_if("is_quarantined").alias("quarantined"),
        count_if(col("customer_sk") == UNKNOWN_SK).alias("unknown_customers"),
        count_if(col("branch_sk") == UNKNOWN_SK).alias("unknown_branches"),
        F.sum(when(~col("is_quarantined"), col("amount_idr"))).alias(
            "clean_amount_idr"
        ),
    )
