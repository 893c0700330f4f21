"""Profile the raw tables to identify and quantify data quality issues in the source.

Measures take a ``scope``, a predicate that selects the rows to include.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_date,
    try_divide,
    unix_seconds,
    upper,
    when,
)

from tillhouse.entities import ENTITIES, MASTER_ENTITIES, Entity, RawTables
from tillhouse.functions.text import strip
from tillhouse.functions.times import SECONDS_PER_DAY, parse_mixed_timestamp
from tillhouse.operators.dedup import aggregate_by_key
from tillhouse.operators.profiling import (
    histogram,
    summarize,
    summarize_each,
    total,
    value_counts,
)

Measures = dict[str, Column]

TIME_COLUMNS = ("transaction_date", "updated_at")
CATEGORICAL_COLUMNS = (
    "currency",
    "fraud_flag",
    "payment_method",
    "transaction_status",
    "channel",
    "merchant_category",
    "device_type",
)


def amount_measures(scope: Column) -> Measures:
    """Build measures for null, negative, zero and minimum amounts, negative successful sales and missing promos."""
    amount = col("amount")
    return {
        "amount_null": count_if(scope & amount.isNull()),
        "amount_negative": count_if(scope & (amount < 0)),
        "amount_zero": count_if(scope & (amount == 0)),
        "amount_min": F.min(when(scope, amount)),
        "neg_success": count_if(
            scope & (amount < 0) & (upper("transaction_status") == "SUCCESS")
        ),
        "promo_null": count_if(scope & (coalesce("promo_code", lit("")) == "")),
    }


def lag_seconds() -> Column:
    """Return the seconds between a raw transaction's sale and update, parsing all source timestamp formats."""
    sold_at, updated_at = (
        unix_seconds(parse_mixed_timestamp(col(name))) for name in TIME_COLUMNS
    )
    return updated_at - sold_at


def lag_measures(scope: Column) -> Measures:
    """Build summary statistics, in days, for the ``lag_seconds`` column."""
    lag = when(scope, col("lag_seconds"))
    return {
        "rows_with_lag": count(lag),
        "lag_min": F.min(lag) / SECONDS_PER_DAY,
        "lag_mean": avg(lag) / SECONDS_PER_DAY,
        "lag_max": F.max(lag) / SECONDS_PER_DAY,
        "lag_gt_1day": count_if(lag > SECONDS_PER_DAY),
    }


def duplicate_measures(row_count: Column) -> Measures:
    """Build duplicate key measures for a DataFrame with one row per key and that key's ``row_count``."""
    return {
        "row_count": total(row_count),
        "unique_ids": count_if(row_count > 0),
        "duplicate_ids": count_if(row_count > 1),
        "duplicate_rows": total(when(row_count > 1, row_count)),
    }


def has_conflicting_values(column: Column) -> Column:
    """Return an aggregate that checks for multiple distinct non-null values without collecting them."""
    return F.min(column) != F.max(column)


def is_inactive(entity: Entity) -> Column:
    return upper(entity.status_column) == "INACTIVE"


def is_initially_inactive(entity: Entity, scope: Column) -> Column:
    """Return an aggregate that checks whether an id's earliest record is inactive.

    Ties within a load are broken by status in ascending order, nulls last.
    """
    status = upper(entity.status_column)
    sort_key = struct(
        "ingestion_ts", status.isNull().alias("is_blank"), status.alias("status")
    )
    return F.min(when(scope, sort_key))["status"] == "INACTIVE"


def name_lacks_city() -> Column:
    """Check whether a raw branch's name omits its city. Stricter than staging: blanks also count as mismatches."""
    city = upper(strip(col("city")))
    return ~((city != "") & upper("branch_name").contains(city)).eqNullSafe(True)


def amount_profile(transactions: DataFrame) -> DataFrame:
    return summarize(transactions, amount_measures(lit(True)))


def lag_profile(transactions: DataFrame) -> DataFrame:
    return summarize(
        transactions.select(lag_seconds().alias("lag_seconds")), lag_measures(lit(True))
    )


def lag_histogram(transactions: DataFrame, num_bins: int) -> DataFrame:
    """Return an equal-width histogram of the sale-to-update lag, with bin edges in days."""
    counts = histogram(
        transactions, lag_seconds(), num_bins, margin=SECONDS_PER_DAY // 2
    )
    edges = (
        (col(edge) / SECONDS_PER_DAY).alias(f"{edge}_days")
        for edge in ("lower", "upper")
    )
    return counts.select("bin", *edges, "row_count")


def future_date_profile(transactions: DataFrame, today: date) -> DataFrame:
    """Count rows dated after ``today`` and unparseable rows per timestamp column, and report its maximum value."""
    parsed = transactions.withColumns(
        {f"{name}_ts": parse_mixed_timestamp(col(name)) for name in TIME_COLUMNS}
    )
    measures = {
        name: {
            "future_rows": count_if(to_date(f"{name}_ts") > today),
            "max_value": F.max(f"{name}_ts"),
            "unparsed_rows": count(name) - count(f"{name}_ts"),
        }
        for name in TIME_COLUMNS
    }
    return summarize_each(parsed, "column_name", measures)


def category_counts(transactions: DataFrame) -> DataFrame:
    """Return value counts for each categorical column, including nulls, with each value's share of all rows."""
    counts = value_counts(
        transactions.withColumn("currency", upper("currency")), CATEGORICAL_COLUMNS
    )
    return counts.withColumn(
        "share", col("row_count") / transactions.agg(count("*")).scalar()
    )


def duplicate_key_profile(raw: RawTables) -> DataFrame:
    """Count rows, distinct ids and duplicate ids per entity, plus transaction ids with conflicting update times."""

    def profile_entity(entity: Entity) -> DataFrame:
        agg_exprs = [count("*").alias("rows")]
        conflict_count = lit(None).cast("long")
        if "updated_at" in entity.columns:
            agg_exprs.append(has_conflicting_values(col("updated_at")).alias("differs"))
            conflict_count = count_if("differs")
        measures = {"entity": lit(entity.name), **duplicate_measures(col("rows"))}
        per_id = aggregate_by_key(raw.of(entity), [entity.key], *agg_exprs)
        return summarize(per_id, measures | {"ids_differing_on_update": conflict_count})

    return reduce(DataFrame.union, map(profile_entity, ENTITIES))


def attribute_conflicts(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Count the keys with conflicting values in each column, alongside the total number of duplicate keys."""
    per_key = aggregate_by_key(
        df,
        [key],
        count("*").alias("rows"),
        *(has_conflicting_values(col(name)).alias(name) for name in columns),
    )
    measures = {
        "duplicate_ids": count_if(col("rows") > 1),
        **{name: count_if(name) for name in columns},
    }
    per_column = summarize(per_key, measures).unpivot(
        "duplicate_ids", columns, "column_name", "groups_in_conflict"
    )
    return per_column.select("column_name", "groups_in_conflict", "duplicate_ids")


def summarize_master_keys(
    raw: RawTables, entity: Entity, scopes: Mapping[str, Column]
) -> DataFrame:
    """Return ``<scope>_rows``, ``<scope>_inactive`` and ``<scope>_inactive_sales`` counts per master table id.

    ``<scope>_inactive_sales`` is the id's raw transaction count if its earliest record is inactive, and otherwise null.
    """
    measures = {}
    for name, scope in scopes.items():
        measures[f"{name}_rows"] = count_if(scope)
        measures[f"{name}_inactive"] = count_if(scope & is_inactive(entity))
        measures[f"{name}_began_inactive"] = is_initially_inactive(entity, scope)
    per_id = (
        raw.of(entity)
        .groupBy(entity.key)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    sales = raw.transactions.groupBy(entity.key).agg(
        *(count_if(s).alias(f"{n}_sales") for n, s in scopes.items())
    )
    return per_id.join(sales, entity.key, "left").withColumns(
        {
            f"{n}_inactive_sales": when(col(f"{n}_began_inactive"), col(f"{n}_sales"))
            for n in scopes
        }
    )


def inactive_profile(raw: RawTables) -> DataFrame:
    """Count inactive rows per master table, and raw transactions referencing ids whose earliest record is inactive."""

    def profile_entity(entity: Entity) -> DataFrame:
        measures = {
            "entity": lit(entity.name),
            "master_rows": total("all_rows"),
            "inactive_rows": total("all_inactive"),
            "inactive_share": try_divide(F.sum("all_inactive"), F.sum("all_rows")),
            "transaction_rows": total("all_inactive_sales"),
        }
        return summarize(
            summarize_master_keys(raw, entity, {"all": lit(True)}), measures
        )

    return reduce(DataFrame.union, map(profile_entity, MASTER_ENTITIES))
