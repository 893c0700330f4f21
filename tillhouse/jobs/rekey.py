"""Update the foreign keys of existing fact rows of any age after a dimension changes. Other columns are unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct, when, xxhash64

from tillhouse.functions.keys import UNKNOWN_SK, key_or_unknown
from tillhouse.functions.times import to_date_key
from tillhouse.operators.asof import point_in_time_join
from tillhouse.operators.dimensions import exclude_unknown_member
from tillhouse.operators.sieve import split_by_keys, split_possible_duplicates
from tillhouse.plans.star import Calendar
from tillhouse.plans.transactions import KEY, transaction_versions
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.table import Table

# Maximum number of fact rows per day partition that one task re-keys, and therefore writes to one file.
_KEY_UPDATES_PER_SPLIT = 500_000


def rekey_dates(
    fact_table: Table, old_calendar: Calendar, new_calendar: Calendar
) -> None:
    """Update ``date_sk`` in the day partitions covered by exactly one of the calendars. Other partitions are not read.

    Rows stay in the same partition, so they are rewritten without a shuffle.
    """
    if days := {
        day
        for day in fact_table.days()
        if day and old_calendar.covers(day) != new_calendar.covers(day)
    }:
        is_covered = fact_table.on_days(
            {day for day in days if new_calendar.covers(day)}
        )
        date_sk = key_or_unknown(when(is_covered, to_date_key(fact_table.day)))
        rekeyed_df = (
            fact_table.read_to_copy()
            .filter(fact_table.on_days(days))
            .withColumn("date_sk", date_sk)
        )
        fact_table.replace_days(rekeyed_df, days, gathered=True)


def rekey_customers(
    fact_table: Table,
    raw_df: DataFrame,
    dim_customer_df: DataFrame,
    include_unknown: bool = True,
) -> DataFrame:
    """Re-resolve each fact row to the customer version valid at transaction time, and rewrite affected partitions.

    The fact table does not store the customer ID, so it is looked up from the matching transaction version in
    ``raw_df``. Rows that reference the unknown member are skipped unless ``include_unknown`` is set. Rows whose key
    cannot change are not shuffled. Returns the IDs of the updated rows.
    """
    fact_df = fact_table.read()
    eligible_df = (
        fact_df if include_unknown else fact_df.filter(col("customer_sk") != UNKNOWN_SK)
    )
    versions_df = exclude_unknown_member(dim_customer_df, "customer_sk").select(
        "customer_id", "customer_sk", "valid_from", "valid_to"
    )
    fk_cols = {
        "customer_sk": key_or_unknown(col("customer_sk")),
        "customer_valid_from": col("valid_from"),
    }
    new_fk = struct(*(expr.alias(name) for name, expr in fk_cols.items()))

    with create_scratch_folder(fact_table.spark) as scratch_folder:
        stale_keys_df = materialize(
            _find_stale_customer_keys(eligible_df, versions_df), scratch_folder
        )
        possibly_stale_df, valid_df = split_by_keys(
            eligible_df, stale_keys_df, "customer_sk"
        )
        ambiguous_df, _ = split_by_keys(
            valid_df,
            materialize(_find_ids_with_multiple_customers(raw_df), scratch_folder),
            KEY,
        )
        to_resolve_df = possibly_stale_df.union(ambiguous_df).select(
            KEY, "updated_at", "transaction_ts", struct(*fk_cols).alias("old")
        )
        resolved_df = point_in_time_join(
            _with_customer_id(to_resolve_df, raw_df),
            versions_df,
            "customer_id",
            "transaction_ts",
            raw_df,
        )
        changed_df = fact_table.with_day(
            resolved_df.withColumn("new", new_fk).filter("new != old")
        )
        updates_df = materialize(changed_df.select(KEY, fact_table.day, "new"))
        if updates_per_day := dict(
            updates_df.groupBy(fact_table.day).count().collect()
        ):
            candidates_df, unchanged_df = split_by_keys(
                fact_table.read_to_copy().filter(fact_table.on_days(updates_per_day)),
                updates_df,
                KEY,
            )
            joined_df = _join_key_updates(
                candidates_df,
                updates_df,
                fact_table.day,
                pieces=max(updates_per_day.values()) // _KEY_UPDATES_PER_SPLIT + 1,
            )
            updated_cols = {
                name: when(col("new").isNull(), col(name)).otherwise(col("new")[name])
                for name in fk_cols
            }
            rekeyed_df = joined_df.withColumns(updated_cols).select(*fact_df.columns)
            fact_table.amend_days(
                unchanged_df.unionByName(rekeyed_df), fact_df.limit(0), updates_per_day
            )
    return updates_df.select(KEY)


def _join_key_updates(
    fact_df: DataFrame, updates_df: DataFrame, day_col: Column, pieces: int
) -> DataFrame:
    """Add each fact row's ``new`` foreign key, or null if unchanged. The same shuffle also repartitions by day."""
    combined_df = fact_df.unionByName(updates_df, allowMissingColumns=True)
    salted_df = combined_df.withColumn(
        "piece", pmod(xxhash64(KEY), lit(pieces))
    ).repartition(day_col, "piece")
    new_fk = F.max("new").over(Window.partitionBy(xxhash64(KEY), KEY, day_col, "piece"))
    return (
        salted_df.withColumn("is_fact", isnull("new"))
        .withColumn("new", new_fk)
        .filter("is_fact")
    )


def _find_stale_customer_keys(fact_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return customer keys whose version is missing, has a different start, or does not cover all its transactions."""
    ranges_df = fact_df.groupBy(
        "customer_sk", "customer_valid_from", isnull("transaction_ts")
    ).agg(
        F.min("transaction_ts").alias("earliest"),
        F.max("transaction_ts").alias("latest"),
    )
    is_covered = (col("earliest") >= col("valid_from")) & (
        isnull("valid_to") | (col("latest") < col("valid_to"))
    )
    is_valid = is_covered & (col("customer_valid_from") == col("valid_from"))
    joined_df = ranges_df.join(versions_df.drop("customer_id"), "customer_sk", "left")
    return joined_df.filter(~is_valid.eqNullSafe(True)).select("customer_sk")


def _find_ids_with_multiple_customers(raw_df: DataFrame) -> DataFrame:
    possible_duplicates_df, _ = split_possible_duplicates(
        raw_df.select(KEY, "customer_id"), [KEY]
    )
    return (
        possible_duplicates_df.distinct()
        .groupBy(KEY)
        .count()
        .filter("count > 1")
        .select(KEY)
    )


def _with_customer_id(fact_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    candidates_df, _ = split_by_keys(raw_df, fact_df, KEY)
    lookup_df = (
        transaction_versions(candidates_df, through="customer_id")
        .groupBy(
            struct(KEY, col("version.updated_ts").alias("updated_at")).alias("source")
        )
        .agg(
            F.max(col("version").dropFields("updated_ts"))["customer_id"].alias(
                "customer_id"
            )
        )
    )
    # A struct join key makes the timestamp comparison null-safe and lets the join reuse the aggregation's shuffle.
    joined_df = (
        fact_df.withColumn("source", struct(KEY, "updated_at"))
        .drop(KEY, "updated_at")
        .join(lookup_df, "source")
    )
    return joined_df.withColumn(KEY, col("source")[KEY]).drop("source")
