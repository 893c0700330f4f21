"""Exact profiling for any table. Each profile uses map-side aggregation, so frequent values do not cause skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.text import column_named
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize


def unpivot_to_rows(
    label_column: str, entries: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that unpivots a row into one row per entry, with its key in ``label_column``."""
    return inline(_labelled_structs(label_column, entries))


def _labelled_structs(
    label_column: str, entries: Mapping[object, Mapping[str, Column]]
) -> Column:
    structs = (
        struct(
            lit(key).alias(label_column),
            *(value.alias(name) for name, value in columns.items()),
        )
        for key, columns in entries.items()
    )
    return array(*structs)


def summarize(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Return a single row with one column per named aggregate."""
    return df.agg(*(measure.alias(name) for name, measure in measures.items()))


def summarize_each(
    df: DataFrame, label_column: str, measures: Mapping[object, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per entry of ``measures``, with its key in ``label_column``, in a single pass over ``df``."""
    return df.agg(_labelled_structs(label_column, measures).alias("summaries")).select(
        inline("summaries")
    )


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def share_of_total(count: Column) -> Column:
    """Return each row's fraction of the column total. Use only on results with a small, fixed number of rows."""
    return try_divide(count, F.sum(count).over(Window.partitionBy()))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row_count per column_name and value in one scan. Values are cast to strings and include null."""
    values = array(*(column_named(name).cast("string") for name in columns))
    counts_df = (
        df.select(posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    name = lit(list(columns))[col("position")]
    return counts_df.select(
        name.alias("column_name"), "value", col("count").alias("row_count")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count and exact distinct count of each column, with its table's row and column counts."""
    count_dfs = (
        value_counts(df, df.columns).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    stats_df = (
        reduce(DataFrame.union, count_dfs)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("row_count"))).alias("null_rows"),
            F.count("value").alias("distinct_values"),
        )
    )
    columns_df = create_literal_df(
        stats_df.sparkSession,
        [
            (name, column, len(df.columns))
            for name, df in tables.items()
            for column in df.columns
        ],
        "table_name string, column_name string, column_count bigint",
    )
    profile_df = columns_df.join(
        stats_df, ["table_name", "column_name"], "left"
    ).fillna(0)
    return profile_df.select(
        "table_name",
        "column_name",
        "row_count",
        "column_count",
        "null_rows",
        "distinct_values",
    )


def top_duplicate_keys(
    df: DataFrame, key: str, limit: int, count_as: str = "row_count"
) -> DataFrame:
    """Return the top ``limit`` duplicate keys by row count. Ties are broken by ascending key."""
    counts_df = df.groupBy(key).agg(F.count("*").alias(count_as))
    return counts_df.filter(col(count_as) > 1).orderBy(desc(count_as), key).limit(limit)


def histogram(df: DataFrame, value: Column, bins: int, margin: int) -> DataFrame:
    """Count the non-null integers in ``value`` in ``bins`` equal-width bins from the minimum to the maximum.

    Returns bin, lower, upper and row_count, including empty bins. Bins are assigned using integer arithmetic: each
    includes its lower edge, and the last also includes its upper edge. If all values are equal, the range extends by
    ``margin`` on either side.
    """
    value_counts_df = materialize(
        df.groupBy(value.cast("long").alias("value")).count()
    ).filter("value IS NOT NULL")
    low, high = value_counts_df.agg(F.min("value"), F.max("value")).first()
    all_bins_df = df.sparkSession.range(0, 0 if low is None else bins, numPartitions=1)
    if low == high:
        low, high = (low or 0) - margin, (low or 0) + margin

    bin_index = call_function("div", (col("value") - low) * bins, lit(high - low))
    binned_df = value_counts_df.select(
        least(bin_index, lit(bins - 1)).alias("bin"), "count"
    )
    bin_counts_df = (
        binned_df.union(all_bins_df.select("id", lit(0)))
        .groupBy("bin")
        .agg(F.sum("count").alias("row_count"))
    )
    return bin_counts_df.select(
        col("bin").cast("int"),
        (low + col("bin") * (high - low) / bins).alias("lower"),
        (low + (col("bin") + 1) * (high - low) / bins).alias("upper"),
        "row_count",
    )
