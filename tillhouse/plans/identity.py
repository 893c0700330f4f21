"""Identity resolution for customers registered under multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    trim,
    when,
)

from tillhouse.operators.components import connected_components, link_by_shared_value
from tillhouse.operators.skew import with_group_aggregate


def resolve_customer_identities(raw_customers_df: DataFrame) -> DataFrame:
    """Map each customer id to the minimum id and size of its connected component, linked by shared emails and phones.

    Historical records are included. Emails are trimmed and lowercased, phones are trimmed, and blanks are ignored.
    """
    contacts = {"email": lower(trim("email")), "phone": trim("phone_number")}
    match_keys = (
        when(value != "", concat(lit(f"{contact_type}:"), value))
        for contact_type, value in contacts.items()
    )
    match_keys_df = raw_customers_df.select(
        explode(array(*match_keys)).alias("value"), col("customer_id").alias("node")
    )
    non_root_nodes_df = connected_components(
        link_by_shared_value(match_keys_df.dropna())
    )

    linked_nodes_df = non_root_nodes_df.union(
        non_root_nodes_df.select(col("root").alias("node"), "root").distinct()
    )
    components_df = with_group_aggregate(
        linked_nodes_df, "root", "node", "group_size", count("*"), combine=F.sum
    )
    all_nodes_df = raw_customers_df.select(col("customer_id").alias("node")).distinct()
    return all_nodes_df.join(components_df, "node", "left").select(
        col("node").alias("customer_id"),
        coalesce("root", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
