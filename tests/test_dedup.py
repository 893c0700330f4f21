from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support.comparison import values
from tests.support.tables import day, frame, make_transaction
from tillhouse.operators import dedup
from tillhouse.plans.transactions import (
    get_current_transactions,
    get_rejected_transactions,
)
from tillhouse.sources.literals import create_literal_df


@pytest.mark.parametrize("partitions", [1, 5])
def test_keep_latest_returns_full_row_and_breaks_ties_by_greatest_values(
    spark, partitions
):
    rows = [
        ("a", None, "z", 9),
        ("a", 1, None, 8),
        ("a", 1, "b", None),
        ("a", 1, "a", 7),
        (None, None, None, None),
    ] * 2
    df = create_literal_df(
        spark, rows, "key string, time int, first string, second int"
    ).repartition(partitions)
    assert values(dedup.keep_latest(df, ["key"], ["time"])) == [
        ("a", 1, "b", None),
        (None, None, None, None),
    ]


def test_versions_rank_by_update_then_ingestion_time_with_unparseable_timestamps_last(
    spark,
):
    rows = [
        make_transaction("T1", updated="05-03", loaded="05-04", amount=Decimal(1)),
        make_transaction("T1", updated="05-03", loaded="05-05", amount=Decimal(0)),
        make_transaction("T1", updated="05-02", loaded="05-09", amount=Decimal(2)),
        make_transaction(
            "T1", updated_at="2026-05-31", loaded="05-31", amount=Decimal(3)
        ),
    ]
    assert values(
        get_current_transactions(
            frame(spark, "raw_transactions", rows), through="amount"
        ),
        "amount",
    ) == [0]


def test_tie_breaking_between_valid_and_invalid_versions_matches_staging(spark):
    rows = [
        make_transaction("clean wins", amount=Decimal(-1), promo_code="Z"),
        make_transaction("clean wins", amount=Decimal(1), promo_code="A"),
        make_transaction("failing wins", customer_id="C1", promo_code="Z"),
        make_transaction("failing wins", customer_id="C99999", promo_code="A"),
        make_transaction("failing wins", customer_id="C99999", promo_code="B"),
    ]
    rejected_df = get_rejected_transactions(
        frame(spark, "raw_transactions", rows), day("06-03")
    )
    assert values(rejected_df, "transaction_id", "promo_code") == [
        ("failing wins", "B")
    ]


def test_prefilter_keeps_all_rows_of_matched_keys_despite_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(dedup, "_FILTER_SLOTS", 16)
    df = spark.range(300).select((col("id") % 100).alias("key"))
    filter_keys_df = spark.range(3).toDF("key")
    rows_per_key = dict(
        values(dedup.prefilter_by_key(df, filter_keys_df, "key").groupBy("key").count())
    )
    assert {0, 1, 2} < set(rows_per_key) and len(rows_per_key) < 50
    assert set(rows_per_key.values()) == {3}
