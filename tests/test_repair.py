import pytest

from tests.support.comparison import values
from tests.support.tables import (
    at,
    make_customer,
    day,
    frame,
    make_rate,
    make_transaction,
)
from tillhouse.entities import CUSTOMERS, TRANSACTIONS
from tillhouse.jobs import repair


@pytest.fixture
def built(shop):
    shop.deliver(
        "05-21",
        TRANSACTIONS,
        make_transaction("april", "04-10", "04-11"),
        make_transaction("may", "05-19", "05-20"),
    )
    shop.run("05-21 06:00")
    return shop


def test_backfill_merges_only_requested_date_range_regardless_of_age(built):
    built.deliver("04-20", CUSTOMERS, make_customer("C2"))
    built.deliver(
        "04-20",
        TRANSACTIONS,
        make_transaction("found", "04-18", "04-19", customer_id="C2", amount=None),
    )
    built.deliver(
        "04-25", TRANSACTIONS, make_transaction("out of range", "04-23", "04-24")
    )
    merge_log_df = repair.backfill_marts(
        built.warehouse, at("05-22"), str(built.landing), day("04-20"), day("04-24")
    )
    assert values(merge_log_df, "transaction_id", "action") == [("found", "inserted")]
    assert values(built.fact.filter("customer_sk != -1"), "transaction_id") == [
        "april",
        "found",
        "may",
    ]
    assert values(built.quarantine, "transaction_id") == ["found"]


def test_rate_correction_restates_only_affected_partitions(spark, built):
    rates = [make_rate("USD", "01-01", 100), make_rate("USD", "05-01", 125)]
    changes_df = repair.correct_rates(
        built.warehouse, frame(spark, "exchange_rates", rates)
    )
    assert values(changes_df, "transaction_id", "old_amount_idr", "new_amount_idr") == [
        ("may", 1000, 1250)
    ]
    assert built.warehouse.table("fact_transactions").days_changed_since(1) == {
        day("05-19")
    }
    fact_with_rates_df = built.fact.join(
        built.warehouse.read("dim_exchange_rate"), "rate_sk"
    )
    assert values(fact_with_rates_df, "amount_idr", "rate_to_idr") == [
        (1000, 100),
        (1250, 125),
    ]


def test_retention_drops_partitions_older_than_a_year_and_is_idempotent(
    spark, warehouse
):
    quarantine = warehouse.table("transactions_rejected")
    rows = [
        make_transaction("T1", loaded="04-14 23:59"),
        make_transaction("T2", loaded="04-15"),
    ]
    quarantine.replace(
        frame(spark, "raw_transactions", rows).withColumnRenamed(
            "ingestion_ts", "rejected_at"
        )
    )
    today = day("04-15").replace(year=2027)
    assert repair.drop_expired_partitions(quarantine, today) == {day("04-14")}
    assert repair.drop_expired_partitions(quarantine, today) == set()
    assert values(quarantine.read(), "transaction_id") == ["T2"]
