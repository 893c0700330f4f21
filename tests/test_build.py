from decimal import Decimal

import pytest

from tests.support.comparison import assert_same_frame, values
from tests.support.tables import at, make_customer, day, make_transaction
from tillhouse.entities import CUSTOMERS, TRANSACTIONS
from tillhouse.jobs.build import MergePolicy, table_inventory
from tillhouse.jobs.watch import alert_on_warehouse
from tillhouse.operators.dimensions import BEGINNING_OF_TIME
from tillhouse.plans import star


def test_two_daily_runs_build_expected_star_schema(shop):
    shop.deliver(
        "05-02",
        TRANSACTIONS,
        make_transaction("old", sold="04-20", updated="04-21"),
        make_transaction("fixed", amount=Decimal(-1)),
        make_transaction("stray", customer_id="C99999", branch_id="B7", currency="eur"),
    )
    shop.run("05-02 06:00")
    shop.deliver("05-03", CUSTOMERS, make_customer("C1", kyc_status="VERIFIED"))
    shop.deliver(
        "05-04",
        TRANSACTIONS,
        make_transaction("fixed", sold="05-03", updated="05-03 09:00"),
    )
    result = shop.run("05-04 06:00")

    assert values(
        shop.fact,
        "transaction_id",
        "date_sk",
        "customer_valid_from",
        "amount_idr",
        "loaded_at",
    ) == [
        ("fixed", 20260503, at("05-03"), 1000, at("05-04 06:00")),
        ("old", 20260420, BEGINNING_OF_TIME, 1000, at("05-02 06:00")),
        ("stray", 20260501, None, None, at("05-04 06:00")),
    ]
    assert values(
        shop.fact.filter("is_quarantined"), "customer_sk", "branch_sk", "rate_sk"
    ) == [(-1, -1, -1)]
    assert values(shop.quarantine, "transaction_id", "dq_reason") == [
        ("fixed", "negative_amount|status_amount_conflict"),
        ("stray", "broken_fk_customer"),
    ]
    assert result.test_results.count() == 71
    assert values(
        result.test_results.filter("status != 'pass'"), "model", "column_name", "status"
    ) == [
        ("fact_transactions", "currency", "fail"),
        ("stg_transactions", "currency", "fail"),
    ]
    assert values(result.freshness, "hours_since_updated", "status") == [(21, "WARN")]


def test_interrupted_build_triggers_alert_and_completes_on_rerun(shop, monkeypatch):
    def simulate_failure(*_):
        raise OSError("made up for the test: the build is stopped")

    now = "05-02 06:00"
    shop.deliver(
        "05-02",
        TRANSACTIONS,
        make_transaction("T1"),
        make_transaction("T1"),
        make_transaction("T2", amount=None),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(star, "quarantine_rows", simulate_failure)
        shop.run(now)
    assert values(
        alert_on_warehouse(shop.warehouse, at(now)), "signal", "exit_code"
    ) == [("pipeline_failure", 2)]

    fact_after_failure_df = shop.fact
    shop.run(now)
    assert values(
        alert_on_warehouse(shop.warehouse, at(now)), "signal", "exit_code"
    ) == [("healthy", 0)]
    assert_same_frame(shop.fact, fact_after_failure_df)
    row_counts = dict(
        values(table_inventory(shop.warehouse), "table_name", "row_count")
    )
    assert (
        row_counts["stg_transactions"],
        row_counts["transactions_rejected"],
        row_counts["snap_customers"],
    ) == (2, 1, 1)


def test_every_build_validates_full_tables_and_reports_existing_failures(shop):
    watermark_row = make_transaction("recent", amount=None)
    old_invalid_rows = [
        make_transaction("euros", "04-01", "04-01", currency="EUR"),
        make_transaction("undated", "04-02", updated_at=None),
    ]
    shop.deliver("05-02", TRANSACTIONS, *old_invalid_rows, watermark_row)
    first_results_df, second_results_df = (
        shop.run(now).test_results for now in ("05-02 06:00", "05-02 07:00")
    )
    assert_same_frame(first_results_df, second_results_df)
    assert (
        values(second_results_df.filter("status = 'fail'"), "column_name")
        == ["currency"] * 2 + ["updated_at"] * 2
    )
    assert values(alert_on_warehouse(shop.warehouse, at("05-02 08:00")), "status") == [
        "CRITICAL"
    ]

    shop.warehouse.table("fact_transactions").append(
        shop.fact.filter("transaction_id = 'euros'")
    )
    uniqueness_failures_df = shop.run("05-02 09:00").test_results.filter(
        "test = 'unique' AND NOT passed"
    )
    assert values(uniqueness_failures_df, "column_name") == [
        "transaction_id",
        "transaction_pk",
    ]


@pytest.mark.parametrize(
    ("cap_watermark", "expected"), [(False, ["ahead"]), (True, ["ahead", "honest"])]
)
def test_future_dated_row_excludes_later_arrivals_unless_watermark_is_capped(
    shop, cap_watermark, expected
):
    shop.deliver("05-02", TRANSACTIONS, make_transaction("ahead", updated="05-20"))
    shop.run("05-02 06:00")
    shop.deliver(
        "05-03", TRANSACTIONS, make_transaction("honest", updated="05-02 12:00")
    )
    shop.run("05-03 06:00", MergePolicy(cap_watermark=cap_watermark))
    assert values(shop.fact, "transaction_id") == expected
