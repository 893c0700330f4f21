"""Reports on a few rows that lie exactly on, and just beside, each limit. All results are worked out by hand."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from tests.support.comparison import values
from tests.support.tables import (
    at,
    make_branch,
    make_customer,
    day,
    frame,
    make_rate,
    make_transaction,
    write_tables,
)
from tillhouse.operators.check_times import CheckTimes
from tillhouse.operators.merge import LOOKBACK
from tillhouse.plans import freshness, monitors
from tillhouse.queries import incidents, incremental, marts, quality, staging
from tillhouse.sources.literals import create_literal_df


@pytest.fixture
def run(spark, tmp_path):
    def on(query, transactions=(), **tables):
        tables = {"exchange_rates": [make_rate("USD", "01-01", 100)], **tables}
        return query(
            spark,
            write_tables(
                tmp_path / query.__name__, raw_transactions=transactions, **tables
            ),
        )

    return on


def make_updates_df(spark, *rows):
    return create_literal_df(
        spark,
        [tuple(map(at, row)) for row in rows],
        "known_at timestamp, updated_at timestamp",
    )


def make_job_run(started, finished, status="SUCCESS", job_name="warehouse-daily"):
    times = {"started_at": at(started), "finished_at": at(finished)}
    return {"run_id": "r", "job_name": job_name, "status": status, **times}


def test_half_and_double_the_usual_volume_are_still_in_range(spark):
    counts = {
        "03-01": 4,
        "03-08": 2,
        "04-01": 4,
        "04-02": 1,
        "05-01": 4,
        "05-02": 8,
        "06-01": 4,
        "06-02": 9,
    }
    counts["06-10"] = 99
    fact = create_literal_df(
        spark,
        [(day(sold),) for sold, n in counts.items() for _ in range(n)],
        "transaction_day date",
    )
    baseline = monitors.volume_baseline(fact, day("03-01"), day("06-10"))
    judged = values(baseline, "check_date", "trailing_7d_avg", "status")
    by_day = {f"{checked:%m-%d}": tuple(verdict) for checked, *verdict in judged}
    assert [
        by_day[checked]
        for checked in ("03-08", "04-02", "05-02", "06-02", "06-03", "06-10")
    ] == [
        (4, "OK"),
        (4, "LOW_VOLUME"),
        (4, "OK"),
        (4, "HIGH_VOLUME"),
        (6.5, "NO_DATA_TODAY"),
        (None, "OK"),
    ]


@pytest.mark.parametrize(
    ("updated", "finished", "expected"),
    [
        ("05-01 00:00:01", "05-01 00:00:01", (24, 24, "healthy")),
        ("05-01", "05-01 00:00:01", (25, 24, "source_delay")),
        ("05-01 00:00:01", "05-01", (24, 25, "orchestrator_broken_but_data_current")),
        ("05-01", "05-01", (25, 25, "pipeline_failure")),
    ],
)
def test_the_diagnosis_turns_at_25_whole_hours(spark, updated, finished, expected):
    runs = [
        make_job_run("04-30", finished),
        make_job_run("05-02", "05-02", "FAILED"),
        make_job_run("05-02", "05-02 01:00:01"),
    ]
    runs.append(make_job_run("05-02", "05-02", job_name="export"))
    seen = make_updates_df(spark, ("05-01", updated))
    checks = CheckTimes.once(at("05-02 01:00"))
    diagnosis = freshness.staleness_diagnosis(
        seen, frame(spark, "job_runs", runs), checks
    )
    assert values(diagnosis, "mart_lag_hours", "run_lag_hours", "diagnosis") == [
        expected
    ]


def test_objectives_are_met_up_to_their_very_limits(spark):
    seen = make_updates_df(
        spark,
        ("05-01", "04-30 12:00"),
        ("05-02", "05-01 11:59:59"),
        ("05-03 12:00:01", "05-03 12:00"),
    )
    runs = [
        make_job_run("05-01 06:00", "05-01 07:00"),
        make_job_run("05-02 06:00", "05-02 07:00:01"),
        make_job_run("05-03 06:00", "05-03 06:10", "FAILED"),
        make_job_run("05-03 06:20", "05-03 06:30"),
        make_job_run("05-04 06:00", "05-04 06:30"),
    ]
    attained = freshness.slo_attainment(
        seen, frame(spark, "job_runs", runs), day("05-01"), day("05-05")
    )
    assert values(attained) == [
        ("freshness", 2, 5, 0.4, False),
        ("latency", 3, 5, 0.6, False),
        ("run_success", 3, 5, 0.6, False),
    ]


def test_a_row_is_late_from_25_whole_hours_on(run):
    lags = ["05-02 00:59:59", "05-02 01:00", "05-03 23:00"]
    late = run(
        incidents.measure_late_arrivals,
        [make_transaction(updated, "05-01", updated) for updated in lags],
    )
    assert values(late) == [pytest.approx((2, 2, 71 / 24))]


def test_a_lookback_catches_a_row_that_lies_exactly_on_its_edge(run):
    rows = [make_transaction("ahead", updated="05-12", loaded="05-10")]
    rows += [
        make_transaction(updated, updated=updated, loaded="05-11")
        for updated in ("05-10", "05-09", "05-08 23:59:59")
    ]
    coverage = run(incremental.size_lookback_window, rows).filter("lookback_days <= 4")
    assert values(
        coverage, "lookback_days", "judged_rows", "caught_rows", "caught_rows_capped"
    ) == [
        (0, 3, 0, 1),
        (1, 3, 0, 2),
        (2, 3, 1, 3),
        (3, 3, 2, 3),
        (4, 3, 3, 3),
    ]


@pytest.mark.parametrize(
    "query", [incremental.replay_daily_merges, incremental.replay_capped_merges]
)
def test_the_replay_equals_merging_load_by_load(run, query):
    random = Random(3)
    loads = [at("05-10") + timedelta(days=number) for number in range(15)]
    offsets = [
        timedelta(days=days, seconds=seconds)
        for days in range(-6, 1)
        for seconds in (0, -1)
    ]
    arrivals = [
        (f"T{random.randrange(90)}", load + random.choice(offsets), load)
        for load in loads
        for _ in range(12)
    ]
    arrivals.append(("ahead", at("05-21"), at("05-14")))

    stored, expected = {}, []
    for load in loads:
        current = {
            key: updated for key, updated, loaded in sorted(arrivals) if loaded <= load
        }
        watermark = max(stored.values(), default=None)
        origin = watermark and (
            min(watermark, load)
            if query is incremental.replay_capped_merges
            else watermark
        )
        taken = {
            key: updated
            for key, updated in current.items()
            if not origin or updated >= origin - LOOKBACK
        }
        inserted = len(taken.keys() - stored.keys())
        stored |= taken
        expected.append(
            (
                load,
                watermark,
                len(taken),
                inserted,
                len(stored),
                len(current) - len(stored),
            )
        )

    rows = [
        make_transaction(key, updated=f"{u:%m-%d %H:%M:%S}", loaded=f"{loaded:%m-%d}")
        for key, u, loaded in arrivals
    ]
    assert values(run(query, rows)) == expected


def test_revenue_counts_clean_successful_sales_by_month_region_and_weekend(run):
    rows = [
        make_transaction("friday", "05-01 23:59:59"),
        make_transaction("saturday", "05-02"),
        make_transaction("sunday", "05-03 23:59:59", amount=Decimal("0.5")),
        make_transaction("no rate", "05-04", currency="EUR"),
        make_transaction("nowhere", "04-30", branch_id="B7"),
        make_transaction("pending", transaction_status="PENDING"),
        make_transaction("refund", amount=Decimal(-1)),
    ]
    assert values(
        run(marts.revenue_by_region_month, rows, raw_branches=[make_branch("B1")])
    ) == [
        (day("04-01"), "UNKNOWN", False, 1, 0, 1000),
        (day("05-01"), "WEST", False, 2, 1, 1000),
        (day("05-01"), "WEST", True, 2, 0, 1050),
    ]


def test_a_sale_has_the_verification_status_of_its_own_moment(run):
    customers = [
        make_customer("C1"),
        make_customer("C1", "05-10", kyc_status="verified"),
        make_customer("C2", kyc_status=None),
    ]
    rows = [
        make_transaction(sold, sold) for sold in ("04-01", "05-09 23:59:59", "05-10")
    ]
    rows += [make_transaction(buyer, customer_id=buyer) for buyer in ("C2", "C3")]
    assert values(
        run(marts.revenue_by_kyc_then_and_now, rows, raw_customers=customers)
    ) == [
        ("MISSING", "MISSING", 1, 1, 1000),
        ("PENDING", "VERIFIED", 2, 1, 2000),
        ("UNKNOWN", "UNKNOWN", 1, 0, 1000),
        ("VERIFIED", "VERIFIED", 1, 1, 1000),
    ]


def test_stricter_rules_count_only_what_they_would_add(run):
    rows = [
        make_transaction("at once", "05-01 10:00", "05-01 10:00"),
        make_transaction(
            "too early", "05-01 10:00", "05-01 09:59:59", amount=Decimal(0)
        ),
        make_transaction("rejected anyway", amount=None, customer_id=None),
        make_transaction("euros", currency="EUR"),
    ]
    assert values(
        run(quality.preview_stricter_rules, rows).filter("failing_rows > 0")
    ) == [
        ("any", 3, 2, 0.75),
        ("no_customer", 1, 0, 0.25),
        ("no_exchange_rate", 1, 1, 0.5),
        ("unlisted_value", 1, 1, 0.5),
        ("updated_before_sale", 1, 1, 0.5),
        ("zero_amount", 1, 1, 0.5),
    ]


def test_a_rate_may_be_31_days_old(run):
    rows = [
        make_transaction(sold, sold) for sold in ("02-28", "03-01", "04-01", "06-02")
    ]
    rates = [make_rate("USD", "03-01", 100), make_rate("USD", "05-01", 100)]
    assert values(run(quality.check_rate_coverage, rows, exchange_rates=rates)) == [
        ("USD", day("02-01"), 1, 1, None, True),
        ("USD", day("03-01"), 1, 0, 0, False),
        ("USD", day("04-01"), 1, 0, 31, False),
        ("USD", day("06-01"), 1, 0, 32, True),
    ]


def test_changes_are_told_apart_as_sole_and_undone(run):
    customers = [
        make_customer("C1", "05-01"),
        make_customer("C1", "05-02", kyc_status="VERIFIED"),
        make_customer("C1", "05-03", occupation="Cook"),
        make_customer("C2", "05-03", kyc_status="VERIFIED"),
    ]
    changes = run(staging.summarize_customer_changes, raw_customers=customers).filter(
        "changes > 0"
    )
    assert values(changes) == [("kyc_status", 2, 1, 1), ("occupation", 1, 0, 0)]
