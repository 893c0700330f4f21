"""CLI tests against a small warehouse that is loaded and built through the CLI."""

import json
from pathlib import Path

import pytest

from tests.support.comparison import values
from tests.support.shop import Shop
from tests.support.tables import at, make_customer, write_landing_file, make_transaction
from tillhouse.cli import main
from tillhouse.entities import CUSTOMERS, TRANSACTIONS
from tillhouse.jobs.reports import REPORTS

NOW = ("--now", "2026-05-02T06:00")

VIOLATION_REPORTS = (
    "future_rows",
    "quarantine_mirror",
    "test_failures",
    "broken_invariants",
    "gaps",
    "duplicate_keys",
    "rows_beyond_lookback",
    "ambiguous_attributes",
    "unknown_branch_rows",
)


def write_rates(base_dir, rate_to_idr):
    path = base_dir / "rates.csv"
    path.write_text(f"currency,rate_date,rate_to_idr\nUSD,2026-01-01,{rate_to_idr}\n")
    return str(path)


def set_up_shop(spark, base_dir):
    shop = Shop(spark, base_dir)
    shop.deliver(
        "05-01",
        TRANSACTIONS,
        make_transaction("T1"),
        make_transaction("T1"),
        make_transaction("T2", amount=None),
    )
    assert main(["load", shop.warehouse.root, str(shop.landing)]) == 0
    assert main(["build", shop.warehouse.root, write_rates(base_dir, 100), *NOW]) == 0
    return shop


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return set_up_shop(spark, tmp_path_factory.mktemp("shop")).warehouse.root


@pytest.fixture
def output_of(spark, tmp_path):
    def run_command(*args):
        assert main([*args, "--output", str(tmp_path / "output")]) == 0
        return spark.read.parquet(str(tmp_path / "output"))

    return run_command


def test_sql_command_can_query_raw_staging_and_mart_tables(root, output_of):
    statement = """
        SELECT count(*) AS copies, max(fact.amount_idr) AS amount FROM raw_transactions
        JOIN stg_transactions USING (transaction_id) JOIN fact_transactions fact USING (transaction_id)
    """
    assert values(output_of("sql", root, statement, *NOW)) == [(3, 1000)]


@pytest.mark.parametrize("report", REPORTS)
def test_all_reports_run_and_only_violation_reports_are_empty(root, output_of, report):
    assert output_of("report", root, report, *NOW).isEmpty() == (
        report in VIOLATION_REPORTS
    )


def test_investigate_reports_findings_and_writes_only_incident_tables(
    spark, root, output_of, data
):
    versions_before = sorted(Path(root).glob("*/*/versions/*"))
    findings_df = output_of(
        "investigate", root, f"{data['empty']}/job_runs.parquet", *NOW
    )
    assert values(findings_df.filter("value > 0"), "finding", "value") == [
        ("duplicate_ids", 1),
        ("mart_lag_hours", 18),
        ("mart_recent_tx", 2),
        ("raw_recent_tx", 2),
    ]
    written_tables = {
        path.parents[1].name
        for path in Path(root).glob("*/*/versions/*")
        if path not in versions_before
    }
    assert len(written_tables) == 14 and all(
        name.startswith("incident_") for name in written_tables
    )


@pytest.mark.parametrize(
    ("now", "code"),
    [("2026-05-02T19:00+07:00", 0), ("2026-05-02T12:01", 1), ("2026-05-04", 2)],
)
def test_alert_prints_json_and_returns_severity_as_exit_code(root, capsys, now, code):
    assert main(["alert", root, "--now", now]) == code
    assert (
        json.loads(capsys.readouterr().out)["last_updated_at"]
        == "2026-05-01T12:00:00+00:00"
    )


def test_dashboard_reports_quarantine_rate_slo_breach(root, output_of):
    assert values(output_of("dashboard", root, *NOW), "slo", "value", "status") == [
        ("freshness", 18, "OK"),
        ("overall", None, "BREACH"),
        ("quarantine_rate", 0.5, "BREACH"),
    ]


def test_profile_compares_against_expected_metrics(root, output_of, tmp_path):
    (tmp_path / "recorded.csv").write_text(
        "metric,expected\ntxn_unique,2\namount_null,0\n"
    )
    comparison_df = output_of(
        "profile", root, "--expected", str(tmp_path / "recorded.csv")
    )
    assert values(comparison_df.filter("is_match"), "metric") == ["txn_unique"]


def test_load_fails_when_landing_area_does_not_exist(root, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["load", root, str(tmp_path / "nowhere")])
    assert "no landing area" in capsys.readouterr().err


def test_query_runs_by_name(data, output_of):
    assert output_of("query", "profile_amounts", data["awkward"]).count() == 1


def test_publish_writes_deliveries_to_landing_area(data, output_of, tmp_path):
    live_df = output_of("publish", data["sample"], str(tmp_path / "landing")).filter(
        "is_live"
    )
    published_files = tmp_path.glob("landing/[0-9]*/*/*/*.csv")
    assert values(live_df, "path") == sorted(
        str(path.relative_to(tmp_path)) for path in published_files
    )


def test_maintenance_commands_update_warehouse_and_exit_nonzero_on_failure(
    spark, tmp_path, capsys
):
    shop = set_up_shop(spark, tmp_path)
    root = shop.warehouse.root
    landing_dir = str(shop.landing)
    shop.deliver(
        "03-02", TRANSACTIONS, make_transaction("backfilled", "03-01", "03-01")
    )
    assert main(["backfill", root, landing_dir, "--last", "2026-03-31", *NOW]) == 0

    shop.deliver(
        "05-03", TRANSACTIONS, make_transaction("late", "04-01", "04-01", channel="FAX")
    )
    write_landing_file(
        shop.landing,
        "05-04",
        "transactions",
        TRANSACTIONS.columns,
        "made up for the test: cut off",
    )
    assert main(["load", root, landing_dir]) == 1
    assert main(["test", root, *NOW]) == 1
    assert main(["repair", root, *NOW]) == 0
    assert main(["restate", root, write_rates(tmp_path, 200)]) == 0
    assert values(shop.fact, "amount_idr") == [2000, 2000, 2000, None]

    assert main(["stream", root, landing_dir]) == 0
    assert shop.warehouse.mart("landed_transactions").read().count() == 4

    assert main(["expire", root, "--now", "2027-05-03"]) == 0
    assert shop.quarantine.isEmpty()
    capsys.readouterr()
    assert main(["retired", root]) == 0
    retired_dirs = capsys.readouterr().out.splitlines()
    assert any("rejected_day=2026-05-02" in directory for directory in retired_dirs)
    assert not any(
        directory in file
        for directory in retired_dirs
        for file in shop.fact.inputFiles()
    )


def test_daily_run_then_late_customers_take_effect_from_drop_date_or_now(
    shop, tmp_path
):
    root = shop.warehouse.root
    landing_dir = str(shop.landing)
    run_args = [
        "run",
        root,
        landing_dir,
        write_rates(tmp_path, 100),
        "2026-05-01",
        *NOW,
    ]
    assert main(run_args) == 1
    shop.deliver("05-01", TRANSACTIONS, make_transaction("T1", customer_id="C2"))
    assert main(run_args) == 0

    shop.deliver("04-20", CUSTOMERS, make_customer("C3"))
    assert main(["late-customers", root, landing_dir, "--from-now", *NOW]) == 0
    shop.deliver("04-21", CUSTOMERS, make_customer("C2"))
    assert main(["late-customers", root, landing_dir, *NOW]) == 0
    assert values(
        shop.warehouse.read("snap_customers"), "customer_id", "valid_from"
    ) == [
        ("C1", at("05-01")),
        ("C2", at("04-21")),
        ("C3", at("05-02 06:00")),
    ]
    assert shop.fact.filter("customer_sk = -1").isEmpty()
