import json
import time
from datetime import timedelta
from pathlib import Path

from tests.support.comparison import assert_matches_sql, values
from tests.support.tables import at, make_transaction, write_tables
from tillhouse.jobs.watch import alert_on_warehouse
from tillhouse.operators.check_times import CheckTimes
from tillhouse.plans.freshness import Thresholds
from tillhouse.queries import monitoring, monitoring_sql


def read_alerts(warehouse):
    files = Path(warehouse.log_folder("freshness_alerts")).rglob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_alert_escalates_only_above_thresholds_and_logs_every_check(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path,
        raw_transactions=[make_transaction("T1", updated="05-02", loaded="05-02")],
    )
    schedule = CheckTimes(
        at("05-01 23:00"), at("05-02 03:00"), every=timedelta(hours=1)
    )
    alerts_df = monitoring.freshness_alert(
        spark, data_dir, warehouse.root, schedule, Thresholds(warning=1, critical=2)
    )
    assert [
        alert[1:]
        for alert in values(
            alerts_df, "checked_at", "lag_hours", "status", "alert_team"
        )
    ] == [
        (None, "CRITICAL", "data_engineering"),
        (0, "OK", "none"),
        (1, "OK", "none"),
        (2, "WARNING", "operations"),
        (3, "CRITICAL", "operations"),
    ]
    assert sorted(alert["exit_code"] for alert in read_alerts(warehouse)) == [
        0,
        0,
        1,
        2,
        2,
    ]


def test_alerts_are_independent_of_system_time_zone(spark, data, monkeypatch):
    try:
        with monkeypatch.context() as patch:
            patch.setenv("TZ", "WIB-7")
            time.tzset()
            alerts_df = monitoring.freshness_alert(spark, data["awkward"])
    finally:
        time.tzset()
    assert_matches_sql(alerts_df, data["awkward"], monitoring_sql.FRESHNESS_ALERTS)


def test_unreadable_mart_triggers_critical_alert_with_error_message(warehouse):
    alert_on_warehouse(warehouse, at("05-02"))
    (alert,) = read_alerts(warehouse)
    assert (alert["status"], alert["signal"], alert["exit_code"]) == (
        "CRITICAL",
        "check_error",
        2,
    )
    assert "fact_transactions" in alert["error"]


def test_dashboard_refresh_writes_all_five_panels(spark, data, warehouse):
    monitoring.refresh_monitoring_dashboard(spark, data["awkward"], warehouse.root)
    panels = {path.name for path in Path(warehouse.root, "reports").iterdir()}
    assert panels == {
        "layer_row_counts",
        "freshness",
        "reject_reasons",
        "future_rows",
        "quarantine_rate",
    }
    assert_matches_sql(
        warehouse.report("reject_reasons").read(),
        data["awkward"],
        monitoring_sql.REJECT_REASONS,
    )
    assert_matches_sql(
        warehouse.report("freshness").read(),
        data["awkward"],
        monitoring_sql.MART_FRESHNESS,
    )
