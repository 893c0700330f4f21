"""On-call monitoring jobs: freshness alerting and dashboard refresh."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.check_times import CheckTimes
from tillhouse.plans import freshness, monitors
from tillhouse.plans.transactions import get_current_transactions
from tillhouse.session import run_in_parallel
from tillhouse.sources.json_reports import read_build_reports, write_json_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def raise_alerts(
    warehouse: Warehouse,
    read_updates: Callable[[], DataFrame],
    build_reports: DataFrame,
    schedule: CheckTimes,
    thresholds: freshness.Thresholds = freshness.ALERT_HOURS,
) -> DataFrame:
    """Run the scheduled freshness checks and append a JSON report for each to the ``freshness_alerts`` log.

    A crashed monitor would send no alert, so any failure to read the mart is reported as a CRITICAL ``check_error``
    alert, with the exception message in ``error``.
    """
    error = None
    try:
        alerts = materialize(
            freshness.freshness_alerts(
                read_updates(), build_reports, schedule, thresholds
            )
        )
    except Exception as exc:
        log.exception("the mart could not be read")
        error = str(exc)
        alerts = freshness.check_error_alerts(schedule.frame(warehouse.spark))
    context_columns = {
        "warning_hours": lit(float(thresholds.warning)),
        "critical_hours": lit(float(thresholds.critical)),
        "error": lit(error).cast("string"),
    }
    return write_json_rows(
        alerts.withColumns(context_columns), warehouse.log_folder("freshness_alerts")
    )


def alert_on_warehouse(
    warehouse: Warehouse,
    now: datetime,
    thresholds: freshness.Thresholds = freshness.ALERT_HOURS,
) -> DataFrame:
    """Check the fact table and latest build at ``now``. Return one alert row with the severity in ``exit_code``."""
    return raise_alerts(
        warehouse,
        lambda: freshness.updates_in_fact(warehouse.read("fact_transactions"), now),
        read_build_reports(warehouse.spark, warehouse.log_folder("builds")),
        CheckTimes.once(now),
        thresholds,
    )


def refresh_dashboard(
    warehouse: Warehouse,
    raw: DataFrame,
    staged: DataFrame,
    fact: DataFrame,
    quarantine: DataFrame,
    now: datetime,
) -> DataFrame:
    """Write the five dashboard panels as reports and return the SLA summary derived from them."""
    layers = {
        "raw": raw,
        "staging": staged,
        "fact": fact,
        "fact_quarantined": fact.filter("is_quarantined"),
        "quarantine": quarantine,
    }
    panels = {
        "layer_row_counts": monitors.layer_row_counts(layers),
        "freshness": freshness.mart_freshness(fact, now),
        "reject_reasons": monitors.reject_reasons(quarantine),
        "future_rows": monitors.future_rows_by_day(fact, now),
        "quarantine_rate": monitors.quarantine_rate(fact, quarantine),
    }
    write_tasks = (
        partial(warehouse.write_report, name, panel) for name, panel in panels.items()
    )
    reports = dict(
        zip(panels, run_in_parallel(warehouse.spark, *write_tasks), strict=True)
    )
    return monitors.service_level_summary(
        reports["freshness"], reports["quarantine_rate"]
    )


def refresh_warehouse_dashboard(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Refresh the dashboard from the tables of the last build."""
    raw, fact, quarantine = map(
        warehouse.read,
        ("raw_transactions", "fact_transactions", "transactions_rejected"),
    )
    return refresh_dashboard(
        warehouse, raw, get_current_transactions(raw), fact, quarantine, now
    )
