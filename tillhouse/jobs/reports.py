"""Read-only monitoring, diagnostic and business reports on a persisted warehouse."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.entities import TRANSACTIONS
from tillhouse.functions.times import to_utc_date
from tillhouse.jobs.build import Build
from tillhouse.operators.check_times import CheckTimes
from tillhouse.operators.profiling import top_duplicate_keys
from tillhouse.plans import (
    drift,
    freshness,
    integrity,
    lateness,
    monitors,
    reconciliation,
    revenue,
    suites,
)
from tillhouse.plans.transactions import get_current_transactions
from tillhouse.sources.warehouse import LAYERS, Warehouse


def register_views(warehouse: Warehouse, now: datetime) -> None:
    """Register every table and staging model of a built warehouse as a temp view for ``spark.sql``."""
    tables = {name: warehouse.read(name) for name in LAYERS} | Build.of(
        warehouse, now
    ).models()
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


class Reports:
    """Reports on the warehouse as of ``now``, one per public method.

    To avoid deduplicating raw once per report, pass ``current``: the result of ``get_current_transactions`` with
    ``through="transaction_date"``.
    """

    def __init__(
        self, warehouse: Warehouse, now: datetime, current: DataFrame | None = None
    ) -> None:
        self._warehouse = warehouse
        self._given_current = current
        self._now = now
        self._today = to_utc_date(now)

    def freshness(self) -> DataFrame:
        """Compare the age of the fact table with its freshness SLA."""
        return freshness.mart_freshness(self._fact, self._now)

    def source_freshness(self) -> DataFrame:
        """Return the time since each raw table was last loaded."""
        return freshness.source_freshness(
            self._warehouse.read_raw(), CheckTimes.once(self._now)
        )

    def volume(self) -> DataFrame:
        """Compare today's transaction count with the trailing 7-day average."""
        return monitors.volume_baseline(self._fact, self._today, self._today)

    def daily_arrivals(self) -> DataFrame:
        """Count fact rows per update date for the last 14 days."""
        return monitors.daily_arrivals(self._fact, self._now - timedelta(days=14))

    def future_rows(self) -> DataFrame:
        """Count future-dated fact rows per day."""
        return monitors.future_rows_by_day(self._fact, self._now)

    def reject_reasons(self) -> DataFrame:
        """Summarize quarantined rows by failed validation rule."""
        return monitors.reject_reasons(self._quarantine)

    def quarantine_rate(self) -> DataFrame:
        """Return the ratio of rejected rows to loaded rows per build date."""
        return monitors.quarantine_rate(self._fact, self._quarantine)

    def quarantine_mirror(self) -> DataFrame:
        """Find transactions whose fact table flags do not match the quarantine table."""
        return reconciliation.find_quarantine_mismatches(self._fact, self._quarantine)

    def test_failures(self) -> DataFrame:
        """Return every row or value that fails a key, not-null, accepted-values or relationship test."""
        return Build.of(self._warehouse, self._now).failures()

    def broken_invariants(self) -> DataFrame:
        """Return the fact rows that fail an invariant test."""
        return suites.find_invariant_violations(self._fact, self._today)

    def completeness(self) -> DataFrame:
        """Reconcile fact transactions with raw, overall and for the last 48 hours."""
        recent_since = self._now - timedelta(hours=48)
        return reconciliation.mart_completeness(
            self._raw, self._fact, recent_since, self._given_current
        )

    def gaps(self) -> DataFrame:
        """Find transactions that are missing or stale in the fact table, with the reason for each."""
        return reconciliation.find_mart_gaps(self._raw, self._fact)

    def duplicate_keys(self) -> DataFrame:
        """Return the 20 most duplicated transaction keys in the fact table. Empty if the keys are unique."""
        return top_duplicate_keys(
            self._fact, TRANSACTIONS.key, limit=20, count_as="rows_in_fact"
        )

    def late_arrivals(self) -> DataFrame:
        """Count transactions updated more than a day after the sale, including those missing from the fact table."""
        return lateness.late_arrivals(self._current)

    def rows_beyond_lookback(self) -> DataFrame:
        """Return the transactions whose update lag exceeds the lookback window."""
        return lateness.rows_beyond_lookback(self._current)

    def repeated_transactions(self) -> DataFrame:
        """Return the 50 most duplicated IDs in raw, with the number of update timestamps for each."""
        return integrity.most_repeated_transactions(self._raw, limit=50)

    def lookback_coverage(self) -> DataFrame:
        """Count the incoming rows that each lookback window of up to 14 days would capture."""
        return lateness.lookback_coverage(self._raw, max_days=14)

    def join_fanout(self) -> DataFrame:
        """Count the rows that an inner join of the raw tables would add and drop."""
        return integrity.inner_join_fanout(self._warehouse.read_raw())

    def ambiguous_attributes(self) -> DataFrame:
        """Return up to 20 transactions whose customer attributes depend on which raw record a join matches."""
        return integrity.ambiguous_attributes(self._warehouse.read_raw(), limit=20)

    def unknown_branch_rows(self) -> DataFrame:
        """Return the raw transactions that reference a branch missing from the master data."""
        transactions = self._raw.select(*TRANSACTIONS.raw_schema.names)
        return integrity.rows_not_in(
            transactions, self._warehouse.read("raw_branches"), "branch_id"
        )

    def unknown_members(self) -> DataFrame:
        """Count transactions that resolve to the unknown member of the customer or branch dimension."""
        return integrity.unknown_member_check(self._current, self._warehouse.read_raw())

    def schema_drift(self) -> DataFrame:
        """Compare the raw transaction columns with the expected schema."""
        return drift.detect_schema_drift(self._raw, TRANSACTIONS)

    def loaded_files(self) -> DataFrame:
        """Count rows, distinct transactions and null amounts per loaded file."""
        return reconciliation.summarize_loaded_files(self._raw)

    def source_files(self) -> DataFrame:
        """Count clean, quarantined and superseded rows per loaded file."""
        return reconciliation.source_file_ledger(self._raw, self._today)

    def regional_revenue(self) -> DataFrame:
        """Aggregate revenue by month, region and weekend flag."""
        return revenue.regional_revenue(self._fact, self._warehouse.read("dim_branch"))

    def revenue_by_verification(self) -> DataFrame:
        """Aggregate revenue by the customer's point-in-time and current verification status."""
        return revenue.revenue_by_verification(
            self._fact, self._warehouse.read("dim_customer")
        )

    @property
    def _raw(self) -> DataFrame:
        return self._warehouse.read("raw_transactions")

    @property
    def _current(self) -> DataFrame:
        return self._given_current or get_current_transactions(
            self._raw, through="transaction_date"
        )

    @property
    def _fact(self) -> DataFrame:
        return self._warehouse.read("fact_transactions")

    @property
    def _quarantine(self) -> DataFrame:
        return self._warehouse.read("transactions_rejected")


REPORTS = {
    name: report for name, report in vars(Reports).items() if not name.startswith("_")
}
