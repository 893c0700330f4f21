"""Compare each built-in query with its reference SQL on the sample, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support.comparison import assert_same_table, run_sql
from tests.support.environment import DATA_SETS
from tillhouse.queries import (
    incidents,
    incidents_sql,
    incremental,
    incremental_sql,
    marts,
    marts_sql,
    monitoring,
    monitoring_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    staging,
    staging_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    incidents.measure_late_arrivals: incidents_sql.LATE_ARRIVALS,
    incidents.list_rows_beyond_lookback: incidents_sql.ROWS_BEYOND_LOOKBACK,
    incidents.top_duplicate_transactions: incidents_sql.MOST_REPEATED_TRANSACTIONS,
    incidents.measure_inner_join_fanout: incidents_sql.INNER_JOIN_FANOUT,
    incidents.top_ambiguous_customer_attributes: incidents_sql.AMBIGUOUS_ATTRIBUTES,
    incidents.list_rows_with_unknown_branch: incidents_sql.ROWS_WITH_UNKNOWN_BRANCH,
    incidents.verify_unknown_member_fix: incidents_sql.UNKNOWN_MEMBER_COUNTS,
    incremental.merge_fact_incremental: incremental_sql.MERGED_FACT,
    incremental.merge_quarantine_incremental: incremental_sql.MERGED_QUARANTINE,
    incremental.recover_merge_newer_wins: incremental_sql.RECOVERED_TRANSACTIONS,
    incremental.merge_with_promoted_column: incremental_sql.MART_WITH_PROMOTED_COLUMN,
    incremental.merge_rewrites_changed_days: incremental_sql.MERGE_EFFECT_BY_DAY,
    incremental.expire_quarantine_partitions: incremental_sql.QUARANTINE_RETENTION,
    incremental.replay_daily_merges: incremental_sql.REPLAYED_MERGES,
    incremental.diff_incremental_against_rebuild: incremental_sql.MERGE_LOSSES,
    incremental.audit_layer_row_counts: incremental_sql.LAYER_ROW_COUNTS,
    incremental.check_mart_completeness: incremental_sql.MART_COMPLETENESS,
    incremental.size_lookback_window: incremental_sql.LOOKBACK_COVERAGE,
    incremental.replay_capped_merges: incremental_sql.REPLAYED_CAPPED_MERGES,
    incremental.repair_incremental_fact: incremental_sql.REPAIRED_TRANSACTIONS,
    incremental.check_quarantine_mirror: incremental_sql.MIRROR_DIFFERENCES,
    marts.run_daily_warehouse_build: marts_sql.TABLE_INVENTORY,
    marts.run_landing_to_marts: marts_sql.DAILY_FACT_AFTER_LANDING,
    marts.build_dim_customer: marts_sql.CUSTOMER_DIMENSION,
    marts.build_dim_branch: marts_sql.BRANCH_DIMENSION,
    marts.build_dim_date: marts_sql.DATE_DIMENSION_WITH_USAGE,
    marts.build_dim_exchange_rate: marts_sql.RATE_DIMENSION,
    marts.build_fact_transactions: marts_sql.TRANSACTION_FACT,
    marts.build_quarantine_table: marts_sql.QUARANTINE,
    marts.write_partitioned_fact: marts_sql.FACT_PARTITIONS,
    marts.revenue_by_region_month: marts_sql.REGIONAL_REVENUE,
    marts.revenue_by_kyc_then_and_now: marts_sql.REVENUE_BY_KYC_STATUS,
    monitoring.freshness_alert: monitoring_sql.FRESHNESS_ALERTS,
    monitoring.refresh_monitoring_dashboard: monitoring_sql.SERVICE_LEVEL_SUMMARY,
    monitoring.check_mart_freshness: monitoring_sql.MART_FRESHNESS,
    monitoring.check_source_freshness: monitoring_sql.SOURCE_FRESHNESS,
    monitoring.check_volume_baseline: monitoring_sql.VOLUME_BASELINE,
    monitoring.summarize_reject_reasons: monitoring_sql.REJECT_REASONS,
    monitoring.count_future_rows_by_day: monitoring_sql.FUTURE_ROWS_BY_DAY,
    monitoring.quarantine_rate_by_build_day: monitoring_sql.QUARANTINE_RATE,
    monitoring.classify_build_results: monitoring_sql.BUILD_STATUSES,
    monitoring.report_slo_attainment: monitoring_sql.SLO_ATTAINMENT,
    monitoring.show_daily_arrivals: monitoring_sql.DAILY_ARRIVALS,
    monitoring.diagnose_stale_mart: monitoring_sql.STALENESS_DIAGNOSIS,
    profiling.profile_against_baseline: profiling_sql.METRICS_AGAINST_BASELINE,
    profiling.profile_table_shapes: profiling_sql.TABLE_SHAPES,
    profiling.profile_duplicate_keys: profiling_sql.DUPLICATE_KEYS,
    profiling.profile_customer_conflicts: profiling_sql.CUSTOMER_CONFLICTS,
    profiling.profile_amounts: profiling_sql.AMOUNT_PROFILE,
    profiling.profile_broken_keys: profiling_sql.INVALID_FOREIGN_KEYS,
    profiling.profile_value_counts: profiling_sql.CATEGORY_COUNTS,
    profiling.profile_update_lag: profiling_sql.LAG_PROFILE,
    profiling.profile_lag_histogram: profiling_sql.LAG_HISTOGRAM,
    profiling.profile_future_dates: profiling_sql.FUTURE_DATES,
    profiling.profile_inactive_references: profiling_sql.INACTIVE_REFERENCES,
    profiling.profile_branch_city_mismatch: profiling_sql.NAMES_WITHOUT_CITY,
    quality.run_staging_tests: quality_sql.STAGING_TEST_RESULTS,
    quality.run_fact_and_quarantine_tests: quality_sql.MART_TEST_RESULTS,
    quality.run_dimension_tests: quality_sql.DIMENSION_TEST_RESULTS,
    quality.list_test_failures: quality_sql.TEST_FAILURES,
    quality.find_orphan_keys: quality_sql.ORPHAN_KEYS,
    quality.check_raw_schema_drift: quality_sql.SCHEMA_DRIFT,
    quality.check_landing_contract: quality_sql.HEADER_VIOLATIONS,
    quality.sample_new_column: quality_sql.LATEST_TERMINAL_NOTES,
    quality.list_stale_quarantine_entries: quality_sql.STALE_QUARANTINE_ENTRIES,
    quality.reconcile_source_files: quality_sql.SOURCE_FILE_LEDGER,
    quality.preview_stricter_rules: quality_sql.RULE_IMPACT,
    quality.check_rate_coverage: quality_sql.RATE_COVERAGE,
    staging.stage_transactions: staging_sql.STAGED_TRANSACTIONS,
    staging.stage_customers: staging_sql.STAGED_CUSTOMERS,
    staging.stage_branches: staging_sql.STAGED_BRANCHES,
    staging.snapshot_customer_history: staging_sql.CUSTOMER_HISTORY,
    staging.snapshot_with_hard_deletes: staging_sql.HISTORY_FROM_EXTRACTS,
    staging.asof_customer_record: staging_sql.RECORD_AT_TIME_OF_SALE,
    staging.lookup_history_with_gaps: staging_sql.VERSION_AT_TIME_OF_SALE,
    staging.link_duplicate_customers: staging_sql.CUSTOMER_GROUPS,
    staging.summarize_customer_changes: staging_sql.CUSTOMER_CHANGES,
    streams.stream_landing_to_fact: streams_sql.LANDED_FACT,
    streams.stream_fact_upsert: streams_sql.LIVE_FACT,
    streams.stream_quarantine_mirror: streams_sql.LIVE_QUARANTINE,
    streams.stream_customer_history: streams_sql.TRACKED_HISTORY,
    streams.stream_drop_resent_rows: streams_sql.DISTINCT_VERSIONS,
    streams.stream_daily_revenue: streams_sql.DAILY_TOTALS,
    streams.stream_hourly_reject_rate: streams_sql.HOURLY_REJECT_RATE,
}


@pytest.fixture(scope="module")
def results(request, spark, data) -> Iterator[dict[tuple, Future]]:
    """Provide a result future for each selected test case. The queries are small, so they run concurrently."""

    def run_query(query, data_set):
        return query(spark, data[data_set]).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    cases = [(params["query"], params["data_set"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(results, data, query, data_set):
    assert_same_table(
        results[query, data_set].result(), run_sql(data[data_set], REFERENCE_SQL[query])
    )
