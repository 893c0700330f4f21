"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`tillhouse.queries.monitoring`."""

from tillhouse.entities import ENTITIES
from tillhouse.queries import shared_sql as sql

_CHECK_TIMES = "range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-06-11', INTERVAL 6 HOUR) checks (checked_at)"
_LOADS = f"(SELECT ingestion_ts, max(updated_ts) AS newest FROM {sql.TRANSACTION_VERSIONS} GROUP BY ALL)"
_LAST_UPDATE_AS_OF_CHECK = (
    f"(SELECT max(newest) FROM {_LOADS} WHERE ingestion_ts <= checked_at)"
)

BUILD_STATUSES = """
SELECT run_id, written_at::TIMESTAMP AS written_at,
    coalesce(json_array_length(report, '$.results'), 0)::BIGINT AS nodes,
    coalesce(len([s FOR s IN json_extract_string(report, '$.results[*].status') IF s IN ('error', 'fail')]), 0)
        AS failed_nodes,
    CASE WHEN nodes = 0 THEN 'unknown' WHEN failed_nodes > 0 THEN 'failed' ELSE 'success' END AS run_status
FROM (SELECT *, if(json_valid(body), body, NULL) AS report FROM build_results)
"""

FRESHNESS_ALERTS = f"""
WITH builds AS ({BUILD_STATUSES}), seen AS (
    SELECT checked_at, {_LAST_UPDATE_AS_OF_CHECK} AS last_updated_at,
        (SELECT last(run_status ORDER BY written_at, run_id) FROM builds WHERE written_at <= checked_at) AS build
    FROM {_CHECK_TIMES}
), verdicts (matching_case, status, signal, alert_team, exit_code) AS (
    VALUES (1, 'CRITICAL', 'pipeline_failure', 'data_engineering', 2),
        (2, 'CRITICAL', 'no_data', 'data_engineering', 2),
        (3, 'CRITICAL', 'source_delay', 'operations', 2),
        (4, 'WARNING', 'source_delay', 'operations', 1),
        (5, 'OK', 'healthy', 'none', 0)
)
SELECT * EXCLUDE (matching_case) FROM (
    SELECT checked_at, last_updated_at, {sql.hours_between("last_updated_at", "checked_at")} AS lag_hours,
        coalesce(build, 'unknown') AS run_status,
        list_position([build = 'failed', lag_hours IS NULL, lag_hours > 48, lag_hours > 24, true], true)
            AS matching_case
    FROM seen
) JOIN verdicts USING (matching_case)
"""

MART_FRESHNESS = f"""
SELECT 'fact_transactions' AS table_name, *,
    {sql.whole_hours_between("last_updated_at", sql.DASHBOARD_TIME)} AS hours_since_updated,
    {sql.whole_hours_between("last_transaction_ts", sql.DASHBOARD_TIME)} AS hours_since_transaction,
    if(hours_since_updated > 24, 'BREACH', if(hours_since_updated > 18, 'WARN', 'OK')) AS status,
    24::BIGINT AS slo_hours, {sql.DASHBOARD_TIME} AS checked_at
FROM (SELECT max(updated_ts) AS last_updated_at, max(transaction_ts) AS last_transaction_ts FROM {sql.CURRENT_TRANSACTIONS})
"""

SERVICE_LEVEL_SUMMARY = f"""
WITH objectives AS (
    SELECT 'freshness' AS slo, hours_since_updated::DOUBLE AS value, 24::DOUBLE AS threshold, status
    FROM ({MART_FRESHNESS})
    UNION ALL
    SELECT 'quarantine_rate', coalesce(avg({sql.is_rejected("load_day")}::INTEGER), 0) AS rate, 0.05,
        if(rate > 0.05, 'BREACH', 'OK')
    FROM (FROM {sql.CURRENT_TRANSACTIONS} QUALIFY load_day = max(load_day) OVER ())
)
SELECT * FROM objectives
UNION ALL SELECT 'overall', NULL, NULL, if(bool_or(status = 'BREACH'), 'BREACH', 'OK') FROM objectives
"""

SOURCE_FRESHNESS = sql.union_all([f"""
        SELECT checked_at, '{entity.raw_table}' AS table_name, last_loaded_at,
            {sql.hours_between("last_loaded_at", "checked_at")} AS age_hours,
            if(age_hours IS NULL OR age_hours > 48, 'error', if(age_hours > 26, 'warn', 'pass')) AS status
        FROM {_CHECK_TIMES}
        ASOF LEFT JOIN (SELECT DISTINCT ingestion_ts::TIMESTAMP AS last_loaded_at FROM {entity.raw_table})
            ON checked_at >= last_loaded_at
        """ for entity in ENTITIES])

STALENESS_DIAGNOSIS = f"""
SELECT checked_at, max_updated_at, {sql.whole_hours_between("max_updated_at", "checked_at")} AS mart_lag_hours,
    last_success_at, {sql.whole_hours_between("last_success_at", "checked_at")} AS run_lag_hours,
    {sql.STALENESS_CASE_EXPR} AS diagnosis
FROM (
    SELECT checked_at, {_LAST_UPDATE_AS_OF_CHECK} AS max_updated_at, (
        SELECT max(finished_at) FROM job_runs
        WHERE job_name = 'warehouse-daily' AND status = 'SUCCESS' AND finished_at <= checked_at
    )::TIMESTAMP AS last_success_at
    FROM {_CHECK_TIMES}
)
"""

SLO_ATTAINMENT = f"""
WITH days AS (
    SELECT checked_at::DATE AS day, {_LAST_UPDATE_AS_OF_CHECK} >= checked_at - INTERVAL 24 HOUR AS is_fresh
    FROM range(TIMESTAMP '2026-03-01 12:00:00', TIMESTAMP '2026-06-04', INTERVAL 1 DAY) noons (checked_at)
), judged AS (
    SELECT is_fresh, bool_and(status IS NOT DISTINCT FROM 'SUCCESS') AS all_succeeded,
        bool_or(status = 'SUCCESS' AND finished_at <= day + INTERVAL 7 HOUR) AS on_time
    FROM days LEFT JOIN job_runs ON job_name = 'warehouse-daily' AND started_at::DATE = day GROUP BY day, is_fresh
)
SELECT *, good_days / total_days AS attainment, attainment >= 0.99 AS is_met FROM (
    SELECT 'freshness' AS slo, count(*) FILTER (is_fresh) AS good_days, count(*) AS total_days FROM judged
    UNION ALL SELECT 'run_success', count(*) FILTER (all_succeeded), count(*) FROM judged
    UNION ALL SELECT 'latency', count(*) FILTER (on_time), count(*) FROM judged
)
"""

VOLUME_BASELINE = f"""
WITH days AS (SELECT sale_day, count(*) AS sales FROM {sql.CURRENT_TRANSACTIONS} GROUP BY ALL)
SELECT *, today_count / trailing_7d_avg AS ratio_to_baseline,
    if(today_count IS NULL, 'NO_DATA_TODAY',
        if(2 * today_count < trailing_7d_avg, 'LOW_VOLUME', if(today_count > 2 * trailing_7d_avg, 'HIGH_VOLUME', 'OK'))
    ) AS status,
    status NOT LIKE '%VOLUME' AS test_passed
FROM (
    SELECT d::DATE AS check_date, (SELECT sales FROM days WHERE sale_day = d) AS today_count,
        (SELECT avg(sales) FROM days WHERE d::DATE - sale_day BETWEEN 1 AND 7) AS trailing_7d_avg
    FROM range(DATE '2026-03-01', DATE '2026-06-16', INTERVAL 1 DAY) checks (d)
)
"""

DAILY_ARRIVALS = f"""
SELECT updated_ts::DATE AS load_day, count(*) AS rows_loaded, min(updated_ts) AS first_updated_at,
    max(updated_ts) AS last_updated_at
FROM {sql.CURRENT_TRANSACTIONS} WHERE updated_ts >= '2026-05-20 12:00:00' GROUP BY 1
"""

FUTURE_ROWS_BY_DAY = f"""
SELECT sale_day AS transaction_date, count(*) AS future_rows
FROM {sql.CURRENT_TRANSACTIONS} WHERE transaction_ts > {sql.BUILD_TIME} GROUP BY sale_day
"""

REJECT_REASONS = f"""
WITH failures AS (SELECT unnest({sql.failed_rules("load_day")}) AS reason, load_day FROM {sql.CURRENT_TRANSACTIONS})
SELECT reason, count(*) AS occurrences, min(load_day) AS first_seen, max(load_day) AS last_seen,
    count(DISTINCT load_day) AS days_seen, count(*) / (SELECT count(*) FROM failures) AS pct_of_total
FROM failures GROUP BY reason
"""

QUARANTINE_RATE = f"""
SELECT load_day AS batch_date, coalesce(loaded, 0) AS total_rows, coalesce(failed, 0) AS rejected_rows,
    rejected_rows / loaded AS quarantine_rate, coalesce(quarantine_rate > 0.05, false) AS is_breach
FROM (SELECT load_day, count(*) AS loaded FROM {sql.CURRENT_TRANSACTIONS} GROUP BY ALL)
FULL JOIN (SELECT load_day, count(*) AS failed FROM {sql.LATEST_REJECTED_VERSIONS} GROUP BY ALL) USING (load_day)
"""
