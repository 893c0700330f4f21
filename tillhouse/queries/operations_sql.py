"""DuckDB reference SQL for the queries in :mod:`tillhouse.queries.operations`."""

from tillhouse.entities import CUSTOMERS
from tillhouse.queries import incidents_sql, incremental_sql, marts_sql, quality_sql
from tillhouse.queries import shared_sql as sql

_LATE_FIELDS = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}" for name in CUSTOMERS.columns
)

_LATE_RECORDS = f"""(
    WITH sound AS (
        SELECT {_LATE_FIELDS}, drop_date::TIMESTAMP AS ingestion_ts, path AS source_file,
            delivered_at::TIMESTAMP AS arrived_at, file_id
        FROM {sql.split_records("late_customer_files", "late_customer_records")}
        QUALIFY NOT bool_or(len(fields) != len(names) OR customer_id IS NULL) OVER (PARTITION BY file_id)
    )
    SELECT * EXCLUDE (file_id) FROM sound ANTI JOIN raw_customers USING (source_file)
    QUALIFY rank() OVER (PARTITION BY source_file ORDER BY arrived_at, file_id) = 1
)"""

_ALL_CUSTOMERS = f"""(
    SELECT *, ingestion_ts::TIMESTAMP AS arrived_at FROM raw_customers UNION ALL BY NAME FROM {_LATE_RECORDS}
)"""

HISTORY_BY_ARRIVAL = (
    f"SELECT * FROM {sql.customer_history(_ALL_CUSTOMERS, seen_at='arrived_at')}"
)


def _sale_version_lookup_sql(history: str) -> str:
    """Build a point-in-time lookup of the earliest customer version that has not expired at the time of each sale.

    Each customer's first version is treated as valid from 1900-01-01.
    """
    return f"""(
        SELECT transaction_id, valid_from, kyc_status, {sql.hash_key("md5(customer_id || '|' || valid_from)")} AS sk
        FROM sales JOIN {history} USING (customer_id)
        WHERE transaction_ts >= '1900-01-01' AND transaction_ts < coalesce(valid_to, 'infinity')
        QUALIFY valid_from = min(valid_from) OVER (PARTITION BY transaction_id)
    )"""


REKEYED_SALES = f"""
WITH sales AS MATERIALIZED {sql.CURRENT_TRANSACTIONS}, customers AS MATERIALIZED {_ALL_CUSTOMERS},
    old_history AS MATERIALIZED {sql.customer_history()},
    new_history AS MATERIALIZED {sql.customer_history("customers")}
SELECT transaction_id, customer_id, transaction_ts, old.valid_from AS old_version_from,
    new.valid_from AS new_version_from, old.kyc_status AS old_kyc_status, new.kyc_status AS new_kyc_status,
    coalesce(new.sk, -1) AS customer_sk
FROM sales
LEFT JOIN {_sale_version_lookup_sql("old_history")} old USING (transaction_id)
LEFT JOIN {_sale_version_lookup_sql("new_history")} new USING (transaction_id)
WHERE old.valid_from IS DISTINCT FROM new.valid_from
"""

EXTENDED_CALENDAR_USAGE = f"""
WITH sales AS (SELECT year(sale_day) AS sale_year, strftime(sale_day, '%Y%m%d')::BIGINT AS number FROM {sql.CURRENT_TRANSACTIONS})
SELECT *,
    (SELECT count(*) FROM sales WHERE if(sale_year BETWEEN 2020 AND 2030, number, -1) = date_sk) AS facts_before,
    (SELECT count(*) FROM sales WHERE if(sale_year BETWEEN 2019 AND 2031, number, -1) = date_sk) AS facts_after
FROM ({marts_sql.calendar(2019, 2031)})
"""

_NOW = "TIMESTAMP '2026-06-04 12:00:00'"
_RECENT_CUTOFF = f"{_NOW} - INTERVAL 48 HOUR"


def _duplicate_id_count_sql(relation: str) -> str:
    return f"SELECT count(*) FROM (SELECT 1 FROM {relation} GROUP BY transaction_id HAVING count(*) > 1)"


_FINDINGS = {
    "incremental_load": {
        "late_arriving_rows": f"SELECT late_arriving_rows FROM ({incidents_sql.LATE_ARRIVALS})",
        "duplicate_ids": _duplicate_id_count_sql("raw_transactions"),
        "missing_rows": "SELECT count(DISTINCT transaction_id) - (SELECT count(*) FROM stored) FROM raw_transactions",
        "rows_beyond_lookback": f"SELECT count(*) FROM ({incidents_sql.ROWS_BEYOND_LOOKBACK})",
    },
    "join_duplication": {
        "net_delta": f"SELECT net_delta FROM ({incidents_sql.INNER_JOIN_FANOUT})",
        "ambiguous_pairs": f"SELECT count(*) FROM ({incidents_sql.AMBIGUOUS_PAIRS})",
        "unknown_branch_rows": f"SELECT count(*) FROM ({incidents_sql.ROWS_WITH_UNKNOWN_BRANCH})",
        "resolved_to_unknown_customer": "SELECT resolved_to_unknown_customer FROM unknown_members",
        "resolved_to_unknown_branch": "SELECT resolved_to_unknown_branch FROM unknown_members",
        "duplicate_fact_keys": _duplicate_id_count_sql("stored"),
    },
    "schema_evolution": {
        f"{status}_columns": f"SELECT count(*) FROM ({quality_sql.SCHEMA_DRIFT}) WHERE status = '{status}'"
        for status in ("unexpected", "missing")
    },
    "data_freshness": {
        "mart_lag_hours": "SELECT mart_lag_hours FROM lags",
        "run_lag_hours": "SELECT run_lag_hours FROM lags",
        "raw_recent_tx": f"SELECT count(DISTINCT transaction_id) FROM {sql.TRANSACTION_VERSIONS} WHERE updated_ts >= {_RECENT_CUTOFF}",
        "mart_recent_tx": f"SELECT count(*) FROM stored WHERE updated_at >= {_RECENT_CUTOFF}",
    },
}

_LAST_SUCCESS = f"""(
    SELECT max(finished_at)::TIMESTAMP FROM job_runs
    WHERE job_name = 'warehouse-daily' AND status = 'SUCCESS' AND finished_at <= {_NOW}
)"""

INCIDENT_FINDINGS = f"""
WITH stored AS ({incremental_sql.MERGED_FACT}), unknown_members AS ({incidents_sql.UNKNOWN_MEMBER_COUNTS}), lags AS (
    SELECT {sql.whole_hours_between("(SELECT max(updated_at) FROM stored)", _NOW)} AS mart_lag_hours,
        {sql.whole_hours_between(_LAST_SUCCESS, _NOW)} AS run_lag_hours
)
""" + sql.union_all(
    [
        f"""
        SELECT '{incident}' AS incident, '{finding}' AS finding, ({query}) AS value,
            if(finding LIKE '%lag_hours', {sql.STALENESS_CASE_EXPR}, NULL) AS diagnosis
        FROM lags
        """
        for incident, findings in _FINDINGS.items()
        for finding, query in findings.items()
    ]
)
