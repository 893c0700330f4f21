"""DuckDB reference SQL for the queries in :mod:`tillhouse.queries.marts`."""

from tillhouse.entities import BRANCHES, CUSTOMERS, TRANSACTIONS
from tillhouse.queries import shared_sql as sql
from tillhouse.queries import staging_sql

CUSTOMER_DIMENSION = f"""
SELECT * FROM {sql.customer_members()}
UNION ALL BY NAME
SELECT -1 AS customer_sk, 'UNKNOWN' AS customer_id, 'Unknown Customer' AS customer_name,
    TIMESTAMP '1900-01-01' AS valid_from, true AS is_current, 'UNKNOWN' AS scd_id
"""

BRANCH_DIMENSION = f"""
SELECT {sql.hash_key("branch_id")} AS branch_sk, * EXCLUDE (ingestion_ts, source_file) FROM {sql.CURRENT_BRANCHES}
UNION ALL BY NAME SELECT -1 AS branch_sk, 'UNKNOWN' AS branch_id, 'Unknown Branch' AS branch_name
"""


def calendar(first_year: int, last_year: int) -> str:
    return f"""
    SELECT strftime(d, '%Y%m%d')::BIGINT AS date_sk, d::DATE AS full_date,
        unnest(date_part(['year', 'quarter', 'month', 'day'], d)), isodow(d) % 7 + 1 AS day_of_week,
        isodow(d) >= 6 AS is_weekend
    FROM range(DATE '{first_year}-01-01', DATE '{last_year + 1}-01-01', INTERVAL 1 DAY) calendar (d)
    UNION ALL BY NAME SELECT -1 AS date_sk
    """


DATE_DIMENSION = calendar(2020, 2030)

DATE_DIMENSION_WITH_USAGE = f"""
WITH calendar AS ({DATE_DIMENSION}), usage AS (
    SELECT coalesce(date_sk, -1) AS date_sk, count(*) AS sales
    FROM {sql.CURRENT_TRANSACTIONS} LEFT JOIN calendar ON full_date = sale_day GROUP BY 1
)
SELECT calendar.*, coalesce(sales, 0) AS transactions FROM calendar LEFT JOIN usage USING (date_sk)
"""

RATE_DIMENSION = f"""
SELECT {sql.hash_key("upper(currency) || '|' || rate_date")} AS rate_sk, * REPLACE (upper(currency) AS currency)
FROM exchange_rates
UNION ALL BY NAME SELECT -1 AS rate_sk, 'UNKNOWN' AS currency
"""

TRANSACTION_FACT = f"SELECT * FROM {sql.FACT}"

QUARANTINE = f"SELECT * FROM {sql.quarantine()}"

TABLE_INVENTORY = sql.union_all(
    [
        f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys FROM ({query})"
        for name, key, query in (
            ("stg_transactions", "transaction_id", staging_sql.STAGED_TRANSACTIONS),
            ("stg_customers", "customer_id", staging_sql.STAGED_CUSTOMERS),
            ("stg_branches", "branch_id", staging_sql.STAGED_BRANCHES),
            ("snap_customers", "customer_id", staging_sql.CUSTOMER_HISTORY),
            ("dim_customer", "customer_id", CUSTOMER_DIMENSION),
            ("dim_branch", "branch_id", BRANCH_DIMENSION),
            ("dim_date", "date_sk", DATE_DIMENSION),
            ("dim_exchange_rate", "rate_sk", RATE_DIMENSION),
            ("fact_transactions", "transaction_id", TRANSACTION_FACT),
            ("transactions_rejected", "transaction_id", QUARANTINE),
        )
    ]
)

DAILY_FACT_AFTER_LANDING = f"""
SELECT date_sk, count(*) AS transactions, count(*) FILTER (is_quarantined) AS quarantined,
    count(*) FILTER (customer_sk = -1) AS unknown_customers, count(*) FILTER (branch_sk = -1) AS unknown_branches,
    sum(amount_idr) FILTER (NOT is_quarantined) AS clean_amount_idr
FROM {sql.fact("TIMESTAMP '2026-06-14 12:00:00'", *map(sql.enlarged, (TRANSACTIONS, CUSTOMERS, BRANCHES)))}
GROUP BY date_sk
"""

FACT_PARTITIONS = f"""
SELECT coalesce(sale_day::VARCHAR, 'unknown') AS day_key, count(*) AS row_count,
    count(DISTINCT customer_id) AS customers, count(DISTINCT branch_id) AS branches, sum(amount_idr) AS total_idr
FROM {sql.convert_to_idr(sql.CURRENT_TRANSACTIONS)} GROUP BY sale_day
"""

REGIONAL_REVENUE = f"""
SELECT date_trunc('month', sale_day)::DATE AS month, coalesce(region, 'UNKNOWN') AS region,
    isodow(sale_day) >= 6 AS is_weekend, count(*) AS transactions, count(*) - count(amount_idr) AS unconverted,
    sum(amount_idr) AS revenue_idr
FROM {sql.convert_to_idr(sql.CURRENT_TRANSACTIONS)} LEFT JOIN {sql.CURRENT_BRANCHES} USING (branch_id)
WHERE NOT {sql.is_rejected(sql.TODAY)} AND transaction_status = 'SUCCESS' AND sale_day IS NOT NULL
GROUP BY 1, 2, 3
"""

REVENUE_BY_KYC_STATUS = f"""
WITH members AS (SELECT *, coalesce(kyc_status, 'MISSING') AS status FROM {sql.customer_members()})
SELECT coalesce(at_sale.status, 'UNKNOWN') AS kyc_then, coalesce(latest.status, 'UNKNOWN') AS kyc_now,
    count(*) AS transactions, count(DISTINCT at_sale.customer_id) AS customers, sum(amount_idr) AS revenue_idr
FROM {sql.FACT}
LEFT JOIN members at_sale USING (customer_sk)
LEFT JOIN (FROM members WHERE is_current) latest ON latest.customer_id = at_sale.customer_id
WHERE NOT is_quarantined AND transaction_status = 'SUCCESS'
GROUP BY 1, 2
"""
