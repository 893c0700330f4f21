"""DuckDB reference SQL for the queries in :mod:`tillhouse.queries.incidents`."""

from tillhouse.queries import shared_sql as sql

_LAGS = f"(SELECT *, {sql.whole_hours_between('transaction_ts', 'updated_ts')} AS lag_hours FROM {sql.CURRENT_TRANSACTIONS})"

LATE_ARRIVALS = f"""
SELECT count(*) AS late_arriving_rows, avg(lag_hours) / 24 AS avg_lag_days, max(lag_hours) / 24 AS max_lag_days
FROM {_LAGS} WHERE lag_hours >= 25
"""

ROWS_BEYOND_LOOKBACK = f"""
SELECT transaction_id, transaction_ts, updated_ts AS updated_at, lag_hours // 24 AS lag_days
FROM {_LAGS} WHERE lag_hours >= 96
"""

MOST_REPEATED_TRANSACTIONS = """
SELECT transaction_id, count(*) AS row_count, count(DISTINCT updated_at) AS distinct_updated_at
FROM raw_transactions GROUP BY ALL HAVING row_count > 1 ORDER BY 2 DESC, 1 LIMIT 50
"""

INNER_JOIN_FANOUT = """
SELECT count(*) AS raw_transactions, coalesce(sum(matches), 0)::BIGINT AS after_inner_join,
    after_inner_join - count(*) AS net_delta, count(*) FILTER (matches = 0) AS rows_dropped,
    coalesce(sum(matches - 1) FILTER (matches > 0), 0)::BIGINT AS rows_added
FROM (
    SELECT (SELECT count(*) FROM raw_customers WHERE customer_id = sale.customer_id)
        * (SELECT count(*) FROM raw_branches WHERE branch_id = sale.branch_id) AS matches
    FROM raw_transactions sale
)
"""

AMBIGUOUS_PAIRS = """
SELECT * FROM (SELECT DISTINCT transaction_id, customer_id FROM raw_transactions)
JOIN (
    SELECT customer_id, count(DISTINCT email) AS distinct_emails, count(DISTINCT income_band) AS distinct_income_bands,
        count(DISTINCT kyc_status) AS distinct_kyc_statuses
    FROM raw_customers GROUP BY customer_id
) USING (customer_id)
WHERE greatest(distinct_emails, distinct_income_bands, distinct_kyc_statuses) > 1
"""

AMBIGUOUS_ATTRIBUTES = f"{AMBIGUOUS_PAIRS} ORDER BY 5 DESC, 1, 2 LIMIT 20"

ROWS_WITH_UNKNOWN_BRANCH = """
SELECT transaction_id, customer_id, branch_id, amount, transaction_date
FROM raw_transactions WHERE branch_id != ALL (SELECT branch_id FROM raw_branches)
"""

UNKNOWN_MEMBER_COUNTS = f"""
SELECT count(DISTINCT transaction_id) AS source_unique_tx, count(*) AS fixed_row_count,
    count(*) - count(*) FILTER (nullif(customer_id, 'UNKNOWN') IN (SELECT customer_id FROM raw_customers))
        AS resolved_to_unknown_customer,
    count(*) - count(*) FILTER (nullif(branch_id, 'UNKNOWN') IN (SELECT branch_id FROM raw_branches))
        AS resolved_to_unknown_branch
FROM {sql.CURRENT_TRANSACTIONS}
"""
