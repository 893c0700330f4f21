"""DuckDB SQL equivalents of the final results of the streaming queries in :mod:`tillhouse.queries.streams`."""

from tillhouse.entities import TRANSACTIONS
from tillhouse.queries import shared_sql as sql

LANDED_FACT = f"""
SELECT transaction_id, customer_id, branch_id, transaction_ts, updated_ts AS updated_at, amount, channel,
    {sql.is_rejected("load_day")} AS is_quarantined, source_file
FROM {sql.latest_versions(sql.typed_transactions(sql.valid_file_records(TRANSACTIONS)))}
"""

LIVE_FACT = f"""
SELECT transaction_id, transaction_ts, updated_ts AS updated_at, amount, currency_code AS currency, amount_idr,
    transaction_status, {sql.is_rejected(sql.TODAY)} AS is_quarantined, ingestion_ts
FROM {sql.convert_to_idr(sql.CURRENT_TRANSACTIONS)}
"""

LIVE_QUARANTINE = f"""
SELECT transaction_id, customer_id, branch_id, amount, updated_ts AS updated_at, {sql.rejection_reasons("load_day")} AS dq_reason,
    ingestion_ts AS rejected_at
FROM {sql.LATEST_REJECTED_VERSIONS}
"""

TRACKED_HISTORY = f"SELECT customer_id, valid_from, valid_to, {sql.TRACKED_COLUMNS} FROM {sql.customer_history()}"

# Which duplicate is kept depends on micro-batch boundaries. This query assumes all duplicates arrive in one batch.
DISTINCT_VERSIONS = f"""
SELECT transaction_id, updated_ts AS updated_at, amount, source_file
FROM {sql.top_row_per_key(sql.TRANSACTION_VERSIONS, "transaction_id, updated_ts", "source_file", "amount")}
"""

DAILY_TOTALS = f"""
SELECT sale_day AS transaction_day, currency_code AS currency, count(*) AS transactions,
    sum(amount)::DECIMAL(28, 4) AS total_amount
FROM {sql.CURRENT_TRANSACTIONS}
WHERE transaction_status = 'SUCCESS' AND amount >= 0 AND sale_day IS NOT NULL AND currency_code IS NOT NULL
GROUP BY sale_day, currency_code
"""

HOURLY_REJECT_RATE = f"""
SELECT date_trunc('hour', updated_ts) AS hour_start, count(*) AS row_count,
    count(*) FILTER ({sql.is_rejected("load_day")}) AS rejected_rows, rejected_rows / row_count AS reject_rate,
    reject_rate > 0.05 AS is_breach
FROM {sql.TRANSACTION_VERSIONS} WHERE updated_ts IS NOT NULL GROUP BY 1
"""
