"""DuckDB reference SQL for the queries in :mod:`tillhouse.queries.staging`."""

from tillhouse.entities import CUSTOMERS
from tillhouse.queries import shared_sql as sql

STAGED_TRANSACTIONS = f"""
SELECT transaction_id, customer_id, branch_id, transaction_ts, sale_day AS transaction_date, amount AS amount_original,
    currency_code AS currency, amount_idr, rate_date, rate_to_idr, payment_method, transaction_status, channel,
    updated_ts AS updated_at, merchant_category, device_type, is_fraud AS fraud_flag, promo_code, ingestion_ts,
    source_file,
    amount IS NULL AS is_null_amount,
    amount < 0 AS is_negative_amount,
    sale_day > {sql.TODAY} AS is_future_dated,
    customer_id = 'C99999' AS is_broken_cust_fk,
    branch_id = 'B999' AS is_broken_branch_fk,
    is_negative_amount AND transaction_status = 'SUCCESS' AS is_status_amount_conflict,
    {sql.rejection_reasons(sql.TODAY)} AS dq_reason
FROM {sql.convert_to_idr(sql.CURRENT_TRANSACTIONS)}
"""

STAGED_CUSTOMERS = f"""
SELECT customer_id, {sql.CUSTOMER_ATTRIBUTE_COLUMNS}, ingestion_ts::TIMESTAMP AS ingestion_ts, source_file
FROM {sql.deduplicate_customers("raw_customers", "customer_id", "ingestion_ts")}
"""

STAGED_BRANCHES = f"SELECT * FROM {sql.typed_branches('raw_branches')}"

CUSTOMER_HISTORY = f"SELECT * FROM {sql.customer_history()}"

CUSTOMER_CHANGES = f"""
WITH cells AS (
    FROM (SELECT customer_id, valid_from, COLUMNS({sql.TRACKED_COLUMNS.split(", ")})::VARCHAR FROM ({CUSTOMER_HISTORY}))
    UNPIVOT INCLUDE NULLS (content FOR column_name IN ({sql.TRACKED_COLUMNS}))
), changed AS (
    SELECT *, list(content) OVER (PARTITION BY customer_id, column_name ORDER BY valid_from) AS so_far
    FROM cells QUALIFY len(so_far) > 1 AND content IS DISTINCT FROM so_far[-2]
)
SELECT column_name, count(so_far) AS changes, count(*) FILTER (together = 1) AS sole_changes,
    count(*) FILTER (len(so_far) > 2 AND content IS NOT DISTINCT FROM so_far[-3]) AS reversals
FROM (SELECT unnest(string_split('{sql.TRACKED_COLUMNS}', ', ')) AS column_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY customer_id, valid_from) AS together FROM changed) USING (column_name)
GROUP BY column_name
"""

# Build a row for every customer and extract date, so absence from an extract is detected like any other change.
HISTORY_FROM_EXTRACTS = f"""
WITH grid AS (
    SELECT customer_id, unnest((SELECT list(DISTINCT extract_date) FROM customer_extracts)) AS extract_date
    FROM (SELECT DISTINCT customer_id FROM customer_extracts)
), present AS (
    SELECT *, true AS is_present FROM {sql.deduplicate_customers("customer_extracts", "customer_id, extract_date")}
), changes AS (
    SELECT *, extract_date::TIMESTAMP AS valid_from FROM grid LEFT JOIN present USING (customer_id, extract_date)
    QUALIFY row(is_present, {sql.TRACKED_COLUMNS}) IS DISTINCT FROM
        lag(row(is_present, {sql.TRACKED_COLUMNS})) OVER (PARTITION BY customer_id ORDER BY extract_date)
)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    {sql.CUSTOMER_ATTRIBUTE_COLUMNS}
FROM changes QUALIFY is_present
"""

RECORD_AT_TIME_OF_SALE = f"""
SELECT transaction_id, sale.customer_id, transaction_ts, record.ingestion_ts::TIMESTAMP AS record_loaded_at,
    customer_segment, income_band, kyc_status
FROM {sql.CURRENT_TRANSACTIONS} sale
ASOF LEFT JOIN {sql.top_row_per_key("raw_customers", "customer_id, ingestion_ts", *CUSTOMERS.columns)} record
    ON record.customer_id = sale.customer_id AND transaction_ts >= record.ingestion_ts::TIMESTAMP
"""

VERSION_AT_TIME_OF_SALE = f"""
WITH history AS {sql.backdate_first_version(f"({HISTORY_FROM_EXTRACTS})")}
SELECT transaction_id, sale.customer_id,
    CASE
        WHEN valid_from IS NOT NULL THEN 'matched'
        WHEN transaction_ts IS NOT NULL AND sale.customer_id IN (SELECT customer_id FROM history) THEN 'deleted'
        ELSE 'unknown'
    END AS outcome,
    valid_from, kyc_status
FROM {sql.CURRENT_TRANSACTIONS} sale LEFT JOIN history ON history.customer_id = sale.customer_id
    AND valid_from <= transaction_ts AND transaction_ts < coalesce(valid_to, 'infinity')
"""

CUSTOMER_GROUPS = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM raw_customers
    UNION SELECT customer_id, 'phone', trim(phone_number, ' ') FROM raw_customers
), spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, contact) AS hub FROM contacts WHERE contact != ''
), links (here, there) AS (
    SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM raw_customers
    UNION SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
"""
