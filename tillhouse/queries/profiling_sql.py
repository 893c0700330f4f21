"""DuckDB reference SQL for the queries in :mod:`tillhouse.queries.profiling`."""

from tillhouse.entities import ENTITIES, MASTER_ENTITIES, TRANSACTIONS
from tillhouse.queries import shared_sql as sql

TABLE_SHAPES = sql.union_all([f"""
        WITH source AS (SELECT * EXCLUDE (ingestion_ts, source_file) FROM {entity.raw_table}), filled AS (
            UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM source) ON COLUMNS(*) INTO NAME column_name VALUE content
        )
        SELECT '{entity.raw_table}' AS table_name, column_name, (SELECT count(*) FROM source) AS row_count,
            count(*) OVER () AS column_count, (SELECT count(*) FROM source) - count(content) AS null_rows,
            count(DISTINCT content) AS distinct_values
        FROM (DESCRIBE {entity.raw_table}) LEFT JOIN filled USING (column_name)
        WHERE column_name NOT IN ('ingestion_ts', 'source_file') GROUP BY column_name
        """ for entity in ENTITIES])

DUPLICATE_KEYS = sql.union_all([f"""
        SELECT '{entity.name}' AS entity, coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) AS unique_ids,
            count(*) FILTER (copies > 1) AS duplicate_ids,
            coalesce(sum(copies) FILTER (copies > 1), 0)::BIGINT AS duplicate_rows,
            if({entity is TRANSACTIONS}, count(*) FILTER (times > 1), NULL) AS ids_differing_on_update
        FROM (
            SELECT count(*) AS copies, count(DISTINCT {"updated_at" if entity is TRANSACTIONS else "NULL"}) AS times
            FROM {entity.raw_table} GROUP BY {entity.key}
        )
        """ for entity in ENTITIES])

CUSTOMER_CONFLICTS = sql.union_all(
    [
        f"""
        SELECT '{column}' AS column_name, count(*) FILTER (variants > 1) AS groups_in_conflict,
            count(*) FILTER (copies > 1) AS duplicate_ids
        FROM (SELECT count(*) AS copies, count(DISTINCT {column}) AS variants FROM raw_customers GROUP BY customer_id)
        """
        for column in (
            *sql.TRACKED_COLUMNS.split(", "),
            "customer_name",
            "city",
            "customer_status",
            "customer_segment",
        )
    ]
)

AMOUNT_PROFILE = """
SELECT count(*) - count(amount) AS amount_null, count(*) FILTER (amount < 0) AS amount_negative,
    count(*) FILTER (amount = 0) AS amount_zero, min(amount) AS amount_min,
    count(*) FILTER (amount < 0 AND transaction_status ILIKE 'success') AS neg_success,
    count(*) - count(nullif(promo_code, '')) AS promo_null
FROM raw_transactions
"""

INVALID_FOREIGN_KEYS = sql.union_all([f"""
        WITH known AS (SELECT {master.key} FROM {master.raw_table})
        SELECT '{master.key}' AS column_name, count(*) FILTER ({master.key} = '{master.broken_marker}') AS marker_rows,
            '{master.broken_marker}' IN (FROM known) AS marker_in_master, count(*) - count({master.key}) AS null_rows,
            count(*) - count(*) FILTER ({master.key} IN (FROM known)) AS unmatched_rows
        FROM raw_transactions
        """ for master in MASTER_ENTITIES])

CATEGORY_COUNTS = """
SELECT column_name, value, count(*) AS row_count, count(*) / (SELECT count(*) FROM raw_transactions) AS share
FROM (SELECT * REPLACE (upper(currency) AS currency) FROM raw_transactions)
UNPIVOT INCLUDE NULLS (
    value FOR column_name
    IN (currency, fraud_flag, payment_method, transaction_status, channel, merchant_category, device_type)
)
GROUP BY column_name, value
"""

_LAGS = f"""(
    SELECT date_diff('second', {sql.parse_timestamp_any_format("transaction_date")}, {sql.parse_timestamp_any_format("updated_at")})
        AS lag
    FROM raw_transactions WHERE lag IS NOT NULL
)"""

LAG_PROFILE = f"""
SELECT count(*) AS rows_with_lag, min(lag) / 86400 AS lag_min, avg(lag) / 86400 AS lag_mean,
    max(lag) / 86400 AS lag_max, count(*) FILTER (lag > 86400) AS lag_gt_1day
FROM {_LAGS}
"""

# Scale the bin edges by the number of bins so they remain integers.
LAG_HISTOGRAM = f"""
WITH lags AS {_LAGS}, bins AS (
    SELECT *, 40 * low + bin * (high - low) AS lower, lower + high - low AS upper
    FROM (
        SELECT unnest(range(40))::INTEGER AS bin, min(lag) - if(min(lag) = max(lag), 43200, 0) AS low,
            max(lag) + if(min(lag) = max(lag), 43200, 0) AS high
        FROM lags HAVING count(*) > 0
    )
)
SELECT bin, lower / 40 / 86400 AS lower_days, upper / 40 / 86400 AS upper_days,
    (SELECT count(*) FROM lags WHERE 40 * lag >= lower AND (40 * lag < upper OR bin = 39)) AS row_count
FROM bins
"""

FUTURE_DATES = f"""
SELECT column_name, count(*) FILTER (moment::DATE > {sql.TODAY}) AS future_rows, max(moment) AS max_value,
    count(content) - count(moment) AS unparsed_rows
FROM (VALUES ('transaction_date'), ('updated_at')) times (column_name)
LEFT JOIN (
    SELECT *, {sql.parse_timestamp_any_format("content")} AS moment
    FROM raw_transactions UNPIVOT (content FOR column_name IN (transaction_date, updated_at))
) USING (column_name)
GROUP BY column_name
"""

INACTIVE_REFERENCES = sql.union_all([f"""
        WITH records AS (SELECT *, upper({master.status_column}) AS status FROM {master.raw_table}), inactive AS (
            SELECT {master.key} FROM records GROUP BY ALL
            HAVING first(status ORDER BY ingestion_ts, status NULLS LAST) = 'INACTIVE'
        )
        SELECT '{master.name}' AS entity, count(*) AS master_rows,
            count(*) FILTER (status = 'INACTIVE') AS inactive_rows,
            inactive_rows / nullif(master_rows, 0) AS inactive_share,
            (SELECT count(*) FROM raw_transactions WHERE {master.key} IN (FROM inactive)) AS transaction_rows
        FROM records
        """ for master in MASTER_ENTITIES])

NAMES_WITHOUT_CITY = r"""
SELECT branch_id, branch_name, city
FROM (SELECT *, upper(regexp_replace(coalesce(city, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS place FROM raw_branches)
WHERE place = '' OR instr(upper(coalesce(branch_name, '')), place) = 0
"""

# Aggregate expression for each metric, grouped by the profile it is computed from.
_METRICS = {
    "keys": {
        "customers_rows": "max(row_count) FILTER (entity = 'customers')",
        "transactions_rows": "max(row_count) FILTER (entity = 'transactions')",
        "branches_rows": "max(row_count) FILTER (entity = 'branches')",
        "cust_dup_ids": "max(duplicate_ids) FILTER (entity = 'customers')",
        "txn_dup_ids": "max(duplicate_ids) FILTER (entity = 'transactions')",
        "cust_dup_rows": "max(duplicate_rows) FILTER (entity = 'customers')",
        "branch_dup_rows": "max(duplicate_rows) FILTER (entity = 'branches')",
        "txn_unique": "max(unique_ids) FILTER (entity = 'transactions')",
    },
    "conflicts": {
        f"conflict_{column.removesuffix('_number')}": f"max(groups_in_conflict) FILTER (column_name = '{column}')"
        for column in sql.TRACKED_COLUMNS.split(", ")
    },
    "amounts": {
        m: f"max({m})"
        for m in (
            "amount_null",
            "amount_negative",
            "amount_min",
            "neg_success",
            "promo_null",
        )
    },
    "raw_transactions": {
        "fk_c99999": "count(*) FILTER (customer_id = 'C99999')",
        "fk_b999": "count(*) FILTER (branch_id = 'B999')",
        "currency_usd": "count(*) FILTER (upper(currency) = 'USD')",
        "currency_idr": "count(*) FILTER (upper(currency) = 'IDR')",
    },
    "lags": {m: f"max({m})" for m in ("lag_mean", "lag_max", "lag_gt_1day")},
    "inactive": {
        "inactive_cust": "max(inactive_rows) FILTER (entity = 'customers')",
        "inactive_branch": "max(inactive_rows) FILTER (entity = 'branches')",
        "txn_ref_inactive_cust": "max(transaction_rows) FILTER (entity = 'customers')",
        "txn_ref_inactive_branch": "max(transaction_rows) FILTER (entity = 'branches')",
    },
    "mismatches": {"branch_name_city_mismatch": "count(*)"},
}

_METRIC_ROWS = sql.union_all(
    [
        f"SELECT '{metric}' AS metric, ({expr})::DOUBLE AS value FROM {profile}"
        for profile, metrics in _METRICS.items()
        for metric, expr in metrics.items()
    ]
)

_SOURCE_METRICS = f"""(
    WITH keys AS ({DUPLICATE_KEYS}), conflicts AS ({CUSTOMER_CONFLICTS}), amounts AS ({AMOUNT_PROFILE}),
        lags AS ({LAG_PROFILE}), inactive AS ({INACTIVE_REFERENCES}), mismatches AS ({NAMES_WITHOUT_CITY})
    {_METRIC_ROWS}
)"""

_BASELINE_CTES = ", ".join(
    f"{entity.raw_table} AS (FROM {entity.raw_table} WHERE ingestion_ts < {sql.TODAY})"
    for entity in ENTITIES
)

METRICS_AGAINST_BASELINE = f"""
SELECT metric, latest.value AS computed, earlier.value AS expected,
    coalesce(abs(computed - expected) < 0.05, false) AS is_match
FROM {_SOURCE_METRICS} latest JOIN (WITH {_BASELINE_CTES} FROM {_SOURCE_METRICS}) earlier USING (metric)
"""
