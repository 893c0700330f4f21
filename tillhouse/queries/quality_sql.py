"""DuckDB reference SQL for the queries in :mod:`tillhouse.queries.quality`."""

from tillhouse.entities import MASTER_ENTITIES, TRANSACTIONS
from tillhouse.plans.suites import ACCEPTED_VALUES
from tillhouse.queries import marts_sql, staging_sql
from tillhouse.queries import shared_sql as sql

_DIMENSION_BY_KEY = {
    "customer_sk": marts_sql.CUSTOMER_DIMENSION,
    "branch_sk": marts_sql.BRANCH_DIMENSION,
    "date_sk": marts_sql.DATE_DIMENSION,
    "rate_sk": marts_sql.RATE_DIMENSION,
}


class _ModelTestSpec:
    """A model under test, its record key, and the columns covered by each test type."""

    def __init__(self, name: str, table: str, key: str, **columns_by_test: str) -> None:
        self.name, self.table, self.key = name, table, key
        self.tests = [
            (test, column)
            for test, columns in columns_by_test.items()
            for column in columns.split()
        ]

    def each_test(self, select_list: str) -> str:
        """Build a query that selects ``select_list`` from each test's failures and unions the results."""
        selects = [
            f"SELECT '{column}' AS column_name, '{test}' AS test, {select_list} FROM ({self._failures(test, column)})"
            for test, column in self.tests
        ]
        return f"WITH tested AS ({self.table}) SELECT '{self.name}' AS model, * FROM ({sql.union_all(selects)})"

    def _failures(self, test: str, column: str) -> str:
        format_select = "SELECT {}::VARCHAR AS record_key, {}::VARCHAR AS value, {}::BIGINT AS row_count FROM tested".format
        values_sql = format_select("NULL", column, "count(*)")
        rows_sql = format_select(self.key, column, 1)
        if test == "unique":
            return f"{values_sql} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"
        if test == "accepted_values":
            return f"{values_sql} WHERE {column} NOT IN {ACCEPTED_VALUES[column]} GROUP BY {column}"
        if test == "relationships":
            return f"{rows_sql} WHERE {column} NOT IN (SELECT {column} FROM ({_DIMENSION_BY_KEY[column]}))"
        return f"{rows_sql} WHERE {column} IS NULL"


_STAGING_MODELS = [
    _ModelTestSpec(
        "stage_transactions",
        staging_sql.STAGED_TRANSACTIONS,
        "transaction_id",
        unique="transaction_id",
        not_null="transaction_id transaction_ts transaction_date currency transaction_status updated_at",
        accepted_values="currency payment_method transaction_status channel merchant_category device_type",
    ),
    _ModelTestSpec(
        "stage_customers",
        staging_sql.STAGED_CUSTOMERS,
        "customer_id",
        unique="customer_id",
        not_null="customer_id customer_status",
        accepted_values="customer_status customer_segment kyc_status",
    ),
    _ModelTestSpec(
        "stage_branches",
        staging_sql.STAGED_BRANCHES,
        "branch_id",
        unique="branch_id",
        not_null="branch_id branch_status",
        accepted_values="branch_status region branch_type",
    ),
]

_DIMENSION_MODELS = [
    _ModelTestSpec(
        "dim_customer",
        marts_sql.CUSTOMER_DIMENSION,
        "customer_id",
        unique="customer_sk",
        not_null="customer_sk customer_id valid_from is_current",
        accepted_values="customer_status kyc_status customer_segment",
    ),
    _ModelTestSpec(
        "dim_branch",
        marts_sql.BRANCH_DIMENSION,
        "branch_id",
        unique="branch_sk branch_id",
        not_null="branch_sk branch_id",
        accepted_values="branch_status branch_type",
    ),
    _ModelTestSpec(
        "dim_date",
        marts_sql.DATE_DIMENSION,
        "date_sk",
        unique="date_sk",
        not_null="date_sk",
    ),
    _ModelTestSpec(
        "dim_exchange_rate",
        marts_sql.RATE_DIMENSION,
        "rate_sk",
        unique="rate_sk",
        not_null="rate_sk currency",
    ),
]

_MART_MODELS = [
    _ModelTestSpec(
        "fact_transactions",
        marts_sql.TRANSACTION_FACT,
        "transaction_id",
        unique="transaction_pk transaction_id",
        not_null="""transaction_pk transaction_id customer_sk branch_sk date_sk rate_sk
            currency transaction_ts updated_at is_quarantined loaded_at""",
        relationships="customer_sk branch_sk date_sk rate_sk",
        accepted_values="currency transaction_status",
    ),
    _ModelTestSpec(
        "transactions_rejected",
        marts_sql.QUARANTINE,
        "transaction_id",
        unique="transaction_id",
        not_null="transaction_id dq_reason rejected_at",
    ),
]


def _test_results_sql(models: list[_ModelTestSpec]) -> str:
    failure_counts = sql.union_all(
        [model.each_test("count(*) AS failures") for model in models]
    )
    return f"SELECT *, failures = 0 AS passed FROM ({failure_counts})"


STAGING_TEST_RESULTS = _test_results_sql(_STAGING_MODELS)
DIMENSION_TEST_RESULTS = _test_results_sql(_DIMENSION_MODELS)
MART_TEST_RESULTS = _test_results_sql(_MART_MODELS)

TEST_FAILURES = sql.union_all(
    [
        model.each_test("*")
        for model in _STAGING_MODELS + _DIMENSION_MODELS + _MART_MODELS
    ]
)

_STRICTER_RULES = {
    "no_sale_time": "transaction_ts IS NULL",
    "no_update_time": "updated_at IS NULL",
    "updated_before_sale": "updated_at < transaction_ts",
    "no_customer": "customer_id IS NULL",
    "no_branch": "branch_id IS NULL",
    "no_exchange_rate": "rate_date IS NULL",
    "zero_amount": "amount_original = 0",
    "unlisted_value": " OR ".join(
        f"{c} NOT IN {v}"
        for c, v in ACCEPTED_VALUES.items()
        if c in TRANSACTIONS.columns
    ),
}

RULE_IMPACT = f"WITH staged AS ({staging_sql.STAGED_TRANSACTIONS}) " + sql.union_all(
    [
        f"""
        SELECT '{rule}' AS rule, count(*) FILTER (fails) AS failing_rows,
            count(*) FILTER (fails AND dq_reason IS NULL) AS newly_rejected,
            (count(dq_reason) + newly_rejected) / nullif(count(*), 0) AS quarantine_rate
        FROM (SELECT dq_reason, {condition} AS fails FROM staged)
        """
        for rule, condition in (
            _STRICTER_RULES | {"any": " OR ".join(_STRICTER_RULES.values())}
        ).items()
    ]
)

RATE_COVERAGE = f"""
SELECT currency_code AS currency, date_trunc('month', sale_day)::DATE AS month, count(*) AS transactions,
    count(*) - count(rate_date) AS without_rate, max(sale_day - rate_date)::INTEGER AS max_rate_age_days,
    bool_or(coalesce(sale_day - rate_date > 31, true)) AS needs_rate
FROM {sql.convert_to_idr(sql.CURRENT_TRANSACTIONS)} GROUP BY 1, 2
"""

ORPHAN_KEYS = sql.union_all([f"""
        SELECT '{master.key}' AS column_name, {master.key} AS key_value, count(*) AS transactions,
            {master.key} = '{master.broken_marker}' AS is_marker, min(ingestion_ts) AS first_ingested_at
        FROM {sql.CURRENT_TRANSACTIONS} ANTI JOIN {master.raw_table} USING ({master.key})
        WHERE {master.key} IS NOT NULL GROUP BY {master.key}
        """ for master in MASTER_ENTITIES])

SCHEMA_DRIFT = f"""
WITH agreed AS (SELECT unnest({list(TRANSACTIONS.columns)}) AS column_name, true AS is_agreed),
actual AS (SELECT column_name, true AS is_stored FROM (DESCRIBE raw_transactions)),
filled AS (
    UNPIVOT (SELECT ingestion_ts::TIMESTAMP AS loaded, COLUMNS(*)::VARCHAR FROM raw_transactions)
    ON COLUMNS(* EXCLUDE (loaded)) INTO NAME column_name VALUE content
)
SELECT column_name,
    CASE
        WHEN is_stored IS NULL THEN 'missing'
        WHEN is_agreed OR column_name IN ('ingestion_ts', 'source_file') THEN 'expected'
        ELSE 'unexpected'
    END AS status,
    count(content) AS filled_rows, min(loaded) AS first_filled_at
FROM agreed FULL JOIN actual USING (column_name) LEFT JOIN filled USING (column_name)
GROUP BY 1, 2
"""

HEADER_VIOLATIONS = f"""
SELECT path, len(lacking) AS contract_violations, list_aggregate(list_sort(lacking), 'string_agg') AS missing_columns,
    list_aggregate(list_sort(list_distinct(surplus)), 'string_agg') AS unexpected_columns,
    (SELECT count(*) FROM landing_records WHERE landing_records.file_id = files.file_id) AS records
FROM (
    SELECT *, [n FOR n IN agreed IF n NOT IN names] AS lacking, [n FOR n IN names IF n NOT IN agreed] AS surplus
    FROM (SELECT *, {list(TRANSACTIONS.columns)} AS agreed FROM {sql.LANDING_FILES})
) files
WHERE entity = 'transactions' AND len(lacking) > 0
"""

LATEST_TERMINAL_NOTES = """
SELECT transaction_id, terminal_note, ingestion_ts::TIMESTAMP AS ingestion_ts, source_file
FROM raw_transactions WHERE terminal_note IS NOT NULL ORDER BY 3 DESC, 1, 2, 4 LIMIT 100
"""

STALE_QUARANTINE_ENTRIES = f"""
SELECT transaction_id, rejected_day, if({sql.is_rejected("load_day")}, 'date_passed', 'corrected') AS cause,
    updated_ts AS current_updated_at, amount AS current_amount
FROM {sql.CURRENT_TRANSACTIONS}
JOIN (SELECT transaction_id, load_day AS rejected_day FROM {sql.LATEST_REJECTED_VERSIONS}) USING (transaction_id)
WHERE NOT {sql.is_rejected(sql.TODAY)}
"""

SOURCE_FILE_LEDGER = f"""
SELECT source_file, raw_rows, count(*) FILTER (NOT fails) AS clean_rows, count(*) FILTER (fails) AS quarantined_rows,
    raw_rows - count(fails) AS superseded_rows
FROM (SELECT source_file, count(*) AS raw_rows FROM raw_transactions GROUP BY ALL)
LEFT JOIN (SELECT source_file, {sql.is_rejected(sql.TODAY)} AS fails FROM {sql.CURRENT_TRANSACTIONS}) USING (source_file)
GROUP BY source_file, raw_rows
"""
