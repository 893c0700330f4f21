"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

They favor simplicity over performance and share no logic with the Spark code they are compared against.
Functions that represent a table return a parenthesized subquery. The DuckDB session time zone must be UTC.
"""

from __future__ import annotations

from tillhouse.entities import BRANCHES, CUSTOMERS, TRANSACTIONS, Entity

TODAY = "DATE '2026-06-03'"
BUILD_TIME = "TIMESTAMP '2026-06-03 12:00:00'"
FIRST_RUN = "TIMESTAMP '2026-05-25 00:00:00'"
DASHBOARD_TIME = "TIMESTAMP '2026-06-08 00:00:00'"

CUSTOMER_ATTRIBUTE_COLUMNS = ", ".join(CUSTOMERS.columns[1:])
TRACKED_COLUMNS = "email, phone_number, birth_date, occupation, income_band, kyc_status"


def parse_timestamp(expr: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Parse ``expr`` as a timestamp, returning null unless it round-trips exactly through ``fmt``."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"(CASE WHEN strftime({parsed}, '{fmt}') = {expr} AND year({parsed}) > 0 THEN {parsed} END)"


def parse_timestamp_any_format(expr: str) -> str:
    formats = (
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%Y/%m/%d %H:%M:%S",
        "%Y-%m-%d",
    )
    return f"coalesce({', '.join(parse_timestamp(expr, fmt) for fmt in formats)})"


def hours_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


def whole_hours_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 3600000000)"


def hash_key(expr: str) -> str:
    return f"('0x' || left(md5({expr}), 15))::BIGINT"


def union_all(selects: list[str]) -> str:
    return " UNION ALL ".join(f"({select})" for select in selects)


def top_row_per_key(relation: str, key: str, *order: str) -> str:
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order)
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def seen_by_first_run(table: str) -> str:
    return f"(FROM {table} WHERE ingestion_ts < {FIRST_RUN})"


def typed_transactions(raw: str = "raw_transactions") -> str:
    """Add typed columns to raw transactions, keeping the original string columns."""
    return f"""(
        SELECT * REPLACE (ingestion_ts::TIMESTAMP AS ingestion_ts),
            {parse_timestamp("updated_at")} AS updated_ts,
            {parse_timestamp("transaction_date")} AS transaction_ts,
            transaction_ts::DATE AS sale_day,
            ingestion_ts::DATE AS load_day,
            upper(currency) AS currency_code,
            CASE WHEN lower(fraud_flag) IN ('y', 'n') THEN lower(fraud_flag) = 'y' END AS is_fraud
        FROM {raw}
    )"""


def latest_versions(relation: str) -> str:
    return top_row_per_key(
        relation,
        "transaction_id",
        "updated_ts",
        "ingestion_ts",
        *TRANSACTIONS.columns,
        "source_file",
    )


TRANSACTION_VERSIONS = typed_transactions()
CURRENT_TRANSACTIONS = latest_versions(TRANSACTION_VERSIONS)
CURRENT_AT_FIRST_RUN = latest_versions(seen_by_first_run(TRANSACTION_VERSIONS))


def failed_rules(today: str) -> str:
    """Return an expression listing the quality rules that a transaction version fails."""
    return f"""list_filter([
        if(amount IS NULL, 'null_amount', NULL),
        if(amount < 0, 'negative_amount', NULL),
        if(sale_day > {today}, 'future_date', NULL),
        if(customer_id = 'C99999', 'broken_fk_customer', NULL),
        if(branch_id = 'B999', 'broken_fk_branch', NULL),
        if(amount < 0 AND transaction_status = 'SUCCESS', 'status_amount_conflict', NULL)
    ], lambda rule: rule IS NOT NULL)"""


def rejection_reasons(today: str) -> str:
    return f"list_aggregate({failed_rules(today)}, 'string_agg', '|')"


def is_rejected(today: str) -> str:
    return f"(len({failed_rules(today)}) > 0)"


LATEST_REJECTED_VERSIONS = latest_versions(
    f"(FROM {TRANSACTION_VERSIONS} WHERE {is_rejected('load_day')})"
)


def convert_to_idr(transactions: str, rates: str = "exchange_rates") -> str:
    return f"""(
        SELECT sale.*, rate_date, rate_to_idr, (amount::DECIMAL(34, 4) * rate_to_idr)::DECIMAL(38, 8) AS amount_idr
        FROM {transactions} sale ASOF LEFT JOIN {rates} rate ON rate.currency = currency_code AND sale_day >= rate_date
    )"""


def filter_by_watermark(
    target: str, source: str, watermark_column: str = "updated_ts"
) -> str:
    """Filter source rows by the target's watermark with a three-day lookback. Keep all rows if there is no watermark."""
    watermark = f"(SELECT max({watermark_column}) FROM {target})"
    return f"(FROM {source} WHERE {watermark} IS NULL OR {watermark_column} >= {watermark} - INTERVAL 3 DAY)"


def merge_incremental(
    target: str, source: str, watermark_column: str = "updated_ts"
) -> str:
    """Return the target rows after an incremental upsert, each tagged with the run that wrote it."""
    return f"""(
        WITH old AS {target}, new AS {filter_by_watermark("old", source, watermark_column)}
        SELECT *, 1 AS written_by FROM old ANTI JOIN new USING (transaction_id)
        UNION ALL SELECT *, 2 FROM new
    )"""


MERGED_TRANSACTIONS = merge_incremental(CURRENT_AT_FIRST_RUN, CURRENT_TRANSACTIONS)


def deduplicate_customers(relation: str, key: str, *load_ts_columns: str) -> str:
    """Keep one typed record per ``key``, as staging does. ``load_ts_columns`` names the load timestamp, if any."""
    parsed = f"(SELECT *, {parse_timestamp('registration_date')}::DATE AS registered FROM {relation})"
    file_columns = ("source_file",) if load_ts_columns else ()
    return f"""(
        SELECT * EXCLUDE (registered) REPLACE (
            registered AS registration_date,
            {parse_timestamp("birth_date", "%Y-%m-%d")}::DATE AS birth_date,
            upper(customer_status) AS customer_status,
            upper(customer_segment) AS customer_segment,
            upper(kyc_status) AS kyc_status
        )
        FROM {top_row_per_key(parsed, key, "registered", *load_ts_columns, *CUSTOMERS.columns, *file_columns)}
    )"""


def customer_history(raw: str = "raw_customers", seen_at: str = "ingestion_ts") -> str:
    """Build SCD Type 2 history by restaging customers at each load and keeping versions whose tracked columns changed."""
    records_as_of_load = f"""(
        FROM {raw} JOIN (SELECT DISTINCT {seen_at}::TIMESTAMP AS valid_from FROM {raw}) ON {seen_at} <= valid_from
    )"""
    return f"""(
        SELECT customer_id, valid_from,
            lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to, {CUSTOMER_ATTRIBUTE_COLUMNS}
        FROM (
            FROM {deduplicate_customers(records_as_of_load, "customer_id, valid_from", "ingestion_ts")}
            QUALIFY row({TRACKED_COLUMNS})
                IS DISTINCT FROM lag(row({TRACKED_COLUMNS})) OVER (PARTITION BY customer_id ORDER BY valid_from)
        )
    )"""


def backdate_first_version(history: str) -> str:
    return f"""(
        SELECT * REPLACE (
            if(row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) = 1, TIMESTAMP '1900-01-01', valid_from)
            AS valid_from
        )
        FROM {history}
    )"""


def customer_members(raw: str = "raw_customers") -> str:
    with_scd_id = f"(SELECT *, md5(customer_id || '|' || valid_from) AS scd_id FROM {customer_history(raw)})"
    return f"""(
        SELECT {hash_key("scd_id")} AS customer_sk, customer_id, {CUSTOMER_ATTRIBUTE_COLUMNS}, valid_from, valid_to,
            valid_to IS NULL AS is_current, scd_id
        FROM {backdate_first_version(with_scd_id)}
    )"""


def typed_branches(raw: str) -> str:
    return f"""(
        SELECT branch_id, branch_name, upper(COLUMNS('^(region|branch_status|branch_type)$')),
            {parse_timestamp("opening_date", "%Y-%m-%d")}::DATE AS opening_date, manager_name, city,
            instr(lower(branch_name), lower(city)) = 0 AS branch_name_city_mismatch,
            ingestion_ts::TIMESTAMP AS ingestion_ts, source_file
        FROM {raw}
    )"""


CURRENT_BRANCHES = typed_branches(
    top_row_per_key("raw_branches", "branch_id", "ingestion_ts", *BRANCHES.columns)
)


def fact(
    now: str = BUILD_TIME,
    transactions: str = "raw_transactions",
    customers: str = "raw_customers",
    branches: str = "raw_branches",
) -> str:
    return f"""(
        SELECT md5(transaction_id || '|' || coalesce(epoch_us(updated_ts)::VARCHAR, '<null>')) AS transaction_pk,
            transaction_id, coalesce(customer_sk, -1) AS customer_sk, valid_from AS customer_valid_from,
            if(branch_id IN (SELECT branch_id FROM {branches}), {hash_key("branch_id")}, -1) AS branch_sk,
            if(year(sale_day) BETWEEN 2020 AND 2030, strftime(sale_day, '%Y%m%d')::BIGINT, -1) AS date_sk,
            coalesce({hash_key("currency_code || '|' || rate_date")}, -1) AS rate_sk,
            amount AS amount_original, currency_code AS currency, amount_idr, payment_method, transaction_status,
            channel, merchant_category, device_type, is_fraud AS fraud_flag, promo_code, transaction_ts,
            updated_ts AS updated_at, {is_rejected(f"{now}::DATE")} AS is_quarantined,
            {rejection_reasons(f"{now}::DATE")} AS dq_reason, {now} AS loaded_at
        FROM {convert_to_idr(latest_versions(typed_transactions(transactions)))}
        LEFT JOIN (SELECT customer_id AS member, customer_sk, valid_from, valid_to FROM {customer_members(customers)})
            ON member = customer_id AND valid_from <= transaction_ts AND transaction_ts < coalesce(valid_to, 'infinity')
    )"""


FACT = fact()


def quarantine(now: str = BUILD_TIME, transactions: str = CURRENT_TRANSACTIONS) -> str:
    return f"""(
        SELECT transaction_id, customer_id, branch_id, sale_day AS transaction_date, amount, payment_method,
            transaction_status, channel, updated_ts AS updated_at, merchant_category, device_type,
            currency_code AS currency, is_fraud AS fraud_flag, promo_code, ingestion_ts, source_file,
            {rejection_reasons(f"{now}::DATE")} AS dq_reason, {now} AS rejected_at
        FROM {transactions} WHERE {is_rejected(f"{now}::DATE")}
    )"""


STALENESS_CASE_EXPR = """CASE
    WHEN mart_lag_hours IS NULL OR run_lag_hours IS NULL THEN 'healthy'
    WHEN run_lag_hours > 24 THEN if(mart_lag_hours > 24, 'pipeline_failure', 'orchestrator_broken_but_data_current')
    ELSE if(mart_lag_hours > 24, 'source_delay', 'healthy')
END"""


def with_header_names(files: str) -> str:
    return f"(SELECT *, [trim(name) FOR name IN string_split(header, ',')] AS names FROM {files})"


def split_records(files: str, records: str) -> str:
    """Split each CSV record into ``fields`` and join it to its file's metadata and header ``names``."""
    return f"""(
        SELECT *, [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM {with_header_names(files)} JOIN {records} USING (file_id)
    )"""


LANDING_FILES = with_header_names("landing_files")
LANDING_RECORDS = split_records("landing_files", "landing_records")


def delivered_records(entity: Entity, *added_columns: str) -> str:
    """Parse the entity's landing records into named string columns, flagging records that invalidate their file."""
    columns = ", ".join(
        f"fields[list_position(names, '{c}')] AS {c}"
        for c in (*entity.columns, *added_columns)
    )
    invalid_conditions = ["len(fields) != len(names)", f"{entity.key} IS NULL"]
    for name in entity.money_columns:
        is_decimal = rf"regexp_full_match({name}, '[-+]?(\d+\.?|\d*\.\d{{1,4}}0*)')"
        invalid_conditions.append(
            f"({name} IS NOT NULL AND (NOT {is_decimal} OR TRY_CAST({name} AS DECIMAL(18, 4)) IS NULL))"
        )
    return f"""(
        SELECT {columns}, drop_date::TIMESTAMP AS ingestion_ts, path AS source_file, {" OR ".join(invalid_conditions)} AS is_flawed
        FROM {LANDING_RECORDS} WHERE entity = '{entity.name}'
    )"""


def valid_file_records(entity: Entity, *added_columns: str) -> str:
    """Return raw rows from the entity's landing files, excluding any file that contains an invalid record."""
    decimal_casts = "".join(
        f" REPLACE (TRY_CAST({name} AS DECIMAL(18, 4)) AS {name})"
        for name in entity.money_columns
    )
    return f"""(
        SELECT * EXCLUDE (is_flawed){decimal_casts} FROM {delivered_records(entity, *added_columns)}
        QUALIFY NOT bool_or(is_flawed) OVER (PARTITION BY source_file)
    )"""


def appended_records(entity: Entity, *added_columns: str) -> str:
    return f"(FROM {valid_file_records(entity, *added_columns)} ANTI JOIN {entity.raw_table} USING (source_file))"


def enlarged(entity: Entity) -> str:
    return (
        f"(FROM {entity.raw_table} UNION ALL BY NAME FROM {appended_records(entity)})"
    )
