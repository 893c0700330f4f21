"""DuckDB reference SQL for the queries in :mod:`tillhouse.queries.ingestion`."""

from tillhouse.entities import CUSTOMERS, ENTITIES, TRANSACTIONS, Entity
from tillhouse.queries import shared_sql as sql

_ENTITY_SHEETS = r"""(
    SELECT *, count(sheet_no) OVER (PARTITION BY delivery_id) = 3 AS is_complete
    FROM (
        SELECT *, list_max(
            [n FOR n IN range(len(sheets)) IF regexp_full_match(lower(sheets[n + 1].name), '\s*' || entity || '\s*')]
        ) AS sheet_no
        FROM (SELECT *, unnest(['customers', 'transactions', 'branches']) AS entity FROM workbooks)
    )
)"""

SPLIT_COLUMNS = f"""
SELECT delivery_id, entity, column_no::INTEGER AS column_no, column_name, count(row_id) AS row_count,
    count(*) FILTER (cells[column_no + 1] != '') AS filled_cells,
    coalesce(sum(length(cells[column_no + 1])), 0)::BIGINT AS characters
FROM (
    SELECT *, unnest(header) AS column_name, unnest(range(len(header))) AS column_no
    FROM (SELECT *, sheets[sheet_no + 1].header AS header FROM {_ENTITY_SHEETS} WHERE is_complete)
)
LEFT JOIN workbook_rows USING (delivery_id, sheet_no)
GROUP BY delivery_id, entity, column_no, column_name
"""

DELIVERY_OUTCOMES = f"""
WITH sheets AS {_ENTITY_SHEETS}, outcomes AS (
    SELECT *, CASE
        WHEN NOT is_complete THEN 'incomplete'
        WHEN NOT EXISTS (
            FROM sheets other
            WHERE other.is_complete AND other.drop_date = sheet.drop_date AND other.delivery_id < sheet.delivery_id
        ) THEN 'written'
        WHEN allow_overwrite THEN 'replaced'
        ELSE 'refused'
    END AS outcome
    FROM sheets sheet
)
SELECT delivery_id, entity, strftime(drop_date, 'landing/%Y/%m/%d/') || entity || '.csv' AS path, outcome,
    if(sheet_no IS NULL, NULL, coalesce(sheet_rows, 0)) AS row_count,
    delivery_id IS NOT DISTINCT FROM
        max(delivery_id) FILTER (outcome IN ('written', 'replaced')) OVER (PARTITION BY drop_date) AS is_live
FROM outcomes
LEFT JOIN (SELECT delivery_id, sheet_no, count(*) AS sheet_rows FROM workbook_rows GROUP BY ALL)
    USING (delivery_id, sheet_no)
"""


def _file_outcomes_sql(entity: Entity) -> str:
    return f"""
    WITH records AS {sql.delivered_records(entity)}, files AS (
        SELECT *, CASE
            WHEN path IN (SELECT source_file FROM {entity.raw_table}) THEN 'skipped'
            WHEN path IN (SELECT source_file FROM records WHERE is_flawed) THEN 'failed'
            ELSE 'loaded'
        END AS status,
        (SELECT count(*) FROM records WHERE source_file = path) AS size,
        (SELECT list(column_name) FROM (DESCRIBE {entity.raw_table})) AS known
        FROM {sql.LANDING_FILES} WHERE entity = '{entity.name}'
    )
    SELECT path, entity, status, if(status = 'loaded', size, 0) AS rows_appended,
        list_aggregate(
            list_sort([name FOR name IN list_distinct(names) IF status = 'loaded' AND name NOT IN known]), 'string_agg'
        ) AS new_columns,
        (SELECT count(*) FROM {sql.enlarged(entity)}) AS raw_rows_after
    FROM files
    """


FILE_OUTCOMES = sql.union_all([_file_outcomes_sql(entity) for entity in ENTITIES])

_ADDED_COLUMNS = (
    "installment_months",
    "terminal_note",
    "loyalty_tier",
    "sales_channel",
)

APPENDED_TRANSACTIONS = f"""
SELECT {", ".join(TRANSACTIONS.columns)}, ingestion_ts, source_file, {", ".join(_ADDED_COLUMNS)}
FROM {sql.appended_records(TRANSACTIONS, *_ADDED_COLUMNS)}
"""

APPENDED_CUSTOMERS = f"""
SELECT * EXCLUDE (is_flawed) FROM {sql.delivered_records(CUSTOMERS)}
WHERE source_file NOT IN (
    SELECT source_file FROM raw_customers
    UNION SELECT path FROM {sql.LANDING_RECORDS}
    WHERE len(fields) != len(names) OR NOT list_has_all(names, {list(CUSTOMERS.columns)})
)
"""

BACKFILLED_TRANSACTIONS = f"""
WITH loaded AS (FROM {sql.appended_records(TRANSACTIONS)} WHERE ingestion_ts BETWEEN '2026-06-04' AND '2026-06-09')
SELECT transaction_id,
    CASE
        WHEN transaction_id NOT IN (SELECT transaction_id FROM raw_transactions) THEN 'inserted'
        WHEN source_file IN (SELECT source_file FROM loaded) THEN 'updated'
        ELSE 'unchanged'
    END AS action,
    transaction_ts, updated_ts AS updated_at, amount, source_file
FROM {sql.latest_versions(sql.typed_transactions("(FROM raw_transactions UNION ALL BY NAME FROM loaded)"))}
WHERE transaction_id IN (SELECT transaction_id FROM loaded)
"""

PUBLISHED_FILES = """
WITH wanted AS (
    SELECT DISTINCT drop_date, unnest(['customers', 'transactions', 'branches']) AS entity FROM landing_files
), ready AS (
    FROM landing_files QUALIFY file_id = max(file_id) OVER (PARTITION BY drop_date, entity)
), measured AS (
    SELECT file_id, sum(len(string_split(record, chr(10)))) AS feeds, sum(strlen(record) + 1) AS bytes
    FROM landing_records GROUP BY file_id
), judged AS (
    SELECT *, count(file_id) OVER (PARTITION BY drop_date) = 3 AS is_complete
    FROM wanted LEFT JOIN ready USING (drop_date, entity) LEFT JOIN measured USING (file_id)
)
SELECT drop_date, entity, strftime(drop_date, 'landing/%Y/%m/%d/') || entity || '.csv' AS path,
    if(is_complete, 'published', if(file_id IS NULL, 'absent', 'withheld')) AS outcome,
    if(is_complete, header, NULL) AS header,
    if(is_complete, coalesce(feeds, 0), NULL)::BIGINT AS line_feeds,
    if(is_complete, coalesce(bytes, 0), NULL)::BIGINT AS byte_count
FROM judged
"""
