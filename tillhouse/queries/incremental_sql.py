"""DuckDB reference SQL for the queries in :mod:`tillhouse.queries.incremental`."""

from tillhouse.entities import TRANSACTIONS
from tillhouse.queries import shared_sql as sql

_FIRST_FACT = sql.fact(
    sql.FIRST_RUN,
    *map(sql.seen_by_first_run, ("raw_transactions", "raw_customers", "raw_branches")),
)

MERGED_FACT = f"SELECT * EXCLUDE (written_by) FROM {sql.merge_incremental(_FIRST_FACT, sql.FACT, 'updated_at')}"

MERGED_QUARANTINE = f"""
SELECT transaction_id, customer_id, branch_id, transaction_date, amount, updated_at, source_file, dq_reason, rejected_at
FROM {sql.merge_incremental(sql.quarantine(sql.FIRST_RUN, sql.CURRENT_AT_FIRST_RUN), sql.quarantine(), "updated_at")}
"""

MIRROR_DIFFERENCES = f"""
SELECT transaction_id,
    if(entry.dq_reason IS NULL, 'not_mirrored', if(fact.dq_reason IS NULL, 'not_flagged', 'other_reason')) AS problem,
    fact.dq_reason AS fact_reason, entry.dq_reason AS quarantine_reason
FROM ({MERGED_FACT}) fact FULL JOIN ({MERGED_QUARANTINE}) entry USING (transaction_id)
WHERE fact.dq_reason IS DISTINCT FROM entry.dq_reason
"""

REPAIRED_TRANSACTIONS = f"""
WITH old AS (SELECT * EXCLUDE (loaded_at) FROM ({MERGED_FACT}))
SELECT new.transaction_id, if(old.transaction_id IS NULL, 'inserted', 'updated') AS action,
    old.transaction_ts::DATE AS old_day, new.transaction_ts::DATE AS new_day
FROM (SELECT * EXCLUDE (loaded_at) FROM {sql.FACT} EXCEPT FROM old) new
LEFT JOIN old ON old.transaction_id = new.transaction_id
"""

RECOVERED_TRANSACTIONS = f"""
WITH old AS {sql.CURRENT_AT_FIRST_RUN}, winners AS (
    SELECT new.*, if(old.transaction_id IS NULL, 'inserted', 'updated') AS action
    FROM {sql.filter_by_watermark("old", sql.CURRENT_TRANSACTIONS)} new LEFT JOIN old ON old.transaction_id = new.transaction_id
    WHERE old.transaction_id IS NULL OR new.updated_ts > old.updated_ts
)
SELECT transaction_id, action, updated_ts AS updated_at, amount, transaction_status, ingestion_ts
FROM (FROM winners UNION ALL SELECT *, 'kept' FROM old ANTI JOIN winners USING (transaction_id))
"""

_RANK_WITH_INSTALLMENTS = (
    "updated_ts",
    "ingestion_ts",
    *TRANSACTIONS.columns,
    "source_file",
    "installment_months",
)

MART_WITH_PROMOTED_COLUMN = f"""
SELECT transaction_id, updated_ts AS updated_at, amount, promo_code,
    if(written_by = 2, installment_months, NULL) AS installment_months, written_by
FROM {sql.merge_incremental(sql.CURRENT_AT_FIRST_RUN, sql.top_row_per_key(sql.TRANSACTION_VERSIONS, "transaction_id", *_RANK_WITH_INSTALLMENTS))}
"""

MERGE_EFFECT_BY_DAY = f"""
WITH moves AS (
    SELECT written_by = 2 AS is_taken, coalesce(new.sale_day::VARCHAR, 'unknown') AS new_day,
        if(old.transaction_id IS NULL, NULL, coalesce(old.sale_day::VARCHAR, 'unknown')) AS old_day
    FROM {sql.MERGED_TRANSACTIONS} new LEFT JOIN {sql.CURRENT_AT_FIRST_RUN} old ON old.transaction_id = new.transaction_id
)
SELECT day_key,
    count(*) FILTER (old_day = day_key) AS rows_before,
    count(*) FILTER (old_day IS NULL) AS inserted,
    count(*) FILTER (is_taken AND old_day = new_day) AS replaced,
    count(*) FILTER (old_day != day_key) AS moved_in,
    count(*) FILTER (new_day != day_key) AS moved_out,
    count(*) FILTER (new_day = day_key) AS rows_after,
    inserted + replaced + moved_in + moved_out > 0 AS is_touched
FROM (SELECT *, unnest(list_distinct([old_day, new_day])) AS day_key FROM moves)
GROUP BY day_key
"""

QUARANTINE_RETENTION = f"""
SELECT load_day AS rejected_day, count(*) AS rows_before, load_day < DATE '2026-04-15' AS is_expired,
    if(is_expired, 0, rows_before) AS rows_after
FROM {sql.CURRENT_TRANSACTIONS} WHERE {sql.is_rejected("load_day")} GROUP BY load_day
"""


def _build_replay_sql(lookback_from: str) -> str:
    """Build SQL that replays an incremental merge after each load and counts selected, inserted and missing rows."""
    return f"""
    WITH versions AS {sql.TRANSACTION_VERSIONS}, runs AS (
        SELECT run_at, (SELECT max(updated_ts) FROM versions WHERE ingestion_ts < run_at) AS watermark
        FROM (SELECT DISTINCT ingestion_ts AS run_at FROM versions)
    ), offers AS (
        SELECT run_at, watermark, transaction_id,
            watermark IS NULL OR max(updated_ts) >= {lookback_from} - INTERVAL 3 DAY AS is_taken
        FROM runs JOIN versions ON ingestion_ts <= run_at GROUP BY run_at, watermark, transaction_id
    )
    SELECT run_at, watermark, count(*) FILTER (is_taken) AS taken, count(*) FILTER (first_taken = run_at) AS inserted,
        count(*) FILTER (first_taken <= run_at) AS target_rows, count(*) - target_rows AS missing
    FROM (SELECT *, min(if(is_taken, run_at, NULL)) OVER (PARTITION BY transaction_id) AS first_taken FROM offers)
    GROUP BY run_at, watermark
    """


REPLAYED_MERGES = _build_replay_sql("watermark")

REPLAYED_CAPPED_MERGES = _build_replay_sql("least(watermark, run_at)")

LOOKBACK_COVERAGE = f"""
WITH versions AS {sql.TRANSACTION_VERSIONS}, loads AS (
    SELECT run_at, (SELECT max(updated_ts) FROM versions WHERE ingestion_ts < run_at) AS watermark,
        lag(run_at) OVER (ORDER BY run_at) AS previous
    FROM (SELECT DISTINCT ingestion_ts AS run_at FROM versions)
), judged AS (
    FROM versions JOIN loads ON run_at = ingestion_ts WHERE updated_ts IS NOT NULL AND watermark IS NOT NULL
)
SELECT *, caught_rows / nullif(judged_rows, 0) AS caught_share FROM (
    SELECT n::INTEGER AS lookback_days, (SELECT count(*) FROM judged) AS judged_rows,
        (SELECT count(*) FROM judged WHERE updated_ts >= watermark - to_days(n)) AS caught_rows,
        (SELECT count(*) FROM judged WHERE updated_ts >= least(watermark, previous) - to_days(n)) AS caught_rows_capped
    FROM range(15) lookbacks (n)
)
"""

MERGE_LOSSES = f"""
SELECT rebuilt.transaction_id, if(mart.transaction_id IS NULL, 'missing', 'stale') AS problem,
    if(rebuilt.updated_ts IS NULL, 'no_update_time', 'before_lookback') AS cause,
    mart.updated_ts AS stored_updated_at, rebuilt.updated_ts AS rebuilt_updated_at, rebuilt.source_file
FROM {sql.CURRENT_TRANSACTIONS} rebuilt LEFT JOIN {sql.MERGED_TRANSACTIONS} mart ON mart.transaction_id = rebuilt.transaction_id
WHERE mart.ingestion_ts IS DISTINCT FROM rebuilt.ingestion_ts
"""

_IS_RECENT = "updated_ts >= TIMESTAMP '2026-06-01 12:00:00'"

MART_COMPLETENESS = sql.union_all(
    [
        f"""
        SELECT {run} AS after_run, (SELECT count(DISTINCT transaction_id) FROM raw_transactions) AS raw_unique_tx,
            count(*) AS mart_tx, (SELECT count(*) FROM {sql.CURRENT_TRANSACTIONS}) - count(*) AS missing_rows,
            (SELECT count(DISTINCT transaction_id) FROM {sql.TRANSACTION_VERSIONS} WHERE {_IS_RECENT}) AS raw_recent_tx,
            count(*) FILTER ({_IS_RECENT}) AS mart_recent_tx
        FROM {mart}
        """
        for run, mart in ((1, sql.CURRENT_AT_FIRST_RUN), (2, sql.MERGED_TRANSACTIONS))
    ]
)

_REJECTED_ROWS_BY_RUN = [
    f"(FROM {relation} WHERE {sql.is_rejected(sql.TODAY)})"
    for relation in (sql.CURRENT_AT_FIRST_RUN, sql.CURRENT_TRANSACTIONS)
]

LAYER_ROW_COUNTS = f"""
SELECT 'raw' AS layer, count(*) AS row_count FROM raw_transactions
UNION ALL SELECT 'staging', count(*) FROM {sql.CURRENT_TRANSACTIONS}
UNION ALL SELECT 'fact', count(*) FROM {sql.MERGED_TRANSACTIONS}
UNION ALL SELECT 'fact_quarantined', count(*) FROM {sql.MERGED_TRANSACTIONS} WHERE {sql.is_rejected(sql.TODAY)}
UNION ALL SELECT 'quarantine', count(*) FROM {sql.merge_incremental(*_REJECTED_ROWS_BY_RUN)}
"""
