"""Transaction staging: deduplicate to the latest version per ID, cast types, convert to rupiah and validate."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date, upper, when

from tillhouse.entities import BRANCHES, CONVERTED_MONEY_TYPE, CUSTOMERS, TRANSACTIONS
from tillhouse.functions.text import column_named, yes_no
from tillhouse.functions.times import parse_timestamp
from tillhouse.operators.asof import asof_join
from tillhouse.operators.dedup import aggregate_by_key
from tillhouse.operators.rules import Rule, fails_any, apply_rules
from tillhouse.operators.sieve import split_possible_duplicates
from tillhouse.sources.scratch import materialize

KEY = TRANSACTIONS.key

# The last raw column, in schema order, that the quality rules read.
LAST_VALIDATED_COLUMN = "transaction_status"

# Raw columns changed by type conversion. Their original strings are still needed to break ties between versions.
_RETYPED_COLUMNS = ("transaction_date", "updated_at", "currency", "fraud_flag")

STAGED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "branch_id",
    "transaction_ts",
    "transaction_date",
    "amount_original",
    "currency",
    "amount_idr",
    "rate_date",
    "rate_to_idr",
    "payment_method",
    "transaction_status",
    "channel",
    "updated_at",
    "merchant_category",
    "device_type",
    "fraud_flag",
    "promo_code",
    "ingestion_ts",
    "source_file",
)


def transaction_versions(raw: DataFrame, through: str | None = None) -> DataFrame:
    """Return each raw row as ``transaction_id`` and a sortable ``version`` struct.

    Versions are ordered by parsed update time, then ingestion time, then the raw columns in schema order. The struct
    includes raw columns only up to and including ``through``. Later columns could only break ties between rows that
    match on every requested column, so they are neither read nor shuffled.
    """
    ordered_columns = dict.fromkeys([*TRANSACTIONS.raw_schema.names, *raw.columns])
    tie_breakers = [
        name for name in ordered_columns if name not in (KEY, "ingestion_ts")
    ]
    selected_columns = (
        tie_breakers[: tie_breakers.index(through) + 1] if through else []
    )
    # The raw updated_at string only breaks ties between rows where it fails to parse.
    unparsed = when(col("updated_ts").isNull(), col("updated_at"))
    parsed = raw.withColumn(
        "updated_ts", parse_timestamp(col("updated_at"))
    ).withColumn("updated_at", unparsed)
    return parsed.select(
        KEY,
        struct(
            "updated_ts", "ingestion_ts", *map(column_named, selected_columns)
        ).alias("version"),
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest ``version`` of each transaction."""
    return aggregate_by_key(versions, [KEY], F.max("version").alias("version"))


def with_typed_columns(
    versions: DataFrame, struct_column: str = "version"
) -> DataFrame:
    """Add the fields of a version struct as typed columns. Values are not trimmed, and unparseable ones become null."""
    rows = versions.select("*", f"{struct_column}.*")
    columns = rows.columns
    conversions = {"updated_at": col("updated_ts")}
    if "currency" in columns:
        conversions["currency"] = upper("currency")
    if "fraud_flag" in columns:
        conversions["fraud_flag"] = yes_no(col("fraud_flag"))
    if "transaction_date" in columns:
        rows = rows.withColumn(
            "transaction_ts", parse_timestamp(col("transaction_date"))
        )
        conversions["transaction_date"] = to_date("transaction_ts")
    return rows.withColumns(conversions).drop("updated_ts")


def prepare_for_storage(rows: DataFrame) -> tuple[DataFrame, Column]:
    """Return the typed rows without their ``version`` struct, and an expression with the same sort order.

    Most version fields already exist as columns. The original strings of the others are kept as ``NAME_text``.
    """
    fields = rows.schema["version"].dataType.names
    text_columns = {name: f"{name}_text" for name in fields if name in _RETYPED_COLUMNS}
    flattened = rows.withColumns(
        {alias: col("version")[name] for name, alias in text_columns.items()}
    ).drop("version")
    return flattened, struct(
        "updated_at",
        *(text_columns.get(name, name) for name in fields if name != "updated_ts"),
    )


def get_current_transactions(raw: DataFrame, through: str | None = None) -> DataFrame:
    """Return the latest version of each transaction with typed columns.

    The result has the ID, ``updated_at``, ``ingestion_ts`` and the raw columns up to and including ``through``. The raw
    ``transaction_date`` is parsed into both a timestamp, ``transaction_ts``, and a date.
    """
    return with_typed_columns(
        get_latest_versions(transaction_versions(raw, through))
    ).drop("version")


def get_current_transactions_prefiltered(
    raw: DataFrame, through: str | None, work_folder: str
) -> DataFrame:
    """Return the same rows as :func:`get_current_transactions` for a stored ``raw``, shuffling only duplicated IDs.

    Their latest versions are materialized in ``work_folder``. While it exists, reading the result needs no shuffle.
    """
    possible_duplicates, unique_rows = split_possible_duplicates(
        raw, [KEY], work_folder
    )
    typed_unique_rows = with_typed_columns(
        transaction_versions(unique_rows, through)
    ).drop("version")
    return typed_unique_rows.unionByName(
        materialize(get_current_transactions(possible_duplicates, through), work_folder)
    )


def filter_updated_since(raw: DataFrame, start: datetime | None) -> DataFrame:
    """Return the raw rows updated at or after ``start``, or all rows if ``start`` is None.

    Versions are ordered by update time first, so filtering before staging gives the same result as filtering after.
    Valid timestamp strings sort chronologically, so a string comparison drops most older rows without parsing them.
    """
    if start is None:
        return raw
    start_text = (
        start.astimezone(timezone.utc).replace(tzinfo=None).isoformat(" ", "seconds")
    )
    return raw.filter(
        (col("updated_at") >= start_text)
        & (parse_timestamp(col("updated_at")) >= start)
    )


def get_increment_since(raw: DataFrame, start: datetime | None) -> DataFrame:
    """Return the same rows as :func:`filter_updated_since`, optimized for jobs that read every column.

    Predicate pushdown on update time cannot skip old loads, since one malformed value skews the statistics of its
    Parquet row group. A narrow scan therefore finds the few source files with recent rows; the rest are skipped by name.
    """
    if start is None:
        return raw
    recent = filter_updated_since(raw, start)
    files = [name for (name,) in recent.select("source_file").distinct().collect()]
    return recent.filter(col("source_file").isin(files))


def ingestion_day() -> Column:
    """Return a row's ingestion date. Pass it as ``today`` to validate each row as of its arrival."""
    return to_date("ingestion_ts")


def quality_rules(today: date | Column) -> list[Rule]:
    """Return the hard quality rules for typed transactions, in the order their failure reasons are reported."""
    amount = col("amount")
    succeeded = col("transaction_status") == "SUCCESS"
    return [
        Rule("null_amount", "is_null_amount", amount.isNull()),
        Rule("negative_amount", "is_negative_amount", amount < 0),
        Rule("future_date", "is_future_dated", col("transaction_date") > today),
        Rule(
            "broken_fk_customer",
            "is_broken_cust_fk",
            col(CUSTOMERS.key) == CUSTOMERS.broken_marker,
        ),
        Rule(
            "broken_fk_branch",
            "is_broken_branch_fk",
            col(BRANCHES.key) == BRANCHES.broken_marker,
        ),
        Rule(
            "status_amount_conflict",
            "is_status_amount_conflict",
            succeeded & (amount < 0),
        ),
    ]


def is_rejected(today: date | Column) -> Column:
    """Return whether a typed transaction fails any hard quality rule."""
    return fails_any(quality_rules(today))


def validate_transactions(raw: DataFrame, today: date | Column) -> DataFrame:
    """Return the validated columns of each current transaction, with its rule flags and ``dq_reason``."""
    return apply_rules(
        get_current_transactions(raw, through=LAST_VALIDATED_COLUMN),
        quality_rules(today),
    )


def get_rejected_transactions(raw: DataFrame, today: date | Column) -> DataFrame:
    """Return the current transactions that fail a rule, with all data contract columns, rule flags and ``dq_reason``.

    A valid version only matters if it supersedes an invalid one, which the validated columns are enough to determine.
    The remaining columns are therefore shuffled only for invalid versions.
    """
    versions = with_typed_columns(transaction_versions(raw, through="source_file"))
    version = col("version")
    fields = versions.schema["version"].dataType.names
    validated_fields = (
        version[name].alias(name)
        for name in fields[: fields.index(LAST_VALIDATED_COLUMN) + 1]
    )
    pruned_version = struct(
        *validated_fields, when(is_rejected(today), version).alias("if_rejected")
    )
    latest = get_latest_versions(
        versions.withColumn("version", pruned_version)
    ).withColumn("version", version["if_rejected"])
    return apply_rules(
        with_typed_columns(latest.filter(version.isNotNull())), quality_rules(today)
    ).drop("version")


def get_versions_rejected_on_arrival(raw: DataFrame) -> DataFrame:
    """Return the versions that failed a rule as of their ingestion date."""
    versions = with_typed_columns(
        transaction_versions(raw, through=LAST_VALIDATED_COLUMN)
    )
    return versions.filter(is_rejected(ingestion_day())).select(KEY, "version")


def get_latest_rejections(rejected_versions: DataFrame) -> DataFrame:
    """Return each transaction's latest rejected version and its reasons, even if a valid version supersedes it."""
    validated = apply_rules(
        with_typed_columns(get_latest_versions(rejected_versions)),
        quality_rules(ingestion_day()),
    )
    return validated.withColumn("rejected_at", col("ingestion_ts"))


def amount_in_idr(amount_column: str) -> Column:
    """Return the exact value of ``amount_column`` converted at the row's ``rate_to_idr``."""
    return (col(amount_column) * col("rate_to_idr")).cast(CONVERTED_MONEY_TYPE)


def convert_to_idr(
    rows: DataFrame,
    rates: DataFrame,
    amount_column: str = "amount",
    date_column: str = "transaction_date",
    rate_bytes: int | None = None,
) -> DataFrame:
    """Join each row to its currency's latest rate on or before ``date_column``, and add the exact ``amount_idr``."""
    with_rate = asof_join(
        rows, rates, "currency", date_column, "rate_date", right_bytes=rate_bytes
    )
    return with_rate.withColumn("amount_idr", amount_in_idr(amount_column))


def staged_transactions(
    raw: DataFrame, rates: DataFrame, today: date, work_folder: str | None = None
) -> DataFrame:
    """Build the staging model: one typed, converted and validated row per transaction.

    Raw columns outside the data contract are dropped. With a ``work_folder``, only duplicated IDs are shuffled, and
    only once. The result is then readable only while that folder exists.
    """
    rules = quality_rules(today)
    through = "source_file"
    current = (
        get_current_transactions_prefiltered(raw, through, work_folder)
        if work_folder
        else get_current_transactions(raw, through)
    )
    validated = apply_rules(convert_to_idr(current, rates), rules).withColumnRenamed(
        "amount", "amount_original"
    )
    return validated.select(
        *STAGED_COLUMNS, *(rule.flag for rule in rules), "dq_reason"
    )
