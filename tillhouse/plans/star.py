"""The star schema: four dimensions, the transaction fact table, and a quarantine table mirroring its flagged rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    to_date,
    unix_micros,
    upper,
    year,
)

from tillhouse.entities import BRANCHES, CUSTOMERS, LOAD_METADATA_COLUMNS, TRANSACTIONS
from tillhouse.functions.keys import (
    UNKNOWN_ID,
    content_hash,
    key_or_unknown,
    row_key,
    surrogate_key,
)
from tillhouse.functions.times import to_date_key, parse_timestamp
from tillhouse.operators.asof import (
    should_broadcast,
    measure_bytes,
    point_in_time_join,
    point_in_time_join_by_day,
)
from tillhouse.operators.codebook import Codebook
from tillhouse.operators.dimensions import (
    BEGINNING_OF_TIME,
    backdate_first_version,
    exclude_unknown_member,
    with_unknown_member,
)
from tillhouse.operators.merge import get_changed_rows
from tillhouse.operators.skew import DayPartitioner
from tillhouse.operators.time_pairs import TimestampPairCodec
from tillhouse.plans.branches import get_current_branches
from tillhouse.plans.transactions import convert_to_idr, amount_in_idr
from tillhouse.sources.literals import create_date_spine

# The surrogate key of each dimension. The fact table's foreign keys use the same names.
DIMENSION_KEYS = {
    "dim_customer": "customer_sk",
    "dim_branch": "branch_sk",
    "dim_date": "date_sk",
    "dim_exchange_rate": "rate_sk",
}

# Staging columns copied to the fact table unchanged.
_FACT_ATTRIBUTES = (
    "amount_original",
    "currency",
    "amount_idr",
    "payment_method",
    "transaction_status",
    "channel",
    "merchant_category",
    "device_type",
    "fraud_flag",
    "promo_code",
    "transaction_ts",
    "updated_at",
)

_FACT_COLUMNS = (
    "transaction_pk",
    "transaction_id",
    "customer_sk",
    "customer_valid_from",
    "branch_sk",
    "date_sk",
    "rate_sk",
    *_FACT_ATTRIBUTES,
    "is_quarantined",
    "dq_reason",
)

# Staging columns shuffled in the fact build. Low-cardinality strings are dictionary-encoded; the rest pass through.
_CATEGORICAL_COLUMNS = (
    "currency",
    "payment_method",
    "transaction_status",
    "channel",
    "merchant_category",
    "device_type",
    "promo_code",
)
_PASSTHROUGH_COLUMNS = (
    "transaction_id",
    "customer_id",
    "branch_id",
    "dq_reason",
    "fraud_flag",
    "transaction_ts",
    "updated_at",
    "amount_original",
)


class Calendar(NamedTuple):
    """The inclusive date range of the date dimension. Transactions outside it map to the unknown member."""

    first: date = date(2020, 1, 1)
    last: date = date(2030, 12, 31)

    @classmethod
    def parse(cls, text: str) -> Calendar:
        """Parse a ``FIRST/LAST`` pair of ISO dates, the format that ``str()`` returns."""
        first, last = map(date.fromisoformat, text.split("/"))
        if first > last:
            raise ValueError(f"the calendar {text} ends before it begins")
        return cls(first, last)

    def __str__(self) -> str:
        return f"{self.first}/{self.last}"

    def covers(self, day: date) -> bool:
        return self.first <= day <= self.last


def is_weekend(day: Column) -> Column:
    """Return whether ``day`` is a Saturday or Sunday."""
    return dayofweek(day).isin(1, 7)


def with_version_keys(history: DataFrame) -> DataFrame:
    """Add ``scd_id`` and ``customer_sk``, derived only from the customer ID and ``valid_from``."""
    with_scd_id = history.withColumn(
        "scd_id", row_key(col(CUSTOMERS.key), col("valid_from"))
    )
    return with_scd_id.withColumn("customer_sk", surrogate_key(col("scd_id")))


def customer_dimension(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, one row per version. ``history`` must have its first versions flagged."""
    members = backdate_first_version(with_version_keys(history)).select(
        "customer_sk",
        *CUSTOMERS.columns,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "scd_id",
    )
    return with_unknown_member(
        members,
        "customer_sk",
        customer_id=UNKNOWN_ID,
        customer_name="Unknown Customer",
        valid_from=BEGINNING_OF_TIME,
        is_current=True,
        scd_id=UNKNOWN_ID,
    )


def branch_dimension(raw_branches: DataFrame) -> DataFrame:
    """Build the SCD Type 1 branch dimension from each branch's latest record, including inactive branches."""
    members = get_current_branches(raw_branches).drop(*LOAD_METADATA_COLUMNS)
    keyed = members.select(surrogate_key(col(BRANCHES.key)).alias("branch_sk"), "*")
    return with_unknown_member(
        keyed, "branch_sk", branch_id=UNKNOWN_ID, branch_name="Unknown Branch"
    )


def build_date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension, one row per day. ``day_of_week`` runs from 1 (Sunday) to 7 (Saturday)."""
    day = col("full_date")
    parts = {
        "year": year,
        "quarter": quarter,
        "month": month,
        "day": dayofmonth,
        "day_of_week": dayofweek,
    }
    members = create_date_spine(spark, *calendar, "full_date").select(
        to_date_key(day).alias("date_sk"),
        day,
        *(extract(day).cast("long").alias(name) for name, extract in parts.items()),
        is_weekend(day).alias("is_weekend"),
    )
    return with_unknown_member(members, "date_sk")


def calendar_usage(dim_date: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the date dimension with the count of typed ``transactions`` that map to each row."""
    daily_counts = transactions.groupBy(
        col("transaction_date").alias("full_date")
    ).count()
    joined = daily_counts.join(dim_date, "full_date", "left")
    usage = joined.groupBy(key_or_unknown(col("date_sk")).alias("date_sk")).agg(
        F.sum("count").alias("transactions")
    )
    return dim_date.join(usage, "date_sk", "left").fillna(0, "transactions")


def rate_dimension(rates: DataFrame) -> DataFrame:
    """Build the exchange rate dimension, one row per rate."""
    members = rates.select(
        _rate_key().alias("rate_sk"),
        upper("currency").alias("currency"),
        "rate_date",
        "rate_to_idr",
    )
    return with_unknown_member(members, "rate_sk", currency=UNKNOWN_ID)


def build_fact_rows(
    staged: DataFrame,
    dimensions: Mapping[str, DataFrame],
    loaded_at: datetime,
    key_sample: DataFrame | None = None,
    gather: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build one fact row per staged transaction. Unmatched foreign keys are -1, and invalid rows are kept and flagged.

    Each row joins to the customer version valid at transaction time. If ``staged`` is not materialized, pass the raw
    transactions as ``key_sample`` to avoid recomputing staging when sampling frequent customers, days and categories.

    To reduce shuffle size, categories and timestamps are encoded and derived columns are added afterwards. Pass the
    target table's ``gather`` to also repartition by day while the rows are encoded. They are then shuffled only once:
    if the customer dimension is too large to broadcast, it is joined by transaction day, which does the repartitioning.
    """
    codebook = Codebook(
        staged if key_sample is None else key_sample, _CATEGORICAL_COLUMNS
    )
    with_rates = _with_rate_key(staged, dimensions).select(
        *_PASSTHROUGH_COLUMNS, "rate_sk", "rate_to_idr", *_CATEGORICAL_COLUMNS
    )
    ts_codec = TimestampPairCodec("transaction_ts", "updated_at")
    versions = _customer_versions(dimensions)
    transaction_ts = ts_codec.time("transaction_ts")
    version_bytes = measure_bytes(versions)
    if gather and not should_broadcast(version_bytes):
        partitioner = _build_day_partitioner(staged, key_sample)
        partitioned = partitioner.deal(
            _with_branch_and_date_keys(with_rates, dimensions),
            col("transaction_ts"),
            "transaction_id",
        )
        encoded = ts_codec.encode(codebook.encode(partitioned))
        keyed = _with_customer_version_key(
            point_in_time_join_by_day(
                encoded, versions, "customer_id", transaction_ts, partitioner.count
            )
        )
    else:
        encoded = ts_codec.encode(codebook.encode(with_rates))
        joined = point_in_time_join(
            encoded, versions, "customer_id", transaction_ts, key_sample, version_bytes
        )
        keyed = _with_branch_and_date_keys(
            ts_codec.with_times(_with_customer_version_key(joined)), dimensions
        )
        keyed = gather(keyed) if gather else keyed
    rows = _with_derived_columns(codebook.decode(ts_codec.with_times(keyed)))
    return rows.select(*_FACT_COLUMNS, lit(loaded_at).alias("loaded_at"))


def find_stale_fact_ids(
    fact: DataFrame,
    staged: DataFrame,
    dimensions: Mapping[str, DataFrame],
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """Return the IDs of :func:`build_fact_rows` rows that are missing or different in ``fact``, ignoring ``loaded_at``.

    Columns that do not depend on the customer are shuffled as a single hash.
    """
    customer_columns = ("customer_sk", "customer_valid_from")
    row_hash = content_hash(
        name for name in _FACT_COLUMNS if name not in customer_columns
    ).alias("rest")
    rows = _with_derived_columns(
        _with_branch_and_date_keys(_with_rate_key(staged, dimensions), dimensions)
    )
    hashed = rows.select("transaction_id", "customer_id", "transaction_ts", row_hash)
    versions = _customer_versions(dimensions)
    expected = _with_customer_version_key(
        point_in_time_join(
            hashed, versions, "customer_id", "transaction_ts", key_sample
        )
    )
    actual = fact.select("transaction_id", row_hash, *customer_columns)
    return get_changed_rows(
        expected.select(*actual.columns), actual, "transaction_id"
    ).select("transaction_id")


def apply_exchange_rates(rows: DataFrame, rates: DataFrame, day: str) -> DataFrame:
    """Recompute ``amount_idr`` and ``rate_sk`` for fact rows from ``rates``, and add the matched rate's columns."""
    keyed_rates = rates.withColumn("rate_sk", _rate_key())
    converted = convert_to_idr(
        rows.drop("rate_sk"), keyed_rates, "amount_original", day
    )
    return converted.withColumn("rate_sk", key_or_unknown(col("rate_sk")))


def quarantine_rows(validated: DataFrame, rejected_at: datetime | Column) -> DataFrame:
    """Return the transactions that failed validation, typed but under their source column names, with ``dq_reason``."""
    rejected = validated.filter(col("dq_reason").isNotNull()).withColumnRenamed(
        "amount_original", "amount"
    )
    return rejected.select(
        *TRANSACTIONS.columns,
        *LOAD_METADATA_COLUMNS,
        "dq_reason",
        lit(rejected_at).alias("rejected_at"),
    )


def _build_day_partitioner(staged: DataFrame, raw: DataFrame | None) -> DayPartitioner:
    if raw is None:
        return DayPartitioner(staged, col("transaction_ts"))
    return DayPartitioner(raw, parse_timestamp(col("transaction_date")))


def _customer_versions(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    return _get_known_members(dimensions, "dim_customer").select(
        "customer_id", "customer_sk", "valid_from", "valid_to"
    )


def _with_customer_version_key(joined: DataFrame) -> DataFrame:
    customer_columns = {
        "customer_sk": key_or_unknown(col("customer_sk")),
        "customer_valid_from": col("valid_from"),
    }
    return joined.withColumns(customer_columns).drop(
        "customer_id", "valid_from", "valid_to"
    )


def _with_branch_and_date_keys(
    rows: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    branches = _get_known_members(dimensions, "dim_branch").select(
        "branch_id", "branch_sk"
    )
    dates = _get_known_members(dimensions, "dim_date").select("full_date", "date_sk")
    with_date = rows.withColumn("full_date", to_date("transaction_ts"))
    joined = (
        with_date.join(branches, "branch_id", "left")
        .join(dates, "full_date", "left")
        .drop("branch_id", "full_date")
    )
    return joined.withColumns(
        {key: key_or_unknown(col(key)) for key in ("branch_sk", "date_sk")}
    )


def _with_rate_key(rows: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    # Rates whose currencies differ only in case share a key, so deduplicate them to avoid join fan-out.
    rates = (
        _get_known_members(dimensions, "dim_exchange_rate")
        .select("currency", "rate_date", "rate_sk")
        .distinct()
    )
    return rows.join(rates, ["currency", "rate_date"], "left").withColumn(
        "rate_sk", key_or_unknown(col("rate_sk"))
    )


def _with_derived_columns(rows: DataFrame) -> DataFrame:
    derived = {
        "transaction_pk": row_key(col("transaction_id"), unix_micros("updated_at")),
        "amount_idr": amount_in_idr("amount_original"),
        "is_quarantined": col("dq_reason").isNotNull(),
    }
    return rows.withColumns(derived)


def _get_known_members(dimensions: Mapping[str, DataFrame], name: str) -> DataFrame:
    return exclude_unknown_member(dimensions[name], DIMENSION_KEYS[name])


def _rate_key() -> Column:
    return surrogate_key(
        concat(upper("currency"), lit("|"), col("rate_date").cast("string"))
    )
