"""Models trained on historical transactions and applied to later ones."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.times import utc
from tillhouse.learning.fraud import MODEL_COLUMNS, train_fraud_model
from tillhouse.learning.loads import ANOMALY_THRESHOLD, detect_load_anomalies
from tillhouse.learning.volume import Period, branch_volume_baseline
from tillhouse.plans.transactions import get_current_transactions
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import materialize

SCORING_START = utc(2026, 5, 1)
VOLUME_TRAINING_PERIOD = Period(date(2026, 3, 1), date(2026, 5, 10))
VOLUME_FORECAST_PERIOD = Period(date(2026, 5, 11), date(2026, 5, 24))


def learn_fraud_score(
    spark: SparkSession, data_dir: str, score_from: datetime = SCORING_START
) -> DataFrame:
    """Train a fraud model on labeled transactions before ``score_from`` and score all transactions from then on."""
    current = get_current_transactions(
        Inputs(spark, data_dir).read("raw_transactions"), through="fraud_flag"
    )
    transactions = materialize(current.select("transaction_id", *MODEL_COLUMNS))
    model = train_fraud_model(transactions.filter(col("transaction_ts") < score_from))
    return transactions.filter(col("transaction_ts") >= score_from).select(
        "transaction_id",
        col("fraud_flag").alias("is_fraud"),
        model.score().alias("fraud_score"),
    )


def learn_branch_volume_baseline(
    spark: SparkSession,
    data_dir: str,
    training: Period = VOLUME_TRAINING_PERIOD,
    forecast: Period = VOLUME_FORECAST_PERIOD,
) -> DataFrame:
    """Return expected and actual transaction counts per branch and day over the forecast period."""
    raw = Inputs(spark, data_dir).read_raw()
    transactions = get_current_transactions(
        raw.transactions, through="transaction_date"
    )
    return branch_volume_baseline(transactions, raw.branches, training, forecast)


def learn_load_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each daily load against the baseline for volume, null rates, value distribution and lag."""
    return detect_load_anomalies(
        Inputs(spark, data_dir).read("raw_transactions"), threshold
    )
