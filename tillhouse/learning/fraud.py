"""Fraud scoring with logistic regression, using the source system's fraud flag as the label.

All features are categorical, so the training data is aggregated to one weighted row per feature combination. Fitting
cost therefore scales with the number of combinations rather than the number of transactions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    floor,
    hour,
    lit,
    log2,
    map_from_arrays,
    pmod,
    trim,
    try_element_at,
    upper,
    xxhash64,
)

from tillhouse.operators.profiling import total
from tillhouse.sources.scratch import materialize, create_scratch_folder

# Typed transaction columns used to derive the features and label.
MODEL_COLUMNS = (
    "transaction_ts",
    "amount",
    "payment_method",
    "channel",
    "merchant_category",
    "currency",
    "fraud_flag",
)

# Feature values are free text, so they are hashed into buckets, giving every value a weight regardless of cardinality.
# The total bucket count stays below the 4,096-feature limit of Spark's least-squares solver.
_HASH_BUCKETS_PER_FEATURE = 811

# Approximate prior standard deviation of each weight, in log-odds. Prevents overfitting on rare feature values.
_WEIGHT_PRIOR_STDDEV = 0.5

# Each feature's one-hot buckets are collinear with the intercept, so a unique solution requires some regularization.
_MIN_REG_PARAM = 1e-5


def _build_hashed_features() -> dict[str, Column]:
    magnitude = floor(log2(F.abs(col("amount").cast("double")) + 1))
    features = {
        "payment": upper(trim("payment_method")),
        "channel": upper(trim("channel")),
        "category": upper(trim("merchant_category")),
        "time_of_day": floor(hour("transaction_ts") / 3),
        "size": concat_ws(" ", trim("currency"), magnitude),
    }
    texts = {
        name: coalesce(value.cast("string"), lit(""))
        for name, value in features.items()
    }
    return {
        name: pmod(xxhash64(text), lit(_HASH_BUCKETS_PER_FEATURE)).cast("string")
        for name, text in texts.items()
    }


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression model with an intercept and log-odds weights keyed by ``feature=hash``."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the fraud probability of a typed transaction. Never null."""
        log_odds = lit(self.intercept)
        for name, bucket in _build_hashed_features().items():
            bucket_weights = {
                key.partition("=")[2]: w
                for key, w in self.weights.items()
                if key.startswith(f"{name}=")
            }
            if bucket_weights:
                lookup = map_from_arrays(
                    lit(list(bucket_weights)), lit(list(bucket_weights.values()))
                )
                log_odds += coalesce(try_element_at(lookup, bucket), lit(0.0))
        return 1 / (1 + exp(-log_odds))


def train_fraud_model(transactions: DataFrame) -> FraudModel:
    """Fit the model on typed transactions with a non-null ``fraud_flag``."""
    features = _build_hashed_features()
    feature_tokens = array(*(concat(lit(f"{name}="), name) for name in features))
    combinations = (
        transactions.filter(col("fraud_flag").isNotNull())
        .groupBy(*(bucket.alias(name) for name, bucket in features.items()))
        .agg(count("*").alias("sales"), count_if("fraud_flag").alias("frauds"))
        .select(feature_tokens.alias("traits"), "sales", "frauds")
    )
    with create_scratch_folder(transactions.sparkSession) as folder:
        return _fit(materialize(combinations, folder))


def _fit(combinations: DataFrame) -> FraudModel:
    """Fit the model with iteratively reweighted least squares (IRLS).

    With this few coefficients, IRLS converges in a few iterations, whereas gradient methods need dozens.
    """
    num_sales, num_frauds = combinations.agg(total("sales"), total("frauds")).first()
    if num_frauds in (0, num_sales):
        return FraudModel(math.log((num_frauds + 1) / (num_sales - num_frauds + 1)), {})
    encoder = CountVectorizer(inputCol="traits", outputCol="features").fit(combinations)
    # Normalize the sample weights. The solver's initial estimate grows with them, and raw counts make it diverge.
    examples = encoder.transform(combinations).withColumns(
        {"label": col("frauds") / col("sales"), "share": col("sales") / num_sales}
    )
    penalty = max(1 / (num_frauds * _WEIGHT_PRIOR_STDDEV**2), _MIN_REG_PARAM)
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="share", regParam=penalty, tol=0.01
    ).fit(examples)
    weights = zip(
        encoder.vocabulary, model.coefficients.toArray().tolist(), strict=True
    )
    return FraudModel(model.intercept, dict(weights))
