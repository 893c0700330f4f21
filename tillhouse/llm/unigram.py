"""A smoothed word unigram model, used as the baseline for a stronger model's scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from tillhouse.llm.additive import AdditiveModel, count_keys
from tillhouse.llm.arrays import hash_words, split_lowercase_words
from tillhouse.sources.scratch import materialize

# Words never contain a space, so this token cannot collide with one.
_END_TOKEN = b" "


def train_unigram_model(
    docs_df: DataFrame, is_training: Column, smoothing: float = 0.1
) -> tuple[AdditiveModel, int]:
    """Train on the ``is_training`` rows and return a model for scoring all of ``docs_df`` and the training token count.

    A text is tokenized into lowercase words plus an end token. ``smoothing`` is added to every count, and all
    out-of-vocabulary tokens share one extra smoothed entry. The model's terms are ``n_tokens``, ``n_known`` and the
    log10 probability ``base_score``.
    """
    counts_df = materialize(count_keys(docs_df, _hash_tokens, is_training))
    is_known = col("trained") > 0
    num_tokens, vocab_size = counts_df.agg(
        coalesce(F.sum("trained"), lit(0)), count_if(is_known)
    ).first()
    weights_df = counts_df.select(
        "key",
        "uses",
        lit(1.0).alias("n_tokens"),
        is_known.cast("double").alias("n_known"),
        log10(
            (col("trained") + smoothing) / (num_tokens + smoothing * (vocab_size + 1))
        ).alias("base_score"),
    )
    return AdditiveModel(_hash_tokens, weights_df), num_tokens


def _hash_tokens(text: bytes) -> np.ndarray:
    return hash_words([*split_lowercase_words(text), _END_TOKEN]).view(np.int64)
