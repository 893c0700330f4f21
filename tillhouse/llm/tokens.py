"""Tokenize text with a pretrained tokenizer stored in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tillhouse.llm.arrays import iter_values
from tillhouse.llm.columns import END_TOKEN, text_or_empty
from tillhouse.sources.filesystem import FileSystem

# The tokenizer is broadcast and loaded by every task, so its size is capped.
MAX_TOKENIZER_BYTES = 64 * 2**20


def token_ids(
    spark: SparkSession, tokenizer_file: str, end_token: str = END_TOKEN
) -> Column:
    """Return the token ids of ``text``, followed by the ``end_token`` id. Null or empty text yields only that id.

    Special tokens that appear literally in the text are encoded as ordinary text, so they cannot inject a document
    boundary. Any truncation or padding configured in the file is disabled.
    """
    if FileSystem(spark, tokenizer_file).size(tokenizer_file) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is over {MAX_TOKENIZER_BYTES} bytes")
    tokenizer_json = spark.read.text(tokenizer_file, wholetext=True).first().value
    end_token_id = _load_tokenizer(tokenizer_json).token_to_id(end_token)
    if end_token_id is None:
        raise ValueError(f"{tokenizer_file} has no token {end_token}")
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _load_tokenizer(tokenizer_broadcast.value)
        for texts in batches:
            encoded = (
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in iter_values(texts)
            )
            yield pa.array(
                [np.array([*ids, end_token_id], np.int32) for ids in encoded],
                pa.list_(pa.int32()),
            )

    return encode(text_or_empty())


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer
