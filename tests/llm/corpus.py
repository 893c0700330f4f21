"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.environment import get_sample_dir
from tillhouse.sources.literals import create_literal_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Output and intermediate column names used by the operators, plus one name that requires quoting.
CLASHING_NAMES = (
    *"row added key tie size range part shard slot score kept component_id document origin weight rank".split(),
    *"copies target n_words bits word number count length start cluster _salt a.b".split(),
)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, SCHEMA)


def documents_from_texts(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return make_documents_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("the caller's") for name in CLASHING_NAMES})


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long text, a duplicate, and non-ASCII characters."""
    duplicate_row = make_document(7, random_text(7, 40))
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\r\n\x0b\x0c"),
        make_document(4, random_text(4, 30_000)),
        make_document(5, random_text(5, 30), lang=None),
        make_document(6, random_text(6, 30), source=None),
        duplicate_row,
        duplicate_row,
        make_document(None, random_text(8, 30)),
        make_document(9, "Ünï\u00a0code 😀 İß\x00 \u2028text\x1fend"),
        (None, None, None, None, None),
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int | None, dict]:
    return {row[key]: row for row in collect_rows(df)}


def read_sample_rows(table: str) -> list[dict]:
    return pq.read_table(f"{get_sample_dir('sf0.01')}/{table}.parquet").to_pylist()


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
