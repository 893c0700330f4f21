"""Queries that run each corpus operator on a full table in a data folder and return compact results to inspect or compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from tillhouse.llm import credentials
from tillhouse.llm.columns import document_key, text_or_empty, word_count
from tillhouse.llm.language import identify_languages, learn_profiles
from tillhouse.llm.line_quality import clean_lines
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.mixing import plan_copies, round_robin_weights
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.page_diff import extract_main_text
from tillhouse.llm.ppm import score_documents
from tillhouse.llm.sharding import stored_size, write_shards
from tillhouse.llm.tables import read_table
from tillhouse.llm.top_k import search_top_k
from tillhouse.sources.scratch import materialize, create_scratch_folder

# Default mix: source weights cycle through 3, 1 and 2, the budget is 150% of the corpus, and each source is used at most twice.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, and flag the first of each group as kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def splitter_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of nearly equal byte size, and return each one's location and checksum as read back.

    ``law`` is the balancing metric. Split points change with the shard count, so ``grown_shard`` is always null.
    """
    path = output_dir or f"{create_scratch_folder(spark).path}/shards"
    return write_shards(read_table(spark, data_dir, "documents"), path, shards).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using profiles trained with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, folds=4)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a byte-level PPM model and a word unigram model, both trained with a 10% holdout."""
    is_held_out = _in_fold(0, folds=10)
    scores = score_documents(read_table(spark, data_dir, "documents"), ~is_held_out)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets in every document and list their spans as ``kind:start:end``, sorted by start offset.

    ``base_sha256`` is a digest of the pattern matches. ``spans`` lists them, plus a ``live`` span for each value that
    looks real and is not widely duplicated. Each document is treated as a repository, and its source as the owner.
    """
    docs = read_table(spark, data_dir, "documents")
    base_kinds = [pattern.kind for pattern in credentials.SECRET_PATTERNS]

    def collect_spans(kind: Column, start_col: str, condition: Column) -> Column:
        kind_order = array_position(lit([*base_kinds, credentials.LIVE]), kind).alias(
            "order"
        )
        label = concat_ws(":", kind, start_col, "end").alias("label")
        return collect_set(
            when(
                condition,
                struct(
                    col(start_col).alias("start"), kind_order, kind.alias("kind"), label
                ),
            )
        )

    def format_spans(spans: Column) -> Column:
        return concat_ws(",", sort_array(spans).label)

    def count_spans(spans: Column, kind: str) -> Column:
        count = array_size(F.filter(spans, lambda span: span.kind == kind))
        return coalesce(count, lit(0)).cast("long").alias(f"n_{kind}")

    base_spans = collect_spans(col("kind"), "start", lit(True))
    live_spans = collect_spans(
        lit(credentials.LIVE), "secret_start", col("verdict") == credentials.LIVE
    )
    spans_by_doc = (
        credentials.find_secrets(docs)
        .groupBy("document")
        .agg(base_spans.alias("base"), live_spans.alias("live"))
    )
    return (
        docs.select("doc_id", document_key().alias("document"))
        .join(spans_by_doc, "document", "left")
        .select(
            "doc_id",
            *(count_spans(col("base"), kind) for kind in base_kinds),
            sha2(format_spans(col("base")), 256).alias("base_sha256"),
            format_spans(concat("base", "live")).alias("spans"),
            count_spans(col("live"), credentials.LIVE),
        )
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page by diffing it against a neighbouring page on the same host."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "partner_path", "n_shared_lines"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document, remove non-prose lines, and flag whether enough remains to keep it."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    outcome_columns = "base_failed", "kept", "n_removed_lines", "lost_share"
    return clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", *metric_columns, *outcome_columns
    )


def threshold_top_k(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top ``k`` neighbours by inner product for embeddings whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_top_k(vectors, vectors.filter(col("vec_id") % query_every == 0), k)


def pareto_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    mix_plan = plan_copies(
        sizes,
        round_robin_weights(MIX_WEIGHTS),
        MIX_BUDGET,
        MIX_MAX_COPIES,
        size=col("size"),
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-word sequences, each with at most four sources and no duplicate texts."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
